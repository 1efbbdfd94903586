import random

import numpy as np
import pytest

from airtally.llm import shuffling
from airtally.llm.jaccard import components, join, tiles
from airtally.llm.jaccard.components import label_components
from airtally.llm.jaccard.join import drop_near_duplicates, near_duplicate_groups
from airtally.llm.jaccard.prefixes import SimilarityConfig, choose_min_prefix_matches
from airtally.sources.folders import materialize
from tests.llm.brute_force import jaccard_groups
from tests.llm.building import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    sort_rows,
    make_random_text,
    collect_sorted_tuples,
    words,
)


def make_edge_case_corpus() -> list[tuple]:
    """Build near-threshold groups, a transitive chain, texts sharing a passage, and edge cases."""
    texts = [
        apply_random_edits(n, make_random_text(n % 4, 60 + 30 * (n % 4)), n % 7)
        for n in range(240)
    ]
    chain_words = words("chain", 400)
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 6)]
    texts += [
        f"{make_random_text('passage', 80)} {make_random_text(-n, n % 25)}"
        for n in range(1, 80)
    ]
    texts += [" ".join(random.Random(n).choices("ab", k=n % 14)) for n in range(80)]
    texts += [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "One  Two",
        "one\ttwo\n",
        "É",
        "é",
        "a b c d",
        "a b c d e",
    ]
    texts += [
        make_random_text("long", 30_000),
        apply_random_edits(0, make_random_text("long", 30_000), 100),
    ]
    ids = random.Random(0).sample(range(-50, 10_000), len(texts))
    id_edge_cases = [
        (ids[0], texts[0]),
        (ids[1], texts[2]),
        (None, texts[3]),
        (None, "solo"),
    ]
    return [*zip(ids, texts), *id_edge_cases]


@pytest.mark.parametrize(
    ("width", "percent", "slice_weight"), [(4, 85, 2**20), (2, 70, 2_500)]
)
def test_near_duplicate_groups_match_brute_force(
    spark, monkeypatch, width, percent, slice_weight
):
    monkeypatch.setattr(tiles, "MAX_SLICE_WEIGHT", slice_weight)
    monkeypatch.setattr(shuffling, "MAX_TASKS", 2)
    docs = make_edge_case_corpus()
    docs_df = documents(spark, docs)
    config = SimilarityConfig(width, percent)
    groups_df = near_duplicate_groups(docs_df, config, block_bytes=250_000)
    assert collect_sorted_tuples(groups_df) == sort_rows(
        jaccard_groups(docs, width, percent)
    )


def test_deduplication_keeps_min_id_per_group_with_inclusive_threshold(spark):
    words_a, words_b = words(1, 24), words(2, 24)
    unique_docs = [
        (1, " ".join(words_a)),
        (3, " ".join(words_b)),
        (4, " ".join(words_b[:19])),
        (1, "another text with the same id"),
        (None, "a text without an id"),
        (5, None),
        (6, ""),
    ]
    duplicate_docs = [
        (2, " ".join(words_a[:20])),
        unique_docs[0],
        (None, " ".join(words_b).upper()),
    ]
    deduplicated_df = drop_near_duplicates(
        documents(spark, duplicate_docs + unique_docs)
    )
    assert collect_sorted_tuples(deduplicated_df) == collect_sorted_tuples(
        documents(spark, unique_docs)
    )


def test_does_not_broadcast_tables_that_scale_with_corpus(spark, monkeypatch, capsys):
    def explain_and_materialize(df):
        df.explain()
        return materialize(df)

    for module in (components, join, tiles):
        monkeypatch.setattr(module, "materialize", explain_and_materialize)
    monkeypatch.setattr(shuffling, "BROADCAST_KEYS", 0)
    unique_docs = [(n, make_random_text(n, 100)) for n in range(3)]
    duplicate_docs = [
        unique_docs[0],
        *((n + 10, f"{text} more") for n, text in unique_docs),
    ]
    deduplicated_df = explain_and_materialize(
        drop_near_duplicates(documents(spark, duplicate_docs + unique_docs))
    )
    plans = capsys.readouterr().out
    assert "Join" in plans and "Broadcast" not in plans
    assert collect_sorted_tuples(deduplicated_df) == collect_sorted_tuples(
        documents(spark, unique_docs)
    )


def test_empty_input_returns_no_groups(spark):
    assert near_duplicate_groups(documents(spark, [])).count() == 0


def test_extends_prefix_while_savings_exceed_cost():
    assert choose_min_prefix_matches(np.array([1] * 15 + [3] * 85), 80) > 1
    assert (
        choose_min_prefix_matches(np.array([1] * 15 + [3] * 6 + [100_000] * 79), 80)
        == 1
    )
    assert (
        choose_min_prefix_matches(np.array([1] * 15 + [3] * 9 + [100_000] * 76), 80)
        == 4
    )


def test_connected_component_is_not_paired_with_itself(spark):
    nodes_df = spark.range(5_000, numPartitions=2).selectExpr(
        "id AS node",
        "IF(id < 3, id, 3) AS group",
        "0L AS family",
        "44L AS n_shingles",
        "sequence(1L, 9L) AS keys",
    )
    assignments_pdf = (
        tiles.Seating(slice_weight=30_000, parts=64)
        .by_keys(nodes_df, SimilarityConfig())
        .toPandas()
    )
    assert len(assignments_pdf) == 4_997 + 3 * assignments_pdf["tile"].nunique()
    assert assignments_pdf["part"].value_counts().max() < 150


def test_labels_connected_components_spanning_multiple_tasks(spark, monkeypatch):
    monkeypatch.setattr(components, "LINKS_PER_TASK", 250)
    chain_edges = [(n, n + 1) for n in range(400)]
    star_edges = [(1_000, n) for n in range(1_001, 1_300)]
    edges_df = spark.createDataFrame(
        [*chain_edges, *star_edges, (-1, -2), (-2, -1)], "a bigint, b bigint"
    )
    labels_pdf = label_components(edges_df.coalesce(2)).toPandas()
    groups = sorted(sorted(nodes) for _, nodes in labels_pdf.groupby("group")["node"])
    assert groups == [[-2, -1], list(range(401)), list(range(1_000, 1_300))]
