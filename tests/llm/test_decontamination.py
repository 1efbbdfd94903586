import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from airtally.llm import decontamination
from airtally.llm.arrays import lengths_to_offsets
from airtally.llm.decontamination import (
    contamination_report,
    drop_contaminated,
    find_leaks,
)
from airtally.llm.edit_search import PieceIndex, find_best_match
from airtally.llm.words import mix64
from tests.llm import brute_force
from tests.llm.building import (
    EDGE_CASE_TEXTS,
    documents,
    sort_rows,
    make_random_text,
    table,
    collect_sorted_tuples,
)

SYMBOLS = st.integers(1, 3)


@settings(deadline=None, max_examples=300)
@given(st.lists(SYMBOLS, min_size=1, max_size=80), st.lists(SYMBOLS, max_size=100))
def test_bit_parallel_edit_distance_matches_brute_force(pattern, text):
    assert find_best_match(pattern, text) == brute_force.find_best_fuzzy_match(
        pattern, text
    )


@settings(deadline=None, max_examples=200)
@given(
    st.lists(st.lists(SYMBOLS, min_size=1, max_size=24), max_size=4),
    st.lists(st.lists(SYMBOLS, max_size=60), max_size=4),
    st.sampled_from([2, 4, 10]),
)
def test_piece_index_finds_all_matches_within_max_edits(items, texts, words_per_edit):
    def flatten_and_hash(rows):
        return mix64(np.array(sum(rows, []), np.uint64)), lengths_to_offsets(
            [len(row) for row in rows]
        )

    max_edits = np.array([len(item) // words_per_edit for item in items], np.int64)
    all_pairs = [
        (text_index, item_index, *brute_force.find_best_fuzzy_match(item, text))
        for text_index, text in enumerate(texts)
        for item_index, item in enumerate(items)
    ]
    matches = PieceIndex(*flatten_and_hash(items), max_edits).search(
        *flatten_and_hash(texts)
    )
    assert sorted(matches) == [
        pair for pair in all_pairs if pair[2] <= max_edits[pair[1]]
    ]


# Synthetic benchmark questions.
BENCHMARK_ITEMS = [
    (1, "Which river flows through the große Stadt today?"),
    (1, "Which river flows through the große Stadt today?"),
    (None, "哪条河流经过这座城市"),
    (3, "Yes."),
    (4, None),
    (5, ""),
]
CONTAMINATED_DOCS = [
    (1, "Q: “WHICH river”, flows -- through\nthe GROSSE stadt today!"),
    (2, "so which long river flows through große stadt today and then"),
    (3, f"{make_random_text(0, 200_000)} {BENCHMARK_ITEMS[0][1]}"),
    (None, "请问哪条大河流经过这座城市呢"),
    *[(5, BENCHMARK_ITEMS[0][1])] * 2,
]
CLEAN_DOCS = [
    (1, "Yes. Another text under the same id."),
    (6, "which road runs through the große stadt tomorrow"),
    (7, "Which river flows through"),
    (8, "the große Stadt today?"),
    *enumerate(EDGE_CASE_TEXTS, 10),
]


@pytest.mark.parametrize("block_bytes", [2**20, 60])
def test_detects_edited_items_and_keeps_clean_documents(
    spark, monkeypatch, block_bytes
):
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", block_bytes)
    docs_df = documents(spark, CONTAMINATED_DOCS + CLEAN_DOCS)
    leaks_df = find_leaks(docs_df, table(spark, "benchmark", BENCHMARK_ITEMS))
    assert collect_sorted_tuples(
        leaks_df, "doc_id", "item_id", "item_words", "edits", "end_word"
    ) == [
        (1, 1, 8, 0, 9),
        (2, 1, 8, 2, 9),
        (3, 1, 8, 0, 200_008),
        (5, 1, 8, 0, 8),
        (5, 1, 8, 0, 8),
        (None, None, 10, 1, 13),
    ]
    assert collect_sorted_tuples(
        drop_contaminated(docs_df, leaks_df)
    ) == collect_sorted_tuples(documents(spark, CLEAN_DOCS))
    report = collect_sorted_tuples(
        contamination_report(docs_df, leaks_df), "doc_id", "contaminated", "n_items"
    )
    expected = [(doc_id, True, 1) for doc_id, _ in CONTAMINATED_DOCS] + [
        (doc_id, False, 0) for doc_id, _ in CLEAN_DOCS
    ]
    assert report == sort_rows(expected)


@pytest.mark.parametrize(("pairs", "items"), [([], BENCHMARK_ITEMS), (CLEAN_DOCS, [])])
def test_empty_corpus_or_benchmark_has_no_leaks(spark, pairs, items):
    assert (
        find_leaks(documents(spark, pairs), table(spark, "benchmark", items)).count()
        == 0
    )
