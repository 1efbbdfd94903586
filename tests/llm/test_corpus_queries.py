"""Test the built-in queries on a full corpus against brute-force results and held-out labels."""

import zlib
from itertools import accumulate

import numpy as np
import pyarrow.parquet as pq
import pytest

from airtally.llm import queries
from airtally.llm.__main__ import main
from airtally.llm.importance import resample
from airtally.llm.tables import read_table
from tests.llm import brute_force
from tests.llm.building import sort_rows, collect_sorted_tuples


@pytest.fixture(scope="module")
def stored(small_dir):
    """Read the given columns of a Parquet table as sorted tuples."""

    def read_rows(name, *columns):
        rows = pq.read_table(
            f"{small_dir}/{name}.parquet", columns=list(columns)
        ).to_pylist()
        return sorted(tuple(row.values()) for row in rows)

    return read_rows


def checksum(token_ids: list[int]) -> int:
    return zlib.crc32(np.array(token_ids, "<u4"))


def test_warc_round_trip(spark, small_dir, stored):
    expected = brute_force.reference_warc_listing(stored("pages", "page_id", "html"))
    assert collect_sorted_tuples(
        queries.warc_round_trip(spark, small_dir).drop("file")
    ) == sort_rows(expected)


def test_nearest_embeddings(spark, small_dir, stored):
    ids, vectors = map(np.array, zip(*stored("embeddings", "vec_id", "embedding")))
    scores = vectors @ vectors.T
    np.fill_diagonal(scores, -np.inf)
    top_k_ids = ids[np.argsort(-scores, axis=1)[:, :20]]
    expected = {
        (query_id, vec_id)
        for query_id, neighbors in zip(ids, top_k_ids)
        if query_id % 20 == 0
        for vec_id in neighbors
    }
    actual = collect_sorted_tuples(
        queries.nearest_embeddings(spark, small_dir), "query_id", "vec_id"
    )
    assert len(actual) == len(expected) and len(expected & set(actual)) >= 0.9 * len(
        expected
    )


def test_quality_resampling_accuracy_on_held_out_labels(spark, small_dir):
    docs_df, labels_df = (
        read_table(spark, small_dir, name) for name in ("documents", "labels")
    )
    predictions_df = resample(docs_df, labels_df.filter("doc_id % 4 != 0")).verdicts
    held_out_rows = collect_sorted_tuples(
        predictions_df.join(labels_df.filter("doc_id % 4 = 0"), "doc_id"),
        "keep",
        "quality",
    )
    assert np.mean([keep == quality for keep, quality in held_out_rows]) > 0.97
    assert queries.quality_resampling(spark, small_dir).count() == docs_df.count()


def test_benchmark_contamination(spark, small_dir, stored):
    items = [text for (text,) in stored("benchmark", "text")]
    docs = stored("documents", "doc_id", "text")
    exact_match_ids = {
        doc_id for doc_id, text in docs if any(item in text for item in items)
    }
    report = queries.benchmark_contamination(spark, small_dir).collect()
    flagged_ids = {row.doc_id for row in report if row.contaminated}
    assert len(report) == len(docs)
    assert exact_match_ids <= flagged_ids and 0 < len(flagged_ids) < 1.2 * len(
        exact_match_ids
    )


def test_token_files_and_packing(spark, small_dir, stored):
    tokens_by_doc = {
        doc_id: brute_force.reference_token_ids(text)
        for doc_id, text in stored("documents", "doc_id", "text")
    }
    offsets = accumulate(map(len, tokens_by_doc.values()), initial=0)
    expected = [
        (doc_id, offset, len(tokens), checksum(tokens))
        for (doc_id, tokens), offset in zip(tokens_by_doc.items(), offsets)
    ]
    assert collect_sorted_tuples(
        queries.token_file_round_trip(spark, small_dir)
    ) == sort_rows(expected)

    chunks = queries.packed_pieces(spark, small_dir).collect()
    total_tokens = sum(map(len, tokens_by_doc.values()))
    assert sum(chunk.length for chunk in chunks) == total_tokens
    for chunk in chunks:
        assert chunk.ids_crc32 == checksum(
            tokens_by_doc[chunk.doc_id][chunk.start :][: chunk.length]
        )
    assert len({chunk.sequence_id for chunk in chunks}) < 1.01 * total_tokens / 2048


def test_jaccard_components(spark, small_dir, stored):
    expected = brute_force.jaccard_groups(stored("documents", "doc_id", "text"), 4, 85)
    assert collect_sorted_tuples(
        queries.jaccard_components(spark, small_dir)
    ) == sort_rows(expected)


def test_secret_spans(spark, small_dir, stored):
    actual = sorted(queries.secret_spans(spark, small_dir).collect())
    for row, (doc_id, text) in zip(
        actual, stored("documents", "doc_id", "text"), strict=True
    ):
        spans = [":".join(map(str, span)) for span in brute_force.find_rule_spans(text)]
        counts = [
            sum(kind in span for span in spans) for kind in ("assign", "access", "hex")
        ]
        assert row[:5] == (doc_id, *counts, brute_force.sha256(",".join(spans)))
        assert set(spans) <= set(row.spans.split(","))
    assert any("entropy" in row.spans for row in actual)


def test_predicted_languages(spark, small_dir, stored):
    expected_langs = dict(stored("documents", "doc_id", "lang"))
    rows = queries.predicted_languages(spark, small_dir).collect()
    assert len(rows) == len(expected_langs)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in rows
    )
    assert (
        np.mean(
            [
                row.lang_pred == expected_langs[row.doc_id]
                for row in rows
                if row.held_out
            ]
        )
        > 0.98
    )


@pytest.mark.usefixtures("spark")
def test_cli_writes_result_table_and_files(tiny_dir, tmp_path):
    main(["warc_round_trip", "--data", tiny_dir, "--output", str(tmp_path)])
    listed_files = set(pq.read_table(tmp_path / "result")["file"].to_pylist())
    assert (
        listed_files
        == {path.name for path in tmp_path.glob("files/*.warc.gz")}
        != set()
    )


def test_chat_examples_has_one_row_per_reply(spark, tiny_dir):
    replies_df = spark.read.parquet(f"{tiny_dir}/conversations.parquet").filter(
        "role = 'assistant'"
    )
    assert queries.chat_examples(spark, tiny_dir).count() == replies_df.count() > 0
