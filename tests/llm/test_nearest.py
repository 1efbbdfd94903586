import numpy as np
import pytest

from airtally.llm import nearest
from airtally.llm.cross_polytope import (
    CrossPolytopeLSH,
    HashTables,
    best_affinity,
    hadamard_transform,
)
from airtally.llm.nearest import VectorIndex
from tests.llm.building import table, collect_sorted_tuples


def test_fast_transform_matches_hadamard_matrix():
    matrix = np.ones((1, 1))
    for _ in range(4):
        matrix = np.block([[matrix, matrix], [matrix, -matrix]])
    np.testing.assert_allclose(hadamard_transform(np.eye(16)), matrix / 4)


def test_probe_returns_exactly_rows_meeting_affinity_threshold_and_prunes_most():
    vectors = np.random.default_rng(0).normal(size=(3_000, 100))
    vectors[1] = 3 * vectors[0] + 0.3 * vectors[1]
    lsh = CrossPolytopeLSH(100, tables=8, seed=0)
    buckets = lsh.buckets(vectors)
    query = next(lsh.coordinates(vectors))[0]
    candidates = HashTables(buckets).probe(query, 4.0)
    assert (
        candidates.tolist()
        == np.flatnonzero(best_affinity(query, buckets) >= 4.0).tolist()
    )
    assert candidates[:2].tolist() == [0, 1] and len(candidates) < 150


def test_recall_across_shards_with_varying_norms_and_duplicate_vectors(
    spark, monkeypatch
):
    monkeypatch.setattr(nearest, "SHARD_COMPONENTS", 24_000)
    monkeypatch.setattr(nearest, "BLOCK_COMPONENTS", 4_000)
    rng = np.random.default_rng(1)
    vectors = (rng.normal(size=(3_000, 24)) * rng.uniform(0.5, 2, (3_000, 1))).astype(
        "f4"
    )
    vectors[2_000:] = 3 * vectors[0]
    embeddings_df = table(spark, "embeddings", enumerate(vectors.tolist()))
    index = VectorIndex.build(embeddings_df)
    queries_df = embeddings_df.where("vec_id % 10 = 0")
    result_df = index.search(queries_df, 10, tuning_queries=60)
    result_pdf, hits = result_df.toPandas(), 0
    assert len(result_pdf) == 300 * 10
    for query_id, neighbors in result_pdf.sort_values("rank").groupby("query_id"):
        scores = (vectors.astype(float) * vectors[query_id]).sum(axis=1)
        assert neighbors["score"].tolist() == scores[neighbors["vec_id"]].tolist()
        assert list(zip(-neighbors["score"], neighbors["vec_id"])) == sorted(
            zip(-neighbors["score"], neighbors["vec_id"])
        )
        scores[query_id] = -np.inf
        expected_ids = np.argsort(-scores, kind="stable")[:10].tolist()
        hits += len(set(expected_ids) & set(neighbors["vec_id"]))
        assert query_id < 2_000 or neighbors["vec_id"].tolist() == expected_ids
    assert index.measure_recall(queries_df, result_df, 10) == pytest.approx(
        hits / 3_000
    )
    assert hits / 3_000 >= 0.9


def test_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [float("nan"), 1.0],
        [float("-inf"), 1.0],
    ]
    valid_rows = [
        (1, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (2, [-2.0, 1.0]),
        (3, [0.5]),
        (4, [0.5, 0.0, 9.0]),
    ]
    embeddings_df = table(
        spark,
        "embeddings",
        [*valid_rows, *enumerate(invalid_vectors, 10), (None, [1.0, 1.0])],
    )
    result_df = VectorIndex.build(embeddings_df).search(
        embeddings_df.where("vec_id = 1 OR vec_id >= 10"), 20
    )
    assert collect_sorted_tuples(result_df) == [
        (1, 1, 3, 0.5),
        (1, 2, 4, 0.5),
        (1, 3, 2, -2.0),
    ]


def test_empty_input_returns_no_rows(spark):
    embeddings_df = table(spark, "embeddings", [])
    assert VectorIndex.build(embeddings_df).search(embeddings_df, 5).count() == 0


@pytest.mark.parametrize("size", [1e-30, 1.0, 1e30])
def test_ranking_is_exact_for_vectors_indistinguishable_in_float32(size):
    rng = np.random.default_rng(2)
    vectors = size * (rng.normal(size=48) + 1e-7 * rng.normal(size=(500, 48)))
    query = size * rng.normal(size=48)
    ids = np.arange(500)
    top_k_indices, _ = nearest._Scorer(ids, vectors).best(ids, query, 20)
    assert (
        top_k_indices.tolist()
        == np.argsort(-(vectors * query).sum(axis=1))[:20].tolist()
    )
