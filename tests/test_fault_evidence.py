"""Tests for building fault features for labelled readings without shuffling unlabelled ones."""

import re
from math import log

from pytest import approx

from airtally.models.faults import _with_context_features
from airtally.operators import joins
from airtally.sources.tables import READINGS_SCHEMA
from tests.building import make_df, rows


def test_sparse_join_prefilters_before_shuffle_without_dropping_matches(
    spark, monkeypatch, capsys
):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 10)
    monkeypatch.setattr(joins, "SIEVE_WORDS", 8)
    facts_df = spark.range(5_000).selectExpr("nullif(id % 2500, 0) AS key")
    lookup_df = spark.range(100).selectExpr("int(id * 25) AS key", "id AS number")
    joined_df = joins.join_sparse(facts_df, lookup_df, ["key"], 100)
    joined_df.explain()
    assert "LeftSemi, BuildRight" in capsys.readouterr().out
    assert rows(joined_df) == sorted([(25 * n, n) for n in range(1, 100)] * 2)


def test_context_features_span_block_boundaries_without_exploding_readings(
    spark, capsys
):
    records = [
        {"station": 1, "hour": hour, "co": float(hour)} for hour in range(80, 110)
    ]
    hourly_df = make_df(spark, f"station bigint, hour int, {READINGS_SCHEMA}", records)
    schema = "station bigint, hour int, place int, value double"
    features_df = _with_context_features(
        make_df(spark, schema, [(1, 95, 3, 99.0), (1, 96, 3, 92.0)]), hourly_df
    )
    features_df.explain()
    assert not re.search(r"Generate .*offset#", capsys.readouterr().out)
    neighbour_log_means = [
        sum(log(hour + n) for n in range(-4, 5) if n) / 8 for hour in (95, 96)
    ]
    assert rows(
        features_df, "hour", "same_before", "same_after", "co", "surrounding"
    ) == [
        (95, 0, 1, 95, approx(neighbour_log_means[0])),
        (96, 1, 0, 96, approx(neighbour_log_means[1])),
    ]
