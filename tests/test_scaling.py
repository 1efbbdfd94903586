"""Test physical plan structure and check that results do not depend on the plan chosen."""

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pytest import approx

from airtally.operators import joins
from airtally.operators.charts import share_wedges
from airtally.operators.correlation import station_wind_sensitivity
from airtally.operators.grading import grade_and_mask
from airtally.operators.shares import level_shares
from airtally.plans.catalog import QUERIES
from airtally.session import configured
from tests.building import SCALE, make_wind_record, make_df, make_measurement, rows
from tests.comparing import assert_same_rows, run_sql
from tests.test_queries import STATEMENTS


def get_final_plan(df, capsys):
    df.collect()
    df.explain()
    return capsys.readouterr().out.partition("== Initial Plan ==")[0]


@pytest.mark.parametrize(
    "name",
    [
        "annual_percentiles",
        "lagged_wind_correlation",
        "level_shares",
        "pollutant_correlation_matrix",
        "profile_measurements",
        "single_year_reports",
        "stuck_sensor_runs",
        "wind_speed_correlation",
    ],
)
def test_plan_has_single_pruned_measurement_scan_and_no_python_udfs(
    spark, tiny_dir, capsys, name
):
    plan = get_final_plan(QUERIES[name](spark, tiny_dir), capsys)
    (scanned_cols,) = re.findall(r"FileScan parquet \[([^]]*pm10[^]]*)]", plan)
    assert "address" not in scanned_cols
    assert not re.search("Python|Pandas|Cartesian|NestedLoop", plan)


def test_year_filter_is_pushed_down_to_scan(spark, tiny_dir, capsys):
    with configured(spark, {"spark.sql.maxMetadataStringLength": "9999"}):
        plan = get_final_plan(QUERIES["single_year_reports"](spark, tiny_dir), capsys)
    assert re.search(
        r"PushedFilters: \[.*GreaterThanOrEqual\(measured_at.*LessThan\(", plan
    )


def test_lagged_correlation_aggregates_measurements_before_shuffle(
    spark, tiny_dir, capsys, monkeypatch
):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 0)
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = get_final_plan(
            QUERIES["lagged_wind_correlation"](spark, tiny_dir), capsys
        )
    post_scan_plan = re.split(r"FileScan parquet \[[^]]*pm10", plan)[0]
    assert "partial_count" in post_scan_plan.rpartition("Exchange")[2]


def test_short_intraday_runs_are_filtered_before_cross_day_shuffle(
    spark, tiny_dir, capsys
):
    plan = get_final_plan(QUERIES["stuck_sensor_runs"](spark, tiny_dir), capsys)
    _, pre_shuffle_plan = re.split(r"Exchange hashpartitioning\(.*\balone#", plan)
    assert re.search(
        r"Filter \(at_edge#\d+ OR .* >= INTERVAL '0 08:00:00'", pre_shuffle_plan
    )


def test_quantile_sketches_merge_in_two_stages(spark, tiny_dir, capsys):
    plan = get_final_plan(QUERIES["approx_reading_quantiles"](spark, tiny_dir), capsys)
    final_stage_keys, first_stage_keys = re.findall(
        r"Exchange hashpartitioning\((.*?)\)", plan
    )
    assert "merge_group" in first_stage_keys and "merge_group" not in final_stage_keys


def test_skew_join_splits_hot_key_when_lookup_is_too_large_to_broadcast(
    spark, capsys, monkeypatch
):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 10)
    fact_df = spark.range(90_000, numPartitions=9).selectExpr(
        "IF(id % 3 = 0, 0, id) AS key", "id"
    )
    lookup_df = spark.range(500).toDF("key").groupBy("key").count()
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "64",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    with configured(spark, skew_join_conf):
        assert "skew=true" in get_final_plan(
            fact_df.join(joins.prepare_lookup_table(lookup_df), "key"), capsys
        )


@pytest.mark.parametrize(
    "name",
    ["attach_latest_wind", "district_means", "merge_revisions", "neighbour_agreement"],
)
def test_results_are_unchanged_without_broadcast_joins(
    spark, awkward_dir, monkeypatch, name
):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 0)
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        result = QUERIES[name](spark, awkward_dir).toArrow()
    assert_same_rows(result, run_sql(STATEMENTS[name], awkward_dir))


def test_wind_regression_is_numerically_stable_with_many_duplicates(spark, graded):
    unique_df = graded(
        [make_measurement(1, 1, co=40.2), make_measurement(1, 2, co=40.3)]
    )
    duplicates_df = graded([make_measurement(1, 0, co=40.1)]).selectExpr(
        "*", "explode(sequence(1, 2000000))"
    )
    wind_df = make_df(
        spark, "wind", [make_wind_record(hour, 100 + hour) for hour in range(3)]
    )
    fit = station_wind_sensitivity(
        duplicates_df.drop("col").union(unique_df), wind_df
    ).first()
    assert (fit.slope, fit.intercept, fit.corr) == approx((0.1, 30.1, 1), rel=1e-7)


@settings(max_examples=5, deadline=None)
@given(
    st.lists(st.tuples(st.integers(0, 4), st.floats() | st.floats(0, 700)), min_size=40)
)
def test_grading_and_share_invariants_hold_for_arbitrary_readings(spark, readings):
    records = [make_measurement(station, 0, pm10=value) for station, value in readings]
    raw_df = make_df(spark, "measurements", records).selectExpr(
        "*", "array(pm10) AS raw"
    )
    graded_df = grade_and_mask(raw_df.repartition(3), SCALE)

    levels = [level for _, level in rows(graded_df, "raw", "pm10_quality")]
    assert len(levels) == len(readings)
    non_null_levels = [level for level in levels if level is not None]
    assert non_null_levels == sorted(non_null_levels)

    end_angles_df = (
        share_wedges(level_shares(graded_df)).groupBy("station").max("end_deg")
    )
    assert all(end_angle == approx(360) for _, end_angle in end_angles_df.collect())
