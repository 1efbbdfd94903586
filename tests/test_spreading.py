"""Test that partition sizes stay bounded as the input grows, without changing results."""

import re

import pytest
from pyspark.sql import functions as F

from airtally.operators import spreading
from airtally.operators.timeline import aggregate_by_station_hour
from airtally.plans.catalog import QUERIES
from airtally.session import configured
from airtally.sources.folders import materialize
from airtally.sources.tables import SCHEMAS
from tests.building import (
    make_timestamp,
    make_measurement,
    make_revision,
    write_data_folder,
)
from tests.comparing import assert_same_rows, run_sql
from tests.test_queries import STATEMENTS

ROWS_PER_TASK = 100


@pytest.fixture(autouse=True)
def small_tasks(monkeypatch):
    monkeypatch.setattr(spreading, "ROWS_PER_TASK", ROWS_PER_TASK)


@pytest.fixture(scope="module")
def network(tmp_path_factory):
    """Write synthetic data around 2019-01-01 with gaps, duplicates, resends and fault labels."""
    records = [
        make_measurement(
            station,
            8_700 + step * 0.75,
            pm10=20.0 + step % 150,
            pm2_5=9.0 + station + step % 7,
        )
        for station in range(5)
        for step in range(200)
        if step % 17 > station
    ]
    resent_records = [
        {**record, "pm10": 900.0, "received_at": make_timestamp(8_800)}
        for record in records[::9]
    ]
    labels = [
        {**record, "label_id": i, "item": ("PM10", "CO")[i % 2], "faulty": i % 3 == 0}
        for i, record in enumerate(
            [*records[::7], *records[::21], make_measurement(9, 0)]
        )
    ]
    tables = dict.fromkeys(SCHEMAS.keys() - {"thresholds"}, ()) | {
        "measurements": [
            *records,
            *records[::5],
            *resent_records,
            make_measurement(None, 0),
            make_measurement(1, None),
        ],
        "measurement_revisions": [
            make_revision(1, 9_000, "delete", 0, 8_703),
            make_revision(2, 9_000, "upsert", 1, 8_703, co=1.0),
        ],
        "fault_labels": labels,
    }
    return write_data_folder(tmp_path_factory.mktemp("network"), **tables)


@pytest.fixture
def run(spark, network, monkeypatch, capsys):
    """Provide a query runner that returns the physical plans of every write and of the result.

    The result is also checked against the query's reference SQL, if it has any.
    """
    dataframe_cls = type(spark.range(0))
    get_writer = dataframe_cls.write.fget

    def explain_and_write(df):
        df.explain()
        return get_writer(df)

    def run_and_capture_plans(name):
        monkeypatch.setattr(dataframe_cls, "write", property(explain_and_write))
        result_df = QUERIES[name](spark, network)
        result_df.explain()
        if name in STATEMENTS:
            assert_same_rows(result_df.toArrow(), run_sql(STATEMENTS[name], network))
        return capsys.readouterr().out

    return run_and_capture_plans


def assert_shuffles_sized_by_row_count(plans, key, shuffles=1):
    """Assert the number of shuffles on `key` and that their partition counts fit the row count."""
    exchanges = re.findall(
        rf"Exchange hashpartitioning\(.*\b{key}#.* (\d+)\), (\w+)", plans
    )
    assert [origin for _, origin in exchanges] == ["REPARTITION_BY_NUM"] * shuffles
    assert all(
        int(num_partitions) * ROWS_PER_TASK > 800 for num_partitions, _ in exchanges
    )


@pytest.mark.parametrize(
    ("count", "key"), [(1_000, "id"), (4_000, "id"), (4_000, "id % 2 * id")]
)
def test_partitions_stay_small_with_more_rows_or_skewed_key(spark, count, key):
    df = spark.range(count, numPartitions=count // 100).selectExpr(f"{key} AS key")
    partition_sizes = (
        spreading.repartition_skew_aware(df, "key")
        .groupBy(F.spark_partition_id())
        .count()
        .toPandas()
    )
    assert partition_sizes["count"].sum() == count
    assert partition_sizes["count"].max() < 4 * ROWS_PER_TASK


def test_per_group_size_estimates_sum_to_overall_estimate(spark):
    df = spark.range(900).selectExpr("id % 3 AS part", "IF(id < 600, id, NULL) AS key")
    total_size = spreading.sum_sizes(spreading.estimate_sizes_by(df, "part", "key"))
    assert (
        total_size
        == spreading.estimate_size(df, "part", "key")
        == spreading.Size(900, 100)
    )


@pytest.mark.parametrize(("key", "is_hot"), [("id", False), ("id % 2 * id", True)])
def test_only_hot_keys_are_salted_with_loose_size_bound(spark, capsys, key, is_hot):
    df = spark.range(1_000).selectExpr(f"{key} AS key")
    spreading.repartition_skew_aware(
        df, "key", at_most=spreading.Size(1_000, 1_000)
    ).explain()
    assert ("input_split" in capsys.readouterr().out) == is_hot


def test_timestamp_report_sizes_shuffle_by_row_count(run):
    assert_shuffles_sized_by_row_count(run("station_timestamp_report"), "measured_at")


def test_yearbook_sizes_shuffles_by_row_count(run):
    plans = run("publish_ratified_yearbook")
    assert_shuffles_sized_by_row_count(plans, "measured_at")
    assert_shuffles_sized_by_row_count(plans, "hour")


def test_duplicate_records_do_not_count_as_skew_after_deduplication(spark):
    df = spark.range(900).selectExpr(
        "IF(id < 50, 1, 2) AS key", "least(id, 50) AS time"
    )
    sizes = spreading.estimate_raw_and_distinct_sizes(df, ["key"], "time")
    assert sizes == (spreading.Size(900, 850), spreading.Size(900, 50))


def test_yearbook_estimates_sizes_in_one_pass(spark, run, monkeypatch):
    dataframe_cls = type(spark.range(0))
    sampled_columns = []
    original_sample = dataframe_cls.sample

    def sample_spy(df, *args, **kwargs):
        sampled_columns.append(df.columns)
        return original_sample(df, *args, **kwargs)

    monkeypatch.setattr(dataframe_cls, "sample", sample_spy)
    run("publish_ratified_yearbook")
    assert sampled_columns == [["station", "hour", "measured_at"]]


def test_yearbook_prunes_partitions_when_listing_rejected_readings(run):
    plans = run("publish_ratified_yearbook")
    partition_filters = re.findall(r"PartitionFilters: \[([^]]*= 2018[^]]*)]", plans)
    assert [
        re.findall(r", (NOT )?is_copy", predicate) for predicate in partition_filters
    ] == [["NOT "], [""]]


def test_restatement_audit_sizes_shuffle_by_row_count(run):
    assert_shuffles_sized_by_row_count(run("restatement_audit"), "measured_at")


def test_stream_shuffles_records_only_to_deduplicate_and_aggregate(run):
    plans = run("stream_deduplicated_hourly_means")
    assert "REBALANCE" not in plans
    merge_input_plan = plans.rpartition("Exchange hashpartitioning(station")[2]
    assert "LeftSemi" in merge_input_plan


def test_stream_finds_overlapping_hours_without_scanning_totals(spark, run):
    with configured(spark, {"spark.sql.maxMetadataStringLength": "9999"}):
        plans = run("stream_deduplicated_hourly_means")
    (scan,) = re.findall(r"FileScan parquet \[hour#\d+,batch#.*", plans)
    assert "/totals" not in scan


def test_keep_latest_delivery_sizes_shuffle_by_row_count(run):
    assert_shuffles_sized_by_row_count(run("keep_latest_delivery"), "measured_at")


def test_gap_filling_sizes_shuffles_by_row_count(run):
    plans = run("fill_short_gaps")
    assert_shuffles_sized_by_row_count(plans, "hour")
    assert_shuffles_sized_by_row_count(plans, "block")


def test_imputation_uses_small_partitions_without_changing_results(
    spark, network, run, monkeypatch
):
    assert_shuffles_sized_by_row_count(run("impute_pm2_5"), "station")
    small_partition_result = QUERIES["impute_pm2_5"](spark, network).toArrow()
    monkeypatch.setattr(spreading, "ROWS_PER_TASK", 10**9)
    assert_same_rows(
        small_partition_result, QUERIES["impute_pm2_5"](spark, network).toArrow()
    )


def test_hourly_aggregation_scans_large_input_in_small_splits(spark):
    row_count = 208 * ROWS_PER_TASK
    records_df = spark.range(row_count, numPartitions=8).select(
        F.col("id").alias("station"),
        F.expr("TIMESTAMP_NTZ '2018-01-01' AS measured_at"),
    )
    materialized_df = materialize(records_df, maxRecordsPerFile=ROWS_PER_TASK)
    original_conf = spark.conf.getAll
    hourly_df = aggregate_by_station_hour(
        materialized_df.withColumn("split", F.spark_partition_id()),
        F.max("split").alias("split"),
    )
    split_sizes = hourly_df.groupBy("split").count().toPandas()
    assert split_sizes["count"].sum() == row_count
    assert split_sizes["count"].max() < 4 * ROWS_PER_TASK
    assert spark.conf.getAll == original_conf


def test_small_splits_do_not_change_imputation_write_count_or_results(
    spark, network, run, monkeypatch
):
    plan_count = run("impute_pm2_5").count("Physical Plan")
    monkeypatch.setattr(spreading, "UNBUFFERED_TASKS", 2)
    assert run("impute_pm2_5").count("Physical Plan") == plan_count
    small_split_result = QUERIES["impute_pm2_5"](spark, network).toArrow()
    monkeypatch.setattr(spreading, "ROWS_PER_TASK", 10**9)
    assert_same_rows(
        small_split_result, QUERIES["impute_pm2_5"](spark, network).toArrow()
    )


@pytest.mark.parametrize(
    "name", ["fill_short_gaps", "reporting_gaps", "level_transitions"]
)
def test_hourly_series_are_correct_with_small_splits(run, monkeypatch, name):
    monkeypatch.setattr(spreading, "UNBUFFERED_TASKS", 2)
    assert_shuffles_sized_by_row_count(run(name), "hour")


def test_time_weighted_shares_find_adjacent_readings_in_one_sized_shuffle(run):
    plans = run("time_weighted_level_shares")
    assert_shuffles_sized_by_row_count(plans, "block")
    assert_shuffles_sized_by_row_count(plans, "measured_at", shuffles=0)
