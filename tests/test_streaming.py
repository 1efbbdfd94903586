"""Test how the streaming jobs handle late data, restarts and replayed batches."""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from shutil import copytree, ignore_patterns
from time import sleep

import pytest
from pyspark.errors import StreamingQueryException

from airtally.operators.grading import grade_and_mask
from airtally.plans.backfills import stream_bad_air_alerts
from airtally.plans.backfills_sql import STREAM_BAD_AIR_ALERTS
from airtally.sources import folders
from airtally.sources.tables import read_table_stream
from airtally.streaming.alerts import BadAirAlerts
from airtally.streaming.boards import LevelShareView, NetworkMeanView, StationStatusView
from airtally.streaming.hourly import HourlyMeans
from airtally.streaming.ingest import GradedFileIngestJob
from airtally.streaming.replay import Replay
from airtally.streaming.wind_pairs import WindJoinJob
from tests.building import (
    SCALE,
    make_timestamp,
    make_wind_record,
    fingerprint,
    make_df,
    make_measurement,
    rows,
    write_lines,
)
from tests.comparing import assert_same_rows, run_sql
from tests.example_files import MEASUREMENTS


class LandingDirectory:
    """A streaming source directory that tests append Parquet files to."""

    def __init__(self, spark, root, table):
        (root / table).mkdir()
        self.spark = spark
        self.table = table
        self.folder = str(root / table)
        self.stream = read_table_stream(spark, self.folder, table)

    def deliver(self, *records):
        make_df(self.spark, self.table, records).coalesce(1).write.mode(
            "append"
        ).parquet(self.folder)


@pytest.fixture
def landing(spark, tmp_path):
    return LandingDirectory(spark, tmp_path, "measurements")


@pytest.fixture
def stream(landing):
    return grade_and_mask(landing.stream, SCALE)


@pytest.fixture
def job_folder(tmp_path):
    return str(tmp_path / "job")


def run(job, *inputs):
    query = job.start(*inputs)
    query.awaitTermination()
    return query


def crash_and_restart(job, *inputs):
    """Fail a job between publishing a batch and Spark's checkpoint commit, then restart it."""
    original_publish = folders.publish

    def publish_and_fail(spark, staged, target):
        original_publish(spark, staged, target)
        raise InterruptedError(f"stopped after {target}")

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(folders, "publish", publish_and_fail)
        with pytest.raises(StreamingQueryException, match="stopped after"):
            run(job, *inputs)
    return run(job, *inputs)


def test_new_readings_update_all_level_shares_for_station(
    spark, landing, stream, job_folder
):
    view = LevelShareView(spark, job_folder)
    landing.deliver(
        make_measurement(1, 0, pm10=10.0), make_measurement(2, None, pm10=10.0)
    )
    run(view, stream)
    assert rows(view.read(), "station", "percentage") == [(1, 1), (2, 1)]

    landing.deliver(*[make_measurement(1, -9000, pm10=50.0)] * 3)
    crash_and_restart(view, stream)
    landing.deliver(make_measurement(1, 1, pm10=50.0))
    run(view, stream)
    shares = rows(view.read(), "station", "level", "readings", "percentage")
    assert shares == [(1, 0, 1, 0.2), (1, 1, 4, 0.8), (2, 0, 1, 1)]


def test_station_status_ignores_late_and_invalid_readings(
    spark, landing, stream, job_folder
):
    view = StationStatusView(spark, job_folder, interval="100 milliseconds")
    query = view.start(stream)
    try:
        landing.deliver(make_measurement(1, 5, pm10=90.0, co=1.0))
        query.processAllAvailable()
        landing.deliver(
            make_measurement(1, 4, pm10=1.0, received_at=make_timestamp(9)),
            make_measurement(1, 6, pm10=999.0, co=3.0),
        )
        query.processAllAvailable()
    finally:
        query.stop()
    assert rows(view.read()) == [
        ("CO", 1, make_timestamp(6), 3, 1),
        ("PM10", 1, make_timestamp(5), 90, 2),
    ]


def test_very_late_reading_updates_all_four_sliding_windows(
    spark, landing, stream, job_folder
):
    view = NetworkMeanView(spark, job_folder)
    for records in (
        [make_measurement(1, 0, co=1.0), make_measurement(1, 9000)],
        [make_measurement(None, 6, co=9.0)],
    ):
        landing.deliver(*records)
        run(view, stream)
    assert rows(view.read(), "period_start", "mean", "bad_share") == [
        (make_timestamp(-18), 1, 0),
        *[(make_timestamp(hour), 5, 0.5) for hour in (-12, -6, 0)],
        (make_timestamp(6), 9, 1),
    ]


def test_late_exceedances_extend_and_merge_alerts(spark, landing, stream, job_folder):
    job = BadAirAlerts(spark, job_folder)
    landing.deliver(
        *(make_measurement(1, hour, pm10=200.0) for hour in (0, 6, 9, 12.01))
    )
    run(job, stream)
    assert rows(job.read(), "first_at") == [
        (make_timestamp(0),),
        (make_timestamp(6),),
        (make_timestamp(12.01),),
    ]

    landing.deliver(*(make_measurement(1, hour, pm10=300.0) for hour in (-1, 3, 7)))
    landing.deliver(make_measurement(1, 11, pm10=600.0))
    crash_and_restart(job, stream)
    assert rows(job.read(), "first_at", "last_at", "readings", "peak") == [
        (make_timestamp(-1), make_timestamp(9), 6, 300),
        (make_timestamp(12.01), make_timestamp(12.01), 1, 200),
    ]


def test_hourly_means_deduplicate_regardless_of_file_order(spark, landing, job_folder):
    job = HourlyMeans(spark, job_folder)
    future_dated_record = make_measurement(
        2, 50_000, co=7.0, received_at=make_timestamp(0)
    )
    landing.deliver(
        make_measurement(1, 0.9, co=1.0, o3=0.0),
        future_dated_record,
        make_measurement(3, 72),
    )
    run(job, landing.stream, SCALE)

    landing.deliver(
        make_measurement(
            1,
            0.9,
            co=1.0,
            o3=-0.0,
            address="repeated",
            received_at=make_timestamp(72.5),
        ),
        make_measurement(
            1, 0.9, co=3.0, address="changed", received_at=make_timestamp(72.9)
        ),
        make_measurement(
            1, 0.9, co=9.0, address="too late", received_at=make_timestamp(72.91)
        ),
    )
    crash_and_restart(job, landing.stream, SCALE)

    for arrival_hour in (1000, 1001):
        landing.deliver(
            {**future_dated_record, "received_at": make_timestamp(arrival_hour)}
        )
        run(job, landing.stream, SCALE)
    landing.deliver(make_measurement(4, 1, co=5.0), make_measurement(1, 0.9, co=3.0))
    run(job, landing.stream, SCALE)
    means = rows(job.read(), "station", "records", "co_mean")
    assert means == [(1, 2, 2), (2, 1, 7), (3, 1, None), (4, 1, 5)]
    assert rows(job.too_late(), "address") == [("too late",)]


def test_hourly_means_scan_each_batch_exactly_three_times(spark, landing, job_folder):
    records = [
        make_measurement(station, hour, co=1.0)
        for station in range(10)
        for hour in range(10)
    ]
    landing.deliver(*records)
    query = run(HourlyMeans(spark, job_folder), landing.stream, SCALE)
    assert sum(progress.numInputRows for progress in query.recentProgress) == 3 * len(
        records
    )


def test_hourly_means_handle_edge_case_records_and_no_op_batches(
    spark, landing, job_folder
):
    job = HourlyMeans(spark, job_folder)
    edge_case_records = [
        make_measurement(1, "1969-12-31 23:30", co=value)
        for value in (None, float("nan"), -1.0, 2.0)
    ]
    invalid_key_records = [
        make_measurement(None, 0),
        make_measurement(-1, 0),
        make_measurement(1, None),
    ]
    late_records = [
        make_measurement(2, 0, received_at=received_at)
        for received_at in (None, make_timestamp(73), make_timestamp(73))
    ]
    for records in (
        invalid_key_records,
        late_records,
        edge_case_records * 2,
        edge_case_records,
    ):
        landing.deliver(*records)
        run(job, landing.stream, SCALE)
    means = rows(job.read(), "station", "hour_start", "records", "co_mean")
    assert means == [(1, make_timestamp("1969-12-31 23:00"), 4, 2)]
    assert rows(job.too_late(), "received_at") == [
        (None,),
        (make_timestamp(73),),
        (make_timestamp(73),),
    ]


def test_hourly_means_merge_with_batch_missing_hour_index(spark, landing, tmp_path):
    job, legacy_job = (
        HourlyMeans(spark, f"{tmp_path}/{name}") for name in ("job", "older")
    )
    landing.deliver(make_measurement(1, 0, co=1.0), make_measurement(1, 1, co=5.0))
    run(job, landing.stream, SCALE)
    copytree(job.folder, legacy_job.folder, ignore=ignore_patterns("hours"))

    landing.deliver(make_measurement(1, 0, co=3.0))
    run(legacy_job, landing.stream, SCALE)
    assert rows(legacy_job.read(), "hour_start", "records", "co_mean") == [
        (make_timestamp(0), 2, 2),
        (make_timestamp(1), 1, 5),
    ]


def corrupt_history_before(day, folder):
    """Corrupt the history files for days before `day` so that any attempt to read them fails."""
    cutoff_epoch_day = (make_timestamp(24 * day) - make_timestamp("1970-01-01")).days
    files = Path(folder).glob("*/*_to_*/*/*.parquet")
    old_files = [
        file
        for file in files
        if int(file.parts[-3].partition("_")[0]) < cutoff_epoch_day
    ]
    for file in old_files:
        file.write_bytes(b"spoilt")
    return old_files


def test_batch_does_not_read_or_rewrite_unaffected_days(spark, landing, tmp_path):
    wind_landing = LandingDirectory(spark, tmp_path, "wind")
    wind_landing.deliver(*(make_wind_record(24 * day, day) for day in range(10)))
    daily_df = make_df(
        spark,
        "measurements",
        [make_measurement(day, 24 * day, co=1.0) for day in range(22)],
    )
    daily_df.coalesce(1).write.option("maxRecordsPerFile", 1).mode("append").parquet(
        landing.folder
    )
    daily_stream = read_table_stream(
        spark, landing.folder, "measurements", maxFilesPerTrigger=1
    )
    means_job = HourlyMeans(spark, f"{tmp_path}/means")
    join_job = WindJoinJob(spark, f"{tmp_path}/pairs")

    def run_both_jobs():
        queries = means_job.start(daily_stream, SCALE), join_job.start(
            grade_and_mask(daily_stream, SCALE), wind_landing.stream
        )
        for query in queries:
            query.awaitTermination()

    run_both_jobs()
    assert [
        len(corrupt_history_before(15, job.folder)) for job in (means_job, join_job)
    ] == [15, 15 + 10]
    fingerprints_before = {
        file: value
        for file, value in fingerprint(tmp_path).items()
        if file.suffix == ".parquet"
    }
    landing.deliver(
        make_measurement(21, 24 * 21, co=1.0), make_measurement(21, 24 * 21, co=3.0)
    )
    wind_landing.deliver(make_wind_record(24 * 15, 15), make_wind_record(-24 * 900, 0))
    run_both_jobs()
    assert fingerprints_before.items() <= fingerprint(tmp_path).items()
    assert rows(means_job.read(), "records", "co_mean") == [(1, 1)] * 21 + [(2, 2)]
    assert rows(join_job.read(), "station", "average_wind_speed") == [
        (n, n) for n in (*range(10), 15)
    ]


def test_wind_join_emits_each_match_once_regardless_of_arrival_order(
    spark, landing, stream, tmp_path, job_folder
):
    job = WindJoinJob(spark, job_folder)
    wind_landing = LandingDirectory(spark, tmp_path, "wind")
    landing.deliver(make_measurement(1, 0), make_measurement(2, 1))
    wind_landing.deliver(
        make_wind_record(1, 10),
        make_wind_record(9000, 20),
        make_wind_record(0, 99, period="D"),
    )
    run(job, stream, wind_landing.stream)

    landing.deliver(make_measurement(3, 1))
    wind_landing.deliver(make_wind_record(0, 30), make_wind_record(1, 10))
    crash_and_restart(job, stream, wind_landing.stream)

    landing.deliver(make_measurement(4, 9000))
    run(job, stream, wind_landing.stream)
    joined_rows = rows(job.read(), "station", "average_wind_speed")
    assert joined_rows == [(1, 30), (2, 10), (2, 10), (3, 10), (3, 10), (4, 20)]


def test_interrupted_backfill_resumes_in_same_output_directory(
    spark, tiny_dir, job_folder, stop_before
):
    stop_before("alerts/0000000001")
    with pytest.raises(StreamingQueryException, match="stopped before"):
        stream_bad_air_alerts(spark, tiny_dir, job_folder)
    alerts_df = stream_bad_air_alerts(spark, tiny_dir, job_folder)
    assert_same_rows(alerts_df, run_sql(STREAM_BAD_AIR_ALERTS, tiny_dir))


def test_concurrent_replays_preserve_writer_config(spark, tmp_path, monkeypatch):
    records_df = make_df(
        spark, "measurements", [make_measurement(1, hour) for hour in (0, 24, 1, 25)]
    )
    original_write = type(records_df.write).parquet
    observed_settings = []

    def slow_write(writer, path):
        sleep(1 if "/quick/" in path else 4)
        observed_settings.append(
            spark.conf.get("spark.sql.maxConcurrentOutputFileWriters")
        )
        original_write(writer, path)

    monkeypatch.setattr(type(records_df.write), "parquet", slow_write)
    output_dirs = [f"{tmp_path}/quick", f"{tmp_path}/slow"]
    with ThreadPoolExecutor(2) as pool:
        list(
            pool.map(
                lambda output_dir: Replay(records_df, "measured_at", output_dir),
                output_dirs,
            )
        )
    assert observed_settings == ["8", "8"]
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == "0"


def test_ingest_grades_files_once_and_quarantines_malformed_lines(
    spark, tmp_path, job_folder
):
    job = GradedFileIngestJob(spark, job_folder)
    input_dir = tmp_path / "files"
    # The malformed lines are synthetic test data.
    write_lines(
        input_dir / "first.csv", *MEASUREMENTS[:2], "", "2017-01-01", "," * 300_000
    )
    run(job, str(input_dir), SCALE)
    write_lines(input_dir / "second.csv", "", MEASUREMENTS[-1] + ",extra" * 300_000)
    for number in range(40):
        write_lines(input_dir / f"bare-{number}.csv", MEASUREMENTS[1])
    crash_and_restart(job, str(input_dir), SCALE)
    run(job, str(input_dir), SCALE)
    assert rows(job.read(), "station", "pm10", "pm10_quality") == [
        (101, 10, 0),
        (103, None, 4),
    ]
    assert rows(job.quarantine(), "file_name", "reason") == [
        ("first.csv", "bad_time"),
        ("first.csv", "empty"),
        ("first.csv", "too_few_fields"),
    ]
