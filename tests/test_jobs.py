"""Tests for batch job outputs and recovery after interruption."""

import csv
from pathlib import Path

import pytest
from pytest import approx

from airtally.items import ITEMS
from airtally.jobs import exports
from airtally.jobs.batch_run import run_batch
from airtally.jobs.daily_means import DailyMeans
from airtally.jobs.ledger import FileLoader
from airtally.jobs.loading import validate_archive
from airtally.jobs.revisions import RevisedMeasurements
from airtally.operators.shares import level_shares
from airtally.plans.reports import weekly_report
from airtally.scale import ScaleError
from airtally.sources import folders
from airtally.sources.feeds import THRESHOLD_FEED
from tests.building import (
    make_timestamp,
    fingerprint,
    make_df,
    make_measurement,
    make_revision,
    rows,
    write_lines,
)
from tests.example_files import MEASUREMENTS, THRESHOLDS, write_example


def read_report_lines(report_dir):
    (part_file,) = Path(report_dir).glob("*.csv")
    return part_file.read_text().splitlines()


def test_level_share_export_writes_one_file_per_item_even_without_readings(
    graded, tmp_path
):
    shares_df = level_shares(
        graded([make_measurement(1, 0, pm10=5.0, latitude=-1.0, longitude=2.0)])
    )
    exports.export_level_shares(shares_df, str(tmp_path))
    for item in ITEMS:
        lines = read_report_lines(tmp_path / f"{item}_level_percentages_cleaned.csv")
        assert lines == (["1,,2.0,0,1.0"] if item == "PM10" else [])
    with pytest.raises(FileExistsError):
        exports.export_level_shares(shares_df, str(tmp_path))


def test_weekly_report_exports_means_without_overwriting(spark, tiny_dir, tmp_path):
    report_df = weekly_report(spark, tiny_dir, str(tmp_path))
    lines = read_report_lines(tmp_path / "weekly_means.csv")
    assert [len(fields) for fields in csv.reader(lines)] == [8] * report_df.count()
    with pytest.raises(FileExistsError):
        weekly_report(spark, tiny_dir, str(tmp_path))


def test_batch_job_requires_all_thresholds_and_resumes_after_interruption(
    spark, tmp_path, stop_before, monkeypatch
):
    input_files = write_example(tmp_path)
    output_dir = tmp_path / "output"
    incomplete_thresholds = write_lines(tmp_path / "incomplete.csv", *THRESHOLDS[:-1])
    with pytest.raises(ScaleError, match="PM2_5"):
        run_batch(
            spark,
            **{**input_files, "thresholds": incomplete_thresholds},
            output=str(output_dir),
        )
    assert not list(output_dir.glob("*.csv"))

    stop_before("CO_level")
    monkeypatch.setattr(exports, "publish", lambda *paths: folders.publish(*paths))
    with pytest.raises(InterruptedError):
        run_batch(spark, **input_files, output=str(output_dir))
    fingerprints_before = {
        path: fingerprint(path)
        for path in [output_dir / "loaded", *output_dir.glob("*.csv")]
    }
    assert {path.name.split("_")[0] for path in fingerprints_before} == {
        "loaded",
        "SO2",
        "NO2",
        "O3",
        "wind",
    }

    shares_df, correlations_df = run_batch(spark, **input_files, output=str(output_dir))
    assert {
        path: fingerprint(path) for path in fingerprints_before
    } == fingerprints_before
    assert {item for (item,) in rows(shares_df, "item")} == set(ITEMS)
    assert rows(correlations_df.filter("item = 'PM10'")) == [
        ("PM10", 7, approx(-0.132022, abs=1e-6))
    ]


def test_validation_counts_accepted_and_rejected_lines_per_file(spark, tmp_path):
    lines = [
        ("a.csv", line_number, text)
        for line_number, text in enumerate([*THRESHOLDS, ""], start=1)
    ]
    archive_df = make_df(
        spark, "threshold_lines", [*lines, ("b.csv", 1, THRESHOLDS[0])]
    )
    quarantine_df = validate_archive({THRESHOLD_FEED: archive_df}, str(tmp_path))
    assert rows(quarantine_df) == [("threshold", "a.csv", 8, "", "empty")]
    counts_df = spark.read.csv(
        str(tmp_path / "file_counts"), header=True, inferSchema=True
    )
    assert rows(counts_df, "file_name", "accepted", "rejected") == [
        ("a.csv", 6, 1),
        ("b.csv", 0, 0),
    ]


def test_files_are_loaded_exactly_once_despite_interruption(
    spark, tmp_path, stop_before
):
    landing_dir = tmp_path / "landing"
    table_dir = tmp_path / "table"
    loader = FileLoader(spark, str(table_dir), files_per_step=2)
    write_lines(landing_dir / "a[1].csv", *MEASUREMENTS, "")
    write_lines(landing_dir / "b c.csv", *MEASUREMENTS[:3])
    write_lines(landing_dir / "bare.csv", MEASUREMENTS[0])

    # Interrupt the second batch after it writes its rows and ledger entries, but before it commits.
    stop_before("table/0000000001")
    with pytest.raises(InterruptedError):
        loader.load_new_files(str(landing_dir))
    assert loader.ledger().count() == 2
    assert loader.load_new_files(str(landing_dir)) == 1

    fingerprint_before = fingerprint(table_dir)
    assert loader.load_new_files(str(landing_dir)) == 0
    assert fingerprint(table_dir) == fingerprint_before
    assert rows(loader.ledger()) == [
        (
            "a[1].csv",
            9,
            8,
            1,
            make_timestamp("2017-01-01"),
            make_timestamp("2018-12-31"),
        ),
        (
            "b c.csv",
            2,
            2,
            0,
            make_timestamp("2017-01-01"),
            make_timestamp("2017-01-01 01:00"),
        ),
        ("bare.csv", 0, 0, 0, None, None),
    ]
    assert loader.records().count() == 10
    assert rows(loader.quarantine()) == [("a[1].csv", "", "empty")]


def test_files_with_same_name_in_different_directories_each_load_once(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    loader = FileLoader(spark, str(tmp_path / "table"))
    for new_subdirs in (["north", "south"], ["far west"], []):
        for subdir in new_subdirs:
            write_lines(landing_dir / subdir / "air.csv", *MEASUREMENTS[:2])
        assert loader.load_new_files(str(landing_dir)) == len(new_subdirs)
    assert rows(loader.ledger(), "file_name", "loaded_rows") == [
        (f"{subdir}/air.csv", 1) for subdir in ("far west", "north", "south")
    ]


def test_revision_merge_is_order_independent_and_recovers_from_interruption(
    spark, tmp_path, stop_before
):
    table = RevisedMeasurements(spark, str(tmp_path))
    measurements = [make_measurement(1, 0, co=1.0)] * 2 + [
        make_measurement(1, 1, co=2.0),
        make_measurement(1, 2000, co=3.0),
    ]
    table.create(make_df(spark, "measurements", measurements))
    newer_revisions = [
        make_revision(1, 9, "delete", 1, 0),
        make_revision(2, 9, "upsert", 1, 1, co=20.0),
    ]
    newer_revisions = make_df(
        spark,
        "measurement_revisions",
        [*newer_revisions, *[make_revision(3, 9, "review", 1, 1)] * 2],
    )
    older_revisions = make_df(
        spark, "measurement_revisions", [make_revision(4, 8, "upsert", 1, 0, co=10.0)]
    )

    stop_before("-revised")
    with pytest.raises(InterruptedError):
        table.merge(newer_revisions)
    assert rows(table.read(), "co") == [(1,), (1,), (2,), (3,)]
    assert table.merge(newer_revisions) == 2

    fingerprint_before = fingerprint(tmp_path)
    assert table.merge(newer_revisions.union(older_revisions)) == 0
    assert fingerprint(tmp_path) == fingerprint_before
    assert rows(table.read(), "co", "revision_id") == [(3, None), (20, 2)]
    assert rows(table.quarantine(), "revision_id", "reason") == [(3, "unknown_kind")]

    stop_before("revisions/0000000001-compacted")
    with pytest.raises(InterruptedError):
        table.compact(["2018-01-01"])
    assert rows(table.read(), "co", "revision_id") == [(3, None), (20, 2)]
    table.compact(["2018-01-01"])
    assert table.merge(older_revisions) == 0
    assert rows(table.read(), "co", "revision_id") == [(3, None), (20, 2)]
    assert not any("/revisions/" in file for file in table.read().inputFiles())
    assert {path.name for path in tmp_path.glob("records/*-compacted/m*")} == {
        "month=2018-01-01"
    }


def test_merge_writes_only_revised_rows_and_limits_file_count(spark, tmp_path):
    table = RevisedMeasurements(spark, str(tmp_path))
    dates = [f"2018-{month:02d}-15" for month in range(1, 13)]
    measurements = [
        make_measurement(station, date, co=1.0)
        for station in range(100)
        for date in dates
    ]
    table.create(make_df(spark, "measurements", measurements).repartition(16))
    revisions = [
        make_revision(n, 0, "upsert", 7, date, co=2.0) for n, date in enumerate(dates)
    ]
    assert table.merge(make_df(spark, "measurement_revisions", revisions)) == 12

    files = [str(path) for path in tmp_path.rglob("*.parquet")]
    assert len(files) == 2 * 12 and spark.read.parquet(*files).count() == 1_200 + 12
    assert rows(table.read().groupBy("co").count()) == [(1, 1_188), (2, 12)]


def test_daily_means_applies_each_batch_exactly_once(
    spark, graded, tmp_path, stop_before
):
    table = DailyMeans(spark, str(tmp_path))
    table.add_batch(
        graded([make_measurement(1, 0, co=1.0), make_measurement(1, 24, co=5.0)]),
        "punctual",
    )
    late_df = graded(
        [make_measurement(1, 1, co=4.0, received_at=make_timestamp(99))] * 2
    )

    stop_before("-late")
    with pytest.raises(InterruptedError):
        table.add_batch(late_df, "late")
    assert [table.add_batch(late_df, "late") for _ in range(2)] == [True, False]
    assert rows(table.read(), "row_count", "late_rows", "co_mean") == [
        (1, 0, 5),
        (3, 2, 3),
    ]
