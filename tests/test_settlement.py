"""Test annual ratification and restatement audits against hand-calculated expected results."""

from datetime import date

import pytest

from airtally.jobs.ratified_yearbook import Yearbook
from airtally.plans.yearbook import publish_ratified_yearbook, restatement_audit
from tests.building import (
    make_timestamp,
    fingerprint,
    make_measurement,
    make_revision,
    rows,
    write_data_folder,
)


def test_yearbook_applies_revisions_and_fault_labels_and_publishes_idempotently(
    spark, tmp_path, stop_before
):
    redelivery_fields = {"received_at": make_timestamp(5)}
    votes_by_time = {1: [True, False, None], 2: [True, True, False], 9_000: [True]}
    data_dir = write_data_folder(
        tmp_path,
        measurements=[
            make_measurement(1, 0, co=9.0, o3=0.1),
            *(
                make_measurement(1, 0, co=value, **redelivery_fields)
                for value in (1.0, 2.0, 50.0)
            ),
            *(make_measurement(1, time, co=4.0) for time in (0.5, 1, 2, 3, 9_000)),
        ],
        measurement_revisions=[
            make_revision(1, -9, "delete", 1, 1),
            make_revision(2, -9, "upsert", 1, 1, co=7.0),
            make_revision(3, 0, "delete", 1, 3, co=8.0),
            make_revision(4, 1, "review", 1, 3, co=8.0),
        ],
        fault_labels=[
            (0, 1, make_timestamp(time), "CO", vote)
            for time, votes in votes_by_time.items()
            for vote in votes
        ],
    )
    output_dir = tmp_path / "book"
    stop_before("book/2019")
    with pytest.raises(InterruptedError):
        publish_ratified_yearbook(spark, data_dir, str(output_dir))
    published_fingerprint = fingerprint(output_dir / "2018")

    for _ in range(2):
        assert rows(publish_ratified_yearbook(spark, data_dir, str(output_dir))) == [
            ("CO", 1, 2018, "CO in ppm", 3, 1, 2, 5),
            ("CO", 1, 2019, "CO in ppm", 0, 1, 0, None),
        ]
    assert fingerprint(output_dir / "2018") == published_fingerprint
    yearbook = Yearbook(spark, str(output_dir))
    assert rows(yearbook.ratified(), "value") == [(2,), (4,), (7,)]
    assert rows(yearbook.rejected(), "measured_at") == [
        (make_timestamp(2),),
        (make_timestamp(9_000),),
    ]
    (report_file,) = output_dir.glob("2018/report.csv/*.csv")
    assert report_file.read_text(encoding="utf-8").splitlines() == [
        "station,SO2 in ppm,NO2 in ppm,O3 in ppm,CO in ppm,PM10 in µg/m³,PM2.5 in µg/m³",
        "1,,,,5.0,,",
    ]


def test_yearbook_drops_invalid_keys_and_splits_partially_rejected_records(
    spark, tmp_path
):
    invalid_key_records = [
        make_measurement(None, 0, co=1.0),
        make_measurement(-1, 0, co=1.0),
        make_measurement(1, None, co=1.0),
    ]
    valid_key_records = [
        make_measurement(1, 0, co=1.0, pm10=5.0),
        make_measurement(1, 1, co=3.0),
        make_measurement(1, 9_000, co=4.0),
    ]
    label_keys = [
        (1, 0, "CO"),
        (1, 1, "O3"),
        (1, 1, None),
        (None, 1, "CO"),
        (1, None, "CO"),
    ]
    data_dir = write_data_folder(
        tmp_path,
        measurements=(invalid_key_records + valid_key_records) * 2,
        measurement_revisions=[],
        fault_labels=[
            (0, station, make_timestamp(time), item, True)
            for station, time, item in label_keys
        ],
    )
    yearbook = Yearbook(spark, f"{tmp_path}/book")
    assert (
        rows(publish_ratified_yearbook(spark, data_dir, yearbook.folder, years=[2000]))
        == []
    )

    publish_ratified_yearbook(spark, data_dir, yearbook.folder)
    assert rows(yearbook.ratified(), "item", "value") == [
        ("CO", 3),
        ("CO", 4),
        ("PM10", 5),
    ]
    assert rows(yearbook.rejected()) == [("CO", 1, make_timestamp(0), 1)]
    assert (
        spark.read.parquet(f"{yearbook.folder}/2019/rejected").columns
        == yearbook.rejected().columns
    )


def test_restatement_audit_cuts_off_initial_snapshot_at_month_end(spark, tmp_path):
    february_start = make_timestamp(744)
    data_dir = write_data_folder(
        tmp_path,
        measurements=[
            *(
                make_measurement(1, hour, co=2.0, received_at=make_timestamp(743.9))
                for hour in range(3)
            ),
            make_measurement(1, 0, co=5.0, received_at=february_start),
            make_measurement(1, 3, co=2.0, received_at=february_start),
        ],
        measurement_revisions=[
            make_revision(1, february_start, "delete", 1, 1),
            make_revision(2, 700, "upsert", 1, 2, co=8.0),
        ],
    )
    audit_df = restatement_audit(spark, data_dir, f"{tmp_path}/audit")
    assert rows(audit_df) == [("CO", 1, date(2018, 1, 1), 1, 1, 1, 1, 4, 5)]
    restated_df = spark.read.parquet(f"{tmp_path}/audit/restated_readings")
    assert rows(restated_df, "change", "first_value", "final_value") == [
        ("added", None, 2),
        ("changed", 2, 5),
        ("withdrawn", 2, None),
    ]
