"""Test feed ingestion, report output and table storage. Malformed lines are synthetic."""

import csv
import tempfile
from pathlib import Path
from types import SimpleNamespace

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from airtally.jobs.loading import load_measurements, load_thresholds, missing_items
from airtally.session import configured
from airtally.sources import folders
from airtally.sources.archive import restore_files
from airtally.sources.feeds import (
    MEASUREMENT_FEED,
    THRESHOLD_FEED,
    Feed,
    list_files,
    parse_records,
    read_measurements,
    scan_files,
)
from airtally.sources.reports import export_report, read_report, write_report
from airtally.sources.stores import (
    DailyHistory,
    KeyedTable,
    MonthlyTable,
    collect_distinct_days,
)
from tests.building import make_timestamp, make_df, rows, write_lines
from tests.example_files import MEASUREMENTS

HEADER, GOOD_LINE = MEASUREMENTS[:2]
OVERSIZED_LINE = GOOD_LINE + ",extra" * 300_000


def test_strict_read_reports_malformed_line_in_error(spark, tmp_path):
    path = write_lines(
        tmp_path / "north.csv", HEADER, GOOD_LINE, "2017-01-01 00:00,101"
    )
    with pytest.raises(
        Exception, match="too_few_fields in north.csv: 2017-01-01 00:00,101"
    ):
        read_measurements(spark, path).collect()
    assert read_measurements(spark, path, strict=False).count() == 1


def test_headers_and_line_endings_are_handled_per_file(spark, tmp_path):
    write_lines(tmp_path / "unix.csv", HEADER, GOOD_LINE)
    write_lines(tmp_path / "office" / "windows.csv", f"{HEADER}\r", f"{GOOD_LINE}\r")
    assert rows(read_measurements(spark, str(tmp_path)), "pm2_5") == [(10,), (10,)]


def test_first_line_is_skipped_regardless_of_content_or_file_splits(spark, tmp_path):
    for i, header in enumerate(["", GOOD_LINE, HEADER] * 4):
        write_lines(tmp_path / f"{i}.csv", header, GOOD_LINE)
    write_lines(tmp_path / "long.csv", HEADER, *[GOOD_LINE] * 100)
    small_partition_conf = {
        "spark.sql.files.maxPartitionBytes": "2k",
        "spark.sql.files.openCostInBytes": "0",
    }
    with configured(spark, small_partition_conf):
        assert read_measurements(spark, str(tmp_path)).count() == 12 + 100


def test_files_are_scanned_once_without_python_udfs_or_shuffle(spark, tmp_path, capsys):
    scan_files(
        spark, write_lines(tmp_path / "a.csv", HEADER), MEASUREMENT_FEED
    ).explain()
    plan = capsys.readouterr().out
    assert plan.count("FileScan") == 1
    assert not any(node in plan for node in ("Python", "Pandas", "Arrow", "Exchange"))


def test_every_line_is_loaded_or_quarantined(spark, tmp_path):
    errors_by_line = {
        "": "empty",
        " ": "too_few_fields",
        GOOD_LINE[:30]: "too_few_fields",
        HEADER: "bad_time",
        GOOD_LINE + " ": "bad_number",
        GOOD_LINE.removesuffix("10"): "bad_number",
        'x,1,"Main Street",1,1,1,1,1,1,1,1': "bad_time",
        'x,1,5" pipe,1,1,1,1,1,1,1,1': "bad_time",
        "x" + "," * 300_000: "bad_time",
    }
    path = write_lines(
        tmp_path / "a b+c%.csv", HEADER, GOOD_LINE, *errors_by_line, OVERSIZED_LINE
    )
    valid_df, quarantine_df = load_measurements(spark, path, str(tmp_path / "table"))
    assert valid_df.count() == 2
    assert rows(quarantine_df) == sorted(
        ("a b+c%.csv", *entry) for entry in errors_by_line.items()
    )


@settings(max_examples=8, deadline=None)
@given(st.lists(st.text('a,"\\ é', max_size=8), min_size=50, max_size=100))
def test_quoted_field_parsing_matches_csv_module(spark, texts):
    lines = [
        '"{}",{}'.format(text.replace('"', '""'), i) for i, text in enumerate(texts)
    ]
    lines_df = make_df(spark, "line_text string", [(line,) for line in lines])
    parsed_df = parse_records(lines_df, Feed("notes", "note string, place int"))
    assert rows(parsed_df, "place", "note") == [
        (int(i), note) for note, i in csv.reader(lines)
    ]


def test_restoring_file_in_chunks_preserves_line_order(spark, tmp_path):
    texts = ["header", "", *(f"{code},CO,ppm,1,2,3,4" for code in range(50, 20, -1))]
    lines = [
        ("scale.csv", line_number, text)
        for line_number, text in enumerate(texts, start=1)
    ]
    archive_df = make_df(
        spark, "threshold_lines", [*reversed(lines), ("bare.csv", 1, "header")]
    )
    landing_dir = restore_files(
        archive_df, THRESHOLD_FEED.fields, str(tmp_path / "files"), 3
    )

    files_df = list_files(spark, landing_dir)
    definitions_df = load_thresholds(
        spark, landing_dir, str(tmp_path / "table")
    ).records
    assert files_df.count() == 12
    assert rows(definitions_df, "file_name", "item_code", "definitions") == [
        ("scale.csv", 50, 30)
    ]
    missing_df = missing_items(files_df, definitions_df, ["CO", "O3"])
    assert rows(missing_df) == [
        ("bare.csv", "CO"),
        ("bare.csv", "O3"),
        ("scale.csv", "O3"),
    ]


def test_report_is_single_headerless_file_and_is_never_overwritten(spark, tmp_path):
    report_df = make_df(spark, "a int, b double", [(2, 0.5), (1, None)])
    path = str(tmp_path / "r.csv")
    write_report(report_df, path)
    (part_file,) = Path(path).glob("*.csv")
    assert part_file.read_text().splitlines() == ["1,", "2,0.5"]
    assert read_report(spark, path, ["x", "y"]).dtypes == [
        ("x", "int"),
        ("y", "double"),
    ]
    with pytest.raises(FileExistsError):
        write_report(report_df, path)


def test_report_round_trip_is_lossless(spark, tmp_path):
    records = [
        (None, None, None),
        (make_timestamp("2017-03-12 02:30:00.000001"), 0.1 + 0.2, ' a,"b" '),
    ]
    report_df = make_df(spark, "time timestamp_ntz, value double, note string", records)
    assert rows(export_report(report_df, str(tmp_path / "r.csv"))) == records


def test_failed_write_leaves_no_visible_output(spark, tmp_path):
    failing_df = spark.range(3).selectExpr(
        "IF(id = 2, raise_error('disk full'), id) AS id"
    )
    with pytest.raises(Exception, match="disk full"):
        folders.write_table(failing_df, str(tmp_path / "table"))
    assert folders.list_visible_names(spark, str(tmp_path)) == []


def test_cluster_session_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    cluster_session = SimpleNamespace(sparkContext=context, conf={})
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        folders.get_checkpoint_root(cluster_session)
    cluster_session.conf["spark.checkpoint.dir"] = "hdfs:///shared/"
    assert folders.new_run_folder(cluster_session, "load").startswith(
        "hdfs:///shared/airtally/load-"
    )


def test_local_session_defaults_to_temporary_checkpoint_dir(tmp_path, monkeypatch):
    monkeypatch.setattr(tempfile, "tempdir", str(tmp_path))
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master="local[2]",
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    local_session = SimpleNamespace(sparkContext=context, conf={})
    assert (
        folders.get_checkpoint_root(local_session)
        == folders.get_checkpoint_root(local_session)
        == str(*tmp_path.iterdir())
    )


def test_daily_history_backfill_limits_directory_count_and_is_idempotent(
    spark, tmp_path
):
    schema = "measured_at timestamp_ntz"
    history = DailyHistory(spark, str(tmp_path), schema)
    backfill_df = make_df(
        spark, schema, [(make_timestamp(24 * day),) for day in range(-20_000, 100, 50)]
    )
    days = collect_distinct_days(backfill_df)
    for _ in range(2):
        assert history.add(0, days, backfill_df).count() == len(days)
    assert len(folders.list_visible_names(spark, str(tmp_path))) <= 16
    assert history.before(0, days).count() == 0
    assert history.before(1, days).count() == len(days)
    assert (make_timestamp(24 * -20_000),) in rows(history.before(1, days[:1]))


def test_keyed_table_compacts_recent_upserts_without_rewriting_older_data(
    spark, tmp_path
):
    schema = "key int, value int"
    table = KeyedTable(spark, str(tmp_path / "table"), schema, ["key"], merge_every=2)
    assert rows(table.read()) == []
    batches = [[(1, 1), (2, 1)], [(1, None)], [(3, 0)], [(2, 2)], [(3, 3)], [(2, 4)]]
    for version, upserts in enumerate(batches):
        table.upsert(make_df(spark, schema, upserts), version)
    assert rows(table.read()) == [(1, None), (2, 4), (3, 3)]
    assert [table.holds(version) for version in range(7)] == [True] * 6 + [False]
    assert rows(spark.read.parquet(f"{tmp_path}/table/0000000005"), "key") == [
        (2,),
        (3,),
    ]
    assert len({Path(file).parent for file in table.read().inputFiles()}) == 2


def test_monthly_table_overwrites_only_months_in_input(spark, tmp_path):
    schema = "time timestamp_ntz, value int"
    table = MonthlyTable(spark, str(tmp_path / "table"), schema, "time")
    table.replace_months(
        make_df(
            spark, schema, [(None, 0), (make_timestamp(0), 1), (make_timestamp(999), 2)]
        ),
        "first",
    )
    table.replace_months(make_df(spark, schema, [(make_timestamp(1000), 3)]), "2018-02")
    assert rows(table.read(), "value") == [(0,), (1,), (3,)]
    assert rows(table.read(["2018-01-01", "2018-03-01"]), "value") == [(1,)]
    assert table.updates() == ["first", "2018-02"]
