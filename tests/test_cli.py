"""Tests for the command-line interface."""

import pytest

from airtally.cli import main
from airtally.plans.catalog import QUERIES
from airtally.streaming.alerts import BadAirAlerts
from tests.building import make_df, make_measurement, rows, write_lines
from tests.comparing import assert_same_rows
from tests.example_files import MEASUREMENTS, THRESHOLDS, write_example


def test_list_command_prints_all_queries_with_descriptions(capsys):
    main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.partition(":")[0] for line in lines] == list(QUERIES)
    assert all(line.endswith(".") for line in lines)


def test_query_command_writes_result_and_report_without_overwriting(
    spark, tiny_dir, tmp_path, capsys
):
    command = [
        "query",
        "station_mean_report",
        "--data",
        tiny_dir,
        "--output",
        str(tmp_path),
    ]
    main(command)
    result_df = spark.read.parquet(str(tmp_path / "result"))
    assert (
        result_df.count()
        == spark.read.csv(str(tmp_path / "station_means.csv")).count()
        > 0
    )
    with pytest.raises(SystemExit, match="1"):
        main(command)
    assert "will not be overwritten" in capsys.readouterr().err


def test_query_command_accepts_year_only_where_supported(
    spark, tiny_dir, tmp_path, capsys
):
    options = ["--data", tiny_dir, "--output", str(tmp_path), "--year", "2019"]
    main(["query", "single_year_reports", *options])
    result_df = spark.read.parquet(str(tmp_path / "result"))
    assert_same_rows(
        result_df, QUERIES["single_year_reports"](spark, tiny_dir, year=2019)
    )
    with pytest.raises(SystemExit, match="2"):
        main(["query", "weekly_report", *options])
    assert "weekly_report takes no --year" in capsys.readouterr().err


@pytest.mark.usefixtures("spark")
def test_yearbook_command_publishes_selected_years(tiny_dir, tmp_path):
    main(
        [
            "yearbook",
            "--data",
            tiny_dir,
            "--output",
            str(tmp_path),
            "--years",
            "2017",
            "2019",
        ]
    )
    assert sorted(path.parent.name for path in tmp_path.glob("*/report.csv")) == [
        "2017",
        "2019",
    ]


@pytest.mark.usefixtures("spark")
def test_batch_command_reports_missing_thresholds(tmp_path, capsys):
    options = [f"--{name}={path}" for name, path in write_example(tmp_path).items()]
    write_lines(tmp_path / "thresholds.csv", *THRESHOLDS[:-2])
    with pytest.raises(SystemExit, match="1"):
        main(["batch", *options, "--output", str(tmp_path / "reports")])
    assert "no bounds for PM10, PM2_5" in capsys.readouterr().err


@pytest.mark.usefixtures("spark")
def test_load_command_reports_new_file_count(tmp_path, capsys):
    write_lines(tmp_path / "landing" / "north.csv", *MEASUREMENTS)
    main(
        [
            "load",
            "--landing",
            str(tmp_path / "landing"),
            "--output",
            str(tmp_path / "table"),
        ]
    )
    assert capsys.readouterr().out == "new files loaded: 1\n"


def test_stream_command_processes_available_data(spark, tmp_path):
    landing_dir = str(tmp_path / "landing")
    output_dir = str(tmp_path / "alerts")
    make_df(spark, "measurements", [make_measurement(7, 0, pm10=200.0)]).write.parquet(
        landing_dir
    )
    main(["stream", "alerts", "--landing", landing_dir, "--output", output_dir])
    assert rows(BadAirAlerts(spark, output_dir).read(), "item", "station") == [
        ("PM10", 7)
    ]
