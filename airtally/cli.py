"""Load, grade and report on the readings of an air-quality network."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame

from airtally.jobs.batch_run import run_batch
from airtally.jobs.ledger import FileLoader
from airtally.jobs.loading import read_scale_file
from airtally.operators.grading import grade_and_mask
from airtally.plans.catalog import QUERIES
from airtally.plans.yearbook import publish_ratified_yearbook
from airtally.scale import ScaleError, collect_scale
from airtally.session import build_session
from airtally.sources.feeds import read_thresholds
from airtally.sources.folders import require_path_absent, write_table
from airtally.sources.tables import read_table_stream
from airtally.streaming.alerts import BadAirAlerts
from airtally.streaming.boards import LevelShareView, NetworkMeanView, StationStatusView
from airtally.streaming.hourly import HourlyMeans
from airtally.streaming.ingest import GradedFileIngestJob
from airtally.streaming.job import BYTES_PER_BATCH
from airtally.streaming.wind_pairs import WindJoinJob

STREAMS = {
    "grade-files": GradedFileIngestJob,
    "level-shares": LevelShareView,
    "station-status": StationStatusView,
    "network-means": NetworkMeanView,
    "alerts": BadAirAlerts,
    "hourly-means": HourlyMeans,
    "wind-pairs": WindJoinJob,
}


def list_queries(_: argparse.Namespace) -> None:
    """Name and describe the ready-made queries."""
    for name, query in QUERIES.items():
        print(f"{name}: {inspect.getdoc(query).splitlines()[0]}")


def _get_query_options(arguments: argparse.Namespace) -> tuple[dict, list[str]]:
    """Return the supplied query options and the names of any that the query does not accept."""
    options = {
        name: value for name in ("year", "years") if (value := getattr(arguments, name))
    }
    query_params = inspect.signature(QUERIES[arguments.name]).parameters
    if "output" in query_params:
        options["output"] = arguments.output
    return options, [name for name in options if name not in query_params]


def run_query(arguments: argparse.Namespace) -> None:
    """Run a ready-made query; store its result, or show the first rows."""
    spark, query, (options, _) = (
        build_session(),
        QUERIES[arguments.name],
        _get_query_options(arguments),
    )
    if arguments.output is None:
        query(spark, arguments.data, **options).show(arguments.rows, truncate=False)
        return
    result_path = f"{arguments.output}/result"
    require_path_absent(spark, result_path)
    write_table(query(spark, arguments.data, **options), result_path)
    print(f"wrote {result_path}")


def yearbook(arguments: argparse.Namespace) -> None:
    """Ratify the readings of some years, and publish those years that are not finished yet."""
    station_stats = publish_ratified_yearbook(
        build_session(), arguments.data, arguments.output, arguments.years
    )
    station_stats.groupBy("year").sum("accepted", "rejected").orderBy("year").show()


def batch(arguments: argparse.Namespace) -> None:
    """Turn delivered CSV files into level-share reports and wind correlations."""
    result = run_batch(
        build_session(),
        arguments.measurements,
        arguments.thresholds,
        arguments.wind,
        arguments.output,
    )
    result.correlations.show()


def load(arguments: argparse.Namespace) -> None:
    """Append the measurement files that are new in a landing folder to a table."""
    loaded_count = FileLoader(build_session(), arguments.output).load_new_files(
        arguments.landing
    )
    print(f"new files loaded: {loaded_count}")


def stream(arguments: argparse.Namespace) -> None:
    """Run a streaming job on the files that arrive in a landing folder."""
    spark = build_session()
    job = STREAMS[arguments.name](spark, arguments.output, arguments.interval)
    if arguments.thresholds:
        scale = read_scale_file(spark, arguments.thresholds)
    else:
        scale = collect_scale(read_thresholds(spark))

    def read_stream(folder: str, table: str = "measurements") -> DataFrame:
        return read_table_stream(
            spark, folder, table, maxBytesPerTrigger=BYTES_PER_BATCH
        )

    match job:
        case GradedFileIngestJob():
            query = job.start(arguments.landing, scale)
        case HourlyMeans():
            query = job.start(read_stream(arguments.landing), scale)
        case WindJoinJob():
            graded = grade_and_mask(read_stream(arguments.landing), scale)
            query = job.start(graded, read_stream(arguments.wind, "wind"))
        case _:
            query = job.start(grade_and_mask(read_stream(arguments.landing), scale))
    query.awaitTermination()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="airtally", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, action, **required_options: str
    ) -> argparse.ArgumentParser:
        command = subparsers.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        command.set_defaults(action=action)
        for option, help_text in required_options.items():
            command.add_argument(f"--{option}", required=True, help=help_text)
        return command

    add_command("list", list_queries)

    command = add_command("query", run_query, data="folder with the Parquet tables")
    command.add_argument(
        "name", choices=QUERIES, metavar="name", help="see the list command"
    )
    command.add_argument(
        "--output", help="folder for the result and the query's own files"
    )
    command.add_argument(
        "--rows", type=int, default=20, help="rows to show without --output"
    )
    command.add_argument("--year", type=int, help="for a query about one year")
    command.add_argument(
        "--years", type=int, nargs="+", help="for a query about several years"
    )

    command = add_command(
        "yearbook",
        yearbook,
        data="folder with the Parquet tables",
        output="folder of the yearbook; give the same one again to resume or to add years",
    )
    command.add_argument("--years", type=int, nargs="+", help="default: all")

    add_command(
        "batch",
        batch,
        measurements="measurement CSV file or folder",
        thresholds="threshold CSV file",
        wind="wind CSV file or folder",
        output="folder for the reports; give the same one again to resume",
    )
    add_command(
        "load",
        load,
        landing="folder of measurement CSV files",
        output="folder of the table",
    )

    command = add_command(
        "stream",
        stream,
        landing="folder to watch: CSV files for grade-files, Parquet files for the others",
        output="folder for the job's tables and progress",
    )
    command.add_argument("name", choices=STREAMS)
    command.add_argument(
        "--thresholds", help="threshold CSV file; default: the standard scale"
    )
    command.add_argument("--wind", help="folder of wind Parquet files, for wind-pairs")
    command.add_argument(
        "--interval", help="keep running, with a batch every '1 minute' or so"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected subcommand."""
    parser = _build_parser()
    arguments = parser.parse_args(argv)
    if (
        arguments.action is stream
        and arguments.name == "wind-pairs"
        and not arguments.wind
    ):
        parser.error("wind-pairs needs --wind")
    if arguments.action is run_query and (
        unsupported := _get_query_options(arguments)[1]
    ):
        parser.error(f"{arguments.name} takes no --{unsupported[0]}")
    try:
        arguments.action(arguments)
    except (ScaleError, FileExistsError, AnalysisException) as exc:
        parser.exit(1, f"airtally: {exc}\n")
