"""Run one of the ready-made queries on a corpus folder."""

import argparse
import inspect
from collections.abc import Sequence

from airtally.llm import queries
from airtally.session import build_session
from airtally.sources.folders import require_path_absent, write_table


def main(argv: Sequence[str] | None = None) -> None:
    """Run a query, writing its rows to ``<output>/result`` and any files to ``<output>/files``."""
    parser = argparse.ArgumentParser(prog="python -m airtally.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="query")
    for name, query in inspect.getmembers(queries, inspect.isfunction):
        if query.__module__ == queries.__name__:
            command = subparsers.add_parser(
                name, help=query.__doc__, description=query.__doc__
            )
            command.add_argument(
                "--data", required=True, help="folder with the corpus tables"
            )
            command.add_argument(
                "--output", required=True, help="folder for what is written"
            )
            command.set_defaults(query=query)
    arguments = parser.parse_args(argv)

    spark = build_session()
    query = arguments.query
    result_path = f"{arguments.output}/result"
    require_path_absent(spark, result_path)
    accepts_output = "output" in inspect.signature(query).parameters
    options = {"output": f"{arguments.output}/files"} if accepts_output else {}
    write_table(query(spark, arguments.data, **options), result_path).show(5)


if __name__ == "__main__":
    main()
