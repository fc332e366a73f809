"""Run a corpus query: ``python -m tillworks.llm QUERY --data FOLDER [--save FOLDER]``."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tillworks.llm import queries
from tillworks.session import build_session

QUERIES = {
    name: function
    for name, function in inspect.getmembers(queries, inspect.isfunction)
    if function.__module__ == queries.__name__
    and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected query."""
    parser = argparse.ArgumentParser(
        prog="tillworks.llm", description="Run one corpus query."
    )
    subparsers = parser.add_subparsers(dest="query", required=True, metavar="QUERY")
    for name, query in QUERIES.items():
        subparser = subparsers.add_parser(name, help=inspect.getdoc(query))
        subparser.add_argument(
            "--data", required=True, help="folder of the corpus tables"
        )
        subparser.add_argument(
            "--save", help="new folder for the result, which is otherwise shown"
        )
    options = parser.parse_args(argv)

    spark = SparkSession.getActiveSession() or build_session()
    result_df = QUERIES[options.query](spark, options.data)
    if options.save:
        result_df.write.parquet(options.save)
    else:
        result_df.show(truncate=40)


if __name__ == "__main__":
    main()
