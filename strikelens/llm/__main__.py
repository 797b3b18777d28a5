"""Command-line interface for the corpus operators: ``python -m strikelens.llm <query>``."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from strikelens.llm.queries import QUERIES
from strikelens.session import build_session
from strikelens.sources.sinks import write_table


def main(argv: Sequence[str] | None = None) -> None:
    """Run one query, and write its result or show its first rows."""
    queries_by_name = {query.__name__: query for query in QUERIES}
    parser = argparse.ArgumentParser(
        prog="strikelens.llm", description="Prepare a text corpus."
    )
    parser.add_argument("query", choices=queries_by_name)
    parser.add_argument(
        "--data", required=True, help="folder of the Parquet corpus tables"
    )
    parser.add_argument(
        "--output", help="folder to write to; without it the first rows are shown"
    )
    args = parser.parse_args(argv)
    result_df = queries_by_name[args.query](
        SparkSession.getActiveSession() or build_session(), args.data
    )
    if args.output:
        write_table(result_df, args.output)
    else:
        result_df.show()


if __name__ == "__main__":
    main()
