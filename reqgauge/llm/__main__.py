"""Write one of the corpus reports as Parquet: `python -m reqgauge.llm REPORT DATA_DIR OUTPUT_PATH`."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from reqgauge.cli import discover_queries
from reqgauge.llm import queries
from reqgauge.session import build_session

REPORTS = {
    name: report
    for name, report in discover_queries(queries).items()
    if report is not queries.read_corpus_table
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="python -m reqgauge.llm", description="Clean and measure a text corpus."
    )
    subparsers = parser.add_subparsers(dest="report", required=True, metavar="report")
    for name, report in REPORTS.items():
        subparser = subparsers.add_parser(
            name, help=inspect.getdoc(report), description=inspect.getdoc(report)
        )
        subparser.add_argument(
            "data_dir", help="the folder that holds the Parquet tables"
        )
        subparser.add_argument(
            "output_path",
            help="a new folder for the result; an existing one is refused",
        )
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    REPORTS[args.report](spark, args.data_dir).write.parquet(args.output_path)


if __name__ == "__main__":
    main()
