"""Runs one ready-made corpus query from the shell and saves its result as Parquet."""

from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import SparkSession

from quotewatch.llm import queries
from quotewatch.session import build_session

COMMANDS = (
    queries.url_verdicts,
    queries.page_main_texts,
    queries.quality_verdicts,
    queries.toxicity_scores,
    queries.near_duplicate_groups,
    queries.repeated_passages,
    queries.benchmark_contamination,
    queries.surrogate_texts,
    queries.piece_round_trip,
)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Parse the command-line arguments and run the selected query."""
    parser = ArgumentParser(prog="python -m quotewatch.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="QUERY")
    for query in COMMANDS:
        subparser = subparsers.add_parser(
            query.__name__, help=query.__doc__.replace("%", "%%")
        )
        subparser.set_defaults(query=query)
        subparser.add_argument(
            "--data", required=True, help="the folder of the corpus tables"
        )
        subparser.add_argument(
            "--output", required=True, help="a new folder for the result"
        )
    args = parser.parse_args(argv)
    spark = spark or build_session(f"quotewatch {args.query.__name__}")
    args.query(spark, args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
