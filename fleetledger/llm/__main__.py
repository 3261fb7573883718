"""`python -m fleetledger.llm`: run a predefined corpus query and write the result to a new Parquet directory."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from fleetledger.llm import queries
from fleetledger.session import build_session

QUERIES = {
    query.__name__: query
    for query in (
        queries.quality_rules,
        queries.quality_scores,
        queries.toxicity_scores,
        queries.near_duplicate_classes,
        queries.embedding_dedup,
        queries.substring_dedup,
        queries.suffix_array_dedup,
        queries.source_mix,
        queries.formatted_conversations,
        queries.token_round_trip,
    )
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one query. Exceptions propagate so that the scheduler sees a non-zero exit status."""
    parser = argparse.ArgumentParser(
        prog="python -m fleetledger.llm", description="Corpus preparation on Spark."
    )
    subparsers = parser.add_subparsers(dest="query", required=True, metavar="query")
    for name, query in QUERIES.items():
        subparser = subparsers.add_parser(
            name, help=query.__doc__, description=query.__doc__
        )
        subparser.add_argument(
            "--input", required=True, help="folder with the tables as <name>.parquet"
        )
        subparser.add_argument(
            "--output", required=True, help="folder to create for the result"
        )
    args = parser.parse_args(argv)
    QUERIES[args.query](
        SparkSession.getActiveSession() or build_session(), args.input
    ).write.parquet(args.output)


if __name__ == "__main__":
    main()
