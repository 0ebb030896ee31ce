"""``python -m beatbook.llm QUERY DATA_DIR OUTPUT``: run a named corpus query and write its result as Parquet."""

import argparse

from beatbook.llm import queries
from beatbook.session import get_spark_session

_QUERIES = (
    queries.archived_pages,
    queries.toxicity_scores,
    queries.quality_scores,
    queries.without_boilerplate,
    queries.simhash_duplicates,
    queries.embedding_duplicates,
    queries.repeated_passages,
    queries.source_mix,
    queries.token_round_trip,
)


def main() -> None:
    """Run the selected query in its own Spark session."""
    parser = argparse.ArgumentParser(
        prog="beatbook.llm", description="Prepare a corpus for language-model training."
    )
    subparsers = parser.add_subparsers(required=True, metavar="query")
    for query in _QUERIES:
        subparser = subparsers.add_parser(
            query.__name__, help=query.__doc__, description=query.__doc__
        )
        subparser.set_defaults(query=query)
        subparser.add_argument(
            "data_dir",
            help="the folder that holds documents.parquet and the other tables",
        )
        subparser.add_argument("output", help="a new folder for the result")
    args = parser.parse_args()
    with get_spark_session(args.query.__name__) as spark:
        args.query(spark, args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
