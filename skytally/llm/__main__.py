"""Run one corpus operator on the tables in a data directory and write the result as Parquet."""

import argparse
from collections.abc import Sequence

from skytally.llm import queries
from skytally.session import build_session

_QUERIES = (
    queries.near_copies,
    queries.repeated_passages,
    queries.benchmark_leaks,
    queries.languages,
    queries.quality_scores,
    queries.quality_verdicts,
    queries.token_counts,
    queries.packed_pieces,
    queries.url_verdicts,
    queries.archived_records,
)


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="skytally.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="QUERY")
    for query in _QUERIES:
        subparser = subparsers.add_parser(
            query.__name__, help=query.__doc__, description=query.__doc__
        )
        subparser.set_defaults(query=query)
        subparser.add_argument("data", help="folder of the Parquet tables")
        subparser.add_argument("result", help="new folder for the result")
    args = parser.parse_args(argv)
    args.query(
        build_session(f"skytally {args.query.__name__}"), args.data
    ).write.parquet(args.result)


if __name__ == "__main__":
    main()
