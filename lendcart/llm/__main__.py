"""Run one corpus operator on a directory of Parquet tables."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from lendcart.llm.queries import QUERIES
from lendcart.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments, run the selected operator, and show or write its result."""
    parser = argparse.ArgumentParser(prog="python -m lendcart.llm", description=__doc__)
    parser.add_argument("--master", help="Spark master, unless spark-submit sets it")
    subparsers = parser.add_subparsers(required=True, metavar="operator")
    for query in QUERIES:
        subparser = subparsers.add_parser(
            query.__name__, help=query.__doc__, description=query.__doc__
        )
        subparser.add_argument(
            "data", help="folder that holds the tables as NAME.parquet"
        )
        subparser.add_argument(
            "--out", help="write the result here as Parquet instead of showing it"
        )
        subparser.set_defaults(query=query)
    args = parser.parse_args(argv)
    result_df = args.query(build_session(args.master), args.data)
    if args.out:
        result_df.write.parquet(args.out)
    else:
        result_df.show(truncate=60)


if __name__ == "__main__":
    main()
