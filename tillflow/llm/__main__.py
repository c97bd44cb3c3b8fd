"""The command line: `python -m tillflow.llm QUERY --data FOLDER --output FOLDER`."""

import argparse
from collections.abc import Sequence

from tillflow.llm.queries import QUERIES
from tillflow.session import get_session


def main(argv: Sequence[str] | None = None) -> None:
    queries = {query.__name__: query for query in QUERIES}
    parser = argparse.ArgumentParser(
        prog="tillflow.llm", description="Run a corpus query."
    )
    parser.add_argument(
        "query", choices=queries, metavar="QUERY", help="one of: %(choices)s"
    )
    parser.add_argument("--data", required=True, help="folder of the corpus tables")
    parser.add_argument(
        "--output", required=True, help="new folder for the result, as Parquet"
    )
    args = parser.parse_args(argv)
    queries[args.query](get_session(f"tillflow {args.query}"), args.data).write.parquet(
        args.output
    )


if __name__ == "__main__":
    main()
