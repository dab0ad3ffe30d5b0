"""Run a corpus query on a dataset and write its result to a new Parquet folder."""

import argparse
import inspect
from collections.abc import Sequence

from tickmart.llm import queries
from tickmart.session import get_session


def main(argv: Sequence[str] | None = None) -> None:
    """Run the ``python -m tickmart.llm`` command-line interface."""
    functions = inspect.getmembers(queries, inspect.isfunction)
    queries_by_name = {
        name: query
        for name, query in functions
        if [*inspect.signature(query).parameters] == ["spark", "data_dir"]
    }
    parser = argparse.ArgumentParser(prog="tickmart.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, dest="query", metavar="query")
    for name, query in queries_by_name.items():
        subparser = subparsers.add_parser(name, help=query.__doc__.replace("%", "%%"))
        subparser.add_argument(
            "--data", required=True, help="dataset folder with the documents"
        )
        subparser.add_argument(
            "--output", required=True, help="new folder for the result"
        )
    args = parser.parse_args(argv)
    queries_by_name[args.query](get_session(), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
