"""``python -m spokehouse.queries`` lists the built-in queries; add ``NAME EXPORT`` to run one."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from spokehouse.queries.catalog import discover_queries
from spokehouse.session import get_session


def main(argv: Sequence[str] | None = None) -> None:
    """List the queries, or run one and print or store its result."""
    queries = discover_queries()
    parser = argparse.ArgumentParser(
        prog="spokehouse.queries", description=main.__doc__
    )
    parser.add_argument("name", nargs="?", choices=list(queries), metavar="NAME")
    parser.add_argument("export", nargs="?", help="the folder with the exported tables")
    parser.add_argument(
        "--output", help="write the whole result to this new Parquet folder"
    )
    args = parser.parse_args(argv)
    if args.name is None:
        for name, query in queries.items():
            print(f"{name:30}{query.__doc__.splitlines()[0]}")
        return
    if args.export is None:
        parser.error("a query needs an export")
    result = queries[args.name](get_session(), args.export)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(100, truncate=False)


if __name__ == "__main__":
    main()
