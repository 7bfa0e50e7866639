"""Run one query over a folder of tables from the command line.

    python -m tickerlake list
    python -m tickerlake run technical_indicators /data/market --show 20
    python -m tickerlake run gold_summary /data/market --write /data/out/gold
"""

from __future__ import annotations

import argparse
import inspect
import sys

from . import queries as Q


HELPERS = {"cascade_tables"}  # returns the tables a delete cascades through, not a result


def query_names() -> list[str]:
    return sorted(name for name, fn in vars(Q).items()
                  if inspect.isfunction(fn) and fn.__module__ == Q.__name__ and not name.startswith("_")
                  and name not in HELPERS and list(inspect.signature(fn).parameters)[:2] == ["spark", "folder"])


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m tickerlake", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the queries")
    run = sub.add_parser("run", help="run one query")
    run.add_argument("query")
    run.add_argument("folder", help="folder holding {table}.parquet files")
    run.add_argument("--show", type=int, default=20, help="rows to print (0 for none)")
    run.add_argument("--write", help="write the result as a new version of the Parquet table at this path")
    run.add_argument("--master", default=None, help="Spark master for a new session (default: local[*])")
    args = parser.parse_args(argv)

    if args.command == "list":
        for name in query_names():
            print(f"{name:32s} {inspect.getdoc(getattr(Q, name)).splitlines()[0]}")
        return 0
    if args.query not in query_names():
        parser.error(f"unknown query {args.query!r}; see 'list'")
    from .session import build_session
    from .sources.tables import write_table

    spark = build_session(master=args.master or "local[*]")
    df = getattr(Q, args.query)(spark, args.folder)
    if args.write:
        print(write_table(df, args.write))
    if args.show:
        df.show(args.show, truncate=60)
    return 0


if __name__ == "__main__":
    sys.exit(main())
