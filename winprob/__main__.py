"""Run one named query from the command line.

    python -m winprob QUERY DATA_DIR [--out PATH] [--master URL] [--rows N]

QUERY is a function of :mod:`winprob.plans.queries` (e.g. ``features_job``,
``score_feed_stream``); DATA_DIR holds the tables. With ``--out`` the result
is written there as Parquet (the folder must not exist); otherwise the first
rows are shown.
"""

from __future__ import annotations

import argparse
import inspect

from winprob.plans import queries
from winprob.session import build_session


def query_names() -> list[str]:
    """Public functions of the queries module that take (spark, data_dir)."""
    names = []
    for name, fn in inspect.getmembers(queries, inspect.isfunction):
        if name.startswith("_") or fn.__module__ != queries.__name__:
            continue
        params = list(inspect.signature(fn).parameters)
        if params[:2] == ["spark", "data_dir"]:
            names.append(name)
    return sorted(names)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m winprob", description=__doc__.split("\n")[0])
    parser.add_argument("query", choices=query_names())
    parser.add_argument("data_dir")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--master", help="Spark master URL (default: from the environment)")
    parser.add_argument("--rows", type=int, default=20, help="rows to show without --out")
    args = parser.parse_args(argv)
    spark = build_session(f"winprob-{args.query}", master=args.master)
    result = getattr(queries, args.query)(spark, args.data_dir)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
