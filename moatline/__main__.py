"""Run one query from the command line.

    python -m moatline QUERY DATA_DIR [--out PATH] [--tables ROOT] [--master local[8]] [--rows 20]

QUERY is any function of ``(spark, data_dir)`` in ``moatline.plans.reports``,
``moatline.plans.jobs`` or ``moatline.streaming.responses``.  The result is
shown, or written as Parquet to ``--out``.  Jobs that store tables keep them in
``--tables``, where the next run finds them.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from moatline.plans import jobs, reports
from moatline.session import build_session
from moatline.streaming import responses as streams

MODULES = (reports, jobs, streams)


def find_query(name: str):
    for module in MODULES:
        fn = getattr(module, name, None)
        if callable(fn) and not name.startswith("_"):
            return fn
    raise SystemExit(f"unknown query: {name}")


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m moatline", description=__doc__.splitlines()[0])
    parser.add_argument("query")
    parser.add_argument("data_dir")
    parser.add_argument("--out", help="write the result as Parquet here instead of showing it")
    parser.add_argument("--tables", help="folder in which a job keeps its tables from run to run")
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[8]")
    parser.add_argument("--rows", type=int, default=20, help="rows to show")
    args = parser.parse_args(argv)
    query, options = find_query(args.query), {}
    if args.tables:
        if "root" not in inspect.signature(query).parameters:
            parser.error(f"{args.query} stores no tables")
        options["root"] = args.tables
    spark = build_session("moatline", master=args.master)
    result = query(spark, args.data_dir, **options)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.rows, truncate=60)
    return 0


if __name__ == "__main__":
    sys.exit(main())
