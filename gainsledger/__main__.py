"""Command line: run one report, check or job over a folder of tables.

    python -m gainsledger list
    python -m gainsledger run tax_ledger /data/withholding --out /data/out/ledger
    python -m gainsledger run quarterly_statement /data/withholding --param day=2024-08-14

`run` writes the result as Parquet to --out, or prints its first rows. Jobs
write through their store under the session's `spark.checkpoint.dir` unless
given `--param store_base=<folder>`.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from gainsledger.plans import corrections, jobs, runs
from gainsledger.streaming import alerts, feeds


def registry() -> dict:
    """Every public query function of the runs, jobs and streams, by name;
    a job replaces the run of the same name, since it also stores its result."""
    out = {}
    for module in (runs, jobs, corrections, feeds, alerts):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            sig = inspect.signature(fn)
            returns_frame = sig.return_annotation in ("DataFrame", "DataFrame | None")
            if (fn.__module__ == module.__name__ and not name.startswith("_") and returns_frame
                    and list(sig.parameters)[:2] == ["spark", "root"]):
                out[name] = fn
    return out


def _summary(fn) -> str:
    return " ".join((fn.__doc__ or "").strip().split("\n\n")[0].split())


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="gainsledger", description=__doc__.split("\n\n")[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the queries")
    run = sub.add_parser("run", help="run one query")
    run.add_argument("query")
    run.add_argument("folder", help="folder holding the <table>.parquet inputs")
    run.add_argument("--out", help="write the result as Parquet here")
    run.add_argument("--param", action="append", default=[], help="name=value passed to the query")
    args = parser.parse_args(argv)
    queries = registry()
    if args.command == "list":
        for name in sorted(queries):
            print(f"{name}: {_summary(queries[name])}")
        return 0
    if args.query not in queries:
        parser.error(f"unknown query {args.query}; see `python -m gainsledger list`")
    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"gainsledger {args.query}").config("spark.ui.enabled", "false").getOrCreate()
    params = {k: int(v) if v.lstrip("-").isdigit() else v for k, v in (p.split("=", 1) for p in args.param)}
    df = queries[args.query](spark, args.folder, **params)
    if args.out:
        df.write.mode("errorifexists").parquet(args.out)
    else:
        df.show(20, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
