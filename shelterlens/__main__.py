"""Run one job from the command line.

    python -m shelterlens <job> <tables_dir> [--out PATH] [--master URL]

Without ``--out`` the first rows are printed; with it the result is written as
Parquet to PATH (replacing it). ``python -m shelterlens --list`` names the jobs.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from shelterlens.plans import backfill, compaction, fetch_runs, jobs, refresh, sql_reports


def available_jobs() -> dict:
    """Public job functions of the modules in ``shelterlens.plans``, taking (spark, tables_dir)."""
    out = {}
    for module in (jobs, backfill, compaction, fetch_runs, refresh, sql_reports):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == module.__name__ and not name.startswith("_") and params[:2] == ["spark", "tables_dir"]:
                out[name] = fn
    return out


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m shelterlens", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("tables_dir", nargs="?")
    parser.add_argument("--out")
    parser.add_argument("--master", default="local[*]")
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    registry = available_jobs()
    if args.list or not args.job:
        for name, fn in sorted(registry.items()):
            print(f"{name:36s} {(inspect.getdoc(fn) or '').splitlines()[0]}")
        return 0
    if args.job not in registry or not args.tables_dir:
        parser.error(f"unknown job or missing tables_dir: {args.job}")
    from shelterlens.session import build_session

    spark = build_session(args.master)
    result = registry[args.job](spark, args.tables_dir)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(20, truncate=60)
    return 0


if __name__ == "__main__":
    sys.exit(main())
