"""Command line: list the jobs, or run one over a folder of tables.

    python -m vaxlake list
    python -m vaxlake run dose_totals --base /data [--master local[8]] [--show 20] [--out /lake/out]

A job named NAME is the function ``NAME_job(spark, base_dir)`` of one of the
plan modules. With ``--out`` the result is written as Parquet; otherwise the
first ``--show`` rows are printed.
"""

from __future__ import annotations

import argparse
import importlib
import sys

PLAN_MODULES = ["dashboard", "catalog_dashboards", "analytics", "changes", "ingest", "cursor_chains", "quality", "search_order",
                "pipelines", "bronze_care", "busy_days", "record_history", "events"]


def discover_jobs() -> dict:
    jobs = {}
    for name in PLAN_MODULES:
        module = importlib.import_module(f"vaxlake.plans.{name}")
        for attr in dir(module):
            if attr.endswith("_job") and callable(getattr(module, attr)):
                jobs[attr[: -len("_job")]] = (getattr(module, attr), module)
    return jobs


def describe(name: str, job, module) -> str:
    """First docstring line of the job, or of the operator of the same name."""
    for fn in (job, getattr(module, name, None)):
        if fn is None:
            continue
        doc = (fn.__doc__ or "").strip()
        if doc:
            return doc.splitlines()[0]
    return ""


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m vaxlake", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("--base", required=True, help="folder holding <table>.parquet files")
    run.add_argument("--silver", default=None, help="folder of a written silver table that dose jobs read instead of the hits")
    run.add_argument("--master", default=None, help="Spark master, e.g. local[8]")
    run.add_argument("--shuffle-partitions", type=int, default=None)
    run.add_argument("--show", type=int, default=20)
    run.add_argument("--out", default=None, help="write the result here as Parquet")
    args = parser.parse_args(argv)

    jobs = discover_jobs()
    if args.command == "list":
        width = max(map(len, jobs))
        for name in sorted(jobs):
            print(f"{name:<{width}}  {describe(name, *jobs[name])}".rstrip())
        return 0
    if args.job not in jobs:
        parser.error(f"unknown job {args.job!r}; see 'python -m vaxlake list'")

    from vaxlake.session import build_session
    spark = build_session(f"vaxlake-{args.job}", master=args.master,
                          shuffle_partitions=args.shuffle_partitions)
    if args.silver:
        from vaxlake.plans.common import STORED_SILVER
        spark.conf.set(STORED_SILVER, args.silver)
    result = jobs[args.job][0](spark, args.base)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
