"""Command line: run the cleaning job or any analysis job.

    python -m hirescope clean FEED TARGET [--format csv|parquet|json]
    python -m hirescope run JOB FOLDER [--output PATH] [--show N]
    python -m hirescope list

FOLDER holds postings_raw.parquet and the lookup tables.  With --output the
result is written as Parquet, otherwise the first rows are printed.  On a
cluster, submit with spark-submit and set spark.checkpoint.dir to shared
storage.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from hirescope.plans import analytics, charts, cleaning, models, requests, silver, skills, summaries
from hirescope.session import build_session
from hirescope.streaming import incremental


def jobs() -> dict:
    """Every public job of (spark, folder) in the plan modules, by name."""
    found = {}
    for module in (cleaning, analytics, skills, requests, summaries, models, charts, incremental):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_") or name.endswith("_dir"):
                continue
            params = list(inspect.signature(fn).parameters.values())
            needed = [p.name for p in params if p.default is p.empty and p.kind is not p.VAR_KEYWORD]
            if needed == ["spark", "base"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="hirescope", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    clean = sub.add_parser("clean", help="clean a raw feed into the postings table")
    clean.add_argument("feed")
    clean.add_argument("target")
    clean.add_argument("--format", default="parquet", choices=["csv", "parquet", "json"])
    run = sub.add_parser("run", help="run one job over a data folder")
    run.add_argument("job")
    run.add_argument("folder")
    run.add_argument("--output")
    run.add_argument("--show", type=int, default=20)
    sub.add_parser("list", help="list the jobs")
    parser.add_argument("--master", default=None, help="Spark master (default: as submitted, else local)")
    args = parser.parse_args(argv)

    if args.command == "list":
        for name, fn in sorted(jobs().items()):
            summary = (fn.__doc__ or "").strip().splitlines()
            print(f"{name:40s} {summary[0] if summary else ''}")
        return 0
    spark = build_session(args.master, shuffle_partitions=None)
    if args.command == "clean":
        table = silver.run_clean_job(spark, args.feed, args.target, fmt=args.format)
        print(f"wrote {table.count()} postings to {args.target}")
        return 0
    available = jobs()
    if args.job not in available:
        print(f"unknown job {args.job!r}; see 'list'", file=sys.stderr)
        return 2
    result = available[args.job](spark, args.folder)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.show, truncate=80)
    return 0


if __name__ == "__main__":
    sys.exit(main())
