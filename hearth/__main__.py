"""Command line: run the preparation or one job and write the results as parquet.

    python -m hearth prepare <input folder> <output folder> [--strict]
    python -m hearth run <job> <input folder> <output folder>
    python -m hearth list

The input folder holds ``<table>.parquet`` for listings, municipalities,
pop_density (and listing_updates for the snapshot and stream jobs). The session
comes from the environment, so ``spark-submit`` settings apply.
"""

from __future__ import annotations

import argparse
import sys


def jobs() -> dict:
    from hearth.plans import comparables, effects, files, history, market, models, pipeline, placement, properties, reports, snapshots, steps, streams

    found = {}
    for module in (steps, pipeline, placement, reports, snapshots, history, properties, market, effects, files, models, comparables, streams):
        for name in getattr(module, "__all__", None) or dir(module):
            fn = getattr(module, name)
            if callable(fn) and getattr(fn, "__module__", "") == module.__name__ and not name.startswith("_"):
                code = getattr(fn, "__code__", None)
                if code is not None and code.co_varnames[:2] == ("spark", "base") and name != "prepare_listings":
                    found[name] = fn
    return found


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(prog="python -m hearth", description=__doc__.split("\n")[0])
    sub = parser.add_subparsers(dest="command", required=True)
    prep = sub.add_parser("prepare", help="import, enrich, clean and model the listings; write all tables")
    prep.add_argument("input")
    prep.add_argument("output")
    prep.add_argument("--strict", action="store_true", help="fail on values the cleaning cannot handle")
    run = sub.add_parser("run", help="run one job and write its result")
    run.add_argument("job")
    run.add_argument("input")
    run.add_argument("output")
    sub.add_parser("list", help="list the jobs")
    args = parser.parse_args(argv)

    if args.command == "list":
        for name in sorted(jobs()):
            print(name)
        return 0

    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName("hearth").getOrCreate()
    if args.command == "prepare":
        from hearth.plans.pipeline import prepare_listings

        prepare_listings(spark, args.input, args.output.rstrip("/"), strict=args.strict)
        return 0
    table = jobs().get(args.job)
    if table is None:
        print(f"unknown job {args.job!r}; see 'python -m hearth list'", file=sys.stderr)
        return 2
    table(spark, args.input).write.mode("overwrite").parquet(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
