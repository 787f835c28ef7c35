"""Run one catalogue job from the command line and store its result.

    python -m lexicard JOB TABLES_DIR OUTPUT_DIR [--day YYYY-MM-DD]

JOB is the name of a job function in ``lexicard.plans`` (for example
``localized_catalogue`` or ``search_match_counts``); TABLES_DIR holds the
tables as ``<name>.parquet``. The result is written as Parquet to
OUTPUT_DIR, replacing what was there. Submit it with ``spark-submit`` to run
on a cluster; the session's own settings (master, checkpoint folder) apply.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import DataFrame, SparkSession

from lexicard.plans import catalogue, ingest, pages, refresh, search, snapshots, streams

MODULES = (catalogue, search, snapshots, pages, ingest, refresh, streams)


def find_job(name: str):
    for module in MODULES:
        fn = getattr(module, name, None)
        if callable(fn) and not name.startswith("_"):
            sig = inspect.signature(fn)
            returns = sig.return_annotation
            if list(sig.parameters)[:2] == ["spark", "data_dir"] and returns in ("DataFrame", DataFrame):
                return fn
    raise SystemExit(f"unknown job: {name}")


def main(argv: list[str] | None = None) -> str:
    parser = argparse.ArgumentParser(prog="python -m lexicard", description=__doc__.split("\n")[0])
    parser.add_argument("job")
    parser.add_argument("tables_dir")
    parser.add_argument("output_dir")
    parser.add_argument("--day", help="snapshot or run date, for jobs that take one")
    args = parser.parse_args(argv)
    fn = find_job(args.job)
    spark = SparkSession.builder.appName(f"lexicard {args.job}").getOrCreate()
    kwargs = {"day": args.day} if args.day and "day" in inspect.signature(fn).parameters else {}
    fn(spark, args.tables_dir, **kwargs).write.mode("overwrite").parquet(args.output_dir)
    return args.output_dir


if __name__ == "__main__":
    main()
