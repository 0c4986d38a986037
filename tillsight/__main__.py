"""Run one job from the command line.

    python -m tillsight JOB BASE [--output DIR] [--show N] [--save PATH] [--master URL]

BASE is the folder holding the raw exports.  Without --save the first N rows
of the result are printed; with --save the whole result is written as Parquet.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from tillsight.plans.catalog import JOBS
from tillsight.plans.inputs import OUTPUT_DIR_CONF


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m tillsight", description="Run a tillsight job.")
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("base", help="folder holding the raw exports (NAME.parquet or NAME.csv)")
    parser.add_argument("--output", help="where jobs publish their tables")
    parser.add_argument("--show", type=int, default=20, help="rows to print")
    parser.add_argument("--save", help="write the whole result here as Parquet instead of printing")
    parser.add_argument("--master", help="Spark master URL (default: the environment's)")
    args = parser.parse_args(argv)

    builder = SparkSession.builder.appName(f"tillsight-{args.job}").config("spark.ui.enabled", "false")
    if args.master:
        builder = builder.master(args.master)
    spark = builder.getOrCreate()
    if args.output:
        spark.conf.set(OUTPUT_DIR_CONF, args.output)
    result = JOBS[args.job](spark, args.base)
    if args.save:
        result.write.mode("overwrite").parquet(args.save)
    else:
        result.show(args.show, truncate=False)
    spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
