"""Run one named job from the command line and print or save its result.

    python -m carelake <job> <source_dir> [--out DIR] [--show N] [--save PATH]

``source_dir`` holds the raw tables (``<name>.parquet`` or ``<name>.csv``).
Jobs that write use ``--out`` or, without it, the cluster's checkpoint folder.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from carelake.plans.catalog import JOBS
from carelake.session import ensure_utc, scale_settings


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="carelake", description="Run a hospital data job on Spark.")
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("source_dir")
    parser.add_argument("--out", default=None, help="folder for the tables a job writes")
    parser.add_argument("--show", type=int, default=20, help="rows to print")
    parser.add_argument("--save", default=None, help="write the result as Parquet to this path")
    parser.add_argument("--input-bytes", type=int, default=None,
                        help="size of the input, to size shuffle and scan partitions")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"carelake-{args.job}").getOrCreate()
    ensure_utc(spark)
    if args.input_bytes:
        for key, value in scale_settings(args.input_bytes).items():
            spark.conf.set(key, value)
    job = JOBS[args.job]
    kwargs = {"out_dir": args.out} if args.out and "out_dir" in inspect.signature(job).parameters else {}
    result = job(spark, args.source_dir, **kwargs)
    if args.save:
        result.write.mode("overwrite").parquet(args.save)
    result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
