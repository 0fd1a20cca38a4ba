"""Run one job from the command line.

    spark-submit --py-files tillroll.zip tillroll/__main__.py JOB SOURCE [--out FOLDER] [--as-of "..."]
    python -m tillroll JOB SOURCE ...

JOB is any function of :mod:`tillroll.plans.jobs` that takes (spark, source);
SOURCE is the folder of ``<table>.parquet`` files. The result is written as
Parquet to a new FOLDER, or its first rows are printed.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import DataFrame, SparkSession

from tillroll.plans import jobs


def job_names() -> list[str]:
    return sorted(
        name for name, fn in vars(jobs).items()
        if inspect.isfunction(fn) and fn.__module__ == jobs.__name__
        and list(inspect.signature(fn).parameters) == ["spark", "source"]
        and inspect.signature(fn).return_annotation in ("DataFrame", DataFrame)
    )


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tillroll", description="Run one tillroll job.")
    parser.add_argument("job", choices=job_names())
    parser.add_argument("source", help="folder holding the <table>.parquet files")
    parser.add_argument("--out", help="new folder for the result as Parquet")
    parser.add_argument("--as-of", help="report clock, wall-clock time without zone")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"tillroll-{args.job}").getOrCreate()
    if args.as_of:
        spark.conf.set("tillroll.asOf", args.as_of)
    result = getattr(jobs, args.job)(spark, args.source)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(20, truncate=False)


if __name__ == "__main__":
    main()
