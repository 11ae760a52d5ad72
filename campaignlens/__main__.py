"""Run one job from the command line.

    python -m campaignlens list
    python -m campaignlens run weekly_attrition --tables /data/crm --output /data/out/attrition

On a cluster, submit this file with ``spark-submit`` (the package shipped
with ``--py-files``) followed by the same arguments.

``--tables`` is the folder holding ``<table>.parquet`` for the nine CRM
tables. Jobs that store results write under ``spark.checkpoint.dir``; give
``--shared`` only when the session has none set. With ``--output`` the
result is written as Parquet (replacing that folder), else ``--show`` rows
are printed. ``--store`` is where a job that stores its results keeps them: a
second call with the same folder resumes a stopped run or replaces a finished one.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from campaignlens.plans import jobs


def job_names() -> list[str]:
    return sorted(name.removeprefix("run_") for name in jobs.__all__)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="campaignlens", description="Campaign analytics jobs on Spark.")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job", choices=job_names())
    run.add_argument("--tables", required=True, help="folder of the CRM tables")
    run.add_argument("--shared", help="shared folder for stored output, when spark.checkpoint.dir is unset")
    run.add_argument("--store", help="folder of a job that stores its results; give it again to resume or replace them")
    run.add_argument("--output", help="write the result here as Parquet")
    run.add_argument("--show", type=int, default=20, help="rows to print when there is no --output")
    args = parser.parse_args(argv)

    if args.command == "list":
        for name in job_names():
            print(f"{name}: {getattr(jobs, 'run_' + name).__doc__.splitlines()[0]}")
        return 0

    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"campaignlens {args.job}").getOrCreate()
    if args.shared and not (spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()):
        spark.sparkContext.setCheckpointDir(args.shared)
    job = getattr(jobs, f"run_{args.job}")
    if args.store and "output" not in inspect.signature(job).parameters:
        parser.error(f"{args.job} stores nothing, so it takes no --store")
    df = job(spark, args.tables, args.store) if args.store else job(spark, args.tables)
    if args.output:
        df.write.mode("overwrite").parquet(args.output)
    else:
        df.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
