"""Command line: run the quarterly job, or one job, with spark-submit.

    spark-submit -m concordia quarterly --source DIR --output DIR [--redo] [--changed-only]
    spark-submit -m concordia job NAME --source DIR --output DIR

`quarterly` writes every stage below `--output` and prints the rows per stage; `job` saves the
named job's result as Parquet at `--output`. The session must name a shared `spark.checkpoint.dir`.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from concordia.plans import jobs, pipeline
from concordia.session import configure
from concordia.sources.inputs import load_inputs


def job_names() -> list[str]:
    return sorted(
        name for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if not name.startswith("_") and fn.__module__ == jobs.__name__
    )


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="concordia")
    sub = parser.add_subparsers(dest="command", required=True)
    q = sub.add_parser("quarterly", help="run or resume the quarterly harmonization")
    q.add_argument("--source", required=True, help="folder holding the five input tables")
    q.add_argument("--output", required=True, help="folder for the stage tables")
    q.add_argument("--redo", action="store_true", help="redo every stage instead of resuming")
    q.add_argument("--changed-only", action="store_true", help="deliver only the edges of mismatching keys")
    j = sub.add_parser("job", help="run one job and save its result")
    j.add_argument("name", choices=job_names())
    j.add_argument("--source", required=True)
    j.add_argument("--output", required=True)
    args = parser.parse_args(argv)

    spark = configure(SparkSession.builder.appName(f"concordia-{args.command}").getOrCreate())
    if args.command == "quarterly":
        counts = pipeline.run_quarterly(
            spark, load_inputs(spark, args.source), args.output,
            resume=not args.redo, changed_only=args.changed_only,
        )
        for row in counts.collect():
            print(f"{row.stage}\t{row.n_rows}")
    else:
        getattr(jobs, args.name)(spark, args.source).write.mode("errorifexists").parquet(args.output)


if __name__ == "__main__":
    main()
