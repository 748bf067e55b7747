"""Run one job from the command line and print or save its result.

    python -m paylake payment_reports.top_payers /data/tables
    python -m paylake medallion.medallion_refresh /data/tables --show 20
    python -m paylake merchants.merchant_type_report /data/tables --out /data/out/type_report

The job is ``<module>.<function>`` under ``paylake.plans`` (or
``streaming.jobs.<function>``); it is called as ``function(spark, data_dir)``.
"""

from __future__ import annotations

import argparse
import importlib

from pyspark.sql import SparkSession


def resolve(job: str):
    """The job function named ``module.function`` (under ``paylake.plans``)."""
    module_name, _, func = job.rpartition(".")
    package = "paylake" if module_name.startswith("streaming") else "paylake.plans"
    module = importlib.import_module(f"{package}.{module_name}")
    return getattr(module, func)


def main(argv: list[str] | None = None) -> None:
    """Parse the command line, run the job and print or save its rows."""
    parser = argparse.ArgumentParser(prog="python -m paylake", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", help="module.function, e.g. payment_reports.top_payers")
    parser.add_argument("data_dir", help="folder holding payment_txns.parquet, merchant_docs.parquet, ...")
    parser.add_argument("--show", type=int, default=20, help="rows to print (default 20)")
    parser.add_argument("--out", help="write the result as parquet to this new folder instead of printing")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"paylake {args.job}").getOrCreate()
    result = resolve(args.job)(spark, args.data_dir)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
