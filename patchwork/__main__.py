"""Run one job over a folder of tables and write its result as Parquet.

    python -m patchwork profiles.current_profiles /data/tables /data/out/current

The job is named by its module and function under `patchwork.plans`. The session
comes from the environment (spark-submit settings or local defaults);
`spark.checkpoint.dir` should name a shared folder on a cluster.
"""

from __future__ import annotations

import argparse
import importlib

from pyspark.sql import SparkSession


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="python -m patchwork", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="module.function under patchwork.plans, e.g. profiles.current_profiles")
    parser.add_argument("folder", help="folder holding the input tables")
    parser.add_argument("output", help="where to write the result (Parquet); must not exist")
    args = parser.parse_args(argv)
    module_name, _, function_name = args.job.rpartition(".")
    job = getattr(importlib.import_module(f"patchwork.plans.{module_name}"), function_name)
    spark = SparkSession.builder.appName(f"patchwork {args.job}").getOrCreate()
    job(spark, args.folder).write.mode("errorifexists").parquet(args.output)


if __name__ == "__main__":
    main()
