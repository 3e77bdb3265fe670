"""Versioned Parquet tables: a table folder holds `v=<n>` versions and readers take the
highest. A write adds the next version, so a job can replace a table it reads from,
and readers see the old or the new version, never a mix."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from patchwork.sources.files import path_exists


def _versions(spark: SparkSession, table_dir: str, unfinished: bool = False) -> list[int]:
    """Numbers of the complete versions, with `unfinished` also of writes that died."""
    if not path_exists(spark, table_dir):
        return []
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(table_dir)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    out = []
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("v=") and (
            unfinished or path_exists(spark, f"{table_dir}/{name}/_SUCCESS")
        ):
            out.append(int(name[2:]))
    return sorted(out)


def read_current(spark: SparkSession, table_dir: str) -> DataFrame:
    versions = _versions(spark, table_dir)
    if not versions:
        raise FileNotFoundError(f"no version of the table at {table_dir}")
    return spark.read.parquet(f"{table_dir}/v={versions[-1]}")


def write_version(frame: DataFrame, table_dir: str) -> DataFrame:
    """Write `frame` as the next version of the table and return that version."""
    spark = frame.sparkSession
    versions = _versions(spark, table_dir, unfinished=True)
    nxt = versions[-1] + 1 if versions else 0
    frame.write.mode("errorifexists").parquet(f"{table_dir}/v={nxt}")
    return spark.read.parquet(f"{table_dir}/v={nxt}")
