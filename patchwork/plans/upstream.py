"""The upstream cars table: a replica of it, and where profiles depart from it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patchwork.operators.cdc import live_rows, row_states
from patchwork.plans.profiles import profiles_after_stream
from patchwork.session import new_run_dir
from patchwork.sources.topics import change_message_stream, change_messages
from patchwork.streaming.replica import history_table, replica_table, start_history, start_replica


def upstream_table_replica(spark: SparkSession, folder: str, run: str | None = None) -> DataFrame:
    """Stream the car change records into a copy of the upstream table. Running it again
    with the same `run` folder resumes where it stopped."""
    run = run or new_run_dir(spark, "upstream-replica")
    start_replica(change_message_stream(spark, folder), f"{run}/out", f"{run}/checkpoint").awaitTermination()
    return replica_table(spark, f"{run}/out")


def upstream_table_history(spark: SparkSession, folder: str, run: str | None = None) -> DataFrame:
    """Stream the car change records into a history of the upstream table, a row per version.
    Running it again with the same `run` folder resumes where it stopped."""
    run = run or new_run_dir(spark, "upstream-history")
    start_history(change_message_stream(spark, folder), f"{run}/out", f"{run}/checkpoint").awaitTermination()
    return history_table(spark, f"{run}/out")


def profile_upstream_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Upstream rows whose profile, the one of exactly their name, is missing or holds other
    values. Nulls equal each other and nothing else."""
    upstream = live_rows(row_states(change_messages(spark, folder)))
    profiles = profiles_after_stream(spark, folder).select(
        F.col("name").alias("profile"), F.col("horsepower").alias("profile_horsepower"), F.col("cylinders").alias("profile_cylinders")
    )
    same = F.col("horsepower").eqNullSafe(F.col("profile_horsepower")) & F.col("cylinders").eqNullSafe(F.col("profile_cylinders"))
    problem = F.when(F.col("profile").isNull(), "missing").when(~same, "different")
    return (
        upstream.join(profiles, F.col("name") == F.col("profile"), "left").withColumn("problem", problem)
        .where(F.col("problem").isNotNull())
        .select("upstream_id", "name", "problem", "horsepower", "profile_horsepower", "cylinders", "profile_cylinders")
    )
