"""Second chance for rejected messages: repaired patches enter the profile table at their own
place, the rest is quarantined."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patchwork.operators.profiles import to_patches, with_order
from patchwork.operators.replay import decode_again
from patchwork.plans.feeds import decoded_changes, decoded_direct
from patchwork.plans.profiles import stored_profiles
from patchwork.session import materialize, new_run_dir
from patchwork.sources.files import path_exists
from patchwork.sources.tables import read_current, write_version
from patchwork.streaming.store import fold_for_store, refold, stored_rows


def replay_rejects(rejects: DataFrame, table_dir: str, quarantine_dir: str) -> DataFrame:
    """Read rejects again, upsert what they patch into the table of store rows at `table_dir`
    and write those still rejected to a table at `quarantine_dir`. Both get a new version.
    The table keeps the place of every value in patch order, so a recovered patch replaces
    only older ones, and a second replay changes nothing."""
    read = materialize(decode_again(rejects))
    recovered = fold_for_store(with_order(to_patches(read)))
    write_version(refold(read_current(rejects.sparkSession, table_dir).unionByName(recovered)), table_dir)
    write_version(read.where("reason IS NOT NULL").select("topic", "kafka_partition", "kafka_offset", "kafka_ts", "value", "reason"), quarantine_dir)
    return read


def reject_replay_job(spark: SparkSession, folder: str, run: str | None = None) -> DataFrame:
    """Every rejected message with the patch it gives after repair, or why it is still
    rejected. The profile table and the quarantine are kept under `run`."""
    run = run or new_run_dir(spark, "reject-replay")
    decoded = decoded_direct(spark, folder).unionByName(decoded_changes(spark, folder))
    if not path_exists(spark, f"{run}/profiles"):
        # Patches and rejects come from one reading of the messages; only rejects keep their text.
        decoded = materialize(decoded.withColumn("value", F.when(F.col("reason").isNotNull(), F.col("value"))))
        patches = fold_for_store(with_order(to_patches(decoded)))
        write_version(refold(stored_rows(stored_profiles(spark, folder)).unionByName(patches)), f"{run}/profiles")
    rejects = decoded.where("reason IS NOT NULL").select("topic", "kafka_partition", "kafka_offset", "kafka_ts", "value")
    read = replay_rejects(rejects.distinct(), f"{run}/profiles", f"{run}/quarantine")
    return read.withColumnRenamed("kafka_ts", "ts").select(
        "topic", "kafka_partition", "kafka_offset", "ts", "name", "horsepower", "cylinders", "reason"
    )
