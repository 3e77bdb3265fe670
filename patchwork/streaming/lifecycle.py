"""Profiles that follow their upstream rows: moved when a row is renamed, removed with it.

A removal has its record's place in patch order, like a patch. The store keeps, per key, each
attribute's last value with its place, the place of the last patch and that of the last
removal. What lies before the removal no longer counts, so a removal may arrive late, early
or twice, and batches may be cut anywhere.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from patchwork.operators.cdc import decode_change
from patchwork.operators.decode import decode_direct
from patchwork.operators.profiles import ORDER_TYPE, patch_order, stored_order
from patchwork.sources.topics import MESSAGE_ID
from patchwork.spec import CAR, ProfileSpec
from patchwork.streaming.levels import read_batches, write_batch

REJECT_SCHEMA = "topic string, kafka_partition int, kafka_offset bigint, value string, reason string"


def store_schema(spec: ProfileSpec = CAR) -> str:
    values = [f"{a.column} {a.spark_type}, {a.column}_ord {ORDER_TYPE}" for a in spec.attributes]
    return ", ".join([f"{spec.key} string", *values, f"patched_ord {ORDER_TYPE}", f"removed_ord {ORDER_TYPE}"])


def merge_rows(rows: DataFrame, spec: ProfileSpec = CAR) -> DataFrame:
    """Store rows folded to one per key."""
    last = [x for c in spec.columns for x in (F.max_by(c, f"{c}_ord").alias(c), F.max(f"{c}_ord").alias(f"{c}_ord"))]
    return rows.groupBy(spec.key).agg(*last, F.max("patched_ord").alias("patched_ord"), F.max("removed_ord").alias("removed_ord"))


def store_rows(decoded: DataFrame, spec: ProfileSpec = CAR) -> DataFrame:
    """Decoded messages as store rows: one for the key a message patches, one for the key it
    removes."""
    nothing, place = F.lit(None).cast(ORDER_TYPE), F.col("place")
    patch = [x for c in spec.columns for x in (F.col(c), F.when(F.col(c).isNotNull(), place).alias(f"{c}_ord"))]
    blank = [x for a in spec.attributes for x in (F.lit(None).cast(a.spark_type).alias(a.column), nothing.alias(f"{a.column}_ord"))]
    rows = F.array(
        F.struct(F.col(spec.key), *patch, place.alias("patched_ord"), nothing.alias("removed_ord")),
        F.struct(F.col("removed").alias(spec.key), *blank, nothing.alias("patched_ord"), place.alias("removed_ord")),
    )
    placed = decoded.where("reason IS NULL").withColumnRenamed("kafka_ts", "ts").withColumn("place", patch_order())
    return placed.select(F.explode(rows).alias("r")).select("r.*").where(F.col(spec.key).isNotNull())


def profiles(stored: DataFrame, rows: DataFrame, spec: ProfileSpec = CAR) -> DataFrame:
    """The stored table with everything in `rows` applied to it."""
    base = [x for c in spec.columns for x in (F.col(c), F.when(F.col(c).isNotNull(), stored_order()).alias(f"{c}_ord"))]
    before = stored.select(spec.key, *base, stored_order().alias("patched_ord"), F.lit(None).cast(ORDER_TYPE).alias("removed_ord"))
    removed = F.coalesce("removed_ord", F.lit(-1).cast(ORDER_TYPE))
    alive = merge_rows(before.unionByName(rows), spec).where(F.col("patched_ord") > removed)
    return alive.select(spec.key, *[F.when(F.col(f"{c}_ord") > removed, F.col(c)).alias(c) for c in spec.columns])


def decoded_rows(direct: DataFrame, changes: DataFrame) -> DataFrame:
    """Both feeds decoded, with the names that change records remove."""
    return decode_direct(direct).withColumn("removed", F.lit(None).cast("string")).unionByName(decode_change(changes, follow_rows=True))


def start_lifecycle(direct: DataFrame, changes: DataFrame, out_dir: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep the store under `out_dir` current from both message streams, and set rejected
    messages aside, deletes that carry no name among them."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            write_batch(merge_rows(store_rows(batch)), f"{out_dir}/store", batch_id, merge_rows)
            rejects = batch.where("reason IS NOT NULL").select(*MESSAGE_ID, "value", "reason").distinct()
            write_batch(rejects, f"{out_dir}/rejects", batch_id, DataFrame.distinct)
        finally:
            batch.unpersist()

    writer = decoded_rows(direct, changes).writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")).start()


def profile_table(spark: SparkSession, stored: DataFrame, out_dir: str) -> DataFrame:
    return profiles(stored, read_batches(spark, f"{out_dir}/store", store_schema()))


def reject_table(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_batches(spark, f"{out_dir}/rejects", REJECT_SCHEMA).distinct()
