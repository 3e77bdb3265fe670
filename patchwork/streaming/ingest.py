"""Ingest streams: one feed decoded into a patch table and a reject table.

Each micro-batch writes its valid patches and its rejects to `batch=<id>` folders
with overwrite; together with the checkpoint this makes a restart resume where it
stopped, and a re-run batch replace its own output instead of repeating rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from patchwork.sources.files import read_parquet_or_empty
from patchwork.streaming.seen import record, unseen

INGEST_SCHEMA = (
    "kafka_partition int, kafka_offset bigint, ts timestamp, name string, horsepower bigint, cylinders bigint, reason string"
)
PATCH_ID = ["kafka_partition", "kafka_offset"]


class IngestBatchWriter:
    def __init__(self, out_dir: str):
        self.out_dir = out_dir

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        rows = batch.withColumnRenamed("kafka_ts", "ts").persist()
        try:
            # Copies decode to identical rows: deduplicate the narrow patch rows, and
            # the rejects (a small share) with their text.
            patches = rows.where(F.col("reason").isNull()).select(*PATCH_ID, "ts", "name", "horsepower", "cylinders").distinct()
            rejects = rows.where(F.col("reason").isNotNull()).select(*PATCH_ID, "ts", "value", "reason").distinct()
            for name, part in (("patches", patches), ("rejects", rejects)):
                fresh = unseen(part, f"{self.out_dir}/seen", batch_id)
                fresh.write.mode("overwrite").parquet(f"{self.out_dir}/{name}/batch={batch_id}")
            record(rows.select(*PATCH_ID), f"{self.out_dir}/seen", batch_id)
        finally:
            rows.unpersist()


def start_ingest(messages: DataFrame, decoder: Callable[[DataFrame], DataFrame], out_dir: str, checkpoint: str,
                 available_now: bool = True) -> StreamingQuery:
    writer = decoder(messages).writeStream.foreachBatch(IngestBatchWriter(out_dir)).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def ingest_table(spark: SparkSession, out_dir: str) -> DataFrame:
    """Patches and rejects written so far, one row per message."""
    patches = read_parquet_or_empty(
        spark, f"{out_dir}/patches", "kafka_partition int, kafka_offset bigint, ts timestamp, name string, horsepower bigint, cylinders bigint"
    ).withColumn("reason", F.lit(None).cast("string"))
    rejects = read_parquet_or_empty(
        spark, f"{out_dir}/rejects", "kafka_partition int, kafka_offset bigint, ts timestamp, value string, reason string"
    ).select(
        *PATCH_ID, "ts", F.lit(None).cast("string").alias("name"), F.lit(None).cast("bigint").alias("horsepower"),
        F.lit(None).cast("bigint").alias("cylinders"), "reason",
    )
    cols = [c.split()[0] for c in INGEST_SCHEMA.split(", ")]
    return patches.select(*cols).unionByName(rejects.select(*cols)).distinct()
