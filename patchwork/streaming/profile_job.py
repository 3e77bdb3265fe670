"""The streaming profile job: both feeds in, profiles, notifications, rejects and
latency samples out.

Each micro-batch is decoded once and persisted, then:
  1. its patches are folded into the incremental profile store (nulls skipped),
  2. one notification per patch is written (after the store, never before),
  3. rejected messages are written with their reason,
  4. one latency sample per patch is written: message timestamp to batch time,
  5. the batch's event counts are written for monitoring.
Every output is written to its own `batch=<id>` folder with overwrite, so a batch
re-run after a failure replaces its own output. Notifications may also go to Kafka.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from patchwork.functions.notify import changed_fields, notification_json
from patchwork.operators.cdc import decode_change
from patchwork.operators.decode import decode_direct
from patchwork.operators.metrics import event_counters, observe_counts, record_latency
from patchwork.operators.profiles import to_patches
from patchwork.sources.files import read_parquet_or_empty
from patchwork.sources.topics import MESSAGE_ID, NOTIFICATION_TOPIC
from patchwork.spec import CAR
from patchwork.streaming import store
from patchwork.streaming.live_metrics import write_metrics
from patchwork.streaming.seen import record, unseen

NOTIFICATION_SCHEMA = "topic string, kafka_partition int, kafka_offset bigint, name2 string, fields array<string>, value string"
REJECT_SCHEMA = "topic string, kafka_partition int, kafka_offset bigint, value string, reason string"
LATENCY_SCHEMA = "topic string, kafka_partition int, kafka_offset bigint, ts timestamp, applied_at timestamp, latency_us bigint"


def decoded_feeds(direct_stream: DataFrame, change_stream: DataFrame) -> DataFrame:
    """Both message streams decoded into one stream of messages with patch columns
    and reasons."""
    return decode_direct(direct_stream).unionByName(decode_change(change_stream))


def notifications(patches: DataFrame) -> DataFrame:
    fields = changed_fields(CAR)
    return patches.select(
        *MESSAGE_ID, F.col("name").alias("name2"), fields.alias("fields"), notification_json(F.col("name"), fields).alias("value")
    )


class ProfileBatchWriter:
    """The foreachBatch function of the job."""

    def __init__(self, out_dir: str, kafka_options: dict | None = None):
        self.out_dir = out_dir
        self.kafka_options = kafka_options

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        # Only rejects are written with their text, so only theirs is kept.
        batch = batch.withColumn("value", F.when(F.col("reason").isNotNull(), F.col("value"))).persist()
        with_copies = to_patches(batch)
        handled = f"{self.out_dir}/seen"
        patches = unseen(with_copies.distinct(), handled, batch_id).persist()
        try:
            # A redelivered copy cannot change the fold, so the store takes the patches
            # as read; the per-patch outputs take one row per message, deduplicated on
            # the narrow patch rows rather than on message text, and none for messages
            # that an earlier batch has handled.
            store.write_batch(with_copies, f"{self.out_dir}/store", batch_id)
            notes = notifications(patches)
            notes.write.mode("overwrite").parquet(f"{self.out_dir}/notifications/batch={batch_id}")
            if self.kafka_options:
                (notes.select(F.lit(NOTIFICATION_TOPIC).alias("topic"), "value").write.format("kafka")
                 .options(**self.kafka_options).save())
            rejects = batch.where(F.col("reason").isNotNull()).select(*MESSAGE_ID, "value", "reason").distinct()
            unseen(rejects, handled, batch_id).write.mode("overwrite").parquet(f"{self.out_dir}/rejects/batch={batch_id}")
            applied = F.current_timestamp()
            patches.select(
                *MESSAGE_ID, "ts", applied.alias("applied_at"), record_latency(F.col("ts"), applied).alias("latency_us")
            ).write.mode("overwrite").parquet(f"{self.out_dir}/latency/batch={batch_id}")
            write_metrics(batch.agg(*event_counters()), F.lit("events"), f"{self.out_dir}/metrics", batch_id)
            record(batch.select(*MESSAGE_ID), handled, batch_id)
        finally:
            patches.unpersist()
            batch.unpersist()


def start_profile_job(direct_stream: DataFrame, change_stream: DataFrame, out_dir: str, checkpoint: str,
                      available_now: bool = True, kafka_options: dict | None = None,
                      query_name: str | None = None) -> StreamingQuery:
    """Start the job. With `available_now` it processes what is there and stops."""
    decoded = observe_counts(decoded_feeds(direct_stream, change_stream))
    writer = decoded.writeStream.foreachBatch(ProfileBatchWriter(out_dir, kafka_options)).option(
        "checkpointLocation", checkpoint
    )
    if query_name:
        writer = writer.queryName(query_name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def profile_table(spark: SparkSession, stored: DataFrame, out_dir: str) -> DataFrame:
    """The stored table with everything the job wrote applied."""
    return store.profiles_from_store(stored, store.read_store_rows(spark, f"{out_dir}/store"))


def notification_table(spark: SparkSession, out_dir: str) -> DataFrame:
    """Every notification written. There is one per message even when a message was read in
    two batches: each batch writes its own once and leaves out those of earlier batches."""
    notes = read_parquet_or_empty(spark, f"{out_dir}/notifications", NOTIFICATION_SCHEMA)
    return notes.select(*[c.split()[0] for c in NOTIFICATION_SCHEMA.split(", ")])


def reject_table(spark: SparkSession, out_dir: str) -> DataFrame:
    rejects = read_parquet_or_empty(spark, f"{out_dir}/rejects", REJECT_SCHEMA)
    return rejects.select("topic", "kafka_partition", "kafka_offset", "value", "reason").distinct()


def latency_table(spark: SparkSession, out_dir: str) -> DataFrame:
    """Latency samples with the batch that applied them."""
    schema = LATENCY_SCHEMA + ", batch int"
    return read_parquet_or_empty(spark, f"{out_dir}/latency", schema)
