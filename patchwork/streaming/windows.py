"""Running message counts, such as patches per topic and minute, kept by adding up batches.

Every batch counts the messages that no earlier batch has handled and writes the counts to
its own `batch=<id>` folder; the total of a group is the sum over the folders. No row is
dropped for being late, a message delivered again counts once, and no state is held in
memory: what is remembered of a message is one bit beside the counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from patchwork.functions.timeparts import utc_minute
from patchwork.operators.metrics import observe_counts
from patchwork.sources.files import read_parquet_or_empty
from patchwork.sources.topics import MESSAGE_ID
from patchwork.streaming.seen import record, unseen


class CountWriter:
    """Counts the distinct messages of a batch by the columns `by`."""

    def __init__(self, out_dir: str, by: list[str]):
        self.out_dir = out_dir
        self.by = by

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        handled = f"{self.out_dir}/seen"
        rows = batch.distinct().persist()
        try:
            counts = unseen(rows, handled, batch_id).groupBy(*self.by).agg(F.count("*").alias("patches"))
            counts.write.mode("overwrite").parquet(f"{self.out_dir}/counts/batch={batch_id}")
            record(rows, handled, batch_id)
        finally:
            rows.unpersist()


def _start(rows: DataFrame, by: list[str], out_dir: str, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = rows.writeStream.foreachBatch(CountWriter(out_dir, by)).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def start_patch_rate(patches: DataFrame, out_dir: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Count patches per topic and UTC minute."""
    rows = patches.select(*MESSAGE_ID, utc_minute(F.col("ts")).alias("window_start"))
    return _start(rows, ["topic", "window_start"], out_dir, checkpoint, available_now)


def window_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """Patches of every topic and minute so far."""
    rows = read_parquet_or_empty(spark, f"{out_dir}/counts", "topic string, window_start timestamp, patches bigint")
    return rows.groupBy("topic", "window_start").agg(F.sum("patches").alias("patches"))


def start_event_counter(decoded: DataFrame, out_dir: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Count valid patches and rejected messages per topic. Each progress update of the
    query also reports the batch's counts as the observed metric `events`."""
    rows = observe_counts(decoded).select(*MESSAGE_ID, F.col("reason").isNull().alias("valid"))
    return _start(rows, ["topic", "valid"], out_dir, checkpoint, available_now)


def event_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """`topic`, `patches` and `rejects` so far."""
    rows = read_parquet_or_empty(spark, f"{out_dir}/counts", "topic string, valid boolean, patches bigint")
    return rows.groupBy("topic").agg(
        F.sum(F.when(F.col("valid"), F.col("patches"))).alias("patches"),
        F.sum(F.when(~F.col("valid"), F.col("patches"))).alias("rejects"),
    )
