"""A compact record of the messages a stream has handled, kept beside its outputs.

Offsets are recorded in buckets of 32,768 per partition: a bitmap while some of a bucket's
messages are missing, and one row for a run of buckets without gaps. Records of earlier
batches are merged as the stream goes on, so a batch reads a few files, however many came
before it. A message read again in a later batch is found there and left out. A batch that
is re-run after a failure ignores its own record.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from patchwork.streaming.levels import covering, read_batches, write_batch

BUCKET = 32_768


def _place(rows: DataFrame) -> list[str]:
    return [c for c in ("topic", "kafka_partition") if c in rows.columns]


def _schema(place: list[str]) -> str:
    return ", ".join(["topic string"] * ("topic" in place) + ["kafka_partition int", "bucket long", "until long", "bits binary"])


def _bucket():
    return F.bitmap_bucket_number(F.col("kafka_offset"))


def merge_record(rows: DataFrame) -> DataFrame:
    """Records of several batches as one: bitmaps of a bucket joined, full ones turned into
    runs (`bucket` to `until`, without bits), and runs that touch joined."""
    place = _place(rows)
    partial = rows.where("bits IS NOT NULL").groupBy(*place, "bucket").agg(F.bitmap_or_agg("bits").alias("bits"))
    full = F.bitmap_count("bits") == BUCKET
    partial = partial.select(*place, "bucket", F.col("bucket").alias("until"), F.when(~full, F.col("bits")).alias("bits"))
    runs = rows.where("bits IS NULL").unionByName(partial.where("bits IS NULL"))
    in_order = Window.partitionBy(*place).orderBy("bucket", "until")
    reached = F.max("until").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    starts = runs.withColumn("starts", F.coalesce((F.col("bucket") > reached + 1).cast("int"), F.lit(1)))
    joined = starts.withColumn("run", F.sum("starts").over(in_order.rowsBetween(Window.unboundedPreceding, 0))).groupBy(*place, "run").agg(
        F.min("bucket").alias("bucket"), F.max("until").alias("until")
    )
    joined = joined.select(*place, "bucket", "until", F.lit(None).cast("binary").alias("bits"))
    return partial.where("bits IS NOT NULL").unionByName(joined)


def unseen(rows: DataFrame, seen_dir: str, batch_id: int) -> DataFrame:
    """Rows whose message no batch before `batch_id` has recorded."""
    if not covering(rows.sparkSession, seen_dir, before=batch_id):
        return rows
    place = _place(rows)
    earlier = read_batches(rows.sparkSession, seen_dir, _schema(place), before=batch_id)
    here = rows.select(*place, _bucket().alias("_bucket")).distinct()
    handled = here.join(earlier, place).where("_bucket BETWEEN bucket AND until").groupBy(*place, "_bucket").agg(
        F.bitmap_or_agg(F.coalesce("bits", F.lit(b""))).alias("_bits"), F.max(F.col("bits").isNull()).alias("_all")
    )
    position = F.bitmap_bit_position(F.col("kafka_offset"))
    byte = F.conv(F.hex(F.substring("_bits", (position / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    is_set = F.col("_all") | (F.getbit(byte, (position % 8).cast("int")) == 1)
    joined = rows.withColumn("_bucket", _bucket()).join(handled, [*place, "_bucket"], "left")
    return joined.where(F.col("_all").isNull() | ~is_set).select(rows.columns)


def record(rows: DataFrame, seen_dir: str, batch_id: int) -> None:
    """Record the messages of a batch, once its outputs are written. Merging reads the bitmaps
    twice; they take a bit per message and are kept meanwhile, so the messages are read once."""
    place = _place(rows)
    bits = F.bitmap_construct_agg(F.bitmap_bit_position(F.col("kafka_offset"))).alias("bits")
    bitmaps = rows.withColumn("bucket", _bucket()).groupBy(*place, "bucket").agg(bits).persist()
    try:
        write_batch(merge_record(bitmaps.select(*place, "bucket", F.col("bucket").alias("until"), "bits")), seen_dir, batch_id, merge_record)
    finally:
        bitmaps.unpersist()
