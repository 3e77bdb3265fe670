"""Publishing tables as keyed messages, and global ordinals without a single task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patchwork.session import materialize


def with_ordinals(frame: DataFrame, order_col: str, partitions: int | None = None) -> DataFrame:
    """Add `ordinal`, 1..n in ascending order of `order_col` (code-point order for
    text). The table is range-partitioned and sorted, each partition is numbered
    locally, and a small table of per-partition counts gives every partition its
    starting ordinal, so no task holds more than its own range. The number of ranges
    follows the session's shuffle settings unless `partitions` is given."""
    count = [partitions] if partitions else []
    ranged = materialize(
        frame.repartitionByRange(*count, order_col)
        .sortWithinPartitions(order_col)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_mid", F.monotonically_increasing_id())
    )
    counts = ranged.groupBy("_pid").agg(F.count("*").alias("_n"), F.min("_mid").alias("_first"))
    starts = counts.selectExpr(
        "_pid", "_first", "coalesce(sum(_n) over (order by _pid rows between unbounded preceding and 1 preceding), 0) as _start"
    )
    return ranged.join(F.broadcast(starts), "_pid").withColumn(
        "ordinal", F.col("_start") + (F.col("_mid") - F.col("_first")) + 1
    ).drop("_pid", "_mid", "_first", "_start")


def publish_keyed(messages: DataFrame, path: str | None = None, topic: str | None = None, **kafka_options: str) -> None:
    """Write `key` and `value` messages to a folder, or to a Kafka topic when
    `topic` and `kafka.*` options are given."""
    if topic:
        messages.select("key", "value").write.format("kafka").option("topic", topic).options(**kafka_options).save()
    if path:
        messages.write.mode("errorifexists").parquet(path)
