"""Source jobs: the topics and log lines read as streams from the earliest offset
and landed in a table, as every downstream job sees them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from patchwork.functions.logline import labels
from patchwork.session import new_run_dir
from patchwork.sources.topics import change_message_stream, direct_message_stream, stream_table


def _land(stream: DataFrame, run: str) -> DataFrame:
    query = (
        stream.writeStream.format("parquet")
        .option("path", f"{run}/out")
        .option("checkpointLocation", f"{run}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return stream.sparkSession.read.parquet(f"{run}/out")


def event_source(spark: SparkSession, folder: str) -> DataFrame:
    """Topic car.create read as a stream of (topic, partition, offset, ts, value)."""
    return _land(direct_message_stream(spark, folder), new_run_dir(spark, "event-source"))


def cdc_source(spark: SparkSession, folder: str) -> DataFrame:
    """The car change topic read as a stream."""
    return _land(change_message_stream(spark, folder), new_run_dir(spark, "cdc-source"))


def log_source(spark: SparkSession, folder: str) -> DataFrame:
    """Container log lines read as a stream, each labelled job=varlogs."""
    lines = stream_table(spark, folder, "container_logs").select("path", "line_no", "line", labels(job="varlogs").alias("labels"))
    return _land(lines, new_run_dir(spark, "log-source"))
