"""Metrics of running streams, written batch by batch for monitoring to read.

A query keeps only its latest progress updates, so each batch also writes its figures to a
`batch=<id>` folder of its own, where none is lost however long the stream runs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from patchwork.operators import metrics as mx
from patchwork.sources.files import read_parquet_or_empty
from patchwork.streaming.levels import read_batches, write_batch

METRIC_SCHEMA = "metric string, field string, value double"
SAMPLE_SCHEMA = "task_index int, sample_id bigint, reached_ns bigint, duration_ns bigint"


def write_metrics(figures: DataFrame, metric: Column, out_dir: str, batch_id: int) -> None:
    """Write every numeric column of `figures` but `task_index` as a row of
    `metric`, `field` and `value`."""
    fields = [c for c in figures.columns if c != "task_index"]
    pairs = F.array(*[F.struct(F.lit(c).alias("field"), F.col(c).cast("double").alias("value")) for c in fields])
    rows = figures.select(metric.alias("metric"), F.explode(pairs).alias("p")).select("metric", "p.field", "p.value")
    rows.write.mode("overwrite").parquet(f"{out_dir}/batch={batch_id}")


def read_metrics(spark: SparkSession, out_dir: str, query: str) -> DataFrame:
    """`query`, `batch`, `metric`, `field` and `value` of every batch written so far."""
    rows = read_parquet_or_empty(spark, out_dir, f"{METRIC_SCHEMA}, batch bigint")
    return rows.select(F.lit(query).alias("query"), "batch", "metric", "field", "value")


class LatencyWriter:
    """Per batch, the spread of its durations (`operationDuration`) and, per task, the
    histogram over the latest 1000 samples of this and all earlier batches."""

    def __init__(self, out_dir: str):
        self.out_dir = out_dir

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark, columns = batch.sparkSession, [c.split()[0] for c in SAMPLE_SCHEMA.split(", ")]
        samples = mx.durations(batch).select(*columns).persist()
        try:
            d = F.col("duration_ns")
            spread = samples.agg(
                F.count("*").alias("count"), F.min(d).alias("min"), F.max(d).alias("max"), F.avg(d).alias("mean"),
                F.stddev_samp(d).alias("stddev"),
            )
            write_metrics(spread, F.lit("operationDuration"), f"{self.out_dir}/durations", batch_id)
            earlier = read_parquet_or_empty(spark, f"{self.out_dir}/window/batch={batch_id - 1}", SAMPLE_SCHEMA)
            latest = mx.last_n_samples(
                samples.unionByName(earlier), ["task_index"], [F.col("reached_ns").desc(), F.col("sample_id").desc()]
            )
            window = f"{self.out_dir}/window/batch={batch_id}"
            latest.write.mode("overwrite").parquet(window)
            histogram = mx.histogram_summary(spark.read.schema(SAMPLE_SCHEMA).parquet(window), ["task_index"], "duration_ns")
            name = F.concat(F.lit("latestDurations.task-"), F.col("task_index"))
            write_metrics(histogram, name, f"{self.out_dir}/histograms", batch_id)
        finally:
            samples.unpersist()


def start_latency_metrics(timings: DataFrame, out_dir: str, checkpoint: str) -> StreamingQuery:
    """Measure what `timings`, a stream of stage timings, holds now, then stop."""
    writer = timings.writeStream.foreachBatch(LatencyWriter(out_dir)).option("checkpointLocation", checkpoint)
    return writer.queryName("latency_histogram").trigger(availableNow=True).start()


def start_timeline(timings: DataFrame, out_dir: str, checkpoint: str) -> StreamingQuery:
    """As `start_latency_metrics`, with each task's records counted too, and every record kept
    for `timeline`, which late ones correct."""
    live = LatencyWriter(out_dir)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            live(batch, batch_id)
            counts = batch.groupBy("task_index").agg(F.count("*").alias("records"))
            write_metrics(counts, F.concat(F.lit("events.task-"), F.col("task_index")), f"{out_dir}/events", batch_id)
            duration = (F.col("reached_ns") - F.col("decoded_ns")).alias("duration_ns")
            records = batch.select("task_index", "sample_id", "reached_ns", duration).distinct()
            write_batch(records, f"{out_dir}/records", batch_id, DataFrame.distinct)
        finally:
            batch.unpersist()

    writer = timings.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return writer.queryName("metric_timeline").trigger(availableNow=True).start()


def timeline(spark: SparkSession, out_dir: str) -> DataFrame:
    """The metrics at every second in which records arrived, over all batches so far."""
    return mx.metric_timeline(read_batches(spark, f"{out_dir}/records", SAMPLE_SCHEMA).distinct())
