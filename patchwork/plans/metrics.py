"""Latency and counter jobs over the stage timings and the message topics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patchwork.operators import metrics as mx
from patchwork.operators.quantiles import exact_quantiles
from patchwork.plans.feeds import decoded_changes, decoded_direct
from patchwork.sources.topics import MESSAGE_ID, distinct_messages, read_messages


def samples(spark: SparkSession, folder: str) -> DataFrame:
    return mx.durations(read_messages(spark, folder, "stage_timings"))


def latency_metrics_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per task: lifetime sample count and the histogram over its latest 1000 samples."""
    s = samples(spark, folder)
    counts = s.groupBy("task_index").agg(F.count("*").alias("samples"))
    window = mx.last_n_samples(s, ["task_index"], [F.col("reached_ns").desc(), F.col("sample_id").desc()])
    summary = mx.histogram_summary(window, ["task_index"], "duration_ns")
    return counts.join(summary, "task_index").select(
        "task_index", "samples", "window_n", "min_ns", "max_ns", "mean_ns", "stddev_ns", *mx.HISTOGRAM_QUANTILES
    )


def latency_by_source(spark: SparkSession, folder: str) -> DataFrame:
    """Per feed over all samples: count, mean and exact p50 and p99."""
    s = samples(spark, folder)
    means = s.groupBy("source").agg(F.avg("duration_ns").alias("mean_ns"))
    qs = exact_quantiles(s, ["source"], "duration_ns", {"p50": 0.5, "p99": 0.99})
    return qs.join(means, "source").select("source", F.col("n").alias("samples"), "mean_ns", "p50", "p99")


def latency_outliers(spark: SparkSession, folder: str, factor: float = 20.0) -> DataFrame:
    """Samples whose duration exceeds `factor` times their task's exact median."""
    s = samples(spark, folder)
    medians = exact_quantiles(s, ["task_index"], "duration_ns", {"task_median": 0.5}).select("task_index", "task_median")
    return (
        s.join(medians, "task_index")
        .where(F.col("duration_ns") > F.lit(factor) * F.col("task_median"))
        .select(
            "sample_id", "task_index", "duration_ns", "task_median",
            F.try_divide(F.col("duration_ns").cast("double"), F.col("task_median")).alias("ratio"),
        )
    )


def latency_approx_quantiles(spark: SparkSession, folder: str, accuracy: int = 10000) -> DataFrame:
    """Per task: exact count and sketch quantiles (rank error at most 1/accuracy),
    each one of the task's own durations."""
    s = samples(spark, folder)
    q = F.percentile_approx("duration_ns", [0.5, 0.95, 0.99], accuracy)
    return s.groupBy("task_index").agg(F.count("*").alias("samples"), q.alias("_q")).select(
        "task_index", "samples", F.col("_q")[0].alias("q50"), F.col("_q")[1].alias("q95"), F.col("_q")[2].alias("q99")
    )


def latency_anomaly_model(spark: SparkSession, folder: str, train_fraction: float = 0.8, threshold: float = 3.5,
                          accuracy: int = 10000) -> DataFrame:
    """Learn each task's normal latency from its earlier samples and score the later
    ones.

    The profile of a task is the median and the median absolute deviation of
    log-duration over the first `train_fraction` of its samples by arrival. A later
    sample scores (log d - median) / (1.4826 MAD); above `threshold` it is an anomaly.
    Medians come from a quantile sketch, so no task is sorted whole.
    """
    s = samples(spark, folder).where(F.col("duration_ns") > 0).withColumn("log_d", F.log(F.col("duration_ns").cast("double")))
    cut = s.groupBy("task_index").agg(F.percentile_approx("reached_ns", train_fraction, accuracy).alias("cutoff_ns"))
    s = s.join(cut, "task_index")
    train = s.where(F.col("reached_ns") <= F.col("cutoff_ns"))
    med = train.groupBy("task_index").agg(
        F.percentile_approx("log_d", 0.5, accuracy).alias("median_log"), F.count("*").alias("train_samples")
    )
    mad = train.join(med, "task_index").groupBy("task_index").agg(
        F.percentile_approx(F.abs(F.col("log_d") - F.col("median_log")), 0.5, accuracy).alias("mad_log")
    )
    model = med.join(mad, "task_index")
    scored = s.where(F.col("reached_ns") > F.col("cutoff_ns")).join(model, "task_index")
    scale = F.greatest(F.lit(1.4826) * F.col("mad_log"), F.lit(1e-9))
    score = (F.col("log_d") - F.col("median_log")) / scale
    return scored.select(
        "sample_id", "task_index", "source", "duration_ns",
        F.exp("median_log").alias("typical_ns"), score.alias("score"), (score > threshold).alias("is_anomaly"),
        "train_samples",
    )


def event_counter_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per source, valid patches and rejected messages, each distinct message once.
    Both sources appear even with zero counts."""
    cols = ["topic", "kafka_partition", "kafka_offset", "reason"]
    direct = decoded_direct(spark, folder).select(F.lit("direct").alias("source"), *cols)
    cdc = decoded_changes(spark, folder).select(F.lit("cdc").alias("source"), *cols)
    msgs = distinct_messages(direct.unionByName(cdc), ["source", *MESSAGE_ID])
    counts = msgs.groupBy("source").agg(
        F.count(F.when(F.col("reason").isNull(), 1)).alias("patches"),
        F.count(F.when(F.col("reason").isNotNull(), 1)).alias("rejects"),
    )
    sources = spark.createDataFrame([("direct",), ("cdc",)], "source string")
    return sources.join(counts, "source", "left").select(
        "source", F.coalesce("patches", F.lit(0)).cast("bigint").alias("patches"),
        F.coalesce("rejects", F.lit(0)).cast("bigint").alias("rejects"),
    )


# DuckDB statements over the tables stating what the jobs above return. Quantiles
# index the sorted list by the p(n+1) rule.
_QUANTILE = """CASE WHEN {p} * (n + 1) <= 1 THEN s[1]
     WHEN {p} * (n + 1) >= n THEN s[n]
     ELSE s[floor({p} * (n + 1))::BIGINT]
          + ({p} * (n + 1) - floor({p} * (n + 1))) * (s[floor({p} * (n + 1))::BIGINT + 1] - s[floor({p} * (n + 1))::BIGINT]) END"""

LATENCY_BY_SOURCE_SQL = f"""
WITH d AS (SELECT source, reached_ns - decoded_ns AS v FROM stage_timings WHERE decoded_ns IS NOT NULL),
g AS (SELECT source, count(*) AS n, avg(v) AS mean_ns, list_sort(list(v)) AS s FROM d GROUP BY source)
SELECT source, n AS samples, mean_ns, {_QUANTILE.format(p=0.5)} AS p50, {_QUANTILE.format(p=0.99)} AS p99 FROM g
"""

LATENCY_METRICS_JOB_SQL = f"""
WITH d AS (SELECT task_index, sample_id, reached_ns, reached_ns - decoded_ns AS v
           FROM stage_timings WHERE decoded_ns IS NOT NULL),
c AS (SELECT task_index, count(*) AS samples FROM d GROUP BY task_index),
w AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY task_index ORDER BY reached_ns DESC, sample_id DESC) AS rn FROM d)
      WHERE rn <= 1000),
g AS (SELECT task_index, count(*) AS n, min(v) AS min_ns, max(v) AS max_ns, avg(v) AS mean_ns,
             stddev_samp(v) AS stddev_ns, list_sort(list(v)) AS s FROM w GROUP BY task_index)
SELECT g.task_index, samples, n AS window_n, min_ns, max_ns, mean_ns, stddev_ns,
       {_QUANTILE.format(p=0.5)} AS p50, {_QUANTILE.format(p=0.75)} AS p75, {_QUANTILE.format(p=0.95)} AS p95,
       {_QUANTILE.format(p=0.98)} AS p98, {_QUANTILE.format(p=0.99)} AS p99, {_QUANTILE.format(p=0.999)} AS p999
FROM g JOIN c USING (task_index)
"""


def last_n_samples(spark: SparkSession, folder: str, n: int = mx.HISTOGRAM_WINDOW) -> DataFrame:
    """Each task's latest `n` samples (by reached_ns, then sample_id)."""
    s = samples(spark, folder)
    return mx.last_n_samples(s, ["task_index"], [F.col("reached_ns").desc(), F.col("sample_id").desc()], n).select(
        "sample_id", "task_index", "source", "reached_ns", "duration_ns"
    )
