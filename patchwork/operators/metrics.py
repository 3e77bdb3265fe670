"""Latency and counter metrics of the stream job, computed as DataFrame aggregates.

The job stamps each record when it is decoded and again when it reaches the metrics
step; the duration is the difference. A histogram keeps the latest 1000 samples per
task and exports min, max, mean, sample standard deviation and fixed quantiles.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from patchwork.operators.ordered import in_chunks, running_sum
from patchwork.operators.quantiles import sorted_array_quantile

# Quantiles the histogram exports, by output column.
HISTOGRAM_QUANTILES = {"p50": 0.5, "p75": 0.75, "p95": 0.95, "p98": 0.98, "p99": 0.99, "p999": 0.999}
HISTOGRAM_WINDOW = 1000
# Parts in which input splits are first cut to the window, before one task sees a group.
SAMPLE_PARTS = 256
# Durations of a task that one call slides its window over, with those of the window before.
SLIDE_ROWS = 8192
SECOND_NS = 1_000_000_000


def record_latency(start: Column, end: Column) -> Column:
    """Microseconds from `start` to `end` timestamps."""
    return F.unix_micros(end) - F.unix_micros(start)


def durations(timings: DataFrame) -> DataFrame:
    """Decode-to-metrics durations; samples that lost their decode stamp are left out."""
    return timings.where(F.col("decoded_ns").isNotNull()).withColumn(
        "duration_ns", F.col("reached_ns") - F.col("decoded_ns")
    )


def last_n_samples(samples: DataFrame, keys: list[str], order: list[Column], n: int = HISTOGRAM_WINDOW) -> DataFrame:
    """The latest `n` samples per group. The rank filter lets Spark cut each group to
    `n` rows in every input split. The splits' rows then meet in `SAMPLE_PARTS` parts that
    are cut again, so the task that ranks a whole group reads at most `n` rows a part."""
    parted = samples.withColumn("_part", F.spark_partition_id() % SAMPLE_PARTS)
    for by in ([*keys, "_part"], keys):
        rank = F.row_number().over(Window.partitionBy(*by).orderBy(*order))
        parted = parted.withColumn("_rn", rank).where(F.col("_rn") <= n).drop("_rn")
    return parted.drop("_part")


def histogram_summary(window: DataFrame, keys: list[str], value: str) -> DataFrame:
    """Min, max, mean, sample stddev and the histogram quantiles of a bounded window."""
    stats = window.groupBy(*keys).agg(
        F.count(value).alias("window_n"),
        F.min(value).alias("min_ns"),
        F.max(value).alias("max_ns"),
        F.avg(value).alias("mean_ns"),
        F.stddev_samp(value).alias("stddev_ns"),
        F.sort_array(F.collect_list(value)).alias("_sorted"),
    )
    qs = [sorted_array_quantile(F.col("_sorted"), F.col("window_n"), p).alias(name) for name, p in HISTOGRAM_QUANTILES.items()]
    return stats.select(*keys, "window_n", "min_ns", "max_ns", "mean_ns", "stddev_ns", *qs)


def event_counters() -> list[Column]:
    """Aggregates over decoded messages: all of them, valid patches and rejects."""
    return [
        F.count(F.lit(1)).alias("records"),
        F.count(F.when(F.col("reason").isNull(), 1)).alias("patches"),
        F.count(F.when(F.col("reason").isNotNull(), 1)).alias("rejects"),
    ]


def observe_counts(frame: DataFrame, name: str = "events") -> DataFrame:
    """Pass rows through while counting them, valid patches and rejects, as an
    observed metric of the query (reported with each streaming progress update)."""
    return frame.observe(name, *event_counters())


def _quantiles_at(rows: pd.DataFrame, n: int) -> pd.DataFrame:
    """Quantiles over the latest `n` durations up to the last one of each second, from
    consecutive durations of a task numbered by `samples`. A block's last duration counts as
    such too; the durations before a block only fill its first windows."""
    rows = rows.sort_values("samples")
    values, seconds = rows["duration_ns"].to_numpy(np.int64), rows["scrape_ns"].to_numpy()
    marked = np.flatnonzero(rows["own"].to_numpy() & np.append(seconds[1:] != seconds[:-1], True))
    out = np.empty((len(marked), len(HISTOGRAM_QUANTILES)))
    for i, at in enumerate(marked):
        window = np.sort(values[max(0, at + 1 - n) : at + 1]).astype(float)
        h = np.array(list(HISTOGRAM_QUANTILES.values())) * (len(window) + 1)
        low = np.clip(np.floor(h).astype(int), 1, len(window))
        high = np.minimum(low + 1, len(window))
        out[i] = np.where(h <= 1, window[0], window[low - 1] + (h - low) * (window[high - 1] - window[low - 1]))
    found = pd.DataFrame(out, columns=list(HISTOGRAM_QUANTILES))
    return found.assign(task_index=rows["task_index"].iloc[0], samples=rows["samples"].to_numpy()[marked])


def metric_timeline(timings: DataFrame, n: int = HISTOGRAM_WINDOW) -> DataFrame:
    """What a scrape at every whole second of each task's clock would have read: records and
    durations so far, and the quantiles over the latest `n` durations. Seconds in which no
    record arrived have no row.

    `timings` has `task_index`, `sample_id`, `reached_ns` and `duration_ns`, null where a stamp
    was lost. A task's durations are numbered and cut into blocks of `SLIDE_ROWS`, each with the
    `n` before it, so the longest task is spread over many calls."""
    numbered = timings.select(
        "task_index", "duration_ns", F.struct("reached_ns", "sample_id").alias("place"), F.lit(1).alias("one"),
        F.when(F.col("duration_ns").isNull(), 0).otherwise(1).alias("timed"),
    )
    numbered = in_chunks(numbered, ["task_index"], "place")
    for value, total in (("one", "events"), ("timed", "samples")):
        numbered = running_sum(numbered, ["task_index"], "place", "_chunk", value, total)
    reached = F.col("place.reached_ns")
    scrape = (reached + F.pmod(-reached, F.lit(SECOND_NS))).alias("scrape_ns")
    scrapes = numbered.groupBy("task_index", scrape).agg(F.max("events").alias("events"), F.max("samples").alias("samples"))

    timed = numbered.where("timed = 1").select("task_index", scrape, "duration_ns", "samples")
    block, ahead = F.floor((F.col("samples") - 1) / SLIDE_ROWS), F.floor((F.col("samples") + n - 2) / SLIDE_ROWS)
    blocks = timed.select("*", block.alias("first"), F.explode(F.sequence(block, ahead)).alias("block"))
    blocks = blocks.withColumn("own", F.col("first") == F.col("block")).drop("first")
    fields = ", ".join(f"{q} double" for q in HISTOGRAM_QUANTILES)
    found = blocks.groupBy("task_index", "block").applyInPandas(
        lambda rows: _quantiles_at(rows, n), f"{fields}, task_index int, samples long"
    )
    return scrapes.join(found, ["task_index", "samples"], "left").select("task_index", "scrape_ns", "events", "samples", *HISTOGRAM_QUANTILES)
