"""Metrics written by running streams cover every batch, also those that progress updates
have forgotten."""

import pytest
from pyspark.sql import functions as F

from patchwork.operators import metrics as mx
from patchwork.plans import jobs, metrics
from patchwork.streaming import live_metrics, profile_job, windows

TIMINGS = "sample_id bigint, task_index int, source string, decoded_ns bigint, reached_ns bigint"


def test_histogram_spans_batches(spark, tmp_path):
    write = live_metrics.LatencyWriter(str(tmp_path))
    rows = [(i, 0, "direct", 1000 * i, 1000 * i + i + 1) for i in range(1500)]
    for batch_id, start in enumerate((0, 700, 1400)):
        for _ in range(1 + (batch_id == 1)):  # the second batch is run twice
            write(spark.createDataFrame(rows[start : start + 700], TIMINGS), batch_id)
    found = live_metrics.read_metrics(spark, f"{tmp_path}/histograms", "q").where("batch = 2").collect()
    got = {r["field"]: r["value"] for r in found}
    assert {r["metric"] for r in found} == {"latestDurations.task-0"}
    assert (got["window_n"], got["min_ns"], got["max_ns"], got["p50"]) == (1000, 501, 1500, 1000.5)
    counts = live_metrics.read_metrics(spark, f"{tmp_path}/durations", "q").where("field = 'count'")
    assert sorted((r["batch"], r["value"]) for r in counts.collect()) == [(0, 700), (1, 700), (2, 100)]


def test_metrics_outlive_progress_updates(spark, sf001, tmp_path):
    folder, keep = str(tmp_path / "in"), "spark.sql.streaming.numRecentProgressUpdates"
    spark.read.parquet(f"{sf001}/stage_timings.parquet").repartition(4).write.parquet(f"{folder}/stage_timings.parquet")
    before = spark.conf.get(keep)
    spark.conf.set(keep, "1")
    try:
        timings = jobs.stream_table(spark, folder, "stage_timings", max_files_per_trigger=1)
        query = live_metrics.start_latency_metrics(timings, str(tmp_path / "out"), str(tmp_path / "checkpoint"))
        query.awaitTermination()
    finally:
        spark.conf.set(keep, before)
    counts = live_metrics.read_metrics(spark, f"{tmp_path}/out/durations", "q").where("field = 'count'")
    assert counts.count() == 4
    assert counts.agg(F.sum("value")).first()[0] == metrics.samples(spark, sf001).count()


def test_event_counter(spark, sf001, tmp_path):
    def rows(frame):
        return sorted(tuple(r) for r in frame.collect())

    assert rows(jobs.event_counter_job(spark, sf001)) == rows(metrics.event_counter_job(spark, sf001))
    decoded = profile_job.decoded_feeds(jobs.direct_message_stream(spark, sf001), jobs.change_message_stream(spark, sf001))
    query = windows.start_event_counter(decoded, str(tmp_path / "out"), str(tmp_path / "checkpoint"))
    query.awaitTermination()
    reported = [p.observedMetrics["events"] for p in query.recentProgress if p.observedMetrics]
    assert sum(r["records"] for r in reported) == sum(r["patches"] + r["rejects"] for r in reported) > 0


@pytest.mark.parametrize("n", [1, 3])
def test_latest_samples_meet_across_splits(spark, n):
    rows = [(i % 2, i) for i in range(400)]
    latest = mx.last_n_samples(spark.createDataFrame(rows, "k int, v int").repartition(7), ["k"], [F.col("v").desc()], n)
    assert sorted(tuple(r) for r in latest.collect()) == sorted((k, v) for k, v in rows if v >= 400 - 2 * n)


def plain_timeline(rows):
    """(task, scrape) -> events, durations and quantiles, from (sample, task, decoded, reached)."""
    out = {}
    for task in {r[1] for r in rows}:
        own = sorted({(reached, sample, decoded) for sample, t, decoded, reached in rows if t == task})
        for scrape in {-(-r[0] // 10**9) * 10**9 for r in own}:
            seen = [r for r in own if r[0] <= scrape]
            timed = [r[0] - r[2] for r in seen if r[2] is not None]
            x, qs = sorted(timed[-1000:]), []
            for p in mx.HISTOGRAM_QUANTILES.values():
                h = p * (len(x) + 1)
                i = int(h)
                qs.append(None if not x else x[0] if h <= 1 else x[-1] if h >= len(x) else x[i - 1] + (h - i) * (x[i] - x[i - 1]))
            out[task, scrape] = (len(seen), len(timed), *qs)
    return out


def test_timeline_slides_over_blocks(spark, monkeypatch):
    """Lost stamps, equal times, clocks below zero and a task that fills several blocks."""
    monkeypatch.setattr(mx, "SLIDE_ROWS", 1300)
    rows = [(i, 0, None if i % 7 == 0 else i * 10**7 - i * i % 9973, i // 3 * 3 * 10**7 - 2 * 10**10) for i in range(4000)]
    rows += [(5000 + i, 1, None, i * 10**9) for i in range(3)] + [(6000, 2, 5, 7)]
    frame = spark.createDataFrame(rows, "sample_id long, task_index int, decoded_ns long, reached_ns long").repartition(5)
    found = mx.metric_timeline(frame.withColumn("duration_ns", F.col("reached_ns") - F.col("decoded_ns"))).collect()
    assert {(r.task_index, r.scrape_ns): tuple(r)[2:] for r in found} == plain_timeline(rows)
    assert len(found) == len({(r.task_index, r.scrape_ns) for r in found})


def test_timeline_ends_with_the_histogram(spark, sf001, tmp_path):
    spark.read.parquet(f"{sf001}/stage_timings.parquet").repartition(3).write.parquet(f"{tmp_path}/in/stage_timings.parquet")
    timings = jobs.stream_table(spark, f"{tmp_path}/in", "stage_timings", max_files_per_trigger=1)
    live_metrics.start_timeline(timings, f"{tmp_path}/out", f"{tmp_path}/checkpoint").awaitTermination()
    found = live_metrics.timeline(spark, f"{tmp_path}/out")
    assert sorted(map(str, found.collect())) == sorted(map(str, jobs.live_metric_timeline(spark, sf001).collect()))
    columns = ["samples", *mx.HISTOGRAM_QUANTILES]
    last = found.groupBy("task_index").agg(F.max_by(F.struct(*columns), "scrape_ns").alias("last")).select("task_index", "last.*")
    assert sorted(map(tuple, last.collect())) == sorted(map(tuple, metrics.latency_metrics_job(spark, sf001).select("task_index", *columns).collect()))
    assert live_metrics.read_metrics(spark, f"{tmp_path}/out/events", "q").select("batch").distinct().count() == 3
