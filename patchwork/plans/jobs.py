"""Streaming and table-writing jobs. Each runs to completion over what its sources
hold (availableNow), keeps its checkpoint and outputs in a fresh folder under the
session's storage root, and returns its result table read back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patchwork.functions.logline import labels
from patchwork.operators import logs as lg
from patchwork.operators.cdc import decode_change
from patchwork.operators.decode import decode_direct
from patchwork.operators.profiles import to_patches
from patchwork.plans.customers import customer_save_requests
from patchwork.plans.profiles import profile_overwrite_result, stored_profiles
from patchwork.session import new_run_dir
from patchwork.sources.tables import write_version
from patchwork.sources.topics import (
    CARS_CHANGE_TOPIC,
    DIRECT_TOPIC,
    change_message_stream,
    direct_message_stream,
    read_table,
    stream_table,
)
from patchwork.streaming import ingest, lifecycle, live_metrics, profile_job, store, windows
from patchwork.streaming import profile_stream as stateful
from patchwork.streaming import logs as log_streams
from patchwork.streaming.publish import publish_keyed, with_ordinals


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def direct_event_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Stream car.create from the earliest offset into a patch table and a reject table."""
    run = new_run_dir(spark, "direct-ingest")
    _run(ingest.start_ingest(direct_message_stream(spark, folder), decode_direct, f"{run}/out", f"{run}/checkpoint"))
    return ingest.ingest_table(spark, f"{run}/out")


def cdc_change_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the car change topic from the earliest offset into patch and reject tables."""
    run = new_run_dir(spark, "change-ingest")
    _run(ingest.start_ingest(change_message_stream(spark, folder), decode_change, f"{run}/out", f"{run}/checkpoint"))
    return ingest.ingest_table(spark, f"{run}/out")


def run_profile_job(spark: SparkSession, folder: str, run: str | None = None) -> str:
    """Run the streaming profile job over both topics; returns its output folder."""
    run = run or new_run_dir(spark, "profile-job")
    _run(
        profile_job.start_profile_job(
            direct_message_stream(spark, folder), change_message_stream(spark, folder), f"{run}/out", f"{run}/checkpoint"
        )
    )
    return f"{run}/out"


def car_profile_stream_job(spark: SparkSession, folder: str) -> DataFrame:
    """The stored profile table after the streaming job has applied both feeds."""
    out = run_profile_job(spark, folder)
    return profile_job.profile_table(spark, stored_profiles(spark, folder), out)


def profile_lifecycle_job(spark: SparkSession, folder: str, run: str | None = None) -> DataFrame:
    """The stored profile table after both feeds, following upstream rows: inserted values are
    kept, profiles of renamed rows move and those of deleted rows go. Running it again with
    the same `run` folder resumes where it stopped."""
    run = run or new_run_dir(spark, "profile-lifecycle")
    _run(lifecycle.start_lifecycle(
        direct_message_stream(spark, folder), change_message_stream(spark, folder), f"{run}/out", f"{run}/checkpoint"
    ))
    return lifecycle.profile_table(spark, stored_profiles(spark, folder), f"{run}/out")


def change_notification_feed(spark: SparkSession, folder: str) -> DataFrame:
    """The notifications the streaming job published, one folder per batch."""
    return profile_job.notification_table(spark, run_profile_job(spark, folder))


def profile_store_compaction(spark: SparkSession, folder: str) -> DataFrame:
    """Compact the stored table and the job's incremental store into one row per key at a
    new location."""
    out = run_profile_job(spark, folder)
    base = store.stored_rows(stored_profiles(spark, folder))
    return store.compact(base, f"{out}/store", new_run_dir(spark, "profile-store-compacted"))


def live_end_to_end_latency(spark: SparkSession, folder: str) -> DataFrame:
    """Per micro-batch: patches applied and the latency from message timestamp to the
    batch that applied it, in microseconds."""
    samples = profile_job.latency_table(spark, run_profile_job(spark, folder))
    return samples.groupBy("batch").agg(
        F.count("*").alias("patches"),
        F.min("latency_us").alias("min_latency_us"),
        F.avg("latency_us").alias("mean_latency_us"),
        F.max("latency_us").alias("max_latency_us"),
        F.max("applied_at").alias("applied_at"),
    )


def record_latency(spark: SparkSession, folder: str) -> DataFrame:
    """One latency sample per applied patch: message timestamp to the batch time."""
    return profile_job.latency_table(spark, run_profile_job(spark, folder))


def profile_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Profiles kept current by a stateful stream; the final row of every key."""
    run = new_run_dir(spark, "profile-stream")
    patches = to_patches(profile_job.decoded_feeds(direct_message_stream(spark, folder), change_message_stream(spark, folder)))
    _run(stateful.start_profile_stream(patches, f"{run}/out", f"{run}/checkpoint"))
    return stateful.latest_profiles(spark, f"{run}/out")


def patch_rate_per_minute(spark: SparkSession, folder: str) -> DataFrame:
    """Valid patches per topic and UTC minute, counted batch by batch."""
    run = new_run_dir(spark, "patch-rate")
    patches = to_patches(profile_job.decoded_feeds(direct_message_stream(spark, folder), change_message_stream(spark, folder)))
    _run(windows.start_patch_rate(patches, f"{run}/out", f"{run}/checkpoint"))
    return windows.window_counts(spark, f"{run}/out")


def profile_overwrite_store(spark: SparkSession, folder: str, table_dir: str | None = None) -> DataFrame:
    """Write the overwrite-upsert result as the new version of the stored table."""
    table_dir = table_dir or new_run_dir(spark, "car-profiles")
    return write_version(profile_overwrite_result(spark, folder), table_dir)


def customer_save_requests_job(spark: SparkSession, folder: str, table_dir: str | None = None) -> DataFrame:
    """Write the customer table after all saves as its new version."""
    table_dir = table_dir or new_run_dir(spark, "customer-table")
    return write_version(customer_save_requests(spark, folder), table_dir)


def profile_publish_job(spark: SparkSession, folder: str) -> DataFrame:
    """Publish every stored profile as a JSON message keyed by its ordinal by name."""
    out = new_run_dir(spark, "profile-publish")
    profiles = with_ordinals(read_table(spark, folder, "car_profiles"), "name")
    messages = profiles.select(
        F.col("ordinal").cast("string").alias("key"), "name", "horsepower", "cylinders",
        F.to_json(F.struct("name", "horsepower", "cylinders"), {"ignoreNullFields": "false"}).alias("value"),
    )
    publish_keyed(messages, path=out)
    return spark.read.parquet(out)


def _log_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Log lines as a stream, each labelled job=varlogs."""
    return stream_table(spark, folder, "container_logs").select("path", "line_no", "line", labels(job="varlogs").alias("labels"))


def log_search_job(spark: SparkSession, folder: str, search: str = "ERROR|WARN", name: str = "profile-job") -> DataFrame:
    """Stream the log lines through the dashboard search into a table."""
    run = new_run_dir(spark, "log-search")
    _run(log_streams.start_log_job(
        _log_stream(spark, folder),
        lambda s: lg.search_lines(s, search, name, label=("job", "varlogs")).select("path", "line_no", "line", "tag"),
        f"{run}/out", f"{run}/checkpoint",
    ))
    found = spark.read.parquet(f"{run}/out")
    return found.groupBy("path", "line_no").agg(F.min("line").alias("line"), F.min("tag").alias("tag"))


def container_log_parse(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the log lines, parse them, and return the parsed table."""
    run = new_run_dir(spark, "log-parse")
    _run(log_streams.start_log_job(
        _log_stream(spark, folder).drop("labels"), lg.parse_container_lines, f"{run}/out", f"{run}/checkpoint"
    ))
    return spark.read.parquet(f"{run}/out").distinct()


def event_counter_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per source, valid patches and rejected messages counted by a stream, each distinct
    message once. The running query reports the counts of each batch as a metric. Both
    sources appear even with zero counts."""
    run = new_run_dir(spark, "event-counter")
    decoded = profile_job.decoded_feeds(direct_message_stream(spark, folder), change_message_stream(spark, folder))
    _run(windows.start_event_counter(decoded, f"{run}/out", f"{run}/checkpoint"))
    sources = spark.createDataFrame([("direct", DIRECT_TOPIC), ("cdc", CARS_CHANGE_TOPIC)], "source string, topic string")
    return sources.join(windows.event_counts(spark, f"{run}/out"), "topic", "left").select(
        "source", F.coalesce("patches", F.lit(0)).alias("patches"), F.coalesce("rejects", F.lit(0)).alias("rejects")
    )


def live_metric_export(spark: SparkSession, folder: str) -> DataFrame:
    """Every metric that the profile job and the latency stream wrote, batch by batch: event
    counts, the spread of durations, and each task's histogram over its latest samples."""
    out = run_profile_job(spark, folder)
    run = new_run_dir(spark, "live-metrics")
    timings = stream_table(spark, folder, "stage_timings")
    _run(live_metrics.start_latency_metrics(timings, f"{run}/out", f"{run}/checkpoint"))
    events = live_metrics.read_metrics(spark, f"{out}/metrics", "profile_job")
    durations = live_metrics.read_metrics(spark, f"{run}/out/durations", "latency_histogram")
    return events.unionByName(durations).unionByName(
        live_metrics.read_metrics(spark, f"{run}/out/histograms", "latency_histogram")
    )


def live_metric_timeline(spark: SparkSession, folder: str) -> DataFrame:
    """Per task and second of its clock, the event counter and the latency quantiles as
    monitoring would have scraped them."""
    run = new_run_dir(spark, "metric-timeline")
    _run(live_metrics.start_timeline(stream_table(spark, folder, "stage_timings"), f"{run}/out", f"{run}/checkpoint"))
    return live_metrics.timeline(spark, f"{run}/out")
