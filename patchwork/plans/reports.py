"""Reports on messages, patches and profiles: redelivery, lateness, gaps, rejects,
skew, feed conflicts, key variants, completeness and coercion quality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from patchwork.functions import json_values as jv
from patchwork.functions.tasks import fold_keys
from patchwork.functions.timeparts import utc_date, utc_hour
from patchwork.operators import profiles as prof
from patchwork.operators.cdc import with_envelope
from patchwork.operators.decode import fence
from patchwork.operators.inventory import field_inventory
from patchwork.operators.ordered import running_max_before
from patchwork.operators.quality import coercion_audit
from patchwork.operators.segments import segment
from patchwork.plans.feeds import patches_with_copies
from patchwork.plans.ingest import wide_profiles
from patchwork.plans.profiles import (
    all_patches,
    change_notification_feed,
    profiles_after_stream,
    rejected_messages,
    stored_profiles,
)
from patchwork.sources.topics import CARS_CHANGE_TOPIC, DIRECT_TOPIC, change_messages, direct_messages, read_table
from patchwork.spec import CAR, CAR_WIDE

# Offsets per chunk when scanning a partition in offset order.
OFFSET_CHUNK = 1 << 16


def raw_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Every row read from both topic tables, with the columns that make a copy."""
    direct = read_table(spark, folder, "car_events").select(
        F.lit(DIRECT_TOPIC).alias("topic"), "kafka_partition", "kafka_offset", "kafka_ts", "msg_key", "value"
    )
    changes = read_table(spark, folder, "cdc_messages").select(
        "topic", "kafka_partition", "kafka_offset", "kafka_ts", F.lit(None).cast("string").alias("msg_key"), "value"
    )
    return direct.unionByName(changes)


def duplicate_message_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per topic and partition: rows read, distinct messages, extra copies, and
    messages whose copies differ.

    Copies are compared by timestamp, key and a fingerprint of the body (two
    independent hashes and the length, about 100 bits), so the shuffle carries a few
    bytes per row instead of the message text. Two hash aggregates: distinct contents
    per message, then contents per message."""
    raw = raw_messages(spark, folder)
    body = F.struct(F.xxhash64("value").alias("h1"), F.hash("value").alias("h2"), F.length("value").alias("n"))
    content = raw.select("topic", "kafka_partition", "kafka_offset", "kafka_ts", "msg_key", body.alias("body"))
    rows = content.groupBy("topic", "kafka_partition").agg(F.count("*").alias("rows"))
    variants = content.distinct().groupBy("topic", "kafka_partition", "kafka_offset").agg(F.count("*").alias("variants"))
    per_partition = variants.groupBy("topic", "kafka_partition").agg(
        F.count("*").alias("messages"), F.count(F.when(F.col("variants") > 1, 1)).alias("conflicting")
    )
    return rows.join(per_partition, ["topic", "kafka_partition"]).select(
        "topic", "kafka_partition", "rows", "messages", (F.col("rows") - F.col("messages")).alias("extra_copies"), "conflicting"
    )


def distinct_positions(spark: SparkSession, folder: str) -> DataFrame:
    return (
        raw_messages(spark, folder)
        .groupBy("topic", "kafka_partition", "kafka_offset")
        .agg(F.max("kafka_ts").alias("kafka_ts"))
    )


def late_message_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per topic and partition: messages, how many run behind an earlier offset's
    timestamp, and the largest lag in microseconds. The running maximum over offsets
    is computed per chunk of offsets with a carry, so one busy partition is spread
    over many tasks."""
    msgs = distinct_positions(spark, folder).withColumn(
        "_chunk", F.floor(F.col("kafka_offset") / OFFSET_CHUNK).cast("bigint")
    )
    scanned = running_max_before(msgs, ["topic", "kafka_partition"], "kafka_offset", "_chunk", "kafka_ts", "_prev_max")
    lag = F.unix_micros("_prev_max") - F.unix_micros("kafka_ts")
    late = F.col("_prev_max") > F.col("kafka_ts")
    return scanned.groupBy("topic", "kafka_partition").agg(
        F.count("*").alias("messages"),
        F.count(F.when(late, 1)).alias("late"),
        F.coalesce(F.max(F.when(late, lag)), F.lit(0)).cast("bigint").alias("max_lag_us"),
    )


def offset_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Per topic and partition: offset range, distinct offsets, and offsets missing."""
    return distinct_positions(spark, folder).groupBy("topic", "kafka_partition").agg(
        F.min("kafka_offset").alias("min_offset"),
        F.max("kafka_offset").alias("max_offset"),
        F.count("*").alias("messages"),
        (F.max("kafka_offset") - F.min("kafka_offset") + 1 - F.count("*")).alias("missing"),
    )


def reject_reason_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected messages per topic and reason."""
    return rejected_messages(spark, folder).groupBy("topic", "reason").agg(F.count("*").alias("rejects"))


def hot_profiles_topk(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    """The `k` names with the most patches and the share that came as direct events.
    Counting is a combining aggregate; the top-k is taken per partition first."""
    per_name = all_patches(spark, folder).groupBy("name").agg(
        F.count("*").alias("patches"), F.avg((F.col("topic") == DIRECT_TOPIC).cast("double")).alias("direct_share")
    )
    top = per_name.orderBy(F.col("patches").desc(), F.col("name").asc()).limit(k)
    w = Window.orderBy(F.col("patches").desc(), F.col("name").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "name", "patches", "direct_share")


def profile_change_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per topic, how many notifications list each label, and how many list none."""
    feed = change_notification_feed(spark, folder)
    labels = F.when(F.size("fields") == 0, F.array(F.lit("(none)"))).otherwise(F.col("fields"))
    return feed.select("topic", F.explode(labels).alias("label")).groupBy("topic", "label").agg(
        F.count("*").alias("notifications")
    )


def distinct_profiles_approx(spark: SparkSession, folder: str, rsd: float = 0.01) -> DataFrame:
    """Per UTC day: estimated distinct names patched (HyperLogLog++, relative standard
    deviation `rsd`) and the exact patch count."""
    return all_patches(spark, folder).groupBy(utc_date(F.col("ts")).alias("day")).agg(
        F.approx_count_distinct("name", rsd).alias("approx_keys"), F.count("*").alias("patches")
    )


def source_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """For names patched by both feeds: patch counts per feed and which feed supplied
    each current attribute value."""
    ordered = prof.with_order(all_patches(spark, folder))
    o = F.col("_ord")
    per_name = ordered.groupBy("name").agg(
        F.count(F.when(F.col("topic") == DIRECT_TOPIC, 1)).alias("direct_patches"),
        F.count(F.when(F.col("topic") == CARS_CHANGE_TOPIC, 1)).alias("cdc_patches"),
        F.max_by("topic", F.when(F.col("horsepower").isNotNull(), o)).alias("horsepower_from"),
        F.max_by("topic", F.when(F.col("cylinders").isNotNull(), o)).alias("cylinders_from"),
    )
    return per_name.where((F.col("direct_patches") > 0) & (F.col("cdc_patches") > 0))


fold_key = F.pandas_udf(fold_keys, StringType())


def key_variant_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Keys that differ only in case, outer white space or Unicode form. Keys are
    first reduced to distinct values with their patch counts, so the Python fold
    runs once per distinct key, in Arrow batches."""
    counts = all_patches(spark, folder).groupBy(F.col("name").alias("key")).agg(F.count("*").alias("patches"))
    stored = stored_profiles(spark, folder).select(F.col("name").alias("key"), F.lit(0).cast("bigint").alias("patches"))
    keys = counts.unionByName(stored).groupBy("key").agg(F.sum("patches").alias("patches"))
    folded = keys.withColumn("folded", fold_key(F.col("key")))
    best = F.min(F.struct((-F.col("patches")).alias("neg"), F.col("key").alias("key")))
    return (
        folded.groupBy("folded")
        .agg(F.count("*").alias("variants"), F.sum("patches").alias("patches"), best.alias("_best"))
        .where(F.col("variants") >= 2)
        .select("folded", "variants", "patches", F.col("_best.key").alias("canonical"))
    )


def _profiles_with_old(spark: SparkSession, folder: str) -> DataFrame:
    """Profiles after the stream beside their stored values, from one aggregation."""
    rows = prof.stored_as_patches(stored_profiles(spark, folder)).unionByName(
        prof.with_order(patches_with_copies(spark, folder)).select("name", *CAR.columns, "_ord")
    )
    o = F.col("_ord")
    stored_row = F.when(prof.is_stored(o), o)
    return rows.groupBy("name").agg(
        *[F.max_by(F.col(c), F.when(F.col(c).isNotNull(), o)).alias(c) for c in CAR.columns],
        *[F.max_by(F.col(c), stored_row).alias("old_" + c) for c in CAR.columns],
        F.max(prof.is_stored(o).cast("int")).alias("_in_old"),
    )


def profile_vs_store_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Names new after the stream or whose attributes changed against the stored
    table; nulls differ from values, and two nulls are equal."""
    both = _profiles_with_old(spark, folder)
    changed = ~F.col("horsepower").eqNullSafe(F.col("old_horsepower")) | ~F.col("cylinders").eqNullSafe(F.col("old_cylinders"))
    change = F.when(F.col("_in_old") == 0, "new").when(changed, "changed")
    return both.select(
        "name", change.alias("change"), "old_horsepower", F.col("horsepower").alias("new_horsepower"),
        "old_cylinders", F.col("cylinders").alias("new_cylinders"),
    ).where(F.col("change").isNotNull())


def profile_completeness(spark: SparkSession, folder: str, profiles: DataFrame | None = None) -> DataFrame:
    """Counts of profiles, of each attribute present, of complete and empty rows."""
    p = profiles if profiles is not None else profiles_after_stream(spark, folder)
    hp, cyl = F.col("horsepower").isNotNull(), F.col("cylinders").isNotNull()
    return p.agg(
        F.count("*").alias("profiles"),
        F.count(F.when(hp, 1)).alias("with_horsepower"),
        F.count(F.when(cyl, 1)).alias("with_cylinders"),
        F.count(F.when(hp & cyl, 1)).alias("complete"),
        F.count(F.when(~hp & ~cyl, 1)).alias("empty"),
    )


def horsepower_by_cylinders(spark: SparkSession, folder: str, profiles: DataFrame | None = None) -> DataFrame:
    """Per cylinder count (null its own group): profiles, known horsepower and its
    min, max and mean."""
    p = profiles if profiles is not None else profiles_after_stream(spark, folder)
    return p.groupBy("cylinders").agg(
        F.count("*").alias("profiles"),
        F.count("horsepower").alias("known"),
        F.min("horsepower").alias("min_hp"),
        F.max("horsepower").alias("max_hp"),
        F.avg("horsepower").alias("mean_hp"),
    )


def attribute_coercion_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per valid direct message and attribute: presence, JSON type, coerced long."""
    audit = coercion_audit(direct_messages(spark, folder))
    return audit.distinct().select(
        "kafka_partition", "kafka_offset", "attribute", "presence", "json_type", "coerced"
    )


def field_quality_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Messages per attribute, presence and JSON type, with how many fell back to 0."""
    audit = coercion_audit(direct_messages(spark, folder)).distinct()
    return audit.groupBy("attribute", "presence", "json_type").agg(
        F.count("*").alias("messages"), F.count(F.when(F.col("zero_fallback"), 1)).alias("zero_fallbacks")
    )


def cdc_replication_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Per UTC hour of arrival: records and the lag from the upstream change stamp
    (payload.source.ts_ms) to the broker timestamp, in milliseconds."""
    env = with_envelope(change_messages(spark, folder))
    ts_ms = jv.json_integer(jv.field(F.col("_p")["source"], "ts_ms"))
    rows = fence(env.select("kafka_partition", "kafka_offset", "kafka_ts", ts_ms.alias("ts_ms"))).where(F.col("ts_ms").isNotNull())
    rows = rows.distinct()
    lag = F.floor(F.unix_micros("kafka_ts") / 1000).cast("bigint") - F.col("ts_ms")
    return rows.groupBy(utc_hour(F.col("kafka_ts")).alias("hour_start")).agg(
        F.count("*").alias("records"), F.avg(lag).alias("mean_lag_ms"), F.min(lag).alias("min_lag_ms"), F.max(lag).alias("max_lag_ms")
    )


def cdc_deleted_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Upstream car rows deleted during the stream: deletes, last delete time and the
    name the row had then."""
    env = with_envelope(change_messages(spark, folder))
    p = F.col("_p")
    before, after = p["before"], p["after"]
    is_delete = p.isNotNull() & after.isNotNull() & F.is_variant_null(after) & (jv.json_type(before) == "object")
    name = jv.field(before, "name")
    rows = fence(
        env.where(is_delete).select(
            "kafka_partition", "kafka_offset", "kafka_ts",
            jv.json_integer(jv.field(before, "id")).alias("upstream_id"),
            jv.lenient_text(name, jv.json_type(name), jv.number_text(F.col("value"), "payload", "before", "name")).alias("name"),
        )
    ).where(F.col("upstream_id").isNotNull())
    rows = rows.distinct()
    last = F.struct("kafka_ts", "kafka_offset", "kafka_partition")
    return rows.groupBy("upstream_id").agg(
        F.count("*").alias("deletes"), F.max("kafka_ts").alias("deleted_at"), F.max_by("name", last).alias("last_name")
    )


def profile_as_of(spark: SparkSession, folder: str, cutoff: str = "2026-03-05T12:00:00Z") -> DataFrame:
    """Profiles as they stood at `cutoff` (an ISO-8601 instant), from the patches
    stamped up to then. A late message counts by its own timestamp."""
    limit = F.lit(cutoff).cast("timestamp")
    patches = patches_with_copies(spark, folder).where(F.col("ts") <= limit)
    return prof.current_profiles(patches).select("name", "horsepower", "cylinders")


# DuckDB statements over the tables stating what the jobs above return.
_RAW_MESSAGES_SQL = """
  SELECT 'car.create' AS topic, kafka_partition, kafka_offset, kafka_ts, msg_key, value FROM car_events
  UNION ALL
  SELECT topic, kafka_partition, kafka_offset, kafka_ts, NULL, value FROM cdc_messages
"""

OFFSET_GAPS_SQL = f"""
WITH m AS (SELECT DISTINCT topic, kafka_partition, kafka_offset FROM ({_RAW_MESSAGES_SQL}))
SELECT topic, kafka_partition, min(kafka_offset) AS min_offset, max(kafka_offset) AS max_offset,
       count(*) AS messages, max(kafka_offset) - min(kafka_offset) + 1 - count(*) AS missing
FROM m GROUP BY topic, kafka_partition
"""

DUPLICATE_MESSAGE_REPORT_SQL = f"""
WITH r AS ({_RAW_MESSAGES_SQL}),
m AS (SELECT topic, kafka_partition, kafka_offset, count(*) AS copies,
             count(DISTINCT (kafka_ts, msg_key, value)) > 1 AS conflict
      FROM r GROUP BY ALL)
SELECT topic, kafka_partition, sum(copies) AS rows, count(*) AS messages, sum(copies) - count(*) AS extra_copies,
       count(*) FILTER (WHERE conflict) AS conflicting
FROM m GROUP BY topic, kafka_partition
"""

LATE_MESSAGE_REPORT_SQL = f"""
WITH m AS (SELECT topic, kafka_partition, kafka_offset, max(kafka_ts) AS kafka_ts FROM ({_RAW_MESSAGES_SQL}) GROUP BY ALL),
s AS (SELECT *, max(kafka_ts) OVER (PARTITION BY topic, kafka_partition ORDER BY kafka_offset
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_max FROM m)
SELECT topic, kafka_partition, count(*) AS messages, count(*) FILTER (WHERE prev_max > kafka_ts) AS late,
       coalesce(max(CASE WHEN prev_max > kafka_ts THEN epoch_us(prev_max) - epoch_us(kafka_ts) END), 0) AS max_lag_us
FROM s GROUP BY topic, kafka_partition
"""


def topic_schema_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Every field and type that the messages of each topic carry, with the number of messages
    and since when, so that a producer's change shows before it breaks a decoder."""
    return field_inventory(direct_messages(spark, folder).unionByName(change_messages(spark, folder, topics=None)))


def profile_segments(spark: SparkSession, folder: str, segments: int = 8) -> DataFrame:
    """Car profiles grouped by their numeric attributes into segments of similar cars."""
    numbers = [a.column for a in CAR_WIDE.attributes if a.kind != "text"]
    return segment(wide_profiles(spark, folder).select("name", *numbers), numbers, segments).select("name", "segment")
