"""Profile jobs: the merged patch feed, folds into current profiles, and views of them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patchwork.functions.notify import changed_fields, notification_json
from patchwork.operators import profiles as prof
from patchwork.plans.feeds import decoded_changes, decoded_direct, patches_with_copies
from patchwork.sources.topics import MESSAGE_ID, PATCH_TOPIC_ORDER, distinct_messages, read_table
from patchwork.spec import CAR


def all_patches(spark: SparkSession, folder: str) -> DataFrame:
    """Direct and change-record patches in one feed, each distinct message once.

    Messages are decoded before the dedup, so the shuffle moves narrow patch rows
    instead of raw JSON text."""
    patches = distinct_messages(patches_with_copies(spark, folder), MESSAGE_ID)
    return patches.select("topic", "kafka_partition", "kafka_offset", "ts", "name", "horsepower", "cylinders")


def current_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Each name's latest non-null horsepower and cylinders over both feeds."""
    return prof.current_profiles(patches_with_copies(spark, folder)).select("name", "horsepower", "cylinders")


def profiles_keep_inserts(spark: SparkSession, folder: str) -> DataFrame:
    """As `current_profiles`, but inserted and snapshot rows keep their values."""
    patches = patches_with_copies(spark, folder, keep_inserts=True)
    return prof.current_profiles(patches).select("name", "horsepower", "cylinders")


def latest_full_patch(spark: SparkSession, folder: str) -> DataFrame:
    """Each name's last whole patch, nulls included, with the message it came from.
    The topic travels as its rank, so every aggregated column is fixed-width and the
    fold runs as a hash aggregate."""
    ordered = prof.with_order(patches_with_copies(spark, folder)).withColumn("_rank", prof.topic_rank(F.col("topic")))
    folded = prof.fold_latest_row(ordered, CAR, extra=("_rank", "kafka_partition", "kafka_offset"))
    topics = F.array(*[F.lit(t) for t in PATCH_TOPIC_ORDER])
    return folded.select(
        "name", "horsepower", "cylinders", F.try_element_at(topics, F.col("_rank")).alias("topic"), "kafka_partition", "kafka_offset"
    )


def stored_profiles(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "car_profiles").select("name", "horsepower", "cylinders")


def profiles_after_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The stored profile table after every patch is upserted, null attributes
    skipped. Equal to what the streaming profile job leaves behind."""
    return prof.apply_partial(stored_profiles(spark, folder), patches_with_copies(spark, folder)).select(
        "name", "horsepower", "cylinders"
    )


def profile_overwrite_result(spark: SparkSession, folder: str) -> DataFrame:
    """The stored table after whole-patch upserts: a key's last patch sets both
    attributes, nulls erasing stored values."""
    return prof.apply_overwrite(stored_profiles(spark, folder), patches_with_copies(spark, folder)).select(
        "name", "horsepower", "cylinders"
    )


def change_notification_feed(spark: SparkSession, folder: str) -> DataFrame:
    """One notification per valid patch: its key, the labels it sets, and the JSON
    message published for it."""
    patches = all_patches(spark, folder)
    fields = changed_fields(CAR)
    return patches.select(
        "topic",
        "kafka_partition",
        "kafka_offset",
        F.col("name").alias("name2"),
        fields.alias("fields"),
        notification_json(F.col("name"), fields).alias("value"),
    )


def rejected_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct message either decoder rejects, with its text and reason."""
    cols = ["topic", "kafka_partition", "kafka_offset", "value", "reason"]
    rejected = decoded_direct(spark, folder).where(F.col("reason").isNotNull()).select(*cols).unionByName(
        decoded_changes(spark, folder).where(F.col("reason").isNotNull()).select(*cols)
    )
    return distinct_messages(rejected, MESSAGE_ID)


def union_patches(spark: SparkSession, folder: str) -> DataFrame:
    """Direct and change-record patches merged as read: redelivered copies and equal
    contents stay, and neither feed has priority."""
    return patches_with_copies(spark, folder).select(
        "topic", "kafka_partition", "kafka_offset", "ts", "name", "horsepower", "cylinders"
    )


def project_stored(spark: SparkSession, folder: str) -> DataFrame:
    """Each patch narrowed to the stored columns, one row out per row in."""
    return prof.project_stored(patches_with_copies(spark, folder))
