"""Decoded message views: patches and rejects per message, wide patches, and the
envelope views of change records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patchwork.operators import cdc
from patchwork.operators import profiles as prof
from patchwork.operators.decode import decode_direct
from patchwork.plans.feeds import decoded_changes, decoded_direct
from patchwork.sources.topics import change_messages, direct_messages, distinct_messages
from patchwork.spec import CAR_WIDE

INGEST_COLUMNS = ("kafka_partition", "kafka_offset", "ts", "name", "horsepower", "cylinders", "reason")
PARTITION_OFFSET = ("kafka_partition", "kafka_offset")


def ingest_view(decoded: DataFrame) -> DataFrame:
    """Decoded messages in ingest columns, each distinct message once."""
    rows = decoded.withColumnRenamed("kafka_ts", "ts").select(*INGEST_COLUMNS)
    return distinct_messages(rows, PARTITION_OFFSET)


def direct_ingest_batch(spark: SparkSession, folder: str) -> DataFrame:
    return ingest_view(decoded_direct(spark, folder))


def change_ingest_batch(spark: SparkSession, folder: str) -> DataFrame:
    return ingest_view(decoded_changes(spark, folder))


def decode_events_wide(spark: SparkSession, folder: str) -> DataFrame:
    """Direct events decoded into all eight car attributes, each from its own field."""
    decoded = decode_direct(direct_messages(spark, folder), CAR_WIDE)
    valid = decoded.where(F.col("reason").isNull()).select(*PARTITION_OFFSET, "name", *CAR_WIDE.columns)
    return distinct_messages(valid, PARTITION_OFFSET)


def wide_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Wide direct patches folded per name, latest non-null value of each attribute."""
    decoded = decode_direct(direct_messages(spark, folder), CAR_WIDE)
    patches = prof.to_patches(decoded, CAR_WIDE)
    return prof.fold_latest_non_null(prof.with_order(patches), CAR_WIDE).select("name", *CAR_WIDE.columns)


def cdc_route_table(spark: SparkSession, folder: str, tables=("public.cars",)) -> DataFrame:
    """Change records of the listed upstream tables, from every change topic."""
    routed = cdc.route_tables(change_messages(spark, folder, topics=None), tables)
    return distinct_messages(routed.select("topic", *PARTITION_OFFSET, "source_table"))


def cdc_unwrap(spark: SparkSession, folder: str) -> DataFrame:
    """Operation, image kinds and image JSON of each car change record."""
    rows = cdc.unwrap(change_messages(spark, folder)).select(
        *PARTITION_OFFSET, "op", "before_kind", "after_kind", "before_json", "after_json"
    )
    return distinct_messages(rows, PARTITION_OFFSET)
