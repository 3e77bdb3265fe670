"""Customer table access: lookups by key or name, field selection, and saves that
insert or replace whole rows by key."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def lookup_by_values(table: DataFrame, column: str, wanted: DataFrame, wanted_column: str | None = None) -> DataFrame:
    """Rows of `table` whose `column` equals one of the wanted values exactly. All
    matches come back when several rows share a value; unmatched values give nothing.
    A semi join: the wanted values are deduplicated and never multiply rows."""
    wanted_column = wanted_column or column
    keys = wanted.select(F.col(wanted_column).alias(column)).where(F.col(column).isNotNull()).distinct()
    return table.join(keys, on=column, how="left_semi")


def lookup_by_value(table: DataFrame, column: str, value) -> DataFrame:
    """Rows whose `column` equals `value`; the filter reaches the scan."""
    return table.where(F.col(column) == F.lit(value))


def select_fields(table: DataFrame, fields, id_field: str = "customerId") -> DataFrame:
    """The requested fields only, with the id as text."""
    cols = [F.col(f).cast("string").alias(f) if f == id_field else F.col(f) for f in fields]
    return table.select(*cols)


def save_order(at: Column, request_id: Column, stage: int = 1) -> Column:
    """Order of a save: stored rows (stage 0) come before every save."""
    return F.struct(F.lit(stage).alias("stage"), at.alias("at"), request_id.alias("request_id"))


def stored_save_order() -> Column:
    return F.struct(
        F.lit(0).alias("stage"), F.lit(None).cast("timestamp").alias("at"), F.lit(None).cast("bigint").alias("request_id")
    )


def apply_saves(table: DataFrame, saves: DataFrame, key: str, columns) -> DataFrame:
    """Insert or replace whole rows by key: a key with saves takes every column from
    its last save (nulls included); other keys keep their row. `saves` carries `_ord`.
    Stored rows and saves meet in one aggregation, so there is a single shuffle."""
    rows = table.select(key, *columns, stored_save_order().alias("_ord")).unionByName(
        saves.select(key, *columns, "_ord")
    )
    last = F.max_by(F.struct(*[F.col(c) for c in columns]), F.col("_ord")).alias("_last")
    return rows.groupBy(key).agg(last).select(key, *[F.col("_last." + c).alias(c) for c in columns])
