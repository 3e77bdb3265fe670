"""Bounded samples to fit models on."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def smallest_hashes(frame: DataFrame, rows: int, total: int) -> DataFrame:
    """At most `rows` distinct rows of a frame of about `total` distinct rows: those with the smallest hashes,
    so that every run picks the same. A first cut leaves about four times as many before
    they are put in order, however many tasks there are."""
    place = F.pmod(F.xxhash64(*frame.columns), F.lit(1 << 30)) / float(1 << 30)
    few = frame.withColumn("_place", place).where(F.col("_place") * total <= 4 * rows).distinct()
    return few.orderBy("_place", *frame.columns).limit(rows).drop("_place")
