"""Running computations over ordered groups, split so that no group is processed whole
by one task.

Rows of a group are cut into chunks: ranges of about equal size (`in_chunks`), or ranges
of offsets. Each chunk is handled by its own window; a small table with one row per
(group, chunk) carries what earlier chunks contribute. The carry table is derived from the
windowed rows, so both branches share one shuffle of the input. A hot group is thus spread
over as many tasks as it has chunks, and the carry table grows with the number of chunks,
not rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from patchwork.session import materialize


def in_chunks(rows: DataFrame, keys: list[str], order: str, partitions: int | None = None) -> DataFrame:
    """Add `_chunk`, the number of the range that holds each row when all rows are put in
    order of `keys` and `order` and cut into ranges of about equal size. A group that fills
    several ranges spans as many chunks, however close together its rows lie in time.
    `partitions` fixes the number of ranges, which otherwise follows the session's shuffle
    settings. The result is written once, since sampled range bounds may differ between runs."""
    count = [partitions] if partitions else []
    ranged = rows.repartitionByRange(*count, *keys, order)
    return materialize(ranged.withColumn("_chunk", F.spark_partition_id().cast("bigint")))


def last_non_null_before(rows: DataFrame, keys: list[str], order: str, chunk: str, values: list[str],
                         suffix: str = "_before") -> DataFrame:
    """Add, per value column, its last non-null value in rows strictly before each row
    of the same group (null when none)."""
    local_w = Window.partitionBy(*keys, chunk).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    out = rows.select("*", *[F.last(v, ignorenulls=True).over(local_w).alias("_l_" + v) for v in values])
    per_chunk = out.groupBy(*keys, chunk).agg(
        *[F.max_by(F.col(v), F.when(F.col(v).isNotNull(), F.col(order))).alias("_c_" + v) for v in values]
    )
    chunk_w = Window.partitionBy(*keys).orderBy(chunk).rowsBetween(Window.unboundedPreceding, -1)
    carry = per_chunk.select(*keys, chunk, *[F.last("_c_" + v, ignorenulls=True).over(chunk_w).alias("_k_" + v) for v in values])
    joined = out.join(carry, [*keys, chunk], "left")
    return joined.select(
        *rows.columns, *[F.coalesce("_l_" + v, "_k_" + v).alias(v + suffix) for v in values]
    )


def running_sum(rows: DataFrame, keys: list[str], order: str, chunk: str, value: str, alias: str) -> DataFrame:
    """Add the sum of `value` over rows up to and including each row of its group."""
    local_w = Window.partitionBy(*keys, chunk).orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    out = rows.withColumn("_local", F.sum(value).over(local_w))
    per_chunk = out.groupBy(*keys, chunk).agg(F.sum(value).alias("_s"))
    chunk_w = Window.partitionBy(*keys).orderBy(chunk).rowsBetween(Window.unboundedPreceding, -1)
    carry = per_chunk.select(*keys, chunk, F.coalesce(F.sum("_s").over(chunk_w), F.lit(0)).alias("_carry"))
    return out.join(carry, [*keys, chunk], "left").select(
        *rows.columns, (F.col("_local") + F.coalesce("_carry", F.lit(0))).alias(alias)
    )


def running_max_before(rows: DataFrame, keys: list[str], order: str, chunk: str, value: str, alias: str) -> DataFrame:
    """Add the greatest `value` over rows strictly before each row of its group."""
    local_w = Window.partitionBy(*keys, chunk).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    out = rows.withColumn("_local", F.max(value).over(local_w))
    per_chunk = out.groupBy(*keys, chunk).agg(F.max(value).alias("_m"))
    chunk_w = Window.partitionBy(*keys).orderBy(chunk).rowsBetween(Window.unboundedPreceding, -1)
    carry = per_chunk.select(*keys, chunk, F.max("_m").over(chunk_w).alias("_carry"))
    return out.join(carry, [*keys, chunk], "left").select(*rows.columns, F.greatest("_local", "_carry").alias(alias))


def next_values_after(rows: DataFrame, keys: list[str], order: str, chunk: str, values: list[str],
                      suffix: str = "_next") -> DataFrame:
    """Add, per value column, its value in the next row of the same group (null for
    the last row). Rows order by `order`; chunks must follow that order."""
    local_w = Window.partitionBy(*keys, chunk).orderBy(order)
    out = rows.select("*", *[F.lead(v).over(local_w).alias("_l_" + v) for v in values], F.lead(F.lit(1)).over(local_w).alias("_has_next"))
    firsts = out.groupBy(*keys, chunk).agg(F.min_by(F.struct(*[F.col(v) for v in values]), F.col(order)).alias("_first"))
    chunk_w = Window.partitionBy(*keys).orderBy(chunk)
    carry = firsts.select(*keys, chunk, F.lead("_first").over(chunk_w).alias("_carry"))
    joined = out.join(carry, [*keys, chunk], "left")
    return joined.select(
        *rows.columns,
        *[F.when(F.col("_has_next").isNotNull(), F.col("_l_" + v)).otherwise(F.col("_carry." + v)).alias(v + suffix) for v in values],
    )


def run_numbers(rows: DataFrame, keys: list[str], order: str, chunk: str, value: str, alias: str = "run_no") -> DataFrame:
    """Number the runs of equal consecutive `value`s of each group, from 1, in one
    chunked pass: each chunk numbers its own internal run starts, and a carry table
    of one row per chunk (its first and last value and start count) decides whether
    the chunk opens a new run and how many runs precede it."""
    local_w = Window.partitionBy(*keys, chunk).orderBy(order)
    prev = F.lag(value).over(local_w)
    marked = rows.select("*", prev.alias("_prev"))
    internal = F.when(F.col("_prev").isNotNull() & (F.col("_prev") != F.col(value)), 1).otherwise(0)
    marked = marked.withColumn("_internal", internal).withColumn(
        "_local", F.sum("_internal").over(local_w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    per_chunk = marked.groupBy(*keys, chunk).agg(
        F.min_by(value, order).alias("_first"), F.max_by(value, order).alias("_last"), F.sum("_internal").alias("_starts")
    )
    chunk_w = Window.partitionBy(*keys).orderBy(chunk)
    opens = F.when(F.lag("_last").over(chunk_w).isNull() | (F.lag("_last").over(chunk_w) != F.col("_first")), 1).otherwise(0)
    carry = per_chunk.select("*", opens.alias("_opens")).select(
        *keys, chunk, "_opens",
        F.coalesce(
            F.sum(F.col("_opens") + F.col("_starts")).over(chunk_w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_before"),
    )
    return marked.join(carry, [*keys, chunk]).select(
        *rows.columns, (F.col("_before") + F.col("_opens") + F.col("_local")).alias(alias)
    )
