"""Patches and profiles: merging feeds, ordering patches and folding them per key.

Patch order is (stage, ts, topic rank, partition, offset). Stage 0 holds rows of a
stored table used as the starting point, stage 1 holds patches; the topic rank puts
direct events before change records when timestamps tie. The order is packed into
one numeric key. The order is total and
unique per message, so the folds are deterministic and immune to reordering,
duplicated messages and batch boundaries.

Folds are hash aggregates with map-side partial aggregation: a hot key is first
reduced to one row per input partition, so it never lands whole on one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patchwork.sources.topics import PATCH_TOPIC_ORDER
from patchwork.spec import CAR, ProfileSpec

PATCH_COLUMNS = ("topic", "kafka_partition", "kafka_offset", "ts")


def topic_rank(topic: Column, topic_order=PATCH_TOPIC_ORDER) -> Column:
    """Rank of a topic for ordering ties; unlisted topics rank last."""
    ranks = F.array(*[F.lit(t) for t in topic_order])
    pos = F.array_position(ranks, topic)
    return F.when(pos > 0, pos).otherwise(F.lit(len(topic_order) + 1)).cast("int")


# The patch order packed into one decimal(38,0), most significant first:
#   stage (1 bit) | ts in microseconds + 2^55 (56 bits) | topic rank (2 bits)
#   | partition (20 bits) | offset (45 bits)
# One numeric key lets folds run as hash aggregates; a struct key would force a
# sort-based aggregate. Rows outside these bounds fail the job instead of being
# misordered.
OFFSET_BITS, PARTITION_BITS, RANK_BITS, TS_BITS = 45, 20, 2, 56
TS_BIAS = 1 << (TS_BITS - 1)
STAGE_UNIT = 1 << (OFFSET_BITS + PARTITION_BITS + RANK_BITS + TS_BITS)
ORDER_TYPE = "decimal(38,0)"


def _d(value) -> Column:
    return F.lit(str(value)).cast(ORDER_TYPE)


def patch_order(stage: int = 1) -> Column:
    """The order key of a patch row (topic, kafka_partition, kafka_offset, ts)."""
    ts = F.unix_micros(F.col("ts")) + TS_BIAS
    rank = topic_rank(F.col("topic"))
    part = F.col("kafka_partition").cast("bigint")
    off = F.col("kafka_offset").cast("bigint")
    in_range = (
        ts.between(0, (1 << TS_BITS) - 1)
        & rank.between(0, (1 << RANK_BITS) - 1)
        & part.between(0, (1 << PARTITION_BITS) - 1)
        & off.between(0, (1 << OFFSET_BITS) - 1)
    )
    key = (
        _d(stage) * _d(STAGE_UNIT)
        + ts.cast(ORDER_TYPE) * _d(1 << (OFFSET_BITS + PARTITION_BITS + RANK_BITS))
        + rank.cast(ORDER_TYPE) * _d(1 << (OFFSET_BITS + PARTITION_BITS))
        + part.cast(ORDER_TYPE) * _d(1 << OFFSET_BITS)
        + off.cast(ORDER_TYPE)
    ).cast(ORDER_TYPE)
    return F.when(in_range, key).otherwise(
        F.raise_error(F.lit("patch order out of range: needs partition < 2^20, offset < 2^45, ts within 2^55 us of 1970")).cast(ORDER_TYPE)
    )


def stored_order() -> Column:
    """The order key of a stored row: before every patch."""
    return _d(0)


def is_stored(order: Column) -> Column:
    return order < _d(STAGE_UNIT)


def to_patches(decoded: DataFrame, spec: ProfileSpec = CAR) -> DataFrame:
    """Valid decoded messages as patches: topic, partition, offset, ts, key, attributes."""
    return decoded.where(F.col("reason").isNull()).select(
        "topic",
        "kafka_partition",
        "kafka_offset",
        F.col("kafka_ts").alias("ts"),
        spec.key,
        *spec.columns,
    )


def union_patches(*feeds: DataFrame) -> DataFrame:
    """Merge patch feeds. Duplicates stay and no feed has priority; the patch order
    alone decides."""
    out = feeds[0]
    for f in feeds[1:]:
        out = out.unionByName(f)
    return out


def with_order(patches: DataFrame) -> DataFrame:
    return patches.withColumn("_ord", patch_order())


def stored_as_patches(stored: DataFrame, spec: ProfileSpec = CAR) -> DataFrame:
    """Rows of a stored profile table in the shape of ordered patches, ranked first."""
    return stored.select(F.col(spec.key), *[F.col(c) for c in spec.columns], stored_order().alias("_ord"))


def fold_latest_non_null(ordered: DataFrame, spec: ProfileSpec = CAR, order: str = "_ord") -> DataFrame:
    """One row per key: each attribute's value in the last row where it is non-null.

    Rows whose attributes are all null still create the key.
    """
    o = F.col(order)
    aggs = [F.max_by(F.col(c), F.when(F.col(c).isNotNull(), o)).alias(c) for c in spec.columns]
    return ordered.groupBy(spec.key).agg(*aggs)


_FIXED_WIDTH = ("bigint", "int", "double", "boolean", "timestamp", "date")


def fold_latest_row(ordered: DataFrame, spec: ProfileSpec = CAR, order: str = "_ord", extra=()) -> DataFrame:
    """One row per key: the attributes (and `extra` columns) of its last row, nulls
    included.

    The order is unique per row of a key, so taking each column's value at the
    greatest order picks one row. With fixed-width columns only, that runs as a hash
    aggregate; otherwise the columns travel together in one struct.
    """
    cols = list(spec.columns) + list(extra)
    types = dict(ordered.dtypes)
    if all(types[c] in _FIXED_WIDTH for c in cols):
        return ordered.groupBy(spec.key).agg(*[F.max_by(F.col(c), F.col(order)).alias(c) for c in cols])
    last = F.max_by(F.struct(*[F.col(c) for c in cols]), F.col(order)).alias("_last")
    return ordered.groupBy(spec.key).agg(last).select(spec.key, *[F.col("_last." + c).alias(c) for c in cols])


def current_profiles(patches: DataFrame, spec: ProfileSpec = CAR) -> DataFrame:
    """Latest non-null value of each attribute per key."""
    return fold_latest_non_null(with_order(patches), spec)


def apply_partial(stored: DataFrame, patches: DataFrame, spec: ProfileSpec = CAR) -> DataFrame:
    """Upsert patches into a stored table, skipping null attributes: the table a
    null-skipping upsert sink leaves behind. Stored rows and patches go through one
    aggregation, so the stored table is shuffled once, together with the patches."""
    rows = stored_as_patches(stored, spec).unionByName(with_order(patches).select(spec.key, *spec.columns, "_ord"))
    return fold_latest_non_null(rows, spec)


def apply_overwrite(stored: DataFrame, patches: DataFrame, spec: ProfileSpec = CAR) -> DataFrame:
    """Upsert whole patches into a stored table: a key's last patch sets every
    attribute, nulls erasing stored values; keys without patches keep their row."""
    rows = stored_as_patches(stored, spec).unionByName(with_order(patches).select(spec.key, *spec.columns, "_ord"))
    return fold_latest_row(rows, spec)


def project_stored(patches: DataFrame, spec: ProfileSpec = CAR) -> DataFrame:
    """Narrow patches to the key and stored attributes, one row out per row in."""
    return patches.select(spec.key, *spec.columns)
