"""The incremental profile store written by the streaming job.

Every micro-batch folds its own patches to one row per key, holding for each
attribute its last non-null value (`c`) and that value's patch order (`c_ord`), and
overwrites its own folder. A write costs the size of the batch, not of the table, and now
and then a fold of earlier batches into one, so a reader opens few folders. Reading folds
all rows again by `c_ord`, so repeated, late or re-run
batches give the same profiles. Compaction is the same fold, over the stored table too,
written as a new version of a table in the same row format, so more batches can follow it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patchwork.operators import profiles as prof
from patchwork.operators.profiles import ORDER_TYPE
from patchwork.sources.tables import read_current, write_version
from patchwork.spec import CAR, ProfileSpec
from patchwork.streaming import levels


def store_schema(spec: ProfileSpec = CAR) -> str:
    cols = [f"{spec.key} string"]
    for a in spec.attributes:
        cols += [f"{a.column} {a.spark_type}", f"{a.column}_ord {ORDER_TYPE}"]
    return ", ".join(cols)


def fold_for_store(ordered: DataFrame, spec: ProfileSpec = CAR, order: str = "_ord") -> DataFrame:
    """One store row per key from rows carrying an order column."""
    o = F.col(order)
    aggs = []
    for c in spec.columns:
        when_set = F.when(F.col(c).isNotNull(), o)
        aggs += [F.max_by(F.col(c), when_set).alias(c), F.max(when_set).alias(c + "_ord")]
    return ordered.groupBy(spec.key).agg(*aggs)


def refold(rows: DataFrame, spec: ProfileSpec = CAR) -> DataFrame:
    """Fold store rows again (several batches, or a compacted table and batches)."""
    aggs = []
    for c in spec.columns:
        aggs += [F.max_by(F.col(c), F.col(c + "_ord")).alias(c), F.max(c + "_ord").alias(c + "_ord")]
    return rows.groupBy(spec.key).agg(*aggs)


def write_batch(patches: DataFrame, store_dir: str, batch_id: int, spec: ProfileSpec = CAR) -> None:
    """Fold one micro-batch of patches and write it, replacing any earlier attempt of the
    same batch."""
    folded = fold_for_store(prof.with_order(patches), spec)
    levels.write_batch(folded, store_dir, batch_id, lambda rows: refold(rows, spec))


def read_store_rows(spark: SparkSession, *locations: str, spec: ProfileSpec = CAR) -> DataFrame:
    """Store rows of all batches under the given locations."""
    out = spark.createDataFrame([], store_schema(spec))
    for location in locations:
        out = out.unionByName(levels.read_batches(spark, location, store_schema(spec)))
    return out


def stored_rows(stored: DataFrame, spec: ProfileSpec = CAR) -> DataFrame:
    """A profile table as store rows that come before every patch."""
    return stored.select(spec.key, *[x for c in spec.columns for x in (F.col(c), prof.stored_order().alias(c + "_ord"))])


def profiles_from_store(stored: DataFrame, rows: DataFrame, spec: ProfileSpec = CAR) -> DataFrame:
    """The stored table with store rows upserted, null attributes skipped."""
    return refold(stored_rows(stored, spec).unionByName(rows), spec).select(spec.key, *spec.columns)


def compact(base: DataFrame, store_dir: str, table_dir: str, spec: ProfileSpec = CAR) -> DataFrame:
    """Fold the batches under `store_dir` onto `base` and write one row per key as the next
    version of the table at `table_dir`; returns its profiles. `base` holds store rows:
    `stored_rows` of a profile table, or `compacted_rows` to build on the last compaction.
    Readers of the table see its old or its new version, never a mix."""
    rows = read_store_rows(base.sparkSession, store_dir, spec=spec)
    return write_version(refold(base.unionByName(rows), spec), table_dir).select(spec.key, *spec.columns)


def compacted_rows(spark: SparkSession, table_dir: str) -> DataFrame:
    """Store rows of the latest compaction."""
    return read_current(spark, table_dir)
