"""Stabbing queries: for each point, how many intervals of its group cover it and the
smallest value among them, without pairing points with intervals.

Time is an integer axis (microseconds). Each closed interval [lo, hi] is cut into
the canonical nodes of a binary segment tree over the axis, at most two per level
(the top level has no parent, so its nodes need no parent check);
each point looks up the nodes on its root path, one per level. Every covering
interval has exactly one canonical node on that path, so summing counts and taking
the minimum over the path answers the query. Both sides grow by the number of
levels only, and nodes are aggregated per (group, level, node) before the join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patchwork.session import materialize

LEVELS = 53  # covers 0 .. 2^53 - 1 microseconds, past the year 2200
AXIS_MAX = (1 << LEVELS) - 1
BROADCAST_NODE_ROWS = 2_000_000

_CANONICAL = f"""
filter(flatten(transform(sequence(0, {LEVELS - 1}), l -> array(
  named_struct('level', l, 'node', shiftright(_lo + shiftleft(1L, l) - 1, l),
    'ok', shiftright(_lo + shiftleft(1L, l) - 1, l) <= shiftright(_hi + 1, l) - 1
      AND (l = {LEVELS - 1} OR NOT (shiftright(shiftright(_lo + shiftleft(1L, l) - 1, l), 1)
               BETWEEN shiftright(_lo + shiftleft(1L, l + 1) - 1, l + 1) AND shiftright(_hi + 1, l + 1) - 1))),
  named_struct('level', l, 'node', shiftright(_hi + 1, l) - 1,
    'ok', shiftright(_hi + 1, l) - 1 > shiftright(_lo + shiftleft(1L, l) - 1, l)
      AND (l = {LEVELS - 1} OR NOT (shiftright(shiftright(_hi + 1, l) - 1, 1)
               BETWEEN shiftright(_lo + shiftleft(1L, l + 1) - 1, l + 1) AND shiftright(_hi + 1, l + 1) - 1)))
))), x -> x.ok)
"""


def stab(intervals: DataFrame, points: DataFrame, keys: list[str], value: str, point_id: str) -> DataFrame:
    """`intervals` has `keys`, `_lo`, `_hi` (inclusive, within 0..AXIS_MAX) and
    `value`; `points` has `keys`, `point_id` and `_t`. Returns `point_id`, `n` (covering
    intervals) and `min_value`, for points covered at least once."""
    nodes = (
        intervals.where(F.col("_lo") <= F.col("_hi"))
        .select(*keys, value, F.explode(F.expr(_CANONICAL)).alias("_c"))
        .groupBy(*keys, F.col("_c.level").alias("_level"), F.col("_c.node").alias("_node"))
        .agg(F.count("*").alias("_n"), F.min(value).alias("_min"))
    )
    paths = points.select(*keys, point_id, F.explode(F.sequence(F.lit(0), F.lit(LEVELS - 1))).alias("_level"), "_t").select(
        *keys, point_id, "_level", F.expr("shiftright(_t, _level)").alias("_node")
    )
    nodes = materialize(nodes)
    if nodes.count() <= BROADCAST_NODE_ROWS:
        nodes = F.broadcast(nodes)
    hits = paths.join(nodes, [*keys, "_level", "_node"])
    return hits.groupBy(point_id).agg(F.sum("_n").alias("n"), F.min("_min").alias("min_value"))
