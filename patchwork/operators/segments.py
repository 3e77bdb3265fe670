"""Segments of similar rows by k-means, on rows that stay distributed.

Centres are drawn far from each other: every draw takes a row with a chance that grows with
the square of its distance to the nearest centre so far. Each round then assigns all rows to
their nearest centre and moves the centres to the means of their rows, in one aggregation.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patchwork.functions.tasks import nearest_centre
from patchwork.session import materialize

Centres = list[tuple[float, ...]]


def standardized(frame: DataFrame, columns: list[str]) -> Column:
    """Position of a row: each column minus its mean, divided by its population standard
    deviation. Nulls have coordinate 0, and so have columns whose values are all alike or too
    large for a deviation."""
    stats = frame.agg(*[f(c).alias(f"{f.__name__} {c}") for c in columns for f in (F.avg, F.stddev_pop, F.min, F.max)]).first()

    def coordinate(c: str) -> Column:
        if stats[f"min {c}"] == stats[f"max {c}"] or not math.isfinite(stats[f"stddev_pop {c}"]):
            return F.lit(0.0)
        return F.coalesce((F.col(c) - F.lit(stats[f"avg {c}"])) / F.lit(stats[f"stddev_pop {c}"]), F.lit(0.0))

    return F.array(*map(coordinate, columns))


def _nearest(position: Column, centres: Centres, before: Centres | None = None) -> Column:
    """Square of the distance to the nearest centre, its number from 1, and the square of the
    distance to the centre that takes the place of the nearest one in `before`."""
    return F.arrow_udf(nearest_centre(centres, before or centres), "distance double, segment int, own double")(position)


def _draw(rows: DataFrame, centres: Centres) -> tuple[float, ...] | None:
    """A position that is no centre yet, or None if there is none. The draw depends only on
    the positions, so the same rows give the same centres."""
    position = F.col("position")
    far = _nearest(position, centres)["distance"] if centres else F.lit(1.0)
    uniform = (F.pmod(F.xxhash64(position, F.lit(len(centres))), F.lit(1 << 52)) + 0.5) / F.lit(float(1 << 52))
    best = rows.where(far > 0).agg(F.min_by(position, F.struct(-F.log(uniform) / far, position))).first()[0]
    return None if best is None else tuple(best)


def segment(frame: DataFrame, columns: list[str], k: int, misplaced: float = 0.005) -> DataFrame:
    """`frame` with a `segment` from 1 to `k` per row, or to the number of distinct positions
    if those are fewer; none is empty. Ends when at most a share `misplaced` of the rows lies
    nearer to the mean of another segment than to that of its own."""
    frame = materialize(frame)
    rows = materialize(frame.withColumn("position", standardized(frame, columns)))
    position, size = F.col("position"), len(columns)
    centres: Centres = []
    while len(centres) < k and (drawn := _draw(rows, centres)) is not None:
        centres.append(drawn)
    if not centres:
        return frame.withColumn("segment", F.lit(None).cast("int"))
    wanted, before = len(centres), None
    while True:
        near = rows.select("position", _nearest(position, centres, before).alias("near"))
        wrong = F.col("near.own") > F.col("near.distance") * (1 + 1e-9)
        means = near.groupBy("near.segment").agg(
            F.count("*").alias("n"), F.count(F.when(wrong, 1)).alias("wrong"), *[F.avg(position[i]).alias(f"x{i}") for i in range(size)]
        ).orderBy("segment").collect()  # k rows
        if before is not None and sum(m["wrong"] for m in means) <= misplaced * sum(m["n"] for m in means):
            return rows.withColumn("segment", _nearest(position, before)["segment"]).drop("position")
        moved = [tuple(m[f"x{i}"] for i in range(size)) for m in means]
        # A segment that lost all its rows starts again elsewhere; the means are then no longer those of `centres`.
        before = centres if len(moved) == wanted else None
        while len(moved) < wanted:
            moved.append(_draw(rows, moved))
        centres = moved
