"""Exact and approximate quantiles that never gather a group into one task.

Exact quantiles follow the p(n+1) rule: sort the n values as x1..xn, h = p(n+1);
h <= 1 gives x1, h >= n gives xn, else x[floor h] + (h - floor h)(x[floor h + 1] -
x[floor h]). The ranks needed are found by a radix select over the 64-bit values:
four passes, each counting the rows of every group per 16-bit digit below the prefix
chosen so far. Every pass is a distributed aggregation with map-side combining, so a
hot group costs no more than a cold one and no values are collected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from patchwork.session import materialize

DIGIT_BITS = 16
PASSES = 64 // DIGIT_BITS
_SIGN = -(2**63)

# Targets tables up to this many rows are broadcast to the value scan; larger ones
# are joined by shuffle, salted so that a hot group is spread over many tasks.
BROADCAST_TARGET_ROWS = 2_000_000
SALT_BUCKETS = 32


def _ordered_key(value: Column) -> Column:
    """The value with its sign bit flipped: unsigned order of the key equals signed
    order of the value."""
    return value.cast("bigint").bitwiseXOR(F.lit(_SIGN))


def _prefix(key: Column, bits: int) -> Column:
    return F.shiftrightunsigned(key, 64 - bits)


def _digit(key: Column, pass_no: int) -> Column:
    shift = 64 - DIGIT_BITS * (pass_no + 1)
    return F.shiftrightunsigned(key, shift).bitwiseAND(F.lit((1 << DIGIT_BITS) - 1))


def _choose_digit(counts: DataFrame, keys: list[str]) -> DataFrame:
    """For each target, the digit holding its remaining rank, and the rank left
    within that digit."""
    w = Window.partitionBy(*keys, "k").orderBy("digit").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = counts.select("*", F.sum("cnt").over(w).alias("cum"))
    hit = (F.col("cum") >= F.col("remaining")) & (F.col("cum") - F.col("cnt") < F.col("remaining"))
    return ranked.where(hit).select(
        *keys,
        "k",
        (F.shiftleft(F.col("prefix"), DIGIT_BITS).bitwiseOR(F.col("digit"))).alias("prefix"),
        (F.col("remaining") - (F.col("cum") - F.col("cnt"))).alias("remaining"),
    )


def _join_targets(rows: DataFrame, targets: DataFrame, on: list[str]) -> DataFrame:
    targets = materialize(targets)
    if targets.count() <= BROADCAST_TARGET_ROWS:
        return rows.join(F.broadcast(targets), on)
    # Salt by row position: spreads equal values too, and is the same on a task retry.
    salt = F.pmod(F.monotonically_increasing_id(), F.lit(SALT_BUCKETS)).cast("int")
    salted_targets = targets.crossJoin(F.broadcast(targets.sparkSession.range(SALT_BUCKETS).select(F.col("id").cast("int").alias("_salt"))))
    return rows.withColumn("_salt", salt).join(salted_targets, on + ["_salt"]).drop("_salt")


def values_at_ranks(values: DataFrame, keys: list[str], value_col: str, ranks: DataFrame) -> DataFrame:
    """The k-th smallest value (1-based) of each group for every (keys, k) in `ranks`.
    Ranks must lie within 1..n of their group."""
    rows = values.select(*keys, _ordered_key(F.col(value_col)).alias("_key")).where(F.col("_key").isNotNull())
    targets = ranks.select(*keys, "k", F.lit(0).cast("bigint").alias("prefix"), F.col("k").cast("bigint").alias("remaining"))
    for p in range(PASSES):
        if p == 0:
            counts = rows.groupBy(*keys, _digit(F.col("_key"), 0).alias("digit")).agg(F.count("*").alias("cnt"))
            counts = counts.join(targets, keys)
        else:
            scoped = rows.withColumn("prefix", _prefix(F.col("_key"), DIGIT_BITS * p))
            matched = _join_targets(scoped, targets, keys + ["prefix"])
            counts = matched.groupBy(*keys, "k", "prefix", "remaining", _digit(F.col("_key"), p).alias("digit")).agg(
                F.count("*").alias("cnt")
            )
        targets = _choose_digit(counts, keys)
    return targets.select(*keys, "k", F.col("prefix").bitwiseXOR(F.lit(_SIGN)).alias("value"))


def exact_quantiles(values: DataFrame, keys: list[str], value_col: str, probs: dict[str, float]) -> DataFrame:
    """Per group: `n` and one column per named probability, by the p(n+1) rule."""
    counts = values.where(F.col(value_col).isNotNull()).groupBy(*keys).agg(F.count("*").alias("n"))
    plans = []
    for name, p in probs.items():
        h = F.lit(p) * (F.col("n") + 1)
        lo = F.least(F.greatest(F.floor(h), F.lit(1)), F.col("n")).cast("bigint")
        hi = F.least(lo + 1, F.col("n")).cast("bigint")
        frac = F.when((h <= 1) | (h >= F.col("n")), F.lit(0.0)).otherwise(h - F.floor(h))
        plans.append(counts.select(*keys, "n", F.lit(name).alias("q"), lo.alias("lo"), hi.alias("hi"), frac.alias("frac")))
    plan = plans[0]
    for other in plans[1:]:
        plan = plan.unionByName(other)
    plan = materialize(plan)
    ranks = plan.select(*keys, F.col("lo").alias("k")).unionByName(plan.select(*keys, F.col("hi").alias("k"))).distinct()
    found = values_at_ranks(values, keys, value_col, ranks)
    lo_v = found.select(*keys, F.col("k").alias("lo"), F.col("value").alias("v_lo"))
    hi_v = found.select(*keys, F.col("k").alias("hi"), F.col("value").alias("v_hi"))
    joined = plan.join(lo_v, keys + ["lo"]).join(hi_v, keys + ["hi"])
    q = F.col("v_lo") + F.col("frac") * (F.col("v_hi") - F.col("v_lo"))
    wide = joined.groupBy(*keys, "n").pivot("q", list(probs)).agg(F.first(q.cast("double")))
    return wide


def sorted_array_quantile(sorted_values: Column, n: Column, p: float) -> Column:
    """The p(n+1) quantile of a sorted array of bounded size."""
    h = F.lit(p) * (n + 1)
    fl = F.floor(h).cast("int")

    def x(i: Column) -> Column:
        return F.element_at(sorted_values, i).cast("double")

    inner = x(fl) + (h - fl) * (x(fl + 1) - x(fl))
    return F.when(n == 0, None).when(h <= 1, x(F.lit(1))).when(h >= n, x(n.cast("int"))).otherwise(inner)
