"""Mix sources to target weights by weighted sampling without replacement.

Every document draws u ** (1 / weight) from a hash of its id (Efraimidis and Spirakis);
the largest draws are taken first. All draws are raised to the smallest weight, which
keeps their order and spreads them over the draw range. A source whose target exceeds its size is repeated
whole as often as it fits, and only the rest is filled by draws, up to a budget of
words. The draw at which a source's budget is reached is found from sums over slices of
the draw range, so that only one slice of a source is ever put in order. After that,
whether a document is taken depends on its own draw and its source's line in a small
table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from patchwork.session import materialize

SLICES = 4096
LEAST_WEIGHT = 0.2
# Sources per plan up to which it is broadcast when documents are matched with it.
BROADCAST_SOURCES = 100_000


def word_count(text: Column) -> Column:
    """Words between ASCII white space; 0 for null."""
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(r"[^\x20\x09-\x0D]+")).cast("long")


def prose_weight(text: Column) -> Column:
    """Document quality weight from 0.2 to 1: the share of characters that prose is made
    of (lower-case and accented letters, spaces). Symbols, tables and shouting lower it."""
    text = F.coalesce(text, F.lit(""))
    other = F.length(F.regexp_replace(text, r"[a-z \x{80}-\x{10FFFF}]+", ""))
    return F.greatest(F.lit(LEAST_WEIGHT), 1 - other / F.greatest(F.length(text), F.lit(1)))


def draw(key: Column, weight: Column, seed: int = 0) -> Column:
    """A number from 0 to 1, larger for heavier documents, the same in every run."""
    u = (F.shiftrightunsigned(F.xxhash64(key, F.lit(seed)), 11) + 0.5) / float(1 << 53)
    return F.pow(u, LEAST_WEIGHT / weight)


def source_targets(sources: DataFrame, share: float, max_epochs: int, weights: tuple[int, ...]) -> DataFrame:
    """`sources` (`source`, `source_size`) with `target`: `share` of all sizes dealt out by
    weight, none above `max_epochs` times its size.

    The weights repeat over the sources in code-point order, null last. What capped sources
    leave goes to the others by weight: all end at the same words per unit of weight, or
    at their cap. That level is the largest of those that follow from capping the first
    k sources in order of cap per weight.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    position = F.pmod(F.row_number().over(order) - 1, F.lit(len(weights))) + 1
    weighed = sources.withColumn("w", F.element_at(F.array(*map(F.lit, weights)), position)).withColumn(
        "cap", F.col("source_size") * F.lit(float(max_epochs))
    )
    by_ratio = Window.orderBy(F.col("cap") / F.col("w"), F.col("source"))
    before = by_ratio.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.orderBy(F.lit(0)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    left = share * F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(before), F.lit(0.0))
    open_weight = F.sum("w").over(by_ratio.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    return (
        weighed.withColumn("level", left / open_weight)
        .withColumn("level", F.max("level").over(everything))
        .select("source", "source_size", F.least("cap", F.col("level") * F.col("w")).alias("target"))
    )


def plan_mix(
    sized: DataFrame, share: float = 1.5, max_epochs: int = 2, weights: tuple[int, ...] = (5, 2, 1)
) -> DataFrame:
    """One line per source of `sized` (`source`, `size`, `draw`): `source_size`, `target`,
    `epochs` (whole passes) and `cutoff`: documents with that draw or more are taken once
    more. Documents with equal draws are taken together. A source of size 0 is not taken."""
    slices = sized.groupBy("source", F.floor(F.col("draw") * SLICES).alias("slice")).agg(F.sum("size").alias("size"))
    slices = materialize(slices)
    targets = source_targets(slices.groupBy("source").agg(F.sum("size").alias("source_size")), share, max_epochs, weights)
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    targets = materialize(
        targets.withColumn("epochs", epochs).withColumn("budget", F.col("target") - F.col("epochs") * F.col("source_size"))
    )
    above = Window.partitionBy("source").orderBy(F.desc("slice")).rowsBetween(Window.unboundedPreceding, -1)
    same_source = F.col("t.source").eqNullSafe(F.col("s.source"))
    last_slice = (
        slices.withColumn("above", F.coalesce(F.sum("size").over(above), F.lit(0))).alias("s")
        .join(targets.alias("t"), same_source)
        .where("above < budget AND above + size >= budget")
        .select("s.source", "slice", "above", "budget")
    )
    in_slice = sized.alias("s").join(
        F.broadcast(last_slice.alias("t")) if _is_small(targets) else last_slice.alias("t"),
        same_source & (F.floor(F.col("s.draw") * SLICES) == F.col("t.slice")),
    )
    so_far = F.sum("size").over(Window.partitionBy("s.source").orderBy(F.desc("draw")))
    cutoffs = (
        in_slice.select("s.source", "size", "draw", "slice", "budget", (F.col("above") + so_far).alias("so_far"))
        .groupBy("source", "slice")
        .agg(F.min(F.when(F.col("so_far") - F.col("size") / 2 <= F.col("budget"), F.col("draw"))).alias("draw"))
        .select("source", F.coalesce("draw", (F.col("slice") + 1) / SLICES).alias("cutoff"))
    )
    return targets.alias("t").join(cutoffs.alias("s"), same_source, "left").select(
        "t.source", "source_size", "target", "epochs", F.coalesce("cutoff", F.lit(2.0)).alias("cutoff")
    )


def _is_small(plan: DataFrame) -> bool:
    return plan.count() <= BROADCAST_SOURCES


def apply_mix(sized: DataFrame, plan: DataFrame) -> DataFrame:
    """Rows of `sized` (with `source`, `draw`) beside their source's `source_size` and
    `target`, with `copies`: how often the mix takes the document."""
    plan = materialize(plan)
    lines = plan.withColumnRenamed("source", "plan_source")
    joined = sized.join(F.broadcast(lines) if _is_small(plan) else lines, F.col("source").eqNullSafe(F.col("plan_source")))
    copies = F.col("epochs") + F.when(F.col("draw") >= F.col("cutoff"), 1).otherwise(0)
    return joined.withColumn("copies", copies).drop("plan_source", "epochs", "cutoff")


def with_draws(docs: DataFrame) -> DataFrame:
    """`doc_id`, `source`, `size` in words and `draw` of every document."""
    weight = prose_weight(F.col("text"))
    return docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), draw(F.col("doc_id"), weight).alias("draw"))


def mix_documents(docs: DataFrame) -> DataFrame:
    """The mixed corpus: rows of `docs` repeated as often as the mix takes them."""
    plan = plan_mix(materialize(with_draws(docs).select("source", "size", "draw")))
    drawn = docs.select(
        F.struct("*").alias("row"), "source", draw(F.col("doc_id"), prose_weight(F.col("text"))).alias("draw")
    )
    copies = F.sequence(F.lit(1), F.col("copies").cast("int"))
    return apply_mix(drawn, plan).where("copies > 0").select("row", F.explode(copies)).select("row.*")
