"""Merkle manifest of a dataset: one root digest, and for every row the digests that prove
it belongs under that root.

Rows are the leaves of one tree per group (a language, say), and the roots of those trees are
the leaves of a last one. Each parent spreads its children over one column per slot with
conditional aggregates: the columns joined are what it hashes, and the columns without a
child's own are that child's siblings. A tree over n rows takes log8(n) such steps, each an
eighth of the one before it, and a group of any size is spread over all its parents.

A null group is one more group and comes first. Rows with equal order values follow each
other by digest, so repeated rows each get a place of their own. No rows give no rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from patchwork.session import materialize

FANOUT = 8
SLOTS = [f"slot{i}" for i in range(FANOUT)]
# monotonically_increasing_id puts a row's number within its partition below this bit.
PARTITION_BIT = 33


def digest(*columns: Column) -> Column:
    """SHA-256 of a row as lower-case hex. Every value is preceded by its length in bytes, so
    that no two rows read the same; a null is a dash."""
    def framed(c):
        text = c.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*map(framed, columns)), 256)


def _placed(leaves: DataFrame, order: str) -> DataFrame:
    """Number the rows of each `tree` from 0 in `at` and add `height`, the steps up to its
    root. Ranges of rows are numbered on their own and moved up by what precedes them."""
    ranged = leaves.repartitionByRange("tree", order).sortWithinPartitions("tree", order, "digest")
    ranged = materialize(ranged.withColumn("at", F.monotonically_increasing_id()))
    part = F.shiftright("at", PARTITION_BIT).alias("part")
    by_part = ranged.groupBy("tree", part).agg(F.min("at").alias("first"), F.count("*").alias("n"))
    tree = Window.partitionBy("tree")
    before = F.coalesce(F.sum("n").over(tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    full = F.array(*[F.lit(FANOUT**k).cast("long") for k in range(21)])
    height = F.size(F.filter(full, lambda size: size < F.col("total")))
    moved = by_part.withColumn("total", F.sum("n").over(tree)).select("tree", "part", (before - F.col("first")).alias("by"), height.alias("height"))
    return ranged.withColumn("part", part).join(moved, ["tree", "part"]).select(
        "tree", "height", (F.col("at") + F.col("by")).alias("at"), F.struct("digest", "item").alias("node")
    )


def _build(nodes: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """The parents of each level, lowest first, and the root of every tree."""
    levels, roots = [], nodes.where("height = 0").select("tree", "height", "node.digest")
    for level in range(nodes.agg(F.max("height")).first()[0] or 0):
        slot = F.pmod("at", F.lit(FANOUT))
        children = [F.max(F.when(slot == i, F.col("node"))).alias(name) for i, name in enumerate(SLOTS)]
        parents = nodes.where(F.col("height") > level).groupBy("tree", "height", F.floor(F.col("at") / FANOUT).alias("at")).agg(*children)
        levels.append(materialize(parents))
        joined = F.sha2(F.concat_ws("", *[F.col(name)["digest"] for name in SLOTS]), 256)
        nodes = levels[-1].select("tree", "height", "at", F.struct(joined.alias("digest")).alias("node"))
        roots = roots.unionByName(nodes.where(F.col("height") == level + 1).select("tree", "height", "node.digest"))
    return levels, roots


def _unfold(leaves: DataFrame, levels: list[DataFrame], roots: DataFrame) -> DataFrame:
    """Leaves with `path`: for each step up, the siblings before and after. `roots` holds the
    path from each tree's root on, and `above`, which all its leaves take over."""
    nodes = None
    for level in reversed(range(len(levels))):
        own = roots.where(F.col("height") == level + 1).select("tree", F.lit(0).cast("long").alias("at"), "path", "above")
        nodes = own if nodes is None else nodes.drop("node").unionByName(own)

        def child(i):
            before, after = ([F.col(name)["digest"] for name in names] for names in (SLOTS[:i], SLOTS[i + 1 :]))
            step = F.struct(F.concat_ws("", *before).alias("before"), F.concat_ws("", *after).alias("after"))
            return F.struct(F.lit(i).alias("slot"), F.col(SLOTS[i]).alias("node"), step.alias("step"))

        spread = levels[level].join(nodes, ["tree", "at"]).select(
            "tree", "at", "path", "above", F.explode(F.array(*map(child, range(FANOUT)))).alias("c")
        )
        nodes = spread.where("c.node IS NOT NULL").select(
            "tree", (F.col("at") * FANOUT + F.col("c.slot")).alias("at"), F.col("c.node").alias("node"),
            F.concat(F.array("c.step"), "path").alias("path"), "above",
        )
    alone = leaves.where("height = 0").join(roots.select("tree", "path", "above"), "tree").select("node", "path", "above")
    return alone if nodes is None else alone.unionByName(nodes.select("node", "path", "above"))


def manifest(rows: DataFrame, columns: Sequence[str], group: str, order: str, keep: Sequence[str] = ()) -> DataFrame:
    """One row per row of `rows`: `row` (a struct of `order` and the `keep` columns), `leaf`
    (the digest of `columns`), `subroot` (of its group), `root` and `path`."""
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))  # null sorts first
    item = F.struct(*dict.fromkeys([order, *keep]))
    leaves = rows.select(tree.alias("tree"), digest(*[F.col(c) for c in columns]).alias("digest"), item.alias("item"), F.col(order).alias("order"))
    leaves = _placed(leaves, "order")
    levels, subroots = _build(leaves)
    groups = _placed(subroots.select(F.lit("").alias("tree"), "digest", F.struct("tree", "height").alias("item"), F.col("tree").alias("order")), "order")
    top_levels, root = _build(groups)
    no_path = F.array().cast("array<struct<before:string,after:string>>")
    top = _unfold(groups, top_levels, root.select("tree", "height", no_path.alias("path"), F.col("digest").alias("above")))
    above = F.struct(F.col("node.digest").alias("subroot"), F.col("above").alias("root"))
    found = _unfold(leaves, levels, materialize(top.select("node.item.*", "path", above.alias("above"))))
    return found.select(F.col("node.item").alias("row"), F.col("node.digest").alias("leaf"), "above.subroot", "above.root", "path")


def fold(leaf: Column, path: Column) -> Column:
    """The root that a leaf digest leads to along a path."""
    return F.aggregate(path, leaf, lambda d, step: F.sha2(F.concat(step["before"], d, step["after"]), 256))


def siblings(path: Column) -> Column:
    """All digests of a path, joined from the leaf up."""
    return F.concat_ws("", F.transform(path, lambda step: F.concat(step["before"], step["after"])))
