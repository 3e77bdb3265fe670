"""Hard negatives for contrastive training: rows of another label that score just below a
positive.

Scores are integer inner products of scaled vectors, exact whatever their size. They are
computed modulo small primes by float32 matrix products, which are exact while their sums
stay below 2**24, and put together again by Chinese remaindering. As many primes are used as
the lengths of the vectors at hand call for.

Anchors are a stated query set. They are sent to all rows in blocks of bounded size: one pass
finds the positives of a block, a second its negatives. Every task keeps the best few rows
per anchor, and a window over what the tasks found picks the final ones.
"""

from __future__ import annotations

from math import isqrt, prod

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from patchwork.session import materialize, new_run_dir
from patchwork.sources.files import read_parquet_or_empty
from patchwork.sources.topics import spread

# Balanced residues of primes below 1024 are at most 511, so sums over 64 components fit.
DEPTH = 64
PRIMES = [p for p in range(1023, 900, -1) if all(p % d for d in range(2, 32))]
ANCHORS_AT_ONCE, ROWS_AT_ONCE = 1024, 512
FOUND = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"


def balanced(x: np.ndarray, p: int) -> np.ndarray:
    """`x` modulo `p` as a whole number from -(p-1)/2 to (p-1)/2. `x` holds float64."""
    return x - p * np.rint(x / p)


class Matrix:
    """Whole-number vectors, one per row, with their residues."""

    def __init__(self, values: np.ndarray):
        self.values, self.residues = values, {}
        self.length = float(np.sqrt((values.astype(np.float64) ** 2).sum(1).max(initial=0)))

    def modulo(self, p: int) -> np.ndarray:
        if p not in self.residues:
            self.residues[p] = balanced((self.values % p).astype(np.float64), p).astype(np.float32)
        return self.residues[p]


def inner_products(a: Matrix, b: Matrix) -> np.ndarray:
    """Exact inner products of the rows of `a` and `b`. No product exceeds the lengths of the
    longest vectors multiplied, which sets the number of primes."""
    span, used = 2.001 * a.length * b.length + 3, 1
    while prod(PRIMES[:used]) < span:
        used += 1
    total, weight, digits = np.zeros((len(a.values), len(b.values)), np.int64), 1, []
    for k, p in enumerate(PRIMES[:used]):
        left, right, digit = a.modulo(p), b.modulo(p), 0.0
        for i in range(0, left.shape[1], DEPTH):
            digit = balanced(digit + (left[:, i : i + DEPTH] @ right[:, i : i + DEPTH].T).astype(np.float64), p)
        for q, earlier in zip(PRIMES[:k], digits, strict=True):
            digit = balanced((digit - earlier) * pow(q, -1, p), p)
        digits.append(digit)
        # Sums may pass 64 bits on the way and wrap around; the result does not.
        total += np.asarray(digit, np.int64) * np.int64((weight + (1 << 63)) % (1 << 64) - (1 << 63))
        weight *= p
    return total


def whole_numbers(vectors: pd.Series, scale: float, width: int) -> np.ndarray:
    """Components times `scale`, rounded down; vectors are cut or filled up with zeros to `width`."""
    out = np.zeros((len(vectors), width), np.int64)
    for i, v in enumerate(vectors):
        out[i, : len(v)] = np.floor(np.asarray(v[:width], np.float64) * scale)
    return out


class Best:
    """The `k` highest scores of each group, ties by smaller id, equal finds once."""

    def __init__(self, groups: int, k: int):
        self.k, self.floor = k, np.full(groups, np.iinfo(np.int64).min)
        self.group, self.score, self.id = (np.empty(0, np.int64) for _ in range(3))

    def add(self, group: np.ndarray, score: np.ndarray, ids: np.ndarray) -> None:
        if not len(group):
            return
        group, score, ids = (np.concatenate(x) for x in ((self.group, group), (self.score, score), (self.id, ids)))
        order = np.lexsort((ids, ~score, group))
        group, score, ids = group[order], score[order], ids[order]
        new = np.append(True, (np.diff(group) != 0) | (np.diff(score) != 0) | (np.diff(ids) != 0))
        group, score, ids = group[new], score[new], ids[new]
        rank = np.arange(len(group)) - np.searchsorted(group, group)
        kept = rank < self.k
        self.group, self.score, self.id = group[kept], score[kept], ids[kept]
        last = rank == self.k - 1
        self.floor[group[last]] = score[last]


def usable(label: Column, vector: Column, scale: float) -> Column:
    """Whether a row takes part: it has a label and a vector of finite components, none so
    large that a score might not fit in 64 bits."""
    limit = F.sqrt(F.lit(2.0**62) / F.greatest(F.size(vector), F.lit(1)))
    return label.isNotNull() & vector.isNotNull() & F.forall(vector, lambda x: F.coalesce(F.abs(x * F.lit(scale)) + 1 < limit, F.lit(False)))


def _score_blocks(batches, sent, scale):
    """For every block of anchors and rows: the number of its first anchor, scores, and the
    ids and labels of the rows."""
    ids, labels, parts = sent
    for batch in batches:
        for at in range(0, len(batch), ROWS_AT_ONCE):
            some = batch.iloc[at : at + ROWS_AT_ONCE]
            rows = Matrix(whole_numbers(some["vector"], scale, parts[0].values.shape[1]))
            for n, part in enumerate(parts):
                yield n * ANCHORS_AT_ONCE, inner_products(part, rows), some["id"].to_numpy(), some["label"].to_numpy()


def _top(found: DataFrame, by: list[str], k: int) -> DataFrame:
    """The `k` best finds per group over all tasks. A row found twice keeps one rank."""
    rank = F.dense_rank().over(Window.partitionBy(*by).orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).distinct()


def mine(rows: DataFrame, anchors: Column, positives: int = 5, negatives: int = 10, percent: tuple[int, int] = (30, 90),
         scale: float = 256.0, block: int = 8192) -> DataFrame:
    """Hard negatives of the rows that `anchors` selects: for each of an anchor's `positives`
    best rows of its own label, the `negatives` best rows of other labels whose score is
    within `percent` of the positive's.

    `rows` has `vec_id` (long), `label` (whole number) and `embedding` (array of numbers).
    Rows that are not `usable` or have no id take no part. Repeated rows count once; of
    different rows under one id each can be found, and the least is the anchor. A shorter
    vector counts as ending in zeros. At most `block` anchors are held at once."""
    spark = rows.sparkSession
    named = rows.where(F.col("vec_id").isNotNull() & usable(F.col("label"), F.col("embedding"), scale)).select(
        F.col("vec_id").cast("long").alias("id"), F.col("label").cast("long").alias("label"),
        F.col("embedding").cast("array<double>").alias("vector"), anchors.alias("anchor"),
    )
    queries = materialize(named.where("anchor").groupBy("id").agg(F.min(F.struct("label", "vector")).alias("q")).select("id", "q.*"))
    named, out, done, after = spread(named.drop("anchor")), new_run_dir(spark, "hard-negatives"), 0, F.lit(True)
    while len(some := queries.where(after).orderBy("id").limit(block).toPandas()):
        _mine_block(named, some, positives, negatives, percent, scale).write.parquet(f"{out}/block={done}")
        done, after = done + 1, F.col("id") > int(some["id"].iloc[-1])
    return read_parquet_or_empty(spark, out, FOUND).select(*[c.split()[0] for c in FOUND.split(", ")])


def _mine_block(named: DataFrame, some: pd.DataFrame, positives: int, negatives: int, percent: tuple[int, int], scale: float) -> DataFrame:
    context, count = named.sparkSession.sparkContext, len(some)
    ids, labels = some["id"].to_numpy(), some["label"].to_numpy()
    vectors = whole_numbers(some["vector"], scale, max(1, *map(len, some["vector"])))
    parts = [Matrix(vectors[i : i + ANCHORS_AT_ONCE]) for i in range(0, count, ANCHORS_AT_ONCE)]
    sent = context.broadcast((ids, labels, parts))

    def near(batches):
        ids, labels, _ = sent.value
        best = Best(count, positives)
        for first, scores, row_ids, row_labels in _score_blocks(batches, sent.value, scale):
            own = slice(first, first + len(scores))
            fits = (labels[own, None] == row_labels) & (ids[own, None] != row_ids) & (scores >= best.floor[own, None])
            a, r = np.nonzero(fits)
            best.add(a + first, scores[a, r], row_ids[r])
        yield pd.DataFrame({"anchor": best.group, "score": best.score, "id": best.id})

    top = _top(named.mapInPandas(near, "anchor long, score long, id long"), ["anchor"], positives).toPandas()
    top = top.sort_values(["anchor", "rank"], ignore_index=True)  # at most `positives` per anchor
    # One column per positive: its row in `top`, and the lowest and highest score of its negatives.
    place = np.full((count, positives), -1)
    place[top["anchor"], top.groupby("anchor").cumcount()] = top.index
    low = np.array([-(-percent[0] * int(s) // 100) for s in top["score"]] + [1], np.int64)[place]
    high = np.array([percent[1] * int(s) // 100 for s in top["score"]] + [0], np.int64)[place]
    ranges = context.broadcast((low, high))

    def hard(batches):
        _, labels, _ = sent.value
        low, high = ranges.value
        best = Best(count * positives, negatives)
        for first, scores, row_ids, row_labels in _score_blocks(batches, sent.value, scale):
            own = slice(first, first + len(scores))
            other = labels[own, None] != row_labels
            for j in range(positives):
                least = np.maximum(low[own, j], best.floor[own.start * positives + j : own.stop * positives : positives][: len(scores)])
                a, r = np.nonzero(other & (scores >= least[:, None]) & (scores <= high[own, j, None]))
                best.add((a + first) * positives + j, scores[a, r], row_ids[r])
        yield pd.DataFrame({"pair": best.group, "score": best.score, "id": best.id})

    found = _top(named.mapInPandas(hard, "pair long, score long, id long"), ["pair"], negatives)
    pairs = pd.DataFrame({
        "pair": top["anchor"] * positives + top.groupby("anchor").cumcount(), "anchor_id": ids[top["anchor"]],
        "positive_id": top["id"], "positive_score": top["score"],
    })
    known = F.broadcast(named.sparkSession.createDataFrame(pairs, "pair long, anchor_id long, positive_id long, positive_score long"))
    return found.join(known, "pair").select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
