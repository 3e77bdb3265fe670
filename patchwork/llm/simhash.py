"""SimHash near-duplicates: every pair of fingerprints within a few bits is linked.

A pair within distance d must, in at least one of several groups of bits, differ by no
more than that group's threshold, as long as the thresholds plus one sum to d + 1 (the
generalised pigeonhole principle). Correlated bits share a group. Every fingerprint
gets its own thresholds: a dynamic program picks those with the fewest candidates,
estimated from a table of group values whose size does not depend on the data.
It then probes for all values in reach, and the join checks the true distance.

Few wide groups need many probes, many narrow ones meet many candidates by chance. So
the more fingerprints there are, the fewer and wider the groups: with a distance of 4,
a fingerprint costs about 220 rows among 10 million others and 700 among a billion.

Dense clusters would make that quadratic. A fingerprint with more candidates than
there are values within d/2 bits of it is linked through those values instead: two
fingerprints are within d bits exactly if some value is within d/2 bits of both. So
each fingerprint costs a bounded number of rows however large its cluster is.

Null and wordless texts have fingerprint zero and are linked like any other.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patchwork.operators.graph import connected_components
from patchwork.session import materialize

BITS = 64
HASH_SEED = 42
TABLE_BITS = 20
LOWER_ASCII = bytes(range(256)).lower()
BLOCK = 1 << 16


def text_fingerprint(text: str | None, shingle_words: int) -> int:
    """Majority bits of the XXH64 hashes of all word shingles, as a signed 64-bit integer.
    Words end at ASCII white space and A-Z count as a-z."""
    joined = b" ".join((text or "").encode().translate(LOWER_ASCII).split())
    if not joined:
        return 0
    gaps = np.flatnonzero(np.frombuffer(joined, np.uint8) == 32)
    starts, ends = np.append(0, gaps + 1), np.append(gaps, len(joined))
    more = min(shingle_words, len(starts)) - 1
    starts, ends = starts[: len(starts) - more], ends[more:]
    digest, set_bits = xxhash.xxh64_intdigest, np.zeros(BITS, np.int64)
    for i in range(0, len(starts), BLOCK):
        spans = zip(starts[i : i + BLOCK].tolist(), ends[i : i + BLOCK].tolist(), strict=True)
        hashes = np.array([digest(joined[s:e], HASH_SEED) for s, e in spans], "<u8")
        set_bits += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * set_bits > len(starts), bitorder="little").view("<i8")[0])


def fingerprint(text, shingle_words: int):
    """Column of 64-bit fingerprints of a text column."""

    @F.pandas_udf("long")
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([text_fingerprint(t, shingle_words) for t in texts], dtype="int64")

    return run(text)


def _bits(prints: np.ndarray) -> np.ndarray:
    return np.unpackbits(prints.astype("<i8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")


def even_widths(groups: int) -> list[int]:
    return [BITS // groups + (g < BITS % groups) for g in range(groups)]


def largest_threshold(groups: int, distance: int) -> int:
    """The least that lets all thresholds, plus one each, sum to distance + 1."""
    return -(-(distance + 1) // groups) - 1


def rows_per_print(n: int, groups: int, distance: int) -> float:
    """Rows probed and candidates met by one of `n` evenly spread fingerprints if the
    thresholds are as equal as they can be."""
    top = largest_threshold(groups, distance)
    below = groups * (top + 1) - (distance + 1)
    reach = [len(m) for m in masks_of(max(even_widths(groups)), top)]
    probes = (groups - below) * sum(reach) + below * sum(reach[:-1])
    return probes * (1 + n / 2 ** (BITS / groups))


def group_count(n: int, distance: int) -> int:
    """How many groups of bits cost the fewest rows among `n` fingerprints."""
    return min(range(2, max(distance, 1) + 2), key=lambda g: rows_per_print(n, g, distance))


def group_bits(prints: DataFrame, count: int) -> list[list[int]]:
    """Bit numbers of each of `count` groups. Each group starts with the bit most correlated
    with the rest and takes the bits most correlated with those it has."""

    def products(batches):
        total = np.zeros((BITS + 1, BITS + 1), np.int64)
        for b in batches:
            x = np.hstack([_bits(b["fp"].to_numpy()), np.ones((len(b), 1))]).astype(np.float32)
            total += (x.T @ x).round().astype(np.int64)
        yield pd.DataFrame({"cell": np.arange(total.size), "n": total.ravel()})

    cells = prints.select("fp").mapInPandas(products, "cell int, n long").groupBy("cell").agg(F.sum("n").alias("n"))
    both = np.zeros((BITS + 1) ** 2)
    for r in cells.collect():  # (BITS + 1) ** 2 rows, whatever the input
        both[r.cell] = r.n
    both = both.reshape(BITS + 1, BITS + 1) / max(both[-1], 1)
    mean = both[-1, :-1]
    spread = np.sqrt(np.maximum(mean * (1 - mean), 1e-9))
    tie = np.abs((both[:-1, :-1] - np.outer(mean, mean)) / np.outer(spread, spread))
    left, groups = list(range(BITS)), []
    for width in even_widths(count):
        own = [max(left, key=lambda b: tie[b, left].sum())]
        left.remove(own[0])
        while len(own) < width:
            own.append(max(left, key=lambda b: tie[b, own].sum()))
            left.remove(own[-1])
        groups.append(own)
    return groups


def group_values(prints: np.ndarray, groups: list[list[int]]) -> np.ndarray:
    """Value of each group of bits (rows) for each fingerprint (columns)."""
    bits = _bits(prints)
    return np.stack([bits[:, g].astype(np.int64) @ (1 << np.arange(len(g))) for g in groups])


def masks_of(width: int, distance: int) -> list[np.ndarray]:
    """For r = 0 .. distance, all bit masks of `width` bits with exactly r bits set."""
    return [
        np.array([sum(1 << b for b in c) for c in combinations(range(width), r)], np.uint64).view(np.int64)
        for r in range(distance + 1)
    ]


def table_cell(values: np.ndarray, width: int) -> np.ndarray:
    """Where the table counts values of a group: each in its own cell if they are few,
    else by hash."""
    if width <= TABLE_BITS:
        return values
    return ((values.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - TABLE_BITS)).astype(np.int64)


@dataclass(frozen=True)
class Candidates:
    """`table`: a row per group with how many fingerprints each cell counts; `chance`: how
    many of them only share the cell, by group; `masks` as of `masks_of`, by group."""

    table: np.ndarray
    chance: np.ndarray
    masks: list[list[np.ndarray]]

    @staticmethod
    def of(table: np.ndarray, widths: list[int], threshold: int) -> Candidates:
        n = table[0].sum()
        shared = [max(0, np.median(t) - n / 2**w) if w > TABLE_BITS else 0 for t, w in zip(table, widths, strict=True)]
        return Candidates(table.astype(np.float32), np.array(shared), [masks_of(w, threshold) for w in widths])

    def costs(self, values: np.ndarray, widths: list[int]) -> np.ndarray:
        """[group, r, fingerprint]: rows to probe all values within r bits, plus the
        fingerprints that have them."""
        out = np.zeros((len(widths), len(self.masks[0]), values.shape[1]))
        for g, width in enumerate(widths):
            for r, masks in enumerate(self.masks[g]):
                for i in range(0, values.shape[1], 1024):
                    cells = table_cell(values[g, i : i + 1024, None] ^ masks, width)
                    met = self.table[g, cells].sum(1) - self.chance[g] * len(masks)
                    out[g, r, i : i + 1024] = len(masks) + np.maximum(met, 0)
        return out.cumsum(1)


def allocate(costs: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Thresholds per group and fingerprint (-1: the group is not probed) with the least
    cost, and that cost. With one added to each they sum to distance + 1, so no pair within
    `distance` escapes all groups."""
    (groups, thresholds, n), most = costs.shape, distance + 1
    best = np.full((most + 1, n), np.inf)
    best[0] = 0
    choices = []
    for g in range(groups):
        cost = np.vstack([np.zeros(n), costs[g]])
        options = np.full((most + 1, thresholds + 1, n), np.inf)
        for total in range(most + 1):
            for spent in range(min(total, thresholds) + 1):
                options[total, spent] = best[total - spent] + cost[spent]
        choices.append(options.argmin(1))
        best = options.min(1)
    left, chosen = np.full(n, most), np.empty((groups, n), np.int64)
    for g in reversed(range(groups)):
        spent = choices[g][left, np.arange(n)]
        chosen[g], left = spent - 1, left - spent
    return chosen, best[most]


def near_pairs(prints: DataFrame, max_distance: int, crowded_over: int | None = None, groups: int | None = None) -> DataFrame:
    """Links (`src`, `dst`) that connect every two of the distinct fingerprints `fp`
    which differ in `max_distance` bits or fewer, directly or through others that do.

    `crowded_over`: candidates beyond which a fingerprint is linked through the values
    around it; by default as many as there are such values. For odd distances, which
    those values cannot express, all fingerprints are probed. `groups`: how many groups
    of bits; by default as many as suit the number of fingerprints.
    """
    spark = prints.sparkSession
    bits = group_bits(prints, groups or group_count(prints.count(), max_distance))
    widths = [len(g) for g in bits]
    cells = 1 << min(TABLE_BITS, max(widths))

    def tally(batches):
        counts = np.zeros(len(bits) * cells, np.int64)
        for b in batches:
            for g, v in enumerate(group_values(b["fp"].to_numpy(), bits)):
                np.add.at(counts, table_cell(v, widths[g]) + g * cells, 1)
        used = np.flatnonzero(counts)
        for i in range(0, len(used), BLOCK):
            yield pd.DataFrame({"cell": used[i : i + BLOCK], "n": counts[used[i : i + BLOCK]]})

    counted = prints.select("fp").mapInPandas(tally, "cell int, n long").groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    table = np.zeros(len(bits) * cells, np.int64)
    table[counted["cell"].to_numpy()] = counted["n"].to_numpy()  # a few million cells at most
    threshold = largest_threshold(len(bits), max_distance)
    sent = spark.sparkContext.broadcast(Candidates.of(table.reshape(len(bits), cells), widths, threshold))
    around = np.concatenate(masks_of(BITS, max_distance // 2))
    limit = np.inf if max_distance % 2 else len(around) if crowded_over is None else crowded_over

    def index(batches):
        for b in batches:
            fp = b["fp"].to_numpy()
            for g, v in enumerate(group_values(fp, bits)):
                yield pd.DataFrame({"slot": v * len(bits) + g, "dst": fp})

    def probe(batches):
        within = [[np.concatenate(m[: r + 1]) for r in range(threshold + 1)] for m in sent.value.masks]
        for b in batches:
            fp = b["fp"].to_numpy()
            values = group_values(fp, bits)
            thresholds, cost = allocate(sent.value.costs(values, widths), max_distance)
            for g, by_threshold in enumerate(within):
                for r, masks in enumerate(by_threshold):
                    own = np.flatnonzero((thresholds[g] == r) & (cost <= limit))
                    for i in range(0, len(own), 1 + BLOCK // len(masks)):
                        some = own[i : i + 1 + BLOCK // len(masks)]
                        slots = (values[g, some, None] ^ masks) * len(bits) + g
                        yield pd.DataFrame({"slot": slots.ravel(), "src": np.repeat(fp[some], len(masks))})

    def surround(batches):
        for b in batches:
            fp = b["fp"].to_numpy()
            crowded = fp[allocate(sent.value.costs(group_values(fp, bits), widths), max_distance)[1] > limit]
            for i in range(0, len(crowded), 32):
                some = crowded[i : i + 32]
                yield pd.DataFrame({"centre": (some[:, None] ^ around).ravel(), "src": np.repeat(some, len(around))})

    probes = prints.select("fp").mapInPandas(probe, "slot long, src long")
    indexed = prints.select("fp").mapInPandas(index, "slot long, dst long")
    close = (F.col("src") != F.col("dst")) & (F.bit_count(F.col("src").bitwiseXOR(F.col("dst"))) <= max_distance)
    found = probes.alias("p").join(indexed.alias("i"), (F.col("p.slot") == F.col("i.slot")) & close).select("src", "dst")
    if limit == np.inf:
        return found
    around_crowded = prints.select("fp").mapInPandas(surround, "centre long, src long")
    lowest = around_crowded.groupBy("centre").agg(F.min("src").alias("dst"), F.max("src").alias("last")).where("dst != last")
    shared = around_crowded.join(lowest, "centre").where("src != dst").select("src", "dst")
    return found.unionByName(shared)


def near_duplicates(docs: DataFrame, shingle_words: int, max_distance: int) -> DataFrame:
    """One row per row of `docs`: `doc_id`, `fp` (the fingerprint), `component_id` (the
    smallest doc_id reachable over links of at most `max_distance` bits).

    Repeated rows come back as often as they are given. Rows with a null doc_id are
    compared like others but never name a component, unless no other row is in it.
    """
    prints = materialize(docs.select("doc_id", fingerprint(F.col("text"), shingle_words).alias("fp")))
    distinct = materialize(prints.groupBy("fp").agg(F.min("doc_id").alias("first_id")))
    groups = connected_components(near_pairs(distinct, max_distance)).select(F.col("node").alias("fp"), "component")
    rooted = distinct.join(groups, "fp", "left").withColumn("component", F.coalesce("component", "fp"))
    first = rooted.groupBy("component").agg(F.min("first_id").alias("component_id"))
    return prints.join(rooted.join(first, "component").select("fp", "component_id"), "fp").select("doc_id", "fp", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle_words: int, max_distance: int) -> DataFrame:
    """`docs` with one row of each near-duplicate group: that of its smallest doc_id, or any
    row if all of them are null. Different texts under one doc_id are told apart."""
    mark = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.xxhash64("text").alias("text_hash"))
    groups = near_duplicates(docs.select(mark.alias("doc_id"), "text"), shingle_words, max_distance)
    keep = groups.where("doc_id = component_id").select(F.col("doc_id").alias("mark")).distinct()
    marked = docs.select(F.struct("*").alias("row"), mark.alias("mark"))
    return marked.join(keep, "mark").dropDuplicates(["mark"]).select("row.*")
