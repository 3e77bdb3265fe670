"""Near-duplicates by the Jaccard similarity of their word n-grams, with no link missed.

Two sets of n-grams that are similar enough differ in a bounded number of them. The universe
of n-grams is cut by hash into more segments than that, so the sets must agree in one: on all
of its n-grams, or on all but one where a segment also has an entry for each set that leaves
one out. How many segments of either kind a size band gets, and how many of its own segments
a set may pass over, is what costs least by the number of sets in the band. A set passes over
those it shares with most others: empty ones and passages that many texts repeat.

Sets that share an entry are then compared, first by a short parity that rules out most that
are far apart, the others in full. Where many share an entry, they are first compared
with single members only, which joins a group of copies without looking at all its pairs;
after that only pairs that still lie in different components are left to compare.

N-grams and sets are known by 64-bit hashes. Equal sets are linked as one.
"""

from __future__ import annotations

from functools import reduce
from math import ceil, exp, factorial

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from patchwork.operators.graph import connected_components
from patchwork.session import materialize, write_round

LOWER_ASCII = bytes(range(256)).lower()
# Sets that may differ in fewer n-grams than this only get segments that forgive one: a few
# common words would fill their segments otherwise.
SHORT = 8
MOST_PASSED = 12
# Bits that describe an index row: the set's own band, all n-grams of a segment, may be
# passed over. The bits above them hold how many segments may be.
OWN, WHOLE, OPTIONAL, BITS = 1, 2, 4, 3
PARITY_WORDS = 8
# Entries with more sets than this on average are thinned before pairs are formed.
CROWDED = 16
# With so many others a set is compared in each round of that.
PARTNERS = 4
# That goes on while at least one in this many comparisons finds a link.
WORTHWHILE = 256
# Comparing two sets costs about as much as this many index rows.
MEETING = 8
# Ids of texts to read again are broadcast up to this number, 8 bytes each.
FEW_IDS = 4_000_000


def ngrams(text: str | None, words: int) -> np.ndarray:
    """Sorted distinct hashes of the word n-grams of a text, as signed 64-bit integers. Words
    end at ASCII white space, A-Z count as a-z; a text of fewer words is one n-gram."""
    joined = b" ".join((text or "").encode().translate(LOWER_ASCII).split())
    if not joined:
        return np.empty(0, np.int64)
    gaps = np.flatnonzero(np.frombuffer(joined, np.uint8) == 32)
    starts, ends = np.append(0, gaps + 1), np.append(gaps, len(joined))
    more = min(words, len(starts)) - 1
    spans = zip(starts[: len(starts) - more].tolist(), ends[more:].tolist(), strict=True)
    digest = xxhash.xxh3_64_intdigest
    return np.unique(np.fromiter((digest(joined[s:e]) for s, e in spans), np.uint64).view(np.int64))


def set_hash(grams: np.ndarray) -> int:
    return int(np.uint64(xxhash.xxh3_64_intdigest(grams.tobytes())).view(np.int64))


def size_bands(percent: int, largest: int) -> list[int]:
    """Greatest set size of each band. Sets that can be linked are in one band or in two
    that follow each other."""
    out = [1]
    while out[-1] < largest:
        out.append(-(-out[-1] * 100 // percent))
    return out


def allocate(size: int, sets: int, percent: int) -> tuple[int, int, int]:
    """Segments that must agree in full, segments that forgive one n-gram, and how many of
    the first kind a set may pass over, in a band of `sets` sets of at most `size` n-grams.
    A full segment counts once and a forgiving one twice. Those not passed over count for
    more than the n-grams in which linked sets can differ."""
    need = 2 * size * (100 - percent) // (100 + percent) + 1
    if need == 1:
        return 0, 0, 0  # no two different sets are that similar
    if need <= SHORT:
        return 0, ceil(need / 2), 0

    def cost(forgiving, passed):
        """Index rows of a set and the sets it meets by chance, mostly in empty segments."""
        full = need + passed - 2 * forgiving
        filled = 0.9 * size / (full + forgiving)
        empty = full * exp(-filled)
        left = sum((k - passed) * empty**k * exp(-empty) / factorial(k) for k in range(passed + 1, passed + 9))
        chance = sets * exp(-filled) * (left + forgiving * exp(-filled) * (1 + 2 * filled))
        return full + forgiving * (1 + filled) + MEETING * chance

    steps = range(0, need // 2 + 1, 1 + need // 64)
    forgiving, passed = min(((f, p) for f in steps for p in range(MOST_PASSED + 1)), key=lambda c: cost(*c))
    return need + passed - 2 * forgiving, forgiving, passed


def index_entries(grams: np.ndarray, band: int, plan: tuple[int, int, int], own: bool) -> tuple[np.ndarray, np.ndarray]:
    """Entries of a set under a band's plan, and the bits of each."""
    full, forgiving, passed = plan
    if not full + forgiving:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    grams = grams.view(np.uint64)
    segment = (grams % np.uint64(full + forgiving)).astype(np.int64)
    order = np.argsort(segment, kind="stable")
    present, first = np.unique(segment[order], return_index=True)
    # The name of a segment plus the sum of its n-grams: leaving one out is a subtraction.
    entries = (np.arange(full + forgiving, dtype=np.uint64) + np.uint64(band << 40)) * np.uint64(0x9E3779B97F4A7C15)
    entries[present] += np.add.reduceat(grams[order], first)
    bits = np.full(len(entries), own * OWN + WHOLE)
    bits[:full] += OPTIONAL + (passed << BITS)
    some = segment >= full
    fewer = entries[segment[some]] - grams[some]
    return np.concatenate([entries, fewer]).view(np.int64), np.concatenate([bits, np.full(len(fewer), own * OWN)])


def parity(grams: np.ndarray) -> np.ndarray:
    """Bits that each n-gram flips one of, so that two sets differ in at least as many n-grams
    as their parities in bits."""
    flips = np.bincount(grams & (64 * PARITY_WORDS - 1), minlength=64 * PARITY_WORDS) & 1
    return np.packbits(flips.astype(np.uint8)).view(np.int64)


def _described(docs: DataFrame, words: int) -> DataFrame:
    def run(batches):
        for b in batches:
            sets = [ngrams(t, words) for t in b["text"]]
            yield pd.DataFrame({
                "id": b["id"], "size": [len(s) for s in sets], "set": [set_hash(s) for s in sets], "parity": [parity(s) for s in sets],
            })

    kind = docs.schema["id"].dataType.simpleString()
    return docs.mapInPandas(run, f"id {kind}, size long, set long, parity array<long>")


def _shared_entries(docs: DataFrame, words: int, bands: list[int], plans: list) -> DataFrame:
    """Index rows of entries that several sets have."""

    def run(batches):
        seen = set()
        for b in batches:
            entries, bits, sets = [], [], []
            for text in b["text"]:
                grams = ngrams(text, words)
                name = set_hash(grams)
                if not len(grams) or name in seen:
                    continue
                seen.add(name)
                band = int(np.searchsorted(bands, len(grams)))
                for at in (band, band + 1):
                    e, f = index_entries(grams, at, plans[at], at == band)
                    entries.append(e)
                    bits.append(f)
                    sets.append(np.full(len(e), name))
            if entries:
                yield pd.DataFrame({"entry": np.concatenate(entries), "set": np.concatenate(sets), "bits": np.concatenate(bits)})

    rows = docs.select("text").mapInPandas(run, "entry long, set long, bits long")
    entry = Window.partitionBy("entry")
    counted = rows.select(
        "*", F.min("set").over(entry).alias("lo"), F.max("set").over(entry).alias("hi"), F.count("*").over(entry).alias("n"),
        F.max(F.col("bits").bitwiseAND(WHOLE)).over(entry).alias("whole"), F.max(F.col("bits").bitwiseAND(OWN)).over(entry).alias("own"),
    )
    shared = materialize(counted.where("lo != hi AND whole > 0 AND own > 0").select("entry", "set", "bits", "n").distinct())
    costly = F.row_number().over(Window.partitionBy("set", "optional").orderBy(F.desc("n"), "entry"))
    optional = F.col("bits").bitwiseAND(OPTIONAL + OWN) == OPTIONAL + OWN
    passed = F.col("optional") & (costly <= F.shiftright("bits", BITS))
    rows = shared.withColumn("optional", optional).select(
        "entry", "set", (F.col("bits").bitwiseAND(WHOLE) > 0).alias("whole"), ((F.col("bits").bitwiseAND(OWN) > 0) & ~passed).alias("asks")
    )
    return rows.withColumn("asked", F.max("asks").over(entry)).where("asked").drop("asked")


def _contents(docs: DataFrame, sets: DataFrame, words: int) -> DataFrame:
    """`set` and `grams` of the given sets, and of other texts under the same ids."""

    def run(batches):
        for b in batches:
            grams = [ngrams(t, words) for t in b["text"]]
            yield pd.DataFrame({"set": [set_hash(g) for g in grams], "grams": grams})

    keys = materialize(sets.select(F.xxhash64("first.id").alias("key")).distinct())
    keys = F.broadcast(keys) if keys.count() <= FEW_IDS else keys
    chosen = docs.withColumn("key", F.xxhash64("id")).join(keys, "key", "left_semi")
    return materialize(chosen.select("text").mapInPandas(run, "set long, grams array<long>"))


def _with_both(pairs: DataFrame, sets: DataFrame, *columns: str) -> DataFrame:
    """`pairs` with the given columns of both their sets, named `src_` and `dst_`."""
    for side in ("src", "dst"):
        pairs = pairs.join(sets.select(F.col("set").alias(side), *[F.col(c).alias(f"{side}_{c}") for c in columns]), side)
    return pairs


def _flipped(one: str, other: str) -> Column:
    """Bits in which two parities differ. Columns are named by what comes before `parity`."""
    return sum((F.bit_count(F.col(f"{one}parity")[i].bitwiseXOR(F.col(f"{other}parity")[i])) for i in range(PARITY_WORDS)), F.lit(0))


def _may_link(one: str, other: str, percent: int) -> Column:
    """Whether the parities of two sets allow them to be similar enough."""
    return _flipped(one, other) * (100 + percent) <= (F.col(f"{one}size") + F.col(f"{other}size")) * (100 - percent)


def _linked(pairs: DataFrame, docs: DataFrame, sets: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs (`src`, `dst`) of sets that are similar enough."""
    both = F.col("src_size") + F.col("dst_size")
    close = _with_both(pairs, sets, "size", "parity").where(_may_link("src_", "dst_", percent))
    close = materialize(close.select("src", "dst", both.alias("both")))
    wanted = close.select(F.explode(F.array("src", "dst")).alias("set")).distinct()
    contents = _contents(docs, sets.join(wanted, "set", "left_semi"), words)
    common = F.size(F.array_intersect("src_grams", "dst_grams")).cast("long")
    compared = _with_both(close, contents, "grams").where(100 * common >= percent * (F.col("both") - common))
    return materialize(compared.select("src", "dst").distinct())


def _moves(found: DataFrame) -> DataFrame:
    """The smaller label (`moved`) that each `label` joins, two steps down at most, where
    `label` and `other` are connected."""
    down = found.select(F.greatest("label", "other").alias("label"), F.least("label", "other").alias("to"))
    down = write_round(down.groupBy("label").agg(F.min("to").alias("to")))
    further = down.select(F.col("label").alias("to"), F.col("to").alias("further"))
    return down.join(further, "to", "left").select("label", F.coalesce("further", "to").alias("moved"))


def _thinned(shared: DataFrame, linked) -> tuple[DataFrame, list[DataFrame]]:
    """Index rows of entries whose sets are not known to be connected, with `label`: sets that
    share one are. While entries are crowded, every set is compared with a few others, the
    members picked from most of its entries, and labels found to be connected are joined."""
    entry, links = Window.partitionBy("entry"), []
    rows = materialize(shared.withColumn("label", F.col("set")))
    while True:
        members = rows.groupBy("entry").agg(F.count("*").alias("n"), F.count_if("asks").alias("asking"))
        total, pairs = members.agg(F.sum("n"), F.sum(F.col("n") * F.col("asking"))).first()
        if not total or pairs <= CROWDED * total:
            return rows, links
        picked = F.min_by(F.struct("set", "label"), F.xxhash64("set", F.lit(len(links)))).over(entry)
        offers = rows.withColumn("picked", picked).where("picked.label != label").groupBy("set", "label", "picked").count()
        likeliest = F.row_number().over(Window.partitionBy("set").orderBy(F.desc("count"), "picked"))
        offers = offers.withColumn("place", likeliest).where(F.col("place") <= PARTNERS)
        offers = materialize(offers.select(F.col("set").alias("src"), F.col("picked.set").alias("dst"), "label", F.col("picked.label").alias("other")))
        links.append(linked(offers.select("src", "dst")))
        rows = rows.join(_moves(links[-1].join(offers, ["src", "dst"])), "label", "left").withColumn("label", F.coalesce("moved", "label")).drop("moved")
        rows = rows.withColumn("lo", F.min("label").over(entry)).withColumn("hi", F.max("label").over(entry))
        rows = materialize(rows.where("lo != hi").drop("lo", "hi"))
        if links[-1].count() * WORTHWHILE < offers.count():
            return rows, links


def _links(shared: DataFrame, sets: DataFrame, percent: int, linked) -> DataFrame:
    """Links that connect all sets which are similar enough, directly or over others. `linked`
    keeps those of given pairs."""
    shared, links = _thinned(shared, linked)
    known = shared.join(sets.select("set", "size", "parity"), "set")
    a, b = (known.select("entry", *[F.col(c).alias(f"{side}_{c}") for c in known.columns if c != "entry"]) for side in "ab")
    apart = "a_set < b_set AND a_label != b_label AND (a_whole OR b_whole) AND (a_asks OR b_asks)"
    near = a.join(b, (a["entry"] == b["entry"]) & F.expr(apart) & _may_link("a_", "b_", percent))
    # The closest partner first, one that is linked already if there is any: that leaves few
    # pairs in different components.
    ends = [F.struct(F.col(f"{x}_set").alias("src"), F.col(f"{y}_set").alias("dst"), (F.col(f"{y}_set") != F.col(f"{y}_label")).alias("joined"))
            for x, y in ("ab", "ba")]
    near = materialize(near.select(F.explode(F.array(*ends)).alias("e"), (-_flipped("a_", "b_")).alias("likeness")).select("e.*", "likeness").distinct())
    closest = near.groupBy("src").agg(F.max_by("dst", F.struct("joined", "likeness", "dst")).alias("dst"))
    links.append(linked(closest))
    links = reduce(DataFrame.unionByName, links)
    component = connected_components(links)
    rest = near.where("src < dst").select("src", "dst")
    for side in ("src", "dst"):
        rest = rest.join(component.select(F.col("node").alias(side), F.col("component").alias(f"{side}_in")), side, "left")
    rest = rest.where(F.coalesce("src_in", "src") != F.coalesce("dst_in", "dst")).select("src", "dst")
    return links.unionByName(linked(rest))


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """One row per row of `docs` (`doc_id`, `text`): `doc_id`, `size` (distinct n-grams) and
    `component_id`, the smallest doc_id reachable over texts that share at least `percent` of
    all n-grams the two have.

    Texts without words are linked with nothing. Repeated rows come back as often as given.
    Rows with a null doc_id are compared like others, but only name a component if no other
    row is in it."""
    docs = docs.select(F.col("doc_id").alias("id"), "text")
    described = materialize(_described(docs, words))
    named = F.struct(F.col("id").isNull().alias("unnamed"), "id", "set")
    sets = materialize(described.where("size > 0").groupBy("set", "size").agg(F.min(named).alias("first"), F.first("parity").alias("parity")))
    largest = sets.agg(F.max("size")).first()[0] or 1
    bands = size_bands(percent, largest)
    bands.append(-(-bands[-1] * 100 // percent))
    counts = [0] * (len(bands) + 1)
    band = F.size(F.filter(F.array(*[F.lit(b).cast("long") for b in bands]), lambda b: b < F.col("size")))
    for r in sets.groupBy(band.alias("band")).count().collect():  # one row per band, a few dozen
        counts[r.band] = r["count"]
    plans = [allocate(b, counts[i] + counts[i - 1], percent) for i, b in enumerate(bands)]
    shared = _shared_entries(docs, words, bands, plans)
    links = _links(shared, sets, percent, lambda pairs: _linked(pairs, docs, sets, words, percent))
    for side in ("src", "dst"):
        links = links.join(sets.select(F.col("set").alias(side), F.col("first").alias(f"{side}_first")), side)
    found = connected_components(links, "src_first", "dst_first").select("node.set", F.col("component.id").alias("linked"), F.lit(True).alias("is_linked"))
    firsts = sets.join(found, "set", "left").select("set", F.when(F.col("is_linked"), F.col("linked")).otherwise(F.col("first.id")).alias("component_id"))
    return described.join(firsts, "set", "left").select(
        F.col("id").alias("doc_id"), "size", F.when(F.col("size") == 0, F.col("id")).otherwise(F.col("component_id")).alias("component_id")
    )
