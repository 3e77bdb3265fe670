"""Benchmark decontamination: find benchmark passages inside training documents.

Test items are cut into windows of consecutive words. A set of them is broadcast and
each document is scanned whole: only runs of words that all occur in the benchmark can
hold a window, so most of a text is passed over with one look-up a word, and each
window in such a run is then compared word by word. The set is sent in blocks of
bounded size and what one block finds is written before the next is sent, so a large
benchmark costs more passes, not more memory.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patchwork.session import materialize

# Words are runs of ASCII letters and digits and of all other characters beyond ASCII.
WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
WORD_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in bytes(range(256)).lower())
HITS = "array<struct<first:int, last:int, item:string>>"


def words_of(text: str | None) -> list[bytes]:
    """The words of a text with A-Z in lower case, as UTF-8."""
    return (text or "").encode().translate(WORD_BYTES).split()


def windows(benchmark: DataFrame, size: int) -> DataFrame:
    """`item`, `words`: every window of `size` consecutive words of each item; an item
    of fewer words is one window, one without words gives none."""

    @F.pandas_udf("array<string>")
    def cut(texts: pd.Series) -> pd.Series:
        def of(text):
            w = words_of(text)
            return {b" ".join(w[i : i + size]).decode() for i in range(max(1, len(w) - size + 1))} if w else []

        return texts.map(lambda t: list(of(t)))

    return benchmark.select(F.col("item_id").cast("string").alias("item"), F.explode(cut("text")).alias("words")).distinct()


def _scan(text: Column, block: DataFrame) -> Column:
    """`n_words` of a text and `hits` of one block of windows: first and last word (from 0)
    and item."""
    items: dict[bytes, list] = {}
    for r in block.collect():
        items.setdefault(r.words.encode(), []).append(r.item)
    sizes = sorted({w.count(b" ") + 1 for w in items}) or [1]
    known = {w for words in items for w in words.split(b" ")}
    sent = block.sparkSession.sparkContext.broadcast((items, known, sizes))

    def scan(text: str | None) -> tuple[int, list]:
        items, known, sizes = sent.value
        words, found, begin = words_of(text), [], 0
        outside = [i for i, w in enumerate(words) if w not in known]
        for end in [*outside, len(words)]:
            if end - begin >= sizes[0]:
                for size in sizes:
                    for i in range(begin, end - size + 1):
                        for item in items.get(b" ".join(words[i : i + size]), ()):
                            found.append({"first": i, "last": i + size - 1, "item": item})
            begin = end + 1
        return len(words), found

    @F.pandas_udf(f"n_words long, hits {HITS}")
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.DataFrame([scan(t) for t in texts], columns=["n_words", "hits"])

    return run(text)


def find_hits(docs: DataFrame, benchmark: DataFrame, window: int = 10, block_windows: int = 500_000) -> DataFrame:
    """`row`, a struct of all columns of `docs`, `text`, `n_words`, and `hits`: where windows
    of `benchmark` occur in the text. No text, an empty benchmark or items without words
    give empty arrays. Benchmark rows with a null item_id are found like others and count
    as one item. `block_windows` bounds the windows that are broadcast at once."""
    grams = windows(benchmark, window)
    blocks = max(1, -(-grams.count() // block_windows))
    found = docs.select(F.struct("*").alias("row"), "text", F.array().cast(HITS).alias("hits"))
    for i in range(blocks):
        block = grams.where(F.pmod(F.xxhash64("words"), F.lit(blocks)) == i)
        scanned = (materialize(found) if i else found).select("row", "text", "hits", _scan(F.col("text"), block).alias("scan"))
        found = scanned.select("row", "text", "scan.n_words", F.concat("hits", "scan.hits").alias("hits"))
    return found


def words_hit(hits: Column) -> Column:
    """How many words lie inside any hit, each counted once."""
    start = F.struct(F.lit(-1).alias("last"), F.lit(0).cast("long").alias("n"))

    def add(seen, hit):
        new = F.greatest(F.lit(0), hit["last"] - F.greatest(seen["last"], hit["first"] - 1))
        return F.struct(F.greatest(seen["last"], hit["last"]).alias("last"), (seen["n"] + new).alias("n"))

    return F.aggregate(F.array_sort(hits), start, add, lambda seen: seen["n"])


def remove_documents(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """`docs` without those that hold a benchmark window."""
    return find_hits(docs, benchmark, window).where(F.size("hits") == 0).select("row.*")


def remove_spans(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """`docs` with the words of benchmark windows cut out of `text`, from the first
    character of a run of such words to its last."""

    @F.pandas_udf("string")
    def cut(texts: pd.Series, all_hits: pd.Series) -> pd.Series:
        def of(text, hits):
            if not len(hits):
                return text
            spans = [m.span() for m in WORD.finditer(text)]
            kept, at = [], 0
            for first, last in sorted((h["first"], h["last"]) for h in hits):
                kept.append(text[at : max(at, spans[first][0])])
                at = max(at, spans[last][1])
            return "".join([*kept, text[at:]])

        return pd.Series([of(t, h) for t, h in zip(texts, all_hits, strict=True)], dtype=object)

    found = find_hits(docs, benchmark, window)
    return found.select(F.col("row").withField("text", cut("text", "hits")).alias("row")).select("row.*")
