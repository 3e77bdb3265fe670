"""Quality rules: an isolation forest over simple statistics of each text.

Random splits cut off unusual rows early, so a short path through the trees marks an
anomaly. The score beyond which a text is dropped is set from labelled rows: next to
none of the good ones may exceed it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patchwork.llm.sampling import smallest_hashes

SPACE = " \t\n\v\f\r"
SYMBOLS = "#*$%&|<>"
WINDOW = 5
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_capitals"]
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20


def repeated_words(words: list[bytes]) -> int:
    """Words inside windows of five words that occur more than once in the text. Windows
    are compared by 64-bit sums of word hashes."""
    if len(words) <= WINDOW:
        return 0
    hashes = np.fromiter(map(hash, words), np.int64, len(words))
    n = len(words) - WINDOW + 1
    window = np.zeros(n, np.int64)
    for i in range(WINDOW):
        window = window * np.int64(0x5851F42D4C957F2D) + hashes[i : i + n]
    order = np.argsort(window, kind="stable")
    same = window[order[1:]] == window[order[:-1]]
    twice, covered = np.zeros(n, bool), np.zeros(len(words), bool)
    twice[order[1:][same]] = twice[order[:-1][same]] = True
    for i in range(WINDOW):
        covered[i : i + n] |= twice
    return int(covered.sum())


def text_counts(text: str | None) -> tuple[int, ...]:
    """The numbers named in `COUNTS`; all 0 for null."""
    text = text or ""
    data = text.encode()
    words = data.split()
    lines = [line for line in text.split("\n") if line.strip(SPACE)]
    return (
        len(words),
        len(text) - sum(map(text.count, SPACE)),
        sum(map(text.count, SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated_words(words),
        len(data) - len(data.translate(None, b"ABCDEFGHIJKLMNOPQRSTUVWXYZ")),
    )


def statistics(text: Column) -> Column:
    """Struct of the counts of a text column."""

    @F.pandas_udf(", ".join(f"{c} long" for c in COUNTS))
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.DataFrame([text_counts(t) for t in texts], columns=COUNTS, dtype="int64")

    return run(text)


def fails_base_rules() -> Column:
    """Too short, or too much of it repeats."""
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))


def rates(counts: pd.DataFrame) -> np.ndarray:
    """Characters, symbols and capitals per word, one row per text, as if it had 100 ordinary
    words more: short texts vary widely without being odd. Repetition has its own rule."""
    words = counts["n_words"] + 100
    return np.column_stack([
        (counts["word_chars"] + 500) / words, counts["n_symbols"] / words, (counts["n_capitals"] + 15) / words
    ]).astype(np.float32)


def _mean_path(n: int) -> float:
    """Average path length of an unsuccessful search among n rows."""
    return 0.0 if n < 2 else 2 * (np.log(n - 1) + np.euler_gamma) - 2 * (n - 1) / n


@dataclass(frozen=True)
class Forest:
    """Trees as heaps: the children of node i are 2i + 1 and 2i + 2. A leaf has feature -1
    and the path length in `cut`. Texts with a score over `threshold` are anomalous."""

    feature: np.ndarray
    cut: np.ndarray
    sample: int
    threshold: float = np.inf

    def score(self, rows: np.ndarray) -> np.ndarray:
        """From 0 to 1: the shorter the average path, the higher."""
        total = np.zeros(len(rows))
        for feature, cut in zip(self.feature, self.cut, strict=True):
            node = np.zeros(len(rows), np.int64)
            while (inner := np.flatnonzero(feature[node] >= 0)).size:
                at = node[inner]
                node[inner] = 2 * at + 1 + (rows[inner, feature[at]] >= cut[at])
            total += cut[node]
        return 2 ** (-total / len(self.feature) / max(_mean_path(self.sample), 1))


def grow(rows: np.ndarray, trees: int = 100, sample: int = 128, seed: int = 7) -> Forest:
    rng = np.random.default_rng(seed)
    sample = min(sample, len(rows))
    depth = max(1, int(np.ceil(np.log2(max(sample, 2)))))
    features = np.full((trees, 2 ** (depth + 1) - 1), -1)
    cuts = np.zeros(features.shape, np.float32)
    for feature, cut in zip(features, cuts, strict=True):
        todo = [(0, 0, rows[rng.choice(len(rows), sample, replace=False)])]
        while todo:
            node, level, own = todo.pop()
            low, high = (own.min(0), own.max(0)) if len(own) else (np.zeros(1), np.zeros(1))
            open_features = np.flatnonzero(high > low)
            if level == depth or not open_features.size:
                cut[node] = level + _mean_path(len(own))
                continue
            feature[node] = f = rng.choice(open_features)
            cut[node] = rng.uniform(low[f], high[f])
            right = own[:, f] >= cut[node]
            todo += [(2 * node + 1, level + 1, own[~right]), (2 * node + 2, level + 1, own[right])]
    return Forest(features, cuts, sample)


def fit(labelled: DataFrame, rows: int = 20_000, good_loss: float = 0.002) -> Forest | None:
    """A forest from the counts and `quality` (1 good, 0 bad) of labelled texts.

    At most `rows` of them are used, those with the smallest hashes. Every other one grows
    the trees. The threshold is the lowest score that drops no more than `good_loss` of the
    good texts among the rest. None when there are fewer than 20 of those.
    """
    usable = labelled.where(F.col("quality").isin(0, 1)).select(*COUNTS, "quality")
    some = smallest_hashes(usable, rows, usable.count()).toPandas()
    good = some[1::2][some["quality"][1::2] == 1]
    if len(good) < 20:
        return None
    forest = grow(rates(some[::2]))
    return Forest(forest.feature, forest.cut, forest.sample, float(np.quantile(forest.score(rates(good)), 1 - good_loss)))


def anomaly_score(forest: Forest | None) -> Column:
    """Score of the counts in a row; 0 without a forest."""
    if forest is None:
        return F.lit(0.0)

    @F.pandas_udf("double")
    def run(*counts: pd.Series) -> pd.Series:
        return pd.Series(forest.score(rates(pd.concat(counts, axis=1, keys=COUNTS))))

    return run(*COUNTS)
