"""Rule counts against plain loops, and how well the forest tells made-up junk apart."""

import random

import numpy as np
import pandas as pd
from odd import ODD_TEXTS, WORDS, documents
from pyspark.sql import functions as F

from patchwork.llm import quality


def plain_counts(text):
    text = text or ""
    words = WORDS.findall(text)
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    inside = {i + j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(5)}
    seen, repeats = set(), 0
    for line in text.split("\n"):
        repeats += bool(WORDS.search(line)) and line in seen
        seen.add(line)
    return [len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), repeats, len(inside)]


def test_counts(spark):
    rnd = random.Random(6)
    texts = [t for t in ODD_TEXTS if len(t or "") < 10_000 or " " not in t]
    texts += [" ".join(rnd.choices("ab", k=k)) for k in (4, 5, 6, 40, 90)] + ["a b c d e\n" * 3 + "\r\n", "a b c d e a b c d e f"]
    rows = documents(spark, texts).select("doc_id", quality.statistics(F.col("text")).alias("s")).orderBy("doc_id").collect()
    assert [list(r.s)[:5] for r in rows] == [plain_counts(t) for t in texts]


def sample(good, n, seed):
    """Counts of made-up texts: prose, or prose with many symbols or capitals."""
    rnd = np.random.default_rng(seed)
    words = rnd.integers(30, 900, n)
    junk = 0 if good else 1
    return pd.DataFrame({
        "n_words": words, "word_chars": (words * rnd.normal(5 + junk, 0.3, n)).astype(int),
        "n_symbols": (words * junk * rnd.uniform(1, 3, n)).astype(int), "n_dup_lines": 0, "n_repeat_words": 0,
        "n_capitals": (words * rnd.normal(0.15 + 3 * junk, 0.03, n)).astype(int),
    })


def test_junk_is_anomalous_and_good_texts_stay(spark):
    labelled = pd.concat([sample(True, 1500, 1).assign(quality=1), sample(False, 200, 2).assign(quality=0)])
    forest = quality.fit(spark.createDataFrame(labelled))
    kept = lambda counts: np.mean(forest.score(quality.rates(counts)) <= forest.threshold)
    assert kept(sample(True, 2000, 3)) > 0.985
    assert kept(sample(False, 500, 4)) < 0.05


def test_without_labels_nothing_is_anomalous(spark):
    assert quality.fit(spark.createDataFrame(sample(True, 5, 1).assign(quality=1))) is None
    assert quality.fit(spark.createDataFrame(sample(True, 50, 1).assign(quality=0))) is None
