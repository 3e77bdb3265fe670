"""Language identification with a string kernel.

Two texts are as alike as the share of character n-grams (1 to 4 bytes of lower-case
letters and word gaps) that occur in both; how often does not count. N-grams are hashed
into a fixed number of columns. Ridge regression in the space spanned by landmark texts
(Nystrom) gives one scorer per language. A text's kernel values with the landmarks are
a matrix product of n-gram presence, and so are the scores; both are folded into one
matrix, and a batch of texts is scored by one product.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

LONGEST = 4
COLUMNS_LOG2 = 15
LETTER = re.compile(r"[^\W\d_]")
GAPS = bytes(b if b > 127 or chr(b).isalpha() else 32 for b in range(256))
UNKNOWN = "und"
BATCH = 128
PIECE = 1 << 20


@dataclass(frozen=True)
class Model:
    """`weights`: a row per n-gram column, a column per language."""

    languages: list[str]
    weights: np.ndarray


def presence(texts: list[str | None]) -> np.ndarray:
    """A row per text: 1 in the columns of the n-grams that occur, scaled to length 1."""
    found = np.zeros((len(texts), 1 << COLUMNS_LOG2), np.float32)
    for row, text in zip(found, texts, strict=True):
        words = b" ".join((text or "").lower().encode().translate(GAPS).split())
        data = np.frombuffer(b" " + words + b" ", np.uint8)
        for i in range(0, len(data), PIECE):
            code = piece = data[i : i + PIECE + LONGEST].astype(np.uint32)
            row[(code * np.uint32(0x9E3779B1)) >> np.uint32(32 - COLUMNS_LOG2)] = 1
            for n in range(1, LONGEST):
                code = (code[:-1] << np.uint32(8)) | piece[n:]
                row[(code * np.uint32(0x9E3779B1) + np.uint32(n)) >> np.uint32(32 - COLUMNS_LOG2)] = 1
    found /= np.sqrt(np.maximum(found.sum(1, keepdims=True), 1))
    return found


def train(texts: list[str], languages: list[str], landmarks: int = 300, ridge: float = 0.1) -> Model:
    """One-versus-rest ridge regression on the kernel with evenly picked landmark texts."""
    names = sorted(set(languages))
    if not names:
        return Model([], np.zeros((1 << COLUMNS_LOG2, 0), np.float32))
    picked = np.linspace(0, len(texts) - 1, min(landmarks, len(texts))).astype(int)
    marks = presence([texts[i] for i in picked])
    kernel = np.vstack([presence(texts[i : i + BATCH]) @ marks.T for i in range(0, len(texts), BATCH)])
    values, vectors = np.linalg.eigh((marks @ marks.T).astype(np.float64))
    keep = values > 1e-6 * values.max()
    root = vectors[:, keep] / np.sqrt(values[keep])
    features = kernel @ root
    wanted = np.where(np.array(languages)[:, None] == np.array(names), 1.0, -1.0)
    solved = np.linalg.solve(features.T @ features + ridge * np.eye(features.shape[1]), features.T @ wanted)
    return Model(names, (marks.T @ (root @ solved)).astype(np.float32))


def fit(labelled: DataFrame, per_language: int = 400, longest: int = 20_000, languages: int = 1000) -> Model:
    """Train on `text` and `lang` of at most `per_language` texts of each of the `languages`
    most frequent languages: those with the smallest hashes, each text once. Texts of more
    than `longest` characters are taken, up to there, where a language has too few others.
    Rows with a null in either column are left out."""
    share = F.pmod(F.xxhash64("text"), F.lit(1 << 30)) / float(1 << 30)
    usable = labelled.where(F.col("lang").isNotNull() & (F.length("text") > 0)).select(
        "lang", "text", share.alias("place"), (F.length("text") > longest).alias("long")
    )
    sizes = usable.groupBy("lang").agg(
        F.count("*").alias("count"),
        F.approx_count_distinct(F.when(~F.col("long"), F.col("place"))).alias("n_short"),
        F.approx_count_distinct(F.when(F.col("long"), F.col("place"))).alias("n_long"),
    )
    counts = F.broadcast(sizes.orderBy(F.desc("count"), "lang").limit(languages))
    # Hashes are even, so this leaves about four times as many texts as are wanted.
    alike = F.when(~F.col("long"), F.col("n_short")).when(F.col("n_short") < 4 * per_language, F.col("n_long"))
    some = usable.join(counts, "lang").where(F.col("place") * alike < 4 * per_language)
    some = some.select("lang", F.substring("text", 1, longest).alias("text"), "place", "long")
    rank = F.row_number().over(Window.partitionBy("lang").orderBy("long", "place"))
    sample = some.dropDuplicates(["lang", "place"]).withColumn("rank", rank)
    sample = sample.where(F.col("rank") <= per_language).orderBy("place", "lang").toPandas()
    return train(sample["text"].tolist(), sample["lang"].tolist())


def has_letter(text: str | None) -> bool:
    """Whether a text has a letter; digits and fractions such as ² and ½ are none."""
    return any(m[0].isalpha() for m in LETTER.finditer(text or ""))


def score(texts: list[str | None], model: Model) -> tuple[list[str], np.ndarray]:
    """Best language and its score from 0 to 1 for each text; `und` with score 0 for texts
    without a letter."""
    if not model.languages:
        return [UNKNOWN] * len(texts), np.zeros(len(texts))
    margins = presence(texts) @ model.weights
    best = margins.argmax(1)
    known = np.array([has_letter(t) for t in texts], bool)
    names = [model.languages[b] if k else UNKNOWN for b, k in zip(best, known, strict=True)]
    return names, np.where(known, np.clip((margins.max(1) + 1) / 2, 0, 1), 0.0)


def predict(text: Column, model: Model) -> Column:
    """Struct of `lang_pred` and `score` for a text column."""

    @F.pandas_udf("lang_pred string, score double")
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            names, scores = [], []
            for i in range(0, len(texts), BATCH):
                some = score(texts.iloc[i : i + BATCH].tolist(), model)
                names += some[0]
                scores += some[1].tolist()
            yield pd.DataFrame({"lang_pred": names, "score": np.array(scores, float)})

    return run(text)


def keep_identified(docs: DataFrame, model: Model) -> DataFrame:
    """`docs` whose text has a language, named in `lang` where that was null. Those without
    any letter go. A model without languages leaves `lang` as it is."""
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    named = docs.select(F.struct("*").alias("row"), predict(F.col("text"), model).alias("language"))
    lang = F.coalesce("row.lang", "language.lang_pred")
    return named.where(F.col("language.lang_pred") != UNKNOWN).select(F.col("row").withField("lang", lang).alias("row")).select("row.*")
