"""Accuracy on made-up languages, and texts without a language."""

import random

from odd import ODD_TEXTS, documents
from pyspark.sql import functions as F

from patchwork.llm import language

SYLLABLES = {"aa": "ka lo mi ter an", "bb": "sch ung ein er lo", "cc": "çon é eau ter le", "dd": "ция на по ка ер"}


def texts(n, seed):
    rnd = random.Random(seed)
    names = [rnd.choice(sorted(SYLLABLES)) for _ in range(n)]
    word = lambda s: "".join(rnd.choices(s, k=rnd.randrange(1, 5)))
    return [" ".join(word(SYLLABLES[x].split()) for _ in range(rnd.randrange(4, 60))).title() for x in names], names


def test_held_out_accuracy(spark):
    known, names = texts(600, 1)
    model = language.fit(documents(spark, known + [None, "no label"], lang=lambda i: (names + ["aa", None])[i]), per_language=100)
    assert model.languages == sorted(SYLLABLES)
    asked, truth = texts(500, 2)
    rows = documents(spark, asked).select("doc_id", language.predict(F.col("text"), model).alias("p")).orderBy("doc_id").collect()
    assert sum(r.p.lang_pred == t for r, t in zip(rows, truth, strict=True)) >= 490
    assert all(0 <= r.p.score <= 1 for r in rows)


def test_texts_without_letters_are_unknown(spark):
    known, names = texts(50, 3)
    model = language.train(known, names)
    docs = documents(spark, ODD_TEXTS)
    lettered = [i for i, t in enumerate(ODD_TEXTS) if any(c.isalpha() for c in t or "")]
    kept = language.keep_identified(docs, model)
    assert kept.columns == docs.columns and [r.doc_id for r in kept.orderBy("doc_id").collect()] == lettered
    assert language.score(["123", "²½", None], model)[1].tolist() == [0, 0, 0]


def test_nothing_to_learn_from(spark):
    model = language.fit(documents(spark, ["text"]))
    assert language.score(["text"], model)[0] == [language.UNKNOWN]
    docs = documents(spark, ["text", "12", None, "é"])
    assert sorted(r.doc_id for r in language.keep_identified(docs, model).collect()) == [0, 3]


def test_languages_of_long_texts_only(spark):
    known, names = texts(200, 4)
    known = [t * 30 if n == "dd" else t for t, n in zip(known, names, strict=True)]
    model = language.fit(documents(spark, known, lang=lambda i: names[i]), longest=500)
    assert model.languages == sorted(SYLLABLES)
    asked, truth = texts(100, 5)
    assert sum(a == b for a, b in zip(language.score(asked, model)[0], truth, strict=True)) >= 95


def test_languages_of_few_texts_in_many_copies(spark):
    known, names = texts(12, 6)
    model = language.fit(documents(spark, known * 300, lang=lambda i: names[i % 12]), per_language=5)
    assert model.languages == sorted(set(names))
