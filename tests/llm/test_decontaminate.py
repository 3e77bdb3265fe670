"""Benchmark windows against a word-by-word search."""

import random

import pytest
from odd import ALNUM, ODD_TEXTS, documents, lower_ascii
from pyspark.sql import functions as F

from patchwork.llm import decontaminate


def words(text):
    return ALNUM.findall(lower_ascii(text))


@pytest.fixture(scope="module")
def items():
    rnd = random.Random(1)
    long = [" ".join(rnd.choices("abcdefghij", k=k)) for k in (10, 11, 25)]
    return [(1, long[0]), (2, long[1]), (3, long[2]), (4, "Short Item, here"), (4, "short item"), (5, "..."), (6, None), (None, "no id")]


@pytest.fixture(scope="module")
def texts(items):
    rnd = random.Random(2)
    out = list(ODD_TEXTS) + ["short item here and a short-item", "NO id", items[2][1].upper(), items[0][1] + "!" + items[0][1]]
    for _ in range(40):
        filler = " ".join(rnd.choices("abcdefghijklmnop", k=30))
        cut = words(rnd.choice(items[:3])[1])
        at = rnd.randrange(len(cut))
        out.append(filler + " " + " - ".join(cut[max(0, at - 12) : at]) + " " + filler)
    return out


def plain_hits(text, items):
    w, hit, found = words(text), set(), set()
    for item, body in items:
        b = words(body)
        size = min(10, len(b))
        for i in range(len(b) - size + 1 if b else 0):
            for j in range(len(w) - size + 1):
                if w[j : j + size] == b[i : i + size]:
                    hit.update(range(j, j + size))
                    found.add(None if item is None else str(item))
    return len(hit), found


@pytest.mark.parametrize("block_windows", [500_000, 9])
def test_hits_match_a_plain_search(spark, texts, items, block_windows):
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = decontaminate.find_hits(documents(spark, texts), benchmark, 10, block_windows)
    rows = found.select("row.doc_id", "n_words", decontaminate.words_hit(F.col("hits")).alias("n"), "hits").orderBy("doc_id").collect()
    assert [r.n_words for r in rows] == [len(words(t)) for t in texts]
    assert [(r.n, {h["item"] for h in r.hits}) for r in rows] == [plain_hits(t, items) for t in texts]


def test_removal(spark, texts, items):
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    docs = documents(spark, texts)
    clean = [i for i, t in enumerate(texts) if not plain_hits(t, items)[0]]
    kept = decontaminate.remove_documents(docs, benchmark)
    assert kept.columns == docs.columns
    assert [r.doc_id for r in kept.orderBy("doc_id").collect()] == clean
    cut = decontaminate.remove_spans(docs, benchmark).orderBy("doc_id").collect()
    for r, text in zip(cut, texts, strict=True):
        assert r.text == text if r.doc_id in clean else len(words(r.text)) == len(words(text)) - plain_hits(text, items)[0]


def test_empty_tables(spark, texts):
    nothing = spark.createDataFrame([], "item_id long, text string")
    assert decontaminate.remove_documents(documents(spark, texts), nothing).count() == len(texts)
    assert decontaminate.remove_documents(documents(spark, []), nothing).count() == 0
