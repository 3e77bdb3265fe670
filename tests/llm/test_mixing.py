"""Mix targets against repeated resharing, and how near the mix comes to them."""

import random

import pytest
from odd import ODD_TEXTS, WORDS, documents

from patchwork.llm import mixing


def reshared(sizes, share=1.5, most=2):
    """Deal out by weight; what sources cannot take is dealt out again among the others."""
    names = sorted((s for s in sizes if s is not None), key=lambda s: s.encode()) + [None] * (None in sizes)
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(names)}
    target, left, open_ = dict.fromkeys(names, 0.0), share * sum(sizes.values()), set(names)
    while open_ and left > 1e-9:
        total = sum(weight[s] for s in open_)
        for s in open_:
            target[s] += left * weight[s] / total
        left = sum(max(0, target[s] - most * sizes[s]) for s in open_)
        full = {s for s in open_ if target[s] >= most * sizes[s]}
        target |= {s: most * sizes[s] for s in full}
        open_ -= full
    return target


@pytest.fixture(scope="module")
def texts():
    rnd = random.Random(4)
    return ODD_TEXTS + ["Word " * rnd.randrange(1, 120) for _ in range(1500)]


def source(i):
    return [None, "b", "B", "é", "hot", "hot", "hot", "small"][i % 8] if i > 11 else "odd"


def test_targets_and_taken_words(spark, texts):
    docs = documents(spark, texts, source)
    sized = mixing.with_draws(docs).cache()
    rows = mixing.apply_mix(sized, mixing.plan_mix(sized)).collect()
    assert len(rows) == len(texts)
    sizes, taken = {}, {}
    for r in rows:
        assert r["size"] == len(WORDS.findall(texts[r.doc_id] or "")) and 0 <= r.copies <= 2
        sizes[r.source] = sizes.get(r.source, 0) + r["size"]
        taken[r.source] = taken.get(r.source, 0) + r["size"] * r.copies
    expected = reshared(sizes)
    for r in rows:
        assert r.source_size == sizes[r.source] and r.target == pytest.approx(expected[r.source])
    largest = {s: max(r["size"] for r in rows if r.source == s) for s in sizes}
    assert all(abs(taken[s] - expected[s]) <= largest[s] / 2 + 1e-6 for s in sizes)
    again = mixing.apply_mix(sized.repartition(7), mixing.plan_mix(sized.repartition(5))).collect()
    assert {(r.doc_id, r.copies) for r in rows} == {(r.doc_id, r.copies) for r in again}


def test_mixed_documents_repeat_whole_rows(spark, texts):
    docs = documents(spark, texts, source)
    sized = mixing.with_draws(docs)
    copies = {r.doc_id: r.copies for r in mixing.apply_mix(sized, mixing.plan_mix(sized)).collect()}
    mixed = mixing.mix_documents(docs)
    assert mixed.columns == docs.columns
    counts = {r.doc_id: r["count"] for r in mixed.groupBy("doc_id", "size", "hits").count().collect()}
    assert counts == {d: c for d, c in copies.items() if c}


def test_heavier_documents_are_drawn_first(spark):
    prose, table = "quiet words of plain prose " * 3, "A | B | C # " * 6
    sized = mixing.with_draws(documents(spark, [prose, table] * 1000))
    mean = {r.prose: r.d for r in sized.groupBy((sized.doc_id % 2 == 0).alias("prose")).agg({"draw": "avg"}).toDF("prose", "d").collect()}
    assert mean[True] > mean[False] + 0.1


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_nothing_to_mix(spark, texts):
    assert mixing.mix_documents(documents(spark, texts)).count() == 0
