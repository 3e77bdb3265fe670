"""Similar texts against a comparison of all pairs."""

import random
from itertools import combinations

import numpy as np
import pytest
from odd import ODD_TEXTS, WORDS, documents, lower_ascii

from patchwork.llm import jaccard, queries


def plain_set(text, size):
    words = WORDS.findall(lower_ascii(text))
    return {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def plain_groups(sets, percent):
    """Smallest reachable position of every set."""
    root = list(range(len(sets)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, j in combinations(range(len(sets)), 2):
        if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
            a, b = sorted((find(i), find(j)))
            root[b] = a
    return [find(i) for i in range(len(sets))]


def corpus(seed=2):
    """Texts of all lengths, some with more and more words changed, one with many copies that
    each differ, and short ones that differ in their last word."""
    rnd = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(3000)]
    texts = list(ODD_TEXTS)
    for length in (5, 9, 12, 17, 30, 60, 150, 400, 1200):
        for _ in range(3):
            words = rnd.choices(vocabulary, k=length)
            texts.append(" ".join(words))
            for _ in range(6):
                words[rnd.randrange(len(words))] = rnd.choice(vocabulary)
                texts.append(" ".join(words[: rnd.choice([length, length - 1, length])]))
    original = rnd.choices(vocabulary, k=120)
    for _ in range(150):
        copy = list(original)
        for _ in range(rnd.randrange(5)):
            copy[rnd.randrange(120)] = rnd.choice(vocabulary)
        texts.append(" ".join(copy))
    passage = " ".join(rnd.choices(vocabulary, k=60))
    texts += [f"{' '.join(rnd.choices(vocabulary, k=40))} {passage}" for _ in range(60)]
    texts += [f"this is page {i} of the book about many things" for i in range(40)]
    return texts + texts[40:50]


@pytest.mark.parametrize(("words", "percent"), [(4, 85), (5, 80), (1, 60)])
def test_groups_match_a_comparison_of_all_pairs(spark, words, percent):
    texts = corpus()
    sets = [plain_set(t, words) for t in texts]
    rows = jaccard.near_duplicates(documents(spark, texts).repartition(6), words, percent).orderBy("doc_id").collect()
    assert [r["size"] for r in rows] == [len(s) for s in sets]
    assert [r.component_id for r in rows] == plain_groups(sets, percent)


def test_linked_sets_meet_in_the_index():
    """Whatever a set passes over, sets at the limit share an entry it asks for."""
    rnd = np.random.default_rng(1)
    for size in (7, 8, 20, 60, 61, 150, 700, 5000):
        for sets in (10, 10_000_000_000):
            bands = jaccard.size_bands(85, size)
            band = int(np.searchsorted(bands, size))
            plan = jaccard.allocate(bands[band], sets, 85)
            a = np.unique(rnd.integers(-(2**63), 2**63 - 1, size))
            drop = size * 15 // 200  # as many n-grams replaced: the sizes stay equal
            b = np.unique(np.concatenate([a[drop:], rnd.integers(-(2**63), 2**63 - 1, drop)])) if drop else a[1:]
            if 100 * len(np.intersect1d(a, b)) < 85 * len(np.union1d(a, b)):
                continue
            (ea, fa), (eb, fb) = (jaccard.index_entries(s, band, plan, True) for s in (a, b))
            common = {e for e, f in zip(ea.tolist(), fa.tolist(), strict=True) if f & jaccard.OPTIONAL} & set(eb.tolist())
            forgiving = [e for e, f in zip(ea.tolist(), fa.tolist(), strict=True) if not f & jaccard.OPTIONAL and e in set(eb.tolist())]
            assert len(common) > plan[2] or forgiving


def test_connected_labels_join_the_smaller_one(spark):
    found = spark.createDataFrame([(9, 7), (3, 7), (5, 4)], "label long, other long")
    assert {r.label: r.moved for r in jaccard._moves(found).collect()} == {9: 3, 7: 3, 5: 4}


def test_rows_without_or_with_shared_ids(spark):
    """Made-up ids: null, and one given to two unlike texts."""
    a, b, c = (" ".join(f"{x}{i}" for i in range(50)) for x in "abc")
    rows = [(None, a), (None, b), (3, b), (5, b + " more"), (5, c), (6, c), (None, None), (8, "")]
    found = jaccard.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), 4, 85).collect()
    assert sorted((str(r.doc_id), str(r.component_id)) for r in found) == sorted([
        ("None", "None"), ("None", "3"), ("3", "3"), ("5", "3"), ("5", "5"), ("6", "5"), ("None", "None"), ("8", "8"),
    ])


def test_no_documents(spark):
    assert jaccard.near_duplicates(documents(spark, [])).count() == 0


def test_query_over_a_table(spark, sf001):
    rows = spark.read.parquet(f"{sf001}/documents.parquet").orderBy("doc_id").collect()
    sets = [plain_set(r.text, 4) for r in rows]
    groups = [rows[i].doc_id for i in plain_groups(sets, 85)]
    found = queries.similar_text_groups(spark, sf001).orderBy("doc_id").collect()
    assert [tuple(r) for r in found] == [(r.doc_id, len(s), g) for r, s, g in zip(rows, sets, groups, strict=True)]
