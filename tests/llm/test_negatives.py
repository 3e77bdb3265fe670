"""Hard negatives against plain Python integers."""

import math
import random

import numpy as np
import pytest

from patchwork.llm import negatives, queries

SCHEMA = "vec_id long, label int, embedding array<float>, id string, score string"


def plain_negatives(rows, anchors, positives=5, wanted=10):
    """Rows are (id, label, vector); equal rows count once."""
    rows = sorted({
        (i, l, tuple(math.floor(256 * float(x)) for x in v)) for i, l, v in rows
        if l is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)
    })

    def ranked(anchor, same):
        scored = {(sum(a * b for a, b in zip(anchor[2], r[2], strict=False)), r[0]) for r in rows if r[0] != anchor[0] and (r[1] == anchor[1]) == same}
        return sorted(scored, key=lambda s: (-s[0], s[1]))

    found = []
    for anchor in {r[0]: r for r in reversed(rows) if anchors(r[0])}.values():
        others = ranked(anchor, False)
        for score, positive in ranked(anchor, True)[:positives]:
            near = [o for o in others if 30 * score <= 100 * o[0] <= 90 * score][:wanted]
            found += [(anchor[0], positive, n + 1, i, score, s) for n, (s, i) in enumerate(near)]
    return sorted(found)


@pytest.mark.parametrize(("width", "size"), [(3, 200), (64, 200), (130, 10), (5, 4_000_000), (70, 2**28)])
def test_products_are_exact(width, size):
    rnd = np.random.default_rng(width)
    a, b = (rnd.integers(-size, size, (n, width), endpoint=True) for n in (9, 14))
    a[0], b[0], b[1] = size, size, -size
    expected = [[sum(int(x) * int(y) for x, y in zip(u, v, strict=True)) for v in b] for u in a]
    assert negatives.inner_products(negatives.Matrix(a), negatives.Matrix(b)).tolist() == expected


def vectors():
    """Rows around a few directions, with ties, repeated rows and odd values."""
    rnd = random.Random(5)
    centres = [[rnd.gauss(0, 0.1) for _ in range(12)] for _ in range(4)]
    rows = [(i, i % 4, [float(np.float32(c + rnd.gauss(0, 0.05))) for c in centres[i % 4 if i % 3 else 0]]) for i in range(400)]
    rows += [(400 + i, i % 3, rows[i][2]) for i in range(40)] + rows[:20]
    nan, inf = float("nan"), float("inf")
    return rows + [
        (500, None, rows[0][2]), (501, 1, None), (502, 1, [0.1, None]), (503, 2, [nan, 0.5]), (504, 2, [inf]), (600, 1, []), (505, 2, [0.5, 0.25]),
        (700, 9, rows[1][2]),
    ]


@pytest.mark.parametrize("block", [8192, 7])
def test_rows_match_plain_mining(spark, block):
    rows = vectors()
    frame = spark.createDataFrame([(*r, "clash", "clash") for r in rows], SCHEMA).repartition(5)
    found = negatives.mine(frame, queries.F.col("vec_id") % 20 == 0, block=block)
    expected = plain_negatives(rows, lambda i: i % 20 == 0)
    assert len(expected) > 500
    assert sorted(map(tuple, found.collect())) == expected


def test_no_rows(spark):
    assert negatives.mine(spark.createDataFrame([], SCHEMA), queries.F.lit(True)).collect() == []


def test_query_over_a_table(spark, sf001):
    rows = [
        (r.vec_id, (r.label + 1) % 10 if r.vec_id % 7 == 0 else r.label, r.embedding)
        for r in spark.read.parquet(f"{sf001}/embeddings.parquet").collect()
    ]
    found = queries.hard_negatives(spark, sf001)
    assert sorted(map(tuple, found.collect())) == plain_negatives(rows, lambda i: i % 100 == 0)
