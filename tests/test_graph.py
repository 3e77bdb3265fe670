"""Connected components against a plain union-find, and long chains."""

import random

from patchwork.operators import graph


def _components(spark, pairs):
    rows = graph.connected_components(spark.createDataFrame(pairs, "src string, dst string")).collect()
    assert len({r.node for r in rows}) == len(rows)
    return {r.node: r.component for r in rows}


def _union_find(pairs):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in pairs:
        if a is not None and b is not None:
            lo, hi = sorted((find(a), find(b)))
            parent[hi] = lo
    return {x: find(x) for x in parent}


def test_long_descending_chain_is_one_component(spark, monkeypatch):
    rounds = []
    step = graph.large_star
    monkeypatch.setattr(graph, "large_star", lambda e: rounds.append(1) or step(e))
    names = ["a"] + [f"n{i:04d}" for i in range(999, 0, -1)]
    found = _components(spark, list(zip(names, names[1:])))
    assert len(found) == 1000 and set(found.values()) == {"a"}
    assert len(rounds) <= 12


def test_rounds_leave_a_size_estimate_of_few_digits(spark):
    """Each round joins the last one's edges; estimates must not multiply from round to round."""
    names = [f"n{i:04d}" for i in range(200)]
    found = graph.connected_components(spark.createDataFrame(list(zip(names, names[1:])), "src string, dst string"))
    assert found._jdf.queryExecution().optimizedPlan().stats().sizeInBytes().bit_length() < 200


def test_random_graph_with_loops_repeats_and_nulls(spark):
    rnd = random.Random(5)
    pairs = [(f"k{rnd.randrange(60)}", f"k{rnd.randrange(60)}") for _ in range(45)]
    pairs += pairs[:5] + [("alone", "alone"), (None, "k1"), ("k2", None)]
    assert _components(spark, pairs) == _union_find(pairs)


def test_no_edges(spark):
    assert _components(spark, []) == {}
