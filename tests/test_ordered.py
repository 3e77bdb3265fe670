"""Chunked running computations agree with a sequential walk, also when one key spans
many chunks."""

import random
from collections import defaultdict

import pytest

from patchwork.operators import ordered as od
from patchwork.operators.decode import valid_patches
from patchwork.operators.lookup import lookup_by_value


@pytest.fixture(scope="module")
def rows(spark):
    rng = random.Random(9)
    data = []
    for i in range(3000):
        key = "hot" if rng.random() < 0.4 else f"k{rng.randint(0, 30)}"
        pos = rng.randint(0, 10**6) * 1000 + i
        data.append((key, pos, pos // 50_000, rng.choice([None, 1, 2, 2, 3]), rng.randint(0, 100)))
    return data, spark.createDataFrame(data, "k string, pos bigint, chunk bigint, v bigint, w bigint")


def _by_key(data):
    groups = defaultdict(list)
    for r in data:
        groups[r[0]].append(r)
    return {k: sorted(v, key=lambda r: r[1]) for k, v in groups.items()}


def test_chunked_scans(rows):
    data, df = rows
    expect_last, expect_sum, expect_max, expect_next = {}, {}, {}, {}
    for k, seq in _by_key(data).items():
        last, total, best = None, 0, None
        for i, r in enumerate(seq):
            expect_last[r[1]] = last
            expect_max[r[1]] = best
            total += r[4]
            expect_sum[r[1]] = total
            expect_next[r[1]] = seq[i + 1][3] if i + 1 < len(seq) else None
            if r[3] is not None:
                last = r[3]
            best = r[4] if best is None else max(best, r[4])
    got = {r["pos"]: r["v_before"] for r in od.last_non_null_before(df, ["k"], "pos", "chunk", ["v"]).collect()}
    assert got == expect_last
    got = {r["pos"]: r["s"] for r in od.running_sum(df, ["k"], "pos", "chunk", "w", "s").collect()}
    assert got == expect_sum
    got = {r["pos"]: r["m"] for r in od.running_max_before(df, ["k"], "pos", "chunk", "w", "m").collect()}
    assert got == expect_max
    got = {r["pos"]: r["v_next"] for r in od.next_values_after(df, ["k"], "pos", "chunk", ["v"]).collect()}
    assert got == expect_next


def test_run_numbers(rows):
    data, df = rows
    present = [r for r in data if r[3] is not None]
    expected = {}
    for k, seq in _by_key(present).items():
        run, prev = 0, None
        for r in seq:
            if prev is None or r[3] != prev:
                run += 1
            expected[r[1]] = run
            prev = r[3]
    got = {r["pos"]: r["run_no"] for r in od.run_numbers(df.where("v IS NOT NULL"), ["k"], "pos", "chunk", "v").collect()}
    assert got == expected


def test_one_key_within_an_hour_spans_chunks(spark):
    rng = random.Random(4)
    values = [rng.choice([None, 1, 2]) for _ in range(2000)]
    rows = spark.createDataFrame([("hot", i, v) for i, v in enumerate(values)], "k string, pos bigint, v bigint")
    cut = od.in_chunks(rows.repartition(3), ["k"], "pos", partitions=5)
    assert cut.select("_chunk").distinct().count() == 5
    last, expected = None, []
    for v in values:
        expected.append(last)
        last = v if v is not None else last
    got = od.last_non_null_before(cut, ["k"], "pos", "_chunk", ["v"]).orderBy("pos").collect()
    assert [r["v_before"] for r in got] == expected


def test_small_helpers(spark):
    df = spark.createDataFrame([(1, None), (2, "malformed_json")], "id int, reason string")
    assert [r["id"] for r in valid_patches(df).collect()] == [1]


def test_value_lookup_reaches_the_scan(spark, sf01):
    table = spark.read.parquet(f"{sf01}/customer_table.parquet")
    found = lookup_by_value(table, "customer_name", "Nils Wexley")
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(customer_name), EqualTo(customer_name,Nils Wexley)]" in plan
