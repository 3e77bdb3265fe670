"""Versions of upstream rows against a plain walk over each row's records."""

import random

from patchwork.operators.cdc import row_versions
from patchwork.plans import upstream
from patchwork.streaming.replica import STATE_SCHEMA


def plain_versions(states):
    out = []
    for key in {s[0] for s in states}:
        open_row, number = None, 0
        for _, gone, *values, _, _, ts in sorted({s for s in states if s[0] == key}, key=lambda s: s[6:8]):
            if open_row is not None and (gone or open_row[2:6] != values):
                out.append((*open_row, ts, "deleted" if gone else "replaced"))
                open_row = None
            if open_row is None and not gone:
                number += 1
                open_row = [key, number, *values, ts]
        if open_row is not None:
            out.append((*open_row, None, "current"))
    return out


def test_versions_match_a_walk(spark):
    rnd, states = random.Random(8), []
    for offset in range(900):
        row = (rnd.choice([None, "a"]), rnd.choice([None, 1]), 2, rnd.choice([3, 3, None]))
        states.append((rnd.choice([1, 1, 1, 2, offset]), rnd.random() < 0.3, *row, offset // 2, offset % 2, rnd.choice([None, offset])))
    frame = spark.createDataFrame(states + rnd.sample(states, 90), STATE_SCHEMA).repartition(6)
    found = sorted(map(tuple, row_versions(frame).collect()), key=lambda r: r[:2])
    assert found == sorted(plain_versions(states), key=lambda r: r[:2])


def test_current_versions_are_the_replica(spark, sf001, tmp_path):
    run = str(tmp_path / "run")
    versions = [tuple(r) for r in upstream.upstream_table_history(spark, sf001, run).collect()]
    current = sorted((v[0], *v[2:6]) for v in versions if v[-1] == "current")
    assert sorted(map(str, current)) == sorted(str(tuple(r)) for r in upstream.upstream_table_replica(spark, sf001).collect())
    assert sorted(map(str, versions)) == sorted(str(tuple(r)) for r in upstream.upstream_table_history(spark, sf001, run).collect())
