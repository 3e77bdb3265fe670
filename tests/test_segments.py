"""Segments against their definition: own mean nearest, none empty."""

import os
from collections import defaultdict

import numpy as np
import pytest

from patchwork.operators.segments import segment
from patchwork.plans import ingest, reports

NUMBERS = ["miles_per_gallon", "cylinders", "displacement", "horsepower", "weight_in_lbs", "acceleration"]


def positions(rows, columns):
    values = np.array([[np.nan if r[c] is None else r[c] for c in columns] for r in rows], float)
    spread = np.nanstd(values, axis=0)
    with np.errstate(all="ignore"):
        return np.nan_to_num(np.where(spread > 1e-12, (values - np.nanmean(values, axis=0)) / spread, 0.0))


def check(rows, columns, number_of, k):
    at = positions(rows, columns)
    own = np.array([number_of(r) for r in rows])
    distinct = len(np.unique(at.round(9), axis=0))
    assert sorted(set(own)) == list(range(1, min(k, distinct) + 1))
    centres = np.array([at[own == s].mean(0) for s in sorted(set(own))])
    distance = np.linalg.norm(at[:, None] - centres, axis=2)
    assert np.mean(distance[np.arange(len(at)), own - 1] > distance.min(1) + 1e-9) <= 0.01


@pytest.mark.parametrize("name", ["odd", "sf0.01"])
def test_car_profiles(spark, data_root, name):
    folder = os.path.join(data_root, name)
    profiles = ingest.wide_profiles(spark, folder).collect()
    got = reports.profile_segments(spark, folder).collect()
    number = {r["name"]: r["segment"] for r in got}
    assert len(number) == len(got) == len(profiles)
    check(profiles, NUMBERS, lambda r: number[r["name"]], 8)


@pytest.mark.parametrize("rows", [
    [(1.0, 2)], [(1.0, 2)] * 5 + [(3.0, 2)], [(None, None), (0.5, None), (7.0, None)],
    [(float(i % 5), i // 5) for i in range(25)] * 3, [(0.1, 1)] * 1000 + [(float(i), None) for i in range(9)],
])
def test_made_up_rows(spark, rows):
    got = segment(spark.createDataFrame(rows, "a double, b bigint"), ["a", "b"], 8).collect()
    assert sorted(map(repr, ((r.a, r.b) for r in got))) == sorted(map(repr, rows))
    check(got, ["a", "b"], lambda r: r.segment, 8)


def test_two_clear_groups(spark):
    rows = [(float(i % 10),) for i in range(50)] + [(1000.0 + i % 10,) for i in range(50)]
    groups = defaultdict(set)
    for r in segment(spark.createDataFrame(rows, "a double"), ["a"], 2).collect():
        groups[r.a >= 1000].add(r.segment)
    assert sorted(map(sorted, groups.values())) == [[1], [2]]


def test_no_rows(spark):
    assert segment(spark.createDataFrame([], "a double"), ["a"], 8).collect() == []


def test_rows_are_computed_once(spark):
    computed = spark.sparkContext.accumulator(0)

    def count(batches):
        for b in batches:
            computed.add(b.num_rows)
            yield b

    rows = spark.createDataFrame([(float(i),) for i in range(40)], "a double").mapInArrow(count, "a double")
    assert segment(rows, ["a"], 3).count() == 40
    assert computed.value == 40
