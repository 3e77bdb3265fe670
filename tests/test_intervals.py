"""Interval stabbing against brute force, and read/save ties within a microsecond."""

import datetime as dt
import random

from patchwork.operators.intervals import AXIS_MAX, stab
from patchwork.plans import customers as cu


def test_stab_matches_brute_force(spark):
    rng = random.Random(2)
    intervals, points = [], []
    for g in ("a", "b"):
        for v in range(60):
            lo = rng.choice([0, rng.randint(0, 5000)])
            hi = rng.choice([AXIS_MAX, lo + rng.randint(0, 3000), lo - 1])
            intervals.append((g, v, lo, hi))
        for p in range(200):
            points.append((g, len(points), rng.choice([0, AXIS_MAX, rng.randint(0, 9000)])))
    iv = spark.createDataFrame(intervals, "g string, v bigint, _lo bigint, _hi bigint")
    pt = spark.createDataFrame(points, "g string, pid bigint, _t bigint")
    got = {r["pid"]: (r["n"], r["min_value"]) for r in stab(iv, pt, ["g"], "v", "pid").collect()}
    for g, pid, t in points:
        cover = [v for gg, v, lo, hi in intervals if gg == g and lo <= t <= hi]
        assert got.get(pid, (0, None)) == ((len(cover), min(cover)) if cover else (0, None))


def test_replay_orders_ties_by_request_id(spark, tmp_path):
    # Made-up customers and requests sharing one microsecond.
    t = dt.datetime(2026, 3, 3, 10, 0, 0, 5, tzinfo=dt.timezone.utc)
    folder = str(tmp_path)
    spark.createDataFrame([(1, "Ann"), (2, "Bo")], "customer_id bigint, customer_name string").write.parquet(f"{folder}/customer_table.parquet")
    reqs = [
        (10, t, cu.BY_NAME, None, "Ann", None),
        (11, t, cu.SAVE, 2, "Ann", None),
        (12, t, cu.BY_NAME, None, "Ann", None),
        (13, t, cu.SAVE, 2, "Cy", None),
        (14, t, cu.BY_NAME, None, "Ann", None),
        (15, t + dt.timedelta(microseconds=1), cu.BY_NAME, None, "Cy", None),
        (16, t, cu.SAVE, 3, "Ann", None),
        (17, t, cu.BY_ID, 3, None, ["customerId"]),
        (18, t, cu.LIST, None, None, None),
    ]
    spark.createDataFrame(
        reqs, "request_id bigint, requested_at timestamp, route string, customer_id bigint, customer_name string, fields array<string>"
    ).write.parquet(f"{folder}/api_requests.parquet")
    got = {r["request_id"]: (r["rows_returned"], r["min_customer_id"]) for r in cu.customer_api_replay(spark, folder).collect()}
    assert got == {10: (1, 1), 12: (2, 1), 14: (1, 1), 15: (1, 2), 17: (1, 3), 18: (3, 1)}
