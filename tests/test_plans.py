"""Plan shape of the flagship fold, and fold properties over generated patches."""

import datetime as dt
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from patchwork.operators import profiles as prof
from patchwork.plans import profiles


def test_flagship_plan(spark, sf01):
    plan = profiles.current_profiles(spark, sf01)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("parseJson") == 2
    assert len(re.findall(r"Exchange hashpartitioning", plan)) == 1
    assert "SortAggregate" not in plan and "HashAggregate" in plan
    assert "EvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "EqualTo(topic,postgres.public.cars)" in plan


BASE = dt.datetime(2026, 3, 3, tzinfo=dt.timezone.utc)
patch = st.tuples(
    st.sampled_from(["car.create", "postgres.public.cars"]),
    st.integers(0, 2),
    st.integers(0, 40),
    st.integers(0, 5),
    st.sampled_from(["a", "b", "A", " a"]),
    st.one_of(st.none(), st.integers(-5, 5)),
    st.one_of(st.none(), st.integers(-5, 5)),
)


def _sequential(rows):
    seen = {}
    for r in rows:
        seen[(r[0], r[1], r[2])] = r
    state = {}
    for t, part, off, sec, name, hp, cyl in sorted(seen.values(), key=lambda r: (r[3], r[0] != "car.create", r[1], r[2])):
        old = state.get(name, (None, None))
        state[name] = (hp if hp is not None else old[0], cyl if cyl is not None else old[1])
    return state


@settings(max_examples=8, deadline=None)
@given(st.lists(patch, min_size=1, max_size=30), st.randoms(use_true_random=False), st.integers(1, 4))
def test_fold_laws(spark, rows, rnd, parts):
    # A message identity carries one content: later draws of the same identity are copies.
    by_id = {}
    for r in rows:
        by_id.setdefault((r[0], r[1], r[2]), r)
    rows = [by_id[(r[0], r[1], r[2])] for r in rows]
    shuffled = rows + rnd.sample(rows, len(rows) // 2)
    rnd.shuffle(shuffled)
    frame = spark.createDataFrame(
        [(t, p, o, BASE + dt.timedelta(seconds=s), n, hp, cyl) for t, p, o, s, n, hp, cyl in shuffled],
        "topic string, kafka_partition int, kafka_offset bigint, ts timestamp, name string, horsepower bigint, cylinders bigint",
    ).repartition(parts)
    got = {r["name"]: (r["horsepower"], r["cylinders"]) for r in prof.current_profiles(frame).collect()}
    assert got == _sequential(rows)
