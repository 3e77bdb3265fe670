"""Customer jobs against plain-Python replays of the API log."""

import os
from datetime import datetime, timedelta

import pytest

from patchwork.plans import customers as cu
from patchwork.plans import jobs


@pytest.fixture(params=["odd", "sf0.01"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def _log(spark, folder):
    table = {r["customer_id"]: r["customer_name"] for r in cu.customers(spark, folder).collect()}
    reqs = sorted(cu.requests(spark, folder).collect(), key=lambda r: (r["requested_at"], r["request_id"]))
    return table, reqs


def _replay(table, reqs):
    """Walk the log in order, applying saves and answering reads."""
    state = dict(table)
    answers = {}
    for r in reqs:
        route = r["route"]
        if route == cu.SAVE:
            if r["customer_id"] is not None:
                state[r["customer_id"]] = r["customer_name"]
            continue
        if route == cu.BY_NAME:
            ids = [] if r["customer_name"] is None else [i for i, n in state.items() if n == r["customer_name"]]
        elif route == cu.BY_ID:
            ids = [r["customer_id"]] if r["customer_id"] in state else []
        else:
            ids = list(state)
        answers[r["request_id"]] = (route, len(ids), min(ids) if ids else None)
    return state, answers


def test_replay_matches(spark, folder):
    table, reqs = _log(spark, folder)
    state, answers = _replay(table, reqs)
    got = {r["request_id"]: (r["route"], r["rows_returned"], r["min_customer_id"]) for r in cu.customer_api_replay(spark, folder).collect()}
    assert got == answers


def test_saves_match(spark, folder):
    table, reqs = _log(spark, folder)
    state, _ = _replay(table, reqs)
    assert {r["customer_id"]: r["customer_name"] for r in cu.customer_save_requests(spark, folder).collect()} == state
    assert {r["customer_id"]: r["customer_name"] for r in jobs.customer_save_requests_job(spark, folder).collect()} == state
    assert {r["customer_id"]: r["customer_name"] for r in cu.customer_store_sync(spark, folder).collect()} == state


def test_store_sync_replay_is_idempotent(spark, sf01, tmp_path):
    table_dir = str(tmp_path / "store")
    first = sorted(tuple(r) for r in cu.customer_store_sync(spark, sf01, table_dir).collect())
    saves = cu.saves(spark, sf01)
    from pyspark.sql import functions as F

    from patchwork.functions.timeparts import utc_date

    day_saves = saves.withColumn("_day", utc_date(F.col("requested_at")).cast("string"))
    day = sorted(r["_day"] for r in day_saves.select("_day").distinct().collect())[0]
    cu.merge_day(table_dir, day_saves.where(F.col("_day") == day), day)
    again = sorted(tuple(r) for r in cu.synced_table(cu.customers(spark, sf01), table_dir).collect())
    assert again == first
    assert day in {r["day"] for r in cu.merged_days(spark, table_dir).collect()}


def test_store_sync_merges_new_saves_only(spark, tmp_path):
    # Made-up customers and saves; the third has no time and the last arrives after its day was merged.
    schema = "request_id bigint, requested_at timestamp, route string, customer_id bigint, customer_name string, fields array<string>"
    folder, store = str(tmp_path / "in"), str(tmp_path / "store")
    spark.createDataFrame([(1, "Ann")], "customer_id bigint, customer_name string").write.parquet(f"{folder}/customer_table.parquet")
    day = datetime(2026, 3, 3, 9)
    first = [(1, day, cu.SAVE, 2, "Bo", None), (2, day + timedelta(days=1), cu.SAVE, 1, "Cy", None), (3, None, cu.SAVE, 4, "Di", None)]
    spark.createDataFrame(first, schema).write.parquet(f"{folder}/api_requests.parquet")
    assert sorted(tuple(r) for r in cu.customer_store_sync(spark, folder, store).collect()) == [(1, "Cy"), (2, "Bo"), (4, "Di")]
    assert cu.unmerged_saves(spark, folder, store).count() == 0
    spark.createDataFrame([(4, day + timedelta(hours=1), cu.SAVE, 2, "Ed", None)], schema).write.mode("append").parquet(
        f"{folder}/api_requests.parquet"
    )
    assert {r["day"] for r in cu.unmerged_saves(spark, folder, store).collect()} == {"2026-03-03"}
    assert sorted(tuple(r) for r in cu.customer_store_sync(spark, folder, store).collect()) == [(1, "Cy"), (2, "Ed"), (4, "Di")]


def test_lookups(spark, folder):
    table, reqs = _log(spark, folder)
    names = {r["customer_name"] for r in reqs if r["route"] == cu.BY_NAME and r["customer_name"] is not None}
    ids = {r["customer_id"] for r in reqs if r["route"] == cu.BY_ID and r["customer_id"] is not None}
    got = sorted(r["customer_id"] for r in cu.customer_by_name(spark, folder).collect())
    assert got == sorted(i for i, n in table.items() if n in names)
    got = sorted(r["customer_id"] for r in cu.customer_by_id(spark, folder).collect())
    assert got == sorted(i for i in table if i in ids)


def test_versioned_table(spark, tmp_path):
    from patchwork.sources.tables import read_current, write_version

    table_dir = str(tmp_path / "t")
    write_version(spark.createDataFrame([(1, "a")], "customer_id bigint, customer_name string"), table_dir)
    write_version(spark.createDataFrame([(1, "b"), (2, "c")], "customer_id bigint, customer_name string"), table_dir)
    assert sorted(tuple(r) for r in read_current(spark, table_dir).collect()) == [(1, "b"), (2, "c")]
