"""The upstream replica, its audit, the key repair and single lookups against plain Python."""

import json
from collections import Counter, defaultdict

import pandas as pd
from bruteforce import parse

from patchwork.plans import customers, profiles, repair, upstream
from patchwork.plans.reports import fold_keys
from patchwork.sources.tables import read_current
from patchwork.sources.topics import CARS_CHANGE_TOPIC, PATCH_TOPIC_ORDER


def upstream_rows(messages):
    last = {}
    for m in messages:
        try:
            payload = parse(m["value"])["payload"]
            after = payload["after"]
            image = payload["before"] if after is None else after
            key = image["id"]
        except (ValueError, TypeError, KeyError):
            continue
        if type(key) is int and isinstance(image, dict):
            state = None if after is None else image
            last[key] = max(last.get(key, (-1, -1, None)), (m["kafka_offset"], m["kafka_partition"], state), key=lambda s: s[:2])
    out = {}
    for key, (_, _, image) in last.items():
        if image is not None:
            name = image.get("name")
            numbers = (image.get(c) for c in ("horsepower", "cylinders", "weight"))
            out[key] = (name if isinstance(name, str) else None, *(n if type(n) is int else None for n in numbers))
    return out


def read_changes(spark, folder):
    return spark.read.parquet(f"{folder}/cdc_messages.parquet").where(f"topic = '{CARS_CHANGE_TOPIC}'").collect()


def test_replica_and_audit(spark, sf001):
    expected = upstream_rows(read_changes(spark, sf001))
    assert {r[0]: tuple(r[1:]) for r in upstream.upstream_table_replica(spark, sf001).collect()} == expected
    table = {r["name"]: (r["horsepower"], r["cylinders"]) for r in profiles.profiles_after_stream(spark, sf001).collect()}
    wrong = {}
    for key, (name, horsepower, cylinders, _) in expected.items():
        profile = table.get(name)
        if profile != (horsepower, cylinders):
            kind, (h, c) = ("different", profile) if profile else ("missing", (None, None))
            wrong[key] = (name, kind, horsepower, h, cylinders, c)
    assert {r[0]: tuple(r[1:]) for r in upstream.profile_upstream_audit(spark, sf001).collect()} == wrong


def test_replica_resumes_and_deletes(spark, tmp_path):
    """Made-up records: a row renamed, deleted and inserted again over two runs, with one
    record delivered twice."""

    def write(rows):
        values = [(CARS_CHANGE_TOPIC, 0, o, json.dumps({"payload": {"before": b, "after": a}})) for o, b, a in rows]
        frame = spark.createDataFrame(values, "topic string, kafka_partition int, kafka_offset long, value string")
        frame.selectExpr("*", "timestamp_seconds(kafka_offset) AS kafka_ts").write.mode("append").parquet(f"{tmp_path}/cdc_messages.parquet")

    one, two = {"id": 1, "name": "a", "horsepower": 5}, {"id": 2, "name": "b", "weight": "7"}
    run = f"{tmp_path}/run"
    write([(0, None, one), (1, None, two), (2, one, {**one, "name": "c"})])
    assert {tuple(r) for r in upstream.upstream_table_replica(spark, str(tmp_path), run).collect()} == {(1, "c", 5, None, None), (2, "b", None, None, None)}
    write([(3, one, None), (1, None, two), (4, two, None), (5, None, {**two, "name": None})])
    assert [tuple(r) for r in upstream.upstream_table_replica(spark, str(tmp_path), run).collect()] == [(2, None, None, None, None)]


def test_key_repair(spark, sf001, tmp_path):
    patches = profiles.all_patches(spark, sf001).collect()
    patches.sort(key=lambda p: (p["ts"], PATCH_TOPIC_ORDER.index(p["topic"]), p["kafka_partition"], p["kafka_offset"]))
    stored = spark.read.parquet(f"{sf001}/car_profiles.parquet").collect()
    count, values = Counter(), defaultdict(dict)
    names = sorted({r["name"] for r in [*patches, *stored]})
    folded = dict(zip(names, fold_keys(pd.Series(names)), strict=True))
    for rank, rows in enumerate((sorted(sorted(stored, key=lambda r: r["name"], reverse=True), key=lambda r: r["written_at"]), patches)):
        for r in rows:
            count[r["name"]] += rank
            for c in ("horsepower", "cylinders"):
                if r[c] is not None:
                    values[folded[r["name"]]][c] = r[c]
    groups = defaultdict(list)
    for n in names:
        groups[folded[n]].append(n)
    best = {f: min(g, key=lambda n: (-count[n], n)) for f, g in groups.items()}
    expected = {best[f]: (values[f].get("horsepower"), values[f].get("cylinders"), len(g)) for f, g in groups.items()}
    got = repair.profile_key_canonicalization(spark, sf001, str(tmp_path)).collect()
    assert {r[0]: tuple(r[1:]) for r in got} == expected and len(got) == len(expected)
    assert dict(map(tuple, read_current(spark, f"{tmp_path}/moved_keys").collect())) == {n: best[folded[n]] for n in names}


def test_single_lookup(spark, sf001):
    asked = {r["request_id"]: r["customer_name"] for r in customers.requests(spark, sf001).where(f"route = '{customers.BY_NAME}'").collect()}
    answers = {r["request_id"]: r for r in customers.customer_api_replay(spark, sf001).collect() if r["request_id"] in asked}
    got = {r[0]: tuple(r[1:]) for r in customers.customer_single_lookup(spark, sf001).collect()}
    assert got == {
        i: ("found", answers[i]["min_customer_id"], asked[i]) if answers[i]["rows_returned"] == 1
        else ("error" if answers[i]["rows_returned"] else "empty", None, None)
        for i in asked
    }
