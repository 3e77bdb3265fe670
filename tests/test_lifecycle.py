"""Profiles that follow upstream rows, against a plain replay of all messages in patch order."""

import json
import random

from bruteforce import decode_change, decode_direct, parse, to_long

from patchwork.plans import jobs
from patchwork.sources.topics import CARS_CHANGE_TOPIC, DIRECT_TOPIC
from patchwork.streaming import levels, lifecycle

MESSAGE = "topic string, kafka_partition int, kafka_offset bigint, kafka_ts timestamp, value string"


def plain_profiles(stored, direct, changes):
    """Replay messages (partition, offset, timestamp, text) one by one."""
    table = {name: (h, c) for name, h, c in stored}
    messages = {(ts, 0, p, o, v) for p, o, ts, v in direct} | {(ts, 1, p, o, v) for p, o, ts, v in changes}
    for _, feed, _, _, value in sorted(messages, key=lambda m: m[:4]):
        name, *attributes, reason = (decode_change if feed else decode_direct)(value)
        if feed and reason in (None, "no_after_image"):
            payload = parse(value)["payload"]
            before, after = payload["before"], payload.get("after", "absent")
            old = before.get("name") if isinstance(before, dict) else None
            renamed = reason is None and isinstance(old, str) and isinstance(after["name"], str) and old != after["name"]
            if renamed or (isinstance(old, str) and after is None):
                table.pop(old, None)
            if reason is None and (renamed or before is None):
                attributes = [None if after.get(f) is None else to_long(after[f]) for f in ("horsepower", "cylinders")]
        if reason is None:
            table[name] = tuple(new if new is not None else was for new, was in zip(attributes, table.get(name, (None, None)), strict=True))
    return sorted((n, *v) for n, v in table.items())


def by_name(frame):
    return sorted(map(tuple, frame.collect()), key=lambda r: r[0])


def read(spark, folder):
    stored = [tuple(r) for r in spark.read.parquet(f"{folder}/car_profiles.parquet").select("name", "horsepower", "cylinders").collect()]
    columns = ["kafka_partition", "kafka_offset", "kafka_ts", "value"]
    direct = [tuple(r) for r in spark.read.parquet(f"{folder}/car_events.parquet").select(*columns).collect()]
    changes = spark.read.parquet(f"{folder}/cdc_messages.parquet").where(f"topic = '{CARS_CHANGE_TOPIC}'")
    return stored, direct, [tuple(r) for r in changes.select(*columns).collect()]


def test_job_matches_a_replay_and_resumes(spark, sf001, tmp_path):
    expected = plain_profiles(*read(spark, sf001))
    run = str(tmp_path / "run")
    assert by_name(jobs.profile_lifecycle_job(spark, sf001, run)) == expected
    assert by_name(jobs.profile_lifecycle_job(spark, sf001, run)) == expected


def record(before, after):
    return json.dumps({"payload": {"before": before, "after": after}})


def test_removals_in_any_order_and_batch(spark, tmp_path):
    """Made-up records: rows renamed, deleted and inserted again, in 18 shuffled batches with
    some delivered twice."""
    from datetime import datetime, timedelta

    rnd, start = random.Random(4), datetime(2026, 3, 2)
    names = ["a", "b", "c", "1", "é"]
    changes, direct = [], []
    for i in range(300):
        ts = start + timedelta(seconds=rnd.randrange(200))
        row = {"id": 1, "name": rnd.choice(names), "horsepower": rnd.choice([None, 5, "7"]), "cylinders": i}
        old = rnd.choice([None, {"id": 1}, {"id": 1, "name": rnd.choice(names), "horsepower": 5, "cylinders": 1}, {"name": 1}])
        changes.append((i % 3, i, ts, record(old, rnd.choice([row, row, None]))))
        if i % 4 == 0:
            direct.append((0, i, ts, json.dumps({"Name": rnd.choice(names), "Horsepower": i})))
    stored = [("a", 1, 2), ("b", None, 3), ("kept", None, None)]
    rows = [(DIRECT_TOPIC, *m) for m in direct] + [(CARS_CHANGE_TOPIC, *m) for m in changes]
    rows += rnd.sample(rows, 40)
    rnd.shuffle(rows)
    out = str(tmp_path / "store")
    for batch in range(18):
        part = spark.createDataFrame(rows[batch::18], MESSAGE)
        decoded = lifecycle.decoded_rows(part.where(f"topic = '{DIRECT_TOPIC}'"), part.where(f"topic = '{CARS_CHANGE_TOPIC}'"))
        levels.write_batch(lifecycle.merge_rows(lifecycle.store_rows(decoded)), out, batch, lifecycle.merge_rows)
    assert [f.rpartition("/level=")[2] for f in levels.covering(spark, out)] == ["0/batch=17", "0/batch=16", "1/batch=15"]
    table = lifecycle.profiles(spark.createDataFrame(stored, "name string, horsepower long, cylinders long"),
                               levels.read_batches(spark, out, lifecycle.store_schema()))
    assert by_name(table) == plain_profiles(stored, direct, changes)
    assert levels.read_batches(spark, out, lifecycle.store_schema(), before=0).count() == 0
