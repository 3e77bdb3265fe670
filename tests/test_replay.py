"""Rejected messages after repair, against plain decoders, and the profile table after it."""

import json
from datetime import datetime

from bruteforce import decode_change, decode_direct, parse

from patchwork.operators.replay import decode_again
from patchwork.plans import feeds, replay
from patchwork.plans.profiles import rejected_messages
from patchwork.sources.tables import read_current
from patchwork.sources.topics import CARS_CHANGE_TOPIC, DIRECT_TOPIC


def plain_reading(topic, value):
    """(name, horsepower, cylinders, reason) of a repaired message."""
    try:
        doc = parse(value)
    except (TypeError, ValueError):
        doc = None
    if isinstance(doc, list) and len(doc) == 1 and isinstance(doc[0], dict):
        doc = doc[0]
        value = json.dumps(doc, default=float)
    if topic == DIRECT_TOPIC:
        if isinstance(doc, dict) and "Name" not in doc and "name" in doc:
            value = json.dumps(doc | {"Name": doc["name"]}, default=float)
        return decode_direct(value)
    if isinstance(doc, dict) and "payload" not in doc and "after" in doc:
        value = json.dumps({"payload": doc}, default=float)
    return decode_change(value)


# Made-up messages with the mistakes that are repaired, and others like them that are not.
DIRECT = [
    None, "", "{", "[]", "[1]", "[{}]", ' [ {"Name": "a", "Horsepower": 3} ] x', '[{"Name": "a"}, null]', '[[{"Name": "a"}]]',
    '{"name": "b", "Cylinders": "4"}', '{"name": 5.0}', '[{"name": 5.0, "Horsepower": 1.9}]', '{"name": null}', '{"NAME": "c"}',
]
CHANGES = [
    None, '{"before": null, "after": {"name": "a"}}', '{"before": {"horsepower": 1}, "after": {"name": "a", "horsepower": 2}} tail',
    '[{"before": {"cylinders": 1}, "after": {"name": 7.0, "cylinders": null}}]', '{"after": {"name": "a"}}', '{"before": {}, "after": null}',
    '{"payload": null, "before": {}, "after": {"name": "a"}}', '[{"payload": {"before": {}, "after": {"name": "w"}}}]', '{"before": {}}',
]


def test_repairs_match_plain_ones(spark):
    ts = datetime(2026, 3, 2)
    rows = [(DIRECT_TOPIC, 0, i, ts, v) for i, v in enumerate(DIRECT)] + [(CARS_CHANGE_TOPIC, 0, i, ts, v) for i, v in enumerate(CHANGES)]
    frame = spark.createDataFrame(rows, "topic string, kafka_partition int, kafka_offset long, kafka_ts timestamp, value string")
    found = {(r.topic, r.kafka_offset): (r.name, r.horsepower, r.cylinders, r.reason, r.value) for r in decode_again(frame).collect()}
    assert found == {(t, o): (*plain_reading(t, v), v) for t, _, o, _, v in rows}
    assert {found[DIRECT_TOPIC, 10][0], found[CARS_CHANGE_TOPIC, 3][0]} == {"5.0", "7.0"}


def test_job_recovers_patches_at_their_place(spark, sf001, tmp_path):
    run = str(tmp_path / "run")
    found = {(r.topic, r.kafka_partition, r.kafka_offset): r for r in replay.reject_replay_job(spark, sf001, run).collect()}
    expected = {(r.topic, r.kafka_partition, r.kafka_offset): plain_reading(r.topic, r.value) for r in rejected_messages(spark, sf001).collect()}
    assert {k: (r.name, r.horsepower, r.cylinders, r.reason) for k, r in found.items()} == expected
    assert any(r.reason is None for r in found.values())

    def table(name):
        return sorted(map(str, read_current(spark, f"{run}/{name}").collect()))

    profiles, quarantine = table("profiles"), table("quarantine")
    assert len(quarantine) == sum(r.reason is not None for r in found.values())
    replay.reject_replay_job(spark, sf001, run)
    assert (table("profiles"), table("quarantine")) == (profiles, quarantine)

    before = {r.name: r for r in spark.read.parquet(f"{run}/profiles/v=0").collect()}
    after = {r.name: r for r in read_current(spark, f"{run}/profiles").collect()}
    assert set(after) == set(before) | {r.name for r in found.values() if r.reason is None}
    for name, row in after.items():
        for c in ("horsepower", "cylinders"):
            old = before[name][f"{c}_ord"] if name in before else None
            assert row[c] == before[name][c] if row[f"{c}_ord"] == old and old is not None else old is None or row[f"{c}_ord"] > old


def test_job_decodes_every_message_once(spark, sf001, tmp_path, monkeypatch):
    calls = []
    for name in ("decode_direct", "decode_change"):
        decode = getattr(feeds, name)
        monkeypatch.setattr(feeds, name, lambda *a, name=name, decode=decode, **k: calls.append(name) or decode(*a, **k))
    replay.reject_replay_job(spark, sf001, str(tmp_path / "run"))
    assert sorted(calls) == ["decode_change", "decode_direct"]
