"""Direct events and change records decode into the expected patches and rejects."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from patchwork.operators.cdc import decode_change, unwrap
from patchwork.operators.decode import decode_direct

TS = dt.datetime(2026, 3, 3, tzinfo=dt.timezone.utc)

# Made-up messages for the test; several are deliberately broken JSON.
DIRECT = [
    ('{"Name":"a","Cylinders":"46"}', ("a", None, 46)),
    ('{"Name":"a","Horsepower":165}', ("a", 165, None)),
    ('{"Name":"a","Horsepower":null,"Cylinders":8}', ("a", None, 8)),
    ('{"Name":"b"}', ("b", None, None)),
    ('{"Name":"c","Horsepower":12.9,"Cylinders":"-3.7"}', ("c", 12, -3)),
    ('{"Name":"d","Horsepower":"abc","Cylinders":true}', ("d", 0, 1)),
    ('{"Name":"e","Horsepower":[1],"Cylinders":" 7 "}', ("e", 0, 7)),
    ('{"Name":"m","Horsepower":"true","Cylinders":"1e3"}', ("m", 0, 1000)),
    ('{"Name":null,"Horsepower":1}', ("null", 1, None)),
    ('{"Name":42,"horsepower":5,"Origin":"USA"}', ("42", None, None)),
    ('{"Name":{"a":1}}', ("", None, None)),
    ('{"Name":"j","Name":"k"}', ("k", None, None)),
    ('{"Name":"l"} x', ("l", None, None)),
    ('{"Name":"n","Horsepower":99999999999999999999999,"Cylinders":false}', ("n", 0, 0)),
    ('{"Name":" Spaced ","Horsepower":{"x":1},"Cylinders":"4e0"}', (" Spaced ", 0, 4)),
    ('{"Name":"o","Horsepower":"NaN","Cylinders":-0.5}', ("o", 0, 0)),
    ('{"name":"f"}', "missing_key"),
    ('[{"Name":"i"}]', "missing_key"),
    ('"Name"', "missing_key"),
    ('{"Name":"g"', "malformed_json"),
    ("{'Name':'h'}", "malformed_json"),
    ("", "malformed_json"),
    (None, "null_message"),
]

# Made-up change envelopes for the test, some deliberately broken.
CHANGES = [
    ('{"payload":{"before":null,"after":{"name":"p","horsepower":2}}}', ("p", None, None), ("p", 2, None)),
    ('{"payload":{"before":{"name":"p","horsepower":2,"cylinders":null},"after":{"name":"p","horsepower":2,"cylinders":233}}}', ("p", None, 233), None),
    ('{"payload":{"before":{"name":"p","horsepower":2},"after":{"name":"p","horsepower":2}}}', ("p", None, None), None),
    ('{"payload":{"before":{"name":"p","horsepower":2},"after":{"name":"p","horsepower":null}}}', ("p", 0, None), None),
    ('{"payload":{"before":{"name":"p","horsepower":1},"after":{"name":"p","horsepower":1.0}}}', ("p", None, None), None),
    ('{"payload":{"before":{"name":"p"},"after":null}}', "no_after_image", None),
    ('{"payload":{"before":{"name":"p"}}}', "no_after_image", None),
    (None, "null_message", None),
    ('{"payload":{"before":{"name":"q","cylinders":4},"after":{"name":"r","cylinders":6}}}', ("r", None, 6), None),
    ('{"payload":{"before":{"name":"s"},"after":{"name":"s","horsepower":9}}}', ("s", None, None), None),
    ('{"payload":{"after":{"name":"t"}}}', "missing_before", None),
    ('{"before":null,"after":{"name":"u"}}', "missing_payload", None),
    ('{"payload":"x"}', "missing_payload", None),
    ('{"payload":{"before":{"cylinders":4},"after":{"cylinders":6}}}', "missing_key", None),
    ('{"payload":{"before":null', "malformed_json", None),
]


def _messages(spark, values, topic):
    rows = [(topic, 0, i, TS, v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "topic string, kafka_partition int, kafka_offset bigint, kafka_ts timestamp, value string")


def _result(row):
    if row["reason"] is not None:
        return row["reason"]
    return (row["name"], row["horsepower"], row["cylinders"])


def test_direct_golden(spark):
    out = decode_direct(_messages(spark, [m for m, _ in DIRECT], "car.create")).orderBy("kafka_offset").collect()
    assert [_result(r) for r in out] == [e for _, e in DIRECT]
    for r in out:
        if r["reason"]:
            assert r["name"] is None and r["horsepower"] is None and r["cylinders"] is None


@pytest.mark.parametrize("keep_inserts", [False, True])
def test_change_golden(spark, keep_inserts):
    msgs = _messages(spark, [m for m, _, _ in CHANGES], "postgres.public.cars")
    out = decode_change(msgs, keep_inserts=keep_inserts).orderBy("kafka_offset").collect()
    expected = [(k if keep_inserts and k else e) for _, e, k in CHANGES]
    assert [_result(r) for r in out] == expected


def test_parse_runs_once_per_message(spark):
    msgs = _messages(spark, [m for m, _ in DIRECT], "car.create")
    plan = decode_direct(msgs).where(F.col("reason").isNull()).select("name")._jdf.queryExecution().executedPlan().toString()
    assert plan.count("parseJson") == 1


def test_unwrap_kinds(spark):
    msgs = _messages(spark, [m for m, _, _ in CHANGES], "postgres.public.cars")
    rows = {r["kafka_offset"]: r for r in unwrap(msgs).collect()}
    assert rows[0]["before_kind"] == "null" and rows[0]["after_kind"] == "object"
    assert rows[5]["after_kind"] == "null" and rows[6]["after_kind"] == "absent"
    assert rows[10]["before_kind"] == "absent"
    assert 11 not in rows and 12 not in rows and 7 not in rows
    import json

    assert json.loads(rows[0]["after_json"]) == {"name": "p", "horsepower": 2}
