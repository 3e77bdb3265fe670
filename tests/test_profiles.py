"""Folds, notifications and the streaming jobs against their batch equivalents."""

import datetime as dt
import json
import os
import random

import pytest
from pyspark.sql import functions as F

from patchwork.functions.notify import changed_fields, notification_json
from patchwork.operators import profiles as prof
from patchwork.operators.cdc import decode_change
from patchwork.operators.decode import decode_direct
from patchwork.plans import jobs, profiles
from patchwork.plans.ingest import change_ingest_batch, direct_ingest_batch

TS = dt.datetime(2026, 3, 3, tzinfo=dt.timezone.utc)
SCHEMA = "topic string, kafka_partition int, kafka_offset bigint, kafka_ts timestamp, value string"

# Made-up messages for the test.
D1_D4 = ['{"Name":"a","Cylinders":"46"}', '{"Name":"a","Horsepower":165}', '{"Name":"a","Horsepower":null,"Cylinders":8}', '{"Name":"b"}']
C1_C6 = [
    '{"payload":{"before":null,"after":{"name":"p","horsepower":2}}}',
    '{"payload":{"before":{"name":"p","horsepower":2,"cylinders":null},"after":{"name":"p","horsepower":2,"cylinders":233}}}',
    '{"payload":{"before":{"name":"p","horsepower":2},"after":{"name":"p","horsepower":2}}}',
    '{"payload":{"before":{"name":"p","horsepower":2},"after":{"name":"p","horsepower":null}}}',
    '{"payload":{"before":{"name":"p"},"after":null}}',
    None,
]


def _msgs(spark, values, topic):
    return spark.createDataFrame([(topic, 0, i, TS + dt.timedelta(seconds=i), v) for i, v in enumerate(values)], SCHEMA)


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_fold_golden_cases(spark):
    direct = prof.to_patches(decode_direct(_msgs(spark, D1_D4, "car.create")))
    assert _rows(prof.current_profiles(direct).select("name", "horsepower", "cylinders")) == [("a", 165, 8), ("b", None, None)]
    latest = prof.fold_latest_row(prof.with_order(direct)).select("name", "horsepower", "cylinders")
    assert _rows(latest) == [("a", None, 8), ("b", None, None)]
    changes = prof.to_patches(decode_change(_msgs(spark, C1_C6, "postgres.public.cars")))
    assert _rows(prof.current_profiles(changes).select("name", "horsepower", "cylinders")) == [("p", 0, 233)]


def test_notification_golden_cases(spark):
    patches = prof.to_patches(decode_direct(_msgs(spark, ['{"Name":"b"}', '{"Name":"c","Horsepower":12.9,"Cylinders":"-3.7"}'], "car.create")))
    f = changed_fields()
    out = patches.select(notification_json(F.col("name"), f).alias("v")).collect()
    assert [json.loads(r["v"]) for r in out] == [
        {"name2": "b", "nonNullFields": []},
        {"name2": "c", "nonNullFields": ["Cylinders", "Horsepower"]},
    ]


def test_fold_ignores_order_and_copies(spark, sf001):
    patches = profiles.all_patches(spark, sf001).collect()
    base = _rows(prof.current_profiles(spark.createDataFrame(patches)).select("name", "horsepower", "cylinders"))
    shuffled = list(patches) + random.Random(3).sample(list(patches), len(patches) // 3)
    random.Random(5).shuffle(shuffled)
    df = spark.createDataFrame(shuffled).repartition(5)
    assert _rows(prof.current_profiles(df).select("name", "horsepower", "cylinders")) == base
    assert base == _rows(profiles.current_profiles(spark, sf001))


def test_stored_table_is_the_starting_point(spark):
    stored = spark.createDataFrame([("a", 1, 2), ("z", 5, None)], "name string, horsepower bigint, cylinders bigint")
    patches = prof.to_patches(decode_direct(_msgs(spark, D1_D4, "car.create")))
    assert _rows(prof.apply_partial(stored, patches)) == [("a", 165, 8), ("b", None, None), ("z", 5, None)]
    assert _rows(prof.apply_overwrite(stored, patches)) == [("a", None, 8), ("b", None, None), ("z", 5, None)]


@pytest.mark.parametrize("table_set", ["odd", "sf0.001"])
def test_stream_job_equals_batch(spark, data_root, table_set):
    folder = os.path.join(data_root, table_set)
    assert _rows(jobs.car_profile_stream_job(spark, folder)) == _rows(profiles.profiles_after_stream(spark, folder))
    assert _rows(jobs.profile_stream(spark, folder)) == _rows(profiles.current_profiles(spark, folder))
    assert _rows(jobs.change_notification_feed(spark, folder).select("topic", "kafka_partition", "kafka_offset", "value")) == _rows(
        profiles.change_notification_feed(spark, folder).select("topic", "kafka_partition", "kafka_offset", "value")
    )


def test_ingest_streams_equal_batch(spark, sf001):
    assert _rows(jobs.direct_event_ingest(spark, sf001)) == _rows(direct_ingest_batch(spark, sf001))
    assert _rows(jobs.cdc_change_ingest(spark, sf001)) == _rows(change_ingest_batch(spark, sf001))


def test_compaction_equals_store(spark, sf001):
    assert _rows(jobs.profile_store_compaction(spark, sf001)) == _rows(profiles.profiles_after_stream(spark, sf001))


def test_flagship_totals(spark, data_root):
    """Profile count over the merged feeds matches the distinct names of the patches."""
    folder = os.path.join(data_root, "sf0.01")
    patches = profiles.all_patches(spark, folder)
    assert profiles.current_profiles(spark, folder).count() == patches.select("name").distinct().count()


def test_live_metrics_count_what_the_stream_read(spark, sf001):
    rows = jobs.live_metric_export(spark, sf001).collect()
    events = {r["field"]: r["value"] for r in rows if r["metric"] == "events"}
    read = spark.read.parquet(f"{sf001}/car_events.parquet").count() + spark.read.parquet(
        f"{sf001}/cdc_messages.parquet"
    ).where("topic = 'postgres.public.cars'").count()
    assert events["records"] == read
    assert events["patches"] + events["rejects"] == read
    histogram = {r["field"]: r["value"] for r in rows if r["metric"] == "operationDuration"}
    timings = spark.read.parquet(f"{sf001}/stage_timings.parquet").where("decoded_ns IS NOT NULL")
    assert histogram["count"] == timings.count()
    assert histogram["min"] == timings.selectExpr("min(reached_ns - decoded_ns)").first()[0]
