"""Upstream rows whose names are numbers keep the number as written."""

import json
from datetime import datetime

from patchwork.plans import history, reports
from patchwork.sources.topics import CARS_CHANGE_TOPIC


def test_names_that_are_numbers(spark, tmp_path):
    def change(before, after):
        return f'{{"payload": {{"before": {before}, "after": {after}}}}}'

    messages = [
        change('{"id": 1, "name": 1}', '{"id": 1, "name": 1.0}'), change('{"id": 1, "name": 1.0}', '{"id": 1, "name": "x"}'),
        change('{"id": 2, "name": 5.0}', "null"), change('{"id": 3, "name": null}', "null"), json.dumps([]),
    ]
    rows = [(CARS_CHANGE_TOPIC, 0, i, datetime(2026, 3, 2, 0, i), m) for i, m in enumerate(messages)]
    schema = "topic string, kafka_partition int, kafka_offset long, kafka_ts timestamp, value string"
    spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/cdc_messages.parquet")
    assert [(r.upstream_id, r.names) for r in history.cdc_rename_lineage(spark, str(tmp_path)).collect()] == [(1, ["1.0", "x"])]
    assert {r.upstream_id: r.last_name for r in reports.cdc_deleted_rows(spark, str(tmp_path)).collect()} == {2: "5.0", 3: "null"}
