"""Records and batch folders of long streams: the same answers from few files."""

import random

import pytest

from patchwork.streaming import levels, seen


def test_long_streams_read_few_folders(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(levels, "FAN", 3)
    out = str(tmp_path / "out")
    for batch in range(20):
        for _ in range(1 + (batch == 8)):  # the ninth batch, which completes two merges, runs twice
            levels.write_batch(spark.range(batch, batch + 1), out, batch, lambda rows: rows.coalesce(1))
        assert sorted(r.id for r in levels.read_batches(spark, out, "id long").collect()) == list(range(batch + 1))
    assert len(levels.covering(spark, out)) == 4
    assert sorted(r.id for r in levels.read_batches(spark, out, "id long", before=10).collect()) == list(range(10))


@pytest.mark.parametrize("schema", ["topic string, kafka_partition int, kafka_offset long", "kafka_partition int, kafka_offset long"])
def test_messages_are_known_again(spark, tmp_path, monkeypatch, schema):
    """Offsets with gaps, full buckets, and messages read again in later batches."""
    monkeypatch.setattr(levels, "FAN", 2)
    rnd, known = random.Random(1), set()
    for batch, start in enumerate((0, 65_536, 30_000, 140_000, 32_768)):
        offsets = [o for o in range(start, start + 70_000) if batch != 3 or rnd.random() < 0.5]
        rows = spark.createDataFrame([("t", p, o)[-len(schema.split(",")):] for p in (0, 1) for o in offsets[p * 9 :]], schema)
        new = {tuple(r)[-2:] for r in seen.unseen(rows, str(tmp_path), batch).collect()}
        given = {tuple(r)[-2:] for r in rows.collect()}
        assert new == given - known
        seen.record(rows, str(tmp_path), batch)
        known |= given
    record = levels.read_batches(spark, str(tmp_path), "kafka_partition int, bucket long, until long, bits binary", before=4)
    assert record.where("bits IS NULL AND until > bucket").count() >= 2


def test_messages_are_read_once_to_record_them(spark, tmp_path):
    """Copies and an empty batch included. Nothing is looked up before the first record."""
    reads = spark.sparkContext.accumulator(0)

    def counted(row):
        reads.add(1)
        return row

    schema = "topic string, kafka_partition int, kafka_offset long"
    given = [("t", i % 2, i // 2) for i in range(1000)] + [("t", 0, 0)] * 3
    rows = spark.createDataFrame(spark.sparkContext.parallelize(given, 2).map(counted), schema)
    first = seen.unseen(rows, str(tmp_path), 0)
    assert "Join" not in first._jdf.queryExecution().optimizedPlan().toString()
    seen.record(rows, str(tmp_path), 0)
    assert reads.value == len(given)
    assert sorted(tuple(r) for r in first.collect()) == sorted(given)
    seen.record(rows.limit(0), str(tmp_path), 1)
    assert seen.unseen(rows, str(tmp_path), 2).count() == 0
