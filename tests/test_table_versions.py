"""Versioned tables after a write that died."""

from datetime import datetime

from patchwork.sources.tables import read_current, write_version


def test_an_unfinished_version_is_stepped_over(spark, tmp_path):
    table = str(tmp_path / "t")
    write_version(spark.range(1), table)
    (tmp_path / "t" / "v=1").mkdir()
    assert read_current(spark, table).count() == 1
    assert write_version(spark.range(3), table).count() == read_current(spark, table).count() == 3


def test_compaction_builds_on_the_last_one(spark, tmp_path):
    from patchwork.sources.tables import read_current
    from patchwork.streaming import store

    def rows(frame):
        return sorted(tuple(r) for r in frame.select("name", "horsepower", "cylinders").collect())

    patch = "topic string, kafka_partition int, kafka_offset bigint, ts timestamp, name string, horsepower bigint, cylinders bigint"
    at = datetime(2026, 3, 2)
    stored = spark.createDataFrame([("a", 1, 1), ("kept", 7, 8)], "name string, horsepower bigint, cylinders bigint")
    table, batches = str(tmp_path / "table"), str(tmp_path / "store")
    store.write_batch(spark.createDataFrame([("car.create", 0, 5, at, "a", 2, None)], patch), batches, 0)
    first = store.compact(store.stored_rows(stored), batches, table)
    assert rows(first) == [("a", 2, 1), ("kept", 7, 8)]
    # An older message that arrives late, and a new name.
    late = [("car.create", 0, 4, at, "a", 3, 3), ("car.create", 0, 6, at, "b", None, 4)]
    store.write_batch(spark.createDataFrame(late, patch), batches, 1)
    reader = read_current(spark, table)
    second = store.compact(store.compacted_rows(spark, table), batches, table)
    assert rows(second) == rows(read_current(spark, table)) == [("a", 2, 3), ("b", None, 4), ("kept", 7, 8)]
    assert rows(reader) == [("a", 2, 1), ("kept", 7, 8)]
    assert rows(second) == rows(store.profiles_from_store(stored, store.read_store_rows(spark, batches)))
