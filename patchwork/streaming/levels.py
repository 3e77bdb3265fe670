"""Batch folders that stay few to read, however long a stream runs.

Every micro-batch writes its own folder. Each 16th one also merges the last 16 into a folder
of the next level, each 256th those of that level, and so on. A reader takes the widest
folders that cover all batches, so it opens a number that grows with the logarithm of the
stream's length, and every row is rewritten that often. A batch that is run again replaces
its own folder and the merges that end with it. Folders merged into wider ones are no longer
read and can be deleted by a retention job.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from patchwork.sources.files import folder_names, path_exists

FAN = 16


def _folder(root: str, level: int, batch_id: int) -> str:
    return f"{root}/level={level}/batch={batch_id}"


def covering(spark: SparkSession, root: str, before: int | None = None) -> list[str]:
    """The widest complete folders that hold all batches, or those before a given one."""
    if before is None:
        before = 1 + max((int(n.partition("=")[2]) for n in folder_names(spark, f"{root}/level=0")), default=-1)
    last, out = before - 1, []
    while last >= 0:
        level = 0
        while (last + 1) % FAN ** (level + 1) == 0:
            level += 1
        while level and not path_exists(spark, f"{_folder(root, level, last)}/_SUCCESS"):
            level -= 1
        out.append(_folder(root, level, last))
        last -= FAN**level
    return [f for f in out if path_exists(spark, f"{f}/_SUCCESS")]


def read_batches(spark: SparkSession, root: str, schema: str, before: int | None = None) -> DataFrame:
    """Rows of all batches, or of those before a given one."""
    folders = covering(spark, root, before)
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


def write_batch(frame: DataFrame, root: str, batch_id: int, merge: Callable[[DataFrame], DataFrame]) -> None:
    """Write a batch, and the merges that it completes. `merge` turns rows of several batches
    into fewer that mean the same."""
    spark, schema = frame.sparkSession, frame.schema
    frame.write.mode("overwrite").parquet(_folder(root, 0, batch_id))
    level = 1
    while (batch_id + 1) % FAN**level == 0:
        parts = [_folder(root, level - 1, batch_id - i * FAN ** (level - 1)) for i in range(FAN)]
        parts = [p for p in parts if path_exists(spark, f"{p}/_SUCCESS")]
        merge(spark.read.schema(schema).parquet(*parts)).write.mode("overwrite").parquet(_folder(root, level, batch_id))
        level += 1
