"""A copy of an upstream table kept by a stream of its change records.

Each micro-batch writes the last state of every row it touched, deletes included, to its own
`batch=<id>` folder. The table is the last state of each row over all folders, so batch
boundaries, redelivered records and re-run batches do not matter. A history keeps all states
instead of the last ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from patchwork.operators.cdc import latest_states, live_rows, row_states, row_versions
from patchwork.sources.files import read_parquet_or_empty
from patchwork.streaming.levels import read_batches, write_batch

STATE_SCHEMA = (
    "upstream_id bigint, deleted boolean, name string, horsepower bigint, cylinders bigint, weight bigint, "
    "kafka_offset bigint, kafka_partition int, ts_ms bigint"
)


def start_replica(changes: DataFrame, out_dir: str, checkpoint: str) -> StreamingQuery:
    def write(batch: DataFrame, batch_id: int) -> None:
        latest_states(row_states(batch)).write.mode("overwrite").parquet(f"{out_dir}/batch={batch_id}")

    writer = changes.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return writer.trigger(availableNow=True).start()


def replica_table(spark: SparkSession, out_dir: str) -> DataFrame:
    states = read_parquet_or_empty(spark, out_dir, STATE_SCHEMA)
    return live_rows(states.select(*[c.split()[0] for c in STATE_SCHEMA.split(", ")]))


def start_history(changes: DataFrame, out_dir: str, checkpoint: str) -> StreamingQuery:
    """Keep every state that each row was given, each record once."""

    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch(row_states(batch).distinct(), out_dir, batch_id, DataFrame.distinct)

    writer = changes.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return writer.trigger(availableNow=True).start()


def history_table(spark: SparkSession, out_dir: str) -> DataFrame:
    return row_versions(read_batches(spark, out_dir, STATE_SCHEMA))
