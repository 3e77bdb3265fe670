"""Profiles kept current by a stateful streaming aggregation.

The fold by key runs as a streaming aggregate in update mode: every micro-batch
emits the rows of the keys it touched, with their values after the batch. State is
one row per key and never expires (profiles are kept forever), so it is kept in the
RocksDB state store, on disk. The state is recovered from the checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from patchwork.operators import profiles as prof
from patchwork.sources.files import read_parquet_or_empty
from patchwork.spec import CAR, ProfileSpec

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


class UpdateWriter:
    def __init__(self, out_dir: str):
        self.out_dir = out_dir

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{self.out_dir}/updates/batch={batch_id}")


def start_profile_stream(patches: DataFrame, out_dir: str, checkpoint: str, spec: ProfileSpec = CAR,
                         available_now: bool = True) -> StreamingQuery:
    """Start the stateful fold; `patches` is a stream of patch rows. Sets the session's
    state store to RocksDB."""
    patches.sparkSession.conf.set(STATE_STORE, ROCKSDB_PROVIDER)
    folded = prof.fold_latest_non_null(prof.with_order(patches), spec)
    writer = (
        folded.writeStream.outputMode("update")
        .foreachBatch(UpdateWriter(out_dir))
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def updates(spark: SparkSession, out_dir: str, spec: ProfileSpec = CAR) -> DataFrame:
    """Every emitted row with the batch that emitted it."""
    cols = ", ".join(f"{a.column} {a.spark_type}" for a in spec.attributes)
    return read_parquet_or_empty(spark, f"{out_dir}/updates", f"{spec.key} string, {cols}, batch bigint")


def latest_profiles(spark: SparkSession, out_dir: str, spec: ProfileSpec = CAR) -> DataFrame:
    """Each key's row from the last batch that emitted it."""
    rows = updates(spark, out_dir, spec)
    last = F.max_by(F.struct(*[F.col(c) for c in spec.columns]), F.col("batch")).alias("_last")
    return rows.groupBy(spec.key).agg(last).select(spec.key, *[F.col("_last." + c).alias(c) for c in spec.columns])
