"""Session settings and storage locations used by the jobs."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the decoders rely on. Duplicate JSON keys must parse (the last one wins)
# instead of turning the whole message into null.
REQUIRED_CONF = {
    "spark.sql.variant.allowDuplicateKeys": "true",
}


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the settings the operators need to an existing session."""
    for key, value in REQUIRED_CONF.items():
        spark.conf.set(key, value)
    return spark


def storage_root(spark: SparkSession) -> str:
    """Shared folder for job state: checkpoints, stores and written intermediates.

    It is `spark.checkpoint.dir` of the session. Only a local session without that
    setting gets a fresh folder of its own, which is then also set as the session's
    checkpoint folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="patchwork-"))
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A folder no earlier run has used, under the storage root."""
    return f"{storage_root(spark)}/{job}-{uuid.uuid4().hex[:12]}"


def materialize(frame):
    """Write `frame` once to the session's checkpoint folder and continue from there.

    Used where a plan reads one expensive intermediate (decoded patches, say) in
    several branches: the branches then scan the written rows instead of each
    decoding the messages again, and the lineage is cut, so a lost executor costs a
    re-read, not a re-decode.
    """
    storage_root(frame.sparkSession)
    return frame.checkpoint(eager=True)


def write_round(frame):
    """Write `frame` as Parquet under the storage root and continue from the files.

    For loops whose rounds join what the last one left. A checkpoint keeps the size that
    Spark estimates for its plan, and the estimate for a join is the product of both sides:
    from round to round its number of digits multiplies, until the driver is busy with that
    number alone. Files have the size they have.
    """
    path = new_run_dir(frame.sparkSession, "round")
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)
