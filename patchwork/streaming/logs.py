"""Log streams: container log lines read as they arrive, parsed or searched, and
appended to a table.

Offline the lines come from the Parquet table of lines read (path, line_no, line).
For raw log files, `log_file_stream` reads new files as text with the file path
kept; text files carry no line numbers, so positions there are unavailable.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from patchwork.functions.logline import labels


def log_file_stream(spark: SparkSession, glob: str, **fixed_labels: str) -> DataFrame:
    """New log files under `glob` as lines with their path and fixed labels."""
    return spark.readStream.text(glob).select(
        F.col("_metadata.file_path").alias("path"), F.col("value").alias("line"), labels(**fixed_labels).alias("labels")
    )


def start_log_job(lines: DataFrame, transform: Callable[[DataFrame], DataFrame], out_dir: str, checkpoint: str,
                  available_now: bool = True) -> StreamingQuery:
    """Append `transform(lines)` to the Parquet table at `out_dir`; the file sink
    commits each batch once, so a restart neither loses nor repeats rows."""
    writer = transform(lines).writeStream.format("parquet").option("path", out_dir).option(
        "checkpointLocation", checkpoint
    ).outputMode("append")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()
