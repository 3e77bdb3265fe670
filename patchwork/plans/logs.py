"""Container-log jobs over the table of lines read from container log files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patchwork.functions.logline import labels
from patchwork.functions.timeparts import utc_hour
from patchwork.operators import logs as lg
from patchwork.session import materialize
from patchwork.sources.topics import read_messages


def container_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Log lines as read, each labelled job=varlogs."""
    return read_messages(spark, folder, "container_logs").select(
        "path", "line_no", "line", labels(job="varlogs").alias("labels")
    )


def log_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """One line per file position."""
    return lg.distinct_lines(container_lines(spark, folder))


def log_select(spark: SparkSession, folder: str, label: str = "job", value: str = "varlogs",
               pattern: str = "checkpoint [0-9]+ completed") -> DataFrame:
    """Lines with a label value whose text matches an unanchored pattern."""
    lines = container_lines(spark, folder)
    chosen = lg.select_lines(lines, "labels", label, value, pattern)
    return lg.distinct_lines(chosen).select("path", "line_no", "line")


def log_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Each line's JSON fields flattened, nested names joined by an underscore."""
    return lg.with_fields(log_dedup(spark, folder)).select(
        "path", "line_no", "log", "stream", "attrs_tag", "time", "json_error"
    )


def container_log_parse(spark: SparkSession, folder: str) -> DataFrame:
    """Time, stream, output and image/container parts of each line."""
    return lg.parse_container_lines(log_dedup(spark, folder))


def log_error_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Lines and stderr lines per container and UTC hour."""
    # Copies of a line are equal, so they can go after the parse, as narrow rows.
    lines = lg.parse_container_lines(container_lines(spark, folder)).where(F.col("ts").isNotNull())
    parsed = lines.select("path", "line_no", "ts", "stream", "container_name").distinct()
    return parsed.groupBy(
        F.coalesce("container_name", F.lit("")).alias("container_name"), utc_hour(F.col("ts")).alias("hour_start")
    ).agg(F.count("*").alias("lines"), F.count(F.when(F.col("stream") == "stderr", 1)).alias("stderr_lines"))


def log_exception_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Each exception line with the count of frame lines right after it."""
    return lg.exception_groups(materialize(container_log_parse(spark, folder)))


def log_template_mining(spark: SparkSession, folder: str) -> DataFrame:
    """Message templates learnt by masking variable tokens, with line counts."""
    return lg.mine_templates(log_dedup(spark, folder))


# DuckDB statements over the tables stating what the jobs above return.
LOG_DEDUP_SQL = """
SELECT path, line_no, min(line) AS line FROM container_logs GROUP BY path, line_no
"""

LOG_SELECT_SQL = """
SELECT path, line_no, min(line) AS line FROM container_logs
WHERE regexp_matches(line, 'checkpoint [0-9]+ completed') GROUP BY path, line_no
"""
