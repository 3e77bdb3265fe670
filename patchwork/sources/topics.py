"""Message sources: topics read as DataFrames of (topic, partition, offset, ts, value).

Offline, a topic is a Parquet table holding one row per message read; live, it is a
Kafka subscription. Both give the same columns, so every decoder works on either.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DIRECT_TOPIC = "car.create"
CARS_CHANGE_TOPIC = "postgres.public.cars"
STUDENT_CHANGE_TOPIC = "postgres.public.student"
NOTIFICATION_TOPIC = "car.update"

# When two patches carry the same timestamp, the direct topic's patch comes first.
PATCH_TOPIC_ORDER = (DIRECT_TOPIC, CARS_CHANGE_TOPIC)

MESSAGE_ID = ("topic", "kafka_partition", "kafka_offset")

# Files per micro-batch when a stream starts on a backlog: an availableNow run over a
# large folder is then split into bounded batches instead of one batch of everything.
DEFAULT_FILES_PER_TRIGGER = 1000
MESSAGE_COLUMNS = ("topic", "kafka_partition", "kafka_offset", "kafka_ts", "value")


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def spread(frame: DataFrame) -> DataFrame:
    """Give CPU-heavy row work (JSON decoding) at least one task per core.

    A table stored in fewer splits than the session has cores (one large row group,
    say) would otherwise be decoded by a single task. Only then are rows dealt out
    round-robin; a scan of many files already has enough splits and is left alone.
    """
    cores = frame.sparkSession.sparkContext.defaultParallelism
    try:
        splits = frame.rdd.getNumPartitions()
    except Exception:
        return frame
    return frame.repartition(cores) if splits < cores else frame


def read_messages(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A message or log table, spread for decoding."""
    return spread(read_table(spark, folder, name))


def stream_table(spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A Parquet table read as a stream of new files, with the schema of its footer.

    The table may be a folder of part files or a single file; a single file is
    watched through its folder with a name filter, since file streams list folders.
    """
    path = table_path(folder, name)
    batch = spark.read.parquet(path)
    files = batch.inputFiles()
    single_file = len(files) == 1 and files[0].rstrip("/").endswith("/" + name + ".parquet")
    reader = spark.readStream.schema(batch.schema).option(
        "maxFilesPerTrigger", max_files_per_trigger or DEFAULT_FILES_PER_TRIGGER
    )
    if single_file:
        # One file is one split per micro-batch; deal its rows out over the cores
        # so that decoding is not left to a single task.
        stream = reader.option("pathGlobFilter", name + ".parquet").parquet(folder)
        return stream.repartition(spark.sparkContext.defaultParallelism)
    return reader.parquet(path)


def _direct(frame: DataFrame) -> DataFrame:
    return frame.select(F.lit(DIRECT_TOPIC).alias("topic"), "kafka_partition", "kafka_offset", "kafka_ts", "value")


def _change(frame: DataFrame, topics) -> DataFrame:
    frame = frame.select(*MESSAGE_COLUMNS)
    if topics is not None:
        frame = frame.where(F.col("topic").isin(list(topics)))
    return frame


def direct_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Messages of topic car.create, one row per message read (copies included)."""
    return _direct(read_messages(spark, folder, "car_events"))


def change_messages(spark: SparkSession, folder: str, topics=(CARS_CHANGE_TOPIC,)) -> DataFrame:
    """Change records of the given topics (all topics for None), copies included."""
    return _change(read_messages(spark, folder, "cdc_messages"), topics)


def direct_message_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    return _direct(stream_table(spark, folder, "car_events", max_files_per_trigger))


def change_message_stream(
    spark: SparkSession, folder: str, topics=(CARS_CHANGE_TOPIC,), max_files_per_trigger: int | None = None
) -> DataFrame:
    return _change(stream_table(spark, folder, "cdc_messages", max_files_per_trigger), topics)


def kafka_message_stream(spark: SparkSession, bootstrap_servers: str, topics: str, **options: str) -> DataFrame:
    """A live subscription from the earliest offset, in the same columns as the tables.

    Needs the Kafka connector on the classpath; `options` pass through as `kafka.*`
    or source options (set `maxOffsetsPerTrigger` to bound batches on a backlog, and
    `minPartitions` to decode with more tasks than the topic has partitions).
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topics)
        .option("startingOffsets", "earliest")
    )
    for key, value in options.items():
        reader = reader.option(key, value)
    return reader.load().select(
        "topic",
        F.col("partition").alias("kafka_partition"),
        F.col("offset").alias("kafka_offset"),
        F.col("timestamp").alias("kafka_ts"),
        F.col("value").cast("string").alias("value"),
    )


def distinct_messages(frame: DataFrame, keys=MESSAGE_ID) -> DataFrame:
    """One row per message identity.

    Redelivered copies of a message are identical rows, and so are the rows decoded
    from them. Deduplicating over all (narrow, decoded) columns therefore keeps one
    row per identity, and runs as a hash aggregate on grouping keys alone, with
    map-side combining; `keys` documents the identity the rows carry.
    """
    missing = [k for k in keys if k not in frame.columns]
    if missing:
        raise ValueError(f"rows lack identity columns {missing}")
    return frame.distinct()
