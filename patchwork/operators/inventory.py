"""Which fields and types JSON messages carry, at any depth.

A path names where a value stands: `$` is the message, `.name` a field of an object and `[]`
the elements of an array, as in `$.payload.after.name` or `$.Cylinders[]`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patchwork.functions import json_values as jv
from patchwork.functions.tasks import named_shapes
from patchwork.session import prepare


def field_inventory(messages: DataFrame) -> DataFrame:
    """Per topic, path and type: how many messages carry it, and the first and last of their
    times. Each message counts once however often it was delivered; nulls and malformed JSON
    do not count.

    A message travels with the digest of its whole set of paths and types, its shape. The
    shapes themselves go beside the messages, in rows of their own, and are listed one by one
    after the messages of each are counted."""
    prepare(messages.sparkSession)
    message = F.when(jv.parse("value").isNotNull(), F.col("value")).alias("message")
    ids = messages.select("topic", "kafka_partition", "kafka_offset", "kafka_ts", message)
    columns = "topic string, kafka_partition int, kafka_offset long, kafka_ts timestamp, digest binary, shape array<struct<path:string, json_type:string>>"
    counted = ids.mapInArrow(named_shapes, columns).distinct().groupBy("topic", "digest").agg(
        F.count_if(F.col("shape").isNull()).alias("messages"), F.min("kafka_ts").alias("first_ts"), F.max("kafka_ts").alias("last_ts"),
        F.max("shape").alias("shape"),
    )
    listed = counted.select("topic", F.explode("shape").alias("at"), "messages", "first_ts", "last_ts")
    return listed.groupBy("topic", F.col("at.path").alias("path"), F.col("at.json_type").alias("json_type")).agg(
        F.sum("messages").alias("messages"), F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts")
    )
