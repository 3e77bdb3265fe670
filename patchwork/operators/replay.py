"""Rejected messages read again after repair of mistakes that producers are known to make.

- An array of exactly one element, an object, stands for that object.
- A direct event that spells its key field `name` means `Name`, where `Name` is absent.
- A change record with an `after` but no `payload` is itself the payload.

Repairs work on the message text or on where a decoder looks, so the usual decoders judge
the repaired message and give the reason it is still rejected for.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patchwork.functions import json_values as jv
from patchwork.operators.cdc import decode_change
from patchwork.operators.decode import decode_direct
from patchwork.session import prepare
from patchwork.sources.topics import DIRECT_TOPIC
from patchwork.spec import CAR


def unwrap_array(value: Column) -> Column:
    """The message without the bracket that opens an array around its only object. What
    follows the object is ignored by the parser."""
    parsed = jv.parse(value)
    first, second = (F.try_variant_get(parsed, f"$[{i}]", "variant") for i in (0, 1))
    alone = (jv.json_type(first) == "object") & second.isNull()
    return F.when(alone, F.regexp_replace(value, r"^[ \t\n\r]*\[", "")).otherwise(value)


def _lacks(missing: str, present: str) -> Column:
    parsed = jv.parse("value")
    return F.coalesce(jv.field(parsed, missing).isNull() & jv.field(parsed, present).isNotNull(), F.lit(False))


def decode_again(rejects: DataFrame) -> DataFrame:
    """Rejected messages (`topic`, `kafka_partition`, `kafka_offset`, `kafka_ts`, `value`) as
    the decoders read them after repair: patch columns, or the `reason` they get now. `value`
    stays as it was."""
    prepare(rejects.sparkSession)
    messages = rejects.withColumn("original", F.col("value")).withColumn("value", unwrap_array(F.col("value")))
    direct, changes = messages.where(F.col("topic") == DIRECT_TOPIC), messages.where(F.col("topic") != DIRECT_TOPIC)
    misspelt, bare = _lacks("Name", "name"), _lacks("payload", "after")
    decoded = (
        decode_direct(direct.where(~misspelt))
        .unionByName(decode_direct(direct.where(misspelt), replace(CAR, event_key="name")))
        .unionByName(decode_change(changes.where(~bare)))
        .unionByName(decode_change(changes.where(bare), payload=()))
    )
    return decoded.drop("value").withColumnRenamed("original", "value")
