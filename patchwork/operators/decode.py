"""Decoding of direct events into patches, with a reason for every rejected message.

A direct event is a JSON object whose field `Name` is the profile key and whose other
fields carry attribute values. A patch is the key plus one nullable column per
attribute, where null means "leave unchanged".
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patchwork.functions import json_values as jv
from patchwork.session import prepare
from patchwork.spec import CAR, ProfileSpec

NULL_MESSAGE = "null_message"
MALFORMED_JSON = "malformed_json"
MISSING_KEY = "missing_key"


def fence(frame: DataFrame) -> DataFrame:
    """Compute every column of `frame` once.

    Without it the optimizer may copy an expensive expression (a JSON parse, say)
    into every filter pushed below the projection that defines it. A one-element
    explode is a barrier those copies do not cross.
    """
    return frame.select(F.explode(F.array(F.struct(*frame.columns))).alias("_row")).select("_row.*")


def coerce(attribute_kind: str, v: Column, kind: Column, number: Column | None = None) -> Column:
    """The value of one attribute for its type, null when absent or JSON null. `number` is
    the text of a numeric value."""
    if attribute_kind == "long":
        value = jv.lenient_long(v, kind)
    elif attribute_kind == "double":
        value = jv.lenient_double(v, kind)
    else:
        value = jv.lenient_text(v, kind, number)
    return jv.null_if_json_null(value, kind)


def decode_direct(messages: DataFrame, spec: ProfileSpec = CAR) -> DataFrame:
    """Add the key, one column per attribute and `reason` to each message.

    `reason` is null for a valid patch, else `null_message`, `malformed_json`, or
    `missing_key` (not an object, or no field named exactly as the key). Rejected rows
    have null key and attributes. The message columns are kept.
    """
    prepare(messages.sparkSession)
    parsed = messages.withColumn("_v", jv.parse("value"))
    key_v = jv.field(F.col("_v"), spec.event_key)
    parsed = parsed.withColumn("_key", key_v)
    for a in spec.attributes:
        parsed = parsed.withColumn("_f_" + a.column, jv.field(F.col("_v"), a.event_field))
    # Each field's JSON type is computed once here and reused by every branch below.
    parsed = parsed.select(
        "*",
        jv.json_type(F.col("_key")).alias("_t_key"),
        *[jv.json_type(F.col("_f_" + a.column)).alias("_t_" + a.column) for a in spec.attributes],
    )
    reason = (
        F.when(F.col("value").isNull(), NULL_MESSAGE)
        .when(F.col("_v").isNull(), MALFORMED_JSON)
        .when(F.col("_key").isNull(), MISSING_KEY)
    )
    valid = reason.isNull()
    out = [F.col(c) for c in messages.columns]
    out.append(F.when(valid, jv.lenient_text(F.col("_key"), F.col("_t_key"), jv.number_text(F.col("value"), spec.event_key))).alias(spec.key))
    for a in spec.attributes:
        fv, kind = F.col("_f_" + a.column), F.col("_t_" + a.column)
        out.append(F.when(valid, coerce(a.kind, fv, kind, jv.number_text(F.col("value"), a.event_field))).cast(a.spark_type).alias(a.column))
    out.append(reason.alias("reason"))
    return fence(parsed.select(*out))


def valid_patches(decoded: DataFrame) -> DataFrame:
    return decoded.where(F.col("reason").isNull())


def rejects(decoded: DataFrame) -> DataFrame:
    return decoded.where(F.col("reason").isNotNull())
