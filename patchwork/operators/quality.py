"""How producers send attribute values: presence, JSON type and coercion outcome."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patchwork.functions import json_values as jv
from patchwork.operators.decode import fence
from patchwork.session import prepare
from patchwork.spec import CAR, ProfileSpec


def coercion_audit(messages: DataFrame, spec: ProfileSpec = CAR) -> DataFrame:
    """One row per valid direct message and attribute: presence (absent, null,
    value), JSON type of a value, the long it coerces to, and `zero_fallback`, true
    when the coercion fell back to 0 for a value that is not a number (an array, an
    object, or a string whose trimmed text is not a decimal number)."""
    prepare(messages.sparkSession)
    v = jv.parse(F.col("value"))
    parsed = messages.select("kafka_partition", "kafka_offset", v.alias("_v"))
    parsed = parsed.where(jv.field(F.col("_v"), spec.event_key).isNotNull())
    parsed = parsed.select(
        "kafka_partition", "kafka_offset", *[jv.field(F.col("_v"), a.event_field).alias("_f" + str(i)) for i, a in enumerate(spec.attributes)]
    )
    parsed = fence(parsed.select("*", *[jv.json_type(F.col("_f" + str(i))).alias("_t" + str(i)) for i in range(len(spec.attributes))]))
    entries = []
    for i, a in enumerate(spec.attributes):
        f, t = F.col("_f" + str(i)), F.col("_t" + str(i))
        is_value = t.isNotNull() & (t != "null")
        coerced = F.when(is_value, jv.lenient_long(f, t))
        text = F.trim(jv.scalar_text(f), F.lit(jv.NUMBER_PADDING))
        not_number = t.isin("array", "object") | ((t == "string") & ~jv.is_decimal_text(text))
        entries.append(
            F.struct(
                F.lit(a.label).alias("attribute"),
                jv.presence(t).alias("presence"),
                F.when(is_value, t).alias("json_type"),
                coerced.alias("coerced"),
                F.coalesce((coerced == 0) & not_number, F.lit(False)).alias("zero_fallback"),
            )
        )
    return parsed.select("kafka_partition", "kafka_offset", F.explode(F.array(*entries)).alias("_e")).select(
        "kafka_partition", "kafka_offset", "_e.*"
    )
