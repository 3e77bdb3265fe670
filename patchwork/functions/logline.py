"""Container log lines: JSON fields, timestamps and container tags."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from patchwork.functions import json_values as jv

_LINE = "struct<log variant, stream variant, attrs variant, time variant>"


def json_fields(line: Column) -> Column:
    """The line as a struct of `log`, `stream`, `attrs_tag` and `time` (each null when
    absent or not a string) plus `json_error`, true when the line is not a JSON object.
    Nested names are joined with an underscore."""
    obj = F.try_variant_get(jv.parse(line), "$", _LINE)

    def text(v: Column) -> Column:
        return F.when(jv.json_type(v) == "string", jv.scalar_text(v))

    tag = F.try_variant_get(obj["attrs"], "$.tag", "variant")
    return F.struct(
        text(obj["log"]).alias("log"),
        text(obj["stream"]).alias("stream"),
        text(tag).alias("attrs_tag"),
        text(obj["time"]).alias("time"),
        obj.isNull().alias("json_error"),
    )


# RFC 3339 date-time: date, T, time with an optional fraction, then Z or an offset.
RFC3339 = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[Tt][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?([Zz]|[+-][0-9]{2}:[0-9]{2})$"


def rfc3339_micros(text: Column) -> Column:
    """RFC 3339 text (any fraction, Z or an offset) as a timestamp truncated to
    microseconds; null when missing or not RFC 3339."""
    # Cut the fraction to six digits, keeping the offset, before parsing.
    trimmed = F.upper(F.regexp_replace(text, r"^(.*[Tt][0-9:]+\.[0-9]{6})[0-9]*", "$1"))
    return F.when(text.rlike(RFC3339), F.try_to_timestamp(trimmed))


def tag_parts(tag: Column) -> Column:
    """Split a container tag into image name, container name, image id and container
    id. `image|name|imageid|id` fills all four; `name/id` fills the container parts."""
    bars = F.split(tag, r"\|", -1)
    slash = F.split(tag, "/", -1)
    four = F.size(bars) == 4
    two = (F.size(bars) == 1) & (F.size(slash) == 2)
    return F.struct(
        F.when(four, bars[0]).alias("image_name"),
        F.when(four, bars[1]).when(two, slash[0]).alias("container_name"),
        F.when(four, bars[2]).alias("image_id"),
        F.when(four, bars[3]).when(two, slash[1]).alias("container_id"),
    )


def labels(**fixed: str) -> Column:
    """A label map with constant values, such as job=varlogs."""
    items = []
    for key, value in fixed.items():
        items += [F.lit(key), F.lit(value)]
    return F.create_map(*items)
