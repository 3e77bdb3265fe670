"""Column expressions that read JSON values held as VARIANT.

A JSON field is in one of three states: absent (SQL null from `try_variant_get`),
explicit JSON null, or a value. The coercions below follow the lenient rules of the
service the profiles come from: numbers sent as text are read, booleans count as 1/0,
and anything else falls back to 0 instead of failing the message.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters removed from both ends of a numeric string before it is read.
NUMBER_PADDING = " \t\n\r\f\v"

# A decimal number as text: optional sign, digits with an optional fraction, and an
# optional exponent.
DECIMAL_TEXT = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"

# Wide enough for every 64-bit integer, with room for a fraction.
_WIDE_DECIMAL = "decimal(38,18)"


def parse(text: Column | str) -> Column:
    """JSON text to VARIANT; null for text that is not JSON. Text after the first
    complete JSON value is ignored."""
    return F.try_parse_json(text)


def field(v: Column, name: str) -> Column:
    """The field `name` of a JSON object as VARIANT; SQL null when absent or when `v`
    is not an object."""
    return F.try_variant_get(v, "$." + name, "variant")


def json_type(v: Column) -> Column:
    """`null`, `string`, `number`, `boolean`, `object` or `array`; SQL null when absent."""
    t = F.schema_of_variant(v)
    return (
        F.when(v.isNull(), F.lit(None).cast("string"))
        .when(F.is_variant_null(v), "null")
        .when(t == "STRING", "string")
        .when(t == "BOOLEAN", "boolean")
        .when(t.startswith("OBJECT"), "object")
        .when(t.startswith("ARRAY"), "array")
        .otherwise("number")
    )


def presence(kind: Column) -> Column:
    """`absent`, `null` or `value`, from a `json_type` column."""
    return F.when(kind.isNull(), "absent").when(kind == "null", "null").otherwise("value")


def scalar_text(v: Column) -> Column:
    """A string as is; a number or boolean as its JSON text."""
    return F.try_variant_get(v, "$", "string")


def _trimmed(v: Column) -> Column:
    return F.trim(scalar_text(v), F.lit(NUMBER_PADDING))


def is_decimal_text(s: Column) -> Column:
    return F.coalesce(s.rlike(DECIMAL_TEXT), F.lit(False))


def text_to_long(s: Column) -> Column:
    """Decimal text (exponent allowed) truncated toward zero; null when it is not a
    number or does not fit in 64 bits."""
    # A longer fraction would be rounded to 18 digits, perhaps up to the next integer.
    cut = F.regexp_replace(s, r"^([+-]?[0-9]*[.][0-9]{18})[0-9]+$", "$1")
    wide = F.when(is_decimal_text(s), cut.try_cast(_WIDE_DECIMAL))
    return wide.try_cast("bigint")


def lenient_long(v: Column, kind: Column) -> Column:
    """Coerce a JSON value to a long.

    Integers pass; fractions truncate toward zero; numeric strings are trimmed and
    read (exponent allowed) and truncated; `true` is 1. JSON null, `false`, other
    strings, arrays, objects and numbers beyond 64 bits give 0. Absent gives null.
    """
    return (
        F.when(kind.isNull(), F.lit(None).cast("bigint"))
        .when((kind == "number") & _is_long(v), F.try_variant_get(v, "$", "bigint"))
        .when(kind.isin("number", "string"), F.coalesce(text_to_long(_trimmed(v)), F.lit(0).cast("bigint")))
        .when(kind == "boolean", F.when(F.try_variant_get(v, "$", "boolean"), 1).otherwise(0).cast("bigint"))
        .otherwise(F.lit(0).cast("bigint"))
    )


def json_integer(v: Column) -> Column:
    """A JSON integer as a long; null for anything else."""
    t = F.schema_of_variant(v)
    integral = t.rlike(r"^(TINYINT|SMALLINT|INT|BIGINT|DECIMAL\([0-9]+,0\))$")
    return F.when(integral, F.try_variant_get(v, "$", "bigint"))


def _is_long(v: Column) -> Column:
    """Whether a JSON value is an integer of at most 64 bits, which needs no detour over
    text or decimals."""
    return F.schema_of_variant(v) == "BIGINT"


def lenient_double(v: Column, kind: Column) -> Column:
    """Coerce a JSON value to a double: a number as is; a numeric string trimmed and
    read; `true` 1; `false`, other strings, arrays, objects and JSON null 0. Absent
    gives null."""
    s = _trimmed(v)
    return (
        F.when(kind.isNull(), F.lit(None).cast("double"))
        .when(kind == "number", F.try_variant_get(v, "$", "double"))
        .when(kind == "string", F.coalesce(F.when(is_decimal_text(s), s.try_cast("double")), F.lit(0.0)))
        .when(kind == "boolean", F.when(F.try_variant_get(v, "$", "boolean"), 1.0).otherwise(0.0))
        .otherwise(F.lit(0.0))
    )


def number_text(message: Column, *path: str) -> Column:
    """Text of the number at `path` in a JSON message. VARIANT drops trailing zeros, so that
    1.0 and 1 would become the same name."""
    schema = f"`{path[-1]}` string"
    for name in reversed(path[:-1]):
        schema = f"`{name}` struct<{schema.replace('` ', '`: ', 1)}>"
    out = F.from_json(message, schema)
    for name in path:
        out = out[name]
    return out


def lenient_text(v: Column, kind: Column, number: Column | None = None) -> Column:
    """Coerce a JSON value to text: a string unchanged, a number or boolean its JSON
    text, an object or array the empty string, JSON null the text `null`. Absent gives
    null. `number` is the text to use for numbers."""
    return (
        F.when(kind.isNull(), F.lit(None).cast("string"))
        .when(kind == "null", F.lit("null"))
        .when(kind.isin("object", "array"), F.lit(""))
        .when(kind == "number", scalar_text(v) if number is None else F.coalesce(number, scalar_text(v)))
        .otherwise(scalar_text(v))
    )


def null_if_json_null(value: Column, kind: Column) -> Column:
    """Absent and JSON null both become SQL null."""
    return F.when(kind.isNull() | (kind == "null"), None).otherwise(value)


def json_values_differ(a: Column, a_kind: Column, b: Column, b_kind: Column) -> Column:
    """True when two present JSON values differ. Numbers compare by value, so 1
    equals 1.0; other values compare by their canonical JSON text."""
    a_num = F.try_variant_get(a, "$", _WIDE_DECIMAL)
    b_num = F.try_variant_get(b, "$", _WIDE_DECIMAL)
    a_dbl = F.try_variant_get(a, "$", "double")
    b_dbl = F.try_variant_get(b, "$", "double")
    both_numbers = (a_kind == "number") & (b_kind == "number")
    numbers_differ = F.when(
        a_num.isNotNull() & b_num.isNotNull(), a_num != b_num
    ).otherwise(a_dbl != b_dbl)
    longs_differ = F.try_variant_get(a, "$", "bigint") != F.try_variant_get(b, "$", "bigint")
    return F.when(both_numbers & _is_long(a) & _is_long(b), longs_differ).when(both_numbers, numbers_differ).otherwise(F.to_json(a) != F.to_json(b))
