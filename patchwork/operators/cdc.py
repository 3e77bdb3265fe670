"""Change records: routing by source table, unwrapping envelopes and diffing row images.

A change envelope carries the row before and after the change at `payload.before` and
`payload.after`. Its patch holds, for each attribute present in both images whose
value changed, the new value; the key is the after-image's name. Because both images
travel in one message, no state is needed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patchwork.functions import json_values as jv
from patchwork.operators.decode import MALFORMED_JSON, MISSING_KEY, NULL_MESSAGE, fence
from patchwork.operators.ordered import in_chunks, last_non_null_before, next_values_after, running_sum
from patchwork.session import prepare
from patchwork.spec import CAR, ProfileSpec

MISSING_PAYLOAD = "missing_payload"
MISSING_BEFORE = "missing_before"
NO_AFTER_IMAGE = "no_after_image"

_PAYLOAD = "struct<op variant, before variant, after variant, source variant>"


def with_envelope(messages: DataFrame, payload: tuple[str, ...] = ("payload",)) -> DataFrame:
    """Add `_v` (the parsed message) and `_p`, the payload as a struct of VARIANT
    fields `op`, `before`, `after` and `source`. `_p` is null unless the message is an
    object whose `payload` is an object; a field is SQL null when absent and a VARIANT
    null when it is JSON null. `payload` is the path to it, empty where messages are
    payloads themselves."""
    prepare(messages.sparkSession)
    return messages.withColumn("_v", jv.parse("value")).withColumn(
        "_p", F.try_variant_get(F.col("_v"), ".".join(["$", *payload]), _PAYLOAD)
    )


def image_kind(image: Column) -> Column:
    """`absent`, `null`, `object` or `other` for a row image."""
    t = jv.json_type(image)
    return (
        F.when(image.isNull(), "absent")
        .when(t == "null", "null")
        .when(t == "object", "object")
        .otherwise("other")
    )


def change_reason(value: Column, parsed: Column, payload: Column, key_field: str = "name") -> Column:
    """The first failing check of a change record, or null for a usable one."""
    after = payload["after"]
    return (
        F.when(value.isNull(), NULL_MESSAGE)
        .when(parsed.isNull(), MALFORMED_JSON)
        .when(payload.isNull(), MISSING_PAYLOAD)
        .when(payload["before"].isNull(), MISSING_BEFORE)
        .when(after.isNull() | F.is_variant_null(after), NO_AFTER_IMAGE)
        .when(jv.field(after, key_field).isNull(), MISSING_KEY)
    )


def _long_change(before: Column, b_kind: Column, after: Column, a_kind: Column) -> Column:
    """The after value, coerced, when the field is present in both images and differs;
    a JSON null after-value gives 0."""
    changed = before.isNotNull() & after.isNotNull() & jv.json_values_differ(before, b_kind, after, a_kind)
    return F.when(changed, jv.lenient_long(after, a_kind))


def _inserted_value(after: Column, kind: Column) -> Column:
    """The after value of an inserted row, coerced; null when absent or JSON null."""
    return jv.null_if_json_null(jv.lenient_long(after, kind), kind)


def decode_change(messages: DataFrame, spec: ProfileSpec = CAR, keep_inserts: bool = False, follow_rows: bool = False,
                  payload: tuple[str, ...] = ("payload",)) -> DataFrame:
    """Add the key, one column per attribute and `reason` to each change record.

    With `keep_inserts`, a record whose before-image is JSON null (an insert or a
    snapshot) patches each attribute with its after value instead of nothing. With
    `follow_rows`, a record that changes the name does so too, and `removed` is the name
    that a record takes away: the old one of a renamed row, or that of a deleted row, which
    is then no reject. `payload` is the path to the payload.
    The message columns are kept; rejected rows have null key and attributes.
    """
    env = with_envelope(messages, payload)
    p = F.col("_p")
    reason = change_reason(F.col("value"), F.col("_v"), p, spec.cdc_key)
    old, new = jv.field(p["before"], spec.cdc_key), jv.field(p["after"], spec.cdc_key)
    had_name = jv.json_type(old) == "string"
    deleted = had_name & F.is_variant_null(p["after"])
    env = env.withColumn("reason", reason)
    renamed = F.coalesce(had_name & (jv.json_type(new) == "string") & (jv.scalar_text(old) != jv.scalar_text(new)), F.lit(False))
    valid = F.col("reason").isNull()
    before, after = p["before"], p["after"]
    # Each field and its JSON type is read once here and reused by every branch below.
    fields = {"_key": new}
    for a in spec.attributes:
        fields |= {f"_b_{a.column}": jv.field(before, a.cdc_field), f"_n_{a.column}": jv.field(after, a.cdc_field)}
    env = env.select("*", *[v.alias(c) for c, v in fields.items()])
    env = env.select("*", *[jv.json_type(F.col(c)).alias(f"_t{c}") for c in fields])
    out = [F.col(c) for c in messages.columns]
    number = jv.number_text(F.col("value"), *payload, "after", spec.cdc_key)
    out.append(F.when(valid, jv.lenient_text(F.col("_key"), F.col("_t_key"), number)).alias(spec.key))
    for a in spec.attributes:
        if a.kind != "long":
            raise ValueError(f"change records diff long attributes only, not {a.column}")
        b, b_kind, n, n_kind = (F.col(f"{c}_{a.column}") for c in ("_b", "_t_b", "_n", "_t_n"))
        value = _long_change(b, b_kind, n, n_kind)
        if keep_inserts or follow_rows:
            whole = F.is_variant_null(before) | renamed if follow_rows else F.is_variant_null(before)
            value = F.when(whole, _inserted_value(n, n_kind)).otherwise(value)
        out.append(F.when(valid, value).cast("bigint").alias(a.column))
    if not follow_rows:
        return fence(env.select(*out, "reason"))
    ends = F.coalesce((F.col("reason") == NO_AFTER_IMAGE) & deleted, F.lit(False))
    removed = F.when(ends | (valid & renamed), jv.scalar_text(old))
    return fence(env.select(*out, F.when(~ends, F.col("reason")).alias("reason"), removed.alias("removed")))


def unwrap(messages: DataFrame) -> DataFrame:
    """One row per record that is an object holding an object payload: the operation
    and the kind and JSON text of both row images."""
    env = with_envelope(messages).where(F.col("_p").isNotNull())
    p = F.col("_p")
    op = p["op"]
    op_text = F.when(op.isNotNull() & ~F.is_variant_null(op), jv.lenient_text(op, jv.json_type(op)))
    cols = [F.col(c) for c in messages.columns if c != "value"]
    cols += [
        op_text.alias("op"),
        image_kind(p["before"]).alias("before_kind"),
        image_kind(p["after"]).alias("after_kind"),
    ]
    env = fence(env.select(*cols, p["before"].alias("_b"), p["after"].alias("_a")))
    return env.select(
        *[F.col(c) for c in env.columns if c not in ("_b", "_a")],
        F.when(F.col("before_kind") == "object", F.to_json("_b")).alias("before_json"),
        F.when(F.col("after_kind") == "object", F.to_json("_a")).alias("after_json"),
    )


def source_table(messages: DataFrame) -> DataFrame:
    """Add `source_table`, the envelope's `payload.source` schema and table joined by a
    dot, when both are strings; null otherwise."""
    env = with_envelope(messages)
    src = F.col("_p")["source"]
    schema, table = jv.field(src, "schema"), jv.field(src, "table")
    is_text = (jv.json_type(schema) == "string") & (jv.json_type(table) == "string")
    dotted = F.when(is_text, F.concat_ws(".", jv.scalar_text(schema), jv.scalar_text(table)))
    return env.select(*messages.columns, dotted.alias("source_table"))


def route_tables(messages: DataFrame, tables) -> DataFrame:
    """Keep records whose source `schema.table` is listed (exact, case-sensitive)."""
    return source_table(messages).where(F.col("source_table").isin(list(tables)))


def row_states(messages: DataFrame, attributes=("horsepower", "cylinders", "weight")) -> DataFrame:
    """What each change record makes of its upstream row: `upstream_id`, `deleted`, `name`,
    the attributes, the record's offset and partition, and `ts_ms`, when it was made upstream.

    An after-image sets the whole row; a before-image with a JSON null after it deletes
    the row. Other records, and images without an integer id, give nothing. Values of
    another type than expected are null."""
    env = with_envelope(messages)
    before, after = F.col("_p")["before"], F.col("_p")["after"]
    deleted = (image_kind(after) == "null") & (image_kind(before) == "object")
    image = F.when(image_kind(after) == "object", after).when(deleted, before)
    name = jv.field(F.col("_image"), "name")
    made = jv.field(F.col("_p")["source"], "ts_ms").alias("_made")
    rows = fence(env.select("kafka_offset", "kafka_partition", deleted.alias("deleted"), image.alias("_image"), made))
    states = rows.select(
        jv.json_integer(jv.field(F.col("_image"), "id")).alias("upstream_id"), "deleted",
        F.when(jv.json_type(name) == "string", jv.scalar_text(name)).alias("name"),
        *[jv.json_integer(jv.field(F.col("_image"), a)).alias(a) for a in attributes], "kafka_offset", "kafka_partition",
        jv.json_integer(F.col("_made")).alias("ts_ms"),
    )
    return fence(states).where(F.col("upstream_id").isNotNull())


def latest_states(states: DataFrame) -> DataFrame:
    """The state of each upstream row after its last record by offset, then partition."""
    last = F.max_by(F.struct(*states.columns), F.struct("kafka_offset", "kafka_partition")).alias("_last")
    return states.groupBy("upstream_id").agg(last).select("_last.*")


def live_rows(states: DataFrame) -> DataFrame:
    """The upstream table that the given states add up to: deleted rows are gone."""
    return latest_states(states).where(~F.col("deleted")).drop("deleted", "kafka_offset", "kafka_partition", "ts_ms")


def row_versions(states: DataFrame, attributes=("name", "horsepower", "cylinders", "weight")) -> DataFrame:
    """Every version of each upstream row, numbered from 1, with the times it held and whether
    it is `current`, was `replaced` or `deleted`. Records that change nothing open no version;
    a row that returns after a delete does. A row with any number of records is cut into
    ranges that are scanned on their own."""
    key, last = ["upstream_id"], F.struct("deleted", *attributes)
    rows = states.distinct().select(*key, F.struct("kafka_offset", "kafka_partition").alias("place"), last.alias("row"), "ts_ms")
    rows = last_non_null_before(in_chunks(rows, key, "place"), key, "place", "_chunk", ["row"])
    gone, was_gone = F.col("row.deleted"), F.coalesce("row_before.deleted", F.lit(True))
    opens = ~gone & (was_gone | ~F.col("row").eqNullSafe(F.col("row_before")))
    turns = rows.where(opens | (gone & ~was_gone)).drop("row_before").withColumn("opens", (~gone).cast("int"))
    turns = running_sum(turns, key, "place", "_chunk", "opens", "version").withColumn("turn", F.struct("ts_ms", "opens"))
    turns = next_values_after(turns, key, "place", "_chunk", ["turn"])
    state = F.when(F.col("turn_next").isNull(), "current").when(F.col("turn_next.opens") == 1, "replaced").otherwise("deleted")
    return turns.where("opens = 1").select(
        *key, "version", *[F.col(f"row.{a}").alias(a) for a in attributes], F.col("ts_ms").alias("valid_from_ms"),
        F.col("turn_next.ts_ms").alias("valid_to_ms"), state.alias("state"),
    )
