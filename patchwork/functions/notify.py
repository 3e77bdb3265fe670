"""Change notifications: which attributes a patch sets, rendered as a JSON message."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from patchwork.spec import CAR, ProfileSpec


def changed_fields(spec: ProfileSpec = CAR) -> Column:
    """Labels of the patch's non-null attributes, in the spec's label order. A patch
    with no attribute set gives an empty list."""
    labels = [F.when(F.col(a.column).isNotNull(), F.lit(a.label)) for a in spec.in_label_order()]
    return F.array_compact(F.array(*labels))


def notification_json(key: Column, fields: Column) -> Column:
    """`{"name2": key, "nonNullFields": [...]}` as JSON text."""
    return F.to_json(
        F.struct(key.alias("name2"), fields.alias("nonNullFields")), {"ignoreNullFields": "false"}
    )
