"""Ordered views of the patch feed: what each patch really changed, attribute
histories as runs, and the name lineage and rename components of upstream rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patchwork.functions import json_values as jv
from patchwork.operators import profiles as prof
from patchwork.operators.cdc import with_envelope
from patchwork.operators.decode import fence
from patchwork.operators.graph import connected_components
from patchwork.operators.ordered import in_chunks, last_non_null_before, run_numbers
from patchwork.plans.profiles import all_patches, stored_profiles
from patchwork.session import materialize
from patchwork.sources.topics import change_messages
from patchwork.spec import CAR

# Seed rows of the stored table sit in a chunk before every patch.
SEED_CHUNK = -(2**62)


def true_change_notifications(spark: SparkSession, folder: str) -> DataFrame:
    """Per patch, the labels of attributes whose value it really changes against the
    profile as it stood just before (starting from the stored table)."""
    patches = in_chunks(prof.with_order(all_patches(spark, folder)), ["name"], "_ord")
    seed = stored_profiles(spark, folder).select(
        F.lit(None).cast("string").alias("topic"), F.lit(None).cast("int").alias("kafka_partition"),
        F.lit(None).cast("bigint").alias("kafka_offset"), F.lit(None).cast("timestamp").alias("ts"),
        "name", *CAR.columns, prof.stored_order().alias("_ord"), F.lit(SEED_CHUNK).cast("bigint").alias("_chunk"),
    )
    rows = patches.unionByName(seed)
    scanned = last_non_null_before(rows, ["name"], "_ord", "_chunk", CAR.columns).where(F.col("topic").isNotNull())
    labels = []
    for a in CAR.in_label_order():
        differs = F.col(a.column).isNotNull() & (
            F.col(a.column + "_before").isNull() | (F.col(a.column) != F.col(a.column + "_before"))
        )
        labels.append(F.when(differs, F.lit(a.label)))
    return scanned.select(
        "topic", "kafka_partition", "kafka_offset", "name", F.array_compact(F.array(*labels)).alias("changed")
    )


def profile_attribute_history(spark: SparkSession, folder: str) -> DataFrame:
    """Per name and attribute, runs of equal consecutive non-null values with the
    time each run started, the time the next one started, and its patch count."""
    patches = prof.with_order(all_patches(spark, folder))
    entries = F.array(*[F.struct(F.lit(a.column).alias("attribute"), F.col(a.column).alias("value")) for a in CAR.attributes])
    per_attr = patches.select("name", "ts", "_ord", F.explode(entries).alias("_e")).select(
        "name", "_e.attribute", "_e.value", "ts", "_ord"
    ).where(F.col("value").isNotNull())
    rows = in_chunks(per_attr, ["name", "attribute"], "_ord")
    numbered = run_numbers(rows, ["name", "attribute"], "_ord", "_chunk", "value")
    runs_input = materialize(numbered)
    runs = runs_input.groupBy("name", "attribute", F.col("run_no").cast("int").alias("run_no")).agg(
        F.first("value").alias("value"), F.min("ts").alias("valid_from"), F.count("*").alias("patches")
    )
    nxt = runs.select("name", "attribute", (F.col("run_no") - 1).alias("run_no"), F.col("valid_from").alias("valid_to"))
    return runs.join(nxt, ["name", "attribute", "run_no"], "left").select(
        "name", "attribute", "run_no", "value", "valid_from", "valid_to", "patches"
    )


def _car_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Valid car change records, each once, with ids and names of both images."""
    env = with_envelope(change_messages(spark, folder))
    p = F.col("_p")
    before, after = p["before"], p["after"]
    valid = (
        F.col("value").isNotNull() & p.isNotNull() & before.isNotNull() & after.isNotNull()
        & ~F.is_variant_null(after) & jv.field(after, "name").isNotNull()
    )
    a_name, b_name = jv.field(after, "name"), jv.field(before, "name")
    rows = env.where(valid).select(
        "topic", "kafka_partition", "kafka_offset", F.col("kafka_ts").alias("ts"),
        jv.json_integer(jv.field(after, "id")).alias("upstream_id"),
        jv.lenient_text(a_name, jv.json_type(a_name), jv.number_text(F.col("value"), "payload", "after", "name")).alias("after_name"),
        F.when(jv.json_type(b_name) == "string", jv.scalar_text(b_name)).alias("before_str"),
        F.when(jv.json_type(a_name) == "string", jv.scalar_text(a_name)).alias("after_str"),
    )
    return fence(rows).distinct()


def cdc_rename_lineage(spark: SparkSession, folder: str) -> DataFrame:
    """Per upstream car id whose name changed: the names it carried, in order, with
    consecutive repeats collapsed."""
    changes = prof.with_order(_car_changes(spark, folder).where(F.col("upstream_id").isNotNull()))
    rows = in_chunks(changes, ["upstream_id"], "_ord")
    prev = last_non_null_before(rows, ["upstream_id"], "_ord", "_chunk", ["after_name"])
    heads = prev.where(F.col("after_name_before").isNull() | (F.col("after_name_before") != F.col("after_name")))
    seq = heads.groupBy("upstream_id").agg(F.sort_array(F.collect_list(F.struct("_ord", "after_name"))).alias("_s"))
    return seq.select(
        "upstream_id", F.transform("_s", lambda e: e["after_name"]).alias("names"),
        (F.size("_s") - 1).cast("bigint").alias("renames"),
    ).where(F.col("renames") >= 1)


def rename_components(spark: SparkSession, folder: str) -> DataFrame:
    """Names linked by upstream renames, grouped into connected components."""
    changes = _car_changes(spark, folder)
    edges = changes.where(
        F.col("before_str").isNotNull() & F.col("after_str").isNotNull() & (F.col("before_str") != F.col("after_str"))
    ).select(F.col("before_str").alias("src"), F.col("after_str").alias("dst"))
    comps = connected_components(edges)
    sizes = comps.groupBy("component").agg(F.count("*").alias("size"))
    return comps.join(sizes, "component").select(F.col("node").alias("name"), "component", "size")
