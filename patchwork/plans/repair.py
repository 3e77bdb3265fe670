"""Repairs of the stored profile table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patchwork.operators import profiles as prof
from patchwork.plans.profiles import all_patches
from patchwork.plans.reports import fold_key
from patchwork.session import materialize, new_run_dir
from patchwork.sources.tables import write_version
from patchwork.sources.topics import read_table
from patchwork.spec import CAR


def profile_key_canonicalization(spark: SparkSession, folder: str, table_dir: str | None = None) -> DataFrame:
    """Merge profiles whose names differ only in case, outer white space or Unicode form.

    The name with the most patches stays, spelled as stored. Each attribute is the last one
    patched under any of the names or else the one stored last. The repaired table becomes
    the next version under `table_dir`/profiles, and the name that each old name went into
    the next one under `table_dir`/moved_keys.
    """
    table_dir = table_dir or new_run_dir(spark, "canonical-profiles")
    patched = prof.with_order(all_patches(spark, folder)).select("name", *CAR.columns, "_ord", F.lit(None).cast("timestamp").alias("written_at"))
    stored = read_table(spark, folder, "car_profiles").select("name", *CAR.columns, F.lit(None).cast(prof.ORDER_TYPE).alias("_ord"), "written_at")

    def last(column, order):
        return F.when(F.col(column).isNotNull(), F.col(order))

    aggregates = [F.count("_ord").alias("patches")]
    for c in CAR.columns:
        aggregates += [
            F.max_by(c, last(c, "_ord")).alias(f"{c}_patched"), F.max(last(c, "_ord")).alias(f"{c}_ord"),
            F.max_by(c, last(c, "written_at")).alias(f"{c}_stored"), F.max(last(c, "written_at")).alias(f"{c}_at"),
        ]
    # One row per name before names are folded: the Python function sees each name once.
    names = materialize(patched.unionByName(stored).groupBy("name").agg(*aggregates).withColumn("folded", fold_key("name")))
    kept = F.min(F.struct((-F.col("patches")).alias("fewest"), "name"))["name"].alias("canonical")
    merged = []
    for c in CAR.columns:
        at = F.when(F.col(f"{c}_at").isNotNull(), F.struct((-F.unix_micros(f"{c}_at")).alias("age"), "name", f"{c}_stored"))
        merged.append(F.coalesce(F.max_by(f"{c}_patched", f"{c}_ord"), F.min(at)[f"{c}_stored"]).alias(c))
    repaired = materialize(names.groupBy("folded").agg(kept, *merged, F.count("*").alias("variants")))
    moved = names.join(repaired, "folded").select("name", "canonical")
    write_version(moved, f"{table_dir}/moved_keys")
    return write_version(repaired.select(F.col("canonical").alias("name"), *CAR.columns, "variants"), f"{table_dir}/profiles")
