"""URL filters as of the time a page was fetched.

A list entry says from when on a domain is blocked, allowed or listed no more. The
entries of a domain become intervals, each valid until the next one. A capture meets the
intervals of its host and of every domain above it that are valid at its fetch time; the
most specific domain decides, and between lists an allowing entry does.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HOST = r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]+)"


def host(url: Column) -> Column:
    """Host of a URL in lower case, without port and final dot; null if it has none."""
    found = F.rtrim(F.lower(F.regexp_extract(url, HOST, 1)), F.lit("."))
    return F.when(found != "", found)


def domains(name: Column) -> Column:
    """A host and all domains above it: a.b.c, b.c, c."""
    labels = F.split(name, "[.]")
    return F.transform(labels, lambda _, i: F.array_join(F.slice(labels, i + 1, F.size(labels)), "."))


def validity(entries: DataFrame) -> DataFrame:
    """Intervals from `list`, `domain`, `action` (`block`, `allow` or `remove`) and
    `listed_at`: `valid_from` inclusive, `valid_to` exclusive, null while still valid.

    Repeated entries count once. Of entries for the same list, domain and time, `remove`
    goes before `allow` before `block`. Rows with a null or another action are left out."""
    rank = F.array_position(F.array(*map(F.lit, ("block", "allow", "remove"))), F.col("action"))
    usable = entries.where(rank > 0).where("domain IS NOT NULL AND listed_at IS NOT NULL")
    changes = usable.groupBy("list", F.lower("domain").alias("domain"), "listed_at").agg(F.max_by("action", rank).alias("action"))
    following = F.lead("listed_at").over(Window.partitionBy("list", "domain").orderBy("listed_at"))
    spans = changes.withColumn("valid_to", following).withColumnRenamed("listed_at", "valid_from")
    return spans.where("action != 'remove'")


def filter_urls(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Distinct captures (`page_id`, `url`, `fetched_at`) with `blocked` and the entry that
    decided: `domain`, `list`, `listed_since`, null where none was valid.

    Captures without a host or fetch time are not blocked. Repeated captures are one."""
    exploded = captures.select(
        "page_id", "url", "fetched_at", F.explode_outer(domains(host(F.col("url")))).alias("name")
    )
    valid = validity(entries)
    active = (F.col("name") == F.col("domain")) & (F.col("valid_from") <= F.col("fetched_at")) & (
        F.col("valid_to").isNull() | (F.col("fetched_at") < F.col("valid_to"))
    )
    strength = F.struct(F.length("domain"), F.col("action") == "allow", "valid_from", "list")
    decided = F.max_by(F.struct("action", "domain", "list", "valid_from"), F.when(F.col("domain").isNotNull(), strength))
    return (
        exploded.join(valid, active, "left").groupBy("page_id", "url", "fetched_at").agg(decided.alias("d"))
        .select(
            "page_id", "url", "fetched_at", F.coalesce(F.col("d.action") == "block", F.lit(False)).alias("blocked"),
            "d.domain", "d.list", F.col("d.valid_from").alias("listed_since"),
        )
    )
