"""Customer API jobs: lookups asked through the API log, saves, and a replay of every
read against the table as it stood when the read arrived."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from patchwork.functions.timeparts import utc_date, utc_hour
from patchwork.operators.ordered import in_chunks, next_values_after
from patchwork.operators.intervals import AXIS_MAX, stab
from patchwork.operators.lookup import apply_saves, lookup_by_values, save_order
from patchwork.session import materialize, new_run_dir
from patchwork.sources.files import read_parquet_or_empty
from patchwork.sources.topics import read_table

BY_NAME = "GET /customer/{customerName}"
LIST = "GET /customer"
SAVE = "POST /customer"
GRAPHQL_LIST = "graphql getAllStudents"
BY_ID = "graphql getStudentById"
READ_ROUTES = (BY_NAME, LIST, GRAPHQL_LIST, BY_ID)
CUSTOMER_COLUMNS = ("customer_id", "customer_name")
MERGED_SAVES_SCHEMA = "customer_id bigint, customer_name string, _ord struct<stage:int, at:timestamp, request_id:bigint>"
MERGED_DAYS_SCHEMA = "saves bigint, day string"
# Stands for the day of a save without a time.
NO_DAY = "none"


def customers(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "customer_table").select(*CUSTOMER_COLUMNS)


def requests(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "api_requests")


def saves(spark: SparkSession, folder: str) -> DataFrame:
    """POST requests with an id, each with its order `_ord` (time, then request id)."""
    return (
        requests(spark, folder)
        .where((F.col("route") == SAVE) & F.col("customer_id").isNotNull())
        .select("request_id", "requested_at", *CUSTOMER_COLUMNS, save_order(F.col("requested_at"), F.col("request_id")).alias("_ord"))
    )


def customer_by_name(spark: SparkSession, folder: str) -> DataFrame:
    """Customers whose name exactly equals a name asked through the by-name route."""
    asked = requests(spark, folder).where(F.col("route") == BY_NAME)
    return lookup_by_values(customers(spark, folder), "customer_name", asked).select(*CUSTOMER_COLUMNS)


def customer_by_id(spark: SparkSession, folder: str) -> DataFrame:
    """Customers whose id was asked through the by-id query."""
    asked = requests(spark, folder).where(F.col("route") == BY_ID)
    return lookup_by_values(customers(spark, folder), "customer_id", asked).select(*CUSTOMER_COLUMNS)


def customer_list_view(spark: SparkSession, folder: str) -> DataFrame:
    """The whole table as the list query shows it: id as text, name unchanged."""
    return customers(spark, folder).select(
        F.col("customer_id").cast("string").alias("customerId"), F.col("customer_name").alias("customerName")
    )


def customer_name_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """Names held by two or more ids."""
    return (
        customers(spark, folder)
        .where(F.col("customer_name").isNotNull())
        .groupBy("customer_name")
        .agg(F.count("*").alias("ids"), F.min("customer_id").alias("min_id"), F.max("customer_id").alias("max_id"))
        .where(F.col("ids") >= 2)
    )


def api_request_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Requests per route and UTC hour."""
    return (
        requests(spark, folder)
        .groupBy("route", utc_hour(F.col("requested_at")).alias("hour_start"))
        .agg(F.count("*").alias("requests"))
    )


def customer_save_requests(spark: SparkSession, folder: str) -> DataFrame:
    """The customer table after every save: whole rows inserted or replaced by id."""
    return apply_saves(customers(spark, folder), saves(spark, folder), "customer_id", ["customer_name"])


def customer_save_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per saved id: how many saves, whether it existed, distinct names sent, and the
    name and time of its last save."""
    existing = customers(spark, folder).select("customer_id", F.lit(True).alias("existed"))
    per_id = saves(spark, folder).groupBy("customer_id").agg(
        F.count("*").alias("saves"),
        F.count_distinct("customer_name").alias("distinct_names"),
        F.max_by(F.struct("customer_name", "requested_at"), "_ord").alias("_last"),
    )
    return per_id.join(existing, "customer_id", "left").select(
        "customer_id",
        "saves",
        F.coalesce("existed", F.lit(False)).alias("existed"),
        "distinct_names",
        F.col("_last.customer_name").alias("final_name"),
        F.col("_last.requested_at").alias("last_saved_at"),
    )


def _versions(table: DataFrame, saved: DataFrame) -> DataFrame:
    """Every name an id carried, with the order it started and the order it ended
    (null while current). Only ids with saves have more than one version. The next
    version of an id is found per range of rows with a carry between ranges, so
    an id saved very often is still spread over many tasks."""
    saved_ids = saved.select("customer_id").distinct()
    initial = table.join(saved_ids, "customer_id", "left_semi").select(
        *CUSTOMER_COLUMNS, F.lit(None).cast("timestamp").alias("at"), F.lit(None).cast("bigint").alias("rid")
    )
    later = saved.select(*CUSTOMER_COLUMNS, F.col("requested_at").alias("at"), F.col("request_id").alias("rid"))
    rows = initial.unionByName(later).select(
        "*",
        F.struct(F.col("at").isNotNull().alias("saved"), "at", "rid").alias("_ord"),
    )
    nxt = next_values_after(in_chunks(rows, ["customer_id"], "_ord"), ["customer_id"], "_ord", "_chunk", ["at", "rid"])
    return materialize(
        nxt.select(*CUSTOMER_COLUMNS, "at", "rid", F.col("at_next").alias("end_at"), F.col("rid_next").alias("end_rid"))
    )


def _versions_active_at(versions: DataFrame, reads: DataFrame) -> DataFrame:
    """For each read by name, the versions with that name active when it arrived:
    their count `dyn_rows` and smallest id `dyn_min`.

    A version is active for a read ordered strictly between the version's start and
    end, orders being (time, request id). Reads strictly inside the microseconds of
    a version are found by interval stabbing; reads in the very microsecond of a
    start or end are settled by request id through an equi-join on that microsecond.
    """
    us = F.unix_micros
    v = versions.select(
        "customer_name", "customer_id", us(F.col("at")).alias("s_us"), F.col("rid").alias("s_rid"),
        us(F.col("end_at")).alias("e_us"), F.col("end_rid").alias("e_rid"),
    )
    interior = v.select(
        "customer_name", "customer_id",
        F.coalesce(F.col("s_us") + 1, F.lit(0)).alias("_lo"),
        F.coalesce(F.col("e_us") - 1, F.lit(AXIS_MAX)).alias("_hi"),
    )
    points = reads.where(F.col("customer_name").isNotNull()).select("customer_name", "request_id", us(F.col("requested_at")).alias("_t"))
    inside = stab(interior, points, ["customer_name"], "customer_id", "request_id")

    t, q = F.col("_t"), F.col("request_id")
    starts = v.where(F.col("s_us").isNotNull()).select("customer_name", "customer_id", F.col("s_us").alias("_t"), "s_rid", "e_us", "e_rid")
    at_start = points.join(starts, ["customer_name", "_t"]).where(
        (q > F.col("s_rid")) & (F.col("e_us").isNull() | (F.col("e_us") > t) | ((F.col("e_us") == t) & (q < F.col("e_rid"))))
    )
    ends = v.where(F.col("e_us").isNotNull()).select("customer_name", "customer_id", F.col("e_us").alias("_t"), "s_us", "e_rid")
    at_end = points.join(ends, ["customer_name", "_t"]).where((q < F.col("e_rid")) & (F.col("s_us").isNull() | (F.col("s_us") < t)))
    edge = at_start.select("request_id", "customer_id").unionByName(at_end.select("request_id", "customer_id")).groupBy(
        "request_id"
    ).agg(F.count("*").alias("n"), F.min("customer_id").alias("min_value"))
    return inside.unionByName(edge).groupBy("request_id").agg(F.sum("n").alias("dyn_rows"), F.min("min_value").alias("dyn_min"))


def _id_info(table: DataFrame, saved: DataFrame) -> DataFrame:
    """Per id: whether it was `stored` before all requests, and its `first` save."""
    never = F.lit(None).cast("struct<at:timestamp,rid:bigint>")
    save = F.struct(F.col("requested_at").alias("at"), F.col("request_id").alias("rid"))
    rows = table.select("customer_id", F.lit(True).alias("stored"), never.alias("first")).unionByName(
        saved.select("customer_id", F.lit(False).alias("stored"), save.alias("first"))
    )
    return rows.groupBy("customer_id").agg(F.max("stored").alias("stored"), F.min("first").alias("first"))


def answers_by_id(table: DataFrame, saved: DataFrame, reqs: DataFrame) -> DataFrame:
    """Reads by id: the row exists if it was stored or saved before the read."""
    by_id = reqs.where(F.col("route") == BY_ID).join(_id_info(table, saved), "customer_id", "left")
    before = (F.col("first.at") < F.col("requested_at")) | (
        (F.col("first.at") == F.col("requested_at")) & (F.col("first.rid") < F.col("request_id"))
    )
    seen = F.coalesce(F.col("stored"), F.lit(False)) | (F.col("first").isNotNull() & before)
    return by_id.select(
        "request_id", "route", F.when(seen, 1).otherwise(0).cast("bigint").alias("rows_returned"),
        F.when(seen, F.col("customer_id")).alias("min_customer_id"),
    )


def answers_by_name(table: DataFrame, saved: DataFrame, reqs: DataFrame) -> DataFrame:
    """Reads by name: ids that are never saved are answered by an aggregate joined on the
    name, versions of saved ones by interval stabbing."""
    static = table.join(saved.select("customer_id").distinct(), "customer_id", "left_anti")
    static_by_name = static.where(F.col("customer_name").isNotNull()).groupBy("customer_name").agg(
        F.count("*").alias("static_rows"), F.min("customer_id").alias("static_min")
    )
    name_reqs = reqs.where(F.col("route") == BY_NAME).select("request_id", "route", "requested_at", "customer_name")
    dynamic = _versions_active_at(_versions(table, saved).where(F.col("customer_name").isNotNull()), name_reqs)
    return name_reqs.join(dynamic, "request_id", "left").join(static_by_name, "customer_name", "left").select(
        "request_id", "route",
        (F.coalesce("static_rows", F.lit(0)) + F.coalesce("dyn_rows", F.lit(0))).cast("bigint").alias("rows_returned"),
        F.least("static_min", "dyn_min").alias("min_customer_id"),
    )


def answers_of_lists(table: DataFrame, saved: DataFrame, reqs: DataFrame) -> DataFrame:
    """Whole-table reads: stored rows plus ids first created by a save before the read."""
    stored_n = table.agg(F.count("*").alias("n"), F.min("customer_id").alias("m"))
    created = _id_info(table, saved).where(~F.col("stored")).select("customer_id", F.col("first.at").alias("at"), F.col("first.rid").alias("rid"))
    lists = reqs.where(F.col("route").isin(LIST, GRAPHQL_LIST)).select("request_id", "route", F.col("requested_at").alias("at"), F.col("request_id").alias("rid"))
    return _created_before(created, lists).crossJoin(F.broadcast(stored_n)).select(
        "request_id", "route", (F.col("n") + F.col("created")).cast("bigint").alias("rows_returned"),
        F.least("m", "created_min").alias("min_customer_id"),
    )


def customer_api_replay(spark: SparkSession, folder: str) -> DataFrame:
    """Answer every read request against the table as it stood when it arrived. A read sees
    exactly the saves ordered before it (time, then request id)."""
    log = customers(spark, folder), materialize(saves(spark, folder)), requests(spark, folder)
    return answers_by_id(*log).unionByName(answers_by_name(*log)).unionByName(answers_of_lists(*log))


def _created_before(created: DataFrame, reads: DataFrame) -> DataFrame:
    """For each read, how many ids were created before it and their smallest id.

    Creations and reads are put in order and cut into ranges: each range counts its own
    creations before the read, and a carry of one row per range adds the earlier ones."""
    events = created.select(F.lit(None).cast("bigint").alias("request_id"), F.lit(None).cast("string").alias("route"), "at", "rid", "customer_id", F.lit(1).alias("is_create"))
    asks = reads.select("request_id", "route", "at", "rid", F.lit(None).cast("bigint").alias("customer_id"), F.lit(0).alias("is_create"))
    rows = in_chunks(events.unionByName(asks).withColumn("_ord", F.struct("at", "rid")), [], "_ord")
    w = Window.partitionBy("_chunk").orderBy("_ord").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counted = rows.select("*", F.sum("is_create").over(w).alias("local_n"), F.min("customer_id").over(w).alias("local_min"))
    before = Window.orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    carry = rows.groupBy("_chunk").agg(F.sum("is_create").alias("n"), F.min("customer_id").alias("m")).select(
        "_chunk", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("carry_n"), F.min("m").over(before).alias("carry_min")
    )
    return counted.where(F.col("is_create") == 0).join(carry, "_chunk").select(
        "request_id", "route", (F.col("local_n") + F.col("carry_n")).alias("created"),
        F.least("local_min", "carry_min").alias("created_min"),
    )


def single_lookups(table: DataFrame, saved: DataFrame, reqs: DataFrame) -> DataFrame:
    """Each read by name with its `outcome`: `found`, `empty`, or `error` where several
    customers had the name; only the first returns one."""
    asked = reqs.where(F.col("route") == BY_NAME).select("request_id", "customer_name")
    found = F.col("rows_returned") == 1
    return answers_by_name(table, saved, reqs).join(asked, "request_id").select(
        "request_id", F.when(found, "found").when(F.col("rows_returned") == 0, "empty").otherwise("error").alias("outcome"),
        F.when(found, F.col("min_customer_id")).alias("customer_id"), F.when(found, F.col("customer_name")).alias("customer_name"),
    )


def customer_single_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Answer each by-name request with the one customer that had the name when it arrived."""
    return single_lookups(customers(spark, folder), materialize(saves(spark, folder)), requests(spark, folder))


def customer_lookup_hit_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Per lookup route: requests, those that found a row, and those that found several."""
    log = customers(spark, folder), materialize(saves(spark, folder)), requests(spark, folder)
    return answers_by_id(*log).unionByName(answers_by_name(*log)).groupBy("route").agg(
        F.count("*").alias("requests"),
        F.count(F.when(F.col("rows_returned") > 0, 1)).alias("hits"),
        F.count(F.when(F.col("rows_returned") > 1, 1)).alias("multi"),
    )


def merge_saves(table_dir: str, day_saves: DataFrame) -> None:
    """Merge saves, with the UTC date `day` of each, into the store: one partition a day,
    holding an id's last save of that day, and a record of the day with its number of saves.
    `day_saves` holds whole days; a day merged before has its partition replaced."""
    folded = day_saves.groupBy("day", "customer_id").agg(
        F.max_by(F.col("customer_name"), F.col("_ord")).alias("customer_name"), F.max("_ord").alias("_ord")
    )
    days = day_saves.groupBy("day").agg(F.count("*").alias("saves"))
    for rows, name in ((folded, "saves"), (days, "merged")):
        writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.partitionBy("day").parquet(f"{table_dir}/{name}")


def merge_day(table_dir: str, day_saves: DataFrame, day: str) -> None:
    """Merge all saves of one day, replacing any earlier merge of the day."""
    merge_saves(table_dir, day_saves.withColumn("day", F.lit(day)))


def synced_table(base: DataFrame, table_dir: str) -> DataFrame:
    """The stored table with every merged day applied, in save order."""
    spark = base.sparkSession
    merged = read_parquet_or_empty(spark, f"{table_dir}/saves", MERGED_SAVES_SCHEMA)
    return apply_saves(base.select(*CUSTOMER_COLUMNS), merged, "customer_id", ["customer_name"])


def merged_days(spark: SparkSession, table_dir: str) -> DataFrame:
    return read_parquet_or_empty(spark, f"{table_dir}/merged", MERGED_DAYS_SCHEMA).select("day")


def unmerged_saves(spark: SparkSession, folder: str, table_dir: str) -> DataFrame:
    """Saves of the days that the store has not merged, or had merged before some of their
    saves arrived."""
    dated = saves(spark, folder).withColumn(
        "day", F.coalesce(utc_date(F.col("requested_at")).cast("string"), F.lit(NO_DAY))
    )
    recorded = read_parquet_or_empty(spark, f"{table_dir}/merged", MERGED_DAYS_SCHEMA)
    counts = dated.groupBy("day").agg(F.count("*").alias("saves"))
    return dated.join(materialize(counts.join(recorded, ["day", "saves"], "left_anti")).select("day"), "day", "left_semi")


def customer_store_sync(spark: SparkSession, folder: str, table_dir: str | None = None) -> DataFrame:
    """Merge the saves of every new day into the stored customer table in one pass, then
    return the synced table. Days already merged are left out; merging one again rewrites
    the same partition with the same rows, so replays change nothing."""
    table_dir = table_dir or new_run_dir(spark, "customer-store")
    merge_saves(table_dir, unmerged_saves(spark, folder, table_dir))
    return synced_table(customers(spark, folder), table_dir)


# DuckDB statements over the tables (registered as views under their names) that
# state what the jobs above return; the tests compare the two.
CUSTOMER_BY_NAME_SQL = """
SELECT customer_id, customer_name FROM customer_table
WHERE customer_name IN (SELECT customer_name FROM api_requests
                        WHERE route = 'GET /customer/{customerName}' AND customer_name IS NOT NULL)
"""

CUSTOMER_BY_ID_SQL = """
SELECT customer_id, customer_name FROM customer_table
WHERE customer_id IN (SELECT customer_id FROM api_requests
                      WHERE route = 'graphql getStudentById' AND customer_id IS NOT NULL)
"""

CUSTOMER_LIST_VIEW_SQL = """
SELECT CAST(customer_id AS VARCHAR) AS customerId, customer_name AS customerName FROM customer_table
"""

CUSTOMER_NAME_COLLISIONS_SQL = """
SELECT customer_name, count(*) AS ids, min(customer_id) AS min_id, max(customer_id) AS max_id
FROM customer_table WHERE customer_name IS NOT NULL
GROUP BY customer_name HAVING count(*) >= 2
"""

API_REQUEST_VOLUME_SQL = """
SELECT route, date_trunc('hour', requested_at AT TIME ZONE 'UTC') AS hour_start, count(*) AS requests
FROM api_requests GROUP BY ALL
"""

CUSTOMER_SAVE_REQUESTS_SQL = """
WITH saves AS (
  SELECT customer_id, customer_name,
         row_number() OVER (PARTITION BY customer_id ORDER BY requested_at DESC, request_id DESC) AS rn
  FROM api_requests WHERE route = 'POST /customer' AND customer_id IS NOT NULL)
SELECT customer_id, customer_name FROM saves WHERE rn = 1
UNION ALL
SELECT customer_id, customer_name FROM customer_table
WHERE customer_id NOT IN (SELECT customer_id FROM saves)
"""

CUSTOMER_SAVE_AUDIT_SQL = """
WITH saves AS (
  SELECT customer_id, customer_name, requested_at,
         row_number() OVER (PARTITION BY customer_id ORDER BY requested_at DESC, request_id DESC) AS rn
  FROM api_requests WHERE route = 'POST /customer' AND customer_id IS NOT NULL)
SELECT s.customer_id, count(*) AS saves,
       bool_or(t.customer_id IS NOT NULL) AS existed,
       count(DISTINCT s.customer_name) AS distinct_names,
       max(CASE WHEN rn = 1 THEN s.customer_name END) AS final_name,
       max(CASE WHEN rn = 1 THEN s.requested_at END) AS last_saved_at
FROM saves s LEFT JOIN customer_table t USING (customer_id)
GROUP BY s.customer_id
"""


def select_fields(spark: SparkSession, folder: str) -> DataFrame:
    """The list query's fields: every field any list request asked for, over the whole
    table, with the id as text."""
    from patchwork.operators.lookup import select_fields as pick

    asked = requests(spark, folder).where(F.col("route") == GRAPHQL_LIST).select(F.explode("fields").alias("f"))
    wanted = [r["f"] for r in asked.distinct().orderBy("f").collect() if r["f"] in ("customerId", "customerName")]
    view = customer_list_view(spark, folder)
    return pick(view, wanted or ["customerId", "customerName"])
