"""What each customer's account was used for, kept current by a stream of API requests.

A read counts for the customer that it returned at the time it was made, so a save that is
read late can change what earlier reads returned. Each micro-batch therefore answers again all
reads of the names and ids that its requests touch, and only those. Its answers, summed up per
name or id asked for and customer, replace those of earlier batches.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from patchwork.operators.lookup import save_order, stored_save_order
from patchwork.plans.customers import BY_ID, BY_NAME, SAVE, answers_by_id, customers, single_lookups
from patchwork.session import materialize, new_run_dir
from patchwork.sources.topics import stream_table
from patchwork.streaming.levels import read_batches, write_batch

REQUEST_SCHEMA = "request_id bigint, requested_at timestamp, route string, customer_id bigint, customer_name string"
ANSWER_SCHEMA = "asked string, batch bigint, customer_id bigint, id_reads bigint, name_reads bigint, first_at timestamp, last_at timestamp"


def _saves(reqs: DataFrame) -> DataFrame:
    return reqs.where((F.col("route") == SAVE) & F.col("customer_id").isNotNull())


def _asked(name: str | None = None, key: str | None = None):
    """What a read asks for, as one text: names and ids never meet."""
    return F.concat(F.lit("name "), F.col(name)) if name else F.concat(F.lit("id "), F.col(key).cast("string"))


def latest_answers(rows: DataFrame) -> DataFrame:
    """The answers of the last batch that answered each name or id."""
    last = rows.groupBy("asked").agg(F.max("batch").alias("batch"))
    return rows.join(last, ["asked", "batch"]).select(rows.columns)


def touched_answers(table: DataFrame, new: DataFrame, log: DataFrame) -> DataFrame:
    """All reads in `log` whose answer the requests `new` may have changed, summed up per
    `asked` and customer. What nobody is found for any more has a row without a customer."""
    stored, saved = table.where("customer_name IS NOT NULL"), _saves(log)
    saved_ids = _saves(new).select("customer_id").distinct()
    names = reduce(DataFrame.union, (
        new.where(F.col("route") == BY_NAME).select("customer_name"),
        stored.join(saved_ids, "customer_id", "left_semi").select("customer_name"),
        saved.join(saved_ids, "customer_id", "left_semi").select("customer_name"),
    )).where("customer_name IS NOT NULL").distinct()
    names = materialize(names)
    ids = materialize(new.where((F.col("route") == BY_ID) & F.col("customer_id").isNotNull()).select("customer_id").union(saved_ids).distinct())

    # Only customers that ever had one of these names can be an answer.
    bearers = stored.select("customer_id", "customer_name").union(saved.select("customer_id", "customer_name"))
    bearers = bearers.join(names, "customer_name", "left_semi").select("customer_id").distinct()
    by_name = log.where(F.col("route") == BY_NAME).join(names, "customer_name", "left_semi")
    by_id = log.where(F.col("route") == BY_ID).join(ids, "customer_id", "left_semi")
    found = single_lookups(
        table.join(bearers, "customer_id", "left_semi"), materialize(saved.join(bearers, "customer_id", "left_semi")), by_name
    ).where("outcome = 'found'").select("request_id", "customer_id", _asked(name="customer_name").alias("asked"))
    seen = answers_by_id(table.join(ids, "customer_id", "left_semi"), saved.join(ids, "customer_id", "left_semi"), by_id)
    seen = seen.where("rows_returned = 1").select("request_id", F.col("min_customer_id").alias("customer_id"), _asked(key="min_customer_id").alias("asked"))
    answers = found.union(seen).join(log.select("request_id", "route", "requested_at"), "request_id")
    summed = answers.groupBy("asked", "customer_id").agg(
        F.count(F.when(F.col("route") == BY_ID, 1)).alias("id_reads"), F.count(F.when(F.col("route") == BY_NAME, 1)).alias("name_reads"),
        F.min("requested_at").alias("first_at"), F.max("requested_at").alias("last_at"),
    )
    return summed.unionByName(
        names.select(_asked(name="customer_name").alias("asked")).union(ids.select(_asked(key="customer_id"))), allowMissingColumns=True
    )


def start_activity(requests: DataFrame, table: DataFrame, out_dir: str, checkpoint: str) -> StreamingQuery:
    """Keep the activity of the customers in `table` and of those that requests save."""
    columns = [c.split()[0] for c in ANSWER_SCHEMA.split(", ")]

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        wanted = batch.where(F.col("route").isin(SAVE, BY_ID, BY_NAME)).select(*[c.split()[0] for c in REQUEST_SCHEMA.split(", ")])
        write_batch(wanted, f"{out_dir}/requests", batch_id, lambda rows: rows)
        new = spark.read.schema(REQUEST_SCHEMA).parquet(f"{out_dir}/requests/level=0/batch={batch_id}")
        log = read_batches(spark, f"{out_dir}/requests", REQUEST_SCHEMA, before=batch_id + 1)
        answers = touched_answers(table, new, log).withColumn("batch", F.lit(batch_id).cast("bigint"))
        write_batch(answers.select(*columns), f"{out_dir}/answers", batch_id, latest_answers)

    writer = requests.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return writer.trigger(availableNow=True).start()


def activity_table(spark: SparkSession, table: DataFrame, out_dir: str) -> DataFrame:
    """One row per customer, as of the last batch; customers without activity have counts of 0
    and null times."""
    none, never = F.lit(0).cast("bigint"), F.lit(None).cast("timestamp")
    at = F.col("requested_at")
    stored = table.select("customer_id", F.struct(stored_save_order().alias("ord"), "customer_name").alias("row"), none.alias("saves"),
                          none.alias("id_reads"), none.alias("name_reads"), never.alias("first_at"), never.alias("last_at"))
    saved = _saves(read_batches(spark, f"{out_dir}/requests", REQUEST_SCHEMA)).select(
        "customer_id", F.struct(save_order(at, F.col("request_id")).alias("ord"), "customer_name").alias("row"), F.lit(1).cast("bigint").alias("saves"),
        none.alias("id_reads"), none.alias("name_reads"), at.alias("first_at"), at.alias("last_at"))
    read = latest_answers(read_batches(spark, f"{out_dir}/answers", ANSWER_SCHEMA)).where("customer_id IS NOT NULL").drop("asked", "batch")
    rows = stored.unionByName(saved).unionByName(read, allowMissingColumns=True)
    return rows.groupBy("customer_id").agg(
        F.max_by("row", "row.ord").getField("customer_name").alias("customer_name"),
        *[F.coalesce(F.sum(c), none).alias(c) for c in ("saves", "id_reads", "name_reads")],
        F.min("first_at").alias("first_active_at"), F.max("last_at").alias("last_active_at"),
    )


def customer_activity_profile(spark: SparkSession, folder: str, run: str | None = None) -> DataFrame:
    """Saves and successful lookups of every customer, and when they happened. Running it again
    with the same `run` folder resumes where it stopped."""
    run = run or new_run_dir(spark, "customer-activity")
    table = customers(spark, folder)
    start_activity(stream_table(spark, folder, "api_requests"), table, f"{run}/out", f"{run}/checkpoint").awaitTermination()
    return activity_table(spark, table, f"{run}/out")
