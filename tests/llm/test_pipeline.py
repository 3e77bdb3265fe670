"""The corpus pipeline over the smallest tables, stage by stage."""

from pyspark.sql import functions as F

import corpus_pipeline


def test_stages_hand_on_documents(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    start = docs
    sizes = {}
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, sf001).checkpoint()
        sizes[name] = docs.count()
        assert docs.columns[: len(start.columns)] == start.columns
        if name == "language":
            named = docs.withColumnRenamed("lang", "named").select("doc_id", "named")
            both = start.join(named, "doc_id")
            assert both.where("lang IS NOT NULL AND lang != named OR named IS NULL").count() == 0
            assert docs.drop("lang").exceptAll(start.drop("lang")).count() == 0
            identified = docs
        if name in ("near_duplicates", "benchmark"):
            assert docs.exceptAll(identified).count() == 0
    assert start.count() >= sizes["language"] > sizes["near_duplicates"] > sizes["benchmark"] > 0
    assert sizes["shards"] == sizes["mix"] > sizes["benchmark"]
    assert docs.columns == [*start.columns, "shard"]


def test_documents_without_a_language_get_the_predicted_one(spark, sf001):
    """Every fifth label is taken away for the test; the stage must find it again."""
    docs = spark.read.parquet(f"{sf001}/documents.parquet").where("lang IS NOT NULL")
    hidden = docs.withColumn("lang", F.when(F.col("doc_id") % 5 != 0, F.col("lang")))
    found = corpus_pipeline.identify_language(spark, hidden, sf001).select("doc_id", F.col("lang").alias("found"))
    asked = docs.where("doc_id % 5 = 0").join(found, "doc_id")
    right, total = asked.agg(F.count_if(F.col("lang") == F.col("found")), F.count("*")).first()
    assert total > 0
    assert right >= 0.95 * total
