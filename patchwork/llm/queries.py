"""Ready-made corpus jobs over a folder of tables, each (spark, folder) -> DataFrame."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patchwork.llm import (
    decontaminate,
    html_text,
    jaccard,
    language,
    licenses,
    manifest,
    mixing,
    negatives,
    quality,
    secret_scan,
    sharding,
    simhash,
)
from patchwork.session import materialize

SHARDS = [f"shard-{i:03d}" for i in range(128)]


def small_batches(spark: SparkSession) -> None:
    """Send texts to Python workers 500 at a time: at the default of 10,000, a batch of long
    documents takes more memory than the work on them."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "500")


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    small_batches(spark)
    return spark.read.parquet(f"{folder}/{name}.parquet")


def held_out(docs: DataFrame) -> DataFrame:
    """`docs` with `held_out`: a quarter by the checksum of the id, never learned from."""
    checksum = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    return docs.withColumn("held_out", F.pmod(checksum, F.lit(4)) == 2)


def language_model(docs: DataFrame) -> language.Model:
    return language.fit(held_out(docs).where("NOT held_out").select("text", "lang"))


def document_language(spark: SparkSession, folder: str) -> DataFrame:
    """Language and score of every document, by a model learnt from three quarters of them."""
    docs = table(spark, folder, "documents")
    named = held_out(docs).withColumn("p", language.predict(F.col("text"), language_model(docs)))
    return named.select("doc_id", "held_out", "p.lang_pred", "p.score")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of all sources by weight takes."""
    sized = materialize(mixing.with_draws(table(spark, folder, "documents")))
    mixed = mixing.apply_mix(sized, mixing.plan_mix(sized))
    return mixed.select("doc_id", "source", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint of every document over 4-word shingles and the smallest id it is linked
    to over differences of at most 4 bits."""
    found = simhash.near_duplicates(table(spark, folder, "documents"), shingle_words=4, max_distance=4)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def benchmark_hits(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document that lie in 10-word windows of benchmark items, and which
    items those are."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    found = decontaminate.find_hits(docs, table(spark, folder, "benchmark"), window=10)
    items = F.array_sort(F.array_distinct(F.transform("hits", lambda h: h["item"])))
    counted = found.select(
        "row.doc_id", "n_words", decontaminate.words_hit(F.col("hits")).alias("n_hit"), items.alias("items"),
    )
    return counted.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents with the shard that holds them."""
    return sharding.assign_shards(table(spark, folder, "documents"), ["doc_id"], SHARDS)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Rule counts of every document, and whether the rules and the anomaly model keep it."""
    counts = materialize(
        table(spark, folder, "documents").select("doc_id", quality.statistics(F.col("text")).alias("s")).select("doc_id", "s.*")
    )
    labels = table(spark, folder, "labels").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    forest = quality.fit(counts.where(~quality.fails_base_rules()).join(labels, "doc_id"))
    scored = counts.withColumn("base_failed", quality.fails_base_rules()).withColumn("score", quality.anomaly_score(forest))
    normal = F.col("score") <= (float("inf") if forest is None else forest.threshold)
    return scored.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & normal).alias("kept"), "score",
    )


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licenses that every document names: base phrases with their places, and the labels
    of all signatures."""
    docs = table(spark, folder, "documents").select(
        "doc_id", licenses.word_count(F.col("text")).alias("n_words"), licenses.numbered_words(F.col("text")).alias("numbered")
    )
    found = docs.select(
        "doc_id", "n_words", licenses.base_findings(F.col("numbered")).alias("base"),
        licenses.findings(F.col("numbered")).alias("found"),
    )
    labels = F.array_sort(F.array_union(F.transform("base", lambda b: b["label"]), F.transform("found", lambda f: f["label"])))
    strongest = F.coalesce(F.array_max(F.transform(F.concat("base", "found"), lambda f: f["priority"])), F.lit(0))
    return found.select(
        "doc_id", "n_words", F.size("base").cast("long").alias("n_base"),
        F.array_min(F.transform("base", lambda b: b["first"])).cast("long").alias("first_word"),
        F.array_max(F.transform("base", lambda b: b["first"])).cast("long").alias("last_word"),
        F.array_join(F.array_sort(F.array_distinct(F.transform("base", lambda b: b["label"]))), ",").alias("base_labels"),
        F.array_join(labels, ",").alias("labels"), (strongest / licenses.TOP).alias("score"),
    )


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document: counts and digest of those in plain sight, places of all."""
    found = table(spark, folder, "documents").select("doc_id", secret_scan.find_secrets(F.col("text")).alias("s")).select("doc_id", "s.*")

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind):
        return F.size(F.filter("plain", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, secret_scan.KINDS), F.sha2(listed("plain"), 256).alias("base_sha256"), listed("all").alias("spans"))


def page_text(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page."""
    pages = table(spark, folder, "pages")
    found = pages.select("page_id", "url", html_text.main_text(F.col("html"), html_text.fit(pages)).alias("text"))
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def document_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Merkle digests of every document, and whether it still leads to the root. For a third
    of the documents that is asked of their text in lower case, which must fail if it had
    capitals."""
    columns = ["doc_id", "source", "lang", "n_chars", "text"]
    lowered = F.translate("text", ascii_uppercase, ascii_lowercase)
    altered = F.when(F.crc32(F.col("doc_id").cast("string")) % 3 == 0, manifest.digest(*map(F.col, columns[:-1]), lowered))
    docs = table(spark, folder, "documents").withColumn("altered", altered)
    found = manifest.manifest(docs, columns, "lang", "doc_id", keep=["altered"])
    folded = found.withColumn("folded_root", manifest.fold(F.coalesce("row.altered", "leaf"), F.col("path")))
    return folded.select(
        "row.doc_id", "leaf", "subroot", "root", F.sha2(manifest.siblings(F.col("path")), 256).alias("proof_sha256"),
        "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"),
    )


def hard_negatives(spark: SparkSession, folder: str) -> DataFrame:
    """Hard negatives of every hundredth vector. Every seventh row gets a wrong label first,
    as a test of how the mining copes with noise."""
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return negatives.mine(table(spark, folder, "embeddings").withColumn("label", label), F.col("vec_id") % 100 == 0)


def similar_text_groups(spark: SparkSession, folder: str) -> DataFrame:
    """How many distinct 4-word shingles every document has, and the smallest id it is linked
    to over documents that share 85% of their shingles."""
    found = jaccard.near_duplicates(table(spark, folder, "documents"), words=4, percent=85)
    return found.select("doc_id", F.col("size").alias("n_shingles"), "component_id")
