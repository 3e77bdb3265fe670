"""Prepare a training corpus: `documents` through five stages, each written as Parquet.

    python corpus_pipeline.py <folder of tables>

prints the folder that holds the sharded corpus.
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession

from patchwork.llm import decontaminate, language, mixing, queries, sharding, simhash
from patchwork.session import new_run_dir


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in which a language can be told, with its name where none was given; the
    others go."""
    queries.small_batches(spark)
    return language.keep_identified(docs, queries.language_model(docs))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates, the one with the smallest id."""
    queries.small_batches(spark)
    return simhash.drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def remove_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages of the benchmark."""
    return decontaminate.remove_documents(docs, queries.table(spark, sf_dir, "benchmark"), window=10)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated or left out so that sources meet their target sizes."""
    return mixing.mix_documents(docs)


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document with the shard that holds it."""
    return sharding.assign_shards(docs, ["doc_id"], queries.SHARDS)


STAGES = [
    ("language", identify_language),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark", remove_benchmark),
    ("mix", mix_sources),
    ("shards", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to `documents`, each to what the one before it wrote."""
    docs, out = queries.table(spark, sf_dir, "documents"), new_run_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{out}/{name}")
        docs = spark.read.parquet(f"{out}/{name}")
    return docs


if __name__ == "__main__":
    print(run(SparkSession.builder.getOrCreate(), sys.argv[1]).inputFiles()[0].rpartition("/")[0])
