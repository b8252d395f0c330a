"""From raw documents to sharded training data, stage by stage.

Each stage takes (spark, docs, data_dir) and returns a DataFrame, which is
written as Parquet and read again as the next stage's documents. A stopped run
can so go on from the last stage that was written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fuelstat.llm import decontamination, mixing, near_duplicates, quality, sharding, tables
from fuelstat.session import new_run_folder


def good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Without documents that the quality rules reject."""
    return quality.keep_good(docs, tables.labels(spark, data_dir))


def distinct_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """With one document of each group of near duplicates."""
    return near_duplicates.keep_one_of_each(docs)


def clean_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Without documents that hold passages of the benchmark."""
    return decontamination.drop_contaminated(docs, tables.benchmark(spark, data_dir))


def mixed_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """With every source's documents as often as its weight asks for."""
    return mixing.mix_documents(docs)


def sharded_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """With the shard and slot of every document."""
    return sharding.shard_documents(docs)


STAGES = [
    ("quality_rules", good_documents),
    ("near_duplicates", distinct_documents),
    ("decontamination", clean_documents),
    ("mixing", mixed_documents),
    ("sharding", sharded_documents),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the ``documents`` of ``data_dir``; their results stay in a new shared folder."""
    folder = new_run_folder(spark, "corpus")
    docs = tables.documents(spark, data_dir)
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
