"""Readers for the text tables: ``documents``, ``benchmark`` and ``labels``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` in ``data_dir``, in whichever store the folder lies."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def row_key() -> Column:
    """A number for doc_id and text together, never null: tells rows apart whose doc_id is null or repeated.

    Only rows that agree in both share it.
    """
    return F.xxhash64("doc_id", "text")


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """doc_id, text, lang, source, n_chars: one row per document."""
    return read_table(spark, data_dir, "documents")


def benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """item_id, text: the evaluation items that training text must not contain."""
    return read_table(spark, data_dir, "benchmark")


def labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """doc_id, quality (0/1), toxic (0/1): judgements of some of the documents."""
    return read_table(spark, data_dir, "labels")
