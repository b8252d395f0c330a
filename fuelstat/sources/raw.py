"""Raw survey tables kept as Parquet files in one folder.

A folder holds ``retail_raw``, ``distribution_raw``, the two recoding
dictionaries ``state_codes`` and ``product_codes``, and the yearbook tables
``consumer_prices`` and ``state_population``, one ``<name>.parquet`` each. Readers select the declared columns by name, so column pruning and
filters reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fuelstat.schemas import DISTRIBUTION_RAW_COLUMNS, RETAIL_RAW_COLUMNS

STATE_CODE_COLUMNS = ("estado_nome", "estado", "regiao_nome", "regiao")
PRODUCT_CODE_COLUMNS = ("nome_distribuicao", "produto")


def read_table(spark: SparkSession, folder: str, name: str, columns) -> DataFrame:
    """``<folder>/<name>.parquet`` with the given columns, all cast to text."""
    df = spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
    return df.select(*[F.col(c).cast("string").alias(c) for c in columns])


def retail_raw(spark: SparkSession, folder: str) -> DataFrame:
    """The raw retail lines: 16 survey columns plus ``arquivo``."""
    return read_table(spark, folder, "retail_raw", RETAIL_RAW_COLUMNS)


def distribution_raw(spark: SparkSession, folder: str) -> DataFrame:
    """The raw wholesale lines: 8 survey columns plus ``arquivo``."""
    return read_table(spark, folder, "distribution_raw", DISTRIBUTION_RAW_COLUMNS)


def state_codes(spark: SparkSession, folder: str) -> DataFrame:
    """The 27 states: full names as written by the wholesale survey, and codes."""
    return read_table(spark, folder, "state_codes", STATE_CODE_COLUMNS)


def product_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Wholesale product names that map to the retail product codes."""
    return read_table(spark, folder, "product_codes", PRODUCT_CODE_COLUMNS)


def consumer_prices(spark: SparkSession, folder: str) -> DataFrame:
    """The consumer price index by month."""
    df = spark.read.parquet(f"{folder.rstrip('/')}/consumer_prices.parquet")
    return df.select("mes", F.col("indice").cast("decimal(10,4)"))


def state_population(spark: SparkSession, folder: str) -> DataFrame:
    """People living in each state, by month."""
    df = spark.read.parquet(f"{folder.rstrip('/')}/state_population.parquet")
    return df.select("mes", "estado", F.col("populacao").cast("bigint"))
