"""Shared inputs of the jobs: cleaned rows and monthly means over a raw folder.

Cleaning is a projection, so every job derives the cleaned rows from the raw
scan it needs; Catalyst prunes the raw columns the job does not use and fuses
the parsing into the scan's code-generated stage.

In place of a folder of raw tables, every function here, and so every report
built on them, also takes a kept :class:`Warehouse` and reads its stored tables.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fuelstat.functions.parsing import may_be_in_month
from fuelstat.operators import cleaning, monthly
from fuelstat.sources import raw
from fuelstat.sources import warehouse as wh
from fuelstat.sources.warehouse import Warehouse


def cleaned_retail(spark: SparkSession, data_dir: str | Warehouse, keep_source: bool = False) -> DataFrame:
    """Every raw retail line, typed and repaired."""
    if isinstance(data_dir, Warehouse):
        return data_dir.table(wh.RETAIL)
    return cleaning.clean_retail(raw.retail_raw(spark, data_dir), keep_source)


def cleaned_distribution(
    spark: SparkSession, data_dir: str | Warehouse, keep_source: bool = False
) -> DataFrame:
    """Wholesale lines with a price, recoded and typed."""
    if isinstance(data_dir, Warehouse):
        return data_dir.table(wh.DISTRIBUTION)
    return cleaning.clean_distribution(
        raw.distribution_raw(spark, data_dir),
        raw.state_codes(spark, data_dir),
        raw.product_codes(spark, data_dir),
        keep_source,
    )


def retail_monthly(spark: SparkSession, data_dir: str | Warehouse, with_count: bool = False) -> DataFrame:
    """Retail monthly means over the cleaned rows."""
    if isinstance(data_dir, Warehouse) and not with_count:
        return data_dir.table(wh.RETAIL_MONTHLY)
    return monthly.retail_monthly_means(cleaned_retail(spark, data_dir), with_count)


def distribution_monthly(spark: SparkSession, data_dir: str | Warehouse) -> DataFrame:
    """Wholesale monthly means over the cleaned rows."""
    if isinstance(data_dir, Warehouse):
        return data_dir.table(wh.DISTRIBUTION_MONTHLY)
    return monthly.distribution_monthly_means(cleaned_distribution(spark, data_dir))


def retail_of_month(
    spark: SparkSession, data_dir: str | Warehouse, month: str, products: Sequence[str]
) -> DataFrame:
    """Cleaned retail rows of one month and the given products.

    Both conditions are also put in terms of the raw columns, where the scan can
    apply them before any line is parsed.
    """
    wanted = (F.col("mes") == month) & F.col("produto").isin(*products)
    if isinstance(data_dir, Warehouse):
        return cleaned_retail(spark, data_dir).where(wanted)
    lines = raw.retail_raw(spark, data_dir).where(may_be_in_month("data", month))
    return cleaning.clean_retail(lines, products=products).where(wanted)


def retail_means_of_month(
    spark: SparkSession, data_dir: str | Warehouse, month: str, products: Sequence[str]
) -> DataFrame:
    """Retail monthly means of one month and the given products."""
    if isinstance(data_dir, Warehouse):
        means = retail_monthly(spark, data_dir)
        return means.where((F.col("mes") == month) & F.col("produto").isin(*products))
    return monthly.retail_monthly_means(retail_of_month(spark, data_dir, month, products))
