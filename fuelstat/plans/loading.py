"""The end-to-end warehouse build from delivered files.

Steps, in order: create the database and declare the raw tables if missing;
load both raw tables from the delivered files by overwrite (the files stay
where they are); clean and store the retail and wholesale tables; refresh
both monthly aggregates; return the markup ranking for one month and
product. Every write replaces what an earlier run wrote, so a rerun on the
same files leaves the same tables, and aggregates are swapped in only after
they are fully written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fuelstat.operators import monthly
from fuelstat.plans import storage
from fuelstat.sources import delimited
from fuelstat.sources import warehouse as wh
from fuelstat.sources.warehouse import Warehouse


def ingest_retail_files(
    warehouse: Warehouse, folder: str, pattern: str | None = None, **reader_options
) -> DataFrame:
    """Replace the raw retail table with the delivered files under ``folder``."""
    lines = delimited.read_retail_files(warehouse.spark, folder, pattern, **reader_options)
    warehouse.load_raw(lines, wh.RETAIL_RAW)
    return warehouse.table(wh.RETAIL_RAW)


def ingest_distribution_files(
    warehouse: Warehouse, path: str, pattern: str | None = None, **reader_options
) -> DataFrame:
    """Replace the raw wholesale table with the delivered file(s) at ``path``."""
    lines = delimited.read_distribution_files(warehouse.spark, path, pattern, **reader_options)
    warehouse.load_raw(lines, wh.DISTRIBUTION_RAW)
    return warehouse.table(wh.DISTRIBUTION_RAW)


def build_fuel_warehouse(
    spark: SparkSession,
    warehouse: Warehouse,
    retail_folder: str,
    distribution_path: str,
    state_codes: DataFrame,
    product_codes: DataFrame,
    month: str = "2023-06",
    product: str = "GASOLINA",
) -> DataFrame:
    """Build (or rebuild) the whole warehouse from delivered files; return the markup ranking."""
    warehouse.create()
    ingest_retail_files(warehouse, retail_folder)
    ingest_distribution_files(warehouse, distribution_path)
    storage.store_all_retail(warehouse)
    storage.store_clean_distribution(
        warehouse, warehouse.table(wh.DISTRIBUTION_RAW), state_codes, product_codes
    )
    storage.refresh_retail_monthly(warehouse)
    storage.refresh_distribution_monthly(warehouse)
    ranking = monthly.markup(
        warehouse.table(wh.RETAIL_MONTHLY),
        warehouse.table(wh.DISTRIBUTION_MONTHLY),
        month,
        product,
    )
    return ranking.orderBy(F.col("agio_preco_medio").desc_nulls_last(), "regiao", "estado")
