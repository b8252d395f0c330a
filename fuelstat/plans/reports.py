"""The survey's standing reports: load sizes, product counts, brand counts,
price rankings, markup and ethanol parity.

Rankings take the month and product as parameters; the defaults are the
latest month of the survey and plain gasoline.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fuelstat.functions.parsing import ETHANOL, GASOLINE
from fuelstat.functions.predicates import all_present
from fuelstat.functions.stats import exact_ratio
from fuelstat.operators import monthly
from fuelstat.plans import deliveries, inputs
from fuelstat.sources import raw
from fuelstat.sources.deliveries import DeliveryWarehouse
from fuelstat.sources.warehouse import Warehouse

DEFAULT_MONTH = "2023-06"
DEFAULT_PRODUCT = GASOLINE


def raw_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """The number of lines loaded into the raw retail table."""
    return raw.retail_raw(spark, data_dir).agg(F.count(F.lit(1)).alias("n"))


def _count_by(df: DataFrame, key: str) -> DataFrame:
    return df.groupBy(key).agg(F.count(F.lit(1)).alias("n"))


def raw_product_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw lines per exact product label, exposing misspelt and padded labels."""
    return _count_by(raw.retail_raw(spark, data_dir), "produto")


def retail_product_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned rows per product; the ethanol label gains the repaired rows."""
    return _count_by(inputs.cleaned_retail(spark, data_dir), "produto")


def distribution_product_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned wholesale rows per recoded product; unmapped names count under NULL."""
    return _count_by(inputs.cleaned_distribution(spark, data_dir), "produto")


def stations_per_brand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct stations (exact tax-id text) that ever carried each brand, largest first.

    A warehouse kept by delivery answers from its stored sets of stations.
    """
    if isinstance(data_dir, DeliveryWarehouse):
        counts = deliveries.stations_per_brand(data_dir)
    else:
        retail = inputs.cleaned_retail(spark, data_dir)
        counts = retail.groupBy("bandeira").agg(F.count_distinct("cnpj_revenda").alias("c"))
    return counts.orderBy(F.desc("c"), F.asc_nulls_last("bandeira"))


def retail_price_ranking(
    spark: SparkSession, data_dir: str, month: str = DEFAULT_MONTH, product: str = DEFAULT_PRODUCT
) -> DataFrame:
    """States by mean pump price of one product in one month, dearest first."""
    return monthly.price_ranking(
        inputs.retail_means_of_month(spark, data_dir, month, [product]), "valor_venda_medio", month, product
    )


def distribution_price_ranking(
    spark: SparkSession, data_dir: str, month: str = DEFAULT_MONTH, product: str = DEFAULT_PRODUCT
) -> DataFrame:
    """States by mean wholesale price of one product in one month, dearest first."""
    return monthly.price_ranking(
        inputs.distribution_monthly(spark, data_dir), "valor_distribuicao_medio", month, product
    )


def markup_ranking(
    spark: SparkSession, data_dir: str, month: str = DEFAULT_MONTH, product: str = DEFAULT_PRODUCT
) -> DataFrame:
    """Mean pump price over mean wholesale price per state, highest markup first."""
    rows = monthly.markup(
        inputs.retail_means_of_month(spark, data_dir, month, [product]),
        inputs.distribution_monthly(spark, data_dir),
        month,
        product,
    )
    return rows.orderBy(F.col("agio_preco_medio").desc_nulls_last(), "regiao", "estado")


def ethanol_parity(spark: SparkSession, data_dir: str, month: str = DEFAULT_MONTH) -> DataFrame:
    """Ethanol over gasoline mean per state for one month; best states for ethanol last."""
    means = inputs.retail_means_of_month(spark, data_dir, month, [ETHANOL, GASOLINE])
    rows = monthly.ethanol_parity(means, month)
    return rows.orderBy(F.col("razao_etanol_gasolina").desc_nulls_last(), "regiao", "estado")


def ethanol_advantage(
    spark: SparkSession,
    data_dir: str,
    month: str = DEFAULT_MONTH,
    threshold: str = monthly.ETHANOL_ADVANTAGE_THRESHOLD,
) -> DataFrame:
    """States where ethanol's mean is strictly below ``threshold`` times gasoline's."""
    return monthly.flag_ethanol_advantage(ethanol_parity(spark, data_dir, month), threshold)


def market_report(
    warehouse: Warehouse, month: str = DEFAULT_MONTH, product: str = DEFAULT_PRODUCT
) -> DataFrame:
    """One month per state from the stored means: pump and wholesale price, markup, ethanol parity.

    States that either survey covers appear. Only stored tables are read, so the
    raw tables and delivered files need not exist any more.
    """
    spark, state = warehouse.spark, ["regiao", "estado"]
    chosen = (F.col("mes") == month) & (F.col("produto") == product)
    retail = inputs.retail_monthly(spark, warehouse).where(chosen)
    wholesale = inputs.distribution_monthly(spark, warehouse).where(chosen)
    # Grouping puts the two sides of a state together even where its names are NULL.
    both = (
        retail.unionByName(wholesale, allowMissingColumns=True)
        .groupBy(*state)
        .agg(*[F.max(c).alias(c) for c in ("valor_venda_medio", "valor_distribuicao_medio")])
    )
    markup = F.when(
        all_present(*state), exact_ratio("valor_venda_medio", "valor_distribuicao_medio")
    )
    return (
        both.join(ethanol_advantage(spark, warehouse, month).drop("mes"), state, "left")
        .select(
            *state,
            "valor_venda_medio",
            "valor_distribuicao_medio",
            markup.alias("agio_preco_medio"),
            "razao_etanol_gasolina",
            "etanol_vantajoso",
        )
        .orderBy(F.col("valor_venda_medio").desc_nulls_last(), *state)
    )
