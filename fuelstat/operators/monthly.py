"""Monthly means and the market comparisons built on them.

Both monthly aggregates group by the key ``(mes, regiao, estado, produto)``
and take the exact decimal mean, so every observation weighs the same. Spark
aggregates partially on the map side, so a hot key (one state or product
holding a large share of the rows) costs one partial row per task, not a hot
reducer. The aggregates are small (one row per month, state and product), and
joins between them are left to the optimiser and adaptive execution.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fuelstat.functions.parsing import ETHANOL, GASOLINE
from fuelstat.functions.predicates import all_present
from fuelstat.functions.stats import exact_mean, exact_ratio
from fuelstat.schemas import MONTHLY_KEY

ETHANOL_ADVANTAGE_THRESHOLD = "0.70"


def retail_monthly_means(retail: DataFrame, with_count: bool = False) -> DataFrame:
    """Mean pump price per month, region, state and product; NULL keys form groups."""
    aggs = [exact_mean("valor_venda").alias("valor_venda_medio")]
    if with_count:
        aggs.insert(0, F.count("valor_venda").alias("n_precos"))
    return retail.groupBy(*MONTHLY_KEY).agg(*aggs)


def distribution_monthly_means(distribution: DataFrame) -> DataFrame:
    """Mean wholesale price per month, region, state and product: a mean of municipal means."""
    return distribution.groupBy(*MONTHLY_KEY).agg(
        exact_mean("preco_medio").alias("valor_distribuicao_medio")
    )


def display_order(df: DataFrame) -> DataFrame:
    """Month descending, then region, state and product ascending."""
    return df.orderBy(F.desc("mes"), "regiao", "estado", "produto")


def price_ranking(monthly: DataFrame, measure: str, month: str, product: str) -> DataFrame:
    """States of one month and product, dearest first, NULL means last."""
    return (
        monthly.where((F.col("mes") == month) & (F.col("produto") == product))
        .select("regiao", "estado", measure)
        .orderBy(F.col(measure).desc_nulls_last(), "regiao", "estado")
    )


def join_markets(retail_monthly: DataFrame, distribution_monthly: DataFrame) -> DataFrame:
    """Keys present in both aggregates, with the retail-over-wholesale markup.

    An inner equi-join on the full key: unmatched keys and NULL key parts drop
    out, and the ratio is NULL when the wholesale mean is 0 or missing.
    """
    keyed_r = retail_monthly.where(all_present(*MONTHLY_KEY))
    keyed_d = distribution_monthly.where(all_present(*MONTHLY_KEY))
    joined = keyed_r.join(keyed_d, list(MONTHLY_KEY), "inner")
    return joined.select(
        *MONTHLY_KEY,
        "valor_venda_medio",
        "valor_distribuicao_medio",
        exact_ratio("valor_venda_medio", "valor_distribuicao_medio").alias("agio_preco_medio"),
    )


def markup(
    retail_monthly: DataFrame,
    distribution_monthly: DataFrame,
    month: str | None = None,
    product: str | None = None,
) -> DataFrame:
    """Markup rows, optionally for one month and product.

    The filters are applied to both inputs before the join, so they reach
    both scans.
    """
    r, d = retail_monthly, distribution_monthly
    if month is not None:
        r, d = r.where(F.col("mes") == month), d.where(F.col("mes") == month)
    if product is not None:
        r, d = r.where(F.col("produto") == product), d.where(F.col("produto") == product)
    return join_markets(r, d).select(*MONTHLY_KEY, "agio_preco_medio")


def product_pair(
    retail_monthly: DataFrame,
    product_a: str,
    product_b: str,
    month: str | None = None,
) -> DataFrame:
    """Means of two products side by side per month, region and state, and their ratio.

    Both products come from one scan: the monthly rows of the two products
    are folded per (month, region, state) with conditional aggregates, so
    the retail data is read once rather than once per product. Keys with a
    NULL part drop out; a key needs a row for each product.
    """
    key = ["mes", "regiao", "estado"]
    base = retail_monthly.where(
        all_present(*key) & F.col("produto").isin(product_a, product_b)
    )
    if month is not None:
        base = base.where(F.col("mes") == month)
    is_a, is_b = F.col("produto") == product_a, F.col("produto") == product_b
    folded = base.groupBy(*key).agg(
        F.max(F.when(is_a, F.lit(1))).alias("_has_a"),
        F.max(F.when(is_b, F.lit(1))).alias("_has_b"),
        F.max(F.when(is_a, F.col("valor_venda_medio"))).alias("media_a"),
        F.max(F.when(is_b, F.col("valor_venda_medio"))).alias("media_b"),
    )
    both = folded.where(F.col("_has_a").isNotNull() & F.col("_has_b").isNotNull())
    return both.select(
        *key, "media_a", "media_b", exact_ratio("media_a", "media_b").alias("razao")
    )


def ethanol_parity(retail_monthly: DataFrame, month: str | None = None) -> DataFrame:
    """Ethanol mean over gasoline mean per month and state."""
    pair = product_pair(retail_monthly, ETHANOL, GASOLINE, month)
    return pair.select("mes", "regiao", "estado", F.col("razao").alias("razao_etanol_gasolina"))


def flag_ethanol_advantage(parity: DataFrame, threshold=ETHANOL_ADVANTAGE_THRESHOLD) -> DataFrame:
    """Adds ``etanol_vantajoso``: the ratio strictly below ``threshold`` (NULL stays NULL)."""
    limit = F.lit(str(threshold)).cast("decimal(38,6)")
    return parity.withColumn("etanol_vantajoso", F.col("razao_etanol_gasolina") < limit)
