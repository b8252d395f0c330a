"""Market history: markups, parities, ranks, changes and price levels over time.

These jobs read the monthly means (one row per month, region, state and
product), which are small and bounded by the survey's time span, so their
windows and self-joins operate on aggregated rows, never on raw lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fuelstat.functions.parsing import (
    GASOLINE,
    is_valid_month,
    month_from_index,
    month_index,
)
from fuelstat.functions.predicates import all_present
from fuelstat.functions.stats import count_ratio, exact_mean, exact_ratio, mean_from_parts
from fuelstat.operators import monthly
from fuelstat.plans import inputs
from fuelstat.schemas import MONTHLY_KEY

SERIES_KEY = ("regiao", "estado", "produto")


def markup_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retail-over-wholesale markup for every month, state and product both surveys cover."""
    return monthly.markup(
        inputs.retail_monthly(spark, data_dir), inputs.distribution_monthly(spark, data_dir)
    )


def ethanol_parity_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ethanol-to-gasoline ratio and advantage flag for every month and state."""
    parity = monthly.ethanol_parity(inputs.retail_monthly(spark, data_dir))
    return monthly.flag_ethanol_advantage(parity)


def ethanol_advantage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month: states with both prices, states where ethanol pays off, and the share."""
    history = ethanol_parity_history(spark, data_dir)
    counts = history.groupBy("mes").agg(
        F.count("razao_etanol_gasolina").alias("estados"),
        F.count(F.when(F.col("etanol_vantajoso"), F.lit(1))).alias("vantajosos"),
    )
    return counts.withColumn("share", count_ratio("vantajosos", "estados"))


def state_price_rank_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank of every state by mean pump price within each month and product, dearest first."""
    rows = inputs.retail_monthly(spark, data_dir).where(
        all_present(*MONTHLY_KEY, "valor_venda_medio")
    )
    w = Window.partitionBy("mes", "produto")
    return rows.select(
        *MONTHLY_KEY,
        "valor_venda_medio",
        F.rank().over(w.orderBy(F.desc("valor_venda_medio"))).cast("int").alias("posicao"),
        F.count(F.lit(1)).over(w).cast("int").alias("estados"),
    )


def series_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly means with a real month and a complete series key."""
    rows = inputs.retail_monthly(spark, data_dir)
    return rows.where(is_valid_month("mes") & all_present(*SERIES_KEY)).withColumn(
        "_m", month_index("mes")
    )


def _series_window():
    return Window.partitionBy(*SERIES_KEY).orderBy("_m")


def monthly_price_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month-over-month change of each state's mean pump price per product.

    The previous month is the calendar month just before; a gap is not
    bridged. A range frame of exactly one month back over the month index
    finds it within each series' window, so the means are read once.
    """
    rows = series_rows(spark, data_dir)
    previous = F.first("valor_venda_medio").over(_series_window().rangeBetween(-1, -1))
    with_previous = rows.withColumn("anterior", previous)
    change = (exact_ratio("valor_venda_medio", "anterior") - F.lit(1)).cast("decimal(38,6)")
    return with_previous.select(
        *MONTHLY_KEY, "valor_venda_medio", "anterior", change.alias("variacao")
    )


def product_price_ratio(
    spark: SparkSession,
    data_dir: str,
    produto_a: str = "GASOLINA ADITIVADA",
    produto_b: str = GASOLINE,
) -> DataFrame:
    """Ratio of one product's mean pump price to another's per state and month."""
    return monthly.product_pair(inputs.retail_monthly(spark, data_dir), produto_a, produto_b)


def price_index(spark: SparkSession, data_dir: str, base_month: str = "2020-01") -> DataFrame:
    """Pump price index per state and product, the base month equal to 100."""
    rows = inputs.retail_monthly(spark, data_dir).where(
        all_present(*SERIES_KEY, "valor_venda_medio")
    )
    base = F.max(F.when(F.col("mes") == base_month, F.col("valor_venda_medio"))).over(
        Window.partitionBy(*SERIES_KEY)
    )
    with_base = rows.withColumn("_base", base).where(
        F.col("_base").isNotNull() & (F.col("_base") != 0)
    )
    indice = exact_ratio(F.col("valor_venda_medio") * F.lit(100), F.col("_base"))
    return with_base.select(*SERIES_KEY, "mes", indice.alias("indice"))


def missing_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Months without a price strictly between a series' first and last priced month.

    Each priced month looks at the next priced month of its series; the
    months in between are the gaps, so no calendar is joined back.
    """
    rows = series_rows(spark, data_dir).where(F.col("valor_venda_medio").isNotNull())
    following = rows.withColumn("_next", F.lead("_m").over(_series_window()))
    gaps = following.where(F.col("_next") - F.col("_m") > 1).select(
        *SERIES_KEY,
        F.explode(F.sequence(F.col("_m") + 1, F.col("_next") - 1)).alias("_gap"),
    )
    return gaps.select(*SERIES_KEY, month_from_index("_gap").alias("mes"))


def unmatched_market_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys found in only one of the two monthly aggregates, in months both cover.

    One full outer join of the two key sets marks each key's sides; a window
    over each month tells whether both surveys cover it.
    """
    r = inputs.retail_monthly(spark, data_dir).where(all_present(*MONTHLY_KEY)).select(
        *MONTHLY_KEY, F.lit(True).alias("_r")
    )
    d = inputs.distribution_monthly(spark, data_dir).where(all_present(*MONTHLY_KEY)).select(
        *MONTHLY_KEY, F.lit(True).alias("_d")
    )
    joined = r.join(d, list(MONTHLY_KEY), "full_outer")
    month = Window.partitionBy("mes")
    covered = F.max(F.col("_r").isNotNull()).over(month) & F.max(F.col("_d").isNotNull()).over(
        month
    )
    lado = F.when(F.col("_d").isNull(), F.lit("varejo")).otherwise(F.lit("distribuicao"))
    return (
        joined.withColumn("_covered", covered)
        .where(F.col("_covered") & (F.col("_r").isNull() | F.col("_d").isNull()))
        .select(*MONTHLY_KEY, lado.alias("lado"))
    )


def rolling_quarter_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean pump price over each month and the two calendar months before it.

    Observations are pooled: the sums and counts of the three months are
    added before dividing, so each price weighs the same.
    """
    cleaned = inputs.cleaned_retail(spark, data_dir).where(
        all_present(*SERIES_KEY, "valor_venda") & is_valid_month("mes")
    )
    parts = cleaned.groupBy(*SERIES_KEY, "mes").agg(
        F.sum("valor_venda").alias("_s"), F.count("valor_venda").alias("_n")
    ).withColumn("_m", month_index("mes"))
    w = Window.partitionBy(*SERIES_KEY).orderBy("_m").rangeBetween(-2, 0)
    pooled = parts.select(
        *SERIES_KEY,
        "mes",
        F.sum("_s").over(w).alias("_s3"),
        F.sum("_n").over(w).alias("_n3"),
    )
    return pooled.select(
        *SERIES_KEY,
        "mes",
        F.col("_n3").cast("bigint").alias("n_precos"),
        mean_from_parts("_s3", "_n3").alias("media_trimestral"),
    )


def national_monthly_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """National mean pump price per month and product, every observation weighing the same."""
    cleaned = inputs.cleaned_retail(spark, data_dir)
    return cleaned.groupBy("mes", "produto").agg(
        exact_mean("valor_venda").alias("valor_venda_medio"),
        F.count("valor_venda").alias("n_precos"),
        F.count_distinct("estado").alias("estados"),
    )


def region_state_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean pump price per month and product for the country, each region and each state.

    The lines are summed per state first, so only these few sums are repeated for
    the three levels; the grouping id tells a level's NULL apart from a NULL in the data.
    """
    cleaned = inputs.cleaned_retail(spark, data_dir).where(all_present("mes", "produto"))
    sums = cleaned.groupBy(*MONTHLY_KEY).agg(
        F.sum("valor_venda").alias("_s"), F.count("valor_venda").alias("_n")
    )
    grouped = sums.groupingSets(
        [["mes", "produto"], ["mes", "produto", "regiao"], ["mes", "produto", "regiao", "estado"]],
        "mes",
        "produto",
        "regiao",
        "estado",
    ).agg(
        mean_from_parts(F.sum("_s"), F.sum("_n")).alias("valor_venda_medio"),
        F.sum("_n").alias("n_precos"),
        F.grouping("regiao").alias("_no_region"),
        F.grouping("estado").alias("_no_state"),
    )
    nivel = (
        F.when(F.col("_no_region") == 1, F.lit("pais"))
        .when(F.col("_no_state") == 1, F.lit("regiao"))
        .otherwise(F.lit("estado"))
    )
    return grouped.select(
        nivel.alias("nivel"), "mes", "produto", "regiao", "estado", "valor_venda_medio", "n_precos"
    )


def price_dispersion_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, lowest, highest and sample standard deviation of pump prices per key."""
    cleaned = inputs.cleaned_retail(spark, data_dir)
    return cleaned.groupBy(*MONTHLY_KEY).agg(
        F.count("valor_venda").alias("n_precos"),
        F.min("valor_venda").alias("minimo"),
        F.max("valor_venda").alias("maximo"),
        F.stddev_samp(F.col("valor_venda").cast("double")).alias("desvio"),
    )


MUNICIPAL_KEY = ("mes", "estado", "municipio", "produto")


def municipal_monthly_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean pump price, price count and station count per month, municipality and product."""
    cleaned = inputs.cleaned_retail(spark, data_dir)
    return cleaned.groupBy(*MUNICIPAL_KEY).agg(
        exact_mean("valor_venda").alias("media"),
        F.count("valor_venda").alias("n_precos"),
        F.count_distinct("cnpj_revenda").alias("postos"),
    )


def municipal_wholesale_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean wholesale price per month, municipality and product."""
    return (
        inputs.cleaned_distribution(spark, data_dir)
        .where(all_present(*MUNICIPAL_KEY))
        .groupBy(*MUNICIPAL_KEY)
        .agg(exact_mean("preco_medio").alias("media_distribuicao"))
    )


def municipal_markup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retail-over-wholesale markup per municipality, month and product."""
    retail = (
        inputs.cleaned_retail(spark, data_dir)
        .where(all_present(*MUNICIPAL_KEY))
        .groupBy(*MUNICIPAL_KEY)
        .agg(exact_mean("valor_venda").alias("media_venda"))
    )
    joined = retail.join(municipal_wholesale_means(spark, data_dir), list(MUNICIPAL_KEY), "inner")
    return joined.select(
        *MUNICIPAL_KEY,
        "media_venda",
        "media_distribuicao",
        exact_ratio("media_venda", "media_distribuicao").alias("agio"),
    )


def weekly_state_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean pump price per survey week (starting Monday), state and product."""
    cleaned = inputs.cleaned_retail(spark, data_dir).where(
        all_present("data", "estado", "produto", "valor_venda")
    )
    monday = F.date_sub(F.col("data"), (F.dayofweek("data") + 5) % 7)
    # Nearly every price has a station and week of its own, so adding up before the
    # shuffle would only fill each task's memory.
    return (
        cleaned.select(monday.alias("semana"), "regiao", "estado", "produto", "valor_venda", "cnpj_revenda")
        .repartition("semana", "estado", "produto")
        .groupBy("semana", "regiao", "estado", "produto")
        .agg(
            F.count("valor_venda").alias("n_precos"),
            exact_mean("valor_venda").alias("media"),
            F.count_distinct("cnpj_revenda").alias("postos"),
        )
    )


def wholesale_dispersion(spark: SparkSession, data_dir: str) -> DataFrame:
    """How uneven wholesale prices are inside each state, per month and product."""
    rows = inputs.cleaned_distribution(spark, data_dir).where(
        all_present("mes", "estado", "produto", "preco_medio")
    )
    cv = F.when(
        F.col("desvio_padrao").isNotNull() & (F.col("preco_medio") > 0),
        F.col("desvio_padrao").cast("double") / F.col("preco_medio").cast("double"),
    )
    return rows.groupBy("mes", "estado", "produto").agg(
        F.count(F.lit(1)).alias("municipios"),
        F.min("preco_medio").alias("minimo"),
        F.max("preco_medio").alias("maximo"),
        F.avg(cv).alias("cv_medio"),
    )


def cheapest_municipalities(
    spark: SparkSession,
    data_dir: str,
    month: str = "2023-06",
    product: str = GASOLINE,
    k: int = 5,
) -> DataFrame:
    """The ``k`` municipalities with the lowest mean pump price in each state."""
    rows = inputs.retail_of_month(spark, data_dir, month, [product]).where(
        all_present("estado", "municipio", "valor_venda")
    )
    means = rows.groupBy("estado", "municipio").agg(
        exact_mean("valor_venda").alias("media"), F.count(F.lit(1)).alias("n")
    )
    w = Window.partitionBy("estado").orderBy(F.asc("media"), F.asc("municipio"))
    ranked = means.withColumn("posicao", F.row_number().over(w).cast("int"))
    return ranked.where(F.col("posicao") <= k).select("estado", "posicao", "municipio", "media", "n")


def annual_price_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year-over-year change of each state's mean pump price per product.

    Each month is compared with the same calendar month one year before;
    a missing month gives no comparison rather than bridging to another.
    """
    rows = series_rows(spark, data_dir)
    year_before = F.first("valor_venda_medio").over(_series_window().rangeBetween(-12, -12))
    # A month with a row one year before has a non-empty frame.
    present = F.count(F.lit(1)).over(_series_window().rangeBetween(-12, -12))
    with_year = rows.withColumn("ano_anterior", year_before).withColumn("_present", present)
    change = (exact_ratio("valor_venda_medio", "ano_anterior") - F.lit(1)).cast("decimal(38,6)")
    return with_year.where(F.col("_present") > 0).select(
        *MONTHLY_KEY, "valor_venda_medio", "ano_anterior", change.alias("variacao_anual")
    )
