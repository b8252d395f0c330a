"""Station and brand views: coverage, brand counts and switches, latest prices,
margins, premiums and positions.

A station is identified by the exact text of its tax id. Aggregations group
by station first, so windows run over a station's or a municipality's
aggregated rows, never over one unbounded group of raw lines: a hot
municipality or brand is reduced by map-side partial aggregation before any
shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fuelstat.functions.ordering import date_of_key, date_price_key, price_of_key
from fuelstat.functions.parsing import GASOLINE
from fuelstat.functions.predicates import all_present
from fuelstat.functions.stats import count_ratio, exact_mean, exact_ratio, mean_from_parts, widen
from fuelstat.functions.taxid import company_root, tax_id_digits, tax_id_is_valid
from fuelstat.operators.components import connected_components
from fuelstat.plans import inputs
from fuelstat.plans.storage import STATION_ATTRIBUTES, station_periods
from fuelstat.schemas import RATIO_TYPE
from fuelstat.session import cut_lineage
from fuelstat.sources import raw

UNBRANDED = "BRANCA"


def surveyed_stations_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price lines, stations and products surveyed per month and state."""
    cleaned = inputs.cleaned_retail(spark, data_dir)
    return cleaned.groupBy("mes", "estado").agg(
        F.count(F.lit(1)).alias("linhas"),
        F.count_distinct("cnpj_revenda").alias("postos"),
        F.count_distinct("produto").alias("produtos"),
    )


def stations_per_brand_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct stations per brand within each state over all history."""
    rows = raw.retail_raw(spark, data_dir)
    return rows.groupBy("estado", "bandeira").agg(F.count_distinct("cnpj_revenda").alias("postos"))


def top_brands_per_state(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """The ``k`` brands with the most distinct stations in each state."""
    counts = stations_per_brand_by_state(spark, data_dir).where(all_present("estado", "bandeira"))
    w = Window.partitionBy("estado").orderBy(F.desc("postos"), F.asc("bandeira"))
    ranked = counts.withColumn("posicao", F.row_number().over(w).cast("int"))
    return ranked.where(F.col("posicao") <= k).select("estado", "posicao", "bandeira", "postos")


def approx_stations_per_brand(
    spark: SparkSession, data_dir: str, relative_error: float = 0.01
) -> DataFrame:
    """Approximate distinct stations per brand, from mergeable HyperLogLog++ sketches."""
    rows = raw.retail_raw(spark, data_dir)
    return (
        rows.groupBy("bandeira")
        .agg(F.approx_count_distinct("cnpj_revenda", relative_error).alias("c_aprox"))
        .orderBy(F.desc("c_aprox"), F.asc_nulls_last("bandeira"))
    )


def station_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Survey history of each station: span, lines, months, products and latest brand.

    The latest brand comes from one row per (station, brand) with that
    brand's last date (a hash aggregation over the lines); only those few
    rows are compared per station.
    """
    rows = inputs.cleaned_retail(spark, data_dir).where(F.col("cnpj_revenda").isNotNull())
    history = rows.groupBy("cnpj_revenda").agg(
        F.min("data").alias("primeira"),
        F.max("data").alias("ultima"),
        F.count(F.lit(1)).alias("linhas"),
        F.count_distinct(F.when(F.col("mes").rlike(r"^\d{4}-\d{2}$"), F.col("mes"))).alias("meses"),
        F.count_distinct("produto").alias("produtos"),
    )
    last_per_brand = (
        rows.where(all_present("data", "bandeira"))
        .groupBy("cnpj_revenda", "bandeira")
        .agg(F.max("data").alias("_ultima"))
    )
    latest = last_per_brand.groupBy("cnpj_revenda").agg(
        F.max(F.struct("_ultima", "bandeira")).getField("bandeira").alias("bandeira_atual")
    )
    return history.join(latest, "cnpj_revenda", "left").select(
        "cnpj_revenda", "primeira", "ultima", "linhas", "meses", "produtos", "bandeira_atual"
    )


def station_latest_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most recent pump price of every product at every station.

    The latest date wins, then the greatest price on it, then the greatest
    non-null brand among those rows. Lines are first reduced by a hash
    aggregation to one (date, price) key per station, product and brand;
    the brand is then chosen among those few rows.
    """
    rows = inputs.cleaned_retail(spark, data_dir).where(
        all_present("cnpj_revenda", "produto", "data", "valor_venda")
    )
    per_brand = rows.groupBy("cnpj_revenda", "produto", "bandeira").agg(
        F.max(date_price_key("data", "valor_venda")).alias("_k")
    )
    best = per_brand.groupBy("cnpj_revenda", "produto").agg(
        F.max(F.struct("_k", F.col("bandeira").isNotNull().alias("_named"), "bandeira")).alias("_b")
    )
    return best.select(
        "cnpj_revenda",
        "produto",
        date_of_key("_b._k").alias("data"),
        price_of_key("_b._k").alias("valor_venda"),
        F.col("_b.bandeira").alias("bandeira"),
    )


def brand_switches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every change of brand at a station, with the date it was first seen under the new one.

    Repeated observations are collapsed before the window, so each station's
    window holds at most one row per (date, brand).
    """
    rows = (
        inputs.cleaned_retail(spark, data_dir)
        .where(all_present("cnpj_revenda", "bandeira", "data"))
        .select("cnpj_revenda", "data", "bandeira")
        .distinct()
    )
    w = Window.partitionBy("cnpj_revenda").orderBy("data", "bandeira")
    paired = rows.withColumn("de", F.lag("bandeira").over(w))
    return paired.where(F.col("de").isNotNull() & (F.col("de") != F.col("bandeira"))).select(
        "cnpj_revenda", "data", "de", F.col("bandeira").alias("para")
    )


def station_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each station's mean gross margin and margin percentage per month and product."""
    rows = inputs.cleaned_retail(spark, data_dir).where(
        all_present("cnpj_revenda", "valor_venda", "valor_compra")
    )
    grouped = rows.groupBy("cnpj_revenda", "mes", "produto").agg(
        F.count(F.lit(1)).alias("n"),
        exact_mean(F.col("valor_venda") - F.col("valor_compra")).alias("_margem"),
        F.sum("valor_venda").alias("_venda"),
        F.sum("valor_compra").alias("_compra"),
    )
    pct = (exact_ratio(widen("_venda", 4), widen("_compra", 4)) - F.lit(1)).cast(RATIO_TYPE)
    return grouped.select(
        "cnpj_revenda",
        "mes",
        "produto",
        "n",
        F.col("_margem").cast(RATIO_TYPE).alias("margem_media"),
        pct.alias("margem_pct"),
    )


def brand_price_premium(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much dearer each brand is than unbranded stations in the same state, month and product."""
    rows = inputs.cleaned_retail(spark, data_dir).where(
        all_present("mes", "estado", "produto", "bandeira", "valor_venda")
    )
    key = ["mes", "estado", "produto"]
    means = rows.groupBy(*key, "bandeira").agg(
        exact_mean("valor_venda").alias("media"), F.count(F.lit(1)).alias("n")
    )
    unbranded = means.where(F.col("bandeira") == UNBRANDED).select(
        *key, F.col("media").alias("media_branca")
    )
    branded = means.where(F.col("bandeira") != UNBRANDED)
    joined = branded.join(unbranded, key, "inner")
    return joined.select(
        *key,
        "bandeira",
        "n",
        "media",
        "media_branca",
        exact_ratio("media", "media_branca").alias("premio"),
    )


def brand_share_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each brand's share of the distinct stations surveyed in each year."""
    rows = (
        inputs.cleaned_retail(spark, data_dir)
        .where(all_present("data", "cnpj_revenda"))
        .select(F.year("data").alias("ano"), "bandeira", "cnpj_revenda")
    )
    per_brand = rows.groupBy("ano", "bandeira").agg(F.count_distinct("cnpj_revenda").alias("postos"))
    per_year = rows.groupBy("ano").agg(F.count_distinct("cnpj_revenda").alias("total"))
    joined = per_brand.join(per_year, "ano", "inner")
    return joined.select(
        "ano", "bandeira", "postos", "total", count_ratio("postos", "total").alias("share")
    )


def cheapest_stations(
    spark: SparkSession,
    data_dir: str,
    month: str = "2023-06",
    product: str = GASOLINE,
    k: int = 5,
) -> DataFrame:
    """The ``k`` stations with the lowest mean price in every municipality, for consumers."""
    rows = inputs.retail_of_month(spark, data_dir, month, [product]).where(
        all_present("estado", "municipio", "cnpj_revenda", "valor_venda")
    )
    # Sums per station and company-name spelling first (a hash aggregation
    # over the lines), then the greatest name among the few spellings.
    key = ["estado", "municipio", "cnpj_revenda"]
    per_name = rows.groupBy(*key, "revenda").agg(
        F.sum("valor_venda").alias("_s"), F.count("valor_venda").alias("_n")
    )
    stations = per_name.groupBy(*key).agg(
        mean_from_parts(F.sum("_s"), F.sum("_n")).cast(RATIO_TYPE).alias("media"),
        F.max("revenda").alias("revenda"),
    )
    w = Window.partitionBy("estado", "municipio").orderBy(F.asc("media"), F.asc("cnpj_revenda"))
    ranked = stations.withColumn("posicao", F.row_number().over(w).cast("int"))
    return ranked.where(F.col("posicao") <= k).select(
        "estado", "municipio", "posicao", "cnpj_revenda", "revenda", "media"
    )


def station_price_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each station's monthly mean sits among its municipality's stations (0 cheapest, 1 dearest)."""
    key = ["mes", "estado", "municipio", "produto"]
    rows = inputs.cleaned_retail(spark, data_dir).where(
        all_present(*key, "cnpj_revenda", "valor_venda")
    )
    stations = rows.groupBy(*key, "cnpj_revenda").agg(
        exact_mean("valor_venda").cast(RATIO_TYPE).alias("media")
    )
    w = Window.partitionBy(*key)
    ranked = stations.select(
        *key,
        "cnpj_revenda",
        "media",
        F.count(F.lit(1)).over(w).alias("postos"),
        F.rank().over(w.orderBy("media")).alias("_r"),
    )
    posicao = F.when(F.col("postos") == 1, F.lit(0.0)).otherwise(
        (F.col("_r") - 1).cast("double") / (F.col("postos") - 1).cast("double")
    )
    return ranked.select(*key, "cnpj_revenda", "media", "postos", posicao.alias("posicao"))


def tax_id_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct tax id with its digits and whether its check digits are right."""
    rows = raw.retail_raw(spark, data_dir).where(F.col("cnpj_revenda").isNotNull())
    counts = rows.groupBy("cnpj_revenda").agg(F.count(F.lit(1)).alias("linhas"))
    with_digits = counts.withColumn("digitos", tax_id_digits("cnpj_revenda"))
    return with_digits.select(
        "cnpj_revenda", "digitos", tax_id_is_valid("digitos").alias("valido"), "linhas"
    )


def company_networks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stations grouped into companies by the 8-digit root of their tax id."""
    rows = raw.retail_raw(spark, data_dir).withColumn("_d", tax_id_digits("cnpj_revenda"))
    rows = rows.where(F.length("_d") == 14).withColumn("raiz", company_root("_d"))
    return rows.groupBy("raiz").agg(
        F.count_distinct("_d").alias("filiais"),
        F.count_distinct("estado").alias("estados"),
        F.count_distinct("bandeira").alias("bandeiras"),
        F.count(F.lit(1)).alias("linhas"),
    )


def station_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group tax-id spellings and records at one address into physical stations.

    Two tax ids are linked when their 14 digits are equal, or when rows of
    both share the same full address (state, municipality, street, number
    other than ``S/N``, postcode). Groups are connected components of these
    links; each is named by its smallest tax-id text.
    """
    address = ("estado", "municipio", "endereco_rua", "endereco_numero", "endereco_cep")
    lines = raw.retail_raw(spark, data_dir).where(F.col("cnpj_revenda").isNotNull())
    rows = cut_lineage(lines.select("cnpj_revenda", *address).distinct())  # few, and read many times below
    digits = tax_id_digits("cnpj_revenda")
    by_digits = rows.where(F.length(digits) == 14).select(
        "cnpj_revenda", F.concat(F.lit("D|"), digits).alias("key")
    )
    by_address = rows.where(
        all_present(*address) & (F.col("endereco_numero") != "S/N")
    ).select(
        "cnpj_revenda",
        F.concat(F.lit("A|"), F.to_json(F.array(*[F.col(c) for c in address]))).alias("key"),
    )
    itself = rows.select("cnpj_revenda", F.concat(F.lit("N|"), F.col("cnpj_revenda")).alias("key"))
    memberships = by_digits.unionByName(by_address).unionByName(itself)
    groups = connected_components(memberships, node="cnpj_revenda", key="key")
    sizes = groups.groupBy("component").agg(F.count(F.lit(1)).alias("tamanho"))
    return groups.join(sizes, "component").select(
        "cnpj_revenda", F.col("component").alias("grupo"), "tamanho"
    )


def brand_monthly_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """National mean pump price per brand, month and product, with prices and stations behind it.

    Every price line weighs the same; NULL brands, months and products form
    their own groups.
    """
    rows = inputs.cleaned_retail(spark, data_dir)
    return rows.groupBy("mes", "produto", "bandeira").agg(
        exact_mean("valor_venda").alias("media"),
        F.count("valor_venda").alias("n_precos"),
        F.count_distinct("cnpj_revenda").alias("postos"),
    )


def with_register(prices: DataFrame, periods: DataFrame) -> DataFrame:
    """``prices`` with the period of ``periods`` (cnpj_revenda, valido_de, ...) that holds each one's date.

    Rows before a station's first period are left out. Periods are looked up once
    per station and day, so however many prices a station has, its window holds days.
    """
    register = [c for c in periods.columns if c not in ("cnpj_revenda", "valido_ate")]
    days = prices.select("cnpj_revenda", "data").distinct().withColumn("_period", F.lit(None))
    starts = periods.select("cnpj_revenda", F.col("valido_de").alias("data"), F.struct(*register).alias("_period"))
    # at equal dates the period comes first
    so_far = Window.partitionBy("cnpj_revenda").orderBy("data", F.col("_period").isNull())
    found = (
        starts.unionByName(days)
        .withColumn("_now", F.last("_period", ignorenulls=True).over(so_far.rowsBetween(Window.unboundedPreceding, 0)))
        .where("_period is null and _now is not null")
        .select("cnpj_revenda", "data", "_now.*")
    )
    return prices.join(found, ["cnpj_revenda", "data"])


def prices_with_register(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every dated price of a known station, with the name, address and brand that the station had that day."""
    retail = inputs.cleaned_retail(spark, data_dir)
    own = ("cnpj_revenda", "mes", "data", "produto", "valor_venda", "valor_compra", "unidade_medida")
    prices = retail.where(all_present("cnpj_revenda", "data")).select(*own)
    return with_register(prices, station_periods(retail)).select(*own, "valido_de", *STATION_ATTRIBUTES)
