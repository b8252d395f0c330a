"""Data-quality reports on the deliveries: late and repeated lines, row
conservation through cleaning, parse and recode failures, purchase-price
coverage, outliers and robust order statistics.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fuelstat.functions.parsing import repair_product
from fuelstat.functions.stats import count_ratio, exact_mean
from fuelstat.operators import cleaning, quantiles
from fuelstat.plans import inputs
from fuelstat.schemas import MONTHLY_KEY, RETAIL_SURVEY_COLUMNS, SOURCE_FILE
from fuelstat.session import broadcast_if_small, cut_lineage
from fuelstat.sources import raw

# Delivered retail files are named ca-<year>-<half>.csv, half 01 covering
# January to June and 02 July to December.
RETAIL_FILE_NAME = r"^ca-(\d{4})-(0[12])\.csv$"


def late_rows_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivery file: lines dated before or after its half-year, and lines without a date."""
    rows = inputs.cleaned_retail(spark, data_dir, keep_source=True)
    year = F.regexp_extract(SOURCE_FILE, RETAIL_FILE_NAME, 1)
    half = F.regexp_extract(SOURCE_FILE, RETAIL_FILE_NAME, 2)
    start = F.when(year != "", year.cast("int") * 12 + (half.cast("int") - 1) * 6)
    month = F.year("data") * 12 + F.month("data") - 1
    flagged = rows.select(
        SOURCE_FILE,
        (month < start).alias("_early"),
        (month > start + 5).alias("_late"),
        F.col("data").isNull().alias("_none"),
    )

    def count_true(c):
        return F.count(F.when(F.col(c), F.lit(1)))

    return flagged.groupBy(SOURCE_FILE).agg(
        F.count(F.lit(1)).alias("linhas"),
        count_true("_early").alias("atrasadas"),
        count_true("_late").alias("adiantadas"),
        count_true("_none").alias("sem_data"),
    )


def dedupe_retail_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per distinct survey line, with the first file that carried it and its copies.

    Equal lines meet by station. Files list their lines by station, and lines that
    stay together in the shuffle compress far better than scattered ones.
    """
    rows = raw.retail_raw(spark, data_dir).repartition("municipio", "cnpj_revenda")
    return rows.groupBy(*RETAIL_SURVEY_COLUMNS).agg(
        F.min(SOURCE_FILE).alias(SOURCE_FILE), F.count(F.lit(1)).alias("copies")
    )


def line_digest(*columns: str) -> Column:
    """128 bits that tell lines apart by the exact text of ``columns``, nulls included."""
    lengths = F.concat_ws(",", *[F.coalesce(F.length(c).cast("string"), F.lit("-")) for c in columns])
    return F.substring(F.unhex(F.sha2(F.concat_ws(":", lengths, F.concat_ws("", *columns)), 256)), 1, 16)


def duplicate_lines_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivery file: lines, distinct lines, repeats and lines already delivered earlier.

    Lines are compared by digests, so their text is never shuffled. They are
    first reduced to one row per (line, file); a window over each distinct line
    then finds the first file that carried it. A line occurs in few files, so
    these windows stay small.
    """
    rows = raw.retail_raw(spark, data_dir).select(line_digest(*RETAIL_SURVEY_COLUMNS).alias("_line"), SOURCE_FILE)
    per_file = rows.groupBy("_line", SOURCE_FILE).agg(F.count(F.lit(1)).alias("_copies"))
    first = F.min(SOURCE_FILE).over(Window.partitionBy("_line"))
    marked = per_file.select(
        SOURCE_FILE, "_copies", (first < F.col(SOURCE_FILE)).alias("_earlier")
    )
    report = marked.groupBy(SOURCE_FILE).agg(
        F.sum("_copies").alias("linhas"),
        F.count(F.lit(1)).alias("distintas"),
        F.count(F.when(F.col("_earlier"), F.lit(1))).alias("ja_entregues"),
    )
    return report.select(
        SOURCE_FILE,
        F.col("linhas").cast("bigint"),
        "distintas",
        (F.col("linhas") - F.col("distintas")).cast("bigint").alias("repetidas"),
        "ja_entregues",
    )


def cleaning_row_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw and cleaned row counts per product label, side by side.

    The cleaned label is a function of the raw label, so the cleaned counts
    are derived from the raw counts without a second scan.
    """
    raw_counts = raw.retail_raw(spark, data_dir).groupBy("produto").agg(
        F.count(F.lit(1)).alias("raw_n")
    )
    clean_counts = raw_counts.groupBy(repair_product("produto").alias("produto")).agg(
        F.sum("raw_n").alias("clean_n")
    )
    joined = raw_counts.join(
        clean_counts, raw_counts["produto"].eqNullSafe(clean_counts["produto"]), "full_outer"
    )
    return joined.select(
        F.coalesce(raw_counts["produto"], clean_counts["produto"]).alias("produto"),
        F.coalesce(F.col("raw_n"), F.lit(0)).cast("bigint").alias("raw_n"),
        F.coalesce(F.col("clean_n"), F.lit(0)).cast("bigint").alias("clean_n"),
    )


def purchase_price_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of retail lines with a usable purchase price, per year and product."""
    rows = inputs.cleaned_retail(spark, data_dir).where(F.col("data").isNotNull())
    grouped = rows.groupBy(F.year("data").alias("ano"), "produto").agg(
        F.count(F.lit(1)).alias("linhas"), F.count("valor_compra").alias("com_compra")
    )
    return grouped.withColumn("share", count_ratio("com_compra", "linhas"))


def distribution_recode_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wholesale names that fail recoding, by column and raw value, with the rows affected."""
    return cleaning.distribution_recode_rejects(
        raw.distribution_raw(spark, data_dir),
        raw.state_codes(spark, data_dir),
        raw.product_codes(spark, data_dir),
    )


# Letters with accents in upper-case Portuguese names, and the same without.
ACCENTED, PLAIN = "ÁÀÂÃÄÉÈÊËÍÌÎÏÓÒÔÕÖÚÙÛÜÇÑ", "AAAAAEEEEIIIIOOOOOUUUUCN"


def recode_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dictionary names nearest to each wholesale name that fails recoding, by single-character edits.

    Case and accents do not count. Only distinct names are compared, each with
    the few names of its own dictionary; equally near ones are all suggested.
    """
    states, products = raw.state_codes(spark, data_dir), raw.product_codes(spark, data_dir)
    names = lambda column, table, name, code: table.groupBy(F.col(name).alias("sugestao")).agg(
        F.min(code).alias("codigo"), F.lit(column).alias("_coluna")
    )
    dictionary = (
        names("produto", products, "nome_distribuicao", "produto")
        .unionAll(names("regiao", states, "regiao_nome", "regiao"))
        .unionAll(names("estado", states, "estado_nome", "estado"))
    )
    plain = lambda name: F.translate(F.upper(name), ACCENTED, PLAIN)
    nearest = Window.partitionBy("coluna", "valor")
    return (
        distribution_recode_rejects(spark, data_dir)
        .where("valor is not null")
        .join(broadcast_if_small(dictionary), F.col("coluna") == F.col("_coluna"))
        .withColumn("distancia", F.levenshtein(plain("valor"), plain("sugestao")))
        .withColumn("_least", F.min("distancia").over(nearest))
        .where(F.col("distancia") == F.col("_least"))
        .select("coluna", "valor", "n", "sugestao", "codigo", "distancia")
    )


def price_outliers(spark: SparkSession, data_dir: str, sigmas: float = 4.0) -> DataFrame:
    """Price lines more than ``sigmas`` sample standard deviations from their group's mean.

    Group statistics are computed once and stored in the checkpoint folder;
    they hold one row per month, state and product, so after a size check
    they are broadcast to the scan of the lines, and a hot group needs no
    shuffle of its lines.
    """
    rows = inputs.cleaned_retail(spark, data_dir).where(F.col("valor_venda").isNotNull())
    stats = (
        rows.groupBy(*MONTHLY_KEY)
        .agg(
            F.count("valor_venda").alias("_n"),
            exact_mean("valor_venda").alias("_media"),
            F.stddev_samp(F.col("valor_venda").cast("double")).alias("_desvio"),
        )
        .where((F.col("_n") >= 3) & (F.col("_desvio") > 0))
        .select(*[F.col(k).alias("_" + k) for k in MONTHLY_KEY], "_media", "_desvio")
    )
    stats = broadcast_if_small(cut_lineage(stats))
    cond = None
    for k in MONTHLY_KEY:
        c = F.col(k).eqNullSafe(F.col("_" + k))
        cond = c if cond is None else cond & c
    joined = rows.join(stats, cond, "inner")
    diff = (F.col("valor_venda") - F.col("_media")).cast("double")
    return joined.where(F.abs(diff) > F.lit(sigmas) * F.col("_desvio")).select(
        *MONTHLY_KEY,
        "cnpj_revenda",
        "data",
        "valor_venda",
        (diff / F.col("_desvio")).alias("z"),
    )


def exact_price_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact lower median pump price per month, region, state and product."""
    cleaned = inputs.cleaned_retail(spark, data_dir)
    return quantiles.exact_lower_quantile(cleaned, MONTHLY_KEY, "valor_venda", 0.5, "mediana")


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of pump prices per month, state and product."""
    cleaned = inputs.cleaned_retail(spark, data_dir)
    return quantiles.approx_quantiles(
        cleaned, MONTHLY_KEY, "valor_venda", {"p50": 0.5, "p90": 0.9}
    )
