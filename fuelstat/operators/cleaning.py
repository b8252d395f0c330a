"""Cleaning: raw survey lines to typed, recoded rows.

Retail cleaning is a single projection with no shuffle: it keeps every row,
derives the month key from the date text, types the date and both prices and
repairs the misspelt ethanol label. Wholesale cleaning drops lines without a
price and recodes product, region and state names to the retail codes
through the two dictionary tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fuelstat.functions.parsing import (
    ETHANOL,
    MISSPELT_ETHANOL,
    distribution_price,
    is_missing_price,
    month_key,
    repair_product,
    retail_price,
    survey_date,
)
from fuelstat.schemas import (
    DISTRIBUTION_COLUMNS,
    RETAIL_COLUMNS,
    RETAIL_SURVEY_COLUMNS,
    SOURCE_FILE,
)

# The seven retail products of the survey, as labelled in the files.
RETAIL_PRODUCTS = (
    "GASOLINA",
    "GASOLINA ADITIVADA",
    "ETANOL",
    "DIESEL",
    "DIESEL S10",
    "DIESEL S50",
    "GNV",
)


def retail_expressions() -> dict[str, Column]:
    """The typed retail columns as expressions over the raw text columns."""
    exprs = {c: F.col(c) for c in RETAIL_COLUMNS}
    exprs["mes"] = month_key("data")
    exprs["data"] = survey_date("data")
    exprs["valor_venda"] = retail_price("valor_venda")
    exprs["valor_compra"] = retail_price("valor_compra")
    exprs["produto"] = repair_product("produto")
    return exprs


def clean_retail(raw: DataFrame, keep_source: bool = False, products=None) -> DataFrame:
    """Type and repair every raw retail line; one output row per input row.

    Columns follow the stored table's order, with ``produto`` last. With
    ``keep_source`` the delivered file name ``arquivo`` is kept at the end.
    With ``products`` only those known products are kept, matched as the
    per-product backfill matches them (see :func:`product_slice_filter`).
    """
    if products is not None:
        raw = raw.where(_any_product(products))
    exprs = retail_expressions()
    cols = [exprs[c].alias(c) for c in RETAIL_COLUMNS]
    if keep_source:
        cols.append(F.col(SOURCE_FILE))
    return raw.select(*cols)


def product_slice_filter(product: str) -> Column:
    """Raw rows of one known product, as loaded by the per-product backfill.

    Labels must match exactly, except that ethanol also accepts the misspelt
    label and padded spellings of either.
    """
    if product == ETHANOL:
        return F.trim(F.col("produto")).isin(ETHANOL, MISSPELT_ETHANOL)
    return F.col("produto") == F.lit(product)


def clean_retail_slice(raw: DataFrame, product: str, keep_source: bool = False) -> DataFrame:
    """The cleaned rows of one known product."""
    return clean_retail(raw.where(product_slice_filter(product)), keep_source)


def _any_product(products) -> Column:
    cond = F.lit(False)
    for p in products:
        cond = cond | product_slice_filter(p)
    return cond


def clean_known_products(raw: DataFrame, products=RETAIL_PRODUCTS) -> DataFrame:
    """Cleaned rows of the known products only, in one pass (the union of the slices)."""
    return clean_retail(raw, products=products)


def retail_parse_flags(raw: DataFrame) -> DataFrame:
    """Raw lines plus three flags telling whether the date or a price failed to parse.

    A NULL raw value is not a problem; a non-null value that parses to NULL is.
    """
    def bad(text: str, parsed: Column) -> Column:
        return F.col(text).isNotNull() & parsed.isNull()

    return raw.select(
        "*",
        bad("data", survey_date("data")).alias("bad_date"),
        bad("valor_venda", retail_price("valor_venda")).alias("bad_venda"),
        bad("valor_compra", retail_price("valor_compra")).alias("bad_compra"),
    )


def retail_parse_rejects(raw: DataFrame) -> DataFrame:
    """Raw lines with at least one parse problem, with the three flags."""
    flagged = retail_parse_flags(raw)
    return flagged.where(F.col("bad_date") | F.col("bad_venda") | F.col("bad_compra"))


def _region_codes(state_codes: DataFrame) -> DataFrame:
    return state_codes.groupBy("regiao_nome").agg(F.min("regiao").alias("regiao_code"))


def recode_names(
    df: DataFrame, state_codes: DataFrame, product_codes: DataFrame
) -> DataFrame:
    """Replace wholesale product, region and state names by their retail codes.

    Matching is exact; any other name, including case, accent or spacing
    variants, becomes NULL. The dictionaries are small files, so the
    optimiser's size estimate (and adaptive execution's runtime size) makes
    these broadcast joins and the large side is never shuffled; a dictionary
    beyond the broadcast threshold would fall back to a shuffle join.
    """
    products = product_codes.select(
        F.col("nome_distribuicao").alias("_produto_nome"),
        F.col("produto").alias("_produto_code"),
    )
    states = state_codes.select(
        F.col("estado_nome").alias("_estado_nome"), F.col("estado").alias("_estado_code")
    )
    regions = _region_codes(state_codes).select(
        F.col("regiao_nome").alias("_regiao_nome"), F.col("regiao_code").alias("_regiao_code")
    )
    out = (
        df.join(products, F.col("produto") == F.col("_produto_nome"), "left")
        .join(regions, F.col("regiao") == F.col("_regiao_nome"), "left")
        .join(states, F.col("estado") == F.col("_estado_nome"), "left")
    )
    return (
        out.withColumn("produto", F.col("_produto_code"))
        .withColumn("regiao", F.col("_regiao_code"))
        .withColumn("estado", F.col("_estado_code"))
        .drop(
            "_produto_nome", "_produto_code", "_regiao_nome", "_regiao_code",
            "_estado_nome", "_estado_code",
        )
    )


def clean_distribution(
    raw: DataFrame,
    state_codes: DataFrame,
    product_codes: DataFrame,
    keep_source: bool = False,
) -> DataFrame:
    """Drop lines without a price, recode names and type both measures.

    Every other line is kept, repeats and revisions included.
    """
    kept = raw.where(~is_missing_price("preco_medio"))
    recoded = recode_names(kept, state_codes, product_codes)
    cols = [F.col(c) for c in DISTRIBUTION_COLUMNS]
    cols[DISTRIBUTION_COLUMNS.index("preco_medio")] = distribution_price("preco_medio").alias(
        "preco_medio"
    )
    cols[DISTRIBUTION_COLUMNS.index("desvio_padrao")] = distribution_price(
        "desvio_padrao"
    ).alias("desvio_padrao")
    if keep_source:
        cols.append(F.col(SOURCE_FILE))
    return recoded.select(*cols)


def distribution_recode_rejects(
    raw: DataFrame, state_codes: DataFrame, product_codes: DataFrame
) -> DataFrame:
    """Kept wholesale names that fail recoding: (coluna, valor, n).

    Each kept row is checked in its three name columns at once, so the raw
    table is scanned once and only the failing names are counted.
    """
    kept = raw.where(~is_missing_price("preco_medio")).select("produto", "regiao", "estado")
    recoded = recode_names(
        kept.select(
            "produto", "regiao", "estado",
            F.col("produto").alias("_p"), F.col("regiao").alias("_r"), F.col("estado").alias("_e"),
        ),
        state_codes,
        product_codes,
    )
    failures = F.array(
        *[
            F.when(F.col(code).isNull(), F.struct(F.lit(name).alias("coluna"), F.col(src).alias("valor")))
            for name, code, src in (
                ("produto", "produto", "_p"),
                ("regiao", "regiao", "_r"),
                ("estado", "estado", "_e"),
            )
        ]
    )
    exploded = recoded.select(F.explode(failures).alias("f")).where(F.col("f").isNotNull())
    return exploded.groupBy(F.col("f.coluna").alias("coluna"), F.col("f.valor").alias("valor")).agg(
        F.count(F.lit(1)).alias("n")
    )


def survey_columns() -> list[str]:
    """The 16 survey columns of a raw retail line."""
    return list(RETAIL_SURVEY_COLUMNS)
