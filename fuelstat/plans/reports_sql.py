"""Reference SQL (DuckDB) for the survey reports, over the raw tables as views.

Each constant states what one query returns, independently of Spark, and the
tests compare the Spark job with it. Exact means are computed in integers:
a retail price is a whole number of 0.0001 units and a wholesale price of
0.001 units, so a mean rounded half up to 22 (or 21) places is an integer
division, rebuilt as a decimal from its text.
"""

from __future__ import annotations

DATE_PATTERN = r"'^(\d{2})/(\d{2})/(\d{4})$'"


def decimal_text(q: str, scale: int) -> str:
    """SQL turning a non-negative scaled integer ``q`` into DECIMAL(38, scale)."""
    p = f"(10::HUGEINT ** {scale})::HUGEINT"
    return (
        f"CAST(CAST(({q}) // {p} AS VARCHAR) || '.' || "
        f"lpad(CAST(({q}) % {p} AS VARCHAR), {scale}, '0') AS DECIMAL(38,{scale}))"
    )


def mean_text(units_sum: str, n: str, unit_places: int, scale: int) -> str:
    """Exact mean of prices given as a sum of units, half up to ``scale`` places."""
    shift = f"(10::HUGEINT ** {scale - unit_places})::HUGEINT"
    q = f"(2 * ({units_sum}) * {shift} + ({n})) // (2 * ({n}))"
    return f"CASE WHEN ({n}) = 0 THEN NULL ELSE {decimal_text(q, scale)} END"


def scaled_mean(units_sum: str, n: str, unit_places: int, scale: int) -> str:
    """The mean rounded half up to ``scale`` places, as an integer count of 10^-scale."""
    shift = f"(10::HUGEINT ** {scale - unit_places})::HUGEINT"
    return f"CASE WHEN ({n}) > 0 THEN (2 * ({units_sum}) * {shift} + ({n})) // (2 * ({n})) END"


def ratio_text(qa: str, qb: str, scale_factor: int = 1) -> str:
    """Ratio of two stored means given as scaled integers, half up to 6 places.

    ``scale_factor`` is 10 when ``qa`` has one more decimal place than ``qb``.
    """
    num = f"(2000000::HUGEINT * ({qa}))"
    den = f"(2::HUGEINT * {scale_factor} * ({qb}))"
    q = f"(({num} + {den} // 2) // {den})"
    return f"CASE WHEN ({qb}) = 0 THEN NULL ELSE {decimal_text(q, 6)} END"


def clean_retail_from(source: str) -> str:
    """The cleaned retail rows of ``source``: month key, typed date and prices, repaired label."""
    return f"""
SELECT regiao, estado, municipio, revenda, cnpj_revenda, endereco_rua, endereco_numero,
       endereco_complemento, endereco_bairro, endereco_cep,
       regexp_replace(data, {DATE_PATTERN}, '\\3-\\2') AS mes,
       TRY_CAST(regexp_replace(data, {DATE_PATTERN}, '\\3-\\2-\\1') AS DATE) AS data,
       TRY_CAST(replace(valor_venda, ',', '.') AS DECIMAL(10,4)) AS valor_venda,
       TRY_CAST(replace(valor_compra, ',', '.') AS DECIMAL(10,4)) AS valor_compra,
       unidade_medida, bandeira,
       CASE WHEN trim(produto) = 'ETANO' THEN 'ETANOL' ELSE produto END AS produto,
       arquivo
FROM {source}
"""


CLEAN_RETAIL_SQL = clean_retail_from("retail_raw")

# The raw retail lines as they read back from delivered text files, where an
# empty field is NULL.
RETAIL_AS_DELIVERED_SQL = (
    "(SELECT "
    + ", ".join(
        f"NULLIF({c}, '') AS {c}"
        for c in (
            "regiao", "estado", "municipio", "revenda", "cnpj_revenda", "endereco_rua",
            "endereco_numero", "endereco_complemento", "endereco_bairro", "endereco_cep",
            "produto", "data", "valor_venda", "valor_compra", "unidade_medida", "bandeira",
        )
    )
    + ", arquivo FROM retail_raw)"
)

# The cleaned wholesale rows: priced lines, names recoded through the dictionaries.
CLEAN_DISTRIBUTION_SQL = """
SELECT d.mes, p.produto, r.regiao, s.estado, d.municipio, d.unidade_medida,
       TRY_CAST(replace(d.preco_medio, ',', '.') AS DECIMAL(10,3)) AS preco_medio,
       TRY_CAST(replace(d.desvio_padrao, ',', '.') AS DECIMAL(10,3)) AS desvio_padrao,
       d.arquivo
FROM distribution_raw d
LEFT JOIN product_codes p ON d.produto = p.nome_distribuicao
LEFT JOIN (SELECT regiao_nome, min(regiao) AS regiao FROM state_codes GROUP BY regiao_nome) r
       ON d.regiao = r.regiao_nome
LEFT JOIN state_codes s ON d.estado = s.estado_nome
WHERE d.preco_medio IS NOT NULL AND trim(d.preco_medio) NOT IN ('', '-')
"""

# Retail sums in 0.0001 units, counts, and the stored mean in 10^-22 units.
RETAIL_PARTS_SQL = f"""
SELECT mes, regiao, estado, produto,
       coalesce(sum(CAST(valor_venda * 10000 AS HUGEINT)), 0) AS s,
       count(valor_venda) AS n,
       {scaled_mean('coalesce(sum(CAST(valor_venda * 10000 AS HUGEINT)), 0)', 'count(valor_venda)', 4, 22)} AS q
FROM ({CLEAN_RETAIL_SQL}) GROUP BY ALL
"""

# Wholesale sums in 0.001 units, counts, and the stored mean in 10^-21 units.
DISTRIBUTION_PARTS_SQL = f"""
SELECT mes, regiao, estado, produto,
       coalesce(sum(CAST(preco_medio * 1000 AS HUGEINT)), 0) AS s,
       count(preco_medio) AS n,
       {scaled_mean('coalesce(sum(CAST(preco_medio * 1000 AS HUGEINT)), 0)', 'count(preco_medio)', 3, 21)} AS q
FROM ({CLEAN_DISTRIBUTION_SQL}) GROUP BY ALL
"""

RAW_ROW_COUNT_SQL = "SELECT count(*)::BIGINT AS n FROM retail_raw"

RAW_PRODUCT_COUNTS_SQL = "SELECT produto, count(*)::BIGINT AS n FROM retail_raw GROUP BY produto"

RETAIL_PRODUCT_COUNTS_SQL = (
    f"SELECT produto, count(*)::BIGINT AS n FROM ({CLEAN_RETAIL_SQL}) GROUP BY produto"
)

DISTRIBUTION_PRODUCT_COUNTS_SQL = (
    f"SELECT produto, count(*)::BIGINT AS n FROM ({CLEAN_DISTRIBUTION_SQL}) GROUP BY produto"
)

STATIONS_PER_BRAND_SQL = """
SELECT bandeira, count(DISTINCT cnpj_revenda)::BIGINT AS c
FROM retail_raw GROUP BY bandeira ORDER BY c DESC
"""

RETAIL_MONTHLY_MEANS_SQL = f"""
SELECT mes, regiao, estado, produto, {mean_text('s', 'n', 4, 22)} AS valor_venda_medio
FROM ({RETAIL_PARTS_SQL})
"""

DISTRIBUTION_MONTHLY_MEANS_SQL = f"""
SELECT mes, regiao, estado, produto, {mean_text('s', 'n', 3, 21)} AS valor_distribuicao_medio
FROM ({DISTRIBUTION_PARTS_SQL})
"""

RETAIL_PRICE_RANKING_SQL = f"""
SELECT regiao, estado, {mean_text('s', 'n', 4, 22)} AS valor_venda_medio
FROM ({RETAIL_PARTS_SQL}) WHERE mes = '2023-06' AND produto = 'GASOLINA'
ORDER BY valor_venda_medio DESC NULLS LAST
"""

DISTRIBUTION_PRICE_RANKING_SQL = f"""
SELECT regiao, estado, {mean_text('s', 'n', 3, 21)} AS valor_distribuicao_medio
FROM ({DISTRIBUTION_PARTS_SQL}) WHERE mes = '2023-06' AND produto = 'GASOLINA'
ORDER BY valor_distribuicao_medio DESC NULLS LAST
"""

MARKUP_ROWS_SQL = f"""
SELECT r.mes, r.regiao, r.estado, r.produto,
       {ratio_text('r.q', 'd.q', 10)} AS agio_preco_medio
FROM ({RETAIL_PARTS_SQL}) r
JOIN ({DISTRIBUTION_PARTS_SQL}) d
  ON r.mes = d.mes AND r.regiao = d.regiao AND r.estado = d.estado AND r.produto = d.produto
"""

MARKUP_HISTORY_SQL = MARKUP_ROWS_SQL

MARKUP_RANKING_SQL = f"""
SELECT * FROM ({MARKUP_ROWS_SQL}) WHERE mes = '2023-06' AND produto = 'GASOLINA'
ORDER BY agio_preco_medio DESC NULLS LAST
"""

PARITY_ROWS_SQL = f"""
SELECT e.mes, e.regiao, e.estado, {ratio_text('e.q', 'g.q')} AS razao_etanol_gasolina
FROM ({RETAIL_PARTS_SQL}) e
JOIN ({RETAIL_PARTS_SQL}) g
  ON e.mes = g.mes AND e.regiao = g.regiao AND e.estado = g.estado
WHERE e.produto = 'ETANOL' AND g.produto = 'GASOLINA'
"""

ETHANOL_PARITY_SQL = f"""
SELECT * FROM ({PARITY_ROWS_SQL}) WHERE mes = '2023-06'
ORDER BY razao_etanol_gasolina DESC NULLS LAST
"""

ETHANOL_ADVANTAGE_SQL = f"""
SELECT *, razao_etanol_gasolina < 0.70 AS etanol_vantajoso
FROM ({PARITY_ROWS_SQL}) WHERE mes = '2023-06'
"""

ETHANOL_PARITY_HISTORY_SQL = f"""
SELECT *, razao_etanol_gasolina < 0.70 AS etanol_vantajoso FROM ({PARITY_ROWS_SQL})
"""

NATIONAL_MONTHLY_MEANS_SQL = f"""
SELECT mes, produto,
       {mean_text('coalesce(sum(CAST(valor_venda * 10000 AS HUGEINT)), 0)', 'count(valor_venda)', 4, 22)}
           AS valor_venda_medio,
       count(valor_venda)::BIGINT AS n_precos,
       count(DISTINCT estado)::BIGINT AS estados
FROM ({CLEAN_RETAIL_SQL}) GROUP BY mes, produto
"""

SURVEYED_STATIONS_BY_MONTH_SQL = f"""
SELECT mes, estado, count(*)::BIGINT AS linhas,
       count(DISTINCT cnpj_revenda)::BIGINT AS postos,
       count(DISTINCT produto)::BIGINT AS produtos
FROM ({CLEAN_RETAIL_SQL}) GROUP BY mes, estado
"""

STATIONS_PER_BRAND_BY_STATE_SQL = """
SELECT estado, bandeira, count(DISTINCT cnpj_revenda)::BIGINT AS postos
FROM retail_raw GROUP BY estado, bandeira
"""

CLEANING_ROW_AUDIT_SQL = f"""
WITH r AS (SELECT produto, count(*) AS n FROM retail_raw GROUP BY produto),
     c AS (SELECT produto, count(*) AS n FROM ({CLEAN_RETAIL_SQL}) GROUP BY produto)
SELECT coalesce(r.produto, c.produto) AS produto,
       coalesce(r.n, 0)::BIGINT AS raw_n, coalesce(c.n, 0)::BIGINT AS clean_n
FROM r FULL OUTER JOIN c ON r.produto IS NOT DISTINCT FROM c.produto
"""

PURCHASE_PRICE_COVERAGE_SQL = f"""
SELECT year(data)::INTEGER AS ano, produto, count(*)::BIGINT AS linhas,
       count(valor_compra)::BIGINT AS com_compra,
       {decimal_text('(2000000 * count(valor_compra)::HUGEINT + count(*)) // (2 * count(*))', 6)}
           AS share
FROM ({CLEAN_RETAIL_SQL}) WHERE data IS NOT NULL GROUP BY year(data), produto
"""

DEDUPE_RETAIL_LINES_SQL = """
SELECT regiao, estado, municipio, revenda, cnpj_revenda, endereco_rua, endereco_numero,
       endereco_complemento, endereco_bairro, endereco_cep, produto, data, valor_venda,
       valor_compra, unidade_medida, bandeira, min(arquivo) AS arquivo, count(*)::BIGINT AS copies
FROM retail_raw
GROUP BY regiao, estado, municipio, revenda, cnpj_revenda, endereco_rua, endereco_numero,
         endereco_complemento, endereco_bairro, endereco_cep, produto, data, valor_venda,
         valor_compra, unidade_medida, bandeira
"""

STATION_LATEST_PRICE_SQL = f"""
WITH r AS (
  SELECT cnpj_revenda, produto, data, valor_venda, bandeira,
         row_number() OVER (PARTITION BY cnpj_revenda, produto
                            ORDER BY data DESC, valor_venda DESC, bandeira DESC NULLS LAST) AS k
  FROM ({CLEAN_RETAIL_SQL})
  WHERE cnpj_revenda IS NOT NULL AND produto IS NOT NULL AND data IS NOT NULL
    AND valor_venda IS NOT NULL)
SELECT cnpj_revenda, produto, data, valor_venda, bandeira FROM r WHERE k = 1
"""

CLEAN_DISTRIBUTION_ROWS_SQL = f"""
SELECT mes, produto, regiao, estado, municipio, unidade_medida, preco_medio, desvio_padrao
FROM ({CLEAN_DISTRIBUTION_SQL})
"""

LATE_ROWS_REPORT_SQL = f"""
WITH c AS (
  SELECT arquivo, data,
         TRY_CAST(regexp_extract(arquivo, '^ca-(\\d{{4}})-(0[12])\\.csv$', 1) AS INTEGER) * 12
         + (TRY_CAST(regexp_extract(arquivo, '^ca-(\\d{{4}})-(0[12])\\.csv$', 2) AS INTEGER) - 1) * 6
             AS inicio,
         year(data) * 12 + month(data) - 1 AS m
  FROM ({CLEAN_RETAIL_SQL}))
SELECT arquivo, count(*)::BIGINT AS linhas,
       count(*) FILTER (WHERE m < inicio)::BIGINT AS atrasadas,
       count(*) FILTER (WHERE m > inicio + 5)::BIGINT AS adiantadas,
       count(*) FILTER (WHERE data IS NULL)::BIGINT AS sem_data
FROM c GROUP BY arquivo
"""
