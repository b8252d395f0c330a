"""Reference SQL (DuckDB) for the market-history jobs, over the raw tables as views.

Means are exact (integer sums of price units) and ratios are taken between
the stored means, as in :mod:`fuelstat.plans.reports_sql`.
"""

from __future__ import annotations

from fuelstat.plans.reports_sql import (
    CLEAN_DISTRIBUTION_SQL,
    CLEAN_RETAIL_SQL,
    PARITY_ROWS_SQL,
    RETAIL_PARTS_SQL,
    decimal_text,
    mean_text,
    ratio_text,
    scaled_mean,
)

_VALID_MONTH = r"regexp_full_match(mes, '\d{4}-(0[1-9]|1[0-2])')"
_MONTH_INDEX = "(CAST(substr(mes, 1, 4) AS INTEGER) * 12 + CAST(substr(mes, 6, 2) AS INTEGER) - 1)"
_RETAIL_UNITS = "coalesce(sum(CAST(valor_venda * 10000 AS HUGEINT)), 0)"

# Monthly means with a valid month and a complete series key.
_SERIES_SQL = f"""
SELECT *, {_MONTH_INDEX} AS mi FROM ({RETAIL_PARTS_SQL})
WHERE {_VALID_MONTH} AND regiao IS NOT NULL AND estado IS NOT NULL AND produto IS NOT NULL
"""

STATE_PRICE_RANK_HISTORY_SQL = f"""
SELECT mes, regiao, estado, produto, {mean_text('s', 'n', 4, 22)} AS valor_venda_medio,
       (rank() OVER (PARTITION BY mes, produto ORDER BY q DESC))::INTEGER AS posicao,
       (count(*) OVER (PARTITION BY mes, produto))::INTEGER AS estados
FROM ({RETAIL_PARTS_SQL})
WHERE mes IS NOT NULL AND regiao IS NOT NULL AND estado IS NOT NULL AND produto IS NOT NULL
  AND n > 0
"""

MONTHLY_PRICE_CHANGE_SQL = f"""
WITH m AS ({_SERIES_SQL})
SELECT a.mes, a.regiao, a.estado, a.produto,
       {mean_text('a.s', 'a.n', 4, 22)} AS valor_venda_medio,
       {mean_text('b.s', 'b.n', 4, 22)} AS anterior,
       CAST({ratio_text('a.q', 'b.q')} - 1 AS DECIMAL(38,6)) AS variacao
FROM m a LEFT JOIN m b
  ON a.regiao = b.regiao AND a.estado = b.estado AND a.produto = b.produto AND b.mi = a.mi - 1
"""

MISSING_MONTHS_SQL = f"""
WITH m AS (SELECT * FROM ({_SERIES_SQL}) WHERE n > 0),
spans AS (SELECT regiao, estado, produto, min(mi) AS lo, max(mi) AS hi FROM m GROUP BY ALL),
cal AS (SELECT regiao, estado, produto, unnest(generate_series(lo + 1, hi - 1)) AS mi
        FROM spans WHERE hi - lo > 1)
SELECT c.regiao, c.estado, c.produto, printf('%04d-%02d', c.mi // 12, c.mi % 12 + 1) AS mes
FROM cal c
WHERE NOT EXISTS (SELECT 1 FROM m WHERE m.regiao = c.regiao AND m.estado = c.estado
                  AND m.produto = c.produto AND m.mi = c.mi)
"""

ROLLING_QUARTER_MEANS_SQL = f"""
WITH p AS (
  SELECT regiao, estado, produto, mes, {_MONTH_INDEX} AS mi,
         sum(CAST(valor_venda * 10000 AS HUGEINT)) AS s, count(*) AS n
  FROM ({CLEAN_RETAIL_SQL})
  WHERE regiao IS NOT NULL AND estado IS NOT NULL AND produto IS NOT NULL
    AND valor_venda IS NOT NULL AND {_VALID_MONTH}
  GROUP BY ALL)
SELECT a.regiao, a.estado, a.produto, a.mes, sum(b.n)::BIGINT AS n_precos,
       {mean_text('sum(b.s)', 'sum(b.n)', 4, 22)} AS media_trimestral
FROM p a JOIN p b ON a.regiao = b.regiao AND a.estado = b.estado AND a.produto = b.produto
 AND b.mi BETWEEN a.mi - 2 AND a.mi
GROUP BY a.regiao, a.estado, a.produto, a.mes
"""

PRICE_INDEX_SQL = f"""
WITH m AS (SELECT * FROM ({RETAIL_PARTS_SQL})
           WHERE regiao IS NOT NULL AND estado IS NOT NULL AND produto IS NOT NULL AND n > 0)
SELECT a.regiao, a.estado, a.produto, a.mes,
       {decimal_text('(200000000::HUGEINT * a.q + b.q) // (2 * b.q)', 6)} AS indice
FROM m a JOIN m b ON a.regiao = b.regiao AND a.estado = b.estado AND a.produto = b.produto
WHERE b.mes = '2020-01' AND b.q <> 0
"""

REGION_STATE_ROLLUP_SQL = f"""
SELECT CASE WHEN grouping(regiao) = 1 THEN 'pais'
            WHEN grouping(estado) = 1 THEN 'regiao' ELSE 'estado' END AS nivel,
       mes, produto, regiao, estado,
       {mean_text(_RETAIL_UNITS, 'count(valor_venda)', 4, 22)} AS valor_venda_medio,
       count(valor_venda)::BIGINT AS n_precos
FROM ({CLEAN_RETAIL_SQL})
WHERE mes IS NOT NULL AND produto IS NOT NULL
GROUP BY GROUPING SETS ((mes, produto), (mes, produto, regiao), (mes, produto, regiao, estado))
"""

PRICE_DISPERSION_BY_STATE_SQL = f"""
SELECT mes, regiao, estado, produto, count(valor_venda)::BIGINT AS n_precos,
       min(valor_venda) AS minimo, max(valor_venda) AS maximo,
       stddev_samp(CAST(valor_venda AS DOUBLE)) AS desvio
FROM ({CLEAN_RETAIL_SQL}) GROUP BY mes, regiao, estado, produto
"""

MUNICIPAL_MONTHLY_MEANS_SQL = f"""
SELECT mes, estado, municipio, produto,
       {mean_text(_RETAIL_UNITS, 'count(valor_venda)', 4, 22)} AS media,
       count(valor_venda)::BIGINT AS n_precos,
       count(DISTINCT cnpj_revenda)::BIGINT AS postos
FROM ({CLEAN_RETAIL_SQL}) GROUP BY mes, estado, municipio, produto
"""

MUNICIPAL_MARKUP_SQL = f"""
WITH r AS (
  SELECT mes, estado, municipio, produto,
         {scaled_mean(_RETAIL_UNITS, 'count(valor_venda)', 4, 22)} AS q
  FROM ({CLEAN_RETAIL_SQL})
  WHERE mes IS NOT NULL AND estado IS NOT NULL AND municipio IS NOT NULL AND produto IS NOT NULL
  GROUP BY ALL),
d AS (
  SELECT mes, estado, municipio, produto,
         {scaled_mean('coalesce(sum(CAST(preco_medio * 1000 AS HUGEINT)), 0)', 'count(preco_medio)', 3, 21)} AS q
  FROM ({CLEAN_DISTRIBUTION_SQL})
  WHERE mes IS NOT NULL AND estado IS NOT NULL AND municipio IS NOT NULL AND produto IS NOT NULL
  GROUP BY ALL)
SELECT r.mes, r.estado, r.municipio, r.produto,
       CASE WHEN r.q IS NOT NULL THEN {decimal_text('r.q', 22)} END AS media_venda,
       CASE WHEN d.q IS NOT NULL THEN {decimal_text('d.q', 21)} END AS media_distribuicao,
       {ratio_text('r.q', 'd.q', 10)} AS agio
FROM r JOIN d ON r.mes = d.mes AND r.estado = d.estado AND r.municipio = d.municipio
 AND r.produto = d.produto
"""

WEEKLY_STATE_MEANS_SQL = f"""
SELECT CAST(date_trunc('week', data) AS DATE) AS semana, regiao, estado, produto,
       count(*)::BIGINT AS n_precos,
       {mean_text(_RETAIL_UNITS, 'count(valor_venda)', 4, 22)} AS media,
       count(DISTINCT cnpj_revenda)::BIGINT AS postos
FROM ({CLEAN_RETAIL_SQL})
WHERE data IS NOT NULL AND estado IS NOT NULL AND produto IS NOT NULL AND valor_venda IS NOT NULL
GROUP BY ALL
"""

WHOLESALE_DISPERSION_SQL = f"""
SELECT mes, estado, produto, count(*)::BIGINT AS municipios,
       min(preco_medio) AS minimo, max(preco_medio) AS maximo,
       avg(CASE WHEN desvio_padrao IS NOT NULL AND preco_medio > 0
                THEN CAST(desvio_padrao AS DOUBLE) / CAST(preco_medio AS DOUBLE) END) AS cv_medio
FROM ({CLEAN_DISTRIBUTION_SQL})
WHERE mes IS NOT NULL AND estado IS NOT NULL AND produto IS NOT NULL AND preco_medio IS NOT NULL
GROUP BY ALL
"""

PRODUCT_PRICE_RATIO_SQL = f"""
SELECT a.mes, a.regiao, a.estado,
       {mean_text('a.s', 'a.n', 4, 22)} AS media_a,
       {mean_text('b.s', 'b.n', 4, 22)} AS media_b,
       {ratio_text('a.q', 'b.q')} AS razao
FROM ({RETAIL_PARTS_SQL}) a JOIN ({RETAIL_PARTS_SQL}) b
  ON a.mes = b.mes AND a.regiao = b.regiao AND a.estado = b.estado
WHERE a.produto = 'GASOLINA ADITIVADA' AND b.produto = 'GASOLINA'
"""

UNMATCHED_MARKET_KEYS_SQL = f"""
WITH r AS (SELECT DISTINCT mes, regiao, estado, produto FROM ({RETAIL_PARTS_SQL})
           WHERE mes IS NOT NULL AND regiao IS NOT NULL AND estado IS NOT NULL
             AND produto IS NOT NULL),
d AS (SELECT DISTINCT mes, regiao, estado, produto FROM ({CLEAN_DISTRIBUTION_SQL})
      WHERE mes IS NOT NULL AND regiao IS NOT NULL AND estado IS NOT NULL
        AND produto IS NOT NULL),
months AS (SELECT mes FROM r INTERSECT SELECT mes FROM d)
SELECT *, 'varejo' AS lado FROM r
WHERE mes IN (SELECT mes FROM months)
  AND NOT EXISTS (SELECT 1 FROM d WHERE d.mes = r.mes AND d.regiao = r.regiao
                  AND d.estado = r.estado AND d.produto = r.produto)
UNION ALL
SELECT *, 'distribuicao' AS lado FROM d
WHERE mes IN (SELECT mes FROM months)
  AND NOT EXISTS (SELECT 1 FROM r WHERE d.mes = r.mes AND d.regiao = r.regiao
                  AND d.estado = r.estado AND d.produto = r.produto)
"""

ETHANOL_ADVANTAGE_COUNTS_SQL = f"""
WITH h AS (SELECT mes, razao_etanol_gasolina AS r FROM ({PARITY_ROWS_SQL})),
c AS (SELECT mes, count(r) AS e, count(*) FILTER (WHERE r < 0.70) AS v FROM h GROUP BY mes)
SELECT mes, e::BIGINT AS estados, v::BIGINT AS vantajosos,
       CASE WHEN e > 0 THEN {decimal_text('(2000000::HUGEINT * v + e) // (2 * e)', 6)} END AS share
FROM c
"""

CHEAPEST_MUNICIPALITIES_SQL = f"""
WITH g AS (
  SELECT estado, municipio, {scaled_mean(_RETAIL_UNITS, 'count(valor_venda)', 4, 22)} AS q,
         count(*) AS n
  FROM ({CLEAN_RETAIL_SQL})
  WHERE mes = '2023-06' AND produto = 'GASOLINA' AND estado IS NOT NULL
    AND municipio IS NOT NULL AND valor_venda IS NOT NULL
  GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY estado ORDER BY q, municipio) AS posicao FROM g)
SELECT estado, posicao::INTEGER AS posicao, municipio, {decimal_text('q', 22)} AS media,
       n::BIGINT AS n
FROM r WHERE posicao <= 5
"""

ANNUAL_PRICE_CHANGE_SQL = f"""
WITH m AS ({_SERIES_SQL})
SELECT a.mes, a.regiao, a.estado, a.produto,
       {mean_text('a.s', 'a.n', 4, 22)} AS valor_venda_medio,
       {mean_text('b.s', 'b.n', 4, 22)} AS ano_anterior,
       CAST({ratio_text('a.q', 'b.q')} - 1 AS DECIMAL(38,6)) AS variacao_anual
FROM m a JOIN m b
  ON a.regiao = b.regiao AND a.estado = b.estado AND a.produto = b.produto AND b.mi = a.mi - 12
"""
