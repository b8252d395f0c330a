"""Reference SQL (DuckDB) for the station and brand jobs, over the raw tables as views."""

from __future__ import annotations

from fuelstat.functions.taxid import FIRST_CHECK_WEIGHTS, SECOND_CHECK_WEIGHTS
from fuelstat.plans.reports_sql import (
    CLEAN_RETAIL_SQL,
    decimal_text,
    mean_text,
    ratio_text,
    scaled_mean,
)

_RETAIL_UNITS = "coalesce(sum(CAST(valor_venda * 10000 AS HUGEINT)), 0)"


def _round6_from22(q: str) -> str:
    """A non-negative mean in 10^-22 units, rounded half up to 6 places, as DECIMAL(38,6)."""
    return decimal_text(f"(({q}) + 5000000000000000::HUGEINT) // 10000000000000000::HUGEINT", 6)


TOP_BRANDS_PER_STATE_SQL = """
WITH c AS (SELECT estado, bandeira, count(DISTINCT cnpj_revenda) AS postos FROM retail_raw
           WHERE estado IS NOT NULL AND bandeira IS NOT NULL GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY estado ORDER BY postos DESC, bandeira) AS posicao
      FROM c)
SELECT estado, posicao::INTEGER AS posicao, bandeira, postos::BIGINT AS postos FROM r
WHERE posicao <= 3
"""

STATION_ACTIVITY_SQL = rf"""
SELECT cnpj_revenda, min(data) AS primeira, max(data) AS ultima, count(*)::BIGINT AS linhas,
       count(DISTINCT mes) FILTER (WHERE regexp_full_match(mes, '\d{{4}}-\d{{2}}'))::BIGINT AS meses,
       count(DISTINCT produto)::BIGINT AS produtos,
       arg_max(bandeira, (data, bandeira))
           FILTER (WHERE data IS NOT NULL AND bandeira IS NOT NULL) AS bandeira_atual
FROM ({CLEAN_RETAIL_SQL}) WHERE cnpj_revenda IS NOT NULL GROUP BY cnpj_revenda
"""

BRAND_SWITCHES_SQL = f"""
WITH o AS (SELECT DISTINCT cnpj_revenda, data, bandeira FROM ({CLEAN_RETAIL_SQL})
           WHERE cnpj_revenda IS NOT NULL AND bandeira IS NOT NULL AND data IS NOT NULL),
p AS (SELECT *, lag(bandeira) OVER (PARTITION BY cnpj_revenda ORDER BY data, bandeira) AS de
      FROM o)
SELECT cnpj_revenda, data, de, bandeira AS para FROM p WHERE de IS NOT NULL AND de <> bandeira
"""

STATION_MARGIN_SQL = f"""
WITH g AS (
  SELECT cnpj_revenda, mes, produto, count(*) AS n,
         sum(CAST((valor_venda - valor_compra) * 10000 AS HUGEINT)) AS d,
         sum(CAST(valor_venda * 10000 AS HUGEINT)) AS sv,
         sum(CAST(valor_compra * 10000 AS HUGEINT)) AS sc
  FROM ({CLEAN_RETAIL_SQL})
  WHERE cnpj_revenda IS NOT NULL AND valor_venda IS NOT NULL AND valor_compra IS NOT NULL
  GROUP BY ALL)
SELECT cnpj_revenda, mes, produto, n::BIGINT AS n,
       CASE WHEN d >= 0 THEN {decimal_text('(200 * d + n) // (2 * n)', 6)}
            ELSE -{decimal_text('(200 * (-d) + n) // (2 * n)', 6)} END AS margem_media,
       CASE WHEN sc = 0 THEN NULL
            ELSE CAST({decimal_text('(2000000::HUGEINT * sv + sc) // (2 * sc)', 6)} - 1
                      AS DECIMAL(38,6)) END AS margem_pct
FROM g
"""

BRAND_PRICE_PREMIUM_SQL = f"""
WITH g AS (
  SELECT mes, estado, produto, bandeira, count(*) AS n,
         {scaled_mean(_RETAIL_UNITS, 'count(valor_venda)', 4, 22)} AS q
  FROM ({CLEAN_RETAIL_SQL})
  WHERE mes IS NOT NULL AND estado IS NOT NULL AND produto IS NOT NULL AND bandeira IS NOT NULL
    AND valor_venda IS NOT NULL
  GROUP BY ALL)
SELECT a.mes, a.estado, a.produto, a.bandeira, a.n::BIGINT AS n,
       {decimal_text('a.q', 22)} AS media, {decimal_text('b.q', 22)} AS media_branca,
       {ratio_text('a.q', 'b.q')} AS premio
FROM g a JOIN g b ON a.mes = b.mes AND a.estado = b.estado AND a.produto = b.produto
WHERE b.bandeira = 'BRANCA' AND a.bandeira <> 'BRANCA'
"""

BRAND_SHARE_BY_YEAR_SQL = f"""
WITH r AS (SELECT year(data)::INTEGER AS ano, bandeira, cnpj_revenda FROM ({CLEAN_RETAIL_SQL})
           WHERE data IS NOT NULL AND cnpj_revenda IS NOT NULL),
b AS (SELECT ano, bandeira, count(DISTINCT cnpj_revenda) AS postos FROM r GROUP BY ALL),
t AS (SELECT ano, count(DISTINCT cnpj_revenda) AS total FROM r GROUP BY ALL)
SELECT b.ano, b.bandeira, b.postos::BIGINT AS postos, t.total::BIGINT AS total,
       {decimal_text('(2000000::HUGEINT * b.postos + t.total) // (2 * t.total)', 6)} AS share
FROM b JOIN t ON b.ano = t.ano
"""

CHEAPEST_STATIONS_SQL = f"""
WITH g AS (
  SELECT estado, municipio, cnpj_revenda, max(revenda) AS revenda,
         {scaled_mean(_RETAIL_UNITS, 'count(valor_venda)', 4, 22)} AS q
  FROM ({CLEAN_RETAIL_SQL})
  WHERE mes = '2023-06' AND produto = 'GASOLINA' AND estado IS NOT NULL
    AND municipio IS NOT NULL AND cnpj_revenda IS NOT NULL AND valor_venda IS NOT NULL
  GROUP BY estado, municipio, cnpj_revenda),
m AS (SELECT *, {_round6_from22('q')} AS media FROM g),
r AS (SELECT *, row_number() OVER (PARTITION BY estado, municipio ORDER BY media, cnpj_revenda)
                AS posicao FROM m)
SELECT estado, municipio, posicao::INTEGER AS posicao, cnpj_revenda, revenda, media FROM r
WHERE posicao <= 5
"""

STATION_PRICE_POSITION_SQL = f"""
WITH g AS (
  SELECT mes, estado, municipio, produto, cnpj_revenda,
         {scaled_mean(_RETAIL_UNITS, 'count(valor_venda)', 4, 22)} AS q
  FROM ({CLEAN_RETAIL_SQL})
  WHERE mes IS NOT NULL AND estado IS NOT NULL AND municipio IS NOT NULL AND produto IS NOT NULL
    AND cnpj_revenda IS NOT NULL AND valor_venda IS NOT NULL
  GROUP BY ALL),
m AS (SELECT *, {_round6_from22('q')} AS media FROM g),
r AS (SELECT *, count(*) OVER w AS postos, rank() OVER (w ORDER BY media) AS rk FROM m
      WINDOW w AS (PARTITION BY mes, estado, municipio, produto))
SELECT mes, estado, municipio, produto, cnpj_revenda, media, postos::BIGINT AS postos,
       CASE WHEN postos = 1 THEN 0.0 ELSE CAST(rk - 1 AS DOUBLE) / CAST(postos - 1 AS DOUBLE) END
           AS posicao
FROM r
"""


def _check_digit(weights) -> str:
    terms = " + ".join(
        f"{w} * TRY_CAST(substr(d, {i}, 1) AS INTEGER)" for i, w in enumerate(weights, start=1)
    )
    return f"(CASE WHEN ({terms}) % 11 < 2 THEN 0 ELSE 11 - ({terms}) % 11 END)"


TAX_ID_CHECK_SQL = f"""
WITH c AS (SELECT cnpj_revenda, count(*) AS linhas FROM retail_raw
           WHERE cnpj_revenda IS NOT NULL GROUP BY cnpj_revenda),
t AS (SELECT *, NULLIF(regexp_replace(cnpj_revenda, '[^0-9]', '', 'g'), '') AS d FROM c)
SELECT cnpj_revenda, d AS digitos,
       coalesce(regexp_full_match(d, '[0-9]{{14}}')
                AND d <> repeat(substr(d, 1, 1), 14)
                AND TRY_CAST(substr(d, 13, 1) AS INTEGER) = {_check_digit(FIRST_CHECK_WEIGHTS)}
                AND TRY_CAST(substr(d, 14, 1) AS INTEGER) = {_check_digit(SECOND_CHECK_WEIGHTS)},
                false) AS valido,
       linhas::BIGINT AS linhas
FROM t
"""

COMPANY_NETWORKS_SQL = """
WITH r AS (SELECT *, regexp_replace(cnpj_revenda, '[^0-9]', '', 'g') AS d FROM retail_raw)
SELECT substr(d, 1, 8) AS raiz, count(DISTINCT d)::BIGINT AS filiais,
       count(DISTINCT estado)::BIGINT AS estados, count(DISTINCT bandeira)::BIGINT AS bandeiras,
       count(*)::BIGINT AS linhas
FROM r WHERE length(d) = 14 GROUP BY substr(d, 1, 8)
"""

BRAND_MONTHLY_MEANS_SQL = f"""
SELECT mes, produto, bandeira,
       {mean_text(_RETAIL_UNITS, 'count(valor_venda)', 4, 22)} AS media,
       count(valor_venda)::BIGINT AS n_precos,
       count(DISTINCT cnpj_revenda)::BIGINT AS postos
FROM ({CLEAN_RETAIL_SQL}) GROUP BY mes, produto, bandeira
"""
