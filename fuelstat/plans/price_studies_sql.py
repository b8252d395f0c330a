"""Reference SQL (DuckDB) for the price studies and the station register, over the raw tables as views."""

from __future__ import annotations

from fuelstat.plans.market_sql import MUNICIPAL_MARKUP_SQL
from fuelstat.plans.reports_sql import (
    CLEAN_RETAIL_SQL,
    DISTRIBUTION_MONTHLY_MEANS_SQL,
    RETAIL_MONTHLY_MEANS_SQL,
    RETAIL_PARTS_SQL,
    decimal_text,
    mean_text,
)

_SERIES = "regiao IS NOT NULL AND estado IS NOT NULL AND produto IS NOT NULL"
_VALID_MONTH = r"regexp_full_match(mes, '\d{4}-(0[1-9]|1[0-2])')"
_INDEX = "(CAST(substr(mes, 1, 4) AS INTEGER) * 12 + CAST(substr(mes, 6, 2) AS INTEGER) - 1)"

# The exact mean s / n in 0.0001 units, times the base month's index over the month's own.
_DEFLATED = "(2 * s * b.indice * 100 + n * i.indice) // (2 * n * i.indice)"
DEFLATED_PRICE_HISTORY_SQL = f"""
WITH i AS (SELECT mes, CAST(indice * 10000 AS HUGEINT) AS indice FROM consumer_prices)
SELECT m.mes, m.regiao, m.estado, m.produto, {mean_text('s', 'n', 4, 22)} AS valor_venda_medio,
       CASE WHEN n > 0 AND i.indice > 0 AND b.indice IS NOT NULL THEN {decimal_text(_DEFLATED, 6)} END
         AS valor_constante
FROM ({RETAIL_PARTS_SQL}) m LEFT JOIN i ON m.mes = i.mes LEFT JOIN i b ON b.mes = '2023-06'
"""

WEIGHTED_NATIONAL_MEANS_SQL = f"""
WITH w AS (SELECT mes, estado, max(populacao) AS w FROM state_population GROUP BY ALL HAVING max(populacao) > 0),
p AS (SELECT mes, estado, produto, sum(CAST(valor_venda * 10000 AS HUGEINT)) AS s, count(*) AS n
      FROM ({CLEAN_RETAIL_SQL})
      WHERE mes IS NOT NULL AND estado IS NOT NULL AND produto IS NOT NULL AND valor_venda IS NOT NULL
      GROUP BY ALL),
t AS (SELECT mes, produto, count(*) AS estados, sum(w)::HUGEINT AS populacao,
             sum((s * 1000000000000 // n) * w)::HUGEINT AS total
      FROM p JOIN w USING (mes, estado) GROUP BY ALL)
SELECT mes, produto, estados::BIGINT AS estados, populacao::BIGINT AS populacao,
       {decimal_text('(total // populacao + 5000000000) // 10000000000', 6)} AS media_ponderada
FROM t
"""

SEASONALLY_ADJUSTED_PRICES_SQL = f"""
WITH m AS (
  SELECT *, valor_venda_medio::DOUBLE AS p, {_INDEX} AS mi FROM ({RETAIL_MONTHLY_MEANS_SQL})
  WHERE {_VALID_MONTH} AND {_SERIES} AND valor_venda_medio > 0),
t AS (
  SELECT a.mes, a.regiao, a.estado, a.produto, any_value(a.valor_venda_medio) AS valor_venda_medio,
         any_value(a.p) AS p, any_value(a.mi) % 12 AS season,
         CASE WHEN count(*) = 13
              THEN sum(CASE WHEN abs(a.mi - b.mi) = 6 THEN 0.5::DOUBLE ELSE 1 END * b.p) / 12 END AS tendencia
  FROM m a JOIN m b ON a.regiao = b.regiao AND a.estado = b.estado AND a.produto = b.produto
   AND abs(a.mi - b.mi) <= 6
  GROUP BY a.mes, a.regiao, a.estado, a.produto),
f AS (SELECT regiao, estado, produto, season, avg(p / tendencia) AS f FROM t
      WHERE tendencia IS NOT NULL GROUP BY ALL),
g AS (SELECT regiao, estado, produto, avg(f) AS g FROM f GROUP BY ALL HAVING count(*) = 12)
SELECT mes, regiao, estado, produto, valor_venda_medio, tendencia, f / g AS fator, p / (f / g) AS valor_ajustado
FROM t LEFT JOIN f USING (regiao, estado, produto, season) LEFT JOIN g USING (regiao, estado, produto)
"""


def _changes(means: str, measure: str) -> str:
    rows = f"SELECT *, {_INDEX} AS mi FROM ({means}) WHERE {_VALID_MONTH} AND {_SERIES} AND {measure} IS NOT NULL"
    return f"""
  SELECT a.regiao, a.estado, a.produto, a.mi, a.{measure} - b.{measure} AS c
  FROM ({rows}) a JOIN ({rows}) b
    ON a.regiao = b.regiao AND a.estado = b.estado AND a.produto = b.produto AND b.mi = a.mi - 1"""


WHOLESALE_PASS_THROUGH_SQL = f"""
WITH r AS ({_changes(RETAIL_MONTHLY_MEANS_SQL, 'valor_venda_medio')}),
w AS ({_changes(DISTRIBUTION_MONTHLY_MEANS_SQL, 'valor_distribuicao_medio')})
SELECT r.regiao, r.estado, r.produto, (r.mi - w.mi)::INTEGER AS defasagem, count(*) AS n,
       CASE WHEN count(*) >= 3 AND min(w.c) < max(w.c)
            THEN regr_slope(r.c::DOUBLE, w.c::DOUBLE) END AS repasse,
       CASE WHEN count(*) >= 3 AND min(w.c) < max(w.c) AND min(r.c) < max(r.c)
            THEN corr(r.c::DOUBLE, w.c::DOUBLE) END AS correlacao
FROM r JOIN w ON r.regiao = w.regiao AND r.estado = w.estado AND r.produto = w.produto
 AND r.mi - w.mi BETWEEN 0 AND 3
GROUP BY ALL
"""

PRICE_UNIFORMITY_SCREEN_SQL = f"""
WITH s AS (
  SELECT mes, estado, municipio, produto, cnpj_revenda, avg(valor_venda::DOUBLE) AS p
  FROM ({CLEAN_RETAIL_SQL}) WHERE cnpj_revenda IS NOT NULL AND valor_venda IS NOT NULL GROUP BY ALL),
c AS (SELECT mes, estado, municipio, produto, stddev_samp(p) / avg(p) AS cv
      FROM s GROUP BY ALL HAVING count(*) >= 2 AND avg(p) <> 0),
m AS (SELECT estado, municipio, produto, cv, agio
      FROM c JOIN ({MUNICIPAL_MARKUP_SQL}) USING (mes, estado, municipio, produto) WHERE agio IS NOT NULL)
SELECT estado, municipio, produto, count(*) AS meses, avg(cv) AS cv_medio, avg(agio::DOUBLE) AS agio_medio,
       CASE WHEN count(*) >= 3 AND min(cv) < max(cv) AND min(agio) < max(agio)
            THEN corr(cv, agio::DOUBLE) END AS correlacao
FROM m GROUP BY ALL
"""

_ATTRIBUTES = (
    "regiao", "estado", "municipio", "revenda", "endereco_rua", "endereco_numero",
    "endereco_complemento", "endereco_bairro", "endereco_cep", "bandeira",
)
_STATION = "PARTITION BY cnpj_revenda ORDER BY data"
_FILLED = ", ".join(
    f"coalesce(last_value({c} IGNORE NULLS) OVER ({_STATION} ROWS UNBOUNDED PRECEDING), "
    f"first_value({c} IGNORE NULLS) OVER ({_STATION} ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)) AS {c}"
    for c in _ATTRIBUTES
)
_CHANGED = " OR ".join(f"{c} IS DISTINCT FROM lag({c}) OVER ({_STATION})" for c in _ATTRIBUTES)
STATION_HISTORY_SQL = f"""
WITH d AS (SELECT cnpj_revenda, data, {', '.join(f'max({c}) AS {c}' for c in _ATTRIBUTES)}
           FROM ({CLEAN_RETAIL_SQL}) WHERE cnpj_revenda IS NOT NULL AND data IS NOT NULL GROUP BY ALL),
f AS (SELECT cnpj_revenda, data, {_FILLED} FROM d),
p AS (SELECT *, lag(data) OVER ({_STATION}) IS NULL OR {_CHANGED} AS starts FROM f)
SELECT cnpj_revenda, data AS valido_de, CAST(lead(data) OVER ({_STATION}) - 1 AS DATE) AS valido_ate,
       {', '.join(_ATTRIBUTES)}
FROM p WHERE starts
"""

PRICES_WITH_REGISTER_SQL = f"""
SELECT r.cnpj_revenda, r.mes, r.data, r.produto, r.valor_venda, r.valor_compra, r.unidade_medida, h.valido_de,
       {', '.join(f'h.{c}' for c in _ATTRIBUTES)}
FROM ({CLEAN_RETAIL_SQL}) r JOIN ({STATION_HISTORY_SQL}) h
  ON r.cnpj_revenda = h.cnpj_revenda AND h.valido_de <= r.data AND (h.valido_ate IS NULL OR h.valido_ate >= r.data)
"""
