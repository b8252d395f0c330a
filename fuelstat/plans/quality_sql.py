"""Reference SQL (DuckDB) for the quality, storage and incremental jobs.

The stored tables of the storage jobs hold exactly their cleaned rows, so
their reference is the cleaning SQL itself. Jobs whose input passes through
delivered text files read an empty field as NULL, so their reference starts
from the raw lines with empty strings turned into NULL.
"""

from __future__ import annotations

from fuelstat.plans.reports_sql import (
    CLEAN_DISTRIBUTION_SQL,
    RETAIL_AS_DELIVERED_SQL,
    clean_retail_from,
    mean_text,
)

_SURVEY = (
    "regiao, estado, municipio, revenda, cnpj_revenda, endereco_rua, endereco_numero, "
    "endereco_complemento, endereco_bairro, endereco_cep, produto, data, valor_venda, "
    "valor_compra, unidade_medida, bandeira"
)
_CLEAN_COLUMNS = (
    "regiao, estado, municipio, revenda, cnpj_revenda, endereco_rua, endereco_numero, "
    "endereco_complemento, endereco_bairro, endereco_cep, mes, data, valor_venda, valor_compra, "
    "unidade_medida, bandeira, produto"
)
_DATE_TEXT = r"'^(\d{2})/(\d{2})/(\d{4})$'"


def _parse_rejects_from(source: str) -> str:
    return f"""
WITH f AS (
  SELECT {_SURVEY}, arquivo,
         data IS NOT NULL AND TRY_CAST(regexp_replace(data, {_DATE_TEXT}, '\\3-\\2-\\1') AS DATE)
             IS NULL AS bad_date,
         valor_venda IS NOT NULL
             AND TRY_CAST(replace(valor_venda, ',', '.') AS DECIMAL(10,4)) IS NULL AS bad_venda,
         valor_compra IS NOT NULL
             AND TRY_CAST(replace(valor_compra, ',', '.') AS DECIMAL(10,4)) IS NULL AS bad_compra
  FROM {source})
SELECT * FROM f WHERE bad_date OR bad_venda OR bad_compra
"""


def _latest_price_from(source: str) -> str:
    return f"""
WITH r AS (
  SELECT cnpj_revenda, produto, data, valor_venda, bandeira,
         row_number() OVER (PARTITION BY cnpj_revenda, produto
                            ORDER BY data DESC, valor_venda DESC, bandeira DESC NULLS LAST) AS k
  FROM ({clean_retail_from(source)})
  WHERE cnpj_revenda IS NOT NULL AND produto IS NOT NULL AND data IS NOT NULL
    AND valor_venda IS NOT NULL)
SELECT cnpj_revenda, produto, data, valor_venda, bandeira FROM r WHERE k = 1
"""


def _monthly_means_with_count_from(source: str) -> str:
    units = "coalesce(sum(CAST(valor_venda * 10000 AS HUGEINT)), 0)"
    return f"""
SELECT mes, regiao, estado, produto, count(valor_venda)::BIGINT AS n_precos,
       {mean_text(units, 'count(valor_venda)', 4, 22)} AS valor_venda_medio
FROM ({clean_retail_from(source)}) GROUP BY mes, regiao, estado, produto
"""


CLEAN_RETAIL_ROWS_SQL = f"SELECT {_CLEAN_COLUMNS} FROM ({clean_retail_from('retail_raw')})"

OVERWRITE_PRODUCT_PARTITIONS_SQL = CLEAN_RETAIL_ROWS_SQL

CLEAN_RETAIL_PRODUCT_SLICES_SQL = f"""
SELECT {_CLEAN_COLUMNS} FROM ({clean_retail_from('retail_raw')})
WHERE produto IN ('GASOLINA', 'GASOLINA ADITIVADA', 'DIESEL', 'DIESEL S10', 'DIESEL S50', 'GNV')
   OR trim(produto) IN ('ETANOL', 'ETANO')
"""

RETAIL_PARSE_REJECTS_SQL = _parse_rejects_from("retail_raw")

INGEST_RETAIL_FILES_SQL = f"SELECT {_SURVEY}, arquivo FROM {RETAIL_AS_DELIVERED_SQL}"

INGEST_DISTRIBUTION_FILE_SQL = """
SELECT NULLIF(mes, '') AS mes, NULLIF(produto, '') AS produto, NULLIF(regiao, '') AS regiao,
       NULLIF(estado, '') AS estado, NULLIF(municipio, '') AS municipio,
       NULLIF(unidade_medida, '') AS unidade_medida, NULLIF(preco_medio, '') AS preco_medio,
       NULLIF(desvio_padrao, '') AS desvio_padrao, arquivo
FROM distribution_raw
"""

LOADED_RETAIL_ROWS_SQL = (
    f"SELECT {_CLEAN_COLUMNS}, arquivo FROM ({clean_retail_from(RETAIL_AS_DELIVERED_SQL)})"
)

STREAM_RETAIL_INGEST_SQL = LOADED_RETAIL_ROWS_SQL
RESUME_RETAIL_LOAD_SQL = LOADED_RETAIL_ROWS_SQL

STREAM_PARSE_REJECTS_SQL = _parse_rejects_from(RETAIL_AS_DELIVERED_SQL)

STREAM_STATION_LATEST_PRICE_SQL = _latest_price_from(RETAIL_AS_DELIVERED_SQL)

MERGE_MONTHLY_PARTIALS_SQL = _monthly_means_with_count_from("retail_raw")

STREAM_MONTHLY_MEANS_SQL = _monthly_means_with_count_from(RETAIL_AS_DELIVERED_SQL)


def _latest_revisions_from(distribution_sql: str) -> str:
    return f"""
WITH r AS (
  SELECT *, row_number() OVER (
      PARTITION BY mes, produto, estado, municipio
      ORDER BY arquivo DESC, preco_medio DESC NULLS LAST, desvio_padrao DESC NULLS LAST,
               regiao DESC NULLS LAST, unidade_medida DESC NULLS LAST) AS k
  FROM ({distribution_sql}))
SELECT mes, produto, regiao, estado, municipio, unidade_medida, preco_medio, desvio_padrao,
       arquivo
FROM r WHERE k = 1
"""


UPSERT_DISTRIBUTION_REVISIONS_SQL = _latest_revisions_from(CLEAN_DISTRIBUTION_SQL)

STREAM_DISTRIBUTION_UPSERT_SQL = _latest_revisions_from(
    CLEAN_DISTRIBUTION_SQL.replace(
        "FROM distribution_raw d",
        "FROM (SELECT NULLIF(mes, '') AS mes, NULLIF(produto, '') AS produto, "
        "NULLIF(regiao, '') AS regiao, NULLIF(estado, '') AS estado, "
        "NULLIF(municipio, '') AS municipio, NULLIF(unidade_medida, '') AS unidade_medida, "
        "NULLIF(preco_medio, '') AS preco_medio, NULLIF(desvio_padrao, '') AS desvio_padrao, "
        "arquivo FROM distribution_raw) d",
    )
)

DUPLICATE_LINES_REPORT_SQL = f"""
WITH per_file AS (SELECT {_SURVEY}, arquivo, count(*) AS c FROM retail_raw GROUP BY ALL),
marked AS (SELECT arquivo, c, min(arquivo) OVER (PARTITION BY {_SURVEY}) < arquivo AS earlier
           FROM per_file)
SELECT arquivo, sum(c)::BIGINT AS linhas, count(*)::BIGINT AS distintas,
       (sum(c) - count(*))::BIGINT AS repetidas,
       count(*) FILTER (WHERE earlier)::BIGINT AS ja_entregues
FROM marked GROUP BY arquivo
"""

DISTRIBUTION_RECODE_REJECTS_SQL = """
WITH k AS (SELECT produto, regiao, estado FROM distribution_raw
           WHERE preco_medio IS NOT NULL AND trim(preco_medio) NOT IN ('', '-'))
SELECT 'produto' AS coluna, produto AS valor, count(*)::BIGINT AS n FROM k
WHERE produto IS NULL OR produto NOT IN (SELECT nome_distribuicao FROM product_codes)
GROUP BY produto
UNION ALL
SELECT 'regiao', regiao, count(*)::BIGINT FROM k
WHERE regiao IS NULL OR regiao NOT IN (SELECT regiao_nome FROM state_codes) GROUP BY regiao
UNION ALL
SELECT 'estado', estado, count(*)::BIGINT FROM k
WHERE estado IS NULL OR estado NOT IN (SELECT estado_nome FROM state_codes) GROUP BY estado
"""

EXACT_PRICE_MEDIAN_SQL = f"""
SELECT mes, regiao, estado, produto, count(valor_venda)::BIGINT AS n,
       list_sort(list(valor_venda) FILTER (WHERE valor_venda IS NOT NULL))
           [CAST(ceil(count(valor_venda) / 2) AS BIGINT)] AS mediana
FROM ({clean_retail_from('retail_raw')}) GROUP BY mes, regiao, estado, produto
"""

PRICE_OUTLIERS_SQL = f"""
WITH c AS (SELECT * FROM ({clean_retail_from('retail_raw')}) WHERE valor_venda IS NOT NULL),
s AS (SELECT mes, regiao, estado, produto, count(*) AS n,
             sum(CAST(valor_venda * 10000 AS HUGEINT)) AS su,
             stddev_samp(CAST(valor_venda AS DOUBLE)) AS sd
      FROM c GROUP BY ALL HAVING count(*) >= 3 AND stddev_samp(CAST(valor_venda AS DOUBLE)) > 0),
j AS (SELECT c.*, CAST(CAST(valor_venda * 10000 AS HUGEINT) * s.n - s.su AS DOUBLE)
                  / CAST(s.n * 10000 AS DOUBLE) AS diff, s.sd
      FROM c JOIN s ON c.mes IS NOT DISTINCT FROM s.mes AND c.regiao IS NOT DISTINCT FROM s.regiao
       AND c.estado IS NOT DISTINCT FROM s.estado AND c.produto IS NOT DISTINCT FROM s.produto)
SELECT mes, regiao, estado, produto, cnpj_revenda, data, valor_venda, diff / sd AS z
FROM j WHERE abs(diff) > 4 * sd
"""

CLEAN_DISTRIBUTION_TABLE_SQL = f"""
SELECT mes, produto, regiao, estado, municipio, unidade_medida, preco_medio, desvio_padrao
FROM ({CLEAN_DISTRIBUTION_SQL})
"""

# What each delivered file contributes: all retail lines are kept, and the wholesale lines with a price text.
LOAD_LOG_SQL = """
SELECT 'varejo' AS origem, arquivo, count(*)::BIGINT AS linhas, count(*)::BIGINT AS gravadas,
       (count(*) FILTER (TRY_CAST(replace(valor_venda, ',', '.') AS DECIMAL(10,4)) IS NULL))::BIGINT AS sem_preco
FROM retail_raw GROUP BY arquivo
UNION ALL
SELECT 'distribuicao', arquivo, count(*)::BIGINT,
       (count(*) FILTER (preco_medio IS NOT NULL AND trim(preco_medio) NOT IN ('', '-')))::BIGINT,
       (count(*) FILTER (TRY_CAST(replace(preco_medio, ',', '.') AS DECIMAL(10,3)) IS NULL))::BIGINT
FROM distribution_raw GROUP BY arquivo
"""

RECODE_SUGGESTIONS_SQL = f"""
WITH names AS (
  SELECT 'produto' AS coluna, nome_distribuicao AS sugestao, min(produto) AS codigo FROM product_codes GROUP BY ALL
  UNION ALL SELECT 'regiao', regiao_nome, min(regiao) FROM state_codes GROUP BY ALL
  UNION ALL SELECT 'estado', estado_nome, min(estado) FROM state_codes GROUP BY ALL),
pairs AS (
  SELECT r.coluna, r.valor, r.n, d.sugestao, d.codigo,
         levenshtein(strip_accents(upper(r.valor)), strip_accents(upper(d.sugestao)))::INT AS distancia
  FROM ({DISTRIBUTION_RECODE_REJECTS_SQL}) r JOIN names d USING (coluna) WHERE r.valor IS NOT NULL)
SELECT * FROM pairs QUALIFY distancia = min(distancia) OVER (PARTITION BY coluna, valor)
"""
