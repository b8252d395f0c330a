"""Fixed schemas of the survey tables.

Raw files are read as text on purpose and typed on the way into the
warehouse, so every schema here is declared, never inferred. Fields bind by
position, so the order of each tuple is part of the contract.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 16 survey columns of a delivered retail file, in file order.
RETAIL_SURVEY_COLUMNS = (
    "regiao",
    "estado",
    "municipio",
    "revenda",
    "cnpj_revenda",
    "endereco_rua",
    "endereco_numero",
    "endereco_complemento",
    "endereco_bairro",
    "endereco_cep",
    "produto",
    "data",
    "valor_venda",
    "valor_compra",
    "unidade_medida",
    "bandeira",
)

# The 8 columns of a delivered wholesale file, in file order.
DISTRIBUTION_SURVEY_COLUMNS = (
    "mes",
    "produto",
    "regiao",
    "estado",
    "municipio",
    "unidade_medida",
    "preco_medio",
    "desvio_padrao",
)

# Name of the column that records which delivered file a raw line came in.
SOURCE_FILE = "arquivo"

RETAIL_RAW_COLUMNS = RETAIL_SURVEY_COLUMNS + (SOURCE_FILE,)
DISTRIBUTION_RAW_COLUMNS = DISTRIBUTION_SURVEY_COLUMNS + (SOURCE_FILE,)

# Columns of the cleaned retail table. ``produto`` comes last because it is
# the partition column; ``mes`` is the bucket column.
RETAIL_COLUMNS = (
    "regiao",
    "estado",
    "municipio",
    "revenda",
    "cnpj_revenda",
    "endereco_rua",
    "endereco_numero",
    "endereco_complemento",
    "endereco_bairro",
    "endereco_cep",
    "mes",
    "data",
    "valor_venda",
    "valor_compra",
    "unidade_medida",
    "bandeira",
    "produto",
)

DISTRIBUTION_COLUMNS = DISTRIBUTION_SURVEY_COLUMNS

# Key of both monthly aggregates: month, region, state and product.
MONTHLY_KEY = ("mes", "regiao", "estado", "produto")

RETAIL_PRICE_TYPE = T.DecimalType(10, 4)
DISTRIBUTION_PRICE_TYPE = T.DecimalType(10, 3)
RATIO_TYPE = T.DecimalType(38, 6)


def all_text(columns) -> T.StructType:
    """A nullable all-string schema over ``columns``."""
    return T.StructType([T.StructField(c, T.StringType(), True) for c in columns])


RETAIL_FILE_SCHEMA = all_text(RETAIL_SURVEY_COLUMNS)
DISTRIBUTION_FILE_SCHEMA = all_text(DISTRIBUTION_SURVEY_COLUMNS)
RETAIL_RAW_SCHEMA = all_text(RETAIL_RAW_COLUMNS)
DISTRIBUTION_RAW_SCHEMA = all_text(DISTRIBUTION_RAW_COLUMNS)

_RETAIL_TYPES = {
    "data": T.DateType(),
    "valor_venda": RETAIL_PRICE_TYPE,
    "valor_compra": RETAIL_PRICE_TYPE,
}
RETAIL_SCHEMA = T.StructType(
    [T.StructField(c, _RETAIL_TYPES.get(c, T.StringType()), True) for c in RETAIL_COLUMNS]
)

_DISTRIBUTION_TYPES = {
    "preco_medio": DISTRIBUTION_PRICE_TYPE,
    "desvio_padrao": DISTRIBUTION_PRICE_TYPE,
}
DISTRIBUTION_SCHEMA = T.StructType(
    [
        T.StructField(c, _DISTRIBUTION_TYPES.get(c, T.StringType()), True)
        for c in DISTRIBUTION_COLUMNS
    ]
)

# Column comments used when the warehouse declares its tables.
COLUMN_COMMENTS = {
    "regiao": "region code (N, NE, CO, SE, S)",
    "estado": "state code, two letters",
    "municipio": "municipality name",
    "revenda": "station company name",
    "cnpj_revenda": "station tax id",
    "endereco_rua": "street",
    "endereco_numero": "street number",
    "endereco_complemento": "extra address line",
    "endereco_bairro": "district",
    "endereco_cep": "postcode",
    "produto": "fuel product",
    "mes": "survey month yyyy-MM",
    "data": "survey date",
    "valor_venda": "pump price",
    "valor_compra": "station purchase price",
    "unidade_medida": "unit of measure",
    "bandeira": "station brand",
    "preco_medio": "mean wholesale price",
    "desvio_padrao": "standard deviation of the wholesale price",
    "arquivo": "delivered file the line came in",
    "valor_venda_medio": "mean pump price",
    "valor_distribuicao_medio": "mean wholesale price",
}
