"""Known results for June 2023 gasoline and ethanol, state by state.

The input rows are made up for this test: for each state, n prices that add
up to the given total (each row gets total // n units of the last
decimal place, the first total % n rows one unit more). The expected means,
markups and ethanol ratios are the known results for that month.
"""

from __future__ import annotations

from decimal import ROUND_HALF_UP, Decimal

import pytest

from fuelstat.operators import cleaning, monthly
from fuelstat.schemas import DISTRIBUTION_RAW_COLUMNS, RETAIL_RAW_COLUMNS

REGION_NAMES = {"N": "NORTE", "NE": "NORDESTE", "CO": "CENTRO OESTE", "SE": "SUDESTE", "S": "SUL"}

# state name, state, region, retail n, retail total, wholesale n, wholesale total,
# ethanol total (over 100 prices), expected markup, expected ethanol ratio
GOLDEN = [
    ("ACRE", "AC", "N", 71, "433.0900", 1, "5.031", "477.6873", "1.212455", "0.783112"),
    ("ALAGOAS", "AL", "NE", 223, "1238.5700", 5, "24.386", "452.9078", "1.138794", "0.815444"),
    ("AMAZONAS", "AM", "N", 241, "1493.3200", 5, "24.332", "453.2802", "1.273292", "0.731528"),
    ("AMAPA", "AP", "N", 22, "110.7075", 2, "9.617", "518.6667", "1.046513", "1.030704"),
    ("BAHIA", "BA", "NE", 967, "5389.5800", 30, "143.113", "438.0948", "1.168344", "0.786031"),
    ("CEARA", "CE", "NE", 151, "820.7325", 13, "63.275", "455.0434", "1.116698", "0.837198"),
    ("DISTRITO FEDERAL", "DF", "CO", 1, "5.4250", 1, "4.794", "383.3772", "1.131623", "0.706686"),
    ("ESPIRITO SANTO", "ES", "SE", 211, "1178.8200", 5, "24.387", "442.8100", "1.145451", "0.792597"),
    ("GOIAS", "GO", "CO", 747, "4002.1700", 17, "79.086", "375.5830", "1.151660", "0.701021"),
    ("MARANHAO", "MA", "NE", 197, "1038.3650", 6, "27.997", "463.4929", "1.129597", "0.879345"),
    ("MINAS GERAIS", "MG", "SE", 691, "3631.3200", 58, "269.921", "373.7022", "1.129218", "0.711114"),
    ("MATO GROSSO DO SUL", "MS", "CO", 67, "363.0600", 7, "34.000", "389.3390", "1.115637", "0.718496"),
    ("MATO GROSSO", "MT", "CO", 13, "70.0775", 7, "33.771", "346.2815", "1.117350", "0.642383"),
    ("PARA", "PA", "N", 437, "2394.7900", 4, "19.209", "465.0545", "1.141146", "0.848629"),
    ("PARAIBA", "PB", "NE", 19, "99.1700", 2, "9.455", "408.5799", "1.104066", "0.782799"),
    ("PERNAMBUCO", "PE", "NE", 127, "688.3920", 9, "42.445", "428.8969", "1.149339", "0.791263"),
    ("PIAUI", "PI", "NE", 53, "279.8375", 2, "9.535", "431.6515", "1.107489", "0.817529"),
    ("PARANA", "PR", "S", 1057, "5757.0900", 29, "134.768", "403.3836", "1.172031", "0.740611"),
    ("RIO DE JANEIRO", "RJ", "SE", 1409, "7634.4700", 32, "151.095", "433.1779", "1.147540", "0.799463"),
    ("RIO GRANDE DO NORTE", "RN", "NE", 199, "1136.2300", 2, "9.717", "466.4607", "1.175198", "0.816962"),
    ("RONDONIA", "RO", "N", 79, "467.0100", 1, "4.823", "492.3444", "1.225693", "0.832856"),
    ("RORAIMA", "RR", "N", 17, "97.6325", 1, "4.908", "506.5002", "1.170148", "0.881930"),
    ("RIO GRANDE DO SUL", "RS", "S", 119, "646.1400", 6, "28.219", "480.5658", "1.154488", "0.885061"),
    ("SANTA CATARINA", "SC", "S", 1, "5.5486", 7, "33.052", "462.3315", "1.175124", "0.833240"),
    ("SERGIPE", "SE", "NE", 153, "828.9100", 2, "9.677", "439.8240", "1.119709", "0.811826"),
    ("SAO PAULO", "SP", "SE", 1308, "6881.5225", 108, "492.335", "362.8251", "1.154090", "0.689637"),
    ("TOCANTINS", "TO", "N", 37, "207.7000", 5, "23.858", "453.0263", "1.176443", "0.807028"),
]

PRODUCT_NAMES = [
    ("ETANOL HIDRATADO COMUM", "ETANOL"),
    ("GASOLINA C COMUM", "GASOLINA"),
    ("GASOLINA C COMUM ADITIVADA", "GASOLINA ADITIVADA"),
    ("ÓLEO DIESEL B S10 - COMUM", "DIESEL S10"),
    ("ÓLEO DIESEL B S500 - COMUM", "DIESEL S500"),
]


def _split(total: str, n: int, places: int) -> list[str]:
    units = int(Decimal(total) * (10**places))
    base, extra = divmod(units, n)
    values = [base + (1 if i < extra else 0) for i in range(n)]
    return [f"{v // 10**places},{v % 10**places:0{places}d}" for v in values]


def _retail_row(region, state, product, price):
    row = dict.fromkeys(RETAIL_RAW_COLUMNS)
    row.update(regiao=region, estado=state, produto=product, data="15/06/2023",
               valor_venda=price, arquivo="ca-2023-01.csv")
    return tuple(row[c] for c in RETAIL_RAW_COLUMNS)


def _text_schema(columns) -> str:
    return ", ".join(f"{c} string" for c in columns)


@pytest.fixture(scope="module")
def golden(spark):
    retail, wholesale, states = [], [], []
    for name, code, region, n, total, wn, wtotal, etotal, _, _ in GOLDEN:
        states.append((name, code, REGION_NAMES[region], region))
        retail += [_retail_row(region, code, "GASOLINA", p) for p in _split(total, n, 4)]
        retail += [_retail_row(region, code, "ETANOL", p) for p in _split(etotal, 100, 4)]
        for p in _split(wtotal, wn, 3):
            row = dict(mes="2023-06", produto="GASOLINA C COMUM", regiao=REGION_NAMES[region],
                       estado=name, municipio="CAPITAL", unidade_medida="R$/l", preco_medio=p,
                       desvio_padrao="-", arquivo="distribuicao-2023-06.csv")
            wholesale.append(tuple(row[c] for c in DISTRIBUTION_RAW_COLUMNS))
    retail_df = spark.createDataFrame(retail, _text_schema(RETAIL_RAW_COLUMNS))
    wholesale_df = spark.createDataFrame(wholesale, _text_schema(DISTRIBUTION_RAW_COLUMNS))
    states_df = spark.createDataFrame(
        states, "estado_nome string, estado string, regiao_nome string, regiao string"
    )
    products_df = spark.createDataFrame(PRODUCT_NAMES, "nome_distribuicao string, produto string")
    r_month = monthly.retail_monthly_means(cleaning.clean_retail(retail_df))
    d_month = monthly.distribution_monthly_means(
        cleaning.clean_distribution(wholesale_df, states_df, products_df)
    )
    return r_month, d_month


def _mean(total: str, n: int, places: int) -> Decimal:
    q = Decimal(1).scaleb(-places)
    return (Decimal(total) / Decimal(n)).quantize(q, rounding=ROUND_HALF_UP)


def test_retail_means_have_22_places(golden):
    r_month, _ = golden
    ranking = monthly.price_ranking(r_month, "valor_venda_medio", "2023-06", "GASOLINA").collect()
    got = {row["estado"]: row["valor_venda_medio"] for row in ranking}
    assert len(got) == 27
    for _, code, _, n, total, *_ in GOLDEN:
        assert got[code] == _mean(total, n, 22), code
    means = [row["valor_venda_medio"] for row in ranking]
    assert means == sorted(means, reverse=True)


def test_wholesale_means_have_21_places(golden):
    _, d_month = golden
    ranking = monthly.price_ranking(
        d_month, "valor_distribuicao_medio", "2023-06", "GASOLINA"
    ).collect()
    got = {row["estado"]: row["valor_distribuicao_medio"] for row in ranking}
    assert len(got) == 27
    for _, code, _, _, _, wn, wtotal, *_ in GOLDEN:
        assert got[code] == _mean(wtotal, wn, 21), code


def test_known_markups(golden):
    r_month, d_month = golden
    rows = monthly.markup(r_month, d_month, "2023-06", "GASOLINA").collect()
    got = {row["estado"]: row["agio_preco_medio"] for row in rows}
    assert got == {g[1]: Decimal(g[8]) for g in GOLDEN}


def test_known_ethanol_ratios_and_advantage(golden):
    r_month, _ = golden
    parity = monthly.flag_ethanol_advantage(monthly.ethanol_parity(r_month, "2023-06")).collect()
    got = {row["estado"]: row["razao_etanol_gasolina"] for row in parity}
    assert got == {g[1]: Decimal(g[9]) for g in GOLDEN}
    advantaged = {row["estado"] for row in parity if row["etanol_vantajoso"]}
    assert advantaged == {"SP", "MT"}
