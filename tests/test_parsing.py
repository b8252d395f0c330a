"""Edge cases of the text parsers, recoding and the delivered-file reader.

Every input value here is made up for the test.
"""

from __future__ import annotations

import datetime
import os
from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fuelstat.functions import parsing
from fuelstat.operators import cleaning
from fuelstat.sources import raw


def _one_column(spark, values, name="v"):
    return spark.createDataFrame([(v,) for v in values], f"{name} string")


def test_retail_prices(spark):
    cases = {
        "5,49": Decimal("5.4900"),
        " 5,49 ": Decimal("5.4900"),
        "5.49": Decimal("5.4900"),
        "5,12345": Decimal("5.1235"),
        "-1,5": Decimal("-1.5000"),
        ",5": Decimal("0.5000"),
        "1.234": Decimal("1.2340"),
        "1e2": Decimal("100.0000"),
        "999999,9999": Decimal("999999.9999"),
        "": None,
        "-": None,
        "1.234,56": None,
        "1000000": None,
        None: None,
    }
    df = _one_column(spark, list(cases))
    got = {r["v"]: r["p"] for r in df.select("v", parsing.retail_price("v").alias("p")).collect()}
    assert got == cases


def test_dates_and_month_keys(spark):
    cases = {
        "15/06/2023": ("2023-06", datetime.date(2023, 6, 15)),
        "29/02/2020": ("2020-02", datetime.date(2020, 2, 29)),
        "31/02/2023": ("2023-02", None),
        "15/13/2023": ("2023-13", None),
        "1/6/2023": ("1/6/2023", None),
        " 15/06/2023": (" 15/06/2023", None),
        "": ("", None),
        "2023-06-15": ("2023-06-15", datetime.date(2023, 6, 15)),
        None: (None, None),
    }
    df = _one_column(spark, list(cases), "data")
    rows = df.select(
        "data", parsing.month_key("data").alias("m"), parsing.survey_date("data").alias("d")
    ).collect()
    assert {r["data"]: (r["m"], r["d"]) for r in rows} == cases


_digit = st.sampled_from("0123456789")
_date_like = st.builds(
    lambda a, b, c, d, e, f, g, h, s1, s2: f"{a}{b}{s1}{c}{d}{s2}{e}{f}{g}{h}",
    _digit, _digit, _digit, _digit, _digit, _digit, _digit, _digit,
    st.sampled_from("/-. "), st.sampled_from("/-. "),
)


@settings(max_examples=40, deadline=None)
@given(st.lists(st.one_of(_date_like, st.text(max_size=12)), min_size=1, max_size=30))
def test_fast_date_parsing_equals_regex_rewrite(spark, values):
    df = _one_column(spark, values, "data")
    pattern = parsing.SURVEY_DATE_PATTERN
    expected_month = F.regexp_replace("data", pattern, "$3-$2")
    expected_date = F.regexp_replace("data", pattern, "$3-$2-$1").try_cast("date")
    bad = df.where(
        ~parsing.month_key("data").eqNullSafe(expected_month)
        | ~parsing.survey_date("data").eqNullSafe(expected_date)
    )
    assert bad.count() == 0


@settings(max_examples=25, deadline=None)
@given(st.lists(st.integers(min_value=0, max_value=99_999_999), min_size=1, max_size=20))
def test_price_format_round_trip(spark, units):
    texts = [f"{u // 10000},{u % 10000:04d}" for u in units]
    df = _one_column(spark, texts)
    got = [r["p"] for r in df.select(parsing.retail_price("v").alias("p")).collect()]
    assert got == [Decimal(u).scaleb(-4) for u in units]


def test_product_repair_keeps_other_labels(spark):
    cases = {
        "ETANO": "ETANOL",
        " ETANO ": "ETANOL",
        " ETANOL ": " ETANOL ",
        "QUEROSENE": "QUEROSENE",
        " GNV": " GNV",
        None: None,
    }
    df = _one_column(spark, list(cases))
    got = {r["v"]: r["p"] for r in df.select("v", parsing.repair_product("v").alias("p")).collect()}
    assert got == cases


def test_product_slices_keep_known_labels_only(spark):
    labels = ["ETANO", " ETANO ", " ETANOL ", "QUEROSENE", " GNV", None, "GNV", "DIESEL S50"]
    full = spark.createDataFrame(
        [(p, "15/06/2023") for p in labels], "produto string, data string"
    )
    for c in cleaning.survey_columns() + ["arquivo"]:
        if c not in full.columns:
            full = full.withColumn(c, F.lit(None).cast("string"))
    kept = cleaning.clean_known_products(full).select("produto").collect()
    assert sorted(r["produto"] for r in kept) == sorted(
        ["ETANOL", "ETANOL", " ETANOL ", "GNV", "DIESEL S50"]
    )


def test_every_dictionary_entry_recodes(spark, sf0001):
    states = raw.state_codes(spark, sf0001)
    products = raw.product_codes(spark, sf0001)
    lines = []
    for s in states.collect():
        lines.append(("2023-06", "GASOLINA C COMUM", s["regiao_nome"], s["estado_nome"], "4,5"))
    for p in products.collect():
        lines.append(("2023-06", p["nome_distribuicao"], "SUL", "PARANA", "4,5"))
    # made-up misspellings that must not recode
    lines += [
        ("2023-06", "GASOLINA C COMUM", "SUDESTE", "SÃO PAULO", "4,5"),
        ("2023-06", "GASOLINA C COMUM", "SUDESTE", "sao paulo", "4,5"),
        ("2023-06", "QUEROSENE", "Sudeste", "SP", "abc"),
        ("2023-06", "GASOLINA C COMUM", "SUL", "PARANA", " - "),
    ]
    df = spark.createDataFrame(
        lines, "mes string, produto string, regiao string, estado string, preco_medio string"
    )
    for c in ("municipio", "unidade_medida", "desvio_padrao", "arquivo"):
        df = df.withColumn(c, F.lit("-" if c == "desvio_padrao" else None))
    out = cleaning.clean_distribution(df, states, products).collect()
    assert len(out) == len(lines) - 1  # the ' - ' price line is dropped
    assert sum(1 for r in out if r["estado"] is None) == 3
    assert {r["produto"] for r in out if r["produto"]} == {p["produto"] for p in products.collect()}
    codes = {(r["regiao"], r["estado"]) for r in out if r["estado"]}
    assert codes == {(s["regiao"], s["estado"]) for s in states.collect()}
    assert all(r["desvio_padrao"] is None for r in out)
    kept_bad_price = [r for r in out if r["regiao"] is None and r["produto"] is None]
    assert len(kept_bad_price) == 1 and kept_bad_price[0]["preco_medio"] is None


@settings(max_examples=25, deadline=None)
@given(
    st.lists(
        st.tuples(
            st.dates(min_value=datetime.date(1900, 1, 1), max_value=datetime.date(2100, 12, 31)),
            st.integers(min_value=-9_999_999_999, max_value=9_999_999_999),
        ),
        min_size=2,
        max_size=20,
    )
)
def test_date_price_key_round_trip_and_order(spark, pairs):
    from fuelstat.functions.ordering import date_of_key, date_price_key, price_of_key

    rows = [(d, Decimal(u).scaleb(-4)) for d, u in pairs]
    df = spark.createDataFrame(rows, "d date, p decimal(10,4)")
    keyed = df.select("d", "p", date_price_key("d", "p").alias("k"))
    got = keyed.select("d", "p", "k", date_of_key("k").alias("d2"), price_of_key("k").alias("p2"))
    out = got.collect()
    assert all(r["d"] == r["d2"] and r["p"] == r["p2"] for r in out)
    by_key = [(r["d"], r["p"]) for r in sorted(out, key=lambda r: r["k"])]
    assert by_key == sorted(by_key)
