"""A pump price index that compares stations only with themselves.

The logarithm of a price is taken as the sum of an effect of its station and one
of its month, fitted by least squares. The station effects can be eliminated
station by station, which leaves one small system of equations between the
months of each state and product. Spark adds these equations up over blocks of
stations, so no task sees a whole state.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fuelstat.functions.parsing import is_valid_month
from fuelstat.functions.predicates import all_present
from fuelstat.plans import inputs
from fuelstat.session import cut_lineage

SERIES = ("regiao", "estado", "produto")
#: Months of stations whose equations one task adds up at a time, about.
BLOCK_ROWS = 50_000
_SERIES = "regiao string, estado string, produto string"


def _equations(cells: pd.DataFrame) -> pd.DataFrame:
    """The equations between the months of some stations: weight of each pair of months, right side on the diagonal."""
    months, month = np.unique(cells["mes"], return_inverse=True)
    station = pd.factorize(cells["cnpj_revenda"])[0]
    n, logs = np.zeros((2, station.max() + 1, len(months)))
    n[station, month], logs[station, month] = cells["n"], cells["logs"]
    share = n / n.sum(axis=1, keepdims=True)
    weights = np.diag(n.sum(axis=0)) - n.T @ share
    right = logs.sum(axis=0) - share.T @ logs.sum(axis=1)
    a, b = np.nonzero(np.triu(weights))
    found = {"mes": months[a], "outro": months[b], "peso": weights[a, b], "lado": np.where(a == b, right[a], 0)}
    return pd.DataFrame({c: cells[c].iloc[0] for c in SERIES} | found)


def _solve(equations: pd.DataFrame) -> pd.DataFrame:
    """The index of each month of one series, and the earliest month that it is linked with."""
    months, codes = np.unique(np.concatenate([equations["mes"], equations["outro"]]), return_inverse=True)
    a, b = codes.reshape(2, -1)
    weights, right = np.zeros((len(months), len(months))), np.zeros(len(months))
    weights[a, b] = weights[b, a] = equations["peso"]
    np.add.at(right, a, equations["lado"])
    linked = (weights != 0) | np.eye(len(months), dtype=bool)
    base, before = np.arange(len(months)), None
    while not np.array_equal(base, before):
        base, before = np.where(linked, base, len(months)).min(axis=1), base
    effect = np.zeros(len(months))
    for first in np.unique(base):
        rest = np.flatnonzero((base == first) & (np.arange(len(months)) != first))
        effect[rest] = np.linalg.solve(weights[np.ix_(rest, rest)], right[rest])
    found = {"mes": months, "mes_base": months[base], "indice": 100 * np.exp(effect)}
    return pd.DataFrame({c: equations[c].iloc[0] for c in SERIES} | found)


def same_station_index(retail: DataFrame, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Per region, state, product and month: number of stations, base month and index of cleaned retail rows.

    Months are linked if a station has prices in both, also through others. The
    index is 100 in the earliest linked month, ``mes_base``. Rows without a
    station, a month or a price above 0 take no part; repeated rows count.
    """
    priced = retail.where(all_present(*SERIES, "cnpj_revenda") & is_valid_month("mes") & (F.col("valor_venda") > 0))
    cells = cut_lineage(
        priced.groupBy(*SERIES, "cnpj_revenda", "mes").agg(
            F.count("*").alias("n"), F.sum(F.ln(F.col("valor_venda").cast("double"))).alias("logs")
        )
    )
    months = cells.groupBy(*SERIES, "mes").agg(F.count("*").alias("estacoes"))
    blocks = months.groupBy(*SERIES).agg(F.ceil(F.sum("estacoes") / F.lit(block_rows)).alias("blocks"))
    equations = (
        cells.join(blocks, [*SERIES])
        .withColumn("block", F.pmod(F.xxhash64("cnpj_revenda"), "blocks"))
        .groupBy(*SERIES, "block")
        .applyInPandas(_equations, f"{_SERIES}, mes string, outro string, peso double, lado double")
        .groupBy(*SERIES, "mes", "outro")
        .agg(F.sum("peso").alias("peso"), F.sum("lado").alias("lado"))
    )
    solved = equations.groupBy(*SERIES).applyInPandas(_solve, f"{_SERIES}, mes string, mes_base string, indice double")
    return months.join(solved, [*SERIES, "mes"], "left").select(
        *SERIES,
        "mes",
        "estacoes",
        F.coalesce("mes_base", "mes").alias("mes_base"),
        F.coalesce("indice", F.lit(100.0)).alias("indice"),
    )


def same_station_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly pump price index per state and product, free of changes in which stations were surveyed."""
    return same_station_index(inputs.cleaned_retail(spark, data_dir))
