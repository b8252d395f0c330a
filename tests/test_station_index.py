"""The same-station index against a direct least-squares fit, and what must not change it."""

from __future__ import annotations

from decimal import Decimal

import numpy as np
import pytest

from fuelstat.plans import station_index

SCHEMA = "regiao string, estado string, produto string, cnpj_revenda string, mes string, valor_venda decimal(10,4)"


def _rows() -> list[tuple]:
    """Made-up prices: two groups of months that no station links, and a month with a station of its own."""
    pick, rows = np.random.default_rng(4), []
    for state in ("SP", "RJ"):
        for station in range(12):
            first = 1 if station % 2 else 6
            for month in pick.choice(np.arange(first, first + 4), pick.integers(1, 5), replace=False):
                rows += [("SE", state, "GNV", f"s{station}", f"2023-{month:02d}", int(p)) for p in pick.integers(300, 700, pick.integers(1, 4))]
        rows.append(("SE", state, "GNV", "alone", "2023-12", 500))
    return rows


def _index(spark, rows, **options) -> dict:
    odd = [("SE", "SP", None, "s1", "2023-01", 5), ("SE", "SP", "GNV", None, "2023-01", 5), ("SE", "SP", "GNV", "s1", "x", 5), ("SE", "SP", "GNV", "s1", "2023-01", 0)]
    table = spark.createDataFrame([(*row[:5], Decimal(row[5]) / 100) for row in rows + odd], SCHEMA)
    return {(r.estado, r.mes): r for r in station_index.same_station_index(table, **options).collect()}


@pytest.mark.parametrize("block_rows", [station_index.BLOCK_ROWS, 5])
def test_index_equals_a_direct_fit(spark, block_rows):
    rows = _rows()
    got = _index(spark, rows, block_rows=block_rows)
    assert set(got) == {(r[1], r[4]) for r in rows}
    for state in ("SP", "RJ"):
        own = [r for r in rows if r[1] == state]
        names = sorted({r[3] for r in own} | {r[4] for r in own})
        design = np.array([[name in (r[3], r[4]) for name in names] for r in own], float)
        effects = dict(zip(names, np.linalg.lstsq(design, np.log([r[5] / 100 for r in own]), rcond=None)[0]))
        linked = {month: {month} for month in {r[4] for r in own}}
        for _ in linked:
            for station in {r[3] for r in own}:
                together = set().union(*[linked[r[4]] for r in own if r[3] == station])
                linked.update({month: together for month in together})
        for month, others in linked.items():
            row = got[state, month]
            assert row.mes_base == min(others) and row.estacoes == len({r[3] for r in own if r[4] == month})
            assert np.isclose(row.indice, 100 * np.exp(effects[month] - effects[min(others)]))


def test_dearer_stations_and_repeated_lines_leave_the_index_alone(spark):
    rows = _rows()
    before = _index(spark, rows)
    after = _index(spark, [(*r[:5], r[5] * 3 if r[3] == "s3" else r[5]) for r in rows] * 2)
    assert all(np.isclose(row.indice, after[key].indice) for key, row in before.items())
