"""Jobs without reference SQL, checked by brute force, round trips or accuracy bounds."""

from __future__ import annotations

import math
from collections import defaultdict

from pyspark.sql import functions as F

from fuelstat.operators import cleaning, components
from fuelstat.plans import inputs, quality, reports, stations
from fuelstat.sources import raw


def _union_find(pairs):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {x: find(x) for x in list(parent)}


def test_components_match_union_find(spark):
    # a made-up graph: a chain through shared keys, a star, and isolated nodes
    memberships = [
        ("e", "k1"), ("d", "k1"), ("d", "k2"), ("c", "k2"), ("c", "k3"), ("b", "k3"),
        ("a", "k3"), ("x", "hub"), ("y", "hub"), ("z", "hub"), ("solo", "own"),
    ]
    df = spark.createDataFrame(memberships, "node string, key string")
    got = {r["node"]: r["component"] for r in components.connected_components(df).collect()}
    by_key = defaultdict(list)
    for node, key in memberships:
        by_key[key].append(node)
    pairs = [(ns[0], n) for ns in by_key.values() for n in ns] + [(n, n) for n, _ in memberships]
    assert got == _union_find(pairs)


def test_station_identity_groups_match_union_find(spark, odd):
    groups = stations.station_identity_groups(spark, odd).collect()
    got = {r["cnpj_revenda"]: (r["grupo"], r["tamanho"]) for r in groups}
    rows = raw.retail_raw(spark, odd).where(F.col("cnpj_revenda").isNotNull()).toPandas()
    keys = defaultdict(set)
    for r in rows.itertuples():
        keys[r.cnpj_revenda].add(("N", r.cnpj_revenda))
        digits = "".join(ch for ch in r.cnpj_revenda if ch in "0123456789")
        if len(digits) == 14:
            keys[r.cnpj_revenda].add(("D", digits))
        address = (r.estado, r.municipio, r.endereco_rua, r.endereco_numero, r.endereco_cep)
        if all(v is not None for v in address) and r.endereco_numero != "S/N":
            keys[r.cnpj_revenda].add(("A",) + address)
    owners = defaultdict(list)
    for node, ks in keys.items():
        for k in ks:
            owners[k].append(node)
    pairs = [(ns[0], n) for ns in owners.values() for n in ns]
    roots = _union_find(pairs)
    sizes = defaultdict(int)
    for root in roots.values():
        sizes[root] += 1
    want = {node: (root, sizes[root]) for node, root in roots.items()}
    assert got == want


def test_approximate_quantiles_within_one_percent_of_rank(spark, sf001):
    approx = quality.approx_price_quantiles(spark, sf001)
    exact = inputs.cleaned_retail(spark, sf001).where(F.col("valor_venda").isNotNull())
    key = ["mes", "regiao", "estado", "produto"]
    ranks = exact.groupBy(*key).agg(F.sort_array(F.collect_list("valor_venda")).alias("v"))
    cond = None
    for k in key:
        c = approx[k].eqNullSafe(ranks[k])
        cond = c if cond is None else cond & c
    joined = approx.join(ranks, cond, "left").select(approx["n"], "p50", "p90", "v")
    for row in joined.toLocalIterator():
        n = row["n"]
        if n == 0:
            assert row["p50"] is None and row["p90"] is None
            continue
        values = row["v"]
        for q, got in ((0.5, row["p50"]), (0.9, row["p90"])):
            target = math.ceil(q * n)
            slack = max(1, math.floor(0.01 * n))
            positions = [i + 1 for i, v in enumerate(values) if v == got]
            assert positions and min(abs(p - target) for p in positions) <= slack


def test_approximate_station_counts_within_bounds(spark, sf001):
    approx_rows = stations.approx_stations_per_brand(spark, sf001).collect()
    approx = {r["bandeira"]: r["c_aprox"] for r in approx_rows}
    exact = {r["bandeira"]: r["c"] for r in reports.stations_per_brand(spark, sf001).collect()}
    assert approx.keys() == exact.keys()
    for brand, c in exact.items():
        a = approx[brand]
        assert (a == 0) == (c == 0)
        if c < 100:
            assert abs(a - c) <= max(0.1 * c, 2)
    big = [b for b, c in exact.items() if c >= 100]
    within = [b for b in big if abs(approx[b] - exact[b]) <= 0.05 * exact[b]]
    assert len(within) >= 0.95 * len(big)


def test_cleaning_conserves_rows(spark, odd):
    lines = raw.retail_raw(spark, odd)
    assert cleaning.clean_retail(lines).count() == lines.count()
