"""Custom operators against brute force on random small inputs (made up for the test)."""

from __future__ import annotations

import math
from collections import defaultdict
from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st

from fuelstat.operators import components, quantiles

_groups = st.sampled_from(["a", "b", None])
_prices = st.one_of(
    st.none(), st.integers(min_value=0, max_value=30).map(lambda u: Decimal(u).scaleb(-1))
)


@settings(max_examples=30, deadline=None)
@given(
    st.lists(st.tuples(_groups, _prices), min_size=1, max_size=60),
    st.sampled_from([0.5, 0.9, 0.1]),
)
def test_exact_lower_quantile_matches_sorting(spark, rows, q):
    df = spark.createDataFrame(rows, "g string, v decimal(10,1)")
    result = quantiles.exact_lower_quantile(df, ["g"], "v", q, "x").collect()
    got = {r["g"]: (r["n"], r["x"]) for r in result}
    values = defaultdict(list)
    for g, v in rows:
        values[g].append(v)
    want = {}
    for g, vs in values.items():
        present = sorted(v for v in vs if v is not None)
        n = len(present)
        want[g] = (n, present[math.ceil(q * n) - 1] if n else None)
    assert got == want


def _union_find_components(memberships):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    owners = defaultdict(list)
    for node, key in memberships:
        owners[key].append(node)
        find(node)
    for nodes in owners.values():
        for other in nodes[1:]:
            a, b = find(nodes[0]), find(other)
            if a != b:
                parent[max(a, b)] = min(a, b)
    return {node: find(node) for node in parent}


@settings(max_examples=20, deadline=None)
@given(
    st.lists(
        st.tuples(st.sampled_from([f"n{i:02d}" for i in range(25)]), st.integers(0, 12)),
        min_size=1,
        max_size=50,
    )
)
def test_components_match_union_find_on_random_graphs(spark, memberships):
    df = spark.createDataFrame([(n, f"k{k}") for n, k in memberships], "node string, key string")
    got = {r["node"]: r["component"] for r in components.connected_components(df).collect()}
    assert got == _union_find_components([(n, f"k{k}") for n, k in memberships])
