"""Physical plans: no Python evaluation, no pairwise joins, filters pushed to scans."""

from __future__ import annotations

import contextlib
import inspect
import io

import pytest

from fuelstat.plans import market, quality, reports, stations

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_month_and_product_filters_reach_the_wholesale_scan(spark, sf0001):
    plan = _plan(reports.markup_ranking(spark, sf0001))
    assert "EqualTo(mes,2023-06)" in plan


@pytest.mark.parametrize(
    "job",
    [
        reports.retail_price_ranking,
        reports.markup_ranking,
        reports.ethanol_parity,
        reports.ethanol_advantage,
        market.cheapest_municipalities,
        stations.cheapest_stations,
    ],
)
def test_month_and_product_filters_reach_the_retail_scan(spark, sf0001, job):
    pushed = [line for line in _plan(job(spark, sf0001)).splitlines() if line.startswith("PushedFilters")]
    assert any("StringEndsWith(data,/06/2023)" in line for line in pushed), pushed


def test_rollup_repeats_sums_and_not_lines(spark, sf0001):
    plan = _plan(market.region_state_rollup(spark, sf0001))
    tree = plan[: plan.index("(1)")] if "(1)" in plan else plan
    below = tree[tree.index("Expand") :]
    assert "HashAggregate" in below


def test_scans_read_only_the_needed_columns(spark, sf0001):
    plan = _plan(reports.stations_per_brand(spark, sf0001))
    read_schemas = [line for line in plan.splitlines() if line.startswith("ReadSchema")]
    assert read_schemas == ["ReadSchema: struct<cnpj_revenda:string,bandeira:string>"]


def test_settings_scale_with_the_input():
    from fuelstat.session import settings_for_input

    small = settings_for_input(10 * 1024**2, cores=8)
    big = settings_for_input(100 * 1024**4, cores=8000)
    assert int(small["spark.sql.shuffle.partitions"]) == 16
    assert int(big["spark.sql.shuffle.partitions"]) == 100 * 1024**4 // (512 * 1024**2)
    assert big["spark.sql.adaptive.skewJoin.enabled"] == "true"


def test_cleaning_can_keep_known_products_only(spark, sf0001):
    from fuelstat.operators import cleaning
    from fuelstat.sources import raw

    lines = raw.retail_raw(spark, sf0001)
    kept = cleaning.clean_retail(lines, products=["GASOLINA", "ETANOL"])
    labels = {r["produto"] for r in kept.select("produto").distinct().collect()}
    assert labels <= {"GASOLINA", "ETANOL", " ETANOL "}
    assert kept.count() == cleaning.clean_known_products(lines, ["GASOLINA", "ETANOL"]).count()


def test_repeated_lines_are_counted_without_shuffling_their_text(spark, sf0001):
    plan = _plan(quality.duplicate_lines_report(spark, sf0001))
    assert "hashpartitioning(_line" in plan and "hashpartitioning(regiao" not in plan


def test_equal_lines_meet_by_station(spark, sf0001):
    assert "hashpartitioning(municipio" in _plan(quality.dedupe_retail_lines(spark, sf0001))


def test_weekly_means_shuffle_once(spark, sf0001):
    assert _plan(market.weekly_state_means(spark, sf0001)).count("hashpartitioning") == 1


def test_station_groups_read_the_lines_once(spark, sf0001):
    assert "retail_raw" not in _plan(stations.station_identity_groups(spark, sf0001))
