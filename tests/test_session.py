"""Session helpers: scoped settings, checked broadcasts, reliable lineage cuts."""

from __future__ import annotations

from fuelstat.session import (
    broadcast_if_small,
    cut_lineage,
    new_run_folder,
    session_settings,
    shared_folder,
)


def test_settings_are_restored(spark):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    with session_settings(spark, spark__sql__shuffle__partitions="3"):
        assert spark.conf.get("spark.sql.shuffle.partitions") == "3"
    assert spark.conf.get("spark.sql.shuffle.partitions") == before


def _hinted(df) -> bool:
    return "broadcast" in str(df._jdf.queryExecution().logical()).lower()


def test_broadcast_only_below_the_bound(spark):
    small = spark.range(10)
    assert _hinted(broadcast_if_small(small, max_rows=10))
    assert not _hinted(broadcast_if_small(small, max_rows=9))


def test_lineage_cut_keeps_rows(spark):
    df = spark.range(100).selectExpr("id", "id % 7 AS k").groupBy("k").count()
    cut = cut_lineage(df)
    assert sorted(cut.collect()) == sorted(df.collect())


def test_run_folders_live_in_the_shared_folder(spark):
    first, second = new_run_folder(spark, "job"), new_run_folder(spark, "job")
    assert first != second
    assert first.startswith(shared_folder(spark))


def test_command_line_runner_writes_the_result(spark, sf0001, tmp_path):
    from fuelstat import run

    out = tmp_path / "markup"
    run.main(["reports.markup_ranking", sf0001, str(out), "month=2023-06"])
    written = spark.read.parquet(str(out))
    assert written.columns == ["mes", "regiao", "estado", "produto", "agio_preco_medio"]
    assert written.count() > 0
