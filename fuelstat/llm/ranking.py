"""Exact ranks over rows of any number, without one task seeing them all.

Rows are dealt out by range, so that every partition holds one stretch of the
total order. Each partition numbers its own rows; a prefix sum over the
partitions' counts (one row per partition and group) gives every stretch its
base. A hot group simply spans more partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fuelstat.session import cut_lineage


def with_ranks(rows: DataFrame, order: list[Column], group: str | None = None) -> DataFrame:
    """``rows`` with ``rank`` (0, 1, ...) by ``order`` in each ``group``, and ``group_rows``, its size.

    ``order`` must tell any two rows apart that are not interchangeable; rows
    equal in it are ranked one after the other. Null is a group of its own.
    The placed rows are checkpointed: a lost executor re-reads its partition
    numbers instead of dealing the rows out anew. Pass narrow rows.
    """
    keys = [F.col(group).asc_nulls_last()] if group else []
    placed = cut_lineage(
        rows.repartitionByRange(*keys, *order).withColumn("_part", F.spark_partition_id())
    )
    label = F.col(group) if group else F.lit(0)
    counts = placed.groupBy(F.col("_part").alias("_p"), label.alias("_g")).agg(F.count("*").alias("_n"))
    in_group = Window.partitionBy("_g")
    bases = counts.select(
        "_p",
        "_g",
        (F.sum("_n").over(in_group.orderBy("_p")) - F.col("_n")).alias("_base"),
        F.sum("_n").over(in_group).alias("group_rows"),
    )
    stretch = Window.partitionBy("_part", label).orderBy(*order)
    return (
        placed.withColumn("_row", F.row_number().over(stretch) - 1)
        .join(bases, (F.col("_part") == F.col("_p")) & label.eqNullSafe(F.col("_g")))
        .withColumn("rank", F.col("_base") + F.col("_row"))
        .drop("_part", "_p", "_g", "_n", "_base", "_row")
    )


def attach_by_id(docs: DataFrame, plan: DataFrame, key: str, payload: list[str]) -> DataFrame:
    """``docs`` with the ``payload`` columns of ``plan``, which holds one row per row of ``docs``.

    Rows that share a key are interchangeable: each takes another row of the
    plan. The documents are shuffled once, by key. A null key is a key.
    """
    lists = plan.groupBy(F.col(key).alias("_key")).agg(
        F.sort_array(F.collect_list(F.struct(*payload))).alias("_plan")
    )
    turn = Window.partitionBy(key).orderBy(F.lit(0))
    return (
        docs.withColumn("_turn", F.row_number().over(turn))
        .join(lists, F.col(key).eqNullSafe(F.col("_key")))
        .withColumn("_plan", F.element_at("_plan", F.col("_turn")))
        .select(*docs.columns, *[F.col(f"_plan.{c}").alias(c) for c in payload])
    )
