"""Exact and approximate order statistics per group.

An exact median needs the group's values in order. Collecting a group into
one task fails when one group holds a large share of the rows, so the exact
operator first counts each distinct value per group (map-side partial
aggregation), then runs a cumulative count over the distinct values only.
Prices have a bounded number of distinct values, so a hot group stays small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def exact_lower_quantile(df: DataFrame, keys, value: str, q: float, out: str) -> DataFrame:
    """Per group: ``n`` non-null values and the ceil(q*n)-th smallest as ``out``.

    Groups whose values are all NULL are kept with ``n`` = 0 and a NULL
    quantile. Keys compare NULL-equal, like ``groupBy``.
    """
    keys = list(keys)
    counted = df.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_c"))
    in_group = Window.partitionBy(*keys)
    running = in_group.orderBy(F.col(value).asc_nulls_last()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    valued = F.when(F.col(value).isNotNull(), F.col("_c")).otherwise(F.lit(0))
    ranked = counted.select(
        *keys,
        value,
        "_c",
        F.sum(valued).over(in_group).alias("n"),
        F.sum(valued).over(running).alias("_cum"),
    )
    target = F.ceil(F.col("n") * F.lit(q))
    hit = F.col(value).isNotNull() & (F.col("_cum") >= target) & (F.col("_cum") - F.col("_c") < target)
    empty = (F.col("n") == 0) & F.col(value).isNull()
    return ranked.where(hit | empty).select(
        *keys,
        F.col("n").cast("bigint").alias("n"),
        F.when(F.col("n") > 0, F.col(value)).alias(out),
    )


def approx_quantiles(
    df: DataFrame, keys, value: str, quantiles: dict[str, float], accuracy: int = 10_000
) -> DataFrame:
    """Per group: the count of non-null values and approximate quantiles.

    ``percentile_approx`` keeps a mergeable sketch per group, so the work is
    combined map-side and a hot group costs no more than any other. With the
    default accuracy the rank error is at most 1/10000 of the group size.
    """
    qs = list(quantiles.values())
    agg = df.groupBy(*keys).agg(
        F.count(value).alias("n"),
        F.percentile_approx(value, qs, accuracy).alias("_q"),
    )
    return agg.select(
        *keys,
        "n",
        *[F.col("_q")[i].alias(name) for i, name in enumerate(quantiles)],
    )
