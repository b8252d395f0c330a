"""Exact decimal aggregates and ratios.

``avg`` on a decimal keeps only a few more digits than its input. Dividing
the decimal sum by the count instead gives Spark's full division scale: 22
places for a ``decimal(10,4)`` price and 21 for a ``decimal(10,3)`` one,
rounded half up. Ratios of such means come out as ``decimal(38,6)``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fuelstat.schemas import RATIO_TYPE

# Type of the sum of a decimal(10,s) column, as Spark types it.
RETAIL_SUM_TYPE = T.DecimalType(20, 4)
DISTRIBUTION_SUM_TYPE = T.DecimalType(20, 3)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def exact_mean(col) -> Column:
    """Sum of the non-null values over their count, NULL when there is none."""
    c = _col(col)
    return F.try_divide(F.sum(c), F.count(c))


def mean_from_parts(total, count, sum_type: T.DecimalType = RETAIL_SUM_TYPE) -> Column:
    """The exact mean from a stored sum and count.

    Merged sums widen their type; casting back to the type of a single sum
    keeps the mean at the same scale as :func:`exact_mean`.
    """
    return F.try_divide(_col(total).cast(sum_type), _col(count))


def exact_ratio(numerator, denominator) -> Column:
    """``numerator / denominator`` rounded half up to 6 places.

    NULL when either side is NULL or the denominator is zero. Both sides are
    widened to 38 digits first, so Spark types the quotient as
    ``decimal(38,6)`` and rounds once.
    """
    return F.try_divide(_col(numerator), _col(denominator)).cast(RATIO_TYPE)


def count_ratio(numerator, denominator) -> Column:
    """Ratio of two counts as ``decimal(38,6)``, rounded half up."""
    dec = T.DecimalType(38, 0)
    return F.try_divide(_col(numerator).cast(dec), _col(denominator).cast(dec)).cast(RATIO_TYPE)


def widen(col, scale: int) -> Column:
    """Cast a decimal column to 38 digits with the given scale."""
    return _col(col).cast(T.DecimalType(38, scale))
