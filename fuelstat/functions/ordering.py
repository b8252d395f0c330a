"""Exact, order-preserving integer keys for (date, price) pairs.

Spark aggregates fixed-width values with hash aggregation, but a ``max``
over a struct or a string falls back to sorting the input. Packing a survey
date and a ``decimal(10,4)`` price into one ``bigint`` whose order is the
(date, price) order keeps the row-level step a hash aggregation; the key
decodes back to the exact date and price.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fuelstat.schemas import RETAIL_PRICE_TYPE

_EPOCH = "1970-01-01"
_DAY_OFFSET = 1_000_000  # days, so dates thousands of years back stay positive
_PRICE_SPAN = 100_000_000_000  # room for the 10^10 unscaled values of decimal(10,4), twice
_PRICE_OFFSET = 10_000_000_000


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def date_price_key(date, price) -> Column:
    """A bigint ordered like (date, price); NULL when either part is NULL."""
    days = F.datediff(_col(date), F.lit(_EPOCH).cast(T.DateType())).cast("bigint") + _DAY_OFFSET
    units = (_col(price) * F.lit(10_000)).cast("bigint") + _PRICE_OFFSET
    return days * F.lit(_PRICE_SPAN) + units


def date_of_key(key) -> Column:
    """The date packed into a :func:`date_price_key`."""
    days = F.floor(_col(key) / F.lit(_PRICE_SPAN)).cast("int") - F.lit(_DAY_OFFSET)
    return F.date_add(F.lit(_EPOCH).cast(T.DateType()), days)


def price_of_key(key) -> Column:
    """The ``decimal(10,4)`` price packed into a :func:`date_price_key`."""
    units = F.pmod(_col(key), F.lit(_PRICE_SPAN)) - F.lit(_PRICE_OFFSET)
    return (units.cast(T.DecimalType(20, 0)) / F.lit(10_000)).cast(RETAIL_PRICE_TYPE)
