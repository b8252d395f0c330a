"""Column expressions that type the survey's text fields.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation and never leave the JVM. Malformed input becomes NULL through
the ``try_`` forms, which do not depend on the session's ANSI setting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fuelstat.schemas import DISTRIBUTION_PRICE_TYPE, RETAIL_PRICE_TYPE

# Survey dates are written dd/MM/yyyy; the pattern is anchored, so padded or
# unpadded variants do not match and pass through unchanged.
SURVEY_DATE_PATTERN = r"^(\d{2})/(\d{2})/(\d{4})$"

# A month key written yyyy-MM with a real month number.
MONTH_PATTERN = r"^\d{4}-(0[1-9]|1[0-2])$"

# The retail label misspelling repaired by cleaning, and its repair.
MISSPELT_ETHANOL = "ETANO"
ETHANOL = "ETANOL"
GASOLINE = "GASOLINA"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


# Spark's own cast also accepts a year or a month alone and makes up the rest.
ISO_DATE_PATTERN = r"^\s*\d{4}-\d{1,2}-\d{1,2}"


def is_survey_date_text(data) -> Column:
    """True when the text is exactly ``dd/MM/yyyy`` (two, two and four digits)."""
    return _col(data).rlike(SURVEY_DATE_PATTERN)


def month_key(data) -> Column:
    """``dd/MM/yyyy`` becomes ``yyyy-MM``; any other text passes through.

    The month comes from the text, not from the parsed date, so an impossible
    day such as ``31/02/2023`` still counts in ``2023-02``. The pattern test
    is shared with :func:`survey_date` by subexpression elimination, and the
    rewrite uses fixed positions instead of a regex replacement.
    """
    d = _col(data)
    rewritten = F.concat(F.substring(d, 7, 4), F.lit("-"), F.substring(d, 4, 2))
    return F.when(is_survey_date_text(d), rewritten).otherwise(d)


def may_be_in_month(data, month: str) -> Column:
    """False only for texts whose :func:`month_key` is not ``month``; a filter that the raw scan can apply."""
    d = _col(data)
    return d.endswith(f"/{month[5:7]}/{month[:4]}") | (d == month)


def survey_date(data) -> Column:
    """The calendar date of a ``dd/MM/yyyy`` text, else of an ISO date text.

    Impossible dates, dates without a month or day, and any other text give NULL.
    """
    d = _col(data)
    iso = F.concat(
        F.substring(d, 7, 4), F.lit("-"), F.substring(d, 4, 2), F.lit("-"), F.substring(d, 1, 2)
    )
    full = F.when(is_survey_date_text(d), iso).when(d.rlike(ISO_DATE_PATTERN), d)
    return full.try_cast(T.DateType())


def comma_decimal(text, dtype: T.DecimalType) -> Column:
    """Parse a decimal-comma number into ``dtype``, rounding half up.

    Every comma becomes a point and surrounding spaces are ignored; empty,
    ``-``, thousands-separated or out-of-range values give NULL.
    """
    return F.replace(_col(text), F.lit(","), F.lit(".")).try_cast(dtype)


def retail_price(text) -> Column:
    """A retail price text as ``decimal(10,4)``."""
    return comma_decimal(text, RETAIL_PRICE_TYPE)


def distribution_price(text) -> Column:
    """A wholesale price text as ``decimal(10,3)``."""
    return comma_decimal(text, DISTRIBUTION_PRICE_TYPE)


def repair_product(produto) -> Column:
    """``ETANO`` (spaces ignored) becomes ``ETANOL``; other labels are kept as is."""
    p = _col(produto)
    return F.when(F.trim(p) == F.lit(MISSPELT_ETHANOL), F.lit(ETHANOL)).otherwise(p)


def is_missing_price(text) -> Column:
    """True when a price text is NULL, empty or ``-`` once spaces are trimmed."""
    t = F.trim(_col(text))
    return t.isNull() | t.isin("", "-")


def is_valid_month(mes) -> Column:
    """True when ``mes`` is a real ``yyyy-MM`` month."""
    return F.coalesce(_col(mes).rlike(MONTH_PATTERN), F.lit(False))


def month_index(mes) -> Column:
    """Months since year 0 of a valid ``yyyy-MM`` key, for gap-free month arithmetic."""
    m = _col(mes)
    return F.substring(m, 1, 4).cast("int") * 12 + F.substring(m, 6, 2).cast("int") - 1


def month_from_index(idx) -> Column:
    """Inverse of :func:`month_index`, back to ``yyyy-MM`` text."""
    i = _col(idx)
    year = F.floor(i / 12).cast("int")
    month = (i - year * 12 + 1).cast("int")
    return F.format_string("%04d-%02d", year, month)
