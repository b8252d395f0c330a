"""Station tax-id (CNPJ) expressions.

A tax id is 14 digits, usually written ``NN.NNN.NNN/NNNN-NN``. The first 8
digits are the company root and the last 2 are check digits.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Weights of the standard CNPJ check digits: the 13th digit is computed from
# the first 12 digits, the 14th from the first 13.
FIRST_CHECK_WEIGHTS = (5, 4, 3, 2, 9, 8, 7, 6, 5, 4, 3, 2)
SECOND_CHECK_WEIGHTS = (6, 5, 4, 3, 2, 9, 8, 7, 6, 5, 4, 3, 2)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def tax_id_digits(cnpj) -> Column:
    """Only the characters 0-9 of a tax id; NULL when there are none."""
    d = F.regexp_replace(_col(cnpj), "[^0-9]", "")
    return F.when(F.length(d) > 0, d)


def _check_digit(digits: Column, weights) -> Column:
    total = None
    for pos, w in enumerate(weights, start=1):
        term = F.substring(digits, pos, 1).cast("int") * F.lit(w)
        total = term if total is None else total + term
    rest = total % 11
    return F.when(rest < 2, F.lit(0)).otherwise(F.lit(11) - rest)


def tax_id_is_valid(digits) -> Column:
    """True when 14 digits, not all equal, end in the right check digits."""
    d = _col(digits)
    well_formed = F.coalesce(d.rlike(r"^[0-9]{14}$"), F.lit(False))
    all_equal = d.rlike(r"^(\d)\1{13}$")
    first = _check_digit(d, FIRST_CHECK_WEIGHTS)
    second = _check_digit(d, SECOND_CHECK_WEIGHTS)
    checks = (F.substring(d, 13, 1).cast("int") == first) & (
        F.substring(d, 14, 1).cast("int") == second
    )
    return F.when(well_formed, ~all_equal & checks).otherwise(F.lit(False))


def company_root(digits) -> Column:
    """The first 8 digits of a 14-digit tax id: the company it belongs to."""
    return F.substring(_col(digits), 1, 8)
