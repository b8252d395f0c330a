"""Column expressions: parsing, recoding, exact means and tax ids."""

from fuelstat.functions.parsing import (
    ETHANOL,
    GASOLINE,
    comma_decimal,
    distribution_price,
    is_missing_price,
    is_valid_month,
    month_from_index,
    month_index,
    month_key,
    repair_product,
    retail_price,
    survey_date,
)
from fuelstat.functions.stats import (
    count_ratio,
    exact_mean,
    exact_ratio,
    mean_from_parts,
    widen,
)
from fuelstat.functions.taxid import company_root, tax_id_digits, tax_id_is_valid

__all__ = [
    "ETHANOL",
    "GASOLINE",
    "comma_decimal",
    "company_root",
    "count_ratio",
    "distribution_price",
    "exact_mean",
    "exact_ratio",
    "is_missing_price",
    "is_valid_month",
    "mean_from_parts",
    "month_from_index",
    "month_index",
    "month_key",
    "repair_product",
    "retail_price",
    "survey_date",
    "tax_id_digits",
    "tax_id_is_valid",
    "widen",
]
