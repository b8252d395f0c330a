"""A warehouse that is kept: failed loads, corrected lines, empty labels, reports over it; and old deliveries in streams."""

from __future__ import annotations

import os
import time

import pytest

from fuelstat import run
from fuelstat.functions.parsing import survey_date
from fuelstat.plans import reports


def _labelled(lines, *labels):
    """A few lines with made-up product labels."""
    rows = lines.where("valor_venda is not null").limit(len(labels)).collect()
    changed = [row.asDict() | {"produto": label} for row, label in zip(rows, labels)]
    return lines.sparkSession.createDataFrame(changed, lines.schema)


def test_partial_dates_are_no_dates(spark):
    df = spark.createDataFrame([("2023",), ("2023-06",), (" 2023-06-15",), ("15/06/2023",)], "d string")
    assert [r[0] is None for r in df.select(survey_date("d")).collect()] == [True, True, False, False]
