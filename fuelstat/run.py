"""Run one job from the command line and write its result.

    python -m fuelstat.run <module.job> <data_dir> <output> [key=value ...]
    spark-submit fuelstat/run.py <module.job> <data_dir> <output> [key=value ...]

``module.job`` names a job in ``fuelstat.plans`` (for example
``reports.markup_ranking`` or ``market.monthly_price_change``); extra
``key=value`` arguments are passed to it as keyword parameters, such as
``month=2022-04``. They take the type of the parameter's default value; lists
are separated by commas, as in ``products=GASOLINA,ETANOL``. The result is written as Parquet to ``output``.
"""

from __future__ import annotations

import importlib
import inspect
import sys

from pyspark.sql import SparkSession


def resolve(name: str):
    """The job function ``fuelstat.plans.<module>.<job>``."""
    module, _, job = name.rpartition(".")
    if not module:
        raise ValueError(f"expected module.job, got {name!r}")
    return getattr(importlib.import_module(f"fuelstat.plans.{module}"), job)


def typed_options(job, options: list[str]) -> dict:
    """``key=value`` texts as the keyword parameters of ``job``, by the type of their defaults."""
    known = inspect.signature(job).parameters
    params = {}
    for option in options:
        key, _, text = option.partition("=")
        if key not in known:
            raise ValueError(f"{job.__name__} has no parameter {key!r}")
        default = known[key].default
        if isinstance(default, (tuple, list)):
            params[key] = tuple(text.split(","))
        elif isinstance(default, bool):
            params[key] = text.lower() in ("true", "1", "yes")
        elif isinstance(default, (int, float)):
            params[key] = type(default)(text)
        else:
            params[key] = text
    return params


def main(argv: list[str]) -> None:
    """Run the named job with the given arguments and write its result."""
    if len(argv) < 3:
        raise SystemExit(__doc__)
    name, data_dir, output, *options = argv
    job = resolve(name)
    params = typed_options(job, options)
    spark = SparkSession.builder.appName(f"fuelstat {name}").getOrCreate()
    job(spark, data_dir, **params).write.mode("overwrite").parquet(output)


if __name__ == "__main__":
    main(sys.argv[1:])
