"""Load delivered files into a kept warehouse from the command line.

    spark-submit fuelstat/load.py deliveries --warehouse hdfs:///warehouse/fuel \\
        --retail hdfs:///landing/retail --distribution hdfs:///landing/distribution --codes hdfs:///data/fuel

``deliveries`` adds new and corrected files, ``build`` rebuilds everything from
the delivered files, and ``stream`` keeps the retail tables current: it loads
what has landed and ends, or with ``--every`` goes on. ``--codes`` is the folder
of the recoding dictionaries ``state_codes`` and ``product_codes``. The tables
outlive the session if Spark's catalog does, as with a Hive metastore.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from fuelstat.plans import deliveries, loading
from fuelstat.sources import raw
from fuelstat.sources.deliveries import DeliveryWarehouse
from fuelstat.sources.warehouse import Warehouse
from fuelstat.streaming import jobs


def parse(argv: list[str] | None = None) -> argparse.Namespace:
    parser = argparse.ArgumentParser(prog="fuelstat.load", description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter)
    commands = parser.add_subparsers(dest="command", required=True)
    for name in ("deliveries", "build", "stream"):
        command = commands.add_parser(name)
        command.add_argument("--warehouse", required=True, help="folder of the stored tables")
        command.add_argument("--database", default="fuel_prices")
        command.add_argument("--retail", required=True, help="folder of the delivered retail files")
        if name == "stream":
            command.add_argument("--checkpoints", required=True, help="folder that remembers which files were read")
            command.add_argument("--every", help="look for new files so often, such as '10 minutes'")
            command.add_argument("--files-per-batch", type=int, default=1)
        else:
            command.add_argument("--distribution", required=True, help="folder of the delivered wholesale files")
            command.add_argument("--codes", required=True, help="folder of the recoding dictionaries")
        if name == "deliveries":
            command.add_argument("--split", action="store_true", help="read large files with many tasks each")
    return parser.parse_args(argv)


def run(spark: SparkSession, options: argparse.Namespace) -> None:
    """Do what the command line asks for, and show the load log or the markup ranking."""
    if options.command == "stream":
        warehouse = DeliveryWarehouse(spark, options.warehouse, options.database)
        trigger = {"processingTime": options.every} if options.every else None
        jobs.start_retail_ingest(warehouse, options.retail, options.checkpoints, trigger, options.files_per_batch).awaitTermination()
        return
    codes = raw.state_codes(spark, options.codes), raw.product_codes(spark, options.codes)
    if options.command == "build":
        warehouse = Warehouse(spark, options.warehouse, options.database)
        loading.build_fuel_warehouse(spark, warehouse, options.retail, options.distribution, *codes).show(30, truncate=False)
    else:
        warehouse = DeliveryWarehouse(spark, options.warehouse, options.database)
        log = deliveries.load_deliveries(warehouse, options.retail, options.distribution, *codes, split=options.split)
        log.orderBy("origem", "arquivo").show(1000, truncate=False)


if __name__ == "__main__":
    arguments = parse()
    run(SparkSession.builder.appName(f"fuelstat {arguments.command}").getOrCreate(), arguments)
