"""fuelstat: Spark jobs for Brazilian fuel-price surveys.

The package reads the retail (pump price) and wholesale (distribution) price
surveys as delivered, cleans their local date, number and naming conventions
into typed, partitioned columnar tables, keeps exact-decimal monthly means and
answers market questions over them: station counts per brand, dearest states,
retail-over-wholesale markup, ethanol-versus-gasoline parity and many more.

Layout:

* ``functions``  -- column expressions (parsing, recoding, exact means, tax ids)
* ``sources``    -- readers for delivered text files and raw tables, and the
                    warehouse (catalog tables, sinks, layout)
* ``operators``  -- DataFrame -> DataFrame building blocks (cleaning, monthly
                    means, market joins, station and quantile operators)
* ``plans``      -- the named jobs, each a function of ``(spark, data_dir)``
* ``streaming``  -- Structured Streaming versions of the ingest jobs
"""

__version__ = "0.1.0"
