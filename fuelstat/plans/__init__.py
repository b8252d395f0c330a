"""The named jobs. Each is a function of ``(spark, data_dir)`` returning a DataFrame.

``data_dir`` is a folder of raw Parquet tables (``retail_raw``,
``distribution_raw``, ``state_codes``, ``product_codes``). Jobs that store
tables write under a fresh folder in the cluster's shared checkpoint folder.
"""
