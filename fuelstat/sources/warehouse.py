"""The fuel-price warehouse: one database of raw, cleaned and aggregate tables.

Layout of the stored tables:

* ``retail_raw``, ``distribution_raw`` -- the delivered lines as text, plus
  the file each came in; each load replaces them.
* ``retail`` -- cleaned retail rows as Snappy ORC, one partition per product
  and a fixed number of hash buckets on the month key. Product filters prune
  partitions, and an aggregate keyed on the month reads the buckets without
  a shuffle.
* ``distribution`` -- cleaned wholesale rows as uncompressed ORC.
* ``retail_monthly``, ``distribution_monthly`` -- the stored monthly means.

Whole tables and single partitions are written to a new version folder and only
then pointed to by the table, so a failed load or refresh leaves the previous
version readable.
"""

from __future__ import annotations

import uuid
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fuelstat.schemas import (
    COLUMN_COMMENTS,
    DISTRIBUTION_RAW_SCHEMA,
    DISTRIBUTION_SCHEMA,
    RETAIL_RAW_SCHEMA,
    RETAIL_SCHEMA,
)
from fuelstat.session import writing_unsorted

RETAIL_RAW = "retail_raw"
DISTRIBUTION_RAW = "distribution_raw"
RETAIL = "retail"
DISTRIBUTION = "distribution"
RETAIL_MONTHLY = "retail_monthly"
DISTRIBUTION_MONTHLY = "distribution_monthly"

DEFAULT_BUCKETS = 8

# Tasks write to many partitions at once. With ORC's usual buffers of 256 KB per column, the writers
# would run out of their shared memory and store short stripes, which compress badly.
SMALL_BUFFERS = "'orc.compress.size' '32768'"

# Texts that are a station's own are stored as they are. A dictionary of them grows with every station,
# takes most of the time of writing and saves little room. In the raw lines, where equal texts stand
# together, this goes for all of the address.
STATION_TEXTS = "cnpj_revenda,revenda,endereco_rua,endereco_numero,endereco_cep"
RAW_TEXTS = {"orc.column.encoding.direct": f"{STATION_TEXTS},endereco_complemento,endereco_bairro,municipio"}

RETAIL_OPTIONS = f"compression 'snappy', {SMALL_BUFFERS}, 'orc.column.encoding.direct' '{STATION_TEXTS}'"
RETAIL_RAW_OPTIONS = "compression 'zstd'" + "".join(f", '{k}' '{v}'" for k, v in RAW_TEXTS.items())

# Partition folders cannot tell an empty value from a missing one, so an empty
# product label is stored under this value and read back as empty.
EMPTY_PRODUCT = "__EMPTY__"
DATABASE_COMMENT = "Fuel price surveys: retail pump prices and wholesale prices"

# Spark names bucket files part-<task>-<job>_<bucket>.c<n>...; the bucket id
# is read back from the name by the layout report.
BUCKET_FILE_PATTERN = r"_(\d{5})\.c\d+"

# What a partition folder is called whose value is missing.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def _ddl_columns(schema: T.StructType) -> str:
    parts = []
    for f in schema.fields:
        comment = COLUMN_COMMENTS.get(f.name)
        col = f"`{f.name}` {f.dataType.simpleString()}"
        if comment:
            col += " COMMENT '" + comment.replace("'", "\\'") + "'"
        parts.append(col)
    return ", ".join(parts)


class Warehouse:
    """A database of fuel-price tables stored under one folder."""

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        database: str = "fuel_prices",
        buckets: int = DEFAULT_BUCKETS,
    ):
        self.spark = spark
        self.location = location.rstrip("/")
        self.database = database
        self.buckets = buckets

    # -- names and paths ---------------------------------------------------
    def name(self, table: str) -> str:
        """The quoted catalog name of ``table``."""
        return f"`{self.database}`.`{table}`"

    def path(self, table: str) -> str:
        """The folder holding ``table``."""
        return f"{self.location}/{table}"

    def table(self, table: str) -> DataFrame:
        """The stored ``table`` as a DataFrame."""
        stored = self.spark.table(self.name(table))
        if table != RETAIL:
            return stored
        label = F.when(F.col("produto") == EMPTY_PRODUCT, F.lit("")).otherwise(F.col("produto"))
        return stored.withColumn("produto", label)

    def exists(self, table: str) -> bool:
        """True when ``table`` is declared in the database."""
        return self.spark.catalog.tableExists(f"{self.database}.{table}")

    # -- declaration -------------------------------------------------------
    def create(self) -> "Warehouse":
        """Create the database and declare the raw and cleaned tables if missing."""
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS `{self.database}` "
            f"COMMENT '{DATABASE_COMMENT}' LOCATION '{self.location}'"
        )
        self._declare(RETAIL_RAW, RETAIL_RAW_SCHEMA, f"OPTIONS ({RETAIL_RAW_OPTIONS})")
        self._declare(DISTRIBUTION_RAW, DISTRIBUTION_RAW_SCHEMA, "OPTIONS (compression 'zstd')")
        self._declare(
            RETAIL,
            RETAIL_SCHEMA,
            f"OPTIONS ({RETAIL_OPTIONS}) PARTITIONED BY (produto) "
            f"CLUSTERED BY (mes) INTO {self.buckets} BUCKETS",
        )
        self._declare(DISTRIBUTION, DISTRIBUTION_SCHEMA, "OPTIONS (compression 'none')")
        return self

    def _declare(self, table: str, schema: T.StructType, clauses: str) -> None:
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name(table)} ({_ddl_columns(schema)}) "
            f"USING orc {clauses} LOCATION '{self.path(table)}'"
        )

    # -- writes ------------------------------------------------------------
    def _insert(self, df: DataFrame, table: str, target: str | None = None) -> None:
        """Append ``df`` to ``table``, or to ``target``, a table declared like it."""
        # insertInto binds by position, so select the target's columns first.
        columns = self.spark.table(self.name(table)).columns
        if table == RETAIL:
            label = F.when(F.col("produto") == "", F.lit(EMPTY_PRODUCT)).otherwise(F.col("produto"))
            df = df.withColumn("produto", label)
        with writing_unsorted(df.sparkSession):  # that of a stream's batch is its own
            df.select(*columns).write.insertInto(self.name(target or table))

    def _partitions(self, table: str) -> dict[str, dict[str, str]]:
        """The folder name of each partition, with its column values."""
        rows = self.spark.sql(f"SHOW PARTITIONS {self.name(table)}").collect()
        parts = lambda folder: (part.partition("=") for part in folder.split("/"))
        return {r["partition"]: {k: unquote(v) for k, _, v in parts(r["partition"])} for r in rows}

    @staticmethod
    def _spec(values: dict[str, str]) -> str:
        """The SQL clause that names a partition."""
        quoted = lambda v: "NULL" if v == NULL_PARTITION else "'" + v.replace("\\", "\\\\").replace("'", "\\'") + "'"
        return "PARTITION (" + ", ".join(f"`{k}` = {quoted(v)}" for k, v in values.items()) + ")"

    def replace_partitions(
        self, df: DataFrame, table: str, column: str | None = None, values=()
    ) -> list[dict[str, str]]:
        """Replace the partitions of ``table`` that ``df`` has rows of; all others stay as they are.

        The rows are written to a folder of their own first. Then one partition
        after the other is pointed there, so each can be read at any time, with
        its old or its new rows, also after a stop midway. With ``column`` and
        ``values``, partitions of these values that ``df`` has no rows of go.
        Returns the column values of the new partitions.
        """
        version = f"v_{uuid.uuid4().hex[:12]}"
        stage, folder = f"{table}_{version}", f"{self.path(table)}-versions/{version}"
        self.spark.sql(f"CREATE TABLE {self.name(stage)} LIKE {self.name(table)} LOCATION '{folder}'")
        try:
            self._insert(df, table, stage)
            new, old = self._partitions(stage), self._partitions(table)
        finally:
            self.spark.sql(f"DROP TABLE {self.name(stage)}")  # its files stay: they lie at a location of their own
        added = [f"{self._spec(own)} LOCATION '{folder}/{part}'" for part, own in new.items() if part not in old]
        if added:
            self.spark.sql(f"ALTER TABLE {self.name(table)} ADD {' '.join(added)}")
        for part in new.keys() & old.keys():
            self.spark.sql(f"ALTER TABLE {self.name(table)} {self._spec(new[part])} SET LOCATION '{folder}/{part}'")
        gone = [self._spec(own) for part, own in old.items() if part not in new and own.get(column) in values]
        if gone:
            self.spark.sql(f"ALTER TABLE {self.name(table)} DROP {', '.join(gone)}")
        self.spark.catalog.refreshTable(f"{self.database}.{table}")
        return list(new.values())

    def load_raw(self, df: DataFrame, table: str) -> None:
        """Replace a raw table's contents with ``df`` (text columns plus ``arquivo``)."""
        self._replace(df, table, "zstd", **(RAW_TEXTS if table == RETAIL_RAW else {}))

    def _replace(self, df: DataFrame, table: str, compression: str, **options: str) -> None:
        """Write all rows of ``table`` to a new folder, then point the table at it."""
        version = f"{self.path(table)}-versions/v-{uuid.uuid4().hex[:12]}"
        columns = [F.col(f.name).cast(f.dataType) for f in self.table(table).schema]
        df.select(*columns).write.format("orc").option("compression", compression).options(**options).save(version)
        self.spark.sql(f"ALTER TABLE {self.name(table)} SET LOCATION '{version}'")
        self.spark.catalog.refreshTable(f"{self.database}.{table}")

    def write_retail(self, cleaned: DataFrame) -> None:
        """Overwrite the product partitions present in ``cleaned``; keep all others.

        The rows are written by the tasks that read them, one file for each of
        the product buckets that a task has rows of. They are never shuffled:
        they stay in the order of delivery, in which they compress best.
        """
        self.replace_partitions(cleaned, RETAIL)

    def rebuild_retail(self, cleaned: DataFrame) -> None:
        """Overwrite the whole retail table; partitions of products that ``cleaned`` has no rows of go."""
        stored = {values["produto"] for values in self._partitions(RETAIL).values()}
        self.replace_partitions(cleaned, RETAIL, "produto", stored)

    def append_retail(self, cleaned: DataFrame) -> None:
        """Append cleaned rows to the retail table; a rerun appends again."""
        self._insert(cleaned, RETAIL)

    def write_distribution(self, cleaned: DataFrame) -> None:
        """Replace the whole cleaned wholesale table."""
        self._replace(cleaned, DISTRIBUTION, "none")

    def materialize(self, df: DataFrame, table: str) -> DataFrame:
        """Store ``df`` as ``table`` for reuse by name, replacing any earlier version.

        The new version is written to its own folder first; the table is then
        pointed at it, so readers see either the old or the new rows.
        """
        version = f"{self.path(table)}/v-{uuid.uuid4().hex[:12]}"
        df.write.format("orc").option("compression", "snappy").save(version)
        if self.exists(table):
            self.spark.sql(f"ALTER TABLE {self.name(table)} SET LOCATION '{version}'")
            self.spark.catalog.refreshTable(f"{self.database}.{table}")
        else:
            self.spark.sql(
                f"CREATE TABLE {self.name(table)} ({_ddl_columns(df.schema)}) "
                f"USING orc LOCATION '{version}'"
            )
        return self.table(table)

    # -- inspection --------------------------------------------------------
    def describe(self) -> DataFrame:
        """Every table and column of the database: type, comment, partition flag."""
        rows = []
        for t in self.spark.catalog.listTables(self.database):
            for c in self.spark.catalog.listColumns(f"{self.database}.{t.name}"):
                rows.append((t.name, c.name, c.dataType, c.description, bool(c.isPartition)))
        schema = (
            "table_name string, column_name string, data_type string, "
            "column_comment string, is_partition boolean"
        )
        return self.spark.createDataFrame(rows, schema)

    def layout(self, table: str = RETAIL) -> DataFrame:
        """Per product partition: files, bytes, rows and the largest and smallest bucket."""
        per_file = (
            self.spark.table(self.name(table))
            .select(
                F.when(F.col("produto") == EMPTY_PRODUCT, F.lit("")).otherwise(F.col("produto")).alias("produto"),
                F.col("_metadata.file_path").alias("file_path"),
                F.col("_metadata.file_size").alias("file_size"),
                F.col("_metadata.file_name").alias("file_name"),
            )
            .groupBy("produto", "file_path", "file_name", "file_size")
            .agg(F.count(F.lit(1)).alias("rows"))
            .withColumn(
                "bucket", F.regexp_extract("file_name", BUCKET_FILE_PATTERN, 1).cast("int")
            )
        )
        per_bucket = per_file.groupBy("produto", "bucket").agg(F.sum("rows").alias("bucket_rows"))
        buckets = per_bucket.groupBy("produto").agg(
            F.max("bucket_rows").alias("max_bucket_rows"),
            F.min("bucket_rows").alias("min_bucket_rows"),
        )
        files = per_file.groupBy("produto").agg(
            F.count(F.lit(1)).alias("files"),
            F.sum("file_size").alias("bytes"),
            F.sum("rows").alias("rows"),
        )
        return files.join(buckets, files["produto"].eqNullSafe(buckets["produto"]), "inner").select(
            files["produto"],
            F.col("files").cast("bigint"),
            F.col("bytes").cast("bigint"),
            F.col("rows").cast("bigint"),
            F.col("max_bucket_rows").cast("bigint"),
            F.col("min_bucket_rows").cast("bigint"),
        )
