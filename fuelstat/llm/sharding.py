"""Deal documents into shards that all hold the same mixture of sources.

The rows of each source are shuffled by a seeded hash and ranked; a row's rank
divided by the size of its source is its place between 0 and 1. Sorted by that
place the sources interleave in proportion, and cutting the sorted rows into
equal stretches gives every shard the mixture of the whole. Shards differ by
one row at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fuelstat.llm import tables
from fuelstat.llm.ranking import attach_by_id, with_ranks

N_SHARDS = 8
SEED = 29


def assign_shards(rows: DataFrame, n_shards: int = N_SHARDS, seed: int = SEED) -> DataFrame:
    """``rows`` with ``shard`` (0 to n_shards - 1) and ``slot`` (0, 1, ... within the shard).

    Needs ``doc_id`` and ``source``; other columns are carried along, so pass
    narrow rows. Null is a source of its own. Repeated ids take slots of their
    own. With fewer rows than shards, some shards stay empty.
    """
    shuffled = rows.withColumn("_shuffle", F.xxhash64(F.lit(seed), F.col("doc_id")))
    in_source = with_ranks(shuffled, [F.col("_shuffle"), F.col("doc_id")], group="source")
    placed = in_source.withColumn("_place", (F.col("rank") + 0.5) / F.col("group_rows")).drop("rank", "group_rows")
    shard = F.expr(f"(rank * {n_shards}) div group_rows")
    return (
        with_ranks(placed, [F.col("_place"), F.col("_shuffle"), F.col("doc_id")])
        .withColumn("shard", shard.cast("int"))
        .withColumn("slot", F.col("rank") - F.expr(f"(shard * group_rows + {n_shards - 1}) div {n_shards}"))
        .select(*rows.columns, "shard", "slot")
    )


def shard_documents(docs: DataFrame, n_shards: int = N_SHARDS, seed: int = SEED) -> DataFrame:
    """``docs`` with the columns ``shard`` and ``slot``, in place of any that it has; the texts are shuffled once."""
    plan = assign_shards(docs.select("doc_id", "source"), n_shards, seed)
    return attach_by_id(docs.drop("shard", "slot"), plan, "doc_id", ["shard", "slot"])


def shard_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard and slot of every document, with its size in bytes (plus one) and a checksum of its text."""
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = tables.documents(spark, data_dir).select(
        "doc_id",
        "source",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
    )
    return assign_shards(rows).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "source",
    )
