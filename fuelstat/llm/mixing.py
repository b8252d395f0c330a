"""Mix sources to target weights by systematic sampling.

Every source gets a share of the words by its weight, limited to a number of
repeats of its own text. Its documents then expect the same number of copies,
``target / source size``. Summing the expected copies along the source and adding
one random offset, a document is emitted once for every whole number that the
sum crosses. One half of the source is lined up from long to short documents
and the other from short to long: every length is drawn evenly, and what an
offset adds to one half it takes from the other. The words taken differ from
the target by about one document.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fuelstat.llm import tables
from fuelstat.llm.ranking import attach_by_id, with_ranks
from fuelstat.session import cut_lineage

WORD = r"[^\x20\x09-\x0D]+"
#: Weights of the sources in order of their names, starting over after the last.
WEIGHT_CYCLE = (5, 2, 1)
#: A source is repeated at most so many times.
MAX_REPEATS = 3
SEED = 17


def cyclic_weights(sources: DataFrame, cycle: tuple[int, ...] = WEIGHT_CYCLE) -> DataFrame:
    """(source, weight): ``cycle`` dealt to the distinct sources by code point, null last."""
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weights = F.array(*[F.lit(float(w)) for w in cycle])
    return sources.select("source").distinct().withColumn(
        "weight", F.element_at(weights, (turn % len(cycle) + 1).cast("int"))
    )


def source_targets(source_sizes: DataFrame, weights: DataFrame, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """(source, source_size, target): all sizes shared by weight, no target above ``max_repeats`` sizes.

    What a source cannot take is shared by weight among the rest, until none
    is above its limit. Sources reach their limits in the order of limit per
    weight, so running sums in that order settle every target at once. The
    windows hold one row per source.
    """
    by_limit = Window.orderBy(F.col("_limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy(F.lit(0))
    rest = lambda total, part: F.col(total) - F.coalesce(F.sum(part).over(before), F.lit(0.0))
    known = weights.select(F.col("source").alias("_s"), "weight")
    return (
        source_sizes.join(known, F.col("source").eqNullSafe(F.col("_s")))
        .withColumn("_limit", F.col("source_size").cast("double") * max_repeats)
        .withColumn("_words", F.sum("source_size").over(everything).cast("double"))
        .withColumn("_weights", F.sum("weight").over(everything))
        .withColumn("_full", F.col("_limit") * rest("_weights", "weight") <= F.col("weight") * rest("_words", "_limit"))
        .withColumn("_words", F.col("_words") - F.sum(F.when(F.col("_full"), F.col("_limit")).otherwise(0.0)).over(everything))
        .withColumn("_weights", F.sum(F.when(F.col("_full"), 0.0).otherwise(F.col("weight"))).over(everything))
        .select(
            "source",
            "source_size",
            F.when(F.col("_full"), F.col("_limit"))
            .otherwise(F.col("weight") * F.col("_words") / F.col("_weights"))
            .alias("target"),
        )
    )


def plan_copies(
    docs: DataFrame,
    weights: DataFrame | None = None,
    max_repeats: int = MAX_REPEATS,
    seed: int = SEED,
) -> DataFrame:
    """(doc_id, source, size, source_size, target, copies) for every row of ``docs``.

    Size is the number of words; a null or blank text has none, and a source
    of such texts only gets no copies. ``weights`` holds (source, weight) with
    weights above 0, by default ``cyclic_weights``; sources absent from it
    take no part. The same rows and seed give the same copies.
    """
    sizes = cut_lineage(
        docs.select(
            "doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size")
        )
    )
    source_sizes = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = source_targets(source_sizes, weights or cyclic_weights(source_sizes), max_repeats)
    targets = targets.withColumnRenamed("source", "_source")
    offset = F.pmod(F.xxhash64(F.lit(seed), F.col("source")), F.lit(1 << 20)) / float(1 << 20)
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    crossed = lambda docs_before: F.floor(offset + rate * docs_before)
    draw = F.xxhash64(F.lit(seed), F.col("doc_id"))
    half = F.pmod(draw, F.lit(2))
    order = [half, F.when(half == 0, -F.col("size")).otherwise(F.col("size")), draw, F.col("doc_id")]
    return (
        with_ranks(sizes, order, group="source")
        .join(targets, F.col("source").eqNullSafe(F.col("_source")))
        .withColumn("copies", crossed(F.col("rank") + 1) - crossed(F.col("rank")))
        .select("doc_id", "source", "size", "source_size", "target", "copies")
    )


def mix_documents(docs: DataFrame, **options) -> DataFrame:
    """``docs`` as the mix takes them: each row as often as its copies say, columns unchanged."""
    plan = plan_copies(docs, **options).withColumnRenamed("copies", "_copies")
    return (
        attach_by_id(docs, plan, "doc_id", ["_copies"])
        .where("_copies > 0")
        .withColumn("_copies", F.explode(F.sequence(F.lit(1), F.col("_copies").cast("int"))))
        .select(*docs.columns)
    )


def mixture_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document the mix takes, beside its source's size and target."""
    return plan_copies(tables.documents(spark, data_dir)).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "source", "copies"
    )
