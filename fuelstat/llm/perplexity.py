"""Judge texts by how well a language model trained on trusted text predicts them.

The model is an interpolated modified Kneser-Ney model over n-grams of
characters as they are written: case, accents and scripts count. The n-grams of
all documents form a distributed table with their counts in trusted text, summed
first within each task. It grows with the corpus, and nothing is left out of it.
Its smoothed probabilities are joined with the n-grams of each document.

A few n-grams make up most of every text and would be hot keys of that join.
Tasks look these up in place, so that only the rarer ones of a document are
shuffled; the sums are the same. Thresholds follow the quartiles of perplexity of
all documents of a language, by one rule for frequent and rare languages alike.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fuelstat.llm import tables
from fuelstat.session import broadcast_if_small, cut_lineage

ORDER = 4
#: An n-gram is one number, with so many bits for each UTF-16 unit.
UNIT_BITS = 16
#: So many of the most frequent n-grams are looked up within the tasks.
FREQUENT = 1 << 16
#: Characters whose n-grams are counted at once.
CHUNK_CHARS = 1 << 21
#: Documents further outside the quartiles of their language than so many times
#: the distance between these, and than ``MARGIN`` beyond that, are rejected.
FENCE = 3
MARGIN = 0.1


def grams(text: bytes | None) -> np.ndarray:
    """The number of the n-gram that ends at each UTF-16 unit of a UTF-8 text; spaces stand before it."""
    padded = " " * (ORDER - 1) + (text or b"").decode(errors="replace")
    units = np.frombuffer(padded.encode("utf-16-le"), "<u2").astype(np.int64)
    out = np.zeros(len(units) - ORDER + 1, np.int64)
    for k in range(ORDER):
        out = out << UNIT_BITS | units[k : k + len(out)]
    return out


def count_grams(docs: DataFrame) -> DataFrame:
    """(gram, n, uses) for every n-gram of ``docs``: how often it occurs in texts with ``in_model``, and in all."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, chars = {True: [], False: []}, 0

        def chunk() -> Iterator[pa.RecordBatch]:
            for in_model, parts in waiting.items():
                if parts:
                    seen, uses = np.unique(np.concatenate(parts), return_counts=True)
                    yield pa.record_batch([seen, uses * in_model, uses], ["gram", "n", "uses"])
                    parts.clear()

        for batch in batches:
            for text, in_model in zip(*batch.columns):
                own = grams(text.as_py())
                waiting[in_model.as_py()].append(own)
                chars += len(own)
                if chars >= CHUNK_CHARS:
                    yield from chunk()
                    chars = 0
        yield from chunk()

    parts = docs.select(F.col("text").cast("binary"), "in_model").mapInArrow(counted, "gram long, n long, uses long")
    return parts.groupBy("gram").agg(F.sum("n").alias("n"), F.sum("uses").alias("uses"))


def kneser_ney(counts: DataFrame, order: int = ORDER) -> DataFrame:
    """(gram, p) for (gram, n): probability of the last character of every n-gram after the ones before it.

    Lower orders count the different characters seen before an n-gram, not its
    occurrences. Each order takes one of three discounts off its counts, by
    whether a count is 1, 2 or more, and gives what they free to the next lower
    order; below the first, all characters in ``counts`` are equally likely.
    """
    n_of = counts.agg(F.count("*"), *(F.count_if(F.col("n") == k) for k in range(1, 5))).first()
    size, n = max(1, n_of[0]), [max(1, x) for x in n_of[1:]]
    share = n[0] / (n[0] + 2 * n[1])
    one, two, more = (float(np.clip(k - (k + 1) * share * n[k] / n[k - 1], 0.1 * k, 0.9 * k)) for k in (1, 2, 3))
    taken = F.when(F.col("n") == 0, 0.0).when(F.col("n") == 1, one).when(F.col("n") == 2, two).otherwise(more)
    context = Window.partitionBy("_context")
    known = (
        counts.select("gram", "n", taken.alias("_taken"), F.shiftrightunsigned("gram", UNIT_BITS).alias("_context"))
        .withColumn("_total", F.sum("n").over(context))
        .withColumn("_freed", F.sum("_taken").over(context))
        .withColumn("_shorter", F.col("gram").bitwiseAND(F.lit((1 << UNIT_BITS * (order - 1)) - 1)))
    )
    if order == 1:
        known = known.withColumn("_lower", F.lit(1 / size))
    else:
        shorter = known.groupBy(F.col("_shorter").alias("gram")).agg(F.count_if(F.col("n") > 0).alias("n"))
        lower = kneser_ney(cut_lineage(shorter), order - 1)
        known = known.join(lower.select(F.col("gram").alias("_shorter"), F.col("p").alias("_lower")), "_shorter")
    own = (F.col("n") - F.col("_taken") + F.col("_freed") * F.col("_lower")) / F.col("_total")
    return known.select("gram", F.when(F.col("_total") > 0, own).otherwise(F.col("_lower")).alias("p"))


def with_perplexity(docs: DataFrame, model: DataFrame) -> DataFrame:
    """(doc_id, lang, perplexity) for every row of ``docs``; null for a null or empty text.

    ``model`` holds (gram, uses, bits) for every n-gram of ``docs``.
    """
    top = model.orderBy(F.desc("uses"), "gram").limit(FREQUENT).select("gram", "bits").toPandas()
    frequent, bits = pd.Index(top.gram), np.append(top.bits.to_numpy(float), 0.0)

    @F.pandas_udf("chars long, bits double, rare array<long>, times array<long>")
    def looked_up(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            rows = []
            for text in texts:
                own = grams(text)
                place = frequent.get_indexer(own)
                rows.append((len(own), bits[place].sum(), *np.unique(own[place < 0], return_counts=True)))
            yield pd.DataFrame(rows, columns=["chars", "bits", "rare", "times"])

    found = docs.select("doc_id", "lang", looked_up(F.col("text").cast("binary")).alias("found"))
    found = cut_lineage(found.withColumn("_row", F.monotonically_increasing_id()))
    rare = (
        found.select("_row", F.explode(F.arrays_zip("found.rare", "found.times")).alias("r"))
        .select("_row", F.col("r.rare").alias("gram"), F.col("r.times").alias("times"))
        .join(model, "gram")
        .groupBy("_row")
        .agg(F.sum(F.col("times") * F.col("bits")).alias("rare_bits"))
    )
    mean = (F.col("bits") + F.coalesce("rare_bits", F.lit(0.0))) / F.col("chars")
    return (
        found.select("_row", "doc_id", "lang", "found.chars", "found.bits")
        .join(rare, "_row", "left")
        .select("doc_id", "lang", F.when(F.col("chars") > 0, F.pow(F.lit(2.0), mean)).alias("perplexity"))
    )


def classify(docs: DataFrame, trusted: DataFrame) -> DataFrame:
    """(doc_id, lang, perplexity, low, high, kept) for every row of ``docs``.

    ``trusted`` holds the doc_id of documents known to be good; the model comes
    from all of them. The thresholds of a language come from all its documents,
    so it needs no trusted ones; they hold while most of its documents are good.
    An empty or null text is rejected. Null is a language of its own.
    """
    good = broadcast_if_small(trusted.select(F.col("doc_id").alias("_id")).where("_id is not null").distinct())
    marked = docs.select("doc_id", "text").join(good, F.col("doc_id") == F.col("_id"), "left")
    counts = cut_lineage(count_grams(marked.withColumn("in_model", F.col("_id").isNotNull())))
    model = cut_lineage(kneser_ney(counts).join(counts, "gram").select("gram", "uses", (-F.log2("p")).alias("bits")))
    scored = cut_lineage(with_perplexity(docs, model))
    values = scored.groupBy(F.col("lang").alias("_lang"), F.round("perplexity", 2).alias("value")).agg(F.count("*").alias("n"))
    quartile = lambda share: F.percentile("value", F.lit(share), F.col("n"))
    quartiles = values.where("value is not null").groupBy("_lang").agg(quartile(0.25).alias("q1"), quartile(0.75).alias("q3"))
    reach = FENCE * (F.col("q3") - F.col("q1"))
    return (
        scored.join(F.broadcast(quartiles), F.col("lang").eqNullSafe(F.col("_lang")), "left")
        .select(
            "doc_id",
            "lang",
            "perplexity",
            ((F.col("q1") - reach) / (1 + MARGIN)).alias("low"),
            ((F.col("q3") + reach) * (1 + MARGIN)).alias("high"),
        )
        .withColumn("kept", F.coalesce(F.col("perplexity").between(F.col("low"), F.col("high")), F.lit(False)))
    )


def perplexity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Perplexity and verdict of every document, by a model of the documents labelled as good."""
    good = tables.labels(spark, data_dir).where("quality = 1")
    return classify(tables.documents(spark, data_dir), good)
