"""Show how text filters overlap: what each removes, alone and in every order.

The corpus becomes a sparse matrix of documents and words. Segments of a few
megabytes of text number their own words first, so only their vocabularies are
shuffled to give every distinct word of the corpus one number. Each segment then
is a shard of the matrix in compressed rows, with these numbers as columns. A
row's sum is the document's length and its filled cells are its distinct words,
which decide the filters on length and on variety.

The other filters look at characters and at equal texts. Documents that fail the
same filters are counted together, so all orders are compared on a few counts.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest
from zstandard import compress, decompress

from fuelstat.llm import tables
from fuelstat.llm.ranking import with_ranks
from fuelstat.session import cut_lineage

#: Text bytes per shard of the matrix; a longer document has a shard to itself.
SHARD_BYTES = 8 << 20
#: A: fewer words. B: a smaller percentage of distinct words. C: a larger percentage of capitals. D: one of these marks.
MIN_WORDS, MIN_DISTINCT_PERCENT, MAX_CAPITAL_PERCENT, MARKS = 100, 80, 10, b"#$%&*|"
#: E: the text of another document with a smaller id.
FILTERS = "ABCDE"

_CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
_INSIDE_CHARACTERS = bytes(range(0x80, 0xC0))
_DOCUMENT = "doc_id long, lang string, text_key binary, capitals long, marks long, characters long"
_DOCUMENT_TYPE = pa.struct(
    [("doc_id", pa.int64()), ("lang", pa.string()), ("text_key", pa.binary())]
    + [(name, pa.int64()) for name in ("capitals", "marks", "characters")]
)
_SHARD = f"documents array<struct<{_DOCUMENT.replace(' ', ':')}>>".replace(",:", ",")


def _own_matrix(batch: pa.RecordBatch) -> pa.RecordBatch:
    """One row: the documents, their distinct words in order, and a matrix whose columns are places in that list."""
    words, lengths, documents = [], [], []
    count = lambda text, characters: len(text) - len(text.translate(None, characters))
    for doc_id, lang, text in zip(*(column.to_pylist() for column in batch.columns)):
        text = text or b""
        own = text.split()
        words += own
        lengths.append(len(own))
        documents.append(
            {
                "doc_id": doc_id,
                "lang": lang,
                "text_key": xxh3_128_digest(text),
                "capitals": count(text, _CAPITALS),
                "marks": count(text, MARKS),
                "characters": len(text.translate(None, _INSIDE_CHARACTERS)),
            }
        )
    vocabulary = sorted(set(words))
    numbers = dict(zip(vocabulary, range(len(vocabulary))))
    columns = np.fromiter(map(numbers.__getitem__, words), np.int64, len(words))
    width = max(1, len(numbers))
    cells, times = np.unique(np.repeat(np.arange(len(lengths)), lengths) * width + columns, return_counts=True)
    row_ends = np.searchsorted(cells, np.arange(1, len(lengths) + 1) * width)
    packed = [compress(x.astype("<i4").tobytes()) for x in (row_ends, cells % width, times)]
    values = [documents, b" ".join(vocabulary).decode() or None, *packed]
    types = [pa.list_(_DOCUMENT_TYPE), pa.string(), *[pa.binary()] * 3]
    return pa.record_batch(
        [pa.array([v], t) for v, t in zip(values, types)], ["documents", "words", "row_ends", "columns", "times"]
    )


def document_term_matrix(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The shards (documents, row_ends, columns, times) of the matrix, and its vocabulary (word, column).

    ``docs`` has doc_id, lang and text. The three arrays of a shard are
    compressed little-endian integers: where each row ends (32 bits), and the
    column (64 bits) and count (32 bits) of every filled cell. Columns number
    the distinct words in their order, so a shard's own words, also in order,
    find their columns by place. A null text has an empty row.
    """

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ends = np.cumsum([n or 0 for n in pc.binary_length(batch.column(2)).to_pylist()]) // SHARD_BYTES
            cuts = [0, *(np.flatnonzero(np.diff(ends)) + 1), len(batch)]
            for a, b in zip(cuts, cuts[1:]):
                if b > a:
                    yield _own_matrix(batch.slice(a, b - a))

    def renumbered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = []
            for own, numbers in zip(batch.column(2), batch.column(4)):
                own = np.frombuffer(decompress(own.as_py()), "<i4")
                columns.append(compress(numbers.values.to_numpy()[own].tobytes() if len(own) else b""))
            yield pa.record_batch(
                [batch.column(0), batch.column(1), pa.array(columns, pa.binary()), batch.column(3)],
                ["documents", "row_ends", "columns", "times"],
            )

    packed = "row_ends binary, columns binary, times binary"
    own = docs.select("doc_id", "lang", F.col("text").cast("binary")).mapInArrow(shards, f"{_SHARD}, words string, {packed}")
    own = cut_lineage(own.withColumn("shard", F.monotonically_increasing_id()))
    words = own.select("shard", F.explode(F.split("words", " ")).alias("word"))
    vocabulary = with_ranks(words.select("word").distinct(), [F.col("word")]).select("word", F.col("rank").alias("column"))
    numbers = (
        words.join(vocabulary, "word")
        .groupBy(F.col("shard").alias("_shard"))
        .agg(F.sort_array(F.collect_list("column")).alias("numbers"))
    )
    joined = own.join(numbers, F.col("shard") == F.col("_shard"), "left")
    matrix = joined.select("documents", "row_ends", "columns", "times", "numbers").mapInArrow(renumbered, f"{_SHARD}, {packed}")
    return matrix, vocabulary


def row_statistics(matrix: DataFrame) -> DataFrame:
    """The documents of the matrix with n_words and n_distinct, the sum and the filled cells of their rows."""

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for documents, *arrays in zip(*batch.columns):
                row_ends, times = (np.frombuffer(decompress(x.as_py()), "<i4") for x in arrays)
                sums = np.append(0, np.cumsum(times, dtype=np.int64))[np.append(0, row_ends)]
                columns = [*documents.values.flatten(), np.diff(sums), np.diff(row_ends, prepend=0).astype(np.int64)]
                yield pa.record_batch(columns, [*_DOCUMENT_TYPE.names, "n_words", "n_distinct"])

    return matrix.select("documents", "row_ends", "times").mapInArrow(measured, f"{_DOCUMENT}, n_words long, n_distinct long")


def failed_filters(docs: DataFrame) -> DataFrame:
    """(doc_id, lang, fails) for every row of ``docs``; ``fails`` holds the letters of the filters that it fails.

    A null text counts as empty. Of equal texts, those with the smallest id
    pass E; a null id comes after all others. Ids may be repeated.
    """
    rows = cut_lineage(row_statistics(document_term_matrix(docs)[0]))
    firsts = rows.groupBy(F.col("text_key").alias("_key")).agg(F.min("doc_id").alias("_first"))
    is_first = F.col("doc_id").eqNullSafe(F.col("_first")) & (F.col("text_key") == F.col("_key"))
    conditions = {
        "A": F.col("n_words") < MIN_WORDS,
        "B": 100 * F.col("n_distinct") < MIN_DISTINCT_PERCENT * F.col("n_words"),
        "C": 100 * F.col("capitals") > MAX_CAPITAL_PERCENT * F.col("characters"),
        "D": F.col("marks") > 0,
        "E": F.col("_key").isNull(),
    }
    return rows.join(firsts, is_first, "left").select(
        "doc_id", "lang", F.concat(*[F.when(failed, letter).otherwise("") for letter, failed in conditions.items()]).alias("fails")
    )


def compare_orders(judged: DataFrame) -> DataFrame:
    """What each filter removes at each step of every order, per part.

    ``judged`` has part, fails, good and toxic, the last two as booleans.
    Columns: part, filter_order, step, kept (after it), removed, redundant
    (failing, but removed earlier), unique_fails (failing this filter only),
    good_lost, toxic_lost, and shapley, what the filter removes in all orders together.
    """
    counts = judged.groupBy("part", "fails").agg(
        F.count("*").alias("n"), F.count_if("good").alias("good"), F.count_if("toxic").alias("toxic")
    )
    orders = F.array(*[F.lit("".join(order)) for order in permutations(FILTERS)])
    steps = (
        counts.withColumn("filter_order", F.explode(orders))
        .withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(len(FILTERS)))))
        .withColumn("filter", F.expr("substring(filter_order, step, 1)"))
        .withColumn("gone", F.expr("translate(fails, left(filter_order, step - 1), '') <> fails"))
        .withColumn("hit", F.expr("instr(fails, filter) > 0"))
    )
    total = lambda column, condition: F.sum(F.when(condition, F.col(column)).otherwise(0))
    gone, hit = F.col("gone"), F.col("hit")
    return (
        steps.groupBy("part", "filter_order", "step", "filter")
        .agg(
            total("n", ~gone & ~hit).alias("kept"),
            total("n", ~gone & hit).alias("removed"),
            total("n", gone & hit).alias("redundant"),
            total("n", F.col("fails") == F.col("filter")).alias("unique_fails"),
            total("good", ~gone & hit).alias("good_lost"),
            total("toxic", ~gone & hit).alias("toxic_lost"),
        )
        .withColumn("shapley", F.sum("removed").over(Window.partitionBy("part", "filter")))
        .drop("filter")
    )


def filter_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The filters in all orders for each language, with the labelled documents that they cost."""
    labels = tables.labels(spark, data_dir).groupBy(F.col("doc_id").alias("_id")).agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic")
    )
    judged = failed_filters(tables.documents(spark, data_dir)).join(labels, F.col("doc_id") == F.col("_id"), "left")
    return compare_orders(judged.withColumn("part", F.coalesce("lang", F.lit(""))))
