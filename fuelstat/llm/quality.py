"""Keep or reject documents by boosted trees over text statistics.

The statistics describe a whole text: length, symbols, repeated lines and
passages, letter case, variety. Hard rules reject what is too short or mostly
repeats itself; the trees, fitted to labelled documents, judge the rest. More
symbols or more repetition can only lower a score (monotonic constraints).
Texts are judged in place: nothing but the labelled sample's statistics moves.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fuelstat.llm import boosting, tables

SPACES = " \t\n\v\f\r"
SYMBOLS = "#*$%&|<>"
WINDOW = 8
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
#: At most so many labelled documents are fitted; those with the smallest hashes of their ids.
FIT_ROWS = 20_000
#: Documents less likely than this to be of good quality are rejected.
MIN_SCORE = 0.5

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
#: Further statistics that only the trees use.
EXTRA = ["n_upper", "n_marks", "n_digits", "n_distinct", "n_lines"]
STATISTICS = T.StructType([T.StructField(name, T.LongType()) for name in COUNTS + EXTRA])
#: Feature of the trees: whether the score may only fall (-1) with it or is free (0).
FEATURES = {
    "log_words": 0,
    "word_length": 0,
    "symbol_share": -1,
    "dup_line_share": -1,
    "repeat_share": -1,
    "upper_share": 0,
    "mark_share": -1,
    "digit_share": 0,
    "distinct_share": 0,
    "line_words": 0,
}

_MIX = np.random.default_rng(7).integers(1, 1 << 62, WINDOW, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def repeated_words(words: list[bytes]) -> int:
    """Words inside windows of ``WINDOW`` words that occur more than once in the text."""
    n = len(words) - WINDOW + 1
    if n < 2:
        return 0
    codes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    windows = sum(codes[k : k + n] * _MIX[k] for k in range(WINDOW))
    ordered = np.sort(windows)
    again = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(again):
        return 0
    steps = np.zeros(len(words) + 1, np.int64)
    inside = np.isin(windows, again)
    steps[:n] += inside
    steps[WINDOW : WINDOW + n] -= inside
    return int((np.cumsum(steps) > 0).sum())


def text_statistics(text: str | None) -> tuple[int, ...]:
    """The counts named in ``COUNTS`` and ``EXTRA``; a null text counts as empty."""
    text = text or ""
    raw = text.encode()
    words = raw.split()
    lines = [line for line in text.split("\n") if line.strip(SPACES)]
    return (
        len(words),
        len(text) - sum(map(text.count, SPACES)),
        sum(map(text.count, SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated_words(words),
        len(raw) - len(raw.translate(None, b"ABCDEFGHIJKLMNOPQRSTUVWXYZ")),
        sum(map(text.count, "!?")),
        len(raw) - len(raw.translate(None, b"0123456789")),
        len(set(words)),
        len(lines),
    )


@F.pandas_udf(STATISTICS)
def statistics(texts: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([text_statistics(text) for text in texts], columns=COUNTS + EXTRA)


def features(counts: pd.DataFrame) -> np.ndarray:
    """The columns of ``FEATURES`` from those of ``statistics``."""
    c = counts.astype("float64")
    words, chars, lines = (c[k].clip(lower=1) for k in ("n_words", "word_chars", "n_lines"))
    return np.column_stack(
        [
            np.log(words),
            c.word_chars / words,
            c.n_symbols / chars,
            c.n_dup_lines / lines,
            c.n_repeat_words / words,
            c.n_upper / chars,
            c.n_marks / chars,
            c.n_digits / chars,
            c.n_distinct / words,
            c.n_words / lines,
        ]
    )


def fit_quality(docs: DataFrame, labels: DataFrame, fit_rows: int = FIT_ROWS) -> boosting.Forest | None:
    """Trees that tell labelled good documents from bad ones, from at most ``fit_rows`` of them.

    None if the labelled documents are not of both kinds: then only the hard
    rules decide. Labels without a document, a class or an id are passed over.
    """
    sample = (
        labels.where("quality in (0, 1) and doc_id is not null")
        .select(F.col("doc_id").alias("_id"), "quality")
        .orderBy(F.xxhash64("_id"), "_id")
        .limit(fit_rows)
    )
    known = (
        docs.join(F.broadcast(sample), F.col("doc_id") == F.col("_id"))
        .select("quality", statistics("text").alias("s"))
        .select("quality", "s.*")
        .toPandas()
    )
    if known.quality.nunique() < 2:
        return None
    known = known.sort_values(list(known.columns))
    return boosting.fit(features(known), known.quality.to_numpy("float64"), np.array(list(FEATURES.values())))


def quality_score(forest: boosting.Forest | None, counts: Column) -> Column:
    """Probability of good quality for a column of ``statistics``; 1 without trees."""
    if forest is None:
        return F.lit(1.0)

    @F.pandas_udf("double")
    def scored(batches: Iterator[pd.DataFrame]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series(boosting.score(forest, features(batch)))

    return scored(counts)


def judge(docs: DataFrame, labels: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """``docs`` with ``statistics``, ``base_failed``, ``score`` and ``kept``, in place of any columns of these names.

    A text without words (null, empty, blank) fails the hard rules.
    """
    forest = fit_quality(docs, labels)
    return (
        docs.withColumn("statistics", statistics("text"))
        .withColumn(
            "base_failed",
            (F.col("statistics.n_words") < MIN_WORDS)
            | (100 * F.col("statistics.n_repeat_words") > MAX_REPEATED_PERCENT * F.col("statistics.n_words")),
        )
        .withColumn("score", quality_score(forest, F.col("statistics")))
        .withColumn("kept", ~F.col("base_failed") & (F.col("score") >= min_score))
    )


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that pass, columns unchanged."""
    whole = docs.select("doc_id", "text", F.struct(*docs.columns).alias("_row"))
    return judge(whole, labels).where("kept").select("_row.*")


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statistics and verdict of every document."""
    docs = tables.documents(spark, data_dir).select("doc_id", "text")
    judged = judge(docs, tables.labels(spark, data_dir))
    return judged.select("doc_id", *[f"statistics.{c}" for c in COUNTS], "base_failed", "kept", "score")
