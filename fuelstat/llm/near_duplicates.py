"""Group near-duplicate documents: one-permutation MinHash, bands and stars.

Every text is hashed once: the range of its shingle hashes is cut into bins,
and the smallest hash of each bin is a signature value. An empty bin borrows
the value of the first filled bin in an order of its own (optimal
densification), so short texts compare as well as long ones. Texts that agree
in a whole band of values share a bucket; at 80 % similarity the chance of
sharing none is about three in a million. Texts with equal shingle sets are
represented by one of them from the start, so thousands of copies cost no pairs.

A bucket is not expanded into all its pairs. It forms a star: its members are
compared with one centre, on their full sets. Buckets whose members are not yet
all connected form another star around another centre. Then only members that
resemble hardly anyone are left outside. Each of these is compared with all
documents that it can reach through such buckets, block by block inside tasks
that return nothing but links. So no link between two texts of a bucket is lost
that would join two groups.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from hashlib import blake2b

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fuelstat.llm import tables
from fuelstat.llm.shingles import shingle_set
from fuelstat.operators.components import connected_components, link_components
from fuelstat.session import cut_lineage

SHINGLE_WORDS = 5
MIN_PERCENT = 80
BINS = 256
BANDS, BAND_BINS = 42, 6
STAR_TURNS = 1
#: Texts per side of a block in which outsiders and members are compared.
BLOCK = 1000

_ORDERS = np.argsort(np.random.default_rng(5).random((BINS, BINS)), axis=1)
_MIX = np.random.default_rng(13).integers(1, 1 << 62, (BANDS, BAND_BINS), dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def band_keys(hashes: np.ndarray) -> np.ndarray:
    """One bucket key per band for a non-empty ascending set of 64-bit hashes."""
    first = np.searchsorted((hashes >> np.uint64(56)).astype(np.int64), np.arange(BINS + 1))
    filled = first[:-1] < first[1:]
    values = np.zeros(BINS, np.uint64)
    values[filled] = hashes[first[:-1][filled]]
    empty = np.flatnonzero(~filled)
    orders = _ORDERS[empty]
    values[empty] = values[orders[np.arange(len(empty)), filled[orders].argmax(axis=1)]]
    banded = values[: BANDS * BAND_BINS].reshape(BANDS, BAND_BINS)
    return (banded * _MIX).sum(axis=1, dtype=np.uint64).view(np.int64)


def sketch(docs: DataFrame, shingle_words: int) -> DataFrame:
    """(doc_id, row_key, n_shingles, set_key, bands): set_key tells sets apart; a text without words has neither key nor bands."""

    def sketched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, set_keys, bands = [], [], [np.empty(0, np.int64)]
            for text in batch.column(1):
                hashes = shingle_set(text.as_py(), shingle_words)
                sizes.append(len(hashes))
                set_keys.append(blake2b(hashes.tobytes(), digest_size=16).digest() if len(hashes) else None)
                bands.append(band_keys(hashes) if len(hashes) else bands[0])
            ends = np.cumsum([len(b) for b in bands]).astype(np.int32)
            yield pa.record_batch(
                [
                    batch.column(0),
                    batch.column(2),
                    pa.array(sizes, pa.int64()),
                    pa.array(set_keys, pa.binary()),
                    pa.ListArray.from_arrays(ends, np.concatenate(bands)),
                ],
                ["doc_id", "row_key", "n_shingles", "set_key", "bands"],
            )

    return docs.select("doc_id", F.col("text").cast("binary"), tables.row_key().alias("row_key")).mapInArrow(
        sketched, "doc_id long, row_key long, n_shingles long, set_key binary, bands array<long>"
    )


def confirm(pairs: DataFrame, texts: DataFrame, shingle_words: int, min_percent: int) -> DataFrame:
    """The (a, b) pairs whose full shingle sets overlap by ``min_percent`` of their union."""

    @F.pandas_udf("boolean")
    def similar(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        known = lru_cache(16)(lambda text: shingle_set(text, shingle_words))
        for left, right in batches:
            verdicts = []
            for x, y in zip(map(known, left), map(known, right)):
                both = len(np.intersect1d(x, y, assume_unique=True))
                verdicts.append(100 * both >= min_percent * (len(x) + len(y) - both))
            yield pd.Series(verdicts, dtype=bool)

    text_a, text_b = (texts.select(F.col("doc_id").alias(k), F.col("text").alias(f"text_{k}")) for k in "ab")
    return pairs.join(text_b, "b").join(text_a, "a").where(similar("text_a", "text_b")).select("a", "b")


def compare_blocks(apart: DataFrame, texts: DataFrame, shingle_words: int, min_percent: int) -> DataFrame:
    """(a, b) links between documents of different groups that shared buckets connect.

    ``apart`` holds (doc_id, key, group) of buckets with several groups. In
    each connected set of buckets, the documents outside its largest group are
    compared with all of it. Both sides are cut into blocks, so no task holds
    more than two of them, however large the set is.
    """

    def links(table: pa.Table) -> pa.Table:
        ids, groups, outside = (table[c].to_numpy() for c in ("doc_id", "group", "outside"))
        sets = [shingle_set(t.as_py(), shingle_words) for t in table["text"]]
        sizes = np.array(list(map(len, sets)))
        inside = np.flatnonzero(~outside)
        shingles = np.concatenate([sets[k] for k in inside] or [np.empty(0, np.uint64)])
        owners = np.repeat(inside, sizes[inside])
        order = np.argsort(shingles, kind="stable")
        shingles, owners = shingles[order], owners[order]
        pairs = []
        for k in np.flatnonzero(outside):
            begin, end = (np.searchsorted(shingles, sets[k], side) for side in ("left", "right"))
            n = end - begin
            hits = np.repeat(begin - np.cumsum(n) + n, n) + np.arange(n.sum())
            both = np.bincount(owners[hits], minlength=len(ids))
            alike = (both > 0) & (100 * both >= min_percent * (sizes + sizes[k] - both)) & (groups != groups[k])
            pairs += [(ids[k], ids[j]) for j in np.flatnonzero(alike)]
        a, b = np.array(pairs, np.int64).reshape(-1, 2).T
        return pa.table({"a": a, "b": b})

    region = connected_components(apart, node="doc_id", key="key").withColumnRenamed("component", "region")
    placed = cut_lineage(apart.select("doc_id", "group").distinct().join(region, "doc_id"))
    sizes = placed.groupBy("region", "group").agg(F.count("*").alias("n"))
    sizes = sizes.groupBy(F.col("region").alias("_r")).agg(
        F.max_by("group", F.struct("n", "group")).alias("largest"), F.sum("n").alias("n"), F.max("n").alias("most")
    )
    placed = placed.join(sizes, F.col("region") == F.col("_r"))
    blocks = lambda n: F.ceil(n / F.lit(BLOCK)).cast("int")
    own = lambda n: F.pmod(F.xxhash64("doc_id"), blocks(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), blocks(n) - 1))
    columns = ["doc_id", "group", "region"]
    n_outside = F.col("n") - F.col("most")
    members = placed.select(*columns, F.lit(False).alias("outside"), own(F.col("n")).alias("x"), every(n_outside).alias("y"))
    outsiders = placed.where(F.col("group") != F.col("largest")).select(
        *columns, F.lit(True).alias("outside"), every(F.col("n")).alias("x"), own(n_outside).alias("y")
    )
    return members.unionAll(outsiders).join(texts, "doc_id").groupBy("region", "x", "y").applyInArrow(links, "a long, b long")


def group_texts(docs: DataFrame, sketches: DataFrame, shingle_words: int, min_percent: int) -> DataFrame:
    """(node, component) for the documents of ``sketches`` that are linked with others; their sets must all differ."""
    banded = sketches.select("doc_id", "n_shingles", F.explode("bands").alias("key"))
    shared = banded.groupBy("key").agg(F.count("*").alias("n")).where("n > 1").select("key")
    members = cut_lineage(banded.join(shared, "key"))
    candidates = members.select("doc_id").distinct()
    texts = cut_lineage(
        docs.select("doc_id", F.col("text").cast("binary").alias("text")).join(candidates, "doc_id", "left_semi")
    )
    apart, groups = members.withColumn("group", F.col("doc_id")), None
    for turn in range(STAR_TURNS + 1):
        if turn < STAR_TURNS:
            me = F.struct("doc_id", "n_shingles", "group")
            centres = apart.groupBy("key").agg(F.min_by(me, F.xxhash64(F.lit(turn), "doc_id")).alias("c"))
            similar_size = 100 * F.least("n_shingles", "c.n_shingles") >= min_percent * F.greatest("n_shingles", "c.n_shingles")
            pairs = (
                apart.join(centres, "key")
                .where((F.col("group") != F.col("c.group")) & similar_size)
                .select(F.least("doc_id", "c.doc_id").alias("a"), F.greatest("doc_id", "c.doc_id").alias("b"))
                .distinct()
            )
            links = confirm(pairs, texts, shingle_words, min_percent)
        else:
            links = compare_blocks(apart, texts, shingle_words, min_percent)
        if groups is not None:
            links = links.unionAll(groups.select(F.col("node").alias("a"), F.col("component").alias("b")))
        groups = link_components(links)
        if turn < STAR_TURNS:
            grouped = members.join(groups, F.col("doc_id") == F.col("node"), "left").select(
                *members.columns, F.coalesce("component", "doc_id").alias("group")
            )
            whole = grouped.groupBy("key").agg(F.min("group").alias("g"), F.max("group").alias("h"))
            apart = cut_lineage(grouped.join(whole.where("g < h").select("key"), "key"))
    return groups


def group_rows(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, min_percent: int = MIN_PERCENT) -> DataFrame:
    """``near_duplicates`` with the ``row_key`` of every row."""
    sketches = cut_lineage(sketch(docs, shingle_words))
    firsts = sketches.where("n_shingles > 0").groupBy("set_key").agg(F.min("row_key").alias("first"))
    differing = (
        sketches.join(firsts.select(F.col("first").alias("row_key")), "row_key", "left_semi")
        .select(F.col("row_key").alias("doc_id"), "n_shingles", "bands")
        .dropDuplicates(["doc_id"])
    )
    groups = group_texts(docs.select(tables.row_key().alias("doc_id"), "text"), differing, shingle_words, min_percent)
    found = firsts.join(groups, F.col("first") == F.col("node"), "left").select(
        "set_key", F.coalesce("component", "first").alias("component")
    )
    placed = cut_lineage(sketches.join(found, "set_key", "left").select("doc_id", "row_key", "n_shingles", "component"))
    heads = placed.where("component is not null").groupBy(F.col("component").alias("_component")).agg(
        F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row_key")).alias("head")
    )
    turn = F.row_number().over(Window.partitionBy("row_key").orderBy(F.lit(0)))
    alone = F.col("component").isNull()
    return (
        placed.withColumn("_turn", turn)
        .join(heads, F.col("component") == F.col("_component"), "left")
        .select(
            "doc_id",
            "row_key",
            "n_shingles",
            F.when(alone, F.col("doc_id")).otherwise(F.col("head.doc_id")).alias("component_id"),
            (alone | ((F.col("row_key") == F.col("head.row_key")) & (F.col("_turn") == 1))).alias("kept"),
        )
    )


def near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) for every row of ``docs``.

    Documents are linked if their sets of shingles overlap by ``min_percent``
    of their union, and grouped through any chain of links. ``component_id``
    is the smallest doc_id of the group, of which one row with that id is kept.
    A text with fewer words than a shingle is one shingle; without words, or
    null, it is linked with nothing and kept. Ids may be null or repeated; a
    null one comes after all others.
    """
    return group_rows(docs, **options).drop("row_key")


def keep_one_of_each(docs: DataFrame, **options) -> DataFrame:
    """``docs`` with one row of each group of near duplicates, columns unchanged."""
    limits = (
        group_rows(docs, **options)
        .groupBy(F.col("row_key").alias("_key"))
        .agg(F.count_if("kept").alias("_kept"), F.count("*").alias("_rows"))
        .where("_kept < _rows")
        .select("_key", "_kept")
    )
    turn = F.row_number().over(Window.partitionBy("_key").orderBy(F.lit(0)))
    return (
        docs.withColumn("_key", tables.row_key())
        .join(limits, "_key", "left")
        .where("_kept is null or _kept > 0")
        .withColumn("_turn", turn)
        .where("_kept is null or _turn <= _kept")
        .select(*docs.columns)
    )


def near_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group and verdict of every document, on shingles of four words."""
    return near_duplicates(tables.documents(spark, data_dir), shingle_words=4)
