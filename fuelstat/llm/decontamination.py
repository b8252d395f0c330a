"""Find benchmark passages in training text through a positional inverted index.

The corpus is indexed in segments of a few megabytes of text. A segment holds,
for each of its terms, the ascending positions of the term (its postings);
positions of different documents are set apart, so no match spans two. Sets of
test phrases are then looked up in the stored segments: the postings of a
phrase's rarest term give the places where it could begin, and the postings of
its other terms, shifted by their offsets, are intersected with these from the
rarest on. With slack, terms may stand that many words off their places, which
finds near matches.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fuelstat.llm import tables
from fuelstat.session import cut_lineage

#: Words per test phrase; an item with fewer words is one phrase.
PHRASE_WORDS = 13
#: Text bytes per index segment; a longer document has a segment to itself.
SEGMENT_BYTES = 8 << 20
#: Unused positions between two documents: more than any phrase with its slack spans.
GAP = 64
#: Test items are looked up in blocks of so many, each in one pass over the index.
ITEMS_PER_BLOCK = 20_000
#: A document is contaminated if one word in so many lies in a test phrase.
CONTAMINATED_ONE_IN = 20

#: Words are runs of ASCII letters and digits, lower-cased, and of all characters beyond ASCII.
_WORD_BYTES = bytes(
    b if b >= 128 or chr(b).isalnum() else 32 for b in bytes(range(256)).lower()
)
_SEGMENT = pa.schema(
    [(name, pa.binary()) for name in ("doc_ids", "named", "row_keys", "doc_words", "terms", "term_rows", "positions")]
)
SEGMENT = ", ".join(f"{name} binary" for name in _SEGMENT.names)
MATCH = "doc_id long, row_key long, item_id string, first long, last long, exact boolean"


def words_of(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(_WORD_BYTES).split()


def _segment(doc_ids: pa.Array, row_keys: pa.Array, texts: list[bytes | None]) -> dict[str, bytes]:
    words, lengths = [], []
    for text in texts:
        own = words_of(text)
        lengths.append(len(own))
        words += own
    numbers = dict.fromkeys(words)
    numbers = dict(zip(numbers, range(len(numbers))))
    codes = np.fromiter(map(numbers.__getitem__, words), np.int32, len(words))
    places = np.arange(len(words), dtype=np.int64) + np.repeat(np.arange(len(texts)) * GAP, lengths)
    return {
        "doc_ids": doc_ids.fill_null(0).to_numpy().tobytes(),
        "named": doc_ids.is_valid().to_numpy(zero_copy_only=False).tobytes(),
        "row_keys": row_keys.to_numpy().tobytes(),
        "doc_words": np.array(lengths, np.int64).tobytes(),
        "terms": b" ".join(numbers),
        "term_rows": np.bincount(codes, minlength=len(numbers)).astype(np.int32).tobytes(),
        "positions": places[np.argsort(codes, kind="stable")].astype(np.uint32).tobytes(),
    }


def _names(segment: dict[str, bytes], rows: np.ndarray | slice = slice(None)) -> tuple[pa.Array, np.ndarray]:
    """The doc_id, null where it was, and row_key of documents of a segment."""
    ids, named, keys = (
        np.frombuffer(segment[c], kind)[rows] for c, kind in (("doc_ids", np.int64), ("named", bool), ("row_keys", np.int64))
    )
    return pa.array(ids, mask=~named), keys


def _index_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids, texts, keys = batch.columns
        ends = np.cumsum([x or 0 for x in pc.binary_length(texts).to_pylist()]) // SEGMENT_BYTES
        cuts = [0, *(np.flatnonzero(np.diff(ends)) + 1), len(ids)]
        for a, b in zip(cuts, cuts[1:]):
            if b > a:
                yield pa.RecordBatch.from_pylist([_segment(ids[a:b], keys[a:b], texts[a:b].to_pylist())], schema=_SEGMENT)


def build_index(docs: DataFrame) -> DataFrame:
    """Index segments over the whole texts of ``docs``; write them as Parquet to search them again later.

    A null text has no words. Every document has its place in the index, with or without words.
    """
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"), tables.row_key())
    return rows.mapInArrow(_index_batches, SEGMENT)


def document_lengths(index: DataFrame) -> DataFrame:
    """(doc_id, row_key, n_words) of every indexed document."""

    def lengths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for segment in batch.to_pylist():
                words = np.frombuffer(segment["doc_words"], np.int64)
                yield pa.record_batch([*_names(segment), words], ["doc_id", "row_key", "n_words"])

    return index.select("doc_ids", "named", "row_keys", "doc_words").mapInArrow(lengths, "doc_id long, row_key long, n_words long")


class _Phrases:
    """Test phrases as rows of term numbers, -1 where a phrase has ended."""

    def __init__(self, items: list[tuple[str, str | None]], n_words: int):
        numbers: dict[bytes, int] = {}
        rows, owners = [], []
        for owner, (_, text) in enumerate(items):
            codes = [numbers.setdefault(w, len(numbers)) for w in words_of((text or "").encode())]
            for start in range(max(1, len(codes) - n_words + 1)) if codes else ():
                rows.append((codes[start : start + n_words] + [-1] * n_words)[:n_words])
                owners.append(owner)
        self.items = np.array([item for item, _ in items], object)
        self.terms = list(numbers)
        self.rows = np.array(rows, np.int64).reshape(-1, n_words)
        self.owners = np.array(owners, np.int64)

    def find(self, segment: dict[str, bytes], slack: int) -> tuple[np.ndarray, ...]:
        """(phrase, position of its first word) of every match in a segment, and whether all words stand in place."""
        known = dict(zip(segment["terms"].split(b" "), range(len(segment["term_rows"]) // 4)))
        own = np.array([known.get(t, -1) for t in self.terms] + [-1])
        counts = np.append(np.frombuffer(segment["term_rows"], np.int32).astype(np.int64), 0)
        begins = np.cumsum(counts) - counts
        positions = np.frombuffer(segment["positions"], np.uint32).astype(np.int64)
        width = (int(positions.max()) if len(positions) else 0) + 2 * GAP
        keys = np.repeat(np.arange(len(counts)), counts) * width + positions + GAP  # ascending

        used = self.rows >= 0
        rarity = np.where(used, counts[own[self.rows]], np.iinfo(np.int64).max)
        alive = np.flatnonzero((rarity > 0).all(axis=1))
        order = np.argsort(rarity[alive], axis=1, kind="stable")
        rarest = order[:, 0]
        term = own[self.rows[alive, rarest]]
        phrase = np.repeat(np.arange(len(alive)), counts[term])
        within = np.arange(len(phrase)) - np.repeat(np.cumsum(counts[term]) - counts[term], counts[term])
        start = positions[begins[term][phrase] + within] - rarest[phrase]
        exact = np.ones(len(start), bool)
        for turn in range(1, order.shape[1]):
            offset = order[phrase, turn]
            code = self.rows[alive[phrase], offset]
            wanted = own[code] * width + start + offset + GAP
            at = np.minimum(np.searchsorted(keys, wanted - slack), len(keys) - 1)
            near = (keys[at] >= wanted - slack) & (keys[at] <= wanted + slack)
            in_place = near if not slack else keys[np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)] == wanted
            over = code < 0
            keep = over | near
            phrase, start, exact = phrase[keep], start[keep], (exact & (over | in_place))[keep]
        return alive[phrase], start, exact


def search(index: DataFrame, items: list[tuple[str, str | None]], n_words: int = PHRASE_WORDS, slack: int = 0) -> DataFrame:
    """(doc_id, row_key, item_id, first, last, exact): the words of each document that lie in phrases of each item.

    Overlapping matches of one item are one row, with the numbers of its first
    and last word in the document. ``slack`` adds near matches (exact is false),
    whose terms stand up to so many words from their places; it must be below ``GAP - n_words``.
    """
    phrases = _Phrases(items, n_words)
    spans = (phrases.rows >= 0).sum(axis=1)

    def matches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for segment in batch.to_pylist():
                phrase, start, exact = phrases.find(segment, slack)
                lengths = np.frombuffer(segment["doc_words"], np.int64)
                bases = np.cumsum(lengths) - lengths + np.arange(len(lengths)) * GAP
                doc = np.searchsorted(bases, start + slack, side="right") - 1
                first = np.maximum(start - bases[doc], 0)
                last = np.minimum(start - bases[doc] + spans[phrase], lengths[doc]) - 1
                owner = phrases.owners[phrase]
                order = np.lexsort((last, first, ~exact, owner, doc))
                doc, owner, exact, first, last = (x[order] for x in (doc, owner, exact, first, last))
                fresh = np.ones(len(doc), bool)
                fresh[1:] = (np.diff(doc) != 0) | (np.diff(owner) != 0) | (exact[1:] != exact[:-1]) | (first[1:] > last[:-1] + 1)
                heads = np.flatnonzero(fresh)
                ends = last[np.append(heads[1:], len(doc)) - 1] if len(doc) else last
                yield pa.record_batch(
                    [
                        *_names(segment, doc[heads]),
                        pa.array(phrases.items[owner[heads]], pa.string()),
                        first[heads],
                        ends,
                        exact[heads],
                    ],
                    ["doc_id", "row_key", "item_id", "first", "last", "exact"],
                )

    return index.mapInArrow(matches, MATCH)


def find_items(index: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """``search`` for the items of a (item_id, text) table of any size, block by block.

    Items without words match nothing; a null id is the empty one.
    """
    items = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")), "text").toLocalIterator()
    found = None
    while (block := [tuple(row) for row in islice(items, ITEMS_PER_BLOCK)]) or found is None:
        part = search(index, block, **options)
        found = part if found is None else found.unionAll(part)
    return found


def row_contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``contamination`` with the ``row_key`` of every row."""
    index = cut_lineage(build_index(docs))
    before = Window.partitionBy("row_key").orderBy("first", "last").rowsBetween(Window.unboundedPreceding, -1)
    seen = F.greatest(F.col("first") - 1, F.coalesce(F.max("last").over(before), F.lit(-1)))
    hits = (
        find_items(index, benchmark)
        .withColumn("fresh", F.greatest(F.col("last") - seen, F.lit(0)))
        .groupBy(F.col("row_key").alias("_key"))
        .agg(F.sum("fresh").alias("n_hit"), F.sort_array(F.collect_set("item_id")).alias("items"))
    )
    n_hit = F.coalesce("n_hit", F.lit(0))
    return (
        document_lengths(index)
        .join(hits, F.col("row_key") == F.col("_key"), "left")
        .select(
            "doc_id",
            "row_key",
            "n_words",
            n_hit.alias("n_hit"),
            F.coalesce("items", F.array().cast("array<string>")).alias("items"),
            ((n_hit > 0) & (CONTAMINATED_ONE_IN * n_hit >= F.col("n_words"))).alias("contaminated"),
        )
    )


def contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(doc_id, n_words, n_hit, items, contaminated) for every row of ``docs``.

    n_hit counts the words that lie in any exact test phrase, once each. Ids
    may be null or repeated; every row is judged by its own text.
    """
    return row_contamination(docs, benchmark).drop("row_key")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the contaminated ones, columns unchanged. Ids may be null or repeated."""
    found = row_contamination(docs, benchmark).where("contaminated").select(F.col("row_key").alias("_key"))
    return docs.withColumn("_key", tables.row_key()).join(found, "_key", "left_anti").select(*docs.columns)


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document lie in benchmark phrases, and of which items."""
    return contamination(tables.documents(spark, data_dir), tables.benchmark(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        "contaminated",
    )
