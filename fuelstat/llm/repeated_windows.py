"""Remove passages that stand anywhere else in the corpus, or again in the same text.

Every window of ``WINDOW_WORDS`` words is judged. Its anchor is the smallest
hash among the short word sequences in it, so equal windows have equal anchors
wherever they occur. A text is cut into pieces of windows that share an anchor.
Anchors that occur only once drop out at once, and with them most of a corpus.

The pieces left are the reference, each taken once however often it occurs. It
is dealt by anchor to shards of bounded size. Every shard builds a suffix
automaton over its pieces and counts how often each sequence occurs. Following
the automaton along a piece gives at every word the longest sequence ending
there that occurs elsewhere too: the matching statistics. Where it reaches a
whole window, these words go.

A common passage between ever other words can give one anchor more pieces than
a shard should hold. The windows of such pieces are counted one by one instead.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from fuelstat.llm import tables
from fuelstat.llm.automaton import suffix_automaton
from fuelstat.session import cut_lineage

WINDOW_WORDS = 35
#: Words of the short sequences whose hashes deal the windows out.
ANCHOR_WORDS = 12
#: Pieces per automaton, of about 50 words each.
SHARD_PIECES = 4000

_BASE = 0x9E3779B97F4A7C15
_POWERS = [np.uint64(_BASE), np.uint64(pow(_BASE, -1, 1 << 64))]
_MIX = [np.uint64(x) for x in (0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9)]


class SequenceHashes:
    """Hashes of any word sequences of one text, from sums over its words."""

    def __init__(self, words: list[bytes]):
        codes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
        powers, self.inverse = (np.cumprod(np.full(len(words) + 1, p)) for p in _POWERS)
        self.sums = np.append(np.uint64(0), np.cumsum(codes * powers[:-1], dtype=np.uint64))

    def between(self, starts: np.ndarray | slice, ends: np.ndarray | slice) -> np.ndarray:
        hashes = (self.sums[ends] - self.sums[starts]) * self.inverse[starts] * _MIX[0]
        return (hashes ^ (hashes >> np.uint64(32))) * _MIX[1]


def cut_pieces(words: list[bytes]) -> tuple[np.ndarray, ...]:
    """(starts, ends, anchors, keys) of a text's pieces: every window lies in exactly one. Keys tell pieces apart."""
    n = len(words) - ANCHOR_WORDS + 1
    span = WINDOW_WORDS - ANCHOR_WORDS + 1
    if n < span:
        return np.empty(0, np.int32), np.empty(0, np.int32), np.empty(0, np.int64), np.empty(0, np.int64)
    hashes = SequenceHashes(words)
    least, place, width = hashes.between(slice(0, n), slice(ANCHOR_WORDS, None)), np.arange(n, dtype=np.int32), 1
    while width < span:  # the first of the smallest among 1, 2, 4, ... neighbours
        step = min(width, span - width)
        later = least[step:] < least[:-step]
        least, place = (np.where(later, x[step:], x[:-step]) for x in (least, place))
        width += step
    starts = np.append(0, np.flatnonzero(place[1:] != place[:-1]) + 1)
    ends = np.append(starts[1:], len(place)) + WINDOW_WORDS - 1
    return starts.astype(np.int32), ends.astype(np.int32), least[starts].view(np.int64), hashes.between(starts, ends).view(np.int64)


def repeated_ends(pieces: list[list[int]], times: list[int]) -> list[np.ndarray]:
    """For each piece the places of its words at which a window ends that occurs again, in this or another piece.

    ``times`` tells how often each piece itself occurs.
    """
    joined = [word for k, piece in enumerate(pieces) for word in (*piece, -1 - k)]  # no sequence spans two pieces
    sizes = np.array(list(map(len, pieces)))
    links, lengths, ends = suffix_automaton(joined)
    counts = np.zeros(len(links), np.int64)
    counts[ends] = np.repeat(times, sizes + 1)
    counts = counts.tolist()
    order, up, longest = np.argsort(lengths, kind="stable")[1:].tolist(), links.tolist(), lengths.tolist()
    for state in reversed(order):
        counts[up[state]] += counts[state]
    for state in order:
        if counts[state] < 2:
            longest[state] = longest[up[state]]
    first = np.repeat(np.cumsum(sizes + 1) - sizes - 1, sizes + 1)
    place = np.arange(len(joined)) - first
    matching = np.minimum(np.array(longest)[ends], place + 1)
    own = np.split(matching, np.cumsum(sizes + 1)[:-1])
    return [np.flatnonzero(m[:-1] >= WINDOW_WORDS) for m in own]


def _stretches(ends: np.ndarray) -> list[dict[str, int]]:
    """The words that windows ending at ``ends`` cover, as (start, end) stretches."""
    cuts = np.flatnonzero(np.diff(ends) > 1) + 1
    return [
        {"start": int(own[0]) - WINDOW_WORDS + 1, "end": int(own[-1]) + 1} for own in np.split(ends, cuts) if len(own)
    ]


_STRETCHES = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
_FOUND = "anchor long, piece_key long, stretches array<struct<start int, end int>>"


def _search_shard(table: pa.Table) -> pa.Table:
    """The stretches of a shard's pieces that occur again."""
    numbers: dict[bytes, int] = {}
    pieces: dict[tuple[int, int], tuple[list[int], int]] = {}
    for row in table.select(["anchor", "piece_key", "times", "words"]).to_pylist():
        words = [numbers.setdefault(word, len(numbers)) for word in row["words"].split()]
        pieces[row["anchor"], row["piece_key"]] = words, row["times"]
    found = repeated_ends(*map(list, zip(*pieces.values())))
    anchors, keys = (pa.array(x, pa.int64()) for x in zip(*pieces))
    return pa.table({"anchor": anchors, "piece_key": keys, "stretches": pa.array(map(_stretches, found), _STRETCHES)})


def _count_windows(pieces: DataFrame) -> DataFrame:
    """The same as ``_search_shard`` for any number of pieces with one anchor, by counting their windows."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for anchor, key, times, words in zip(*(column.to_pylist() for column in batch.columns)):
                words = words.split()
                n = len(words) - WINDOW_WORDS + 1
                windows = SequenceHashes(words).between(slice(0, n), slice(WINDOW_WORDS, None)).view(np.int64)
                columns = [np.full(n, anchor), np.full(n, key), np.full(n, times), np.arange(n, dtype=np.int32), windows]
                yield pa.record_batch(columns, ["anchor", "piece_key", "times", "start", "window"])

    windows = pieces.select("anchor", "piece_key", "times", "words").mapInArrow(
        cut, "anchor long, piece_key long, times long, start int, window long"
    )
    again = windows.groupBy("window").agg(F.sum("times").alias("n")).where("n > 1").select("window")
    stretch = F.struct("start", (F.col("start") + WINDOW_WORDS).alias("end"))
    return windows.join(again, "window").groupBy("anchor", "piece_key").agg(F.collect_list(stretch).alias("stretches"))


def repeated_stretches(texts: DataFrame, shard_pieces: int = SHARD_PIECES) -> DataFrame:
    """(row_key, stretches): the words, from start to before end, that windows occurring elsewhere cover.

    ``texts`` has row_key and text, as bytes. Rows may share a key only if they
    are equal. Stretches may overlap.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [cut_pieces((text.as_py() or b"").split()) for text in batch.column(1)]
            ends = np.cumsum([0, *(len(own[0]) for own in found)]).astype(np.int32)
            columns = [np.concatenate(own) for own in zip(*found)] if found else []
            yield pa.record_batch(
                [batch.column(0), *(pa.ListArray.from_arrays(ends, column) for column in columns)],
                ["row_key", "start", "end", "anchor", "piece_key"],
            )

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, wanted in zip(batch.column(0), batch.column(1).to_pylist()):
                words = text.as_py().split()
                columns = {name: [piece[name] for piece in wanted] for name in ("anchor", "piece_key", "times", "crowded")}
                columns["words"] = [b" ".join(words[piece["start"] : piece["end"]]) for piece in wanted]
                yield pa.record_batch(columns)

    lists = "row_key long, start array<int>, end array<int>, anchor array<long>, piece_key array<long>"
    cuts = cut_lineage(texts.select("row_key", "text").mapInArrow(cut, lists))
    pieces = cuts.select("row_key", F.inline(F.arrays_zip("start", "end", "anchor", "piece_key")))
    # stored apart from the join, which can then split the pieces of a frequent anchor
    shared = cut_lineage(pieces.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1").select("anchor"))
    pieces = cut_lineage(pieces.join(shared, "anchor"))
    different = cut_lineage(
        pieces.groupBy("anchor", "piece_key").agg(F.count("*").alias("times"), F.min("row_key").alias("owner"))
    )
    n_shards = different.count() // shard_pieces + 1
    crowded = different.groupBy("anchor").agg(F.count("*").alias("n")).where(F.col("n") > shard_pieces)
    # one row that has the piece sends its words; a piece that comes again in that row is sent once
    wanted = (
        pieces.join(different, ["anchor", "piece_key"])
        .where(F.col("row_key") == F.col("owner"))
        .groupBy("owner", "anchor", "piece_key", "times")
        .agg(F.min("start").alias("start"), F.min("end").alias("end"))
        .join(crowded, "anchor", "left")
        .groupBy("owner")
        .agg(F.collect_list(F.struct("anchor", "piece_key", "times", F.col("n").isNotNull().alias("crowded"), "start", "end")).alias("wanted"))
    )
    sent = (
        texts.join(wanted, F.col("row_key") == F.col("owner"), "left")
        .where("wanted is not null")
        .select("text", "wanted")
        .mapInArrow(send, "anchor long, piece_key long, times long, crowded boolean, words binary")
    )
    sent = cut_lineage(sent)
    searched = (
        sent.where("not crowded")
        .groupBy(F.pmod(F.xxhash64("anchor"), F.lit(n_shards)))
        .applyInArrow(_search_shard, _FOUND)
        .unionAll(_count_windows(sent.where("crowded").dropDuplicates(["anchor", "piece_key"])))
        .where(F.size("stretches") > 0)
    )
    moved = lambda s: F.struct((F.col("start") + s["start"]).alias("start"), (F.col("start") + s["end"]).alias("end"))
    return (
        pieces.join(searched, ["anchor", "piece_key"])
        .select("row_key", F.transform("stretches", moved).alias("stretches"))
        .groupBy("row_key")
        .agg(F.flatten(F.collect_list("stretches")).alias("stretches"))
    )


def remove_repeated_windows(docs: DataFrame) -> DataFrame:
    """(doc_id, kept, n_words, n_removed) for every row of ``docs``; ``kept`` joins the words that remain by spaces.

    Words lie between ASCII white space and are compared as they are. All
    occurrences of a repeated window go, the first included; texts are judged as
    they came. A null text has no words. Ids may be null or repeated: every row counts.
    """

    def removed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, n_words, n_removed = [], [], []
            for text, stretches in zip(batch.column(1), batch.column(2)):
                words = (text.as_py() or b"").split()
                n_words.append(len(words))
                if stretches.is_valid:
                    starts, ends = (np.bincount(stretches.values.field(k).to_numpy(), minlength=len(words) + 1) for k in (0, 1))
                    words = [words[k] for k in np.flatnonzero(np.cumsum(starts - ends)[:-1] == 0)]
                n_removed.append(n_words[-1] - len(words))
                kept.append(b" ".join(words).decode())
            columns = [batch.column(0), pa.array(kept, pa.string()), pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64())]
            yield pa.record_batch(columns, ["doc_id", "kept", "n_words", "n_removed"])

    texts = docs.select("doc_id", F.col("text").cast("binary").alias("text"), tables.row_key().alias("row_key"))
    found = repeated_stretches(texts).withColumnRenamed("row_key", "_key")
    return (
        texts.join(found, F.col("row_key") == F.col("_key"), "left")
        .select("doc_id", "text", "stretches")
        .mapInArrow(removed, "doc_id long, kept string, n_words long, n_removed long")
    )


def repeated_window_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document stand in repeated passages, and a checksum of what remains."""
    return remove_repeated_windows(tables.documents(spark, data_dir)).select(
        "doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256")
    )
