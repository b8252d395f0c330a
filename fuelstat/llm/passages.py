"""Remove passages that an earlier document already has, byte for byte.

Every stretch of ``MIN_BYTES`` bytes is judged: it goes if it also starts in a
document with a smaller id. The stretches of a text are dealt out by their
anchor, the smallest hash among the short strings inside them. Equal stretches
so meet in one place wherever they occur, and neighbours mostly stay together in
one piece of text.

Little of a corpus repeats, so pieces travel only where they have to. Of texts
that are equal as a whole, the first stands for all. Packed hashes then tell
which anchors occur in two documents, and only the pieces of those are compared.

Within a place, the suffixes of all pieces are sorted, and the common prefixes
of neighbouring suffixes are derived from the Burrows-Wheeler transform: strings
are extended to the left breadth-first, one byte per turn, and the end of each
new string's interval settles one common prefix. Short prefixes are known from the
sorting, so the strings begin with the length that it has compared by its last
turn. It stops at ``MIN_BYTES``: what is not settled by then is long enough, and
marks equal stretches.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest
from zstandard import compress, decompress

from fuelstat.llm import tables

MIN_BYTES = 50
#: Bytes of the short strings whose hashes deal the stretches out.
ANCHOR_BYTES = 20
#: Anchors are dealt to one place for so many bytes of text. Small places are sorted faster and take less memory.
PLACE_BYTES = 1 << 20
#: Documents cut at a time.
CHUNK = 500
#: Stands for a null doc_id, which so comes after all others.
NO_ID = (1 << 63) - 1

_MIX = [np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9)]


def cut_pieces(text: bytes, n_places: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(anchors, starts, ends) of a text's pieces: every stretch of ``MIN_BYTES`` lies in exactly one.

    The upper 32 bits of an anchor are its place, below ``n_places``.
    """
    if len(text) < MIN_BYTES:
        return np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.int64)
    eights = np.ndarray(len(text) - 7, "<u8", text, strides=1).copy()  # the eight bytes from each place on
    n, last = len(text) - ANCHOR_BYTES + 1, ANCHOR_BYTES - 8
    hashes = eights[:n] * _MIX[0]
    hashes += eights[8 : 8 + n] * _MIX[1]
    hashes += eights[last : last + n] * _MIX[2]
    hashes ^= hashes >> np.uint64(29)
    hashes *= _MIX[0]
    least, width = hashes, 1
    while width < MIN_BYTES - ANCHOR_BYTES + 1:  # the smallest of 1, 2, 4, ... neighbours
        step = min(width, MIN_BYTES - ANCHOR_BYTES + 1 - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    bounds = np.concatenate(([0], np.flatnonzero(least[1:] != least[:-1]) + 1, [len(least)]))
    starts, ends = bounds[:-1], bounds[1:] - 1 + MIN_BYTES
    mixed = (least[starts] ^ (least[starts] >> np.uint64(32))) * _MIX[1]
    low, place = mixed >> np.uint64(32), (mixed ^ (mixed >> np.uint64(31))) % np.uint64(n_places)
    return (place << np.uint64(32) | low).view(np.int64), starts, ends


def equal_stretches(pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Where each stretch of ``MIN_BYTES`` starts in the joined pieces (a zero byte after each), and its class."""
    text = np.frombuffer(b"\0".join(pieces) + b"\0", np.uint8)
    lengths = np.array(list(map(len, pieces)))
    bases = np.cumsum(lengths + 1) - lengths - 1
    ends = np.zeros(len(text), bool)
    ends[bases + lengths] = True
    symbols = np.append(np.where(ends, 0, text.astype(np.int64) + 1), np.zeros(3 * MIN_BYTES, np.int64))
    left = np.repeat(bases + lengths, lengths + 1) - np.arange(len(text))  # bytes up to the end of the piece

    key = sum(symbols[k : k + len(text)] * 257 ** (6 - k) for k in range(7))
    suffixes, width = np.argsort(key), 7
    begins = np.append(True, np.diff(key[suffixes]) != 0)  # where suffixes with other first bytes begin
    times = 3 if len(text) ** 3 < 1 << 63 else 2  # as many ranks as fit into one number
    rank = np.zeros(len(symbols), np.int64)
    while width < MIN_BYTES:  # suffixes sorted by their first 7, 21, 63 bytes, or 7, 14, ...
        known, settled = width, np.append(begins, True)
        rank[suffixes] = np.flatnonzero(begins)[np.cumsum(begins) - 1]
        open_places = np.flatnonzero(~(begins & settled[1:]) & (left[suffixes] >= width))  # neither unique nor ended
        own = suffixes[open_places]
        key = sum(rank[own + k * width] * len(text) ** (times - 1 - k) for k in range(times))
        order = np.argsort(key)
        suffixes[open_places] = own[order]
        begins[open_places] = np.append(True, np.diff(key[order]) != 0)[: len(own)]
        width *= times
    place = np.empty(len(text), np.int32)
    place[suffixes] = np.arange(len(text))
    transform, back = symbols[suffixes - 1].astype(np.uint16), place[suffixes - 1]

    # the last but one sorting has settled all prefixes shorter than its width, so the strings begin with that length
    rows = np.flatnonzero(left[suffixes] >= known).astype(np.int32)
    interval = rank[suffixes[rows]]
    for _ in range(known, MIN_BYTES):
        inside = transform[rows] > 0  # no string spans two pieces
        rows, interval = rows[inside], interval[inside]
        if not len(rows):
            break
        order = np.argsort(transform[rows], kind="stable")  # intervals stay together and in order
        rows, interval = rows[order], interval[order]
        reached, label = back[rows], interval * 258 + transform[rows]
        first = np.append(True, label[1:] != label[:-1])
        name = np.cumsum(first) - 1
        ends = np.maximum.reduceat(reached, np.flatnonzero(first)) + 1
        fresh = ~settled[ends]
        settled[ends] = True
        chosen = fresh[name]
        rows, interval = reached[chosen], name[chosen]

    classes = np.cumsum(settled[:-1])[place]
    n = lengths - MIN_BYTES + 1
    starts = np.repeat(bases - np.cumsum(n) + n, n) + np.arange(n.sum())
    return starts, classes[starts]


def shared_anchors(texts: DataFrame, n_places: int) -> DataFrame:
    """(doc_id, anchors): those anchors of each document that another one has too, and by chance a few more.

    ``texts`` has doc_id and text, as bytes. A task sends an anchor to its
    place once per batch, however many documents of the batch have it: these
    know already that it is shared, and their answers are spread over all places.
    """

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.unique(cut_pieces(t.as_py() or b"", n_places)[0]) for t in batch.column(1)]
            doc_ids = np.repeat(batch.column(0).to_numpy(), list(map(len, found)))
            anchors = np.concatenate(found or [np.empty(0, np.int64)])
            if not len(anchors):
                continue
            order = np.argsort(anchors, kind="stable")
            anchors, doc_ids = anchors[order], doc_ids[order]
            first = np.append(True, anchors[1:] != anchors[:-1])
            for known, chosen in ((False, first), (True, ~first | np.append(~first[1:], False))):
                own, places = anchors[chosen], anchors[chosen] >> 32
                starts = np.flatnonzero(np.append(True, places[1:] != places[:-1])) if len(own) else np.empty(0, int)
                ends = np.append(starts, len(own)).astype(np.int32)
                place = places[starts]
                lists = [pa.ListArray.from_arrays(ends, v) for v in (own.astype(np.int32), doc_ids[chosen])]
                target = (place + int(doc_ids[0])) % n_places if known else place
                yield pa.record_batch(
                    [pa.array(target), pa.array(place), pa.array([known] * len(place), pa.bool_()), *lists],
                    ["target", "place", "known", "marks", "doc_ids"],
                )

    def answer(table: pa.Table) -> pa.Table:
        n = pc.list_value_length(table["marks"]).to_numpy()
        marks, doc_ids = (pc.list_flatten(table[c]).to_numpy() for c in ("marks", "doc_ids"))
        anchors = np.repeat(table["place"].to_numpy(), n) << 32 | marks.astype(np.int64) & 0xFFFFFFFF
        shared = np.repeat(table["known"].to_numpy(), n)
        _, name, times = np.unique(anchors[~shared], return_inverse=True, return_counts=True)
        shared[~shared] = times[name] > 1
        return pa.table({"doc_id": doc_ids[shared], "anchor": anchors[shared]})

    return (
        texts.select("doc_id", "text")
        .mapInArrow(deal, "target long, place long, known boolean, marks array<int>, doc_ids array<long>")
        .groupBy("target")
        .applyInArrow(answer, "doc_id long, anchor long")
        .groupBy("doc_id")
        .agg(F.collect_list("anchor").alias("anchors"))
    )


def _first_documents(table: pa.Table) -> pa.Table:
    """(piece_key, runs): for the stretches of each piece the smallest id of a document that has them, run by run."""
    smallest: dict[bytes, int] = {}
    for row in table.to_pylist():
        joined, end = decompress(row["pieces"]), 0
        for length, first in zip(row["lengths"], row["firsts"]):
            piece, end = joined[end : end + length], end + length
            smallest[piece] = min(first, smallest.get(piece, first))
    pieces = list(smallest)
    _, classes = equal_stretches(pieces)
    n = np.array(list(map(len, pieces))) - MIN_BYTES + 1
    owner = np.repeat(np.arange(len(pieces)), n)
    firsts = np.full(classes.max() + 1, np.iinfo(np.int64).max)
    np.minimum.at(firsts, classes, np.array(list(smallest.values()))[owner])
    firsts = firsts[classes]
    starts = np.flatnonzero(np.append(True, (firsts[1:] != firsts[:-1]) | (owner[1:] != owner[:-1])))
    offset = np.arange(len(owner)) - (np.cumsum(n) - n)[owner]
    last = offset[np.append(starts[1:], len(owner)) - 1]
    runs = pa.StructArray.from_arrays(
        [pa.array(offset[starts], pa.int32()), pa.array(last + MIN_BYTES, pa.int32()), pa.array(firsts[starts])],
        ["start", "end", "first"],
    )
    ends = np.searchsorted(owner[starts], np.arange(len(pieces) + 1)).astype(np.int32)
    keys = pa.array(map(xxh3_128_digest, pieces), pa.binary())
    return pa.table({"piece_key": keys, "runs": pa.ListArray.from_arrays(ends, runs)})


def repeated_spans(texts: DataFrame, n_places: int) -> DataFrame:
    """(doc_id, spans): the bytes, from start to before end, that also stand in a document with a smaller id.

    ``texts`` has doc_id, text, as bytes, and turn, which numbers the texts of
    one id. The turn stands in the upper 32 bits of start and end. Spans may overlap.
    """

    def pieces(batch: pa.RecordBatch) -> Iterator[tuple[int, int, int, bytes]]:
        ids, turns = (batch.column(k).to_pylist() for k in (0, 3))
        for doc_id, text, shared, turn in zip(ids, batch.column(1), batch.column(2), turns):
            if not text.is_valid:
                continue
            if shared.is_valid:
                text = text.as_py()
                anchors, starts, ends = cut_pieces(text, n_places)
                own = np.sort(shared.values.to_numpy())
                chosen = own[np.searchsorted(own[:-1], anchors)] == anchors
                for anchor, start, end in zip(*(x[chosen].tolist() for x in (anchors, starts, ends))):
                    yield doc_id, anchor, turn << 32 | start, text[start:end]

    def distinct(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            firsts: dict[tuple[int, bytes], int] = {}
            for doc_id, anchor, _, piece in pieces(batch):
                firsts[anchor, piece] = min(doc_id, firsts.get((anchor, piece), doc_id))
            rows = []
            for place, own in groupby(sorted(firsts), key=lambda key: key[0] >> 32):
                own = list(own)  # by anchor, so that neighbours overlap and take little room
                texts = [piece for _, piece in own]
                rows.append((place, compress(b"".join(texts)), list(map(len, texts)), [firsts[key] for key in own]))
            kinds = [pa.int64(), pa.binary(), pa.list_(pa.int32()), pa.list_(pa.int64())]
            columns = [pa.array(c, kind) for c, kind in zip(zip(*rows) if rows else [()] * 4, kinds)]
            yield pa.record_batch(columns, ["place", "pieces", "lengths", "firsts"])

    def located(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), CHUNK):
                rows = [(doc_id, start, xxh3_128_digest(piece)) for doc_id, _, start, piece in pieces(batch.slice(at, CHUNK))]
                columns = zip(zip(*rows) if rows else ((), (), ()), (pa.int64(), pa.int64(), pa.binary()))
                yield pa.record_batch([pa.array(c, kind) for c, kind in columns], ["doc_id", "at", "piece_key"])

    shared = shared_anchors(texts, n_places).withColumnRenamed("doc_id", "_id")
    chosen = texts.join(shared, F.col("doc_id") == F.col("_id"), "left").select("doc_id", "text", "anchors", "turn")
    firsts = (
        chosen.mapInArrow(distinct, "place long, pieces binary, lengths array<int>, firsts array<long>")
        .groupBy("place")
        .applyInArrow(_first_documents, "piece_key binary, runs array<struct<start int, end int, first long>>")
    )
    earlier = F.filter("runs", lambda run: run["first"] < F.col("doc_id"))
    span = lambda run: F.struct((F.col("at") + run["start"]).alias("start"), (F.col("at") + run["end"]).alias("end"))
    return (
        chosen.mapInArrow(located, "doc_id long, at long, piece_key binary")
        .join(firsts, "piece_key")
        .select("doc_id", F.transform(earlier, span).alias("spans"))
        .where(F.size("spans") > 0)
        .groupBy("doc_id")
        .agg(F.flatten(F.collect_list("spans")).alias("spans"))
    )


def remove_repeats(docs: DataFrame) -> DataFrame:
    """(doc_id, kept, n_bytes, n_removed, n_spans) for every document; ``kept`` is what remains, as bytes.

    Texts are judged as they came, not as others leave them, and as UTF-8
    bytes, so a character can lose a part. A null text counts as empty. A null
    id comes after all others. Rows with one id, or none, take nothing from each other.
    """

    def removed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, turn, spans in zip(batch.column(1), batch.column(2).to_pylist(), batch.column(3)):
                text = np.frombuffer(text.as_py() or b"", np.uint8)
                gone = np.full(len(text), turn is None and len(text) >= MIN_BYTES)
                if spans.is_valid and turn is not None:
                    own = [spans.values.field(k).to_numpy() - (turn << 32) for k in (0, 1)]
                    own = [places[(own[0] >= 0) & (own[0] < 1 << 32)] for places in own]
                    starts, ends = (np.bincount(places, minlength=len(text) + 1) for places in own)
                    gone |= np.cumsum(starts - ends)[:-1] > 0
                n_spans = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
                rows.append((text[~gone].tobytes(), len(text), int(gone.sum()), n_spans))
            kinds = [pa.binary(), pa.int64(), pa.int64(), pa.int64()]
            columns = [pa.array(c, kind) for c, kind in zip(zip(*rows) if rows else [()] * 4, kinds)]
            yield pa.record_batch([batch.column(0), *columns], ["doc_id", "kept", "n_bytes", "n_removed", "n_spans"])

    n_bytes = docs.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    texts = docs.select(F.coalesce("doc_id", F.lit(NO_ID)).alias("doc_id"), F.col("text").cast("binary").alias("text"))
    key = F.unhex(F.md5("text"))
    originals = (
        texts.groupBy(key.alias("key"))
        .agg(F.min("doc_id").alias("_first"))
        .groupBy("_first")
        .agg(F.sort_array(F.collect_list("key")).alias("_keys"))
    )
    # only left joins on doc_id follow, so the texts are shuffled once for all of them
    texts = texts.join(originals, F.col("doc_id") == F.col("_first"), "left").select(
        "doc_id", "text", F.nullif(F.array_position("_keys", key), F.lit(0).cast("long")).alias("turn")
    )
    firsts = texts.select("doc_id", F.when(F.col("turn").isNotNull(), F.col("text")).alias("text"), "turn")
    found = repeated_spans(firsts, n_bytes // PLACE_BYTES + 1)
    return (
        texts.join(found.withColumnRenamed("doc_id", "_id"), F.col("doc_id") == F.col("_id"), "left")
        .select("doc_id", "text", "turn", "spans")
        .mapInArrow(removed, "doc_id long, kept binary, n_bytes long, n_removed long, n_spans long")
        .withColumn("doc_id", F.nullif("doc_id", F.lit(NO_ID)))
    )


def repeated_passage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document repeats earlier ones, and a checksum of what remains."""
    return remove_repeats(tables.documents(spark, data_dir)).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")
    )
