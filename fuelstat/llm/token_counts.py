"""Keep token counts of documents up to date while their texts are edited.

A text is cut into leaves of some hundred characters, at spaces where no token
can span the cut. A segment tree over the leaves holds the sums of characters
and of tokens. An edit finds its leaves through the sums of characters, encodes
them again, together with a neighbour wherever the edit has touched a cut, and
updates the sums above them. The rest of the text is not encoded again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fuelstat.llm.encoding import Encoder, count_tokens, encoder
from fuelstat.session import cut_lineage

#: Characters per leaf at least, but for the last leaf.
LEAF_CHARS = 256
CHUNK = 500
LEAVES = "doc_id long, text_key long, leaf_chars array<int>, leaf_tokens array<int>"
EDITED = "doc_id long, text string, n_tokens_before long, n_tokens long, n_encoded_chars long, leaf_chars array<int>, leaf_tokens array<int>"


def cut_leaves(text: str) -> list[str]:
    """The text in pieces; each but the first begins with a space that follows a non-space."""
    leaves, start = [], 0
    while start < len(text):
        end = text.find(" ", start + LEAF_CHARS)
        while end > 0 and text[end - 1].isspace():
            end = text.find(" ", end + 1)
        end = end if end > 0 else len(text)
        leaves.append(text[start:end])
        start = end
    return leaves


class CountTree:
    """A segment tree over a text's leaves: node k holds the sums of nodes 2k and 2k + 1."""

    def __init__(self, leaves: list[str], tokens: list[int]):
        self.leaves = leaves or [""]
        self.size = 1 << (len(self.leaves) - 1).bit_length()
        self.sums = np.zeros((2 * self.size, 2), np.int64)
        self.sums[self.size : self.size + len(self.leaves), 0] = [len(leaf) for leaf in self.leaves]
        self.sums[self.size : self.size + len(tokens), 1] = tokens
        level = self.size
        while level > 1:
            self.sums[level // 2 : level] = self.sums[level : 2 * level].reshape(-1, 2, 2).sum(axis=1)
            level //= 2
        self.encoded_chars = 0

    @property
    def n_tokens(self) -> int:
        return int(self.sums[1, 1])

    def find(self, position: int) -> tuple[int, int]:
        """The leaf that holds a character, and the character's place in it."""
        k = 1
        while k < self.size:
            k *= 2
            if position >= self.sums[k, 0] and self.sums[k + 1, 0]:
                position -= int(self.sums[k, 0])
                k += 1
        return k - self.size, position

    def edit(self, start: int, end: int, text: str, encode: Encoder) -> None:
        """Replace the characters from ``start`` to before ``end``; positions beyond the text mean its end."""
        length = int(self.sums[1, 0])
        start = min(max(start, 0), length)
        end = min(max(end, start), length)
        first, offset = self.find(start)
        last, rest = self.find(max(end - 1, start))
        rest += end > start
        region = "".join(self.leaves[first : last + 1])
        tail = len(self.leaves[last]) - rest
        region = region[:offset] + text + region[len(region) - tail :]
        while first > 0 and not region.startswith(" "):
            first -= 1
            region = self.leaves[first] + region
        while last + 1 < len(self.leaves) and (not region or region[-1].isspace()):
            last += 1
            region += self.leaves[last]
        self.encoded_chars += len(region)
        for k in range(first, last + 1):
            self._set(k, region if k == first else "", count_tokens(encode, [region])[0] if k == first else 0)

    def _set(self, leaf: int, text: str, tokens: int) -> None:
        self.leaves[leaf] = text
        k = self.size + leaf
        change = np.array([len(text), tokens]) - self.sums[k]
        while k:
            self.sums[k] += change
            k //= 2


def count_leaves(docs: DataFrame, tokenizer: str) -> DataFrame:
    """(doc_id, text_key, leaf_chars, leaf_tokens) for whole texts: the stored state from which trees are built again.

    ``text_key`` is a hash of the text, which tells rows of one doc_id apart. A
    null text counts as empty, without leaves.
    """

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer)
        for batch in batches:
            for start in range(0, len(batch), CHUNK):
                part = batch.slice(start, CHUNK)
                leaves = [cut_leaves(t or "") for t in part.column(1).to_pylist()]
                flat = [leaf for own in leaves for leaf in own]
                ends = np.cumsum([0, *map(len, leaves)]).astype(np.int32)
                chars = np.array([len(leaf) for leaf in flat], np.int32)
                tokens = np.array(count_tokens(encode, flat), np.int32)
                lists = [pa.ListArray.from_arrays(ends, values) for values in (chars, tokens)]
                yield pa.record_batch([part.column(0), part.column(2), *lists], ["doc_id", "text_key", "leaf_chars", "leaf_tokens"])

    return docs.select("doc_id", "text", F.xxhash64("text").alias("text_key")).mapInArrow(counted, LEAVES)


def apply_edits(docs: DataFrame, leaves: DataFrame, tokenizer: str) -> DataFrame:
    """Edit texts and their counts; returns the new text, counts and leaves of every document.

    ``docs`` has doc_id, text and ``edits``, an array of (start, end, text) in
    characters of the text as it stands before any of them. Edits are applied
    from the last to the first; they should not overlap. Null or no edits, or
    edits without a place, leave a text as it is. ``leaves`` is the state from ``count_leaves`` or an earlier call.
    Rows find their leaves by doc_id, which may be null or repeated, and text.
    """

    def edited(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer)
        for batch in batches:
            for at in range(0, len(batch), CHUNK):
                out = []
                for row in batch.slice(at, CHUNK).to_pylist():
                    text, ends = row["text"] or "", np.cumsum([0, *row["leaf_chars"]])
                    tree = CountTree([text[a:b] for a, b in zip(ends, ends[1:])], row["leaf_tokens"])
                    before = tree.n_tokens
                    edits = [e for e in row["edits"] or [] if None not in (e["start"], e["end"])]
                    for e in sorted(edits, key=lambda e: (e["start"], e["end"]), reverse=True):
                        tree.edit(e["start"], e["end"], e["text"] or "", encode)
                    counts = tree.sums[tree.size : tree.size + len(tree.leaves)]
                    kept = counts[:, 0] > 0
                    out.append(
                        (row["doc_id"], "".join(tree.leaves), before, tree.n_tokens, tree.encoded_chars, *counts[kept].T)
                    )
                types = [pa.int64(), pa.string(), *[pa.int64()] * 3, *[pa.list_(pa.int32())] * 2]
                names = ["doc_id", "text", "n_tokens_before", "n_tokens", "n_encoded_chars", "leaf_chars", "leaf_tokens"]
                yield pa.record_batch([pa.array(list(c), t) for c, t in zip(zip(*out), types)], names)

    state = leaves.select(F.col("doc_id").alias("_id"), "text_key", "leaf_chars", "leaf_tokens").dropDuplicates(["_id", "text_key"])
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.xxhash64("text") == F.col("text_key"))
    joined = docs.select("doc_id", "text", "edits").join(state, same).drop("_id", "text_key")
    return joined.mapInArrow(edited, EDITED).withColumn("text_key", F.xxhash64("text"))


def recount(docs: DataFrame, tokenizer: str) -> DataFrame:
    """(doc_id, n_tokens_before, n_tokens, n_encoded_chars) of ``docs`` before and after its ``edits``."""
    leaves = cut_lineage(count_leaves(docs, tokenizer))
    return apply_edits(docs, leaves, tokenizer).select("doc_id", "n_tokens_before", "n_tokens", "n_encoded_chars")
