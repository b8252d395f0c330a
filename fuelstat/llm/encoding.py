"""Byte-level BPE encoding that reuses the ids of pieces it has met before.

Such tokenizers never merge across the start of a space that follows a
non-space, so a text can be cut there and its pieces encoded one by one.
Most pieces of a corpus are frequent words, which are then encoded once. New
pieces are joined and encoded together: as no piece holds a space, each token
that begins with one begins a piece. Added tokens, such as an end mark written
out in a text, become their ids.
"""

from __future__ import annotations

import os
from collections import ChainMap
from functools import lru_cache

import numpy as np
from tokenizers import Tokenizer

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
#: Pieces whose ids are remembered per process; later ones are encoded each time they occur in a batch.
REMEMBERED_PIECES = 1_000_000
#: New pieces encoded in one text.
JOINED_PIECES = 1000


def tokenizer_json(path: str | None = None) -> str:
    """The text of a tokenizer file, by default that of ``DEFAULT_TOKENIZER`` in the folder TOKENIZER_DIR.

    Tasks get the text itself, a few megabytes at most, as the file need not lie on every machine.
    """
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER), encoding="utf-8") as file:
        return file.read()


class Encoder:
    def __init__(self, tokenizer: str):
        self.tokenizer = Tokenizer.from_str(tokenizer)
        #: Little-endian unsigned integers of two bytes if all ids fit.
        self.dtype = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        vocabulary = self.tokenizer.get_vocab()
        #: Whether each token begins with a space, which such vocabularies write as Ġ.
        self.after_space = np.zeros(max(vocabulary.values()) + 1, bool)
        self.after_space[[number for token, number in vocabulary.items() if token[0] == "Ġ"]] = True
        self.known: dict[str, bytes | None] = {}
        self.marks = dict(zip(",.", self._encode([",", "."])))

    def _encode(self, texts: list[str]) -> list[bytes]:
        encoded = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(e.ids, self.dtype).tobytes() for e in encoded]

    def _encode_pieces(self, pieces: list[str]) -> list[bytes]:
        """The ids of each piece with a space before it; none may hold or border on another."""
        found = []
        joined = [pieces[k : k + JOINED_PIECES] for k in range(0, len(pieces), JOINED_PIECES)]
        for own, ids in zip(joined, self._encode([f" {' '.join(own)}" for own in joined])):
            size = self.dtype.itemsize
            starts = (np.flatnonzero(self.after_space[np.frombuffer(ids, self.dtype)]) * size).tolist()
            if len(starts) != len(own):
                raise ValueError("the tokenizer merges across spaces")
            found += [ids[a:b] for a, b in zip(starts, [*starts[1:], len(ids)])]
        return found

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as the bytes of an array of ``dtype``."""
        split = [text.split(" ") for text in texts]
        known = self.known
        fresh = list({p for pieces in split for p in pieces[1:]}.difference(known))
        # a piece that ends in white space may merge with the space after it
        safe = [p for p in fresh if p and not p[-1].isspace()]
        # a comma or full stop after a letter is a token of its own
        stems = {p: p[:-1] for p in safe if p[-1] in ",." and p[-2:-1].isalpha()}
        whole = list({stems.get(p, p) for p in safe}.difference(known))
        found = dict.fromkeys(fresh) | dict(zip(whole, self._encode_pieces(whole)))
        for p, stem in stems.items():
            found[p] = (found[stem] if stem in found else known[stem]) + self.marks[p[-1]]
        if len(known) < REMEMBERED_PIECES:
            known.update(found)
        else:
            known = ChainMap(found, known)
        heads = self._encode([pieces[0] for pieces in split])
        ids, whole = [], []
        for k, pieces in enumerate(split):
            parts = [heads[k], *map(known.__getitem__, pieces[1:])]
            if None in parts or len(pieces) > 1 and pieces[0][-1:].isspace():
                whole.append(k)
            ids.append(parts)
        again = dict(zip(whole, self._encode([texts[k] for k in whole])))
        return [again[k] if k in again else b"".join(parts) for k, parts in enumerate(ids)]


@lru_cache(2)
def encoder(tokenizer: str) -> Encoder:
    """The process's encoder for a tokenizer's JSON text."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return Encoder(tokenizer)


def count_tokens(encode: Encoder, texts: list[str]) -> list[int]:
    return [len(ids) // encode.dtype.itemsize for ids in encode.encode(texts)]
