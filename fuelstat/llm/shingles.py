"""Sets of word shingles as sorted 64-bit hashes, the same in every process."""

from __future__ import annotations

import numpy as np
from xxhash import xxh3_64_intdigest

#: Upper bound of words per shingle that the multipliers below serve.
MAX_WORDS = 16
_MIX = np.random.default_rng(11).integers(1, 1 << 62, (MAX_WORDS + 1, MAX_WORDS), dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_LOWER = bytes(range(256)).lower()


def shingle_set(text: bytes | None, n_words: int) -> np.ndarray:
    """Ascending distinct hashes of the runs of ``n_words`` words, A-Z taken as a-z.

    Words are separated by ASCII white space. A text with fewer words is one
    shingle; without words, or null, it has none.
    """
    words = (text or b"").translate(_LOWER).split()
    if not words:
        return np.empty(0, np.uint64)
    codes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    width = min(n_words, len(words))
    n = len(words) - width + 1
    return np.unique(sum(codes[k : k + n] * _MIX[width, k] for k in range(width)))
