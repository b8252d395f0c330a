"""Suffix automata over word numbers."""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np


def suffix_automaton(words: Iterable[int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(links, lengths, ends): the automaton's states and the state in which each prefix of ``words`` ends.

    A state stands for sequences that occur at the same places; ``lengths``
    gives the longest of them. Its link leads to the state of their longest
    ending that also occurs elsewhere. State 0 is the empty sequence; its link is -1.
    """
    links, lengths, ways, ends = [-1], [0], [{}], []
    last = 0
    for word in words:
        new = len(links)
        lengths.append(lengths[last] + 1)
        links.append(0)
        ways.append({})
        ends.append(new)
        p, last = last, new
        while p >= 0 and word not in ways[p]:
            ways[p][word] = new
            p = links[p]
        if p < 0:
            continue
        q = ways[p][word]
        if lengths[p] + 1 < lengths[q]:  # only the shorter sequences of q end here: they get a state of their own
            short = len(links)
            lengths.append(lengths[p] + 1)
            links.append(links[q])
            ways.append(ways[q].copy())
            links[q] = short
            while p >= 0 and ways[p].get(word) == q:
                ways[p][word] = short
                p = links[p]
            q = short
        links[new] = q
    return np.array(links), np.array(lengths), np.array(ends, np.int64)
