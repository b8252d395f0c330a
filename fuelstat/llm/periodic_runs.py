"""Find stretches of text that repeat themselves, and reduce them to one round.

A run is a stretch in which every word equals the one a period before. Runs
consist of squares: a sequence of words twice in a row. Reading a text word by
word, the tree of a suffix automaton's links shows where each ending of the text
so far occurred last. A square ends at the present word where an ending's last
occurrence is just as many words back as it is long. Each word gives all endings
on its path to the root a new last occurrence. As in a link-cut tree, a path is
walked by stretches of equal last occurrence, not by its states, so even a text
of one word repeated takes little time.

Ordinary prose has no such runs, and a quick test of every text leaves it out:
within a run, each group of three words has occurred at most a period before.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fuelstat.llm.automaton import suffix_automaton

#: A run has this many words and this many periods at least.
MIN_WORDS, MIN_PERIODS = 6, 4
RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
_MIX = np.random.default_rng(3).integers(1, 1 << 62, 3, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def possible_stretches(words: np.ndarray) -> Iterator[tuple[int, int]]:
    """(first, end) of stretches such that each run's words after its first period lie in exactly one of them.

    A run has three more periods there. So a word group whose last occurrence
    is farther back than a third of the stretch ends it, and its parts are tested again.
    """
    n = len(words) - 2
    if n < MIN_WORDS - 3:
        return
    groups = sum(words[k : k + n].astype(np.uint64) * _MIX[k] for k in range(3))
    order = np.argsort(groups, kind="stable")
    again = groups[order[1:]] == groups[order[:-1]]
    back = np.full(n, n + 1)
    back[order[1:][again]] = (order[1:] - order[:-1])[again]
    stretches = [(0, n)]
    while stretches:
        first, end = stretches.pop()
        far = np.flatnonzero(back[first:end] > (end - first + 2) // 3) + first
        if not len(far):
            yield first, end + 2
            continue
        starts, ends = np.append(first, far + 1), np.append(far, end)
        long = ends - starts >= MIN_WORDS - 3
        stretches += zip(starts[long].tolist(), ends[long].tolist())


def squares(words: list[int]) -> Iterator[tuple[int, int]]:
    """(last word, period) of every square whose half is not itself a repetition, by last word."""
    links, lengths, ends = suffix_automaton(words)
    order = np.argsort(lengths, kind="stable")[1:].tolist()
    links, lengths = links.tolist(), lengths.tolist()
    weights = [1] * len(links)
    for state in reversed(order):
        weights[links[state]] += weights[state]
    heavy = [0] * len(links)
    for state in order:
        if weights[state] > weights[heavy[links[state]]] or not heavy[links[state]]:
            heavy[links[state]] = state
    tops = list(range(len(links)))  # where the heavy path of each state begins
    for state in order:
        if links[state] and heavy[links[state]] == state:
            tops[state] = tops[links[state]]
    # per heavy path, from its far end to its top: (length up to which, last word of the last occurrence)
    seen: dict[int, list[tuple[int, int]]] = {}
    for at, state in enumerate(ends.tolist()):
        while state:
            top, length = tops[state], lengths[state]
            path = seen.setdefault(top, [])
            state = links[top]
            shorter = lengths[state]
            while path and shorter < length:
                longest, last = path[-1]
                if shorter < at - last <= min(longest, length):
                    yield at, at - last
                if longest > length:
                    break
                shorter = longest
                path.pop()
            path.append((length, at))


def find_runs(words: np.ndarray) -> list[tuple[int, int, int]]:
    """(start, length, period) of all runs in a text of word numbers, by start, then period."""
    runs = []
    for first, end in possible_stretches(words):
        base = max(0, first - (end - first) // 3)
        going: dict[int, tuple[int, int]] = {}  # period: first and last word
        closed = []
        for at, period in squares(words[base:end].tolist()):
            start, last = going.get(period, (0, -2))
            if last != at - 1:
                closed.append((start, last, period))
                start = at - 2 * period + 1
            going[period] = start, at
        closed += [(start, last, period) for period, (start, last) in going.items()]
        runs += [
            (base + start, last - start + 1, period)
            for start, last, period in closed
            if last - start + 1 >= max(MIN_WORDS, MIN_PERIODS * period) and base + start + period >= first
        ]
    return sorted(runs, key=lambda run: (run[0], run[2]))


def collapse_runs(docs: DataFrame) -> DataFrame:
    """(doc_id, runs, strongest, collapsed) for every row of ``docs``, in words between ASCII white space.

    ``runs`` holds (start, length, period) by start, then period; ``strongest``
    is the one with most periods, of equal ones the first and shortest, or
    null. ``collapsed`` is the text without the words of any run after its
    first period, joined by single spaces. A null text is empty. Rows are
    judged one by one, so ids may be null or repeated.
    """

    def collapsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, texts = [], []
            for text in batch.column(1):
                words = (text.as_py() or b"").split()
                numbers = dict.fromkeys(words)
                numbers = dict(zip(numbers, range(len(numbers))))
                runs = find_runs(np.fromiter(map(numbers.__getitem__, words), np.int64, len(words)))
                if runs:
                    dropped = np.zeros(len(words), bool)
                    for start, length, period in runs:
                        dropped[start + period : start + length] = True
                    words = [words[k] for k in np.flatnonzero(~dropped)]
                found.append([dict(zip(("start", "length", "period"), run)) for run in runs])
                texts.append(b" ".join(words).decode())
            strength = lambda run: (Fraction(run["length"], run["period"]), -run["start"], -run["period"])
            strongest = [max(runs, key=strength, default=None) for runs in found]
            yield pa.record_batch(
                [batch.column(0), pa.array(found, pa.list_(RUN)), pa.array(strongest, RUN), pa.array(texts, pa.string())],
                ["doc_id", "runs", "strongest", "collapsed"],
            )

    run = "struct<start long, length long, period long>"
    return docs.select("doc_id", F.col("text").cast("binary")).mapInArrow(
        collapsed, f"doc_id long, runs array<{run}>, strongest {run}, collapsed string"
    )


def run_report(docs: DataFrame) -> DataFrame:
    """How often every document repeats itself, its strongest run, and checksums of all runs and of what remains."""
    line = lambda run: F.concat_ws(",", run["start"], run["length"], run["period"])
    lines = F.array_join(F.transform("runs", lambda run: F.concat(line(run), F.lit("\n"))), "")
    return collapse_runs(docs).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "strongest.start",
        "strongest.length",
        "strongest.period",
        F.expr("1000 * strongest.length div strongest.period").alias("exponent_milli"),
        F.sha2(lines.cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"),
    )
