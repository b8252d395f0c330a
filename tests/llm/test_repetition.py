"""Repeated windows, periodic runs and the filter audit against brute-force versions, on small rows made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re
from itertools import permutations

import numpy as np
import pytest

from fuelstat.llm import filter_audit, periodic_runs, repeated_windows

SCHEMA = "doc_id long, text string, lang string, start string, words long, n long"
WORDS = "The river runs over old stones while a small bird sings ITS long song near grey walls & trees".split()


def _words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


@pytest.fixture(scope="module")
def rows() -> list[tuple[int | None, str | None, str | None]]:
    """Shared passages, copies, periodic and very long texts, blanks, and null and repeated ids."""
    pick = random.Random(4)
    prose = lambda n: " ".join(pick.choices(WORDS, k=n))
    notice = prose(40)
    texts = [f"{prose(pick.randint(5, 60))} {notice}  {prose(pick.randint(5, 60))}" for _ in range(12)]
    texts += [prose(200) for _ in range(5)] + [prose(20_000), "same " * 36, "one two " * 30, "à b\n" * 9, notice[: len(notice) // 2]]
    texts += [texts[3], texts[3], texts[13][:400], f"{prose(34)} {texts[14]}", prose(35), None, "", " \n\t", "x", None]
    out = [(k, text, [None, "en", "de", ""][k % 4]) for k, text in enumerate(texts)]
    return out + [(None, texts[5], "en"), (None, "a text of its own", None), (7, texts[7], "de"), (7, texts[7], "de"), (7, prose(50), "de")]


@pytest.fixture(scope="module")
def docs(spark, rows):
    """With columns whose names the operators use themselves."""
    return spark.createDataFrame([(*row, "x", -1, -2) for row in rows], SCHEMA).repartition(3)


def _kept_without_repeats(texts: list[str | None]) -> list[tuple[int, int, str]]:
    seen: dict[tuple[str, ...], int] = {}
    windows = [[tuple(w[k : k + 35]) for k in range(len(w) - 34)] for w in map(_words, texts)]
    for own in windows:
        for window in own:
            seen[window] = seen.get(window, 0) + 1
    out = []
    for text, own in zip(texts, windows):
        words = _words(text)
        gone = {j for k, window in enumerate(own) if seen[window] > 1 for j in range(k, k + 35)}
        out.append((len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone)))
    return out


@pytest.mark.parametrize("shard_pieces", [repeated_windows.SHARD_PIECES, 3])
def test_repeated_windows_match_brute_force(docs, rows, shard_pieces, monkeypatch):
    # with shards of three pieces, common passages are settled window by window
    monkeypatch.setattr(repeated_windows.repeated_stretches, "__defaults__", (shard_pieces,))
    got = [(r.doc_id, r.n_words, r.n_removed, r.kept) for r in repeated_windows.remove_repeated_windows(docs).collect()]
    want = [(row[0], *kept) for row, kept in zip(rows, _kept_without_repeats([text for _, text, _ in rows]))]
    assert sorted(got, key=str) == sorted(want, key=str)


def _all_runs(words: list[int]) -> list[tuple[int, int, int]]:
    runs = []
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            run = words[start : end + period]
            smaller = any(run[p:] == run[:-p] for p in range(1, period))
            if end > start and len(run) >= max(6, 4 * period) and not smaller:
                runs.append((start, len(run), period))
            start = end + 1
    return sorted(runs, key=lambda run: (run[0], run[2]))


def test_runs_match_brute_force():
    pick = random.Random(1)
    for _ in range(2000):
        draw = lambda most: pick.choices(range(pick.randint(1, 4)), k=pick.randint(0, most))
        words = draw(60) + (draw(8) * 12)[: pick.randint(0, 60)] + draw(20)
        assert periodic_runs.find_runs(np.array(words, np.int64)) == _all_runs(words)


def test_a_long_text_of_one_word_takes_no_time():
    assert periodic_runs.find_runs(np.zeros(200_000, np.int64)) == [(0, 200_000, 1)]


def test_run_report_matches_brute_force(docs, rows):
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    want = []
    for doc_id, text, _ in rows:
        if len(text or "") > 10_000:
            continue
        words = _words(text)
        runs = _all_runs(words)
        gone = {j for start, length, period in runs for j in range(start + period, start + length)}
        best = max(runs, key=lambda r: (r[1] / r[2], -r[0], -r[2]), default=None)
        place = (*best, 1000 * best[1] // best[2]) if best else (None,) * 4
        lines = "".join(f"{start},{length},{period}\n" for start, length, period in runs)
        want.append((doc_id, len(runs), *place, digest(lines), digest(" ".join(w for k, w in enumerate(words) if k not in gone))))
    got = [tuple(r) for r in periodic_runs.run_report(docs.where("text is null or length(text) <= 10000")).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)


def test_matrix_holds_every_word_count(docs, rows):
    matrix, vocabulary = filter_audit.document_term_matrix(docs)
    names = {r.column: r.word for r in vocabulary.collect()}
    assert sorted(names) == list(range(len(names)))
    got = []
    for shard in matrix.collect():
        unpack = lambda packed, kind: np.frombuffer(filter_audit.decompress(bytes(packed)), kind).tolist()
        ends, columns, times = unpack(shard.row_ends, "<i4"), unpack(shard.columns, "<i8"), unpack(shard.times, "<i4")
        for document, a, b in zip(shard.documents, [0, *ends], ends):
            got.append((document.doc_id, sorted((names[c], n) for c, n in zip(columns[a:b], times[a:b]))))
    want = [(doc_id, sorted((w, _words(text).count(w)) for w in set(_words(text)))) for doc_id, text, _ in rows]
    assert sorted(got, key=str) == sorted(want, key=str)


def test_filter_audit_matches_brute_force(spark, docs, rows, tmp_path):
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(k, k % 2, int(k % 3 == 0)) for k in range(0, 30, 2)] + [(3, None, 1)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    marks, judged = {k: (q, t) for k, q, t in labels}, []
    for doc_id, text, lang in rows:
        text, words = text or "", _words(text)
        same = [other for other, t, _ in rows if (t or "") == text and other is not None]
        fails = {
            "A": len(words) < 100,
            "B": 100 * len(set(words)) < 80 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
            "D": bool(re.search("[#$%&*|]", text)),
            "E": bool(same) and (doc_id is None or min(same) < doc_id),
        }
        judged.append((lang or "", {f for f, failed in fails.items() if failed}, *marks.get(doc_id, (0, 0))))
    want, total = {}, {}
    for part in {row[0] for row in judged}:
        for order in map("".join, permutations("ABCDE")):
            left = [row for row in judged if row[0] == part]
            for step, f in enumerate(order, 1):
                hit = [row for row in left if f in row[1]]
                left = [row for row in left if f not in row[1]]
                own = [row for row in judged if row[0] == part and f in row[1]]
                counts = [len(left), len(hit), len(own) - len(hit), sum(row[1] == {f} for row in own)]
                want[part, order, step] = (*counts, sum(row[2] == 1 for row in hit), sum(row[3] == 1 for row in hit))
                total[part, f] = total.get((part, f), 0) + len(hit)
    want = {key: (*row, total[key[0], key[1][key[2] - 1]]) for key, row in want.items()}
    assert {tuple(r)[:3]: tuple(r)[3:] for r in filter_audit.filter_report(spark, str(tmp_path)).collect()} == want


def test_empty_tables(docs):
    none = docs.limit(0)
    assert repeated_windows.remove_repeated_windows(none).count() == 0
    assert periodic_runs.run_report(none).count() == 0
    assert filter_audit.failed_filters(none).count() == 0
