"""The text operators against brute-force versions, on small rows made up for the tests."""

from __future__ import annotations

import random
import re
from itertools import product
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from fuelstat.llm import (
    boosting,
    decontamination,
    mixing,
    near_duplicates,
    passages,
    perplexity,
    quality,
    secret_scan,
    sharding,
    token_counts,
    token_files,
)
from fuelstat.llm.encoding import tokenizer_json

SCHEMA = "doc_id long, text string, lang string, source string, kept string, size long"
WORDS = "the river runs over old stones while a small bird sings its long song near grey walls".split()


def _texts() -> list[str | None]:
    pick = random.Random(3)
    prose = [" ".join(pick.choices(WORDS, k=pick.randint(30, 90))) for _ in range(24)]
    near = prose[0].split()
    near[5] = "changed"
    long = " ".join(pick.choices(WORDS, k=20_000))
    odd = [None, "", " \n\t ", "one", "ÀÉ über 漢字   x", "  two  spaces \n and, marks.  ", "same same " * 30]
    return [*prose, prose[0], prose[0], " ".join(near), prose[1][:200] + " and more " + prose[2][-150:], long, *odd, *odd]


@pytest.fixture(scope="module")
def docs(spark):
    """Documents with nulls, blanks, copies, one very long text, and columns whose names the operators also use."""
    rows = [
        (k, text, [None, "en", "de"][k % 3], [None, "a", "b", "a", "a"][k % 5], "x", -1) for k, text in enumerate(_texts())
    ]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def labels(spark, docs):
    rows = [(row.doc_id, int(len(row.text or "") > 50)) for row in docs.collect()]
    return spark.createDataFrame(rows, "doc_id long, quality int")


@pytest.fixture(scope="module")
def benchmark(spark):
    texts = _texts()
    items = [(1, texts[3][20:140]), (2, "grey walls"), (3, None), (4, ""), (None, "river runs over")]
    return spark.createDataFrame(items, "item_id long, text string")


def test_contamination_matches_brute_force(docs, benchmark):
    words = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    phrases = {}
    for item in benchmark.collect():
        own = words(item.text)
        for k in range(max(1, len(own) - 12) if own else 0):
            phrases.setdefault(tuple(own[k : k + 13]), set()).add("" if item.item_id is None else str(item.item_id))
    for row in decontamination.contamination(docs, benchmark).collect():
        own, hit, items = words(_texts()[row.doc_id]), set(), set()
        for phrase, ids in phrases.items():
            for k in range(len(own) - len(phrase) + 1):
                if tuple(own[k : k + len(phrase)]) == phrase:
                    hit |= set(range(k, k + len(phrase)))
                    items |= ids
        assert (row.n_words, row.n_hit, row.items) == (len(own), len(hit), sorted(items))


def test_near_matches_need_slack(spark):
    texts = spark.createDataFrame([(1, "a b c x d e"), (2, "a b c d e"), (3, "a b c")], "doc_id long, text string")
    index = decontamination.build_index(texts)
    found = lambda slack: {(r.doc_id, r.exact) for r in decontamination.search(index, [("i", "a b c d e")], slack=slack).collect()}
    assert found(0) == {(2, True)}
    assert found(1) == {(2, True), (1, False)}


def test_near_duplicates_match_brute_force(docs):
    def shingles(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        return {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()

    sets = list(map(shingles, _texts()))
    group = list(range(len(sets)))
    for a in range(len(sets)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = [new if g == old else g for g in group]
    got = {row.doc_id: (row.n_shingles, row.component_id, row.kept) for row in near_duplicates.near_duplicates(docs).collect()}
    assert got == {k: (len(s), group[k], group[k] == k) for k, s in enumerate(sets)}


def test_repeats_match_brute_force(docs):
    first = {}
    want = {}
    for k, text in enumerate(_texts()):
        raw = (text or "").encode()
        gone = bytearray(len(raw))
        for p in range(len(raw) - 49):
            if first.setdefault(raw[p : p + 50], k) < k:
                gone[p : p + 50] = b"\1" * 50
        want[k] = (bytes(b for b, g in zip(raw, gone) if not g), len(raw), sum(gone), len(re.findall(b"\1+", gone)))
    got = {r.doc_id: (bytes(r.kept), r.n_bytes, r.n_removed, r.n_spans) for r in passages.remove_repeats(docs).collect()}
    assert got == want


def test_equal_stretches_share_a_class():
    """Pieces of few different letters, so that prefixes of every length repeat; made up for this test."""
    rng = random.Random(5)
    for letters in (1, 2, 3, 200) * 25:
        base = bytes(rng.choices(range(letters), k=120))
        pieces = {base[at : at + rng.randint(50, 120)] for at in rng.choices(range(70), k=8)}
        pieces |= {piece[:30] + b"x" + piece[30:] for piece in sorted(pieces)[:3]}
        joined = b"\0".join(sorted(pieces)) + b"\0"
        starts, classes = passages.equal_stretches(sorted(pieces))
        found = set(zip(classes.tolist(), (joined[at : at + 50] for at in starts.tolist())))
        assert len(starts) == sum(len(piece) - 49 for piece in pieces)
        assert len(found) == len({name for name, _ in found}) == len({stretch for _, stretch in found})


def test_a_passage_that_all_documents_share_stays_in_the_first_alone(spark):
    shared = "one passage that stands in every single document of this small corpus. "
    rows = [(k, f"{k:09d} {shared}{k * 7919:09d}") for k in range(200)]
    rows += [(200 + k, rows[5][1]) for k in range(50)] + [(250, "short"), (251, "short"), (252, "a" * 500), (253, "a" * 60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(7)
    got = {r.doc_id: (bytes(r.kept).decode(), r.n_spans) for r in passages.remove_repeats(docs).collect()}
    assert got[0] == (rows[0][1], 0)
    digits = lambda k: f"{k:09d}"
    for k in range(1, 200):
        kept, n_spans = got[k]
        assert n_spans == 1 and len(kept) < 20 and digits(k).startswith(kept[:1]) and shared[:50] not in kept
    assert all(got[k] == ("", 1) for k in range(200, 250))
    assert got[250] == got[251] == ("short", 0)
    assert got[252] == ("a" * 500, 0) and got[253] == ("", 1)


def test_mix_comes_near_its_targets(spark):
    rows = [(k, "w " * (1 + k * 7 % 50), "abcd"[min(k % 6, 3)]) for k in range(3000)]
    plan = mixing.plan_copies(spark.createDataFrame(rows, "doc_id long, text string, source string")).toPandas()
    taken = (plan["size"] * plan.copies).groupby(plan.source).sum()
    target = plan.groupby("source").target.first()
    assert np.allclose(target.sum(), plan["size"].sum())
    assert (abs(taken - target) <= 100).all() and plan.copies.max() <= mixing.MAX_REPEATS


def test_mix_and_shards_keep_columns_and_rows(docs):
    mixed = mixing.mix_documents(docs)
    assert mixed.columns == docs.columns
    shards = sharding.shard_documents(mixed, n_shards=4).toPandas()
    assert len(shards) == mixed.count()
    sizes = shards.groupby("shard").slot.agg(["count", "min", "max"])
    assert sizes["count"].max() - sizes["count"].min() <= 1
    assert (sizes["max"] == sizes["count"] - 1).all() and (sizes["min"] == 0).all()


def test_text_statistics():
    text = "A b c d e f g h\nA b c d e f g h\n\n# $5 x!"
    assert quality.text_statistics(text)[:5] == (19, 21, 2, 1, 16)
    assert quality.text_statistics(None) == quality.text_statistics("") == (0,) * 10


def test_trees_learn_and_keep_the_order():
    draw = np.random.default_rng(0)
    rows = draw.random((2000, 3))
    classes = (rows[:, 0] + 0.3 * draw.standard_normal(2000) > 0.5).astype(float)
    forest = boosting.fit(rows[:1500], classes[:1500], np.array([1, -1, 0]))
    assert ((boosting.score(forest, rows[1500:]) > 0.5) == classes[1500:]).mean() > 0.75
    line = np.column_stack([np.linspace(0, 1, 50), np.full(50, 0.5), np.full(50, 0.5)])
    assert (np.diff(boosting.score(forest, line)) >= -1e-12).all()


def test_quality_keeps_prose(docs, labels):
    judged = {row.doc_id: row for row in quality.judge(docs, labels).collect()}
    assert all(not judged[k].kept for k, text in enumerate(_texts()) if len((text or "").split()) < quality.MIN_WORDS)
    good = quality.keep_good(docs, labels.limit(0))
    assert good.columns == docs.columns and good.where("kept = 'x'").count() > 20


def test_perplexity_tells_prose_from_noise(spark):
    pick = random.Random(5)
    prose = [" ".join(pick.choices(WORDS, k=80)) for _ in range(300)]
    noise = ["".join(pick.choices("#$%&XQZ019|", k=300)) for _ in range(20)]
    docs = spark.createDataFrame([(k, t, "en") for k, t in enumerate([*prose, *noise, None, ""])], "doc_id long, text string, lang string")
    kept = {row.doc_id for row in perplexity.classify(docs, docs.where("doc_id < 200").select("doc_id")).where("kept").collect()}
    assert len(kept & set(range(300))) >= 290 and not kept & set(range(300, 322))


def test_probabilities_after_every_context_sum_to_one(spark):
    # every n-gram of three characters, some of them seen
    units, pick = np.array([ord(c) for c in "aжÉ"]), random.Random(1)
    codes = [sum(int(u) << 16 * k for k, u in enumerate(four)) for four in product(units, repeat=4)]
    counts = spark.createDataFrame([(g, pick.choice([0, 0, 1, 1, 2, 3, 9])) for g in codes], "gram long, n long")
    model = perplexity.kneser_ney(counts).toPandas()
    assert len(model) == 81 and np.allclose(model.groupby(model.gram // 2**16).p.sum(), 1)


def test_perplexity_reads_every_script_as_written(spark, monkeypatch):
    pick = random.Random(6)
    words = "река течёт мимо старых камней пока птица поёт свою долгую песню у серых стен".split()
    prose = [" ".join(pick.choices(words, k=80)) for _ in range(300)]
    # made-up junk: the letters of real texts in random order
    junk = ["".join(pick.sample(text, len(text))) for text in prose[:20]]
    docs = spark.createDataFrame([(k, t, "ru") for k, t in enumerate([*prose, *junk])], "doc_id long, text string, lang string")
    judged = lambda: {r.doc_id: r for r in perplexity.classify(docs, docs.where("doc_id < 200").select("doc_id")).collect()}
    whole = judged()
    assert sum(whole[k].kept for k in range(300)) >= 290 and not any(whole[k].kept for k in range(300, 320))
    monkeypatch.setattr(perplexity, "FREQUENT", 50)
    joined = judged()
    assert all(np.isclose(joined[k].perplexity, whole[k].perplexity) for k in range(320))


def test_rare_languages_are_judged_by_their_own_documents(spark):
    pick = random.Random(8)
    greek = "το ποτάμι κυλά πάνω από παλιές πέτρες ενώ ένα μικρό πουλί τραγουδά".split()
    german = "der fluss fließt über alte steine und ein kleiner vogel singt sein langes lied".split()
    prose = lambda words, n: [" ".join(pick.choices(words, k=80)) for _ in range(n)]
    # made-up junk
    noise = ["".join(pick.choices("#$%&XQZ019|", k=300)) for _ in range(3)]
    rows = [(t, "en") for t in prose(WORDS, 300)] + [(t, "de") for t in [*prose(german, 40), *noise]] + [(t, "el") for t in prose(greek, 12)]
    docs = spark.createDataFrame([(k, *row) for k, row in enumerate(rows)], "doc_id long, text string, lang string")
    kept = {r.doc_id for r in perplexity.classify(docs, docs.where("doc_id < 310").select("doc_id")).where("kept").collect()}
    assert kept >= set(range(343, 355)) and len(kept & set(range(300, 340))) >= 38 and not kept & {340, 341, 342}


def test_secrets_by_form_and_by_randomness(spark):
    # made-up credentials
    key = "q7Xv2LmZ9tRw4KpB8sYd3HfJ6nGc1VbT5uQe0WaE"
    texts = ["é password = 'hunter22' and more", f"see {key} here", "AKIA" + "A1B2" * 4, "averyveryveryverylongwordindeed " * 3, None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {(r.doc_id, r.kind, r.start, r.end) for r in secret_scan.find_secrets(docs).collect()}
    assert found == {(0, "assign", 2, 22), (1, "random", 4, 4 + len(key)), (2, "access", 0, 20)}


def test_token_files_round_trip(docs, tmp_path):
    tokenizer = tokenizer_json()
    manifest = token_files.write_token_files(docs, str(tmp_path), tokenizer)
    plain, start, want = Tokenizer.from_str(tokenizer), 0, {}
    for k, text in enumerate(_texts()):
        ids = np.array([*plain.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        want[k] = (start, len(ids), crc32(ids.tobytes()))
        start += len(ids)
    assert {r[0]: tuple(r)[1:] for r in token_files.read_documents(manifest, str(tmp_path)).collect()} == want


def test_token_files_of_end_marks_and_null_or_repeated_ids(spark, tmp_path):
    tokenizer = tokenizer_json()
    rows = [(None, "a<|endoftext|>b <|endoftext|> c"), (None, None), (3, "x y"), (3, "x y"), (4, " \n<|endoftext|>\n z,,, 12")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    manifest = token_files.write_token_files(docs, str(tmp_path), tokenizer)
    encode = lambda text: np.array([*Tokenizer.from_str(tokenizer).encode(text or "", add_special_tokens=False).ids, 0], "<u4")
    want = [(doc_id, len(encode(text)), crc32(encode(text).tobytes())) for doc_id, text in rows]
    got = token_files.read_documents(manifest, str(tmp_path)).select("doc_id", "n_tokens", "ids_crc32").collect()
    assert sorted(map(tuple, got), key=str) == sorted(want, key=str)


def test_edited_counts_equal_a_full_count(spark):
    plain, pick, rows = Tokenizer.from_str(tokenizer_json()), random.Random(9), []
    for k, text in enumerate(_texts()):
        places = sorted(pick.sample(range(len(text or "") + 3), 2))
        edits = [(places[0], places[0] + 1, " "), (places[1], places[1] + 400, pick.choice(["", "new ", " x\n"]))]
        rows.append((k, text, edits if k % 7 else None))
    docs = spark.createDataFrame(rows, "doc_id long, text string, edits array<struct<start: int, end: int, text: string>>")
    leaves = token_counts.count_leaves(docs, tokenizer_json())
    for row in token_counts.apply_edits(docs, leaves, tokenizer_json()).collect():
        assert row.n_tokens == sum(row.leaf_tokens) == len(plain.encode(row.text, add_special_tokens=False).ids)


def test_edited_counts_of_null_and_repeated_ids(spark):
    plain, texts = Tokenizer.from_str(tokenizer_json()), _texts()
    rows = [(None, texts[0]), (None, texts[1]), (7, texts[2]), (7, texts[3]), (7, texts[3]), (8, None)]
    docs = spark.createDataFrame([(*row, [(3, 9, "new")]) for row in rows], "doc_id long, text string, edits array<struct<start: int, end: int, text: string>>")
    edited = token_counts.apply_edits(docs, token_counts.count_leaves(docs, tokenizer_json()), tokenizer_json())
    key = lambda row: (row[0] or 0, row[1])
    want = [(k, (t or "")[:3] + "new" + (t or "")[9:]) for k, t in rows]
    want = [(k, t, len(plain.encode(t, add_special_tokens=False).ids)) for k, t in want]
    assert sorted(((r.doc_id, r.text, r.n_tokens) for r in edited.collect()), key=key) == sorted(want, key=key)


def test_pipeline_with_null_and_repeated_ids(spark, tmp_path):
    pick = random.Random(12)
    a, b, c, d, e, item = (" ".join(pick.sample(WORDS * 5, 60)) for _ in range(6))
    rows = [(1, a), (1, a), (2, b), (None, b), (None, c), (None, c), (3, d), (3, e), (None, item), (3, item + " end")]
    docs = spark.createDataFrame([(*row, "en", "web") for row in rows], "doc_id long, text string, lang string, source string")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    got = [(r.doc_id, r.text) for r in corpus_pipeline.run(spark, str(tmp_path)).collect()]
    assert sorted(got, key=str) == sorted([(1, a), (2, b), (None, c), (3, d), (3, e)], key=str)


def test_every_row_is_judged_by_its_own_text_whatever_its_id(spark):
    passage, item = " ".join(WORDS * 2)[:80], "nine grey walls stood quietly over there"
    # made-up credentials
    texts = [
        f"token = abcdef1 {passage} token: abcdef2", f"start {passage}", f"{item} password=hunter22", f"x {passage} {item}",
        f"AKIA{'A1B2' * 4} {passage} end", f"{item} and {item}", "", None, "short token=abcdefg",
    ]
    ids = [2, 2, 1, None, None, 2, 1, None, 1]
    rows = [*zip(ids, texts), (2, texts[0]), (None, texts[3]), (9, texts[0])]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    in_order = lambda found: sorted(found, key=str)

    hits = decontamination.contamination(docs, spark.createDataFrame([(1, item)], "item_id long, text string"))
    want = [(k, 7 * (t or "").count(item)) for k, t in rows]
    assert in_order((r.doc_id, r.n_hit) for r in hits.collect()) == in_order(want)

    def places(text):
        known = [(m.span(), "assign") for m in re.finditer(r"(token|password)\s*[:=]\s*\w{6,}", text or "")]
        known += [(m.span(), "access") for m in re.finditer("AKIA[A-Z0-9]{16}", text or "")]
        return ",".join(f"{kind}:{start}:{end}" for (start, end), kind in sorted(known))

    found = secret_scan.count_secrets(docs).collect()
    assert in_order((r.doc_id, r.spans) for r in found) == in_order((k, places(t)) for k, t in rows)

    order = lambda doc_id: 99 if doc_id is None else doc_id
    first = {}
    for k, text in rows:
        for p in range(len(text or "") - 49):
            first[text[p : p + 50]] = min(order(k), first.get(text[p : p + 50], 99))
    want = []
    for k, text in rows:
        gone = {q for p in range(len(text or "") - 49) if first[text[p : p + 50]] < order(k) for q in range(p, p + 50)}
        want.append((k, "".join(c for p, c in enumerate(text or "") if p not in gone)))
    assert in_order((r.doc_id, bytes(r.kept).decode()) for r in passages.remove_repeats(docs).collect()) == in_order(want)


def test_mix_and_shards_of_documents_with_columns_of_the_same_names(docs):
    named = docs.withColumns({c: F.lit("own") for c in ("copies", "shard", "slot", "rank", "size", "target", "row_key")})
    mixed = mixing.mix_documents(named)
    assert mixed.columns == named.columns and mixed.where("copies <> 'own'").isEmpty()
    shards = sharding.shard_documents(mixed, n_shards=4)
    assert sorted(shards.columns) == sorted(named.columns) and {r.shard for r in shards.collect()} == {0, 1, 2, 3}


def test_empty_tables(docs, labels, benchmark):
    none = docs.limit(0)
    for result in (
        decontamination.contamination(none, benchmark),
        near_duplicates.near_duplicates(none),
        passages.remove_repeats(none),
        mixing.mix_documents(none),
        sharding.shard_documents(none),
        quality.judge(none, labels),
        perplexity.classify(none, labels),
        secret_scan.find_secrets(none),
    ):
        assert result.count() == 0
