"""Operators on documents against plain versions. All texts are made up for the tests."""

import hashlib
import math
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor

from cityfeeds.llm import quality_rules, text_likelihood
from cityfeeds.llm.context_mixing import LINES, ORDERS, BitMixer, Spelled, count_digits, letter_code, logits, mixed_logs
from cityfeeds.llm.near_duplicates import near_duplicates
from cityfeeds.llm.personal_data import mask_personal_data, personal_data, personal_data_digests
from cityfeeds.llm.piece_encoding import default_model, encode_pieces
from cityfeeds.llm.quality_rules import binomial_tail, quality_verdicts
from cityfeeds.llm.source_mix import mix_sources, source_targets
from cityfeeds.llm.text_likelihood import text_likelihoods
from cityfeeds.llm.toxicity import toxicity_scores
from corpus_pipeline import drop_near_duplicates
from pyspark.sql import functions as F

SCHEMA = "doc_id long, text string, lang string, source string, score string, cell long"


@pytest.fixture(scope="module")
def rows():
    """Near and exact copies, repeated rows, nulls, ties, very long texts, clashing column names."""
    rng = random.Random(3)
    word = lambda: "".join(rng.choice(["ka", "lo", "mi", "ter", "an", "ó"]) for _ in range(rng.randint(1, 4)))
    out = []
    for n in range(60):
        base = [word() for _ in range(rng.choice([1, 3, 40, 300]))]
        for _ in range(rng.choice([1, 1, 2, 6])):
            copy = [w if rng.random() > 0.03 else word() for w in base]
            out.append((len(out), " ".join(copy) + rng.choice(["", "\n", "."]), rng.choice(["aa", "bb", None]), f"s{n % 5}"))
    out += [(900, None, "aa", None), (901, "", None, "s1"), (902, " \t\n", "aa", "s1"), (None, "no id here", "aa", "s1"), out[5], out[5]]
    out.append((903, "x" * 300_000 + " " + "lo ka " * 50_000, "bb", "s2"))
    return [(*r, "clash", 1) for r in out]


def test_near_duplicates_equal_all_pairs(spark, rows):
    sets = {}
    for i, text, *_ in rows:
        w = (text or "").lower().split()
        if i is not None:
            sets[i] = frozenset(zip(w, w[1:], strict=False)) if len(w) > 1 else frozenset([tuple(w)] if w else [])
    root = {i: i for i in sets}
    find = lambda x: x if root[x] == x else find(root[x])
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                x, y = find(a), find(b)
                root[max(x, y)] = min(x, y)
    got = near_duplicates(spark.createDataFrame(rows, SCHEMA), width=2).collect()
    assert len(got) == len(rows)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got if r.doc_id is not None} == {i: (len(s), find(i)) for i, s in sets.items()}
    assert all(r.kept == (r.doc_id == r.component_id) for r in got if r.doc_id is not None)


def test_a_repeated_id_loses_only_the_copied_text(spark):
    copied, own = " ".join(f"w{k}" for k in range(40)), " ".join(f"x{k}" for k in range(40))
    docs = spark.createDataFrame([(1, copied), (2, copied), (2, own)], "doc_id long, text string")
    assert {tuple(r) for r in drop_near_duplicates(spark, docs, "").collect()} == {(1, copied), (2, own)}


def test_pieces_equal_the_library(spark, rows):
    sp = SentencePieceProcessor(model_file=default_model())
    digest = lambda x: hashlib.sha256(x.encode()).hexdigest()
    want = Counter()
    for i, text, *_ in rows:
        ids = sp.encode(text or "")
        want[i, len(ids), digest(",".join(map(str, ids))), digest(sp.decode(ids))] += 1
    assert Counter(map(tuple, encode_pieces(spark.createDataFrame(rows, SCHEMA), default_model()).collect())) == want


def test_mix_reaches_targets_and_repeats(spark, rows):
    docs = spark.createDataFrame(rows[:-1], SCHEMA)
    got = mix_sources(docs).collect()
    assert Counter(map(tuple, got)) == Counter(map(tuple, mix_sources(docs.repartition(7)).collect()))
    assert all(0 <= r.taken <= 3 * r["size"] for r in got)
    for source in {r.source for r in got}:
        own = [r for r in got if r.source == source]
        assert own[0].source_size == sum(r["size"] for r in own)
        assert abs(sum(r.taken for r in own) - own[0].target) <= max(r["size"] for r in own)


def test_targets_share_out_the_excess(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 100), ("c", 100), (None, 90)], "source string, source_size long")
    got = {r.source: r.target for r in source_targets(sizes, (5.0, 2.0, 1.0)).collect()}
    # a stops at 30; the other 270 are shared 2 : 1 : 5
    assert got == pytest.approx({"a": 30.0, "b": 67.5, "c": 33.75, None: 168.75})


def test_personal_data_and_learned_labels(spark):
    texts = [f"member phone: +1 (499) 555-01{k:02d} end" for k in range(8)]
    texts += ["member phone: 555-0199x end", "é a@b.example.com.", "300.1.1.1 10.0.0.255.7", "card 4111 1111 1111 1111 ok", "9" * 30_000, None, "", "some colour: blue1"]
    docs = spark.createDataFrame([(k, t, "clash") for k, t in enumerate(texts)], "doc_id long, text string, found string")
    found = personal_data(docs.select("doc_id", "text"))
    got = {r.doc_id: r for r in personal_data_digests(found).collect()}
    assert got[8].spans == "labelled:14:23" and got[8].n_phone == 0
    assert (got[9].spans, got[10].spans, got[11].spans) == ("email:2:17", "ip:10:20", "card:5:24")
    assert all(got[k].spans == "" for k in (12, 13, 14, 15))
    assert got[14].base_sha256 == hashlib.sha256(b"").hexdigest()
    masked = {r.doc_id: r.text for r in mask_personal_data(docs.select("doc_id", "text"), found).collect()}
    assert (masked[0], masked[8], masked[9], masked[13]) == ("member phone: <phone> end", "member phone: <labelled> end", "é <email>.", None)


def test_plain_words_around_personal_data_are_learned(spark):
    # all names and numbers are made up for the test
    texts = [f"w{'abcdefgh'[k]} please call me on +1 (499) 555-01{k:02d} tonight" for k in range(8)]
    texts += [f"so {'abcdefgh'[k]}{k}x@b.example.com is my address" for k in range(8)]
    texts += ["then call me on 555-0199.", "yes, 77-1234 is my address", "built in 1984 by hand"]
    got = {r.doc_id: r.spans for r in personal_data_digests(personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))).collect()}
    assert (got[16], got[17], got[18]) == ("labelled:16:24", "labelled:5:12", "")


def test_quality_measures_and_bound(spark, rows):
    labels = spark.createDataFrame([(i, 1) for i in range(100)], "doc_id long, quality int")
    got = {r.doc_id: r for r in quality_verdicts(spark.createDataFrame(rows, SCHEMA), labels).collect()}
    for i, text, *_ in rows[:-1]:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        places = {}
        for k in range(len(words) - 4):
            places.setdefault(tuple(words[k : k + 5]), []).append(k)
        repeated = {j for v in places.values() if len(v) > 1 for k in v for j in range(k, k + 5)}
        assert (got[i].n_words, got[i].word_chars, got[i].n_repeat_words) == (len(words), sum(map(len, words)), len(repeated))
        assert got[i].base_failed == (len(words) < 10 or 100 * len(repeated) > 20 * len(words))
        assert got[i].kept == (not got[i].base_failed)  # too few labels for any cutoff
    assert binomial_tail(0, 100, 0.02) == pytest.approx(0.98**100)
    assert binomial_tail(2, 3, 0.5) == pytest.approx(0.875)


def test_cutoffs_reject_junk_but_few_good_texts(spark):
    good = [(k, " ".join(f"w{k}x{j}" for j in range(12)), "aa") for k in range(6000)]
    junk = [(k, " ".join(f"W{k}X{j}!!###" for j in range(12)), "aa") for k in range(6000, 6100)]
    labels = spark.createDataFrame([(r[0], int(r[0] < 6000)) for r in good + junk], "doc_id long, quality int")
    kept = {r.doc_id for r in quality_verdicts(spark.createDataFrame(good + junk, "doc_id long, text string, lang string"), labels).where("kept").collect()}
    assert not kept & set(range(6000, 6100)) and len(kept) >= 0.98 * 6000
    assert quality_rules.WINDOW == 5


def test_few_labels_suffice_in_each_language(spark):
    langs, good, junk = ["aa", "bb", "cc", None], [], []
    for k in range(1200):
        good.append((k, " ".join(f"w{k}x{j}" for j in range(12)), langs[k % 4]))
    for k in range(1200, 1240):
        junk.append((k, " ".join(f"w{k}x{j}!!###" for j in range(12)), langs[k % 4]))
    labels = spark.createDataFrame([(r[0], 1) for r in good], "doc_id long, quality int")
    kept = {r.doc_id for r in quality_verdicts(spark.createDataFrame(good + junk, "doc_id long, text string, lang string"), labels).where("kept").collect()}
    assert kept == set(range(1200))


def test_toxicity_on_held_out_texts(spark):
    rng = random.Random(5)
    rows = []
    for k in range(3000):
        words = [f"w{rng.randint(0, 400)}" for _ in range(40)]
        if toxic := k % 8 == 0:
            words[rng.randrange(40)] = rng.choice(["nastyword,", "Vileword"])
        rows.append((k, " ".join(words), int(toxic)))
    docs = spark.createDataFrame([r[:2] for r in rows] + [(None, None), (5000, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, t) for i, _, t in rows if i % 2], "doc_id long, toxic int").union(spark.createDataFrame([(i, t) for i, _, t in rows if i % 16 == 0], "doc_id long, toxic int"))
    scores = {r.doc_id: r for r in toxicity_scores(docs, labels, F.col("doc_id") % 3 == 1).collect()}
    held = [(t, scores[i].score) for i, _, t in rows if i % 3 == 1]
    assert min(s for t, s in held if t) > max(s for t, s in held if not t)
    assert scores[1].held_out and not scores[0].held_out and 0 <= scores[None].score == scores[5000].score < 0.5


def test_likelihood_is_a_distribution_and_learns(spark, rows):
    docs = spark.createDataFrame(rows, SCHEMA)
    got = text_likelihoods(docs, F.col("doc_id") % 7 == 2, group="lang").collect()
    assert len(got) == len(rows) and all(-math.inf < r.score < 0 for r in got)
    empty = next(r for r in got if r.doc_id == 900)
    assert (empty.n_tokens, empty.n_known) == (1, 1)
    none = text_likelihoods(docs.where("doc_id < 0"), F.lit(False)).collect()
    assert none == []


def test_base_scores_equal_plain_counts(spark, rows):
    tokens = [(i, [*re.findall(r"[^ \t-\r]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")), None]) for i, text, *_ in rows]
    held_out = lambda i: i is not None and i % 7 == 2
    counts = Counter(w for i, found in tokens if not held_out(i) for w in found)
    total, distinct = sum(counts.values()), len(counts)
    want = sorted(
        (i or -1, held_out(i), len(found), sum(counts[w] > 0 for w in found), total, round(sum(math.log10((counts[w] + 1) / (total + distinct + 1)) for w in found), 4))
        for i, found in tokens
    )
    got = text_likelihoods(spark.createDataFrame(rows, SCHEMA), F.col("doc_id") % 7 == 2, group="lang").collect()
    assert sorted((r.doc_id or -1, r.held_out, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 4)) for r in got) == want


def test_chances_of_all_next_letters_make_one_whole():
    """After the same letters, the chances of every possible byte sum to one, less the few spellings without a byte."""
    rng = np.random.default_rng(4)
    text = lambda symbols: Spelled(symbols, np.tile(np.arange(ORDERS, dtype=np.uint64)[:, None] << np.uint64(50), len(symbols)), np.arange(len(symbols) + 1))
    seen = text(np.minimum(rng.geometric(0.05, 20_000), 255).astype(np.uint8))
    code = letter_code(np.bincount(seen.symbols, minlength=256))
    counts = np.zeros(16 * ORDERS * LINES, dtype=np.int32)
    count_digits(seen, code, counts)
    assert counts.sum() >= ORDERS * len(seen.symbols)
    chances = 10 ** BitMixer().scores(text(np.arange(256, dtype=np.uint8)), code, logits(counts))
    assert 0.99 < chances.sum() <= 1 + 1e-9
    assert chances[1:60].sum() > 0.9  # as in the letters seen


def test_all_training_texts_teach_letters_and_weights(spark, rows, monkeypatch):
    seen = {}
    monkeypatch.setattr(text_likelihood, "letter_code", lambda x: letter_code(seen.setdefault("letters", x)))
    monkeypatch.setattr(text_likelihood, "mixed_logs", lambda x: mixed_logs(seen.setdefault("outcomes", x)))
    text_likelihoods(spark.createDataFrame(rows, SCHEMA), F.col("doc_id") % 7 == 2)
    taught = [re.findall(r"[^ \t-\r]+", text or "") for i, text, *_ in rows if i is None or i % 7 != 2]
    want = Counter("".join(" ".join([*found, "\n"]) for found in taught).lower().encode())
    assert {k: n for k, n in enumerate(seen["letters"]) if n} == want
    assert seen["outcomes"][: 1 << 16].sum() == want.total()  # every letter has a first bit


def test_likelihood_knows_the_order_of_words(spark):
    rng = random.Random(8)
    follows = {f"w{k}": f"w{(k * 7 + 3) % 40}" for k in range(40)}
    rows = []
    for k in range(400):
        line = [f"w{rng.randrange(40)}"]
        while len(line) < 60:
            line.append(follows[line[-1]])
        rows.append((2 * k, " ".join(line)))
        rows.append((2 * k + 1, " ".join(rng.sample(line, 60))) if k % 10 == 0 else (2 * k + 1, " ".join(line)))
    held_out = F.floor(F.col("doc_id") / 2) % 10 == 0
    got = {r.doc_id: r for r in text_likelihoods(spark.createDataFrame(rows, "doc_id long, text string"), held_out).collect()}
    for k in range(0, 400, 10):  # the same words, in the order of the training texts and shuffled
        assert got[2 * k].base_score == pytest.approx(got[2 * k + 1].base_score)
        assert got[2 * k].score > got[2 * k + 1].score + 20


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    for got in (
        near_duplicates(none), encode_pieces(none, default_model()), mix_sources(none), personal_data(none),
        quality_verdicts(none, labels), toxicity_scores(none, labels, F.lit(False)),
    ):
        assert got.collect() == []
    assert os.path.exists(default_model())
