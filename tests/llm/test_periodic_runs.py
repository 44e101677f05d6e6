"""Runs in texts, against a version that tries every period at every word."""

import hashlib
import random

from cityfeeds.llm.periodic_runs import periodic_runs, run_digests


def _plain_runs(w):
    found = []
    for q in range(1, len(w) // 4 + 1):
        i = 0
        while i + q < len(w):
            j = i
            while j + q < len(w) and w[j] == w[j + q]:
                j += 1
            part = w[i : j + q]
            if j > i and len(part) >= max(6, 4 * q) and not any(part[p:] == part[:-p] for p in range(1, q)):
                found.append((i, len(part), q))
            i = max(j, i + 1)
    return sorted(found, key=lambda r: (r[0], r[2]))


def _texts(n):
    """Made-up texts of few words that often repeat."""
    chance = random.Random(5)
    for _ in range(n):
        parts = []
        for _ in range(chance.randint(0, 5)):
            base = [chance.choice("abcd"[: chance.randint(1, 4)]) for _ in range(chance.randint(1, 5))]
            parts += (base * chance.randint(1, 8))[: chance.randint(1, 40)]
        yield chance.choice([" ", "\n", " \t"]).join(parts)


def test_runs_and_collapsed_texts_equal_a_plain_version(spark):
    texts = [None, "", " \n", "a", "a a a a a", "a a a a a a", "x " * 5000, "é b " * 8, *_texts(400)]
    rows = [(k, t, -1) for k, t in enumerate(texts)] + [(5, texts[5], -1), (None, "b b b b b b b", -1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs int").repartition(3)
    found = periodic_runs(docs)
    digests = {r.doc_id: r for r in run_digests(found).collect()}
    got = found.collect()
    assert len(got) == len(rows) and len(digests) == len(texts) + 1
    for r in got:
        w = (("b b b b b b b" if r.doc_id is None else texts[r.doc_id]) or "").encode().split()
        runs = _plain_runs(w)
        dropped = {k for s, n, q in runs for k in range(s + q, s + n)}
        collapsed = b" ".join(x for k, x in enumerate(w) if k not in dropped)
        assert [tuple(x) for x in r.runs] == runs and r.collapsed.encode() == collapsed
        d = digests[r.doc_id]
        assert d.n_runs == len(runs) and d.collapsed_sha256 == hashlib.sha256(collapsed).hexdigest()
        assert d.runs_sha256 == hashlib.sha256("".join("%d,%d,%d\n" % x for x in runs).encode()).hexdigest()
        best = min(runs, key=lambda x: (-x[1] / x[2], x[0], x[2]), default=(None,) * 3)
        assert (d.start, d.length, d.period) == best
        assert d.exponent_milli == (1000 * best[1] // best[2] if runs else None)


def test_no_texts_give_no_rows(spark):
    assert run_digests(periodic_runs(spark.createDataFrame([], "doc_id long, text string"))).count() == 0
