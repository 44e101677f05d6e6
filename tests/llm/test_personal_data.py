"""Personal data against a plain version. All names, numbers and addresses are made up."""

import random
import re
import time

from pyspark.sql import functions as F

from cityfeeds.llm.personal_data import mask_personal_data, personal_data, personal_data_digests


def _luhn(digits):
    total = 0
    for k, d in enumerate(map(int, reversed(digits))):
        total += d if k % 2 == 0 else sum(divmod(2 * d, 10))
    return total % 10 == 0


PLAIN = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda v: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda v: all(int(x) <= 255 for x in v.split("."))),
    "card": (r"[0-9]([\x20-]?[0-9])+", lambda v: 16 <= len(re.sub("[^0-9]", "", v)) <= 19 and _luhn(re.sub("[^0-9]", "", v))),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda v: 8 <= len(re.sub("[^0-9]", "", v)) <= 15),
}


def _plain(text):
    return [(kind, m.start(), m.end()) for kind, (pattern, test) in PLAIN.items() for m in re.finditer(pattern, text) if test(m.group())]


def _texts(n):
    chance = random.Random(11)
    parts = ["a@b.cc", "x.y+z@q-r.s.t", "@", "a@b", "10.0.0.1", "1.2.3.4.5", "256.1.1.1", "4111 1111 1111 1111", "4111-1111-1111-1112", "+1 (555) 010-0199",
             "+49", "+1 2", "é", "😂", "word", " ", " ", "\n", ".", "-", "7", "00", ":", "call me"]
    for _ in range(n):
        yield "".join(chance.choice(parts) for _ in range(chance.choice([2, 8, 30, 900])))


def test_finds_and_masks_equal_a_plain_version(spark):
    texts = [None, "", *_texts(300)]
    rows = [(k, t, "x", "y", 1, "z") for k, t in enumerate(texts)] + [(2, texts[2], "x", "y", 1, "z")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, found string, of string, chars int, _found string").repartition(4)
    found = personal_data(docs)
    got = found.collect()
    assert len(got) == len(rows)
    for r in got:
        assert [(x.kind, x.start, x.end) for x in r.found if x.kind != "labelled"] == _plain(texts[r.doc_id] or "")
    finds = {r.doc_id: sorted((x.start, x.end, x.kind) for x in r.found) for r in got}
    masked = mask_personal_data(docs, found)
    assert masked.columns == docs.columns and masked.where("found = 'x' AND of = 'y' AND chars = 1 AND _found = 'z'").count() == len(rows)
    for r in masked.collect():
        text, at, out = texts[r.doc_id], 0, ""
        for start, end, kind in finds[r.doc_id]:
            out += text[at:start] + (f"<{kind}>" if start >= at else "")
            at = max(at, end)
        assert r.text == (None if text is None else out + text[at:])


def test_time_grows_with_the_text_not_its_square(spark):
    text = "".join(f"Ab cd ef {k % 97} gh, mail a{k}@b.cc\n" if k % 10 == 0 else f"Ab cd {k} gh.\n" for k in range(100_000))
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    began = time.time()
    found = personal_data(docs)
    (digest,) = personal_data_digests(found).select("n_email", F.length("spans")).collect()
    (masked,) = mask_personal_data(docs, found).collect()
    assert digest.n_email == 10_000 and masked.text.count("<email>") == 10_000
    assert time.time() - began < 90
