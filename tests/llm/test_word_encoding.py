"""Word encoding and decoding, against the tokenizers library."""

import hashlib
import random

import pytest
from tokenizers import Tokenizer

from cityfeeds.llm.word_encoding import WordEncoder, decode_words, default_file, encode_words, word_encoding_digests


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(default_file())


def _texts(n):
    """Made-up texts of few kinds of parts, so that the same merges meet in many ways."""
    parts = ["a", "b", "h", "o", "ha", "lo", "ing", "the", "é", "😂", "🇺🇸", "!", "-", "_", "'s", " ", "\n", "1", "İ", "ΑΣ", "日", "՘", "\x1c"]
    chance = random.Random(7)
    for _ in range(n):
        some = chance.sample(parts, chance.randint(1, 6))
        yield "".join(chance.choice(some) for _ in range(chance.choice([3, 10, 40, 300])))


def test_words_give_the_ids_of_the_library_with_bounded_memory(library):
    with open(default_file(), encoding="utf-8") as f:
        encoder = WordEncoder(f.read())
    for text in _texts(3000):
        assert [i for part in encoder.encode(text) for i in part] == library.encode(text, add_special_tokens=False).ids
    for word in ("haha" * 20_000, "x" * 50_001, "the" * 9_999):
        given = encoder.tokens(word)
        assert list(given) == library.encode(word, add_special_tokens=False).ids


def test_tokens_are_given_out_before_the_word_ends():
    with open(default_file(), encoding="utf-8") as f:
        encoder = WordEncoder(f.read())
    read = []

    class Word(str):
        def encode(self):
            return Bytes()

    class Bytes:
        def __len__(self):
            return 1_000_000

        def __iter__(self):
            for k in range(1_000_000):
                read.append(k)
                yield b"abra"[k % 4]

    next(encoder.tokens(Word()))
    assert len(read) <= 5 * encoder.lookahead


def test_digests_ids_and_texts_of_odd_rows(spark, library):
    texts = [None, "", "  ", "<|endoftext|>a<|startoftext|> b", "x " * 120_000, "y" * 30_000, *_texts(50)]
    rows = [(k, t, "extra") for k, t in enumerate(texts)] + [(1, "", "extra"), (None, "ha", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    got = {r.doc_id: r for r in word_encoding_digests(docs, default_file()).collect()}
    encoded = encode_words(docs, default_file())
    ids = {r.doc_id: r.ids for r in encoded.collect()}
    assert word_encoding_digests(docs, default_file()).count() == len(rows)
    for k, t in [*enumerate(texts), (None, "ha")]:
        expected = library.encode(t or "", add_special_tokens=False).ids
        assert ids[k] == expected and got[k].n_tokens == len(expected)
        assert got[k].ids_sha256 == hashlib.sha256(" ".join(map(str, expected)).encode()).hexdigest()
        names = library.decode(expected, skip_special_tokens=False)
        assert got[k].decoded_sha256 == hashlib.sha256(names.encode()).hexdigest()
    assert word_encoding_digests(docs.limit(0), default_file()).count() == 0


def test_decoding_gives_the_words_back(spark):
    texts = {1: "Ça va, 日本語 😂🇺🇸!", 2: "<|endoftext|> it's", 3: ""}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    got = {r.doc_id: r.text for r in decode_words(encode_words(docs, default_file()), default_file()).collect()}
    assert got == {1: "ça va , 日本語 😂🇺🇸!", 2: "<|endoftext|> it 's", 3: ""}
    broken = spark.createDataFrame([(1, [145, 502]), (2, [172]), (3, None)], "doc_id long, ids array<int>")
    assert {r.doc_id: r.text for r in decode_words(broken, default_file()).collect()}[3] == ""
