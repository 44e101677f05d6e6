"""Encode texts with a BPE model whose words have ends, token by token as they are read.

Merges are chosen by rank, so a token seems to depend on its whole word. But a
row of tokens is what the merges give exactly if this holds for every two
neighbours. So the last token of each beginning of a word is known as soon as
it is read: the one that can follow the last token of what lies before it. And
any token that a later symbol could still join reaches back at most the length of
the longest token. That is the lookahead: what the encodings of the beginnings
in it have in common is final and given out, and only the rest is kept.

Decoding also goes token by token: bytes of a character that is not complete
yet wait for the next token.
"""

from __future__ import annotations

import codecs
import hashlib
import json
import os
import re
import unicodedata
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, islice

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from cityfeeds.llm import words

_KEPT_WORDS = 600_000
_KEPT_PAIRS = 2_000_000
_LONG_WORD = 256
_AT_ONCE = 50_000
# Characters that every Unicode version in use here classes and lower-cases alike; texts with others are split by the library.
_UNUSUAL = re.compile(
    "[^\x00-\x1b\x20-ԯ‐-‧‰-⁞₠-₿ぁ-ゖァ-ヺ一-龥가-힣\U0001f300-\U0001f64f]"
)


def _byte_names() -> list[str]:
    """The printable character that stands for each byte in the names of byte-level tokens."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return [chr(b) if b in plain else chr(256 + others.index(b)) for b in range(256)]


class WordEncoder:
    """Tokens and merges of one tokenizer file."""

    def __init__(self, file: str) -> None:
        spec = json.loads(file)
        model = spec["model"]
        self.end = model["end_of_word_suffix"]
        if model["type"] != "BPE" or not self.end or model["dropout"] or spec["decoder"] or spec["post_processor"]:
            raise ValueError("not a BPE tokenizer with word ends and neither dropout, decoder nor post-processor")
        self.ids: dict[str, int] = model["vocab"]
        self.ranks = {tuple(m.split(" ") if isinstance(m, str) else m): k for k, m in reversed(list(enumerate(model["merges"])))}
        self.lookahead = max(len(t.removesuffix(self.end)) for t in self.ids)
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.names = {i: t for t, i in (self.ids | self.special).items()}
        self.bytes = dict(enumerate(_byte_names()))
        self.library = Tokenizer.from_str(file)
        (split,) = [p for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split"]
        self.parts = regex.compile(split["pattern"]["Regex"]).findall
        self.specials = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        self.sizes = {i: len(self._symbols(t)) for t, i in self.ids.items()}
        self.pairs: dict[int, bool] = {}
        # What has been read matters as far as it begins a token. Each such beginning is a state; steps are worked out when first taken.
        self.begins = {t[:k] for t in self.ids for k in range(len(t) + 1)}
        self.states: list[str] = [""]
        self.numbers = {"": 0}
        self.ends: list[list[tuple[int, int]]] = [[]]
        self.steps: dict[int, int] = {}
        self.known: dict[str | tuple[str] | int, tuple[int, ...]] = {}

    def _symbols(self, token: str) -> list[str]:
        if token.endswith(self.end) and token != self.end:
            chars = token.removesuffix(self.end)
            return [*chars[:-1], chars[-1] + self.end]
        return list(token)

    def _merged(self, symbols: list[str]) -> list[str]:
        """What the merges make of a few symbols, the best-ranked leftmost pair first."""
        while len(symbols) > 1:
            rank, at = min((self.ranks.get(pair, len(self.ranks)), k) for k, pair in enumerate(zip(symbols, symbols[1:])))
            if rank == len(self.ranks):
                break
            symbols[at : at + 2] = [symbols[at] + symbols[at + 1]]
        return symbols

    def _follows(self, before: int, token: int) -> bool:
        """Whether the merges leave these two tokens apart and whole; ``before`` is -1 at the start of a word."""
        pair = [self.names[i] for i in (before, token) if i >= 0]
        return self._merged([x for t in pair for x in self._symbols(t)]) == pair

    def _step(self, state: int, symbol: int) -> int:
        """The state after one more byte (plus 256 for the last of a word), with the tokens that end there."""
        text = self.states[state] + self.bytes[symbol & 255] + (self.end if symbol > 255 else "")
        while text not in self.begins:
            text = text[1:]
        if text not in self.numbers:
            self.numbers[text] = len(self.states)
            self.states.append(text)
            ids = [self.ids[text[k:]] for k in range(len(text)) if text[k:] in self.ids]
            self.ends.append([(i, self.sizes[i]) for i in ids])
        self.steps[state << 9 | symbol] = self.numbers[text]
        return self.numbers[text]

    def tokens(self, word: str) -> Iterator[int]:
        """The ids of one word; keeps a few times ``lookahead`` symbols, however long it is."""
        data = word.encode()
        steps, ends, pairs, most, last = self.steps, self.ends, self.pairs, 4 * self.lookahead, len(data) - 1
        state, done = 0, 0
        ending = [-1]  # the last token of each beginning of the word, from the last token given out
        for at, symbol in enumerate(data):
            if at == last:
                symbol += 256
            state = steps.get(state << 9 | symbol) or self._step(state, symbol)
            for token, size in ends[state]:
                if at + 1 - size < done:
                    continue
                before = ending[-size]
                pair = before << 20 | token
                fits = pairs.get(pair)
                if fits is None:
                    if len(pairs) > _KEPT_PAIRS:
                        pairs.clear()
                    fits = pairs[pair] = self._follows(before, token)
                if fits:
                    ending.append(token)
                    break
            else:
                raise ValueError(f"no token for byte {symbol & 255}")
            if len(ending) > most and at < last:
                open_ends = set(range(len(ending) - 1 - self.lookahead, len(ending)))
                while len(open_ends) > 1:  # back to where all of them agree
                    latest = max(open_ends)
                    open_ends.remove(latest)
                    open_ends.add(latest - self.sizes[ending[latest]])
                (agreed,) = open_ends
                yield from self._back(ending, agreed)
                ending, done = ending[agreed:], done + agreed
        yield from self._back(ending, len(ending) - 1)

    def _back(self, ending: list[int], at: int) -> list[int]:
        """The tokens up to one of the beginnings."""
        found = []
        while at > 0:
            found.append(ending[at])
            at -= self.sizes[ending[at]]
        return found[::-1]

    def _split(self, text: str) -> Iterator[str | tuple[str] | int]:
        """Stretches between white space, single words (as tuples) and the ids of special tokens, in order."""
        for part in self.specials.split(text) if self.specials else [text]:
            if part in self.special:
                yield self.special[part]
            elif _UNUSUAL.search(part):
                normal = self.library.normalizer.normalize_str(part)
                yield from ((normal[a:b],) for _, (a, b) in self.library.pre_tokenizer.pre_tokenize_str(normal))
            else:
                # sigma has one lower-case form here, wherever it stands
                yield from unicodedata.normalize("NFC", part).replace("Σ", "σ").lower().split()

    def encode(self, text: str) -> Iterator[tuple[int, ...]]:
        """The ids of a text, a stretch at a time."""
        known = self.known
        for stretch in self._split(text):
            ids = known.get(stretch)
            if ids is None:
                if isinstance(stretch, int):
                    ids = (stretch,)
                else:
                    parts = stretch if isinstance(stretch, tuple) else self.parts(stretch)
                    if sum(map(len, parts)) > _LONG_WORD:
                        yield from ((i,) for part in parts for i in self.tokens(part))
                        continue
                    ids = tuple(i for part in parts for i in self.tokens(part))
                if len(known) > _KEPT_WORDS:
                    known.clear()
                known[stretch] = ids
            yield ids


class TextDecoder:
    """Turns ids into text one by one; keeps only the bytes of an unfinished character.

    The end of a word becomes a space. Bytes that are no UTF-8 become U+FFFD.
    """

    def __init__(self, encoder: WordEncoder) -> None:
        self.encoder = encoder
        self.bytes = {name: b for b, name in encoder.bytes.items()}
        self.state = codecs.getincrementaldecoder("utf-8")("replace")

    def feed(self, token: int) -> str:
        name, end = self.encoder.names[token], self.encoder.end
        if name in self.encoder.special:
            return self.state.decode(b"", final=True) + name + " "
        letters = name.removesuffix(end)
        text = self.state.decode(bytes(self.bytes[c] for c in letters), final=letters != name)
        return text + " " if letters != name else text

    def close(self) -> str:
        return self.state.decode(b"", final=True)


@lru_cache(maxsize=1)
def _encoder(file: str) -> WordEncoder:
    return WordEncoder(file)


def _ids(file: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(file)
        for batch in words.slices(batches):
            ids = [[i for part in encoder.encode(t or "") for i in part] for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(ids, pa.list_(pa.int32()))], names=["doc_id", "ids"])

    return run


def _texts(file: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(file)
        for batch in batches:
            texts = []
            for ids in batch.column("ids").to_pylist():
                decoder = TextDecoder(encoder)
                texts.append("".join([*map(decoder.feed, ids or []), decoder.close()]).removesuffix(" "))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(texts, pa.string())], names=["doc_id", "text"])

    return run


def _digests(file: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(file)
        written = {i: str(i) for i in encoder.names}

        def digest(text: str) -> tuple[int, str, str]:
            size, numbers, names = 0, hashlib.sha256(), hashlib.sha256()
            stretches = encoder.encode(text)
            while ids := list(chain.from_iterable(islice(stretches, _AT_ONCE))):
                gap = " " if size else ""
                numbers.update((gap + " ".join(map(written.__getitem__, ids))).encode())
                names.update((gap + " ".join(map(encoder.names.__getitem__, ids))).encode())
                size += len(ids)
            return size, numbers.hexdigest(), names.hexdigest()

        for batch in words.slices(batches):
            sizes, ids, decoded = zip(*(digest(t or "") for t in batch.column("text").to_pylist()), strict=True)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(ids, pa.string()), pa.array(decoded, pa.string())],
                names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
            )

    return run


def default_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def _run(rows: DataFrame, column: str, tokenizer_file: str, function, result: str) -> DataFrame:
    with open(tokenizer_file, encoding="utf-8") as f:
        file = f.read()
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.select("doc_id", column).mapInArrow(function(file), f"doc_id {kind}, {result}")


def encode_words(documents: DataFrame, tokenizer_file: str) -> DataFrame:
    """``doc_id`` and ``ids`` of every text; a null text counts as empty and has none.

    ``tokenizer_file`` is a tokenizer of the ``tokenizers`` library that the driver can
    read. Special tokens are known in a text, but none is added.
    """
    return _run(documents, "text", tokenizer_file, _ids, "ids array<int>")


def decode_words(encoded: DataFrame, tokenizer_file: str) -> DataFrame:
    """``doc_id`` and ``text`` of every array of ``ids``: lower case, a space after each word; null gives an empty text."""
    return _run(encoded, "ids", tokenizer_file, _texts, "text string")


def word_encoding_digests(documents: DataFrame, tokenizer_file: str) -> DataFrame:
    """``doc_id``, ``n_tokens`` and digests of every text's ids and of their names.

    ``ids_sha256`` is of the decimal ids, ``decoded_sha256`` of the tokens' names, which
    is what the library decodes to without a decoder; both are joined by single spaces.
    """
    return _run(documents, "text", tokenizer_file, _digests, "n_tokens long, ids_sha256 string, decoded_sha256 string")
