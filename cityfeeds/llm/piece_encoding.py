"""Encode texts with a SentencePiece BPE model by vectorised merge rounds.

No piece of such a model continues past a word into the next space, so a text
falls into segments (spaces, then a word) that merge on their own. Each
distinct segment of a batch is encoded once. All of them lie in one flat array
of symbols; a round finds the best-ranked mergeable pair of every segment,
merges its occurrences from the left in all segments at once and closes the
gaps, until no segment has a pair left. Where a merge could make a pair that
outranks it, only the leftmost occurrence is merged, as one at a time would.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from cityfeeds.llm import words

SPACE = "▁"
_NONE = np.int64(1) << 40
_KEPT_SEGMENTS = 300_000
_AT_ONCE = 8192


class PieceEncoder:
    """The pieces and merges of one model; pieces are numbered as in the model."""

    def __init__(self, model: bytes) -> None:
        self.library = SentencePieceProcessor(model_proto=model)
        sp = self.library
        count = sp.get_piece_size()
        plain = [i for i in range(count) if not (sp.is_control(i) or sp.is_unknown(i) or sp.is_byte(i) or sp.is_unused(i))]
        self.ids = {sp.id_to_piece(i): i for i in plain}
        for piece in self.ids:
            if SPACE in piece.lstrip(SPACE):
                raise ValueError(f"the model has a piece that spans words: {piece!r}")
        self.bytes = [sp.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.count = count
        # every way to cut a piece into two pieces or characters is a merge; its rank is the order of the scores
        order = sorted(plain, key=lambda i: (-sp.get_score(i), i))
        rank = {i: r for r, i in enumerate(order)}
        self.chars = {c: n for n, c in enumerate(sorted({c for p in self.ids for c in p}))}
        symbol = {p: i for p, i in self.ids.items()} | {c: count + n for c, n in self.chars.items() if c not in self.ids}
        self.symbol = symbol
        self.names = {v: k for k, v in symbol.items() if v >= count}
        self.written = [str(i) for i in range(count)]
        merges = [(symbol[p[:k]], symbol[p[k:]], rank[i], i) for p, i in self.ids.items() for k in range(1, len(p)) if p[:k] in symbol and p[k:] in symbol]
        table = np.array(merges, dtype=np.int64).reshape(-1, 4)
        keys = (table[:, 0] << 24) | table[:, 1]
        order = np.argsort(keys)
        self.keys, self.ranks = keys[order], table[order, 2]
        self.by_rank = np.zeros(count, dtype=np.int64)
        self.by_rank[list(rank.values())] = list(rank)
        self.slots, self.shift = self._hashed(self.keys)
        # pieces whose merge cannot make a pair that outranks it
        best = np.full(count + len(self.chars), _NONE, dtype=np.int64)
        for side in (0, 1):
            np.minimum.at(best, table[:, side], table[:, 2])
        self.safe = best[self.by_rank] > np.arange(count)
        # an ASCII character that shares no piece with another is a segment of its own
        joined = {c for p in self.ids if len(p) > 1 for c in p}
        alone = "".join(re.escape(c) for c in self.chars if c.isascii() and c not in joined)
        self.segments = re.compile(f"{SPACE}*[^{SPACE}{alone}]+|{SPACE}+" + (f"|[{alone}]" if alone else "")).findall

    @staticmethod
    def _hashed(keys: np.ndarray) -> tuple[np.ndarray, int]:
        """Buckets of a hash of the sorted keys: position + 1 of up to four keys each."""
        bits = max(8, int(len(keys)).bit_length() + 2)
        while True:
            at = (words.mixed(keys) >> np.uint64(64 - bits)).astype(np.int64)
            order = np.argsort(at, kind="stable")
            place = np.arange(len(keys)) - np.searchsorted(at[order], at[order])
            if not len(keys) or place.max() < 4:
                break
            bits += 1
        slots = np.zeros((4, 1 << bits), dtype=np.int32)
        slots[place, at[order]] = order + 1
        return slots, 64 - bits

    def _pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = (left << 24) | right
        at = (words.mixed(keys) >> np.uint64(self.shift)).astype(np.int64)
        ranks = np.full(len(keys), _NONE, dtype=np.int64)
        todo = np.arange(len(keys))
        for row in self.slots:
            found = row[at[todo]]
            todo, found = todo[found > 0], found[found > 0] - 1
            hit = self.keys[found] == keys[todo]
            ranks[todo[hit]] = self.ranks[found[hit]]
            todo = todo[~hit]
            if not len(todo):
                break
        return ranks

    def encode_segments(self, segments: list[str]) -> list[tuple[int, ...]]:
        """Piece ids of each segment."""
        parts = (segments[k : k + _AT_ONCE] for k in range(0, len(segments), _AT_ONCE))
        return [ids for part in parts for ids in self._encode_part(part)]

    def _encode_part(self, segments: list[str]) -> list[tuple[int, ...]]:
        lengths = np.fromiter(map(len, segments), dtype=np.int64, count=len(segments))
        text = "".join(segments)
        points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
        kinds, back = np.unique(points, return_inverse=True)
        unknown = self.count + len(self.chars)
        symbols = np.array([self.symbol.get(chr(c), unknown + n) for n, c in enumerate(kinds.tolist())], dtype=np.int64)[back]
        owner = np.repeat(np.arange(len(segments)), lengths)
        done_symbols, done_owner = [], []
        inside = np.append(owner[1:] == owner[:-1], False)
        ranks = np.full(len(symbols), _NONE, dtype=np.int64)
        pairs = np.flatnonzero(inside)
        ranks[pairs] = self._pair_ranks(symbols[pairs], symbols[pairs + 1])
        while len(symbols):
            starts = np.flatnonzero(np.concatenate(([True], owner[1:] != owner[:-1])))
            sizes = np.diff(np.append(starts, len(owner)))
            best = np.minimum.reduceat(ranks, starts)
            ended = best == _NONE
            if ended.any():
                gone = np.repeat(ended, sizes)
                done_symbols.append(symbols[gone])
                done_owner.append(owner[gone])
                symbols, owner, ranks = symbols[~gone], owner[~gone], ranks[~gone]
                best, sizes = best[~ended], sizes[~ended]
                if not len(symbols):
                    break
            at = np.flatnonzero(ranks == np.repeat(best, sizes))
            if len(at) > len(best):
                first = np.concatenate(([True], owner[at[1:]] != owner[at[:-1]]))
                run = np.concatenate(([True], np.diff(at) != 1))
                place = np.arange(len(at))
                odd = (place - np.maximum.accumulate(np.where(run, place, 0))) % 2 == 1
                at = at[first | (self.safe[ranks[at]] & ~odd)]
            symbols[at] = self.by_rank[ranks[at]]
            keep = np.ones(len(symbols), dtype=bool)
            keep[at + 1] = False
            at = at - np.arange(len(at))  # each earlier merge closed one gap
            symbols, owner, ranks = symbols[keep], owner[keep], ranks[keep]
            ranks[at] = _NONE
            near = np.concatenate((at - 1, at))
            near = near[(near >= 0) & (near + 1 < len(symbols))]
            near = near[owner[near] == owner[near + 1]]
            ranks[near] = self._pair_ranks(symbols[near], symbols[near + 1])
        symbols, owner = np.concatenate(done_symbols), np.concatenate(done_owner)
        order = np.argsort(owner, kind="stable")
        symbols = symbols[order]
        ends = np.cumsum(np.bincount(owner, minlength=len(segments)))
        spelled = set(np.searchsorted(ends, np.flatnonzero(symbols >= self.count), side="right").tolist())
        flat, ends = tuple(symbols.tolist()), ends.tolist()
        out = [flat[first:last] for first, last in zip([0, *ends], ends, strict=False)]
        if spelled:  # characters that no piece holds become bytes
            names = self.names | {unknown + n: chr(c) for n, c in enumerate(kinds.tolist())}
            for k in spelled:
                out[k] = tuple(x for i in out[k] for x in ([i] if i < self.count else [self.bytes[b] for b in names[i].encode("utf-8", "replace")]))
        return out

    def normalized(self, text: str) -> str:
        return self.library.normalize(text) if text else ""

    def decode(self, ids: list[int]) -> str:
        return self.library.decode(ids)


def _encode(model: bytes, with_ids: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = PieceEncoder(model)
        known: dict[str, tuple[int, ...]] = {}
        for batch in words.slices(batches):
            cut = [encoder.segments(encoder.normalized(t or "")) for t in batch.column("text").to_pylist()]
            if len(known) > _KEPT_SEGMENTS:
                known = {}
            fresh = list(set(chain.from_iterable(cut)) - known.keys())
            known.update(zip(fresh, encoder.encode_segments(fresh), strict=True))
            sizes, digests, decoded, pieces = [], [], [], []
            for segments in cut:
                ids = list(chain.from_iterable(map(known.__getitem__, segments)))
                sizes.append(len(ids))
                if with_ids:
                    pieces.append(np.array(ids, dtype=np.int32))
                digests.append(hashlib.sha256(",".join(map(encoder.written.__getitem__, ids)).encode()).hexdigest())
                decoded.append(hashlib.sha256(encoder.decode(ids).encode("utf-8", "replace")).hexdigest())
            columns = {"doc_id": batch.column("doc_id"), "n_tokens": pa.array(sizes, pa.int64()), "ids_sha256": pa.array(digests, pa.string()), "decoded_sha256": pa.array(decoded, pa.string())}
            if with_ids:
                columns["ids"] = pa.array(pieces, pa.list_(pa.int32()))
            yield pa.RecordBatch.from_pydict(columns)

    return run


def default_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def encode_pieces(documents: DataFrame, model_file: str, with_ids: bool = False) -> DataFrame:
    """Every text as piece ids and back.

    ``documents`` needs ``doc_id`` and ``text``; ``model_file`` is a
    SentencePiece BPE model that the driver can read (it is sent to the tasks
    with the function). Returns a row per input row: ``doc_id``, ``n_tokens``,
    ``ids_sha256`` (of the decimal ids joined by commas) and ``decoded_sha256``
    (of the text that the ids decode to); ``with_ids`` adds the ``ids``
    themselves, an array. A null text counts as empty and has no ids. No begin
    or end id is added.
    """
    with open(model_file, "rb") as f:
        model = f.read()
    kind = dict(documents.dtypes)["doc_id"]
    return documents.select("doc_id", "text").mapInArrow(
        _encode(model, with_ids), f"doc_id {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string" + ", ids array<int>" * with_ids
    )
