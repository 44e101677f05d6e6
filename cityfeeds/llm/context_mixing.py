"""Predict the bits of running text from several hashed contexts, mixed by gated weights.

A text is its words, a gap after each, and an end, spelled bit by bit. Five
contexts each remember how often a one followed: the last two, three and five
letters, across word borders; the word so far among the words of its group of
texts, which is the count of the word told bit by bit; and the word so far after
the word before it. What each of them predicts is rounded to one of seven levels,
and the levels are combined as logits. A gate (which of the longer contexts are
known) selects the weights. Combinations of levels that are met often are
corrected to how often they came true.

Frequent bytes are spelled by four bits, rare ones by up to sixteen. What is
counted are whole digits of four bits; their bits' predictions follow from that.

What followed each context, and how often each combination of levels came true,
are counts in tables of fixed size. They add up over texts, so they can be
gathered from any number of texts in any number of tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np

from cityfeeds.llm import words

LETTERS = (2, 3, 5)
ORDERS = len(LETTERS) + 2
LINES = 1 << 17  # of each context; a line tells how often each digit followed
DIGITS = 4  # of the longest spelling of a byte
GAP, END = 32, 10  # no word holds these bytes
_SHIFT = np.uint64(64 - 17)
_BLOCK = 1 << 15
FIT_STEPS = 10
CELLS = 4 * DIGITS << 16
_EDGES = np.exp(np.array([-3.6, -1.9, -0.6, 0.6, 1.9, 3.6], dtype=np.float32))
_LOGITS = np.array([0, -5, -2.7, -1.2, 0, 1.2, 2.7, 5])  # of each level
_LANES = sum((np.arange(1 << 12, dtype=np.uint64) >> np.uint64(3 * b) & np.uint64(7)) << np.uint64(16 * b) for b in range(4))
_VALUES = sum((np.arange(16, dtype=np.uint64) >> np.uint64(3 - b) & np.uint64(1)) << np.uint64(16 * b + 15) for b in range(4))
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
_SALTS = words.mixed(np.arange(1, 19, dtype=np.uint64))


@dataclass
class Spelled:
    """Bytes of several texts, the hashed contexts of each byte, and where the texts begin."""

    symbols: np.ndarray
    contexts: np.ndarray
    starts: np.ndarray


def spelled(data: np.ndarray, hashes: np.ndarray, first: np.ndarray, last: np.ndarray, bounds: np.ndarray, group: np.ndarray) -> Spelled:
    """Spell texts given by the hash, first byte and end of their words; ``bounds`` tells where the words of each text begin."""
    texts, ends = len(bounds) - 1, bounds[1:]
    sizes, begin, names = np.insert(last - first, ends, 0), np.insert(first, ends, 0), np.insert(hashes, ends, 0)
    closing = ends + np.arange(texts)  # a word without letters ends each text
    places = np.concatenate(([0], np.cumsum(sizes + 1)))
    symbols = np.full(places[-1], GAP, dtype=np.uint8)
    before = places[:-1] - np.arange(len(sizes))
    letters = np.arange(sizes.sum())
    symbols[letters + np.repeat(np.arange(len(sizes)), sizes)] = LOWER[data[letters + np.repeat(begin - before, sizes)]]
    symbols[places[closing + 1] - 1] = END
    starts = np.concatenate(([0], places[closing + 1]))

    contexts = np.empty((ORDERS, len(symbols)), dtype=np.uint64)
    padded = np.concatenate((np.zeros(8, np.uint8), symbols))
    packed = np.ndarray(len(symbols), "<u8", padded, strides=(1,)).astype(np.uint64)  # the eight letters before each, the nearest on top
    for j in range(max(LETTERS)):  # nothing stands before a text
        at = starts[:-1][starts[:-1] + j < starts[1:]] + j
        packed[at] &= np.uint64((1 << 64) - (1 << 64 - 8 * j))
    for k, letters in enumerate(LETTERS):
        contexts[k] = (packed >> np.uint64(64 - 8 * letters)) * np.uint64(words.BASE)
    up, down = words.powers(len(symbols) + 1)
    sums = np.zeros(len(symbols) + 1, dtype=np.uint64)
    np.cumsum(words.LOWER_WORDS[symbols] * up[: len(symbols)], out=sums[1:])
    so_far = (sums[:-1] - np.repeat(sums[places[:-1]], sizes + 1)) * np.repeat(down[places[:-1]], sizes + 1)
    so_far = words.mixed(so_far)
    previous = np.concatenate((np.zeros(1, np.uint64), names[:-1]))
    previous[np.concatenate(([0], closing[:-1] + 1))[:texts]] = 0
    contexts[-2] = so_far + np.repeat(words.mixed(group.astype(np.uint64) + np.uint64(1)), np.diff(starts))
    contexts[-1] = (so_far ^ np.repeat(previous, sizes + 1)) * np.uint64(words.BASE)
    return Spelled(symbols, contexts, starts)


def letter_code(frequency: np.ndarray) -> np.ndarray:
    """The rank of each byte, the most frequent first.

    The first 15 ranks are spelled by one digit of four bits, the next 15 by two
    and all others by four: running text takes little more than one digit a letter.
    """
    ranks = np.empty(256, dtype=np.uint8)
    ranks[np.argsort(-frequency, kind="stable")] = np.arange(256)
    return ranks


def digits(text: Spelled, code: np.ndarray) -> Iterator[tuple[slice | np.ndarray, int, np.ndarray, np.ndarray]]:
    """Where each digit of a stretch of bytes stands, its place in its byte, the line of each context, and its value."""
    own = (np.arange(ORDERS) * LINES)[:, None]
    for first in range(0, len(text.symbols), _BLOCK):
        part = slice(first, min(first + _BLOCK, len(text.symbols)))
        ranks, contexts = code[text.symbols[part]].astype(np.int64), text.contexts[:, part]
        lines = lambda x: (((x >> _SHIFT).view(np.int64) + own) << 4)
        yield part, 0, lines(contexts), np.minimum(ranks, 15)
        more = np.flatnonzero(ranks >= 15)
        if len(more):
            ranks, contexts, more = ranks[more] - 15, contexts.take(more, axis=1), more + first
            yield more, 1, lines(contexts + _SALTS[0]), np.minimum(ranks, 15)
            rest = np.flatnonzero(ranks >= 15)
            if len(rest):
                ranks, contexts, more = ranks[rest] - 15, contexts.take(rest, axis=1), more[rest]
                yield more, 2, lines(contexts + _SALTS[1]), ranks >> 4
                yield more, 3, lines(contexts + _SALTS[2 + (ranks >> 4)]), ranks & 15


def count_digits(text: Spelled, code: np.ndarray, counts: np.ndarray) -> None:
    """Add to ``counts`` how often each digit followed in each line."""
    one = counts.dtype.type(1)  # numpy is many times slower when it has to convert
    for _, _, line, digit in digits(text, code):
        np.add.at(counts, (line + digit).ravel(), one)


def logits(counts: np.ndarray) -> np.ndarray:
    """How sure each line is of the four bits of each digit, as four levels packed into one number.

    Level 0 means that nothing is known. The others go from a sure zero to a sure one.
    """
    follow = counts.reshape(-1, 16).astype(np.float32)
    table = np.zeros((len(follow), 16), dtype=np.uint16)
    for bit in (3, 2, 1, 0):
        zero, one = follow[:, ::2], follow[:, 1::2]
        ratio = (one + np.float32(0.3)) / (zero + np.float32(0.3))
        level = np.ones(ratio.shape, dtype=np.uint16)
        for edge in _EDGES:
            level += ratio > edge
        follow = zero + one
        level[follow == 0] = 0
        table |= np.repeat(level << np.uint16(3 * bit), 16 >> bit, axis=1)
    return table.ravel()


def _cells(text: Spelled, code: np.ndarray, table: np.ndarray) -> Iterator[tuple[slice | np.ndarray, np.ndarray]]:
    """Where each digit stands, and for its four bits the number of their cell: place, value and the level of every context."""
    for part, place, line, digit in digits(text, code):
        levels = table.take(line + digit, mode="clip")
        packed = _VALUES.take(digit, mode="clip")  # a lane of 16 bits for each bit of the digit
        for k in range(ORDERS):
            packed += _LANES.take(levels[k], mode="clip") << np.uint64(3 * k)
        yield part, packed.view(np.uint16).reshape(-1, 4).T.astype(np.int64, order="C") + (np.arange(4 * place, 4 * place + 4)[:, None] << 16)


def count_outcomes(text: Spelled, code: np.ndarray, table: np.ndarray, outcomes: np.ndarray) -> None:
    """Add to ``outcomes`` how often each cell was met; ``table`` must not know the texts."""
    one = outcomes.dtype.type(1)
    for _, cell in _cells(text, code, table):
        np.add.at(outcomes, cell.ravel(), one)


@dataclass
class BitMixer:
    """Log10 chance of each cell: of a value of a bit, given the levels of all contexts."""

    logs: np.ndarray = field(default_factory=lambda: mixed_logs(np.zeros(CELLS)))

    def scores(self, text: Spelled, code: np.ndarray, table: np.ndarray) -> np.ndarray:
        """Log10 probability of each text."""
        total = np.zeros(len(text.symbols))
        for part, cell in _cells(text, code, table):
            total[part] += self.logs.take(cell, mode="clip").sum(axis=0)
        return np.add.reduceat(total, text.starts[:-1]) if len(total) else total


def mixed_logs(outcomes: np.ndarray) -> np.ndarray:
    """Log10 chance of each cell by weights fitted to ``outcomes``, corrected where a cell was met often.

    The weights of a place and gate take Newton steps; with few examples they stay near the first weights.
    """
    levels = np.arange(1 << 3 * ORDERS)[:, None] >> 3 * np.arange(ORDERS) & 7
    gate = (levels[:, -3:] > 0) @ np.array([1, 2, 4])
    logs = np.empty((4 * DIGITS, 2, len(levels)), dtype=np.float32)
    for zero_one, log in zip(outcomes.reshape(logs.shape), logs, strict=True):
        for g in range(8):
            some = np.flatnonzero(gate == g)
            x, (zero, one) = _LOGITS[levels[some]], zero_one[:, some].astype(np.float64)
            met, weights = zero + one, np.full(ORDERS, 0.35)
            chance = lambda w, x=x: 1 / (1 + np.exp(-np.clip(x @ w, -12, 12)))
            for _ in range(FIT_STEPS if met.any() else 0):
                p = chance(weights)
                slope = x.T @ (met * p - one) + 5 * (weights - 0.35)
                bend = (x.T * (met * p * (1 - p))) @ x + 5 * np.eye(ORDERS)
                weights = weights - np.clip(np.linalg.solve(bend, slope), -0.5, 0.5)
            p = chance(weights)
            log[:, some] = np.log10(np.stack((zero + 20 * (1 - p), one + 20 * p)) / (met + 20))  # both values of a bit share one whole
    return logs.ravel()
