"""Words of many texts at once, as numpy arrays.

A batch of texts is one flat array of UTF-8 bytes. Runs of non-separator bytes
(words, or lines) are found and hashed with a handful of array passes, so the
cost is a few nanoseconds a byte and no Python object is made per word. Hashes
have 64 bits; two different runs of one corpus practically never share one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACES = b" \t\n\x0b\x0c\r"
BASE = 0x9E3779B97F4A7C15
_MASK = (1 << 64) - 1
_PIECE = 1 << 19


def mixed(x: np.ndarray) -> np.ndarray:
    """A 64-bit finaliser: every input bit affects every output bit."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def byte_codes(separators: bytes, lower: bool = False) -> np.ndarray:
    """The 64-bit code of each byte; separators have code 0."""
    codes = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(BASE))
    if lower:
        codes[65:91] = codes[97:123]
    codes[list(separators)] = 0
    return codes


WORDS = byte_codes(SPACES)
LOWER_WORDS = byte_codes(SPACES, lower=True)
LINES = byte_codes(b"\n")
# Letters and digits only (any non-ASCII byte counts as a letter), in lower case.
BARE_WORDS = byte_codes(bytes(b for b in range(128) if not chr(b).isalnum()), lower=True)

_powers: tuple[np.ndarray, np.ndarray] | None = None


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of ``BASE`` up to ``n`` - 1, and their inverses."""
    global _powers
    if _powers is None or len(_powers[0]) < n:
        both = []
        for base in (BASE, pow(BASE, -1, 1 << 64)):
            steps = np.full(n, base & _MASK, dtype=np.uint64)
            steps[0] = 1
            both.append(np.cumprod(steps, dtype=np.uint64))
        _powers = (both[0], both[1])
    return _powers


def flat_texts(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string column, and where each text begins (and the last ends). Null is empty."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    starts = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    if data is None or not len(column):
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, dtype=np.uint8)[starts[0] : starts[-1]], starts - starts[0]


def slices(batches: Iterator[pa.RecordBatch], column: str = "text", size: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``size`` bytes of text; a longer text stands alone."""
    for batch in batches:
        lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends, first = np.cumsum(lengths), 0
        while first < batch.num_rows:
            before = ends[first - 1] if first else 0
            last = max(first + 1, int(np.searchsorted(ends, before + size, side="right")))
            yield batch.slice(first, last - first)
            first = last


def runs(data: np.ndarray, offsets: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, first byte and end of every run of bytes with a code, in order; no run crosses two texts."""
    inside = codes[data] != 0
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[offsets] = True
    before = np.concatenate(([False], inside))
    after = np.concatenate((inside, [False]))
    starts = np.flatnonzero(after & (~before | edge))
    ends = np.flatnonzero(before & (~after | edge))
    hashes = np.empty(len(starts), dtype=np.uint64)
    first = 0
    while first < len(starts):  # in pieces that fit the processor's cache
        last = max(first + 1, int(np.searchsorted(ends, starts[first] + _PIECE, side="right")))
        a, b = int(starts[first]), int(ends[last - 1])
        up, down = powers(max(_PIECE, b - a) + 1)
        sums = np.zeros(b - a + 1, dtype=np.uint64)
        np.cumsum(codes[data[a:b]] * up[: b - a], out=sums[1:])
        s, e = starts[first:last] - a, ends[first:last] - a
        hashes[first:last] = (sums[e] - sums[s]) * down[s]
        first = last
    return mixed(hashes), starts, ends


def per_text(starts: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where the runs of each text begin in the array of runs."""
    return np.searchsorted(starts, offsets)


def text_of(bounds: np.ndarray) -> np.ndarray:
    """The number of the text that each run belongs to."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def windows(hashes: np.ndarray, bounds: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash and first run of every window of ``width`` runs inside one text."""
    n = len(hashes) - width + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    total = hashes[:n].copy()
    for k in range(1, width):
        total *= np.uint64(BASE)
        total += hashes[k : k + n]
    text = text_of(bounds)
    at = np.flatnonzero(text[:n] == text[width - 1 :])
    return mixed(total[at]), at


def within(text: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Keys that are equal only for equal hashes of the same text."""
    return mixed(hashes + text.astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93))
