"""Stretches of text that repeat with a fixed period, and texts without the repeats.

A run is a longest stretch of words in which words ``q`` apart are equal, ``q``
being the smallest such period. It counts from four periods and six words on.

The suffixes of each text that share a prefix form a class. Classes are united
from the longest shared prefix to the shortest. When two classes meet, some
positions become neighbours for the first time. If they are no further apart
than the prefix they share, that prefix repeats, and a run starts there. As the
prefix is as long as can be, the run's end is known at once. Each text is treated
on its own; a batch's suffixes are sorted together as numpy arrays.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cityfeeds.llm import words

PERIODS = 4
LEAST = 6
# Two positions of a run share this many words at least.
_SHARED = LEAST - 1
_RUN = "struct<start:long,length:long,period:long>"


def _repetitive(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The texts in which some window as long as two positions of a run must share occurs twice."""
    windows, at = words.windows(hashes, bounds, _SHARED)
    text = words.text_of(bounds)[at]
    keys = words.within(text, windows)
    order = np.argsort(keys)
    return np.unique(text[order[1:][keys[order[1:]] == keys[order[:-1]]]])


def _shared_prefixes(hashes: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Neighbours in the sorted suffixes of each text, and how many words they share."""
    n = len(hashes)
    last = np.append(np.flatnonzero(text[1:] != text[:-1]), n - 1)
    ends = np.repeat(last, np.diff(np.concatenate(([-1], last)))) + 1
    _, word = np.unique(hashes, return_inverse=True)
    _, ranks = np.unique(text * n + word, return_inverse=True)
    levels, width, places = [ranks.astype(np.int64)], 1, np.arange(n)
    while levels[-1].max() < n - 1:  # each level ranks prefixes of twice the length
        ranks, after = levels[-1], places + width
        inside = after < ends
        following = np.where(inside, ranks[np.where(inside, after, 0)] + 1, 0)
        levels.append(np.unique(ranks * (n + 1) + following, return_inverse=True)[1].astype(np.int64))
        width *= 2
    order = np.argsort(levels[-1])
    a, b = order[:-1], order[1:]
    same = text[a] == text[b]
    a, b = a[same], b[same]
    shared = np.zeros(len(a), dtype=np.int64)
    for ranks in reversed(levels[:-1]):
        width //= 2
        left, right = a + shared, b + shared
        inside = np.maximum(left, right) < ends[a]
        equal = inside & (ranks[np.where(inside, left, 0)] == ranks[np.where(inside, right, 0)])
        shared[equal] += width
    return a, b, shared


def _unite(a: np.ndarray, b: np.ndarray, shared: np.ndarray) -> list[tuple[int, int, int]]:
    """Start, length and period of each repeat that shows when two classes of positions meet."""
    found: list[tuple[int, int, int]] = []
    classes: dict[int, list[int]] = {}
    order = np.argsort(-shared, kind="stable")
    for x, y, common in zip(a[order].tolist(), b[order].tolist(), shared[order].tolist(), strict=True):
        few, many = classes.get(x) or [x], classes.get(y) or [y]
        if len(few) > len(many):
            few, many = many, few
        widest = min(common // (PERIODS - 1), common)
        at, places = 0, []
        for k, here in enumerate(few):
            at = bisect_left(many, here, at)
            places.append(at)
            if at and here - many[at - 1] <= widest and (not k or few[k - 1] < many[at - 1]):
                found.append((many[at - 1], here - many[at - 1] + common, here - many[at - 1]))
            if at < len(many) and many[at] - here <= widest and (k + 1 == len(few) or few[k + 1] > many[at]):
                found.append((here, many[at] - here + common, many[at] - here))
        if 8 * len(few) < len(many):
            for k, here in enumerate(few):
                many.insert(places[k] + k, here)
        else:
            many += few
            many.sort()
        classes.update(dict.fromkeys(few, many))
        if len(many) == 2:
            classes[many[0]] = classes[many[1]] = many
    return found


def runs_of(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Text, start, length and period of every run, in this order; words are given by their hashes."""
    texts = _repetitive(hashes, bounds)
    if not len(texts):
        return np.zeros((0, 4), np.int64)
    sizes = np.diff(bounds)[texts]
    starts = np.cumsum(sizes) - sizes
    picked = np.repeat(bounds[texts] - starts, sizes) + np.arange(sizes.sum())
    hashes, text = hashes[picked], np.repeat(np.arange(len(texts)), sizes)
    a, b, shared = _shared_prefixes(hashes, text)
    long = shared >= _SHARED
    found = np.array(_unite(a[long], b[long], shared[long]), dtype=np.int64).reshape(-1, 3)
    start, length, period = found[found[:, 1] >= LEAST].T
    of = text[start]
    # what goes on to the left began earlier and is found there
    begins = (start == starts[of]) | (hashes[start - 1] != hashes[start + period - 1])
    out = np.stack((texts[of], start - starts[of], length, period), axis=1)[begins]
    return out[np.lexsort((out[:, 3], out[:, 1], out[:, 0]))]


def _collapsed(text: bytes, runs: list[dict[str, int]]) -> bytes:
    """The words joined by single spaces, without those after the first period of a run."""
    kept = text.split()
    if runs:
        edges = np.zeros(len(kept) + 1, dtype=np.int64)
        for r in runs:
            edges[r["start"] + r["period"]] += 1
            edges[r["start"] + r["length"]] -= 1
        kept = [kept[k] for k in np.flatnonzero(np.cumsum(edges[:-1]) == 0).tolist()]
    return b" ".join(kept)


def _find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in words.slices(batches):
        data, offsets = words.flat_texts(batch.column("text"))
        hashes, starts, _ = words.runs(data, offsets, words.WORDS)
        runs: list[list[dict[str, int]]] = [[] for _ in range(batch.num_rows)]
        for text, start, length, period in runs_of(hashes, words.per_text(starts, offsets)).tolist():
            runs[text].append({"start": start, "length": length, "period": period})
        raw, ends = data.tobytes(), offsets.tolist()
        texts = [_collapsed(raw[ends[k] : ends[k + 1]], found) for k, found in enumerate(runs)]
        kind = pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "length", "period")]))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(runs, kind), pa.array(texts, pa.binary()).cast(pa.string())],
            names=["doc_id", "runs", "collapsed"],
        )


def periodic_runs(documents: DataFrame) -> DataFrame:
    """Every run of every text, and the text without the repeats.

    ``documents`` needs ``doc_id`` and ``text``; other columns are ignored. Returns
    a row per input row: ``doc_id``, ``runs`` (array of ``start``, ``length`` and
    ``period`` in words, by start, then period) and ``collapsed``, the words joined
    by single spaces, of each run only its first period. Words are separated by
    ASCII white space. A null text counts as empty: no runs, an empty text.
    Repeated rows give repeated rows. A text is read whole by one task, which
    needs about 200 bytes a word if the text repeats itself.
    """
    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(_find, f"doc_id {kind}, runs array<{_RUN}>, collapsed string")


def run_digests(found: DataFrame) -> DataFrame:
    """One line per text from the result of ``periodic_runs``.

    ``n_runs``; ``start``, ``length``, ``period`` and ``exponent_milli`` (a thousand
    times length by period, rounded down) of the run with most periods, the first
    such by start, then period, null without runs; and SHA-256 digests of the list
    of runs and of the collapsed text.
    """
    more = lambda a, b: a["length"] * b["period"] > b["length"] * a["period"]
    first = F.get("runs", 0)
    most = F.aggregate("runs", first, lambda best, run: F.when(more(run, best), run).otherwise(best))
    line = lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))
    return found.withColumn("most", most).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "most.start", "most.length", "most.period",
        F.floor(F.col("most.length") * 1000 / F.col("most.period")).alias("exponent_milli"),
        F.sha2(F.array_join(F.transform("runs", line), ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
