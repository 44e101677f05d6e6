"""Near-duplicate documents: MinHash bands, odd sketches, exact confirmation.

1. Every text becomes its set of word shingles, 128 MinHash samples of it, and
   an odd sketch: a 512-bit bitmap in which each sample flips one bit. Two
   sketches differ in few bits exactly when few samples differ, so the
   population count of their XOR estimates high similarities well.
2. Documents with the same set are one representative from here on.
3. Representatives that share a band of four samples meet in a cell; those
   whose sketches are close enough belong to one coarse cluster. The margin is
   four standard deviations below the threshold, so the clusters contain the
   true links.
4. Inside each cluster the full shingle sets decide which links are real.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cityfeeds.llm import words
from cityfeeds.llm.grouping import by_cell, cells, components, stored, whole_cells

SAMPLES, BANDS, BAND_ROWS, SKETCH_BITS = 128, 20, 4, 512
CELL_ROWS = 4000
SIGNATURE = "doc_id long, text_id long, n_shingles long, set_id long, bands array<long>, sketch binary"


def _shingles(batch: pa.RecordBatch, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of every text, one text after the other, and where each begins."""
    data, offsets = words.flat_texts(batch.column("text"))
    hashes, starts, _ = words.runs(data, offsets, words.LOWER_WORDS)
    bounds = words.per_text(starts, offsets)
    found, at = words.windows(hashes, bounds, width)
    owner = words.text_of(bounds)
    text = owner[at]
    short = np.flatnonzero((np.diff(bounds) > 0) & (np.diff(bounds) < width))
    if len(short):  # the whole sequence is the one shingle
        whole = np.ones(len(short), dtype=np.uint64)
        for k in range(width - 1):
            more = np.diff(bounds)[short] > k
            whole[more] = whole[more] * np.uint64(words.BASE) + hashes[bounds[short[more]] + k]
        found = np.concatenate((found, words.mixed(whole)))
        text = np.concatenate((text, short))
    order = np.lexsort((found, text))
    found, text = found[order], text[order]
    fresh = np.ones(len(found), dtype=bool)
    fresh[1:] = (found[1:] != found[:-1]) | (text[1:] != text[:-1])
    found, text = found[fresh], text[fresh]
    return found, np.searchsorted(text, np.arange(batch.num_rows + 1))


def _set_ids(sets: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """A number for each text's whole set; equal sets have equal numbers. Empty sets have 0."""
    sums = np.zeros(len(sets) + 1, dtype=np.uint64)
    np.cumsum(words.mixed(sets), out=sums[1:])
    return (sums[bounds[1:]] - sums[bounds[:-1]]).view(np.int64)


def _signatures(width: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        odd = words.mixed(np.arange(1, SAMPLES + 1, dtype=np.uint64)) | np.uint64(1)
        add = words.mixed(np.arange(1001, SAMPLES + 1001, dtype=np.uint64))
        for batch in words.slices(batches, size=1 << 20):
            sets, bounds = _shingles(batch, width)
            sizes = np.diff(bounds)
            full = np.flatnonzero(sizes)
            samples = np.zeros((batch.num_rows, SAMPLES), dtype=np.uint64)
            if len(full):
                at = bounds[:-1][full]
                for k in range(SAMPLES):
                    # the high half of a product depends on all lower bits
                    samples[full, k] = np.minimum.reduceat((sets * odd[k] + add[k]) >> np.uint64(20), at)
            bands = np.zeros((batch.num_rows, BANDS), dtype=np.uint64)
            for r in range(BAND_ROWS):
                bands = words.mixed(bands + samples[:, r : BANDS * BAND_ROWS : BAND_ROWS] + np.arange(BANDS, dtype=np.uint64))
            bit = (words.mixed(samples + add) % np.uint64(SKETCH_BITS)).astype(np.int64)
            flips = np.bincount((bit + np.arange(batch.num_rows)[:, None] * SKETCH_BITS).ravel(), minlength=batch.num_rows * SKETCH_BITS)
            sketch = np.packbits((flips & 1).astype(bool).reshape(-1, SKETCH_BITS), axis=1)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"), batch.column("text_id"), pa.array(sizes, pa.int64()), pa.array(_set_ids(sets, bounds)),
                    pa.ListArray.from_arrays(np.arange(0, bands.size + 1, BANDS, dtype=np.int32), bands.ravel().view(np.int64)),
                    pa.array([x.tobytes() for x in sketch], pa.binary()),
                ],
                names=["doc_id", "text_id", "n_shingles", "set_id", "bands", "sketch"],
            )

    return run


def _linked(count: int, near: Callable[[int, np.ndarray], np.ndarray]) -> np.ndarray:
    """The first member of each member's component; ``near(i, others)`` tells which others i links to.

    Grows one component at a time. Members already reached are never compared
    again with each other, so a dense group costs about one pass.
    """
    first = np.arange(count)
    left = np.arange(count)
    while len(left):
        seed, left = left[0], left[1:]
        waiting = [seed]
        while waiting and len(left):
            hit = near(waiting.pop(), left)
            reached = left[hit]
            first[reached] = seed
            waiting.extend(reached)
            left = left[~hit]
    return first


def _edges(members: np.ndarray, first: np.ndarray) -> pa.RecordBatch:
    off = first != np.arange(len(first))
    return pa.RecordBatch.from_arrays([pa.array(members[off]), pa.array(members[first[off]])], names=["a", "b"])


def _sketch_links(similarity: float) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    differing = SAMPLES * (1 - similarity) + 4 * math.sqrt(SAMPLES * similarity * (1 - similarity))
    limit = SKETCH_BITS / 2 * (1 - math.exp(-4 * differing / SKETCH_BITS)) + 8

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, bounds in whole_cells(batches):
            ids = table["set_id"].to_numpy()
            sketches = np.frombuffer(b"".join(table["sketch"].to_pylist()), dtype=np.uint64).reshape(len(ids), -1)
            sizes = table["n_shingles"].to_numpy()
            first = np.arange(len(ids))
            for a, b in zip(bounds[:-1], bounds[1:], strict=True):
                s, n = sketches[a:b], sizes[a:b]

                def near(i: int, others: np.ndarray, s=s, n=n) -> np.ndarray:
                    close = np.bitwise_count(s[others] ^ s[i]).sum(axis=1, dtype=np.int64) <= limit
                    return close & (np.minimum(n[others], n[i]) >= similarity * np.maximum(n[others], n[i]) - 1e-6)

                first[a:b] = a + _linked(b - a, near)
            yield _edges(ids, first)

    return run


def _exact_links(width: int, percent: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, bounds in whole_cells(batches):
            ids = table["set_id"].to_numpy()
            first = np.arange(len(ids))
            parts = [_shingles(x, width) for x in words.slices(iter(table.select(["text"]).to_batches()))]
            sets = [s[i:j] for s, at in parts for i, j in zip(at[:-1], at[1:], strict=True)]
            # where a doc_id is repeated with another text, that text's set is not the one meant
            found = np.concatenate([_set_ids(s, at) for s, at in parts])
            sets = [s if ok else s[:0] for s, ok in zip(sets, found == ids, strict=True)]
            for a, b in zip(bounds[:-1], bounds[1:], strict=True):
                at = a + np.flatnonzero([len(x) > 0 for x in sets[a:b]])
                if len(at) < 2:
                    continue
                own = [sets[i] for i in at]
                sizes = np.array([len(x) for x in own])
                # number the shingles of the cell, so that membership is one lookup
                names, codes = np.unique(np.concatenate(own), return_inverse=True)
                codes = codes.astype(np.int32)
                starts = np.concatenate(([0], np.cumsum(sizes)))
                marked = np.zeros(len(names), dtype=bool)

                def near(i: int, others: np.ndarray, sizes=sizes, codes=codes, starts=starts, marked=marked) -> np.ndarray:
                    mine = codes[starts[i] : starts[i + 1]]
                    marked[mine] = True
                    if len(others) * 2 > len(sizes):
                        shared = np.add.reduceat(marked[codes].astype(np.int32), starts[:-1])[others]
                    else:
                        shared = np.array([np.count_nonzero(marked[codes[starts[k] : starts[k + 1]]]) for k in others])
                    marked[mine] = False
                    return 100 * shared >= percent * (sizes[i] + sizes[others] - shared)

                first[at] = at[_linked(len(at), near)]
            yield _edges(ids, first)

    return run


def near_duplicates(documents: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Groups of documents whose shingle sets overlap by ``percent`` of their union or more.

    ``documents`` needs ``doc_id`` and ``text``; other columns are ignored.
    Returns a row per input row: ``doc_id``, ``text_id`` (tells apart repeated
    ids with other texts), ``n_shingles`` (size of the set of
    ``width``-word shingles), ``component_id`` (smallest doc_id of the group)
    and ``kept`` (whether the document is that one). Links chain: a group is
    everything reachable. A text of fewer words is one shingle; an empty or
    null text has none and stands alone, as does a row whose doc_id is null
    (its component_id is null and it is kept). Repeated rows get equal results.
    """
    texts = documents.select(F.col("doc_id").cast("long"), "text")
    named_texts = texts.withColumn("text_id", F.xxhash64(F.coalesce("text", F.lit(""))))
    signatures = stored(named_texts.mapInArrow(_signatures(width), SIGNATURE), "signatures")
    named = signatures.where("doc_id is not null and n_shingles > 0")
    same = stored(
        named.groupBy("set_id").agg(
            F.min("doc_id").alias("doc_id"), F.max("n_shingles").alias("n_shingles"),
            F.min_by("bands", "doc_id").alias("bands"), F.min_by("sketch", "doc_id").alias("sketch"),
        ),
        "distinct-sets",
    )
    banded = same.select("set_id", F.explode("bands").alias("band"))
    met = cells(banded, "band", "set_id", CELL_ROWS).join(same.select("set_id", "n_shingles", "sketch"), "set_id")
    close = by_cell(met.select("cell", "set_id", "n_shingles", "sketch")).mapInArrow(_sketch_links(percent / 100), "a long, b long")
    coarse = components(close).withColumnRenamed("node", "set_id")

    meeting = cells(coarse, "component", "set_id", CELL_ROWS).join(same.select("set_id", "doc_id"), "set_id")
    full = by_cell(meeting.select("cell", "set_id", "doc_id").join(texts, "doc_id"))
    links = components(full.mapInArrow(_exact_links(width, percent), "a long, b long")).withColumnRenamed("node", "set_id")

    grouped = same.select("set_id", "doc_id").join(links, "set_id", "left").withColumn("component", F.coalesce("component", "set_id"))
    least = grouped.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return (
        signatures.select("doc_id", "text_id", "n_shingles", "set_id")
        .join(grouped.join(least, "component").select("set_id", "component_id"), "set_id", "left")
        .select(
            "doc_id", "text_id", "n_shingles",
            F.when((F.col("n_shingles") > 0) & F.col("doc_id").isNotNull(), F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"),
        )
        .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
    )
