"""Links between nearly parallel vectors, by int8 tiles with exact error bounds.

Unit vectors are rounded to int8 steps of their own scale. A tile multiplies the
rounded vectors of two blocks. For each vector the length of its rounding error
is known, so the true cosine lies within a known distance of the tile's value:
pairs certainly below the threshold are dropped, and only the others are
computed again in double precision. The bound holds for every pair.

Every two vectors of a label meet in a tile, however large the label is: no link
is lost. Large labels are dealt into blocks, and each pair of blocks is a unit of
work, so the work grows with the square of a label but no task holds it whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cityfeeds.llm.grouping import by_cell, cells, components, stored, whole_cells

TILE_ROWS = 2000
BLOCK_NUMBERS = 1 << 22  # in the vectors of a block
STAR = "node long, other long, links long"


def _quantised(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Vectors rounded to int8 steps (held as float32 for the matrix product), and the lengths of their errors."""
    scale = np.abs(vectors).max(axis=1, keepdims=True) / 127
    whole = np.rint(vectors / scale).astype(np.int8) * scale
    return whole.astype(np.float32), np.linalg.norm(vectors - whole, axis=1).astype(np.float32)


def close_pairs(vectors: np.ndarray, threshold: float, rows: slice, columns: slice) -> tuple[np.ndarray, np.ndarray]:
    """Row and column numbers of all unit vectors with a cosine of ``threshold`` or more."""
    a, b = vectors[rows], vectors[columns]
    (qa, ea), (qb, eb) = _quantised(a), _quantised(b)
    # x.y = q.r + q.(y-r) + (x-q).y with |y| = 1 and |q| <= 1 + |x-q|: two more columns add the most that the errors can make
    most = np.column_stack((qa, ea, 1 + ea)) @ np.column_stack((qb, np.ones_like(eb), eb)).T
    i, j = np.nonzero(most >= np.float32(threshold - 1e-6 * (8 + vectors.shape[1])))
    hit = np.einsum("ij,ij->i", a[i], b[j]) >= threshold
    return i[hit] + rows.start, j[hit] + columns.start


def _tiles(threshold: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, bounds in whole_cells(batches):
            ids, copies, block, paired = (table[c].to_numpy() for c in ("node", "copies", "block", "paired"))
            values = table["vector"].combine_chunks().flatten().to_numpy()
            places = np.concatenate(([0], np.cumsum(pc.list_value_length(table["vector"]).to_numpy())))
            for a, b in zip(bounds[:-1], bounds[1:], strict=True):
                order = a + np.argsort(block[a:b], kind="stable")
                vectors = values[places[a] : places[b]].reshape(b - a, -1)[order - a]  # a cell has one length
                links, first, times = np.zeros(b - a, dtype=np.int64), np.arange(b - a), copies[order]
                for rows, columns in _tile_pairs(b - a, int(np.sum(block[a:b] == block[order[0]])) if paired[a] else None):
                    i, j = close_pairs(vectors, threshold, rows, columns)
                    i, j = i[i < j], j[i < j]
                    np.add.at(links, i, times[j])
                    np.add.at(links, j, times[i])
                    first = _joined(first, i, j)
                some = np.flatnonzero(links)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids[order[some]]), pa.array(ids[order[first[some]]]), pa.array(links[some])], names=["node", "other", "links"]
                )

    return run


def _tile_pairs(size: int, border: int | None) -> Iterator[tuple[slice, slice]]:
    """Tiles in which all pairs of ``size`` rows meet, or only those across the ``border`` of two blocks."""
    for s in range(0, size if border is None else border, TILE_ROWS):
        rows = slice(s, min(s + TILE_ROWS, size if border is None else border))
        for t in range(s if border is None else border, size, TILE_ROWS):
            yield rows, slice(t, min(t + TILE_ROWS, size))


def _joined(first: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """Component labels after the pairs ``i``, ``j`` are joined."""
    while True:
        a, b = first[i], first[j]
        apart = a != b
        if not apart.any():
            return first
        roots = np.arange(len(first))
        np.minimum.at(roots, np.maximum(a, b)[apart], np.minimum(a, b)[apart])
        while (roots[roots] != roots).any():
            roots = roots[roots]
        first = roots[first]


def vector_duplicates(vectors: DataFrame, threshold: float = 0.98) -> DataFrame:
    """Vectors linked with each other, within each label and length.

    ``vectors`` needs ``vec_id``, ``embedding`` (array of numbers) and ``label``. Returns a row per input row:
    ``vec_id``, ``n_links`` (other vectors with a cosine of ``threshold`` or
    more), ``component_id`` (smallest vec_id reachable by links) and ``kept``.
    A vector that is null, empty, zero, or has a null or non-finite component,
    or whose label is null, has no links and is its own component. Equal
    vectors are compared once and counted as often as they occur.
    """
    length = F.sqrt(F.aggregate("embedding", F.lit(0.0), lambda s, x: s + x.cast("double") * x.cast("double")))
    usable: Column = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf")))
    usable = F.coalesce(usable, F.lit(False)) & F.col("label").isNotNull() & F.col("vec_id").isNotNull()
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("label").cast("string"), F.when(usable, F.col("embedding")).alias("embedding"))
    rows = rows.withColumn("length", length).withColumn("embedding", F.when(F.col("length") > 0, F.col("embedding")))
    same = stored(
        rows.where("embedding is not null").groupBy("label", "embedding")
        .agg(F.min("vec_id").alias("vec_id"), F.count(F.lit(1)).alias("copies"), F.first("length").alias("length"))
        .select("label", "embedding", "vec_id", "copies", F.xxhash64("label", "embedding").alias("node"), F.transform("embedding", lambda x: x.cast("double") / F.col("length")).alias("vector")),
        "distinct-vectors",
    )
    met = same.select("node", "copies", "vector", F.xxhash64("label", F.size("vector")).alias("key"))
    block_rows = F.ceil(F.lit(BLOCK_NUMBERS) / F.size("vector"))
    found = stored(by_cell(cells(met, "key", "node", block_rows)).mapInArrow(_tiles(threshold), STAR), "vector-links")
    linked = components(found.select(F.col("node").alias("a"), F.col("other").alias("b")))
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    grouped = (
        same.select("label", "embedding", "vec_id", "node", "copies").join(links, "node", "left").join(linked, "node", "left")
        .withColumn("component", F.coalesce("component", "node"))
    )
    least = grouped.groupBy("component").agg(F.min("vec_id").alias("component_id"))
    grouped = grouped.join(least, "component").select(
        "label", "embedding", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "component_id"
    )
    return rows.join(grouped, ["label", "embedding"], "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"),
    ).withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))
