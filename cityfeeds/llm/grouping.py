"""Groups of rows that may be linked: cells of bounded size, and connected components."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cityfeeds.session import fresh_dir, shared_root


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written to the cluster's shared folder and read again.

    Cuts the lineage: a lost executor costs a re-read, not a recomputation.
    """
    path = fresh_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def unused(name: str, *frames: DataFrame) -> str:
    """``name``, with underscores before it until no column of ``frames`` has it."""
    taken = {c.lower() for df in frames for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def cells(df: DataFrame, key: str, member: str | Column, size: int | Column) -> DataFrame:
    """Deal the rows of each ``key`` into cells in which every two rows of the key meet.

    A key with up to ``size`` rows is one cell. A larger one is split into
    blocks of about ``size`` rows and gets a cell for each pair of blocks, so
    no task ever holds a whole large group. Keys with one row give nothing.
    Adds ``cell`` (number), ``block`` and ``paired`` (true in a cell of two blocks).
    """
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("in_key")).where("in_key > 1")
    blocks = F.ceil(F.col("in_key") / F.lit(size))
    member = F.col(member) if isinstance(member, str) else member
    return (
        df.join(counts, key)
        .withColumn("blocks", blocks)
        .withColumn("block", F.pmod(F.xxhash64(member, F.lit("block")), F.col("blocks")))
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
        .withColumn("cell", F.xxhash64(key, F.least("block", "other"), F.greatest("block", "other")))
        .withColumn("paired", F.col("block") != F.col("other"))
        .drop("in_key", "blocks", "other", key)
    )


def by_cell(df: DataFrame) -> DataFrame:
    """Bring the rows of each cell together, one cell after the other."""
    return df.repartition("cell").sortWithinPartitions("cell")


def whole_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Rows sorted by ``cell``, in tables that never cut a cell, and where the cells begin (and end)."""

    def bounded(held: list[pa.RecordBatch]) -> tuple[pa.Table, np.ndarray]:
        table = pa.Table.from_batches(held).combine_chunks()
        keys = table["cell"].to_numpy()
        return table, np.concatenate(([0], np.flatnonzero(np.diff(keys)) + 1, [len(keys)]))

    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column("cell").to_numpy()
        cut = int(np.argmax(keys == keys[-1]))
        if held and (cut or held[-1].column("cell")[-1].as_py() != keys[0]):
            yield bounded([*held, batch.slice(0, cut)] if cut else held)
            held = []
        elif cut:
            yield bounded([batch.slice(0, cut)])
        held.append(batch.slice(cut))
    if held:
        yield bounded(held)


def components(edges: DataFrame) -> DataFrame:
    """The smallest member of each node's connected component: ``node``, ``component``.

    ``edges`` has the columns ``a`` and ``b``. Alternates two steps until
    nothing changes: link larger neighbours to the smallest one, then smaller
    ones. Every step is a grouped minimum and a join, so a node with very many
    neighbours is pre-aggregated and its join partition can be split.
    """
    shared_root(edges.sparkSession)
    edges = edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    before = None
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        large = large.where("a != b").distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a")
        edges = (
            small.select(F.col("b").alias("a"), F.col("m").alias("b"))
            .union(least.select("a", F.col("m").alias("b")))
            .where("a != b").distinct().checkpoint()
        )
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    roots = edges.select(F.col("b").alias("node")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots.select("node", F.col("node").alias("component")))

