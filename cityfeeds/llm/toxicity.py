"""Toxicity scores learned from confirmed toxic texts and unlabelled ones.

Nobody labels clean text exhaustively, so the negatives are unknown. With the
share of toxic texts known (the class prior), the risk on negatives is the risk
on unlabelled texts less the part that hidden positives cause. That estimate
can fall below zero when a model overfits; training then steps back instead
(the non-negative estimator).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cityfeeds.llm import words


@dataclass
class WordModel:
    """A logistic model over which words a text has. ``keys`` are sorted word hashes."""

    keys: np.ndarray
    weights: np.ndarray
    bias: float


def _distinct_words(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = words.flat_texts(batch.column("text"))
    hashes, starts, _ = words.runs(data, offsets, words.BARE_WORDS)
    text = words.text_of(words.per_text(starts, offsets))
    _, at = np.unique(words.within(text, hashes), return_index=True)
    at.sort()
    return hashes[at], text[at]


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in words.slices(batches):
        hashes, text = _distinct_words(batch)
        ends = np.searchsorted(text, np.arange(batch.num_rows + 1)).astype(np.int32)
        found = pa.ListArray.from_arrays(ends, hashes.view(np.int64))
        yield pa.RecordBatch.from_arrays([batch.column("toxic"), found], names=["toxic", "words"])


def fit_positive_unlabelled(
    positive: list[np.ndarray], unlabelled: list[np.ndarray], prior: float, steps: int = 400, rate: float = 0.1, shrink: float = 1e-5
) -> WordModel:
    """Minimise the non-negative risk over word sets. Words must tell the two groups apart significantly to count."""
    groups = [x for x in (positive, unlabelled) if x]
    if len(groups) < 2 or not 0 < prior < 1:
        return WordModel(np.zeros(0, np.uint64), np.zeros(0), float(np.log(max(prior, 1e-6) / max(1 - prior, 1e-6))))
    flat = [np.concatenate(x) for x in groups]
    owner = [np.repeat(np.arange(len(x)), [len(y) for y in x]) for x in groups]
    keys, codes = np.unique(np.concatenate(flat), return_inverse=True)
    codes = [codes[: len(flat[0])], codes[len(flat[0]) :]]
    n, m = len(positive), len(unlabelled)
    p, u = np.bincount(codes[0], minlength=len(keys)), np.bincount(codes[1], minlength=len(keys))
    both = (p + u) / (n + m)
    z = (p / n - u / m) / np.sqrt(np.maximum(both * (1 - both), 1e-12) * (1 / n + 1 / m))
    chosen = np.flatnonzero((np.abs(z) > 4) & (p + u >= 5))
    place = np.full(len(keys), -1)
    place[chosen] = np.arange(len(chosen))
    sides = [(place[c][place[c] >= 0], o[place[c] >= 0], len(g)) for c, o, g in zip(codes, owner, groups, strict=True)]

    weights = np.zeros(len(chosen) + 1)
    weights[-1] = np.log(prior / (1 - prior))
    first, second = np.zeros_like(weights), np.zeros_like(weights)
    for t in range(1, steps + 1):
        logits = [np.bincount(o, weights[c], minlength=k) + weights[-1] for c, o, k in sides]
        chance = [1 / (1 + np.exp(-x)) for x in logits]
        on_negatives = np.logaddexp(0, logits[1]).mean() - prior * np.logaddexp(0, logits[0]).mean()
        # slopes by logit: positives as positive, unlabelled as negative less hidden positives as negative
        as_positive, hidden, as_negative = prior * (chance[0] - 1) / n, -prior * chance[0] / n, chance[1] / m
        slopes = (as_positive + hidden, as_negative) if on_negatives >= 0 else (-hidden, -as_negative)
        slope = np.zeros_like(weights)
        for (c, o, _), x in zip(sides, slopes, strict=True):
            slope[:-1] += np.bincount(c, x[o], minlength=len(chosen))
            slope[-1] += x.sum()
        slope[:-1] += shrink * weights[:-1]
        first, second = 0.9 * first + 0.1 * slope, 0.999 * second + 0.001 * slope**2
        weights -= rate * (first / (1 - 0.9**t)) / (np.sqrt(second / (1 - 0.999**t)) + 1e-8)
    return WordModel(keys[chosen], weights[:-1], float(weights[-1]))


def _scores(model: WordModel):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        likely = np.zeros(1 << 16, dtype=bool)
        likely[(model.keys >> np.uint64(48)).astype(np.int64)] = True
        for batch in words.slices(batches):
            data, offsets = words.flat_texts(batch.column("text"))
            hashes, starts, _ = words.runs(data, offsets, words.BARE_WORDS)
            logits = np.full(batch.num_rows, model.bias)
            at = np.flatnonzero(likely[(hashes >> np.uint64(48)).astype(np.int64)])
            if len(at):
                text = words.text_of(words.per_text(starts, offsets))[at]
                place = np.minimum(np.searchsorted(model.keys, hashes[at]), len(model.keys) - 1)
                hit = model.keys[place] == hashes[at]
                pairs = np.unique(text[hit] * len(model.keys) + place[hit])
                logits += np.bincount(pairs // len(model.keys), model.weights[pairs % len(model.keys)], minlength=batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("held_out"), pa.array(1 / (1 + np.exp(-logits)))], names=["doc_id", "held_out", "score"])

    return run


def toxicity_scores(documents: DataFrame, labels: DataFrame, held_out: Column, positives: int = 10_000, unlabelled: int = 20_000) -> DataFrame:
    """Probability that each text is toxic.

    ``documents`` needs ``doc_id`` and ``text``; ``labels`` needs ``doc_id`` and
    ``toxic`` (1: confirmed). Only the text is an input of the score. Rows where
    ``held_out`` (an expression on ``documents``) is true teach nothing. The
    model is fitted on about ``positives`` confirmed texts and ``unlabelled``
    others, drawn by a hash of their id; the class prior is the toxic share of
    all labelled rows that are not held out. Returns a row per input row:
    ``doc_id``, ``held_out``, ``score``. Null and empty texts score as texts
    without any telling word. Without confirmed texts every score is near 0.
    """
    held_out = F.coalesce(held_out, F.lit(False))
    learned = documents.where(~held_out).select("doc_id", "text")
    known = labels.where("toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    share = known.join(learned.select("doc_id").distinct(), "doc_id").agg(F.sum("toxic").alias("toxic"), F.count(F.lit(1)).alias("rows")).first()
    toxic, rows = int(share["toxic"] or 0), int(share["rows"])
    others = max(1, documents.count() - toxic)
    drawn = F.pmod(F.xxhash64("doc_id", F.lit("drawn")), F.lit(1 << 30)) / float(1 << 30)
    confirmed = known.where("toxic = 1").where(drawn < positives / max(toxic, 1)).select("doc_id").withColumn("confirmed", F.lit(True))
    # about ``positives`` ids, however many texts there are: no text moves to be drawn
    sample = learned.join(F.broadcast(confirmed), "doc_id", "left").where(F.col("confirmed") | (drawn < unlabelled / others))
    # a confirmed text also stands for the hidden ones among the unlabelled
    sample = sample.select(F.coalesce("confirmed", F.lit(False)).alias("toxic"), "text", (drawn < unlabelled / others).alias("also"))
    found = sample.select((F.col("toxic").cast("int") + 2 * F.col("also").cast("int")).alias("toxic"), "text").mapInArrow(_features, "toxic int, words array<long>").toArrow()
    group = found["toxic"].to_numpy()
    sets = [np.asarray(x.values, dtype=np.int64).view(np.uint64) for x in found["words"]]
    model = fit_positive_unlabelled(
        [x for x, g in zip(sets, group, strict=True) if g & 1], [x for x, g in zip(sets, group, strict=True) if g & 2], toxic / rows if rows else 0.0
    )
    return documents.select("doc_id", held_out.alias("held_out"), "text").mapInArrow(
        _scores(model), f"doc_id {dict(documents.dtypes)['doc_id']}, held_out boolean, score double"
    )
