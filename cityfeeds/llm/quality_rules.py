"""Quality rules whose cutoffs come with a guarantee.

Each document is measured once, by several rules. How far its worst measure lies
above what is typical of its stratum (for example its language) is its harm.
Documents above a cutoff are rejected, one cutoff for all rules of a stratum.
Labelled good documents show how many a cutoff would wrongly reject; it is used
only if an exact binomial test bounds that share. Cutoffs are tried from the
loosest to the tightest and the search stops at the first that fails, which
needs no further correction; only the number of strata divides the error level.
What is typical is taken from all documents, whatever their labels, so that the
choice of labelled ones doesn't move the cutoffs that are tried.
With very few labels no cutoff passes and the rules reject nothing.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cityfeeds.llm import words
from cityfeeds.llm.grouping import stored

SYMBOLS = b"#*$%&|<>"
WINDOW = 5
BINS = 64
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_upper", "n_exclamations"]


def _flags(chosen: bytes) -> np.ndarray:
    table = np.zeros(256, dtype=np.int64)
    table[list(chosen)] = 1
    return table


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    symbol, upper, mark = _flags(SYMBOLS), _flags(bytes(range(65, 91))), _flags(b"!")
    chars = np.ones(256, dtype=np.int64)
    chars[0x80:0xC0] = 0  # continuation bytes of a character
    chars[list(words.SPACES)] = 0
    for batch in words.slices(batches):
        n = batch.num_rows
        data, offsets = words.flat_texts(batch.column("text"))

        def total(table: np.ndarray, data=data, offsets=offsets) -> np.ndarray:
            sums = np.zeros(len(data) + 1, dtype=np.int64)
            np.cumsum(table[data], out=sums[1:])
            return sums[offsets[1:]] - sums[offsets[:-1]]

        hashes, starts, _ = words.runs(data, offsets, words.WORDS)
        bounds = words.per_text(starts, offsets)

        lines, first, end = words.runs(data, offsets, words.LINES)
        with_word = np.searchsorted(starts, end) > np.searchsorted(starts, first)
        lines, first = lines[with_word], first[with_word]
        text = words.text_of(words.per_text(first, offsets))
        known, at = np.unique(words.within(text, lines), return_index=True)
        dup_lines = np.bincount(text, minlength=n) - np.bincount(text[at], minlength=n)

        found, at = words.windows(hashes, bounds, WINDOW)
        keys = words.within(words.text_of(bounds)[at], found)
        order = np.argsort(keys)
        same = keys[order][1:] == keys[order][:-1]
        twice = np.zeros(len(keys), dtype=bool)
        twice[order[1:][same]] = True
        twice[order[:-1][same]] = True
        cover = np.zeros(len(hashes) + 1, dtype=np.int64)
        np.add.at(cover, at[twice], 1)
        np.add.at(cover, at[twice] + WINDOW, -1)
        covered = np.concatenate(([0], np.cumsum(np.cumsum(cover[:-1]) > 0)))
        repeat = covered[bounds[1:]] - covered[bounds[:-1]]

        counts = [np.diff(bounds), total(chars), total(symbol), dup_lines, repeat, total(upper), total(mark)]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("stratum"), *(pa.array(x, pa.int64()) for x in counts)],
            names=["doc_id", "stratum", *COUNTS],
        )


def _bins() -> dict[str, Column]:
    """Each rule's measure of a document as a bin from 0 (harmless) to ``BINS`` - 1."""
    words_, chars = F.greatest("n_words", F.lit(1)), F.greatest("word_chars", F.lit(1))
    share = {
        "symbols": F.col("n_symbols") / words_ / 2,
        "exclamations": F.col("n_exclamations") / words_ / 2,
        "capitals": F.col("n_upper") / chars,
        "repeated_lines": F.col("n_dup_lines") / words_ * 4,
        "repeated_words": F.col("n_repeat_words") / words_,
        "long_words": F.col("word_chars") / words_ / 64,
    }
    return {k: F.least(F.floor(v * BINS), F.lit(BINS - 1)).cast("int") for k, v in share.items()}


def binomial_tail(hits: int, trials: int, share: float) -> float:
    """Probability of at most ``hits`` in ``trials`` if each has probability ``share``."""
    if hits >= trials:
        return 1.0
    k = np.arange(hits)
    steps = np.log(trials - k) - np.log(k + 1) + np.log(share) - np.log1p(-share)
    logs = trials * np.log1p(-share) + np.concatenate(([0.0], np.cumsum(steps)))
    top = logs.max()
    return float(np.exp(top) * np.exp(logs - top).sum())


def _cutoffs(loss: float, level: float):
    def choose(found: pd.DataFrame) -> pd.DataFrame:
        """The tightest safe cutoff of one stratum; ``BINS`` when none is safe."""
        good = np.zeros(BINS, dtype=np.int64)
        np.add.at(good, found["harm"].to_numpy(), found["good"].to_numpy())
        tests = level / int(found["tests"].iloc[0])
        cutoff, trials = BINS, int(good.sum())
        rejected = np.cumsum(good[::-1])[::-1]
        while cutoff > 1 and binomial_tail(int(rejected[cutoff - 1]), trials, loss) <= tests:
            cutoff -= 1
        return pd.DataFrame({"of": [found["stratum"].iloc[0]], "cutoff": [cutoff]})

    return choose


def quality_verdicts(documents: DataFrame, labels: DataFrame, stratum: str = "lang", loss: float = 0.02, level: float = 0.05) -> DataFrame:
    """Measures of every document, and whether it is kept.

    ``documents`` needs ``doc_id``, ``text`` and the ``stratum`` column (null is
    a stratum of its own); ``labels`` needs ``doc_id`` and ``quality`` (1: good;
    other values and nulls are not used). All rules together reject at most the
    share ``loss`` of a stratum's good documents, with confidence 1 - ``level``.

    Returns a row per input row: ``doc_id``, ``stratum``, the counts,
    ``base_failed`` (fewer than 10 words, or over a fifth of the words in
    repeated five-word windows) and ``kept``. A null or empty text has no words
    and so fails. Repeated rows get equal verdicts.
    """
    schema = f"doc_id {dict(documents.dtypes)['doc_id']}, stratum string, " + ", ".join(f"{c} long" for c in COUNTS)
    measured = stored(
        documents.select("doc_id", F.col(stratum).cast("string").alias("stratum"), "text").mapInArrow(_measure, schema), "text-measures"
    )
    rules = _bins()
    base_failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    known_good = labels.where("quality = 1").select("doc_id").distinct()
    typical = stored(measured.where(~base_failed).groupBy(F.col("stratum").alias("of")).agg(*(F.floor(F.median(v)).cast("int").alias(k) for k, v in rules.items())), "typical-measures")
    harm = F.greatest(F.lit(0), *(v - F.coalesce(k, F.lit(0)) for k, v in rules.items()))
    same = F.col("stratum").eqNullSafe(F.col("of"))
    judged = measured.join(typical, same, "left").select("doc_id", "stratum", *COUNTS, base_failed.alias("base_failed"), harm.alias("harm"))
    counts = judged.where("not base_failed").join(known_good, "doc_id", "left_semi").groupBy("stratum", "harm").agg(F.count(F.lit(1)).alias("good"))
    tests = measured.agg((F.count_distinct("stratum") + F.coalesce(F.max(F.col("stratum").isNull().cast("int")), F.lit(0))).alias("tests"))
    cutoffs = stored(
        counts.crossJoin(F.broadcast(tests))  # one row
        .groupBy("stratum").applyInPandas(_cutoffs(loss, level), "of string, cutoff int"),
        "quality-cutoffs",
    )
    kept = ~F.col("base_failed") & (F.col("harm") < F.coalesce("cutoff", F.lit(BINS)))
    return judged.join(cutoffs, same, "left").select("doc_id", "stratum", *COUNTS, "base_failed", kept.alias("kept"))
