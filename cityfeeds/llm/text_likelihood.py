"""How likely each text is under a model of the whole corpus.

The model predicts the running text bit by bit, from contexts that reach into
earlier words and from the counts of words (see ``context_mixing``). All training
texts teach all parts of it. They are dealt into two halves, equal texts
together: one pass counts what follows each context in each half, another
measures how well the counts of one half predict the texts of the other, which
they don't know. The mixing weights are fitted to that.

Training texts may come in groups, such as languages. Each group then has word
counts of its own. The group of a text to be scored is never looked at: it is
guessed from the text's frequent words, and naming the guess costs as much as
the group is rare.

Words that make up at least one in ``FREQUENT`` tokens are at most that many;
they go to all tasks. Texts list only their rarer words for a join.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cityfeeds.llm import words
from cityfeeds.llm.context_mixing import (
    CELLS, END, GAP, LINES, LOWER, ORDERS, BitMixer, Spelled, count_digits, count_outcomes, letter_code, logits, mixed_logs, spelled,
)
from cityfeeds.llm.grouping import stored

FREQUENT = 400_000
END_KEY = 1
GROUPS = 8
_CHUNK = 1 << 16
SUMS = ["row", "doc_id", "train", "key", "n", "size", "known", "base", "score"]


def _tokens(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    data, offsets = words.flat_texts(batch.column("text"))
    hashes, starts, ends = words.runs(data, offsets, words.LOWER_WORDS)
    return data, hashes.view(np.int64), starts, ends, words.text_of(words.per_text(starts, offsets))


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Distinct words of a stretch of texts, with their number in training texts."""
    for batch in words.slices(batches, size=8 << 20):
        _, hashes, _, _, text = _tokens(batch)
        train = batch.column("train").to_numpy(zero_copy_only=False)
        group = batch.column("group").to_numpy()
        _, at, back = np.unique(words.within(group[text], hashes.view(np.uint64)), return_index=True, return_inverse=True)
        keys = hashes[at]
        counts = np.bincount(back, train[text], minlength=len(keys)).astype(np.int64)
        names = ["key", "group", "count"]
        yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(group[text[at]]), pa.array(counts)], names=names)
        ends = np.bincount(group, train, minlength=GROUPS).astype(np.int64)
        end = [pa.array(np.full(GROUPS, END_KEY)), pa.array(np.arange(GROUPS, dtype=np.int32)), pa.array(ends)]
        yield pa.RecordBatch.from_arrays(end, names=names)


def _spelled(batch: pa.RecordBatch, group: np.ndarray) -> Spelled:
    data, hashes, starts, ends, text = _tokens(batch)
    bounds = np.searchsorted(text, np.arange(batch.num_rows + 1))
    return spelled(data, hashes.view(np.uint64), starts, ends, bounds, group)


def _counts(count: Callable[..., None], size: int, tables: tuple[np.ndarray, ...]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, dtype=np.int32)
        for batch in words.slices(batches):
            count(_spelled(batch, batch.column("group").to_numpy()), *tables, total)
        for k, x in enumerate(total.reshape(-1, _CHUNK)):
            if x.any():  # bytes of equal weight together: most are zero and compress well
                planes = np.ascontiguousarray(x.view(np.uint8).reshape(-1, 4).T)
                yield pa.RecordBatch.from_arrays([pa.array([k], pa.int32()), pa.array([planes.tobytes()])], names=["chunk", "counts"])

    return run


def _add_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    parts: dict[int, np.ndarray] = {}
    for batch in batches:
        for k, x in zip(batch.column("chunk"), batch.column("counts"), strict=True):
            planes = np.frombuffer(x.as_buffer(), dtype=np.uint8).reshape(4, -1)
            own = np.ascontiguousarray(planes.T).view(np.int32)[:, 0]
            parts[k.as_py()] = parts.get(k.as_py(), 0) + own.astype(np.float32)
    for k, x in parts.items():
        yield pa.RecordBatch.from_arrays([pa.array([k], pa.int32()), pa.array([x.tobytes()])], names=["chunk", "counts"])


def _all_counts(texts: DataFrame, count: Callable[..., None], size: int, *tables: np.ndarray) -> np.ndarray:
    """What ``count`` adds up over all ``texts``, in a table of ``size`` numbers."""
    schema = "chunk int, counts binary"
    merged = texts.mapInArrow(_counts(count, size, tables), schema).repartition("chunk").mapInArrow(_add_chunks, schema)
    counts = np.zeros((size // _CHUNK, _CHUNK), dtype=np.float32)
    for chunk, part in merged.toLocalIterator():
        counts[chunk] = np.frombuffer(part, dtype=np.float32)
    return counts.ravel()


def _letters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each byte occurs in words, and an end for each text."""
    total, ends = np.zeros(256, dtype=np.int64), 0
    for batch in words.slices(batches):
        total += np.bincount(words.flat_texts(batch.column("text"))[0], minlength=256)
        ends += batch.num_rows
    total[list(words.SPACES)] = 0
    total[END] = ends
    yield pa.RecordBatch.from_arrays([pa.array(LOWER.astype(np.int32)), pa.array(total)], names=["letter", "count"])


def _sums(keys: np.ndarray, counts: np.ndarray, by_group: np.ndarray, totals: np.ndarray, mixer: BitMixer, code: np.ndarray, table: np.ndarray):
    """Per text: its score, and sums over its frequent words; and a row for each of its other words."""
    used = np.flatnonzero(totals) if totals.any() else np.array([GROUPS - 1])
    price = np.log10((totals + 1) / (totals + 1).sum()) if len(used) > 1 else np.zeros(GROUPS)
    chances = np.log10((by_group[:, used] + 0.5) / (totals[used] + len(keys)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in words.slices(batches):
            n = batch.num_rows
            _, hashes, starts, ends, text = _tokens(batch)
            size = np.bincount(text, ends - starts + 1, minlength=n).astype(np.int64)
            hashes, text = np.concatenate((hashes, np.full(n, END_KEY))), np.concatenate((text, np.arange(n)))
            distinct, back = np.unique(hashes, return_inverse=True)
            place = np.minimum(np.searchsorted(keys, distinct), len(keys) - 1)
            place = np.where(keys[place] == distinct, place, -1)[back]
            hit = place >= 0
            add = lambda x: np.bincount(text[hit], x[place[hit]], minlength=n)
            group = used[np.argmax([add(chances[:, k]) + price[g] for k, g in enumerate(used)], axis=0)]
            score = mixer.scores(_spelled(batch, group), code, table) + price[group]
            (rows, rare), times = _rare(text[~hit], hashes[~hit])
            known = add((counts > 0).astype(np.int64)).astype(np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), batch.column("doc_id"), batch.column("train"), pa.nulls(n, pa.int64()), pa.array(np.bincount(text, minlength=n)), pa.array(size), pa.array(known), pa.array(add(np.log10(counts + 1.0))), pa.array(score)],
                names=SUMS,
            )
            if m := len(times):
                none = [pa.nulls(m, kind) for kind in (pa.int64(), pa.int64(), pa.float64(), pa.float64())]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("row").take(pa.array(rows)), pa.nulls(m, batch.column("doc_id").type), pa.nulls(m, pa.bool_()), pa.array(rare), pa.array(times), *none], names=SUMS
                )

    return run


def _rare(text: np.ndarray, hashes: np.ndarray) -> tuple[tuple[np.ndarray, np.ndarray], np.ndarray]:
    own = words.within(text, hashes.view(np.uint64))
    _, at, counts = np.unique(own, return_index=True, return_counts=True)
    return (text[at], hashes[at]), counts


def text_likelihoods(documents: DataFrame, held_out: Column, group: str | None = None) -> DataFrame:
    """Log10 probability of every text, by plain word counts and by the model.

    ``documents`` needs ``doc_id``, ``text`` and the column ``group``, if given;
    the model learns from the rows where ``held_out`` is not true. The largest
    groups have counts of their own, all others (and null) share the last. Words
    are compared with A-Z in lower case. Returns a row per input row:
    ``doc_id``, ``held_out``, ``n_tokens`` (words and an end), ``n_known`` (of
    them, seen in training), ``train_tokens``, ``base_score`` (add-one word
    counts), ``score`` and ``bits_per_byte`` (the model's bits for each byte of
    the words and of one gap after each). A null or empty text is just the end.
    """
    train = (~F.coalesce(held_out, F.lit(False))).alias("train")
    number = F.lit(GROUPS - 1)
    if group:
        largest = documents.where(F.col(group).isNotNull()).groupBy(group).count().orderBy(F.desc("count"), group).limit(GROUPS - 1)
        for g, row in enumerate(largest.collect()):
            number = F.when(F.col(group) == row[0], g).otherwise(number)
    texts = documents.select("text", train, number.cast("int").alias("group"))
    vocabulary = stored(
        texts.mapInArrow(_count_words, "key long, group int, count long").groupBy("key")
        .agg(F.sum("count").alias("count"), *(F.sum(F.when(F.col("group") == g, F.col("count")).otherwise(0)).alias(f"count{g}") for g in range(GROUPS))),
        "vocabulary",
    )
    names = ["count", *(f"count{g}" for g in range(GROUPS))]
    total, *totals, distinct = vocabulary.agg(*(F.coalesce(F.sum(c), F.lit(0)) for c in names), F.count_if(F.col("count") > 0)).first()

    training = texts.where("train")
    letters = np.zeros(256)
    for letter, count in training.select("text").mapInArrow(_letters, "letter int, count long").groupBy("letter").agg(F.sum("count")).collect():
        letters[letter] = count
    letters[GAP] = total - letters[END]
    code = letter_code(letters)
    half = F.pmod(F.xxhash64(F.coalesce("text", F.lit("")), F.lit("half")), F.lit(2))  # equal texts together
    halves = [training.where(half == k) for k in range(2)]
    counts = [_all_counts(texts, count_digits, 16 * ORDERS * LINES, code) for texts in halves]
    outcomes = sum(_all_counts(texts, count_outcomes, CELLS, code, logits(others)) for texts, others in zip(halves, reversed(counts), strict=True))
    mixer, table = BitMixer(mixed_logs(outcomes)), logits(counts[0] + counts[1])

    frequent = vocabulary.where((F.col("count") * FREQUENT >= total) & (F.col("count") > 0)).orderBy("key").toArrow()  # at most FREQUENT rows
    known = frequent if len(frequent) else vocabulary.limit(1).toArrow()
    by_group = np.stack([known[c].to_numpy() for c in names[1:]], axis=1)
    kind = dict(documents.dtypes)["doc_id"]
    parts = stored(
        documents.select(F.monotonically_increasing_id().alias("row"), "doc_id", train, "text").mapInArrow(
            _sums(known["key"].to_numpy(), known["count"].to_numpy(), by_group, np.array(totals), mixer, code, table),
            f"row long, doc_id {kind}, train boolean, key long, n long, size long, known long, base double, score double",
        ),
        "text-sums",
    )
    rare = (
        parts.where("key is not null").select("row", "key", "n").join(vocabulary.select("key", "count"), "key").groupBy("row")
        .agg(F.sum(F.when(F.col("count") > 0, F.col("n")).otherwise(0)).alias("more_known"), F.sum(F.log10(F.col("count") + 1) * F.col("n")).alias("more_base"))
    )
    whole = lambda c: F.col(c) + F.coalesce(f"more_{c}", F.lit(0))
    return parts.where("key is null").join(rare, "row", "left").select(
        "doc_id", (~F.col("train")).alias("held_out"), F.col("n").alias("n_tokens"), whole("known").alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"), (whole("base") - F.col("n") * float(np.log10(total + distinct + 1))).alias("base_score"),
        "score", (-F.col("score") * float(np.log2(10)) / F.greatest("size", F.lit(1))).alias("bits_per_byte"),
    )
