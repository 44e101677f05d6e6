"""Give conversations the order of turns that training needs, by the cheapest edits.

A conversation is in order if it is empty, or an optional system turn and then
pairs of a user's and an assistant's turn. Edits keep a turn, give it another role,
delete it or insert an empty one. Blank and repeated turns must go.

The grammar has a symbol for each pair of places in that order: what leads from
one to the other. The cell of a span of turns holds the cheapest edits for each
symbol, and of equally cheap ones those that come first by their initials. A single
turn's cell includes turns inserted before it. Two neighbouring cells make the cell of
both spans. As every way to cut a span gives the same cell, one cut is enough,
and spans double in length from level to level. All audits of a cell have as many
letters other than I and end in one, so none begins another, and the first stays
first whatever follows.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cityfeeds.llm.grouping import stored

# Places: 0 at the start, 1 after the system turn, 2 after a user's turn, 3 after an assistant's.
STEPS = {"s": {0: 1}, "u": {0: 2, 1: 2, 3: 2}, "a": {2: 3}}
COMPLETE = (0, 3)
REROLE, DELETE, INSERT, TRUNCATED = 2, 3, 2, 1
ROLES = {2: "user", 3: "assistant"}
_SPACE = " \t\n\x0b\x0c\r"
_SPAN_BITS = 10
# One letter a turn: its role's initial (or -), then whether it is whole, cut short or must go.
_CODES = {"sua-": "whole", "SUA_": "cut", "1230": "gone"}
_INITIAL = {code: initial for codes in _CODES for code, initial in zip(codes, "sua-", strict=True)}

Cell = dict[tuple[int, int], tuple[int, str]]


def _inserted() -> Cell:
    """The fewest turns to insert to get from one place to another."""
    found: Cell = {(p, p): (0, "") for p in range(4)}
    for _ in range(4):
        for (p, q), (cost, audit) in list(found.items()):
            for role in "ua":
                if q in STEPS[role]:
                    to = (p, STEPS[role][q])
                    found[to] = min(found.get(to, (99, "")), (cost + INSERT, audit + "I"))
    return found


_INSERTED = _inserted()


def _joined(left: Cell, right: Cell) -> Cell:
    out: Cell = {}
    for (p, r), (cost, audit) in left.items():
        for (s, q), (more, rest) in right.items():
            if r == s:
                best = out.get((p, q))
                if best is None or cost + more <= best[0]:
                    new = (cost + more, audit + rest)
                    out[p, q] = new if best is None else min(best, new)
    return out


@lru_cache(maxsize=None)
def _turn(code: str) -> Cell:
    edits: Cell = {(p, p): (DELETE, "D") for p in range(4)}
    if code not in "1230":
        extra = TRUNCATED if code in "SUA_" else 0
        for role, cost, name in [("u", REROLE, "R"), ("a", REROLE, "R"), (_INITIAL[code], 0, "K")]:
            for p, q in STEPS.get(role, {}).items():
                edits[p, q] = min(edits.get((p, q), (99, "")), (cost + extra, name))
    return _joined(_INSERTED, edits)


@lru_cache(maxsize=50_000)
def span_cell(codes: str) -> Cell:
    """The cell of a span of turns, from those of single turns upwards."""
    level = [_turn(c) for c in codes]
    while len(level) > 1:
        pairs = [_joined(level[k], level[k + 1]) for k in range(0, len(level) - 1, 2)]
        level = pairs + level[len(level) & ~1 :]
    return level[0]


def _cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kind = pa.list_(pa.struct([("p", pa.int32()), ("q", pa.int32()), ("cost", pa.int64()), ("audit", pa.string())]))
    for batch in batches:
        cells = [[{"p": p, "q": q, "cost": c, "audit": a} for (p, q), (c, a) in span_cell(codes).items()] for codes in batch.column("codes").to_pylist()]
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cells, kind)], names=[*batch.schema.names, "cell"])


def _edits(spans: list[tuple[int, int, str]], audit: str) -> Iterator[dict]:
    """For each span, what becomes of each of its turns: edits in order, with the roles they give."""
    pieces = re.findall("I*[KRD]|I+", audit)
    if len(pieces) > sum(len(codes) for *_, codes in spans):
        pieces[-2:] = ["".join(pieces[-2:])]  # turns inserted at the end go with the last one
    rest, place, before = iter(pieces), 0, ""
    for span, first, codes in spans:
        turns = []
        for code in codes:
            steps, initial = [], _INITIAL[code]
            for edit in next(rest):
                role = None
                if edit == "K":
                    place = STEPS[initial][place]
                elif edit != "D":
                    place = 3 if place == 2 else 2
                    role = ROLES[place]
                steps.append({"edit": edit, "role": role})
            turns.append({"illegal": bool(before) and before + initial not in ("su", "ua", "au"), "steps": steps})
            before = initial
        yield {"span": span, "first": first, "turns": turns}


def _paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join the cells of each conversation's spans, which arrive in order, and choose its edits."""
    steps = pa.list_(pa.struct([("edit", pa.string()), ("role", pa.string())]))
    kind = pa.list_(pa.struct([("illegal", pa.bool_()), ("steps", steps)]))
    id_type = None

    def rows() -> Iterator[dict]:
        nonlocal id_type
        for batch in batches:
            id_type = batch.schema.field("conv_id").type
            yield from batch.to_pylist()

    def packed(found: list[dict]) -> pa.RecordBatch:
        columns = [("conv_id", id_type), ("span", pa.int64()), ("first", pa.int64()), ("turns", kind)]
        return pa.RecordBatch.from_arrays([pa.array([r[n] for r in found], t) for n, t in columns], names=[n for n, _ in columns])

    found: list[dict] = []
    for conv_id, group in groupby(rows(), key=itemgetter("conv_id")):
        whole: Cell = {(0, 0): (0, "")}
        spans = []
        for r in group:
            spans.append((r["span"], r["first"], r["codes"]))
            whole = _joined(whole, {(c["p"], c["q"]): (c["cost"], c["audit"]) for c in r["cell"]})
        whole = _joined(whole, _INSERTED)
        _, audit = min(whole[0, q] for q in COMPLETE if (0, q) in whole)
        for edits in _edits(spans, audit):
            found.append({"conv_id": conv_id, **edits})
            if len(found) >= 2000:
                yield packed(found)
                found = []
    if found:
        yield packed(found)


def repair_turns(conversations: DataFrame) -> DataFrame:
    """Every turn with what becomes of it, and the inserted turns.

    ``conversations`` needs ``conv_id``, ``turn``, ``role`` and ``text``; other
    columns are ignored, and a null role or text counts as one space. Turns are in
    order of ``turn`` (nulls first), then role and text. Returns ``conv_id``,
    ``turn``, ``at`` and ``step`` (the order of rows), ``edit`` (K keep, R other role,
    D delete, I insert), the new ``role`` and ``text``, the ``fault`` (blank, duplicate,
    truncated or null) and whether the role may not follow that before it
    (``illegal``); the last two are null for inserted turns.

    Turns are numbered and parsed in spans of up to 1,024, so that a very long
    conversation is shared out; one task holds a few bytes for each of its turns.
    """
    rows = conversations.select(
        "conv_id", "turn", F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit(" ")).alias("text")
    )
    # The start of the text is enough to share out turns; long texts would burden the driver, which draws the borders.
    ranged = rows.repartitionByRange("conv_id", "turn", "role", F.left("text", F.lit(20)))
    numbered = stored(
        ranged.sortWithinPartitions("conv_id", "turn", "role", "text").withColumn("at", F.monotonically_increasing_id()), "conversation-turns"
    ).withColumn("span", F.shiftright("at", _SPAN_BITS))

    ending = F.right(F.rtrim(F.col("text"), F.lit(_SPACE)), F.lit(1))
    state = F.when(ending == "", "blank").when(ending.isin(".", "!", "?"), "whole").otherwise("truncated")
    content = F.sha2(F.concat_ws(":", F.length("role"), "role", "text"), 256)
    narrow = numbered.select("conv_id", "span", "at", F.left("role", F.lit(1)).alias("initial"), state.alias("state"), content.alias("content"))
    firsts = narrow.groupBy("conv_id", "content").agg(F.min("at").alias("at")).select("at", F.lit(True).alias("new"))
    fault = F.when(F.col("state") == "blank", "blank").when(F.col("new").isNull(), "duplicate").when(F.col("state") == "truncated", "truncated")
    kinds = F.when(fault.isNull(), "sua-").when(fault == "truncated", "SUA_").otherwise("1230")
    place = F.when(F.col("initial") == "s", 1).when(F.col("initial") == "u", 2).when(F.col("initial") == "a", 3).otherwise(4)
    coded = narrow.join(firsts, "at", "left").select("conv_id", "span", "at", fault.alias("fault"), F.substring(kinds, place, F.lit(1)).alias("code"))

    turns = F.array_sort(F.collect_list(F.struct("at", "code", "fault")))
    spans = coded.groupBy("conv_id", "span").agg(F.min("at").alias("first"), turns.alias("coded")).select(
        "conv_id", "span", "first", F.array_join("coded.code", "").alias("codes"), F.col("coded.fault").alias("faults")
    )
    spans = stored(spans, "conversation-spans")
    kind = conversations.schema["conv_id"].dataType.simpleString()
    key = f"conv_id {kind}, span long, first long"
    cells = spans.select("conv_id", "span", "first", "codes").mapInArrow(
        _cells, f"{key}, codes string, cell array<struct<p:int,q:int,cost:long,audit:string>>"
    )
    edits = cells.repartition("conv_id").sortWithinPartitions("conv_id", "span").mapInArrow(
        _paths, f"{key}, turns array<struct<illegal:boolean,steps:array<struct<edit:string,role:string>>>>"
    )
    # A span's number is its own; only the conversations that meet in it are told apart by their first turn.
    edits = edits.join(spans.select("first", "faults"), "first").select("span", "first", "faults", F.size("turns").alias("n"), "turns")
    every = edits.select(F.posexplode(F.arrays_zip("turns", "faults")).alias("k", "its"), "first").select(
        (F.col("first") + F.col("k")).alias("at"), "its.faults", "its.turns.illegal", F.posexplode("its.turns.steps").alias("step", "do")
    )
    inserted = F.col("do.edit") == "I"
    return numbered.join(every, "at").select(
        "conv_id", "turn", "at", "step", "do.edit",
        F.coalesce("do.role", "role").alias("role"),
        F.when(inserted, "").otherwise(F.col("text")).alias("text"),
        F.when(~inserted, F.col("faults")).alias("fault"),
        F.when(~inserted, F.col("illegal")).alias("illegal"),
    )


def repair_report(repaired: DataFrame) -> DataFrame:
    """One row per conversation from the result of ``repair_turns``.

    ``gaps`` (turn numbers missing between the first and the last), the number of
    ``blank``, ``duplicate``, ``truncated`` and ``illegal`` turns, the ``cost`` of the
    edits, their initials (``audit``) and a digest of the repaired conversation, its
    turns written as ``role:text`` and joined by line feeds. For the digest, one task
    needs the whole text of a conversation.
    """
    edit, own = F.col("edit"), F.col("edit") != "I"
    cost = F.when(edit == "R", REROLE).when(edit == "D", DELETE).when(edit == "I", INSERT).otherwise(0)
    cost += F.when((F.col("fault") == "truncated") & edit.isin("K", "R"), TRUNCATED).otherwise(0)
    line = F.when(edit != "D", F.concat("role", F.lit(":"), "text"))
    turn = F.when(own, F.col("turn"))
    numbers = F.max(turn) - F.min(turn) + 1 - F.size(F.collect_set(turn))
    count = lambda test: F.count_if(F.coalesce(test, F.lit(False)))
    found = repaired.groupBy("conv_id").agg(
        F.coalesce(numbers, F.lit(0)).cast("long").alias("gaps"),
        *(count(F.col("fault") == f).alias(f) for f in ("blank", "duplicate", "truncated")),
        count(F.col("illegal")).alias("illegal"),
        F.sum(cost).cast("long").alias("cost"),
        F.array_sort(F.collect_list(F.struct("at", "step", "edit", line.alias("line")))).alias("turns"),
    )
    return found.select(
        "conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", F.array_join("turns.edit", "").alias("audit"),
        F.sha2(F.array_join("turns.line", "\n"), 256).alias("repaired_sha256"),
    )
