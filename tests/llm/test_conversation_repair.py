"""Conversation repair on small made-up chats."""

import re

from cityfeeds.llm.conversation_repair import repair_report, repair_turns

SCHEMA = "conv_id long, turn long, role string, text string, at string, edit int"


def _report(spark, chats):
    rows = [(k, turn, role, text, "x", 1) for k, chat in chats.items() for turn, role, text in chat]
    repaired = repair_turns(spark.createDataFrame(rows, SCHEMA).repartition(4))
    return {r.conv_id: r for r in repair_report(repaired).collect()}, repaired


def test_edits_of_small_chats(spark):
    got, repaired = _report(spark, {
        1: [(0, "system", "Be kind."), (1, "user", "Hi."), (2, "assistant", "Hello!")],
        2: [(0, "user", "Hi."), (1, "user", "Hi."), (2, "assistant", "Hello!")],
        3: [(0, "assistant", "Hello!")],
        4: [(0, "user", "Hi there"), (5, "assistant", " \n"), (None, None, None)],
        5: [(0, "user", "One."), (1, "user", "Two."), (1, "user", "Two.")],
        None: [(3, "user", "Where?"), (4, "assistant", "Here.")],
    })
    assert [got[k].audit for k in (1, 2, 3, 4, 5, None)] == ["KKK", "KDK", "IK", "DDD", "KRD", "KK"]
    assert [got[k].cost for k in (1, 2, 3, 4, 5, None)] == [0, 3, 2, 9, 5, 0]
    assert (got[4].gaps, got[4].blank, got[4].truncated, got[4].illegal) == (4, 2, 1, 1)
    assert (got[5].duplicate, got[5].illegal) == (1, 2)
    turns = repaired.where("conv_id = 3").orderBy("at", "step").collect()
    assert [(r.edit, r.role, r.text, r.fault) for r in turns] == [("I", "user", "", None), ("K", "assistant", "Hello!", None)]


def test_a_conversation_of_many_spans_is_repaired_as_one(spark):
    roles = ["system", *["user", "assistant"] * 2500, "user"]
    chat = [(k, role, f"Turn {k}.") for k, role in enumerate(roles) if k != 2222]
    got, repaired = _report(spark, {7: chat, 8: chat[:1]})
    assert got[7].cost == 4 and len(got[7].audit) == len(chat) + 2 and got[7].gaps == 1 and got[7].illegal == 1
    kept = [r.role[0] for r in repaired.where("conv_id = 7 and edit != 'D'").orderBy("at", "step").collect()]
    assert re.fullmatch("s?(ua)+", "".join(kept))
    assert got[8].audit == "D"


def test_no_conversations_give_no_rows(spark):
    assert repair_report(repair_turns(spark.createDataFrame([], SCHEMA))).count() == 0
