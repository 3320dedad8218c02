"""Conversation repair and chat formatting against brute force, on turns made up for the tests."""

from __future__ import annotations

import hashlib
import heapq
import itertools
import random
import re

import numpy as np
import pytest

from visitlog.llm import chat_format, conversation_repair
from visitlog.llm.queries import read_vocabulary
from visitlog.llm.turn_digests import ordered_digests

NEXT = {"": "u", "s": "u", "u": "a", "a": "u"}
TURNS = "conv_id long, turn long, role string, text string, cost string"


def _conversations() -> dict[int, list[tuple]]:
    """Made-up conversations with blank, repeated, cut and misplaced turns."""
    pick = random.Random(11)
    texts = ["Yes.", "No!", "Why?", "cut off", " \t\n", "", "Go on. ", "so it is"]
    found = {}
    for i in range(120):
        roles = [pick.choice(["system", "user", "user", "assistant", "assistant", "tool", ""]) for _ in range(pick.randint(1, 6))]
        found[i] = [(3 * turn + pick.randrange(3), role, pick.choice(texts) + (str(turn) + "." if turn % 2 else "")) for turn, role in enumerate(roles)]
    found[500] = [(None, "user", "No number."), (3, "assistant", "Three."), (3, "assistant", "Three.")]
    return found


def _cheapest(rows: list[tuple[str, str]]) -> tuple[int, str, list[str]]:
    """Least (cost, audit) by search over all edits, and the repaired lines."""
    seen, faults = set(), []
    for role, text in rows:
        shown = text.strip(" \t\n\x0b\f\r")
        faults.append("gone" if not shown or (role, text) in seen else "cut" if shown[-1] not in ".!?" else "")
        seen.add((role, text))
    names = {"u": "user", "a": "assistant"}
    waiting = [(0, "", 0, "", ())]
    done = set()
    while waiting:
        cost, audit, at, state, lines = heapq.heappop(waiting)
        if at == len(rows) and state in ("", "a"):
            return cost, audit, list(lines)
        if (at, state) in done:
            continue
        done.add((at, state))
        after = NEXT[state]
        if audit[-2:] != "II":
            heapq.heappush(waiting, (cost + 5, audit + "I", at, after, (*lines, f"{names[after]}:")))
        if at < len(rows):
            (role, text), fault = rows[at], faults[at]
            heapq.heappush(waiting, (cost + 2, audit + "D", at + 1, state, lines))
            if fault != "gone":
                extra = 5 if fault == "cut" else 0
                heapq.heappush(waiting, (cost + 1 + extra, audit + "R", at + 1, after, (*lines, f"{names[after]}:{text}")))
                if role[:1] == after or (role[:1], state) == ("s", ""):
                    heapq.heappush(waiting, (cost + extra, audit + "K", at + 1, role[0], (*lines, f"{role}:{text}")))


@pytest.mark.parametrize("batch_rows", [10_000, 3])
def test_cheapest_edits_match_a_search(spark, batch_rows):
    rows = _conversations()
    table = spark.createDataFrame([(i, *turn, "x") for i, turns in rows.items() for turn in turns], TURNS).repartition(3)
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(setting)
    spark.conf.set(setting, batch_rows)
    try:
        audits = conversation_repair.audit_conversations(table).collect()
        turns = conversation_repair.repaired_turns(table, conversation_repair.audit_conversations(table)).collect()
    finally:
        spark.conf.set(setting, before)
    assert len(audits) == len(rows)
    repaired = {i: [f"{t.role}:{t.text}" for t in sorted(group, key=lambda t: t.place)] for i, group in itertools.groupby(sorted(turns, key=lambda t: t.conv_id), key=lambda t: t.conv_id)}
    for audit in audits:
        own = [(role, text) for _, role, text in rows[audit.conv_id]]
        cost, edits, lines = _cheapest(own)
        assert (audit.cost, audit.audit, repaired.get(audit.conv_id, [])) == (cost, edits, lines)
        initials = [role[:1] for role, _ in own]
        assert audit.illegal == sum(a + b not in ("su", "ua", "au") for a, b in itertools.pairwise(initials))
        numbers = {turn for turn, _, _ in rows[audit.conv_id] if turn is not None}
        assert audit.gaps == max(numbers) - min(numbers) + 1 - len(numbers)
        assert re.fullmatch("(s?(ua)+)?", "".join(line[0] for line in lines))


def test_long_and_odd_conversations(spark):
    long = [(1, i, "user" if i % 2 else "assistant", f"Turn {i}.", None) for i in range(5_001)]
    odd = [(2, None, None, None, None), (None, 1, "user", "Who?", None)]
    table = spark.createDataFrame(long + odd, TURNS)
    found = {r.conv_id: r for r in conversation_repair.audit_conversations(table).collect()}
    assert (found[1].cost, found[1].audit) == (2, "D" + "K" * 5_000)
    assert (found[2].blank, found[2].gaps, found[2].audit) == (1, 0, "D")
    assert found[None].audit == "D"
    assert conversation_repair.audit_conversations(table.where("turn < 0")).count() == 0


def test_ordered_digests_are_those_of_the_joined_text(spark):
    table = spark.createDataFrame([(i // 40, "é" * (i % 7) or None) for i in range(200)], "k long, t string").coalesce(1)
    found = ordered_digests(table, "k", ["t"]).collect()
    for row in found:
        text = "".join("é" * (i % 7) for i in range(row.k * 40, row.k * 40 + 40))
        assert (row.parts, row.t_chars, row.t_sha256) == (40, len(text), hashlib.sha256(text.encode()).hexdigest())
    assert len(found) == 5


def test_formatted_turns_read_back_as_they_were(spark):
    # Made-up texts with the template's own strings, escaped ones among them.
    strings = ["</turn>", "<\\text>", "<\\\\turn>", "\\<turn>", "<|endoftext|>", "<\\|endoftext|>", "\\", "<", "é 漢\n", " two  words ", "<turn", ">"]
    pick = random.Random(2)
    texts = ["".join(pick.choices(strings, k=pick.randint(0, 6))) for _ in range(300)] + [None, "word " * 50_000]
    rows = [(i, None if i % 7 == 0 else i, pick.choice(["user", "assistant", "<turn>", "", None]), text, "x") for i, text in enumerate(texts)]
    vocabulary = read_vocabulary()
    formatted = chat_format.format_turns(spark.createDataFrame(rows, TURNS), vocabulary)
    found = {r.conv_id: r for r in chat_format.read_turns(formatted, vocabulary).collect()}
    form = chat_format.template(vocabulary)
    for i, turn, role, text, _ in rows:
        role, text = role or "", text or ""
        assert (found[i].turn, found[i].role, found[i].text, found[i].learned) == (turn, role, text, text if role == "assistant" else "")
        assert found[i].formatted == f"<turn>{form.escape(role)}<text>{form.escape(text)}</turn>"
        assert [found[i].formatted.count(c) for c in (*chat_format.CONTROLS, "<|endoftext|>")] == [1, 1, 1, 0]
    for row in formatted.limit(20).collect():
        ids = np.frombuffer(row.ids, dtype="<u4")
        assert len(ids) == len(row.loss)
        assert (ids >= form.first_control).sum() == 3
    assert chat_format.format_turns(spark.createDataFrame([], TURNS), vocabulary).count() == 0
