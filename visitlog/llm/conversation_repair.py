"""Repair the turn structure of conversations at the least total cost of edits.

A well-formed conversation has an optional system turn and then user and assistant
turns in alternation, ending with the assistant. Turns can be kept, given another
role, deleted, or inserted empty, each at its price, and the cheapest edits are found
by dynamic programming over the few states that a conversation can be in.

For that a turn is one symbol of its role and fault. What a run of turns can do is
a transfer matrix: for each state before and after it, the least cost and the edits
(the audit) that reach it. Matrices multiply in the min-plus sense. Conversations
repeat the same runs, so a grammar is built over the symbol sequences (Re-Pair: the
most frequent pair becomes a rule, again and again), the matrix of each rule is
computed once, from those of its two halves, and every conversation that holds the
rule uses it.

A conversation is read in order by one task in batches of bounded size. Between
batches only the best edits so far are kept for each state, one letter for each turn.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SPACES = " \t\n\x0b\f\r"

RENAME_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 1, 2, 5, 5

#: States: nothing yet, after the system turn, after a user turn, after an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
_STATES = range(4)
#: The role of a turn that is inserted or renamed in a state; the next state follows from it.
_NEXT = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
_ROLES = {USER: "user", ASSISTANT: "assistant"}

_LEGAL = {"su", "ua", "au"}

#: A pair becomes a rule while it occurs this often in a batch.
RULE_USES = 4
_KNOWN_RUNS = 100_000


class Rope:
    """A text made of parts, joined only when it is read."""

    __slots__ = ("_parts", "_text")

    def __init__(self, *parts: Rope | str) -> None:
        self._parts, self._text = parts, None

    @property
    def text(self) -> str:
        if self._text is None:
            found, waiting = [], [self]
            while waiting:
                part = waiting.pop()
                if isinstance(part, str):
                    found.append(part)
                elif part._text is not None:
                    found.append(part._text)
                else:
                    waiting.extend(reversed(part._parts))
            self._text, self._parts = "".join(found), ()
        return self._text


Step = tuple[int, Rope]
Matrix = list[list[Step | None]]


def cheaper(one: Step | None, other: Step | None) -> Step | None:
    """The step of least cost; of equal ones that whose edits come first by character."""
    if one is None or other is None:
        return one or other
    if one[0] != other[0]:
        return min(one, other, key=lambda step: step[0])
    return one if one[1].text <= other[1].text else other


def chained(before: list[Step | None], matrix: Matrix) -> list[Step | None]:
    """The best steps into each state, from the best steps so far and what comes next."""
    after: list[Step | None] = [None] * 4
    for middle, first in enumerate(before):
        if first is not None:
            for state, second in enumerate(matrix[middle]):
                if second is not None:
                    after[state] = cheaper(after[state], (first[0] + second[0], Rope(first[1], second[1])))
    return after


def product(left: Matrix, right: Matrix) -> Matrix:
    return [chained(row, right) for row in left]


@lru_cache(maxsize=1)
def insertions() -> Matrix:
    """Any number of inserted turns; more than two in a row never help."""
    none: Matrix = [[(0, Rope("")) if a == b else None for b in _STATES] for a in _STATES]
    one: Matrix = [[(INSERT_COST, Rope("I")) if _NEXT[a] == b else None for b in _STATES] for a in _STATES]
    two = product(one, one)
    return [[cheaper(cheaper(none[a][b], one[a][b]), two[a][b]) for b in _STATES] for a in _STATES]


@lru_cache(maxsize=None)
def turn_matrix(symbol: str) -> Matrix:
    """What one turn can do, after any insertions. Symbols: see ``turn_symbols``."""
    matrix: Matrix = [[(DELETE_COST, Rope("D")) if a == b else None for b in _STATES] for a in _STATES]
    if symbol not in "bd":
        extra = TRUNCATED_COST if symbol.isupper() else 0
        kept = {"s": {START: SYSTEM}, "u": {s: USER for s in (START, SYSTEM, ASSISTANT)}, "a": {USER: ASSISTANT}}.get(symbol.lower(), {})
        for state in _STATES:
            renamed = _NEXT[state]
            matrix[state][renamed] = cheaper(matrix[state][renamed], (RENAME_COST + extra, Rope("R")))
            if state in kept:
                matrix[state][kept[state]] = cheaper(matrix[state][kept[state]], (extra, Rope("K")))
    return product(insertions(), matrix)


def compress(sequences: list[str]) -> tuple[list[str], list[tuple[int, int]], list[list[int]]]:
    """Re-Pair: (single symbols, rules as pairs of numbers, sequences in numbers).

    Numbers below the count of symbols are symbols, the others rules in order.
    """
    symbols = sorted(set().union(*sequences))
    number = {symbol: i for i, symbol in enumerate(symbols)}
    data = np.array([x for sequence in sequences for x in (*map(number.__getitem__, sequence), -1)], dtype=np.int64)
    rules: list[tuple[int, int]] = []
    while len(data) > 1:
        pairs = np.where((data[:-1] >= 0) & (data[1:] >= 0), data[:-1] << 32 | data[1:], -1)
        values, counts = np.unique(pairs[pairs >= 0], return_counts=True)
        if not len(values) or counts.max() < RULE_USES:
            break
        best = values[counts.argmax()]
        at = np.flatnonzero(pairs == best)
        # In a run such as "aaa" the pair overlaps itself: take every second place from the left.
        begins = np.r_[True, np.diff(at) > 1]
        at = at[(np.arange(len(at)) - np.maximum.accumulate(np.where(begins, np.arange(len(at)), 0))) % 2 == 0]
        data[at] = len(symbols) + len(rules)
        data = np.delete(data, at + 1)
        rules.append((int(best >> 32), int(best & 0xFFFFFFFF)))
    ends = np.flatnonzero(data < 0)
    return symbols, rules, [part[part >= 0].tolist() for part in np.split(data, ends[:-1] + 1)] if len(ends) else []


class TransferTable:
    """Transfer matrices of symbol sequences; those of rules are kept for later batches."""

    def __init__(self) -> None:
        self._known: dict[str, Matrix] = {}

    def matrices(self, sequences: list[str]) -> dict[str, Matrix]:
        """The matrix of each sequence, through a grammar over those not known yet."""
        found = {s: self._known[s] for s in sequences if s in self._known}
        new = [s for s in dict.fromkeys(sequences) if s not in found]
        if not new:
            return found
        if len(self._known) > _KNOWN_RUNS:
            self._known.clear()
        symbols, rules, compressed = compress(new)
        texts, values = list(symbols), [turn_matrix(s) for s in symbols]
        for left, right in rules:
            text = texts[left] + texts[right]
            if text not in self._known:
                self._known[text] = product(values[left], values[right])
            texts.append(text)
            values.append(self._known[text])
        for sequence, numbers in zip(new, compressed, strict=True):
            parts = [values[n] for n in numbers]
            while len(parts) > 1:
                parts = [product(*parts[i : i + 2]) if i + 1 < len(parts) else parts[i] for i in range(0, len(parts), 2)]
            found[sequence] = self._known[sequence] = parts[0]
        return found


class OpenConversation:
    """What is known of a conversation up to the turn read last."""

    def __init__(self, conv_id: int | None) -> None:
        self.conv_id = conv_id
        self.best: list[Step | None] = [(0, Rope("")), None, None, None]
        self.faults = {"b": 0, "d": 0, "truncated": 0}
        self.illegal, self.last_initial = 0, ""
        self.first_turn: int | None = None
        self.last_turn: int | None = None
        self.turns = 0

    def read(self, symbols: str, initials: str, turns: list[int | None], matrix: Matrix) -> None:
        self.best = chained(self.best, matrix)
        for fault in "bd":
            self.faults[fault] += symbols.count(fault)
        self.faults["truncated"] += sum(map(str.isupper, symbols))
        initials = self.last_initial + initials
        self.illegal += sum(initials[i : i + 2] not in _LEGAL for i in range(len(initials) - 1))
        self.last_initial = initials[-1]
        for turn in turns:
            if turn is not None and turn != self.last_turn:
                self.first_turn = turn if self.first_turn is None else self.first_turn
                self.last_turn = turn
                self.turns += 1

    def report(self) -> tuple:
        ended = chained(self.best, insertions())
        cost, audit = cheaper(ended[START], ended[ASSISTANT])
        gaps = 0 if self.first_turn is None else self.last_turn - self.first_turn + 1 - self.turns
        return self.conv_id, gaps, self.faults["b"], self.faults["d"], self.faults["truncated"], self.illegal, cost, audit.text


_REPORT = [(name, pa.int64()) for name in ("conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost")] + [("audit", pa.string())]


def turn_symbols(turns: DataFrame) -> DataFrame:
    """Turns without their texts: conv_id, turn, a fingerprint, the role's ``initial`` and the ``symbol``.

    ``initial`` is s, u, a or o for other roles. ``symbol`` is b for a blank turn, d
    for one whose role and text the conversation had before, and else the initial,
    in upper case if the text ends without a full stop, exclamation or question mark.
    """
    text = F.btrim("text", F.lit(SPACES))
    initial = F.substring("role", 1, 1)
    slim = turns.select(
        "conv_id",
        "turn",
        *_fingerprint(),
        F.when(initial.isin("s", "u", "a"), initial).otherwise("o").alias("initial"),
        (text == "").alias("blank"),
        (~F.right(text, F.lit(1)).isin(".", "!", "?")).alias("truncated"),
    )
    same = Window.partitionBy("conv_id", "mark", "check").orderBy("turn")
    symbol = (
        F.when(F.col("blank"), "b")
        .when(F.row_number().over(same) > 1, "d")
        .when(F.col("truncated"), F.upper("initial"))
        .otherwise(F.col("initial"))
    )
    return slim.repartition("conv_id").select("conv_id", "turn", "mark", "check", "initial", symbol.alias("symbol"))


def _fingerprint() -> list:
    return [F.xxhash64("role", "text").alias("mark"), F.xxhash64("text", "role").alias("check")]


def _filled(conversations: DataFrame) -> DataFrame:
    texts = [F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text")]
    return conversations.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"), *texts)


def audit_conversations(conversations: DataFrame) -> DataFrame:
    """Faults and cheapest edits of each conversation.

    Reads ``conv_id``, ``turn``, ``role`` and ``text``; other columns are left out.
    Turns are taken by number, those without one first; turns of one number are
    ordered by a fingerprint, so the order of rows never matters. Returns conv_id,
    gaps (numbers missing between the first and the last), blank, duplicate and
    truncated turns (each counts for its first fault), illegal (neighbours whose
    roles may not follow each other), cost, and audit: one letter for each edit in
    order, K(eep), R(ename), D(elete) or I(nsert). Of equally cheap edits the first
    by character are taken. Null roles and texts count as empty, repeated rows as
    duplicate turns, and turns without a conv_id as one conversation. An empty table
    gives an empty result.
    """

    def audit(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, current = TransferTable(), None
        for batch in batches:
            if not batch.num_rows:
                continue
            ids, turns, initials, symbols = (batch.column(i).to_pylist() for i in range(4))
            initials, symbols = "".join(initials), "".join(symbols)
            edges = [0, *(i for i in range(1, len(ids)) if ids[i] != ids[i - 1]), len(ids)]
            runs = list(zip(edges[:-1], edges[1:], strict=True))
            matrices = table.matrices([symbols[a:b] for a, b in runs])
            done = []
            for a, b in runs:
                if current is None or current.conv_id != ids[a]:
                    if current is not None:
                        done.append(current.report())
                    current = OpenConversation(ids[a])
                current.read(symbols[a:b], initials[a:b], turns[a:b], matrices[symbols[a:b]])
            yield _records(_REPORT, done)
        if current is not None:
            yield _records(_REPORT, [current.report()])

    ordered = turn_symbols(_filled(conversations)).sortWithinPartitions("conv_id", "turn", "mark", "check")
    schema = "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"
    return ordered.select("conv_id", "turn", "initial", "symbol").mapInArrow(audit, schema)


def _records(fields: list[tuple[str, pa.DataType]], rows: list[tuple]) -> pa.RecordBatch:
    columns = zip(*rows, strict=True) if rows else ((),) * len(fields)
    return pa.RecordBatch.from_arrays([pa.array(c, type=t) for c, (_, t) in zip(columns, fields, strict=True)], names=[n for n, _ in fields])


_TURN = [("conv_id", pa.int64()), ("place", pa.int64()), ("edit", pa.string()), ("role", pa.string()), ("text", pa.string())]


class Editor:
    """Applies the audit of one conversation to its turns, one after another."""

    def __init__(self, conv_id: int | None, audit: str) -> None:
        self.conv_id, self.audit = conv_id, audit
        self.at, self.state, self.place = 0, START, 0

    def _turn(self, edit: str, role: str | None, text: str) -> tuple:
        if edit == "K":
            self.state = {"s": SYSTEM, "u": USER, "a": ASSISTANT}[role[0]]
        else:
            self.state = _NEXT[self.state]
            role = _ROLES[self.state]
        self.place += 1
        return self.conv_id, self.place - 1, edit, role, text

    def inserted(self) -> Iterator[tuple]:
        while self.audit[self.at : self.at + 1] == "I":
            self.at += 1
            yield self._turn("I", None, "")

    def edited(self, role: str, text: str) -> Iterator[tuple]:
        yield from self.inserted()
        self.at += 1
        if self.audit[self.at - 1] != "D":
            yield self._turn(self.audit[self.at - 1], role, text)


def repaired_turns(conversations: DataFrame, audits: DataFrame) -> DataFrame:
    """The turns of the repaired conversations: conv_id, place (from 0), edit, role and text.

    ``audits`` is the result of ``audit_conversations`` for the same rows. Deleted
    turns are left out, so a conversation without usable turns has no rows. All turns
    of a conversation come in one partition, in order.
    """
    turns = _filled(conversations).select("conv_id", "turn", *_fingerprint(), "role", "text")
    nothing = [F.lit(None).cast(t) for t in ("long", "long", "long", "string")]
    plans = audits.select("conv_id", *nothing, "audit").toDF(*turns.columns)
    rows = plans.withColumn("kind", F.lit(0)).unionByName(turns.withColumn("kind", F.lit(1)))

    def edit(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        editor = None
        for batch in batches:
            done: list[tuple] = []
            for conv_id, kind, role, text in zip(*(batch.column(i).to_pylist() for i in range(4)), strict=True):
                if kind == 0:
                    if editor is not None:
                        done.extend(editor.inserted())
                    editor = Editor(conv_id, text)
                else:
                    done.extend(editor.edited(role, text))
            yield _records(_TURN, done)
        if editor is not None:
            yield _records(_TURN, list(editor.inserted()))

    ordered = rows.repartition("conv_id").sortWithinPartitions("conv_id", "kind", "turn", "mark", "check")
    return ordered.select("conv_id", "kind", "role", "text").mapInArrow(edit, "conv_id long, place long, edit string, role string, text string")
