"""Conversation repair: the cheapest edits that give every conversation a sound structure.

A sound conversation is empty, or holds pairs of a user and an assistant turn
after at most one system turn.  Turns are taken by number, nulls first; among
equal numbers by role and text.  A turn is blank, repeats an earlier one, is cut
off before its closing mark, or is fine.  Edits keep it, change its role, delete
it, or insert an empty one:

1. Equal consecutive symbols (role and fault) collapse into runs.
2. From the last run to the first, the cost of what is left is carried through
   each run by cached binary powers of the symbol's min-plus transition.
3. From the first turn to the last, the first edit in the order of the alphabet
   that reaches the lowest cost is written to the audit.

Turns reach their task in order and pass through it one by one, so a
conversation may hold any number of long texts; its task keeps a few bytes for
each turn.  Which turns repeat an earlier one is found beforehand by counting.

A null role or text counts as one space.  Rows without a conversation id form
one conversation.  Repeated rows count as repeated turns.  Other columns are
left alone, and an empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: What the last turn of a repaired conversation was; inserted and changed turns follow NEXT.
START, SYSTEM, USER, ASSISTANT = range(4)
NEXT, ROLE = (USER, USER, ASSISTANT, USER), ("", "system", "user", "assistant")
ENDS = (START, ASSISTANT)
SOUND_PAIRS = {"su", "ua", "au"}

FINE, TRUNCATED, DUPLICATE, BLANK = range(4)
DELETE, INSERT, CHANGE, LEFT_TRUNCATED = 2, 5, 1, 5
SPEAKERS = ("s", "u", "a")
#: One shared symbol for each initial of a role and fault; blank and repeated turns are deleted alike.
SYMBOLS = {(initial, fault): (initial, fault) for initial in (*SPEAKERS, "") for fault in (FINE, TRUNCATED, DUPLICATE)}
SYMBOLS |= {(initial, BLANK): SYMBOLS[initial, DUPLICATE] for initial in (*SPEAKERS, "")}
NEVER = 1 << 60
STRETCH = 512
WHITE_SPACE = " \t\n\v\f\r"
PLAN = "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"


def after_keeping(state: int, initial: str) -> int | None:
    """The state after a turn that keeps its role, or None where it can't stand."""
    if initial == "s":
        return SYSTEM if state == START else None
    if initial == "u":
        return USER if state != USER else None
    return ASSISTANT if initial == "a" and state == USER else None


def edits(symbol: tuple[str, int], state: int) -> Iterator[tuple[str, int, int]]:
    """Edits that use up one turn, in the order of their letters: letter, cost and state after it."""
    initial, fault = symbol
    yield "D", DELETE, state
    if fault in (FINE, TRUNCATED):
        cost, kept = LEFT_TRUNCATED * (fault == TRUNCATED), after_keeping(state, initial)
        if kept is not None:
            yield "K", cost, kept
        yield "R", cost + CHANGE, NEXT[state]


@lru_cache(None)
def transition(symbol: tuple[str, int], power: int) -> tuple[tuple[int, ...], ...]:
    """Lowest cost from each state to each other over 2**power turns of one symbol."""
    if power:
        half = transition(symbol, power - 1)
        return tuple(tuple(min(row[k] + half[k][to] for k in range(4)) for to in range(4)) for row in half)
    costs = [[NEVER] * 4 for _ in range(4)]
    for begin in range(4):
        state = begin
        for inserted in range(3):
            for _, cost, to in edits(symbol, state):
                costs[begin][to] = min(costs[begin][to], inserted * INSERT + cost)
            state = NEXT[state]
    return tuple(map(tuple, costs))


def closing(state: int) -> int:
    """How many turns must be added to end soundly."""
    added = 0
    while state not in ENDS:
        state, added = NEXT[state], added + 1
    return added


@lru_cache(1 << 16)
def cost_before(symbol: tuple[str, int], length: int, after: tuple[int, ...]) -> tuple[int, tuple[int, ...]]:
    """Cost from each state to the end, given that behind a run of ``length`` turns.

    Returned as the lowest cost and what each state costs beyond it, which takes few different values.
    """
    power = 0
    while length >> power:
        if length >> power & 1:
            after = tuple(min(a + b for a, b in zip(row, after)) for row in transition(symbol, power))
        power += 1
    return min(after), tuple(cost - min(after) for cost in after)


@lru_cache(1 << 16)
def unroll(symbol: tuple[str, int], length: int, state: int, after: tuple[int, ...]) -> tuple[str, int]:
    """The edits of a short run and the state behind it, the first letters of equally cheap ones."""
    costs = [(0, after)]
    for _ in range(length):
        costs.append(cost_before(symbol, 1, costs[-1][1]))
    letters = []
    while len(costs) > 1:
        (least, here), behind = costs[-1], costs[-2][1]
        options = [(letter, to, True) for letter, cost, to in edits(symbol, state) if cost + behind[to] == least + here[state]]
        if INSERT + here[NEXT[state]] == here[state]:
            options.append(("I", NEXT[state], False))
        letter, state, used = min(options)
        letters.append(letter)
        if used:
            costs.pop()
    return "".join(letters), state


def cheapest_edits(symbols: list[tuple[str, int]], lengths: list[int]) -> tuple[int, str]:
    """Cost and audit of the cheapest repair of a conversation given as runs of symbols."""
    total, behind = 0, [tuple(INSERT * closing(state) for state in range(4))]
    for symbol, length in zip(reversed(symbols), reversed(lengths)):
        least, costs = cost_before(symbol, length, behind[-1])
        total += least
        behind.append(costs)
    total, state, audit = total + behind.pop()[START], START, []
    for symbol, length in zip(symbols, lengths):
        after = behind.pop()
        while length:
            part = min(length, STRETCH)
            length -= part
            letters, state = unroll(symbol, part, state, cost_before(symbol, length, after)[1])
            audit.append(letters)
    return total, "".join(audit) + "I" * closing(state)


class Tally:
    """Counts and runs of one conversation whose turns come in order."""

    def __init__(self, conv_id):
        self.conv_id, self.counts, self.illegal = conv_id, [0] * 4, 0
        self.first = self.last = None
        self.numbers, self.symbols, self.lengths, self.before = 0, [], [], None

    def add(self, turn: int | None, role: str, digest: bytes, fault: int) -> None:
        if fault != BLANK and self.before == (turn, role, digest):
            fault = DUPLICATE
        if self.before and self.before[1][:1] + role[:1] not in SOUND_PAIRS:
            self.illegal += 1
        self.before = (turn, role, digest)
        self.counts[fault] += 1
        if turn is not None and turn != self.last:
            self.first, self.last, self.numbers = turn if self.first is None else self.first, turn, self.numbers + 1
        symbol = SYMBOLS[role[:1] if role[:1] in SPEAKERS else "", fault]
        if self.symbols and self.symbols[-1] is symbol:
            self.lengths[-1] += 1
        else:
            self.symbols.append(symbol)
            self.lengths.append(1)

    def row(self) -> tuple:
        gaps = self.last - self.first + 1 - self.numbers if self.numbers else 0
        return (self.conv_id, gaps, self.counts[BLANK], self.counts[DUPLICATE], self.counts[TRUNCATED], self.illegal,
                *cheapest_edits(self.symbols, self.lengths))


def as_batch(rows: list[tuple], columns: str) -> pa.RecordBatch:
    names, kinds = zip(*(column.split() for column in columns.split(", ")))
    values = list(zip(*rows)) or [()] * len(names)
    types = [pa.int64() if kind == "long" else pa.string() for kind in kinds]
    return pa.record_batch([pa.array(value, kind) for value, kind in zip(values, types)], names=names)




def plan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per conversation, from turns that come in order."""
    tally = None
    for batch in batches:
        rows = []
        for conv_id, *turn in zip(*(column.to_pylist() for column in batch.columns)):
            if tally is None or conv_id != tally.conv_id:
                rows += [tally.row()] if tally else []
                tally = Tally(conv_id)
            tally.add(*turn)
        yield as_batch(rows, PLAN)
    if tally:
        yield as_batch([tally.row()], PLAN)


def in_order(turns: DataFrame, *first: str) -> DataFrame:
    """Whole conversations in each task, their turns in order."""
    return turns.repartition("conv_id").sortWithinPartitions("conv_id", *first, "turn", "role", "head", "digest")


def with_keys(conversations: DataFrame) -> DataFrame:
    """The turns with null texts filled, and with what orders turns of one number."""
    text = F.coalesce("text", F.lit(" "))
    return conversations.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"), F.coalesce("role", F.lit(" ")).alias("role"),
                                F.left(text, F.lit(16)).alias("head"), F.unhex(F.sha2(text, 256)).alias("digest"), text.alias("text"))


def fault_of(text: Column) -> Column:
    trimmed = F.rtrim(text, F.lit(WHITE_SPACE))
    return F.when(trimmed == "", BLANK).when(F.right(trimmed, F.lit(1)).isin(".", "!", "?"), FINE).otherwise(TRUNCATED)


def plan_repairs(conversations: DataFrame) -> DataFrame:
    """Per conversation its faults, and cost and letters of the cheapest edits.

    ``gaps`` counts the missing turn numbers, ``illegal`` the neighbours whose
    roles may not follow each other.  In ``audit``, K keeps a turn, R gives it
    the role that fits, D deletes it and I inserts an empty one.
    """
    turns = with_keys(conversations).withColumn("fault", fault_of(F.col("text"))).drop("text")
    said = turns.where(F.col("fault") != BLANK).groupBy("conv_id", "role", "digest").agg(
        F.count("*").alias("times"), F.when(~F.bool_or(F.col("turn").isNull()), F.min("turn")).alias("first"))
    said = said.where("times > 1").select(*[F.col(name).alias(f"said_{name}") for name in said.columns])
    same = (F.col("conv_id").eqNullSafe(F.col("said_conv_id")) & (F.col("role") == F.col("said_role"))
            & (F.col("digest") == F.col("said_digest")) & (F.col("fault") != BLANK))
    later = F.col("said_times").isNotNull() & ~F.col("turn").eqNullSafe(F.col("said_first"))
    judged = turns.join(said, same, "left").withColumn("fault", F.when(later, DUPLICATE).otherwise(F.col("fault")))
    ordered = in_order(judged.select("conv_id", "turn", "role", "head", "digest", "fault")).drop("head")
    return ordered.mapInArrow(plan_batches, PLAN)


def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[dict | None, str, str]]:
    """Apply plans to the turns behind them: a plan, then its repaired turns as role and text."""
    audit, at, state = "", 0, START

    def added() -> Iterator[tuple[None, str, str]]:
        nonlocal at, state
        while audit[at:at + 1] == "I":
            at, state = at + 1, NEXT[state]
            yield None, ROLE[state], ""

    for batch in batches:
        for plan, role, text in zip(*(batch[name].to_pylist() for name in ("plan", "role", "text"))):
            yield from added()
            if plan:
                yield plan, "", ""
                audit, at, state = plan["audit"], 0, START
                continue
            letter, at = audit[at], at + 1
            if letter == "K":
                state = after_keeping(state, role[:1])
                yield None, role, text
            elif letter == "R":
                state = NEXT[state]
                yield None, ROLE[state], text
    yield from added()


def planned(conversations: DataFrame) -> DataFrame:
    """Every conversation's plan followed by its turns."""
    plans = plan_repairs(conversations)
    heads = plans.select("conv_id", F.struct(*plans.columns).alias("plan"), F.lit(False).alias("behind"))
    turns = with_keys(conversations).withColumn("behind", F.lit(True))
    return in_order(heads.unionByName(turns, allowMissingColumns=True), "behind").select("plan", "role", "text")


def repaired_turns(conversations: DataFrame) -> DataFrame:
    """The repaired conversations, their turns numbered from 0."""
    columns = "conv_id long, turn long, role string, text string"

    def turns_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, size = [], 0
        for plan, role, text in repair(batches):
            if plan:
                conv_id, turn = plan["conv_id"], 0
                continue
            rows.append((conv_id, turn, role, text))
            turn, size = turn + 1, size + len(text) + 50
            if size > 1 << 20:
                yield as_batch(rows, columns)
                rows, size = [], 0
        yield as_batch(rows, columns)

    return planned(conversations).mapInArrow(turns_of, columns)


def repair_reports(conversations: DataFrame) -> DataFrame:
    """The plan of every conversation with the SHA-256 of its repaired turns, written as ``role:text`` lines."""
    columns = f"{PLAN}, repaired_sha256 string"

    def digests_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, current, digest, between = [], None, None, ""
        for plan, role, text in repair(batches):
            if not plan:
                digest.update(f"{between}{role}:{text}".encode())
                between = "\n"
                continue
            rows += [(*current.values(), digest.hexdigest())] if current else []
            current, digest, between = plan, hashlib.sha256(), ""
            if len(rows) >= 5000:
                yield as_batch(rows, columns)
                rows = []
        yield as_batch(rows + ([(*current.values(), digest.hexdigest())] if current else []), columns)

    return planned(conversations).mapInArrow(digests_of, columns)
