"""Conversation repair against a search of all ways to edit small conversations."""

import hashlib
import random
import re
from collections import defaultdict

import pytest

from marketlens.llm import conversations
from marketlens.llm.common import prepare_workers

SCHEMA = "conv_id long, turn long, role string, text string, audit string, plan string"
SOUND = re.compile("(s?(ua)+)?")
INITIALS = {"s": "system", "u": "user", "a": "assistant"}


def turn_order(turn):
    number, role, text = turn
    return number is not None, number or 0, role, text


def all_repairs(turns, faults):
    """Every way to edit a conversation with at most two inserted turns in one place: cost, audit, repaired turns."""
    ways = [(0, "", ())]
    for place in range(len(turns) + 1):
        for _ in range(2):
            ways += [(cost + 5, audit + "I", said + ((role, ""),)) for cost, audit, said in ways for role in ("user", "assistant")
                     if len(said) < len(turns) + 2]
        ways = list(dict.fromkeys(ways))
        if place == len(turns):
            return ways
        (_, role, text), fault = turns[place], faults[place]
        extra = 5 * (fault == "truncated")
        longer = [(cost + 2, audit + "D", said) for cost, audit, said in ways]
        if fault in (None, "truncated"):
            longer += [(cost + extra, audit + "K", said + ((role, text),)) for cost, audit, said in ways]
            longer += [(cost + extra + 1, audit + "R", said + ((new, text),)) for cost, audit, said in ways for new in ("user", "assistant")]
        ways = [way for way in longer if way[0] <= 2 * len(turns)]
    return ways


def plain_report(turns):
    turns = sorted(((number, role if role is not None else " ", text if text is not None else " ") for number, role, text in turns), key=turn_order)
    seen, faults = set(), []
    for _, role, text in turns:
        bare = text.strip(" \t\n\v\f\r")
        faults.append("blank" if not bare else "duplicate" if (role, text) in seen else None if bare[-1] in ".!?" else "truncated")
        seen.add((role, text))
    sound = [way for way in all_repairs(turns, faults) if SOUND.fullmatch("".join(role[:1] or "-" for role, _ in way[2]))]
    cost, audit, said = min(sound)
    numbers = {number for number, _, _ in turns if number is not None}
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
    return {"gaps": max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0, "blank": faults.count("blank"),
            "duplicate": faults.count("duplicate"), "truncated": faults.count("truncated"), "illegal": illegal, "cost": cost, "audit": audit,
            "repaired_sha256": hashlib.sha256("\n".join(f"{role}:{text}" for role, text in said).encode()).hexdigest()}


@pytest.fixture(scope="module")
def small(spark):
    """Made-up chats of up to four turns, with every fault, nulls, equal turn numbers and repeated rows."""
    prepare_workers(spark)
    draw, rows = random.Random(7), []
    for conv_id in [None, *range(250)]:
        for _ in range(draw.randint(1, 4)):
            rows.append((conv_id, draw.choice([None, 0, 1, 2, 5]), draw.choice(["system", "user", "assistant", "user", "assistant", "tool", "", None]),
                         draw.choice(["Yes.", "Why?", "No! ", "cut off", "é\n", " \t", "", None, "A. b"]), "clash", "clash"))
    return rows


def test_reports_equal_the_best_of_all_edits(spark, small):
    turns = defaultdict(list)
    for conv_id, *turn in small:
        turns[conv_id].append(tuple(turn[:3]))
    found = {row.conv_id: row.asDict() for row in conversations.repair_reports(spark.createDataFrame(small, SCHEMA)).collect()}
    assert found.keys() == turns.keys()
    for conv_id, said in turns.items():
        assert found[conv_id] == {"conv_id": conv_id} | plain_report(said), said


def test_repaired_turns_are_sound_and_match_their_digest(spark, small):
    chats = spark.createDataFrame(small, SCHEMA)
    said = defaultdict(list)
    for row in conversations.repaired_turns(chats).orderBy("conv_id", "turn").collect():
        assert row.turn == len(said[row.conv_id])
        said[row.conv_id].append(f"{row.role}:{row.text}")
    for row in conversations.repair_reports(chats).collect():
        lines = said[row.conv_id]
        assert SOUND.fullmatch("".join(line[0] for line in lines))
        assert row.repaired_sha256 == hashlib.sha256("\n".join(lines).encode()).hexdigest()


def test_long_runs_equal_turn_by_turn_steps():
    """Runs that are longer than one stretch give what single turns give."""
    draw = random.Random(3)
    symbols = [conversations.SYMBOLS[draw.choice("sua"), draw.choice([0, 0, 1, 2])] for _ in range(6)]
    lengths = [1300, 2, 513, 1, 700, 40]
    single = [symbol for symbol, length in zip(symbols, lengths) for _ in range(length)]
    cost, audit = conversations.cheapest_edits(symbols, lengths)
    assert (cost, audit) == conversations.cheapest_edits(single, [1] * len(single))
    assert len(audit.replace("I", "")) == sum(lengths)


def test_no_conversations(spark):
    assert conversations.repair_reports(spark.createDataFrame([], SCHEMA)).count() == 0
