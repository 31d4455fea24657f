"""Conversation repair against a search through all sequences of edits. All turns here are made up for the tests."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from lotwise.llm.dialogue_repair import repair_conversations

SPACE = " \t\n\x0b\x0c\r"


def plain_repair(rows):
    """Counts, cost, audit and turns of one conversation's ``(turn, role, text)`` rows, by trying all edits."""
    rows = [(turn, *[" " if x is None else x for x in said]) for turn, *said in rows]
    rows.sort(key=lambda r: (r[0] is not None, r))
    numbers = [t for t, _, _ in rows if t is not None]
    gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
    rows = [r[1:] for r in rows]
    faults = []
    for i, (role, text) in enumerate(rows):
        end = text.strip(SPACE)[-1:]
        faults.append("blank" if not end else "duplicate" if (role, text) in rows[:i] else "truncated" if end not in ".!?" else "")
    illegal = sum(a[:1] + b[:1] not in ("su", "ua", "au") for (a, _), (b, _) in zip(rows, rows[1:]))
    final, states = [], {(0, ""): (0, {"": ()})}  # by rows done and roles so far: the least cost, and turns by audit
    while states:
        i, said = min(states, key=lambda s: (s[0], len(s[1])))
        cost, audits = states.pop((i, said))
        if i == len(rows) and re.fullmatch("(s?(ua)+)?", said):
            final += [(cost, audit, turns) for audit, turns in audits.items()]
        steps = [(i, said + r[0], 3, "I", [(r, "")]) for r in ("user", "assistant")]
        if i < len(rows):
            role, text = rows[i]
            steps.append((i + 1, said, 4, "D", []))
            if faults[i] in ("", "truncated"):
                late = 3 * (faults[i] == "truncated")
                steps += [(i + 1, said + role[:1], late, "K", [(role, text)])] if role else []
                steps += [(i + 1, said + r[0], late + 3, "R", [(r, text)]) for r in ("user", "assistant")]
        for j, roles, more, letter, new in steps:
            if re.fullmatch("s?(ua)*u?", roles) and cost + more <= 4 * len(rows):
                known = states.get((j, roles), (cost + more, {}))
                if cost + more <= known[0]:
                    same = known[1] if cost + more == known[0] else {}
                    states[j, roles] = cost + more, same | {a + letter: (*t, *new) for a, t in audits.items()}
    cost, audit, turns = min(final, key=lambda f: f[:2])
    return gaps, *[faults.count(k) for k in ("blank", "duplicate", "truncated")], illegal, cost, audit, list(turns)


def test_random_conversations_equal_a_full_search(spark):
    rng, conversations = random.Random(5), {}
    roles, texts = ["user", "assistant", "system", "tool", None, ""], ["Yes.", "Why?", "no end", "", " \n", None, "Fine! "]
    for c in range(250):
        rows = [(rng.choice([None, *range(6)]), rng.choices(roles, [5, 5, 2, 1, 1, 1])[0], rng.choice(texts) if rng.random() < 0.5 else f"Text {i}.") for i in range(rng.randrange(1, 8))]
        conversations[c] = rows
    frame = spark.createDataFrame([(c, *r, "x") for c, rows in conversations.items() for r in rows], "conv_id bigint, turn bigint, role string, text string, cost string")
    found = {r.conv_id: (*r[1:8], [tuple(t) for t in r.turns]) for r in repair_conversations(frame).collect()}
    assert found == {c: plain_repair(rows) for c, rows in conversations.items()}


def test_a_long_conversation_among_short_ones(spark):
    ids = spark.range(30_000).select(F.lit(1).alias("conv_id"), F.col("id").alias("turn"), F.when(F.col("id") % 2 == 0, "user").otherwise("assistant").alias("role"), F.concat(F.col("id").cast("string"), F.lit(".")).alias("text"))
    short = spark.createDataFrame([(None, 0, "user", "Hello."), (3, 0, "assistant", "Hi.")], "conv_id int, turn bigint, role string, text string")
    found = {r.conv_id: r for r in repair_conversations(ids.where("turn != 17").unionByName(short)).collect()}
    assert (found[1].gaps, found[1].cost, found[1].audit.count("K"), len(found[1].turns)) == (1, 3, 29_999, 30_000)
    assert [tuple(t) for t in found[None].turns] == [("user", "Hello."), ("assistant", "")]
    assert (found[3].cost, found[3].audit) == (3, "IK")


def test_empty_table(spark):
    assert repair_conversations(spark.createDataFrame([], "conv_id bigint, turn bigint, role string, text string")).collect() == []
