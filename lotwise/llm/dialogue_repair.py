"""Repair of damaged conversations at the least cost, with the edits as a short audit string.

A whole conversation has the roles ``system?`` ``(user assistant)+``, or no turns at all. Every row is kept (K), given the
other speaker (R) or deleted (D), and turns without text are inserted (I). The cheapest edits come from a table of costs,
filled from the last row back: what is left to pay at each row for each role that may come next. Many sequences of edits
can cost the same; the one whose letters come first in the alphabet is taken. For that, all places of the table are ranked
by the next letter on, then by the next two, four, eight letters, by joining the rank of a place to that of the place
which its pointer leads to and doubling the pointer. So even a long conversation needs few steps over whole arrays.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE = " \t\n\x0b\x0c\r"
INSERT, REROLE, DELETE, CUT = 3, 3, 4, 3  # costs; CUT is that of leaving a text without its end
FINE, MUST_GO, ENDLESS = 0, 1, 2  # what is wrong with a row
LETTERS = np.frombuffer(b".DIKR", np.uint8)  # of edits in alphabetical order; 0 is the end
# What has been said so far. A conversation ends up empty, or starts with a user's or with the system's turn.
EMPTY, BEFORE_USER, BEFORE_SYSTEM, SYSTEM, USER, ASSISTANT = STATES = range(6)
STARTS = [EMPTY, BEFORE_USER, BEFORE_SYSTEM]
NEVER = 1 << 40
NEXT = np.array([-1, USER, -1, USER, ASSISTANT, USER])  # the state after an inserted or re-roled turn
# The state after a kept row by its role's initial: s, u, a or another one.
KEPT = np.full((4, 6), -1)
KEPT[0, BEFORE_SYSTEM] = SYSTEM
KEPT[1, [BEFORE_USER, SYSTEM, ASSISTANT]] = USER
KEPT[2, USER] = ASSISTANT
AT_END = np.array([0, 2 * INSERT, NEVER, 2 * INSERT, INSERT, 0])
AT_ONCE = 1 << 16  # rows of short conversations that are repaired together


@dataclass
class Edits:
    """The edits of some conversations one after the other: ``letter`` 1 to 4 for D, I, K, R, ``row`` within the
    conversation, -1 for an inserted turn, and the new ``role``, a state or -1."""

    cost: np.ndarray
    stops: np.ndarray
    letter: np.ndarray
    row: np.ndarray
    role: np.ndarray


def _costs(initial: np.ndarray, fault: np.ndarray, begin: np.ndarray, size: np.ndarray) -> np.ndarray:
    """What is left to pay at each place of each conversation (one more than it has rows) in each state."""
    order = np.argsort(-size, kind="stable")
    begin, size, first = begin[order], size[order], (begin + np.arange(len(begin)))[order]
    left = np.empty((size.sum() + len(size), 6), np.int64)
    left[first + size] = AT_END
    more = np.searchsorted(-size, -np.arange(size.max(initial=0)), "left")  # conversations with over t rows
    for t, n in enumerate(more.tolist()):
        place, row = (first + size)[:n] - t - 1, (begin + size)[:n] - t - 1
        left[place] = _edit_costs(left[place + 1], initial[row], fault[row]).min(0)
        for _ in range(2):  # a user's and an assistant's turn may both be inserted at one place
            here = left[place]
            here[:, NEXT >= 0] = np.minimum(here[:, NEXT >= 0], INSERT + here[:, NEXT[NEXT >= 0]])
            left[place] = here
    return left


def _edit_costs(after: np.ndarray, initial: np.ndarray, fault: np.ndarray) -> np.ndarray:
    """The cost of deleting, keeping and re-roling each row in each state, with all that follows."""
    padded = np.concatenate([after, np.full((len(after), 1), NEVER)], 1)
    fixed = np.where(fault == MUST_GO, NEVER, np.where(fault == ENDLESS, CUT, 0))[:, None]
    kept = fixed + np.take_along_axis(padded, KEPT[initial], 1)
    return np.stack([DELETE + after, kept, fixed + REROLE + padded[:, NEXT]])


def cheapest_edits(initial: np.ndarray, fault: np.ndarray, size: np.ndarray) -> Edits:
    """The edits of conversations of ``size`` rows each; ``initial`` is 0 to 3 for s, u, a and others.

    Edits that can follow each other at one place differ in their letter, so letters alone tell which place comes next.
    """
    begin = np.cumsum(size) - size
    first = begin + np.arange(len(size))
    left = _costs(initial, fault, begin, size)
    last = np.zeros(len(left), bool)
    last[first + size] = True
    # For each place and state, the first letter of the cheapest edits and where it leads.
    letter = np.zeros(left.shape, np.int64)
    leads = np.arange(left.size).reshape(left.shape)
    place = np.flatnonzero(~last)
    delete, keep, rerole = _edit_costs(left[place + 1], initial, fault)
    insert = np.where(NEXT >= 0, INSERT + left[:, NEXT], NEVER)
    below = (place[:, None] + 1) * 6
    for code, cost, at, target in (
        (4, rerole, place, below + NEXT),
        (3, keep, place, below + KEPT[initial]),
        (2, insert, np.arange(len(left)), np.arange(len(left))[:, None] * 6 + NEXT),
        (1, delete, place, below + np.array(STATES)),
    ):
        best = (cost == left[at]) & (cost < NEVER)
        letter[at] = np.where(best, code, letter[at])
        leads[at] = np.where(best, target, leads[at])
    letter, rank, leads = letter.ravel(), letter.ravel(), leads.ravel()
    path = (first[:, None] * 6 + np.array(STARTS))[:, :, None]
    while True:
        path = np.concatenate([path, leads[path]], 2)
        rank = np.unique(rank * (rank.max(initial=0) + 1) + rank[leads], return_inverse=True)[1]
        leads = leads[leads]
        if not letter[path[:, :, -1]].any():
            break
    # Of the starts that cost least, the one whose letters rank first.
    paid = left[first][:, STARTS]
    start = np.where(paid == paid.min(1, keepdims=True), rank[path[:, :, 0]], len(rank)).argmin(1)
    path = path[np.arange(len(size)), start]
    done = letter[path] > 0
    conversation, at = np.nonzero(done)
    code = letter[path[done]]
    row = np.where(code == 2, -1, path[done] // 6 - first[conversation])
    after = path[conversation, at + 1] % 6
    return Edits(paid.min(1), np.cumsum(done.sum(1)), code, row, np.where((code == 2) | (code == 4), after, -1))


def _alike(size: np.ndarray) -> Iterator[np.ndarray]:
    """Conversations of similar size, in groups of bounded work."""
    kind = np.frexp(size)[1]
    for k in np.unique(kind):
        members = np.flatnonzero(kind == k)
        yield from np.split(members, range(step := max(1, AT_ONCE >> int(k)), len(members), step))


def _repeated(conversation: np.ndarray, roles: pa.Array, texts: pa.Array) -> np.ndarray:
    """Whether a row's role and text were there earlier in its conversation."""
    key = conversation
    for column in (roles, texts):
        code = column.dictionary_encode().indices.to_numpy(zero_copy_only=False)
        key = np.unique(key * (int(code.max(initial=0)) + 1) + code, return_inverse=True)[1]
    again = np.ones(len(key), bool)
    again[np.unique(key, return_index=True)[1]] = False
    return again


RESULT = (
    "struct<blank:bigint,duplicate:bigint,truncated:bigint,illegal:bigint,cost:bigint,audit:string,"
    "turns:array<struct<row:int,role:string>>>"
)


def _repair(roles: pa.Array, texts: pa.Array, ends: pa.Array) -> pa.Array:
    size = pc.list_value_length(roles).to_numpy(zero_copy_only=False).astype(np.int64)
    begin, conversation = np.cumsum(size) - size, np.repeat(np.arange(len(size)), size)
    roles, texts = roles.flatten(), texts.flatten()
    end = ends.flatten()
    blank = pc.equal(end, "").to_numpy(zero_copy_only=False)
    again = _repeated(conversation, roles, texts) & ~blank
    endless = ~pc.is_in(end, pa.array([".", "!", "?"], end.type)).to_numpy(zero_copy_only=False) & ~blank & ~again
    fault = np.select([blank | again, endless], [MUST_GO, ENDLESS], FINE)
    initials = pc.utf8_slice_codeunits(roles, 0, 1)
    initial = pc.fill_null(pc.index_in(initials, pa.array(["s", "u", "a"], initials.type)), 3).to_numpy(zero_copy_only=False)
    pair = initial[:-1] * 4 + initial[1:]
    wrong = ~np.isin(pair, [1, 6, 9]) & (conversation[1:] == conversation[:-1])  # su, ua, au
    total = lambda marks, of=conversation: pa.array(np.bincount(of[marks], minlength=len(size)).astype(np.int64))
    cost, audits, turns = np.zeros(len(size), np.int64), [""] * len(size), [[]] * len(size)
    names = {-1: None, USER: "user", ASSISTANT: "assistant"}
    for group in _alike(size):
        at = np.concatenate([np.arange(b, b + n) for b, n in zip(begin[group], size[group])]) if len(group) else group
        found = cheapest_edits(initial[at], fault[at], size[group])
        cost[group] = found.cost
        letters = LETTERS[found.letter].tobytes().decode()
        pairs = [{"row": r, "role": names[s]} for r, s in zip(found.row.tolist(), found.role.tolist())]
        for i, a, b in zip(group.tolist(), [0, *found.stops.tolist()], found.stops.tolist()):
            audits[i] = letters[a:b]
            turns[i] = [p for p, letter in zip(pairs[a:b], letters[a:b]) if letter != "D"]
    kind = pa.list_(pa.struct([("row", pa.int32()), ("role", pa.string())]))
    columns = [total(blank), total(again), total(endless), total(wrong, conversation[1:]), pa.array(cost), pa.array(audits, pa.string()), pa.array(turns, kind)]
    return pa.StructArray.from_arrays(columns, ["blank", "duplicate", "truncated", "illegal", "cost", "audit", "turns"])


def repair_conversations(turns: DataFrame, conv_id: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """One row per conversation: what was wrong with its rows, the cheapest edits, and the repaired turns.

    Rows are taken in the order of ``turn``, null first, and at one turn in that of role and text. ``gaps`` counts missing
    turn numbers. A row is ``blank``, a ``duplicate`` of an earlier one, or ``truncated`` if it does not end in a full
    stop, exclamation or question mark; its first such fault counts. ``illegal`` counts neighbours whose roles cannot
    follow each other. ``cost`` and ``audit`` tell the edits, one letter each, and ``turns`` has the role and text of each
    turn that is left. Null roles and texts count as a space, so such a text is blank. Rows with a null ``conv_id`` are
    one conversation. An empty table gives an empty result. All rows of a conversation are in one row of the result, so
    a conversation must fit in one.
    """
    words = [F.coalesce(F.col(c).cast("string"), F.lit(" ")).alias(a) for c, a in ((role, "role"), (text, "text"))]
    rows = turns.select(F.col(conv_id).alias("conv_id"), F.col(turn).alias("turn"), *words)
    end = F.right(F.rtrim(F.col("text"), F.lit(SPACE)), F.lit(1))
    whole = rows.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("turn", "role", "text", end.alias("end")))).alias("rows"))
    numbers = F.array_compact("rows.turn")
    gaps = F.coalesce(F.array_max(numbers) - F.array_min(numbers) + 1 - F.size(F.array_distinct(numbers)), F.lit(0)).cast("bigint")
    found = whole.select("conv_id", "rows", gaps.alias("gaps"), F.arrow_udf(_repair, RESULT)("rows.role", "rows.text", "rows.end").alias("found"))
    own = lambda t, field: F.get(F.col("rows"), t["row"])[field]
    repaired = F.transform(
        "found.turns",
        lambda t: F.struct(F.coalesce(t["role"], own(t, "role")).alias("role"), F.coalesce(own(t, "text"), F.lit("")).alias("text")),
    )
    counts = [f"found.{c}" for c in ("blank", "duplicate", "truncated", "illegal", "cost", "audit")]
    return found.select(F.col("conv_id").alias(conv_id), "gaps", *counts, repaired.alias("turns"))
