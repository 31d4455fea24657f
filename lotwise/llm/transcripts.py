"""Chat transcripts as plain text, turned into turns with roles by a hidden Markov model.

Transcripts name their speakers in many ways or not at all. Each line shows a speaker mark, such as ``Human:``, and a
shape: its length, and whether it asks something. The hidden state is who speaks and whether the line begins a turn. How
states follow each other and what they show is counted on transcripts with known roles; the most likely states of a new one
are then found for all its lines together, so a line without a mark gets its role from those around it.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MOST_TRANSCRIPTS = 5_000  # bound of the training sample
TURNS = "array<struct<role:string,content:string>>"
# Up to three short words and a colon or angle bracket, perhaps in brackets or stars.
SPEAKER = re.compile(r"\s*[\[(*#<]*((?:[A-Za-z]{1,12} ?){1,3})[\])*]*\s*[:>]+\**\s*")
ADDED = 0.1  # to every count, so that nothing is impossible


def read_line(line: str) -> tuple[str, int, int]:
    """The speaker mark of a line in lower case, '' without one; its shape; and where its content begins."""
    mark = SPEAKER.match(line)
    content = line[mark.end() :] if mark else line
    shape = min(7, len(content.split()).bit_length()) * 2 + content.rstrip().endswith("?")
    return (mark[1].strip().lower() if mark else ""), shape, (mark.end() if mark else 0)


@dataclass(frozen=True)
class RoleModel:
    """Log probabilities. State ``2r`` begins a turn of role ``r``; state ``2r + 1`` continues it."""

    roles: list[str]
    first: np.ndarray
    follows: np.ndarray
    marks: dict[str, np.ndarray]
    shapes: np.ndarray

    def states(self, lines: list[tuple[str, int, int]]) -> list[int]:
        """The most likely states of a transcript's lines (Viterbi); the lower state wins a tie."""
        shown = [self.marks.get(mark, self.marks["?"]) + self.shapes[:, shape] for mark, shape, _ in lines]
        score, back = self.first + shown[0], []
        for seen in shown[1:]:
            paths = score[:, None] + self.follows
            back.append(paths.argmax(0))
            score = paths.max(0) + seen
        path = [int(score.argmax())]
        for best in reversed(back):
            path.append(int(best[path[-1]]))
        return path[::-1]

    def turns(self, text: str | None) -> list[dict]:
        """The turns of a transcript. Blank lines belong to the turn they are in and never begin one."""
        lines = (text or "").split("\n")
        full = [i for i, line in enumerate(lines) if line.strip()]
        if not full:
            return []
        read = [read_line(lines[i]) for i in full]
        begins = {}
        for n, (i, state) in enumerate(zip(full, self.states(read))):
            if state % 2 == 0 or n == 0:
                begins[i] = (self.roles[state // 2], read[n][2])
        starts = [*begins, len(lines)]
        return [
            {"role": begins[a][0], "content": "\n".join([lines[a][begins[a][1] :], *lines[a + 1 : b]]).strip()}
            for a, b in zip(starts, starts[1:])
        ]


def fit(transcripts: Iterable[tuple[list[str], list[str], list[bool]]]) -> RoleModel:
    """Count a model from transcripts: the lines, each line's role, and whether it begins a turn."""
    rows = [
        [(role, not new, *read_line(line)[:2]) for line, role, new in zip(*t) if line.strip() and role is not None] for t in transcripts
    ]
    roles = sorted({r[0] for row in rows for r in row}) or ["user"]
    size = 2 * len(roles)
    state = lambda r: 2 * roles.index(r[0]) + r[1]
    first, follows, shapes = np.full(size, ADDED), np.full((size, size), ADDED), np.full((size, 16), ADDED)
    marks = Counter((r[2], state(r)) for row in rows for r in row)
    for row in rows:
        path = [state(r) for r in row]
        first[path[:1]] += 1
        np.add.at(follows, (path[:-1], path[1:]), 1)
        np.add.at(shapes, (path, [r[3] for r in row]), 1)
    names = {m for m, _ in marks} | {""}
    shown = {m: np.array([marks[m, s] + ADDED for s in range(size)]) for m in names}
    total = sum(shown.values())
    log = lambda counts: np.log(counts / counts.sum(-1, keepdims=True))
    known = {m: np.log(c / total) for m, c in shown.items()}
    # "?" stands for marks that were not seen in training. Any role may have one, so it weighs the same in all states that begin
    # a turn. Within a turn it is as rare as marks are there that only one line has.
    once = sum(n for (m, s), n in marks.items() if m and s % 2 and sum(marks[m, t] for t in range(size)) == 1)
    lines = sum(marks.values()) + 1
    known["?"] = np.log(np.where(np.arange(size) % 2 == 0, 1.0, (once + ADDED) / lines))
    return RoleModel(roles, log(first), log(follows), known, log(shapes))


def train(transcripts: DataFrame, most: int = MOST_TRANSCRIPTS) -> RoleModel:
    """Fit a model to at most ``most`` transcripts: ``lines``, ``roles`` and ``begins``, arrays of one entry a line."""
    order = F.xxhash64(F.array_join("lines", "\n"))
    return fit(tuple(r) for r in transcripts.select("lines", "roles", "begins").orderBy(order).limit(most).collect())


def parse_transcripts(rows: DataFrame, model: RoleModel, text: str = "text", out: str = "turns") -> DataFrame:
    """``rows`` with column ``out``: the turns of each transcript in column ``text``, speaker marks removed.

    A null or blank text has no turns. Rows and all other columns stay as they are; a column called ``out`` is replaced.
    """

    @F.arrow_udf(TURNS)
    def parse(texts: pa.Array) -> pa.Array:
        kind = pa.list_(pa.struct([("role", pa.string()), ("content", pa.string())]))
        return pa.array([model.turns(t.as_py()) for t in texts], kind)

    return rows.withColumn(out, parse(F.col(text)))


def render(turns: Column) -> Column:
    """Turns in one canonical form: a line with the role, the content, and an end mark."""
    return F.array_join(
        F.transform(turns, lambda t: F.concat(F.lit("<|"), t["role"], F.lit("|>\n"), t["content"], F.lit("<|end|>\n"))), ""
    )
