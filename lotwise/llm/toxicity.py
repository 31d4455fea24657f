"""Toxicity scores from a factorization machine over hashed terms.

Besides a weight, every term has a short vector; the product of two terms' vectors is the weight of their meeting in one
document. So an insult next to a group's name can count for more than both alone, and two harmless words can tell together.
"""

from __future__ import annotations

from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotwise.llm.text import plain_words
from lotwise.llm.training import MOST_LABELS, labelled_sample

TOXIC = 0.3  # least score of a toxic text
BUCKETS = 1 << 20
FACTORS = 4
LEAST_DOCS = 4  # labelled documents that a term must occur in
LEAST_BIAS = 3.0  # standard deviations by which its share of label 1 must be off
LEAST_MEETINGS = 60  # documents of label 1 in which two terms must meet to be kept for their meeting alone
MEETING_BIAS = 8.0  # standard deviations by which these must exceed what either term alone suggests; there are many pairs
STEPS = 120
RATE = 0.05
DECAY = 2e-4  # of weights, per document
STEM = 7  # bytes; longer words also count by their beginning, for endings that were not seen in training


def terms(text: str | None) -> np.ndarray:
    """The distinct hashed terms of ``text``: its words, and the beginnings of long ones."""
    words = set(plain_words(text))
    hashed = {crc32(w) for w in words} | {crc32(w[:STEM], 1) for w in words if len(w) > STEM}
    return np.unique(np.fromiter(hashed, np.int64, len(hashed)) % BUCKETS)


@dataclass(frozen=True)
class Machine:
    """A trained model: ``slots`` maps a bucket to its row in ``weights`` and ``factors``; row 0, all zeros, is for others."""

    bias: float
    slots: np.ndarray
    weights: np.ndarray
    factors: np.ndarray

    def score(self, found: np.ndarray) -> float:
        """The probability of label 1 for a document with these buckets."""
        rows = self.slots[found]
        rows = rows[rows > 0]
        v = self.factors[rows]
        together = (v.sum(0) ** 2 - (v**2).sum(0)).sum() / 2
        return float(1 / (1 + np.exp(-np.clip(self.bias + self.weights[rows].sum() + together, -30, 30))))


def _telling_together(buckets: np.ndarray, doc: np.ndarray, labels: np.ndarray, rate: np.ndarray) -> np.ndarray:
    """The buckets of terms that with some other term mean label 1 far more often than either does alone.

    ``rate`` is the share of label 1 that each bucket suggests by itself.
    """
    often = np.flatnonzero(np.bincount(buckets[labels[doc] == 1], minlength=BUCKETS) >= LEAST_MEETINGS)
    column = np.full(BUCKETS, -1)
    column[often] = np.arange(len(often))
    used = column[buckets] >= 0
    doc, term, found = doc[used], column[buckets[used]], np.zeros(len(often), bool)
    # Some terms and some documents at a time, which bounds the memory on the driver.
    for i in range(0, len(often), 512):
        part = slice(i, i + 512)
        met, met_ones = np.zeros((2, len(often[part]), len(often)), np.float32)
        for first in range(0, len(labels), 1024):
            some = labels[first : first + 1024]
            a, b = np.searchsorted(doc, [first, first + len(some)])
            has = np.zeros((len(some), len(often)), np.float32)
            has[doc[a:b] - first, term[a:b]] = 1
            ones = has[some == 1]
            met += has[:, part].T @ has
            met_ones += ones[:, part].T @ ones
        alone = np.maximum(rate[often[part], None], rate[often]).astype(np.float32)
        off = met_ones - met * alone - 0.5
        telling = (met_ones >= LEAST_MEETINGS) & (off >= MEETING_BIAS * np.sqrt(met * alone * (1 - alone)))
        found[part] = telling.any(1)
    return often[found]


def fit(docs: list[np.ndarray], labels: np.ndarray) -> Machine:
    """Fit a machine to the buckets and 0/1 labels of some documents, by gradient steps over all of them.

    Without documents every score is 0.5; with one label only, near that label's share.
    """
    buckets = np.concatenate([*docs, np.zeros(0, np.int64)])
    doc = np.repeat(np.arange(len(docs)), [len(d) for d in docs])
    share = (labels.sum() + 1) / (len(labels) + 2)
    count = np.bincount(buckets, minlength=BUCKETS)
    ones = np.bincount(buckets[labels[doc] == 1], minlength=BUCKETS)
    off = np.abs(ones - count * share) - 0.5
    biased = np.flatnonzero((count >= LEAST_DOCS) & (off >= LEAST_BIAS * np.sqrt(count * share * (1 - share))))
    rate = np.maximum(share, ones / np.maximum(count, 1))
    kept = np.union1d(biased, _telling_together(buckets, doc, labels, rate))
    slots = np.zeros(BUCKETS, np.int32)
    slots[kept] = np.arange(1, len(kept) + 1)
    used = slots[buckets] > 0
    row, doc = slots[buckets[used]], doc[used]
    order = np.argsort(row, kind="stable")
    by_row = np.flatnonzero(np.diff(row[order], prepend=0))  # where each term's documents begin
    by_doc = np.flatnonzero(np.diff(doc, prepend=-1))
    present = doc[by_doc]
    size = len(kept) + 1
    # One row per term: its weight, then its vector.
    state = np.concatenate([np.zeros((size, 1)), np.random.default_rng(0).normal(0, 0.02, (size, FACTORS))], 1).astype(np.float32)
    state[0] = 0
    bias, mean, square = float(np.log(share / (1 - share))), np.zeros_like(state), np.zeros_like(state)
    sums = np.zeros((len(docs), FACTORS + 1), np.float32)
    squares = np.zeros(len(docs), np.float32)
    for step in range(1, STEPS + 1 if len(row) else 1):
        found = state[row]
        sums[present] = np.add.reduceat(found, by_doc)
        squares[present] = np.add.reduceat((found[:, 1:] ** 2).sum(1), by_doc)
        margin = bias + sums[:, 0] + ((sums[:, 1:] ** 2).sum(1) - squares) / 2
        error = (1 / (1 + np.exp(-np.clip(margin, -30, 30))) - labels).astype(np.float32)
        pull = np.concatenate([error[:, None], sums[:, 1:] * error[:, None]], 1)
        grad = np.add.reduceat(pull[doc[order]], by_row)
        grad[:, 1:] -= state[1:, 1:] * np.add.reduceat(error[doc[order]], by_row)[:, None]
        grad = grad / len(docs) + DECAY * state[1:]
        mean[1:] = 0.9 * mean[1:] + 0.1 * grad
        square[1:] = 0.99 * square[1:] + 0.01 * grad**2
        state[1:] -= RATE * (mean[1:] / (1 - 0.9**step)) / (np.sqrt(square[1:] / (1 - 0.99**step)) + 1e-6)
        bias -= RATE * float(error.mean())
    return Machine(bias, slots, state[:, 0].copy(), state[:, 1:].copy())


def train(docs: DataFrame, labels: DataFrame, label: str = "toxic", most: int = MOST_LABELS) -> Machine:
    """Fit a machine to at most ``most`` labelled documents; held-out ones are never among them."""

    @F.arrow_udf("array<int>")
    def hashed(texts: pa.Array) -> pa.Array:
        return pa.array([terms(t.as_py()) for t in texts], pa.list_(pa.int32()))

    rows = labelled_sample(docs, labels, label, most).select(hashed("text").alias("terms"), "label").toArrow()
    found = [np.asarray(t.values, np.int64) for t in rows["terms"]]
    return fit(found, rows["label"].to_numpy().astype(np.float32))


def score_toxicity(docs: DataFrame, machine: Machine, text: str = "text", out: str = "toxicity") -> DataFrame:
    """``docs`` with column ``out``: the probability from 0 to 1 that a text is toxic.

    Every text has a score; null and empty ones get that of a text without known terms. Equal texts have equal scores. Rows
    and all other columns stay as they are; a column that is already called ``out`` is replaced.
    """

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array([machine.score(terms(t.as_py())) for t in texts], pa.float64())

    return docs.withColumn(out, score(F.col(text)))
