"""Document quality: fixed rules for short and repetitive texts, and boosted trees over document statistics for the rest."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotwise.llm import trees
from lotwise.llm.text import slices
from lotwise.llm.training import MOST_LABELS, labelled_sample

SYMBOLS = "#*$%&|<>"
SPACES = " \t\n\r\x0b\x0c"
WINDOW = 5  # words; a window that a text has twice is repeated
LEAST_WORDS = 10
MOST_REPEATED = 20  # percent of words in repeated windows
KEPT = 0.5  # least probability of good quality

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
# The features of a document, and how its score may move with each: up (1), down (-1) or freely (0).
FEATURES = {
    "log_words": 0,
    "word_length": 0,
    "symbols_per_word": -1,
    "dup_line_share": -1,
    "repeat_share": -1,
    "capital_share": -1,
    "exclamations_per_word": -1,
    "digit_share": 0,
    "distinct_share": 0,
    "stops_per_word": 0,
}
_CAPITALS, _NUMERALS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789"


def _pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """A number for each distinct pair."""
    return pd.factorize(left * (right.max(initial=0) + 1) + right)[0]


def repeated_words(words: Sequence[Sequence[bytes]]) -> tuple[np.ndarray, np.ndarray]:
    """For each text, how many of its words lie in a window that it has twice or more, and how many are distinct."""
    numbers, distinct, base = [np.zeros(0, np.int64)], [], 0
    for row in words:
        seen: dict[bytes, int] = {}
        numbers.append(np.fromiter((seen.setdefault(w, len(seen)) for w in row), np.int64, len(row)) + base)
        distinct.append(len(seen))
        base += len(seen)  # no two texts share a number, so a window across them is never repeated
    word = np.concatenate(numbers)
    change = np.zeros(len(word) + 1, np.int64)
    if len(word) >= WINDOW:
        window, size = word, 1
        while size < WINDOW:
            grown = min(2 * size, WINDOW)
            window, size = _pairs(window[: size - grown], window[grown - size :]), grown
        again = np.bincount(window)[window] > 1
        change[: len(again)] += again
        change[WINDOW:] -= again
    inside = np.concatenate([[0], np.cumsum(np.cumsum(change)[:-1] > 0)])
    stops = np.cumsum([len(row) for row in words], dtype=np.int64)
    return np.diff(inside[stops], prepend=0), np.array(distinct, np.int64)


def statistics(texts: Sequence[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """The counts and the features of each text. Words are separated by ASCII white space."""
    texts = [t or "" for t in texts]
    raw = [t.encode("utf-8", "surrogatepass") for t in texts]
    words = [b.split() for b in raw]
    repeated, distinct = repeated_words(words)
    of = lambda text, chars: sum(map(text.count, chars))
    n = np.array([len(w) for w in words], float)
    chars = np.array([len(t) - of(t, SPACES) for t in texts], float)
    symbols = np.array([of(t, SYMBOLS) for t in texts], float)
    lines = [[line for line in t.split("\n") if line.strip(SPACES)] for t in texts]
    copies = np.array([len(rows) - len(set(rows)) for rows in lines], float)
    without = lambda drop: np.array([len(b) - len(b.translate(None, drop)) for b in raw], float)
    some, long = np.maximum(n, 1), np.maximum(chars, 1)
    features = [
        np.log1p(n),
        chars / some,
        symbols / some,
        copies / np.maximum([len(rows) for rows in lines], 1),
        repeated / some,
        without(_CAPITALS) / long,
        without(b"!") / some,
        without(_NUMERALS) / long,
        distinct / some,
        without(b".,") / some,
    ]
    return np.stack([n, chars, symbols, copies, repeated], 1).astype(np.int64), np.stack(features, 1)


def add_statistics(docs: DataFrame, text: str = "text", out: str = "statistics") -> DataFrame:
    """``docs`` with column ``out``: a struct of the counts and an array ``features``; null texts count as empty."""
    kind = "struct<" + ",".join(f"{c}:bigint" for c in COUNTS) + ",features:array<double>>"

    @F.arrow_udf(kind)
    def measure(texts: pa.Array) -> pa.Array:
        parts = [statistics(part) for part in slices(texts.to_pylist())] or [(np.zeros((0, 5), np.int64), np.zeros((0, 10)))]
        counts, features = (np.concatenate([p[i] for p in parts]) for i in (0, 1))
        stops = pa.array(np.arange(len(features) + 1, dtype=np.int32) * len(FEATURES))
        lists = pa.ListArray.from_arrays(stops, pa.array(features.ravel()))
        return pa.StructArray.from_arrays([*(pa.array(c) for c in counts.T), lists], [*COUNTS, "features"])

    return docs.withColumn(out, measure(F.col(text)))


def train(docs: DataFrame, labels: DataFrame, label: str = "quality", most: int = MOST_LABELS) -> trees.Trees:
    """Fit trees to at most ``most`` labelled documents; held-out ones are never among them."""
    sample = add_statistics(labelled_sample(docs, labels, label, most)).select("statistics.features", "label").toArrow()
    x = np.array([f.values.to_numpy() for f in sample["features"]]).reshape(-1, len(FEATURES))
    return trees.fit(x, sample["label"].to_numpy().astype(float), list(FEATURES.values()))


def breaks_rules(statistics: Column) -> Column:
    """Whether a text has too few words or too many of them in repeated windows."""
    n = statistics["n_words"]
    return (n < LEAST_WORDS) | (100 * statistics["n_repeat_words"] > MOST_REPEATED * n)


def judge_quality(docs: DataFrame, model: trees.Trees, text: str = "text", out: str = "quality") -> DataFrame:
    """``docs`` with column ``out``: a struct of the counts, ``base_failed``, ``score`` and ``kept``.

    ``score`` is the probability of good quality. A text is kept if it keeps the rules and scores at least 0.5. Null and
    empty texts fail the rules. Rows and all other columns stay as they are; a column called ``out`` is replaced.
    """

    @F.arrow_udf("double")
    def score(features: pa.Array) -> pa.Array:
        return pa.array(model.score(features.flatten().to_numpy().reshape(-1, len(FEATURES))))

    # The statistics stand in the result's own column until the verdict replaces them, so no other column is touched.
    measured = add_statistics(docs, text, out)
    found = F.col(out)
    scored = measured.withColumn(out, found.withField("score", score(found["features"])).dropFields("features"))
    verdict = found.withField("base_failed", breaks_rules(found))
    return scored.withColumn(out, verdict.withField("kept", ~breaks_rules(found) & (found["score"] >= KEPT)))
