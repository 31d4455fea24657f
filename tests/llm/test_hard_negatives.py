"""Hard negatives against a comparison of all anchors with all vectors."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from lotwise.llm import hard_negatives as module
from lotwise.llm.hard_negatives import MultiIndex, fit_codebook, hard_negatives

SCHEMA = "vec_id bigint, embedding array<float>, label int, score string"


def plain(rows, every):
    """All result rows, by scoring each anchor against each vector."""
    kept = {}
    for i, v, label, *_ in sorted(rows, key=lambda r: (r[0] is None, r[0], r[2] is None, r[2])):
        if i is not None and label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v):
            kept.setdefault(i, ([math.floor(256 * float(np.float32(x))) for x in v], label))
    out = set()
    for a, (v, label) in kept.items():
        if a % every:
            continue
        scores = sorted((-sum(x * y for x, y in zip(v, w)), i, other) for i, (w, other) in kept.items() if i != a)
        for p, i, _ in [s for s in scores if s[2] == label][:5]:
            hard = [(-n, j) for n, j, other in scores if other != label and -80 * p <= -100 * n <= -100 * p][:5]
            out |= {(a, i, rank, j, -p, n) for rank, (n, j) in enumerate(hard, 1)}
    return out


def vectors(n, size=12, groups=9, seed=2):
    """Vectors around a few centres, many of them equal, with labels that cut across the centres."""
    rng = np.random.default_rng(seed)
    centres = rng.normal(0, 1, (groups, size))
    found = centres[rng.integers(0, groups, n)] + rng.choice([0, 0.05, 0.4], (n, 1)) * rng.normal(0, 1, (n, size))
    found /= np.linalg.norm(found, axis=1, keepdims=True)
    return [(i, v, int(rng.integers(0, 4)), "x") for i, v in enumerate(found.tolist())]


def test_equals_a_full_comparison(spark, monkeypatch):
    monkeypatch.setattr(module, "LEAST_SHARD", 300)
    monkeypatch.setattr(module, "BLOCK", 40)
    rows = vectors(900)
    odd = [(None, rows[0][1], 1, "x"), (1000, None, 1, "x"), (1010, rows[0][1], None, "x"), (1020, [float("nan"), 1.0], 1, "x"),
           (1030, [None, 1.0], 2, "x"), (1040, [float("inf")], 2, "x"), (1050, [0.5, 0.5], 2, "x"), (1060, [], 3, "x"), rows[10], rows[10]]
    frame = spark.createDataFrame([*rows, *odd], SCHEMA)
    found = {tuple(r) for r in hard_negatives(frame, F.col("vec_id") % 10 == 0).collect()}
    assert found == plain([*rows, *odd], 10)
    assert len(found) > 500


def test_large_components_are_exact(spark):
    rows = [(i, [float(i * 1000), 3.0], i % 2, "x") for i in range(30)]
    found = {tuple(r) for r in hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 10 == 0).collect()}
    assert found == plain(rows, 10)


@pytest.mark.parametrize("rows", [[], [(0, [1.0, 0.0], 1, "x")], [(0, None, 1, "x")]])
def test_nothing_to_compare(spark, rows):
    assert hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") == 0).collect() == []


def test_a_search_ends_before_all_cells_are_seen(monkeypatch):
    monkeypatch.setattr(module, "CHUNK", 64)
    points = np.floor(256 * np.array([r[1] for r in vectors(4000)]))
    index = MultiIndex(np.arange(len(points)), np.zeros(len(points)), points, [fit_codebook(points[:, :6]), fit_codebook(points[:, 6:])])
    seen = []
    wanted = lambda cell: seen.append(cell.stop - cell.start) or np.ones(cell.stop - cell.start, bool)
    ids, scores = index.search(points[0], wanted, np.array([-np.inf]), np.array([np.inf]), 5)[0]
    every = points @ points[0]
    assert ids.tolist() == np.lexsort((np.arange(len(points)), -every))[:5].tolist()
    assert sum(seen) < len(points) / 2
