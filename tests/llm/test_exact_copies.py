"""Exact copies against a plain grouping of small tables."""

from __future__ import annotations

from collections import defaultdict
from hashlib import sha256
from string import ascii_lowercase, ascii_uppercase

import pytest

from lotwise.llm.exact_copies import exact_copies
from tests.llm.cases import LONG, TEXTS, documents

LOWER = str.maketrans(ascii_uppercase, ascii_lowercase)


def expected(rows, keep):
    """Sorted result rows; ids are compared without nulls, which never win."""
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[(text or "").translate(LOWER)].append(doc_id)
    out = []
    for text, ids in groups.items():
        known = [i for i in ids if i is not None]
        best = (min if keep == "smallest" else max)(known) if known else None
        stays = [True] + [False] * (len(ids) - 1)
        ordered = sorted(ids, key=lambda i: i != best)
        out += [(i, best, len(ids), k, sha256(text.encode()).hexdigest()) for i, k in zip(ordered, stays)]
    return sorted(out, key=str)


def found(docs, keep):
    rows = exact_copies(docs, keep).collect()
    return sorted([(r.doc_id, r.keep_id, r.group_size, r.kept, bytes(r.digest).hex()) for r in rows], key=str)


@pytest.fixture()
def whole_ranges(spark):
    """Small ranges are not joined into one task."""
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(setting, "false")
    yield
    spark.conf.unset(setting)


@pytest.mark.parametrize("keep", ["smallest", "largest"])
def test_odd_texts(spark, keep):
    docs = documents(spark, [*TEXTS, "ÜNÏCÖDÉ", "ünïcödé", "Ünïcödé", LONG.upper(), LONG + "x"])
    docs = docs.withColumn("digest", docs.text).withColumn("part", docs.text)
    assert found(docs, keep) == expected([(r.doc_id, r.text) for r in docs.collect()], keep)


@pytest.mark.parametrize("keep", ["smallest", "largest"])
def test_a_text_that_spans_many_tasks(spark, keep, whole_ranges):
    # Most rows share one text, and others begin like it. Ranges stay apart, so the group lies in several tasks.
    rows = [(i, "copy" if i % 3 else f"copy {i % 50}") for i in range(4000)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").repartition(16)
    assert found(docs, keep) == expected(rows, keep)


def test_empty_table(spark):
    assert exact_copies(documents(spark, [], extra=False)).collect() == []
