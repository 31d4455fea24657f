"""The trained text models: held-out accuracy, constraints, and defined scores for odd texts."""

from __future__ import annotations

import collections
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from lotwise.llm import quality, toxicity, trees
from lotwise.llm.queries import quality_verdicts, toxicity_scores
from lotwise.llm.text import held_out
from lotwise.llm.transcripts import fit, parse_transcripts, render
from lotwise.sources.tables import read_table
from tests.llm.cases import TEXTS, documents


@pytest.fixture(scope="module")
def sf01(data_root):
    return f"{data_root}/sf0.1"


def test_toxicity_on_held_out_documents(spark, sf01):
    scored = toxicity_scores(spark, sf01).where("held_out").join(read_table(spark, sf01, "labels"), "doc_id").toPandas()
    toxic, flagged = scored.toxic == 1, scored.predicted == 1
    assert (toxic & flagged).sum() / flagged.sum() > 0.9
    assert (toxic & flagged).sum() / toxic.sum() > 0.75


def test_a_pair_of_terms_weighs_more_than_its_parts():
    # Label 1 needs both terms, which weights alone cannot tell from having one of them twice as often.
    rng = np.random.default_rng(0)
    a, b = rng.random(4000) < 0.4, rng.random(4000) < 0.4
    docs = [np.array([x for x, here in ((11, i), (22, j), (33, True)) if here]) for i, j in zip(a, b)]
    machine = toxicity.fit(docs, (a & b).astype(np.float32))
    assert machine.score(np.array([11, 22, 33])) > 0.8
    assert max(machine.score(np.array([x, 33])) for x in (11, 22)) < 0.3


def test_two_neutral_terms_can_be_toxic_together():
    rng = np.random.default_rng(8)
    a, b = rng.random((2, 8000)) < 0.2
    # Each term has the average share of label 1, a fifth: all texts with both, none with one, a quarter of the others.
    labels = (a & b) | (~a & ~b & (rng.random(8000) < 0.25))
    noise = [rng.choice(np.arange(100, 160), 8, replace=False) for _ in range(8000)]
    docs = [np.sort(np.concatenate([np.flatnonzero([False, x, y]), n])) for x, y, n in zip(a, b, noise)]
    machine = toxicity.fit(docs, labels.astype(np.float32))
    assert machine.score(np.array([1, 2, 101])) > 0.8
    assert machine.score(np.array([1, 101])) < 0.1 > machine.score(np.array([2, 101]))


def test_toxicity_of_odd_texts(spark):
    empty = toxicity.train(documents(spark).limit(0), spark.createDataFrame([], "doc_id bigint, toxic int"))
    rows = toxicity.score_toxicity(documents(spark), empty, out="toxicity").collect()
    assert len(rows) == len(TEXTS) + 2
    assert {r.toxicity for r in rows} == {0.5}


def plain_counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    often = collections.Counter(windows)
    repeated = {j for i, w in enumerate(windows) if often[w] > 1 for j in range(i, i + 5)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return [len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)]


def test_quality_counts_equal_brute_force():
    texts = [*TEXTS, "a b c d e a b c d e", "x\nx\n \n \nx", "a b c d e f", "b c d e a", "# * $ a|b"]
    assert quality.statistics(texts)[0].tolist() == [plain_counts(t) for t in texts]


def test_quality_on_held_out_documents(spark, sf01):
    judged = quality_verdicts(spark, sf01).where(held_out(F.col("doc_id")) & ~F.col("base_failed"))
    rows = judged.join(read_table(spark, sf01, "labels"), "doc_id").toPandas()
    assert (rows.kept == (rows.quality == 1)).mean() > 0.97


def test_trees_learn_and_keep_their_direction():
    rng = np.random.default_rng(0)
    x = rng.random((3000, 3))
    labels = (x[:, 0] + 0.3 * np.sin(12 * x[:, 1]) + 0.1 * rng.normal(size=3000) > 0.6).astype(float)
    model = trees.fit(x, labels, [1, 0, -1])
    assert ((model.score(x) > 0.5) == labels).mean() > 0.9
    grid = np.linspace(-0.5, 1.5, 50)
    for row in rng.random((30, 3)):
        for feature, sign in ((0, 1), (2, -1)):
            line = np.tile(row, (50, 1))
            line[:, feature] = grid
            assert (sign * np.diff(model.score(line)) >= -1e-12).all()
    assert (trees.fit(x[:0], labels[:0], [0, 0, 0]).score(x) == 0.5).all()


# The chat lines below are made up for these tests.
CHATS = [
    (["User: how are you?", "AI: fine", "and you?", "User: good"], ["user", "bot", "bot", "user"], [True, True, False, True]),
    (["User: hello there", "AI: hi", "User: what now?", "AI: nothing"], ["user", "bot", "user", "bot"], [True] * 4),
] * 10


def test_marks_that_no_training_transcript_has(spark):
    rows = spark.createDataFrame([("Customer: what is it?\nAgent: a test\nCustomer: good\nAgent: bye",)], "text string")
    turns = parse_transcripts(rows, fit(CHATS)).first().turns
    assert [(t.role, t.content) for t in turns] == [("user", "what is it?"), ("bot", "a test"), ("user", "good"), ("bot", "bye")]


def test_turns_are_recovered_with_and_without_marks(spark):
    rows = spark.createDataFrame(
        [(0, "User: what is it?\nAI: a test\n\nUser: good"), (1, None), (2, " \n"), (3, "what is it?\nAI: a test")], "id int, text string"
    )
    found = parse_transcripts(rows, fit(CHATS)).withColumn("chat", render(F.col("turns"))).orderBy("id").collect()
    assert [[(t.role, t.content) for t in r.turns] for r in found] == [
        [("user", "what is it?"), ("bot", "a test"), ("user", "good")],
        [],
        [],
        [("user", "what is it?"), ("bot", "a test")],
    ]
    assert found[3].chat == "<|user|>\nwhat is it?<|end|>\n<|bot|>\na test<|end|>\n"


def test_pipeline_stages_handle_odd_rows(spark, sf001):
    # Further columns, called like what the stages work with.
    helpers = ["_toxicity", "_digest", "_id", "score", "digest", "key", "found_id", "fingerprint", "component_id", "matches", "KEY_"]
    columns = ["doc_id", "text", "lang", "source", "n_chars", *helpers]
    whole = documents(spark).drop("score").withColumns({c: F.lit("x") for c in helpers}).select(columns)
    for rows in (whole, whole.limit(0)):
        docs = rows
        for name, stage in corpus_pipeline.STAGES[:-1]:
            docs = stage(spark, docs, sf001)
            assert docs.columns == columns, name
        assert corpus_pipeline.encode(spark, docs, sf001).count() == (0 if rows.isEmpty() else 6)


def test_different_texts_with_one_id_both_stay(spark):
    long = " ".join(f"word{i}" for i in range(300))
    rows = [(1, "a text about rivers and old banks"), (1, "another one on cars and their prices"), (1, "another one on cars and their prices")]
    rows += [(2, "another one on cars and their prices"), (3, long), (3, f"{long} end"), (4, None), (4, "")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    kept = [(r.doc_id, (r.text or "")[:9]) for r in corpus_pipeline.keep_one_of_each_group(spark, docs, "").collect()]
    assert sorted(kept) == [(1, "a text ab"), (1, "another o"), (3, "word0 wor"), (4, "")]


def test_pipeline_keeps_one_of_each_group_and_no_leaks(spark, sf0001):
    kept = {r.doc_id for r in corpus_pipeline.run(spark, sf0001).select("doc_id").collect()}
    assert 100 < len(kept) < 200
