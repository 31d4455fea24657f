"""Prepare a folder's documents for training a language model, in five stages.

Toxic documents go, one document of each group of near-duplicates stays, documents with benchmark passages go, secrets are
blanked out, and what is left is encoded to token ids. Each stage is written as Parquet and read again by the next, so
a failed run loses one stage at most. Documents may have any further columns, under any name; all stages but the last keep them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotwise.llm.positions import item_matches
from lotwise.llm.secrets import redact_secrets
from lotwise.llm.simhash import near_duplicates
from lotwise.llm.text import tokenizer_file, unused_names
from lotwise.llm.toxicity import TOXIC, score_toxicity, train
from lotwise.llm.word_bpe import encode_text
from lotwise.session import job_dir
from lotwise.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents that score below the threshold of a model trained on the folder's labels.

    Null and empty texts stay unless most labelled documents are toxic.
    """
    machine = train(docs, read_table(spark, data_dir, "labels"))
    (score,) = unused_names(docs, "score")
    return score_toxicity(docs, machine, out=score).where(F.col(score) < TOXIC).select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near-duplicates, once even if its row is repeated.

    Different texts that share an id are documents of their own. Texts without words are near-duplicates of each other. Documents without an id cannot be told apart and all stay.
    """
    digest, key = unused_names(docs, "digest", "key")
    marked = docs.where("doc_id is not null").withColumn(digest, F.xxhash64("text"))
    groups = near_duplicates(marked.withColumn(key, F.struct("doc_id", digest)), key, shingle=4, radius=4)
    first = groups.where(F.col(key) == F.col("component_id")).select(f"{key}.*")
    kept = marked.join(first, ["doc_id", digest], "left_semi").dropDuplicates(["doc_id", digest])
    return kept.select(docs.columns).unionByName(docs.where("doc_id is null"))


def drop_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents without any ten-word window of a benchmark item; null and empty texts have none."""
    found_id, digest = unused_names(docs, "found_id", "digest")
    keyed = docs.select("doc_id", "text", F.xxhash64("text").alias(digest))
    found = item_matches(keyed, read_table(spark, data_dir, "benchmark"), ["doc_id", digest])
    leaks = found.where(F.size("matches") > 0).select(F.col("doc_id").alias(found_id), digest).distinct()
    return docs.join(leaks, docs["doc_id"].eqNullSafe(F.col(found_id)) & (F.xxhash64(docs["text"]) == F.col(digest)), "left_anti")


def blank_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with the secrets in their texts blanked out and ``n_chars`` brought up to date."""
    clean = redact_secrets(docs, tokenizer_file("byte_bpe_50k.tiktoken"))
    return clean.withColumn("n_chars", F.coalesce(F.length("text").cast("bigint"), "n_chars"))


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The token ids of each document; null and empty texts have none."""
    coded = encode_text(docs.select("doc_id", "lang", "source", "text"), tokenizer_file("word_bpe_49k.json"))
    return coded.select("doc_id", "lang", "source", F.size("ids").cast("bigint").alias("n_tokens"), "ids")


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", keep_one_of_each_group),
    ("benchmark_leaks", drop_leaks),
    ("secrets", blank_secrets),
    ("tokens", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``data_dir``; their results stay in the session's shared folder."""
    folder, docs = job_dir(spark, "corpus"), read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
