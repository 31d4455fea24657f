"""The operators of this package applied to whole tables of a data folder.

Each job reads its tables from ``data_dir`` and returns one row per document with figures and digests of the operator's
output. Tokenizer files come from the folder that TOKENIZER_DIR names.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lotwise.llm import quality, toxicity
from lotwise.llm.exact_copies import exact_copies
from lotwise.llm.personal_data import BASE_KINDS, find_personal_data
from lotwise.llm.positions import covered, item_matches
from lotwise.llm.secrets import find_secrets
from lotwise.llm.simhash import near_duplicates
from lotwise.llm.text import held_out, tokenizer_file
from lotwise.llm.token_counts import count_tokens
from lotwise.llm.token_files import read_token_files, write_token_files
from lotwise.llm.word_bpe import encode_and_decode
from lotwise.session import job_dir
from lotwise.sources.tables import read_table


def _sha256(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def _spans(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])), ",")


def _of(spans: Column, *kinds: str) -> Column:
    return F.filter(spans, lambda s: s["kind"].isin(*kinds))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity of each document, by a model of the labelled ones that are not held out."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    machine = toxicity.train(docs, read_table(spark, data_dir, "labels"))
    return toxicity.score_toxicity(docs, machine, out="score").select(
        "doc_id",
        held_out(F.col("doc_id")).alias("held_out"),
        "score",
        (F.col("score") >= toxicity.TOXIC).cast("int").alias("predicted"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality counts of each document, and whether it is kept."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    model = quality.train(docs, read_table(spark, data_dir, "labels"))
    return quality.judge_quality(docs, model).select("doc_id", "quality.*")


def word_piece_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The number of words and word pieces of each document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return count_tokens(docs, tokenizer_file("piece_bpe_32k.model")).select("doc_id", "tokens.*")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """The personal data in each document: counts by kind and all spans, those of the four base kinds also as a digest."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = F.col("personal_data")
    return find_personal_data(docs).select(
        "doc_id",
        *[F.size(_of(found, kind)).cast("bigint").alias(f"n_{kind}") for kind in BASE_KINDS],
        _sha256(_spans(_of(found, *BASE_KINDS))).alias("base_sha256"),
        _spans(found).alias("spans"),
    )


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The secrets in each document: counts by kind and all spans, those found by pattern alone also as a digest."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found, kinds = F.col("secrets"), ["assign", "access", "hex"]
    return find_secrets(docs, tokenizer_file("byte_bpe_50k.tiktoken")).select(
        "doc_id",
        *[F.size(_of(found, kind)).cast("bigint").alias(f"n_{kind}") for kind in kinds],
        _sha256(_spans(_of(found, *kinds))).alias("base_sha256"),
        _spans(found).alias("spans"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document lie in a ten-word window of a benchmark item, and of which items.

    ``n_near_items`` also counts items of which a window occurs with words at most two places off.
    """
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = item_matches(docs, read_table(spark, data_dir, "benchmark"), ["doc_id"], slack=2)
    exact = F.filter("matches", lambda m: m["gap"] == 0)
    items = lambda matches: F.array_sort(F.array_distinct(F.transform(matches, lambda m: m["item_id"])))
    return found.withColumn("exact", exact).select(
        "doc_id",
        "n_words",
        covered(F.col("exact")).alias("n_hit"),
        F.size(items(F.col("exact"))).cast("bigint").alias("n_items"),
        _sha256(F.array_join(items(F.col("exact")), ",")).alias("items_sha256"),
        (F.size("exact") > 0).alias("contaminated"),
        F.size(items(F.col("matches"))).cast("bigint").alias("n_near_items"),
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The SimHash of each document and the smallest document id of its group of near-duplicates."""
    found = near_duplicates(read_table(spark, data_dir, "documents"), shingle=4, radius=4)
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document encoded to token ids and decoded again: the number of tokens and digests of both."""
    path = tokenizer_file("word_bpe_49k.json")
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return encode_and_decode(docs, path).select("doc_id", "coded.*").select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        _sha256(F.array_join(F.col("ids").cast("array<string>"), " ")).alias("ids_sha256"),
        _sha256(F.col("decoded")).alias("decoded_sha256"),
    )


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to token files and read them back: each one's place, length and checksum."""
    path = job_dir(spark, "token_files")
    write_token_files(read_table(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.json"), path)
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def exact_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which document stays of those with the same text: the one with the largest id."""
    found = exact_copies(read_table(spark, data_dir, "documents"), keep="largest")
    return found.withColumn("text_sha256", F.lower(F.hex("digest"))).drop("digest")
