"""Token files: the documents of a table as one long sequence of token ids, cut into shards that can be searched.

A shard is one row of a compressed Parquet file: a wavelet matrix of its ids and the ends of its documents. Shards follow
each other in ascending order of document id. Spark's writer commits them, so a shard that is written twice after a lost
executor is there once.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from lotwise.llm.text import batch_slices, word_bytes
from lotwise.llm.wavelet import WaveletMatrix

SHARD_TOKENS = 1 << 21  # a shard is closed at this many; a longer document is in one shard all the same
SIGNS = ".,;:!?#*$%&|"
SPACE = "\u0120"  # stands for a space in a byte-level vocabulary
AT_ONCE = 1_000_000  # bytes of text that are encoded together
KEPT_BYTES = 64 << 20  # about the memory that a worker's encoded words may take; it forgets them all beyond that


class WordwiseEncoder:
    """A byte-level tokenizer that encodes each distinct word once.

    Such a tokenizer never joins a space and the character before it, so a text can be cut ahead of every space. That does
    not hold next to other white space; texts that have it there are encoded whole.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.bits = (self.tokenizer.get_vocab_size() - 1).bit_length()
        self.special = {t.content: i for i, t in self.tokenizer.get_added_tokens_decoder().items()}
        self.mark = next(iter(self.special), None)
        vocabulary = self.tokenizer.get_vocab()
        self.spaced = np.zeros(max(vocabulary.values()) + 1, bool)
        self.spaced[[i for t, i in vocabulary.items() if t[0] == SPACE]] = True
        self.known: dict[str, bytes | None] = {}
        self.held = 0

    def _ids(self, texts: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [array("I", e.ids).tobytes() for e in found]

    def _apart_ids(self, words: list[str]) -> list[bytes]:
        """The ids of words without a special token, many in one call with such a token between them."""
        if self.mark is None:
            return self._ids(words)
        out: list[bytes] = []
        for i in range(0, len(words), 1000):
            joined = self._ids([self.mark.join([*words[i : i + 1000], ""])])[0]
            ends = np.flatnonzero(np.frombuffer(joined, "<u4") == self.special[self.mark]).tolist()
            out += [joined[4 * a + 4 : 4 * b] for a, b in zip([-1, *ends], ends)]
        return out

    def _spaced_ids(self, words: list[str]) -> list[bytes]:
        """The ids of words with a space before each, many in one call: a token that starts with a space begins a word."""
        out: list[bytes] = []
        for i in range(0, len(words), 1000):
            joined = self._ids([" " + " ".join(words[i : i + 1000])])[0]
            starts = np.flatnonzero(self.spaced[np.frombuffer(joined, "<u4")]).tolist()
            out += [joined[4 * a : 4 * b] for a, b in zip(starts, [*starts[1:], len(joined) // 4])]
        if len(out) != len(words):
            raise ValueError("the tokenizer does not keep the space before a word with it")
        return out

    def _learn(self, words: set[str]) -> None:
        """Encode new words. Signs after a letter or digit are tokens of their own, so a word is encoded without them."""
        known, spaced = self.known, {w for w in words if w.isalpha()}
        apart, ends = {}, {}
        for w in words - spaced:
            text = w.removeprefix(" ")
            stem = text.rstrip(SIGNS)
            if not text or text != text.strip() or any(t in text for t in self.special):
                known[w] = None
            elif w[0] == " ":
                apart[w] = text
            elif stem != text and stem[-1:].isalnum():
                ends[w] = stem, text[len(stem) :]
            else:
                spaced.add(w)
        spaced.update(stem for stem, _ in ends.values() if stem not in known)
        order = list(spaced)
        known.update(zip(order, self._spaced_ids(order)))
        known.update(zip(apart, self._apart_ids(list(apart.values()))))
        signs = list({tail for _, tail in ends.values()})
        tails = dict(zip(signs, self._apart_ids(signs)))
        known.update((w, known[stem] + tails[tail]) for w, (stem, tail) in ends.items())

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text as little-endian 32-bit numbers."""
        cut = [t.split(" ") if t else [] for t in texts]
        for words in cut:
            if words:
                # The first word has no space before it. The others are kept without theirs, which marks it apart.
                words[0] = " " + words[0]
        distinct = set().union(*cut)
        new = distinct.difference(self.known)
        self.held += word_bytes(new)
        if self.held > KEPT_BYTES:
            self.known.clear()
            new = distinct
            self.held = word_bytes(new)
        self._learn(new)
        known, out = self.known.__getitem__, []
        for text, words in zip(texts, cut):
            parts = list(map(known, words))
            out.append(self._ids([text])[0] if None in parts else b"".join(parts))
        return out


@lru_cache(maxsize=2)
def load(path: str) -> WordwiseEncoder:
    """The tokenizer in ``path``, read once per worker."""
    return WordwiseEncoder(path)


def write_token_files(docs: DataFrame, tokenizer: str, path: str, end_id: int = 0, doc_id: str = "doc_id", text: str = "text") -> None:
    """Encode column ``text`` and write the ids to ``path``, documents in ascending order of ``doc_id``.

    ``end_id`` follows each document; a null or empty text is that id alone. Documents with a null id come first, those of
    one id in order of their text. ``tokenizer`` is a file that every worker can read.
    """
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    schema = T.StructType(
        [
            T.StructField("part", T.IntegerType()),
            T.StructField("number", T.IntegerType()),
            T.StructField("earlier", T.LongType()),
            T.StructField("n_tokens", T.LongType()),
            T.StructField("bits", T.IntegerType()),
            T.StructField("doc_ids", T.ArrayType(rows.schema["doc_id"].dataType)),
            T.StructField("doc_stops", T.BinaryType()),
            T.StructField("planes", T.BinaryType()),
        ]
    )

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = load(tokenizer), np.uint32(end_id).tobytes()
        part, number, earlier, doc_ids, ids, held = TaskContext.get().partitionId(), 0, 0, [], [], 0

        def close() -> pa.RecordBatch:
            found = pa.concat_arrays(doc_ids)
            stops = np.cumsum([len(x) // 4 for x in ids], dtype="<i8")
            matrix = WaveletMatrix.build(np.frombuffer(b"".join(ids), "<u4"), encoder.bits)
            place = [pa.array([part], pa.int32()), pa.array([number], pa.int32()), pa.array([earlier])]
            single = [*place, pa.array([matrix.size]), pa.array([encoder.bits], pa.int32())]
            lists = pa.ListArray.from_arrays(pa.array([0, len(found)], pa.int32()), found)
            return pa.RecordBatch.from_arrays([*single, lists, pa.array([stops.tobytes()]), pa.array([matrix.to_bytes()])], schema.names)

        for batch in batches:
            for some in batch_slices(batch, 1, AT_ONCE):
                own = some.column(0).take(pa.array(range(some.num_rows)))  # a copy: a slice would hold the texts of the whole batch
                for i, found in enumerate(encoder.encode(some.column(1).to_pylist())):
                    doc_ids.append(own.slice(i, 1))
                    ids.append(found + end)
                    held += len(ids[-1]) // 4
                    if held >= SHARD_TOKENS:
                        yield close()
                        number, earlier, doc_ids, ids, held = number + 1, earlier + held, [], [], 0
        if ids:
            yield close()

    ordered = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(shards, schema).write.option("compression", "zstd").parquet(path)


def _shards(spark: SparkSession, path: str) -> DataFrame:
    """The shards in ``path`` with ``start``, the number of tokens before each."""
    files = spark.read.parquet(path)
    # A shard knows how many tokens its own task wrote before it. Those of earlier tasks are one short row a task, so what
    # is broadcast is bounded by the number of tasks, and the tokens themselves stay where they are.
    parts = files.groupBy("part").agg(F.sum("n_tokens").alias("n"))
    before = F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    starts = parts.select("part", F.coalesce(before, F.lit(0)).alias("before"))
    return files.join(F.broadcast(starts), "part").withColumn("start", F.col("before") + F.col("earlier"))


def _open(row: dict) -> tuple[WaveletMatrix, np.ndarray]:
    """A shard's tokens and where each of its documents ends."""
    matrix = WaveletMatrix.from_bytes(row["planes"].as_buffer(), row["bits"].as_py(), row["n_tokens"].as_py())
    return matrix, np.frombuffer(row["doc_stops"].as_buffer(), "<i8")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The documents in ``path``: ``doc_id``, ``start``, the number of tokens before it, ``n_tokens`` and ``ids``.

    ``ids`` are little-endian unsigned 32-bit numbers, the end id included.
    """
    files = _shards(spark, path)
    schema = T.StructType(
        [
            T.StructField("doc_id", files.schema["doc_ids"].dataType.elementType),
            T.StructField("start", T.LongType()),
            T.StructField("n_tokens", T.LongType()),
            T.StructField("ids", T.BinaryType()),
        ]
    )

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = {c: batch.column(c)[i] for c in batch.schema.names}
                matrix, stops = _open(row)
                begins = np.concatenate([[0], stops[:-1]])
                data = memoryview(matrix.values().astype("<u4").tobytes())
                ids = pa.array([data[4 * a : 4 * b] for a, b in zip(begins.tolist(), stops.tolist())], pa.binary())
                yield pa.RecordBatch.from_arrays(
                    [row["doc_ids"].values, pa.array(begins + row["start"].as_py()), pa.array(stops - begins), ids], schema.names
                )

    return files.mapInArrow(documents, schema)


def find_tokens(spark: SparkSession, path: str, tokens: list[int]) -> DataFrame:
    """Where ``tokens`` occur in the files in ``path``: one row per token and document that has it.

    Columns: ``token``, ``doc_id``, ``start`` of the document as in :func:`read_token_files`, and ``places``, ascending and
    counted from there. The answer comes from the bit-planes; no document is decoded. A token that is asked for twice counts once.
    """
    files = _shards(spark, path)
    schema = T.StructType(
        [
            T.StructField("token", T.LongType()),
            T.StructField("doc_id", files.schema["doc_ids"].dataType.elementType),
            T.StructField("start", T.LongType()),
            T.StructField("places", T.ArrayType(T.LongType())),
        ]
    )

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = {c: batch.column(c)[i] for c in batch.schema.names}
                matrix, stops = _open(row)
                begins = np.concatenate([[0], stops[:-1]])
                for token in sorted(set(tokens)):
                    at = matrix.find(token)
                    docs, first = np.unique(np.searchsorted(stops, at, "right"), return_index=True)
                    inside = at - np.repeat(begins[docs], np.diff([*first, len(at)]))
                    places = pa.ListArray.from_arrays(pa.array([*first, len(at)], pa.int32()), pa.array(inside, pa.int64()))
                    ids, start = row["doc_ids"].values.take(pa.array(docs, pa.int64())), begins[docs] + row["start"].as_py()
                    yield pa.RecordBatch.from_arrays([pa.array([token] * len(docs), pa.int64()), ids, pa.array(start, pa.int64()), places], schema.names)

    return files.mapInArrow(find, schema)
