"""A positional inverted index of documents, searched for the word windows of test items.

The index is cut by documents, not by words: each segment holds the postings of its own documents, so no word gathers all
its occurrences in one place, however common it is. A search takes a window's words from the rarest in the segment on and
keeps the alignments at which each further word occurs in its place.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lotwise.llm.text import plain_words
from lotwise.session import job_dir

SEGMENT_WORDS = 1_000_000  # a segment is closed at this many; a longer document is in one segment all the same
BLOCK_CHARS = 16_000_000  # of item text searched for at a time
MATCH = "array<struct<item_id:string,start:int,stop:int,gap:int>>"
MATCHES = pa.list_(pa.struct([("item_id", pa.string()), ("start", pa.int32()), ("stop", pa.int32()), ("gap", pa.int32())]))


def _segment(texts: list[list[bytes]]) -> dict:
    """Postings of some documents: for each distinct word its ascending positions in the segment."""
    seen: dict[bytes, int] = {}
    number = np.fromiter((seen.setdefault(w, len(seen)) for words in texts for w in words), np.int64)
    stops = np.cumsum([len(words) for words in texts])
    order = np.sort(number << 32 | np.arange(len(number)))  # by word, then position
    ends = np.cumsum(np.bincount(number, minlength=len(seen)))
    return {
        "doc_stops": stops.astype("<i8").tobytes(),
        "terms": list(seen),
        "term_stops": ends.astype("<i8").tobytes(),
        "positions": (order & 0xFFFFFFFF).astype("<u4").tobytes(),
    }


def build_index(docs: DataFrame, keys: list[str], path: str, text: str = "text") -> DataFrame:
    """Write the positional index of ``docs`` to ``path`` and return it, one row per segment, numbered in ``segment``.

    ``keys`` are the columns that a search gives back for each document. Every row is indexed for itself, repeated rows
    and null keys included; a null text has no words.
    """
    rows = docs.select(F.struct(*keys).alias("key"), F.col(text).alias("text"))
    schema = T.StructType(
        [
            T.StructField("keys", T.ArrayType(rows.schema["key"].dataType)),
            T.StructField("doc_stops", T.BinaryType()),
            T.StructField("terms", T.ArrayType(T.BinaryType())),
            T.StructField("term_stops", T.BinaryType()),
            T.StructField("positions", T.BinaryType()),
        ]
    )

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, texts, n = [], [], 0

        def close() -> pa.RecordBatch:
            found = _segment(texts)
            joined = pa.concat_arrays(keys)
            return pa.RecordBatch.from_arrays(
                [pa.ListArray.from_arrays(pa.array([0, len(joined)], pa.int32()), joined)]
                + [pa.array([found[c]], pa.list_(pa.binary()) if c == "terms" else pa.binary()) for c in schema.names[1:]],
                schema.names,
            )

        for batch in batches:
            for i, text in enumerate(batch.column(1)):
                keys.append(batch.column(0).slice(i, 1))
                texts.append(plain_words(text.as_py()))
                n += len(texts[-1])
                if n >= SEGMENT_WORDS:
                    yield close()
                    keys, texts, n = [], [], 0
        if keys:
            yield close()

    # Segments can be equal in all columns, so each gets a number that stays with it.
    rows.mapInArrow(segments, schema).withColumn("segment", F.monotonically_increasing_id()).write.parquet(path)
    return docs.sparkSession.read.schema(T.StructType([*schema, T.StructField("segment", T.LongType())])).parquet(path)


class Windows:
    """The windows of some items, as rows of word numbers, by their width."""

    def __init__(self, items: list[tuple[str, str | None]], width: int):
        seen: dict[bytes, int] = {}
        rows: dict[int, list] = {}
        self.names = [name for name, _ in items]
        for item, (_, text) in enumerate(items):
            words = [seen.setdefault(w, len(seen)) for w in plain_words(text)]
            size = min(width, len(words))
            for i in range(len(words) - size + 1 if words else 0):
                rows.setdefault(size, []).append((item, words[i : i + size]))
        self.terms = list(seen)
        self.groups = [(np.array([i for i, _ in r]), np.array([w for _, w in r])) for r in rows.values()]


def _off(where: np.ndarray, place: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """How far the nearest of the positions ``where`` within [low, high) lies from each place."""
    at = np.searchsorted(where, np.clip(place, low, high - 1))
    sides = where[np.minimum(at, len(where) - 1)], where[np.maximum(at - 1, 0)]
    return np.minimum(*[np.where((near >= low) & (near < high), np.abs(near - place), 1 << 40) for near in sides])


def _align(postings, words: np.ndarray, count: np.ndarray, stops: np.ndarray, slack: int):
    """Where a window occurs in a segment: documents, starts, and how far the worst-placed word lies from its place.

    A start counts if each word of the window lies within ``slack`` of its place in the same document, and no start beside
    it fits better. That depends on the document alone; the rarest word only tells where to look.
    """
    order = np.argsort(count, kind="stable")
    start = postings(words[order[0]]) - order[0]
    for i in order[1:]:
        if not len(start):
            break
        # The rarest word may itself be off by the slack, so others may seem off by twice as much.
        where, place = postings(words[i]), start + i
        near = where[np.minimum(np.searchsorted(where, place - 2 * slack), len(where) - 1)]
        start = start[np.abs(near - place) <= 2 * slack]
    doc, edges = np.searchsorted(stops, start + order[0], "right"), np.concatenate([[0], stops])
    if not slack or not len(start):
        fits = (start >= edges[doc]) & (start + len(words) <= edges[doc + 1])
        return doc[fits], start[fits], np.zeros(fits.sum(), np.int64)
    start = (start[:, None] + np.arange(-slack, slack + 1)).ravel()
    doc, start = np.unique(np.stack([np.repeat(doc, 2 * slack + 1), start]), axis=1)
    gap = np.max([_off(postings(w), start + i, edges[doc], edges[doc + 1]) for i, w in enumerate(words)], axis=0)
    doc, start, gap = (x[gap <= slack] for x in (doc, start, gap))
    beside = (np.diff(start) == 1) & (np.diff(doc) == 0)
    worse = np.zeros(len(start), bool)
    worse[1:] |= beside & (gap[1:] > gap[:-1])
    worse[:-1] |= beside & (gap[:-1] > gap[1:])
    return doc[~worse], start[~worse], gap[~worse]


def _search(segment: dict, windows: Windows, slack: int) -> list[list[dict]]:
    """The matches in each document of a segment; overlapping windows of an item with equal gaps are one match."""
    stops = np.frombuffer(segment["doc_stops"], "<i8")
    found: list[list[dict]] = [[] for _ in stops]
    if not windows.terms:
        return found
    ends = np.frombuffer(segment["term_stops"], "<i8")
    positions = np.frombuffer(segment["positions"], "<u4")
    at = pc.index_in(pa.array(windows.terms, pa.binary()), value_set=segment["terms"]).fill_null(-1).to_numpy()
    begins = np.concatenate([[0], ends[:-1]])
    count = np.where(at >= 0, (ends - begins)[at], 0) if len(ends) else np.zeros(len(at), np.int64)
    postings = lambda w: positions[begins[at[w]] : ends[at[w]]].astype(np.int64)
    hits: dict[tuple[int, int, int], set[tuple[int, int]]] = {}
    for items, words in windows.groups:
        size, counts = words.shape[1], count[words]
        for i in np.flatnonzero(counts.min(1) > 0):
            docs, starts, gaps = _align(postings, words[i], counts[i], stops, slack)
            for doc, start, gap in zip(docs.tolist(), starts.tolist(), gaps.tolist()):
                hits.setdefault((int(items[i]), gap, size), set()).add((doc, start))
    for (item, gap, size), places in hits.items():
        doc, starts = np.array(sorted(places)).T
        breaks = np.flatnonzero((np.diff(starts) > size) | (np.diff(doc) > 0)) + 1
        for run, d in zip(np.split(starts, breaks), doc[np.concatenate([[0], breaks])]):
            base, end = (int(stops[d - 1]) if d else 0), int(stops[d])
            span = max(base, int(run[0])) - base, min(end, int(run[-1]) + size) - base
            found[d].append({"item_id": windows.names[item], "start": span[0], "stop": span[1], "gap": gap})
    return found


def find_windows(index: DataFrame, items: DataFrame, width: int = 10, slack: int = 0) -> DataFrame:
    """The windows of ``items`` (``item_id``, ``text``) in every indexed document.

    A window is ``width`` consecutive words of an item, or a shorter item whole. An exact match has ``gap`` 0; with
    ``slack`` above 0, windows also match whose words each lie within so many words of their place, and ``gap`` is the
    farthest. What matches in a document does not depend on the documents indexed with it. Returns the key columns of each document, ``n_words`` and ``matches``: item (as text), first word, end and
    gap. Items without words or id match nothing; without items every document has an empty list.

    Items are searched for in blocks of bounded size, each against every segment.
    """
    items = items.select(F.col("item_id").cast("string").alias("item_id"), F.col("text").cast("string").alias("text")).where(
        "item_id is not null and text is not null"
    )
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = chars // BLOCK_CHARS + 1
    keys = index.schema["keys"].dataType.elementType
    schema = T.StructType(
        [
            T.StructField("segment", T.LongType()),
            T.StructField("place", T.LongType()),
            T.StructField("key", keys),
            T.StructField("n_words", T.LongType()),
            T.StructField("matches", T.DataType.fromDDL(MATCH)),
        ]
    )

    def block(b: int) -> DataFrame:
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == b)
        windows = Windows([tuple(r) for r in part.distinct().collect()], width)

        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for i in range(batch.num_rows):
                    row = {c: batch.column(c)[i] for c in batch.schema.names}
                    segment = {c: row[c].as_buffer() for c in ("doc_stops", "term_stops", "positions")}
                    stops = np.frombuffer(segment["doc_stops"], "<i8")
                    found = _search(segment | {"terms": row["terms"].values}, windows, slack)
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array([row["segment"].as_py()] * len(stops), pa.int64()),
                            pa.array(np.arange(len(stops))),
                            row["keys"].values,
                            pa.array(np.diff(stops, prepend=0)),
                            pa.array(found, MATCHES),
                        ],
                        schema.names,
                    )

        return index.mapInArrow(search, schema)

    if blocks == 1:
        found = block(0)
    else:
        # Each block is searched for and stored before the next is read, so one block's windows are in memory at a time.
        spark = index.sparkSession
        path = job_dir(spark, "windows")
        for b in range(blocks):
            block(b).write.parquet(f"{path}/{b}")
        found = spark.read.schema(schema).parquet(*[f"{path}/{b}" for b in range(blocks)])
        found = found.groupBy("segment", "place").agg(
            F.first("key").alias("key"), F.first("n_words").alias("n_words"), F.flatten(F.collect_list("matches")).alias("matches")
        )
    return found.select("key.*", "n_words", "matches")


def covered(matches: Column) -> Column:
    """The number of words inside at least one match."""
    spans = F.array_sort(F.transform(matches, lambda m: F.struct(m["start"].alias("start"), m["stop"].alias("stop"))))
    start = F.struct(F.lit(0).cast("bigint").alias("n"), F.lit(0).alias("end"))
    add = lambda s, m: F.struct(
        (s["n"] + F.greatest(F.lit(0), m["stop"] - F.greatest(s["end"], m["start"]))).alias("n"),
        F.greatest(s["end"], m["stop"]).alias("end"),
    )
    return F.aggregate(spans, start, add, lambda s: s["n"])


def item_matches(docs: DataFrame, items: DataFrame, keys: list[str], width: int = 10, slack: int = 0) -> DataFrame:
    """Index ``docs`` in the session's shared folder and find the windows of ``items`` in them."""
    path = job_dir(docs.sparkSession, "positions")
    return find_windows(build_index(docs, keys, path), items, width, slack)
