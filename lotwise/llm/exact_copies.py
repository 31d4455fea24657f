"""Exact copies of documents, found by sorting whole texts.

Texts are dealt out in ranges and sorted, so that equal ones lie next to each other, and each is compared in full with the
one before it. The ranges end at sampled keys: the beginning of a text, its digest and the document's id. So a sampled key
is short however long the text, and copies that make up a third of all rows are spread over many tasks. Only a task's first
and last text can have copies in other tasks; those few are put together afterwards.
"""

from __future__ import annotations

from collections.abc import Iterator
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lotwise.session import stored

HEAD = 32  # characters of a text at the front of its sort key
INNER, FIRST, LAST = 0, 1, 2  # a text's place in its task


def lower_ascii(text: Column) -> Column:
    """``text`` with A-Z in lower case and all else as it is."""
    plain = F.octet_length(text) == F.length(text)
    return F.when(plain, F.lower(text)).otherwise(F.translate(text, ascii_uppercase, ascii_lowercase))


class _Groups:
    """Groups of equal texts in one task's sorted rows, given batch by batch."""

    def __init__(self, part: int, schema: pa.Schema):
        self.part, self.schema = part, schema
        self.open: list[pa.RecordBatch] = []  # rows of the last text so far
        self.text, self.place = None, FIRST

    def add(self, batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        """The rows of all texts that are complete once ``batch`` has come."""
        text, rows = batch["text"], batch.select(["id", "digest"])
        again = self.text is None or text[0] == self.text
        same = np.concatenate([[again], pc.equal(text[1:], text[:-1]).to_numpy(zero_copy_only=False)])
        starts = np.flatnonzero(~same)
        if self.text is None:
            self.text = text[0]
        if not len(starts):
            self.open.append(rows)
            return
        begin, end = int(starts[0]), int(starts[-1])
        self.open.append(rows.slice(0, begin))
        yield from self.close()
        if end > begin:
            yield self._rows(rows.slice(begin, end - begin), np.diff(starts), INNER, None)
        self.open, self.text = [rows.slice(end)], text[end]

    def close(self, last: bool = False) -> Iterator[pa.RecordBatch]:
        """The rows of the open text; only a task's first and last one may go on in other tasks."""
        rows = pa.Table.from_batches(self.open).combine_chunks().to_batches() if self.open else []
        place = LAST if last and self.place == INNER else self.place
        for whole in rows:
            yield self._rows(whole, np.array([whole.num_rows]), place, self.text if place else None)
        self.open, self.place = [], INNER

    def _rows(self, rows: pa.RecordBatch, sizes: np.ndarray, place: int, text: pa.Scalar | None) -> pa.RecordBatch:
        n, begins = rows.num_rows, np.cumsum(sizes) - sizes
        kept = np.zeros(n, bool)
        kept[begins] = True
        ids = rows["id"]
        columns = [
            ids,
            ids.take(pa.array(np.repeat(begins, sizes))),
            pa.array(np.repeat(sizes, sizes)),
            pa.array(kept),
            rows["digest"],
            pa.array(np.full(n, self.part, np.int32)),
            pa.array(np.full(n, place, np.int32)),
            pa.array([text.as_py() if text else None] + [None] * (n - 1), self.schema.field("text").type),
        ]
        return pa.RecordBatch.from_arrays(columns, schema=self.schema)


def exact_copies(docs: DataFrame, keep: str = "smallest", doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of ``docs``, saying which row stays of those with the same text.

    Columns: the id under its own name, ``keep_id``, ``group_size``, ``kept`` and ``digest``, the SHA-256 of the compared
    text as bytes. Texts are equal if they are so after lower-casing A-Z; a null one counts as empty. The row with the
    ``smallest`` or ``largest`` id stays. Exactly one row of a group does, so a repeated row is dropped like any other
    copy, and a row without an id stays only where no other has the text. An empty table gives an empty result.
    """
    order = {"smallest": F.asc_nulls_last, "largest": F.desc_nulls_last}[keep]("id")
    rows = docs.select(F.col(doc_id).alias("id"), lower_ascii(F.coalesce(text, F.lit(""))).alias("text"))
    keyed = rows.select("*", F.substring("text", 1, HEAD).alias("head"), F.unhex(F.sha2(F.col("text").cast("binary"), 256)).alias("digest"))
    dealt = keyed.repartitionByRange("head", "digest", order).sortWithinPartitions("head", "digest", order)
    id_type = rows.schema["id"].dataType
    schema = T.StructType(
        [
            T.StructField("id", id_type),
            T.StructField("keep_id", id_type),
            T.StructField("group_size", T.LongType()),
            T.StructField("kept", T.BooleanType()),
            T.StructField("digest", T.BinaryType()),
            T.StructField("part", T.IntegerType()),
            T.StructField("place", T.IntegerType()),
            T.StructField("text", T.StringType()),
        ]
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups = None
        for batch in batches:
            if batch.num_rows:
                if groups is None:
                    kinds = [batch.schema.field("id").type] * 2 + [pa.int64(), pa.bool_(), batch.schema.field("digest").type]
                    kinds += [pa.int32(), pa.int32(), batch.schema.field("text").type]
                    groups = _Groups(TaskContext.get().partitionId(), pa.schema(list(zip(schema.names, kinds))))
                yield from groups.add(batch)
        if groups is not None:
            yield from groups.close(last=True)

    found = stored(dealt.select("id", "text", "digest").mapInArrow(compare, schema), "exact_copies")
    # Two rows a task at most, so what is broadcast is bounded by the number of tasks.
    at = F.struct("part", "place")
    ends = found.where("text is not null").groupBy("text").agg(
        F.sum("group_size").alias("all_size"), F.min_by("keep_id", at).alias("first_id"), F.min(at).alias("first"), F.collect_list(at).alias("at")
    )
    shared = ends.where(F.size("at") > 1).select("all_size", "first_id", "first", F.inline("at"))
    joined = found.drop("text").join(F.broadcast(shared), ["part", "place"], "left")
    across = F.col("first").isNotNull()
    return joined.select(
        F.col("id").alias(doc_id),
        F.when(across, F.col("first_id")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("all_size", "group_size").alias("group_size"),
        (F.col("kept") & (~across | (F.col("first") == at))).alias("kept"),
        "digest",
    )
