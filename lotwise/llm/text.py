"""Helpers that the text operators share."""

from __future__ import annotations

import os
from collections.abc import Collection, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Lower-cases A-Z and turns every other ASCII character but letters and digits into a space; other bytes stay.
_WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256)
)


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """The path of tokenizer file ``name`` in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def plain_words(text: str | None) -> list[bytes]:
    """The words of ``text`` as UTF-8: runs of ASCII letters and digits, lower-cased, and non-ASCII characters."""
    return (text or "").encode("utf-8", "surrogatepass").translate(_WORD_BYTES).split()


def slices(texts: Sequence[str | None], most_chars: int = 4_000_000) -> Iterator[Sequence[str | None]]:
    """``texts`` in order, in slices of about ``most_chars`` characters, so that working memory does not follow the
    number of rows in a batch; a longer text is a slice of its own."""
    start = chars = 0
    for i, text in enumerate(texts):
        n = len(text) if text else 0
        if i > start and chars + n > most_chars:
            yield texts[start:i]
            start, chars = i, 0
        chars += n
    if start < len(texts):
        yield texts[start:]


def batch_slices(batch: pa.RecordBatch, column: int, most_bytes: int) -> Iterator[pa.RecordBatch]:
    """``batch`` in order, in slices with about ``most_bytes`` of text in ``column``; a longer text is a slice of its own.

    So only one slice at a time has to be turned into Python strings.
    """
    ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    start = done = 0
    while start < batch.num_rows:
        stop = max(start + 1, int(np.searchsorted(ends, done + most_bytes, "right")))
        yield batch.slice(start, stop - start)
        start, done = stop, int(ends[stop - 1])


def unused_names(docs: DataFrame, *names: str) -> list[str]:
    """``names``, each with as many underscores behind it as it takes to differ from all columns of ``docs``."""
    taken, free = {c.lower() for c in docs.columns}, []
    for name in names:
        while name.lower() in taken:
            name += "_"
        free.append(name)
    return free


def word_bytes(words: Collection[str]) -> int:
    """About how much memory a dictionary of short strings takes that has ``words`` for keys."""
    return 160 * len(words) + 2 * sum(map(len, words))


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training: a quarter of all, by the checksum of its id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))
