"""Small documents that the text operators are tested on, odd ones included."""

from __future__ import annotations

LONG = "one long text of many words that go on and on " * 3000

TEXTS = [
    None,
    "",
    " \n\t ",
    "The quick brown fox jumps over the lazy dog near the old river bank.",
    "The quick brown fox jumps over the lazy dog near the old river bank.",
    "the QUICK brown fox jumps  over the lazy\ndog near the old river bank.",
    "Ünïcödé wörds, 日本語 and 🎉 signs; don't stop\x1cnow",
    "x" * 5000,
    LONG,
]


def documents(spark, texts=None, extra: bool = True):
    """A table of documents: one a text, with a repeated row, a null id and columns whose names operators might use."""
    rows = [(i, t) for i, t in enumerate(TEXTS if texts is None else texts)]
    if extra and rows:
        rows += [rows[-2 % len(rows)], (None, "a text without an id")]
    frame = spark.createDataFrame(rows, "doc_id bigint, text string")
    return frame.selectExpr("doc_id", "text", "'en' as lang", "cast(null as string) as source", "1L as n_chars", "7 as score", "8 as ids")
