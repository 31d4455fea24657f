"""The labelled documents that the text classifiers learn from."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotwise.llm.text import held_out

MOST_LABELS = 16_000  # bound of the training sample; broadcast and driver memory do not grow beyond it


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, most: int = MOST_LABELS, text: str = "text") -> DataFrame:
    """At most ``most`` labelled documents that are not held out, in random order of their ids: ``text``, ``label``.

    ``docs`` and ``labels`` share column ``doc_id``. Rows without an id or a label are left out; a document that is
    labelled twice counts twice.
    """
    usable = labels.where(F.col("doc_id").isNotNull() & F.col(label).isNotNull() & ~held_out(F.col("doc_id")))
    chosen = usable.select("doc_id", F.col(label).cast("int").alias("label")).orderBy(F.xxhash64("doc_id"), "label").limit(most)
    return docs.select("doc_id", F.col(text).alias("text")).join(F.broadcast(chosen), "doc_id").select("text", "label")
