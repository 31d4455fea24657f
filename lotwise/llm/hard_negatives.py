"""Hard negatives for contrastive training, found through an inverted multi-index.

For an anchor, positives are the nearest vectors of its label; hard negatives of a positive are vectors of other labels that
score nearly as high. All vectors are dealt into shards. Each half of a vector has its own codebook, and a shard's vectors
lie in cells, one for each pair of codes. A half's code and the radius around it bound its share of the score, so a
heap can visit cells from the highest bound down. The search of a score window ends once it is certain to be complete:
enough members score above the bound of every cell left, or that bound is below the window.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lotwise.session import stored

SCALE = 256  # components are rounded down to whole numbers after multiplying by this, so that scores are exact
CODES = 16  # in the codebook of each half
SAMPLE = 8_192  # vectors that the codebooks are fitted to; every vector is indexed
SHARD, BLOCK = 65_536, 16_384  # most vectors in a shard and anchors in a block, on average
LEAST_SHARD = 2_048  # smaller shards would not be worth a task
CHUNK = 4_096  # scores between two looks at whether a search may end
PAIR = "anchor_id bigint, found_id bigint, score bigint"


def _matrix(vectors: pa.ListArray, size: int) -> np.ndarray:
    """Vectors as rows of ``size`` numbers, shorter ones filled up with zeros."""
    lengths, values = np.diff(vectors.offsets.to_numpy()), vectors.flatten().to_numpy(zero_copy_only=False)
    out = np.zeros((len(vectors), size))
    out[np.arange(size) < lengths[:, None]] = values
    return out


def _nearest(points: np.ndarray, codes: np.ndarray) -> np.ndarray:
    return ((codes**2).sum(1) - 2 * points @ codes.T).argmin(1)


def fit_codebook(points: np.ndarray, steps: int = 8) -> np.ndarray:
    """At most ``CODES`` centres of ``points`` by k-means; one at zero if there are no points."""
    points = np.unique(points, axis=0) if len(points) else np.zeros((1, points.shape[1]))
    codes = points[np.linspace(0, len(points) - 1, min(CODES, len(points))).astype(int)]
    for _ in range(steps):
        at = _nearest(points, codes)
        sums, counts = np.zeros_like(codes), np.bincount(at, minlength=len(codes))[:, None]
        np.add.at(sums, at, points)
        codes = np.where(counts > 0, sums / np.maximum(counts, 1), codes)
    return codes


class MultiIndex:
    """The vectors of one shard in cells."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, books: list[np.ndarray]):
        self.half, self.books = vectors.shape[1] // 2, books
        at = [_nearest(part, book) for part, book in zip(self._halves(vectors), books)]
        self.radii = []
        for part, book, code in zip(self._halves(vectors), books, at):
            radius = np.full(len(book), -np.inf)  # of codes without members
            np.maximum.at(radius, code, np.sqrt(((part - book[code]) ** 2).sum(1)))
            self.radii.append(radius)
        cell = at[0] * len(books[1]) + at[1]
        order = np.argsort(cell, kind="stable")
        self.stops = np.searchsorted(cell[order], np.arange(len(books[0]) * len(books[1]) + 1))
        self.ids, self.labels, self.longest = ids[order], labels[order], np.sqrt((vectors**2).sum(1).max(initial=0))
        self.vectors = vectors[order]
        self.short = self.vectors.astype(np.float32)

    def _halves(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return vectors[..., : self.half], vectors[..., self.half :]

    def visit(self, query: np.ndarray) -> Iterator[tuple[slice, float]]:
        """All cells with members, highest bound first, each with the highest score that any later cell can have."""
        length = float(np.sqrt((query**2).sum()))
        bounds = [book @ part + np.sqrt((part**2).sum()) * r for part, book, r in zip(self._halves(query), self.books, self.radii)]
        first, second = [np.argsort(-b)[: np.isfinite(b).sum()].tolist() for b in bounds]
        a, b = [bounds[0][i] for i in first], [bounds[1][i] for i in second]
        slack = 1e-9 * length * self.longest + 1e-6  # for rounding
        heap = [(-(a[0] + b[0]), 0, 0)] if a and b else []
        while heap:
            _, i, j = heapq.heappop(heap)
            if j + 1 < len(b):
                heapq.heappush(heap, (-(a[i] + b[j + 1]), i, j + 1))
            if j == 0 and i + 1 < len(a):
                heapq.heappush(heap, (-(a[i + 1] + b[0]), i + 1, 0))
            cell = first[i] * len(self.books[1]) + second[j]
            start, stop = self.stops[cell], self.stops[cell + 1]
            if stop > start or not heap:
                yield slice(start, stop), slack - heap[0][0] if heap else -np.inf

    def search(self, query: np.ndarray, wanted: Callable, low: np.ndarray, high: np.ndarray, most: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each window of scores from ``low`` to ``high``, the ids and scores of the ``most`` highest ``wanted`` members.

        Equal scores are in order of id. ``wanted`` tells for a slice of members which of them count.
        """
        # Whole numbers are exact in single precision as long as no sum of products can pass 2 ** 24.
        exact = np.sqrt((query**2).sum()) * self.longest < 1 << 24
        vectors, query_ = (self.short, query.astype(np.float32)) if exact else (self.vectors, query)
        scores, ids, held = [np.zeros(0)], [np.zeros(0, self.ids.dtype)], 0
        floor, ceiling = low.min(), high.max()
        for cell, later in self.visit(query):
            score = vectors[cell] @ query_
            use = (score >= floor) & (score <= ceiling) & wanted(cell)
            scores.append(score[use])
            ids.append(self.ids[cell][use])
            held += len(score)
            if held >= CHUNK:
                scores, ids, held = [np.concatenate(scores)], [np.concatenate(ids)], 0
                above = scores[0][scores[0] > later]
                if all(later < a or ((above >= a) & (above <= b)).sum() >= most for a, b in zip(low, high)):
                    break
        score, found = np.concatenate(scores), np.concatenate(ids)
        order = np.lexsort((found, -score))
        score, found = score[order], found[order]
        inside = [np.flatnonzero((score >= a) & (score <= b))[:most] for a, b in zip(low, high)]
        return [(found[i], score[i]) for i in inside]


def _once(table: pa.Table) -> pa.Table:
    """``table`` in order of id, repeated ids once: of different rows the one with the least label and vector."""
    ids = table["id"].to_numpy()
    if len(np.unique(ids)) < len(ids):
        order = sorted(range(len(ids)), key=lambda i: (ids[i], table["label"][i].as_py(), table["vector"][i].as_py()))
        order = [i for n, i in enumerate(order) if not n or ids[i] != ids[order[n - 1]]]
        return table.take(order)
    return table


def _search_shards(index: DataFrame, anchors: DataFrame, shards: int, blocks: int, size: int, books: list[np.ndarray], find: Callable, schema: str) -> DataFrame:
    """``find`` applied to each shard of ``index`` with each block of ``anchors``: every anchor meets every vector once."""

    def pair(members: pa.Table, queries: pa.Table) -> pa.Table:
        rows = []
        if members.num_rows and queries.num_rows:
            members, queries = _once(members), _once(queries)
            vectors = [_matrix(t["vector"].combine_chunks(), size) for t in (members, queries)]
            shard = MultiIndex(members["id"].to_numpy(), members["label"].to_numpy(), vectors[0], books)
            for query, row in zip(vectors[1], queries.drop_columns("vector").to_pylist()):
                rows += find(shard, query, row)
        names = [part.split()[0] for part in schema.split(", ")]
        columns = zip(*rows) if rows else [[]] * len(names)
        return pa.table({name: pa.array(column, pa.int64()) for name, column in zip(names, columns)})

    each = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    dealt = lambda n, salt: F.pmod(F.xxhash64("id", F.lit(salt)), F.lit(n)).cast("int")
    left = index.select("id", "label", "vector", dealt(shards, 1).alias("shard"), each(blocks).alias("block"))
    renamed = [F.col(c).alias(c) for c in anchors.columns]  # both sides come from one table
    right = anchors.select(*renamed, dealt(blocks, 2).alias("block"), each(shards).alias("shard"))
    return left.groupBy("shard", "block").cogroup(right.groupBy("shard", "block")).applyInArrow(pair, schema)


def _first(rows: DataFrame, keys: list[str], most: int) -> DataFrame:
    """The ``most`` highest scores of each group with their ``rank`` from 1; equal ones in order of id."""
    order = Window.partitionBy(*keys).orderBy(F.desc("score"), "found_id")
    return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)


def hard_negatives(
    vectors: DataFrame,
    anchors: Column,
    positives: int = 5,
    negatives: int = 5,
    window: tuple[int, int] = (80, 100),
    vec_id: str = "vec_id",
    vector: str = "embedding",
    label: str = "label",
) -> DataFrame:
    """Hard negatives for each row where ``anchors`` holds and each of its positives.

    Positives are the other rows of the anchor's label with the highest scores. Negatives are the highest-scoring rows of
    other labels whose score is within ``window`` percent of the positive's. Columns: ``anchor_id``, ``positive_id``,
    ``rank`` from 1, ``negative_id``, ``positive_score``, ``negative_score``. The score is the inner product of components
    rounded down to 1/256; equal scores are in order of id. Where fewer rows qualify there are fewer, perhaps none.

    Ids are integers. Rows with a null id, label or vector, or a null, infinite or undefined component take no part. Of
    rows that share an id one counts. Shorter vectors are filled up with zeros. An empty table gives an empty result.
    """
    spark = vectors.sparkSession
    whole = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    scaled = F.transform(vector, lambda x: F.floor(SCALE * x.cast("double")))
    usable = vectors.where(F.col(vec_id).isNotNull() & F.col(label).isNotNull() & F.col(vector).isNotNull() & whole)
    index = stored(
        usable.select(F.col(vec_id).cast("bigint").alias("id"), F.col(label).alias("label"), scaled.alias("vector"), F.coalesce(anchors, F.lit(False)).alias("anchor")),
        "hard_negatives",
    )
    n, n_anchors, size = index.agg(F.count("*"), F.count_if("anchor"), F.coalesce(F.max(F.size("vector")), F.lit(0))).first()
    sample = index.select("vector").orderBy(F.xxhash64("id")).limit(SAMPLE).toArrow()["vector"].combine_chunks()
    points = _matrix(sample, size) if n else np.zeros((0, size))
    books = [fit_codebook(points[:, : size // 2]), fit_codebook(points[:, size // 2 :])]
    shards = max(1, -(-n // SHARD), min(spark.sparkContext.defaultParallelism, -(-n // LEAST_SHARD)))
    blocks = max(1, -(-n_anchors // BLOCK))
    queries = index.where("anchor").drop("anchor")

    def nearest(shard: MultiIndex, query: np.ndarray, row: dict) -> list[tuple]:
        alike = lambda cell: (shard.labels[cell] == row["label"]) & (shard.ids[cell] != row["id"])
        ids, scores = shard.search(query, alike, np.array([-np.inf]), np.array([np.inf]), positives)[0]
        return [(row["id"], int(i), int(s)) for i, s in zip(ids, scores)]

    def negative(shard: MultiIndex, query: np.ndarray, row: dict) -> list[tuple]:
        other = lambda cell: shard.labels[cell] != row["label"]
        score = np.array(row["scores"])
        low, high = -(-window[0] * score // 100), window[1] * score // 100
        found = shard.search(query, other, low, high, negatives)
        return [(row["id"], int(p), int(i), int(s)) for p, (ids, scores) in zip(score, found) for i, s in zip(ids, scores)]

    near = _search_shards(index, queries, shards, blocks, size, books, nearest, PAIR)
    pairs = stored(_first(near, ["anchor_id"], positives).select("anchor_id", F.col("found_id").alias("positive_id"), F.col("score").alias("positive_score")), "hard_negatives")
    targets = pairs.groupBy(F.col("anchor_id").alias("id")).agg(F.sort_array(F.collect_set("positive_score")).alias("scores"))
    hard = _search_shards(index, queries.join(targets, "id"), shards, blocks, size, books, negative, "anchor_id bigint, positive_score bigint, found_id bigint, score bigint")
    ranked = _first(hard, ["anchor_id", "positive_score"], negatives)
    return pairs.join(ranked, ["anchor_id", "positive_score"]).select(
        "anchor_id", "positive_id", "rank", F.col("found_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
