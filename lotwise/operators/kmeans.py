"""K-means over numbers and texts.

A text feature counts as one 0/1 indicator for each of its values but the first. The indicators are never built: a point
holds the number of its value, and its distance to a centre needs only the centre's share of that value. So a city column with
100,000 names costs no more a point than one with five. Many starts advance together, one pass over the points a step. Each
task adds up its own points, and only sums travel.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotwise.session import dealt_out

SETTLED = 1e-5  # a start whose cost falls by less than this share is compared with the others as it is
AT_ONCE = 1 << 20  # distances held in memory
POINT = "x ARRAY<DOUBLE>, codes ARRAY<INT>"


class NotConverged(RuntimeError):
    """No fixed point was reached: rounding keeps moving points between equally near centres."""


def _points(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """The numbers of each point, and the numbers of its texts' values."""
    return tuple(batch[c].flatten().to_numpy().reshape(batch.num_rows, -1) for c in ("x", "codes"))


def distances(x: np.ndarray, codes: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Squared distances of points (rows) to ``centres`` (columns), whose first coordinates are those of ``x``.

    ``codes`` are the coordinates of the indicators that are 1, or -1 for a feature whose value has none.
    """
    n = x.shape[1]
    found = ((x[:, None, :] - centres[None, :, :n]) ** 2).sum(-1) + (centres[:, n:] ** 2).sum(-1)
    shares = np.concatenate([centres, np.full((len(centres), 1), 0.5)], 1).T  # 1 - 2 * 0.5: nothing to add without one
    for code in codes.T:
        found += 1 - 2 * shares[code]
    return found


def _slices(batches: Iterator[pa.RecordBatch], centres: int) -> Iterator[pa.RecordBatch]:
    step = max(1, AT_ONCE // max(1, centres))
    for batch in batches:
        for i in range(0, batch.num_rows, step):
            yield batch.slice(i, step)


def _with_codes(rows: DataFrame, texts: list[str], first: int) -> tuple[DataFrame, list[str], int]:
    """``rows`` with a column for each text feature that numbers its values from ``first`` on, -1 for the least one.

    The values stay in Spark: they are sorted, numbered and joined back as a table.
    """
    names = []
    for f in texts:
        values = rows.select(f).distinct().orderBy(f).rdd.map(lambda r: r[0]).zipWithIndex()
        name, start = f"{f}_code", first
        coded = rows.sparkSession.createDataFrame(values, f"`{f}` STRING, n BIGINT")
        number = F.when(F.col("n") == 0, -1).otherwise(F.col("n") + start - 1).cast("int").alias(name)
        rows = rows.join(coded.select(f, number), f)
        first += values.count() - 1
        names.append(name)
    return rows, names, first


def _race(chosen: np.ndarray, step: int) -> Callable:
    """Per task and start, the point that wins the draw for the next centre.

    Every point draws an exponential time whose rate is its squared distance to the nearest centre so far; the least time
    over all points wins, which picks each with probability in proportion to that distance.
    """
    starts = len(chosen)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = {}
        for batch in _slices(batches, starts * max(1, step)):
            x, codes = _points(batch)
            weight = np.ones((starts, len(x)))
            if step:
                weight = distances(x, codes, chosen.reshape(starts * step, -1)).reshape(len(x), starts, step).min(-1).T.clip(0)
            # A number from 0 to 1 for each start and point, from the hash of the point's key.
            mixed = batch["hash"].to_numpy().view(np.uint64) ^ (np.arange(1, starts + 1, dtype=np.uint64)[:, None] << np.uint64(8 + step))
            for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
                mixed = (mixed ^ (mixed >> np.uint64(shift))) * np.uint64(factor)
            drawn = ((mixed >> np.uint64(11)).astype(float) + 0.5) / 2.0**53
            with np.errstate(divide="ignore"):
                time = -np.log(drawn) / weight
            for s, i in enumerate(time.argmin(1).tolist()):
                now = float(time[s, i]), x[i].tolist(), codes[i].tolist()
                best[s] = min(best.get(s, now), now)
        columns = [list(best), *([b[i] for b in best.values()] for i in range(3))]
        kinds = [pa.int32(), pa.float64(), pa.list_(pa.float64()), pa.list_(pa.int32())]
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["s", "time", "x", "codes"])

    return run


def _seed_centres(points: DataFrame, size: int, k: int, starts: int) -> np.ndarray:
    """k-means++ seeding over all points for every start at once: one pass per centre."""
    chosen = np.zeros((starts, 0, size))
    for step in range(k):
        drawn = points.select("hash", "x", "codes").mapInArrow(_race(chosen, step), f"s INT, time DOUBLE, {POINT}")
        won = drawn.groupBy("s").agg(F.min(F.struct("time", "x", "codes")).alias("p")).select("s", "p.x", "p.codes").collect()
        new = np.zeros((starts, 1, size + 1))  # the last place takes what has no indicator
        for s, x, codes in won:
            new[s, 0, : len(x)] = x
            new[s, 0, codes] = 1
        chosen = np.concatenate([chosen, new[:, :, :size]], 1)
    return chosen


def _sums(runs: np.ndarray, before: np.ndarray | None) -> Callable:
    """Per task, start and centre: the sums over the points nearest to it.

    After the coordinates come the number of points, their cost, the sum of the column that orders the clusters, and how many
    were nearest to another centre ``before``.
    """
    starts, k, size = runs.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((starts, k, size + 4))
        for batch in _slices(batches, starts * k):
            x, codes = _points(batch)
            far = distances(x, codes, runs.reshape(starts * k, size)).reshape(len(x), starts, k)
            near, order = far.argmin(-1), batch["order"].to_numpy()
            moved = near[:, 0] != distances(x, codes, before).argmin(-1) if before is not None else np.zeros(len(x))
            for s in range(starts):
                at = near[:, s]
                add = lambda weights: np.bincount(at, weights, k)
                for i in range(x.shape[1]):
                    total[s, :, i] += add(x[:, i])
                for code in codes.T:
                    has = code >= 0
                    total[s, :, :size] += np.bincount(at[has] * size + code[has], minlength=k * size).reshape(k, size)
                for i, weights in enumerate([None, far[np.arange(len(x)), s, at], order, moved]):
                    total[s, :, size + i] += add(weights)
        s, j, i = np.nonzero(total)
        columns = [pa.array(s, pa.int32()), pa.array(j, pa.int32()), pa.array(i, pa.int32()), pa.array(total[s, j, i])]
        yield pa.RecordBatch.from_arrays(columns, ["s", "j", "i", "value"])

    return run


def _step(points: DataFrame, runs: np.ndarray, before: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """One step for every start: the means of the points nearest to each centre, and the other sums of :func:`_sums`.

    A centre without points stays where it is.
    """
    starts, k, size = runs.shape
    partial = points.select("x", "codes", "order").mapInArrow(_sums(runs, before), "s INT, j INT, i INT, value DOUBLE")
    found = partial.groupBy("s", "j", "i").agg(F.sum("value").alias("value")).toArrow()
    total = np.zeros((starts, k, size + 4))
    total[tuple(found[c].to_numpy() for c in ("s", "j", "i"))] = found["value"].to_numpy()
    n = total[:, :, size, None]
    return np.where(n > 0, total[:, :, :size] / np.maximum(n, 1), runs), total[:, :, size:]


def _nearest(centres: np.ndarray) -> Callable:
    """The nearest centre of each point and its squared distance; ties go to the lower number."""

    def nearest(x: pa.Array, codes: pa.Array) -> pa.Array:
        parts = []
        for batch in _slices(iter([pa.RecordBatch.from_arrays([x, codes], ["x", "codes"])]), len(centres)):
            far = distances(*_points(batch), centres)
            parts.append((far.argmin(-1).astype(np.int32), far.min(-1)))
        columns = [np.concatenate(c) for c in zip(*parts)] or [np.zeros(0, np.int32), np.zeros(0)]
        return pa.StructArray.from_arrays([pa.array(c) for c in columns], ["cluster", "distance"])

    return F.arrow_udf(nearest, "struct<cluster:int,distance:double>")


def _finish(points: DataFrame, centres: np.ndarray) -> np.ndarray:
    """Steps until no point changes its cluster, with centres in order of their points' mean ``order``."""
    before, seen = None, set()
    while True:
        means, (sums,) = _step(points, centres[None], before)
        n, _, order, moved = sums.T
        if before is not None and n.all() and not moved.any():
            return centres
        means = means[0]
        for j in np.flatnonzero(n == 0):  # an empty cluster gets the point farthest from its centre
            found = points.select("x", "codes", _nearest(np.delete(means, j, 0))("x", "codes")["distance"].alias("d"))
            x, codes = found.agg(F.max(F.struct("d", "x", "codes")).alias("p")).select("p.x", "p.codes").first()
            point = np.zeros(means.shape[1] + 1)
            point[: len(x)], point[codes] = x, 1
            means[j] = point[:-1]
        before, centres = centres, means[np.argsort(order / np.maximum(n, 1), kind="stable")]
        if (state := centres.tobytes()) in seen and not np.array_equal(before, centres):
            raise NotConverged("k-means returned to centres it had before")
        seen.add(state)


def assign_clusters(
    rows: DataFrame,
    features: list[str],
    k: int = 5,
    seed: int = 42,
    order_by: str = "price",
    key: str = "listing_id",
    starts: int = 10,
) -> DataFrame:
    """``rows`` with column ``cluster``: a converged k-means partition, numbered by ascending mean ``order_by``.

    ``features`` are columns of numbers or texts without nulls. A single start can settle in a poor local minimum, so ``starts`` runs are
    seeded by k-means++ over all points and taken on until their cost settles; each step is one pass over the cached points for
    all runs still moving. The run of least within-cluster cost then takes steps until no point changes its cluster. An
    empty cluster gets the point farthest from its centre. Fewer than ``k`` distinct points cannot be clustered.
    """
    kinds = dict(rows.dtypes)
    texts = [f for f in features if kinds[f] == "string"]
    numbers = [f for f in features if f not in texts]
    coded, names, size = _with_codes(rows, texts, len(numbers))
    listed = lambda columns, kind: F.array(*columns).cast(f"array<{kind}>")
    points = coded.withColumns({"x": listed(numbers, "double"), "codes": listed(names, "int")})
    hashed = F.xxhash64(F.col(key), F.lit(seed)).alias("hash")
    # The steps re-read the points; keep them in executor memory (spilling to disk) while they run.
    cached = dealt_out(points.select(hashed, F.col(order_by).cast("double").alias("order"), "x", "codes")).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        if cached.select("x", "codes").distinct().limit(k).count() < k:
            raise ValueError(f"fewer than {k} distinct points")
        runs = _seed_centres(cached, size, k, starts)
        costs, moving = np.full(starts, np.inf), np.arange(starts)
        while len(moving):
            means, sums = _step(cached, runs[moving])
            cost = sums[:, :, 1].sum(1)
            goes_on = (np.abs(means - runs[moving]).max((1, 2)) >= 1e-9) & (cost < costs[moving] * (1 - SETTLED))
            runs[moving], costs[moving] = means, cost
            moving = moving[goes_on]
        centres = _finish(cached, runs[int(costs.argmin())])
    finally:
        cached.unpersist()
    return points.withColumn("cluster", _nearest(centres)("x", "codes")["cluster"]).drop("x", "codes", *names)
