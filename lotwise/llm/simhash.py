"""Near-duplicate documents by SimHash: fingerprints of word shingles, linked when few bits differ.

Equal fingerprints are merged first. The distinct ones are cut into tiles of one population count each, and a pair of
tiles is compared only if its counts are within the radius, since every differing bit changes the count by one. Within a
pair the same bound holds for the counts of each fingerprint's four quarters, which spares most of the comparisons left.
"""

from __future__ import annotations

from itertools import accumulate

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotwise.llm.components import connected, settle
from lotwise.llm.text import slices

SEED = 42
TILE = 16_384  # distinct fingerprints in a tile; a pair of tiles is one row of work
AT_ONCE = 1 << 21  # comparisons held in memory


def fingerprint(text: str | None, shingle: int) -> int:
    """The 64-bit SimHash of ``text``: a bit is set if over half of its shingles' hashes have it.

    Words are separated by ASCII white space and lower-cased in A-Z; a text of fewer words is one shingle, one without
    words has fingerprint zero.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined, n = b" ".join(words), max(1, len(words) - shingle + 1)
    stops = list(accumulate(len(w) + 1 for w in words))
    starts, ends = [0, *stops[: n - 1]], stops[min(shingle, len(words)) - 1 :]
    hashes = np.fromiter((xxhash.xxh64_intdigest(joined[a : b - 1], SEED) for a, b in zip(starts, ends)), ">u8", n)
    counts = np.zeros(64, np.int64)
    for i in range(0, n, 1 << 16):
        counts += np.unpackbits(hashes[i : i + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
    return int(np.packbits(2 * counts > n).view(">u8")[0])


class Forest:
    """Which members of a pair of tiles are connected so far."""

    def __init__(self, size: int):
        self.root = np.arange(size)

    def link(self, a: np.ndarray, b: np.ndarray) -> None:
        while True:
            ra, rb = self.root[a], self.root[b]
            apart = ra != rb
            if not apart.any():
                return
            a, b, ra, rb = a[apart], b[apart], ra[apart], rb[apart]
            self.root[np.maximum(ra, rb)] = np.minimum(ra, rb)
            while True:
                up = self.root[self.root]
                if (up == self.root).all():
                    break
                self.root = up


def _quarters(values: np.ndarray) -> np.ndarray:
    """The number of bits set in each 16-bit quarter."""
    return np.bitwise_count(values.view(np.uint16).reshape(-1, 4)).astype(np.int16)


def tile_links(left: np.ndarray, right: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect all fingerprints of two tiles which differ in at most ``radius`` bits.

    Every pair is considered, but a group of similar fingerprints gives one link a member, not one a pair.
    """
    values, at = np.unique(np.concatenate([left, right]).astype(np.uint64), return_inverse=True)
    forest = Forest(len(values))
    sides = []
    for members, nodes in ((left, at[: len(left)]), (right, at[len(left) :])):
        counts = _quarters(np.ascontiguousarray(members.astype(np.uint64)))
        order = np.lexsort(counts.T)
        kinds, first = np.unique(counts[order], axis=0, return_index=True)
        again = np.argsort(first)
        sides.append((members.astype(np.uint64)[order], nodes[order], kinds[again], np.sort(first)))
    (a, a_node, a_kind, a_first), (b, b_node, b_kind, b_first) = sides
    sizes = np.diff([*b_first, len(b)])
    for kind, start, stop in zip(a_kind, a_first, [*a_first[1:], len(a)]):
        near = np.repeat(np.abs(b_kind - kind).sum(1) <= radius, sizes)
        others, nodes = b[near], b_node[near]
        step = max(1, AT_ONCE // max(1, len(others)))
        for i in range(start, stop, step):
            block = a[i : min(stop, i + step)]
            x, y = np.nonzero(np.bitwise_count(block[:, None] ^ others) <= radius)
            forest.link(a_node[i : i + len(block)][x], nodes[y])
    linked = np.flatnonzero(forest.root != np.arange(len(values)))
    return values[linked].view(np.int64), values[forest.root[linked]].view(np.int64)


def add_fingerprints(docs: DataFrame, shingle: int, text: str = "text", out: str = "fingerprint") -> DataFrame:
    """``docs`` with column ``out``: the SimHash of column ``text`` as a bigint; null and empty texts have zero."""

    @F.arrow_udf("bigint")
    def simhash(texts: pa.Array) -> pa.Array:
        found = [fingerprint(t, shingle) for part in slices(texts.to_pylist()) for t in part]
        return pa.array(np.array(found, np.uint64).view(np.int64))

    return docs.withColumn(out, simhash(F.col(text)))


def fingerprint_links(prints: DataFrame, radius: int) -> DataFrame:
    """Links ``a``, ``b`` that connect all fingerprints at most ``radius`` bits apart.

    ``prints`` has distinct non-null bigints in column ``fingerprint``.
    """
    ones = F.bit_count("fingerprint")
    per_count = dict(prints.groupBy(ones.alias("ones")).count().collect())  # at most 65 rows
    tiles, first = {}, 0
    for c in range(65):
        tiles[c] = (first, -(-per_count.get(c, 0) // TILE))
        first += tiles[c][1]
    stops = {c: max(sum(tiles[d]) for d in range(c, min(64, c + radius) + 1)) for c in range(65)}
    table = lambda values: F.element_at(F.array(*[F.lit(v) for v in values]), ones + 1)
    dealt = prints.select(
        "fingerprint",
        (
            table([tiles[c][0] for c in range(65)])
            + F.pmod(F.xxhash64("fingerprint"), table([max(1, tiles[c][1]) for c in range(65)]).cast("bigint"))
        ).cast("int").alias("tile"),
        table([stops[c] - 1 for c in range(65)]).alias("last"),
    )
    packed = settle(dealt.groupBy("tile").agg(F.collect_list("fingerprint").alias("members"), F.first("last").alias("last")))
    pairs = packed.select(F.col("members").alias("left"), F.explode(F.sequence("tile", "last")).alias("tile")).join(
        packed.select("tile", F.col("members").alias("right")), "tile"
    )

    @F.arrow_udf("array<struct<a:bigint,b:bigint>>")
    def compare(left: pa.Array, right: pa.Array) -> pa.Array:
        stops, a, b = [0], [], []
        for x, y in zip(left, right):
            found = tile_links(x.values.to_numpy(), y.values.to_numpy(), radius)
            a.append(found[0])
            b.append(found[1])
            stops.append(stops[-1] + len(found[0]))
        both = pa.StructArray.from_arrays([np.concatenate([*a, np.zeros(0, np.int64)]), np.concatenate([*b, np.zeros(0, np.int64)])], ["a", "b"])
        return pa.ListArray.from_arrays(pa.array(stops, pa.int32()), both)

    # Pairs of tiles are few but heavy, so they are dealt out one by one.
    return pairs.repartition(F.col("tile"), F.xxhash64("left")).select(F.inline(compare("left", "right")))


def near_duplicates(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = 4, radius: int = 4
) -> DataFrame:
    """One row per row of ``docs``: its id, ``fingerprint`` (bigint) and ``component_id``.

    Documents are linked if their fingerprints differ in at most ``radius`` bits; ``component_id`` is the smallest
    document id that a chain of links reaches, the document's own included. Null and empty texts have fingerprint zero and
    are linked like any other. Null ids do not count as smallest; a component of null ids only has a null one. An empty
    table gives an empty result.
    """
    marked = settle(add_fingerprints(docs.select(F.col(doc_id), F.col(text).alias("_text")), shingle, "_text").drop("_text"))
    prints = settle(marked.groupBy("fingerprint").agg(F.min(doc_id).alias("least")))
    roots = connected(fingerprint_links(prints.select("fingerprint"), radius)).withColumnRenamed("node", "fingerprint")
    joined = prints.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    smallest = joined.groupBy("root").agg(F.min("least").alias("component_id"))
    named = joined.select("fingerprint", "root").join(smallest, "root").select("fingerprint", "component_id")
    return marked.join(named, "fingerprint").select(doc_id, "fingerprint", "component_id")
