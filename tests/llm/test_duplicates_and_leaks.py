"""Near-duplicates and benchmark windows against brute force on small tables."""

from __future__ import annotations

import random

import numpy as np
import pytest
import xxhash

from lotwise.llm import positions
from lotwise.llm.components import connected
from lotwise.llm.positions import covered, item_matches
from lotwise.llm.simhash import fingerprint, near_duplicates, tile_links
from lotwise.llm.text import plain_words
from tests.llm.cases import TEXTS, documents


def roots(links, nodes):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in links:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {n: find(n) for n in nodes}


def plain_fingerprint(text, size):
    words = (text or "").lower().split() if (text or "").isascii() else (text or "").encode().lower().split()
    words = [w.encode() if isinstance(w, str) else w for w in words]
    shingles = [b" ".join(words[i : i + size]) for i in range(max(1, len(words) - size + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("text", [t for t in TEXTS if t is None or len(t) < 10_000])
def test_fingerprint_is_the_majority_of_shingle_hashes(text):
    assert fingerprint(text, 4) == plain_fingerprint(text, 4)


def test_tiles_connect_all_close_fingerprints():
    rng = random.Random(1)
    values = {0, 2**64 - 1}
    for _ in range(200):
        value = rng.getrandbits(64)
        for _ in range(rng.randrange(1, 5)):
            values.add(value)
            for bit in rng.sample(range(64), rng.randrange(1, 6)):
                value ^= 1 << bit
    every = np.array(sorted(values), np.uint64)
    left, right = every[::2], every[1::2]
    close = [(int(a), int(b)) for a in left for b in right if (int(a) ^ int(b)).bit_count() <= 4]
    a, b = tile_links(left.view(np.int64), right.view(np.int64), 4)
    found = [(int(x) % 2**64, int(y) % 2**64) for x, y in zip(a, b)]
    assert roots(found, map(int, every)) == roots(close, map(int, every))
    assert len(found) < len(every)


def test_components_of_chains_stars_and_repeats(spark):
    chain = [(i, i + 1) for i in range(40)]
    star = [(100, i) for i in range(60, 100)]
    rows = [*chain, *star, (3, 2), (3, 3), (-5, 200), (200, -5)]
    found = {r.node: r.root for r in connected(spark.createDataFrame(rows, "a bigint, b bigint")).collect()}
    nodes = {n for r in rows for n in r}
    assert {n: found.get(n, n) for n in nodes} == roots(rows, nodes)


def test_near_duplicates_equal_brute_force(spark):
    words = "the of and to in is that it was for on are with as his they at be this from have or by one".split()
    rng = random.Random(3)
    texts = [*TEXTS]
    for _ in range(20):
        text = rng.choices(words, k=300)
        texts += [" ".join(text), " ".join([*text[:-1], "end"])]
    rows = near_duplicates(documents(spark, texts)).collect()
    prints = [(r.doc_id, r.fingerprint % 2**64) for r in rows]
    assert len(rows) == len(texts) + 2
    values = {p for _, p in prints}
    root = roots([(a, b) for a in values for b in values if (a ^ b).bit_count() <= 4], values)
    least = {}
    for doc, value in prints:
        if doc is not None:
            least[root[value]] = min(doc, least.get(root[value], doc))
    assert [r.component_id for r in rows] == [least.get(root[p]) for _, p in prints]
    assert near_duplicates(documents(spark).limit(0)).count() == 0


def windows_hit(text, items, width):
    words, hit, found = plain_words(text), set(), set()
    for name, item in items:
        terms = plain_words(item)
        size = min(width, len(terms))
        for i in range(len(terms) - size + 1 if terms else 0):
            for j in range(len(words) - size + 1):
                if words[j : j + size] == terms[i : i + size]:
                    hit.update(range(j, j + size))
                    found.add(str(name))
    return len(hit), found


def test_exact_windows_equal_brute_force(spark):
    items = [
        (1, "quick brown fox jumps over the lazy dog near the old river and then some"),
        (2, "many words that"),
        (2, "a second item of the same name"),
        (3, ""),
        (4, None),
        (5, "lazy"),
        (None, "the"),
        (6, "on and on one long text of many words"),
    ]
    table = spark.createDataFrame(items, "item_id bigint, text string")
    docs = documents(spark)
    rows = item_matches(docs, table, ["doc_id", "text"]).select("*", covered("matches").alias("hit")).collect()
    assert len(rows) == len(TEXTS) + 2
    known = {}
    for row in rows:
        if row.text not in known:
            short = row.text if row.text is None or len(row.text) < 10_000 else row.text[: 46 * 20]
            known[row.text] = windows_hit(short, [i for i in items if i[0] is not None], 10)
        hit, found = known[row.text]
        assert {m.item_id for m in row.matches} == found
        assert row.n_words == len(plain_words(row.text))
        if row.text is None or len(row.text) < 10_000:
            assert row.hit == hit
    assert item_matches(docs, table.limit(0), ["doc_id"]).where("size(matches) > 0").count() == 0
    assert item_matches(docs.limit(0), table, ["doc_id"]).count() == 0


def test_equal_segments_stay_apart_when_items_come_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(positions, "BLOCK_CHARS", 10)
    items = spark.createDataFrame([(i, f"{w} beta gamma") for i, w in enumerate(["alpha", "delta", "omega"])], "item_id int, text string")
    texts = [(7, "so alpha beta gamma"), (7, "so alpha beta gamma"), (None, "so delta beta gamma"), (None, "so omega beta gamma")]
    docs = spark.createDataFrame(spark.sparkContext.parallelize(texts, len(texts)), "doc_id bigint, text string")
    rows = item_matches(docs, items, ["doc_id"]).collect()
    found = sorted((r.doc_id or 0, r.n_words, [m.item_id for m in r.matches]) for r in rows)
    assert found == [(0, 4, ["1"]), (0, 4, ["2"]), (7, 4, ["0"]), (7, 4, ["0"])]


def test_near_windows_report_how_far_words_moved(spark):
    item = spark.createDataFrame([("x", "alpha beta gamma delta")], "item_id string, text string")
    texts = ["so alpha beta gamma delta it is", "so alpha beta and gamma delta it is", "delta gamma and so on beta then alpha"]
    rows = item_matches(documents(spark, texts, extra=False), item, ["doc_id"], slack=1).collect()
    assert {r.doc_id: sorted({m.gap for m in r.matches}) for r in rows} == {0: [0], 1: [1], 2: []}


def near_gaps(words, terms, slack):
    """The gaps of the best-placed starts of a window among ``words``, by trying every start."""
    gaps = {}
    for s in range(-slack, len(words) + slack):
        far = [min((abs(s + i - j) for j, w in enumerate(words) if w == t), default=99) for i, t in enumerate(terms)]
        gaps[s] = max(far)
    return {g for s, g in gaps.items() if g <= slack and g <= min(gaps.get(s - 1, 99), gaps.get(s + 1, 99))}


def test_near_windows_do_not_depend_on_other_documents(spark):
    rng = random.Random(5)
    items = {str(i): [rng.choice("abcdef") for _ in range(rng.randint(1, 5))] for i in range(6)}
    texts = [" ".join(rng.choice("abcdefgh") for _ in range(rng.randint(0, 12))) for _ in range(120)]
    table = spark.createDataFrame([(i, " ".join(t)) for i, t in items.items()], "item_id string, text string")
    want = {
        d: {(i, g) for i, terms in items.items() for g in near_gaps(text.split(), terms, 2)} for d, text in enumerate(texts)
    }
    for parts in (1, 3, 50):
        docs = spark.createDataFrame(spark.sparkContext.parallelize(list(enumerate(texts)), parts), "doc_id int, text string")
        rows = item_matches(docs, table, ["doc_id"], slack=2).collect()
        assert {r.doc_id: {(m.item_id, m.gap) for m in r.matches} for r in rows} == want
        assert all(0 <= m.start < m.stop <= r.n_words for r in rows for m in r.matches)
