"""Byte-pair encoding and decoding of words with an end-of-word mark.

A text is cut at white space, and each distinct piece is encoded once per worker and kept. New words are merged many at
a time: one row per word holds its parts and the ranks of adjacent parts side by side. Each step finds every row's
smallest rank, deletes that boundary and looks up the ranks of the merged part with its two neighbours.
"""

from __future__ import annotations

import heapq
import json
import unicodedata
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotwise.llm.text import slices, word_bytes

# The split pattern of the tokenizer file, and the characters that Unicode calls white space.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
WHITE_SPACE = r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+"
END = "</w>"
NO_RANK = np.iinfo(np.int32).max
SHORT = 64  # bytes; longer words are merged one by one with a heap, whose time does not grow with their square
AT_ONCE = 1_000_000  # characters that are encoded together
KEPT_BYTES = 64 << 20  # about the memory that a worker's encoded pieces may take; it forgets them all beyond that


def byte_characters() -> list[str]:
    """The printable character that stands for each byte in the vocabulary: itself if printable, else 256 onward."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b if b in plain else next(others)) for b in range(256)]


class WordBpe:
    """A word-level BPE tokenizer read from a ``tokenizers`` JSON file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        vocab, merges = spec["model"]["vocab"], spec["model"]["merges"]
        pairs = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in merges]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.tokens = {i: t for t, i in [*vocab.items(), *self.special.items()]}
        chars = byte_characters()
        self.inner = np.array([vocab[c] for c in chars], np.int32)
        self.final = np.array([vocab[c + END] for c in chars], np.int32)
        keys = np.array([vocab[a] << 32 | vocab[b] for a, b in pairs], np.int64)
        order = np.argsort(keys, kind="stable")
        self.keys, self.ranks = keys[order], order.astype(np.int32)
        self.merged = np.array([vocab[a + b] for a, b in pairs], np.int32)
        self.words = regex.compile(WORD_PATTERN)
        self.space = regex.compile(WHITE_SPACE)
        self.specials = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self.known: dict[str, bytes] = {}
        self.held = 0

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The merge rank of each pair of adjacent parts; ``NO_RANK`` where they never merge."""
        key = left.astype(np.int64) << 32 | (right.astype(np.int64) & 0xFFFFFFFF)
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where(self.keys[at] == key, self.ranks[at], NO_RANK)

    def _merge_rows(self, words: list[bytes]) -> list[bytes]:
        """The ids of short words, as bytes of 32-bit integers."""
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        width = int(lengths.max())
        parts = np.full((len(words), width), -1, np.int32)
        filled = np.arange(width) < lengths[:, None]
        parts[filled] = self.inner[np.frombuffer(b"".join(words), np.uint8)]
        last = np.fromiter((w[-1] for w in words), np.int64, len(words))
        parts[np.arange(len(words)), lengths - 1] = self.final[last]
        ranks = self._rank(parts[:, :-1], parts[:, 1:])
        ids, out = np.arange(len(words)), [b""] * len(words)
        while len(ids):
            row = np.arange(len(ids))
            at = ranks.argmin(1) if ranks.shape[1] else np.zeros(len(ids), np.int64)
            least = ranks[row, at] if ranks.shape[1] else np.full(len(ids), NO_RANK)
            over = least == NO_RANK
            if over.any():
                ended = parts[over]
                size = (ended >= 0).sum(1) * 4
                flat, stop = ended[ended >= 0].tobytes(), np.cumsum(size)
                for i, a, b in zip(ids[over].tolist(), (stop - size).tolist(), stop.tolist()):
                    out[i] = flat[a:b]
                parts, ranks, ids, at, least = parts[~over], ranks[~over], ids[~over], at[~over], least[~over]
                row = row[: len(ids)]
                if not len(ids):
                    break
            parts[row, at] = self.merged[least]
            stays = np.ones(parts.shape, bool)
            stays[row, at + 1] = False
            parts = parts[stays].reshape(len(ids), -1)
            stays = np.ones(ranks.shape, bool)
            stays[row, at] = False
            ranks = ranks[stays].reshape(len(ids), -1)
            before = at > 0
            ranks[row[before], at[before] - 1] = self._rank(parts[row[before], at[before] - 1], parts[row[before], at[before]])
            after = at < ranks.shape[1]
            ranks[row[after], at[after]] = self._rank(parts[row[after], at[after]], parts[row[after], at[after] + 1])
        return out

    def _merge_long(self, word: bytes) -> bytes:
        """The ids of one long word: the same merges, taken from a heap over linked parts."""
        parts = self.inner[np.frombuffer(word, np.uint8)]
        parts[-1] = self.final[word[-1]]
        first = self._rank(parts[:-1], parts[1:])
        part, n = parts.tolist(), len(parts)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        heap = [(int(first[i]), int(i), part[i], part[i + 1]) for i in np.flatnonzero(first < NO_RANK)]
        heapq.heapify(heap)
        while heap:
            rank, i, left, right = heapq.heappop(heap)
            j = after[i]
            if part[i] != left or j >= n or part[j] != right:
                continue
            part[i], part[j], after[i] = int(self.merged[rank]), -1, after[j]
            if after[i] < n:
                before[after[i]] = i
            for a, b in ((before[i], i), (i, after[i])):
                if a >= 0 and b < n:
                    rank = int(self._rank(np.array([part[a]]), np.array([part[b]]))[0])
                    if rank < NO_RANK:
                        heapq.heappush(heap, (rank, a, part[a], part[b]))
        return np.array([p for p in part if p >= 0], np.int32).tobytes()

    def _encode_words(self, words: list[bytes]) -> dict[bytes, bytes]:
        ids = {w: self._merge_long(w) for w in words if len(w) > SHORT}
        short = sorted((w for w in words if len(w) <= SHORT), key=len)
        for i in range(0, len(short), 8192):  # of nearly equal length, so that rows are hardly padded
            block = short[i : i + 8192]
            ids.update(zip(block, self._merge_rows(block)))
        return ids

    def _words(self, piece: str) -> list[bytes]:
        text = unicodedata.normalize("NFC", piece).replace("Σ", "σ").lower()
        return [w.encode("utf-8", "replace") for w in self.words.findall(text)]

    def _encode_pieces(self, pieces: list[str]) -> dict[str, bytes]:
        """The ids of pieces without white space; the text of a special token is that token."""
        split = {}
        for piece in pieces:
            if self.specials and "<" in piece and self.specials.search(piece):
                parts = self.specials.split(piece)
                split[piece] = [w for p in parts for w in ([p] if p in self.special else self._words(p))]
            else:
                split[piece] = self._words(piece)
        ids: dict = self._encode_words(list({w for words in split.values() for w in words if isinstance(w, bytes)}))
        ids |= {t: np.int32(i).tobytes() for t, i in self.special.items()}
        return {piece: b"".join([ids[w] for w in words]) for piece, words in split.items()}

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text as bytes of 32-bit integers; a null text has none."""
        odd = "\x1c", "\x1d", "\x1e", "\x1f"  # str.split() cuts at these, the tokenizer does not
        cut = [
            () if not t else [p for p in self.space.split(t) if p] if any(c in t for c in odd) else t.split() for t in texts
        ]
        distinct = set().union(*cut)
        new = distinct.difference(self.known)
        self.held += word_bytes(new)
        if self.held > KEPT_BYTES:
            self.known.clear()
            new = distinct
            self.held = word_bytes(new)
        self.known.update(self._encode_pieces(list(new)))
        known = self.known.__getitem__
        return [b"".join(map(known, pieces)) for pieces in cut]

    def decode(self, ids: np.ndarray) -> str:
        """The tokens of ``ids`` joined by spaces, end-of-word marks and special tokens included; unknown ids are left out."""
        tokens = self.tokens
        return " ".join([tokens[i] for i in ids.tolist() if i in tokens])


@lru_cache(maxsize=2)
def load(path: str) -> WordBpe:
    """The tokenizer in ``path``, read once per worker."""
    return WordBpe(path)


def _encoded(bpe: WordBpe, texts: list[str | None]) -> pa.ListArray:
    ids = bpe.encode(texts)
    stops = np.cumsum([0, *map(len, ids)]) // 4
    return pa.ListArray.from_arrays(pa.array(stops, pa.int32()), pa.array(np.frombuffer(b"".join(ids), np.int32)))


def _decoded(bpe: WordBpe, rows: pa.ListArray) -> pa.StringArray:
    values, stops = rows.values.to_numpy(zero_copy_only=False), rows.offsets.to_numpy()
    return pa.array((bpe.decode(values[a:b]) for a, b in zip(stops[:-1], stops[1:])), pa.string(), size=len(rows))


def encode_text(docs: DataFrame, tokenizer: str, text: str = "text", out: str = "ids") -> DataFrame:
    """``docs`` with column ``out``: the token ids of column ``text`` as an array of integers.

    A null or empty text has an empty array. Rows, repeated ones included, and all other columns stay as they are; a
    column that is already called ``out`` is replaced. ``tokenizer`` is a file that every worker can read.
    """

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        bpe = load(tokenizer)
        parts = [_encoded(bpe, part) for part in slices(texts.to_pylist(), AT_ONCE)]
        return pa.concat_arrays(parts or [_encoded(bpe, [])])

    return docs.withColumn(out, encode(F.col(text)))


def decode_ids(docs: DataFrame, tokenizer: str, ids: str = "ids", out: str = "decoded") -> DataFrame:
    """``docs`` with column ``out``: the text that the tokenizer gives back for the ids in column ``ids``.

    Tokens are joined by single spaces and keep their end-of-word marks, as the tokenizer file names no decoder. Null
    ids give the empty text.
    """
    decode = F.arrow_udf(lambda rows: _decoded(load(tokenizer), rows), "string")
    return docs.withColumn(out, decode(F.coalesce(F.col(ids), F.array().cast("array<int>"))))


def encode_and_decode(docs: DataFrame, tokenizer: str, text: str = "text", out: str = "coded") -> DataFrame:
    """``docs`` with column ``out``: the ``ids`` of column ``text`` and the text ``decoded`` from them.

    The same as :func:`encode_text` and :func:`decode_ids`, but in one pass, so each task needs one worker and not two.
    """

    @F.arrow_udf("struct<ids:array<int>,decoded:string>")
    def both(texts: pa.Array) -> pa.Array:
        bpe, parts = load(tokenizer), []
        for part in slices(texts.to_pylist(), AT_ONCE):
            ids = _encoded(bpe, part)
            parts.append(pa.StructArray.from_arrays([ids, _decoded(bpe, ids)], ["ids", "decoded"]))
        empty = pa.array([], pa.struct([("ids", pa.list_(pa.int32())), ("decoded", pa.string())]))
        return pa.concat_arrays(parts or [empty])

    return docs.withColumn(out, both(F.col(text)))
