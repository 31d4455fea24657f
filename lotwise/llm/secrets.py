"""Secrets in text: assigned passwords and keys, access keys, long hexadecimal runs, and strings that look random.

Words of any language or code have pieces that a tokenizer knows; a random string falls apart into many short tokens. So
a long run of key characters with few characters a token is reported, unless it is a digest or an identifier.
"""

from __future__ import annotations

import base64
import re
from functools import lru_cache

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ["assign", "access", "hex", "random"]
SPANS = "array<struct<kind:string,start:int,stop:int>>"
REDACTED = "[secret]"
LEAST_CHARS = 20  # of a string that is tested for randomness
CHARS_PER_TOKEN = 2.2  # random letters and digits have about 1.5, words and names over 3

# The split pattern that belongs to the rank files.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
RUN = re.compile(rf"[A-Za-z0-9+/_=-]{{{LEAST_CHARS},}}")
KEY_NAMES = "passw", "secret", "token", "api"

# Lengths of common digests in hexadecimal digits, and ids in the 8-4-4-4-12 form.
DIGEST_LENGTHS = {32, 40, 56, 64, 96, 128}
UUID = re.compile(r"[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}")
HEX_ONLY = re.compile(r"[0-9a-fA-F]+")
LETTERS = re.compile(r"[A-Za-z]+")
LEAST_DIFFERENT = 8  # characters in a random string; 20 random letters have about 14, laughter and rows of letters few
# Letters of one case joined by signs, each with a number at its end at most: the form of file, variable and host names.
IDENTIFIER = re.compile(r"[+/_=-]*(?:[A-Z]?[a-z]+[0-9]{0,4}|[A-Z]+[0-9]{0,4}|[0-9]+)(?:[+/_=-]+(?:[A-Z]?[a-z]+[0-9]{0,4}|[A-Z]+[0-9]{0,4}|[0-9]+))*[+/_=-]*")


@lru_cache(maxsize=2)
def load_ranks(path: str) -> tiktoken.Encoding:
    """The vocabulary in rank file ``path``, read once per worker."""
    with open(path, "rb") as f:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}
    return tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})


def is_identifier(run: str, vocabulary: tiktoken.Encoding) -> bool:
    """Whether a run has the form of a name and is made of words, or repeats few characters; keys can have that form too."""
    if not IDENTIFIER.fullmatch(run):
        return False
    words = LETTERS.findall(run)
    # The vocabulary knows words best in small letters and behind a space.
    tokens = vocabulary.encode_ordinary("".join(f" {word.lower()}" for word in words))
    if len(set(run)) < LEAST_DIFFERENT or sum(map(len, words)) >= CHARS_PER_TOKEN * len(tokens):
        return True
    # A path may have many short parts. They are names if the vocabulary has most of them whole, which it rarely does
    # with three random letters or more.
    longer = [word for word in words if len(word) >= 3]
    whole = sum(any(len(vocabulary.encode_ordinary(space + word.lower())) == 1 for space in ("", " ")) for word in longer)
    return len(longer) >= 3 and 2 * whole > len(longer)


def looks_random(run: str, vocabulary: tiktoken.Encoding) -> bool:
    """Whether a run of key characters has few characters a token, and is no known digest or identifier."""
    if HEX_ONLY.fullmatch(run) and len(run) in DIGEST_LENGTHS or UUID.fullmatch(run) or is_identifier(run, vocabulary):
        return False
    return len(run) < CHARS_PER_TOKEN * len(vocabulary.encode_ordinary(run))


def find_spans(text: str, vocabulary: tiktoken.Encoding) -> list[tuple[str, int, int]]:
    """The secrets in ``text`` by start, then kind."""
    spans = []
    if ("=" in text or ":" in text) and any(name in lowered for lowered in [text.lower()] for name in KEY_NAMES):
        spans += [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    # White space ends a run, so a text without a long word has none of the others.
    if max(map(len, text.split()), default=0) >= LEAST_CHARS:
        spans += [("access", *m.span()) for m in ACCESS.finditer(text)]
        spans += [("hex", *m.span()) for m in HEX.finditer(text)]
        spans += [("random", *m.span()) for m in RUN.finditer(text) if looks_random(m[0], vocabulary)]
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0])))


def _redact(text: str, spans: list[tuple[str, int, int]]) -> str:
    kept, at = [], 0
    for _, start, stop in spans:
        if start >= at:
            kept += [text[at:start], REDACTED]
        at = max(at, stop)
    return "".join([*kept, text[at:]])


def find_secrets(docs: DataFrame, ranks: str, text: str = "text", out: str = "secrets") -> DataFrame:
    """``docs`` with column ``out``: an array of spans (kind, start, stop) by start, then kind.

    Places count characters (code points), the end exclusive. Null and empty texts have no spans. Rows and all other
    columns stay as they are; a column that is already called ``out`` is replaced. ``ranks`` is a tiktoken rank file that
    every worker can read.
    """

    @F.arrow_udf(SPANS)
    def scan(texts: pa.Array) -> pa.Array:
        vocabulary = load_ranks(ranks)
        found = [find_spans(t.as_py() or "", vocabulary) for t in texts]
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("stop", pa.int32())]))
        return pa.array([[{"kind": k, "start": a, "stop": b} for k, a, b in spans] for spans in found], kind)

    return docs.withColumn(out, scan(F.col(text)))


def redact_secrets(docs: DataFrame, ranks: str, text: str = "text") -> DataFrame:
    """``docs`` with every secret in column ``text`` replaced by ``[secret]``; other texts, nulls included, stay."""

    @F.arrow_udf("string")
    def redact(texts: pa.Array) -> pa.Array:
        vocabulary, cleaned = load_ranks(ranks), []
        for t in texts.to_pylist():
            spans = find_spans(t, vocabulary) if t else []
            cleaned.append(_redact(t, spans) if spans else t)
        return pa.array(cleaned, pa.string())

    return docs.withColumn(text, redact(F.col(text)))
