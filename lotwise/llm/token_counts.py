"""Word-piece token counts without the pieces.

Greedy longest-match tokenization takes the longest vocabulary entry at the start of a word, then goes on behind it. A trie
of the vocabulary with failure links does this in one pass over the characters: where no longer entry fits, the link leads
to the node for what is left after the entries taken so far, and the number of those entries is stored with the link.
"""

from __future__ import annotations

from functools import lru_cache

import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotwise.llm.text import slices

KEPT_WORDS = 1_000_000  # word counts that a worker remembers; it forgets them all beyond that
WORD_START = "▁"  # marks pieces that begin a word in sentencepiece vocabularies


class PieceCounter:
    """Counts the greedy longest-match pieces of a word.

    ``heads`` are the pieces that can begin a word, ``tails`` those that can continue one. An empty head is a piece for the
    word's start alone: it counts where no longer head fits.
    """

    def __init__(self, heads: set[str], tails: set[str]):
        self.next: list[dict[str, int]] = [{}, {}]  # the roots: a word's start, and after a piece
        parents, accepts = [(-1, ""), (-1, "")], [False, False]
        for root, pieces in ((0, heads), (1, tails)):
            for piece in pieces:
                node = root
                for c in piece:
                    if c not in self.next[node]:
                        self.next[node][c] = len(self.next)
                        self.next.append({})
                        parents.append((node, c))
                        accepts.append(False)
                    node = self.next[node][c]
                accepts[node] = node > 1
        self.fail, self.popped = [-1] * len(self.next), [0] * len(self.next)
        if "" in heads:
            self.fail[0], self.popped[0] = 1, 1
        level = [0, 1]
        while level := [child for node in level for child in self.next[node].values()]:
            for node in level:
                if accepts[node]:
                    self.fail[node], self.popped[node] = 1, 1
                    continue
                parent, c = parents[node]
                at, popped = self.fail[parent], self.popped[parent]
                while at >= 0 and c not in self.next[at]:
                    popped += self.popped[at]
                    at = self.fail[at]
                if at >= 0:
                    self.fail[node], self.popped[node] = self.next[at][c], popped
        self.known: dict[str, int] = {}

    def count_word(self, word: str) -> int:
        """The number of pieces of ``word``; 1, the unknown token, if pieces cannot make it up."""
        node = pieces = 0
        for c in word:
            while c not in self.next[node]:
                pieces += self.popped[node]
                node = self.fail[node]
                if node < 0:
                    return 1
            node = self.next[node][c]
        while node != 1:
            pieces += self.popped[node]
            node = self.fail[node]
            if node < 0:
                return 1
        return pieces

    def count(self, texts: list[str | None]) -> list[tuple[int, int]]:
        """The words and pieces of each text."""
        cut = [(t or "").split() for t in texts]
        distinct = set().union(*cut)
        new = distinct.difference(self.known)
        if len(self.known) + len(new) > KEPT_WORDS:
            self.known.clear()
            new = distinct
        self.known.update((w, self.count_word(w)) for w in new)
        known = self.known.__getitem__
        return [(len(words), sum(map(known, words))) for words in cut]


@lru_cache(maxsize=2)
def load_pieces(path: str) -> PieceCounter:
    """A counter for the pieces of sentencepiece model ``path``, built once per worker."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    ids = [i for i in range(len(model)) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    pieces = [model.id_to_piece(i) for i in ids]
    return PieceCounter({p[1:] for p in pieces if p[:1] == WORD_START}, {p for p in pieces if WORD_START not in p})


def count_tokens(docs: DataFrame, model: str, text: str = "text", out: str = "tokens") -> DataFrame:
    """``docs`` with column ``out``: a struct of ``n_words``, words between white space, and ``n_tokens``, their pieces.

    A null or empty text has none of either. A word with characters that no piece has is one token. Rows and all other
    columns stay as they are; a column that is already called ``out`` is replaced. ``model`` is a sentencepiece model file
    that every worker can read.
    """

    @F.arrow_udf("struct<n_words:bigint,n_tokens:bigint>")
    def count(texts: pa.Array) -> pa.Array:
        counter = load_pieces(model)
        found = [x for part in slices(texts.to_pylist()) for x in counter.count(part)]
        fields = [pa.array([x[i] for x in found], pa.int64()) for i in (0, 1)]
        return pa.StructArray.from_arrays(fields, ["n_words", "n_tokens"])

    return docs.withColumn(out, count(F.col(text)))
