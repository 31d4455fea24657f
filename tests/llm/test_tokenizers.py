"""Encoding and counting agree with the tokenizer library, for odd texts too."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models, pre_tokenizers

from lotwise.llm.text import batch_slices, tokenizer_file
from lotwise.llm.token_counts import count_tokens, load_pieces
from lotwise.llm import token_files
from lotwise.llm.token_files import WordwiseEncoder, find_tokens, read_token_files, write_token_files
from lotwise.llm.wavelet import WaveletMatrix
from lotwise.llm.word_bpe import decode_ids, encode_and_decode, encode_text, load
from tests.llm.cases import TEXTS, documents

WORD_BPE = tokenizer_file("word_bpe_49k.json")
BYTE_BPE = tokenizer_file("byte_bpe_50k.json")
PIECES = tokenizer_file("piece_bpe_32k.model")
LIBRARY = {path: Tokenizer.from_file(path) for path in (WORD_BPE, BYTE_BPE)}
ODD = ["a<|endoftext|>b <|startoftext|>", "ΑΣ İ ﬁ", " a", "a ", "a  b", "a \n b", "we'll I'M", "é" * 200 + "ab" * 100, 'say (yes). "no", e\u0301. 5%...']


def ids(data: bytes) -> list[int]:
    return np.frombuffer(data, "<u4").tolist()


@pytest.mark.parametrize("text", [*[t for t in TEXTS if t], *ODD])
def test_encoders_agree_with_the_library(text):
    want = LIBRARY[WORD_BPE].encode(text, add_special_tokens=False).ids
    got = load(WORD_BPE).encode([text])[0]
    assert ids(got) == want
    assert load(WORD_BPE).decode(np.array(want, np.int32)) == LIBRARY[WORD_BPE].decode(want, skip_special_tokens=False)
    assert ids(WordwiseEncoder(BYTE_BPE).encode([text])[0]) == LIBRARY[BYTE_BPE].encode(text, add_special_tokens=False).ids


@settings(max_examples=200, deadline=None)
@given(st.text(alphabet="abcdeghilnorst'.!?,) \n\tEÉß0129<|>", max_size=60))
def test_encoders_agree_on_any_text(text):
    assert ids(load(WORD_BPE).encode([text])[0]) == LIBRARY[WORD_BPE].encode(text, add_special_tokens=False).ids
    assert ids(WordwiseEncoder(BYTE_BPE).encode([text])[0]) == LIBRARY[BYTE_BPE].encode(text, add_special_tokens=False).ids


def test_encode_and_decode_keep_every_row(spark):
    docs = documents(spark)
    rows = decode_ids(encode_text(docs, WORD_BPE), WORD_BPE).collect()
    assert len(rows) == len(TEXTS) + 2
    for row in rows:
        want = LIBRARY[WORD_BPE].encode(row.text or "", add_special_tokens=False).ids
        assert (row.ids, row.score) == (want, 7)
        assert row.decoded == LIBRARY[WORD_BPE].decode(want, skip_special_tokens=False)
    together = encode_and_decode(docs, WORD_BPE).select("doc_id", "text", "coded.*").collect()
    assert sorted(together, key=str) == sorted([(r.doc_id, r.text, r.ids, r.decoded) for r in rows], key=str)
    assert encode_text(docs.limit(0), WORD_BPE).count() == encode_and_decode(docs.limit(0), WORD_BPE).count() == 0


def test_piece_counts_equal_greedy_longest_match(spark):
    model, vocabulary = sentencepiece.SentencePieceProcessor(model_file=PIECES), {"[UNK]": 0}
    for i in range(len(model)):
        piece = model.id_to_piece(i)
        if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i)):
            name = piece if piece[0] == "▁" else "##" + piece if "▁" not in piece else None
            if name:
                vocabulary.setdefault(name, len(vocabulary))
    assert "▁" in vocabulary
    library = Tokenizer(models.WordPiece(vocabulary, unk_token="[UNK]", max_input_chars_per_word=10**6))
    library.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
    greedy = lambda text: len(library.encode(" ".join("▁" + word for word in text.split())).ids)
    words = ["internationalisation", "thththth", "x" * 300, "don't", "▁", "qqzzqq☃", "3.14", "“so”", "東京都に住んでいます"]
    assert [load_pieces(PIECES).count_word(w) for w in words] == [greedy(w) for w in words]
    for word in ("2024", "日本語"):  # no longer piece begins these, so the word start is a piece of its own
        assert load_pieces(PIECES).count_word(word) == greedy(word) == len(model.encode(word)) == len(word) + 1
    for row in count_tokens(documents(spark), PIECES).collect():
        assert row.tokens.n_words == len((row.text or "").split())
        assert row.tokens.n_tokens == greedy(row.text or "")


@pytest.mark.parametrize("size", [0, 1, 63, 64, 65, 3000])
def test_wavelet_matrix_equals_a_plain_array(size):
    values = np.random.default_rng(size).integers(0, 20, size).astype(np.uint32)
    matrix = WaveletMatrix.from_bytes(WaveletMatrix.build(values, 5).to_bytes(), 5, size)
    assert (matrix.values() == values).all()
    assert (matrix.access(np.arange(size)) == values).all()
    for value in range(33):
        assert (matrix.find(value) == np.flatnonzero(values == value)).all()
        assert matrix.count(value, size // 2) == (values[: size // 2] == value).sum()


def test_token_files_give_back_all_documents_in_order(spark, scratch, monkeypatch):
    monkeypatch.setattr(token_files, "SHARD_TOKENS", 20)  # so that a task writes several
    docs = documents(spark)
    write_token_files(docs, BYTE_BPE, f"{scratch}/files")
    rows = sorted(read_token_files(spark, f"{scratch}/files").collect(), key=lambda r: r.start)
    want = sorted(docs.collect(), key=lambda r: (r.doc_id is not None, r.doc_id or 0, r.text or ""))
    at = 0
    for row, doc in zip(rows, want, strict=True):
        expected = [*LIBRARY[BYTE_BPE].encode(doc.text or "", add_special_tokens=False).ids, 0]
        assert (row.doc_id, row.start, row.n_tokens, ids(row.ids)) == (doc.doc_id, at, len(expected), expected)
        at += len(expected)
    common = ids(rows[-1].ids)[0]
    found = {(r.token, r.start): (r.doc_id, r.places) for r in find_tokens(spark, f"{scratch}/files", [common, 0, 50_000, common]).collect()}
    places = {(t, r.start): (r.doc_id, np.flatnonzero(np.array(ids(r.ids)) == t).tolist()) for r in rows for t in (common, 0, 50_000)}
    assert found == {key: value for key, value in places.items() if value[1]}


def test_token_files_of_an_empty_table(spark, scratch):
    write_token_files(documents(spark).where(F.lit(False)), BYTE_BPE, f"{scratch}/files")
    assert read_token_files(spark, f"{scratch}/files").count() == find_tokens(spark, f"{scratch}/files", [0]).count() == 0


def test_a_batch_is_cut_by_the_size_of_its_texts():
    texts = ["a" * 4, None, "é" * 3, "b" * 50, "", "c", "d"]
    batch = pa.RecordBatch.from_arrays([pa.array(range(7)), pa.array(texts)], ["id", "text"])
    found = [s.column(1).to_pylist() for s in batch_slices(batch, 1, 10)]
    assert found == [["a" * 4, None, "é" * 3], ["b" * 50], ["", "c", "d"]]
    assert not list(batch_slices(batch.slice(0, 0), 1, 10))
