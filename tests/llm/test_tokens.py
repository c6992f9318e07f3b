"""Encoding, decoding and counting against the public tokenizer libraries."""

import os

import pytest

from stakelens.llm import byte_bpe, token_counts

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
FOLDER = os.environ["TOKENIZER_DIR"]


def test_encoding_equals_the_library_and_decodes(documents, texts):
    tiktoken = pytest.importorskip("tiktoken")
    path = os.path.join(FOLDER, byte_bpe.RANK_FILE)
    ranks = byte_bpe.parse_ranks(byte_bpe.read_ranks(path))
    library = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    rows = {row.doc_id: row for row in byte_bpe.encode_texts(documents, path).collect()}
    assert len(rows) == len(texts)
    for i, text in texts.items():
        raw = (text or "").encode()
        assert rows[i].ids == library.encode_ordinary(text or "")
        assert bytes(rows[i].decoded) == raw
        for token, start in zip(rows[i].ids, rows[i].offsets):
            assert raw[start:].startswith(library.decode_single_token_bytes(token))


def test_every_prefix_has_its_exact_count(documents, texts):
    tokenizers = pytest.importorskip("tokenizers")
    path = os.path.join(FOLDER, token_counts.VOCABULARY_FILE)
    library = tokenizers.Tokenizer.from_file(path)
    count = lambda text: len(library.encode(text, add_special_tokens=False).ids)
    for row in token_counts.prefix_counts(documents, path).collect():
        text = (texts[row.doc_id] or "")[:300]
        assert row.counts[:300] == [count(text[:end]) for end in range(1, len(text) + 1)]
    for row in token_counts.count_tokens(documents, path, limit=20).collect():
        text = texts[row.doc_id] or ""
        assert (row.n_bytes, row.n_tokens) == (len(text.encode()), count(text))
        assert count(text[:row.fitting_chars]) <= 20
        assert row.n_tokens > 20 or row.fitting_chars == len(text)


def test_no_documents(no_documents):
    assert byte_bpe.encode_table(no_documents).collect() == []
    assert token_counts.count_tokens(no_documents, os.path.join(FOLDER, token_counts.VOCABULARY_FILE)).collect() == []
