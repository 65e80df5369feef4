"""Token counts and encoding give exactly what the tokenizers library gives."""

from __future__ import annotations

import os
from hashlib import sha256

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from closingbell.llm import chunked_encoding, jobs
from closingbell.llm.byte_bpe import byte_bpe
from closingbell.llm.chunked_encoding import cut_places, encode_documents, join_chunks
from closingbell.llm.shared import read_documents, tokenizer_definition
from closingbell.llm.token_counts import count_tokens
from tests.conftest import data_root

DEFINITION = tokenizer_definition()
LIBRARY = Tokenizer.from_str(DEFINITION)


def ids(text):
    return LIBRARY.encode(text, add_special_tokens=False).ids


PASSAGE = "".join(f"The {i * i}th fox, aged {i}, didn't jump over déjà-vu{i % 7} dogs.  \n\tTwice! "
                  for i in range(90))
# Made up for the test: odd texts a corpus may hold.
TEXTS = [None, "", " ", "a", "  two  spaces\n\n end ", "<|endoftext|> inside <|endoftext|>", "x" * 5000,
         " " * 3000, "日本語のテキスト" * 300, "naïve café 　x " * 400, PASSAGE, PASSAGE + "more",
         "0" + PASSAGE, "word " * 40000, "é" * 1200, PASSAGE]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, text, 0, "clash") for i, text in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, n_tokens int, key string")


def test_counts_equal_the_library(docs):
    got = {r.doc_id: (r.n_bytes, r.n_tokens) for r in count_tokens(docs, DEFINITION).collect()}
    assert got == {i: (len((t or "").encode()), len(ids(t or ""))) for i, t in enumerate(TEXTS)}


def test_encoding_equals_the_library_and_reuses_chunks(docs):
    known = chunked_encoding._shared_chunks(docs.selectExpr("doc_id", "cast(text as binary) text"), DEFINITION)
    assert known
    got = {r.doc_id: r.token_ids for r in encode_documents(docs, DEFINITION).collect()}
    assert got == {i: ids(t or "") for i, t in enumerate(TEXTS)}


def test_empty_table(docs):
    none = docs.where("false")
    assert count_tokens(none, DEFINITION).count() == 0
    assert encode_documents(none, DEFINITION).count() == 0


@settings(max_examples=300, deadline=None)
@given(st.text(st.sampled_from("ab 'st\n.,12é世 \t<|endoftext|>"), max_size=80), st.data())
def test_chunks_cut_anywhere_join_to_the_ids_of_the_text(text, data):
    raw = text.encode()
    inner = [p for p in range(1, len(raw)) if raw[p] & 0xC0 != 0x80]
    cuts = sorted(data.draw(st.sets(st.sampled_from(inner), max_size=5))) if inner else []
    places = [0, *cuts, len(raw)]
    bpe = byte_bpe(DEFINITION)
    parts = [bpe.encode(raw[a:b].decode()) for a, b in zip(places, places[1:])]
    assert join_chunks(bpe, raw, places, parts).tolist() == ids(text)


def test_cuts_depend_only_on_nearby_text():
    passage = np.frombuffer(PASSAGE.encode() * 4, np.uint8)
    ahead = np.frombuffer(b"other words ahead of it " * 9, np.uint8)
    moved = cut_places(np.concatenate([ahead, passage])) - len(ahead)
    assert len(moved)
    assert set(p for p in moved if p >= 16) == set(p for p in cut_places(passage) if p >= 16)


def test_jobs_report_every_document(spark):
    root = data_root("sf0.001")
    texts = {r.doc_id: r.text or "" for r in read_documents(spark, root).collect()}
    for row in jobs.run_encoding_round_trip(spark, root).collect():
        expected = ids(texts[row.doc_id])
        assert row.n_tokens == len(expected)
        assert row.ids_sha256 == sha256(",".join(map(str, expected)).encode()).hexdigest()
        assert row.decoded_sha256 == sha256(texts.pop(row.doc_id).encode()).hexdigest()
    assert not texts
    assert all(r.over_limit == (r.n_tokens > 1024) for r in jobs.run_token_counts(spark, root).collect())
    assert os.environ["TOKENIZER_DIR"]
