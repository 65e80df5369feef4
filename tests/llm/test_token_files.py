"""Token files: whole tables against the tokenizer, single documents, damage and odd rows."""

from __future__ import annotations

import zlib

import numpy as np
import pytest
import zstandard
from pyarrow.fs import FileSystem
from tokenizers import Tokenizer

from closingbell.llm import jobs, token_files
from closingbell.llm.shared import read_documents, tokenizer_definition
from closingbell.session import new_run_folder
from tests.conftest import data_root

ODD_TEXTS = ["Ünïcode Ça va? <|endoftext|> x<|startoftext|>y", "a  b c\x0b\x0cd\te\r\nf", "I'll don't 'S 12 345", " lead",
             "trail ", "   ", "\n", "e ́a! ́", "x" * 3000 + " y" * 3000, "東京 タワー ΑΣ ΑΣ.", "\x00 \x01", "İstanbul ǅ"]


def plain_ids(texts):
    tokenizer = Tokenizer.from_str(tokenizer_definition("word_bpe_49k.json"))
    return [[*tokenizer.encode(text or "", add_special_tokens=False).ids, 1] for text in texts]


@pytest.mark.parametrize("tables", ["odd", "sf0.001"])
def test_whole_table(spark, tables):
    root = data_root(tables)
    docs = sorted((r.doc_id, r.text) for r in read_documents(spark, root).collect())
    start, expected = 0, []
    for (doc_id, _), ids in zip(docs, plain_ids(text for _, text in docs)):
        expected.append((doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    assert sorted(map(tuple, jobs.run_token_files(spark, root).collect())) == expected


def written(spark, rows, **options):
    folder = new_run_folder(spark, "token-files-test")
    frame = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, file string")
    token_files.write_token_files(frame, tokenizer_definition("word_bpe_49k.json"), folder, 1, **options)
    return folder


def test_odd_texts_and_rows(spark, monkeypatch):
    monkeypatch.setattr(token_files, "FILE_BYTES", 50)  # many files
    rows = [*enumerate(ODD_TEXTS), (3, "again"), (3, "again"), (None, "no id"), (99, None), (98, "")]
    folder = written(spark, rows)
    read = token_files.read_tokens(token_files.token_index(spark, folder), folder).orderBy("start").collect()
    assert [r.doc_id for r in read] == sorted((i for i, _ in rows), key=lambda i: -1 if i is None else i)
    assert sorted(bytes(r.ids) for r in read) == sorted(np.array(i, "<u4").tobytes() for i in plain_ids(t for _, t in rows))
    ends = np.cumsum([len(r.ids) // 4 for r in read])
    assert [r.start for r in read] == [0, *ends[:-1]]


def test_only_requested_documents_are_read(spark):
    folder = written(spark, enumerate(ODD_TEXTS))
    index = token_files.token_index(spark, folder)
    system, root = FileSystem.from_uri(folder)
    damaged = index.where("doc_id = 4").first()
    with system.open_input_file(f"{root}/{damaged.file}") as file:
        data = bytearray(file.read())
    # Any zstandard reader unpacks the whole file.
    plain = b"".join(np.array(ids, "<u4").tobytes() for ids in plain_ids(ODD_TEXTS))
    if index.select("file").distinct().count() == 1:
        assert zstandard.ZstdDecompressor().stream_reader(bytes(data), read_across_frames=True).read() == plain
    data[damaged.place + damaged["size"] - 1] ^= 1  # one bit of the last byte, damaged for the test
    with system.open_output_stream(f"{root}/{damaged.file}", compression=None) as file:
        file.write(bytes(data))
    wanted = token_files.read_tokens(index.where("doc_id in (2, 3, 7)"), folder).collect()
    assert {r.doc_id: np.frombuffer(r.ids, "<u4").tolist() for r in wanted} == {
        i: plain_ids(ODD_TEXTS)[i] for i in (2, 3, 7)}
    with pytest.raises(Exception, match="damaged|decompress"):
        token_files.read_tokens(index, folder).collect()


def test_empty_table(spark):
    folder = written(spark, [])
    assert token_files.read_tokens(token_files.token_index(spark, folder), folder).count() == 0
