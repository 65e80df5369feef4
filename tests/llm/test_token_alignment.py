"""Token alignment against a plain version that encodes whole texts and compares all token pairs."""

from __future__ import annotations

import hashlib
import os
from collections import Counter

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from closingbell.llm import jobs, token_alignment
from closingbell.llm.byte_bpe import byte_of_letter
from closingbell.llm.shared import read_documents, tokenizer_definition, tokenizer_model
from tests.conftest import data_root

# Made-up texts for the test, some with unusual characters.
ODD_TEXTS = ["Hello  world,  foo\n\n bar<|endoftext|> baz", " lead and trail ", "naïve café 東京タワー 🙂🙂 x", "▁ mark",
             "</s> <unk> <0x41> <s>", "a" * 500 + " " + "é" * 300, "\x00 tab\tq", "12345 6789", "\n", " ", "é   x"]


def spans(tokens):
    out, at = [], 0
    for token in tokens:
        out.append((at, at + len(token)))
        at += len(token)
    return out


def plain_alignment(rows):
    """The expected rows for [(doc_id, text)]."""
    a = Tokenizer.from_str(tokenizer_definition())
    a.encode_special_tokens = True
    b = SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    letters, found = byte_of_letter(), []
    for doc_id, text in rows:
        ids_a, ids_b = a.encode(" " + (text or ""), add_special_tokens=False).ids, b.encode(text or "")
        tokens_a = [bytes(letters[c] for c in a.id_to_token(i)) for i in ids_a]
        tokens_b = [bytes([int(p[3:5], 16)]) if b.is_byte(i) else p.replace("▁", " ").encode()
                    for i, p in ((i, b.id_to_piece(i)) for i in ids_b)]
        if not text or not b"".join(tokens_a) == b"".join(tokens_b) == (" " + text).encode():
            found.append((doc_id, [], [], [], ""))
            continue
        spans_a, spans_b = spans(tokens_a), spans(tokens_b)
        pairs = [(i, j) for i, x in zip(ids_a, spans_a) for j, y in zip(ids_b, spans_b) if x[0] < y[1] and y[0] < x[1]]
        groups, low = [], 0
        for end in sorted({e for _, e in spans_a} & {e for _, e in spans_b}):
            groups.append("|".join(",".join(str(i) for i, (s, e) in zip(ids, s_) if low <= s and e <= end)
                                   for ids, s_ in ((ids_a, spans_a), (ids_b, spans_b))))
            low = end
        found.append((doc_id, ids_a, ids_b, pairs, ";".join(groups)))
    counts = Counter(p for f in found for p in f[3])
    best = Counter()
    for (_, j), n in counts.items():
        best[j] = max(best[j], n)
    return sorted((doc_id, len(x), len(y), groups.count(";") + bool(groups), len(pairs),
                   sum(counts[p] == best[p[1]] for p in pairs), sum(counts[p] for p in pairs),
                   hashlib.sha256(groups.encode()).hexdigest() if groups else "") for doc_id, x, y, pairs, groups in found)


def test_long_texts_are_cut_without_a_trace():
    both = token_alignment.aligner(tokenizer_definition(), tokenizer_model())
    text = " " + " ".join(t for t in ODD_TEXTS if "▁" not in t) * 3
    whole = both.align(text)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(token_alignment, "PIECE_CHARS", 7)
        cut = both.align(text)
    assert (cut.n_a, cut.n_b, cut.n_groups, cut.groups) == (whole.n_a, whole.n_b, whole.n_groups, whole.groups)
    assert cut.links.tolist() == whole.links.tolist() and whole.n_a > 1000


def test_whole_table_and_odd_texts(spark, tmp_path):
    rows = [(r.doc_id, r.text) for r in read_documents(spark, data_root("sf0.001")).where("n_chars < 3000").collect()]
    rows += [(10_000 + i, text) for i, text in enumerate(ODD_TEXTS)]
    rows += [(10_000, ODD_TEXTS[0]), (20_000, None), (20_001, "")]
    frame = spark.createDataFrame([(*r, 7, "x") for r in rows], "doc_id long, text string, row int, pairs string")
    frame.write.parquet(str(tmp_path / "documents.parquet"))
    assert sorted(map(tuple, jobs.run_token_alignment(spark, str(tmp_path)).collect())) == plain_alignment(rows)


@pytest.mark.parametrize("rows", [[], [(1, None), (None, "")]])
def test_no_tokens(spark, tmp_path, rows):
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    found = jobs.run_token_alignment(spark, str(tmp_path)).collect()
    assert {f.doc_id for f in found} == {doc_id for doc_id, _ in rows} and len(found) == len(rows)
    assert all(tuple(f)[1:] == (0, 0, 0, 0, 0, 0, "") for f in found)


@pytest.mark.parametrize("most", [0, 40])
def test_rare_pairs_count_like_frequent_ones(spark, tmp_path, monkeypatch, most):
    monkeypatch.setattr(token_alignment, "FREQUENT_PAIRS", most)
    rows = [(i, text) for i, text in enumerate([*ODD_TEXTS, *ODD_TEXTS[:3], "Hello  world"])]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    assert sorted(map(tuple, jobs.run_token_alignment(spark, str(tmp_path)).collect())) == plain_alignment(rows)
