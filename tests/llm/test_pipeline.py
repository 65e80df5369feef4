"""The stages of the corpus pipeline, one after the other."""

from __future__ import annotations

import corpus_pipeline
from closingbell.llm.byte_bpe import byte_bpe
from closingbell.llm.shared import tokenizer_definition


def test_stages(spark):
    words = " ".join(f"word{i}" for i in range(80))
    # Made up for the test: a text without letters, copies, a near copy and other documents.
    rows = [(1, "12 %%", "en", "a"), (2, None, None, None), (3, words, "en", "a"), (4, words.upper(), "en", "b"),
            (5, words + " end", "en", "b")]
    rows += [(i, f"text {i * i} of number {i} " + "and so on " * (i % 5), "en", "ab"[i % 2]) for i in range(6, 60)]
    docs = spark.createDataFrame([(*r, 7) for r in rows],
                                 "doc_id long, text string, lang string, source string, copies int")
    columns, kept = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES:
        docs = corpus_pipeline.stored(stage(spark, docs, ""), "stage")
        kept[name] = [r.doc_id for r in docs.collect()]
        assert docs.columns == columns or name == "encoding"
    assert sorted(kept["language"]) == list(range(3, 60))
    assert sorted(kept["exact duplicates"]) == list(range(4, 60))
    assert 4 in kept["near-duplicates"] and 5 not in kept["near-duplicates"]
    assert set(kept["source mix"]) <= set(kept["near-duplicates"]) and len(kept["source mix"]) > len(set(kept["source mix"]))
    assert sorted(kept["encoding"]) == sorted(kept["source mix"])
    texts, bpe = {r[0]: r[1] for r in rows}, byte_bpe(tokenizer_definition())
    assert all(bpe.encode(texts[r.doc_id]).tolist() == r.token_ids for r in docs.collect())


def test_documents_without_labels_stay(spark):
    # Made up for the test: no document has a language, and two have no letters.
    docs = spark.createDataFrame([(1, "some words", None), (2, "12 %%", None), (3, None, None), (4, "others", None)],
                                 "doc_id long, text string, lang string")
    assert sorted(r.doc_id for r in corpus_pipeline.known_language(spark, docs, "").collect()) == [1, 4]
