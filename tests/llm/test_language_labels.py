"""Language labels: held-out accuracy, switches inside a text, and exact probabilities."""

from __future__ import annotations

from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from closingbell.llm import jobs, language_labels
from closingbell.llm.language_labels import forward_backward, identify_languages, learn_languages
from closingbell.llm.shared import read_documents
from tests.conftest import data_root


@pytest.fixture(scope="module")
def documents(spark):
    return read_documents(spark, data_root("sf0.01"))


def test_probabilities_equal_the_sum_over_all_labellings():
    rng = np.random.default_rng(0)
    scores, moves, chain = rng.normal(size=(9, 3)), rng.normal(size=(3, 3)), np.array([0, 4, 5])
    expected, pairs = np.zeros((9, 3)), np.zeros((3, 3))
    for a, b in zip(chain, [*chain[1:], 9]):
        mass, of_word, of_pair = 0, np.zeros((9, 3)), np.zeros((3, 3))
        for labels in product(range(3), repeat=b - a):
            p = np.exp(sum(scores[a + i, x] for i, x in enumerate(labels))
                       + sum(moves[x, y] for x, y in zip(labels, labels[1:])))
            mass += p
            for i, x in enumerate(labels):
                of_word[a + i, x] += p
            for x, y in zip(labels, labels[1:]):
                of_pair[x, y] += p
        expected += of_word / mass
        pairs += of_pair / mass
    got, got_pairs = forward_backward(scores, moves, chain, pairs=True)
    assert np.allclose(got, expected) and np.allclose(got_pairs, pairs)


def test_held_out_accuracy(spark, documents):
    lang = {r.doc_id: r.lang for r in documents.collect()}
    rows = jobs.run_language_labels(spark, data_root("sf0.01")).collect()
    assert len(rows) == len(lang)
    judged = [r for r in rows if r.held_out and lang[r.doc_id] is not None and r.lang_pred != "und"]
    right = sum(r.lang_pred == lang[r.doc_id] for r in judged)
    assert len(judged) > 150 and right / len(judged) > 0.97
    assert all(0 <= r.score <= 1 for r in rows)


def test_switches_and_odd_texts(spark, documents):
    model = learn_languages(documents)
    by_lang = {lang: next(r.text for r in documents.where(f"lang = '{lang}' and length(text) > 3000").collect()
                          if "###" not in r.text).replace("\n", " ") for lang in ("en", "de")}
    half = [" ".join(by_lang[lang].split()[:150]) for lang in ("en", "de")]
    texts = [None, "", "123 %% 4", " ".join(half), half[1], "x", "word " * 100_000]
    df = spark.createDataFrame([(i, t, "?", 1) for i, t in enumerate(texts)],
                               "doc_id long, text string, lang string, score int")
    got = {r.doc_id: r for r in identify_languages(df, model).collect()}
    assert len(got) == len(texts)
    assert all(tuple(got[i])[1:] == ("und", 0.0, []) for i in range(3))
    longest = sorted(got[3].runs, key=lambda run: -run.n_words)[:2]
    assert {run.lang for run in longest} == {"en", "de"} and sum(run.n_words for run in longest) > 250
    assert got[4].lang_pred == "de" and sum(run.n_words for run in got[6].runs) == 100_000
    none = df.where("false")
    assert identify_languages(none, model).count() == 0
    assert {r.lang_pred for r in identify_languages(df, learn_languages(none)).collect()} == {"und"}


def test_rare_languages_are_learned_beside_many_copies(spark):
    # Made up for the test: one text copied very often, many different ones, and a single text in another language.
    rows = [("the same words again", "en")] * 3000 + [(f"some words of text {i}", "en") for i in range(3000)]
    df = spark.createDataFrame([*rows, ("quelques mots de plus", "fr")], "text string, lang string")
    assert learn_languages(df).langs == ["en", "fr"]


def test_texts_are_handled_by_their_bytes(monkeypatch):
    held = []
    monkeypatch.setattr(language_labels, "word_features",
                        lambda texts, found=language_labels.word_features: held.append(sum(map(len, texts))) or found(texts))
    texts = ["some words " * 20_000] * 12  # made up for the test
    model = language_labels.fit(["one two three", "eins zwei drei"], ["en", "de"])
    held.clear()
    batch = pa.RecordBatch.from_arrays([pa.array(range(12)), pa.array(texts)], ["doc_id", "text"])
    assert sum(part.num_rows for part in language_labels._labelled(model, iter([batch]))) == 12
    assert sum(held) == sum(map(len, texts)) and max(held) <= 1 << 20
