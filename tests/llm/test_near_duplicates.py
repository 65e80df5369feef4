"""Near-duplicates against all pairs, and components against a plain search."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from itertools import combinations

import pyarrow as pa
import pytest

from closingbell.llm import jobs
from closingbell.llm.components import connected_components
from closingbell.llm.near_dedup import dart_signatures, near_duplicates, weight_cells
from closingbell.llm.shared import read_documents
from tests.conftest import data_root


def plain_components(pairs):
    """Smallest reachable node of every node, by merging sets."""
    root = {}

    def find(x):
        while root.setdefault(x, x) != x:
            x = root[x]
        return x

    for a, b in pairs:
        low, high = sorted((find(a), find(b)))
        root[high] = low
    return {x: find(x) for x in list(root)}


def test_components(spark):
    random.seed(5)
    pairs = [(random.randrange(400), random.randrange(400)) for _ in range(230)]
    pairs += [(i, i + 1) for i in range(1000, 1200)] + [(5000, i) for i in range(5001, 5300)] + [(7, 7)] * 3
    got = connected_components(spark.createDataFrame(pairs, "a long, b long")).collect()
    expected = {n: c for n, c in plain_components(pairs).items() if n != c}
    assert {r.node: r.component for r in got} == expected and len(got) == len(expected)
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def shingles(text):
    words = (text or "").lower().split()
    return Counter(tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))) if words else Counter()


def similarity(a, b):
    return sum((a & b).values()) / max(1, sum((a | b).values()))


def test_signatures_estimate_the_weighted_similarity():
    random.seed(3)
    words = [f"w{random.randrange(60)}" for _ in range(2000)]
    texts = [" ".join(words), " ".join(words[:1700] + words[:100]), "one", None]
    cells, rows = weight_cells(pa.array(texts))
    signatures = dart_signatures(cells, rows, len(texts))
    agree = (signatures[0] == signatures[1]).mean()
    assert abs(agree - similarity(shingles(texts[0]), shingles(texts[1]))) < 0.17
    assert len(set(signatures[2])) == signatures.shape[1]


def classes_by_all_pairs(texts):
    held = defaultdict(list)
    found = {d: shingles(t) for d, t in texts.items()}
    for d, s in found.items():
        for x in s:
            held[x].append(d)
    pairs = {p for ids in held.values() for p in combinations(sorted(ids), 2)}
    links = [p for p in pairs if similarity(found[p[0]], found[p[1]]) >= 0.8]
    return {d: d for d in texts} | plain_components(links)


def test_odd_texts(spark):
    base = [f"word{i}" for i in range(60)]
    changed = [*base[:30], "other", *base[31:]]
    # Made up for the test: copies, a near copy, an unrelated text and texts without words.
    texts = dict(enumerate([" ".join(base), " ".join(base).upper(), " ".join(changed), None, "", " \n", "a b",
                            "a  b", "c", "x " * 50000, " ".join(reversed(base)), *[" ".join(changed)] * 30]))
    df = spark.createDataFrame([(d, t, 0) for d, t in texts.items()], "doc_id long, text string, band int")
    got = near_duplicates(df).collect()
    assert len(got) == len(texts) and {r.doc_id: r.class_id for r in got} == classes_by_all_pairs(texts)
    assert all(r.kept == (r.doc_id == r.class_id) for r in got)
    assert near_duplicates(df.where("false")).count() == 0


def test_links_through_documents_that_are_linked_already(spark):
    # Made up for the test: copies of one text with four words changed, which are alike only through that text.
    words = [f"word{i}" for i in range(200)]
    texts = {30: " ".join(words), 99: " ".join(reversed(words))}
    for i in [*range(30), *range(31, 41)]:
        texts[i] = " ".join(f"new{i}" if k % 50 == i + 4 else word for k, word in enumerate(words))
    expected = classes_by_all_pairs(texts)
    assert similarity(shingles(texts[0]), shingles(texts[40])) < 0.8 and set(expected.values()) == {0, 99}
    got = near_duplicates(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()
    assert {r.doc_id: r.class_id for r in got} == expected


def test_documents_against_all_pairs(spark):
    texts = {r.doc_id: r.text for r in read_documents(spark, data_root("sf0.01")).collect()}
    got = {r.doc_id: r.class_id for r in jobs.run_near_duplicates(spark, data_root("sf0.01")).collect()}
    expected = classes_by_all_pairs(texts)
    assert len(set(expected.values())) < len(texts)
    assert got == pytest.approx(expected)
