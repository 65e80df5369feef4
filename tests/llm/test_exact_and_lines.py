"""Exact duplicates, repeated lines and source mixing against plain Python versions."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from hashlib import sha256

import pytest

from closingbell.llm import jobs
from closingbell.llm.exact_dedup import build_index, exact_duplicates
from closingbell.llm.line_dedup import drop_repeated_lines
from closingbell.llm.shared import read_documents
from closingbell.llm.source_mixing import mix_sources, source_targets
from tests.conftest import data_root


def ascii_lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


@pytest.fixture(scope="module")
def documents(spark):
    return read_documents(spark, data_root("sf0.01"))


def expected_groups(texts):
    groups = defaultdict(list)
    for doc_id, text in texts:
        groups[ascii_lower(text)].append(doc_id)
    return {(d, max(ids), len(ids), d == max(ids), sha256(text.encode()).hexdigest())
            for text, ids in groups.items() for d in ids}


def test_exact_duplicates_equal_plain_grouping(spark, documents):
    # Made up for the test: nulls, empty texts and texts that differ beyond A-Z.
    odd = [(1, None), (2, ""), (3, "Ä b"), (4, "ä b"), (5, "Same"), (6, "sAME"), (7, "same "), (8, "x" * 300000)]
    df = spark.createDataFrame([(i, t, 1, 2) for i, t in odd], "doc_id long, text string, hash int, slot int")
    assert {tuple(r) for r in exact_duplicates(df).collect()} == expected_groups(odd)
    assert exact_duplicates(df.where("false")).count() == 0
    texts = [(r.doc_id, r.text) for r in documents.collect()]
    got = jobs.run_exact_duplicates(spark, data_root("sf0.01")).collect()
    assert len(got) == len(texts) and {tuple(r) for r in got} == expected_groups(texts)


def test_overfull_buckets_split(documents):
    index = build_index(documents, bucket_entries=40)
    sizes = Counter((r.depth, r.range_start) for r in index.collect())
    assert len(sizes) > 20 and max(sizes.values()) <= 40
    assert len({depth for depth, _ in sizes}) > 1


def without_repeats(texts, min_chars=40, min_docs=5):
    def key(line):
        return ascii_lower(line.strip(" \t\n\v\f\r"))
    holders = defaultdict(set)
    for doc_id, text in texts:
        for line in (text or "").split("\n"):
            holders[key(line)].add(doc_id)
    rows = set()
    for doc_id, text in texts:
        lines = (text or "").split("\n")
        stay = [x for x in lines if len(key(x)) < min_chars or len(holders[key(x)]) < min_docs
                or doc_id == max(holders[key(x)])]
        rows.add((doc_id, "\n".join(stay), len(lines), len(lines) - len(stay)))
    return rows


def test_repeated_lines(spark, documents):
    line = "This line is exactly as long as forty ch"
    assert len(line) == 40
    # Made up for the test: the line in other case and spacing, twice in a text, and in too few texts.
    odd = [(i, t) for i, t in enumerate([
        None, "", f"a\n{line}\nb", f"\t{line.upper()} \n{line}", line, f"{line}\r\nz", f"{line}\n{line}",
        line[:-1], *["é" * 39] * 6, *["é" * 40] * 6, *["only in four documents, so that it must stay"] * 4])]
    df = spark.createDataFrame([(i, t, "x") for i, t in odd], "doc_id long, text string, lines string")
    got = drop_repeated_lines(df).collect()
    assert len(got) == len(odd) and {tuple(r) for r in got} == without_repeats(odd)
    assert drop_repeated_lines(df.where("false")).count() == 0
    texts = [(r.doc_id, r.text) for r in documents.collect()]
    want = {(d, n, m, sha256(t.encode()).hexdigest()) for d, t, n, m in without_repeats(texts)}
    assert {tuple(r) for r in jobs.run_repeated_lines(spark, data_root("sf0.01")).collect()} == want
    assert any(m for _, _, m, _ in want)


def shared_budget(sizes, weights=(5, 2, 1)):
    """Shares the budget, caps what is above twice a size and shares the excess again."""
    names = sorted(sizes, key=lambda s: (s is None, s))
    weight = {s: weights[i % 3] for i, s in enumerate(names)}
    left, target, open_ = 1.5 * sum(sizes.values()), {}, set(names)
    while open_:
        level = left / sum(weight[s] for s in open_)
        full = {s for s in open_ if level * weight[s] > 2 * sizes[s]}
        for s in full or open_:
            target[s] = 2.0 * sizes[s] if full else level * weight[s]
            left -= target[s]
        open_ -= full or open_
    return target


@pytest.mark.parametrize("sizes", [
    {"a": 100, "b": 5, "c": 1000, "d": 0, None: 70}, {"a": 10}, {"é": 3, "z": 3, "Z": 900, "": 4}, {None: 0}])
def test_targets(spark, sizes):
    df = spark.createDataFrame(list(sizes.items()), "source string, source_size long")
    got = {r.source: r.target for r in source_targets(df).collect()}
    assert got == pytest.approx(shared_budget(sizes))


def test_mix_takes_near_its_targets(spark):
    rows = {r.doc_id: r for r in jobs.run_source_mix(spark, data_root("sf0.01")).collect()}
    docs = read_documents(spark, data_root("sf0.01")).collect()
    assert len(rows) == len(docs)
    sizes, taken, largest = Counter(), Counter(), Counter()
    for d in docs:
        size = len(re.findall(r"[^\x20\x09-\x0D]+", d.text or ""))
        assert rows[d.doc_id].size == size and rows[d.doc_id].taken in (0, size, 2 * size)
        sizes[d.source] += size
        taken[d.source] += rows[d.doc_id].taken
        largest[d.source] = max(largest[d.source], size)
    targets = shared_budget(sizes)
    for d in docs:
        assert rows[d.doc_id].source_size == sizes[d.source]
        assert rows[d.doc_id].target == pytest.approx(targets[d.source])
        assert abs(taken[d.source] - targets[d.source]) <= largest[d.source]
    again = jobs.run_source_mix(spark, data_root("sf0.01")).collect()
    assert {r.doc_id: r for r in again} == rows


def test_mix_of_odd_rows(spark):
    schema = "doc_id long, text string, source string, draw int, threshold int"
    df = spark.createDataFrame([(1, None, None, 1, 2), (2, "", "a", 1, 2), (3, "a b", None, 1, 2), (3, "a b", None, 1, 2)], schema)
    assert mix_sources(df).count() == 4
    assert mix_sources(df.where("false")).count() == 0
