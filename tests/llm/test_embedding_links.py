"""Embedding links against the cosine of all pairs."""

from __future__ import annotations

import numpy as np

from closingbell.llm import jobs
from closingbell.llm.embedding_dedup import embedding_links
from closingbell.sources.tables import read_table
from tests.conftest import data_root
from tests.llm.test_near_duplicates import plain_components


def by_all_pairs(rows):
    usable = [(i, np.array(v, float)) for i, v in rows
              if v and None not in v and np.isfinite(v).all() and np.any(v)]
    ids = [i for i, _ in usable]
    unit = np.array([v / np.linalg.norm(v) for _, v in usable])
    close = unit @ unit.T >= 0.9
    np.fill_diagonal(close, False)
    links = dict(zip(ids, close.sum(axis=1)))
    root = plain_components((ids[a], ids[b]) for a, b in zip(*np.nonzero(close)))
    return {(i, links.get(i, 0), root.get(i, i), root.get(i, i) == i) for i, _ in rows}


def test_all_embeddings(spark):
    rows = [tuple(r) for r in read_table(spark, data_root("sf0.01"), "embeddings").select("vec_id", "embedding").collect()]
    got = jobs.run_embedding_links(spark, data_root("sf0.01")).collect()
    assert len(got) == len(rows) and {tuple(r) for r in got} == by_all_pairs(rows)


def test_clusters(spark):
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(40, 16))
    near = centres[rng.integers(0, 40, 1500)] + rng.normal(size=(1500, 16)) * rng.uniform(0.1, 0.5, (1500, 1))
    rows = [(i, v.tolist()) for i, v in enumerate([*near, *centres, *centres])]
    got = embedding_links(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    assert len(got) == len(rows) and {tuple(r) for r in got} == by_all_pairs(rows)
    assert sum(r.n_links for r in got) > 1000


def test_links_count_at_both_ends(spark):
    rng = np.random.default_rng(6)
    one = rng.normal(size=(3000, 32))
    other = one + 0.45 * rng.normal(size=one.shape)
    rows = [(i, v.tolist()) for i, v in enumerate(np.stack([one, other], axis=1).reshape(6000, 32))]
    got = {r.vec_id: r for r in embedding_links(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    pairs = [(got[i], got[i + 1]) for i in range(0, 6000, 2)]
    assert all(a.n_links == b.n_links and (a.component_id == b.component_id) == (a.n_links > 0) for a, b in pairs)
    assert sum(a.n_links for a, _ in pairs) > 300


def test_odd_vectors(spark):
    # Made up for the test: copies, scaled copies, and vectors that have no direction.
    rows = [(1, None), (2, []), (3, [0.0, 0.0]), (4, [1.0, None]), (5, [float("nan"), 1.0]), (6, [float("inf"), 1.0]),
            (12, [1.0, 0.0]), (11, [1.0, 0.0]), (10, [1e-30, 0.0]), (13, [1.0, 0.45]), (14, [0.7, 0.7]), (15, [-1.0, 0.0])]
    df = spark.createDataFrame([(i, v, 0) for i, v in rows], "vec_id long, embedding array<double>, list int")
    got = embedding_links(df).collect()
    assert len(got) == len(rows) and {tuple(r) for r in got} == by_all_pairs(rows)
    assert embedding_links(df.where("false")).count() == 0
    assert embedding_links(df.where("vec_id < 7")).where("kept and n_links = 0").count() == 6


def test_lengths_and_repeated_ids(spark):
    # Made up for the test: two short vectors among longer ones, repeated rows, an id with two vectors, rows without id.
    rows = [(1, [1.0, 0.0]), (2, [1.0, 0.1]), (3, [1.0, 0.0, 0.0]), (4, [1.0, 0.1, 0.0]), (5, [0.0, 0.0, 1.0]),
            (4, [1.0, 0.1, 0.0]), (4, [1.0, 0.1, 0.0]), (6, [0.0, 1.0, 0.0]), (6, [0.0, 0.1, 1.0]), (None, [1.0, 0.0]), (7, [2.0])]
    got = embedding_links(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    assert sorted((tuple(r) for r in got), key=str) == sorted([
        (1, 1, 1, True), (2, 1, 1, False), (3, 1, 3, True), *[(4, 1, 3, False)] * 3, (5, 1, 5, True),
        *[(6, 1, 5, False)] * 2, (None, 0, None, True), (7, 0, 7, True)], key=str)
