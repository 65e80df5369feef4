"""All links between embeddings of high cosine.

Unit vectors lie in lists around k-means centres, and the lists lie side by side
in blocks. A vector is compared with a block only if one of its lists can hold a
close vector: none lies farther out than the list's radius plus the largest
distance of a link, nor farther across the plane halfway between two centres.
Two blocks meet in one task, which decides each pair by its cosine. So no link
is missed, and a vector is sent once per block, not once per list.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closingbell.llm.components import connected_components
from closingbell.llm.shared import stored
from closingbell.llm.text_arrays import mixed

SAMPLE = 16_384           # vectors that the centres are fitted on, at most
MOST_LISTS = 1_024
LEAST_BLOCKS = 8          # so that small tables keep several tasks busy
BLOCK_VALUES = 1 << 22    # components of all vectors of a block, about
COMPARED = 1 << 22        # pairs compared in one go
SLACK = 1e-6              # for rounding of distances; links are decided by cosine


def _k_means(points: np.ndarray, k: int, rounds: int = 8) -> np.ndarray:
    centres = points[np.linspace(0, len(points) - 1, min(k, len(points))).astype(int)].copy()
    for _ in range(rounds):
        nearest = _squared_distances(points, centres).argmin(axis=1)
        counts = np.bincount(nearest, minlength=len(centres))
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, points)
        centres[counts > 0] = sums[counts > 0] / counts[counts > 0, None]
    return centres


def _squared_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.maximum((a * a).sum(1)[:, None] + (b * b).sum(1) - 2 * a @ b.T, 0)


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    values = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return np.asarray(values.flatten()).reshape(len(column), -1) if len(column) else np.empty((0, 1))


def _unit_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Usable vectors in double precision at length 1; all others link with nothing."""
    for batch in batches:
        ids, units = [], []
        for vec_id, values in zip(*(column.to_pylist() for column in batch.columns)):
            vector = np.array(values or (), float)  # a null component becomes NaN
            if len(vector) and np.isfinite(vector).all() and vector.any():
                vector = vector / np.abs(vector).max()  # keeps tiny and huge vectors exact
                ids.append(vec_id)
                units.append(vector / np.sqrt(vector @ vector))
        yield pa.RecordBatch.from_arrays(
            [pa.array(ids, pa.int64()), pa.array(units, pa.list_(pa.float64()))], ["vec_id", "vector"])


def _join(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Gives all that the pairs (a, b) connect the same, smallest root."""
    while len(a):
        low, high = np.minimum(root[a], root[b]), np.maximum(root[a], root[b])
        apart = low < high
        a, b = a[apart], b[apart]
        np.minimum.at(root, high[apart], low[apart])
        while (root[root] != root).any():
            root[:] = root[root]


def _links_of_length(vectors: DataFrame, length: int, count: int, min_cosine: float) -> DataFrame:
    """``first_id``, ``n`` (links) and ``other`` (a vector reached) among ``count`` different vectors of one length."""
    sample = vectors.orderBy(F.xxhash64("first_id")).limit(SAMPLE).select("vector").toArrow()
    centres = _k_means(_matrix(sample.column("vector")), int(np.clip(np.sqrt(count), 1, MOST_LISTS)))
    if len(centres) > 1:  # neighbouring lists get neighbouring numbers, along the widest direction
        centres = centres[np.argsort(centres @ np.linalg.svd(centres - centres.mean(axis=0), full_matrices=False)[2][0])]
    shared = vectors.sparkSession.sparkContext.broadcast(centres)
    reach = np.sqrt(max(0.0, 2 - 2 * min_cosine)) + SLACK

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                away = _squared_distances(_matrix(batch.column("vector")), shared.value)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(away.argmin(axis=1), pa.int32()), pa.array(np.sqrt(away.min(axis=1))), *batch.columns],
                    ["list", "away", *batch.schema.names])

    indexed = stored(vectors.select("first_id", "n", "vector").mapInArrow(
        index, "list int, away double, first_id long, n long, vector array<double>"), "vector-index")
    # One row per list: at most MOST_LISTS.
    radius, counts = np.full(len(centres), -np.inf), np.zeros(len(centres), np.int64)
    for r in indexed.groupBy("list").agg(F.max("away").alias("radius"), F.count("*").alias("n")).collect():
        radius[r.list], counts[r.list] = r.radius, r.n
    # The lists stand in a row that is cut into blocks; a long list spans several.
    block_size = max(1, min(-(-count // LEAST_BLOCKS), BLOCK_VALUES // length))
    starts = np.cumsum(counts) - counts
    blocks = np.arange((count - 1) // block_size + 1)
    holds = ((starts // block_size)[:, None] <= blocks) & (blocks <= ((starts + counts - 1) // block_size)[:, None])
    holds = (holds & (counts > 0)[:, None]).astype(np.float32)

    def meetings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each vector once for every block that can hold a link, under the numbers of both blocks."""
        between = np.sqrt(_squared_distances(shared.value, shared.value))
        for batch in (b.slice(i, 512) for b in batches for i in range(0, b.num_rows, 512)):
            lists, ids = batch.column("list").to_numpy(), batch.column("first_id").to_numpy()
            own = (starts[lists] + (mixed(ids.astype(np.uint64)) % counts[lists].astype(np.uint64)).astype(np.int64)) // block_size
            away = _squared_distances(_matrix(batch.column("vector")), shared.value)
            across = away - away[np.arange(len(lists)), lists][:, None]
            near = (np.sqrt(away) <= radius + reach) & (across <= 2 * reach * between[lists] + SLACK)
            rows, met = np.nonzero(near.astype(np.float32) @ holds)
            taken, own = batch.select(["first_id", "n", "vector"]).take(pa.array(rows)), own[rows]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.minimum(own, met), pa.int32()), pa.array(np.maximum(own, met), pa.int32()),
                 pa.array(own, pa.int32()), *taken.columns], ["low", "high", "own", "first_id", "n", "vector"])

    def compare(key: tuple, met: pa.Table) -> pa.Table:
        """Every linked vector with its number of links here and one vector that they lead to."""
        own, ids, copies = (met.column(name).to_numpy() for name in ("own", "first_id", "n"))
        low, high = (np.flatnonzero(own == block.as_py()) for block in key)
        units = _matrix(met.column("vector"))
        others, n_links, root = units[high].T, np.zeros(len(ids)), np.arange(len(ids))
        step = max(1, COMPARED // max(1, len(high)))
        for part in (low[i:i + step] for i in range(0, len(low), step)):
            a, b = np.nonzero(units[part] @ others >= min_cosine)
            a, b = part[a], high[b]
            if key[0] == key[1]:
                a, b = a[a < b], b[a < b]
            # A pair is met once and counts at both ends.
            n_links += np.bincount(a, copies[b], len(ids)) + np.bincount(b, copies[a], len(ids))
            _join(root, a, b)
        linked = n_links > 0
        return pa.table({"first_id": ids[linked], "n": n_links[linked].astype(np.int64), "other": ids[root[linked]]})

    return stored(
        indexed.select("list", "first_id", "n", "vector").mapInArrow(
            meetings, "low int, high int, own int, first_id long, n long, vector array<double>")
        .groupBy("low", "high").applyInArrow(compare, "first_id long, n long, other long"), "vector-links")


def embedding_links(vectors: DataFrame, min_cosine: float = 0.9, id_col: str = "vec_id",
                    vector_col: str = "embedding") -> DataFrame:
    """One row per row of ``vectors``: ``vec_id``, ``n_links``, ``component_id``, ``kept``.

    ``n_links`` counts the other vectors of at least ``min_cosine``, and
    ``component_id`` is the smallest id that links reach. Vectors that are null,
    empty, zero or hold null or non-finite components link with nothing, and vectors
    link only with those of their own length. Equal vectors are searched once. Rows
    that share an id are one vector, the smallest where they differ, and rows without
    an id link with nothing. Other columns are ignored, whatever their names.
    """
    units = stored(vectors.select(F.col(id_col).cast("long"), vector_col).dropna().mapInArrow(
        _unit_rows, "vec_id long, vector array<double>").groupBy("vec_id").agg(F.min("vector").alias("vector")),
        "unit-vectors")
    distinct = stored(units.groupBy("vector").agg(F.min("vec_id").alias("first_id"), F.count("*").alias("n")),
                      "distinct-vectors")
    result = vectors.select(F.col(id_col).cast("long").alias("vec_id"))
    # One row per length of vectors; a vector alone in its length needs no search.
    lengths = distinct.groupBy(F.size("vector").alias("length")).agg(F.count("*").alias("n")).where("n > 1").collect()
    links = distinct.sparkSession.createDataFrame([], "first_id long, n long, other long")
    for length, count in lengths:
        links = links.unionByName(
            _links_of_length(distinct.where(F.size("vector") == length), length, count, min_cosine))
    linked = links.groupBy("first_id").agg(F.sum("n").alias("n_others"))
    classes = connected_components(links.select("first_id", "other"))
    groups = stored(
        distinct.join(linked, "first_id", "left")
        .join(classes, F.col("first_id") == F.col("node"), "left")
        .select(F.col("vector"), (F.col("n") - 1 + F.coalesce("n_others", F.lit(0))).alias("n_links"),
                F.coalesce("component", "first_id").alias("component_id")), "vector-groups")
    found = units.join(groups, "vector").select(F.col("vec_id").alias("id"), "n_links", "component_id")
    return (result.join(found, F.col("vec_id") == F.col("id"), "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("component_id").eqNullSafe(F.col("vec_id"))))
