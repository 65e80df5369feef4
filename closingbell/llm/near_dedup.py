"""Near-duplicate documents by weighted minwise hashing with darts.

A document is a set of five-word shingles weighted by how often they occur.
Hashed darts land in the region that each shingle's weight spans, the same
darts for the same shingle in every document; every coordinate of the signature
keeps its earliest dart. Two documents agree in a coordinate with the
probability of their weighted Jaccard similarity, and a document costs about as
many darts as the signature needs, however long it is. Documents that agree in
a whole band are candidates, confirmed by their exact similarity.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from math import log

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from closingbell.llm.components import connected_components
from closingbell.llm.shared import stored
from closingbell.llm.text_arrays import mixed, slices_by_bytes, words_of

SHINGLE_WORDS = 5
SIMILARITY = 0.8
BANDS, BAND_WIDTH = 16, 5  # a pair at 0.8 shares a band with probability 0.998
COORDINATES = BANDS * BAND_WIDTH
DARTS = COORDINATES * (log(COORDINATES) + 4)  # rarely leaves a coordinate without a dart
TEXT_BYTES = 2 << 20  # text hashed at a time, which takes some 40 times as much memory
_STEP = np.uint64(0x9E3779B97F4A7C15)
_NONE = np.uint64(2**64 - 1)


def weight_cells(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """One hash per shingle occurrence and the row it stands in, in the order of rows.

    The n-th occurrence of a shingle has the same hash in every text, so that the
    weighted similarity of two texts is the plain similarity of these sets. A
    text of fewer than five words has one shingle, all its words.
    """
    words = words_of(column)
    n = len(words.rows)
    place = np.arange(n)
    start = np.searchsorted(words.rows, words.rows)
    end = np.searchsorted(words.rows, words.rows, "right")
    shingle, hashes = np.zeros(n, np.uint64), np.append(words.hashes, np.zeros(SHINGLE_WORDS, np.uint64))
    for k in range(SHINGLE_WORDS):
        shingle = shingle * _STEP + np.where(place + k < end, hashes[k:k + n], np.uint64(0))
    whole = (place + SHINGLE_WORDS <= end) | (place == start)
    shingle, rows = mixed(shingle[whole]), words.rows[whole]
    # Number equal shingles of a row from 0.
    keys = shingle ^ mixed(rows.astype(np.uint64) + _STEP)
    order = np.argsort(keys, kind="stable")
    new = np.ones(len(keys), bool)
    new[1:] = keys[order[1:]] != keys[order[:-1]]
    at = np.arange(len(keys))
    number = np.empty(len(keys), np.uint64)
    number[order] = at - np.maximum.accumulate(np.where(new, at, 0))
    return mixed(shingle + number * _STEP), rows


def dart_signatures(cells: np.ndarray, rows: np.ndarray, n_rows: int) -> np.ndarray:
    """The earliest dart of each coordinate for each row; rows without cells keep the filler."""
    best = np.full(n_rows * COORDINATES, _NONE)
    latest = DARTS / np.maximum(np.bincount(rows, minlength=n_rows), 1)  # darts are thrown at rate 1 a cell
    while len(cells):
        state, row, time = cells, rows, np.zeros(len(cells))
        while len(state):
            state = mixed(state + _STEP)
            time = time - np.log(((state >> np.uint64(11)) + 0.5) * 2.0**-53)
            hit = time < latest[row]
            state, row, time = state[hit], row[hit], time[hit]
            landed = mixed(state)
            coordinate = (landed >> np.uint64(32)) % np.uint64(COORDINATES)
            # Positive floats order like their bits: the earliest dart is the smallest number.
            dart = (time.astype(np.float32).view(np.uint32).astype(np.uint64) << np.uint64(32)
                    | landed & np.uint64(2**32 - 1))
            np.minimum.at(best, row * COORDINATES + coordinate.astype(np.int64), dart)
        missing = (best.reshape(n_rows, -1) == _NONE).any(axis=1)[rows]
        cells, rows, latest = cells[missing], rows[missing], latest * 2
    return best.reshape(n_rows, -1)


def band_keys(signatures: np.ndarray) -> np.ndarray:
    """One hash per band, different between bands."""
    keys = np.arange(BANDS, dtype=np.uint64)[None, :] * np.ones((len(signatures), 1), np.uint64)
    for coordinate in range(BAND_WIDTH):
        keys = mixed(keys * _STEP + signatures[:, coordinate::BAND_WIDTH])
    return keys


def _signed(values: np.ndarray) -> pa.Array:
    return pa.array(values.view(np.int64))


def _signature_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for batch in slices_by_bytes(whole, 1, TEXT_BYTES):
            n = batch.num_rows
            cells, rows = weight_cells(batch.column(1))
            bands = band_keys(dart_signatures(cells, rows, n))
            content = np.zeros((2, n), np.uint64)  # two sums of hashes name the whole set of cells
            np.add.at(content[0], rows, mixed(cells))
            np.add.at(content[1], rows, mixed(cells ^ _STEP))
            offsets = pa.array(np.arange(n + 1, dtype=np.int32) * BANDS)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), _signed(content[0]), _signed(content[1]),
                 pa.array(np.bincount(rows, minlength=n)), pa.ListArray.from_arrays(offsets, _signed(bands.ravel()))],
                ["doc_id", "content", "content2", "n_cells", "bands"])


def _cell_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for batch in slices_by_bytes(whole, 1, TEXT_BYTES):
            cells, rows = weight_cells(batch.column(1))
            offsets = np.searchsorted(rows, np.arange(batch.num_rows + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.ListArray.from_arrays(pa.array(offsets), _signed(cells))],
                ["doc_id", "cells"])


def _confirmed(pairs: DataFrame, cells: DataFrame) -> DataFrame:
    """The pairs (doc_id, leader) whose exact similarity is high enough.

    Leaders are few; their shingles are stored first, so that Spark knows their size.
    """
    leaders = stored(pairs.select(F.col("leader").alias("doc_id")).distinct(), "leaders")
    of_leader = stored(cells.join(leaders, "doc_id", "left_semi").select(
        F.col("doc_id").alias("leader"), F.col("cells").alias("leader_cells")), "leader-shingles")
    common = F.size(F.array_intersect("cells", "leader_cells"))
    return (pairs.join(cells, "doc_id").join(of_leader, "leader")
            .where(common >= SIMILARITY * (F.size("cells") + F.size("leader_cells") - common))
            .select("doc_id", "leader"))


def _can_be_alike(n_shared: Column, n_cells: Column, other_shared: Column, other_cells: Column) -> Column:
    """Whether two texts are similar enough if they have in common all that either shares with any text."""
    common = F.least(n_shared, other_shared)
    return common >= SIMILARITY * (n_cells + other_cells - common)


def _together(parts: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, parts)


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``class_id``, ``kept``.

    ``class_id`` is the smallest id of the documents linked to this one, directly
    or through others, by a similarity of at least 0.8; that document is kept.
    Texts without words are near-duplicates of nothing. Ids must be unique. Other
    columns of ``docs`` are ignored, whatever their names.

    Shingles that no other candidate holds bound how alike a text can be to any
    other, so heavily edited copies, which resemble nothing enough, are never compared.
    Within a band, all documents are compared with one leader, the one with the least
    text of its own. From then on those outside the band's largest class are compared
    with the next four documents, then sixteen, until they have joined that class or
    met every document of another one.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    signatures = stored(docs.mapInArrow(
        _signature_rows, "doc_id long, content long, content2 long, n_cells long, bands array<long>"),
        "dart-signatures")
    # Texts with equal shingles are one class from the start.
    equal = stored(signatures.where("n_cells > 0").groupBy("content", "content2")
                   .agg(F.min("doc_id").alias("first_id")), "equal-texts")
    firsts = signatures.join(equal.select(F.col("first_id").alias("doc_id")), "doc_id", "left_semi")
    members = firsts.select("doc_id", "n_cells", F.explode("bands").alias("band"))
    shared_bands = stored(members.groupBy("band").agg(F.count("*").alias("n")).where("n > 1").select("band"), "shared-bands")
    members = stored(members.join(shared_bands, "band"), "band-members")
    cells = stored(docs.join(stored(members.select("doc_id").distinct(), "candidates"), "doc_id", "left_semi")
                   .mapInArrow(_cell_rows, "doc_id long, cells array<long>"), "candidate-shingles")
    own = stored(cells.select("doc_id", F.explode("cells").alias("cell"))
                 .groupBy("cell").agg(F.count("*").alias("n"), F.min("doc_id").alias("doc_id")).where("n = 1")
                 .groupBy("doc_id").agg(F.count("*").alias("n_own")), "own-shingles")
    n_shared = F.col("n_cells") - F.coalesce("n_own", F.lit(0))
    # Documents with the least text of their own come first.
    members = stored(members.join(own, "doc_id", "left").where(n_shared >= SIMILARITY * F.col("n_cells"))
                     .select("band", "doc_id", "n_cells", n_shared.alias("n_shared"),
                             F.struct((1 - n_shared / F.col("n_cells")).alias("own"), "doc_id").alias("place")),
                     "comparable-members")
    mains = stored(members.groupBy("band").agg(F.count("*").alias("n"), F.min("place").alias("first")).where("n > 1")
                   .select("band", F.col("first.doc_id").alias("main")), "first-leaders")
    members = members.join(mains, "band")
    links = [signatures.where("n_cells > 0").join(equal, ["content", "content2"])
             .select("doc_id", F.col("first_id").alias("leader"))]
    compared, n_leaders = [], 1
    # ``main`` is the class that a band's other documents are held against; ``led`` marks past leaders.
    members = members.withColumn("class_id", F.col("doc_id")).withColumn("led", F.lit(False))
    while not members.isEmpty():
        number = F.row_number().over(Window.partitionBy("band").orderBy("place"))
        leaders = stored(members.where("not led").withColumn("number", number).where(F.col("number") <= n_leaders)
                         .select("band", F.col("place").alias("leader"), F.col("n_cells").alias("leader_cells"),
                                 F.col("n_shared").alias("leader_shared"), F.col("class_id").alias("leader_class")),
                         "band-leaders")
        alike = _can_be_alike(*map(F.col, ("n_shared", "n_cells", "leader_shared", "leader_cells")))
        pairs = (members.where("class_id != main").join(leaders, "band")
                 .where(alike & (F.col("class_id") != F.col("leader_class")))
                 .select(F.greatest("place", "leader")["doc_id"].alias("doc_id"),
                         F.least("place", "leader")["doc_id"].alias("leader"))
                 .distinct())
        if compared:  # in another band
            pairs = pairs.join(_together(compared), ["doc_id", "leader"], "left_anti")
        compared.append(stored(pairs, "compared"))
        links.append(stored(_confirmed(compared[-1], cells), "near-links"))
        # Documents that links have already joined need no comparison with one another.
        classes = stored(connected_components(_together(links[1:])), "near-classes")
        now = {c: classes.select(F.col("node").alias(c), F.col("component").alias(f"new_{c}")) for c in ("class_id", "main")}
        members = stored(
            members.join(leaders.select("band", F.col("leader.doc_id").alias("doc_id"), F.lit(True).alias("leads")),
                         ["band", "doc_id"], "left")
            .join(now["class_id"], "class_id", "left").join(now["main"], "main", "left")
            .select("band", "doc_id", "n_cells", "n_shared", "place", F.coalesce("new_main", "main").alias("main"),
                    F.coalesce("new_class_id", "class_id").alias("class_id"),
                    (F.col("led") | F.col("leads").isNotNull()).alias("led")), "band-classes")
        if n_leaders == 1:  # all have met the only leader, so another class can still take its place
            largest = (members.groupBy("band", "class_id").agg(F.count("*").alias("n")).groupBy("band")
                       .agg(F.max_by("class_id", F.struct("n", "class_id")).alias("main")))
            members = members.drop("main").join(stored(largest, "largest-classes"), "band")
        still_open = (members.groupBy("band")
                      .agg(F.bool_or(F.col("class_id") != F.col("main")).alias("apart"), F.bool_and("led").alias("over"))
                      .where("apart and not over").select("band"))
        members = stored(members.where("class_id != main or not led")
                         .join(stored(still_open, "open-bands"), "band", "left_semi"), "band-members")
        n_leaders *= 4
    classes = connected_components(_together(links))
    return (docs.select("doc_id").join(classes, F.col("doc_id") == F.col("node"), "left")
            .withColumn("class_id", F.coalesce("component", "doc_id"))
            .select("doc_id", "class_id", F.col("class_id").eqNullSafe(F.col("doc_id")).alias("kept")))
