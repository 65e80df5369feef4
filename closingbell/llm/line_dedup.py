"""Drops lines that many documents repeat, keeping one occurrence.

Two Bloom filters hold the line hashes seen once and those seen again. Only
lines that the second one suspects are shuffled, to count their documents
exactly and to choose the one that keeps them. A fuller filter suspects more
lines and costs shuffle, never correctness.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b
from math import ceil, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closingbell.llm.shared import stored

SPACE = b" \t\n\v\f\r"
FILTER_BITS = 1 << 26  # per filter: 8 MiB; about 10 bits a distinct line keep false suspects rare
MERGED_AT_ONCE = 8     # filters that one task merges


def line_key(line: bytes, min_chars: int) -> bytes | None:
    """The hash of a line without outer white space and with A-Z lower-cased; None if short."""
    key = line.strip(SPACE).lower()
    if len(key) < min_chars or not key.isascii() and len(key.decode()) < min_chars:
        return None
    return blake2b(key, digest_size=16).digest()


def _lines_by_key(data: bytes | None, min_chars: int) -> dict[bytes, list[int]]:
    found: dict[bytes, list[int]] = {}
    for number, line in enumerate((data or b"").split(b"\n")):
        if key := line_key(line, min_chars):
            found.setdefault(key, []).append(number)
    return found


def _places(keys: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The two filter bits of each key."""
    halves = np.frombuffer(b"".join(keys), np.uint64).reshape(-1, 2) % np.uint64(FILTER_BITS)
    return halves[:, 0].astype(np.int64), halves[:, 1].astype(np.int64)


def _holds(bits: np.ndarray, places: np.ndarray) -> np.ndarray:
    return (bits[places >> 3] >> (places & 7).astype(np.uint8)) & 1 == 1


def _add(bits: np.ndarray, places: np.ndarray) -> None:
    np.bitwise_or.at(bits, places >> 3, np.left_shift(1, places & 7).astype(np.uint8))


def _merge(left: tuple[bytes, bytes], right: tuple[bytes, bytes]) -> tuple[bytes, bytes]:
    """A hash that both sides saw has been seen again."""
    (once, again), (once2, again2) = [[np.frombuffer(x, np.uint8) for x in side] for side in (left, right)]
    return (once | once2).tobytes(), (again | again2 | once & once2).tobytes()


def repeated_line_filter(docs: DataFrame, min_chars: int) -> bytes:
    """The filter of lines seen in more than one row of ``docs(doc_id, text binary)``."""

    def seen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        once, again = (np.zeros(FILTER_BITS // 8, np.uint8) for _ in range(2))
        for batch in batches:
            keys = [key for text in batch.column(1) for key in _lines_by_key(text.as_py(), min_chars)]
            if not keys:
                continue
            first, second = _places(keys)
            _, number, count = np.unique(np.frombuffer(b"".join(keys), "V16"),
                                         return_inverse=True, return_counts=True)
            twice = (count[number] > 1) | _holds(once, first) & _holds(once, second)
            for places in (first, second):
                _add(again, places[twice])
                _add(once, places)
        yield pa.RecordBatch.from_arrays(
            [pa.array([bits.tobytes()], pa.binary()) for bits in (once, again)], ["once", "again"])

    filters = docs.mapInArrow(seen, "once binary, again binary").rdd.map(
        lambda row: (bytes(row.once), bytes(row.again)))
    if not (parts := filters.getNumPartitions()):
        return bytes(FILTER_BITS // 8)
    return filters.treeReduce(_merge, max(2, ceil(log(parts, MERGED_AT_ONCE))))[1]


def drop_repeated_lines(docs: DataFrame, min_chars: int = 40, min_docs: int = 5,
                        id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``text`` (what stays), ``n_lines``, ``n_dropped``.

    A line of at least ``min_chars`` characters that stands in at least
    ``min_docs`` documents stays only in the one with the largest id, there in
    every place. A null text counts as one empty line. Ids must be unique; whole
    repeated rows count once and are treated alike. Other columns of ``docs``
    are ignored, whatever their names.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"),
                       F.col(text_col).cast("binary").alias("text"))
    suspected = docs.sparkSession.sparkContext.broadcast(repeated_line_filter(docs, min_chars))

    def suspects(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        again = np.frombuffer(suspected.value, np.uint8)
        for batch in batches:
            rows = [(doc_id.as_py(), key, numbers) for doc_id, text in zip(*batch.columns)
                    for key, numbers in _lines_by_key(text.as_py(), min_chars).items()]
            if rows:
                first, second = _places([key for _, key, _ in rows])
                chosen = np.flatnonzero(_holds(again, first) & _holds(again, second))
                rows = [rows[i] for i in chosen]
            yield pa.RecordBatch.from_pylist(
                [{"doc_id": d, "key": k, "lines": n} for d, k, n in rows],
                pa.schema([("doc_id", pa.int64()), ("key", pa.binary()), ("lines", pa.list_(pa.int32()))]))

    lines = stored(docs.mapInArrow(suspects, "doc_id long, key binary, lines array<int>"), "suspect-lines")
    repeated = (lines.select("key", "doc_id").distinct().groupBy("key")
                .agg(F.count("*").alias("n"), F.max("doc_id").alias("keep_id")).where(F.col("n") >= min_docs))
    dropped = (lines.join(repeated, "key").where("doc_id < keep_id").groupBy("doc_id")
               .agg(F.flatten(F.collect_set("lines")).alias("dropped")))

    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, n_lines, n_dropped = [], [], []
            for text, dropped in zip(batch.column("text"), batch.column("dropped")):
                lines, out = (text.as_py() or b"").split(b"\n"), set(dropped.as_py() or ())
                n_lines.append(len(lines))
                n_dropped.append(len(out))
                texts.append(b"\n".join(line for i, line in enumerate(lines) if i not in out) if out
                             else text.as_py() or b"")
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(texts, pa.binary()).cast(pa.string()),
                 pa.array(n_lines, pa.int64()), pa.array(n_dropped, pa.int64())],
                ["doc_id", "text", "n_lines", "n_dropped"])

    return docs.join(dropped, "doc_id", "left").mapInArrow(
        kept, "doc_id long, text string, n_lines long, n_dropped long")
