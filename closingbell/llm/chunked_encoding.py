"""BPE encoding that reuses the ids of text chunks shared across documents.

A rolling hash over the last 16 bytes cuts every text where the hash meets a
pattern, so equal passages are cut alike wherever they stand. Chunks that
occur more than once are encoded once and handed to all tasks; the chunks that
would save most come first, up to a fixed number, and every other chunk is
encoded where it stands. Ids next to a cut depend on the text on both sides:
there a growing window around the cut is encoded again until its two ends
agree with token ends on both sides, which gives exactly the ids of the whole
text.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closingbell.llm.byte_bpe import ByteBpe, byte_bpe

WINDOW = 16             # bytes that decide a cut
CUT_MASK = 0x3FF        # one place in 1,024 is a cut
SHARED_CHUNKS = 16_384  # chunks handed to all tasks at most
SHARED_BYTES = 4_096    # longest chunk that is handed out: with the above, 64 MiB at most
_MIX = np.random.default_rng(7).integers(1, 2**32, 256, dtype=np.uint32)


def cut_places(data: np.ndarray) -> np.ndarray:
    """Places in a UTF-8 byte array that may start a chunk; needs ``WINDOW`` bytes before."""
    rolled, width, factor = _MIX[data], 1, 0x9E3779B1
    while width < WINDOW:
        # The hash of twice as many bytes, from the hashes of its two halves.
        rolled[width:] = rolled[width:] + rolled[:-width] * np.uint32(factor)
        factor, width = factor * factor % 2**32, width * 2
    before = (rolled[:-1] >> np.uint32(7)) & np.uint32(CUT_MASK) == 0
    return np.flatnonzero(before & ((data[1:] & 0xC0) != 0x80)) + 1


def chunks_of(column: pa.Array) -> Iterator[tuple[bytes, list[int]]]:
    """Each text of a binary Arrow column with the places that start and end its chunks."""
    for value in column:
        data = value.as_py() or b""
        places = cut_places(np.frombuffer(data, np.uint8)) if len(data) > WINDOW else ()
        yield data, [0, *(int(p) for p in places if p >= WINDOW), len(data)]


def chunk_key(chunk: bytes) -> bytes:
    return blake2b(chunk, digest_size=16).digest()


def _safe_before(data: bytes, place: int) -> int:
    """The last space before ``place`` that follows a visible ASCII character, or the start."""
    while (place := data.rfind(b" ", 1, place)) > 0:
        if 33 <= data[place - 1] <= 126:
            return place
    return 0


def _safe_after(data: bytes, place: int, end: int) -> int:
    """The next space after ``place`` that follows a visible ASCII character, or ``end``."""
    while (place := data.find(b" ", place + 1, end)) > 0:
        if 33 <= data[place - 1] <= 126:
            return place
    return end


def _tokens_until(bpe: ByteBpe, ids: np.ndarray, size: int) -> int | None:
    """How many of the first ids cover exactly ``size`` bytes; None if none end there."""
    if size == 0:
        return 0
    ends = np.cumsum(bpe.token_bytes[ids])
    found = int(np.searchsorted(ends, size))
    return found + 1 if found < len(ends) and ends[found] == size else None


def join_chunks(bpe: ByteBpe, data: bytes, places: list[int], parts: list[np.ndarray]) -> np.ndarray:
    """The ids of the whole text from the ids of its chunks.

    After each step the ids are exactly those of the text up to the chunk's end.
    """
    starts, done = [0], [parts[0]]
    for cut, end, part in zip(places[1:-1], places[2:], parts[1:]):
        low, high, left, right = cut, cut, None, None
        while left is None:
            low = _safe_before(data, low)
            while starts[-1] > low:
                starts.pop()
                done.pop()
            left = _tokens_until(bpe, done[-1], low - starts[-1])
        while right is None:
            high = _safe_after(data, high, end)
            right = _tokens_until(bpe, part, high - cut)
        done[-1] = done[-1][:left]
        done += [bpe.encode(data[low:high].decode()), part[right:]]
        starts += [low, high]
    return np.concatenate(done)


def _small(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Batches of at most 1,000 rows, so that few ids are held at once."""
    return (batch.slice(i, 1_000) for batch in batches for i in range(0, batch.num_rows, 1_000))


def _shared_chunks(docs: DataFrame, definition: str) -> dict[bytes, np.ndarray]:
    """The ids of the chunks whose reuse saves most bytes, by chunk key."""
    spark = docs.sparkSession

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(doc_id.as_py(), chunk_key(data[a:b]), b - a)
                     for doc_id, (data, places) in zip(batch.column(0), chunks_of(batch.column(1)))
                     for a, b in zip(places, places[1:]) if 0 < b - a <= SHARED_BYTES]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*found) if found else ((), (), ()),
                                                (pa.int64(), pa.binary(), pa.int64()))],
                ["doc_id", "key", "size"])

    most_saved = (
        docs.mapInArrow(keys, "doc_id long, key binary, size long")
        .groupBy("key").agg(F.count("*").alias("n"), F.max("size").alias("size"),
                            F.min("doc_id").alias("owner"))
        .where("n > 1").orderBy(F.expr("(n - 1) * size").desc(), "key").limit(SHARED_CHUNKS))
    owners = spark.sparkContext.broadcast({bytes(r.key): r.owner for r in most_saved.collect()})
    shared = spark.sparkContext.broadcast(definition)

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe, wanted = byte_bpe(shared.value), owners.value
        for batch in batches:
            found = {}
            for doc_id, (data, places) in zip(batch.column(0), chunks_of(batch.column(1))):
                for a, b in zip(places, places[1:]):
                    key = chunk_key(data[a:b]) if 0 < b - a <= SHARED_BYTES else None
                    if key in wanted and wanted[key] == doc_id.as_py() and key not in found:
                        found[key] = bpe.encode(data[a:b].decode()).tobytes()
            yield pa.RecordBatch.from_arrays(
                [pa.array(found.keys(), pa.binary()), pa.array(found.values(), pa.binary())],
                ["key", "ids"])

    rows = docs.mapInArrow(encoded, "key binary, ids binary").toLocalIterator()
    return {bytes(r.key): np.frombuffer(bytes(r.ids), np.uint32) for r in rows}


def encode_documents(docs: DataFrame, definition: str, id_col: str = "doc_id",
                     text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: ``doc_id`` and ``token_ids``, an array of int.

    ``definition`` is the JSON text of a byte-level BPE tokenizer. A null or
    empty text has no ids; repeated rows are encoded each; other columns of
    ``docs`` are ignored, whatever their names.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"),
                       F.col(text_col).cast("binary").alias("text"))
    spark = docs.sparkSession
    known = spark.sparkContext.broadcast(_shared_chunks(docs, definition))
    shared = spark.sparkContext.broadcast(definition)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe, ids_of = byte_bpe(shared.value), known.value
        for batch in _small(batches):
            ids = []
            for data, places in chunks_of(batch.column(1)):
                chunks = [data[a:b] for a, b in zip(places, places[1:])]
                parts = [ids_of.get(chunk_key(chunk)) for chunk in chunks]
                if all(part is None for part in parts):
                    ids.append(bpe.encode(data.decode()))
                    continue
                ids.append(join_chunks(bpe, data, places, [
                    bpe.encode(chunk.decode()) if part is None else part
                    for chunk, part in zip(chunks, parts)]))
            offsets = np.cumsum([0, *map(len, ids)]).astype(np.int32)
            values = np.concatenate([np.empty(0, np.uint32), *ids]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.ListArray.from_arrays(offsets, pa.array(values))],
                ["doc_id", "token_ids"])

    return docs.mapInArrow(encode, "doc_id long, token_ids array<int>")


def decode_documents(encoded: DataFrame, definition: str) -> DataFrame:
    """The rows of ``encode_documents`` with the ``text`` their ids stand for."""
    shared = encoded.sparkSession.sparkContext.broadcast(definition)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = byte_bpe(shared.value)
        for batch in _small(batches):
            texts = [bpe.decode(ids.values.to_numpy()) for ids in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(texts, pa.string())],
                ["doc_id", "token_ids", "text"])

    return encoded.select("doc_id", "token_ids").mapInArrow(
        decode, "doc_id long, token_ids array<int>, text string")
