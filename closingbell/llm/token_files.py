"""Token ids in binary files that a reader can enter at any document.

A file holds one zstandard frame per document (its ids as little-endian unsigned
32-bit integers), then a skippable frame with the document ids, then a seek
table in the public seekable zstandard format: the packed size, plain size and
checksum of every frame. Any zstandard tool unpacks such a file; a reader that
wants some documents reads the tail and then only their frames.

Files are written by the tasks that hold a range of document ids, under names
that no other attempt uses, and count only once ``files`` lists them. So a task
that is lost and run again leaves nothing behind that a reader would see.
"""

from __future__ import annotations

import struct
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from closingbell.llm.word_bpe import word_bpe

FILE_BYTES = 256 << 20   # packed bytes after which a task starts another file
READ_BYTES = 8 << 20     # packed bytes read at a time
NO_ID = np.iinfo(np.int64).min  # stands for a null document id

# Numbers of the seekable zstandard format.
SKIPPABLE_IDS, SKIPPABLE_TABLE, SEEKABLE = 0x184D2A50, 0x184D2A5E, 0x8F92EAB1
HAS_CHECKSUMS = 0x80
ENTRY = np.dtype([("packed", "<u4"), ("plain", "<u4"), ("checksum", "<u4")])
FOOTER = struct.Struct("<IBI")  # frames, flags, magic number


def checksum(plain: bytes) -> int:
    return xxhash.xxh64_intdigest(plain) & 0xFFFFFFFF


class TokenFile:
    """Writes one file, document by document."""

    def __init__(self, system: FileSystem, path: str):
        self.path, self.packed_bytes, self.n_tokens = path, 0, 0
        self._out = system.open_output_stream(path, compression=None)
        self._packer = zstandard.ZstdCompressor(level=3)
        self._ids, self._entries = [], []

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        plain = ids.astype("<u4").tobytes()
        frame = self._packer.compress(plain)
        self._out.write(frame)
        self._ids.append(NO_ID if doc_id is None else doc_id)
        self._entries.append((len(frame), len(plain), checksum(plain)))
        self.packed_bytes += len(frame)
        self.n_tokens += len(ids)

    def close(self) -> tuple[str, int, int]:
        """Ends the file; its name, documents and tokens."""
        ids = np.array(self._ids, "<i8").tobytes()
        self._out.write(struct.pack("<II", SKIPPABLE_IDS, len(ids)) + ids)
        # The frame of document ids is a frame as well, without plain bytes.
        entries = np.array([*self._entries, (8 + len(ids), 0, checksum(b""))], ENTRY)
        table = entries.tobytes() + FOOTER.pack(len(entries), HAS_CHECKSUMS, SEEKABLE)
        self._out.write(struct.pack("<II", SKIPPABLE_TABLE, len(table)) + table)
        self._out.close()
        return self.path.rsplit("/", 1)[-1], len(self._ids), self.n_tokens


def read_tail(file: pa.NativeFile) -> tuple[np.ndarray, np.ndarray]:
    """Document ids and seek-table entries of an open file."""
    size = file.size()
    n, flags, magic = FOOTER.unpack(file.read_at(FOOTER.size, size - FOOTER.size))
    if magic != SEEKABLE or flags != HAS_CHECKSUMS:
        raise ValueError("not a seekable file with checksums")
    table = size - FOOTER.size - n * ENTRY.itemsize
    entries = np.frombuffer(file.read_at(n * ENTRY.itemsize, table), ENTRY)
    ids = np.frombuffer(file.read_at(8 * (n - 1), table - 8 - 8 * (n - 1)), "<i8")
    return ids, entries[:-1]


def write_token_files(docs: DataFrame, definition: str, folder: str, end_id: int | None = None,
                      id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encodes every row of ``docs`` into files under ``folder``, in the order of document ids.

    ``definition`` is the JSON text of a BPE tokenizer with word ends;
    ``end_id`` is added to every document. A null or empty text has no other ids.
    Rows without an id come first; rows that repeat an id are all written, side by
    side. Other columns of ``docs`` are ignored, whatever their names. Returns
    the list of files (see ``token_files``).
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(definition)  # one vocabulary file
    end = np.array([] if end_id is None else [end_id], np.uint32)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = word_bpe(shared.value)
        system, root = FileSystem.from_uri(folder)
        system.create_dir(root)
        done, file = [], None
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = tokenizer.encode(text.as_py() or "")
                if file is None:
                    name = f"tokens-{TaskContext.get().partitionId():06d}-{len(done):04d}-{uuid.uuid4().hex}.zst"
                    file = TokenFile(system, f"{root}/{name}")
                file.add(doc_id, np.concatenate([ids, end]))
                if file.packed_bytes >= FILE_BYTES:
                    done.append(file.close())
                    file = None
        if file is not None:
            done.append(file.close())
        yield pa.RecordBatch.from_arrays(
            [pa.array(column, kind) for column, kind in
             zip(zip(*done) if done else ((), (), ()), (pa.string(), pa.int64(), pa.int64()))],
            ["file", "n_docs", "n_tokens"])

    # The hash keeps rows apart that repeat an id.
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"),
                       F.xxhash64(text_col).alias("draw"))
    files = (rows.repartitionByRange("doc_id", "draw").sortWithinPartitions("doc_id", "draw").select("doc_id", "text")
             .mapInArrow(write, "file string, n_docs long, n_tokens long"))
    files.write.parquet(f"{folder}/files")
    return token_files(spark, folder)


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """One row per file, whose names follow the order of documents: ``file``, ``n_docs``, ``n_tokens``
    and ``start``, the ids of all files before it."""
    before = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)  # one row per file
    return spark.read.parquet(f"{folder}/files").withColumn(
        "start", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))


def token_index(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document stands, from the tails of the files: ``doc_id``, ``start`` (the ids of all
    documents before it), ``n_tokens``, ``file``, ``place``, ``size`` and ``checksum`` of its frame."""

    def tails(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = FileSystem.from_uri(folder)
        for name, start in (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns))):
            with system.open_input_file(f"{root}/{name}") as file:
                ids, entries = read_tail(file)
            n_tokens, sizes = entries["plain"].astype(np.int64) // 4, entries["packed"].astype(np.int64)
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, mask=ids == NO_ID), pa.array(start + np.cumsum(n_tokens) - n_tokens), pa.array(n_tokens),
                 pa.array([name] * len(ids), pa.string()), pa.array(np.cumsum(sizes) - sizes), pa.array(sizes),
                 pa.array(entries["checksum"].astype(np.int64))],
                ["doc_id", "start", "n_tokens", "file", "place", "size", "checksum"])

    files = token_files(spark, folder).select("file", "start")
    return files.repartitionByRange(max(1, files.count()), "file").mapInArrow(
        tails, "doc_id long, start long, n_tokens long, file string, place long, size long, checksum long")


def read_tokens(index: DataFrame, folder: str) -> DataFrame:
    """``doc_id``, ``start`` and ``ids`` (little-endian, 32 bits each) of the rows of a ``token_index``.

    Only the frames of these documents are read and unpacked; those that stand
    side by side are read at once. A frame that fails its checksum is an error.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = FileSystem.from_uri(folder)
        unpacker, name, file = zstandard.ZstdDecompressor(), None, None
        for batch in batches:
            files = batch.column("file").to_pylist()
            places, sizes, sums = (batch.column(c).to_numpy() for c in ("place", "size", "checksum"))
            first = 0
            while first < len(files):
                last = first + 1
                while (last < len(files) and files[last] == files[first] and places[last] == places[last - 1] + sizes[last - 1]
                       and places[last] + sizes[last] - places[first] <= READ_BYTES):
                    last += 1
                if files[first] != name:
                    name, file = files[first], system.open_input_file(f"{root}/{files[first]}")
                packed = memoryview(file.read_at(int(places[last - 1] + sizes[last - 1] - places[first]), int(places[first])))
                plain = []
                for row in range(first, last):
                    at = places[row] - places[first]
                    plain.append(unpacker.decompress(packed[at:at + sizes[row]]))
                    if checksum(plain[-1]) != sums[row]:
                        raise ValueError(f"damaged document at byte {places[row]} of {name}")
                run = batch.slice(first, last - first)
                yield pa.RecordBatch.from_arrays(
                    [run.column("doc_id"), run.column("start"), pa.array(plain, pa.binary())], ["doc_id", "start", "ids"])
                first = last

    return (index.select("doc_id", "start", "file", "place", "size", "checksum")
            .mapInArrow(read, "doc_id long, start long, ids binary"))
