"""Whole Arrow batches of text as NumPy arrays of words and word hashes."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SEGMENT = 1 << 20  # bytes of a text hashed at a time
_BYTE = np.random.default_rng(11).integers(1, 2**63, 256, dtype=np.uint64)
_BASE, _INVERSE = 0x9E3779B97F4A7C15, pow(0x9E3779B97F4A7C15, -1, 2**64)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spreads 64-bit integers evenly: neighbouring inputs give unrelated outputs."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def utf8_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts of a string column and where each text starts; nulls are empty."""
    return byte_strings(column.cast(pa.large_binary()))


def byte_strings(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The same for a binary column."""
    texts = pc.fill_null(column, b"").cast(pa.large_binary())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if not len(texts) or offsets[-1] == offsets[0]:
        return np.empty(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    data = np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0]:offsets[-1]]
    return data, offsets - offsets[0]


def slices_by_bytes(batch: pa.RecordBatch, column: int, size: int) -> Iterator[pa.RecordBatch]:
    """A batch in slices whose texts (or binaries) hold about ``size`` bytes; a longer text stands alone."""
    lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    start, held = 0, 0
    for row, length in enumerate(lengths):
        if row > start and held + length > size:
            yield batch.slice(start, row - start)
            start, held = row, 0
        held += length
    if start < batch.num_rows:
        yield batch.slice(start)


def window_hashes(data: np.ndarray, width: int) -> np.ndarray:
    """A 64-bit hash of the ``width`` bytes from each place on; ``width`` is a power of two."""
    hashes, base, covered = _BYTE[data], _BASE, 1
    while covered < width:
        hashes = hashes[:-covered] * np.uint64(base) + hashes[covered:]
        base, covered = base * base % 2**64, covered * 2
    return mixed(hashes)


@dataclass
class WordHashes:
    """All words of a batch in order: hash, and the row of the batch they stand in."""

    hashes: np.ndarray
    rows: np.ndarray


def hashes_between(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each byte range, the same wherever the range stands."""
    powers = np.cumprod(np.full(len(data) + 1, _BASE, np.uint64))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_BYTE[data] * powers[:-1])])
    back = np.cumprod(np.full(len(data) + 1, _INVERSE, np.uint64))
    return mixed((sums[ends] - sums[starts]) * back[starts])


def words_of(column: pa.Array) -> WordHashes:
    """Lower-cased words between white space."""
    data, offsets = utf8_bytes(pc.utf8_lower(column))
    if not len(data):
        return WordHashes(np.empty(0, np.uint64), np.empty(0, np.int64))
    solid = data > 32
    first = np.zeros(len(data) + 1, bool)
    first[offsets] = True
    starts = np.flatnonzero(solid & (first[:-1] | ~np.concatenate([[False], solid[:-1]])))
    ends = np.flatnonzero(solid & (first[1:] | ~np.concatenate([solid[1:], [False]]))) + 1
    # Hashing takes some 40 times as much memory as the bytes it goes over.
    cuts = [*np.unique(np.searchsorted(starts, np.arange(0, len(data), SEGMENT))), len(starts)]
    hashes = [hashes_between(data[starts[a]:ends[b - 1]], starts[a:b] - starts[a], ends[a:b] - starts[a])
              for a, b in zip(cuts, cuts[1:]) if b > a]
    return WordHashes(np.concatenate([np.empty(0, np.uint64), *hashes]), np.searchsorted(offsets, starts, "right") - 1)
