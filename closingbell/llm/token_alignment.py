"""Aligns the tokens of a byte-level BPE (A) and a sentencepiece BPE (B) over the same texts.

The byte offsets where both tokenizers end a token are the common keys of two
dictionaries from ends to token numbers. They cut both id lists into groups, and
within a group every A token is linked with the B tokens whose bytes it shares.

Neither tokenizer has a token that reaches across a space after a visible ASCII
character, so long texts are cut there and memory does not follow their length.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from closingbell.llm.byte_bpe import byte_bpe, safe_pieces
from closingbell.llm.shared import stored
from closingbell.llm.text_arrays import slices_by_bytes

TEXT_BYTES = 1 << 20   # text whose alignments are held at a time
PIECE_CHARS = 1 << 18  # of a long text that are aligned at a time
MARKS = ",|;"          # between ids of one side of a group, its sides, and groups
SPACE_MARK = "▁"       # how sentencepiece writes a space
FREQUENT_PAIRS = 1 << 18  # pairs whose counts every task gets, at most
B_BITS = 32            # a pair of ids is one number: A's id, then B's in so many bits


@dataclass
class Alignment:
    """``groups`` as ``a1,a2|b1;a3|b2,b3`` and, for every link, its pair of ids."""

    n_a: int
    n_b: int
    n_groups: int
    groups: str
    links: np.ndarray


NO_TOKENS = Alignment(0, 0, 0, "", np.empty(0, np.int64))


def common_ends(ends_a: np.ndarray, ends_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How many tokens of each side end by each byte offset where both sides end one."""
    number_a = dict(zip(ends_a.tolist(), range(1, len(ends_a) + 1)))
    number_b = dict(zip(ends_b.tolist(), range(1, len(ends_b) + 1)))
    common = sorted(number_a.keys() & number_b.keys())
    return np.array([number_a[end] for end in common], np.int64), np.array([number_b[end] for end in common], np.int64)


class Aligner:
    def __init__(self, definition: str, model: bytes):
        self._a = byte_bpe(definition)
        self._b = SentencePieceProcessor(model_proto=model)
        self._bytes_b = [
            bytes([int(piece[3:5], 16)]) if self._b.is_byte(number) else piece.replace(SPACE_MARK, " ").encode()
            for number, piece in enumerate(map(self._b.id_to_piece, range(self._b.get_piece_size())))]
        if any(b" " in token.lstrip(b" ") for token in self._bytes_b):
            raise ValueError("the sentencepiece model has tokens that reach across words")
        self._size_b = np.array([len(token) for token in self._bytes_b])
        # Every id with each of the marks that can follow it.
        n = max(len(self._a.token_bytes), len(self._size_b))
        self._written = pa.array([f"{number}{mark}" for number in range(n) for mark in MARKS], pa.large_string())

    def align(self, text: str) -> Alignment:
        """Aligns a text that starts with a space, which B adds by itself."""
        parts = [self._align(piece) for piece in safe_pieces(text, PIECE_CHARS)]
        if any(part is NO_TOKENS for part in parts):
            return NO_TOKENS
        return parts[0] if len(parts) == 1 else Alignment(
            *(sum(getattr(part, count) for part in parts) for count in ("n_a", "n_b", "n_groups")),
            ";".join(part.groups for part in parts), np.concatenate([part.links for part in parts]))

    def _align(self, text: str) -> Alignment:
        # A has every byte as a token, so it always gives back the text.
        ids_a = np.array(self._a.encode_plain(text), np.int64)
        # B adds no space to an empty text, but a text that ends in a space has a token for it.
        ids = self._b.encode(text[1:]) or [self._b.piece_to_id(SPACE_MARK)]
        if b"".join([self._bytes_b[i] for i in ids]) != text.encode():
            return NO_TOKENS
        ids_b = np.array(ids, np.int64)
        ends_a, ends_b = np.cumsum(self._a.token_bytes[ids_a]), np.cumsum(self._size_b[ids_b])
        cuts_a, cuts_b = common_ends(ends_a, ends_b)
        # Between neighbouring ends of either side lies a stretch of one token of each: a link.
        ends = np.union1d(ends_a, ends_b)
        links = ids_a[np.searchsorted(ends_a, ends)] << B_BITS | ids_b[np.searchsorted(ends_b, ends)]
        return Alignment(len(ids_a), len(ids_b), len(cuts_a), self._groups(ids_a, ids_b, cuts_a, cuts_b), links)

    def _groups(self, ids_a: np.ndarray, ids_b: np.ndarray, cuts_a: np.ndarray, cuts_b: np.ndarray) -> str:
        codes = np.empty(len(ids_a) + len(ids_b), np.int64)
        # A token of A stands behind the B tokens of earlier groups, one of B also behind its own group's A tokens.
        place_a = np.arange(len(ids_a)) + np.repeat(np.append(0, cuts_b[:-1]), np.diff(cuts_a, prepend=0))
        place_b = np.arange(len(ids_b)) + np.repeat(cuts_a, np.diff(cuts_b, prepend=0))
        codes[place_a], codes[place_b] = ids_a * len(MARKS), ids_b * len(MARKS)
        codes[place_a[cuts_a - 1]] += MARKS.index("|")
        codes[place_b[cuts_b - 1]] += MARKS.index(";")
        written = self._written.take(pa.array(codes))
        end = np.frombuffer(written.buffers()[1], np.int64)[len(codes)]
        return str(written.buffers()[2][:end - 1], "ascii")


@lru_cache(maxsize=2)
def aligner(definition: str, model: bytes) -> Aligner:
    """The aligner of two tokenizers, built once per worker."""
    return Aligner(definition, model)


def _aligned_rows(both: Aligner, batch: pa.RecordBatch, first_row: int) -> pa.RecordBatch:
    found = [both.align(text.as_py()) if text.is_valid else NO_TOKENS for text in batch.column(1)]
    # Every pair of a text once, with how often it occurs there.
    counted = [np.unique(text.links, return_counts=True) for text in found]
    offsets = pa.array(np.cumsum([0, *(len(pairs) for pairs, _ in counted)]).astype(np.int32))
    pairs, times = (np.concatenate(column) for column in zip(*counted))
    return pa.RecordBatch.from_arrays(
        [pa.array(np.arange(first_row, first_row + len(found))), batch.column(0),
         *(pa.array([getattr(text, count) for text in found], pa.int64()) for count in ("n_a", "n_b", "n_groups")),
         pa.array([text.groups for text in found], pa.string()),
         pa.ListArray.from_arrays(offsets, pa.array(pairs)), pa.ListArray.from_arrays(offsets, pa.array(times))],
        ["row", "doc_id", "n_a", "n_b", "n_groups", "groups", "pairs", "times"])


def align_tokens(docs: DataFrame, definition: str, model: bytes, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``, stored: ``row`` (a number of its own), ``doc_id``, ``n_a``, ``n_b``,
    ``n_groups``, ``groups`` (``a1,a2|b1;a3|b2,b3``), ``pairs`` (linked ids, see ``B_BITS``) and ``times``
    (how many links of the text hold each pair).

    ``definition`` is the JSON text of A, ``model`` the bytes of B. A reads every
    text with a space before it, as B does by itself; special strings are plain
    text. Texts that are null or empty, or whose tokens don't give back their bytes,
    have no tokens: zeros and empty columns. Repeated rows are aligned each. Other
    columns of ``docs`` are ignored, whatever their names.
    """
    context = docs.sparkSession.sparkContext
    shared = context.broadcast((definition, model))  # two vocabulary files

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both, row = aligner(*shared.value), TaskContext.get().partitionId() << 40
        for part in (part for batch in batches for part in slices_by_bytes(batch, 1, TEXT_BYTES)):
            yield _aligned_rows(both, part, row)
            row += part.num_rows

    text = F.when(F.col(text_col) != "", F.concat(F.lit(" "), F.col(text_col)))
    return stored(
        docs.select(F.col(id_col).cast("long").alias("doc_id"), text.alias("text")).mapInArrow(
            align, "row long, doc_id long, n_a long, n_b long, n_groups long, groups string, "
                   "pairs array<long>, times array<long>"), "aligned-tokens")


def pair_counts(aligned: DataFrame) -> DataFrame:
    """``pair``, ``count`` (links of the whole corpus that hold it) and ``best``: no A id has more links with this B id."""
    counts = (aligned.select(F.inline(F.arrays_zip("pairs", "times")))
              .groupBy(F.col("pairs").alias("pair")).agg(F.sum("times").alias("count")))
    of_b = Window.partitionBy(F.col("pair").bitwiseAND(2**B_BITS - 1))  # at most one row per token of A
    return counts.withColumn("best", F.col("count") == F.max("count").over(of_b))


def _frequent_from(counts: DataFrame, most: int) -> int:
    """The smallest power of two that at most ``most`` pairs reach with their count."""
    sizes = counts.groupBy(F.length(F.bin("count")).alias("bits")).agg(F.count("*").alias("n")).orderBy(F.desc("bits")).collect()
    bits = 63  # no count is that long
    for size in sizes:
        most -= size.n
        if most < 0:
            break
        bits = size.bits
    return 2 ** (bits - 1)


def with_link_counts(aligned: DataFrame) -> DataFrame:
    """The rows of ``align_tokens`` without ``pairs`` and ``times`` but with sums over their links: ``n_links``, ``n_best`` (links whose pair is
    ``best``, see ``pair_counts``) and ``count_sum`` (the counts of their pairs)."""
    counts = stored(pair_counts(aligned), "pair-counts")  # so that its size decides how it is joined
    held = aligned.select("row", F.inline(F.arrays_zip("pairs", "times"))).withColumnRenamed("pairs", "pair")
    # A few pairs make up most links. Theirs are summed where they are, only the others are dealt out.
    frequent = F.broadcast(stored(counts.where(F.col("count") >= _frequent_from(counts, FREQUENT_PAIRS)), "frequent-pairs"))
    looked_up = [held.join(frequent, "pair"), held.join(frequent, "pair", "left_anti").join(counts, "pair")]
    sums = looked_up[0].unionByName(looked_up[1]).groupBy("row").agg(
        F.sum("times").alias("n_links"), F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"),
        F.sum(F.col("times") * F.col("count")).alias("count_sum"))
    zero = F.lit(0).cast("long")
    return aligned.drop("pairs", "times").join(sums, "row", "left").select(
        *[c for c in aligned.columns if c not in ("pairs", "times")], *[F.coalesce(c, zero).alias(c) for c in ("n_links", "n_best", "count_sum")])
