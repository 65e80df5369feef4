"""Token counts of texts, without keeping any ids.

Texts are encoded in Arrow functions. Within a task, rows are regrouped into
batches of about equal bytes and long texts are split at places where encoding
both sides separately gives the same tokens, so memory is bounded by the batch
and not by the longest text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closingbell.llm.byte_bpe import byte_bpe, safe_pieces

PIECE_CHARS = 1 << 16
BATCH_CHARS = 1 << 20


def _balanced(texts: Iterator[str | None]) -> Iterator[tuple[list[int], list[str]]]:
    """Pieces of texts with their row numbers, in batches of about ``BATCH_CHARS``."""
    rows, pieces, held = [], [], 0
    for row, text in enumerate(texts):
        for piece in safe_pieces(text or "", PIECE_CHARS):
            rows.append(row)
            pieces.append(piece)
            held += len(piece)
            if held >= BATCH_CHARS:
                yield rows, pieces
                rows, pieces, held = [], [], 0
    if rows:
        yield rows, pieces


def count_tokens(docs: DataFrame, definition: str, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens``.

    ``definition`` is the JSON text of a byte-level BPE tokenizer. A null or
    empty text has 0 of both; repeated rows are counted each; other columns of
    ``docs`` are ignored, whatever their names.
    """
    shared = docs.sparkSession.sparkContext.broadcast(definition)  # one vocabulary file

    def lengths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = byte_bpe(shared.value)
        for batch in batches:
            n_tokens = np.zeros(batch.num_rows, np.int64)
            texts = (value.as_py() for value in batch.column(1))
            for rows, pieces in _balanced(texts):
                np.add.at(n_tokens, rows, [len(bpe.encode(piece)) for piece in pieces])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(2), pa.array(n_tokens)],
                ["doc_id", "n_bytes", "n_tokens"])

    source = docs.select(
        F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"),
        F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long").alias("n_bytes"))
    return source.mapInArrow(lengths, "doc_id long, n_bytes long, n_tokens long")
