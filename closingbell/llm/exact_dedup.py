"""Exact deduplication through an extendible-hash index on shared files.

Texts are equal when they are identical after lower-casing A-Z. Each distinct
text is one index entry, found by comparing whole texts; entries whose hashes
collide are chained and told apart by their SHA-256. A directory over hash prefixes
doubles wherever a bucket is overfull, and the buckets, which are ranges of
hashes, are written by the task that owns the range. Documents then look up
their entry, also those of later batches, without reading other texts again.
Everything runs as built-in Spark functions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from closingbell.llm.shared import stored

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
BUCKET_ENTRIES = 16_384  # entries of a bucket before it splits
LARGEST_DEPTH = 20       # hash bits of the directory at most


def _keyed(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    folded = F.translate(F.coalesce(F.col(text_col), F.lit("")), UPPER, LOWER)
    return (docs.select(F.col(id_col).cast("long").alias("doc_id"), folded.alias("text"))
            .withColumn("hash", F.xxhash64("text"))
            .withColumn("text_sha256", F.sha2("text", 256)))


def bucket_directory(entries: DataFrame, bucket_entries: int = BUCKET_ENTRIES) -> DataFrame:
    """For every used slot of the full directory: the ``depth`` and ``bucket`` it points to.

    A bucket of depth d holds the hashes that share their first d bits. It splits,
    doubling the directory there, while it holds more than ``bucket_entries``.
    """
    slots = entries.groupBy("slot").agg(F.count("*").alias("n"))
    nested = slots.select("slot", "n", F.explode(F.sequence(F.lit(0), F.lit(LARGEST_DEPTH))).alias("depth"))
    nested = nested.withColumn("bucket", F.expr(f"slot >> ({LARGEST_DEPTH} - depth)"))
    filled = (nested.groupBy("depth", "bucket").agg(F.sum("n").alias("filled"))
              .where((F.col("filled") <= bucket_entries) | (F.col("depth") == LARGEST_DEPTH)))
    return (nested.join(filled, ["depth", "bucket"]).groupBy("slot")
            .agg(F.min(F.struct("depth", "bucket")).alias("at"))
            .select("slot", "at.depth", "at.bucket"))


def build_index(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                bucket_entries: int = BUCKET_ENTRIES) -> DataFrame:
    """One row per distinct text: ``hash``, ``chain`` (its place among the texts of
    that hash), ``text_sha256``, ``keep_id`` (the largest ``doc_id``) and
    ``group_size``, stored by bucket."""
    texts = (_keyed(docs, id_col, text_col).groupBy("hash", "text", "text_sha256")
             .agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size")))
    entries = stored(
        texts.select("hash", "text_sha256", "keep_id", "group_size",
                     F.shiftrightunsigned("hash", 64 - LARGEST_DEPTH).alias("slot")), "text-entries")
    directory = stored(bucket_directory(entries, bucket_entries), "bucket-directory")
    chained = entries.withColumn(
        "chain", F.row_number().over(Window.partitionBy("hash").orderBy("text_sha256")))
    first_hash = F.expr(f"bucket << ({LARGEST_DEPTH} - depth)")
    return stored(
        chained.join(directory, "slot").withColumn("range_start", first_hash)
        .repartitionByRange("range_start").sortWithinPartitions("range_start", "hash", "chain")
        .select("range_start", "depth", "hash", "chain", "text_sha256", "keep_id", "group_size"),
        "text-index")


def look_up(docs: DataFrame, index: DataFrame, id_col: str = "doc_id",
            text_col: str = "text") -> DataFrame:
    """The index entry of every document whose text the index holds."""
    keys = _keyed(docs, id_col, text_col).select("doc_id", "hash", "text_sha256")
    return keys.join(index, ["hash", "text_sha256"])


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     bucket_entries: int = BUCKET_ENTRIES) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256``.

    Of equal texts the row with the largest ``doc_id`` stays; a null text equals
    an empty one. Ids should be unique: rows that repeat the largest id of a group
    all stay. Other columns of ``docs`` are ignored, whatever their names.
    """
    found = look_up(docs, build_index(docs, id_col, text_col, bucket_entries), id_col, text_col)
    return found.select("doc_id", "keep_id", "group_size",
                        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")
