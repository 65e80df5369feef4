"""Corpus jobs over a table root: each applies one operator to the whole of its table.

Texts, ids and spans are reported by their SHA-256, so that two runs can be
compared without storing the corpus again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from closingbell.llm.chunked_encoding import decode_documents, encode_documents
from closingbell.llm.clusters import cluster_vectors
from closingbell.llm.embedding_dedup import embedding_links
from closingbell.llm.exact_dedup import exact_duplicates
from closingbell.llm.language_labels import identify_languages, learn_languages
from closingbell.llm.line_dedup import drop_repeated_lines
from closingbell.llm.near_dedup import near_duplicates
from closingbell.llm.shared import read_documents, tokenizer_definition, tokenizer_model
from closingbell.llm.source_mixing import WORD, mix_sources
from closingbell.llm.span_dedup import drop_repeated_spans
from closingbell.llm.token_alignment import align_tokens, with_link_counts
from closingbell.llm.token_counts import count_tokens
from closingbell.llm.token_files import read_tokens, token_index, write_token_files
from closingbell.session import new_run_folder
from closingbell.sources.tables import read_table

CONTEXT_TOKENS = 1024
END_ID = 1  # closes every document in token files


def run_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds the training context."""
    counts = count_tokens(read_documents(spark, root), tokenizer_definition())
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def run_encoding_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Every document encoded and decoded again, as digests of its ids and of its text."""
    definition = tokenizer_definition()
    decoded = decode_documents(encode_documents(read_documents(spark, root), definition), definition)
    return decoded.select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"))


def run_exact_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """The equal-text group of every document and whether the document stays."""
    return exact_duplicates(read_documents(spark, root))


def run_source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words of every document the training mix takes."""
    size = F.coalesce(F.regexp_count("doc.text", F.lit(WORD)), F.lit(0)).cast("long")
    return mix_sources(read_documents(spark, root)).select(
        "doc.doc_id", size.alias("size"), "source_size", "target",
        (size * F.col("copies")).alias("taken"))


def run_repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Lines dropped from every document because many documents repeat them."""
    return drop_repeated_lines(read_documents(spark, root)).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def run_repeated_spans(spark: SparkSession, root: str) -> DataFrame:
    """Bytes removed from every document because an earlier place in the corpus holds them too."""
    return drop_repeated_spans(read_documents(spark, root)).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def run_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """The class of near-duplicates of every document and whether the document stays."""
    return near_duplicates(read_documents(spark, root))


def run_embedding_links(spark: SparkSession, root: str) -> DataFrame:
    """How many embeddings each one is close to, and the group that closeness joins it to."""
    return embedding_links(read_table(spark, root, "embeddings"))


def held_out() -> Column:
    """A fixed quarter of the documents that no model learns from."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def run_language_labels(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, from a model learned on the documents not held out."""
    docs = read_documents(spark, root)
    model = learn_languages(docs.where(~held_out()))
    return identify_languages(docs, model).select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score", "runs")


def run_embedding_clusters(spark: SparkSession, root: str) -> DataFrame:
    """The cluster of every embedding, with how tight the clusters are."""
    found = cluster_vectors(read_table(spark, root, "embeddings"))
    digest = F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256)
    summary = found.summary.select(
        "cluster", F.col("inertia").alias("cluster_inertia"),
        F.sum("inertia").over(Window.partitionBy()).alias("inertia"), digest.alias("centroid_sha256"))
    # One row per cluster.
    return found.members.join(F.broadcast(summary), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def run_token_files(spark: SparkSession, root: str) -> DataFrame:
    """Writes the corpus as token files and reports every document as read back from them."""
    folder = new_run_folder(spark, "token-files")
    write_token_files(read_documents(spark, root), tokenizer_definition("word_bpe_49k.json"), folder, END_ID)
    read = read_tokens(token_index(spark, folder), folder)
    return read.select("doc_id", "start", F.expr("octet_length(ids) div 4").alias("n_tokens"),
                       F.crc32("ids").alias("ids_crc32"))


def run_token_alignment(spark: SparkSession, root: str) -> DataFrame:
    """How the tokens of two tokenizers meet in every document, and how usual its links are."""
    aligned = align_tokens(read_documents(spark, root), tokenizer_definition(), tokenizer_model())
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return with_link_counts(aligned.withColumn("groups_sha256", digest).drop("groups")).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
