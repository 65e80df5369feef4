"""Turns the raw document table into encoded training text, stage by stage.

Each stage takes ``(spark, docs, sf_dir)`` and returns the documents that go
on, with all their columns; its result is written as Parquet and read again as
the next stage's input. The last stage returns token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closingbell.llm.chunked_encoding import encode_documents
from closingbell.llm.exact_dedup import exact_duplicates
from closingbell.llm.language_labels import identify_languages, learn_languages
from closingbell.llm.near_dedup import near_duplicates
from closingbell.llm.shared import read_documents, stored, tokenizer_definition
from closingbell.llm.source_mixing import mix_sources


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """``docs`` without the ids in ``dropped``, which are stored first so that their size is known."""
    return docs.join(stored(dropped.select("doc_id"), "dropped-documents"), "doc_id", "left_anti").select(docs.columns)


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents without a letter: they are in no language."""
    return _without(docs, identify_languages(docs, learn_languages(docs)).where(F.size("runs") == 0))


def without_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return _without(docs, exact_duplicates(docs).where("not kept"))


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return _without(docs, near_duplicates(docs).where("not kept"))


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leaves out or repeats documents so that every source has its weight."""
    copies = F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int")))
    return mix_sources(docs).select("doc", copies).select("doc.*")


def encoded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of every document."""
    return encode_documents(docs, tokenizer_definition())


STAGES = [
    ("language", known_language),
    ("exact duplicates", without_copies),
    ("near-duplicates", without_near_copies),
    ("source mix", mixed_sources),
    ("encoding", encoded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
