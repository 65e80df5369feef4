"""Helpers that several corpus operators use."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from closingbell.session import new_run_folder
from closingbell.sources.tables import read_table


def read_documents(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "documents")


def stored(df: DataFrame, label: str) -> DataFrame:
    """Writes ``df`` to the cluster's shared folder and reads it back.

    This cuts the lineage in a way that survives lost executors, and later
    steps see the real size of the table when they choose their joins.
    """
    path = new_run_folder(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def tokenizer_definition(name: str = "byte_bpe_50k.json", folder: str | None = None) -> str:
    """The JSON text of a tokenizer file in ``folder``, by default that of ``TOKENIZER_DIR``."""
    path = os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
    with open(path, encoding="utf-8") as file:
        return file.read()


def tokenizer_model(name: str = "piece_bpe_32k.model", folder: str | None = None) -> bytes:
    """The bytes of a sentencepiece model in ``folder``, by default that of ``TOKENIZER_DIR``."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()
