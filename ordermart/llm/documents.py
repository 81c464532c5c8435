"""Helpers for the documents table used by all operators: ``doc_id``, ``text`` and any additional columns."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    length,
    lit,
    struct,
    xxhash64,
)

from ordermart.session import configured
from ordermart.sources.scratch import materialize


def read_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/documents.parquet")


def read_benchmark(spark: SparkSession, source_dir: str) -> DataFrame:
    """Read the evaluation items (``item_id``, ``text``) that must be excluded from the training data."""
    return spark.read.parquet(f"{source_dir}/benchmark.parquet")


def tokenizer_file_path(filename: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], filename)


def text_or_empty() -> Column:
    return coalesce("text", lit(""))


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and ``text`` to avoid name collisions with the columns an operator adds."""
    return docs.select(col("doc_id").cast("long"), "text")


def document_key() -> Column:
    """Return the document join key: a struct of ``doc_id`` and ``revision``, a hash of the text.

    Unlike ``doc_id`` alone, the key is null-safe and distinguishes different texts with the same ID.
    """
    # Persisted keys have nullable fields. A type mismatch would make a join cast the key and shuffle again.
    return struct("doc_id", xxhash64(text_or_empty())).cast(
        "struct<doc_id: long, revision: long>"
    )


def filter_by_document_key(docs: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    """Keep (``left_semi``) or drop (``left_anti``) rows whose key is in the ``document`` column of ``keys``."""
    keyed_docs = docs.select(document_key().alias("document"), struct("*").alias("row"))
    return keyed_docs.join(keys.select("document"), "document", how).select("row.*")


def with_struct_fields(docs: DataFrame, struct_col: Column) -> DataFrame:
    """Expand a struct into top-level columns, replacing any existing columns with the same names.

    A single-row generator ensures the struct is evaluated once, however its fields are used or filtered downstream.
    """
    inlined = inline(array(struct_col))
    passthrough_columns = docs.drop(*docs.select(inlined).columns).columns
    return docs.select(
        *(f"`{name.replace('`', '``')}`" for name in passthrough_columns), inlined
    )


def with_text(docs: DataFrame, text: Column) -> DataFrame:
    """Replace the ``text`` column and recompute ``n_chars`` if present."""
    docs = docs.withColumn("text", text)
    return (
        docs.withColumn("n_chars", length("text").cast("long"))
        if "n_chars" in docs.columns
        else docs
    )


def checkpoint_and_cleanup(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame in the shared checkpoint directory and clean up its upstream shuffle files."""
    with configured(
        df.sparkSession,
        {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"},
    ):
        return materialize(df, compression=None)
