"""Pipeline that converts raw documents into packed training sequences. Part of ``ordermart.llm``.

Each stage consumes the output of the previous one. All stages except the last preserve the input columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ordermart.llm import decontamination, language, packing, secret_scan, simhash
from ordermart.llm.documents import (
    read_benchmark,
    read_documents,
    checkpoint_and_cleanup,
    tokenizer_file_path,
)
from ordermart.llm.jobs import END_TOKEN, LANGUAGE_VOCABULARY, TOKENIZER

# Executors retain the off-heap memory allocated for their largest Arrow batch, which would starve later stages.
# The first stage therefore caps the batch size, unless it is already configured on the session.
ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
ARROW_BATCH_SIZE = "6m"


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a classifier on the labelled languages and drop documents with no letters or no confident match."""
    spark.conf.set(
        ARROW_BATCH_SETTING, spark.conf.get(ARROW_BATCH_SETTING, ARROW_BATCH_SIZE)
    )
    vocabulary = language.Vocabulary.from_tiktoken(
        tokenizer_file_path(LANGUAGE_VOCABULARY)
    )
    return language.filter_by_language(
        docs, language.train_language_model(docs, vocabulary)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact duplicates, near duplicates and repeated rows, keeping the lowest-id row of each group."""
    return simhash.drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain text from the ``benchmark`` table. Documents with no words are kept."""
    return decontamination.drop_contaminated(docs, read_benchmark(spark, sf_dir))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask all credentials. No document is dropped, and null texts stay null."""
    return secret_scan.redact_secrets(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all documents into training sequences. Return one row per segment with its tokens and position."""
    sequences = packing.pack_documents(docs, tokenizer_file_path(TOKENIZER), END_TOKEN)
    return packing.packed_pieces(sequences)


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("secret_scan", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table. Each result is stored as Parquet under ``spark.checkpoint.dir``."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = checkpoint_and_cleanup(stage(spark, docs, sf_dir))
    return docs
