"""Detect benchmark contamination in training documents using the positional index."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    coalesce,
    collect_set,
    explode,
    flatten,
    greatest,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from ordermart.llm.documents import filter_by_document_key, text_or_empty
from ordermart.llm.expressions import let
from ordermart.llm.postings import build_index, document_lengths, find_phrases, terms
from ordermart.operators.joins import lookup
from ordermart.sources.scratch import keeping_only_result

NGRAM_SIZE = 10


def benchmark_ngrams(benchmark: DataFrame, ngram_size: int = NGRAM_SIZE) -> DataFrame:
    """Return ``item_id`` and ``phrase`` for each word n-gram. An item shorter than ``ngram_size`` is one phrase."""

    def build_ngrams(words: Column) -> Column:
        starts = sequence(lit(1), greatest(size(words) - ngram_size + 1, lit(1)))
        return when(
            size(words) > 0,
            transform(starts, lambda i: array_join(F.slice(words, i, ngram_size), " ")),
        )

    return benchmark.select(
        "item_id", explode(let(terms(text_or_empty()), build_ngrams)).alias("phrase")
    )


def measure_contamination(
    index: DataFrame, benchmark: DataFrame, ngram_size: int = NGRAM_SIZE
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``hit_words`` and the matching ``item_ids`` for each indexed row.

    ``hit_words`` holds the word positions covered by any benchmark n-gram. Both arrays are distinct and sorted.

    A document or item with null or empty text has no words. Items with a null ID contribute to ``hit_words`` but
    not to ``item_ids``, and items that share an ID count as one. Null document IDs and duplicate rows are
    preserved, and other columns are ignored. An empty benchmark produces no matches.
    """
    ngrams = benchmark_ngrams(benchmark, ngram_size)
    matches = lookup(find_phrases(index, ngrams), ngrams, "phrase")
    spans = collect_set(struct("start", "length"))
    positions = transform(
        spans, lambda span: sequence(span["start"], span["start"] + span["length"] - 1)
    )
    hits = matches.groupBy("document").agg(
        sort_array(array_distinct(flatten(positions))).alias("hit_words"),
        sort_array(collect_set("item_id")).alias("item_ids"),
    )
    array_columns = [
        coalesce(name, array()).alias(name) for name in ("hit_words", "item_ids")
    ]
    return (
        document_lengths(index)
        .join(hits, "document", "left")
        .select("document.doc_id", "n_words", *array_columns)
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, ngram_size: int = NGRAM_SIZE, slop: int = 0
) -> DataFrame:
    """Drop documents that contain a benchmark n-gram. A positive ``slop`` also matches lightly reworded passages."""
    return filter_by_document_key(
        docs,
        _find_matching_documents(docs, benchmark_ngrams(benchmark, ngram_size), slop),
        "left_anti",
    )


@keeping_only_result
def _find_matching_documents(
    docs: DataFrame, phrases: DataFrame, slop: int
) -> DataFrame:
    return find_phrases(build_index(docs), phrases, slop).select("document").distinct()
