"""A positional inverted index with phrase and proximity search.

The index is partitioned by document: each task sorts its own postings by term, so building it needs no shuffle.
A search filters the posting lists before shuffling them. It intersects the lists of a phrase's two rarest terms
first, then checks the remaining terms only within the candidate documents.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    explode,
    get,
    inline,
    length,
    lit,
    octet_length,
    posexplode,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    xxhash64,
)

from ordermart.llm.documents import document_key, checkpoint_and_cleanup, text_or_empty
from ordermart.llm.expressions import TERM_PATTERN, ascii_lower, matches
from ordermart.operators.joins import lookup
from ordermart.sources.scratch import materialize

BROADCAST_BYTES = 32 << 20

_DOCUMENT_KEY_COLUMNS = ["doc_id", "revision"]
# Appended after each document's last word to record its length and ensure that empty documents have a posting.
_END_SENTINEL = ""
_ROW_BYTES = 64
_COMPRESSION = "zstd"

_JoinHint = Callable[[DataFrame], DataFrame]


def terms(text: Column) -> Column:
    """Tokenize text into index terms, lowercasing ASCII letters."""
    return matches(ascii_lower(text), TERM_PATTERN)


def build_index(docs: DataFrame, index_dir: str | None = None) -> DataFrame:
    """Write and return the postings of all documents: ``term``, ``doc_id``, ``revision`` and zero-based ``position``.

    Terms are stored as 64-bit hashes, which need no dictionary and sort and join much faster than strings.
    ``index_dir`` must not exist yet and defaults to a directory under ``spark.checkpoint.dir``. The index can be
    read back as Parquet and searched without the source documents.
    """
    keyed = docs.select(inline(array(document_key())), "text")
    words = posexplode(
        array_append(matches(text_or_empty(), TERM_PATTERN), _END_SENTINEL)
    ).alias("position", "word")
    term = xxhash64(ascii_lower(col("word"))).alias("term")
    postings = (
        keyed.select(*_DOCUMENT_KEY_COLUMNS, words)
        .select(term, *_DOCUMENT_KEY_COLUMNS, "position")
        .sortWithinPartitions("term")
    )
    if index_dir is None:
        return materialize(postings, _COMPRESSION)
    postings.write.parquet(index_dir, compression=_COMPRESSION)
    return docs.sparkSession.read.schema(postings.schema).parquet(index_dir)


def document_lengths(index: DataFrame) -> DataFrame:
    """Return the ``document`` key and word count (``n_words``) of every indexed row."""
    sentinels = index.filter(col("term") == xxhash64(lit(_END_SENTINEL)))
    return sentinels.select(
        struct(*_DOCUMENT_KEY_COLUMNS).alias("document"),
        col("position").cast("long").alias("n_words"),
    )


def find_phrases(
    index: DataFrame,
    phrases: DataFrame,
    slop: int = 0,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Return the ``document``, ``start`` and ``length`` in words of every occurrence of each ``phrase``.

    A phrase is one or more ``terms`` joined by single spaces. A positive ``slop`` enables proximity search: each
    term may be up to that many words from its expected position. Expected positions and ``start`` are anchored on
    the phrase's rarest term. Tables estimated at up to ``broadcast_bytes`` are broadcast; larger ones are shuffled.
    """
    phrases = checkpoint_and_cleanup(
        phrases.select("phrase").filter(length("phrase") > 0).distinct()
    )
    phrase_bytes = F.sum(
        2 * octet_length("phrase") + _ROW_BYTES * size(_hash_phrase_terms())
    )
    phrase_hint = _broadcast_if(phrases, phrase_bytes, broadcast_bytes)
    query_terms = phrase_hint(
        phrases.select(explode(_hash_phrase_terms()).alias("term")).distinct()
    )

    plans = checkpoint_and_cleanup(
        _rarest_pairs(
            phrases,
            lookup(index, query_terms, "term", "left_semi").groupBy("term").count(),
        )
    )
    candidates = checkpoint_and_cleanup(
        _intersect_rarest(index, plans, slop, phrase_hint)
    )

    document_hint = _broadcast_if(
        candidates,
        _ROW_BYTES * count_distinct(struct(*_DOCUMENT_KEY_COLUMNS)),
        broadcast_bytes,
    )
    candidate_postings = index.join(
        document_hint(candidates.select("revision").distinct()), "revision", "left_semi"
    )
    expected_terms = candidates.select(
        "*", posexplode(_hash_phrase_terms()).alias("offset", "term")
    )
    matched_terms = _filter_by_term_position(
        expected_terms,
        col("start") + col("offset"),
        slop,
        lookup(candidate_postings, query_terms, "term", "left_semi"),
    )
    match_counts = matched_terms.groupBy("phrase", *_DOCUMENT_KEY_COLUMNS, "start").agg(
        count("*").cast("int").alias("length")
    )
    full_matches = match_counts.filter(col("length") == size(_hash_phrase_terms()))
    return full_matches.select(
        "phrase", struct(*_DOCUMENT_KEY_COLUMNS).alias("document"), "start", "length"
    )


def _hash_phrase_terms() -> Column:
    return transform(split("phrase", " "), lambda term: xxhash64(term))


def _broadcast_if(df: DataFrame, estimated_bytes: Column, max_bytes: int) -> _JoinHint:
    return (
        broadcast
        if (df.agg(estimated_bytes).first()[0] or 0) <= max_bytes
        else lambda table: table
    )


def _rarest_pairs(phrases: DataFrame, frequencies: DataFrame) -> DataFrame:
    """Return each phrase's rarest ``term``, its ``offset``, the ``second`` rarest term and the ``gap`` between them."""
    phrase_terms = phrases.select(
        "phrase", posexplode(_hash_phrase_terms()).alias("offset", "term")
    )
    term_counts = lookup(phrase_terms, frequencies, "term", "left").fillna(0, "count")
    rarest_first = sort_array(collect_list(struct("count", "offset", "term")))
    ranked = term_counts.groupBy("phrase").agg(rarest_first.alias("slots"))
    rarest = get("slots", 0)
    second = coalesce(get("slots", 1), rarest)
    columns = [
        "phrase",
        rarest["term"],
        rarest["offset"],
        second["term"],
        second["offset"] - rarest["offset"],
    ]
    return (
        ranked.filter(rarest["count"] > 0)
        .select(columns)
        .toDF("phrase", "term", "offset", "second", "gap")
    )


def _intersect_rarest(
    index: DataFrame, plans: DataFrame, slop: int, join_hint: _JoinHint
) -> DataFrame:
    """Return start positions where a phrase's two rarest terms align. Each distinct pair is evaluated once."""
    pairs = plans.select("term", "second", "gap").distinct()
    renames = {"term": "rarest", "second": "term", "position": "at"}
    rarest_postings = lookup(index, join_hint(pairs), "term").withColumnsRenamed(
        renames
    )
    second_postings = lookup(
        index,
        join_hint(plans.select(col("second").alias("term")).distinct()),
        "term",
        "left_semi",
    )
    aligned = _filter_by_term_position(
        rarest_postings, col("at") + col("gap"), slop, second_postings
    )
    phrases = plans.withColumnsRenamed(renames)
    start = (col("at") - col("offset")).alias("start")
    return aligned.join(join_hint(phrases), ["rarest", "term", "gap"]).select(
        "phrase", *_DOCUMENT_KEY_COLUMNS, start
    )


def _filter_by_term_position(
    candidates: DataFrame, position: Column, slop: int, postings: DataFrame
) -> DataFrame:
    """Return the distinct candidates whose ``term`` occurs in their document within ``slop`` of ``position``."""
    probes = candidates.withColumn(
        "position", explode(sequence(position - slop, position + slop))
    )
    postings = postings.toDF(*(f"posted_{name}" for name in postings.columns))
    join_conditions = [
        col(name) == col(f"posted_{name}") for name in ("revision", "position", "term")
    ]
    matched = probes.join(
        postings,
        [col("doc_id").eqNullSafe(col("posted_doc_id")), *join_conditions],
        "left_semi",
    )
    return matched.drop("position").distinct()
