"""Jobs that run each corpus operator on the full ``documents`` table with production settings, for auditing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    array_min,
    col,
    concat,
    concat_ws,
    crc32,
    lit,
    lower,
    lpad,
    octet_length,
    regexp_replace,
    sha2,
    size,
    transform,
    trim,
)

from ordermart.llm import (
    decontamination,
    language,
    licenses,
    line_rules,
    packing,
    postings,
    pseudonyms,
    secret_scan,
    sharding,
    simhash,
    substrings,
)
from ordermart.llm.documents import (
    select_id_and_text,
    read_benchmark,
    read_documents,
    text_or_empty,
    tokenizer_file_path,
)
from ordermart.llm.expressions import join_sorted_distinct
from ordermart.llm.license_rules import PLAIN_NAMES

TOKENIZER = "word_bpe_49k.json"
END_TOKEN = 2
LANGUAGE_VOCABULARY = "byte_bpe_multi_50k.tiktoken"
SHARDS = 24
PSEUDONYM_KEY_SETTING = "spark.ordermart.pseudonyms.secret"
# This key is public and provides no security. It only lets the job run on sample data when the setting above is unset.
SAMPLE_PSEUDONYM_KEY = "ordermart-sample-key"


def packing_manifest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report the position of each document chunk in the packed training sequences."""
    sequences = packing.pack_documents(
        read_documents(spark, source_dir), tokenizer_file_path(TOKENIZER), END_TOKEN
    )
    return packing.packed_pieces(sequences).drop("tokens")


def shard_manifest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report each document's shard and slot after a uniform shuffle, with its stored size and checksum.

    Shards are balanced by row count rather than bytes or keys, so placement after adding a shard is unpredictable.
    """
    sharded = sharding.shuffle_into_shards(
        select_id_and_text(read_documents(spark, source_dir)), SHARDS
    )
    return sharded.select(
        "doc_id",
        (octet_length(text_or_empty()).cast("long") + 8).alias("size"),
        crc32(text_or_empty().cast("binary")).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def license_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report the licenses detected in each document.

    The ``base`` columns cover matches of the three ``PLAIN_NAMES`` rules, even where a wider rule took precedence.
    """
    base_matches = F.filter(
        "detections",
        lambda match: match["pattern"].isin(*(rule.pattern for rule in PLAIN_NAMES)),
    )
    return licenses.scan_licenses(read_documents(spark, source_dir)).select(
        "doc_id",
        "n_words",
        size(base_matches).cast("long").alias("n_base"),
        array_min(base_matches["start"]).cast("long").alias("first_word"),
        array_max(base_matches["start"]).cast("long").alias("last_word"),
        join_sorted_distinct(base_matches["label"]).alias("base_labels"),
        join_sorted_distinct(concat(base_matches["label"], "licenses")).alias("labels"),
        "score",
    )


def language_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predict each document's language, with a quarter of documents ``held_out`` of training to measure accuracy."""
    docs = read_documents(spark, source_dir)
    is_held_out = (crc32(col("doc_id").cast("string").cast("binary")) % 4).eqNullSafe(2)
    vocabulary = language.Vocabulary.from_tiktoken(
        tokenizer_file_path(LANGUAGE_VOCABULARY)
    )
    model = language.train_language_model(docs.filter(~is_held_out), vocabulary)
    predictions = language.identify_languages(docs, model)
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score", "familiar"
    )


def pseudonymized_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pseudonymize the PII in each document using the key in ``spark.ordermart.pseudonyms.secret``."""
    key = spark.conf.get(PSEUDONYM_KEY_SETTING, SAMPLE_PSEUDONYM_KEY)
    pseudonymized = pseudonyms.pseudonymize(read_documents(spark, source_dir), key)
    n_replaced = size("personal_data").cast("long").alias("n_replaced")
    return pseudonymized.select(
        "doc_id", "text", n_replaced, _format_spans(col("personal_data")).alias("spans")
    )


def near_duplicate_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report each document's SimHash fingerprint and near-duplicate group."""
    groups = simhash.near_duplicate_groups(read_documents(spark, source_dir))
    return groups.select(
        "doc_id",
        lpad(lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
        "component_id",
    )


def contamination_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report the number of contaminated words and matching benchmark items for each document."""
    index = postings.build_index(read_documents(spark, source_dir))
    return decontamination.measure_contamination(
        index, read_benchmark(spark, source_dir)
    ).select(
        "doc_id",
        "n_words",
        size("hit_words").cast("long").alias("n_hit"),
        size("item_ids").cast("long").alias("n_items"),
        sha2(join_sorted_distinct(col("item_ids").cast("array<string>")), 256).alias(
            "items_sha256"
        ),
        (size("hit_words") > 0).alias("contaminated"),
    )


def repeated_passage_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report how many words per document are removed as duplicates of earlier documents, and a hash of the rest."""
    deduplicated = substrings.remove_repeated_passages(
        read_documents(spark, source_dir)
    )
    normalized_text = trim(regexp_replace(text_or_empty(), r"\s(?:\s+|(?<! ))", " "))
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def secret_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report the spans of secrets in each document, with counts and a hash of the fixed-pattern matches."""

    def filter_secrets(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    return secret_scan.find_secrets(read_documents(spark, source_dir)).select(
        "doc_id",
        *(
            size(filter_secrets(kind)).cast("long").alias(f"n_{kind}")
            for kind in secret_scan.PATTERN_KINDS
        ),
        sha2(_format_spans(filter_secrets(*secret_scan.PATTERN_KINDS)), 256).alias(
            "base_sha256"
        ),
        _format_spans(col("secrets")).alias("spans"),
    )


def quality_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report each document's quality metrics, how much line cleaning removed, and whether it passes the filter."""
    cleaned = line_rules.clean_lines(read_documents(spark, source_dir))
    metric_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    n_removed_lines = size("removed_lines").cast("long").alias("n_removed_lines")
    return cleaned.select(
        "doc_id", *metric_columns, "base_failed", "kept", n_removed_lines, "lost_chars"
    )


def _format_spans(spans: Column) -> Column:
    entries = transform(
        spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
    )
    return array_join(entries, ",")
