"""Language identification using unigram models that marginalize over all segmentations of a text.

All languages share one fixed public vocabulary of byte-level subword pieces, and each has its own piece
probabilities (Kudo, "Subword regularization", 2018). A word's likelihood is the sum over all of its
segmentations, which the forward algorithm computes in a single pass. Pieces never cross word boundaries.
"""

from __future__ import annotations

import base64
import string
from collections.abc import Iterable, Iterator, Sequence
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    arrow_udf,
    col,
    get,
    lit,
    pmod,
    when,
    xxhash64,
)

from ordermart.llm.expressions import record
from ordermart.llm.tasks import (
    Words,
    offsets,
    cache_per_worker,
    slice_bounds,
    text_slices,
)
from ordermart.sources.scratch import materialize, temporary_results

UNDETERMINED = "und"

# Slices are large because each distinct word is scored once per slice. The forward pass uses smaller batches.
_SLICE_BYTES = 6 << 20
_MAX_BATCH_CELLS = 1 << 19
_MAX_WORD_LENGTH = 100
_FAMILIARITY_PRIOR_BYTES = 64
_SEPARATORS = (string.punctuation + string.digits).encode() + bytes(range(32))
_SEPARATORS_TO_SPACES = bytes.maketrans(_SEPARATORS, b" " * len(_SEPARATORS))


class Vocabulary:
    """A trie of byte-level pieces, rooted at node 0. Every single byte is a piece, so any text can be segmented."""

    def __init__(self, pieces: Iterable[bytes]):
        pieces = {*pieces, *(bytes([byte]) for byte in range(256))} - {b""}
        self.prefixes = sorted(
            {piece[:end] for piece in pieces for end in range(len(piece) + 1)}
        )
        prefix_to_node = {prefix: node for node, prefix in enumerate(self.prefixes)}
        self.is_piece = np.array([prefix in pieces for prefix in self.prefixes])
        self.depths = np.array([len(prefix) for prefix in self.prefixes])
        self._edges = pd.Index(
            [
                prefix_to_node[prefix[:-1]] * 256 + prefix[-1]
                for prefix in self.prefixes[1:]
            ]
        )

    @classmethod
    def from_tiktoken(cls, path: str) -> Vocabulary:
        """Load a tiktoken rank file, which has a base64-encoded piece and its rank on each line."""
        return cls(
            base64.b64decode(line.partition(b" ")[0])
            for line in Path(path).read_bytes().splitlines()
        )

    def children(self, nodes: np.ndarray, next_bytes: np.ndarray) -> np.ndarray:
        """Return each node's child for the corresponding next byte, or 0 if there is no such child."""
        return self._edges.get_indexer(nodes * 256 + next_bytes) + 1


class LanguageModel(NamedTuple):
    vocabulary: Vocabulary
    languages: list[str]
    priors: np.ndarray
    probabilities: np.ndarray
    """Piece probabilities indexed by [language, trie node]; 0 for nodes that are not pieces."""


class _ForwardState(NamedTuple):
    """The forward algorithm's state at one byte position, for all words long enough to reach it."""

    growth: np.ndarray
    """Scaling factors indexed by [language, word]: the prefix likelihood at this byte over that at the previous one."""
    words: np.ndarray
    nodes: np.ndarray
    shares: np.ndarray
    """Fraction of the prefix likelihood with the node as the last piece, indexed by [language, (word, node) pair]."""


def train_language_model(
    labeled_docs: DataFrame,
    vocabulary: Vocabulary,
    documents_per_language: int = 2000,
    iterations: int = 3,
    smoothing: float = 0.1,
) -> LanguageModel:
    """Fit piece probabilities to the ``text`` and ``lang`` columns using expectation maximization (EM).

    Languages with more than ``documents_per_language`` documents are downsampled to about that many by text hash,
    and the sample is deduplicated. Rows with a null language or no letters are ignored; if no rows remain, the
    model has no languages. Only expected counts are collected to the driver, at most one per language and piece.
    """
    labeled_docs = labeled_docs.where(col("lang").isNotNull() & _has_letter()).select(
        "lang", "text"
    )
    doc_counts = dict(sorted(labeled_docs.groupBy("lang").count().collect()))
    languages = list(doc_counts)
    priors = np.array(
        [count / sum(doc_counts.values()) for count in doc_counts.values()]
    )

    def build_model(counts: np.ndarray) -> LanguageModel:
        weights = counts + smoothing * vocabulary.is_piece
        return LanguageModel(
            vocabulary, languages, priors, weights / weights.sum(axis=1, keepdims=True)
        )

    model = build_model(np.zeros((len(languages), len(vocabulary.prefixes))))
    if not languages:
        return model
    language_id = (array_position(lit(languages), col("lang")) - 1).cast("int")
    hash_bucket = pmod(
        xxhash64("text"), get(lit(list(doc_counts.values())), language_id)
    )
    sample = labeled_docs.where(hash_bucket < documents_per_language).select(
        language_id.alias("language"), "text"
    )
    with temporary_results(labeled_docs.sparkSession):
        partial_counts = sample.distinct().mapInArrow(
            _count_words, "language int, word string, count long"
        )
        word_counts = materialize(
            partial_counts.groupBy("language", "word").agg(
                F.sum("count").alias("count")
            ),
            compression=None,
        )
        for _ in range(iterations):
            model = build_model(_expectation_step(word_counts, model))
    return model


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add each document's most likely language, ``lang_pred``, and its posterior probability, ``score``.

    Gibberish also gets a prediction, so ``familiar`` is added to detect it: the fraction of the text in words that are
    more likely under the predicted language than under an untrained model. It is smoothed toward 1 for short texts.

    Ties are broken by language sort order. Texts that are null or have no letters get ``und`` and zero scores, as do
    all texts if the model has no languages. Each row is scored on its text alone. Other columns pass through, except
    that existing columns with the three output names are replaced.
    """
    pred = _predict_language(docs.sparkSession, model)
    return docs.withColumns(
        {
            "lang_pred": pred["language"],
            "score": pred["score"],
            "familiar": pred["familiar"],
        }
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.5,
    min_familiar: float = 0.3,
    wanted: Sequence[str] | None = None,
) -> DataFrame:
    """Keep documents that meet both thresholds and are in a ``wanted`` language (default: any in the model).

    If the model has no languages, only texts without letters are dropped.
    """
    if not model.languages:
        return docs.where(_has_letter())
    pred = _predict_language(docs.sparkSession, model)
    meets_thresholds = (pred["score"] >= min_score) & (pred["familiar"] >= min_familiar)
    return docs.where(
        pred["language"].isin(*(wanted or model.languages)) & meets_thresholds
    )


def log_likelihoods(
    words: pa.Array, vocabulary: Vocabulary, probabilities: np.ndarray
) -> np.ndarray:
    """Return log-likelihoods indexed by [language, word], marginalized over all segmentations."""
    totals = np.zeros((len(probabilities), len(words)))
    for batch_indices in _batch_word_indices(words, len(probabilities)):
        batch_totals = np.zeros((len(probabilities), len(batch_indices)))
        for state in _forward(words.take(batch_indices), vocabulary, probabilities):
            batch_totals[:, : state.growth.shape[1]] += np.log(state.growth)
        totals[:, batch_indices] = batch_totals
    return totals


def expected_counts(
    words: pa.Array,
    word_counts: np.ndarray,
    vocabulary: Vocabulary,
    probabilities: np.ndarray,
) -> np.ndarray:
    """Compute expected piece counts for one language with forward-backward, weighting words by ``word_counts``."""
    piece_counts = np.zeros(len(probabilities))
    for batch_indices in _batch_word_indices(words, 1):
        batch_words = words.take(batch_indices)
        word_offsets = offsets(pc.binary_length(batch_words).to_numpy() + 1)
        # Backward pass: propagate the weight of the segmentations that split at each position to earlier boundaries.
        boundary_weights = np.zeros(word_offsets[-1])
        boundary_weights[word_offsets[1:] - 1] = word_counts[batch_indices]
        for end, state in reversed(
            list(enumerate(_forward(batch_words, vocabulary, probabilities[None]), 1))
        ):
            end_positions = word_offsets[state.words] + end
            weights = state.shares[0] * boundary_weights[end_positions]
            np.add.at(piece_counts, state.nodes, weights)
            boundary_weights[end_positions - vocabulary.depths[state.nodes]] += weights
    return piece_counts


def _batch_word_indices(words: pa.Array, num_languages: int) -> list[np.ndarray]:
    """Split word indices into batches of bounded size, ordered by descending word length."""
    order = np.argsort(-pc.binary_length(words).to_numpy(), kind="stable")
    return [
        order[rows]
        for rows in slice_bounds(
            words.take(order), max(_MAX_BATCH_CELLS // num_languages, 1)
        )
    ]


def _forward(
    words: pa.Array, vocabulary: Vocabulary, probabilities: np.ndarray
) -> Iterator[_ForwardState]:
    """Run the scaled forward algorithm on all words at once. Words must be sorted by descending length.

    Each (word, node) pair is a partial piece match. ``alpha`` is the likelihood of the prefix before that piece,
    relative to the word's likelihood so far. This scaling prevents underflow regardless of word length.
    """
    lengths = pc.binary_length(words).to_numpy()
    starts = offsets(lengths)
    word_bytes = np.frombuffer(words.buffers()[2], np.uint8)
    active_counts = len(words) - np.cumsum(np.bincount(lengths))[:-1]
    word_ids = nodes = np.zeros(0, np.int64)
    alpha = np.zeros((len(probabilities), 0))
    for position, num_active in enumerate(active_counts.tolist()):
        candidates = np.flatnonzero(word_ids < num_active)
        child_nodes = vocabulary.children(
            nodes[candidates], word_bytes[starts[word_ids[candidates]] + position]
        )
        matched = candidates[child_nodes > 0]
        start_nodes = vocabulary.children(
            np.zeros(num_active, np.int64), word_bytes[starts[:num_active] + position]
        )
        word_ids = np.concatenate([word_ids[matched], np.arange(num_active)])
        nodes = np.concatenate([child_nodes[child_nodes > 0], start_nodes])
        alpha = np.concatenate(
            [alpha.take(matched, axis=1), np.ones((len(alpha), num_active))], axis=1
        )

        path_probs = alpha * probabilities.take(nodes, axis=1)
        word_scales = np.stack(
            [np.bincount(word_ids, row, num_active) for row in path_probs]
        )
        path_scales = word_scales.take(word_ids, axis=1)
        alpha /= path_scales
        yield _ForwardState(word_scales, word_ids, nodes, path_probs / path_scales)


def _dictionary_encode_words(
    texts: pa.Array,
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the distinct words in ``texts``, plus the word index and text index of each occurrence.

    ASCII digits and punctuation act as separators. Words are lowercased and given a leading space to match the pieces.
    Text without spaces is split into words of ``_MAX_WORD_LENGTH`` so that the forward pass can vectorize over them.
    """
    texts = texts.fill_null("").take(np.arange(len(texts)))
    _, offsets_buffer, data_buffer = texts.buffers()
    normalized_buffer = pa.py_buffer(
        data_buffer.to_pybytes().translate(_SEPARATORS_TO_SPACES)
    )
    texts = pa.Array.from_buffers(
        texts.type, len(texts), [None, offsets_buffer, normalized_buffer]
    )
    words = Words(
        pc.replace_substring_regex(texts, f"[^ ]{{{_MAX_WORD_LENGTH}}}", r"\0 ")
    )
    encoded = pc.ascii_lower(words.values).dictionary_encode()
    distinct_words = pc.binary_join_element_wise(
        "", pc.utf8_lower(encoded.dictionary), " "
    )
    return (
        distinct_words,
        encoded.indices.to_numpy(),
        np.repeat(np.arange(len(texts)), words.counts),
    )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches, _SLICE_BYTES):
        distinct_words, word_ids, text_ids = _dictionary_encode_words(batch["text"])
        occurrences = pa.table(
            {"language": batch["language"].take(text_ids), "code": word_ids}
        )
        counts = occurrences.group_by(
            ["language", "code"], use_threads=False
        ).aggregate([([], "count_all")])
        columns = [
            counts["language"],
            distinct_words.take(counts["code"]),
            counts["count_all"],
        ]
        yield from pa.table(columns, names=["language", "word", "count"]).to_batches()


def _expectation_step(word_counts: DataFrame, model: LanguageModel) -> np.ndarray:
    get_model = cache_per_worker(word_counts.sparkSession, lambda: model)

    def count_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, _, _, probabilities = get_model()
        totals = np.zeros_like(probabilities)
        for batch in batches:
            for language_id in batch["language"].unique().tolist():
                group = batch.filter(pc.equal(batch["language"], language_id))
                counts = group["count"].to_numpy()
                totals[language_id] += expected_counts(
                    group["word"], counts, vocabulary, probabilities[language_id]
                )
        nonzero_cells = np.flatnonzero(totals)
        yield pa.record_batch(
            {"cell": nonzero_cells, "uses": totals.flat[nonzero_cells]}
        )

    piece_counts = np.zeros_like(model.probabilities)
    for cell, count in (
        word_counts.mapInArrow(count_pieces, "cell long, uses double")
        .groupBy("cell")
        .sum("uses")
        .collect()
    ):
        piece_counts.flat[cell] = count
    return piece_counts


def _has_letter() -> Column:
    return col("text").rlike(r"\p{L}")


def _predict_language(spark: SparkSession, model: LanguageModel) -> Column:
    undetermined = record(language=lit(UNDETERMINED), score=lit(0.0), familiar=lit(0.0))
    if not model.languages:
        return undetermined
    get_model = cache_per_worker(spark, lambda: model)

    @arrow_udf("language string, score double, familiar double")
    def predict(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                _predict_batch(texts[rows], get_model())
                for rows in slice_bounds(texts, _SLICE_BYTES)
            ]
        )

    return when(_has_letter(), predict("text")).otherwise(undetermined)


def _predict_batch(texts: pa.Array, model: LanguageModel) -> pa.StructArray:
    distinct_words, word_ids, text_ids = _dictionary_encode_words(texts)
    uniform_probs = model.vocabulary.is_piece / model.vocabulary.is_piece.sum()
    word_scores = log_likelihoods(
        distinct_words,
        model.vocabulary,
        np.vstack([model.probabilities, uniform_probs]),
    )
    log_probs = np.stack(
        [
            np.bincount(text_ids, scores[word_ids], len(texts))
            for scores in word_scores[:-1]
        ]
    )
    log_probs = log_probs + np.log(model.priors)[:, None]
    pred_ids = log_probs.argmax(axis=0)
    score = 1 / np.exp(log_probs - log_probs.max(axis=0)).sum(axis=0)

    lengths = pc.binary_length(distinct_words).to_numpy()[word_ids]
    is_unfamiliar = (word_scores <= word_scores[-1])[pred_ids[text_ids], word_ids]
    unfamiliar_bytes, total_bytes = (
        np.bincount(text_ids, weights, len(texts))
        for weights in (lengths * is_unfamiliar, lengths)
    )
    familiarity = 1 - unfamiliar_bytes / (total_bytes + _FAMILIARITY_PRIOR_BYTES)
    fields = {
        "language": pa.array(model.languages).take(pred_ids),
        "score": score.round(6),
        "familiar": familiarity.round(6),
    }
    return pa.record_batch(fields).to_struct_array()
