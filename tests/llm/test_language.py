from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from ordermart.llm import jobs, language
from ordermart.llm.documents import tokenizer_file_path
from ordermart.llm.language import Vocabulary
from tests.llm.corpora import EDGE_CASE_ROWS, documents, to_sorted_tuples

PIECES = [b"ab", b"ba", b"aba", b"abab", b"bbb", "é".encode()]
WORDS = ["a", "abab", "ababab", "bbbb", "cab", "éba", "babbbaba"]
SENTENCES = {
    "en": "the weather is nice and we are going to walk through the old town with our friends",
    "de": "das Wetter ist schön und wir gehen mit unseren Freunden durch die alte Stadt spazieren",
    "ru": "погода хорошая и мы идём гулять по старому городу с нашими друзьями",
}


def enumerate_segmentations(word: bytes, piece_probs: dict[bytes, float]):
    if not word:
        yield []
    for end in range(1, len(word) + 1):
        if piece_probs.get(word[:end]):
            yield from (
                [word[:end], *rest]
                for rest in enumerate_segmentations(word[end:], piece_probs)
            )


@pytest.fixture(scope="module")
def toy():
    vocabulary = Vocabulary(PIECES)
    weights = (
        np.random.default_rng(1).random((2, len(vocabulary.prefixes)))
        * vocabulary.is_piece
    )
    return vocabulary, weights / weights.sum(axis=1, keepdims=True)


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.from_tiktoken(tokenizer_file_path(jobs.LANGUAGE_VOCABULARY))


@pytest.fixture(scope="module")
def model(spark, vocabulary):
    rows = [*SENTENCES.items(), (None, "ignored"), ("xx", None), ("yy", "123 !")]
    return language.train_language_model(
        spark.createDataFrame(rows, "lang string, text string"), vocabulary
    )


def test_forward_algorithm_sums_all_segmentations(toy):
    vocabulary, probabilities = toy
    for scores, row in zip(
        language.log_likelihoods(pa.array(WORDS), vocabulary, probabilities),
        probabilities,
    ):
        piece_probs = dict(zip(vocabulary.prefixes, row))
        segmentations = [
            enumerate_segmentations(word.encode(), piece_probs) for word in WORDS
        ]
        likelihoods = [
            sum(math.prod(map(piece_probs.get, path)) for path in paths)
            for paths in segmentations
        ]
        assert scores == pytest.approx(np.log(likelihoods))


def test_expected_counts_weight_segmentations_by_probability(toy):
    vocabulary, (probabilities, _) = toy
    piece_probs = dict(zip(vocabulary.prefixes, probabilities))
    expected = dict.fromkeys(piece_probs, 0.0)
    for count, word in enumerate(WORDS, 1):
        paths = [
            (path, math.prod(map(piece_probs.get, path)))
            for path in enumerate_segmentations(word.encode(), piece_probs)
        ]
        for path, prob in paths:
            for piece in path:
                expected[piece] += count * prob / sum(prob for _, prob in paths)
    actual = language.expected_counts(
        pa.array(WORDS), np.arange(len(WORDS)) + 1, vocabulary, probabilities
    )
    assert actual == pytest.approx(list(expected.values()))


def test_very_long_word_does_not_underflow(toy):
    vocabulary, probabilities = toy
    scores = language.log_likelihoods(pa.array(["c" * 3000]), vocabulary, probabilities)
    assert scores[:, 0] == pytest.approx(
        3000 * np.log(probabilities[:, vocabulary.prefixes.index(b"c")])
    )


def test_prediction_uses_full_text(spark, model):
    mostly_german = "the old town " * 50 + "die alte Stadt " * 500
    rows = [
        (1, "WE WALK WITH THE FRIENDS"),
        (2, "Мы идём по городу!"),
        (3, mostly_german),
    ]
    assert model.languages == ["de", "en", "ru"]
    predictions = (
        language.identify_languages(documents(spark, rows), model)
        .select("doc_id", "lang_pred")
        .collect()
    )
    assert dict(predictions) == {1: "en", 2: "ru", 3: "de"}
    russian_df = language.filter_by_language(
        documents(spark, rows), model, wanted=["ru"]
    )
    assert [row.doc_id for row in russian_df.collect()] == [2]


def test_long_text_without_spaces_is_not_truncated(spark, model):
    text = "theoldtown" * 1000 + "diealtestadt" * 200_000
    assert (
        language.identify_languages(documents(spark, [(1, text)]), model)
        .first()
        .lang_pred
        == "de"
    )


def test_texts_in_unknown_languages_are_rejected(spark, vocabulary):
    training_rows = [
        (lang, f"{sentence} " * 20_000) for lang, sentence in SENTENCES.items()
    ]
    model = language.train_language_model(
        spark.createDataFrame(training_rows, "lang string, text string"), vocabulary
    )
    texts = [
        "the old town, or 旧市街",
        "天気が良いので 旧市街を 歩きます",
        "ο καιρός είναι καλός",
        "qzx vkj jjq xwv",
    ]
    docs = documents(spark, [*enumerate(f"{text} " * 20 for text in texts), (9, "Zyx")])
    assert sorted(
        row.doc_id for row in language.filter_by_language(docs, model).collect()
    ) == [0, 9]


def test_edge_case_rows_are_undetermined_iff_they_have_no_letters(spark, model):
    rows = [*EDGE_CASE_ROWS, (9, "12 € 😀 ...")]
    predictions = language.identify_languages(documents(spark, rows), model).collect()
    assert to_sorted_tuples(
        (row.doc_id, row.text) for row in predictions
    ) == to_sorted_tuples(rows)
    for row in predictions:
        has_letter = any(map(str.isalpha, row.text or ""))
        assert row.lang_pred in (model.languages if has_letter else ["und"])
        assert 0.33 < row.score <= 1 if has_letter else row.score == 0
    assert language.identify_languages(documents(spark, []), model).collect() == []


def test_ties_are_broken_alphabetically(spark, vocabulary):
    same_text_df = spark.createDataFrame(
        [("b", "same text"), ("a", "same text")], "lang string, text string"
    )
    model = language.train_language_model(same_text_df, vocabulary, iterations=1)
    assert {
        (row.lang_pred, row.score)
        for row in language.identify_languages(same_text_df, model).collect()
    } == {("a", 0.5)}


def test_model_without_labels_rejects_only_texts_without_letters(spark, vocabulary):
    docs = documents(spark, [(1, "text"), (2, "123"), (3, None)]).withColumn(
        "lang", lit(None).cast("string")
    )
    model = language.train_language_model(docs, vocabulary)
    assert {
        row.lang_pred for row in language.identify_languages(docs, model).collect()
    } == {"und"}
    assert [
        row.doc_id for row in language.filter_by_language(docs, model).collect()
    ] == [1]


def test_accuracy_on_held_out_documents(spark, data_dir):
    table = pq.read_table(f"{data_dir}/sf0.01/documents.parquet")
    labels = dict(zip(table["doc_id"].to_pylist(), table["lang"].to_pylist()))
    held_out = [
        row
        for row in jobs.language_report(spark, f"{data_dir}/sf0.01").collect()
        if row.held_out
    ]
    assert 0.2 < len(held_out) / len(labels) < 0.3
    assert np.mean([row.lang_pred == labels[row.doc_id] for row in held_out]) > 0.95
