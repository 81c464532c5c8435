from __future__ import annotations

import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ordermart.llm import jobs
from ordermart.llm.recompression import find_landmarks
from ordermart.llm.substrings import remove_repeated_passages
from ordermart.session import configured
from tests.helpers import get_executed_plan
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    load_sample_rows,
    sha256,
    to_sorted_tuples,
    words,
)

SMALL_VOCAB_SEQUENCES = st.lists(st.integers(1, 3), max_size=30)


def brute_force_duplicate_substrings(rows, window: int) -> list[tuple]:
    def iter_ngrams(doc_words: list[str]):
        return (
            (i, tuple(doc_words[i : i + window]))
            for i in range(len(doc_words) - window + 1)
        )

    first_seen = {}
    for doc_id, text in sorted(row for row in rows if None not in row):
        for _, ngram in iter_ngrams(words(text)):
            first_seen.setdefault(ngram, doc_id)
    results = []
    for doc_id, text in rows:
        doc_words = words(text)
        starts = [
            i
            for i, ngram in iter_ngrams(doc_words)
            if doc_id is not None and first_seen[ngram] < doc_id
        ]
        removed = {start + offset for start in starts for offset in range(window)}
        results.append(
            (
                doc_id,
                len(doc_words),
                len(removed),
                [word for i, word in enumerate(doc_words) if i not in removed],
            )
        )
    return results


@settings(max_examples=400, deadline=None, database=None)
@given(
    SMALL_VOCAB_SEQUENCES,
    SMALL_VOCAB_SEQUENCES,
    SMALL_VOCAB_SEQUENCES,
    st.integers(1, 4),
)
def test_passage_landmarks_are_independent_of_context(
    prefix, passage, suffix, min_words
):
    def get_passage_landmarks(text: list[int], offset: int) -> set[tuple]:
        landmarks = zip(
            *(
                column.tolist()
                for column in find_landmarks(np.array(text, np.uint64), min_words, 13)
            )
        )
        shifted = [
            (landmark_id, start - offset, end - offset)
            for landmark_id, start, end in landmarks
        ]
        return {
            (landmark_id, start, end)
            for landmark_id, start, end in shifted
            if 0 <= start < end <= len(passage)
        }

    assert get_passage_landmarks(
        prefix + passage + suffix, len(prefix)
    ) == get_passage_landmarks(passage, 0)


def test_landmarks_are_sparse_but_cover_most_windows():
    _, starts, ends = find_landmarks(
        np.random.default_rng(1).integers(0, 2**60, 20_000).astype(np.uint64), 3, 13
    )
    assert len(starts) < 0.25 * 20_000
    assert (
        len(
            {
                window_start
                for start, end in zip(starts, ends)
                for window_start in range(end - 13, start + 1)
            }
        )
        > 0.9 * 20_000
    )


@pytest.mark.parametrize("window", [1, 5, 13, 50])
def test_removal_matches_brute_force_on_injected_duplicates_runs_and_edge_cases(
    spark, window
):
    rng = random.Random(window)
    texts = [
        generate_text(rng, rng.randrange(150), vocab_size)
        for vocab_size in (1, 2, 3, 5000)
        for _ in range(15)
    ]
    for _ in range(80):
        source = words(rng.choice(texts))
        passage = source[rng.randrange(len(source) + 1) :][
            : rng.randint(window - 1, 2 * window)
        ]
        texts.append(
            generate_text(rng, rng.randrange(20))
            + "\n"
            + "\t ".join(passage)
            + " "
            + generate_text(rng, rng.randrange(20))
        )
    rng.shuffle(texts)
    rows = [
        *EDGE_CASE_ROWS,
        *enumerate(texts, 20),
        (None, texts[0]),
        (8, EDGE_CASE_ROWS[6][1]),
        (999, EDGE_CASE_ROWS[5][1]),
    ]
    actual = remove_repeated_passages(documents(spark, rows), window).collect()
    assert to_sorted_tuples(
        (*row[:3], words(row.text)) for row in actual
    ) == to_sorted_tuples(brute_force_duplicate_substrings(rows, window))


def test_removal_preserves_whitespace_in_remaining_text(spark):
    rows = [(2, "Title\n\na b\nc  end.\n"), (1, " a b c a b c"), (3, None)]
    actual = remove_repeated_passages(documents(spark, rows), 3).collect()
    assert sorted(actual) == [
        (1, 6, 0, " a b c a b c"),
        (2, 5, 3, "Title\n\nend.\n"),
        (3, 0, 0, None),
    ]
    assert remove_repeated_passages(documents(spark, [])).collect() == []


def test_texts_are_shuffled_once(spark, data_dir):
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        report_df = jobs.repeated_passage_report(spark, f"{data_dir}/sf0.001")
        report_df.collect()
    assert (
        len(re.findall(r"FileScan parquet \[[^\]]*text#", get_executed_plan(report_df)))
        == 1
    )


def test_report_matches_brute_force(spark, data_dir):
    expected = [
        (*counts, sha256(" ".join(retained_words)))
        for *counts, retained_words in brute_force_duplicate_substrings(
            load_sample_rows(data_dir), 13
        )
    ]
    assert to_sorted_tuples(
        jobs.repeated_passage_report(spark, f"{data_dir}/sf0.01").collect()
    ) == to_sorted_tuples(expected)
