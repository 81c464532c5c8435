from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pyarrow.parquet as pq

from ordermart.llm import jobs
from ordermart.llm.line_rules import clean_lines, filter_clean_documents
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    load_sample_rows,
    to_sorted_tuples,
    words,
)

METRIC_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]
LABELED_LINES = {
    "Home | News | Sport | Weather.": "navigation",
    "« Back to top": "navigation",
    "The river rose overnight, and by morning the lower town stood under water.": None,
    " ": None,
    "This site uses cookies.": "boilerplate",
    "BUY!!! NOW!!! $$$.": "clutter",
    "“Nobody was hurt,” said the mayor, “and the shops reopen on Monday.” \r": None,
    "Related stories": "unterminated",
    "It rained. The dam held. The bridge did not. Photo: staff": None,
}


def expected_metrics(text: str | None) -> tuple:
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngrams = [tuple(tokens[i : i + 5]) for i in range(len(tokens) - 4)]
    ngram_counts = Counter(ngrams)
    num_repeated = len(
        {
            i + offset
            for i, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(5)
        }
    )
    counts = (
        len(tokens),
        len("".join(tokens)),
        len(re.findall("[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
    )
    return (
        *counts,
        num_repeated,
        len(tokens) < 10 or 100 * num_repeated > 20 * len(tokens),
    )


def test_removed_lines_report_first_failed_rule(spark):
    result = clean_lines(
        documents(spark, [(1, "\n".join(LABELED_LINES))]), max_lost_percent=50
    ).first()
    assert dict(result.removed_lines) == {
        i: rule for i, rule in enumerate(LABELED_LINES.values()) if rule
    }
    assert result.clean_text == "\n".join(
        line for line, rule in LABELED_LINES.items() if not rule
    )
    assert result.lost_chars == sum(
        len("".join(words(line))) for line, rule in LABELED_LINES.items() if rule
    )
    assert result.kept


def test_filter_preserves_schema_and_returns_cleaned_text(spark):
    docs = documents(
        spark, [(1, "\n".join(LABELED_LINES)), (2, "Too short."), (3, None)]
    )
    filtered_df = filter_clean_documents(docs, max_lost_percent=50)
    assert filtered_df.dtypes == docs.dtypes
    expected_text = "\n".join(line for line, rule in LABELED_LINES.items() if not rule)
    assert [(row.doc_id, row.text, row.kept) for row in filtered_df.collect()] == [
        (1, expected_text, "extra")
    ]


def test_max_lost_percent_is_inclusive(spark):
    sentence = "a b c d e f g h i j k l m."
    cleaned_df = clean_lines(
        documents(spark, [(1, f"{sentence}\nsix ish"), (2, f"{sentence}\nseven so")])
    )
    assert dict(cleaned_df.select("doc_id", "kept").collect()) == {1: True, 2: False}


def test_metrics_for_edge_case_and_repetitive_rows(spark):
    rng = random.Random(1)
    texts = [
        generate_text(rng, length, 2).replace("w0 w1 ", "w0\nw1|\n\n")
        for length in range(40)
    ] + ["a " * 5, "a " * 6]
    rows = [*EDGE_CASE_ROWS, *enumerate(texts, 20)]
    actual = clean_lines(documents(spark, rows)).collect()
    assert to_sorted_tuples(
        (row.doc_id, row.text) for row in actual
    ) == to_sorted_tuples(rows)
    for row in actual:
        assert tuple(row[name] for name in METRIC_COLUMNS) == expected_metrics(row.text)
        assert not (row.kept and row.base_failed) and (row.clean_text is None) == (
            row.text is None
        )
    assert clean_lines(documents(spark, [])).collect() == []


def test_quality_report_matches_expected_metrics_and_agrees_with_labels(
    spark, data_dir
):
    report = {
        row.doc_id: row
        for row in jobs.quality_report(spark, f"{data_dir}/sf0.01").collect()
    }
    assert all(
        report[doc_id][1:7] == expected_metrics(text)
        for doc_id, text in load_sample_rows(data_dir)
    )
    labels = pq.read_table(f"{data_dir}/sf0.01/labels.parquet").to_pylist()
    labeled_rows = [(report[label["doc_id"]], label["quality"]) for label in labels]
    assert (
        np.mean(
            [
                row.kept
                for row, is_high_quality in labeled_rows
                if is_high_quality and not row.base_failed
            ]
        )
        > 0.95
    )
    assert (
        np.mean(
            [row.kept for row, is_high_quality in labeled_rows if not is_high_quality]
        )
        < 0.3
    )
