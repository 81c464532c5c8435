from __future__ import annotations

import re

import pytest
from hypothesis import HealthCheck, Phase, given, settings
from hypothesis import strategies as st

from ordermart.llm import jobs
from ordermart.llm.license_rules import RULES, Priority, Rule
from ordermart.llm.licenses import scan_licenses
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    load_sample_rows,
    terms,
    to_sorted_tuples,
)

NOTICES = {
    "Released under the MIT License.": ["mit"],
    'Licensed under the Apache License, Version 2.0 (the "License");': ["apache-2.0"],
    "This work is licensed under the GNU General Public License, version 3.": [
        "gpl-3.0"
    ],
    "See the GNU Lesser General Public License for more details.": ["lgpl"],
    "GNU AFFERO GENERAL PUBLIC LICENSE\n  Version 3, 19 November 2007": ["agpl-3.0"],
    "// SPDX-License-Identifier: GPL-2.0-or-later": ["gpl-2.0-or-later"],
    "Licensed under CC BY-NC-SA 4.0.": ["cc-by-nc-sa"],
    "https://creativecommons.org/licenses/by-sa/4.0/": ["cc-by-sa"],
    "Dual: MIT license or the 3-clause BSD license. All rights reserved.": [
        "all-rights-reserved",
        "bsd-3-clause",
        "mit",
    ],
    "Er kam mit dem Zug. Submit license plates; the apache helicopter; a summit licensed to kill.": [],
}


def generate_rule_examples(rule: Rule) -> set[str]:
    found = set()
    pattern = rule.pattern.replace(r"\w+", "word")

    @settings(
        max_examples=6,
        database=None,
        derandomize=True,
        phases=[Phase.generate],
        suppress_health_check=list(HealthCheck),
    )
    @given(st.from_regex(pattern, fullmatch=True))
    def collect(example: str) -> None:
        found.add(example)

    collect()
    return found


def detect_without_prefilter(text: str) -> list[tuple]:
    normalized = " ".join(terms(text))
    return [
        (
            rule.pattern,
            normalized.count(" ", 0, match.start()),
            normalized.count(" ", 0, match.end()) + 1,
        )
        for rule in RULES
        for match in re.finditer(rf"(?<!\S)(?:{rule.pattern})(?!\S)", normalized)
    ]


def test_notices_get_most_specific_label(spark):
    scanned = scan_licenses(documents(spark, list(enumerate(NOTICES)))).collect()
    assert {row.text: row.licenses for row in scanned} == NOTICES
    assert all(
        0 <= row.score <= 1 and bool(row.score) == bool(row.licenses) for row in scanned
    )


def test_every_rule_matches_and_keyword_prefilter_drops_no_matches(spark):
    assert len({rule.pattern for rule in RULES}) == len(RULES) > 200
    texts = [
        f"Before, ({example}); after"
        for rule in RULES
        for example in generate_rule_examples(rule)
    ]
    matched_patterns = set()
    for row in scan_licenses(documents(spark, list(enumerate(texts)))).collect():
        detected = [
            (detection.pattern, detection.start, detection.end)
            for detection in row.detections
        ]
        assert sorted(detected) == sorted(detect_without_prefilter(row.text)), row.text
        matched_patterns.update(pattern for pattern, _, _ in detected)
    assert matched_patterns == {rule.pattern for rule in RULES}


@pytest.mark.parametrize(
    ("signatures", "standing"),
    [
        ([("inner", Priority.TAG, "b"), ("outer", Priority.HINT, "a b c")], ["outer"]),
        (
            [("weak", Priority.NAME, "a b"), ("strong", Priority.VERSION, "a b")],
            ["strong"],
        ),
        (
            [("first", Priority.NAME, "a b"), ("second", Priority.NAME, "a b")],
            ["first"],
        ),
        (
            [("weak", Priority.NAME, "a b"), ("strong", Priority.VERSION, "b c")],
            ["strong"],
        ),
        (
            [("left", Priority.NAME, "a b"), ("right", Priority.NAME, "b c")],
            ["left", "right"],
        ),
        (
            [("left", Priority.NAME, "a b"), ("right", Priority.TAG, "c d")],
            ["left", "right"],
        ),
        (
            [
                ("all", Priority.HINT, "a b c d"),
                ("b", Priority.TAG, "b"),
                ("d", Priority.TAG, "d"),
            ],
            ["all"],
        ),
    ],
)
def test_overlaps_are_resolved(spark, signatures, standing):
    rules = [Rule(*signature, ("a",)) for signature in signatures]
    assert (
        scan_licenses(documents(spark, [(1, "A b c d")], 1), rules).first().licenses
        == standing
    )


def test_handles_edge_cases_and_repeated_notices(spark):
    rows = [*EDGE_CASE_ROWS, (9, "MIT License, " * 5000)]
    scanned = scan_licenses(documents(spark, rows)).collect()
    expected = [
        (doc_id, len(terms(text)), 5000 * (doc_id == 9), "extra")
        for doc_id, text in rows
    ]
    assert to_sorted_tuples(
        (row.doc_id, row.n_words, len(row.detections), row.term) for row in scanned
    ) == to_sorted_tuples(expected)
    assert scan_licenses(documents(spark, [])).collect() == []


def test_license_report_counts_every_literal_license_name(spark, data_dir):
    phrase_labels = {
        "mit license": "mit",
        "apache license": "apache",
        "general public license": "gpl",
    }
    report = {
        row.doc_id: row
        for row in jobs.license_report(spark, f"{data_dir}/sf0.01").collect()
    }
    for doc_id, text in load_sample_rows(data_dir):
        words = terms(text)
        phrases = [
            (start, " ".join(words[start : start + n]))
            for start in range(len(words))
            for n in (2, 3)
        ]
        matches = [
            (start, phrase_labels[phrase])
            for start, phrase in phrases
            if phrase in phrase_labels
        ]
        starts = {start for start, _ in matches}
        labels = sorted({label for _, label in matches})
        expected = (
            len(words),
            len(starts),
            min(starts, default=None),
            max(starts, default=None),
            ",".join(labels),
        )
        assert report[doc_id][1:6] == expected
        assert set(labels) <= set(report[doc_id].labels.split(","))
        assert ("cc-by-nc" in report[doc_id].labels) == ("CC BY-NC" in text)
