from __future__ import annotations

import random
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from ordermart.llm import jobs
from ordermart.llm.decontamination import measure_contamination, drop_contaminated
from ordermart.llm.postings import build_index, find_phrases
from ordermart.session import configured
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    load_sample_rows,
    sha256,
    terms,
    to_sorted_tuples,
)


def brute_force_contamination(rows, items) -> list[tuple]:
    ngram_index = defaultdict(set)
    for item_id, text in items:
        tokens = terms(text)
        for start in range(max(len(tokens) - 9, min(len(tokens), 1))):
            ngram_index[tuple(tokens[start : start + 10])].add(item_id)
    results = []
    for doc_id, text in rows:
        tokens = terms(text)
        matched_positions = set()
        matched_ids = set()
        for length in set(map(len, ngram_index)):
            for start in range(len(tokens) - length + 1):
                if item_ids := ngram_index.get(tuple(tokens[start : start + length])):
                    matched_positions.update(range(start, start + length))
                    matched_ids |= item_ids - {None}
        results.append(
            (doc_id, len(tokens), sorted(matched_positions), sorted(matched_ids))
        )
    return results


def benchmark(spark, items):
    return spark.createDataFrame(items, "item_id long, text string").selectExpr(
        "*", "'extra' AS phrase"
    )


def test_dense_overlaps_and_edge_cases_match_brute_force(spark):
    rng = random.Random(1)
    rows = [
        *EDGE_CASE_ROWS,
        *(
            (doc_id, generate_text(rng, rng.randrange(200), 2))
            for doc_id in range(20, 60)
        ),
    ]
    items = [
        (item_id, generate_text(rng, rng.randrange(6, 14), 2))
        for item_id in range(5, 15)
    ]
    items += [
        (1, None),
        (2, "?!"),
        (3, "WORD"),
        (3, "Id, at"),
        (None, "the same-row"),
        (4, "İstanbul"),
    ]
    items += [
        (4, "İstanbul"),
        (30, "istanbul"),
        (31, "one id"),
        (32, "w0 " * 12),
        (33, "w3x3 w4x4 w5x5"),
    ]
    actual = measure_contamination(
        build_index(documents(spark, rows)), benchmark(spark, items)
    ).collect()
    assert to_sorted_tuples(actual) == to_sorted_tuples(
        brute_force_contamination(rows, items)
    )


def test_empty_tables(spark):
    assert (
        measure_contamination(
            build_index(documents(spark, [])), benchmark(spark, [(1, "a b")])
        ).collect()
        == []
    )
    actual = measure_contamination(
        build_index(documents(spark, [(1, "a b")])), benchmark(spark, [])
    ).collect()
    assert to_sorted_tuples(actual) == [(1, 2, [], [])]


@pytest.mark.parametrize(
    ("slop", "broadcast_bytes", "expected"),
    [(0, 0, {1}), (1, 1 << 20, {1, 2, 3}), (3, 0, {1, 2, 3, 4})],
)
def test_stored_index_supports_proximity_search(
    spark, tmp_path, slop, broadcast_bytes, expected
):
    texts = [
        "so red fox ran",
        "red old fox ran",
        "red ran fox",
        "red x x x fox ran",
        "red fox",
        "fox ran fox ran",
    ]
    build_index(documents(spark, list(enumerate(texts, 1))), str(tmp_path / "index"))
    phrases = spark.createDataFrame(
        [("red fox ran",), ("never seen",), (None,)], "phrase string"
    )
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        matches = find_phrases(
            spark.read.parquet(str(tmp_path / "index")), phrases, slop, broadcast_bytes
        ).collect()
    assert {(row.document.doc_id, row.start) for row in matches} == {
        (doc_id, int(doc_id == 1)) for doc_id in expected
    }


def test_only_contaminated_rows_are_dropped(spark):
    docs = documents(spark, EDGE_CASE_ROWS)
    clean_df = drop_contaminated(
        docs, benchmark(spark, [(1, "no id"), (2, "two texts"), (3, "same row")])
    )
    assert clean_df.columns == docs.columns
    dropped = {EDGE_CASE_ROWS[i] for i in (6, 8, 10)}
    assert to_sorted_tuples(row[:2] for row in clean_df.collect()) == to_sorted_tuples(
        row for row in EDGE_CASE_ROWS if row not in dropped
    )


def test_contamination_report_matches_brute_force(spark, data_dir):
    items = [
        tuple(item.values())
        for item in pq.read_table(f"{data_dir}/sf0.01/benchmark.parquet").to_pylist()
    ]
    expected = [
        (
            doc_id,
            num_tokens,
            len(positions),
            len(ids),
            sha256(",".join(sorted(map(str, ids)))),
            bool(positions),
        )
        for doc_id, num_tokens, positions, ids in brute_force_contamination(
            load_sample_rows(data_dir), items
        )
    ]
    assert any(row[-1] for row in expected)
    assert to_sorted_tuples(
        jobs.contamination_report(spark, f"{data_dir}/sf0.01").collect()
    ) == to_sorted_tuples(expected)
