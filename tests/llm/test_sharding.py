from __future__ import annotations

import math
import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

from ordermart.llm import jobs
from ordermart.llm.sharding import (
    sample_communication_matrix,
    sample_hypergeometric,
    shuffle_into_shards,
    write_shards,
)
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    load_sample_rows,
    to_sorted_tuples,
)


def assert_exact_shards(rows, num_shards: int) -> None:
    assert sorted((row.slot, row.shard) for row in rows) == [
        divmod(i, num_shards) for i in range(len(rows))
    ]


def test_samples_follow_hypergeometric_distribution():
    rng = np.random.default_rng(1)
    counts = Counter(sample_hypergeometric(7, 5, 8, rng) for _ in range(8000))
    for successes in range(9):
        probability = (
            math.comb(7, successes) * math.comb(5, 8 - successes) / math.comb(12, 8)
        )
        assert counts[successes] / 8000 == pytest.approx(probability, abs=0.02)


def test_large_population_samples_have_expected_mean_and_stddev():
    rng = np.random.default_rng(2)
    samples = [
        sample_hypergeometric(10**10, 3 * 10**10, 10**6, rng) for _ in range(500)
    ]
    assert np.mean(samples) == pytest.approx(250_000, abs=80)
    assert np.std(samples) == pytest.approx(math.sqrt(10**6 * 3 / 16), rel=0.15)


def test_communication_matrix_has_exact_row_and_column_sums():
    matrix = sample_communication_matrix(
        [0, 1, 700, 299], [334, 333, 333, 0], np.random.default_rng(3)
    )
    assert matrix.min() == 0
    assert (matrix.sum(1).tolist(), matrix.sum(0).tolist()) == (
        [0, 1, 700, 299],
        [334, 333, 333, 0],
    )


def test_shuffle_is_uncorrelated_with_input_order_and_deterministic_per_seed(spark):
    input_df = spark.range(6000, numPartitions=5)
    rows = shuffle_into_shards(input_df, 7, seed=4).collect()
    assert_exact_shards(rows, 7)
    correlations = np.corrcoef(np.array(rows).T)
    assert abs(correlations[0, 1:]).max() < 0.05
    assert sorted(rows) == sorted(shuffle_into_shards(input_df, 7, seed=4).collect())
    assert sorted(rows) != sorted(shuffle_into_shards(input_df, 7, seed=5).collect())


@pytest.mark.parametrize(
    ("rows", "shards"),
    [(EDGE_CASE_ROWS, 4), (EDGE_CASE_ROWS, 24), (EDGE_CASE_ROWS, 1), ([], 3)],
)
def test_sharding_preserves_edge_case_rows(spark, rows, shards):
    sharded_rows = shuffle_into_shards(documents(spark, rows), shards).collect()
    assert_exact_shards(sharded_rows, shards)
    assert to_sorted_tuples(
        (row.doc_id, row.text) for row in sharded_rows
    ) == to_sorted_tuples(rows)
    assert all(row["tag"] == row["row"] == "extra" for row in sharded_rows)


def test_written_shards_are_in_slot_order(spark, tmp_path):
    write_shards(shuffle_into_shards(spark.range(500), 3), str(tmp_path / "shards"))
    for shard, size in enumerate([167, 167, 166]):
        files = sorted(tmp_path.glob(f"shards/shard={shard}/*.parquet"))
        assert [
            slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
        ] == list(range(size))


def test_manifest_covers_all_documents(spark, data_dir):
    rows = jobs.shard_manifest(spark, f"{data_dir}/sf0.01").collect()
    assert_exact_shards(rows, jobs.SHARDS)
    expected = [
        (doc_id, len(text.encode()) + 8, zlib.crc32(text.encode()))
        for doc_id, text in load_sample_rows(data_dir)
    ]
    assert to_sorted_tuples(row[:3] for row in rows) == to_sorted_tuples(expected)
