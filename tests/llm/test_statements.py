"""Compare each report with its reference SQL query on the columns that can be expressed in SQL."""

from __future__ import annotations

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from ordermart.llm import jobs
from ordermart.statements import load_statement
from tests.llm.corpora import EDGE_CASE_ROWS, load_sample_rows, to_sorted_tuples


@pytest.fixture(scope="module")
def source_dir(data_dir, tmp_path_factory) -> str:
    """Write the smallest sample plus edge-case documents and short or null benchmark items; return its directory."""
    corpus_dir = tmp_path_factory.mktemp("corpus")
    items = pq.read_table(f"{data_dir}/sf0.001/benchmark.parquet")[
        "text"
    ].to_pylist() + ["WORD", "two texts", None]
    texts = [
        text for _, text in (*load_sample_rows(data_dir, "sf0.001"), *EDGE_CASE_ROWS)
    ]
    pq.write_table(
        pa.table({"doc_id": range(len(texts)), "text": texts}),
        corpus_dir / "documents.parquet",
    )
    pq.write_table(
        pa.table({"item_id": range(len(items)), "text": items}),
        corpus_dir / "benchmark.parquet",
    )
    return str(corpus_dir)


@pytest.mark.parametrize(
    "job",
    [
        jobs.license_report,
        jobs.contamination_report,
        jobs.repeated_passage_report,
        jobs.quality_report,
    ],
    ids=lambda job: job.__name__,
)
def test_report_matches_reference_sql(spark, source_dir, job):
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark"):
            connection.execute(
                f"CREATE VIEW {table} AS SELECT * FROM '{source_dir}/{table}.parquet'"
            )
        expected = connection.sql(load_statement(job))
        assert to_sorted_tuples(
            job(spark, source_dir).select(expected.columns).collect()
        ) == to_sorted_tuples(expected.fetchall())
