from __future__ import annotations

import random
import re

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from ordermart.llm import jobs
from ordermart.llm.__main__ import main
from ordermart.llm.documents import (
    read_documents,
    checkpoint_and_cleanup,
    tokenizer_file_path,
)
from tests.llm.corpora import EDGE_CASE_ROWS, to_sorted_tuples

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "row": pa.string(),
        "n_chars": pa.int64(),
    }
)
QUESTION = "Which river runs through the old town and under how many of its bridges?"


def write_tables(directory, rows) -> str:
    records = [
        dict(
            zip(DOCUMENTS_SCHEMA.names, (doc_id, text, "en", "extra", len(text or "")))
        )
        for doc_id, text in rows
    ]
    pq.write_table(
        pa.Table.from_pylist(records, DOCUMENTS_SCHEMA), directory / "documents.parquet"
    )
    pq.write_table(
        pa.table({"item_id": [1], "text": [QUESTION]}), directory / "benchmark.parquet"
    )
    return str(directory)


def generate_document_text(seed: int) -> str:
    vocabulary = "the a cat dog bird sees hears finds near under tree house".split()
    return " ".join(random.Random(seed).choices(vocabulary, k=300))


def test_each_stage_removes_only_expected_content(spark, tmp_path):
    # The password is a dummy test value.
    injected_texts = [
        generate_document_text(1),
        generate_document_text(1).upper(),
        f"{generate_document_text(2)} {QUESTION}",
        f"{generate_document_text(3)} password=hunter22",
    ]
    source_dir = write_tables(
        tmp_path, [*EDGE_CASE_ROWS, *enumerate(injected_texts, 20)]
    )
    retained_ids = [4, 5, 6, 7, 8, 8, None, -(2**62), 20, 23]
    docs_df = read_documents(spark, source_dir)
    for (_, stage), ids_dropped_later in zip(
        corpus_pipeline.STAGES, [[7, 21, 22], [22], [], []]
    ):
        stage_df = checkpoint_and_cleanup(stage(spark, docs_df, source_dir))
        assert stage_df.dtypes == docs_df.dtypes
        assert to_sorted_tuples(
            stage_df.select("doc_id").collect()
        ) == to_sorted_tuples([doc_id] for doc_id in retained_ids + ids_dropped_later)
        docs_df = stage_df

    pieces = (
        corpus_pipeline.STAGES[-1][1](spark, docs_df, source_dir)
        .orderBy("start")
        .collect()
    )
    assert {piece.doc_id for piece in pieces} == set(retained_ids)
    tokens = np.frombuffer(
        b"".join(piece.tokens for piece in pieces if piece.doc_id == 23), "<u4"
    ).tolist()
    assert (
        tokens[:-1]
        == Tokenizer.from_file(tokenizer_file_path(jobs.TOKENIZER))
        .encode(f"{generate_document_text(3)} [REDACTED]")
        .ids
    )


def test_empty_corpus_produces_empty_output(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_tables(tmp_path, [])).collect() == []


def test_pipeline_handles_heavy_duplication_and_nulls(spark, tmp_path):
    texts = [
        generate_document_text(0 if doc_id % 3 == 0 else doc_id) for doc_id in range(90)
    ]
    table = {
        "doc_id": range(90),
        "text": texts,
        "lang": ["en", None] * 45,
        "row": [None] * 90,
        "n_chars": [None] * 90,
    }
    pq.write_table(pa.table(table, DOCUMENTS_SCHEMA), tmp_path / "documents.parquet")
    pq.write_table(
        pa.table({"item_id": [1, None], "text": [None, texts[1]]}),
        tmp_path / "benchmark.parquet",
    )
    packed_ids = {
        piece.doc_id for piece in corpus_pipeline.run(spark, str(tmp_path)).collect()
    }
    assert packed_ids == {0, *(doc_id for doc_id in range(2, 90) if doc_id % 3)}


def test_job_runs_from_cli(spark, tmp_path):
    main(
        [
            "license_report",
            write_tables(tmp_path, [(1, "MIT License"), (2, None)]),
            str(tmp_path / "report"),
        ]
    )
    assert dict(
        spark.read.parquet(str(tmp_path / "report"))
        .select("doc_id", "labels")
        .collect()
    ) == {1: "mit", 2: ""}


@pytest.mark.parametrize(
    ("job", "exchanges"),
    [
        (jobs.license_report, 0),
        (jobs.pseudonymized_texts, 0),
        (jobs.quality_report, 0),
        (jobs.shard_manifest, 3),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_native_jobs_have_no_python_udfs_or_extra_shuffles(
    spark, data_dir, capsys, job, exchanges
):
    job(spark, f"{data_dir}/sf0.001").explain()
    plan = capsys.readouterr().out
    assert not re.search("Python|Pandas|Arrow|ExistingRDD|Cartesian", plan)
    assert plan.count("Exchange hashpartitioning") == exchanges
