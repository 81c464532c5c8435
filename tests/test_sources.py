from __future__ import annotations

import csv
import gzip
from decimal import Decimal
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from ordermart import schemas
from ordermart.session import configured, run_concurrently
from ordermart.sources import csv_files
from ordermart.sources.batches import BatchTable, KeyedTable, RunningTotals
from ordermart.sources.scratch import (
    keeping_only_result,
    materialize,
    scratch_folder,
    temporary_results,
)
from tests import shops
from tests.helpers import (
    create_feed_dfs,
    create_df,
    sort_rows,
    rows_of,
    track_scanned_rows,
)

PAYMENT_HEADER = ",".join(schemas.PAYMENTS.columns)


def test_csv_export_round_trips(spark, tmp_path):
    shop = shops.generate_edge_case_shop()
    for _ in range(2):
        csv_files.write_export(spark, create_feed_dfs(spark, shop), str(tmp_path))
    for feed, df in csv_files.read_export(spark, str(tmp_path)).items():
        assert df.dtypes == [
            (field.name, field.data_type.simpleString()) for field in feed.fields
        ]
        assert rows_of(df) == sort_rows(
            tuple(None if value == "" else value for value in row) for row in shop[feed]
        )


def test_export_is_readable_by_standard_csv_parser(spark, tmp_path):
    reviews = shops.generate_edge_case_shop()[schemas.REVIEWS]
    csv_files.write_csv(
        create_df(spark, schemas.REVIEWS, reviews).repartition(3),
        str(tmp_path / "reviews"),
    )
    records = []
    for file in tmp_path.glob("reviews/*.csv"):
        with file.open(newline="", encoding="utf-8") as lines:
            header, *rows = csv.reader(lines, strict=True)
        assert header == schemas.REVIEWS.columns
        records += rows
    assert sorted(records) == sorted(
        ["" if value is None else str(value) for value in row] for row in reviews
    )


def test_columns_map_by_position_regardless_of_header_and_line_ending(spark, tmp_path):
    (tmp_path / "payments.csv").write_bytes(
        b'\xef\xbb\xbfa,b,c,d,e\r\n007,1,"",2,3.5\r\n'
    )
    df = csv_files.read_feed(spark, schemas.PAYMENTS, str(tmp_path / "payments.csv"))
    assert rows_of(df) == [("007", 1, None, 2, Decimal("3.50"))]


# Synthetic malformed records.
@pytest.mark.parametrize(
    "record",
    [
        *(
            "o,1,cash,1,ten",
            'o,1,cash,1,"12,50"',
            "o,1.5,cash,1,2",
            "o,1,cash,1,1.239",
            "o,1,cash,1,1e3",
        ),
        *("o,1,cash,1", "o,1,cash,1,2,3", "   ", 'o,1,"cash,1,2', 'o,1,ca"s"h,1,2'),
    ],
)
def test_read_feed_raises_on_malformed_record(spark, tmp_path, record):
    (tmp_path / "payments.csv").write_text(f"{PAYMENT_HEADER}\n{record}\n")
    with pytest.raises(
        (PySparkException, Py4JJavaError), match="not a number|malformed record"
    ):
        csv_files.read_feed(
            spark, schemas.PAYMENTS, str(tmp_path / "payments.csv")
        ).collect()


@pytest.mark.parametrize(
    ("split_bytes", "least_tasks"), [(1 << 20, 1), (997, 8), (211, 40)]
)
def test_csv_parsing_is_independent_of_split_size(
    spark, tmp_path, split_bytes, least_tasks
):
    raw_to_parsed = {
        b'"gift, ""card"""': 'gift, "card"',
        b'"a\r\nb"': "a\r\nb",
        b'"\n\no9,1,like a record,1,1\n"': "\n\no9,1,like a record,1,1\n",
        b"bare\rreturn": "bare\rreturn",
        b" back\\ ": " back\\ ",
        b'"' + b"\xc3\xa9\n" * 200 + b'"': "é\n" * 200,
    }
    fields = list(raw_to_parsed) * 12
    records = [
        b"o%d,1,%s,1,%d.5" % (n, field, n) + (b"\r\n" if n % 5 else b"\n\n")
        for n, field in enumerate(fields)
    ]
    (tmp_path / "payments.csv").write_bytes(b'"any","header"\n' + b"".join(records))
    with configured(spark, {"spark.sql.files.maxPartitionBytes": str(split_bytes)}):
        df = csv_files.read_feed(
            spark, schemas.PAYMENTS, str(tmp_path / "payments.csv")
        )
        assert df.rdd.getNumPartitions() >= least_tasks
        assert rows_of(df) == sort_rows(
            (f"o{n}", 1, raw_to_parsed[field], 1, n + 0.5)
            for n, field in enumerate(fields)
        )


def test_gzip_file_is_read_once_even_alongside_splittable_file(spark, tmp_path):
    # Synthetic payments with a multiline payment type.
    csv_bytes = "\n".join(
        [PAYMENT_HEADER, *['o,1,"two\nlines",,2'] * 100, "", ""]
    ).encode()
    (tmp_path / "packed.csv.gz").write_bytes(gzip.compress(csv_bytes))
    (tmp_path / "empty.csv.gz").write_bytes(gzip.compress(b""))
    payment = ("o", 1, "two\nlines", None, 2)
    with configured(spark, {"spark.sql.files.maxPartitionBytes": "101"}):
        with track_scanned_rows(spark) as rows_per_stage:
            assert (
                rows_of(csv_files.read_feed(spark, schemas.PAYMENTS, str(tmp_path)))
                == [payment] * 100
            )
        assert sum(rows_per_stage) == csv_bytes.count(b"\n")

        (tmp_path / "plain.gz.csv").write_bytes(csv_bytes)
        assert (
            rows_of(csv_files.read_feed(spark, schemas.PAYMENTS, str(tmp_path)))
            == [payment] * 200
        )


def test_write_table_supports_overwrite_and_append(spark, database):
    table = schemas.DIM_REVIEW_SCORE
    df = spark.createDataFrame(
        [("ignored", 5, 1)], "other string, review_score long, review_score_key int"
    )
    assert rows_of(database.read_or_empty(table)) == []
    database.write_table(table, df)
    assert rows_of(database.write_table(table, df)) == [(1, 5)]
    assert rows_of(database.write_table(table, df, "append")) == [(1, 5), (1, 5)]


def test_materialize_writes_to_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert files and all(
        urlparse(file).path.startswith(urlparse(checkpoint_dir).path) for file in files
    )


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_temporary_results_deletes_only_files_created_in_its_scope(spark):
    def materialize_file(num_rows: int) -> Path:
        return Path(urlparse(materialize(spark.range(num_rows)).inputFiles()[0]).path)

    existing_file = materialize_file(1)
    with temporary_results(spark):
        temp_files = run_concurrently(spark, materialize_file, [2, 3]).values()
        assert all(file.exists() for file in temp_files)
    assert existing_file.exists() and not any(file.exists() for file in temp_files)


def test_multi_step_operator_cleans_up_intermediate_results(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_paths = set(checkpoint_dir.iterdir())
    result_df = keeping_only_result(lambda df: materialize(materialize(df)))(
        spark.range(2)
    )
    assert rows_of(result_df) == [(0,), (1,)]
    assert len(set(checkpoint_dir.iterdir()) - existing_paths) == 1


def test_uncommitted_batch_is_ignored(spark, database):
    table = BatchTable(database, "log", "id long")
    table.write(0, spark.range(1))
    table.write(1, spark.range(5, 6))
    Path(table.location, "batch=1", "_SUCCESS").unlink()
    assert rows_of(table.all_rows()) == [(0, 0)]
    assert table.next_batch() == 1


def test_running_totals_are_idempotent_on_batch_replay(spark, database):
    totals = RunningTotals(database, "totals", "name string, n long", key=["name"])
    for batch_id, row in [(0, ("a", 1)), (1, ("a", 2)), (1, ("a", 2)), (2, ("b", 5))]:
        totals.add(batch_id, spark.createDataFrame([row], "name string, n long"))
    assert rows_of(totals.read()) == [("a", 3), ("b", 5)]


def test_keyed_table_upsert_keeps_latest_rows_across_snapshots(spark, database):
    table = KeyedTable(database, "current", "id int, value int", key=["id"])
    table.FULL_COPY_EVERY = 3
    expected = {}
    for batch_id in range(8):
        changes = {batch_id % 3: batch_id, 10 + batch_id: None}
        table.upsert(spark.createDataFrame(changes.items(), "id int, value int"))
        expected |= changes
        assert rows_of(table.read()) == sorted(expected.items())
    assert {Path(file).parent.name for file in table.read().inputFiles()} == {
        "batch=6",
        "batch=7",
    }
