"""Small synthetic corpora and text helpers for the tests."""

from __future__ import annotations

import hashlib
import random
import re
import string

import pyarrow as pa
import pyarrow.parquet as pq

_ASCII_LOWER_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

# Nulls, blanks, a single word, unusual whitespace and scripts, a very long text, and null or duplicate ids.
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\n\x0b\x0c\r "),
    (4, "word"),
    (
        5,
        "  Ünï cödé\x1c İstanbul ΣΟΦΟΣ K 日本語 😀 é\x00nul <|endoftext|> it's\r\nEND.  ",
    ),
    (6, " ".join(f"w{number % 977}x{number % 13}" for number in range(30_000))),
    (
        7,
        "twice the same row, with more than a dozen words in it so that it has windows.",
    ),
    (
        7,
        "twice the same row, with more than a dozen words in it so that it has windows.",
    ),
    (8, "one id with two texts"),
    (
        8,
        "and this is the other text under that one id, which is a good deal longer than the first.",
    ),
    (None, "no id at all"),
    (None, None),
    (-(2**62), "a" * 5000),
]


def documents(spark, rows, num_partitions: int = 3):
    """Create a DataFrame from (id, text) rows, with extra columns to test for name collisions in the operators."""
    ids, texts = zip(*rows) if rows else ((), ())
    table = pa.table(
        {"doc_id": pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
    )
    colliding_names = "row document revision tag draw shard slot score n_words kept secrets term position count".split()
    extra_cols = [f"'extra' AS {name}" for name in colliding_names]
    return (
        spark.createDataFrame(table)
        .repartition(num_partitions)
        .selectExpr("*", *extra_cols, "1 AS `odd.name`")
    )


def load_sample_rows(data_dir: str, scale: str = "sf0.01") -> list[tuple[int, str]]:
    table = pq.read_table(f"{data_dir}/{scale}/documents.parquet")
    return list(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


def generate_text(rng: random.Random, num_words: int, vocab_size: int = 5000) -> str:
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(num_words))


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(_ASCII_LOWER_TABLE)


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def terms(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def to_sorted_tuples(rows) -> list[tuple]:
    return sorted(map(tuple, rows), key=repr)
