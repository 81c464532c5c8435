from __future__ import annotations

import random
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from ordermart.llm import jobs
from ordermart.llm.documents import tokenizer_file_path
from ordermart.llm.packing import attention_cost, pack_documents, plan_steps
from ordermart.llm.tokens import Encoder
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    load_sample_rows,
    to_sorted_tuples,
)


@pytest.fixture(scope="module")
def encode():
    tokenizer = Tokenizer.from_file(tokenizer_file_path(jobs.TOKENIZER))
    return lambda text: [
        *tokenizer.encode(text or "", add_special_tokens=False).ids,
        jobs.END_TOKEN,
    ]


def pack(docs_df, **options):
    return pack_documents(
        docs_df, tokenizer_file_path(jobs.TOKENIZER), jobs.END_TOKEN, **options
    ).collect()


@pytest.mark.parametrize("name", [jobs.TOKENIZER, "byte_bpe_50k.json"])
def test_encoder_matches_tokenizer_after_cache_eviction(name):
    rng = random.Random(1)
    encoder = Encoder(
        Path(tokenizer_file_path(name)).read_text(encoding="utf-8"), remembered_words=40
    )
    tokenizer = Tokenizer.from_file(tokenizer_file_path(name))
    for texts in [
        [text for _, text in EDGE_CASE_ROWS],
        [None],
        *([generate_text(rng, 60, 90), ""] for _ in range(5)),
    ]:
        expected = [
            tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
        ]
        tokens, sizes = encoder.encode(pa.array(texts, pa.string()))
        assert tokens.tolist() == [token_id for ids in expected for token_id in ids]
        assert sizes.tolist() == [len(ids) for ids in expected]


def test_encoder_matches_tokenizer_on_random_letters_and_punctuation(encode):
    rng = random.Random(3)
    encoder = Encoder(
        Path(tokenizer_file_path(jobs.TOKENIZER)).read_text(encoding="utf-8"),
        remembered_words=500,
    )
    symbols = [*"aaaszZéİΣ日7..,,'!   \n\u0301\u00a0", "<|endoftext|>", "<|ENDOFTEXT|>"]
    for _ in range(300):
        texts = ["".join(rng.choices(symbols, k=rng.randrange(25))) for _ in range(4)]
        tokens, sizes = encoder.encode(pa.array(["sliced off.", *texts])[1:])
        assert [ids.tolist() for ids in np.split(tokens, sizes.cumsum()[:-1])] == [
            encode(text)[:-1] for text in texts
        ]


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 100), max_size=120))
def test_plan_packs_each_token_once_with_at_most_one_partial_window_and_step(sizes):
    steps = list(plan_steps(sizes, (4, 8, 32), 64))
    windows = [(step.tier, window) for step in steps for window in step.windows]
    packed_positions = [
        (row, start + i)
        for _, window in windows
        for row, start, length in window
        for i in range(length)
    ]
    assert sorted(packed_positions) == [
        (row, i) for row, size in enumerate(sizes) for i in range(size)
    ]
    padding = [tier - sum(piece.length for piece in window) for tier, window in windows]
    assert min(padding, default=0) >= 0 and sum(map(bool, padding)) <= 1
    assert sum(len(step.windows) * step.tier != 64 for step in steps) <= 1


def test_long_windows_are_filled_from_shorter_tiers_and_steps_are_ordered_by_cost():
    steps = list(plan_steps([6, 2, 8, 5, 3, 7, 1, 4, 4, 2, 2, 3, 1], (4, 8), 16))
    lengths = [
        (step.tier, [[piece.length for piece in window] for window in step.windows])
        for step in steps
    ]
    assert lengths == [
        (8, [[8], [7, 1]]),
        (8, [[6, 2], [5, 3]]),
        (4, [[4], [4], [3, 1], [2, 2]]),
    ]
    assert attention_cost(steps[1].windows[0]) == 40


def test_manifest_covers_all_tokens_with_low_padding(spark, data_dir, encode):
    pieces = jobs.packing_manifest(spark, f"{data_dir}/sf0.01").collect()
    tokens = {
        doc_id: np.array(encode(text), "<u4")
        for doc_id, text in load_sample_rows(data_dir)
    }
    doc_token_counts = Counter()
    sequence_lengths = Counter()
    for piece in sorted(pieces, key=lambda piece: piece.start):
        assert (piece.start, piece.doc_tokens) == (
            doc_token_counts[piece.doc_id],
            len(tokens[piece.doc_id]),
        )
        assert piece.ids_crc32 == zlib.crc32(
            tokens[piece.doc_id][piece.start : piece.start + piece.length]
        )
        doc_token_counts[piece.doc_id] += piece.length
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert (
            piece.offset == sequence_lengths[piece.sequence_id]
            and piece.offset + piece.length <= piece.tier
        )
        sequence_lengths[piece.sequence_id] += piece.length
    assert doc_token_counts == {doc_id: len(ids) for doc_id, ids in tokens.items()}
    assert (
        sum(4096 - size for size in sequence_lengths.values() if size.bit_count() > 1)
        < 0.01 * doc_token_counts.total()
    )
    assert {piece.tier for piece in pieces} == {512, 1024, 2048, 4096}


def test_packing_preserves_tokens_of_edge_case_rows(spark, encode):
    actual = Counter()
    for sequence in pack(documents(spark, EDGE_CASE_ROWS), pool_bytes=20_000):
        ids = np.frombuffer(sequence.tokens, "<u4").tolist()
        assert len(ids) == sequence.n_tokens
        for piece in sequence.pieces:
            actual.update(
                (piece.doc_id, piece.start + i, ids[piece.offset + i])
                for i in range(piece.length)
            )
    assert actual == Counter(
        (doc_id, i, token_id)
        for doc_id, text in EDGE_CASE_ROWS
        for i, token_id in enumerate(encode(text))
    )


def test_packing_is_independent_of_partitioning_and_uses_one_tier_per_step(spark):
    rng = random.Random(2)
    rows = [(doc_id, generate_text(rng, rng.randrange(200))) for doc_id in range(400)]
    options = {"tiers": (128, 512), "step_tokens": 1024, "pool_bytes": 50_000}
    sequences = pack(documents(spark, rows, 1), **options)
    assert to_sorted_tuples(sequences) == to_sorted_tuples(
        pack(documents(spark, rows[::-1], 7), **options)
    )
    assert len({sequence.sequence_id for sequence in sequences}) == len(sequences)
    tiers_by_step = defaultdict(set)
    for sequence in sequences:
        tiers_by_step[sequence.step_id].add(sequence.tier)
    assert {len(tiers) for tiers in tiers_by_step.values()} == {1}


def test_packing_handles_empty_input_and_rejects_invalid_tiers(spark):
    assert pack(documents(spark, [])) == []
    with pytest.raises(ValueError):
        pack(documents(spark, []), tiers=(1000,))
