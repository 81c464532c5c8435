from __future__ import annotations

import random

import numpy as np
import pytest
import xxhash

from ordermart.llm import jobs
from ordermart.llm.simhash import drop_near_duplicates, near_duplicate_groups
from ordermart.llm.stars import connected_components
from ordermart.llm.vantage import find_hamming_edges
from ordermart.session import configured
from tests.helpers import get_executed_plan
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    ascii_lower,
    documents,
    generate_text,
    load_sample_rows,
    to_sorted_tuples,
    words,
)


def fingerprint(text: str | None) -> int:
    doc_words = words(ascii_lower(text))
    shingles = [
        " ".join(doc_words[i : i + 3])
        for i in range(max(len(doc_words) - 2, min(len(doc_words), 1)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * int((hashes >> np.uint64(bit) & np.uint64(1)).sum()) > len(hashes)
    )


def brute_force_components(fingerprints: set[int], max_distance: int) -> list[set[int]]:
    """Find connected components by checking pairwise Hamming distances between fingerprints."""
    unvisited, components = set(fingerprints), []
    while unvisited:
        component = [unvisited.pop()]
        for member in component:
            neighbors = {
                other
                for other in unvisited
                if ((member ^ other) % 2**64).bit_count() <= max_distance
            }
            unvisited -= neighbors
            component += neighbors
        components.append(set(component))
    return components


def expected_groups(rows) -> list[tuple]:
    doc_fingerprints = [(doc_id, fingerprint(text)) for doc_id, text in rows]
    group_ids = {}
    for component in brute_force_components({bits for _, bits in doc_fingerprints}, 3):
        doc_ids = [
            doc_id
            for doc_id, bits in doc_fingerprints
            if bits in component and doc_id is not None
        ]
        group_ids |= dict.fromkeys(component, min(doc_ids, default=None))
    return [(doc_id, bits, group_ids[bits]) for doc_id, bits in doc_fingerprints]


def flip_random_bits(
    rng: random.Random, bits: int, count: int, bit_width: int = 64
) -> int:
    return bits ^ sum(1 << bit for bit in rng.sample(range(bit_width), count))


@pytest.mark.parametrize(
    ("max_distance", "shard_size"), [(3, 60), (3, 5000), (4, 700), (0, 700)]
)
def test_vp_tree_components_match_brute_force(spark, max_distance, shard_size):
    rng = random.Random(max_distance)
    base_fingerprints = [rng.getrandbits(64) for _ in range(800)]
    chain = base_fingerprints[:1]
    for _ in range(150):
        chain.append(flip_random_bits(rng, chain[-1], 3))
    neighbors = [
        flip_random_bits(rng, bits, rng.randint(1, 5)) for bits in base_fingerprints
    ]
    clusters = [
        flip_random_bits(
            rng, base_fingerprints[bit_width], rng.randint(3, 7), bit_width
        )
        for bit_width in (30, 64)
        for _ in range(500)
    ]
    fingerprints = {
        bits - 2**63 for bits in (*base_fingerprints, *chain, *neighbors, *clusters)
    }

    fingerprints_df = spark.createDataFrame(
        [(bits,) for bits in fingerprints], "fingerprint long"
    )
    actual = connected_components(
        find_hamming_edges(fingerprints_df, max_distance, shard_size)
    ).collect()
    expected = [
        (bits, min(group))
        for group in brute_force_components(fingerprints, max_distance)
        for bits in group - {min(group)}
    ]
    assert to_sorted_tuples(actual) == to_sorted_tuples(expected)


def test_edge_case_groups_match_brute_force(spark):
    actual = near_duplicate_groups(documents(spark, EDGE_CASE_ROWS)).collect()
    assert to_sorted_tuples(
        (doc_id, bits % 2**64, group_id) for doc_id, bits, group_id in actual
    ) == to_sorted_tuples(expected_groups(EDGE_CASE_ROWS))
    assert near_duplicate_groups(documents(spark, [])).collect() == []


def test_deduplication_keeps_one_complete_row_per_group(spark):
    text = generate_text(random.Random(1), 3000)
    docs_df = documents(
        spark,
        [
            *EDGE_CASE_ROWS,
            (None, text),
            (22, text),
            (21, text.upper()),
            (23, text + " more"),
        ],
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    expected = [1, 4, 5, 6, 7, 8, 8, None, -(2**62), 21]
    assert to_sorted_tuples(
        [row.doc_id] for row in deduplicated_df.collect()
    ) == to_sorted_tuples([doc_id] for doc_id in expected)


def test_deduplication_shuffles_rows_once(spark):
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = get_executed_plan(drop_near_duplicates(documents(spark, EDGE_CASE_ROWS)))
    assert (
        "cast(document" not in plan
        and plan.count("Exchange hashpartitioning(document") == 2
    )


def test_report_matches_brute_force(spark, data_dir):
    expected = [
        (doc_id, f"{bits:016x}", group_id)
        for doc_id, bits, group_id in expected_groups(load_sample_rows(data_dir))
    ]
    assert to_sorted_tuples(
        jobs.near_duplicate_report(spark, f"{data_dir}/sf0.01").collect()
    ) == to_sorted_tuples(expected)
