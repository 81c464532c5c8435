"""Near-duplicate detection with SimHash (Charikar, 2002): similar texts get fingerprints close in Hamming distance."""

from __future__ import annotations

import itertools

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, isnull, struct

from ordermart.llm.documents import document_key, checkpoint_and_cleanup
from ordermart.llm.stars import connected_components
from ordermart.llm.tasks import Words, concat_ranges, returning_memory, slice_bounds
from ordermart.llm.vantage import find_hamming_edges
from ordermart.operators.joins import lookup

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
SEED = 42

_BITS_OF_BYTE = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(np.int64)


def simhash(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Return a fingerprint of the bits set in over half of the text's XXH64 shingle hashes, counting duplicates.

    ASCII letters are lowercased. A text with too few words forms one shingle; one with no words has fingerprint 0.
    """

    @arrow_udf("long")
    def fingerprints(texts: pa.Array) -> pa.Array:
        with returning_memory():
            batches = [
                _compute_fingerprints(texts[row_slice], shingle_words)
                for row_slice in slice_bounds(texts)
            ]
        return pa.array(np.concatenate(batches))

    return fingerprints(text)


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``.

    Fingerprints are connected if they differ in at most ``max_distance`` bits. A component's ID is its minimum
    ``doc_id``. Fingerprints are deduplicated before the search, which finds every edge.

    Null and empty texts have fingerprint 0 and are matched normally. Rows with null IDs are matched too, and a
    component containing only such rows has a null ID. Duplicate rows are preserved, other columns are ignored,
    and empty input gives empty output.
    """
    members = _assign_components(docs, shingle_words, max_distance).select(
        "document.doc_id", "fingerprint", "root"
    )
    component_ids = members.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    return lookup(members, component_ids, "root").drop("root")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one full row per component: the one with the smallest ``doc_id``, nulls last."""
    members = _assign_components(docs, shingle_words, max_distance)
    sort_key = struct(isnull("document.doc_id"), "document")
    representatives = members.groupBy("root").agg(
        F.min(sort_key)["document"].alias("document")
    )
    unique_docs = docs.select(
        document_key().alias("document"), struct("*").alias("row")
    ).dropDuplicates(["document"])
    return unique_docs.join(representatives, "document").select("row.*")


def _assign_components(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each ``document`` with its ``fingerprint`` and ``root``, the minimum fingerprint in its component."""
    fingerprint = simhash(col("text"), shingle_words)
    fingerprinted = checkpoint_and_cleanup(
        docs.select(document_key().alias("document"), fingerprint.alias("fingerprint"))
    )
    components = connected_components(
        find_hamming_edges(
            checkpoint_and_cleanup(fingerprinted.select("fingerprint").distinct()),
            max_distance,
        )
    )
    with_parents = lookup(
        fingerprinted,
        components.withColumnRenamed("child", "fingerprint"),
        "fingerprint",
        "left",
    )
    return with_parents.select(
        "document", "fingerprint", coalesce("parent", "fingerprint").alias("root")
    )


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> np.ndarray:
    words = Words(pc.ascii_lower(texts))
    lengths = np.minimum(words.counts, shingle_words)
    counts = np.where(lengths > 0, words.counts - lengths + 1, 0)
    shingles = words.phrases(
        concat_ranges(words.bounds[:-1], counts), np.repeat(lengths, counts)
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, itertools.repeat(SEED)),
        "<u8",
        counts.sum(),
    )

    # Deriving bit counts from per-text byte histograms is eight times less work than counting each bit.
    bin_offsets = np.repeat(np.arange(len(texts)) * 256, counts)
    bit_counts = [
        np.bincount(bin_offsets + byte, minlength=len(texts) * 256).reshape(-1, 256)
        @ _BITS_OF_BYTE
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    return np.packbits(
        2 * np.hstack(bit_counts) > counts[:, None], bitorder="little"
    ).view("<i8")
