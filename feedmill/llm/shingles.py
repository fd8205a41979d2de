"""Convert documents to sets of word shingles and prune them for a similarity join."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, inline

from feedmill.llm.arrays import (
    to_list_array,
    lookup_sorted,
    mix64,
    lengths_to_offsets,
    lengths_to_segment_ids,
    sum_segments,
    concat_ranges,
    find_run_boundaries,
)
from feedmill.llm.blocks import BLOCK_SCHEMA, Buckets
from feedmill.llm.corpus import split_batches
from feedmill.llm.frequent import broadcast_frequent
from feedmill.llm.words import Hashes, hash_words

# An element packs log2 of a shingle's document frequency into the high bits and its hash into the low bits.
FREQUENCY_SHIFT = 58

_UNSHARED = 0
_MIN_BATCH_FREQUENCY = 8
_MAX_FREQUENT = 1 << 20
# Shingles below this frequency cause no skew, so they are counted in their buckets instead of being broadcast.
_CROWDING = 256


def build_shingle_sets(texts: pa.Array, width: int) -> Hashes:
    """Return each text's distinct ``width``-word shingle hashes in ascending order. A shorter text is one shingle."""
    ngrams = hash_words(texts).padded(width).grams(width)
    for shingles in ngrams:
        shingles.sort()
    first_idx = find_run_boundaries(
        lengths_to_segment_ids(ngrams.counts), ngrams.values
    )[:-1]
    return Hashes(ngrams.values[first_idx], first_idx.searchsorted(ngrams.offsets))


def build_set_profiles(docs: DataFrame, width: int) -> DataFrame:
    """Return each ``doc_id`` with the ``size`` and 128-bit ``digest`` of its shingle set.

    The first row of each batch also lists the shingles that are ``frequent`` in that batch.
    """

    def profile_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            sets = build_shingle_sets(batch["text"], width)
            hashes = mix64(sets.values)
            digest_halves = [
                sum_segments(values, sets.offsets).view(np.int64)
                for values in (hashes, mix64(hashes))
            ]
            shingles, counts = np.unique(sets.values.view(np.int64), return_counts=True)
            frequent = pa.StructArray.from_arrays(
                [shingles, counts], ["shingle", "count"]
            )
            frequent = frequent.filter(counts >= _MIN_BATCH_FREQUENCY)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "size": sets.counts,
                    "digest": pa.StructArray.from_arrays(
                        digest_halves, ["high", "low"]
                    ),
                    "frequent": pa.ListArray.from_arrays(
                        [0] + [len(frequent)] * len(batch), frequent
                    ),
                }
            )

    digest_type = "struct<high: bigint, low: bigint>"
    frequent_type = "array<struct<shingle: bigint, count: bigint>>"
    return docs.mapInArrow(
        profile_batches,
        f"doc_id bigint, size bigint, digest {digest_type}, frequent {frequent_type}",
    )


def find_shared_shingles(
    docs: DataFrame, profiles: DataFrame, width: int, threshold_pct: int
) -> DataFrame:
    """Return each set's ``id``, ``size`` and the ``elements`` it shares with other sets, rarest first.

    Only sets that share at least ``threshold_pct`` percent of their shingles are returned. Shingles are
    counted over all documents. To avoid skew, the most frequent ones use approximate counts from
    ``profiles`` and are partitioned by document; all other counts are exact.
    """
    buckets = Buckets.for_records(
        docs.sparkSession, profiles.agg(F.sum("size")).first()[0] or 0
    )
    partial_counts = (
        profiles.select(inline("frequent"))
        .groupBy("shingle")
        .agg(F.sum("count").alias("count"))
    )
    frequent = broadcast_frequent(
        partial_counts.filter(col("count") >= _CROWDING), "shingle", _MAX_FREQUENT
    )

    def partition_by_shingle(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, size=4 << 20):
            sets = build_shingle_sets(batch["text"], width)
            ids = batch["doc_id"].to_numpy()
            shingles = sets.values.view(np.int64)
            doc_idx = lengths_to_segment_ids(sets.counts)
            partition_keys = np.where(
                lookup_sorted(*frequent.value, shingles) > 0,
                mix64(ids)[doc_idx],
                sets.values,
            )
            # Store each set's size on its first record only.
            sizes = np.where(
                concat_ranges(0, sets.counts) == 0, sets.counts[doc_idx], 0
            )
            yield buckets.pack(partition_keys, shingles, ids[doc_idx], sizes)

    def encode_elements(
        shingles: np.ndarray, ids: np.ndarray, sizes: np.ndarray
    ) -> pa.RecordBatch:
        distinct, inverse, counts = np.unique(
            shingles, return_inverse=True, return_counts=True
        )
        broadcast_counts = lookup_sorted(*frequent.value, distinct)
        counts = np.where(broadcast_counts > 0, broadcast_counts, counts)
        frequency_bits = (
            np.minimum(np.log2(counts).astype(np.int64), 31) << FREQUENCY_SHIFT
        )
        elements = np.where(
            counts > 1,
            frequency_bits | distinct & (1 << FREQUENCY_SHIFT) - 1,
            _UNSHARED,
        )[inverse]
        mask = (elements != _UNSHARED) | (sizes > 0)
        return buckets.pack(mix64(ids[mask]), elements[mask], ids[mask], sizes[mask])

    def assemble_sets(
        elements: np.ndarray, ids: np.ndarray, sizes: np.ndarray
    ) -> pa.RecordBatch:
        ids, doc_idx = np.unique(ids, return_inverse=True)
        sizes, n_shared = (
            np.bincount(doc_idx, values).astype(np.int64)
            for values in (sizes, elements != _UNSHARED)
        )
        is_candidate = 100 * n_shared >= threshold_pct * sizes
        mask = is_candidate[doc_idx] & (elements != _UNSHARED)
        element_lists = to_list_array(
            elements[mask][np.lexsort([elements[mask], doc_idx[mask]])],
            lengths_to_offsets(n_shared[is_candidate]),
        )
        return pa.record_batch(
            {
                "id": ids[is_candidate],
                "size": sizes[is_candidate],
                "elements": element_lists,
            }
        )

    element_blocks = buckets.reduce(
        docs.mapInArrow(partition_by_shingle, BLOCK_SCHEMA),
        encode_elements,
        BLOCK_SCHEMA,
    )
    return buckets.reduce(
        element_blocks, assemble_sets, "id bigint, size bigint, elements array<bigint>"
    )
