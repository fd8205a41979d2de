"""Split a corpus's sliding windows into segments so that duplicates can be found within small groups.

A window's seed is one of its substrings, selected by content alone (a minimizer; Roberts et al., 2004).
Identical windows therefore have the same seed, and a window whose seed is selected nowhere else is unique.
Adjacent windows usually share a seed, and together form a segment.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from feedmill.llm.arrays import (
    flatten,
    hash_spans,
    mix64,
    lengths_to_segment_ids,
    concat_ranges,
    rolling_hashes,
    find_run_boundaries,
)
from feedmill.llm.blocks import BLOCK_SCHEMA, Buckets
from feedmill.llm.corpus import split_batches, count_text_bytes

PERIODIC = -1

_BYTE_HASHES = mix64(np.arange(256))
_POSITION_MASK = np.uint64(0xFFFFFFFF)


def find_shared_segments(docs: DataFrame, width: int) -> DataFrame:
    """Return the segments whose seed is selected at more than one position in the corpus.

    Each row has ``seed``, ``doc_id``, ``start`` and the number of ``windows``. ``seed_at`` is the seed's
    offset in the segment, or ``PERIODIC`` if its windows select the seed at several offsets.
    """
    buckets = Buckets.for_records(
        docs.sparkSession,
        2 * count_text_bytes(docs) // (width - seed_length(width) + 2),
    )

    def partition_by_seed(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, size=16 << 20):
            chunk_segments = [
                split_segments(chunk, width)
                for chunk in split_batches([batch], size=128 << 10)
            ]
            seeds, ids, starts, n_windows, seed_offsets = map(
                np.concatenate, zip(*chunk_segments)
            )
            _, first_idx, inverse, counts = np.unique(
                seeds, return_index=True, return_inverse=True, return_counts=True
            )
            # Partition only a seed's first segment in the batch by seed. The rest are known to be shared, so any bucket works.
            partition_keys = mix64(ids)
            partition_keys[first_idx] = seeds[first_idx]
            known_shared = (seed_offsets == PERIODIC) | (counts[inverse] > 1)
            yield buckets.pack(
                partition_keys,
                seeds,
                ids,
                starts,
                n_windows,
                seed_offsets,
                known_shared,
            )

    def filter_shared(seeds: np.ndarray, *columns: np.ndarray) -> pa.RecordBatch:
        *segment_columns, known_shared = columns
        _, inverse, counts = np.unique(seeds, return_inverse=True, return_counts=True)
        segments = pa.record_batch(
            [seeds, *segment_columns], ["seed", "doc_id", "start", "windows", "seed_at"]
        )
        return segments.filter((counts[inverse] > 1) | (known_shared > 0))

    schema = "seed bigint, doc_id bigint, start bigint, windows bigint, seed_at bigint"
    # Partition keys depend on which rows share a batch, so a retried task must see its rows in the same order.
    return buckets.reduce(
        docs.sortWithinPartitions("doc_id").mapInArrow(partition_by_seed, BLOCK_SCHEMA),
        filter_shared,
        schema,
    )


def split_segments(batch: pa.RecordBatch, width: int) -> tuple[np.ndarray, ...]:
    """Return each segment's seed hash, document id, start offset, window count and seed offset."""
    data, offsets = flatten(batch["text"])
    seed_len = seed_length(width)
    n_candidates = width - seed_len + 1
    n_windows = np.maximum(np.diff(offsets) - width + 1, 0)
    window_starts = concat_ranges(offsets[:-1], n_windows)

    priorities = (
        rolling_hashes(_BYTE_HASHES.take(data), min(seed_len, 8)) & ~_POSITION_MASK
    )
    minimizers = _sliding_minimum(
        priorities | np.arange(len(priorities), dtype=np.uint64), n_candidates
    ).take(window_starts)
    run_bounds = find_run_boundaries(minimizers)
    seed_starts = (minimizers[run_bounds[:-1]] & _POSITION_MASK).astype(np.int64)
    seeds = hash_spans(data.tobytes(), seed_starts, np.full(len(seed_starts), seed_len))
    doc_idx = offsets.searchsorted(seed_starts, "right") - 1

    # Periodic text selects the same seed at successive positions. Merge those runs, then split them at
    # multiples of the period so that the resulting segments are identical.
    merged_bounds = find_run_boundaries(doc_idx, seeds)
    lengths = np.diff(run_bounds[merged_bounds])
    periods = np.where(
        np.diff(merged_bounds) > 1,
        np.diff(seed_starts, append=0)[merged_bounds[:-1]],
        1,
    ).clip(1, n_candidates)
    strides = n_candidates // periods * periods
    n_segments = (lengths + strides - 1) // strides
    merged_idx = lengths_to_segment_ids(n_segments)
    split_offsets = concat_ranges(0, n_segments) * strides[merged_idx]
    first_runs = merged_bounds[merged_idx]
    doc_idx = doc_idx[first_runs]
    starts = window_starts[run_bounds[first_runs]] + split_offsets - offsets[doc_idx]
    ids = batch["doc_id"].to_numpy()[doc_idx]
    n_windows = np.minimum(lengths[merged_idx] - split_offsets, strides[merged_idx])
    seed_offsets = np.where(
        np.diff(merged_bounds)[merged_idx] > 1,
        PERIODIC,
        seed_starts[first_runs] - offsets[doc_idx] - starts,
    )
    return seeds[first_runs], ids, starts, n_windows, seed_offsets


def seed_length(width: int) -> int:
    """Return the seed length for ``width``. Longer seeds match less often by chance; shorter ones give fewer segments."""
    return max(width // 2, 1)


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values
