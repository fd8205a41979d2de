"""Exact substring deduplication: remove every long byte string that occurs more than once in a corpus.

A corpus-wide suffix array is too large for one task, and is unnecessary because identical windows fall in
segments with the same seed (see ``segments``). Those segments are shuffled into small collections, whose
suffixes are sorted column by column (see ``bwt``). A window is a duplicate if its suffix shares a prefix
of at least the window width with an adjacent suffix.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    collect_list,
    count,
    lit,
    make_valid_utf8,
    pmod,
    struct,
)

from feedmill import files
from feedmill.llm.arrays import (
    to_binary_array,
    flatten,
    mix64,
    lengths_to_offsets,
    lengths_to_segment_ids,
    sum_segments,
    concat_ranges,
    find_run_boundaries,
)
from feedmill.llm.blocks import BLOCK_SCHEMA, Buckets
from feedmill.llm.bwt import StringCollection, longest_repeats
from feedmill.llm.corpus import documents, split_batches
from feedmill.llm.segments import PERIODIC, seed_length, find_shared_segments
from feedmill.scratch import Scratch, materialize_result, get_shared_root

_SEGMENTS_PER_GROUP = 50_000
_BYTES_PER_COLLECTION = 192 << 10
_MAX_CODE_LENGTH = 10
_VARIANT_SCHEMA = pa.schema(
    {
        **dict.fromkeys(
            ["family", "doc_id", "start", "seed_at", "lanes", "copies"], pa.int64()
        ),
        "content": pa.binary(),
    }
)


def remove_repeats(
    docs: DataFrame, min_bytes: int = 200, segments_per_salt: int = 2000
) -> DataFrame:
    """Remove repeated substrings, returning ``doc_id``, ``n_bytes``, the removed ``spans`` and the ``kept`` bytes.

    A byte of the UTF-8 text is removed if it lies in a substring of ``min_bytes`` that also occurs elsewhere,
    in the same document or another, including overlapping occurrences. All occurrences are removed, even
    the first. Substrings are matched against the original input and never cross document boundaries.
    A span may split a multi-byte character, so ``kept`` is binary.

    A seed with more than ``segments_per_salt`` segments is salted across several collections. Windows that
    are unique within one of those are then checked against the others using a 128-bit digest.

    Null text is treated as empty, and text shorter than ``min_bytes`` is left intact. Rows with a null id are
    ignored, rows with the same id count as one document, and empty input produces no rows.
    """
    spark = docs.sparkSession
    docs = documents(docs).withColumn("text", make_valid_utf8("text").cast("binary"))
    with Scratch(spark) as scratch:
        segments = scratch.keep(find_shared_segments(docs, min_bytes))
        buckets = Buckets.for_records(spark, segments.count(), _SEGMENTS_PER_GROUP)
        n_salts = ceil(count("*") / segments_per_salt).alias("lanes")
        skewed_seeds = scratch.keep(
            segments.groupBy("seed").agg(n_salts).filter("lanes > 1")
        )
        with_salt_counts = segments.join(skewed_seeds, "seed", "left").fillna(
            {"lanes": 1}
        )
        segment_list = collect_list(
            struct("start", "windows", "seed", "seed_at", "lanes")
        ).alias("segments")
        segmented_docs = docs.join(
            materialize_result(with_salt_counts.groupBy("doc_id").agg(segment_list)),
            "doc_id",
            "left",
        )

    work_uri = files.uri(spark, get_shared_root(spark))
    unique_windows = _find_unique_windows(
        _extract_variants(segmented_docs, min_bytes), min_bytes, buckets, work_uri
    )
    return _remove_spans(
        segmented_docs.join(unique_windows, "doc_id", "left"), min_bytes
    )


def _extract_variants(segmented_docs: DataFrame, width: int) -> DataFrame:
    """Extract each segment's ``content`` and deduplicate within each batch, counting occurrences in ``copies``.

    ``family`` is the grouping key: the seed, salted if it is skewed. Identical segments always share a family.
    """

    def extract_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, size=8 << 20):
            data, offsets = flatten(batch["text"])
            doc_idx, (starts, n_windows, seeds, seed_offsets, n_salts) = (
                _flatten_struct_lists(batch["segments"])
            )
            text, flat_starts = data.tobytes(), offsets[doc_idx] + starts
            contents = [
                text[start:end]
                for start, end in zip(
                    flat_starts.tolist(), (flat_starts + n_windows + width - 1).tolist()
                )
            ]
            hashes = np.fromiter(map(xxhash.xxh32_intdigest, contents), np.int64)
            columns = [
                seeds ^ hashes % n_salts,
                batch["doc_id"].take(doc_idx),
                starts,
                seed_offsets,
                n_salts,
            ]
            yield from _merge_duplicate_variants(
                pa.table(
                    [*columns, np.ones_like(n_salts), contents], schema=_VARIANT_SCHEMA
                )
            ).to_batches()

    schema = "family bigint, doc_id bigint, start bigint, seed_at bigint, lanes bigint, copies bigint, content binary"
    return segmented_docs.mapInArrow(extract_segments, schema)


def _flatten_struct_lists(lists: pa.Array) -> tuple[np.ndarray, list[np.ndarray]]:
    """Flatten lists of structs into each element's parent row index and one array per field."""
    row_idx = lengths_to_segment_ids(
        pc.list_value_length(lists).fill_null(0).to_numpy()
    )
    return row_idx, [field.to_numpy() for field in lists.flatten().flatten()]


def _merge_duplicate_variants(variants: pa.Table) -> pa.Table:
    aggs = {
        "copies": "sum",
        **dict.fromkeys(["doc_id", "start", "seed_at", "lanes"], "min"),
    }
    merged = variants.group_by(["family", "content"], use_threads=False).aggregate(
        list(aggs.items())
    )
    return merged.rename_columns(
        {f"{name}_{func}": name for name, func in aggs.items()}
    ).select(_VARIANT_SCHEMA.names)


def _find_unique_windows(
    variants: DataFrame, width: int, buckets: Buckets, work_uri: str
) -> DataFrame:
    """Return the runs of windows in each document's segments that occur only once in the corpus."""

    def search_group(group: pa.Table) -> pa.Table:
        batches = _batch_by_family(group)
        compressed = [_compress_seeds(batch, width) for batch in batches]
        repeat_lengths = longest_repeats(
            [StringCollection(*flat, width + _MAX_CODE_LENGTH) for flat in compressed],
            work_uri,
        )
        results = [
            _findings(batch, lengths, flat[1], width)
            for lengths, batch, flat in zip(repeat_lengths, batches, compressed)
        ]
        high, low, ids, starts, counts = np.concatenate(
            [np.zeros((0, 5), np.int64), *results]
        ).T
        return pa.table(
            buckets.pack(
                mix64(np.where(high != 0, high, ids)), high, low, ids, starts, counts
            )
        )

    def filter_globally_unique(
        high: np.ndarray, low: np.ndarray, *runs: np.ndarray
    ) -> pa.RecordBatch:
        order, (ids, starts, counts) = np.lexsort([low, high]), runs
        digest_counts = np.diff(find_run_boundaries(high[order], low[order]))
        unique_idx = order[
            ((np.repeat(digest_counts, digest_counts) == 1) | (high[order] == 0))
            & (counts[order] > 0)
        ]
        return buckets.pack(
            mix64(ids[unique_idx]),
            ids[unique_idx],
            starts[unique_idx],
            counts[unique_idx],
        )

    def group_by_document(
        ids: np.ndarray, starts: np.ndarray, counts: np.ndarray
    ) -> pa.RecordBatch:
        order = ids.argsort()
        bounds = find_run_boundaries(ids[order])
        runs = pa.StructArray.from_arrays(
            [starts[order], counts[order]], ["start", "count"]
        )
        return pa.record_batch(
            {
                "doc_id": ids[order[bounds[:-1]]],
                "unique": pa.ListArray.from_arrays(bounds, runs),
            }
        )

    groups = variants.withColumn("group", pmod("family", lit(buckets.count))).groupBy(
        "group"
    )
    unique_runs = buckets.reduce(
        groups.applyInArrow(search_group, BLOCK_SCHEMA),
        filter_globally_unique,
        BLOCK_SCHEMA,
    )
    return buckets.reduce(
        unique_runs,
        group_by_document,
        "doc_id bigint, unique array<struct<start: bigint, count: bigint>>",
    )


def _batch_by_family(group: pa.Table) -> list[pa.RecordBatch]:
    """Deduplicate segments and batch them without splitting a family.

    Unsalted families in which every segment has a duplicate need no search and are dropped.
    """
    [merged] = (
        _merge_duplicate_variants(group).sort_by("family").combine_chunks().to_batches()
    )
    families = merged["family"].to_numpy()
    needs_search = (merged["copies"].to_numpy() == 1) | (merged["lanes"].to_numpy() > 1)
    merged = merged.filter(np.isin(families, families[needs_search]))
    family_bounds = find_run_boundaries(merged["family"].to_numpy())
    batch_bounds = family_bounds[
        find_run_boundaries(
            flatten(merged["content"])[1][family_bounds[:-1]] // _BYTES_PER_COLLECTION
        )
    ]
    return [merged[start:end] for start, end in zip(batch_bounds, batch_bounds[1:])]


def _compress_seeds(batch: pa.RecordBatch, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Replace each seed with a short code that cannot occur in UTF-8, and return flat bytes and offsets.

    Every window contains the whole seed, so window equality is preserved. Shorter strings help because
    sorting cost is quadratic in length. Families with a periodic segment are left unchanged.
    """
    families = batch["family"].to_numpy()
    seed_offsets = batch["seed_at"].to_numpy()
    codes = {}
    strings = batch["content"].to_pylist()
    seed_len = seed_length(width)
    for row in np.flatnonzero(~np.isin(families, families[seed_offsets == PERIODIC])):
        content, pos = strings[row], seed_offsets[row]
        code = codes.setdefault(
            content[pos : pos + seed_len], b"\xfe%x\xfd" % len(codes)
        )
        strings[row] = content[:pos] + code + content[pos + seed_len :]
    return flatten(pa.array(strings, pa.binary()))


def _findings(
    batch: pa.RecordBatch,
    repeat_lengths: np.ndarray,
    compressed_offsets: np.ndarray,
    width: int,
) -> np.ndarray:
    """Return (digest high, digest low, doc id, start, count) rows for windows that are unique in a collection.

    For unsalted seeds the result is final, so each run of windows is one row with digest 0. For salted seeds
    each window has its own row and digest, and duplicates are also emitted, with count 0, so that they can be
    matched across salts. ``repeat_lengths`` and ``compressed_offsets`` refer to the seed-compressed segments.
    """
    data, offsets = flatten(batch["content"])
    ids, starts, n_salts, copies = (
        batch[name].to_numpy() for name in ("doc_id", "start", "lanes", "copies")
    )
    n_windows = np.diff(offsets) - width + 1
    segment_idx, window_offsets = lengths_to_segment_ids(n_windows), concat_ranges(
        0, n_windows
    )
    compressed_widths = width - np.diff(offsets - compressed_offsets)
    is_unique = (
        repeat_lengths[compressed_offsets[segment_idx] + window_offsets]
        < compressed_widths[segment_idx]
    ) & (copies[segment_idx] == 1)

    selected = np.flatnonzero(is_unique | (n_salts[segment_idx] > 1))
    bounds = find_run_boundaries(
        segment_idx[selected],
        selected - np.arange(len(selected)) * (n_salts[segment_idx[selected]] == 1),
    )
    segment_idx, window_offsets, is_unique = (
        column[selected[bounds[:-1]]]
        for column in (segment_idx, window_offsets, is_unique)
    )

    is_salted = n_salts[segment_idx] > 1
    content = data.tobytes()
    hashes = (
        xxhash.xxh3_128_digest(content[pos : pos + width])
        for pos in (offsets[segment_idx] + window_offsets)[is_salted].tolist()
    )
    digests = np.zeros((len(segment_idx), 2), np.int64)
    digests[is_salted] = np.frombuffer(b"".join(hashes), np.int64).reshape(-1, 2) | 1
    output_mask = is_unique.copy()
    output_mask[np.unique(digests[:, 0], return_index=True)[1]] = True
    return np.column_stack(
        [
            digests,
            ids[segment_idx],
            starts[segment_idx] + window_offsets,
            np.diff(bounds) * is_unique,
        ]
    )[output_mask]


def _remove_spans(annotated_docs: DataFrame, width: int) -> DataFrame:
    def remove_from_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            data, offsets = flatten(batch["text"])
            is_repeated = np.zeros(len(data), bool)
            for name, flag in (("segments", True), ("unique", False)):
                doc_idx, (starts, counts, *_) = _flatten_struct_lists(batch[name])
                is_repeated[concat_ranges(offsets[doc_idx] + starts, counts)] = flag

            window_starts = np.flatnonzero(is_repeated)
            doc_idx = offsets.searchsorted(window_starts, "right") - 1
            bounds = find_run_boundaries(
                doc_idx, np.cumsum(np.diff(window_starts, prepend=0) > width)
            )
            doc_idx = doc_idx[bounds[:-1]]
            starts = window_starts[bounds[:-1]]
            ends = window_starts[bounds[1:] - 1] + width
            spans = pa.StructArray.from_arrays(
                [starts - offsets[doc_idx], ends - offsets[doc_idx]], ["start", "end"]
            )
            span_offsets = starts.searchsorted(offsets)
            cumulative_removed = lengths_to_offsets(
                sum_segments(ends - starts, span_offsets)
            )
            columns = {
                "doc_id": batch["doc_id"],
                "n_bytes": np.diff(offsets),
                "spans": pa.ListArray.from_arrays(span_offsets, spans),
                "kept": to_binary_array(
                    np.delete(data, concat_ranges(starts, ends - starts)),
                    offsets - cumulative_removed,
                ),
            }
            yield pa.record_batch(columns)

    spans_type = "array<struct<start: bigint, end: bigint>>"
    return annotated_docs.mapInArrow(
        remove_from_batches,
        f"doc_id bigint, n_bytes bigint, spans {spans_type}, kept binary",
    )
