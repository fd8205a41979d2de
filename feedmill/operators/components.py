"""Connected components by randomized contraction.

Follows Bögeholz, Brand and Todor, "In-database connected component analysis" (ICDE 2020), with a
map-side step that contracts all edges visible to a task instead of just one.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, greatest, least, lit, min_by, xxhash64

from feedmill.scratch import Scratch


def connected_components(
    edges_df: DataFrame, scratch: Scratch, edges_per_chunk: int = 1_000_000
) -> DataFrame:
    """Label each ``node`` with its ``component``, identified by the id of one of its members.

    ``edges_df`` has the bigint columns ``left`` and ``right``. Nodes with only self-loops are omitted.

    Each iteration merges every node into the lowest-hash node reachable within any chunk of edges.
    Even single-edge chunks shrink the graph by a constant factor, so a chain of n nodes takes
    O(log n) iterations and the first dominates the total cost. High-degree nodes only go through
    partial aggregations and joins of materialized tables, where AQE can split skewed partitions. Those
    tables are never broadcast because they are many times larger in memory than on disk.
    """
    merge_history = []
    edges_df = scratch.keep(_normalize_edges(edges_df))
    while not edges_df.isEmpty():
        merges_df = scratch.keep(
            _compute_merges(edges_df, len(merge_history), edges_per_chunk)
        )
        merge_history.append(merges_df)
        for side in ("left", "right"):
            edges_df = (
                edges_df.join(merges_df.toDF(side, "merged").hint("merge"), side)
                .drop(side)
                .withColumnRenamed("merged", side)
            )
        edges_df = scratch.keep(_normalize_edges(edges_df))

    labels_df = (
        merge_history.pop() if merge_history else edges_df.toDF("node", "component")
    )
    for merges_df in reversed(merge_history):
        resolved_df = merges_df.join(
            labels_df.toDF("component", "final").hint("merge"), "component", "left"
        )
        labels_df = scratch.keep(
            resolved_df.select(
                "node", coalesce("final", "component").alias("component")
            )
        )
    return labels_df


def _normalize_edges(edges_df: DataFrame) -> DataFrame:
    endpoints = least("left", "right").alias("left"), greatest("left", "right").alias(
        "right"
    )
    return edges_df.filter(col("left") != col("right")).select(*endpoints).distinct()


def _compute_merges(edges_df: DataFrame, seed: int, edges_per_chunk: int) -> DataFrame:
    def find_candidate_roots(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return map(_find_local_roots, _iter_chunks(batches, edges_per_chunk))

    hashed_df = edges_df.select(
        "left", "right", *(xxhash64(lit(seed), side) for side in ("left", "right"))
    )
    candidates_df = hashed_df.mapInArrow(
        find_candidate_roots, "node bigint, winner bigint, priority bigint"
    )
    return candidates_df.groupBy("node").agg(
        min_by("winner", "priority").alias("component")
    )


def _iter_chunks(
    batches: Iterator[pa.RecordBatch], chunk_size: int
) -> Iterator[pa.Table]:
    buffer = None
    for batch in batches:
        buffer = pa.Table.from_batches(
            [*(buffer.to_batches() if buffer else ()), batch]
        )
        while len(buffer) >= chunk_size:
            yield buffer[:chunk_size]
            buffer = buffer[chunk_size:]
    if buffer:
        yield buffer


def _find_local_roots(chunk: pa.Table) -> pa.RecordBatch:
    """Map each node in a chunk to the lowest-hash node reachable through that chunk's edges."""
    left, right, left_hash, right_hash = (column.to_numpy() for column in chunk.columns)
    nodes, first_indices, endpoints = np.unique(
        np.concatenate([left, right]), return_index=True, return_inverse=True
    )
    hashes = np.concatenate([left_hash, right_hash])[first_indices]
    hash_order = hashes.argsort()
    nodes = nodes[hash_order]
    hashes = hashes[hash_order]
    endpoints = hash_order.argsort()[endpoints].reshape(2, -1)

    roots = np.arange(len(nodes))
    while np.ptp(endpoint_roots := roots[endpoints], axis=0).any():
        np.minimum.at(roots, endpoint_roots.max(axis=0), endpoint_roots.min(axis=0))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return pa.record_batch(
        {"node": nodes, "winner": nodes[roots], "priority": hashes[roots]}
    )
