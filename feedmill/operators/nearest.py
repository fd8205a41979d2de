"""An exact k-nearest-neighbour self-join for low-dimensional integer points.

A k-d tree partitions the space into cells with similar point counts. Each point gets an upper bound on
its search radius from its own cell, then searches only the cells within that radius. Query points are
deduplicated, so a large group of identical points needs only one search.
"""

import json
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    explode,
    lit,
    pmod,
    posexplode,
    sequence,
    sort_array,
    struct,
    xxhash64,
)

from feedmill.operators.ranking import top_n_per_key
from feedmill.operators.skew import salted_join
from feedmill.scratch import Scratch

_POINTS_PER_CELL = 50_000
_POINTS_PER_LEAF = 384
_MAX_PARTS_PER_SPLIT = 32
_SAMPLES_PER_SPLIT = 1000
_VISITORS_PER_LANE = 200_000
_MAX_EXACT_DOUBLE = 2.0**50

# A k-d tree: None for a leaf, otherwise (axis, split value, left subtree, right subtree).
Tree = tuple[int, float, "Tree", "Tree"] | None


def nearest_neighbours(
    points: DataFrame, key: str, dimensions: Sequence[str], k: int, scratch: Scratch
) -> DataFrame:
    """Find each point's ``k`` nearest neighbours, ranked by ``squared_distance``, then ``neighbour_id``.

    Returns the key, a 1-based ``position`` and those two columns. ``points`` should be materialized.
    """
    # Search for k + 1 because each point matches itself. At most that many duplicates of a point can be selected.
    num_neighbours = k + 1
    candidates = scratch.keep(
        top_n_per_key(
            points.select(key, *dimensions),
            dimensions,
            [key],
            num_neighbours,
            rank="copy",
        )
    )
    matches = _find_closest_candidates(
        candidates.withColumnRenamed(key, "neighbour_id"),
        list(dimensions),
        num_neighbours,
        scratch,
    )
    order_cols = ["squared_distance", "neighbour_id"]
    closest_df = (
        top_n_per_key(matches, dimensions, order_cols, num_neighbours)
        .groupBy(*dimensions)
        .agg(sort_array(collect_list(struct(*order_cols))).alias("closest"))
    )
    neighbours = F.slice(
        F.filter("closest", lambda match: match.neighbour_id != col(key)), 1, k
    )
    return (
        salted_join(points, closest_df, dimensions, spread_by=[key])
        .select(key, posexplode(neighbours).alias("index", "match"))
        .select(
            key,
            (col("index") + 1).alias("position"),
            "match.neighbour_id",
            "match.squared_distance",
        )
    )


def _find_closest_candidates(
    candidates: DataFrame, dimensions: list[str], num_neighbours: int, scratch: Scratch
) -> DataFrame:
    """Return each distinct point's closest candidates from every cell within its search radius."""
    broadcast_tree = _build_partition_tree(candidates, dimensions)
    point_ddl = ", ".join(f"`{name}` bigint" for name in dimensions)

    def replicate_queries(cell_pdf: pd.DataFrame) -> pd.DataFrame:
        radii = _compute_search_radii(
            cell_pdf[dimensions].to_numpy(float), num_neighbours
        )
        query_pdf = cell_pdf.assign(radius=radii).loc[
            cell_pdf["copy"] == 1, [*dimensions, "radius"]
        ]
        return _replicate_to_cells(
            query_pdf, dimensions, query_pdf["radius"].to_numpy(), broadcast_tree.value
        )

    def search_cell(query_pdf: pd.DataFrame, cell_pdf: pd.DataFrame) -> pd.DataFrame:
        query_points = query_pdf[dimensions].to_numpy(np.int64)
        cell_points = cell_pdf[dimensions].to_numpy(np.int64)
        query_idx, candidate_idx = _find_candidate_pairs(
            query_points * 1.0,
            query_pdf["radius"].to_numpy(copy=True),
            cell_points * 1.0,
            num_neighbours,
        )
        matches_pdf = pd.DataFrame(
            query_points[query_idx], index=query_idx, columns=dimensions
        ).assign(
            squared_distance=(
                (query_points[query_idx] - cell_points[candidate_idx]) ** 2
            ).sum(axis=1),
            neighbour_id=cell_pdf["neighbour_id"].to_numpy()[candidate_idx],
        )
        return (
            matches_pdf.sort_values(["squared_distance", "neighbour_id"])
            .groupby(level=0)
            .head(num_neighbours)
        )

    assigned_df = _assign_home_cells(candidates, dimensions, broadcast_tree)
    queries_df = scratch.keep(
        assigned_df.groupBy("cell").applyInPandas(
            replicate_queries, f"{point_ddl}, radius double, cell string"
        )
    )

    # Salt cells with many queries to limit skew, replicating their candidates to each salt (the "lane" column).
    salt_counts = scratch.keep(
        queries_df.groupBy("cell").agg(
            ceil(count("*") / _VISITORS_PER_LANE).alias("lanes")
        )
    )
    salted_queries = queries_df.join(salt_counts, "cell").withColumn(
        "lane", pmod(xxhash64(*dimensions), "lanes")
    )
    salted_candidates = assigned_df.join(salt_counts, "cell").withColumn(
        "lane", explode(sequence(lit(0), col("lanes") - 1))
    )
    cogrouped = (
        salted_queries.drop("lanes")
        .groupBy("cell", "lane")
        .cogroup(salted_candidates.drop("lanes").groupBy("cell", "lane"))
    )
    return cogrouped.applyInPandas(
        search_cell, f"{point_ddl}, squared_distance bigint, neighbour_id bigint"
    )


def _replicate_to_cells(
    rows: pd.DataFrame, dimensions: list[str], radii: np.ndarray, tree: Tree
) -> pd.DataFrame:
    """Replicate each row to every ``cell`` within its squared radius."""
    cell_ids, row_indices = zip(
        *_find_leaves_within_radius(tree, rows[dimensions].to_numpy(float), radii)
    )
    return rows.iloc[np.concatenate(row_indices)].assign(
        cell=np.repeat(cell_ids, list(map(len, row_indices)))
    )


def _assign_home_cells(
    candidates: DataFrame, dimensions: list[str], broadcast_tree: Broadcast
) -> DataFrame:
    def assign_cells(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        return (
            _replicate_to_cells(
                batch, dimensions, np.zeros(len(batch)), broadcast_tree.value
            )
            for batch in batches
            if len(batch)
        )

    return candidates.mapInPandas(
        assign_cells, f"{candidates.schema.toDDL()}, cell string"
    )


def _build_partition_tree(candidates: DataFrame, dimensions: list[str]) -> Broadcast:
    """Split oversized cells in parallel until none remain. Only the splits are collected to the driver."""

    def split_cell(sample_pdf: pd.DataFrame) -> pd.DataFrame:
        leaf_size = max(
            len(sample_pdf) * _POINTS_PER_CELL // sample_pdf["count"][0],
            len(sample_pdf) // _MAX_PARTS_PER_SPLIT,
            1,
        )
        subtree = _build_kd_tree(sample_pdf[dimensions].to_numpy(float), leaf_size)
        return (
            sample_pdf[["cell"]]
            .head(1 if subtree else 0)
            .assign(subtree=json.dumps(subtree))
        )

    tree = None
    while True:
        broadcast_tree = candidates.sparkSession.sparkContext.broadcast(tree)
        assigned_df = _assign_home_cells(candidates, dimensions, broadcast_tree)
        oversized_cells = (
            assigned_df.groupBy("cell").count().where(col("count") > _POINTS_PER_CELL)
        )
        samples = top_n_per_key(
            assigned_df, ["cell"], [xxhash64(*dimensions)], _SAMPLES_PER_SPLIT
        ).join(oversized_cells, "cell")
        subtrees = dict(
            samples.groupBy("cell")
            .applyInPandas(split_cell, "cell string, subtree string")
            .collect()
        )
        if not subtrees:
            return broadcast_tree
        tree = _attach_subtrees(tree, "", subtrees)


def _attach_subtrees(tree: Tree, name: str, subtrees: dict[str, str]) -> Tree:
    if tree is None:
        return json.loads(subtrees.get(name, "null"))
    axis, split_value, left, right = tree
    return (
        axis,
        split_value,
        _attach_subtrees(left, name + "<", subtrees),
        _attach_subtrees(right, name + ">", subtrees),
    )


def _build_kd_tree(points: np.ndarray, leaf_size: int) -> Tree:
    """Build a k-d tree using median splits. Split values lie between integers, so no point is on a boundary."""
    if len(points) <= leaf_size or not np.ptp(points, axis=0).any():
        return None
    axis = int(points.std(axis=0).argmax())
    values = points[:, axis]
    median = np.sort(values)[len(values) // 2]
    split_value = min(
        median - 0.5,
        median + 0.5,
        key=lambda threshold: abs((values < threshold).mean() - 0.5),
    )
    return (
        axis,
        float(split_value),
        _build_kd_tree(points[values < split_value], leaf_size),
        _build_kd_tree(points[values > split_value], leaf_size),
    )


def _find_leaves_within_radius(
    tree: Tree, points: np.ndarray, radii: np.ndarray
) -> Iterator[tuple[str, np.ndarray]]:
    """Yield each leaf's path with the indices of the points whose search radius overlaps it.

    ``radii`` holds squared distances, which the caller may reduce in place during traversal.
    """
    stack = [(tree, "", np.arange(len(points)), np.zeros(points.shape))]
    while stack:
        node, path, indices, squared_gaps = stack.pop()
        in_range = squared_gaps.sum(axis=1) <= radii[indices]
        if not in_range.any():
            continue
        indices = indices[in_range]
        squared_gaps = squared_gaps[in_range]
        if node is None:
            yield path, indices
            continue
        axis, split_value, left, right = node
        signed_distance = points[indices, axis] - split_value
        for child, branch, gap in (
            (left, "<", signed_distance),
            (right, ">", -signed_distance),
        ):
            child_gaps = squared_gaps.copy()
            child_gaps[:, axis] = np.maximum(
                squared_gaps[:, axis], np.maximum(gap, 0) ** 2
            )
            stack.append((child, path + branch, indices, child_gaps))


def _compute_search_radii(points: np.ndarray, num_neighbours: int) -> np.ndarray:
    """Return a squared radius for each point that is guaranteed to contain ``num_neighbours`` points."""
    radii = np.full(len(points), np.inf)
    leaves = _find_leaves_within_radius(
        _build_kd_tree(points, _POINTS_PER_LEAF), points, np.zeros(len(points))
    )
    for _, indices in leaves:
        candidates = points[indices] if len(indices) >= num_neighbours else points
        radii[indices] = _nth_smallest(
            _squared_distances(points[indices], candidates), num_neighbours
        )
    return radii


def _find_candidate_pairs(
    query_points: np.ndarray,
    radii: np.ndarray,
    cell_points: np.ndarray,
    num_neighbours: int,
) -> np.ndarray:
    """Return index pairs covering each query's ``num_neighbours`` closest points within its radius, including ties."""
    tree = _build_kd_tree(cell_points, _POINTS_PER_LEAF)
    indices_by_leaf = dict(
        _find_leaves_within_radius(tree, cell_points, np.zeros(len(cell_points)))
    )
    pairs = [np.empty((2, 0), dtype=int)]
    for leaf, indices in _find_leaves_within_radius(tree, query_points, radii):
        distances = _squared_distances(
            query_points[indices], cell_points[indices_by_leaf[leaf]]
        )
        in_range = distances.min(axis=1) <= radii[indices]
        indices = indices[in_range]
        distances = distances[in_range]
        radii[indices] = np.minimum(
            radii[indices], _nth_smallest(distances, num_neighbours)
        )
        query_idx, candidate_idx = np.divmod(
            np.flatnonzero(distances <= radii[indices, None]), distances.shape[1]
        )
        pairs.append(
            np.array([indices[query_idx], indices_by_leaf[leaf][candidate_idx]])
        )
    return np.hstack(pairs)


def _squared_distances(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Compute pairwise squared distances, using one matrix product unless large norms would lose precision."""
    first, second = first - second[0], second - second[0]
    first_norms = (first**2).sum(axis=1)
    second_norms = (second**2).sum(axis=1)
    if max(first_norms.max(), second_norms.max()) > _MAX_EXACT_DOUBLE:
        return sum(
            np.subtract.outer(first_coords, second_coords) ** 2
            for first_coords, second_coords in zip(first.T, second.T)
        )
    left = np.column_stack([first, first_norms, np.ones(len(first))])
    return left @ np.vstack([-2 * second.T, np.ones(len(second)), second_norms])


def _nth_smallest(distances: np.ndarray, n: int) -> np.ndarray | float:
    return (
        np.partition(distances, n - 1, axis=1)[:, n - 1]
        if distances.shape[1] >= n
        else np.inf
    )
