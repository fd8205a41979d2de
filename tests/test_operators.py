"""Tests for ranking, salting, graph, nearest-neighbour and ML operators against brute-force results."""

import itertools
import random

import numpy as np
import pytest
from pyspark.sql.functions import col

from feedmill.operators import nearest
from feedmill.operators.clustering import k_means
from feedmill.operators.components import connected_components
from feedmill.operators.frames import create_literal_df
from feedmill.operators.nearest import nearest_neighbours
from feedmill.operators.ranking import first_per_key, latest_per_key
from feedmill.operators.regression import fit_linear
from feedmill.operators.skew import salted_join, with_serial_ids
from tests.brute_force import find_connected_components, find_nearest_neighbours
from tests.support import parse_utc, column, make_df, rows


def test_first_and_latest_per_key_preserve_entire_rows(spark):
    versions_df = make_df(
        spark,
        "key int, turn int, value string",
        [(1, 1, None), (1, 2, "x"), (1, 3, None), (2, 5, "y")],
    )
    assert rows(first_per_key(versions_df, ["key"], ["turn"])) == [
        (1, 1, None),
        (2, 5, "y"),
    ]
    assert rows(latest_per_key(versions_df.union(versions_df), ["key"], ["turn"])) == [
        (1, 3, None),
        (2, 5, "y"),
    ]


def test_create_literal_df_preserves_values(spark):
    columns = {"id": "bigint", "time": "timestamp", "note": "string"}
    records = [
        (2**40, parse_utc("2025-01-01T10:00:00.000001"), 'a "b"\n'),
        (2**41, parse_utc("2025-06-01"), None),
    ]
    assert rows(create_literal_df(spark, records, columns)) == records
    assert rows(create_literal_df(spark, [], columns)) == []


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, how):
    facts_df = spark.range(600).selectExpr(
        "id", "CASE WHEN id < 400 THEN 0 WHEN id < 590 THEN id END AS key"
    )
    lookup_df = spark.range(0, 1000, 2).select(
        col("id").alias("key"), (-col("id")).alias("value")
    )
    assert rows(salted_join(facts_df, lookup_df, ["key"], ["id"], how)) == rows(
        facts_df.join(lookup_df, "key", how)
    )


def test_serial_ids_are_unique_dense_and_deterministic(spark):
    numbered_df = with_serial_ids(spark.range(20_000), "serial", ["id"], above=2**40)
    ids = column(numbered_df, "serial")
    assert len(set(ids)) == 20_000
    assert 2**40 < min(ids) and max(ids) < 2**40 + 25_000
    assert rows(
        with_serial_ids(
            spark.range(20_000).repartition(3), "serial", ["id"], above=2**40
        )
    ) == rows(numbered_df)


@pytest.mark.parametrize("links_per_chunk", [1, 50, 10_000])
def test_connected_components_on_path_star_and_random_graphs(
    spark, scratch, links_per_chunk
):
    rng = random.Random(0)
    edges = list(itertools.pairwise(rng.sample(range(2**40, 2**40 + 400), 400)))
    edges += [(-1, -leaf) for leaf in range(2, 300)] * 2
    edges += [(rng.randrange(500), rng.randrange(500)) for _ in range(260)] + [
        (9999, 9999)
    ]

    labels = rows(
        connected_components(
            make_df(spark, "left bigint, right bigint", edges), scratch, links_per_chunk
        )
    )
    components = {
        frozenset(node for node, label in labels if label == component_id)
        for _, component_id in labels
    }
    assert components == find_connected_components(
        [], [(left, right) for left, right in edges if left != right]
    )
    assert len(labels) == sum(map(len, components))


def test_connected_components_with_no_edges(spark, scratch):
    assert (
        rows(
            connected_components(
                make_df(spark, "left bigint, right bigint", []), scratch
            )
        )
        == []
    )


@pytest.mark.parametrize("size", [0, 1, 4, 2500])
def test_nearest_neighbours_are_exact_with_duplicates_ties_and_outliers(
    spark, scratch, size
):
    vectors = np.random.default_rng(size).integers(-8, 9, (size, 4))
    vectors[: size // 3] = 5
    vectors[size - 2 :] = 1_000_000
    vectors[size - 1 :] = 40_000_000
    points = {
        2**35 - 7 * index: vector for index, vector in enumerate(vectors.tolist())
    }

    points_df = make_df(
        spark,
        "id bigint, a int, b int, c int, d int",
        [(key, *vector) for key, vector in points.items()],
    )
    assert rows(
        nearest_neighbours(points_df, "id", list("abcd"), 5, scratch)
    ) == find_nearest_neighbours(points, 5)


def test_fit_linear_matches_least_squares_with_large_feature_offset(spark):
    noise = np.random.default_rng(0).normal(size=(500, 3))
    features = noise[:, :2] * [1, 50] + [1e6, -3]
    target = features @ [2.0, -0.5] + 7 + noise[:, 2]
    records = [
        *map(tuple, np.column_stack([features, target]).tolist()),
        (None, 1.0, 1e9),
        (1.0, 1.0, None),
    ]

    fit = fit_linear(
        make_df(spark, "a double, b double, y double", records), ["a", "b"], "y"
    )
    weights = np.linalg.lstsq(features - features.mean(axis=0), target - target.mean())[
        0
    ]
    assert list(fit.weights.values()) == pytest.approx(weights, abs=1e-8)
    assert fit.intercept + features.mean(axis=0) @ list(
        fit.weights.values()
    ) == pytest.approx(target.mean())


@pytest.mark.parametrize(
    "records",
    [
        [],
        [(1.0, 2.0, 3.0), (2.0, 5.0, 4.0)],
        [(0.1, float(n), float(n * n)) for n in range(9)],
        [(0.1 * n, 0.3 * n + 2, float(n * n)) for n in range(9)],
    ],
    ids=["no rows", "too few rows", "constant input", "collinear inputs"],
)
def test_fit_linear_returns_none_for_rank_deficient_input(spark, records):
    assert (
        fit_linear(
            make_df(spark, "a double, b double, y double", records), ["a", "b"], "y"
        )
        is None
    )


def run_clustering(spark, points, k):
    result = np.array(
        rows(
            k_means(
                make_df(spark, "x double, y double", map(tuple, points)), ["x", "y"], k
            )
        )
    )
    return result[:, :2], result[:, 2].astype(int), result[:, 3]


def test_k_means_recovers_imbalanced_clusters(spark):
    rng = np.random.default_rng(1)
    centres = np.repeat(
        [[0, 0], [0, 9], [9, 0], [9, 9], [30, 4]], [3000, 400, 200, 100, 50], axis=0
    )
    points, labels, distances = run_clustering(
        spark, (centres + rng.normal(0, 0.5, centres.shape)).tolist(), 5
    )

    assert sorted(np.bincount(labels)) == [50, 100, 200, 400, 3000]
    centroids = np.array([points[labels == label].mean(axis=0) for label in range(5)])
    assert distances == pytest.approx(
        np.linalg.norm(points - centroids[labels], axis=1)
    )


def test_k_means_converges_on_data_without_clusters(spark):
    samples = np.random.default_rng(2).random((3000, 2)).tolist() + [[0.4, 0.4]] * 1500
    points, labels, _ = run_clustering(spark, samples, 4)
    centroids = np.array([points[labels == label].mean(axis=0) for label in range(4)])
    assert (
        np.linalg.norm(points[:, None] - centroids, axis=2).argmin(axis=1) == labels
    ).mean() >= 0.999


def test_k_means_caps_cluster_count_at_distinct_point_count(spark):
    _, labels, distances = run_clustering(spark, [(1.0, 1.0)] * 4 + [(-2.0, 0.5)], 6)
    assert sorted(np.bincount(labels)) == [1, 4]
    assert not distances.any()


def test_nearest_neighbours_are_exact_when_cells_are_split_twice_and_salted(
    spark, scratch, monkeypatch
):
    monkeypatch.setattr(nearest, "_POINTS_PER_CELL", 8)
    monkeypatch.setattr(nearest, "_VISITORS_PER_LANE", 100)
    points = {
        point_id: (point_id * 37 % 101, point_id * 11 % 23) for point_id in range(600)
    }
    points_df = make_df(
        spark,
        "id bigint, a int, b int",
        [(point_id, *point) for point_id, point in points.items()],
    )
    assert rows(
        nearest_neighbours(points_df, "id", ["a", "b"], 2, scratch)
    ) == find_nearest_neighbours(points, 2)
