"""Test approximate and ML queries on the stored tables against exact results or held-out data."""

import json
from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, when

from feedmill.creatures import queries as creatures
from feedmill.creatures.sql import STAT_PIVOT
from feedmill.games import queries as games
from feedmill.games.learning import predict_latest_month
from feedmill.games.sql import CATALOGUE
from feedmill.games.tables import PLAYER_COUNTS
from feedmill.quality.queries import approx_table_profile
from feedmill.sources.snapshot import Snapshot
from feedmill.weather import learning, models
from feedmill.weather import queries as weather
from feedmill.weather.tables import HOURLY
from tests.brute_force import (
    haversine_km,
    find_connected_components,
    find_nearest_neighbours,
)
from tests.support import assert_same_rows, parse_utc, run_duckdb, sort_rows, rows

CHART_READINGS = (
    "FROM player_counts WHERE source = 'steamcharts' AND concurrent_players IS NOT NULL"
)


@pytest.fixture
def folder(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture
def stat_vectors(folder):
    return {
        creature_id: stats
        for creature_id, *stats, total in rows(run_duckdb(folder, STAT_PIVOT))
        if total is not None
    }


def is_within_tolerance(estimate: int, exact: int) -> bool:
    return abs(estimate - exact) <= max(2, 0.05 * exact)


def test_approx_percentiles_are_observed_values_within_rank_tolerance(spark, folder):
    exact = dict(
        rows(
            run_duckdb(
                folder,
                f"SELECT appid, list_sort(list(concurrent_players)) {CHART_READINGS} GROUP BY 1",
            )
        )
    )
    actual = rows(games.approx_player_percentiles(spark, folder))

    assert [row[:2] for row in actual] == [
        (app, len(values)) for app, values in exact.items()
    ]
    for app, count, *estimates in actual:
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            ranks = [
                rank
                for rank, value in enumerate(exact[app], start=1)
                if value == estimate
            ]
            assert (
                min(abs(rank - quantile * count) for rank in ranks) <= 0.005 * count + 1
            )


def test_approx_active_apps_are_close_to_exact_counts(spark, folder):
    daily_apps_sql = f"SELECT (observed_at AT TIME ZONE 'UTC')::DATE, list(appid) {CHART_READINGS} AND concurrent_players > 0"
    exact = dict(rows(run_duckdb(folder, f"{daily_apps_sql} GROUP BY 1")))
    actual = rows(games.approx_active_apps(spark, folder))

    assert [row[:2] for row in actual] == [
        (day, len(apps)) for day, apps in exact.items()
    ]
    for day, _, daily_count, trailing_count in actual:
        trailing_apps = {
            app
            for other_day, apps in exact.items()
            if 0 <= (day - other_day).days < 30
            for app in apps
        }
        assert is_within_tolerance(
            daily_count, len(set(exact[day]))
        ) and is_within_tolerance(trailing_count, len(trailing_apps))


def test_approx_table_profiles_are_close_to_exact_counts(spark, folder):
    actual = rows(approx_table_profile(spark, folder))
    counts_sql = "SELECT '{0}', '{1}', count(*), count(*) - count({1}), count(DISTINCT {1}) FROM {0}"
    exact = rows(
        run_duckdb(
            folder, " UNION ALL ".join(counts_sql.format(*row) for row in actual)
        )
    )

    assert len(actual) == 27
    assert all(
        row[:4] == exact_row[:4] and is_within_tolerance(row[4], exact_row[4])
        for row, exact_row in zip(actual, exact)
    )


def test_similar_creatures_match_exact_nearest_neighbours(spark, folder, stat_vectors):
    assert rows(
        creatures.approx_similar_creatures(spark, folder)
    ) == find_nearest_neighbours(stat_vectors, 5)


def test_archetype_clusters_are_compact_converged_and_numbered_by_min_id(
    spark, folder, stat_vectors
):
    ids, labels, distances = map(
        np.array, zip(*rows(creatures.creature_archetypes(spark, folder)))
    )
    normalized_stats = np.array(
        [np.divide(stats, sum(stats)) for stats in stat_vectors.values()]
    )
    centroids = np.array(
        [normalized_stats[labels == label].mean(axis=0) for label in range(1, 7)]
    )
    centroid_distances = np.linalg.norm(normalized_stats[:, None] - centroids, axis=2)

    assert list(ids) == list(stat_vectors)
    assert list(dict.fromkeys(labels)) == [1, 2, 3, 4, 5, 6]
    assert distances == pytest.approx(
        centroid_distances[np.arange(len(ids)), labels - 1]
    )
    assert (centroid_distances.argmin(axis=1) == labels - 1).mean() >= 0.99
    assert (distances**2).sum() <= 0.25 * (
        (normalized_stats - normalized_stats.mean(axis=0)) ** 2
    ).sum()


def test_studio_groups_match_brute_force(spark, folder):
    apps = rows(
        run_duckdb(folder, f"SELECT app_id, developers, publishers FROM ({CATALOGUE})")
    )
    apps_by_studio = defaultdict(list)
    for app, *studio_lists in apps:
        for studio in (
            name
            for text in studio_lists
            for name in json.loads(text or "null") or []
            if name
        ):
            apps_by_studio[studio].append(app)
    edges = (
        pair
        for studio_apps in apps_by_studio.values()
        for pair in combinations(studio_apps, 2)
    )
    components = find_connected_components([row[0] for row in apps], edges)

    expected = [
        (app, min(component), len(component))
        for component in components
        for app in component
    ]
    assert rows(games.studio_groups(spark, folder)) == sort_rows(expected)


def test_regions_match_brute_force(spark, folder):
    observations_sql = "FROM weather_hourly UNION ALL BY NAME FROM weather_daily"
    locations = rows(
        run_duckdb(
            folder, f"SELECT DISTINCT latitude, longitude FROM ({observations_sql})"
        )
    )
    components = find_connected_components(
        locations,
        (pair for pair in combinations(locations, 2) if haversine_km(*pair) <= 25),
    )
    expected = [
        (*location, *min(component), len(component))
        for component in components
        for location in component
    ]
    assert rows(weather.weather_regions(spark, folder)) == sort_rows(expected)


def test_imputed_temperatures_match_least_squares(spark, folder):
    feature_cols = ["temperature_2m", "relative_humidity_2m", "wind_speed_10m", "one"]
    valid_pdf = (
        run_duckdb(folder, "SELECT *, 1 AS one FROM weather_hourly")
        .to_pandas()
        .dropna(subset=feature_cols)
    )
    train_pdf, missing_pdf = (
        valid_pdf[valid_pdf.apparent_temperature.isna() == is_missing]
        for is_missing in (False, True)
    )
    weights = np.linalg.lstsq(train_pdf[feature_cols], train_pdf.apparent_temperature)[
        0
    ]

    expected = zip(
        missing_pdf.latitude,
        missing_pdf.longitude,
        missing_pdf.time,
        missing_pdf[feature_cols] @ weights,
    )
    assert_same_rows(
        rows(weather.apparent_temperature_fill(spark, folder)), sort_rows(expected)
    )


def test_skips_imputation_when_regression_has_no_unique_solution(spark, folder):
    constant_wind_df = models.hourly(Snapshot(spark, folder).read(HOURLY)).withColumn(
        "wind_speed_10m", lit(3.3)
    )
    assert learning.fill_apparent_temperature(constant_wind_df).isEmpty()


def test_rain_probabilities_beat_base_rate_on_held_out_hours(spark, folder):
    labels_sql = """
        SELECT latitude, longitude, a.time, b.precipitation > 0
        FROM weather_hourly a JOIN weather_hourly b USING (latitude, longitude)
        WHERE b.time = a.time + INTERVAL 1 HOUR AND b.precipitation IS NOT NULL"""
    label_rows = rows(run_duckdb(folder, labels_sql))
    base_rate = np.mean(
        [rained for _, _, time, rained in label_rows if time < parse_utc("2024-12-25")]
    )
    predictions = rows(weather.rain_next_hour(spark, folder))
    rained, probabilities = np.array([row[3:] for row in predictions]).T

    assert [row[:4] for row in predictions] == [
        row for row in label_rows if row[2] >= parse_utc("2024-12-25")
    ]
    assert 0 <= probabilities.min() and probabilities.max() <= 1
    assert np.mean((probabilities - rained) ** 2) <= 0.5 * np.mean(
        (base_rate - rained) ** 2
    )


def test_rain_probabilities_do_not_depend_on_future_rows(spark, folder):
    hourly_df = models.hourly(Snapshot(spark, folder).read(HOURLY))
    cutoff = parse_utc("2024-12-25")
    perturbed_precipitation = when(
        col("observed_at") > cutoff, col("precipitation") + 9
    ).otherwise(col("precipitation"))

    def predict_at_cutoff(df):
        return rows(
            learning.predict_rain_next_hour(df, cutoff)
            .where(col("observed_at") == cutoff)
            .drop("rained")
        )

    assert (
        predict_at_cutoff(
            hourly_df.withColumn("precipitation", perturbed_precipitation)
        )
        == predict_at_cutoff(hourly_df)
        != []
    )


def test_player_forecast_beats_previous_month_baseline_without_target_leakage(
    spark, folder, scratch
):
    predictions = rows(games.next_month_players(spark, folder))
    previous, actual, predicted = np.log1p(
        [row[2:] for row in predictions if row[3] is not None]
    ).T
    assert len(actual) >= 100
    assert np.abs(predicted - actual).mean() < np.abs(previous - actual).mean()

    factor = when(col("observed_at") >= parse_utc(str(predictions[0][1])), 3).otherwise(
        1
    )
    player_counts_df = Snapshot(spark, folder).read(PLAYER_COUNTS)
    perturbed_df = player_counts_df.withColumn(
        "concurrent_players", col("concurrent_players") * factor
    )
    perturbed_predictions_df = predict_latest_month(perturbed_df, scratch)
    assert rows(perturbed_predictions_df, "app_id", "predicted_avg") == [
        (row[0], row[4]) for row in predictions
    ]
