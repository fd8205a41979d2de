"""Lightweight predictive models for hourly weather. Each is trained in one aggregation over all training rows."""

from datetime import datetime

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if, expr, get, lit

from feedmill.functions.clock import MICROS_PER_HOUR
from feedmill.operators.regression import fit_linear
from feedmill.operators.sequences import with_neighbours
from feedmill.weather.tables import LOCATION_KEY

_APPARENT_TEMP_FEATURES = ["temperature_2m", "relative_humidity_2m", "wind_speed_10m"]

# Rain features, most predictive first, each with the lower edges of its bins. Weather codes
# follow WMO 4677: cloud cover, fog, drizzle, rain, snow, showers and thunderstorms.
_RAIN_FEATURE_BIN_EDGES = {
    "precipitation": (0.01, 0.3, 0.6, 1.5),
    "weather_code": (1, 2, 3, 40, 50, 60, 70, 80, 90),
    "relative_humidity_2m": tuple(range(40, 100, 5)),
}
_BINS_PER_FEATURE = tuple(len(edges) + 2 for edges in _RAIN_FEATURE_BIN_EDGES.values())
_PRIOR_WEIGHT = 20


def fill_apparent_temperature(hourly: DataFrame) -> DataFrame:
    """Impute missing apparent temperatures by least-squares regression on the other measures.

    Returns no rows if the labelled data does not determine a unique fit.
    """
    features_df = hourly.dropna(subset=_APPARENT_TEMP_FEATURES)
    model = fit_linear(features_df, _APPARENT_TEMP_FEATURES, "apparent_temperature")
    prediction = model.predict() if model else lit(None).cast("double")
    missing_df = features_df.filter(
        col("apparent_temperature").isNull() & lit(model is not None)
    )
    return missing_df.select(
        *LOCATION_KEY, "observed_at", prediction.alias("estimated_apparent_temperature")
    )


def predict_rain_next_hour(hourly: DataFrame, score_from: datetime) -> DataFrame:
    """Predict the probability of rain in the next hour, training up to ``score_from`` and scoring from then on.

    The probability is the smoothed rain rate of training examples in the same feature bins. To avoid
    data leakage, no row after ``score_from`` is used for training, even as a label.
    """
    train_df = _build_rain_examples(hourly.filter(col("observed_at") <= score_from))
    scoring_df = _build_rain_examples(hourly.filter(col("observed_at") >= score_from))
    probs = expr(
        "array("
        + ", ".join(f"{prob!r}D" for prob in _estimate_rain_probabilities(train_df))
        + ")"
    )
    return scoring_df.select(
        *LOCATION_KEY,
        "observed_at",
        "rained",
        get(probs, "situation").alias("probability"),
    )


def _build_rain_examples(hourly: DataFrame) -> DataFrame:
    features_df = hourly.select(
        *LOCATION_KEY,
        "observed_at",
        "precipitation",
        _feature_cross_id().alias("situation"),
    )
    labelled_df = with_neighbours(
        features_df, LOCATION_KEY, "observed_at", "precipitation", MICROS_PER_HOUR
    )
    return labelled_df.filter(col("next").isNotNull()).withColumn(
        "rained", col("next") > 0
    )


def _feature_cross_id() -> Column:
    """Encode a row's combination of feature bins as an integer. Nulls get their own bin."""
    cross_id = lit(0)
    for (name, edges), num_bins in zip(
        _RAIN_FEATURE_BIN_EDGES.items(), _BINS_PER_FEATURE
    ):
        bin_index_sql = " + ".join(f"int({name} >= {edge})" for edge in edges)
        cross_id = cross_id * num_bins + expr(f"coalesce(1 + {bin_index_sql}, 0)")
    return cross_id


def _estimate_rain_probabilities(examples: DataFrame) -> list[float]:
    """Estimate rain probability per feature cross, smoothing sparse ones towards the estimate without the last feature."""
    total_counts = np.zeros(_BINS_PER_FEATURE)
    rain_counts = np.zeros(_BINS_PER_FEATURE)
    for cross_id, n_total, n_rain in (
        examples.groupBy("situation").agg(count("*"), count_if("rained")).collect()
    ):
        total_counts.flat[cross_id], rain_counts.flat[cross_id] = n_total, n_rain

    probs = 0.5
    for num_features in range(total_counts.ndim + 1):
        sum_axes = tuple(range(num_features, total_counts.ndim))
        n_total = total_counts.sum(sum_axes, keepdims=True)
        n_rain = rain_counts.sum(sum_axes, keepdims=True)
        probs = (n_rain + _PRIOR_WEIGHT * probs) / (n_total + _PRIOR_WEIGHT)
    return probs.ravel().tolist()
