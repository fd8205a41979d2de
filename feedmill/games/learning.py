"""Predict next month's average player count from each app's monthly history."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    col,
    expm1,
    greatest,
    lit,
    log1p,
    month,
    year,
)

from feedmill.functions.clock import utc_month
from feedmill.games.models import get_chart_readings
from feedmill.operators.regression import LinearFit, fit_linear
from feedmill.scratch import Scratch

# Lookback in months per feature. Each feature is the rolling mean of log players minus the latest value.
_LOOKBACKS = {"above_quarter": 3, "above_year": 12}
_NO_CHANGE_BASELINE = LinearFit(0.0, {})


def predict_latest_month(player_counts: DataFrame, scratch: Scratch) -> DataFrame:
    """Return each app's predicted and actual average for the latest month, training on earlier months only.

    Player counts tend to revert to the mean after an unusual month. The strength of the reversion
    is fitted across all apps, on a log scale so that large and small apps carry equal weight.
    """
    readings = get_chart_readings(player_counts).filter(col("players").isNotNull())
    monthly_means = scratch.keep(
        readings.groupBy("app_id", utc_month("observed_at").alias("month")).agg(
            avg("players").alias("mean")
        )
    )
    latest_month = lit(monthly_means.agg(F.max("month")).first()[0]).cast("date")
    examples = _build_training_examples(monthly_means)

    model = (
        fit_linear(
            examples.filter(col("month") < latest_month), list(_LOOKBACKS), "change"
        )
        or _NO_CHANGE_BASELINE
    )
    prediction = greatest(expm1(col("level") + model.rounded(6).predict()), lit(0.0))
    return examples.filter(col("month") == latest_month).select(
        "app_id",
        "month",
        "previous_avg",
        "actual_avg",
        prediction.alias("predicted_avg"),
    )


def _build_training_examples(monthly_means: DataFrame) -> DataFrame:
    """Build the features and label for each app and month whose previous month has a mean."""
    app_window = Window.partitionBy("app_id").orderBy(
        year("month") * 12 + month("month")
    )
    next_month_window = app_window.rangeBetween(1, 1)
    log_players = log1p(greatest("mean", lit(0.0)))
    return monthly_means.select(
        "app_id",
        add_months("month", 1).alias("month"),
        col("mean").alias("previous_avg"),
        F.max("mean").over(next_month_window).alias("actual_avg"),
        log_players.alias("level"),
        (F.max(log_players).over(next_month_window) - log_players).alias("change"),
        *(
            (
                avg(log_players).over(app_window.rangeBetween(1 - months, 0))
                - log_players
            ).alias(name)
            for name, months in _LOOKBACKS.items()
        ),
    )
