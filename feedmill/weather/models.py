"""DataFrame transformations for the four weather models."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, lit

from feedmill.functions.clock import utc_date
from feedmill.weather.tables import (
    DAILY_MODEL,
    DAILY_QUALITY,
    HOURLY_MODEL,
    LOCATION_DATE_KEY,
)

# Maps each delta column in the quality model to the reported measure it compares.
DELTAS = {
    "delta_max_temp": "temperature_2m_max",
    "delta_min_temp": "temperature_2m_min",
    "delta_precipitation_sum": "precipitation_sum",
}


def hourly(raw_hourly: DataFrame) -> DataFrame:
    """Build the hourly model, adding the local date to each raw record."""
    time_cols = {"observed_at": col("time"), "observed_date": utc_date("time")}
    return raw_hourly.withColumns(time_cols).select(*HOURLY_MODEL.columns)


def daily(raw_daily: DataFrame) -> DataFrame:
    """Build the daily model from the reported values, without corrections."""
    return raw_daily.withColumnRenamed("date", "observed_date").select(
        *DAILY_MODEL.columns
    )


def aggregate_hourly_to_daily(hourly_model: DataFrame) -> DataFrame:
    """Aggregate hourly records by location and date. Null precipitation counts as zero; other nulls are ignored."""
    agg_exprs = {
        "temperature_2m_min": F.min("temperature_2m"),
        "temperature_2m_max": F.max("temperature_2m"),
        "precipitation_sum": coalesce(F.sum("precipitation"), lit(0.0)),
        "temperature_2m_avg": avg("temperature_2m"),
        "apparent_temperature_avg": avg("apparent_temperature"),
        "relative_humidity_avg": avg("relative_humidity_2m"),
        "wind_speed_10m_avg": avg("wind_speed_10m"),
    }
    return hourly_model.groupBy(*LOCATION_DATE_KEY).agg(
        *(expr.alias(f"{name}_from_hourly") for name, expr in agg_exprs.items()),
        count("*").alias("hourly_samples"),
    )


def reconcile_daily(daily_model: DataFrame, daily_from_hourly: DataFrame) -> DataFrame:
    """Compare reported daily values with aggregated hourly values, which are null for days without hourly data."""
    deltas = {
        delta: col(measure) - col(f"{measure}_from_hourly")
        for delta, measure in DELTAS.items()
    }
    joined_df = daily_model.join(daily_from_hourly, list(LOCATION_DATE_KEY), "left")
    return joined_df.withColumns(deltas).select(*DAILY_QUALITY.columns)
