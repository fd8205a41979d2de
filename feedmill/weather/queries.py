"""Weather jobs and reports over a directory of stored tables.

Jobs that write take ``settings`` for the warehouse, its namespaces and its table names. Without
settings they run in a new sandbox. ``data_dir`` is never modified.
"""

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from feedmill.plans import build, weather
from feedmill.plans.adoption import open_with_copies
from feedmill.scratch import Scratch, run_with_scratch
from feedmill.settings import Settings
from feedmill.sources.snapshot import Snapshot
from feedmill.warehouse import merge, open_warehouse
from feedmill.weather import analyses, forecasts, learning, models, tables
from feedmill.weather.regions import regions


def weather_ingest(
    spark: SparkSession, data_dir: str, settings: Settings | None = None
) -> DataFrame:
    """Ingest forecasts on top of the existing hourly and daily data, and return the full hourly table."""
    warehouse, snapshot = open_with_copies(
        spark, data_dir, settings, weather.RAW_TABLES
    )
    weather.ingest(warehouse, snapshot.responses())
    return warehouse.read(tables.HOURLY)


def weather_ingest_daily(
    spark: SparkSession, data_dir: str, settings: Settings | None = None
) -> DataFrame:
    """Ingest only daily forecasts on top of the existing data, and return the full daily table."""
    warehouse, snapshot = open_with_copies(spark, data_dir, settings, [tables.DAILY])
    weather.ingest(warehouse, snapshot.responses(), into=[tables.DAILY])
    return warehouse.read(tables.DAILY)


def weather_models_build(
    spark: SparkSession, data_dir: str, settings: Settings | None = None
) -> DataFrame:
    """Publish and check the four models from the stored tables, and return the daily quality model."""
    warehouse = open_warehouse(spark, settings)
    build.publish_and_check(warehouse, build.WEATHER.reading(Snapshot(spark, data_dir)))
    return warehouse.read(tables.DAILY_QUALITY)


def weather_refresh(
    spark: SparkSession, data_dir: str, settings: Settings | None = None
) -> DataFrame:
    """Ingest forecasts, publish and check the models, and return the daily quality model."""
    warehouse, snapshot = open_with_copies(
        spark, data_dir, settings, weather.RAW_TABLES
    )
    weather.ingest(warehouse, snapshot.responses())
    build.publish_and_check(warehouse, build.WEATHER)
    return warehouse.read(tables.DAILY_QUALITY)


def forecast_validation(
    spark: SparkSession, data_dir: str, settings: Settings | None = None
) -> DataFrame:
    """Validate every forecast response and quarantine the invalid ones, without ingesting weather data."""
    validated_df = Scratch(spark).keep(
        _read_forecasts(spark, data_dir).drop("hourly", "daily")
    )
    merge.insert_absent(
        open_warehouse(spark, settings).table(tables.REJECTED_FORECASTS),
        forecasts.rejected(validated_df),
    )
    return forecasts.summarize_validation(validated_df)


def unzip_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all versions of each hourly record in the valid forecasts, with response id and array position."""
    return forecasts.hourly_rows(
        _read_forecasts(spark, data_dir).dropDuplicates(["response_id"])
    )


def unzip_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all versions of each daily record in the valid forecasts, with response id and array position."""
    return forecasts.daily_rows(
        _read_forecasts(spark, data_dir).dropDuplicates(["response_id"])
    )


def weather_hourly_model(
    spark: SparkSession, data_dir: str, settings: Settings | None = None
) -> DataFrame:
    """Publish and return the hourly model."""
    return open_warehouse(spark, settings).publish(
        tables.HOURLY_MODEL, _read_hourly(spark, data_dir)
    )


def weather_daily_model(
    spark: SparkSession, data_dir: str, settings: Settings | None = None
) -> DataFrame:
    """Publish and return the model of reported daily values."""
    return open_warehouse(spark, settings).publish(
        tables.DAILY_MODEL, _read_daily(spark, data_dir)
    )


def weather_daily_from_hourly(
    spark: SparkSession, data_dir: str, settings: Settings | None = None
) -> DataFrame:
    """Publish and return the daily model aggregated from hourly data."""
    daily_from_hourly = models.aggregate_hourly_to_daily(_read_hourly(spark, data_dir))
    return open_warehouse(spark, settings).publish(
        tables.DAILY_FROM_HOURLY, daily_from_hourly
    )


def weather_quality_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each location by how many reported days have missing or mismatched hourly data."""
    daily_from_hourly = models.aggregate_hourly_to_daily(_read_hourly(spark, data_dir))
    return analyses.quality_scorecard(
        models.reconcile_daily(_read_daily(spark, data_dir), daily_from_hourly)
    )


def forecast_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the error of earlier temperature forecasts against the latest, by lead time in days."""
    return run_with_scratch(analyses.forecast_drift, _read_forecasts(spark, data_dir))


def weather_hour_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the gaps in each location's hourly series."""
    return analyses.hour_gaps(_read_hourly(spark, data_dir))


def weather_backfill_runs(
    spark: SparkSession, data_dir: str, run_date: date = date(2025, 1, 11)
) -> DataFrame:
    """For each location with gaps, return the settings to backfill them in a single run on ``run_date``."""
    return analyses.backfill_runs(_read_hourly(spark, data_dir), run_date=run_date)


def weather_hourly_resample(
    spark: SparkSession, data_dir: str, max_gap_hours: int = 6
) -> DataFrame:
    """Resample each location to a continuous hourly series, interpolating and flagging short gaps."""
    return analyses.resampled_hours(_read_hourly(spark, data_dir), max_gap_hours)


def weather_temperature_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect temperature spikes relative to both neighbouring hours."""
    return analyses.temperature_spikes(_read_hourly(spark, data_dir))


def weather_monthly_climate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the climate by location and month."""
    return analyses.monthly_climate(_read_daily(spark, data_dir))


def weather_rolling_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the trailing 24-hour rainfall and mean temperature for each hour."""
    return analyses.rolling_day(_read_hourly(spark, data_dir))


def weather_dry_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of three or more consecutive dry days per location."""
    return analyses.dry_spells(_read_daily(spark, data_dir))


def weather_hourly_utc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly records with both local and UTC timestamps, for comparison across time zones."""
    return analyses.with_true_instants(_read_hourly(spark, data_dir))


def weather_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster all locations with hourly or daily data into regions by proximity."""
    hourly = _read_hourly(spark, data_dir)
    daily = _read_daily(spark, data_dir)
    return run_with_scratch(
        regions,
        hourly.select(*tables.LOCATION_KEY).union(daily.select(*tables.LOCATION_KEY)),
    )


def apparent_temperature_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute the apparent temperature for hourly records where it is missing."""
    return learning.fill_apparent_temperature(_read_hourly(spark, data_dir))


def rain_next_hour(
    spark: SparkSession,
    data_dir: str,
    score_from: datetime = datetime(2024, 12, 25, tzinfo=UTC),
) -> DataFrame:
    """Train up to ``score_from`` and return next-hour rain probabilities and actual outcomes from then on."""
    return learning.predict_rain_next_hour(_read_hourly(spark, data_dir), score_from)


def _read_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecasts.parse_forecasts(Snapshot(spark, data_dir).responses())


def _read_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.hourly(Snapshot(spark, data_dir).read(tables.HOURLY))


def _read_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.daily(Snapshot(spark, data_dir).read(tables.DAILY))
