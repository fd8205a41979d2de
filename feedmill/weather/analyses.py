"""Reports on the weather models: data quality, climate and time series."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    expr,
    greatest,
    lit,
    now,
    timestamp_micros,
    to_utc_timestamp,
    trunc,
    try_divide,
    unix_micros,
    when,
    year,
)

from feedmill.functions.clock import (
    MICROS_PER_DAY,
    MICROS_PER_HOUR,
    epoch_day,
    utc_date,
)
from feedmill.functions.text import plain_decimal
from feedmill.operators.ranking import first_per_key, latest_per_key
from feedmill.operators.sequences import (
    find_runs,
    resample,
    with_rolling_sums,
    with_neighbours,
)
from feedmill.operators.skew import salted_join
from feedmill.scratch import Scratch
from feedmill.settings import FeedConfig
from feedmill.sources.requests import forecast_url
from feedmill.weather.forecasts import hourly_rows
from feedmill.weather.models import DELTAS
from feedmill.weather.tables import LOCATION_KEY

WET_DAY_MM = 1.0


def quality_scorecard(daily_quality: DataFrame, tolerance: float = 0.5) -> DataFrame:
    """Count the reported days with missing, partial or mismatched hourly data for each location."""
    samples = col("hourly_samples")
    return daily_quality.groupBy(*LOCATION_KEY).agg(
        count("*").alias("reported_days"),
        count_if(samples.isNull()).alias("days_without_hours"),
        count_if(samples < 24).alias("partial_days"),
        count_if(greatest(*map(F.abs, DELTAS)) > tolerance).alias("mismatched_days"),
        F.max(greatest(F.abs("delta_max_temp"), F.abs("delta_min_temp"))).alias(
            "max_abs_temp_delta"
        ),
    )


def forecast_drift(forecasts: DataFrame, scratch: Scratch) -> DataFrame:
    """Compute the error of earlier hourly temperature forecasts against the latest, by lead time in days.

    The hourly table keeps the first value loaded for each key, so its data carries this error.
    """
    hour_key = [*LOCATION_KEY, "time"]
    versions = scratch.keep(
        first_per_key(hourly_rows(forecasts), ["response_id", "time"], ["position"])
        .filter(col("temperature_2m").isNotNull())
        .select(*hour_key, "inserted_at", "response_id", "temperature_2m")
    )
    latest_df = latest_per_key(
        versions, hour_key, ["inserted_at", "response_id"]
    ).select(
        *hour_key,
        col("response_id").alias("newest_id"),
        col("temperature_2m").alias("newest_temperature"),
    )
    error = col("temperature_2m") - col("newest_temperature")
    return (
        salted_join(versions, latest_df, hour_key, spread_by=["response_id"])
        .filter(col("response_id") != col("newest_id"))
        .groupBy((epoch_day("time") - epoch_day("inserted_at")).alias("lead_days"))
        .agg(
            count("*").alias("versions"),
            avg(error).alias("mean_error"),
            avg(F.abs(error)).alias("mean_abs_error"),
            F.max(F.abs(error)).alias("max_abs_error"),
        )
    )


def hour_gaps(hourly: DataFrame) -> DataFrame:
    """Find the gaps between each location's first and last hour, for planning backfills."""
    contiguous_runs = find_runs(
        hourly,
        LOCATION_KEY,
        order=unix_micros("observed_at"),
        time_slice=col("observed_date"),
        adjacent=lambda prev, curr: curr - prev <= MICROS_PER_HOUR,
    )
    return contiguous_runs.filter(col("next").isNotNull()).select(
        *LOCATION_KEY,
        timestamp_micros("last").alias("last_before"),
        timestamp_micros("next").alias("first_after"),
        expr(f"(next - last - 1) div {MICROS_PER_HOUR}").alias("missing_hours"),
    )


def backfill_runs(
    hourly: DataFrame, feeds: FeedConfig = FeedConfig(), run_date: date | None = None
) -> DataFrame:
    """For each location with gaps, return the settings and request URL to backfill them in a single run.

    The lookback is measured in whole days from ``run_date``, which defaults to today in UTC.
    """
    first_missing = timestamp_micros(
        unix_micros(F.min("last_before")) + MICROS_PER_HOUR
    )
    gaps_df = (
        hour_gaps(hourly)
        .groupBy(*LOCATION_KEY)
        .agg(
            count("*").alias("gaps"),
            F.sum("missing_hours").alias("missing_hours"),
            first_missing.alias("first_missing"),
        )
    )
    as_of_date = lit(run_date) if run_date else utc_date(now())
    past_days = greatest(datediff(as_of_date, utc_date("first_missing")), lit(0))
    coords = {f"{name}_setting": plain_decimal(col(name)) for name in LOCATION_KEY}
    return gaps_df.withColumns(
        {
            "past_days": past_days,
            **coords,
            "url": forecast_url(*coords.values(), past_days, feeds),
        }
    )


def resampled_hours(hourly: DataFrame, max_gap_hours: int = 6) -> DataFrame:
    """Resample each location to a continuous hourly series, interpolating short gaps in temperature, humidity and wind."""
    measures = ("temperature_2m", "relative_humidity_2m", "wind_speed_10m")
    series = resample(
        hourly,
        LOCATION_KEY,
        "observed_at",
        measures,
        MICROS_PER_HOUR,
        max_gap_hours * MICROS_PER_HOUR,
    )
    return series.withColumnRenamed("filled", "filled_measures")


def temperature_spikes(hourly: DataFrame, jump: float = 10.0) -> DataFrame:
    """Find readings more than ``jump`` degrees above both neighbouring hours, or below both."""
    readings = hourly.select(*LOCATION_KEY, "observed_at", "temperature_2m").filter(
        col("temperature_2m").isNotNull()
    )
    prev_diff, next_diff = (
        col("temperature_2m") - col(neighbour) for neighbour in ("previous", "next")
    )
    direction = when((prev_diff > jump) & (next_diff > jump), "high").when(
        (prev_diff < -jump) & (next_diff < -jump), "low"
    )
    return (
        with_neighbours(
            readings, LOCATION_KEY, "observed_at", "temperature_2m", MICROS_PER_HOUR
        )
        .withColumn("direction", direction)
        .filter(col("direction").isNotNull())
        .withColumnsRenamed(
            {"previous": "previous_temperature", "next": "next_temperature"}
        )
    )


def monthly_climate(daily: DataFrame) -> DataFrame:
    """Aggregate reported daily weather by location and month."""
    return daily.groupBy(
        *LOCATION_KEY, trunc("observed_date", "month").alias("month")
    ).agg(
        count("*").alias("reported_days"),
        avg("temperature_2m_max").alias("avg_max_temp"),
        avg("temperature_2m_min").alias("avg_min_temp"),
        F.max("temperature_2m_max").alias("highest_temp"),
        F.min("temperature_2m_min").alias("lowest_temp"),
        coalesce(F.sum("precipitation_sum"), lit(0.0)).alias("precipitation_total"),
        count_if(col("precipitation_sum") >= WET_DAY_MM).alias("wet_days"),
        count_if(col("temperature_2m_min") < 0).alias("frost_days"),
    )


def rolling_day(hourly: DataFrame) -> DataFrame:
    """Compute rainfall and mean temperature over a trailing 24-hour window that includes the current hour."""
    sum_exprs = {
        "samples": lit(1),
        "precipitation_24h": col("precipitation"),
        "temperature_total": col("temperature_2m"),
        "temperatures": col("temperature_2m").isNotNull().cast("int"),
    }
    return with_rolling_sums(
        hourly, LOCATION_KEY, "observed_at", MICROS_PER_DAY, sum_exprs
    ).select(
        *LOCATION_KEY,
        "observed_at",
        "samples",
        "precipitation_24h",
        try_divide("temperature_total", "temperatures").alias("avg_temperature_24h"),
    )


def dry_spells(daily: DataFrame, min_days: int = 3) -> DataFrame:
    """Find runs of consecutive dry days per location. Null precipitation or a missing day ends a spell."""
    spells = find_runs(
        daily.filter(col("precipitation_sum") < WET_DAY_MM),
        LOCATION_KEY,
        order=col("observed_date"),
        time_slice=year("observed_date"),
        adjacent=lambda prev, curr: datediff(curr, prev) == 1,
        maxima=["temperature_2m_max"],
    )
    return spells.filter(col("length") >= min_days).select(
        *LOCATION_KEY,
        col("first").alias("first_date"),
        col("last").alias("last_date"),
        col("length").cast("int").alias("spell_days"),
        col("temperature_2m_max").alias("highest_temp"),
    )


def with_true_instants(hourly: DataFrame) -> DataFrame:
    """Return each local timestamp with its UTC equivalent, which is null if the time zone is unknown.

    An ambiguous time (DST overlap) uses the earlier instant, and a nonexistent one (DST gap) the earlier offset.
    """
    zones_sql = ", ".join(
        f"'{zone}'" for zone in _get_supported_timezones(hourly.sparkSession)
    )
    # The JVM recognizes ROC only as Asia/Taipei.
    zone = expr(
        f"CASE WHEN timezone IN ({zones_sql}) THEN timezone WHEN timezone = 'ROC' THEN 'Asia/Taipei' END"
    )
    utc_time = to_utc_timestamp("observed_at", zone)
    return hourly.select(
        *LOCATION_KEY,
        col("observed_at").alias("local_time"),
        "timezone",
        utc_time.alias("utc_time"),
        "temperature_2m",
    )


def _get_supported_timezones(spark: SparkSession) -> list[str]:
    """Return the IANA time zones Spark can convert from. It raises on any other name instead of returning null."""
    raw_zone_ids = spark.sql(
        "SELECT java_method('java.time.ZoneId', 'getAvailableZoneIds')"
    ).first()[0]
    names = sorted(
        name
        for name in raw_zone_ids.strip("[]").split(", ")
        if not name.startswith("SystemV/")
    )
    # The JVM accepts these IANA names but does not list them.
    return [*names, "EST", "MST", "HST", "GMT+0", "GMT-0"]
