"""Table specs for the raw weather tables and the four weather models.

A location is keyed by its exact latitude and longitude. Timestamps are local wall-clock times labelled
as UTC, so that a location's hourly records align with the daily records that the feed reports for it.
"""

from feedmill.quality.checks import not_null
from feedmill.sources.tables import PROVENANCE_COLUMNS
from feedmill.warehouse.spec import (
    MODELS_NAMESPACE,
    TableSpec,
    by_month,
    by_month_of_date,
)

NAMESPACE = "raw_weather"

LOCATION_KEY = ("latitude", "longitude")
LOCATION_DATE_KEY = ("observed_date", *LOCATION_KEY)

LOCATION_COLUMNS = {
    "latitude": "double",
    "longitude": "double",
    "elevation": "double",
    "timezone": "string",
    "timezone_abbreviation": "string",
}
HOURLY_MEASURES = {
    "temperature_2m": "double",
    "apparent_temperature": "double",
    "relative_humidity_2m": "double",
    "precipitation": "double",
    "wind_speed_10m": "double",
    "weather_code": "int",
}
DAILY_MEASURES = {
    "temperature_2m_max": "double",
    "temperature_2m_min": "double",
    "precipitation_sum": "double",
}

HOURLY = TableSpec(
    NAMESPACE,
    "weather_hourly",
    "The first figures fetched for each place and hour.",
    columns={
        "time": "timestamp",
        **HOURLY_MEASURES,
        **LOCATION_COLUMNS,
        "inserted_at": "timestamp",
    },
    key=("time", *LOCATION_KEY),
    entity=LOCATION_KEY,
    defaults={"inserted_at": "current_timestamp()"},
    bookkeeping=PROVENANCE_COLUMNS,
    partitions=by_month("time"),
)

DAILY = TableSpec(
    NAMESPACE,
    "weather_daily",
    "The first daily figures that the feed reported for each place and day.",
    columns={
        "date": "date",
        **DAILY_MEASURES,
        **LOCATION_COLUMNS,
        "inserted_at": "timestamp",
    },
    key=("date", *LOCATION_KEY),
    entity=LOCATION_KEY,
    defaults={"inserted_at": "current_timestamp()"},
    bookkeeping=PROVENANCE_COLUMNS,
    partitions=by_month_of_date("date"),
)

REJECTED_FORECASTS = TableSpec(
    NAMESPACE,
    "rejected_forecasts",
    "Forecast responses that were set aside, with their verdict.",
    columns={
        "response_id": "bigint",
        "run_id": "bigint",
        "verdict": "string",
        "status_code": "int",
        "rejected_body": "string",
        "fetched_at": "timestamp",
    },
    key=("response_id",),
)

_COLUMN_DESCRIPTIONS = {
    "observed_at": "The hour on the local clock of the place, labelled UTC.",
    "observed_date": "The local calendar day.",
    "latitude": "Latitude of the place, in degrees north.",
    "longitude": "Longitude of the place, in degrees east.",
    "elevation": "Height of the place above sea level, in metres.",
    "timezone": "IANA name of the time zone of the place.",
    "timezone_abbreviation": "Short name of the time zone of the place.",
    "temperature_2m": "Air temperature two metres above ground, in °C.",
    "apparent_temperature": "Felt temperature, in °C.",
    "relative_humidity_2m": "Relative humidity two metres above ground, in percent.",
    "precipitation": "Rain and melted snow of the hour, in mm.",
    "wind_speed_10m": "Wind speed ten metres above ground, in km/h.",
    "weather_code": "Numeric code for the kind of weather in the hour.",
    "temperature_2m_max": "Highest temperature of the day as the feed reported it, in °C.",
    "temperature_2m_min": "Lowest temperature of the day as the feed reported it, in °C.",
    "precipitation_sum": "Precipitation of the day as the feed reported it, in mm.",
    "temperature_2m_min_from_hourly": "Lowest hourly temperature of the day, in °C.",
    "temperature_2m_max_from_hourly": "Highest hourly temperature of the day, in °C.",
    "precipitation_sum_from_hourly": "Total hourly precipitation of the day, in mm; unknown hours count as dry.",
    "temperature_2m_avg_from_hourly": "Mean hourly temperature of the day, in °C.",
    "apparent_temperature_avg_from_hourly": "Mean hourly felt temperature of the day, in °C.",
    "relative_humidity_avg_from_hourly": "Mean hourly relative humidity of the day, in percent.",
    "wind_speed_10m_avg_from_hourly": "Mean hourly wind speed of the day, in km/h.",
    "hourly_samples": "Number of hours that are stored for the day.",
    "delta_max_temp": "Reported minus recomputed highest temperature, in °C.",
    "delta_min_temp": "Reported minus recomputed lowest temperature, in °C.",
    "delta_precipitation_sum": "Reported minus recomputed precipitation, in mm.",
}

HOURLY_MODEL = TableSpec(
    MODELS_NAMESPACE,
    "weather_hourly_model",
    "Hourly weather per place, with its calendar date.",
    columns={
        "observed_at": "timestamp",
        "observed_date": "date",
        **HOURLY_MEASURES,
        **LOCATION_COLUMNS,
    },
    key=("observed_at", *LOCATION_KEY),
    entity=LOCATION_KEY,
    partitions=by_month_of_date("observed_date"),
    meanings=_COLUMN_DESCRIPTIONS,
    checks=not_null("observed_at", "observed_date", *LOCATION_KEY),
)

DAILY_MODEL = TableSpec(
    MODELS_NAMESPACE,
    "weather_daily_model",
    "Daily weather per place, as the feed reported it.",
    columns={"observed_date": "date", **DAILY_MEASURES, **LOCATION_COLUMNS},
    key=LOCATION_DATE_KEY,
    entity=LOCATION_KEY,
    partitions=by_month_of_date("observed_date"),
    meanings=_COLUMN_DESCRIPTIONS,
    checks=not_null(*LOCATION_DATE_KEY),
)

DAILY_FROM_HOURLY = TableSpec(
    MODELS_NAMESPACE,
    "weather_daily_from_hourly",
    "Daily weather per place, recomputed from its hours.",
    columns={
        "observed_date": "date",
        "latitude": "double",
        "longitude": "double",
        "temperature_2m_min_from_hourly": "double",
        "temperature_2m_max_from_hourly": "double",
        "precipitation_sum_from_hourly": "double",
        "temperature_2m_avg_from_hourly": "double",
        "apparent_temperature_avg_from_hourly": "double",
        "relative_humidity_avg_from_hourly": "double",
        "wind_speed_10m_avg_from_hourly": "double",
        "hourly_samples": "bigint",
    },
    key=LOCATION_DATE_KEY,
    entity=LOCATION_KEY,
    partitions=by_month_of_date("observed_date"),
    meanings=_COLUMN_DESCRIPTIONS,
    checks=not_null("observed_date", "hourly_samples"),
)

DAILY_QUALITY = TableSpec(
    MODELS_NAMESPACE,
    "weather_daily_quality",
    "Each reported day beside the same day recomputed from hours. Deltas are reported minus recomputed.",
    columns={
        "observed_date": "date",
        "latitude": "double",
        "longitude": "double",
        "temperature_2m_max": "double",
        "temperature_2m_max_from_hourly": "double",
        "temperature_2m_min": "double",
        "temperature_2m_min_from_hourly": "double",
        "precipitation_sum": "double",
        "precipitation_sum_from_hourly": "double",
        "delta_max_temp": "double",
        "delta_min_temp": "double",
        "delta_precipitation_sum": "double",
        "hourly_samples": "bigint",
    },
    key=LOCATION_DATE_KEY,
    entity=LOCATION_KEY,
    partitions=by_month_of_date("observed_date"),
    meanings=_COLUMN_DESCRIPTIONS,
    checks=not_null("observed_date"),
)
