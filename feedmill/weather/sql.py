"""DuckDB reference SQL for the expected results of the weather queries."""

from feedmill.functions.sql import number, responses, utc_date
from feedmill.weather.tables import DAILY_MEASURES, HOURLY_MEASURES

_BLOCKS = {"hourly": HOURLY_MEASURES, "daily": DAILY_MEASURES}
_MEASURES = [(block, name) for block, measures in _BLOCKS.items() for name in measures]
_ARRAYS = [*((block, "time") for block in _BLOCKS), *_MEASURES]
_LOCATION_COLUMNS = "latitude, longitude, elevation, timezone, timezone_abbreviation"
_ISO_TIME_PATTERN = "[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9:.]+)?"


def _type_mismatch_sql(expected_type: str, path: str) -> str:
    return f"json_type(doc, '$.{path}') NOT IN ('NULL', '{expected_type}')"


_LENGTH_MISMATCH_CONDITIONS = [
    f"json_type(doc, '$.{block}.{name}') = 'ARRAY' AND len({block}_{name}) <> len({block}_time)"
    for block, name in _MEASURES
]
_BAD_VALUE_CONDITIONS = [
    "latitude IS NULL OR longitude IS NULL OR (elevation IS NULL AND (doc ->> 'elevation') IS NOT NULL)",
    *(
        _type_mismatch_sql("VARCHAR", name)
        for name in ("timezone", "timezone_abbreviation")
    ),
    *(_type_mismatch_sql("OBJECT", block) for block in _BLOCKS),
    *(_type_mismatch_sql("ARRAY", f"{block}.{name}") for block, name in _ARRAYS),
    *(
        f"len([t FOR t IN {block}_time IF TRY_CAST(t AS TIMESTAMP) IS NULL OR t NOT SIMILAR TO '{_ISO_TIME_PATTERN}']) > 0"
        for block in _BLOCKS
    ),
    *(
        f"len([x FOR x IN {block}_{name} IF x IS NOT NULL AND {number('x')} IS NULL]) > 0"
        for block, name in _MEASURES
    ),
    f"len([x FOR x IN hourly_weather_code IF round({number('x')}) NOT BETWEEN {-(2**31)} AND {2**31 - 1}]) > 0",
]

_FORECASTS = f"""(
    SELECT *, CASE
        WHEN status_code IS NULL OR status_code >= 400 THEN 'http_error'
        WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'bad_json'
        WHEN {" OR ".join(_LENGTH_MISMATCH_CONDITIONS)} THEN 'length_mismatch'
        WHEN {" OR ".join(_BAD_VALUE_CONDITIONS)} THEN 'bad_value'
        WHEN len(hourly_time) + len(daily_time) = 0 THEN 'empty'
        ELSE 'ok' END AS verdict
    FROM (
        SELECT response_id, status_code, fetched_at, doc,
            {number("coalesce(doc ->> 'latitude', req_latitude::VARCHAR)")} AS latitude,
            {number("coalesce(doc ->> 'longitude', req_longitude::VARCHAR)")} AS longitude,
            {number("(doc ->> 'elevation')")} AS elevation,
            doc ->> 'timezone' AS timezone,
            doc ->> 'timezone_abbreviation' AS timezone_abbreviation,
            {", ".join(f"doc ->> '$.{block}.{name}[*]' AS {block}_{name}" for block, name in _ARRAYS)}
        FROM {responses("forecast")}))"""

FORECAST_VERDICTS = f"""
SELECT response_id, verdict,
    if(verdict = 'ok', len(hourly_time), 0)::INTEGER AS hourly_rows,
    if(verdict = 'ok', len(daily_time), 0)::INTEGER AS daily_rows
FROM {_FORECASTS}
"""


def _versions_sql(block: str, time_expr: str) -> str:
    casts = {
        "double": "unnest({})::DOUBLE AS {}",
        "int": "round(unnest({})::DOUBLE)::INTEGER AS {}",
    }
    measures = ", ".join(
        casts[dtype].format(f"{block}_{name}", name)
        for name, dtype in _BLOCKS[block].items()
    )
    return f"""
    SELECT response_id, unnest(range(len({block}_time)))::INTEGER AS position, {time_expr}, {measures}, {_LOCATION_COLUMNS},
        fetched_at AS inserted_at
    FROM {_FORECASTS} WHERE verdict = 'ok'
    """


HOURLY_VERSIONS = _versions_sql(
    "hourly", "unnest(hourly_time)::TIMESTAMP AT TIME ZONE 'UTC' AS time"
)
DAILY_VERSIONS = _versions_sql("daily", "unnest(daily_time)::TIMESTAMP::DATE AS date")


def _after_load_sql(target_table: str, versions_sql: str, time_column: str) -> str:
    return f"""
    SELECT * EXCLUDE (response_id, position) FROM (FROM {target_table} UNION ALL BY NAME ({versions_sql}))
    QUALIFY row_number() OVER (
        PARTITION BY {time_column}, latitude, longitude
        ORDER BY response_id IS NOT NULL, inserted_at, response_id, position) = 1
    """


HOURLY_AFTER_LOAD = _after_load_sql("weather_hourly", HOURLY_VERSIONS, "time")
DAILY_AFTER_LOAD = _after_load_sql("weather_daily", DAILY_VERSIONS, "date")

HOURLY_MODEL = f"""
SELECT time AS observed_at, {utc_date("time")} AS observed_date, * EXCLUDE (time, inserted_at) FROM weather_hourly
"""

DAILY_MODEL = (
    "SELECT date AS observed_date, * EXCLUDE (date, inserted_at) FROM weather_daily"
)


def _daily_rollup_sql(hourly_sql: str) -> str:
    return f"""
    SELECT {utc_date("time")} AS observed_date, latitude, longitude,
        min(temperature_2m) AS temperature_2m_min_from_hourly,
        max(temperature_2m) AS temperature_2m_max_from_hourly,
        ifnull(sum(precipitation), 0) AS precipitation_sum_from_hourly,
        avg(temperature_2m) AS temperature_2m_avg_from_hourly,
        avg(apparent_temperature) AS apparent_temperature_avg_from_hourly,
        avg(relative_humidity_2m) AS relative_humidity_avg_from_hourly,
        avg(wind_speed_10m) AS wind_speed_10m_avg_from_hourly,
        count(*) AS hourly_samples
    FROM ({hourly_sql}) GROUP BY ALL
    """


def _reconciliation_sql(daily_sql: str, hourly_sql: str) -> str:
    return f"""
    SELECT date AS observed_date, d.latitude, d.longitude,
        temperature_2m_max, max(temperature_2m) AS temperature_2m_max_from_hourly,
        temperature_2m_min, min(temperature_2m) AS temperature_2m_min_from_hourly,
        precipitation_sum, sum(rain) AS precipitation_sum_from_hourly,
        temperature_2m_max - max(temperature_2m) AS delta_max_temp,
        temperature_2m_min - min(temperature_2m) AS delta_min_temp,
        precipitation_sum - sum(rain) AS delta_precipitation_sum,
        nullif(count(time), 0) AS hourly_samples
    FROM ({daily_sql}) d
    LEFT JOIN (SELECT *, ifnull(precipitation, 0) AS rain FROM ({hourly_sql})) h
        ON d.latitude = h.latitude AND d.longitude = h.longitude AND date = {utc_date("time")}
    GROUP BY date, d.latitude, d.longitude, temperature_2m_max, temperature_2m_min, precipitation_sum
    """


DAILY_FROM_HOURLY = _daily_rollup_sql("FROM weather_hourly")
DAILY_FROM_HOURLY_AFTER_LOAD = _daily_rollup_sql(HOURLY_AFTER_LOAD)
DAILY_QUALITY = _reconciliation_sql("FROM weather_daily", "FROM weather_hourly")
DAILY_QUALITY_AFTER_LOAD = _reconciliation_sql(DAILY_AFTER_LOAD, HOURLY_AFTER_LOAD)

QUALITY_SCORECARD = f"""
SELECT latitude, longitude, count(*) AS reported_days,
    count(*) - count(hourly_samples) AS days_without_hours,
    count(*) FILTER (hourly_samples BETWEEN 1 AND 23) AS partial_days,
    count(*) FILTER (abs(delta_max_temp) > 0.5 OR abs(delta_min_temp) > 0.5 OR abs(delta_precipitation_sum) > 0.5)
        AS mismatched_days,
    greatest(max(abs(delta_max_temp)), max(abs(delta_min_temp))) AS max_abs_temp_delta
FROM ({DAILY_QUALITY}) GROUP BY ALL
"""

FORECAST_DRIFT = f"""
WITH offered AS MATERIALIZED ({HOURLY_VERSIONS}),
versions AS (FROM offered QUALIFY row_number() OVER (PARTITION BY response_id, time ORDER BY position) = 1),
errors AS (
    SELECT ({utc_date("time")} - {utc_date("inserted_at")})::INTEGER AS lead_days,
        temperature_2m - first_value(temperature_2m) OVER newest_first AS miss
    FROM versions WHERE temperature_2m IS NOT NULL
    WINDOW newest_first AS (PARTITION BY latitude, longitude, time ORDER BY inserted_at DESC, response_id DESC)
    QUALIFY row_number() OVER newest_first > 1)
SELECT lead_days, count(*) AS versions, avg(miss) AS mean_error, avg(abs(miss)) AS mean_abs_error,
    max(abs(miss)) AS max_abs_error
FROM errors GROUP BY ALL
"""

HOUR_GAPS = """
SELECT *, ceil((epoch_us(first_after) - epoch_us(last_before)) / 3600e6)::BIGINT - 1 AS missing_hours
FROM (
    SELECT latitude, longitude, time AS last_before,
        lead(time) OVER (PARTITION BY latitude, longitude ORDER BY time) AS first_after
    FROM weather_hourly)
WHERE missing_hours > 0
"""

# The settings and the request are omitted here because the job decides how to format their coordinates.
BACKFILL_SPANS = f"""
SELECT latitude, longitude, count(*) AS gaps, sum(missing_hours)::BIGINT AS missing_hours,
    min(last_before) + INTERVAL 1 HOUR AS first_missing,
    greatest(DATE '2025-01-11' - (first_missing AT TIME ZONE 'UTC')::DATE, 0)::INTEGER AS past_days
FROM ({HOUR_GAPS}) GROUP BY latitude, longitude
"""


def _interpolation_sql(column: str) -> str:
    known_at = f"if({column} IS NULL, NULL, epoch_us(time))"
    t0, v0, t1, v1 = (
        f"last({expr} IGNORE NULLS) OVER {window}"
        for window in ("up", "down")
        for expr in (known_at, column)
    )
    interpolated = f"{v0} + ({v1} - {v0}) * (epoch_us(time) - {t0}) / ({t1} - {t0})"
    return f"CASE WHEN {column} IS NULL AND {t1} - {t0} <= 6 * 3600e6 THEN {interpolated} END"


_RESAMPLED_COLUMNS = ("temperature_2m", "relative_humidity_2m", "wind_speed_10m")
RESAMPLED_HOURS = f"""
WITH grid AS (
    SELECT latitude, longitude, to_timestamp(3600 * unnest(
        generate_series(ceil(epoch(min(time)) / 3600)::BIGINT, floor(epoch(max(time)) / 3600)::BIGINT))) AS time
    FROM weather_hourly GROUP BY latitude, longitude)
SELECT latitude, longitude, time AS observed_at,
    {", ".join(f"coalesce({name}, {_interpolation_sql(name)}) AS {name}" for name in _RESAMPLED_COLUMNS)},
    inserted_at IS NOT NULL AS stored,
    {" + ".join(f"({_interpolation_sql(name)} IS NOT NULL)::INTEGER" for name in _RESAMPLED_COLUMNS)} AS filled_measures
FROM weather_hourly FULL JOIN grid USING (latitude, longitude, time)
WINDOW up AS (PARTITION BY latitude, longitude ORDER BY time),
    down AS (PARTITION BY latitude, longitude ORDER BY time DESC)
"""

TEMPERATURE_SPIKES = """
SELECT *, CASE
    WHEN temperature_2m - previous_temperature > 10 AND temperature_2m - next_temperature > 10 THEN 'high'
    WHEN previous_temperature - temperature_2m > 10 AND next_temperature - temperature_2m > 10 THEN 'low'
    END AS direction
FROM (SELECT latitude, longitude, time AS observed_at, temperature_2m FROM weather_hourly)
NATURAL JOIN (
    SELECT latitude, longitude, time + INTERVAL 1 HOUR AS observed_at, temperature_2m AS previous_temperature
    FROM weather_hourly)
NATURAL JOIN (
    SELECT latitude, longitude, time - INTERVAL 1 HOUR AS observed_at, temperature_2m AS next_temperature
    FROM weather_hourly)
WHERE direction IS NOT NULL
"""

MONTHLY_CLIMATE = """
SELECT latitude, longitude, date_trunc('month', date)::DATE AS month, count(*) AS reported_days,
    avg(temperature_2m_max) AS avg_max_temp, avg(temperature_2m_min) AS avg_min_temp,
    max(temperature_2m_max) AS highest_temp, min(temperature_2m_min) AS lowest_temp,
    sum(ifnull(precipitation_sum, 0)) AS precipitation_total,
    count(*) FILTER (precipitation_sum >= 1) AS wet_days, count(*) FILTER (temperature_2m_min < 0) AS frost_days
FROM weather_daily GROUP BY ALL
"""

ROLLING_24H_STATS = """
SELECT latitude, longitude, time AS observed_at, count(*) OVER period AS samples,
    sum(ifnull(precipitation, 0)) OVER period AS precipitation_24h,
    avg(temperature_2m) OVER period AS avg_temperature_24h
FROM weather_hourly
WINDOW period AS (PARTITION BY latitude, longitude ORDER BY epoch_us(time) RANGE 86399999999 PRECEDING)
"""

DRY_SPELLS = """
SELECT latitude, longitude, min(date) AS first_date, max(date) AS last_date, count(*)::INTEGER AS spell_days,
    max(temperature_2m_max) AS highest_temp
FROM (
    SELECT *, date - (row_number() OVER (PARTITION BY latitude, longitude ORDER BY date))::INTEGER AS spell
    FROM weather_daily WHERE precipitation_sum < 1)
GROUP BY latitude, longitude, spell HAVING count(*) >= 3
"""

# Use the previous day's UTC offset, unless only the next day's offset round-trips to the same local time.
UTC_TIMESTAMPS = """
WITH zoned AS (
    SELECT *, time AT TIME ZONE 'UTC' AS clock,
        CASE WHEN timezone IN (SELECT name FROM pg_timezone_names()) THEN timezone END AS zone_name
    FROM weather_hourly),
options AS (
    SELECT *, timezone(zone_name, clock - INTERVAL 24 HOUR) + INTERVAL 24 HOUR AS by_old_offset,
        timezone(zone_name, clock + INTERVAL 24 HOUR) - INTERVAL 24 HOUR AS by_new_offset
    FROM zoned)
SELECT latitude, longitude, time AS local_time, timezone,
    if(timezone(zone_name, by_old_offset) <> clock AND timezone(zone_name, by_new_offset) = clock,
        by_new_offset, by_old_offset) AS utc_time,
    temperature_2m
FROM options
"""
