"""DuckDB reference SQL for the request and archive queries."""

from feedmill.functions.sql import entries, integer, responses, stripped, utc_date

FORECAST_REQUESTS = """
SELECT *,
    'https://weather.example/v1/forecast?latitude=' || latitude || '&longitude=' || longitude
    || '&past_days=' || past_days
    || '&hourly=temperature_2m,apparent_temperature,relative_humidity_2m,precipitation,wind_speed_10m,weather_code'
    || '&daily=temperature_2m_max,temperature_2m_min,precipitation_sum&timezone=auto' AS url
FROM (
    SELECT run_id, coalesce(latitude, '52.52') AS latitude, coalesce(longitude, '13.41') AS longitude,
        coalesce(past_days, 10) AS past_days
    FROM ingest_runs WHERE domain = 'weather')
"""

_WITH_TARGET_IDS = f"""
WITH pieces AS (
    SELECT run_id, started_at, unnest(string_split(coalesce(target_app_ids, '10,562810,2383760'), ',')) AS piece
    FROM ingest_runs WHERE domain = 'games'),
tokens AS (SELECT *, {stripped("piece")} AS token FROM pieces),
ids AS (SELECT run_id, {integer("token", "BIGINT")} AS appid, started_at FROM tokens WHERE token <> '')
"""

REJECTED_RUNS = f"{_WITH_TARGET_IDS} SELECT run_id FROM ids WHERE appid IS NULL"

TARGET_APPS = f"{_WITH_TARGET_IDS} SELECT DISTINCT * FROM ids WHERE run_id NOT IN ({REJECTED_RUNS})"

APP_REQUESTS = f"""
WITH targets AS ({TARGET_APPS})
SELECT run_id, appid, 'steam_store_appdetails' AS source, 'https://store.example/api/appdetails?appids=' || appid AS url
FROM targets
UNION ALL
SELECT run_id, appid, 'steamcharts_chart_data', 'https://charts.example/app/' || appid || '/chart-data.json'
FROM targets
UNION ALL
SELECT run_id, appid, 'steamdb_charts_probe', 'https://gamedb.example/app/' || appid || '/charts/'
FROM targets
"""

LISTING_REQUESTS = """
SELECT *, 'https://creatures.example/api/v2/creature?limit=' || listing_limit AS url
FROM (SELECT run_id, coalesce(listing_limit, 500) AS listing_limit FROM ingest_runs WHERE domain = 'creatures')
"""

DETAIL_REQUESTS = f"""
WITH listings AS (
    SELECT response_id, run_id, coalesce(listing_limit, 500) AS wanted, {entries("doc -> 'results'")} AS results
    FROM {responses("creature_listing")} LEFT JOIN ingest_runs USING (run_id)),
listed AS (SELECT *, unnest(results) AS entry, generate_subscripts(results, 1)::INTEGER AS position FROM listings)
SELECT response_id, position, run_id, entry ->> 'name' AS name, entry ->> 'url' AS url
FROM listed WHERE position <= wanted AND (entry ->> 'url') IS NOT NULL
"""

RETRY_OUTCOMES = f"""
SELECT run_id, endpoint, response_id, attempt, status_code,
    CASE WHEN doc IS NULL THEN 'skipped' WHEN len(json_keys(doc)) > 0 THEN 'fetched' ELSE 'empty' END AS outcome
FROM (SELECT *, if(doc IS NULL, -1, 1) AS direction FROM {responses("creature_detail")})
WHERE attempt BETWEEN 1 AND 3
QUALIFY row_number() OVER (
    PARTITION BY run_id, endpoint ORDER BY direction DESC, direction * attempt, direction * response_id) = 1
"""

DAILY_VOLUME = f"""
SELECT source, {utc_date("fetched_at")} AS fetch_date, count(*) AS responses,
    count(*) FILTER (status_code IS NULL OR status_code >= 400) AS failed,
    count(*) - count(body) AS null_bodies,
    coalesce(sum(strlen(body)), 0)::BIGINT AS body_bytes
FROM (SELECT DISTINCT * FROM api_responses) GROUP BY ALL
"""
