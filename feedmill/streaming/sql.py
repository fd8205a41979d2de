"""DuckDB reference queries for the streaming tables' expected contents after all input is processed."""

from feedmill.functions.sql import utc_date
from feedmill.games.sql import NEW_LOG_ROWS, LATEST_SNAPSHOTS, with_prices_sql
from feedmill.sources.sql import APP_REQUESTS, REJECTED_RUNS

LOG_TOTALS = f"""
SELECT source, count(id) AS stored_rows, count(response_id) AS appended_rows,
    count(response_id) FILTER (ok) AS appended_ok, count(*) AS distinct_ids, max(fetched_at) AS last_fetched_at
FROM (FROM fetch_log UNION ALL BY NAME ({NEW_LOG_ROWS})) GROUP BY source
"""

GAME_RUN_STATES = f"""
WITH answers AS (SELECT run_id, appid, source, min(fetched_at) AS answered FROM api_responses GROUP BY ALL),
counted AS (
    SELECT run_id, count(url) AS requests, count(answered) AS logged, max(answered) AS latest
    FROM ingest_runs LEFT JOIN ({APP_REQUESTS}) USING (run_id) LEFT JOIN answers USING (run_id, appid, source)
    WHERE domain = 'games' GROUP BY run_id)
SELECT run_id, requests, logged,
    CASE WHEN run_id IN ({REJECTED_RUNS}) THEN 'rejected' WHEN logged = requests THEN 'ready' ELSE 'waiting' END
        AS state,
    if(logged = requests, latest, NULL) AS answered_at
FROM counted
"""

FAILURE_ALERTS = """
SELECT source, to_timestamp(3600 * first_hour) AS window_start, to_timestamp(3600 * (first_hour + 6)) AS window_end,
    count(*) AS attempts, count(*) FILTER (NOT ok) AS failures
FROM (SELECT source, ok, floor(epoch(fetched_at) / 3600) - unnest(range(6)) AS first_hour FROM fetch_log)
GROUP BY source, first_hour HAVING attempts >= 3 AND failures > attempts / 2
"""

APP_STATE = f"SELECT appid, snapshot_id, success, name, price_final_cents, ingested_at FROM {with_prices_sql(LATEST_SNAPSHOTS)}"

DAILY_PLAYERS = f"""
SELECT appid AS app_id, {utc_date("observed_at")} AS observed_date, count(*) AS samples,
    avg(concurrent_players) AS avg_players, max(concurrent_players) AS peak_players,
    first(observed_at ORDER BY concurrent_players DESC, observed_at) FILTER (concurrent_players IS NOT NULL) AS peak_at
FROM player_counts WHERE source = 'steamcharts' GROUP BY ALL
"""
