"""DuckDB reference SQL for the expected results of the game queries."""

from feedmill.functions.sql import (
    entries,
    integer,
    json,
    responses,
    utc_date,
    utc_month,
)
from feedmill.games.tables import CATALOGUE as CATALOGUE_TABLE
from feedmill.games.tables import FOCUS_GAMES as FOCUS_TABLE
from feedmill.games.tables import FOCUS_GAMES_MONTHLY, JSON_FIELDS
from feedmill.sources.sql import TARGET_APPS

APP_LIST = f"""
SELECT appid,
    CASE appid WHEN 10 THEN 'Tinwhistle Siege' WHEN 562810 THEN 'Lantern Ledger' WHEN 2383760 THEN 'Marrow Kart' END
        AS name,
    max(started_at) AS ingested_at
FROM ({TARGET_APPS}) GROUP BY appid
"""

_STORE_FETCHES = f"""(
    SELECT *, ifnull((doc -> ('/' || appid || '/success')) = 'true' AND json_type(doc) = 'OBJECT', false) AS success,
        CASE WHEN success THEN doc -> ('/' || appid || '/data') END AS data
    FROM {responses("steam_store_appdetails")} WHERE appid IS NOT NULL)"""

DETAIL_VERSIONS = f"""
SELECT response_id, appid, success, status_code, data ->> 'type' AS type, data ->> 'name' AS name,
    CASE WHEN json_type(data, 'is_free') = 'BOOLEAN' THEN (data ->> 'is_free') = 'true' END AS is_free,
    {integer("(data ->> 'required_age')")} AS required_age,
    {", ".join(f"ifnull((data -> '{name}')::VARCHAR, 'null') AS {name}" for name in JSON_FIELDS)},
    ifnull(data::VARCHAR, 'null') AS payload, fetched_at AS ingested_at
FROM {_STORE_FETCHES}
"""

LATEST_SNAPSHOTS = "SELECT DISTINCT ON (appid) * FROM app_snapshots ORDER BY appid, ingested_at DESC, snapshot_id DESC"

DETAILS_AFTER_LOAD = f"""
SELECT DISTINCT ON (appid) * EXCLUDE (snapshot_id, response_id)
FROM (({LATEST_SNAPSHOTS}) UNION ALL BY NAME ({DETAIL_VERSIONS}))
ORDER BY appid, response_id IS NULL, ingested_at DESC, response_id DESC
"""


def _chart_number_sql(index: int) -> str:
    text = f"(pair ->> {index})"
    return f"""CASE json_type(pair -> {index})
        WHEN 'VARCHAR' THEN {integer(text, "DOUBLE")} WHEN 'BOOLEAN' THEN NULL ELSE TRY_CAST({text} AS DOUBLE) END"""


_CHART_FETCHES = f"""(
    SELECT *, [element FOR element IN {entries("doc")} IF json_array_length(element) = 2] AS pairs
    FROM {responses("steamcharts_chart_data")} WHERE appid IS NOT NULL)"""

READING_VERSIONS = f"""
WITH typed AS (
    SELECT response_id, position, appid, fetched_at, {_chart_number_sql(0)} AS millis,
        TRY_CAST(trunc({_chart_number_sql(1)}) AS INTEGER) AS players
    FROM (SELECT *, unnest(pairs) AS pair, generate_subscripts(pairs, 1) - 1 AS position FROM {_CHART_FETCHES})),
readable AS (
    FROM typed QUALIFY bool_and(ifnull(millis BETWEEN -62135596800000 AND 253402300799999, false)
        AND players IS NOT NULL) OVER (PARTITION BY response_id ORDER BY position))
SELECT response_id, position::INTEGER AS position, 'steamcharts' AS source, appid,
    make_timestamptz((millis::DECIMAL(30, 3) * 1000)::BIGINT) AS observed_at,
    players AS concurrent_players, fetched_at AS ingested_at
FROM readable
"""

READINGS_AFTER_LOAD = f"""
SELECT DISTINCT ON (source, appid, observed_at) * EXCLUDE (response_id, position)
FROM (FROM player_counts UNION ALL BY NAME ({READING_VERSIONS}))
ORDER BY source, appid, observed_at, response_id IS NULL, ingested_at DESC, response_id DESC, position DESC
"""

READING_REVISIONS = f"""
SELECT appid AS app_id, count(*) - count(stored.appid) AS new_readings,
    count(*) FILTER (stored.concurrent_players = loaded.concurrent_players) AS confirmed_readings,
    count(stored.appid) - confirmed_readings AS revised_readings,
    max(abs(stored.concurrent_players::BIGINT - loaded.concurrent_players)) AS largest_revision
FROM ({READINGS_AFTER_LOAD}) loaded
SEMI JOIN ({READING_VERSIONS}) USING (source, appid, observed_at)
LEFT JOIN player_counts stored USING (source, appid, observed_at)
GROUP BY appid
"""

PROBE_RESULTS = f"""
SELECT response_id, appid, status_code,
    regexp_matches(page_top, 'just a moment|enable javascript and cookies|cf_chl') AS blocked,
    ifnull(status_code < 400, false) AND NOT blocked AS ok,
    if(blocked, 'Blocked by Cloudflare challenge', error_message) AS error_message,
    nullif(page_top[:400], '') AS excerpt
FROM (SELECT *, lower(ifnull(body, '')[:3000]) AS page_top FROM {responses("steamdb_charts_probe")})
"""

# IDs and error message text are implementation details of the job, so they are omitted here.
NEW_LOG_ROWS = f"""
WITH points AS (SELECT response_id, count(*) AS loaded FROM ({READING_VERSIONS}) GROUP BY ALL),
outcomes AS (
    SELECT response_id, success AS ok, doc IS NULL AS has_error, data ->> 'name' AS payload_value FROM {_STORE_FETCHES}
    UNION ALL
    SELECT response_id, len(pairs) IS NOT DISTINCT FROM ifnull(loaded, 0) AS whole, NOT whole,
        CASE WHEN whole THEN len(pairs)::VARCHAR END
    FROM {_CHART_FETCHES} LEFT JOIN points USING (response_id)
    UNION ALL
    SELECT response_id, ok, error_message IS NOT NULL, excerpt FROM ({PROBE_RESULTS}))
SELECT DISTINCT response_id, source, split_part(endpoint, '?', 1) AS endpoint, appid, status_code, ok, has_error,
    payload_value, fetched_at
FROM outcomes JOIN api_responses USING (response_id) WHERE appid IS NOT NULL
"""


def _load_counts_sql(table_name: str, existing_keys: str, incoming_keys: str) -> str:
    return f"""(
    SELECT '{table_name}' AS table_name, count(s.k) AS rows_before, count(*) - count(s.k) AS rows_inserted,
        count(s.k) + count(l.k) - count(*) AS rows_replaced, count(*) AS rows_after
    FROM (SELECT DISTINCT {existing_keys}) s(k) FULL JOIN (SELECT DISTINCT {incoming_keys}) l(k) ON s.k = l.k)"""


_READING_KEY = "[source, appid::VARCHAR, epoch_us(observed_at)::VARCHAR]"
LOAD_COUNTS = " UNION ALL ".join(
    [
        _load_counts_sql(
            "app_list", "0::BIGINT WHERE false", f"appid FROM ({TARGET_APPS})"
        ),
        _load_counts_sql(
            "app_details", "appid FROM app_snapshots", f"appid FROM {_STORE_FETCHES}"
        ),
        _load_counts_sql(
            "player_counts",
            f"{_READING_KEY} FROM player_counts",
            f"{_READING_KEY} FROM ({READING_VERSIONS})",
        ),
        _load_counts_sql(
            "fetch_log",
            "'stored ' || id FROM fetch_log",
            f"'new ' || response_id FROM ({NEW_LOG_ROWS})",
        ),
    ]
)


def with_prices_sql(details: str) -> str:
    """Build a subquery that adds the four price columns to the details rows."""
    return f"""(
    SELECT * EXCLUDE (price), price[1] AS price_currency, {integer("price[2]")} AS price_initial_cents,
        {integer("price[3]")} AS price_final_cents, {integer("price[4]")} AS discount_percent
    FROM (
        SELECT *, {json("price_overview")} ->> ['currency', 'initial', 'final', 'discount_percent'] AS price
        FROM ({details})))"""


def _catalogue_sql(details: str) -> str:
    return f"""
    SELECT {", ".join(CATALOGUE_TABLE.columns)} FROM (
        SELECT * REPLACE (is_free IS TRUE AS is_free) RENAME (appid AS app_id, name AS app_name, type AS app_type)
        FROM {with_prices_sql(details)} WHERE success)
    """


def _monthly_players_sql(readings: str) -> str:
    """Build the monthly aggregation query. The mean uses integer hundredths to avoid floating-point error."""
    return f"""
    SELECT app_id, month,
        ((sign(total) * ((200 * abs(total) + known) // nullif(2 * known, 0)))::BIGINT * 0.01)::DECIMAL(18, 2)
            AS avg_concurrent_players,
        highest AS peak_concurrent_players, lowest AS min_concurrent_players, samples AS samples_in_month
    FROM (
        SELECT appid AS app_id, {utc_month("observed_at")} AS month, sum(players) AS total, count(players) AS known,
            max(players) AS highest, min(players) AS lowest, count(*) AS samples
        FROM (SELECT *, concurrent_players AS players FROM ({readings}) WHERE source = 'steamcharts') GROUP BY ALL)
    """


def _apps_by_month_sql(details: str, readings: str) -> str:
    return f"""
    SELECT {", ".join(FOCUS_GAMES_MONTHLY.columns)}
    FROM ({_catalogue_sql(details)}) JOIN ({_monthly_players_sql(readings)}) USING (app_id)
    """


_FOCUS_FILTER = "WHERE app_id IN (10, 562810, 2383760)"

CATALOGUE = _catalogue_sql(LATEST_SNAPSHOTS)
FOCUS_GAMES = (
    f"SELECT {', '.join(FOCUS_TABLE.columns)} FROM ({CATALOGUE}) {_FOCUS_FILTER}"
)
MONTHLY_PLAYERS = _monthly_players_sql("FROM player_counts")
CATALOGUE_BY_MONTH = _apps_by_month_sql(LATEST_SNAPSHOTS, "FROM player_counts")
FOCUS_BY_MONTH = CATALOGUE_BY_MONTH + _FOCUS_FILTER
FOCUS_BY_MONTH_AFTER_LOAD = (
    _apps_by_month_sql(DETAILS_AFTER_LOAD, READINGS_AFTER_LOAD) + _FOCUS_FILTER
)
MONTHLY_PLAYERS_AFTER_LOAD = _monthly_players_sql(READINGS_AFTER_LOAD)

MONTHLY_PLAYERS_WITH_REFRESHED = f"""
FROM ({MONTHLY_PLAYERS}) NATURAL JOIN (
    SELECT appid AS app_id, {utc_month("observed_at")} AS month,
        max(ingested_at) >= TIMESTAMPTZ '2024-12-01 00:00:00+00' AS refreshed
    FROM player_counts WHERE source = 'steamcharts' GROUP BY ALL)
"""

_MONTHLY_MEANS = f"""(
    SELECT app_id, month, avg_concurrent_players AS avg_players
    FROM ({MONTHLY_PLAYERS}) WHERE avg_players IS NOT NULL)"""

_NON_NULL_READINGS = """(
    SELECT appid AS app_id, observed_at, concurrent_players AS players
    FROM player_counts WHERE source = 'steamcharts' AND players IS NOT NULL)"""

MONTHLY_GROWTH = f"""
SELECT *, (avg_players - previous_avg)::DECIMAL(18, 2) AS gain,
    100 * gain::DOUBLE / nullif(previous_avg, 0)::DOUBLE AS gain_percent
FROM {_MONTHLY_MEANS}
LEFT JOIN (SELECT app_id, (month + INTERVAL 1 MONTH)::DATE AS month, avg_players AS previous_avg FROM {_MONTHLY_MEANS})
    USING (app_id, month)
"""

TOP_GAMES = f"""
SELECT month, (row_number() OVER (PARTITION BY month ORDER BY avg_players DESC, app_id))::INTEGER AS position,
    app_id, app_name, avg_players,
    avg_players::DOUBLE / nullif(sum(avg_players) OVER (PARTITION BY month), 0)::DOUBLE AS share
FROM {_MONTHLY_MEANS} JOIN ({CATALOGUE}) USING (app_id) WHERE app_type = 'game' QUALIFY position <= 10
"""

PLAYERS_BY_GENRE = f"""
WITH listed AS (SELECT app_id, unnest({entries(json("genres"))}) AS entry FROM ({CATALOGUE}))
SELECT genre, month, count(*) AS apps, sum(avg_players)::DECIMAL(28, 2) AS total_avg_players,
    first(app_id ORDER BY avg_players DESC, app_id) AS top_app_id
FROM {_MONTHLY_MEANS} JOIN (SELECT DISTINCT app_id, entry ->> 'description' AS genre FROM listed) USING (app_id)
WHERE genre IS NOT NULL GROUP BY ALL
"""

_PRICES = with_prices_sql(
    "SELECT DISTINCT ON (appid, ingested_at) * FROM app_snapshots WHERE success "
    "ORDER BY appid, ingested_at, snapshot_id DESC"
)

PLAYERS_BY_DISCOUNT = f"""
SELECT app_id, ifnull(p.discount_percent, 0) AS discount_percent, count(*) AS readings,
    avg(players) AS avg_players, max(players) AS peak_players
FROM {_NON_NULL_READINGS} r ASOF JOIN {_PRICES} p ON app_id = appid AND observed_at >= ingested_at
GROUP BY 1, 2
"""

HOURLY_PROFILE = f"""
SELECT app_id, hour(observed_at AT TIME ZONE 'UTC')::INTEGER AS hour_of_day, count(*) AS readings,
    avg(players) AS avg_players, avg(players) / nullif(max(overall), 0) AS relative_load
FROM (SELECT *, avg(players) OVER (PARTITION BY app_id) AS overall FROM {_NON_NULL_READINGS}) GROUP BY 1, 2
"""

_PRICE_COLUMNS = (
    "price_currency, price_initial_cents, price_final_cents, discount_percent"
)
PRICE_PERIODS = f"""
SELECT appid AS app_id, min(ingested_at) AS valid_from,
    lead(min(ingested_at)) OVER (PARTITION BY appid ORDER BY min(ingested_at)) AS valid_to,
    {_PRICE_COLUMNS}, count(*) AS snapshots
FROM (
    SELECT *, row_number() OVER (PARTITION BY appid ORDER BY ingested_at)
        - row_number() OVER (PARTITION BY appid, {_PRICE_COLUMNS} ORDER BY ingested_at) AS period
    FROM {_PRICES})
GROUP BY appid, {_PRICE_COLUMNS}, period
"""

LAST_GOOD_DETAILS = f"""
SELECT DISTINCT ON (appid) appid AS app_id, snapshot_id, name AS app_name, price_final_cents,
    ingested_at AS last_success_at, later AS failures_since, later > 0 AS hidden
FROM (
    SELECT *, dense_rank() OVER (PARTITION BY appid ORDER BY ingested_at DESC, snapshot_id DESC) - 1 AS later
    FROM {with_prices_sql("FROM app_snapshots")})
WHERE success ORDER BY appid, later
"""

SOURCE_HEALTH = f"""
SELECT source, {utc_date("fetched_at")} AS fetch_date, count(*) AS attempts, count(DISTINCT appid) AS apps,
    count(*) FILTER (ok) AS succeeded,
    count(*) FILTER (NOT ok AND walled) AS blocked,
    count(*) FILTER (NOT ok AND NOT walled AND status_code IS NULL) AS no_answer,
    count(*) FILTER (NOT ok AND NOT walled AND status_code >= 400) AS http_errors,
    count(*) FILTER (NOT ok AND NOT walled AND status_code < 400) AS other_failures,
    avg(ok::INTEGER) AS success_rate
FROM (SELECT *, error_message IS NOT DISTINCT FROM 'Blocked by Cloudflare challenge' AS walled FROM fetch_log)
GROUP BY ALL
"""

OUTAGES = """
SELECT first(id ORDER BY fetched_at, id) AS first_id, source, appid, min(fetched_at) AS started_at,
    max(fetched_at) FILTER (NOT ok) AS last_failed_at, count(*) FILTER (NOT ok) AS failures,
    max(fetched_at) FILTER (ok) AS recovered_at
FROM (
    SELECT *, sum(ok::INTEGER) OVER (PARTITION BY source, appid ORDER BY fetched_at DESC, id DESC) AS successes_to_come
    FROM fetch_log WHERE appid IS NOT NULL)
GROUP BY source, appid, successes_to_come HAVING failures >= 3
"""

FRESHNESS = """
SELECT DISTINCT ON (source, appid) source, appid, fetched_at AS last_attempt_at, ok AS last_ok,
    status_code AS last_status_code, last_success_at,
    (last_success_at + INTERVAL 168 HOUR >= (SELECT max(fetched_at) FROM fetch_log)) IS NOT TRUE AS stale
FROM (SELECT *, max(fetched_at) FILTER (ok) OVER (PARTITION BY source, appid) AS last_success_at FROM fetch_log)
WHERE appid IS NOT NULL ORDER BY source, appid, fetched_at DESC, id DESC
"""

_CHANGED_COLUMN_EXPRS = ", ".join(
    f"if(o.{name} IS DISTINCT FROM n.{name}, '{name}', NULL)"
    for name in list(CATALOGUE_TABLE.columns)[1:9]
)
CATALOGUE_CHANGES = f"""
SELECT app_id,
    CASE WHEN n.app_id IS NULL THEN 'removed' WHEN o.app_id IS NOT NULL THEN 'changed'
        WHEN app_id IN (SELECT appid FROM app_snapshots) THEN 'restored' ELSE 'added' END AS change,
    if(o.app_id = n.app_id, concat_ws(',', {_CHANGED_COLUMN_EXPRS}), NULL) AS changed_columns,
    o.app_name AS old_name, n.app_name AS new_name,
    o.price_final_cents AS old_price_cents, n.price_final_cents AS new_price_cents, changed_at
FROM ({CATALOGUE}) o FULL JOIN ({_catalogue_sql(DETAILS_AFTER_LOAD)}) n USING (app_id)
JOIN (SELECT appid, ingested_at AS changed_at FROM ({DETAILS_AFTER_LOAD})) ON appid = app_id
WHERE changed_columns IS DISTINCT FROM ''
"""
