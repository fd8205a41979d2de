"""DuckDB SQL equivalents of the data quality queries."""

from feedmill.creatures import sql as creatures
from feedmill.customers import sql as customers
from feedmill.games import sql as games
from feedmill.weather import sql as weather

_MODELS = {
    "customer_summary": customers.CUSTOMER_SUMMARY,
    "weather_hourly_model": weather.HOURLY_MODEL,
    "weather_daily_model": weather.DAILY_MODEL,
    "weather_daily_from_hourly": weather.DAILY_FROM_HOURLY,
    "weather_daily_quality": weather.DAILY_QUALITY,
    "app_details_model": games.CATALOGUE,
    "focus_games": games.FOCUS_GAMES,
    "monthly_players": games.MONTHLY_PLAYERS,
    "focus_games_monthly": games.FOCUS_BY_MONTH,
    "creature_base_model": creatures.BASE_MODEL,
    "creature_type_pivot": creatures.TYPE_PIVOT,
    "creature_stat_pivot": creatures.STAT_PIVOT,
    "creature_abilities_model": creatures.ABILITIES_MODEL,
    "creature_summary": creatures.SUMMARY,
}
_WITH_MODELS = "WITH " + ", ".join(
    f"{name} AS ({statement})" for name, statement in _MODELS.items()
)

# Columns with a not-null check. An asterisk marks those that also have a uniqueness check.
_CHECKED_COLUMNS_BY_TABLE = {
    "customer_summary": "customer_id",
    "weather_hourly_model": "observed_at observed_date latitude longitude",
    "weather_daily_model": "observed_date latitude longitude",
    "weather_daily_from_hourly": "observed_date hourly_samples",
    "weather_daily_quality": "observed_date",
    "app_details_model": "app_id* app_name",
    "focus_games": "app_id*",
    "monthly_players": "app_id month",
    "focus_games_monthly": "app_id",
    "creatures": "id* name",
    "creature_types": "creature_id slot type_name",
    "creature_stats": "creature_id stat_name base_stat",
    "creature_abilities": "creature_id ability_name",
    "creature_base_model": "creature_id* creature_name",
    "creature_type_pivot": "creature_id* primary_type",
    "creature_stat_pivot": "creature_id* total_stats",
    "creature_abilities_model": "creature_id",
    "creature_summary": "creature_id* creature_name total_stats power_tier",
}
_COLUMNS = [
    (table, name.rstrip("*"), "*" in name)
    for table, names in _CHECKED_COLUMNS_BY_TABLE.items()
    for name in names.split()
]


def _check_result_sql(
    table: str, column: str, check_name: str, failure_clause: str
) -> str:
    return f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, '{check_name}' AS check_name,
        count(*) AS failures, count(*) = 0 AS passed
    FROM (SELECT {column} FROM {table} {failure_clause})"""


_CHECK_RESULTS = " UNION ALL ".join(
    [
        *(
            _check_result_sql(table, column, "not_null", f"WHERE {column} IS NULL")
            for table, column, _ in _COLUMNS
        ),
        *(
            _check_result_sql(
                table, column, "unique", f"GROUP BY 1 HAVING count({column}) > 1"
            )
            for table, column, is_unique in _COLUMNS
            if is_unique
        ),
        _check_result_sql(
            "creature_summary",
            "power_tier",
            "accepted_values",
            "WHERE power_tier NOT IN ('Legendary', 'Strong', 'Average', 'Weak') GROUP BY 1",
        ),
    ]
)

CHECK_REPORT = f"{_WITH_MODELS} {_CHECK_RESULTS}"

_LOADED_TABLES = {
    "weather_hourly": weather.HOURLY_AFTER_LOAD,
    "weather_daily": weather.DAILY_AFTER_LOAD,
    "app_snapshots": f"SELECT *, 0 AS snapshot_id FROM ({games.DETAILS_AFTER_LOAD})",
    "player_counts": games.READINGS_AFTER_LOAD,
    "creatures": creatures.CREATURES_AFTER_LOAD,
    "creature_types": creatures.TYPES_AFTER_LOAD,
    "creature_stats": creatures.STATS_AFTER_LOAD,
    "creature_abilities": creatures.ABILITIES_AFTER_LOAD,
}

# The post-load CTEs shadow the stored tables of the same name.
CHECK_REPORT_AFTER_LOAD = f"""
WITH {", ".join(f"{name} AS ({statement})" for name, statement in _LOADED_TABLES.items())}
SELECT CASE WHEN table_name LIKE 'weather%' THEN 'weather' WHEN table_name LIKE 'creature%' THEN 'creatures'
    ELSE 'games' END AS domain, *
FROM ({CHECK_REPORT}) WHERE table_name <> 'customer_summary'
"""

MODEL_OVERVIEW = f"""{_WITH_MODELS}
SELECT model, row_count, count(*)::INTEGER AS checks, (count(*) FILTER (NOT passed))::INTEGER AS failed_checks
FROM ({" UNION ALL ".join(f"SELECT '{name}' AS model, count(*) AS row_count FROM {name}" for name in _MODELS)})
JOIN ({_CHECK_RESULTS}) ON model = table_name GROUP BY ALL
"""

NULL_ROWS = _WITH_MODELS + " UNION ALL ".join(
    f" SELECT '{table}' AS table_name, '{column}' AS column_name, {key} AS entity_id"
    f" FROM {table} WHERE {column} IS NULL"
    for table, column, key in [
        ("app_details_model", "app_name", "app_id"),
        ("creature_type_pivot", "primary_type", "creature_id"),
        ("creature_stat_pivot", "total_stats", "creature_id"),
        ("creature_summary", "total_stats", "creature_id"),
    ]
)

DUPLICATE_VALUES = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name, {column} AS value, count(*) AS occurrences
    FROM {table} GROUP BY {column} HAVING count({column}) > 1"""
    for table, column in [
        ("raw_customers", "customer_id"),
        ("api_responses", "response_id"),
        ("app_snapshots", "appid"),
        ("creatures", "id"),
    ]
)

UNEXPECTED_VALUES = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name, {column}::VARCHAR AS value, count(*) AS occurrences
    FROM {table} WHERE {column} NOT IN ({accepted}) GROUP BY {column}"""
    for table, column, accepted in [
        ("player_counts", "source", "'steamcharts'"),
        (
            "fetch_log",
            "source",
            "'steam_store_appdetails', 'steamcharts_chart_data', 'steamdb_charts_probe'",
        ),
        (
            "creature_stats",
            "stat_name",
            "'hp', 'attack', 'defense', 'special-attack', 'special-defense', 'speed'",
        ),
        ("creature_types", "slot", "1, 2"),
    ]
)

ORPHANS = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, {column} AS missing_id, count(*) AS orphan_rows
    FROM {table} WHERE {column} IS NOT NULL AND {column} NOT IN (SELECT {parent_keys}) GROUP BY {column}"""
    for table, column, parent_keys in [
        ("creature_types", "creature_id", "id FROM creatures"),
        ("creature_stats", "creature_id", "id FROM creatures"),
        ("creature_abilities", "creature_id", "id FROM creatures"),
        ("player_counts", "appid", "appid FROM app_snapshots"),
        ("fetch_log", "appid", "appid FROM app_snapshots"),
    ]
)
