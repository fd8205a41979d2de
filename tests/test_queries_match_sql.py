"""Tests that every deterministic query matches its DuckDB reference SQL on the stored tables."""

import pytest

from feedmill.creatures import queries as creatures
from feedmill.creatures import sql as creatures_sql
from feedmill.customers import queries as customers
from feedmill.customers import sql as customers_sql
from feedmill.games import queries as games
from feedmill.games import sql as games_sql
from feedmill.plans import sql as plans_sql
from feedmill.quality import queries as quality
from feedmill.quality import sql as quality_sql
from feedmill.sources import queries as sources
from feedmill.sources import sql as sources_sql
from feedmill.streaming import queries as streaming
from feedmill.streaming import sql as streaming_sql
from feedmill.weather import queries as weather
from feedmill.weather import sql as weather_sql
from tests.support import assert_matches_sql, column, run_duckdb

SQL_BY_QUERY = {
    sources.forecast_requests: sources_sql.FORECAST_REQUESTS,
    sources.target_list: sources_sql.TARGET_APPS,
    sources.app_requests: sources_sql.APP_REQUESTS,
    sources.listing_requests: sources_sql.LISTING_REQUESTS,
    sources.listing_fanout: sources_sql.DETAIL_REQUESTS,
    sources.fetch_retry_outcome: sources_sql.RETRY_OUTCOMES,
    sources.run_summary: plans_sql.RUN_SUMMARY,
    sources.ingest_all_domains: plans_sql.RUN_OUTCOMES,
    sources.land_responses: sources_sql.DAILY_VOLUME,
    weather.weather_ingest: weather_sql.HOURLY_AFTER_LOAD,
    weather.weather_ingest_daily: weather_sql.DAILY_AFTER_LOAD,
    weather.weather_models_build: weather_sql.DAILY_QUALITY,
    weather.weather_refresh: weather_sql.DAILY_QUALITY_AFTER_LOAD,
    weather.forecast_validation: weather_sql.FORECAST_VERDICTS,
    weather.unzip_hourly: weather_sql.HOURLY_VERSIONS,
    weather.unzip_daily: weather_sql.DAILY_VERSIONS,
    weather.weather_hourly_model: weather_sql.HOURLY_MODEL,
    weather.weather_daily_model: weather_sql.DAILY_MODEL,
    weather.weather_daily_from_hourly: weather_sql.DAILY_FROM_HOURLY,
    weather.weather_quality_scorecard: weather_sql.QUALITY_SCORECARD,
    weather.forecast_drift: weather_sql.FORECAST_DRIFT,
    weather.weather_hour_gaps: weather_sql.HOUR_GAPS,
    weather.weather_hourly_resample: weather_sql.RESAMPLED_HOURS,
    weather.weather_temperature_spikes: weather_sql.TEMPERATURE_SPIKES,
    weather.weather_monthly_climate: weather_sql.MONTHLY_CLIMATE,
    weather.weather_rolling_day: weather_sql.ROLLING_24H_STATS,
    weather.weather_dry_spells: weather_sql.DRY_SPELLS,
    weather.weather_hourly_utc: weather_sql.UTC_TIMESTAMPS,
    games.games_ingest: games_sql.LOAD_COUNTS,
    games.app_list_load: games_sql.APP_LIST,
    games.app_details_load: games_sql.DETAILS_AFTER_LOAD,
    games.player_counts_load: games_sql.READINGS_AFTER_LOAD,
    games.probe_access: games_sql.PROBE_RESULTS,
    games.unwrap_envelope: games_sql.DETAIL_VERSIONS,
    games.parse_points: games_sql.READING_VERSIONS,
    games.reading_revisions: games_sql.READING_REVISIONS,
    games.game_models_build: games_sql.FOCUS_BY_MONTH,
    games.games_refresh: games_sql.FOCUS_BY_MONTH_AFTER_LOAD,
    games.app_details_model: games_sql.CATALOGUE,
    games.focus_games: games_sql.FOCUS_GAMES,
    games.monthly_players: games_sql.MONTHLY_PLAYERS,
    games.monthly_players_incremental: games_sql.MONTHLY_PLAYERS_WITH_REFRESHED,
    games.catalogue_monthly_players: games_sql.CATALOGUE_BY_MONTH,
    games.monthly_player_growth: games_sql.MONTHLY_GROWTH,
    games.monthly_top_games: games_sql.TOP_GAMES,
    games.genre_monthly_players: games_sql.PLAYERS_BY_GENRE,
    games.players_by_discount: games_sql.PLAYERS_BY_DISCOUNT,
    games.player_hourly_profile: games_sql.HOURLY_PROFILE,
    games.price_history: games_sql.PRICE_PERIODS,
    games.last_good_details: games_sql.LAST_GOOD_DETAILS,
    games.catalogue_changes: games_sql.CATALOGUE_CHANGES,
    games.source_health_daily: games_sql.SOURCE_HEALTH,
    games.fetch_outages: games_sql.OUTAGES,
    games.app_freshness: games_sql.FRESHNESS,
    creatures.creature_ingest: creatures_sql.CREATURES_AFTER_LOAD,
    creatures.creature_types_load: creatures_sql.TYPES_AFTER_LOAD,
    creatures.creature_stats_load: creatures_sql.STATS_AFTER_LOAD,
    creatures.creature_abilities_load: creatures_sql.ABILITIES_AFTER_LOAD,
    creatures.creature_run_validation: creatures_sql.RUN_VALIDATION_RESULTS,
    creatures.unapplied_stat_corrections: creatures_sql.UNAPPLIED_CORRECTIONS,
    creatures.creature_models_build: creatures_sql.SUMMARY,
    creatures.creatures_refresh: creatures_sql.SUMMARY_AFTER_LOAD,
    creatures.creature_base_model: creatures_sql.BASE_MODEL,
    creatures.creature_type_pivot: creatures_sql.TYPE_PIVOT,
    creatures.creature_stat_pivot: creatures_sql.STAT_PIVOT,
    creatures.creature_abilities_model: creatures_sql.ABILITIES_MODEL,
    creatures.abilities_agg: creatures_sql.ABILITY_LISTS,
    creatures.type_combination_profile: creatures_sql.TYPE_COMBINATION_PROFILE,
    creatures.strongest_per_type: creatures_sql.STRONGEST_PER_TYPE,
    creatures.ability_usage: creatures_sql.ABILITY_USAGE,
    customers.customer_summary: customers_sql.CUSTOMER_SUMMARY,
    quality.build_all_models: quality_sql.MODEL_OVERVIEW,
    quality.check_suite: quality_sql.CHECK_REPORT,
    quality.check_not_null: quality_sql.NULL_ROWS,
    quality.check_unique: quality_sql.DUPLICATE_VALUES,
    quality.check_accepted_values: quality_sql.UNEXPECTED_VALUES,
    quality.check_orphans: quality_sql.ORPHANS,
    streaming.stream_weather_refresh: weather_sql.DAILY_FROM_HOURLY_AFTER_LOAD,
    streaming.stream_games_refresh: games_sql.MONTHLY_PLAYERS_AFTER_LOAD,
    streaming.stream_creatures_refresh: creatures_sql.SUMMARY_AFTER_LOAD,
    streaming.stream_model_checks: quality_sql.CHECK_REPORT_AFTER_LOAD,
    streaming.stream_games_readiness: streaming_sql.GAME_RUN_STATES,
    streaming.stream_fetch_log: streaming_sql.LOG_TOTALS,
    streaming.stream_failure_alerts: streaming_sql.FAILURE_ALERTS,
    streaming.stream_latest_app_state: streaming_sql.APP_STATE,
    streaming.stream_daily_players: streaming_sql.DAILY_PLAYERS,
}


@pytest.fixture(scope="module")
def results(start_queries, data_root):
    return start_queries(data_root / "sf0.01")


@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_query_matches_sql(results, data_root, query):
    assert_matches_sql(
        results[query].result(), data_root / "sf0.01", SQL_BY_QUERY[query]
    )


def test_appended_log_rows_match_sql_and_have_new_ids(spark, data_root):
    data_dir = data_root / "sf0.01"
    appended_df = games.fetch_log_append(spark, str(data_dir))

    assert_matches_sql(
        appended_df.drop("id", "error_message", "payload"),
        data_dir,
        games_sql.NEW_LOG_ROWS,
    )
    ids = column(appended_df, "id")
    assert len(set(ids)) == len(ids)
    assert (
        min(ids) > run_duckdb(data_dir, "SELECT max(id) FROM fetch_log")[0][0].as_py()
    )


def test_unloaded_creature_responses_match_sql(spark, data_root):
    data_dir = data_root / "sf0.01"
    unloaded_df = creatures.unloaded_creature_responses(spark, str(data_dir))
    assert_matches_sql(
        unloaded_df.drop("reason"), data_dir, creatures_sql.UNLOADED_RESPONSES
    )
