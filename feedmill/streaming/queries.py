"""Queries that replay a source table through a stream in several micro-batches and return the final result.

Each accepts ``settings`` to configure the warehouse and runs in a new sandbox if it is omitted.
"""

from pyspark.sql import DataFrame, SparkSession

from feedmill.creatures.tables import SUMMARY
from feedmill.games.audit import summarize_log
from feedmill.games.tables import (
    APP_DETAILS,
    APP_SNAPSHOTS,
    FETCH_LOG,
    MONTHLY_PLAYERS,
    PLAYER_COUNTS,
)
from feedmill.plans import build, creatures, games, weather
from feedmill.plans.adoption import open_with_copies
from feedmill.settings import Settings
from feedmill.sources.snapshot import Snapshot
from feedmill.sources.tables import DOMAIN_SOURCES, RESPONSES, RUNS
from feedmill.streaming import monitors, readiness, refresh
from feedmill.streaming.runner import replay
from feedmill.warehouse import open_warehouse
from feedmill.weather.tables import DAILY_FROM_HOURLY


def stream_weather_refresh(
    spark: SparkSession, data_dir: str, settings: Settings | None = None
) -> DataFrame:
    """Stream forecasts into the existing weather tables and return the final daily rollup of hourly data."""
    warehouse, snapshot = open_with_copies(
        spark, data_dir, settings, weather.RAW_TABLES
    )
    replay(warehouse, refresh.watch_weather, snapshot, RESPONSES)
    return warehouse.read(DAILY_FROM_HOURLY)


def stream_games_refresh(
    spark: SparkSession, data_dir: str, settings: Settings | None = None
) -> DataFrame:
    """Stream game responses into the existing tables and return the final monthly player statistics."""
    warehouse, snapshot = open_with_copies(
        spark, data_dir, settings, [APP_DETAILS, PLAYER_COUNTS]
    )
    replay(warehouse, refresh.watch_games, snapshot, RESPONSES)
    return warehouse.read(MONTHLY_PLAYERS)


def stream_creatures_refresh(
    spark: SparkSession, data_dir: str, settings: Settings | None = None
) -> DataFrame:
    """Stream creature documents, batched by run, into the existing tables and return the final summary."""
    warehouse, snapshot = open_with_copies(
        spark, data_dir, settings, creatures.RAW_TABLES
    )
    replay(warehouse, refresh.watch_creatures, snapshot, RESPONSES, together=["run_id"])
    return warehouse.read(SUMMARY)


def stream_model_checks(
    spark: SparkSession, data_dir: str, settings: Settings | None = None
) -> DataFrame:
    """Stream all responses into the existing tables, run quality checks per batch and return the final report."""
    raw_tables = [
        *weather.RAW_TABLES,
        APP_DETAILS,
        PLAYER_COUNTS,
        *creatures.RAW_TABLES,
    ]
    warehouse, snapshot = open_with_copies(spark, data_dir, settings, raw_tables)
    replay(warehouse, refresh.watch_all, snapshot, RESPONSES, together=["run_id"])
    return build.read_check_report(warehouse, DOMAIN_SOURCES)


def stream_games_readiness(
    spark: SparkSession, data_dir: str, settings: Settings | None = None
) -> DataFrame:
    """Stream game responses into the existing tables and return the readiness state of each game run."""
    warehouse, snapshot = open_with_copies(
        spark, data_dir, settings, [RUNS, *games.RESPONSE_TABLES]
    )
    replay(warehouse, readiness.watch_game_runs, snapshot, RESPONSES)
    return warehouse.read(readiness.RUN_STATES)


def stream_fetch_log(
    spark: SparkSession, data_dir: str, settings: Settings | None = None
) -> DataFrame:
    """Stream game responses into the existing fetch log and return its final totals per source."""
    warehouse, snapshot = open_with_copies(spark, data_dir, settings, [FETCH_LOG])
    replay(warehouse, refresh.watch_fetch_log, snapshot, RESPONSES)
    return summarize_log(warehouse.scan(FETCH_LOG))


def stream_failure_alerts(
    spark: SparkSession, data_dir: str, settings: Settings | None = None
) -> DataFrame:
    """Stream the fetch log and return the six-hour windows in which a source's failure rate exceeded 50%."""
    warehouse = open_warehouse(spark, settings)
    replay(warehouse, monitors.watch_failures, Snapshot(spark, data_dir), FETCH_LOG)
    return warehouse.read(monitors.FAILURE_ALERTS)


def stream_latest_app_state(
    spark: SparkSession, data_dir: str, settings: Settings | None = None
) -> DataFrame:
    """Stream app snapshots and return the latest state of each app."""
    warehouse = open_warehouse(spark, settings)
    replay(
        warehouse, monitors.watch_app_state, Snapshot(spark, data_dir), APP_SNAPSHOTS
    )
    return warehouse.read(monitors.APP_STATE)


def stream_daily_players(
    spark: SparkSession, data_dir: str, settings: Settings | None = None
) -> DataFrame:
    """Stream player counts and return the mean and peak players per app and day."""
    warehouse = open_warehouse(spark, settings)
    replay(
        warehouse,
        monitors.watch_daily_players,
        Snapshot(spark, data_dir),
        PLAYER_COUNTS,
    )
    return warehouse.read(monitors.DAILY_PLAYERS)
