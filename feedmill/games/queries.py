"""Game jobs and reports over a directory of stored tables.

Jobs that write take ``settings`` to configure the warehouse, its namespaces, its table names and the
focus games. Without settings they run in a new sandbox. ``data_dir`` is treated as read-only.
"""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from feedmill.games import (
    audit,
    fetches,
    history,
    learning,
    models,
    players,
    studios,
    tables,
)
from feedmill.plans import build, games
from feedmill.plans.adoption import open_with_copies
from feedmill.scratch import Scratch, run_with_scratch
from feedmill.settings import Settings
from feedmill.sources.snapshot import Snapshot
from feedmill.sources.tables import RESPONSES, RUNS
from feedmill.warehouse import open_warehouse


def games_ingest(
    spark: SparkSession, data_dir: str, settings: Settings | None = None
) -> DataFrame:
    """Load target apps, details, readings and the fetch log on top of the stored tables, and return row counts."""
    warehouse, snapshot = open_with_copies(
        spark, data_dir, settings, games.RESPONSE_TABLES
    )
    return games.ingest_and_count(warehouse, snapshot.responses(), snapshot.read(RUNS))


def app_list_load(
    spark: SparkSession, data_dir: str, settings: Settings | None = None
) -> DataFrame:
    """Upsert the apps requested by the runs, and return the app list."""
    warehouse = open_warehouse(spark, settings)
    games.load_targets(warehouse, Snapshot(spark, data_dir).read(RUNS))
    return warehouse.read(tables.APP_LIST)


def app_details_load(
    spark: SparkSession, data_dir: str, settings: Settings | None = None
) -> DataFrame:
    """Upsert the store responses over each app's latest snapshot, and return the details table."""
    warehouse, snapshot = open_with_copies(
        spark, data_dir, settings, [tables.APP_DETAILS]
    )
    games.load_details(warehouse, fetches.parse_details(snapshot.responses()))
    return warehouse.read(tables.APP_DETAILS)


def player_counts_load(
    spark: SparkSession, data_dir: str, settings: Settings | None = None
) -> DataFrame:
    """Upsert the chart responses into the stored readings, and return the full player counts table."""
    warehouse, snapshot = open_with_copies(
        spark, data_dir, settings, [tables.PLAYER_COUNTS]
    )
    with Scratch(spark) as scratch:
        games.load_readings(
            warehouse, scratch.keep(fetches.parse_charts(snapshot.responses()))
        )
    return warehouse.read(tables.PLAYER_COUNTS)


def fetch_log_append(
    spark: SparkSession, data_dir: str, settings: Settings | None = None
) -> DataFrame:
    """Append one audit row per game fetch to the stored log, and return the appended rows."""
    warehouse, snapshot = open_with_copies(
        spark, data_dir, settings, [tables.FETCH_LOG]
    )
    games.log_fetches(warehouse, snapshot.responses())
    return audit.get_appended_rows(warehouse.scan(tables.FETCH_LOG))


def probe_access(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each probed page as reachable, failed or blocked by bot protection, with a short excerpt."""
    probes = fetches.parse_probes(Snapshot(spark, data_dir).read(RESPONSES))
    return probes.select(
        "response_id",
        "appid",
        "status_code",
        "blocked",
        "ok",
        "error_message",
        "excerpt",
    ).distinct()


def unwrap_envelope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the app details from each store response, including superseded versions."""
    return fetches.build_detail_rows(
        fetches.parse_details(Snapshot(spark, data_dir).responses())
    ).distinct()


def parse_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract all versions of each reading from the chart responses, with their response ID and position."""
    charts = fetches.parse_charts(Snapshot(spark, data_dir).responses())
    return fetches.build_reading_rows(charts.dropDuplicates(["response_id"]))


def reading_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the readings per app that the chart responses would add, confirm or revise, without loading them."""
    return players.summarize_revisions(
        _read_player_counts(spark, data_dir),
        fetches.parse_charts(Snapshot(spark, data_dir).responses()),
    )


def game_models_build(
    spark: SparkSession, data_dir: str, settings: Settings | None = None
) -> DataFrame:
    """Publish and validate the four models, and return the focus games' monthly player counts and prices."""
    warehouse = open_warehouse(spark, settings)
    build.publish_and_check(warehouse, build.GAMES.reading(Snapshot(spark, data_dir)))
    return warehouse.read(tables.FOCUS_GAMES_MONTHLY)


def games_refresh(
    spark: SparkSession, data_dir: str, settings: Settings | None = None
) -> DataFrame:
    """Run all ingestion steps, publish and validate the models, and return the focus games' monthly model."""
    warehouse, snapshot = open_with_copies(
        spark, data_dir, settings, games.RESPONSE_TABLES
    )
    games.ingest(warehouse, snapshot.responses(), snapshot.read(RUNS))
    build.publish_and_check(warehouse, build.GAMES)
    return warehouse.read(tables.FOCUS_GAMES_MONTHLY)


def app_details_model(
    spark: SparkSession, data_dir: str, settings: Settings | None = None
) -> DataFrame:
    """Publish and return the current catalogue."""
    return open_warehouse(spark, settings).publish(
        tables.CATALOGUE, _read_catalogue(spark, data_dir)
    )


def focus_games(
    spark: SparkSession, data_dir: str, settings: Settings | None = None
) -> DataFrame:
    """Publish and return the catalogue rows of the focus games."""
    warehouse = open_warehouse(spark, settings)
    focus_apps = models.filter_focus_games(
        _read_catalogue(spark, data_dir), warehouse.settings.focus_app_ids
    )
    return warehouse.publish(tables.FOCUS_GAMES, focus_apps)


def monthly_players(
    spark: SparkSession, data_dir: str, settings: Settings | None = None
) -> DataFrame:
    """Publish and return the average, peak and minimum player counts per app and month."""
    return open_warehouse(spark, settings).publish(
        tables.MONTHLY_PLAYERS, _read_monthly_players(spark, data_dir)
    )


def monthly_players_incremental(
    spark: SparkSession,
    data_dir: str,
    settings: Settings | None = None,
    loaded_from: datetime = datetime(2024, 12, 1, tzinfo=UTC),
) -> DataFrame:
    """Publish the monthly model as of ``loaded_from``, then refresh it incrementally with readings ingested since.

    Returns the full model, with ``refreshed`` flagging the recomputed rows.
    """
    warehouse = open_warehouse(spark, settings)
    player_counts = _read_player_counts(spark, data_dir)
    is_new = col("ingested_at") >= loaded_from
    warehouse.publish(
        tables.MONTHLY_PLAYERS, models.monthly_players(player_counts.filter(~is_new))
    )
    affected_keys = Scratch(spark).keep(
        models.get_affected_app_months(player_counts.filter(is_new))
    )
    games.refresh_app_months(warehouse, player_counts, affected_keys)
    flagged = affected_keys.withColumn("refreshed", lit(True))
    return (
        warehouse.read(tables.MONTHLY_PLAYERS)
        .join(flagged, affected_keys.columns, "left")
        .fillna({"refreshed": False})
    )


def catalogue_monthly_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each catalogue app's monthly player counts with its current price."""
    return models.with_monthly_players(
        _read_catalogue(spark, data_dir), _read_monthly_players(spark, data_dir)
    )


def monthly_player_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each app's month-over-month change in average players."""
    return players.monthly_growth(_read_monthly_players(spark, data_dir))


def monthly_top_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each month's top ten games by average players, with their share of the total across all games."""
    return players.top_games(
        _read_monthly_players(spark, data_dir), _read_catalogue(spark, data_dir)
    )


def genre_monthly_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate monthly player counts by genre, using the current catalogue."""
    return players.by_genre(
        _read_monthly_players(spark, data_dir), _read_catalogue(spark, data_dir)
    )


def players_by_discount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate player counts by app and discount, using the price in effect at each reading."""
    return players.by_discount(
        _read_player_counts(spark, data_dir), _read_snapshots(spark, data_dir)
    )


def player_hourly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each app's average players and relative load by UTC hour of day."""
    return players.hourly_profile(_read_player_counts(spark, data_dir))


def approx_player_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each app's median, 90th and 99th percentile player counts."""
    return players.percentiles(_read_player_counts(spark, data_dir))


def approx_active_apps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct apps with players on each day and in the trailing 30 days."""
    return players.active_apps(_read_player_counts(spark, data_dir))


def next_month_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each app's predicted and actual average players for the latest month."""
    return run_with_scratch(
        learning.predict_latest_month, _read_player_counts(spark, data_dir)
    )


def price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each app's price history, with one row per period of unchanged price."""
    return history.price_periods(_read_snapshots(spark, data_dir))


def last_good_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each app's latest successful details, and whether a later failure excludes it from the catalogue."""
    return history.last_good_details(_read_snapshots(spark, data_dir))


def catalogue_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the catalogue entries that the store responses would add, restore, remove or update."""
    snapshot = Snapshot(spark, data_dir)
    incoming = fetches.build_detail_rows(fetches.parse_details(snapshot.responses()))
    return history.detect_catalogue_changes(
        games.get_current_details(snapshot), incoming
    )


def studio_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group catalogue apps connected by shared developers or publishers."""
    return run_with_scratch(studios.studio_groups, _read_catalogue(spark, data_dir))


def source_health_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each source's daily success rate and failure counts by type."""
    return audit.source_health(_read_fetch_log(spark, data_dir))


def fetch_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return outages of three or more consecutive failed fetches per source and app, with their recovery times."""
    return audit.outages(_read_fetch_log(spark, data_dir))


def app_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest fetch per source and app, flagged as stale if none has succeeded within a week."""
    return audit.freshness(_read_fetch_log(spark, data_dir))


def _read_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    return Snapshot(spark, data_dir).read(tables.APP_SNAPSHOTS)


def _read_player_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return Snapshot(spark, data_dir).read(tables.PLAYER_COUNTS)


def _read_fetch_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return Snapshot(spark, data_dir).read(tables.FETCH_LOG)


def _read_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.build_catalogue(games.get_current_details(Snapshot(spark, data_dir)))


def _read_monthly_players(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.monthly_players(_read_player_counts(spark, data_dir))
