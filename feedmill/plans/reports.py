"""Publish reports as tables. Reports build on the warehouse models to avoid recomputing aggregations."""

from operator import attrgetter

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from feedmill.creatures import analyses as creatures
from feedmill.creatures.documents import parse_documents
from feedmill.creatures.tables import (
    ABILITIES_MODEL,
    BASE_MODEL,
    STAT_PIVOT,
    STATS,
    TYPE_PIVOT,
)
from feedmill.games import audit, fetches, history, players, studios
from feedmill.games.learning import predict_latest_month
from feedmill.games.models import with_monthly_players
from feedmill.games.tables import (
    APP_SNAPSHOTS,
    CATALOGUE,
    FETCH_LOG,
    MONTHLY_PLAYERS,
    PLAYER_COUNTS,
)
from feedmill.plans.intake import read_archive
from feedmill.plans.outcomes import run_summary
from feedmill.scratch import Scratch
from feedmill.sources.payloads import schema_drift
from feedmill.sources.responses import daily_volume, retry_outcomes
from feedmill.sources.tables import (
    CREATURE_DETAIL,
    FORECAST,
    RESPONSES,
    RUNS,
    STORE_DETAILS,
)
from feedmill.warehouse import TableSpec, Warehouse
from feedmill.weather import analyses as weather
from feedmill.weather.forecasts import parse_forecasts
from feedmill.weather.learning import fill_apparent_temperature
from feedmill.weather.regions import regions
from feedmill.weather.tables import (
    DAILY_FROM_HOURLY,
    DAILY_MODEL,
    DAILY_QUALITY,
    HOURLY_MODEL,
    LOCATION_KEY,
)

NAMESPACE = "reports"


def _read_forecasts(warehouse: Warehouse) -> DataFrame:
    return parse_forecasts(read_archive(warehouse, [FORECAST]))


def _read_creature_documents(warehouse: Warehouse) -> DataFrame:
    return parse_documents(read_archive(warehouse, [CREATURE_DETAIL]))


def _read_locations(warehouse: Warehouse) -> DataFrame:
    return (
        warehouse.read(DAILY_MODEL)
        .select(*LOCATION_KEY)
        .union(warehouse.read(DAILY_FROM_HOURLY).select(*LOCATION_KEY))
    )


def _read_app_snapshots(warehouse: Warehouse) -> DataFrame:
    """Union the imported app details history with snapshots built from all archived store responses."""
    snapshots_table = warehouse.table(APP_SNAPSHOTS)
    details = fetches.build_detail_rows(
        fetches.parse_details(read_archive(warehouse, [STORE_DETAILS]))
    )
    new_snapshots = details.withColumn(
        "snapshot_id", col("response_id") + snapshots_table.highest("snapshot_id")
    )
    return snapshots_table.read().unionByName(new_snapshots.drop("response_id"))


# Maps each report name to its function and inputs: table specs, callables that take the warehouse, or Scratch.
REPORTS = {
    "response_volume": (daily_volume, RESPONSES),
    "run_summary": (run_summary, RUNS, RESPONSES),
    "fetch_retry_outcome": (retry_outcomes, RESPONSES),
    "payload_schema_drift": (schema_drift, RESPONSES, Scratch),
    "weather_quality_scorecard": (weather.quality_scorecard, DAILY_QUALITY),
    "forecast_drift": (weather.forecast_drift, _read_forecasts, Scratch),
    "weather_hour_gaps": (weather.hour_gaps, HOURLY_MODEL),
    "weather_backfill_runs": (
        weather.backfill_runs,
        HOURLY_MODEL,
        attrgetter("settings.feeds"),
    ),
    "weather_hourly_resample": (weather.resampled_hours, HOURLY_MODEL),
    "weather_temperature_spikes": (weather.temperature_spikes, HOURLY_MODEL),
    "weather_monthly_climate": (weather.monthly_climate, DAILY_MODEL),
    "weather_rolling_day": (weather.rolling_day, HOURLY_MODEL),
    "weather_dry_spells": (weather.dry_spells, DAILY_MODEL),
    "weather_hourly_utc": (weather.with_true_instants, HOURLY_MODEL),
    "weather_regions": (regions, _read_locations, Scratch),
    "apparent_temperature_fill": (fill_apparent_temperature, HOURLY_MODEL),
    "catalogue_monthly_players": (with_monthly_players, CATALOGUE, MONTHLY_PLAYERS),
    "monthly_player_growth": (players.monthly_growth, MONTHLY_PLAYERS),
    "monthly_top_games": (players.top_games, MONTHLY_PLAYERS, CATALOGUE),
    "genre_monthly_players": (players.by_genre, MONTHLY_PLAYERS, CATALOGUE),
    "players_by_discount": (players.by_discount, PLAYER_COUNTS, _read_app_snapshots),
    "player_hourly_profile": (players.hourly_profile, PLAYER_COUNTS),
    "approx_player_percentiles": (players.percentiles, PLAYER_COUNTS),
    "approx_active_apps": (players.active_apps, PLAYER_COUNTS),
    "next_month_players": (predict_latest_month, PLAYER_COUNTS, Scratch),
    "price_history": (history.price_periods, _read_app_snapshots),
    "last_good_details": (history.last_good_details, _read_app_snapshots),
    "studio_groups": (studios.studio_groups, CATALOGUE, Scratch),
    "source_health_daily": (audit.source_health, FETCH_LOG),
    "fetch_outages": (audit.outages, FETCH_LOG),
    "app_freshness": (audit.freshness, FETCH_LOG),
    "type_combination_profile": (
        creatures.type_combination_profile,
        BASE_MODEL,
        TYPE_PIVOT,
        STAT_PIVOT,
    ),
    "strongest_per_type": (
        creatures.strongest_per_type,
        BASE_MODEL,
        TYPE_PIVOT,
        STAT_PIVOT,
    ),
    "ability_usage": (creatures.ability_usage, BASE_MODEL, TYPE_PIVOT, ABILITIES_MODEL),
    "unapplied_stat_corrections": (
        creatures.unapplied_corrections,
        STATS,
        _read_creature_documents,
        Scratch,
    ),
    "approx_similar_creatures": (creatures.similar_creatures, STAT_PIVOT, Scratch),
    "creature_archetypes": (creatures.archetypes, STAT_PIVOT, Scratch),
}


def publish_report(warehouse: Warehouse, name: str) -> DataFrame:
    """Compute the named report from ``REPORTS``, overwrite its table, and return the result."""
    report_fn, *inputs = REPORTS[name]
    with Scratch(warehouse.spark) as scratch:

        def resolve_input(source) -> DataFrame | Scratch:
            if source is Scratch:
                return scratch
            return (
                warehouse.read(source)
                if isinstance(source, TableSpec)
                else source(warehouse)
            )

        report_df = report_fn(*map(resolve_input, inputs))
        description = (report_fn.__doc__ or name).splitlines()[0]
        return warehouse.publish(
            TableSpec(NAMESPACE, name, description, columns=dict(report_df.dtypes)),
            report_df,
        )
