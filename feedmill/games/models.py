"""DataFrame transformations that build the four game models."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from feedmill.functions.aggregates import rounded_mean
from feedmill.functions.clock import utc_month
from feedmill.functions.documents import as_integer, as_plain_text, try_parse
from feedmill.games.tables import (
    CATALOGUE,
    CHART_READINGS_SOURCE,
    FOCUS_GAMES,
    FOCUS_GAMES_MONTHLY,
)
from feedmill.operators.ranking import latest_per_key

SNAPSHOT_ORDER = ("ingested_at", "snapshot_id")
PRICE_COLUMNS = (
    "price_currency",
    "price_initial_cents",
    "price_final_cents",
    "discount_percent",
)

_PRICE_SCHEMA = (
    "struct<currency: string, initial: string, final: string, discount_percent: string>"
)


def get_latest_snapshots(snapshots: DataFrame) -> DataFrame:
    """Return the latest snapshot per app, including failed fetches. Equivalent to an upserted details table."""
    return latest_per_key(snapshots, ["appid"], SNAPSHOT_ORDER)


def with_prices(details: DataFrame) -> DataFrame:
    """Add ``PRICE_COLUMNS`` from the JSON in ``price_overview``. Non-integer amounts become null."""
    price = col("_price")
    parsed = details.withColumn(
        "_price", try_parse(col("price_overview"), _PRICE_SCHEMA)
    )
    return parsed.withColumns(
        {
            "price_currency": as_plain_text(price["currency"]),
            "price_initial_cents": as_integer(price["initial"]),
            "price_final_cents": as_integer(price["final"]),
            "discount_percent": as_integer(price["discount_percent"]),
        }
    ).drop("_price")


def build_catalogue(details: DataFrame) -> DataFrame:
    """Build the catalogue from current details (one row per app), excluding apps whose latest fetch failed."""
    return to_catalogue_schema(details.filter("success")).select(*CATALOGUE.columns)


def to_catalogue_schema(details: DataFrame) -> DataFrame:
    """Apply the catalogue's column names, price columns and defaults to details rows, including failed fetches."""
    renamed = details.withColumnsRenamed(
        {"appid": "app_id", "name": "app_name", "type": "app_type"}
    )
    return with_prices(renamed).fillna({"is_free": False})


def filter_focus_games(catalogue_model: DataFrame, app_ids: Sequence[int]) -> DataFrame:
    """Filter the catalogue to the given app IDs."""
    return catalogue_model.filter(col("app_id").isin(list(app_ids))).select(
        *FOCUS_GAMES.columns
    )


def get_chart_readings(player_counts: DataFrame) -> DataFrame:
    """Return the chart feed's readings as ``app_id``, ``observed_at`` and a nullable ``players`` column."""
    return player_counts.filter(col("source") == CHART_READINGS_SOURCE).select(
        col("appid").alias("app_id"),
        "observed_at",
        col("concurrent_players").alias("players"),
    )


def monthly_players(player_counts: DataFrame) -> DataFrame:
    """Aggregate readings by app and UTC month. Null readings contribute only to the sample count."""
    grouped = get_chart_readings(player_counts).groupBy(
        "app_id", utc_month("observed_at").alias("month")
    )
    return grouped.agg(
        rounded_mean("players").alias("avg_concurrent_players"),
        F.max("players").alias("peak_concurrent_players"),
        F.min("players").alias("min_concurrent_players"),
        count("*").alias("samples_in_month"),
    )


def is_observed_in(months: Sequence[str]) -> Column:
    """Return a predicate for readings in the given UTC months. The extra lower bound enables predicate pushdown."""
    lower_bound = lit(f"{min(months, default=date.max)}T00:00:00Z").cast("timestamp")
    return (col("observed_at") >= lower_bound) & utc_month("observed_at").isin(
        list(months)
    )


def get_affected_app_months(player_counts: DataFrame) -> DataFrame:
    """Return the monthly model's ``(app_id, month)`` keys affected by the given readings."""
    return monthly_players(player_counts).select("app_id", "month")


def with_monthly_players(apps: DataFrame, monthly_model: DataFrame) -> DataFrame:
    """Join catalogue rows to their monthly player counts. Every month uses the app's current price."""
    return monthly_model.join(apps, "app_id").select(*FOCUS_GAMES_MONTHLY.columns)
