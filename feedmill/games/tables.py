"""Table definitions for the raw game tables and the four game models."""

from feedmill.quality.checks import unique_not_null, not_null
from feedmill.sources.tables import PROVENANCE_COLUMNS
from feedmill.warehouse.spec import (
    MODELS_NAMESPACE,
    TableSpec,
    by_month,
    by_month_of_date,
)

NAMESPACE = "raw_games"

# The ``source`` value for chart feed readings. Models ignore all other sources.
CHART_READINGS_SOURCE = "steamcharts"

_JSON_COLUMNS = dict.fromkeys(
    ("developers", "publishers", "categories", "genres", "release_date"), "string"
)
JSON_FIELDS = ("price_overview", *_JSON_COLUMNS)

_APP_COLUMNS = {
    "app_id": "bigint",
    "app_name": "string",
    "app_type": "string",
    "is_free": "boolean",
}
_PRICE_COLUMNS = {
    "price_initial_cents": "int",
    "price_final_cents": "int",
    "discount_percent": "int",
    "price_currency": "string",
}
_RAW_COLUMNS = {
    "status_code": "int",
    **_JSON_COLUMNS,
    "payload": "string",
    "ingested_at": "timestamp",
}

APP_LIST = TableSpec(
    NAMESPACE,
    "app_list",
    "Every app that a run has asked for, with its name if one is configured.",
    columns={"appid": "bigint", "name": "string", "ingested_at": "timestamp"},
    key=("appid",),
    entity=("appid",),
    defaults={"ingested_at": "current_timestamp()"},
)

APP_DETAILS = TableSpec(
    NAMESPACE,
    "app_details",
    "The outcome of the last store fetch for each app, failed or not.",
    columns={
        "appid": "bigint",
        "success": "boolean",
        "status_code": "int",
        "type": "string",
        "name": "string",
        "is_free": "boolean",
        "required_age": "int",
        "price_overview": "string",
        **_JSON_COLUMNS,
        "payload": "string",
        "ingested_at": "timestamp",
    },
    key=("appid",),
    entity=("appid",),
    defaults={"success": "false", "ingested_at": "current_timestamp()"},
    bookkeeping=PROVENANCE_COLUMNS,
)

APP_SNAPSHOTS = TableSpec(
    NAMESPACE,
    "app_snapshots",
    "A history of app details with one row per fetch. Rows with one snapshot id are copies.",
    columns={"snapshot_id": "bigint", **APP_DETAILS.columns},
    key=("snapshot_id",),
)

PLAYER_COUNTS = TableSpec(
    NAMESPACE,
    "player_counts",
    "Readings of concurrent players. A revised reading replaces the old one.",
    columns={
        "source": "string",
        "appid": "bigint",
        "observed_at": "timestamp",
        "concurrent_players": "int",
        "ingested_at": "timestamp",
    },
    # Merges sort by the key, which is much faster when the leading column has high cardinality.
    key=("observed_at", "appid", "source"),
    entity=("appid",),
    defaults={"ingested_at": "current_timestamp()"},
    bookkeeping=PROVENANCE_COLUMNS,
    partitions=by_month("observed_at"),
)

FETCH_LOG = TableSpec(
    NAMESPACE,
    "fetch_log",
    "One audit row per details, chart or probe fetch.",
    columns={
        "id": "bigint",
        "source": "string",
        "endpoint": "string",
        "appid": "bigint",
        "status_code": "int",
        "ok": "boolean",
        "error_message": "string",
        "payload": "string",
        "fetched_at": "timestamp",
    },
    key=("id",),
    serial=True,
    required=("source", "endpoint", "fetched_at"),
    defaults={"ok": "false"},
    bookkeeping=PROVENANCE_COLUMNS,
    partitions=by_month("fetched_at"),
)

_COLUMN_DESCRIPTIONS = {
    "app_id": "Id of the app in the store.",
    "app_name": "Title of the app in the store.",
    "app_type": "Kind of app, such as game or dlc.",
    "is_free": "Whether the app costs nothing; false if the store does not say.",
    "required_age": "Least age for using the app, in years.",
    "price_initial_cents": "Current price before any discount, in cents of the price currency.",
    "price_final_cents": "Current price after any discount, in cents of the price currency.",
    "discount_percent": "Current discount, in percent of the initial price.",
    "price_currency": "Currency code of the prices.",
    "status_code": "HTTP status of the fetch that brought these details.",
    "developers": "Names of the developers, as a JSON array.",
    "publishers": "Names of the publishers, as a JSON array.",
    "categories": "Store features of the app, as a JSON array of ids and descriptions.",
    "genres": "Genres of the app, as a JSON array of ids and descriptions.",
    "release_date": "Date of release and whether it is still to come, as a JSON object.",
    "payload": "Everything that the store said about the app, as JSON.",
    "ingested_at": "When these details were fetched, in UTC.",
    "month": "First day of the UTC month of the readings.",
    "avg_concurrent_players": "Mean of the readings in the month, in players online at once.",
    "peak_concurrent_players": "Highest reading in the month, in players online at once.",
    "min_concurrent_players": "Lowest reading in the month, in players online at once.",
    "samples_in_month": "Number of readings in the month, including those without a value.",
}

CATALOGUE = TableSpec(
    MODELS_NAMESPACE,
    "app_details_model",
    "The current catalogue: every app whose last store fetch succeeded, with typed prices.",
    columns={**_APP_COLUMNS, "required_age": "int", **_PRICE_COLUMNS, **_RAW_COLUMNS},
    key=("app_id",),
    entity=("app_id",),
    meanings=_COLUMN_DESCRIPTIONS,
    checks=unique_not_null("app_id") + not_null("app_name"),
)

FOCUS_GAMES = TableSpec(
    MODELS_NAMESPACE,
    "focus_games",
    "The catalogue rows of the focus games.",
    columns={**_APP_COLUMNS, **_PRICE_COLUMNS, "required_age": "int", **_RAW_COLUMNS},
    key=("app_id",),
    meanings=_COLUMN_DESCRIPTIONS,
    checks=unique_not_null("app_id"),
)

MONTHLY_PLAYERS = TableSpec(
    MODELS_NAMESPACE,
    "monthly_players",
    "Mean, peak and lowest concurrent players per app and month.",
    columns={
        "app_id": "bigint",
        "month": "date",
        "avg_concurrent_players": "decimal(18,2)",
        "peak_concurrent_players": "int",
        "min_concurrent_players": "int",
        "samples_in_month": "bigint",
    },
    key=("app_id", "month"),
    entity=("app_id",),
    partitions=by_month_of_date("month"),
    meanings=_COLUMN_DESCRIPTIONS,
    checks=not_null("app_id", "month"),
)

FOCUS_GAMES_MONTHLY = TableSpec(
    MODELS_NAMESPACE,
    "focus_games_monthly",
    "Monthly players of the focus games beside their current price.",
    columns={
        **_APP_COLUMNS,
        "price_currency": "string",
        "price_final_cents": "int",
        "month": "date",
        "avg_concurrent_players": "decimal(18,2)",
        "peak_concurrent_players": "int",
        "samples_in_month": "bigint",
    },
    key=("app_id", "month"),
    meanings=_COLUMN_DESCRIPTIONS,
    checks=not_null("app_id"),
)
