"""Table definitions for runs and responses, the inputs shared by all domains."""

from pyspark.sql import Column
from pyspark.sql.functions import col, when

from feedmill.functions.clock import utc_date
from feedmill.warehouse import Partition, TableSpec

NAMESPACE = "intake"

# Values of the ``domain`` column in runs.
WEATHER = "weather"
GAMES = "games"
CREATURES = "creatures"

# Values of the ``source`` column in requests and responses.
FORECAST = "forecast"
STORE_DETAILS = "steam_store_appdetails"
PLAYER_CHART = "steamcharts_chart_data"
PAGE_PROBE = "steamdb_charts_probe"
CREATURE_LISTING = "creature_listing"
CREATURE_DETAIL = "creature_detail"

DOMAIN_SOURCES = {
    WEATHER: (FORECAST,),
    GAMES: (STORE_DETAILS, PLAYER_CHART, PAGE_PROBE),
    CREATURES: (CREATURE_LISTING, CREATURE_DETAIL),
}

# Raw tables record each row's source response so late-arriving responses can be ranked against it.
PROVENANCE_COLUMNS = {"response_id": "bigint"}


def _source_partition_value() -> Column:
    """Replace an empty source with a placeholder, since Spark reads empty partition values back as null."""
    return when(col("source") == "", "unnamed").otherwise(col("source"))


RUNS = TableSpec(
    NAMESPACE,
    "ingest_runs",
    "One triggered run with its settings. A null setting means the default.",
    columns={
        "run_id": "bigint",
        "domain": "string",
        "started_at": "timestamp",
        "latitude": "string",
        "longitude": "string",
        "past_days": "int",
        "target_app_ids": "string",
        "listing_limit": "int",
    },
    key=("run_id",),
    serial=True,
    required=("domain", "started_at"),
)

RESPONSES = TableSpec(
    NAMESPACE,
    "api_responses",
    "One HTTP attempt as it landed. Status and body are null if no answer came.",
    columns={
        "response_id": "bigint",
        "run_id": "bigint",
        "source": "string",
        "endpoint": "string",
        "appid": "bigint",
        "req_latitude": "double",
        "req_longitude": "double",
        "attempt": "int",
        "status_code": "int",
        "body": "string",
        "error_message": "string",
        "fetched_at": "timestamp",
    },
    key=("response_id",),
    serial=True,
    required=("run_id", "source", "endpoint", "attempt", "fetched_at"),
    partitions=(
        Partition("feed", "string", _source_partition_value),
        Partition("fetch_date", "date", lambda: utc_date("fetched_at")),
    ),
)

REJECTED_TARGET_LISTS = TableSpec(
    NAMESPACE,
    "rejected_target_lists",
    "Game runs that were left out because a target is not an app id.",
    columns={
        "run_id": "bigint",
        "started_at": "timestamp",
        "target_app_ids": "string",
        "bad_token": "string",
    },
    key=("run_id",),
)

FAILED_LISTINGS = TableSpec(
    NAMESPACE,
    "failed_listings",
    "Creature listings that led to no requests because they could not be read.",
    columns={
        "response_id": "bigint",
        "run_id": "bigint",
        "reason": "string",
        "fetched_at": "timestamp",
    },
    key=("response_id",),
)

RUN_OUTCOMES = TableSpec(
    NAMESPACE,
    "run_outcomes",
    "Whether each run that was loaded has failed, and why.",
    columns={
        "run_id": "bigint",
        "domain": "string",
        "failed": "boolean",
        "reason": "string",
    },
    key=("run_id",),
    entity=("run_id",),
)
