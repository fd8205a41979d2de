"""Request, retry and response archive queries over a snapshot of runs and responses.

Queries that write accept ``settings`` for the warehouse and feeds, and use a new sandbox if it is
omitted. ``data_dir`` is never modified.
"""

from pyspark.sql import DataFrame, SparkSession

from feedmill.plans import creatures, games, intake, loads, outcomes, weather
from feedmill.plans.adoption import open_with_copies
from feedmill.scratch import Scratch, run_with_scratch
from feedmill.settings import Settings
from feedmill.sources import payloads, requests, responses, targets
from feedmill.sources.landing import Landing
from feedmill.sources.snapshot import Snapshot
from feedmill.sources.tables import RESPONSES, RUNS
from feedmill.warehouse import open_warehouse


def forecast_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the forecast request and settings for each weather run, with defaults applied."""
    return requests.build_forecast_requests(Snapshot(spark, data_dir).read(RUNS))


def target_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the target apps for each valid game run."""
    return targets.get_target_apps(Snapshot(spark, data_dir).read(RUNS))


def app_requests(
    spark: SparkSession, data_dir: str, settings: Settings | None = None
) -> DataFrame:
    """Return the three requests per game run and target app, and record runs with invalid targets."""
    warehouse = open_warehouse(spark, settings)
    runs_df = Snapshot(spark, data_dir).read(RUNS)
    intake.record_rejected_targets(warehouse, runs_df)
    return requests.build_app_requests(runs_df, warehouse.settings.feeds)


def listing_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the listing request for each creature run, including the run's limit."""
    return requests.build_listing_requests(Snapshot(spark, data_dir).read(RUNS))


def listing_fanout(
    spark: SparkSession, data_dir: str, settings: Settings | None = None
) -> DataFrame:
    """Return one detail request per creature listing entry, and record failed listings."""
    warehouse = open_warehouse(spark, settings)
    snapshot = Snapshot(spark, data_dir)
    intake.record_failed_listings(warehouse, snapshot.read(RESPONSES))
    return requests.build_detail_requests(
        snapshot.read(RESPONSES), snapshot.read(RUNS), warehouse.settings.feeds
    )


def fetch_retry_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each creature request's final outcome after retries: fetched, empty or skipped."""
    return responses.retry_outcomes(Snapshot(spark, data_dir).read(RESPONSES))


def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize requests, attempts and failures per run to identify which runs need a rerun."""
    snapshot = Snapshot(spark, data_dir)
    return outcomes.run_summary(snapshot.read(RUNS), snapshot.read(RESPONSES))


def ingest_all_domains(
    spark: SparkSession, data_dir: str, settings: Settings | None = None
) -> DataFrame:
    """Ingest all domains into copies of the snapshot tables, and return each run's failure status and reason."""
    raw_tables = [*weather.RAW_TABLES, *games.RESPONSE_TABLES, *creatures.RAW_TABLES]
    warehouse, snapshot = open_with_copies(spark, data_dir, settings, raw_tables)
    return loads.ingest_domains(warehouse, snapshot.read(RUNS), snapshot.responses())


def payload_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the JSON fields that are new or have a new type, per source and day."""
    return run_with_scratch(
        payloads.schema_drift, Snapshot(spark, data_dir).responses()
    )


def land_responses(
    spark: SparkSession, data_dir: str, settings: Settings | None = None
) -> DataFrame:
    """Land the snapshot's responses as JSON Lines, archive them, and return the archive's daily volume."""
    warehouse = open_warehouse(spark, settings)
    with Scratch(spark) as scratch:
        landing_zone = Landing(spark, scratch.new_path(), RESPONSES)
        landing_zone.deliver(Snapshot(spark, data_dir).responses())
        intake.archive_responses(warehouse, landing_zone.read())
    return responses.daily_volume(warehouse.read(RESPONSES))
