"""Derive the outcome of each run from the validation results of its responses."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    when,
)

from feedmill.creatures import documents
from feedmill.creatures.tables import UNLOADED_RESPONSES
from feedmill.games import fetches
from feedmill.operators.frames import union_all
from feedmill.operators.ranking import first_per_key
from feedmill.sources import tables
from feedmill.sources.requests import find_failed_listings
from feedmill.warehouse import Warehouse
from feedmill.weather import forecasts
from feedmill.weather.tables import REJECTED_FORECASTS


def get_load_outcomes(warehouse: Warehouse, runs: DataFrame) -> DataFrame:
    """Return whether each run failed and why, using the quarantine tables instead of reparsing responses.

    An invalid forecast, an unparseable target list, a failed listing or an invalid creature document fails a run.
    Failed game fetches, skipped creatures and missing responses do not.
    """
    specs = (
        REJECTED_FORECASTS,
        tables.REJECTED_TARGET_LISTS,
        tables.FAILED_LISTINGS,
        UNLOADED_RESPONSES,
    )
    return _build_outcomes(runs, *map(warehouse.read, specs))


def get_fetch_outcomes(
    warehouse: Warehouse, runs: DataFrame, responses: DataFrame
) -> DataFrame:
    """Like ``get_load_outcomes``, for runs that have been fetched but not loaded."""
    return _build_outcomes(
        runs,
        forecasts.rejected(forecasts.parse_forecasts(responses)),
        warehouse.read(tables.REJECTED_TARGET_LISTS),
        find_failed_listings(responses),
        documents.get_unloaded_responses(documents.parse_documents(responses)),
    )


def run_summary(runs: DataFrame, responses: DataFrame) -> DataFrame:
    """Summarize each run as ``complete``, ``partial``, ``failed`` or, if it has no responses, ``silent``.

    A request counts as failed if none of its attempts can be loaded, or if any of them fails the whole run.
    """
    flagged_responses = responses.join(
        _find_unusable_responses(responses).distinct(), "response_id", "left"
    )
    request_stats = flagged_responses.groupBy("run_id", "source", "endpoint").agg(
        count_distinct("response_id").alias("attempts"),
        (bool_and(col("fails_run").isNotNull()) | bool_or("fails_run")).alias("failed"),
        F.max("fetched_at").alias("finished_at"),
    )
    run_stats = request_stats.groupBy("run_id").agg(
        count("*").alias("requests"),
        count_if("failed").alias("failed_requests"),
        F.sum("attempts").alias("attempts"),
        F.max("finished_at").alias("finished_at"),
    )
    failed_requests = col("failed_requests")
    outcome = (
        when(col("requests") == 0, "silent")
        .when(failed_requests == 0, "complete")
        .when(failed_requests < col("requests"), "partial")
        .otherwise("failed")
    )
    summary = (
        runs.select("run_id", "domain", "started_at")
        .join(run_stats, "run_id", "left")
        .fillna(0)
    )
    return summary.withColumn("outcome", outcome)


def _find_unusable_responses(responses: DataFrame) -> DataFrame:
    """Return the ``response_id`` and ``fails_run`` flag of each response that cannot be loaded."""
    game_parsers = (fetches.parse_details, fetches.parse_charts, fetches.parse_probes)
    failures = [
        (forecasts.rejected(forecasts.parse_forecasts(responses)), lit(True)),
        (find_failed_listings(responses), lit(True)),
        (
            documents.get_unloaded_responses(documents.parse_documents(responses)),
            col("rejects_run"),
        ),
        *((parse(responses).filter("NOT ok"), lit(False)) for parse in game_parsers),
    ]
    return union_all(
        df.select("response_id", is_fatal.alias("fails_run"))
        for df, is_fatal in failures
    )


def _build_outcomes(
    runs: DataFrame,
    rejected_forecasts: DataFrame,
    rejected_targets: DataFrame,
    failed_listings: DataFrame,
    unloaded: DataFrame,
) -> DataFrame:
    failures = [
        (rejected_forecasts, tables.WEATHER, col("verdict"), col("response_id")),
        (rejected_targets, tables.GAMES, lit("bad_targets"), lit(0)),
        (failed_listings, tables.CREATURES, lit("listing_failed"), lit(0)),
        (unloaded.filter("rejects_run"), tables.CREATURES, lit("bad_document"), lit(1)),
    ]
    reasons = union_all(
        df.select(
            "run_id",
            lit(domain).alias("domain"),
            reason.alias("reason"),
            priority.alias("turn"),
        )
        for df, domain, reason, priority in failures
    )
    first_reasons = first_per_key(reasons, ["run_id", "domain"], ["turn"])
    outcomes = runs.filter(col("domain").isin(*tables.DOMAIN_SOURCES)).join(
        first_reasons, ["run_id", "domain"], "left"
    )
    return outcomes.withColumn("failed", col("reason").isNotNull()).select(
        *tables.RUN_OUTCOMES.columns
    )
