"""Domain-independent column expressions and transformations for HTTP responses."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_if,
    lit,
    octet_length,
    struct,
    when,
)

from feedmill.functions.clock import utc_date
from feedmill.functions.documents import is_nonempty_object, is_json, is_true
from feedmill.operators.frames import evaluate_once
from feedmill.operators.ranking import first_per_key
from feedmill.settings import FetchPolicy
from feedmill.sources.tables import CREATURE_DETAIL

FIRST_ERROR_STATUS = 400


def is_http_success() -> Column:
    """Return whether a response was received with a non-error status. Never null."""
    return is_true(col("status_code") < FIRST_ERROR_STATUS)


def usable_body() -> Column:
    """Return the body on success and null otherwise, since error pages can resemble valid payloads."""
    return when(is_http_success(), col("body"))


def http_failure_reason() -> Column:
    """Return the reason a request failed, or null if it succeeded."""
    status = col("status_code")
    return when(status.isNull(), coalesce("error_message", lit("no answer"))).when(
        status >= FIRST_ERROR_STATUS, concat(lit("HTTP status "), status.cast("string"))
    )


def select_response_metadata(responses: DataFrame, *sources: str) -> DataFrame:
    """Select the identifying columns of responses from the given sources, excluding the body."""
    return responses.filter(col("source").isin(*sources)).select(
        "response_id", "run_id", "endpoint", "fetched_at"
    )


def retry_outcomes(
    responses: DataFrame, attempts: int = FetchPolicy.creature_attempts
) -> DataFrame:
    """Classify each creature request's final outcome as ``fetched``, ``empty`` or ``skipped``.

    Use the first successful attempt with valid JSON, falling back to the last attempt.
    """
    attempts_df = responses.filter(
        (col("source") == CREATURE_DETAIL) & col("attempt").between(1, attempts)
    )
    outcome = (
        when(~is_json(usable_body()), "skipped")
        .when(is_nonempty_object(col("body")), "fetched")
        .otherwise("empty")
    )
    outcomes_df = evaluate_once(attempts_df, outcome=outcome).select(
        "run_id", "endpoint", "response_id", "attempt", "status_code", "outcome"
    )
    attempt_order = struct("attempt", "response_id")
    earliest_success = when(col("outcome") != "skipped", attempt_order).asc_nulls_last()
    return first_per_key(
        outcomes_df, ["run_id", "endpoint"], [earliest_success, attempt_order.desc()]
    )


def daily_volume(responses: DataFrame) -> DataFrame:
    """Aggregate response counts, failure counts and body bytes by source and UTC fetch date."""
    return responses.groupBy("source", utc_date("fetched_at").alias("fetch_date")).agg(
        count("*").alias("responses"),
        count_if(~is_http_success()).alias("failed"),
        count_if(col("body").isNull()).alias("null_bodies"),
        F.sum(coalesce(octet_length("body"), lit(0))).alias("body_bytes"),
    )
