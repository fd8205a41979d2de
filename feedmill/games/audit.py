"""Source reliability reports built from the fetch log."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    from_json,
    get,
    lit,
    map_values,
    struct,
    unix_micros,
    when,
)

from feedmill.functions.clock import MICROS_PER_HOUR, epoch_hour, utc_date
from feedmill.games.fetches import BOT_CHALLENGE_MESSAGE
from feedmill.operators.sequences import find_runs
from feedmill.sources.responses import FIRST_ERROR_STATUS

_LOG_ORDER = ("fetched_at", "id")


def get_appended_rows(stored_log: DataFrame) -> DataFrame:
    """Return the log rows appended by loads, with their response id and summary value as plain text.

    ``stored_log`` must include the metadata column ``response_id``, which is null for rows imported
    from an existing log.
    """
    summary_values = map_values(from_json("payload", "map<string, string>"))
    return stored_log.filter(col("response_id").isNotNull()).select(
        *(
            "response_id",
            "id",
            "source",
            "endpoint",
            "appid",
            "status_code",
            "ok",
            "error_message",
        ),
        col("error_message").isNotNull().alias("has_error"),
        "payload",
        get(summary_values, 0).alias("payload_value"),
        "fetched_at",
    )


def summarize_log(stored_log: DataFrame) -> DataFrame:
    """Count imported and appended rows per source. Ids are unique if the total equals ``distinct_ids``."""
    is_appended = col("response_id").isNotNull()
    return stored_log.groupBy("source").agg(
        count_if(~is_appended).alias("stored_rows"),
        count_if(is_appended).alias("appended_rows"),
        count_if(is_appended & col("ok")).alias("appended_ok"),
        count_distinct("id").alias("distinct_ids"),
        F.max("fetched_at").alias("last_fetched_at"),
    )


def source_health(log: DataFrame) -> DataFrame:
    """Compute the success rate per source and UTC day, counting each fetch under its first matching outcome."""
    status = col("status_code")
    outcome_rules = {
        "succeeded": col("ok"),
        "blocked": col("error_message") == BOT_CHALLENGE_MESSAGE,
        "no_answer": status.isNull(),
        "http_errors": status >= FIRST_ERROR_STATUS,
        "other_failures": lit(True),
    }
    outcome = coalesce(
        *(when(condition, name) for name, condition in outcome_rules.items())
    )
    return (
        log.withColumn("kind", outcome)
        .groupBy("source", utc_date("fetched_at").alias("fetch_date"))
        .agg(
            count("*").alias("attempts"),
            count_distinct("appid").alias("apps"),
            *(count_if(col("kind") == name).alias(name) for name in outcome_rules),
        )
        .withColumn("success_rate", col("succeeded") / col("attempts"))
    )


def outages(log: DataFrame, min_failures: int = 3) -> DataFrame:
    """Find runs of consecutive failed fetches per source and app, with the recovery time, if any."""
    runs = find_runs(
        log.filter(col("appid").isNotNull()),
        ["source", "appid"],
        order=struct(*_LOG_ORDER),
        time_slice=epoch_hour("fetched_at"),
        state=["ok"],
    )
    return runs.filter(~col("ok") & (col("length") >= min_failures)).select(
        col("first.id").alias("first_id"),
        "source",
        "appid",
        col("first.fetched_at").alias("started_at"),
        col("last.fetched_at").alias("last_failed_at"),
        col("length").alias("failures"),
        col("next.fetched_at").alias("recovered_at"),
    )


def freshness(log: DataFrame, stale_after_hours: int = 168) -> DataFrame:
    """Return the last attempt, last success and a staleness flag per source and app.

    Age is measured from the latest timestamp in the log, so the result does not depend on when the query runs.
    """
    last_attempt = F.max(struct(*_LOG_ORDER, "ok", "status_code"))
    max_fetched_at = log.select(F.max("fetched_at")).scalar()
    age_micros = unix_micros(max_fetched_at) - unix_micros("last_success_at")
    return (
        log.filter(col("appid").isNotNull())
        .groupBy("source", "appid")
        .agg(
            last_attempt["fetched_at"].alias("last_attempt_at"),
            last_attempt["ok"].alias("last_ok"),
            last_attempt["status_code"].alias("last_status_code"),
            F.max(when(col("ok"), col("fetched_at"))).alias("last_success_at"),
        )
        .withColumn(
            "stale",
            coalesce(age_micros > stale_after_hours * MICROS_PER_HOUR, lit(True)),
        )
    )
