"""Streaming monitor tables built from fetch logs, app snapshots and player counts."""

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    greatest,
    lit,
    struct,
    timestamp_seconds,
    try_divide,
    unix_micros,
    when,
    window,
    zeroifnull,
)
from pyspark.sql.streaming import StreamingQuery

from feedmill.functions.clock import epoch_hour, utc_date
from feedmill.games.models import SNAPSHOT_ORDER, get_chart_readings, with_prices
from feedmill.scratch import Scratch
from feedmill.streaming.runner import start
from feedmill.warehouse import TableSpec, Warehouse, by_month, by_month_of_date, merge

NAMESPACE = "live"
_ALERT_WINDOW_HOURS = 6

HOURLY_FETCHES = TableSpec(
    NAMESPACE,
    "hourly_fetches",
    "How many fetches from a source were made in each UTC hour, and how many failed.",
    columns={
        "source": "string",
        "hour": "timestamp",
        "attempts": "bigint",
        "failures": "bigint",
    },
    key=("source", "hour"),
    bookkeeping={"last_batch": "bigint"},
    partitions=by_month("hour"),
)

FAILURE_ALERTS = TableSpec(
    NAMESPACE,
    "failure_alerts",
    "The sliding windows in which most fetches from a source failed.",
    columns={
        "source": "string",
        "window_start": "timestamp",
        "window_end": "timestamp",
        "attempts": "bigint",
        "failures": "bigint",
    },
    key=("source", "window_start"),
    partitions=by_month("window_start"),
)

APP_STATE = TableSpec(
    NAMESPACE,
    "app_state",
    "The newest snapshot of every app, failed or not.",
    columns={
        "appid": "bigint",
        "snapshot_id": "bigint",
        "success": "boolean",
        "name": "string",
        "price_final_cents": "int",
        "ingested_at": "timestamp",
    },
    key=("appid",),
    entity=("appid",),
)

DAILY_PLAYERS = TableSpec(
    NAMESPACE,
    "daily_players",
    "Mean and peak concurrent players per app and UTC day.",
    columns={
        "app_id": "bigint",
        "observed_date": "date",
        "samples": "bigint",
        "avg_players": "double",
        "peak_players": "int",
        "peak_at": "timestamp",
    },
    key=("app_id", "observed_date"),
    entity=("app_id",),
    bookkeeping={"readings": "bigint", "total": "bigint", "last_batch": "bigint"},
    partitions=by_month_of_date("observed_date"),
)


def failure_alerts(hourly_fetches: DataFrame, min_attempts: int = 3) -> DataFrame:
    """Return each source's sliding windows with at least ``min_attempts`` fetches and a failure rate above 50%."""
    windows = hourly_fetches.groupBy(
        "source", window("hour", f"{_ALERT_WINDOW_HOURS} hours", "1 hour")
    ).agg(F.sum("attempts").alias("attempts"), F.sum("failures").alias("failures"))
    should_alert = (col("attempts") >= min_attempts) & (
        2 * col("failures") > col("attempts")
    )
    return (
        windows.filter(should_alert)
        .select("source", "window.*", "attempts", "failures")
        .toDF(*FAILURE_ALERTS.columns)
    )


def watch_failures(
    warehouse: Warehouse, log: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain the alert table from a duplicate-free log stream. Late-arriving rows can retract an alert.

    Each micro-batch is merged into a table of hourly counts. Alerts are recomputed only for the monthly
    partitions that contain affected windows.
    """

    def accumulate_counts(new: Column, stored: Column) -> Column:
        merged = new
        for name in ("attempts", "failures"):
            merged = merged.withField(name, new[name] + stored[name])
        return when(stored["last_batch"] == new["last_batch"], stored).otherwise(merged)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        counts_table = warehouse.table(HOURLY_FETCHES)
        alerts_table = warehouse.table(FAILURE_ALERTS)
        hourly_counts = batch.groupBy(
            "source", timestamp_seconds(3600 * epoch_hour("fetched_at")).alias("hour")
        ).agg(count("*").alias("attempts"), count_if(~col("ok")).alias("failures"))
        with Scratch(warehouse.spark) as scratch:
            hourly_counts = scratch.keep(
                hourly_counts.withColumn("last_batch", lit(batch_id))
            )
            merge.append_with_serial_ids(counts_table, hourly_counts, accumulate_counts)
            window_start_bounds = expr(
                f"explode(array(hour, hour - INTERVAL {_ALERT_WINDOW_HOURS - 1} HOURS))"
            )
            months = alerts_table.partitions_of(
                hourly_counts.select(window_start_bounds.alias("window_start"))
            )
        # Also read the following month, since windows can cross a month boundary.
        alerts = failure_alerts(counts_table.read([*months, *map(_next_month, months)]))
        warehouse.publish(
            FAILURE_ALERTS,
            alerts_table.within(alerts_table.conform(alerts), months),
            months,
        )

    return start(warehouse, "failure_alerts", log, process_batch, every)


def watch_app_state(
    warehouse: Warehouse, snapshots: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Upsert the latest snapshot for each app. All state lives in the table rather than in memory."""

    def process_batch(batch: DataFrame, _batch_id: int) -> None:
        with Scratch(warehouse.spark) as scratch:
            states = scratch.keep(with_prices(batch).select(*APP_STATE.columns))
            merge.keep_latest(warehouse.table(APP_STATE), states, SNAPSHOT_ORDER)

    return start(warehouse, "app_state", snapshots, process_batch, every)


def watch_daily_players(
    warehouse: Warehouse, player_counts: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain daily player aggregates from a duplicate-free stream of readings.

    Readings can arrive arbitrarily late, so a streaming aggregation would need unbounded state for
    every app and day. Each micro-batch's partial aggregates are merged into the table instead. Rows
    record the last batch ID applied to them, so a retried batch is not double-counted.
    """

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with Scratch(warehouse.spark) as scratch:
            aggregates = scratch.keep(
                _aggregate_daily_players(batch).withColumn("last_batch", lit(batch_id))
            )
            merge.append_with_serial_ids(
                warehouse.table(DAILY_PLAYERS), aggregates, _accumulate_idempotently
            )

    return start(warehouse, "daily_players", player_counts, process_batch, every)


def _next_month(partition: Row) -> Row:
    year, month = map(int, partition.month.split("-")[:2])
    return Row(month=f"{year + month // 12:04}-{month % 12 + 1:02}-01")


def _aggregate_daily_players(player_counts: DataFrame) -> DataFrame:
    peak = F.max(_peak_sort_key(col("players"), col("observed_at")))
    return (
        get_chart_readings(player_counts)
        .groupBy("app_id", utc_date("observed_at").alias("observed_date"))
        .agg(
            count("*").alias("samples"),
            count("players").alias("readings"),
            F.sum("players").alias("total"),
            peak["players"].alias("peak_players"),
            peak["at"].alias("peak_at"),
        )
        .withColumn("avg_players", try_divide("total", "readings"))
    )


def _accumulate_idempotently(new: Column, stored: Column) -> Column:
    sums = {
        name: zeroifnull(new[name]) + zeroifnull(stored[name])
        for name in ("samples", "readings", "total")
    }
    peak = greatest(
        *(_peak_sort_key(row["peak_players"], row["peak_at"]) for row in (new, stored))
    )
    mean = try_divide(sums["total"], sums["readings"])
    merged = new
    for name, value in {
        **sums,
        "avg_players": mean,
        "peak_players": peak["players"],
        "peak_at": peak["at"],
    }.items():
        merged = merged.withField(name, value)
    return when(stored["last_batch"] == new["last_batch"], stored).otherwise(merged)


def _peak_sort_key(players: Column, observed_at: Column) -> Column:
    """Build a sort key whose maximum is the earliest peak reading. Null if ``players`` is null."""
    tie_breaker = (-unix_micros(observed_at)).alias("earliness")
    return when(
        players.isNotNull(),
        struct(players.alias("players"), tie_breaker, observed_at.alias("at")),
    )
