"""Load game runs and responses, and publish the game models."""

from collections import Counter
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col, lit

from feedmill.functions.clock import utc_month
from feedmill.games import fetches, models, tables
from feedmill.operators.frames import create_literal_df, union_all
from feedmill.plans.intake import record_rejected_targets
from feedmill.scratch import Scratch
from feedmill.session import run_concurrently
from feedmill.sources.responses import select_response_metadata
from feedmill.sources.snapshot import Snapshot
from feedmill.sources.tables import DOMAIN_SOURCES, GAMES
from feedmill.sources.targets import get_target_apps
from feedmill.warehouse import Preview, Warehouse, merge, work_items

RESPONSE_TABLES = (tables.APP_DETAILS, tables.PLAYER_COUNTS, tables.FETCH_LOG)
RAW_TABLES = (tables.APP_LIST, *RESPONSE_TABLES)
MODEL_TABLES = (
    tables.CATALOGUE,
    tables.FOCUS_GAMES,
    tables.MONTHLY_PLAYERS,
    tables.FOCUS_GAMES_MONTHLY,
)

_LOAD_STATS_COLUMNS = {
    "table_name": "string",
    **dict.fromkeys(
        ("rows_before", "rows_inserted", "rows_replaced", "rows_after"), "bigint"
    ),
}


def ingest(
    warehouse: Warehouse,
    responses: DataFrame,
    runs: DataFrame | None = None,
    write: Callable = merge.upsert,
) -> list[merge.MergeResult]:
    """Upsert app details, player counts and the target apps of any given runs, and log every fetch.

    A failed response does not block the others. With ``write=merge.keep_latest``, batches can be loaded
    in any order. Returns one merge result per table in ``RAW_TABLES``.
    """
    items = work_items(
        select_response_metadata(responses, *DOMAIN_SOURCES[GAMES]), RESPONSE_TABLES
    )
    if runs is not None:
        items = items.union(
            work_items(
                runs.filter(col("domain") == GAMES).select("run_id"), [tables.APP_LIST]
            )
        )

    def load_responses(scratch: Scratch) -> list[merge.MergeResult]:
        details, charts = run_concurrently(
            warehouse.spark,
            lambda: scratch.keep(fetches.parse_details(responses)),
            lambda: scratch.keep(fetches.parse_charts(responses)),
        )
        return run_concurrently(
            warehouse.spark,
            partial(load_details, warehouse, details, write),
            partial(load_readings, warehouse, charts, write),
            lambda: _append_log(
                warehouse,
                fetches.build_log_rows(
                    details, charts, fetches.parse_probes(responses)
                ),
            ),
        )

    with warehouse.loading(tables.NAMESPACE, items), Scratch(
        warehouse.spark
    ) as scratch:
        load_runs = (
            merge.MergeResult
            if runs is None
            else partial(load_targets, warehouse, runs)
        )
        targets_result, response_results = run_concurrently(
            warehouse.spark, load_runs, partial(load_responses, scratch)
        )
    return [targets_result, *response_results]


def load_targets(warehouse: Warehouse, runs: DataFrame) -> merge.MergeResult:
    """Upsert the target apps of valid runs, and record the runs with invalid target lists."""
    settings = warehouse.settings
    record_rejected_targets(warehouse, runs)
    apps = fetches.app_list(get_target_apps(runs, settings.feeds), settings.app_names)
    return merge.keep_latest(warehouse.table(tables.APP_LIST), apps, ["ingested_at"])


def load_details(
    warehouse: Warehouse, details: DataFrame, write: Callable = merge.upsert
) -> merge.MergeResult:
    """Upsert parsed store responses. A failed fetch also overwrites a previously successful row."""
    return write(
        warehouse.table(tables.APP_DETAILS),
        fetches.build_detail_rows(details),
        fetches.DETAILS_ORDER,
    )


def load_readings(
    warehouse: Warehouse, charts: DataFrame, write: Callable = merge.upsert
) -> merge.MergeResult:
    """Upsert player counts from parsed charts, so that revised readings replace old ones."""
    return write(
        warehouse.table(tables.PLAYER_COUNTS),
        fetches.build_reading_rows(charts),
        fetches.READINGS_ORDER,
    )


def log_fetches(warehouse: Warehouse, responses: DataFrame) -> merge.MergeResult:
    """Append unlogged game responses to the fetch log without loading their data."""
    parsers = (fetches.parse_details, fetches.parse_charts, fetches.parse_probes)
    with Scratch(warehouse.spark) as scratch:
        return _append_log(
            warehouse,
            scratch.keep(
                fetches.build_log_rows(*(parse(responses) for parse in parsers))
            ),
        )


def ingest_and_count(
    warehouse: Warehouse, responses: DataFrame, runs: DataFrame
) -> DataFrame:
    """Run ``ingest`` and return the before, inserted, replaced and after row counts of each raw table."""
    results = ingest(warehouse, responses, runs)
    table_names = union_all(
        warehouse.scan(spec).select(lit(spec.name).alias("name")) for spec in RAW_TABLES
    )
    row_counts = Counter(dict(table_names.groupBy("name").count().collect()))
    load_stats = [
        (
            spec.name,
            row_counts[spec.name] - result.inserted,
            result.inserted,
            result.matched,
            row_counts[spec.name],
        )
        for spec, result in zip(RAW_TABLES, results)
    ]
    return create_literal_df(warehouse.spark, load_stats, _LOAD_STATS_COLUMNS)


def get_current_details(raw: Warehouse | Snapshot) -> DataFrame:
    """Return one details row per app, taking the latest if a snapshot directory only has the full history."""
    if isinstance(raw, Snapshot) and not raw.holds(tables.APP_DETAILS):
        return models.get_latest_snapshots(raw.read(tables.APP_SNAPSHOTS))
    return raw.read(tables.APP_DETAILS)


def publish(warehouse: Warehouse | Preview, raw: Warehouse | Snapshot) -> None:
    """Run a full refresh of the four game models."""
    _publish(warehouse, get_current_details(raw), raw.read(tables.PLAYER_COUNTS))


def publish_touched(
    warehouse: Warehouse, app_partitions: Sequence[Row], month_partitions: Sequence[Row]
) -> None:
    """Refresh the models incrementally from the given partitions of app details and player counts."""
    if app_partitions or month_partitions:
        details = warehouse.read(tables.APP_DETAILS, app_partitions)
        readings = warehouse.read(tables.PLAYER_COUNTS, month_partitions)
        _publish(warehouse, details, readings, app_partitions, month_partitions)


def refresh_app_months(
    warehouse: Warehouse, player_counts: DataFrame, touched: DataFrame
) -> None:
    """Upsert the app-months from ``get_affected_app_months`` into the monthly model, leaving others unchanged.

    Aggregates are recomputed from the player counts rather than incremented, so late, revised and
    duplicate readings are all handled correctly.
    """
    monthly_table = warehouse.table(tables.MONTHLY_PLAYERS)
    months = [partition.month for partition in monthly_table.partitions_of(touched)]
    join_condition = (col("appid") == touched["app_id"]) & (
        utc_month("observed_at") == touched["month"]
    )
    readings = player_counts.filter(models.is_observed_in(months)).join(
        touched, join_condition, "left_semi"
    )
    with Scratch(warehouse.spark) as scratch:
        merge.upsert(monthly_table, scratch.keep(models.monthly_players(readings)))


def _append_log(warehouse: Warehouse, log_rows: DataFrame) -> merge.MergeResult:
    return merge.append_numbered(
        warehouse.table(tables.FETCH_LOG), log_rows, identity=["response_id"]
    )


def _publish(
    warehouse: Warehouse | Preview,
    details: DataFrame,
    readings: DataFrame,
    app_partitions: Sequence[Row] | None = None,
    month_partitions: Sequence[Row] | None = None,
) -> None:
    focus_ids = list(warehouse.settings.focus_app_ids)

    def publish_apps() -> DataFrame:
        warehouse.publish(
            tables.CATALOGUE, models.build_catalogue(details), app_partitions
        )
        return warehouse.publish(
            tables.FOCUS_GAMES,
            models.filter_focus_games(warehouse.read(tables.CATALOGUE), focus_ids),
        )

    publish_players = partial(
        warehouse.publish,
        tables.MONTHLY_PLAYERS,
        models.monthly_players(readings),
        month_partitions,
    )
    focus_games, _ = run_concurrently(warehouse.spark, publish_apps, publish_players)
    # The join implies this filter, but only an explicit predicate is pushed down to the table scan.
    monthly_players = warehouse.read(tables.MONTHLY_PLAYERS).filter(
        col("app_id").isin(focus_ids)
    )
    warehouse.publish(
        tables.FOCUS_GAMES_MONTHLY,
        models.with_monthly_players(focus_games, monthly_players),
    )
