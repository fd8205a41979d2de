"""Load forecasts and publish the weather models."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, Row

from feedmill.scratch import Scratch
from feedmill.session import run_concurrently
from feedmill.sources.responses import select_response_metadata
from feedmill.sources.snapshot import Snapshot
from feedmill.sources.tables import FORECAST
from feedmill.warehouse import Preview, TableSpec, Warehouse, merge, work_items
from feedmill.weather import forecasts, models, tables

RAW_TABLES = (tables.HOURLY, tables.DAILY)
MODEL_TABLES = (
    tables.HOURLY_MODEL,
    tables.DAILY_MODEL,
    tables.DAILY_FROM_HOURLY,
    tables.DAILY_QUALITY,
)

_ROW_EXTRACTORS = {
    tables.HOURLY: forecasts.hourly_rows,
    tables.DAILY: forecasts.daily_rows,
}


def ingest(
    warehouse: Warehouse,
    responses: DataFrame,
    into: Sequence[TableSpec] = RAW_TABLES,
    write: Callable = merge.insert_absent,
) -> list[Row]:
    """Load hourly and daily rows from valid forecasts, and quarantine invalid forecasts.

    Each response body is parsed and validated once, before the first write. Returns the affected partitions.
    """
    items = work_items(select_response_metadata(responses, FORECAST), into)
    with warehouse.loading(tables.NAMESPACE, items), Scratch(
        warehouse.spark
    ) as scratch:
        parsed = scratch.keep(forecasts.parse_forecasts(responses))

        def load_table(spec: TableSpec) -> list[Row]:
            return write(
                warehouse.table(spec),
                _ROW_EXTRACTORS[spec](parsed),
                forecasts.LOAD_ORDER,
            )

        def quarantine() -> None:
            merge.insert_absent(
                warehouse.table(tables.REJECTED_FORECASTS), forecasts.rejected(parsed)
            )

        *affected_partitions, _ = run_concurrently(
            warehouse.spark, *(partial(load_table, spec) for spec in into), quarantine
        )
    return sorted(set().union(*affected_partitions))


def publish(warehouse: Warehouse | Preview, raw: Warehouse | Snapshot) -> None:
    """Run a full refresh of the four weather models."""
    _publish(warehouse, raw.read, touched=None)


def publish_touched(warehouse: Warehouse, touched: Sequence[Row]) -> None:
    """Overwrite only the partitions affected by a load. Each model row depends on a single location and day."""
    if touched:
        _publish(warehouse, partial(warehouse.read, partitions=touched), touched)


def _publish(
    warehouse: Warehouse | Preview, read_table: Callable, touched: Sequence[Row] | None
) -> None:
    publish_model = partial(warehouse.publish, partitions=touched)
    hourly = models.hourly(read_table(tables.HOURLY))

    def publish_daily_models() -> None:
        reported, recomputed = run_concurrently(
            warehouse.spark,
            lambda: publish_model(
                tables.DAILY_MODEL, models.daily(read_table(tables.DAILY))
            ),
            lambda: publish_model(
                tables.DAILY_FROM_HOURLY, models.aggregate_hourly_to_daily(hourly)
            ),
        )
        publish_model(
            tables.DAILY_QUALITY, models.reconcile_daily(reported, recomputed)
        )

    # The hourly model, the largest, is a projection of an identically partitioned table, so it needs no shuffle.
    run_concurrently(
        warehouse.spark,
        lambda: publish_model(tables.HOURLY_MODEL, hourly, pack=False),
        publish_daily_models,
    )
