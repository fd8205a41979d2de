"""Streaming ingestion of responses, with a model refresh and quality checks after each micro-batch.

These streams reuse the batch loads with order-independent merges. The first batch runs a full refresh;
later batches recompute only the affected months and shards. Failed checks are recorded in
``check_results`` and do not stop the stream. Streams that write to the same table must not run concurrently.
"""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from feedmill.plans import build, creatures, games, loads, weather
from feedmill.session import run_concurrently
from feedmill.sources.tables import (
    CREATURES,
    DOMAIN_SOURCES,
    GAMES,
    RESPONSES,
    RUN_OUTCOMES,
    RUNS,
    WEATHER,
)
from feedmill.streaming.runner import start
from feedmill.warehouse import Warehouse, merge


def watch_weather(
    warehouse: Warehouse, responses: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Update the raw weather tables, then refresh and validate the four weather models."""
    return start(
        warehouse, WEATHER, responses, partial(_refresh, warehouse, [WEATHER]), every
    )


def watch_games(
    warehouse: Warehouse, responses: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Update app details, player counts and the fetch log, then refresh and validate the four game models."""
    return start(
        warehouse, GAMES, responses, partial(_refresh, warehouse, [GAMES]), every
    )


def watch_creatures(
    warehouse: Warehouse, responses: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Update the raw creature tables, then refresh and validate the five models. A run must not span batches."""
    return start(
        warehouse,
        CREATURES,
        responses,
        partial(_refresh, warehouse, [CREATURES]),
        every,
    )


def watch_all(
    warehouse: Warehouse, responses: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Refresh all three domains in one stream. After the first batch, domains with no responses are skipped."""
    return start(
        warehouse,
        "all",
        responses,
        partial(_refresh, warehouse, list(DOMAIN_SOURCES)),
        every,
    )


def watch_fetch_log(
    warehouse: Warehouse, responses: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Log game responses without loading them, deduplicating against the log itself with no time limit."""

    def process_batch(batch: DataFrame, _batch_id: int) -> None:
        games.log_fetches(warehouse, batch)

    return start(warehouse, "fetch_log", responses, process_batch, every)


def ingest_new_archive_files(
    warehouse: Warehouse, domain: str, report: Callable[[DataFrame], None]
) -> None:
    """Ingest archive files not yet processed for a domain and pass their run outcomes to ``report``."""

    def process_batch(batch: DataFrame, _batch_id: int) -> None:
        responses = batch.select(*RESPONSES.columns)
        runs = loads.get_runs_to_process(
            warehouse.read(RUNS), responses, warehouse.table(RUN_OUTCOMES).read()
        )
        report(loads.ingest_domains(warehouse, runs, responses, [domain]))

    archive = (
        warehouse.table(RESPONSES)
        .stream()
        .filter(col("feed").isin(*DOMAIN_SOURCES[domain]))
    )
    start(warehouse, f"archive_{domain}", archive, process_batch).awaitTermination()


def _refresh(
    warehouse: Warehouse, domains: Sequence[str], batch: DataFrame, number: int
) -> None:
    if number > 0:
        sources = {row.source for row in batch.select("source").distinct().collect()}
        domains = [
            domain for domain in domains if sources.intersection(DOMAIN_SOURCES[domain])
        ]
    if domains:
        handlers = {
            WEATHER: _refresh_weather,
            GAMES: _refresh_games,
            CREATURES: _refresh_creatures,
        }
        run_concurrently(
            warehouse.spark,
            *(
                partial(handlers[domain], warehouse, batch, number == 0)
                for domain in domains
            ),
        )
        build.run_domain_checks(
            warehouse, *(build.DOMAINS[domain] for domain in domains)
        )


def _refresh_weather(warehouse: Warehouse, batch: DataFrame, in_full: bool) -> None:
    affected_partitions = weather.ingest(warehouse, batch, write=merge.keep_earliest)
    if in_full:
        weather.publish(warehouse, warehouse)
    else:
        weather.publish_touched(warehouse, affected_partitions)


def _refresh_games(warehouse: Warehouse, batch: DataFrame, in_full: bool) -> None:
    _, details_result, readings_result, _ = games.ingest(
        warehouse, batch, write=merge.keep_latest
    )
    if in_full:
        games.publish(warehouse, warehouse)
    else:
        games.publish_touched(
            warehouse, details_result.partitions, readings_result.partitions
        )


def _refresh_creatures(warehouse: Warehouse, batch: DataFrame, in_full: bool) -> None:
    affected_partitions = creatures.ingest(warehouse, batch, write=merge.keep_earliest)
    if in_full:
        creatures.publish(warehouse, warehouse)
    else:
        creatures.publish_incremental(warehouse, affected_partitions)
