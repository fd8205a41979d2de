"""Fetch the feeds and archive the responses, so that loads can be replayed without refetching."""

from collections.abc import Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_sub, least, lit, now

from feedmill.functions.clock import utc_date
from feedmill.operators.frames import create_literal_df, union_all
from feedmill.operators.skew import with_serial_ids
from feedmill.scratch import Scratch
from feedmill.session import run_concurrently
from feedmill.settings import FeedConfig
from feedmill.sources import requests, tables
from feedmill.sources.http import Transport, fetch, http_get
from feedmill.sources.targets import find_rejected_target_lists
from feedmill.warehouse import Warehouse, merge

_REQUEST_DETAIL_COLUMNS = {
    "appid": "bigint",
    "req_latitude": "double",
    "req_longitude": "double",
}
_REQUEST_COLUMNS = ["run_id", "source", "endpoint"]


def trigger_runs(warehouse: Warehouse, domains: Sequence[str]) -> DataFrame:
    """Return one new run per domain, starting now and using the configured default settings."""
    max_run_id = warehouse.table(tables.RUNS).highest("run_id")
    runs = [
        (run_id, domain, datetime.now(UTC))
        for run_id, domain in enumerate(domains, start=max_run_id + 1)
    ]
    return create_literal_df(warehouse.spark, runs, tables.RUNS.columns)


def fetch_runs(
    warehouse: Warehouse, runs: DataFrame, transport: Transport = http_get
) -> DataFrame:
    """Send all requests for the given runs, archive each attempt, and return the runs' responses.

    Listings are fetched first because they identify the creatures to fetch. Responses are materialized before
    they are read, so a lost executor repeats only its own requests. Archived requests are never repeated.
    """
    settings = warehouse.settings
    archive = warehouse.table(tables.RESPONSES)
    # Prune archive partitions that predate these runs, allowing one day for clock drift.
    since = runs.agg(date_sub(utc_date(least(F.min("started_at"), now())), 1)).first()[
        0
    ]

    def read_responses(*sources: str) -> DataFrame:
        return (
            read_archive(warehouse, sources, since)
            .join(runs, "run_id", "left_semi")
            .select(*tables.RESPONSES.columns)
        )

    def fetch_missing(requests_df: DataFrame) -> None:
        with Scratch(warehouse.spark) as scratch:
            attempts = scratch.keep(
                fetch(
                    requests_df.join(read_responses(), _REQUEST_COLUMNS, "left_anti"),
                    settings.fetch,
                    transport,
                )
            )
            max_id = archive.highest("response_id")
            archive.append(
                with_serial_ids(
                    attempts,
                    "response_id",
                    [*_REQUEST_COLUMNS, "attempt"],
                    above=max_id,
                )
            )

    run_concurrently(
        warehouse.spark,
        lambda: merge.insert_absent(warehouse.table(tables.RUNS), runs),
        lambda: record_rejected_targets(warehouse, runs),
    )
    fetch_missing(_build_initial_requests(runs, settings.feeds))

    listings = read_responses(tables.CREATURE_LISTING)
    detail_requests = (
        requests.build_detail_requests(listings, runs, settings.feeds)
        .select("run_id", "url")
        .distinct()
    )
    run_concurrently(
        warehouse.spark,
        lambda: fetch_missing(
            _to_request_rows(
                detail_requests,
                tables.CREATURE_DETAIL,
                settings.fetch.creature_attempts,
            )
        ),
        lambda: record_failed_listings(warehouse, listings),
    )
    return read_responses()


def archive_responses(warehouse: Warehouse, responses: DataFrame) -> None:
    """Archive each response once, unmodified, partitioned by source and fetch date."""
    with Scratch(warehouse.spark) as scratch:
        merge.insert_absent(warehouse.table(tables.RESPONSES), scratch.keep(responses))


def read_archive(
    warehouse: Warehouse, sources: Sequence[str] = (), since: date | None = None
) -> DataFrame:
    """Read archived responses, optionally pruning partitions by source and inclusive UTC start date."""
    responses = warehouse.scan(tables.RESPONSES)
    if sources:
        responses = responses.filter(col("feed").isin(*sources))
    if since:
        responses = responses.filter(col("fetch_date") >= since)
    return responses.select(*tables.RESPONSES.columns)


def record_rejected_targets(warehouse: Warehouse, runs: DataFrame) -> None:
    """Record the game runs whose target list cannot be parsed."""
    rejected = find_rejected_target_lists(runs, warehouse.settings.feeds)
    merge.insert_absent(warehouse.table(tables.REJECTED_TARGET_LISTS), rejected)


def record_failed_listings(warehouse: Warehouse, responses: DataFrame) -> None:
    """Record the creature listings that cannot be parsed."""
    merge.insert_absent(
        warehouse.table(tables.FAILED_LISTINGS),
        requests.find_failed_listings(responses),
    )


def _build_initial_requests(runs: DataFrame, feeds: FeedConfig) -> DataFrame:
    coordinates = {
        f"req_{name}": col(name).try_cast("double")
        for name in ("latitude", "longitude")
    }
    return union_all(
        [
            _to_request_rows(
                requests.build_forecast_requests(runs, feeds).withColumns(coordinates),
                tables.FORECAST,
            ),
            _to_request_rows(requests.build_app_requests(runs, feeds)),
            _to_request_rows(
                requests.build_listing_requests(runs, feeds), tables.CREATURE_LISTING
            ),
        ]
    )


def _to_request_rows(
    requests_df: DataFrame, source: str | None = None, max_attempts: int = 1
) -> DataFrame:
    """Project requests of any type onto the common request schema, filling missing columns with nulls."""
    return requests_df.select(
        "run_id",
        (lit(source) if source else col("source")).alias("source"),
        col("url").alias("endpoint"),
        *(
            (
                name
                if name in requests_df.columns
                else lit(None).cast(sql_type).alias(name)
            )
            for name, sql_type in _REQUEST_DETAIL_COLUMNS.items()
        ),
        lit(max_attempts).alias("attempts"),
    )
