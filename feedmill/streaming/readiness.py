"""Readiness tracking for game runs. A run is ready once every request has a loaded and logged response."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when
from pyspark.sql.streaming import StreamingQuery

from feedmill.games.tables import NAMESPACE
from feedmill.plans import games
from feedmill.plans.loads import get_runs_to_process
from feedmill.scratch import Scratch
from feedmill.sources.requests import build_app_requests
from feedmill.sources.tables import GAMES, RUNS
from feedmill.sources.targets import find_rejected_target_lists
from feedmill.streaming.runner import start
from feedmill.warehouse import TableSpec, Warehouse, by_month, merge

_REQUEST_KEY = ["run_id", "appid", "source"]

LOGGED_REQUESTS = TableSpec(
    NAMESPACE,
    "logged_requests",
    "Each request of a game run that has a log row, with the time of its first answer.",
    columns={
        "run_id": "bigint",
        "appid": "bigint",
        "source": "string",
        "started_at": "timestamp",
        "answered_at": "timestamp",
    },
    key=tuple(_REQUEST_KEY),
    partitions=by_month("started_at"),
)

RUN_STATES = TableSpec(
    NAMESPACE,
    "game_run_states",
    "Whether each game run is rejected, waiting for responses or ready.",
    columns={
        "run_id": "bigint",
        "requests": "bigint",
        "logged": "bigint",
        "state": "string",
        "answered_at": "timestamp",
    },
    key=("run_id",),
    bookkeeping={"started_at": "timestamp"},
    partitions=by_month("started_at"),
)


def watch_game_runs(
    warehouse: Warehouse, responses: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Load and log game responses, and update the state of each game run in the warehouse.

    A request is counted only after all ingestion writes for its batch complete, so a later batch cannot mark a
    partially written run as ready. A run's responses may span batches, but the run must be stored before they arrive.
    """

    def process_batch(batch: DataFrame, _batch_id: int) -> None:
        game_runs = warehouse.read(RUNS).filter(col("domain") == GAMES)
        states_table = warehouse.table(RUN_STATES)
        with Scratch(warehouse.spark) as scratch:
            runs = scratch.keep(
                get_runs_to_process(game_runs, batch, states_table.read())
            )
            games.ingest(warehouse, batch, runs, write=merge.keep_latest)

            request_keys = build_app_requests(runs, warehouse.settings.feeds).select(
                *_REQUEST_KEY
            )
            requests = request_keys.join(runs.select("run_id", "started_at"), "run_id")
            first_responses = batch.groupBy(*_REQUEST_KEY).agg(
                F.min("fetched_at").alias("answered_at")
            )
            log_table = warehouse.table(LOGGED_REQUESTS)
            merge.keep_earliest(
                log_table,
                scratch.keep(requests.join(first_responses, _REQUEST_KEY)),
                ["answered_at"],
            )

            rejected = find_rejected_target_lists(runs, warehouse.settings.feeds)
            run_states = compute_run_states(
                runs, rejected, requests, log_table.read(log_table.partitions_of(runs))
            )
            merge.upsert(states_table, scratch.keep(run_states))

    return start(warehouse, "game_runs", responses, process_batch, every)


def compute_run_states(
    runs: DataFrame, rejected: DataFrame, requests: DataFrame, logged: DataFrame
) -> DataFrame:
    """Return each run's expected and logged request counts, its state and, if ready, its completion time."""
    run_counts = (
        runs.select("run_id", "started_at")
        .join(rejected.select("run_id", "bad_token"), "run_id", "left")
        .join(
            requests.groupBy("run_id").agg(count("*").alias("requests")),
            "run_id",
            "left",
        )
        .join(
            logged.groupBy("run_id").agg(
                count("*").alias("logged"), F.max("answered_at").alias("answered_at")
            ),
            "run_id",
            "left",
        )
        .fillna({"requests": 0, "logged": 0})
    )
    is_complete = col("logged") == col("requests")
    state = (
        when(col("bad_token").isNotNull(), "rejected")
        .when(is_complete, "ready")
        .otherwise("waiting")
    )
    return run_counts.withColumns(
        {"state": state, "answered_at": when(is_complete, col("answered_at"))}
    )
