"""Load multiple domains in one call and record the outcome of each run."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from feedmill.plans import creatures, games, intake, weather
from feedmill.plans.outcomes import get_load_outcomes
from feedmill.scratch import materialize_result
from feedmill.session import run_concurrently
from feedmill.sources import tables
from feedmill.warehouse import Warehouse, merge


def ingest_domains(
    warehouse: Warehouse,
    runs: DataFrame,
    responses: DataFrame,
    domains: Sequence[str] = tuple(tables.DOMAIN_SOURCES),
) -> DataFrame:
    """Load the domains concurrently, then upsert and return the outcome of each of their runs.

    A failed run does not block the others. Loading batches in any order gives the same tables as a single batch.
    """

    def load_creatures() -> None:
        intake.record_failed_listings(warehouse, responses)
        creatures.ingest(warehouse, responses, write=merge.keep_earliest)

    loaders = {
        tables.WEATHER: lambda: weather.ingest(
            warehouse, responses, write=merge.keep_earliest
        ),
        tables.GAMES: lambda: games.ingest(
            warehouse, responses, runs, write=merge.keep_latest
        ),
        tables.CREATURES: load_creatures,
    }
    run_concurrently(
        warehouse.spark,
        *(loader for domain, loader in loaders.items() if domain in domains)
    )
    outcomes = materialize_result(
        get_load_outcomes(warehouse, runs.filter(col("domain").isin(*domains)))
    )
    merge.upsert(warehouse.table(tables.RUN_OUTCOMES), outcomes)
    return outcomes


def get_runs_to_process(
    runs: DataFrame, responses: DataFrame, processed_runs: DataFrame
) -> DataFrame:
    """Return the runs that appear in ``responses`` or are not yet in ``processed_runs``."""
    unchanged_runs = processed_runs.select("run_id").join(
        responses.select("run_id").distinct(), "run_id", "left_anti"
    )
    return runs.join(unchanged_runs, "run_id", "left_anti")
