"""Load creature documents and publish the creature models."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, Row

from feedmill.creatures import documents, models, tables
from feedmill.scratch import Scratch
from feedmill.session import run_concurrently
from feedmill.sources.responses import select_response_metadata
from feedmill.sources.snapshot import Snapshot
from feedmill.sources.tables import CREATURE_DETAIL
from feedmill.warehouse import Preview, TableSpec, Warehouse, merge, work_items

RAW_TABLES = (tables.CREATURES, tables.TYPES, tables.STATS, tables.ABILITIES)
MODEL_TABLES = (
    tables.BASE_MODEL,
    tables.TYPE_PIVOT,
    tables.STAT_PIVOT,
    tables.ABILITIES_MODEL,
    tables.SUMMARY,
)


def ingest(
    warehouse: Warehouse,
    responses: DataFrame,
    into: Sequence[TableSpec] = RAW_TABLES,
    write: Callable = merge.insert_absent,
) -> list[Row]:
    """Load creatures, types, stats and abilities from every run that has no invalid documents.

    Each response body is parsed and validated once, before the first write. Returns the affected partitions.
    """
    load_items = work_items(select_response_metadata(responses, CREATURE_DETAIL), into)
    with warehouse.loading(tables.NAMESPACE, load_items), Scratch(
        warehouse.spark
    ) as scratch:
        parsed_df = scratch.keep(documents.parse_documents(responses))
        accepted_df = documents.accepted(
            parsed_df, scratch.keep(record_skips_and_rejections(warehouse, parsed_df))
        )

        def load_table(spec: TableSpec) -> list[Row]:
            return write(
                warehouse.table(spec),
                documents.extract_table_rows(accepted_df, spec),
                documents.LOAD_ORDER,
            )

        affected_partitions = run_concurrently(
            warehouse.spark, *(partial(load_table, spec) for spec in into)
        )
    return sorted(set().union(*affected_partitions))


def record_skips_and_rejections(
    warehouse: Warehouse, parsed_df: DataFrame
) -> DataFrame:
    """Record skipped fetches and invalid documents, and return the ``run_id`` of every rejected run.

    Earlier rejections are included, so a run remains rejected even if only its valid documents are resubmitted.
    """
    unloaded_table = warehouse.table(tables.UNLOADED_RESPONSES)
    merge.insert_absent(unloaded_table, documents.get_unloaded_responses(parsed_df))
    return documents.get_rejected_runs(unloaded_table.read())


def publish(warehouse: Warehouse | Preview, raw: Warehouse | Snapshot) -> None:
    """Run a full refresh of the five creature models."""
    _publish(warehouse, raw.read, touched=None)


def publish_incremental(warehouse: Warehouse, touched: Sequence[Row]) -> None:
    """Overwrite only the partitions affected by a load. This is safe because no model combines creatures."""
    if touched:
        _publish(warehouse, partial(warehouse.read, partitions=touched), touched)


def _publish(
    warehouse: Warehouse | Preview, read_table: Callable, touched: Sequence[Row] | None
) -> None:
    publish_model = partial(warehouse.publish, partitions=touched)
    model_dfs = run_concurrently(
        warehouse.spark,
        lambda: publish_model(
            tables.BASE_MODEL, models.build_base_model(read_table(tables.CREATURES))
        ),
        lambda: publish_model(
            tables.TYPE_PIVOT, models.pivot_types(read_table(tables.TYPES))
        ),
        lambda: publish_model(
            tables.STAT_PIVOT, models.pivot_stats(read_table(tables.STATS))
        ),
        lambda: publish_model(
            tables.ABILITIES_MODEL,
            models.build_abilities_model(read_table(tables.ABILITIES)),
        ),
    )
    publish_model(tables.SUMMARY, models.summary(*model_dfs))
