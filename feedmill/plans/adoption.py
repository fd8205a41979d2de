"""Bootstrap a warehouse from externally stored raw tables."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import SparkSession

from feedmill.games.tables import APP_DETAILS
from feedmill.plans.games import get_current_details
from feedmill.session import run_concurrently
from feedmill.settings import Settings
from feedmill.sources.snapshot import Snapshot
from feedmill.warehouse import TableSpec, Warehouse, merge, open_warehouse


def import_tables(
    warehouse: Warehouse, snapshot: Snapshot, specs: Sequence[TableSpec]
) -> None:
    """Import the given tables' rows that are missing from the warehouse. The snapshot is not modified."""

    def import_table(spec: TableSpec) -> None:
        merge.import_rows(
            warehouse.table(spec),
            (
                get_current_details(snapshot)
                if spec is APP_DETAILS
                else snapshot.read(spec)
            ),
        )

    run_concurrently(warehouse.spark, *(partial(import_table, spec) for spec in specs))


def open_with_copies(
    spark: SparkSession,
    data_dir: str,
    settings: Settings | None,
    specs: Sequence[TableSpec],
) -> tuple[Warehouse, Snapshot]:
    """Return a warehouse with writable copies of the given tables from ``data_dir``, and the source snapshot."""
    warehouse = open_warehouse(spark, settings)
    snapshot = Snapshot(spark, data_dir)
    import_tables(warehouse, snapshot, specs)
    return warehouse, snapshot
