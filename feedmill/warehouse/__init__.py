"""Table specs and write operations for Parquet tables in the Spark catalog."""

from feedmill.warehouse.catalog import (
    LoadUnfinished,
    Preview,
    Warehouse,
    open_warehouse,
    work_items,
)
from feedmill.warehouse.spec import Partition, TableSpec, by_month, by_month_of_date
from feedmill.warehouse.table import Table

__all__ = [
    "LoadUnfinished",
    "Partition",
    "Preview",
    "Table",
    "TableSpec",
    "Warehouse",
    "by_month",
    "by_month_of_date",
    "open_warehouse",
    "work_items",
]
