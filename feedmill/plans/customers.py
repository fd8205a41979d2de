"""Load the customer CSV file and publish the customer summary model."""

from feedmill.customers import models, tables
from feedmill.sources.csv_files import read_csv
from feedmill.sources.snapshot import Snapshot
from feedmill.warehouse import Preview, Warehouse

MODEL_TABLES = (tables.CUSTOMER_SUMMARY,)


def load(warehouse: Warehouse, csv_path: str) -> None:
    """Overwrite the raw table from the CSV file, and record rows with an unparseable flag as rejected.

    A malformed file leaves both tables unchanged.
    """
    customers_df = warehouse.publish(
        tables.RAW_CUSTOMERS, read_csv(warehouse.spark, csv_path, tables.RAW_CUSTOMERS)
    )
    warehouse.publish(
        tables.REJECTED_CUSTOMERS, models.get_rejected_records(customers_df)
    )


def publish(warehouse: Warehouse | Preview, raw: Warehouse | Snapshot) -> None:
    """Run a full refresh of the customer summary model."""
    warehouse.publish(
        tables.CUSTOMER_SUMMARY, models.summary(raw.read(tables.RAW_CUSTOMERS))
    )
