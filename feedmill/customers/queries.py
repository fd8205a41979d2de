"""Run the customer job against a directory of stored tables."""

from pyspark.sql import DataFrame, SparkSession

from feedmill.customers.tables import CUSTOMER_SUMMARY, RAW_CUSTOMERS
from feedmill.plans import build, customers
from feedmill.scratch import Scratch
from feedmill.settings import Settings
from feedmill.sources.csv_files import write_csv
from feedmill.sources.snapshot import Snapshot
from feedmill.warehouse import Warehouse, open_warehouse


def customer_summary(
    spark: SparkSession, data_dir: str, settings: Settings | None = None
) -> DataFrame:
    """Load the stored customer records via CSV, then publish, validate and return the model."""
    warehouse = open_warehouse(spark, settings)
    export_and_load_customers(warehouse, Snapshot(spark, data_dir))
    build.publish_and_check(warehouse, build.CUSTOMERS)
    return warehouse.read(CUSTOMER_SUMMARY)


def export_and_load_customers(warehouse: Warehouse, snapshot: Snapshot) -> None:
    """Export a snapshot's customer records to CSV and ingest them with the standard customer loader."""
    with Scratch(warehouse.spark) as scratch:
        path = scratch.new_path()
        write_csv(snapshot.read(RAW_CUSTOMERS), path)
        customers.load(warehouse, path)
