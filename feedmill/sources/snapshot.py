"""Read external table snapshots stored as ``<folder>/<table>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from feedmill import files
from feedmill.sources.tables import RESPONSES
from feedmill.warehouse import TableSpec


class Snapshot:
    """A read-only directory of tables, each stored as a Parquet file or directory."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder).rstrip("/")

    def holds(self, spec: TableSpec) -> bool:
        """Return whether the table exists in the snapshot."""
        return files.exists(self.spark, self._path(spec))

    def read(self, spec: TableSpec) -> DataFrame:
        """Read a table using its declared schema. Columns missing from the files are null."""
        return (
            self.spark.read.schema(spec.schema)
            .parquet(self._path(spec))
            .select(*spec.columns)
        )

    def responses(self) -> DataFrame:
        """Read the responses table. Callers parse bodies in the scan stage, so they are never shuffled."""
        return self.read(RESPONSES)

    def _path(self, spec: TableSpec) -> str:
        return f"{self.folder}/{spec.name}.parquet"
