"""Landing zones for data awaiting ingestion.

Each delivery is an ``arrival-*`` subdirectory. It is written to a staging path and then renamed into
place, so readers never see a partial delivery.
"""

from collections.abc import Iterator, Sequence
from uuid import uuid4

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import lit, pmod, xxhash64

from feedmill import files
from feedmill.operators.frames import create_literal_df
from feedmill.scratch import Scratch
from feedmill.session import unsorted_writes
from feedmill.warehouse import TableSpec

# The default JSON format would truncate timestamps to milliseconds.
_WRITE_OPTIONS = {
    "json": {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "timeZone": "UTC"},
    "parquet": {"compression": "zstd"},
}
# Fail on malformed records instead of reading them as all-null rows.
_READ_OPTIONS = {"json": {"mode": "FAILFAST", "timeZone": "UTC"}, "parquet": {}}


class Landing:
    """A landing directory for one table, in JSON Lines or Parquet format."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        spec: TableSpec,
        file_format: str = "json",
    ):
        self.spark = spark
        self.folder = files.qualify_path(spark, folder)
        self.spec = spec
        self.file_format = file_format
        self._arrivals = f"{self.folder}/arrival-*"

    def deliver(self, df: DataFrame) -> None:
        """Write ``df`` to the landing zone as one atomic delivery."""
        with Scratch(self.spark, f"{self.folder}/_incoming") as scratch:
            staging_path = scratch.new_path()
            self._writer(df.select(*self.spec.columns)).save(staging_path)
            files.move(self.spark, staging_path, f"{self.folder}/arrival-{uuid4().hex}")

    def deliver_in_parts(
        self, df: DataFrame, name: str, key_cols: Sequence[str], num_parts: int
    ) -> Iterator[int]:
        """Hash-partition ``df`` by ``key_cols`` and deliver one part at a time, yielding each part's index.

        Used to replay a stored table incrementally through a stream. The input is read only once,
        and parts already delivered under the same ``name`` are skipped.
        """
        part_col = pmod(xxhash64(*key_cols), lit(num_parts)).alias("part")
        with Scratch(self.spark, f"{self.folder}/_incoming") as scratch:
            staging_path = scratch.new_path()
            with unsorted_writes(df.sparkSession):
                self._writer(df.select(*self.spec.columns, part_col)).partitionBy(
                    "part"
                ).save(staging_path)
            for index in range(num_parts):
                src, dst = (
                    f"{staging_path}/part={index}",
                    f"{self.folder}/arrival-{name}-{index + 1}-of-{num_parts}",
                )
                if not files.exists(self.spark, src):
                    self._writer(df.limit(0)).save(src)
                if not files.exists(self.spark, dst):
                    files.move(self.spark, src, dst)
                yield index

    def read(self) -> DataFrame:
        """Read all landed data using the declared schema."""
        if not files.glob_exists(self.spark, self._arrivals):
            return create_literal_df(self.spark, [], self.spec.columns)
        reader = self.spark.read.format(self.file_format).schema(self.spec.schema)
        return reader.options(**_READ_OPTIONS[self.file_format]).load(self._arrivals)

    def stream(self) -> DataFrame:
        """Read landed data as a stream. Each micro-batch takes all pending files, so deliveries are never split.

        ``maxFileAge`` is effectively disabled because renamed files keep their possibly old modification times.
        """
        reader = self.spark.readStream.format(self.file_format).schema(self.spec.schema)
        return reader.options(
            maxFileAge="36500d", **_READ_OPTIONS[self.file_format]
        ).load(self._arrivals)

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        return df.write.format(self.file_format).options(
            **_WRITE_OPTIONS[self.file_format]
        )
