"""Materialize intermediate results on shared storage so they survive executor loss."""

from collections.abc import Callable
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from feedmill import files


def get_shared_root(spark: SparkSession) -> str:
    """Return the checkpoint directory, falling back to a directory in the session's warehouse."""
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    return (
        checkpoint_dir
        or f"{spark.conf.get('spark.sql.warehouse.dir')}/feedmill-scratch"
    )


class Scratch:
    """A uniquely named temporary directory for results that are read more than once.

    When used as a context manager, it deletes only its own directory on exit. Otherwise the directory
    remains until the cluster expires it, so lazily returned results stay readable.
    """

    def __init__(self, spark: SparkSession, parent_dir: str | None = None):
        self._spark = spark
        self._folder = f"{parent_dir or get_shared_root(spark)}/scratch-{uuid4().hex}"

    def new_path(self) -> str:
        """Return a unique path inside the scratch directory."""
        return f"{self._folder}/{uuid4().hex}"

    def keep(self, df: DataFrame) -> DataFrame:
        """Write ``df`` to Parquet and read it back, truncating its lineage and providing size statistics."""
        path = self.new_path()
        df.write.parquet(path, compression="zstd")
        return self._spark.read.schema(df.schema).parquet(path)

    def discard(self) -> None:
        """Delete the scratch directory. DataFrames returned by ``keep`` can no longer be read."""
        fs, path = files.get_filesystem_and_path(self._spark, self._folder)
        fs.delete(path, True)

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *_exc_info) -> None:
        self.discard()


def materialize_result(df: DataFrame) -> DataFrame:
    """Materialize a job's result in a separate directory so its intermediate results can be deleted."""
    return Scratch(df.sparkSession).keep(df)


def run_with_scratch(
    transform: Callable[..., DataFrame], *input_dfs: DataFrame
) -> DataFrame:
    """Materialize and return ``transform(*input_dfs, scratch)``, cleaning up its intermediate results."""
    with Scratch(input_dfs[0].sparkSession) as scratch:
        return materialize_result(transform(*input_dfs, scratch))
