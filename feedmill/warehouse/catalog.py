"""Table catalog and load-state tracking for a deployment."""

import re
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime
from uuid import uuid4

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import explode, lit, xxhash64

from feedmill import files
from feedmill.scratch import Scratch, get_shared_root
from feedmill.settings import Settings
from feedmill.warehouse.spec import TableSpec
from feedmill.warehouse.table import Table

LOADING, READY = "loading", "ready"


class LoadUnfinished(RuntimeError):
    """Raised when a load has started but not completed, so its tables may be inconsistent."""


def work_items(input_keys: DataFrame, target_specs: Sequence[TableSpec]) -> DataFrame:
    """Build a manifest for ``Warehouse.loading``: a hash of each input row and the names of its target tables."""
    targets = lit([spec.name for spec in target_specs])
    return input_keys.select(
        xxhash64(*input_keys.columns).alias("input"), targets.alias("targets")
    )


class Warehouse:
    """Resolves table specs to their configured names and storage locations."""

    def __init__(self, spark: SparkSession, settings: Settings):
        self.spark = spark
        self.settings = settings
        self.root = files.qualify_path(spark, settings.warehouse)
        self._opened: dict[TableSpec, Table] = {}

    def table(self, spec: TableSpec) -> Table:
        """Open a table for writing, creating it and its namespace if needed and completing any interrupted rewrite."""
        table = self._open(spec)
        table.finish_pending_rewrite()
        return table

    def scan(
        self, spec: TableSpec, partitions: Sequence[Row] | None = None
    ) -> DataFrame:
        """Read all stored columns of a table, optionally limited to the given partitions."""
        table = self._open(spec)
        if table.pending_rewrite():
            raise LoadUnfinished(
                f"a write to {table.name} has not finished; wait for its load or rerun it"
            )
        return table.scan(partitions)

    def read(
        self, spec: TableSpec, partitions: Sequence[Row] | None = None
    ) -> DataFrame:
        """Like ``scan``, but return only the declared columns."""
        return self.scan(spec, partitions).select(*spec.columns)

    def publish(
        self,
        spec: TableSpec,
        df: DataFrame,
        partitions: Sequence[Row] | None = None,
        compact: bool = True,
    ) -> DataFrame:
        """Overwrite a table, or only the given partitions, and return the written rows."""
        table = self.table(spec)
        if partitions is None or partitions:
            table.replace(df.select(*spec.columns), partitions, compact)
        return table.read(partitions)

    def folder(self, namespace: str) -> str:
        """Return the directory that contains a namespace's tables."""
        return f"{self.root}/{self._namespace(namespace)}"

    @contextmanager
    def loading(self, namespace: str, manifest: DataFrame) -> Iterator[None]:
        """Mark a namespace as loading, then as ready once no incomplete loads remain.

        ``manifest`` comes from ``work_items``. It is saved and listed in the state marker until the block succeeds.
        An interrupted load is cleared only by a later load that covers all of its work items.
        """
        pending = files.read_marker(
            self.spark, self._state_marker(namespace)
        ).splitlines()[1:]
        manifest_store = Scratch(
            self.spark, f"{self.folder(namespace)}/_feedmill/_loads"
        )
        path = manifest_store.new_path()
        manifest.write.parquet(path)
        self._set_unfinished(namespace, [*pending, path])
        yield

        def read_items(manifest_path: str) -> DataFrame:
            return (
                self.spark.read.schema(manifest.schema)
                .parquet(manifest_path)
                .select("input", explode("targets"))
            )

        self._set_unfinished(
            namespace,
            [
                p
                for p in pending
                if not read_items(p).subtract(read_items(path)).isEmpty()
            ],
        )
        manifest_store.discard()

    def load_state(self, namespace: str) -> str | None:
        """Return ``loading``, ``ready``, or None if the namespace was never loaded."""
        return (
            files.read_marker(self.spark, self._state_marker(namespace)).partition(" ")[
                0
            ]
            or None
        )

    def require_settled(self, namespace: str) -> None:
        """Raise ``LoadUnfinished`` if the namespace has an incomplete load."""
        if self.load_state(namespace) == LOADING:
            raise LoadUnfinished(
                f"a load of {namespace} has not finished; wait for it or rerun it"
            )

    def _open(self, spec: TableSpec) -> Table:
        if spec not in self._opened:
            namespace = self._namespace(spec.namespace)
            folder = self.folder(spec.namespace)
            name = _validate_identifier(self.settings.tables.get(spec.name, spec.name))
            self._opened[spec] = Table(
                self.spark, spec.sharded(self.settings.shards), namespace, name, folder
            )
        return self._opened[spec]

    def _set_unfinished(self, namespace: str, manifest_paths: list[str]) -> None:
        state = f"{LOADING if manifest_paths else READY} {datetime.now(UTC):%FT%TZ}"
        files.write_marker(
            self.spark,
            self._state_marker(namespace),
            "\n".join([state, *manifest_paths]),
        )

    def _state_marker(self, namespace: str) -> str:
        return f"{self.folder(namespace)}/_LOAD_STATE"

    def _namespace(self, default: str) -> str:
        return _validate_identifier(
            self.settings.namespace_prefix
            + self.settings.namespaces.get(default, default)
        )


class Preview:
    """A dry-run substitute for ``Warehouse`` that holds built models as lazy DataFrames instead of writing them."""

    def __init__(
        self, spark: SparkSession, settings: Settings = Settings(warehouse="")
    ):
        self.spark = spark
        self.settings = settings
        self._models: dict[TableSpec, DataFrame] = {}

    def publish(
        self,
        spec: TableSpec,
        df: DataFrame,
        partitions: Sequence[Row] | None = None,
        compact: bool = True,
    ) -> DataFrame:
        """Register a model. No files are written, so ``partitions`` and ``compact`` are ignored."""
        self._models[spec] = df.select(*spec.columns)
        return self._models[spec]

    def read(self, spec: TableSpec) -> DataFrame:
        """Return the lazy DataFrame for a model published to this preview."""
        return self._models[spec]


def open_warehouse(spark: SparkSession, settings: Settings | None = None) -> Warehouse:
    """Open the configured warehouse or, without settings, a new sandbox in the cluster's shared directory."""
    if settings is None:
        name = f"sandbox_{uuid4().hex[:12]}"
        settings = Settings(
            warehouse=f"{get_shared_root(spark)}/{name}", namespace_prefix=f"{name}_"
        )
    return Warehouse(spark, settings)


def _validate_identifier(name: str) -> str:
    if not re.fullmatch(r"[A-Za-z]\w*", name, re.ASCII):
        raise ValueError(
            f"{name!r} must start with a letter and hold only letters, digits and underscores"
        )
    return name
