"""Table and partition specifications."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql import Column
from pyspark.sql.functions import pmod, trunc, xxhash64

from feedmill.functions.clock import utc_month
from feedmill.quality.checks import Check

MODELS_NAMESPACE = "analytics"


@dataclass(frozen=True)
class Partition:
    """A partition column and the expression that derives its value from a row."""

    name: str
    sql_type: str
    derive: Callable[[], Column]


def by_month(timestamp_column: str) -> tuple[Partition, ...]:
    """Partition by the UTC month of a timestamp column."""
    return (Partition("month", "date", lambda: utc_month(timestamp_column)),)


def by_month_of_date(date_column: str) -> tuple[Partition, ...]:
    """Partition by the month of a date column."""
    return (Partition("month", "date", lambda: trunc(date_column, "month")),)


def schema_ddl(columns: Mapping[str, str]) -> str:
    """Format column names and types as a DDL schema string."""
    return ", ".join(f"`{name}` {sql_type}" for name, sql_type in columns.items())


@dataclass(frozen=True, eq=False)
class TableSpec:
    """A table's schema, partitioning, constraints and data quality checks.

    Attributes:
        namespace: The default namespace. Settings can override both this and the table name.
        columns: SQL types by column name, in order.
        key: The primary key columns. The key must determine a row's partition.
        required: Columns that must be non-null on load, in addition to the key.
        max_lengths: Maximum string lengths allowed on load, in code points.
        defaults: SQL default expressions for values that a load omits.
        bookkeeping: Internal metadata columns used by loads and excluded from regular reads.
        entity: The shard key: columns that identify a row's location, app or creature.
        serial: Whether the key is an increasing ID whose high-water mark is stored alongside the table.
        meanings: Column descriptions by name, stored as column comments. Unknown names are ignored.
        checks: Data quality checks that run after publishing. They never block a write.
    """

    namespace: str
    name: str
    description: str
    columns: Mapping[str, str]
    key: tuple[str, ...] = ()
    required: tuple[str, ...] = ()
    max_lengths: Mapping[str, int] = field(default_factory=dict)
    defaults: Mapping[str, str] = field(default_factory=dict)
    bookkeeping: Mapping[str, str] = field(default_factory=dict)
    partitions: tuple[Partition, ...] = ()
    entity: tuple[str, ...] = ()
    serial: bool = False
    meanings: Mapping[str, str] = field(default_factory=dict)
    checks: tuple[Check, ...] = ()

    @property
    def schema(self) -> str:
        """The declared columns as a DDL schema string."""
        return schema_ddl(self.columns)

    @property
    def partition_names(self) -> list[str]:
        """The partition column names, outermost first."""
        return [partition.name for partition in self.partitions]

    @property
    def stored_columns(self) -> dict[str, str]:
        """The declared, bookkeeping and partition columns."""
        partition_columns = {
            partition.name: partition.sql_type for partition in self.partitions
        }
        return {**self.columns, **self.bookkeeping, **partition_columns}

    def sharded(self, num_shards: int) -> "TableSpec":
        """Return this spec with an added hash partition column. An entity maps to the same shard in every table."""
        if num_shards <= 1 or not self.entity:
            return self
        shard = Partition(
            f"shard_of_{num_shards}",
            "int",
            lambda: pmod(xxhash64(*self.entity), num_shards).cast("int"),
        )
        return replace(self, partitions=(*self.partitions, shard))

    def needs_value(self, column: str) -> bool:
        """Return whether the column must be non-null on load."""
        return column in self.key or column in self.required
