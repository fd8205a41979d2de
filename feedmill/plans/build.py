"""Publish domain models and run their declared data quality checks."""

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    lit,
    map_from_arrays,
    try_element_at,
)

from feedmill.creatures import tables as creature_tables
from feedmill.customers import tables as customer_tables
from feedmill.games import tables as game_tables
from feedmill.operators.frames import create_literal_df, union_all
from feedmill.plans import creatures, customers, games, weather
from feedmill.quality.checks import run_checks
from feedmill.session import run_concurrently
from feedmill.sources.snapshot import Snapshot
from feedmill.warehouse import Partition, Preview, TableSpec, Warehouse
from feedmill.warehouse.spec import MODELS_NAMESPACE
from feedmill.weather import tables as weather_tables

CHECK_RESULTS = TableSpec(
    MODELS_NAMESPACE,
    "check_results",
    "The latest outcome of every declared check.",
    columns={
        "table_name": "string",
        "column_name": "string",
        "check_name": "string",
        "failures": "bigint",
        "passed": "boolean",
    },
    key=("table_name", "column_name", "check_name"),
    partitions=(Partition("table_name", "string", partial(col, "table_name")),),
)


@dataclass(frozen=True)
class Domain:
    """Models that are built together from one raw namespace, or from ``snapshot`` if one is given."""

    namespace: str
    publish: Callable[[Warehouse | Preview, Warehouse | Snapshot], None]
    models: Sequence[TableSpec]
    checked_inputs: Sequence[TableSpec] = ()
    snapshot: Snapshot | None = None

    def reading(self, snapshot: Snapshot | None) -> "Domain":
        """Return a copy of this domain that reads its raw tables directly from ``snapshot``."""
        return replace(self, snapshot=snapshot)


CUSTOMERS = Domain(customer_tables.NAMESPACE, customers.publish, customers.MODEL_TABLES)
WEATHER = Domain(weather_tables.NAMESPACE, weather.publish, weather.MODEL_TABLES)
GAMES = Domain(game_tables.NAMESPACE, games.publish, games.MODEL_TABLES)
CREATURES = Domain(
    creature_tables.NAMESPACE,
    creatures.publish,
    creatures.MODEL_TABLES,
    creatures.RAW_TABLES,
)
DOMAINS = {
    "customers": CUSTOMERS,
    "weather": WEATHER,
    "games": GAMES,
    "creatures": CREATURES,
}


def publish(warehouse: Warehouse | Preview, *domains: Domain) -> None:
    """Run a full refresh of the domains' models. Fails if an upstream load is incomplete."""
    for domain in domains:
        if domain.snapshot is None:
            warehouse.require_settled(domain.namespace)
    steps = (
        partial(domain.publish, warehouse, domain.snapshot or warehouse)
        for domain in domains
    )
    run_concurrently(warehouse.spark, *steps)


def run_domain_checks(warehouse: Warehouse | Preview, *domains: Domain) -> DataFrame:
    """Run the domains' checks on the published tables, then save and return the report.

    A failed check is recorded in the report. It does not stop other checks or roll back any table.
    """
    check_targets = [
        (spec.name, source.read(spec), spec.checks)
        for domain in domains
        for source, specs in (
            (domain.snapshot or warehouse, domain.checked_inputs),
            (warehouse, domain.models),
        )
        for spec in specs
    ]
    checked_tables = [Row(table_name=name) for name, _, _ in check_targets]
    return warehouse.publish(CHECK_RESULTS, run_checks(check_targets), checked_tables)


def publish_and_check(warehouse: Warehouse | Preview, *domains: Domain) -> DataFrame:
    """Publish the domains' models, run their checks and return the report."""
    publish(warehouse, *domains)
    return run_domain_checks(warehouse, *domains)


def read_check_report(warehouse: Warehouse, domain_names: Iterable[str]) -> DataFrame:
    """Return the latest check results for the given domains, with an added ``domain`` column."""
    domain_by_table = {
        spec.name: name
        for name in domain_names
        for spec in (*DOMAINS[name].models, *DOMAINS[name].checked_inputs)
    }
    domain = try_element_at(
        map_from_arrays(
            lit(list(domain_by_table)), lit(list(domain_by_table.values()))
        ),
        "table_name",
    )
    return (
        warehouse.read(CHECK_RESULTS)
        .select(domain.alias("domain"), "*")
        .filter(col("domain").isNotNull())
    )


def dictionary(warehouse: Warehouse, *domains: Domain) -> DataFrame:
    """Build a data dictionary with each published model column's type, description, checks and non-null count."""
    column_records, count_dfs = [], []
    for spec in (spec for domain in domains for spec in domain.models):
        df = warehouse.read(spec)
        for field in df.schema:
            checks = ",".join(
                sorted(
                    check.name for check in spec.checks if check.column == field.name
                )
            )
            type_and_comment = field.dataType.simpleString(), field.metadata.get(
                "comment"
            )
            column_records.append(
                (spec.name, field.name, *type_and_comment, checks or None)
            )
        non_null_counts_sql = ", ".join(
            f"'{name}', count(`{name}`)" for name in df.columns
        )
        count_dfs.append(
            df.selectExpr(
                f"'{spec.name}' AS model",
                "count(*) AS row_count",
                f"map({non_null_counts_sql}) AS filled",
            )
        )
    schema = dict.fromkeys(
        ("model", "column_name", "data_type", "description", "checks"), "string"
    )
    columns_df = create_literal_df(warehouse.spark, column_records, schema).join(
        union_all(count_dfs), "model"
    )
    return columns_df.select(
        *schema, "row_count", col("filled")[col("column_name")].alias("filled_rows")
    )


def build_model_overview(
    warehouse: Warehouse, report: DataFrame, *domains: Domain
) -> DataFrame:
    """Return the row count, check count and failed check count for each published model."""
    row_counts = union_all(
        warehouse.read(spec).select(
            lit(spec.name).alias("model"), count("*").alias("row_count")
        )
        for domain in domains
        for spec in domain.models
    )
    check_counts = report.groupBy(col("table_name").alias("model")).agg(
        count("*").cast("int").alias("checks"),
        count_if(~col("passed")).cast("int").alias("failed_checks"),
    )
    return row_counts.join(check_counts, "model", "left").fillna(0)
