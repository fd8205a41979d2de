"""Cross-domain model builds, data quality checks and profiles over a directory of stored tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from feedmill.creatures import models as creature_models
from feedmill.creatures import tables as creature_tables
from feedmill.customers.queries import export_and_load_customers
from feedmill.customers.tables import RAW_CUSTOMERS
from feedmill.games import tables as game_tables
from feedmill.games.models import build_catalogue
from feedmill.operators.frames import union_all
from feedmill.plans import build
from feedmill.plans.games import get_current_details
from feedmill.quality import checks
from feedmill.quality.profile import profile_columns
from feedmill.settings import Settings
from feedmill.sources.snapshot import Snapshot
from feedmill.sources.tables import DOMAIN_SOURCES, GAMES, RESPONSES
from feedmill.warehouse import Preview, TableSpec, Warehouse, open_warehouse
from feedmill.weather.tables import HOURLY


def build_all_models(
    spark: SparkSession, data_dir: str, settings: Settings | None = None
) -> DataFrame:
    """Load the customers, publish all 14 models, run all checks, and return one row per model."""
    warehouse, domains = _prepare_all_domains(spark, data_dir, settings)
    return build.build_model_overview(
        warehouse, build.publish_and_check(warehouse, *domains), *domains
    )


def model_dictionary(
    spark: SparkSession, data_dir: str, settings: Settings | None = None
) -> DataFrame:
    """Publish all 14 models, and list each column's type, description, declared checks and completeness."""
    warehouse, domains = _prepare_all_domains(spark, data_dir, settings)
    build.publish(warehouse, *domains)
    return build.dictionary(warehouse, *domains)


def check_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all 46 declared checks on a dry-run build from the stored tables, without writing anything."""
    snapshot = Snapshot(spark, data_dir)
    return build.publish_and_check(
        Preview(spark), *(domain.reading(snapshot) for domain in build.DOMAINS.values())
    )


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the failing entity ids for the not-null checks that can fail even on valid raw rows."""
    snapshot = Snapshot(spark, data_dir)
    base = creature_models.build_base_model(snapshot.read(creature_tables.CREATURES))
    stats = creature_models.pivot_stats(snapshot.read(creature_tables.STATS))
    nullable_columns = [
        (
            game_tables.CATALOGUE,
            "app_name",
            build_catalogue(get_current_details(snapshot)),
        ),
        (
            creature_tables.TYPE_PIVOT,
            "primary_type",
            creature_models.pivot_types(snapshot.read(creature_tables.TYPES)),
        ),
        (creature_tables.STAT_PIVOT, "total_stats", stats),
        (
            creature_tables.SUMMARY,
            "total_stats",
            base.join(stats, "creature_id", "left"),
        ),
    ]
    return union_all(
        _label_findings(
            checks.find_null_rows(df, column).select(*spec.key).toDF("entity_id"),
            spec,
            column,
        )
        for spec, column, df in nullable_columns
    )


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the duplicate values in the id columns of the stored tables, with their counts."""
    snapshot = Snapshot(spark, data_dir)
    id_columns = {
        RAW_CUSTOMERS: "customer_id",
        RESPONSES: "response_id",
        game_tables.APP_SNAPSHOTS: "appid",
        creature_tables.CREATURES: "id",
    }
    return union_all(
        _label_findings(
            checks.find_duplicate_values(snapshot.read(spec), column), spec, column
        )
        for spec, column in id_columns.items()
    )


def check_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored values that the models do not support, with their counts."""
    snapshot = Snapshot(spark, data_dir)
    accepted_values = [
        (game_tables.PLAYER_COUNTS, "source", [game_tables.CHART_READINGS_SOURCE]),
        (game_tables.FETCH_LOG, "source", DOMAIN_SOURCES[GAMES]),
        (creature_tables.STATS, "stat_name", creature_tables.STAT_NAMES),
        (creature_tables.TYPES, "slot", creature_tables.TYPE_SLOTS),
    ]
    string_cast = {"value": col("value").cast("string")}
    return union_all(
        _label_findings(
            checks.find_unexpected_values(
                snapshot.read(spec), column, values
            ).withColumns(string_cast),
            spec,
            column,
        )
        for spec, column, values in accepted_values
    )


def check_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the creature and app ids referenced by child and fact tables but missing from the parent tables."""
    snapshot = Snapshot(spark, data_dir)
    creature_parent = snapshot.read(creature_tables.CREATURES), "id"
    app_parent = snapshot.read(game_tables.APP_SNAPSHOTS), "appid"
    foreign_keys = [
        (creature_tables.TYPES, "creature_id", creature_parent),
        (creature_tables.STATS, "creature_id", creature_parent),
        (creature_tables.ABILITIES, "creature_id", creature_parent),
        (game_tables.PLAYER_COUNTS, "appid", app_parent),
        (game_tables.FETCH_LOG, "appid", app_parent),
    ]
    orphans = union_all(
        _label_findings(
            checks.find_orphan_values(snapshot.read(spec), column, *parent), spec
        )
        for spec, column, parent in foreign_keys
    )
    return orphans.toDF("table_name", "missing_id", "orphan_rows")


def approx_table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return null counts and approximate distinct counts for every column of the three largest raw tables."""
    snapshot = Snapshot(spark, data_dir)
    largest_tables = (game_tables.PLAYER_COUNTS, HOURLY, game_tables.FETCH_LOG)
    return union_all(
        _label_findings(profile_columns(snapshot.read(spec)), spec)
        for spec in largest_tables
    )


def _prepare_all_domains(
    spark: SparkSession, data_dir: str, settings: Settings | None
) -> tuple[Warehouse, list[build.Domain]]:
    """Load the customers and return the warehouse and all domains. The other domains read ``data_dir`` in place."""
    warehouse = open_warehouse(spark, settings)
    snapshot = Snapshot(spark, data_dir)
    export_and_load_customers(warehouse, snapshot)
    snapshot_domains = (
        domain.reading(snapshot)
        for domain in (build.WEATHER, build.GAMES, build.CREATURES)
    )
    return warehouse, [build.CUSTOMERS, *snapshot_domains]


def _label_findings(
    findings: DataFrame, spec: TableSpec, column: str | None = None
) -> DataFrame:
    labels = {"table_name": spec.name, "column_name": column}
    return findings.select(
        *(lit(value).alias(name) for name, value in labels.items() if value), "*"
    )
