"""Creature jobs and reports over a directory of stored tables.

Jobs that write take ``settings`` to configure the warehouse, namespaces and table names. Without
settings they run in a new sandbox. ``data_dir`` is never modified.
"""

from pyspark.sql import DataFrame, SparkSession

from feedmill.creatures import analyses, documents, models, tables
from feedmill.plans import build, creatures
from feedmill.plans.adoption import open_with_copies
from feedmill.scratch import Scratch, run_with_scratch
from feedmill.settings import Settings
from feedmill.sources.snapshot import Snapshot
from feedmill.warehouse import TableSpec, open_warehouse


def creature_ingest(
    spark: SparkSession, data_dir: str, settings: Settings | None = None
) -> DataFrame:
    """Incrementally load the documents into the four raw tables and return the full creatures table."""
    return _load(spark, data_dir, settings, *creatures.RAW_TABLES)


def creature_types_load(
    spark: SparkSession, data_dir: str, settings: Settings | None = None
) -> DataFrame:
    """Incrementally load only the types table and return the full table."""
    return _load(spark, data_dir, settings, tables.TYPES)


def creature_stats_load(
    spark: SparkSession, data_dir: str, settings: Settings | None = None
) -> DataFrame:
    """Incrementally load only the stats table and return the full table."""
    return _load(spark, data_dir, settings, tables.STATS)


def creature_abilities_load(
    spark: SparkSession, data_dir: str, settings: Settings | None = None
) -> DataFrame:
    """Incrementally load only the abilities table and return the full table."""
    return _load(spark, data_dir, settings, tables.ABILITIES)


def creature_run_validation(
    spark: SparkSession, data_dir: str, settings: Settings | None = None
) -> DataFrame:
    """Report whether each run passes validation, and record the violations of each invalid document."""
    parsed = _read_documents(spark, data_dir)
    validation_results = Scratch(spark).keep(
        parsed.select("is_document", *tables.UNLOADED_RESPONSES.columns)
    )
    creatures.record_skips_and_rejections(
        open_warehouse(spark, settings), validation_results
    )
    return documents.validate_runs(validation_results)


def unloaded_creature_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return skipped fetches and invalid documents with their reasons, for reporting to the feed owner."""
    return documents.get_unloaded_responses(_read_documents(spark, data_dir)).distinct()


def unapplied_stat_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stored stats that differ from newer documents because loads keep only the first value."""
    stored_stats = Snapshot(spark, data_dir).read(tables.STATS)
    return run_with_scratch(
        analyses.unapplied_corrections, stored_stats, _read_documents(spark, data_dir)
    )


def creature_models_build(
    spark: SparkSession, data_dir: str, settings: Settings | None = None
) -> DataFrame:
    """Publish and check the five models from the stored tables, and return the summary."""
    warehouse = open_warehouse(spark, settings)
    build.publish_and_check(
        warehouse, build.CREATURES.reading(Snapshot(spark, data_dir))
    )
    return warehouse.read(tables.SUMMARY)


def creatures_refresh(
    spark: SparkSession, data_dir: str, settings: Settings | None = None
) -> DataFrame:
    """Load the documents, publish and check the models, and return the summary."""
    warehouse, snapshot = open_with_copies(
        spark, data_dir, settings, creatures.RAW_TABLES
    )
    creatures.ingest(warehouse, snapshot.responses())
    build.publish_and_check(warehouse, build.CREATURES)
    return warehouse.read(tables.SUMMARY)


def creature_base_model(
    spark: SparkSession, data_dir: str, settings: Settings | None = None
) -> DataFrame:
    """Publish and return the base model."""
    return open_warehouse(spark, settings).publish(
        tables.BASE_MODEL, _read_base_model(spark, data_dir)
    )


def creature_type_pivot(
    spark: SparkSession, data_dir: str, settings: Settings | None = None
) -> DataFrame:
    """Publish and return each creature's primary and secondary type."""
    return open_warehouse(spark, settings).publish(
        tables.TYPE_PIVOT, _read_type_pivot(spark, data_dir)
    )


def creature_stat_pivot(
    spark: SparkSession, data_dir: str, settings: Settings | None = None
) -> DataFrame:
    """Publish and return each creature's six stats and their total."""
    return open_warehouse(spark, settings).publish(
        tables.STAT_PIVOT, _read_stat_pivot(spark, data_dir)
    )


def creature_abilities_model(
    spark: SparkSession, data_dir: str, settings: Settings | None = None
) -> DataFrame:
    """Publish and return the abilities model."""
    return open_warehouse(spark, settings).publish(
        tables.ABILITIES_MODEL, _read_abilities_model(spark, data_dir)
    )


def abilities_agg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each creature's ability names concatenated in slot order, a hidden ability, and the ability count."""
    return models.aggregate_abilities(_read_abilities_model(spark, data_dir))


def type_combination_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the creature count, average stat total and power tier counts per type combination."""
    return analyses.type_combination_profile(
        _read_base_model(spark, data_dir),
        _read_type_pivot(spark, data_dir),
        _read_stat_pivot(spark, data_dir),
    )


def strongest_per_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten creatures by stat total for each type."""
    return analyses.strongest_per_type(
        _read_base_model(spark, data_dir),
        _read_type_pivot(spark, data_dir),
        _read_stat_pivot(spark, data_dir),
    )


def ability_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ability's frequency and hidden count per primary type."""
    return analyses.ability_usage(
        _read_base_model(spark, data_dir),
        _read_type_pivot(spark, data_dir),
        _read_abilities_model(spark, data_dir),
    )


def approx_similar_creatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each creature's five nearest neighbours by stats."""
    return run_with_scratch(
        analyses.similar_creatures, _read_stat_pivot(spark, data_dir)
    )


def creature_archetypes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster creatures into six archetypes by stat proportions, with each creature's distance to its centroid."""
    return run_with_scratch(analyses.archetypes, _read_stat_pivot(spark, data_dir))


def _load(
    spark: SparkSession, data_dir: str, settings: Settings | None, *into: TableSpec
) -> DataFrame:
    warehouse, snapshot = open_with_copies(spark, data_dir, settings, into)
    creatures.ingest(warehouse, snapshot.responses(), into)
    return warehouse.read(into[0])


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return documents.parse_documents(Snapshot(spark, data_dir).responses())


def _read_base_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.build_base_model(Snapshot(spark, data_dir).read(tables.CREATURES))


def _read_type_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.pivot_types(Snapshot(spark, data_dir).read(tables.TYPES))


def _read_stat_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.pivot_stats(Snapshot(spark, data_dir).read(tables.STATS))


def _read_abilities_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.build_abilities_model(
        Snapshot(spark, data_dir).read(tables.ABILITIES)
    )
