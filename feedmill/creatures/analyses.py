"""Reports on the creature models."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_position,
    avg,
    bool_or,
    col,
    count,
    count_if,
    desc,
    explode,
    lit,
    try_divide,
)

from feedmill.creatures import documents
from feedmill.creatures.models import power_tier, sum_stats, type_combination
from feedmill.creatures.tables import POWER_TIERS, STAT_COLUMNS, STATS, TYPE_SLOTS
from feedmill.operators.clustering import k_means
from feedmill.operators.nearest import nearest_neighbours
from feedmill.operators.ranking import latest_per_key, top_n_per_key
from feedmill.operators.skew import salted_join
from feedmill.scratch import Scratch


def type_combination_profile(
    base: DataFrame, types: DataFrame, stats: DataFrame
) -> DataFrame:
    """Return the creature count, average stat total and power tier counts per type combination."""
    return (
        _filter_typed_creatures(base, types)
        .join(stats, "creature_id", "left")
        .withColumn("total_stats", sum_stats(*STAT_COLUMNS))
        .withColumn("tier", power_tier())
        .groupBy(type_combination().alias("type_combination"))
        .agg(
            count("*").alias("creature_count"),
            avg("total_stats").alias("avg_total_stats"),
            *(
                count_if(col("tier") == tier).alias(tier.lower())
                for tier in POWER_TIERS
            ),
        )
    )


def strongest_per_type(
    base: DataFrame, types: DataFrame, stats: DataFrame, limit: int = 10
) -> DataFrame:
    """Return the top ``limit`` creatures by stat total for each type, whether primary or secondary."""
    type_names = array_distinct(array_compact(array(*TYPE_SLOTS.values())))
    creatures_by_type = (
        base.join(stats.filter(col("total_stats").isNotNull()), "creature_id")
        .join(types, "creature_id")
        .withColumn("type_name", explode(type_names))
    )
    top_creatures = top_n_per_key(
        creatures_by_type, ["type_name"], [desc("total_stats"), "creature_id"], limit
    )
    return top_creatures.select(
        "type_name", "position", "creature_id", "creature_name", "total_stats"
    )


def ability_usage(base: DataFrame, types: DataFrame, abilities: DataFrame) -> DataFrame:
    """Return the creature count, hidden count and within-type share per primary type and ability."""
    primary_types = _filter_typed_creatures(base, types).select(
        "creature_id", "primary_type"
    )
    creature_abilities = abilities.groupBy("creature_id", "ability_name").agg(
        bool_or("is_hidden").alias("is_hidden")
    )
    usage = (
        salted_join(
            creature_abilities,
            primary_types,
            ["creature_id"],
            spread_by=["ability_name"],
        )
        .groupBy("primary_type", "ability_name")
        .agg(
            count("*").alias("creature_count"),
            count_if("is_hidden").alias("hidden_count"),
        )
    )
    type_counts = primary_types.groupBy("primary_type").agg(
        count("*").alias("population")
    )
    return (
        salted_join(usage, type_counts, ["primary_type"], spread_by=["ability_name"])
        .withColumn("share", col("creature_count") / col("population"))
        .drop("population")
    )


def unapplied_corrections(
    raw_stats: DataFrame, parsed: DataFrame, scratch: Scratch
) -> DataFrame:
    """Return stored stats that differ from the latest accepted document. Loads never update a stored stat."""
    parsed_docs = scratch.keep(parsed)
    accepted_docs = documents.accepted(
        parsed_docs, scratch.keep(documents.get_rejected_runs(parsed_docs))
    )
    latest_stats = latest_per_key(
        documents.extract_table_rows(accepted_docs, STATS),
        STATS.key,
        documents.LOAD_ORDER,
    ).select(*STATS.key, col("base_stat").alias("newest_base_stat"), "response_id")
    stored_stats = raw_stats.select(
        *STATS.key, col("base_stat").alias("stored_base_stat")
    )
    return stored_stats.join(latest_stats, list(STATS.key)).filter(
        col("stored_base_stat") != col("newest_base_stat")
    )


def similar_creatures(
    stats: DataFrame, scratch: Scratch, neighbours: int = 5
) -> DataFrame:
    """Find the nearest neighbours by stats for each creature that has all six stats."""
    return nearest_neighbours(
        scratch.keep(_filter_complete_stats(stats)),
        "creature_id",
        STAT_COLUMNS,
        neighbours,
        scratch,
    )


def archetypes(stats: DataFrame, scratch: Scratch, groups: int = 6) -> DataFrame:
    """Cluster creatures with k-means, normalizing stats by their total so overall strength has no effect.

    Archetypes are numbered in order of their lowest creature id. ``distance`` is to the cluster centroid.
    """
    total = sum_stats(*STAT_COLUMNS)
    proportions = {name: try_divide(name, total) for name in STAT_COLUMNS}
    normalized_stats = scratch.keep(
        _filter_complete_stats(stats).filter(total > 0).withColumns(proportions)
    )
    clustered = k_means(normalized_stats, STAT_COLUMNS, groups)

    min_id_by_cluster = dict(
        clustered.groupBy("cluster").agg(F.min("creature_id")).collect()
    )
    ordered_clusters = lit(sorted(min_id_by_cluster, key=min_id_by_cluster.get)).cast(
        "array<int>"
    )
    archetype_id = array_position(ordered_clusters, col("cluster")).cast("int")
    return clustered.select("creature_id", archetype_id.alias("archetype"), "distance")


def _filter_typed_creatures(base: DataFrame, types: DataFrame) -> DataFrame:
    """Filter ``types`` to creatures that exist in ``base`` and have a primary type."""
    return types.filter(col("primary_type").isNotNull()).join(
        base, "creature_id", "left_semi"
    )


def _filter_complete_stats(stats: DataFrame) -> DataFrame:
    return stats.select("creature_id", *STAT_COLUMNS).dropna()
