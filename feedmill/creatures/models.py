"""DataFrame transformations that build the five creature models."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat_ws, count, lit, when

from feedmill.creatures.tables import (
    ABILITIES_MODEL,
    BASE_MODEL,
    STAT_COLUMNS,
    STAT_NAMES,
    SUMMARY,
    TYPE_SLOTS,
)
from feedmill.functions.aggregates import concat_ordered, pivot_aggregates
from feedmill.functions.classes import bucketize, dominant_label

# Minimum stat total and speed for each tier, and the ratio by which one side must lead to set a style or role.
POWER_THRESHOLDS = {"Legendary": 600, "Strong": 500, "Average": 400}
SPEED_THRESHOLDS = {"Very Fast": 100, "Fast": 70, "Average": 50}
DOMINANCE_RATIO = Decimal("1.2")


def build_base_model(creatures: DataFrame) -> DataFrame:
    """Rename and select the base model columns, adding units to measurement names."""
    column_mapping = {
        "id": "creature_id",
        "name": "creature_name",
        "height": "height_decimeters",
        "weight": "weight_hectograms",
        "sprite_front_default": "sprite_url",
    }
    return creatures.withColumnsRenamed(column_mapping).select(*BASE_MODEL.columns)


def pivot_types(types: DataFrame) -> DataFrame:
    """Pivot the first two type slots into columns. A secondary type is never promoted to primary."""
    return types.groupBy("creature_id").agg(
        *pivot_aggregates("slot", "type_name", TYPE_SLOTS)
    )


def pivot_stats(stats: DataFrame) -> DataFrame:
    """Pivot the six stats into columns. The total is null if a stat is missing or the sum overflows an int."""
    pivoted = stats.groupBy("creature_id").agg(
        *pivot_aggregates("stat_name", "base_stat", STAT_NAMES)
    )
    return pivoted.withColumn("total_stats", sum_stats(*STAT_COLUMNS).try_cast("int"))


def build_abilities_model(raw_abilities: DataFrame) -> DataFrame:
    """Select the abilities model columns, with one row per ability slot."""
    return raw_abilities.select(*ABILITIES_MODEL.columns)


def aggregate_abilities(abilities_model: DataFrame) -> DataFrame:
    """Return each creature's ability names concatenated in slot order, a hidden ability, and the ability count."""
    return abilities_model.groupBy("creature_id").agg(
        concat_ordered("ability_name", "slot", ", ").alias("abilities"),
        *pivot_aggregates("is_hidden", "ability_name", {True: "hidden_ability"}),
        count("*").alias("ability_count"),
    )


def summary(
    base_model: DataFrame,
    types: DataFrame,
    stats: DataFrame,
    abilities_model: DataFrame,
) -> DataFrame:
    """Join each creature to its types, stats and abilities, and add classification columns.

    Missing child rows produce nulls. Every join input has one row per creature, so the joins share the
    same partitioning without skew.
    """
    joined = base_model
    for child_df in (types, stats, aggregate_abilities(abilities_model)):
        joined = joined.join(child_df, "creature_id", "left")
    styles = {"Physical": col("attack"), "Special": col("special_attack")}
    roles = {
        "Offensive": sum_stats("attack", "special_attack"),
        "Defensive": sum_stats("defense", "special_defense"),
    }
    classification_cols = {
        "type_combination": type_combination(),
        "power_tier": power_tier(),
        "attack_style": dominant_label(styles, DOMINANCE_RATIO, otherwise="Balanced"),
        "battle_role": dominant_label(roles, DOMINANCE_RATIO, otherwise="Balanced"),
        "speed_tier": bucketize(col("speed"), SPEED_THRESHOLDS, otherwise="Slow"),
    }
    return joined.withColumns(classification_cols).select(*SUMMARY.columns)


def type_combination() -> Column:
    """Return ``primary/secondary``, just the primary if there is no secondary, or null if there is no primary."""
    return when(
        col("primary_type").isNotNull(),
        concat_ws("/", "primary_type", "secondary_type"),
    )


def power_tier() -> Column:
    """Bucket ``total_stats`` into a power tier."""
    return bucketize(col("total_stats"), POWER_THRESHOLDS, otherwise="Weak")


def sum_stats(*stats: str) -> Column:
    """Sum the given stat columns as bigint to avoid overflow."""
    return sum((col(name) for name in stats), start=lit(0).cast("bigint"))
