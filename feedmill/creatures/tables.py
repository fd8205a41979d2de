"""Table specs for the raw creature tables and the five creature models."""

from feedmill.quality.checks import accepted_values, unique_not_null, not_null
from feedmill.sources.tables import PROVENANCE_COLUMNS
from feedmill.warehouse.spec import MODELS_NAMESPACE, TableSpec

NAMESPACE = "raw_creatures"

# Supported type slots and stat names, mapped to their pivoted column names.
TYPE_SLOTS = {1: "primary_type", 2: "secondary_type"}
STAT_NAMES = {
    "hp": "hp",
    "attack": "attack",
    "defense": "defense",
    "special-attack": "special_attack",
    "special-defense": "special_defense",
    "speed": "speed",
}
STAT_COLUMNS = tuple(STAT_NAMES.values())
POWER_TIERS = ("Legendary", "Strong", "Average", "Weak")

_LOAD_TIMESTAMP = {"inserted_at": "current_timestamp()"}

CREATURES = TableSpec(
    NAMESPACE,
    "creatures",
    "The first document fetched for each creature, without its lists.",
    columns={
        "id": "bigint",
        "name": "string",
        "height": "int",
        "weight": "int",
        "base_experience": "int",
        "sprite_front_default": "string",
        "inserted_at": "timestamp",
    },
    key=("id",),
    entity=("id",),
    required=("name",),
    max_lengths={"name": 100},
    defaults=_LOAD_TIMESTAMP,
    bookkeeping=PROVENANCE_COLUMNS,
    checks=unique_not_null("id") + not_null("name"),
)

TYPES = TableSpec(
    NAMESPACE,
    "creature_types",
    "The first type fetched for each creature and slot.",
    columns={
        "creature_id": "bigint",
        "slot": "int",
        "type_name": "string",
        "inserted_at": "timestamp",
    },
    key=("creature_id", "slot"),
    entity=("creature_id",),
    required=("type_name",),
    max_lengths={"type_name": 50},
    defaults=_LOAD_TIMESTAMP,
    bookkeeping=PROVENANCE_COLUMNS,
    checks=not_null("creature_id", "slot", "type_name"),
)

STATS = TableSpec(
    NAMESPACE,
    "creature_stats",
    "The first value fetched for each creature and stat.",
    columns={
        "creature_id": "bigint",
        "stat_name": "string",
        "base_stat": "int",
        "effort": "int",
        "inserted_at": "timestamp",
    },
    key=("creature_id", "stat_name"),
    entity=("creature_id",),
    required=("base_stat", "effort"),
    max_lengths={"stat_name": 50},
    defaults=_LOAD_TIMESTAMP,
    bookkeeping=PROVENANCE_COLUMNS,
    checks=not_null("creature_id", "stat_name", "base_stat"),
)

ABILITIES = TableSpec(
    NAMESPACE,
    "creature_abilities",
    "The first ability fetched for each creature and slot.",
    columns={
        "creature_id": "bigint",
        "slot": "int",
        "ability_name": "string",
        "is_hidden": "boolean",
        "inserted_at": "timestamp",
    },
    key=("creature_id", "slot"),
    entity=("creature_id",),
    required=("ability_name",),
    max_lengths={"ability_name": 100},
    defaults={"is_hidden": "false", **_LOAD_TIMESTAMP},
    bookkeeping=PROVENANCE_COLUMNS,
    checks=not_null("creature_id", "ability_name"),
)

UNLOADED_RESPONSES = TableSpec(
    NAMESPACE,
    "unloaded_creature_responses",
    "Fetches that brought no document, and bad documents, which reject their whole run.",
    columns={
        "response_id": "bigint",
        "run_id": "bigint",
        "endpoint": "string",
        "reason": "string",
        "rejects_run": "boolean",
        "fetched_at": "timestamp",
    },
    key=("response_id",),
)

_COLUMN_DESCRIPTIONS = {
    "creature_id": "Id of the creature in the feed.",
    "creature_name": "Name of the creature.",
    "height_decimeters": "Height of the creature, in decimetres.",
    "weight_hectograms": "Weight of the creature, in hectograms.",
    "base_experience": "Reward for defeating the creature, in experience points.",
    "sprite_url": "Address of a picture of the creature from the front.",
    "primary_type": "Elemental type in the first slot.",
    "secondary_type": "Elemental type in the second slot, if there is one.",
    "type_combination": "Primary type, followed by a slash and the secondary type if there is one.",
    "hp": "Base health, in stat points.",
    "attack": "Base strength of physical attacks, in stat points.",
    "defense": "Base resistance to physical attacks, in stat points.",
    "special_attack": "Base strength of special attacks, in stat points.",
    "special_defense": "Base resistance to special attacks, in stat points.",
    "speed": "Base speed, in stat points.",
    "total_stats": "Sum of the six base stats, in stat points; null if one is missing.",
    "slot": "Position of the ability among those of the creature.",
    "ability_name": "Name of the ability in this slot.",
    "is_hidden": "Whether the ability in this slot is a hidden one.",
    "power_tier": "Class by total stats: Legendary from 600, Strong from 500, Average from 400, else Weak.",
    "attack_style": "Physical or Special if that attack is over a fifth above the other, else Balanced.",
    "battle_role": "Offensive or Defensive if attacks or defences are over a fifth ahead, else Balanced.",
    "speed_tier": "Class by speed: Very Fast from 100, Fast from 70, Average from 50, else Slow.",
    "abilities": "Names of all abilities in slot order, joined by commas.",
    "hidden_ability": "Name of the hidden ability; the last in binary order if there are several.",
    "ability_count": "Number of ability slots; null if the creature has none.",
}

BASE_MODEL = TableSpec(
    MODELS_NAMESPACE,
    "creature_base_model",
    "Every creature with its measurements in the feed's own units.",
    columns={
        "creature_id": "bigint",
        "creature_name": "string",
        "height_decimeters": "int",
        "weight_hectograms": "int",
        "base_experience": "int",
        "sprite_url": "string",
    },
    key=("creature_id",),
    entity=("creature_id",),
    meanings=_COLUMN_DESCRIPTIONS,
    checks=unique_not_null("creature_id") + not_null("creature_name"),
)

TYPE_PIVOT = TableSpec(
    MODELS_NAMESPACE,
    "creature_type_pivot",
    "The primary and secondary type of each creature.",
    columns={
        "creature_id": "bigint",
        "primary_type": "string",
        "secondary_type": "string",
    },
    key=("creature_id",),
    entity=("creature_id",),
    meanings=_COLUMN_DESCRIPTIONS,
    checks=unique_not_null("creature_id") + not_null("primary_type"),
)

STAT_PIVOT = TableSpec(
    MODELS_NAMESPACE,
    "creature_stat_pivot",
    "The six stats of each creature, and their total if none is missing.",
    columns={
        "creature_id": "bigint",
        **dict.fromkeys(STAT_COLUMNS, "int"),
        "total_stats": "int",
    },
    key=("creature_id",),
    entity=("creature_id",),
    meanings=_COLUMN_DESCRIPTIONS,
    checks=unique_not_null("creature_id") + not_null("total_stats"),
)

ABILITIES_MODEL = TableSpec(
    MODELS_NAMESPACE,
    "creature_abilities_model",
    "The ability in each slot of each creature.",
    columns={
        "creature_id": "bigint",
        "slot": "int",
        "ability_name": "string",
        "is_hidden": "boolean",
    },
    key=("creature_id", "slot"),
    entity=("creature_id",),
    meanings=_COLUMN_DESCRIPTIONS,
    checks=not_null("creature_id"),
)

SUMMARY = TableSpec(
    MODELS_NAMESPACE,
    "creature_summary",
    "Every creature with its types, stats, classes and abilities.",
    columns={
        **BASE_MODEL.columns,
        **TYPE_PIVOT.columns,
        "type_combination": "string",
        **STAT_PIVOT.columns,
        "power_tier": "string",
        "attack_style": "string",
        "battle_role": "string",
        "speed_tier": "string",
        "abilities": "string",
        "hidden_ability": "string",
        "ability_count": "bigint",
    },
    key=("creature_id",),
    entity=("creature_id",),
    meanings=_COLUMN_DESCRIPTIONS,
    checks=(
        unique_not_null("creature_id")
        + not_null("creature_name", "total_stats", "power_tier")
        + accepted_values("power_tier", POWER_TIERS)
    ),
)
