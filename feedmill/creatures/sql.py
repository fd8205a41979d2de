"""DuckDB SQL reference implementations of the creature queries."""

from feedmill.creatures.tables import BASE_MODEL as BASE_TABLE
from feedmill.creatures.tables import STAT_COLUMNS, STAT_NAMES
from feedmill.creatures.tables import SUMMARY as SUMMARY_TABLE
from feedmill.functions.sql import entries, integer, responses


def _text(value: str, path: str) -> str:
    return f"({value} ->> '$.{path}')"


def _is_null_or_type(expected_type: str, value: str, path: str) -> str:
    return (
        f"ifnull(json_type({value}, '$.{path}'), 'NULL') IN ('NULL', '{expected_type}')"
    )


def _is_integer(value: str, path: str, sql_type: str = "INTEGER") -> str:
    return f"{integer(_text(value, path), sql_type)} IS NOT NULL"


def _is_valid_name(value: str, path: str, max_length: int) -> str:
    return f"(json_type({value}, '$.{path}') = 'VARCHAR' AND length({_text(value, path)}) <= {max_length}) IS TRUE"


def _all_elements_match(array_field: str, *conditions: str) -> str:
    invalid_elements = f"[e FOR e IN json_extract(doc, '$.{array_field}[*]') IF NOT ({' AND '.join(conditions)})]"
    return f"{_is_null_or_type('ARRAY', 'doc', array_field)} AND len({invalid_elements}) = 0"


_VALIDATION_RULES = [
    _is_integer("doc", "id", "BIGINT"),
    _is_valid_name("doc", "name", 100),
    *(
        f"({_text('doc', n)} IS NULL OR {_is_integer('doc', n)})"
        for n in ("height", "weight", "base_experience")
    ),
    _is_null_or_type("OBJECT", "doc", "sprites"),
    _is_null_or_type("VARCHAR", "doc", "sprites.front_default"),
    _all_elements_match(
        "types", _is_integer("e", "slot"), _is_valid_name("e", "type.name", 50)
    ),
    _all_elements_match(
        "stats",
        _is_integer("e", "base_stat"),
        _is_integer("e", "effort"),
        _is_valid_name("e", "stat.name", 50),
    ),
    _all_elements_match(
        "abilities",
        _is_integer("e", "slot"),
        _is_valid_name("e", "ability.name", 100),
        _is_null_or_type("BOOLEAN", "e", "is_hidden"),
    ),
]

_FETCHES = f"""(
    SELECT *, ifnull(len(json_keys(doc)) > 0, false) AS is_document,
        is_document AND NOT ({" AND ".join(_VALIDATION_RULES)}) AS is_bad
    FROM {responses("creature_detail")})"""

RUN_VALIDATION_RESULTS = f"""
SELECT run_id, count(*) FILTER (is_document) AS documents, count(*) FILTER (is_bad) AS bad_documents,
    NOT bool_or(is_bad) AS accepted
FROM {_FETCHES} GROUP BY run_id
"""

# The reason column is omitted because its wording is an implementation detail of the job.
UNLOADED_RESPONSES = f"""
SELECT response_id, run_id, endpoint, is_bad AS rejects_run, fetched_at FROM {_FETCHES} WHERE is_bad OR NOT is_document
"""


def _select_accepted_entries(array_field: str | None) -> str:
    """Build a subquery over accepted runs with one row per array element ``e``, or per document if no field is given."""
    list_expr = entries(f"doc -> '{array_field}'") if array_field else "[doc]"
    return f"""(
    SELECT *, (doc ->> 'id')::BIGINT AS id, unnest({list_expr}) AS e, generate_subscripts({list_expr}, 1) AS position
    FROM (FROM {_FETCHES} WHERE is_document QUALIFY NOT bool_or(is_bad) OVER (PARTITION BY run_id)))"""


def _after_load_sql(
    target_table: str, key: str, array_field: str | None, values: str
) -> str:
    return f"""
    SELECT DISTINCT ON ({key}) * EXCLUDE (response_id, position) FROM (
        SELECT *, NULL::BIGINT AS response_id, NULL::BIGINT AS position FROM {target_table}
        UNION ALL
        SELECT id, {values}, fetched_at, response_id, position FROM {_select_accepted_entries(array_field)})
    ORDER BY {key}, response_id IS NOT NULL, inserted_at, response_id, position
    """


UNAPPLIED_CORRECTIONS = f"""
SELECT creature_id, stat_name, base_stat AS stored_base_stat, (e ->> 'base_stat')::INTEGER AS newest_base_stat,
    response_id
FROM creature_stats JOIN {_select_accepted_entries("stats")} ON creature_id = id AND stat_name = (e ->> '$.stat.name')
QUALIFY stored_base_stat <> newest_base_stat AND 1 = row_number() OVER (
    PARTITION BY creature_id, stat_name ORDER BY fetched_at DESC, response_id DESC, position DESC)
"""

CREATURES_AFTER_LOAD = _after_load_sql(
    "creatures",
    "id",
    None,
    """e ->> 'name', (e ->> 'height')::INTEGER, (e ->> 'weight')::INTEGER, (e ->> 'base_experience')::INTEGER,
    e ->> '$.sprites.front_default'""",
)
TYPES_AFTER_LOAD = _after_load_sql(
    "creature_types",
    "creature_id, slot",
    "types",
    "(e ->> 'slot')::INTEGER, e ->> '$.type.name'",
)
STATS_AFTER_LOAD = _after_load_sql(
    "creature_stats",
    "creature_id, stat_name",
    "stats",
    "e ->> '$.stat.name', (e ->> 'base_stat')::INTEGER, (e ->> 'effort')::INTEGER",
)
ABILITIES_AFTER_LOAD = _after_load_sql(
    "creature_abilities",
    "creature_id, slot",
    "abilities",
    "(e ->> 'slot')::INTEGER, e ->> '$.ability.name', ((e ->> 'is_hidden') = 'true') IS TRUE",
)


def _base_model_sql(creatures: str) -> str:
    return f"FROM (SELECT * EXCLUDE (inserted_at) FROM ({creatures})) renamed({', '.join(BASE_TABLE.columns)})"


def _type_pivot_sql(types: str) -> str:
    return f"""
    PIVOT ({types}) ON slot IN (1 AS primary_type, 2 AS secondary_type) USING first(type_name) GROUP BY creature_id
    """


def _stat_pivot_sql(stats: str) -> str:
    pivot_values = ", ".join(
        f"'{name}' AS {column}" for name, column in STAT_NAMES.items()
    )
    return f"""
    SELECT *, TRY_CAST(0::BIGINT + {" + ".join(STAT_COLUMNS)} AS INTEGER) AS total_stats
    FROM (PIVOT ({stats}) ON stat_name IN ({pivot_values}) USING first(base_stat) GROUP BY creature_id)
    """


def _ability_lists_sql(abilities: str) -> str:
    return f"""
    SELECT creature_id, array_to_string([a.ability_name FOR a IN slots], ', ') AS abilities,
        list_max([a.ability_name FOR a IN slots IF a.is_hidden]) AS hidden_ability, len(slots) AS ability_count
    FROM (SELECT creature_id, list(held ORDER BY slot) AS slots FROM ({abilities}) held GROUP BY 1)
    """


def _tier_sql(value: str, thresholds: list[int], labels: list[str]) -> str:
    return (
        f"{labels}[1 + len([lowest FOR lowest IN {thresholds} IF {value} >= lowest])]"
    )


def _dominant_label_sql(left: str, right: str, labels: list[str]) -> str:
    """Build SQL picking the first label if ``left`` leads by over 20%, the last if ``right`` does, else the middle."""
    return f"{labels}[2 - if(5 * ({left}) > 6 * ({right}), 1, if(5 * ({right}) > 6 * ({left}), -1, 0))]"


def _summary_sql(creatures: str, types: str, stats: str, abilities: str) -> str:
    offence = "attack::BIGINT + special_attack"
    defence = "defense::BIGINT + special_defense"
    return f"""
    SELECT {", ".join(SUMMARY_TABLE.columns)} FROM (
        SELECT *, primary_type || ifnull('/' || secondary_type, '') AS type_combination,
            {_tier_sql("total_stats", [400, 500, 600], ["Weak", "Average", "Strong", "Legendary"])} AS power_tier,
            {_tier_sql("speed", [50, 70, 100], ["Slow", "Average", "Fast", "Very Fast"])} AS speed_tier,
            {_dominant_label_sql("attack::BIGINT", "special_attack::BIGINT", ["Physical", "Balanced", "Special"])} AS attack_style,
            {_dominant_label_sql(offence, defence, ["Offensive", "Balanced", "Defensive"])} AS battle_role
        FROM ({_base_model_sql(creatures)})
        NATURAL LEFT JOIN ({_type_pivot_sql(types)})
        NATURAL LEFT JOIN ({_stat_pivot_sql(stats)})
        NATURAL LEFT JOIN ({_ability_lists_sql(abilities)}))
    """


BASE_MODEL = _base_model_sql("FROM creatures")
TYPE_PIVOT = _type_pivot_sql("FROM creature_types")
STAT_PIVOT = _stat_pivot_sql("FROM creature_stats")
ABILITIES_MODEL = "SELECT * EXCLUDE (inserted_at) FROM creature_abilities"
ABILITY_LISTS = _ability_lists_sql("FROM creature_abilities")
SUMMARY = _summary_sql(
    "FROM creatures",
    "FROM creature_types",
    "FROM creature_stats",
    "FROM creature_abilities",
)
SUMMARY_AFTER_LOAD = _summary_sql(
    CREATURES_AFTER_LOAD, TYPES_AFTER_LOAD, STATS_AFTER_LOAD, ABILITIES_AFTER_LOAD
)

TYPE_COMBINATION_PROFILE = f"""
SELECT type_combination, count(*) AS creature_count, avg(total_stats) AS avg_total_stats,
    count(*) FILTER (total_stats >= 600) AS legendary,
    count(*) FILTER (total_stats BETWEEN 500 AND 599) AS strong,
    count(*) FILTER (total_stats BETWEEN 400 AND 499) AS average,
    count(*) FILTER (total_stats < 400 OR total_stats IS NULL) AS weak
FROM (
    SELECT * REPLACE (hp::BIGINT + attack + defense + special_attack + special_defense + speed AS total_stats)
    FROM ({SUMMARY}))
WHERE primary_type IS NOT NULL GROUP BY ALL
"""

STRONGEST_PER_TYPE = f"""
SELECT type_name,
    (row_number() OVER (PARTITION BY type_name ORDER BY total_stats DESC, creature_id))::INTEGER AS position,
    creature_id, creature_name, total_stats
FROM ({SUMMARY}) NATURAL JOIN (SELECT DISTINCT creature_id, type_name FROM creature_types WHERE slot IN (1, 2))
WHERE total_stats IS NOT NULL QUALIFY position <= 10
"""

ABILITY_USAGE = """
WITH typed AS (
    SELECT creature_id, type_name AS primary_type, count(*) OVER (PARTITION BY type_name) AS population
    FROM creature_types WHERE slot = 1 AND creature_id IN (SELECT id FROM creatures))
SELECT primary_type, ability_name, count(DISTINCT creature_id) AS creature_count,
    count(DISTINCT creature_id) FILTER (is_hidden) AS hidden_count,
    count(DISTINCT creature_id) / max(population) AS share
FROM typed JOIN creature_abilities USING (creature_id) GROUP BY 1, 2
"""
