"""Parse creature documents into rows for the parent table and its three child tables.

Documents are validated against the tables' declared constraints before anything is written. A single
invalid document rejects its entire run, so a run is never partially loaded.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    coalesce,
    col,
    concat,
    count_if,
    flatten,
    length,
    lit,
    nullif,
    posexplode,
    struct,
    transform,
    when,
    zip_with,
)

from feedmill.creatures.tables import (
    ABILITIES,
    CREATURES,
    STATS,
    TYPES,
    UNLOADED_RESPONSES,
)
from feedmill.functions.documents import (
    as_type,
    is_nonempty_object,
    is_object,
    is_true,
    parse_as,
)
from feedmill.operators.frames import evaluate_once
from feedmill.sources.responses import http_failure_reason, usable_body
from feedmill.sources.tables import CREATURE_DETAIL
from feedmill.warehouse import TableSpec

# Deduplication order for each key: earliest fetch first, then position within the response.
LOAD_ORDER = ("inserted_at", "response_id", "position")

# Scalars are parsed as strings and cast later, so each type mismatch can be reported by field name.
_DOCUMENT_SCHEMA = """struct<
    id: string, name: string, height: string, weight: string, base_experience: string,
    sprites: struct<front_default: string>,
    types: array<struct<slot: string, type: struct<name: string>>>,
    stats: array<struct<base_stat: string, effort: string, stat: struct<name: string>>>,
    abilities: array<struct<slot: string, is_hidden: string, ability: struct<name: string>>>
>"""


@dataclass(frozen=True)
class _TableMapping:
    """Maps a table's columns to JSON paths in each ``entries`` element, or in the document root if None."""

    table: TableSpec
    entries: str | None
    paths: Mapping[str, str]

    def raw(self, document: Column) -> Column:
        return (
            coalesce(document[self.entries], array())
            if self.entries
            else array(document)
        )

    def typed_row(self, entry: Column) -> Column:
        types = self.table.columns
        return struct(
            *(
                as_type(_get_nested_field(entry, path), types[name]).alias(name)
                for name, path in self.paths.items()
            )
        )

    def broken_rules(self, entry: Column, row: Column) -> Column:
        violations = []
        for name, path in self.paths.items():
            label = f"{self.entries}[].{path}" if self.entries else path
            value = row[name]
            is_type_mismatch = (
                value.isNull() & _get_nested_field(entry, path).isNotNull()
            )
            violation = when(
                is_type_mismatch, f"{label} does not fit {self.table.columns[name]}"
            )
            if self.table.needs_value(name):
                violation = violation.when(value.isNull(), f"{label} is missing")
            if max_length := self.table.max_lengths.get(name):
                violation = violation.when(
                    length(value) > max_length,
                    f"{label} is longer than {max_length} characters",
                )
            violations.append(violation)
        return array(*violations)


_TABLE_MAPPINGS = (
    _TableMapping(
        CREATURES,
        None,
        {
            "id": "id",
            "name": "name",
            "height": "height",
            "weight": "weight",
            "base_experience": "base_experience",
            "sprite_front_default": "sprites.front_default",
        },
    ),
    _TableMapping(TYPES, "types", {"slot": "slot", "type_name": "type.name"}),
    _TableMapping(
        STATS,
        "stats",
        {"stat_name": "stat.name", "base_stat": "base_stat", "effort": "effort"},
    ),
    _TableMapping(
        ABILITIES,
        "abilities",
        {"slot": "slot", "ability_name": "ability.name", "is_hidden": "is_hidden"},
    ),
)


def parse_documents(responses: DataFrame) -> DataFrame:
    """Parse and validate creature responses without a shuffle. Duplicate responses are preserved.

    ``is_document`` is true if the fetch returned a non-empty JSON object, ``reason`` explains why the
    response cannot be loaded, and ``rejects_run`` flags documents that fail validation. Each table's
    rows are returned in an array column named after the table.
    """
    creature_responses = responses.filter(col("source") == CREATURE_DETAIL)
    parsed = evaluate_once(
        creature_responses, parsed=parse_as(usable_body(), _DOCUMENT_SCHEMA)
    )
    document = col("parsed.value")
    matches_schema = col("parsed.conforms")
    typed = evaluate_once(
        parsed,
        is_document=is_true(
            is_nonempty_object(usable_body())
            & (matches_schema | is_object(col("body")))
        ),
        **{
            mapping.table.name: transform(mapping.raw(document), mapping.typed_row)
            for mapping in _TABLE_MAPPINGS
        },
    )
    violations = (
        zip_with(mapping.raw(document), mapping.table.name, mapping.broken_rules)
        for mapping in _TABLE_MAPPINGS
    )
    reason = (
        when(
            ~col("is_document"),
            coalesce(http_failure_reason(), lit("body is not a document")),
        )
        .when(~matches_schema, "a list or an object is something else")
        .otherwise(array_join(array_distinct(flatten(concat(*violations))), "; "))
    )
    return evaluate_once(typed, reason=reason).select(
        "response_id",
        "run_id",
        "endpoint",
        "fetched_at",
        "is_document",
        nullif("reason", lit("")).alias("reason"),
        (col("is_document") & (col("reason") != "")).alias("rejects_run"),
        *(mapping.table.name for mapping in _TABLE_MAPPINGS),
    )


def get_unloaded_responses(documents: DataFrame) -> DataFrame:
    """Return skipped fetches and invalid documents, with the reason for each."""
    return documents.filter(col("reason").isNotNull()).select(
        *UNLOADED_RESPONSES.columns
    )


def validate_runs(documents: DataFrame) -> DataFrame:
    """Return each run's total and invalid document counts, and whether the run is accepted."""
    deduplicated = documents.select(
        "response_id", "run_id", "is_document", "rejects_run"
    ).distinct()
    run_counts = deduplicated.groupBy("run_id").agg(
        count_if("is_document").alias("documents"),
        count_if("rejects_run").alias("bad_documents"),
    )
    return run_counts.withColumn("accepted", col("bad_documents") == 0)


def get_rejected_runs(validation_results: DataFrame) -> DataFrame:
    """Return each ``run_id`` with an invalid document, given parsed documents or unloaded responses."""
    return validation_results.filter("rejects_run").select("run_id").distinct()


def accepted(documents: DataFrame, rejected_runs: DataFrame) -> DataFrame:
    """Return the documents from runs that were not rejected.

    Materialize ``rejected_runs`` first so Spark can broadcast it if it is small, or otherwise split
    skewed ``run_id`` partitions.
    """
    return documents.filter("is_document").join(rejected_runs, "run_id", "left_anti")


def extract_table_rows(documents: DataFrame, table: TableSpec) -> DataFrame:
    """Explode parsed documents into candidate rows for one of the four tables."""
    foreign_key_cols = (
        []
        if table is CREATURES
        else [col(CREATURES.name)[0]["id"].alias("creature_id")]
    )
    entries = documents.select(
        "response_id",
        col("fetched_at").alias("inserted_at"),
        *foreign_key_cols,
        posexplode(table.name).alias("position", "entry"),
    )
    return entries.select("*", "entry.*").select(
        "response_id", "position", *table.columns
    )


def _get_nested_field(entry: Column, path: str) -> Column:
    return reduce(lambda parent, name: parent[name], path.split("."), entry)
