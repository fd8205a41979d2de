"""Test creature document parsing, ingestion and models."""

import pytest

from feedmill.creatures import documents, models, tables
from feedmill.plans import creatures
from feedmill.sources.tables import CREATURE_DETAIL
from tests.support import parse_utc, column, make_df, responses, rows


def make_document(**overrides) -> dict:
    return {"id": 1, "name": "a", **overrides}


def make_type_slot(slot, name) -> dict:
    return {"slot": slot, "type": {"name": name}}


def test_reports_validation_errors_for_invalid_documents(spark):
    # The invalid documents are synthetic test data.
    structure_error = "a list or an object is something else"
    cases = [
        (
            make_document(
                id=str(2**40),
                name="🙂" * 100,
                weight="12",
                types=None,
                sprites=None,
                extra=[1],
            ),
            None,
        ),
        (
            make_document(
                name="",
                abilities=[{"slot": "1", "is_hidden": None, "ability": {"name": "x"}}],
            ),
            None,
        ),
        ({"error": True}, "id is missing; name is missing"),
        (make_document(name="x" * 101), "name is longer than 100 characters"),
        (make_document(name=7), "name does not fit string"),
        (make_document(id=2**63), "id does not fit bigint"),
        (
            make_document(height="tall", weight=1.5),
            "height does not fit int; weight does not fit int",
        ),
        (make_document(base_experience=2**31), "base_experience does not fit int"),
        (
            make_document(types=[make_type_slot(1, "x" * 51)]),
            "types[].type.name is longer than 50 characters",
        ),
        (
            make_document(types=[None, None]),
            "types[].slot is missing; types[].type.name is missing",
        ),
        (
            make_document(stats=[{"base_stat": 1, "stat": {"name": "hp"}}]),
            "stats[].effort is missing",
        ),
        (
            make_document(
                abilities=[{"slot": 1, "is_hidden": "no", "ability": {"name": "x"}}]
            ),
            "abilities[].is_hidden does not fit boolean",
        ),
        (make_document(types={"slot": 1}), structure_error),
        (make_document(types=[1, make_type_slot(1, "x")]), structure_error),
        (make_document(sprites="none"), structure_error),
    ]
    parsed_df = documents.parse_documents(
        responses(spark, CREATURE_DETAIL, *({"body": body} for body, _ in cases))
    )
    expected = [
        (response_id, True, reason is not None, reason)
        for response_id, (_, reason) in enumerate(cases, start=1)
    ]
    assert (
        rows(parsed_df, "response_id", "is_document", "rejects_run", "reason")
        == expected
    )


def test_skips_non_document_responses_without_rejecting_run(spark):
    records = [
        {"body": body} for body in ("{ }", "[1]", "null", '{"id": 1, "na', "", None)
    ]
    records += [
        {"body": {"error": True}, "status_code": status} for status in (404, None)
    ]
    parsed_df = documents.parse_documents(responses(spark, CREATURE_DETAIL, *records))

    assert (
        column(documents.get_unloaded_responses(parsed_df), "rejects_run")
        == [False] * 8
    )
    assert rows(documents.validate_runs(parsed_df)) == [(1, 0, 0, True)]


def test_invalid_document_rejects_run_and_later_documents_only_insert_new_keys(
    spark, warehouse
):
    abilities_without_hidden_flag = [{"slot": 1, "ability": {"name": "x"}}]
    responses_df = responses(
        spark,
        CREATURE_DETAIL,
        {
            "body": make_document(
                name="late",
                height=3,
                types=[make_type_slot(1, "ice"), make_type_slot(2, "air")],
                abilities=abilities_without_hidden_flag,
            )
        },
        {
            "body": make_document(
                name="early",
                types=[make_type_slot(1, "fire"), make_type_slot(1, "mud")],
            ),
            "fetched_at": parse_utc("2025-01-02"),
        },
        {"body": make_document(id=2), "run_id": 2},
        {"body": make_document(name=None), "run_id": 2},
    )
    creatures.ingest(warehouse, responses_df)
    creatures.ingest(warehouse, responses_df.filter("response_id != 4"))

    assert rows(warehouse.read(tables.CREATURES), "id", "name", "height") == [
        (1, "early", None)
    ]
    assert rows(warehouse.read(tables.TYPES), "slot", "type_name") == [
        (1, "fire"),
        (2, "air"),
    ]
    assert rows(warehouse.read(tables.ABILITIES), "ability_name", "is_hidden") == [
        ("x", False)
    ]
    assert warehouse.read(tables.STATS).isEmpty()
    assert rows(warehouse.read(tables.UNLOADED_RESPONSES), "response_id", "reason") == [
        (4, "name is missing")
    ]


@pytest.mark.parametrize("shards", [4])
def test_incremental_publish_matches_full_build(spark, warehouse):
    creatures.ingest(
        warehouse,
        responses(
            spark, CREATURE_DETAIL, *({"body": make_document(id=n)} for n in range(20))
        ),
    )
    creatures.publish(warehouse, warehouse)
    update_df = responses(
        spark,
        CREATURE_DETAIL,
        {
            "response_id": 99,
            "body": make_document(id=7, types=[make_type_slot(1, "ice")]),
        },
    )

    affected_shards = creatures.ingest(warehouse, update_df)
    creatures.publish_incremental(warehouse, affected_shards)

    assert len(affected_shards) == 1
    expected = [
        (creature_id, "ice" if creature_id == 7 else None) for creature_id in range(20)
    ]
    assert (
        rows(warehouse.read(tables.SUMMARY), "creature_id", "primary_type") == expected
    )


def summary(spark, stats: dict[int, list], types=(), abilities=()):
    creatures_df = make_df(
        spark, tables.CREATURES.schema, [(creature_id, "x") for creature_id in stats]
    )
    stat_rows = [
        (creature_id, *stat)
        for creature_id, values in stats.items()
        for stat in zip(tables.STAT_NAMES, values)
    ]
    return models.summary(
        models.build_base_model(creatures_df),
        models.pivot_types(make_df(spark, tables.TYPES.schema, types)),
        models.pivot_stats(make_df(spark, tables.STATS.schema, stat_rows)),
        models.build_abilities_model(
            make_df(spark, tables.ABILITIES.schema, abilities)
        ),
    )


def test_classification_at_thresholds_and_with_missing_stats(spark):
    stats = {
        1: [149, 60, 50, 50, 41, 49],
        2: [106, 61, 70, 50, 63, 50],
        3: [185, 50, 70, 61, 64, 70],
        4: [280, 60, 50, 60, 50, 100],
        5: [150] * 5,
        6: [2**31 - 1] * 6,
    }
    derived_columns = (
        "total_stats",
        "power_tier",
        "attack_style",
        "battle_role",
        "speed_tier",
    )
    assert rows(summary(spark, stats), "creature_id", *derived_columns) == [
        (1, 399, "Weak", "Balanced", "Offensive", "Slow"),
        (2, 400, "Average", "Physical", "Balanced", "Average"),
        (3, 500, "Strong", "Special", "Defensive", "Fast"),
        (4, 600, "Legendary", "Balanced", "Balanced", "Very Fast"),
        (5, None, "Weak", "Balanced", "Balanced", "Slow"),
        (6, None, "Weak", "Balanced", "Balanced", "Very Fast"),
    ]


def test_missing_child_rows_produce_nulls_and_orphans_are_ignored(spark):
    types = [
        (1, 1, "a"),
        (1, 2, "b"),
        (2, 2, "b"),
        (3, 1, "a"),
        (3, 3, "c"),
        (99, 1, "a"),
    ]
    abilities = [
        (1, 10, "a", True),
        (1, 2, "z", False),
        (1, 3, "Z", True),
        (2, 1, "a", False),
        (99, 1, "a", True),
    ]
    summary_df = summary(spark, {1: [], 2: [], 3: []}, types, abilities)
    assert rows(
        summary_df,
        "creature_id",
        "type_combination",
        "abilities",
        "hidden_ability",
        "ability_count",
    ) == [
        (1, "a/b", "z, Z, a", "a", 3),
        (2, None, "a", None, 1),
        (3, "a", None, None, None),
    ]
