"""Test that data quality checks detect known violations."""

from collections import Counter

import pytest

from feedmill.plans.build import DOMAINS
from feedmill.quality import checks
from feedmill.quality.profile import profile_columns
from tests.support import make_df, rows

ALL_CHECK_TYPES = checks.unique_not_null("letter") + checks.accepted_values(
    "letter", ["a"]
)


@pytest.fixture
def letters(spark):
    return make_df(
        spark,
        "id int, letter string",
        enumerate(["a", "a", "a", "", "", "null", None, None]),
    )


def test_not_null_counts_rows_and_other_checks_count_distinct_values(letters):
    tables = {
        "faulty": letters,
        "clean": letters.filter("id = 0"),
        "empty": letters.limit(0),
    }
    report = checks.run_checks(
        [(name, table, ALL_CHECK_TYPES) for name, table in tables.items()]
    )

    check_names = ("accepted_values", "not_null", "unique")
    assert rows(report, "table_name", "check_name", "failures", "passed") == [
        *(
            (name, check_name, 0, True)
            for name in ("clean", "empty")
            for check_name in check_names
        ),
        *(("faulty", check_name, 2, False) for check_name in check_names),
    ]


def test_finds_failing_rows_and_values(spark, letters):
    parent_df = make_df(spark, "name string", [("a",), ("a",), ("z",), (None,)])
    assert rows(checks.find_null_rows(letters, "letter")) == [(6, None), (7, None)]
    assert rows(checks.find_duplicate_values(letters, "letter")) == [("", 2), ("a", 3)]
    assert rows(checks.find_unexpected_values(letters, "letter", ["a"])) == [
        ("", 2),
        ("null", 1),
    ]
    assert rows(checks.find_orphan_values(letters, "letter", parent_df, "name")) == [
        ("", 2),
        ("null", 1),
    ]


def test_profile_counts_empty_string_as_non_null(letters):
    assert rows(profile_columns(letters)) == [("id", 8, 0, 8), ("letter", 8, 2, 3)]
    assert rows(profile_columns(letters.limit(0))) == [
        ("id", 0, 0, 0),
        ("letter", 0, 0, 0),
    ]


def test_declared_checks_reference_existing_columns():
    specs = [
        spec
        for domain in DOMAINS.values()
        for spec in (*domain.models, *domain.checked_inputs)
    ]
    assert all(check.column in spec.columns for spec in specs for check in spec.checks)
    check_counts = Counter(check.name for spec in specs for check in spec.checks)
    assert check_counts == {"not_null": 38, "unique": 7, "accepted_values": 1}
