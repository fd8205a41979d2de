"""Not-null, uniqueness, accepted-value and parent checks."""

import operator
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, inline, lit, struct, when

from feedmill.operators.frames import create_literal_df, union_all

NOT_NULL = "not_null"
UNIQUE = "unique"
ACCEPTED_VALUES = "accepted_values"


@dataclass(frozen=True)
class Check:
    """An expectation of one column."""

    name: str
    column: str
    accepted: tuple = ()

    def suspects(self) -> Column:
        """The rows that this check has to look at. Nulls fail only a not-null check."""
        value = col(self.column)
        if self.name == NOT_NULL:
            return value.isNull()
        if self.name == UNIQUE:
            return value.isNotNull()
        return value.isNotNull() & ~value.isin(*self.accepted)


def not_null(*columns: str) -> tuple[Check, ...]:
    """Each of the columns always has a value."""
    return tuple(Check(NOT_NULL, column) for column in columns)


def unique_not_null(column: str) -> tuple[Check, ...]:
    """The column always has a value, and never the same one twice."""
    return Check(NOT_NULL, column), Check(UNIQUE, column)


def accepted_values(column: str, values: Iterable) -> tuple[Check, ...]:
    """The column holds only these values, or null."""
    return (Check(ACCEPTED_VALUES, column, tuple(values)),)


def find_null_rows(rows: DataFrame, column: str) -> DataFrame:
    """The rows that fail a not-null check."""
    return rows.filter(Check(NOT_NULL, column).suspects())


def find_duplicate_values(rows: DataFrame, column: str) -> DataFrame:
    """Each ``value`` that fails a uniqueness check, with its ``occurrences``."""
    return _count_occurrences(rows, Check(UNIQUE, column)).filter(
        col("occurrences") > 1
    )


def find_unexpected_values(
    rows: DataFrame, column: str, accepted: Iterable
) -> DataFrame:
    """Each ``value`` outside the accepted ones, with its ``occurrences``."""
    return _count_occurrences(rows, Check(ACCEPTED_VALUES, column, tuple(accepted)))


def find_orphan_values(
    rows: DataFrame, column: str, parents: DataFrame, parent_column: str
) -> DataFrame:
    """Each ``value`` that no parent has, with its ``occurrences``.

    Both sides are reduced to distinct ids before they meet, so a hot id is a single row in the join.
    """
    known = parents.select(col(parent_column).alias("value")).distinct()
    return _count_occurrences(rows, Check(UNIQUE, column)).join(
        known, "value", "left_anti"
    )


def _count_occurrences(rows: DataFrame, check: Check) -> DataFrame:
    suspects = rows.filter(check.suspects())
    return suspects.groupBy(col(check.column).alias("value")).agg(
        count("*").alias("occurrences")
    )


def run_checks(tables: Sequence[tuple[str, DataFrame, Sequence[Check]]]) -> DataFrame:
    """Run the checks of several ``(name, rows, checks)`` and report one row per check.

    ``failures`` counts rows for a not-null check and distinct values for the others. Each table is
    scanned once, and a table with only not-null checks is mostly skipped on its Parquet statistics.
    The suspects of all tables share one aggregation.
    """
    declared, suspects = [], []
    for table_name, rows, checks in tables:
        numbered = dict(enumerate(checks, start=len(declared)))
        declared += [
            (number, table_name, check.column, check.name)
            for number, check in numbered.items()
        ]
        suspects.append(_select_values_to_check(rows, numbered))

    def is_a(name: str) -> Column:
        return col("number").isin(
            [number for number, _, _, check_name in declared if check_name == name]
        )

    occurrences = col("count")
    weight = when(is_a(NOT_NULL), occurrences).when(
        ~is_a(UNIQUE) | (occurrences > 1), 1
    )
    found = (
        union_all(suspects)
        .groupBy("number", "value")
        .count()
        .groupBy("number")
        .agg(F.sum(weight).alias("found"))
    )
    names = {
        "number": "int",
        "table_name": "string",
        "column_name": "string",
        "check_name": "string",
    }
    failures = coalesce("found", lit(0))
    return (
        create_literal_df(found.sparkSession, declared, names)
        .join(found, "number", "left")
        .select("table_name", "column_name", "check_name", failures.alias("failures"))
        .withColumn("passed", col("failures") == 0)
    )


def _select_values_to_check(rows: DataFrame, checks: dict[int, Check]) -> DataFrame:
    """One ``(number, value)`` row for every check and row that the check has to look at."""
    conditions = [check.suspects() for check in checks.values()]
    entries = [
        struct(
            when(condition, number).alias("number"),
            col(check.column).cast("string").alias("value"),
        )
        for (number, check), condition in zip(checks.items(), conditions)
    ]
    suspects = rows.filter(reduce(operator.or_, conditions))
    return suspects.select(inline(array(*entries))).filter(col("number").isNotNull())
