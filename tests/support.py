"""Helpers for building test DataFrames and comparing results."""

import json
import math
from collections.abc import Iterable, Mapping
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from feedmill.games.tables import JSON_FIELDS
from feedmill.sources.tables import RESPONSES

JSON_COLUMNS = {*JSON_FIELDS, "payload"}


class Stopped(Exception):
    """Raised to simulate a process being terminated mid-job."""


def parse_utc(text: str) -> datetime:
    """Parse an ISO 8601 string as a UTC datetime."""
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def make_df(
    spark: SparkSession, schema: str, records: Iterable[Mapping | tuple]
) -> DataFrame:
    """Create a DataFrame from tuples or dicts. Omitted columns are null."""
    struct_type = StructType.fromDDL(schema)
    row_dicts = [
        record if isinstance(record, Mapping) else dict(zip(struct_type.names, record))
        for record in records
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(row_dicts, to_arrow_schema(struct_type)), struct_type
    )


def responses(spark: SparkSession, source: str, *overrides: Mapping) -> DataFrame:
    """Create one response row per override, defaulting to successful responses from one run with sequential IDs.

    Dict and list bodies are serialized as JSON.
    """
    defaults = {
        "run_id": 1,
        "source": source,
        "endpoint": "https://feed.example/x",
        "attempt": 1,
        "status_code": 200,
    }
    records = [
        {
            **defaults,
            "response_id": response_id,
            "fetched_at": parse_utc("2025-01-05"),
            **override,
        }
        for response_id, override in enumerate(overrides, start=1)
    ]
    for record in records:
        if isinstance(record.get("body"), dict | list):
            record["body"] = json.dumps(record["body"])
    return make_df(spark, RESPONSES.schema, records)


def rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples. Optional column selection applies only to DataFrames."""
    if isinstance(result, DataFrame):
        result = (result.select(*columns) if columns else result).toArrow()
    return sort_rows(zip(*(_to_python_values(column) for column in result.columns)))


def column(df: DataFrame, name: str) -> list:
    """Return the sorted values of one column."""
    return [value for (value,) in rows(df, name)]


def sort_rows(records: Iterable[tuple]) -> list[tuple]:
    """Sort row tuples with nulls first."""

    def sort_key(value):
        return value is not None, round(value, 6) if isinstance(value, float) else value

    return sorted(records, key=lambda record: [sort_key(value) for value in record])


def run_duckdb(data_dir: Path | str, statement: str) -> pa.Table:
    """Run DuckDB SQL against the Parquet tables in a directory."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return connection.sql(statement).to_arrow_table()


def assert_matches_sql(df: DataFrame, data_dir: Path | str, statement: str) -> None:
    """Assert that schema and rows match the SQL result, ignoring row order, JSON formatting and rounding error."""
    actual = df.toArrow()
    expected = run_duckdb(data_dir, statement)
    assert _get_column_types(actual) == _get_column_types(expected)
    assert_same_rows(
        rows(_normalize_json_columns(actual)), rows(_normalize_json_columns(expected))
    )


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert that two sorted row lists are equal within floating-point tolerance."""
    assert len(actual) == len(expected)
    mismatches = [
        pair for pair in zip(actual, expected) if not all(map(_values_match, *pair))
    ]
    assert mismatches[:3] == []


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-10, abs_tol=1e-10)
    return actual == expected


def _to_python_values(values: pa.ChunkedArray) -> list:
    return (
        values.cast(pa.timestamp("us", "UTC"))
        if pa.types.is_timestamp(values.type)
        else values
    ).to_pylist()


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type).partition("[")[0]) for field in table.schema]


def _normalize_json_columns(table: pa.Table) -> pa.Table:
    def normalize_json(text: str | None) -> str | None:
        try:
            return json.dumps(json.loads(text), sort_keys=True)
        except (TypeError, ValueError):
            return text

    for name in JSON_COLUMNS.intersection(table.column_names):
        normalized = pa.array(map(normalize_json, table[name].to_pylist()), pa.string())
        table = table.set_column(table.column_names.index(name), name, normalized)
    return table
