"""Schema inference and daily schema drift detection for JSON payloads.

Traversal runs in Python because Spark expressions cannot recurse over JSON of unknown structure and depth.
"""

import json
import sys
from collections.abc import Iterator
from json.scanner import py_make_scanner

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    count,
    inline,
    lit,
    nullif,
    sort_array,
    unix_date,
    when,
)

from feedmill.functions.clock import utc_date
from feedmill.operators.ranking import first_per_key
from feedmill.scratch import Scratch
from feedmill.sources.responses import is_http_success
from feedmill.sources.tables import STORE_DETAILS

_JSON_TYPES = {
    dict: "object",
    list: "array",
    str: "string",
    float: "number",
    bool: "boolean",
    type(None): "null",
}
_JSON_SHAPE_TYPE = pa.list_(pa.struct({"path": pa.string(), "json_type": pa.string()}))


def load_json(text: str):
    """Parse strict JSON of any depth, reading numbers as floats. Raise ``ValueError`` on invalid input."""

    def reject_constant(constant: str):
        raise ValueError(f"{constant} is not JSON")

    decoder = json.JSONDecoder(parse_int=float, parse_constant=reject_constant)
    try:
        return decoder.decode(text)
    except RecursionError:
        # Unlike the C scanner, the pure-Python scanner keeps its stack frames on the heap.
        decoder.scan_once = py_make_scanner(decoder)
        sys.setrecursionlimit(max(sys.getrecursionlimit(), 2 * len(text) + 1000))
        return decoder.decode(text)


def infer_json_shape(text: str, keyed_by_id: bool = False) -> set[tuple[str, str]]:
    """Return the path and JSON type of every value in a payload, or an empty set for invalid JSON.

    Paths start with ``$`` and append ``.name`` for object fields and ``[]`` for array elements. With
    ``keyed_by_id``, top-level keys are treated as data and normalized to ``*``.
    """
    try:
        stack = [("$", load_json(text))]
    except ValueError:
        return set()
    shape = set()
    while stack:
        path, value = stack.pop()
        shape.add((path, _JSON_TYPES[type(value)]))
        if isinstance(value, dict):
            stack += (
                ("$.*" if keyed_by_id and path == "$" else f"{path}.{key}", value[key])
                for key in value
            )
        elif isinstance(value, list):
            stack += zip([f"{path}[]"] * len(value), value)
    return {
        (path.encode(errors="replace").decode(), json_type) for path, json_type in shape
    }


def schema_drift(responses: DataFrame, scratch: Scratch) -> DataFrame:
    """Return the first-seen date and that day's response count for each source, JSON path and type.

    ``change`` is ``baseline`` on the source's first day, ``new_member`` for a previously unseen path,
    and ``new_type`` otherwise.
    """

    def infer_shapes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            payloads = zip(batch["body"], batch["source"].to_pylist())
            shapes = pa.array(
                (
                    list(infer_json_shape(body.as_py(), source == STORE_DETAILS))
                    for body, source in payloads
                ),
                _JSON_SHAPE_TYPE,
            )
            yield batch.drop_columns("body").append_column("shape", shapes)

    fetch_date = utc_date("fetched_at").alias("fetch_date")
    success_df = responses.filter(is_http_success() & col("body").isNotNull()).select(
        "response_id", "source", fetch_date, "body"
    )
    shape_ddl = "array<struct<path: string, json_type: string>>"
    daily_counts_df = (
        success_df.mapInArrow(
            infer_shapes,
            f"response_id bigint, source string, fetch_date date, shape {shape_ddl}",
        )
        .dropDuplicates(["response_id"])
        .select("*", inline("shape"))
        .groupBy("source", "fetch_date", "path", "json_type")
        .agg(
            count("*").alias("responses"),
            F.min("response_id").alias("example_response_id"),
        )
    )
    first_seen_df = scratch.keep(
        first_per_key(daily_counts_df, ["source", "path", "json_type"], ["fetch_date"])
    )

    baseline_dates_df = first_seen_df.groupBy("source").agg(
        F.min("fetch_date").alias("first_day")
    )
    window = Window.partitionBy("source", "path").orderBy(unix_date("fetch_date"))
    earlier_types = sort_array(
        collect_list("json_type").over(
            window.rangeBetween(Window.unboundedPreceding, -1)
        )
    )
    change_type = (
        when(col("fetch_date") == col("first_day"), "baseline")
        .when(col("earlier_types").isNull(), "new_member")
        .otherwise("new_type")
    )
    return (
        first_seen_df.withColumn(
            "earlier_types", nullif(array_join(earlier_types, ","), lit(""))
        )
        .join(baseline_dates_df, "source")
        .select(
            *first_seen_df.columns[:4],
            change_type.alias("change"),
            "earlier_types",
            *first_seen_df.columns[4:],
        )
    )
