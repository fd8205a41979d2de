"""Parse forecast responses into hourly and daily rows.

A forecast has one location and two blocks, ``hourly`` and ``daily``. Each block is a ``time`` array
with one parallel array per measure. A validation error in either block rejects the whole response.
"""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_size,
    arrays_zip,
    coalesce,
    col,
    exists,
    expr,
    greatest,
    isnotnull,
    isnull,
    posexplode,
    signum,
    transform,
    when,
)

from feedmill.functions.clock import clock_time, utc_date
from feedmill.functions.documents import as_text, as_type, is_object, parse_as
from feedmill.operators.frames import evaluate_once
from feedmill.sources.responses import is_http_success, usable_body
from feedmill.sources.tables import FORECAST
from feedmill.weather.tables import (
    DAILY_MEASURES,
    HOURLY_MEASURES,
    LOCATION_COLUMNS,
    LOCATION_KEY,
    REJECTED_FORECASTS,
)

# Deduplication order for rows with the same key: earliest fetch, then first position in the response.
LOAD_ORDER = ("inserted_at", "response_id", "position")

_BLOCKS = {"hourly": HOURLY_MEASURES, "daily": DAILY_MEASURES}
_MEASURES = [(block, name) for block, measures in _BLOCKS.items() for name in measures]
_NON_ERROR_VERDICTS = ("ok", "empty")


def parse_forecasts(responses: DataFrame) -> DataFrame:
    """Parse and validate every forecast response without a shuffle. Responses are not deduplicated.

    ``verdict`` is the first of ``http_error``, ``bad_json``, ``length_mismatch``, ``bad_value`` and
    ``empty`` that applies, else ``ok``. The ``hourly`` and ``daily`` row arrays are populated only for
    ``ok`` responses, and the raw body is kept only for invalid ones, as ``rejected_body``.
    """
    forecasts = _with_document(responses.filter(col("source") == FORECAST))
    typed_df = evaluate_once(
        forecasts,
        **{
            name: as_type(col(f"document.{name}"), sql_type)
            for name, sql_type in LOCATION_COLUMNS.items()
        },
        **{block: _zip_block_arrays(block) for block in _BLOCKS},
    )
    verdict = col("verdict")
    is_ok = verdict == "ok"
    return evaluate_once(typed_df, verdict=_validation_verdict()).select(
        "response_id",
        "run_id",
        "status_code",
        "fetched_at",
        verdict,
        when(~verdict.isin(*_NON_ERROR_VERDICTS), col("body")).alias("rejected_body"),
        *(
            _coordinate(name).alias(name) if name in LOCATION_KEY else name
            for name in LOCATION_COLUMNS
        ),
        *(
            when(is_ok, array_size(block)).otherwise(0).alias(f"{block}_rows")
            for block in _BLOCKS
        ),
        *(when(is_ok, col(block)).alias(block) for block in _BLOCKS),
    )


def summarize_validation(forecasts: DataFrame) -> DataFrame:
    """Return one row per response with its validation verdict and row counts."""
    return forecasts.select(
        "response_id", "verdict", "hourly_rows", "daily_rows"
    ).distinct()


def rejected(forecasts: DataFrame) -> DataFrame:
    """Return the responses that failed validation. An empty forecast is not an error."""
    return forecasts.filter(~col("verdict").isin(*_NON_ERROR_VERDICTS)).select(
        *REJECTED_FORECASTS.columns
    )


def hourly_rows(forecasts: DataFrame) -> DataFrame:
    """Explode valid forecasts into candidate rows for the hourly table, one per array position."""
    return _rows(forecasts, "hourly")


def daily_rows(forecasts: DataFrame) -> DataFrame:
    """Explode valid forecasts into candidate rows for the daily table, one per array position."""
    return (
        _rows(forecasts, "daily")
        .withColumn("time", utc_date("time"))
        .withColumnRenamed("time", "date")
    )


def _rows(forecasts: DataFrame, block: str) -> DataFrame:
    entries = forecasts.select("*", posexplode(block).alias("position", "entry"))
    return entries.select(
        "response_id",
        "position",
        "entry.*",
        *LOCATION_COLUMNS,
        col("fetched_at").alias("inserted_at"),
    )


def _with_document(forecasts: DataFrame) -> DataFrame:
    """Add the parsed ``document`` and a ``well_typed`` flag for whether all blocks and arrays match the schema."""
    parsed_df = evaluate_once(forecasts, parsed=_parse_body())
    return parsed_df.withColumns(
        {"document": col("parsed.value"), "well_typed": col("parsed.conforms")}
    )


# Cache the large expressions so that streaming does not rebuild them for every micro-batch.
@cache
def _parse_body() -> Column:
    fields = [f"{name}: string" for name in LOCATION_COLUMNS]
    for block, measures in _BLOCKS.items():
        measure_fields = ", ".join(f"{name}: array<double>" for name in measures)
        fields.append(f"{block}: struct<time: array<string>, {measure_fields}>")
    return parse_as(usable_body(), f"struct<{', '.join(fields)}>")


@cache
def _zip_block_arrays(block: str) -> Column:
    """Zip a block's arrays into an array of structs. A missing measure becomes an empty array, padded with nulls."""
    converters = {
        "timestamp": lambda value: clock_time(as_text(value)),
        "int": _round_to_int,
    }
    arrays = []
    for name, sql_type in {"time": "timestamp", **_BLOCKS[block]}.items():
        values = expr(f"coalesce(document.{block}.{name}, array())")
        arrays.append(
            (
                transform(values, converters[sql_type])
                if sql_type in converters
                else values
            ).alias(name)
        )
    return arrays_zip(*arrays)


def _round_to_int(number: Column) -> Column:
    """Round half away from zero, returning null if the result cannot be cast to ``int``."""
    return (number + signum(number) / 2).try_cast("int")


def _coordinate(name: str) -> Column:
    return coalesce(name, f"req_{name}")


@cache
def _validation_verdict() -> Column:
    well_typed = col("well_typed")
    length_mismatch = " OR ".join(
        f"array_size(document.{block}.{name}) != coalesce(array_size(document.{block}.time), 0)"
        for block, name in _MEASURES
    )
    bad_value_conditions = [
        ~well_typed,
        *(isnotnull(f"document.{name}") & isnull(name) for name in LOCATION_COLUMNS),
        *(_coordinate(name).isNull() for name in LOCATION_KEY),
        *(exists(f"{block}.time", isnull) for block in _BLOCKS),
        exists(
            "document.hourly.weather_code",
            lambda code: code.isNotNull() & _round_to_int(code).isNull(),
        ),
    ]
    return (
        when(~is_http_success(), "http_error")
        .when(~well_typed & ~is_object(col("body")), "bad_json")
        .when(expr(length_mismatch), "length_mismatch")
        .when(greatest(*bad_value_conditions), "bad_value")
        .when(greatest(*map(array_size, _BLOCKS)) == 0, "empty")
        .otherwise("ok")
    )
