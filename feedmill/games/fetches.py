"""Parse game responses into app details, player readings and audit log rows.

Each parser returns one row per response without a shuffle, ending with the same three audit log
columns: ``ok``, ``error_message`` and ``summary``. Responses without an app id are not loaded.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    array_size,
    coalesce,
    col,
    concat,
    create_map,
    greatest,
    lit,
    lower,
    nullif,
    posexplode,
    struct,
    substring,
    substring_index,
    to_json,
    transform,
    try_element_at,
    when,
)

from feedmill.functions.clock import from_epoch_millis
from feedmill.functions.documents import (
    as_boolean,
    as_integer,
    as_json,
    as_plain_text,
    get_array_elements,
    is_true,
    get_field,
    get_fields,
    parse_json,
    try_parse,
)
from feedmill.functions.text import to_number
from feedmill.games.tables import APP_DETAILS, CHART_READINGS_SOURCE, JSON_FIELDS
from feedmill.operators.frames import evaluate_once, union_all
from feedmill.sources.responses import is_http_success, http_failure_reason, usable_body
from feedmill.sources.tables import PAGE_PROBE, PLAYER_CHART, STORE_DETAILS

# Deduplication order: keep the latest fetch per key, breaking ties by the last position in the response.
DETAILS_ORDER = ("ingested_at", "response_id")
READINGS_ORDER = (*DETAILS_ORDER, "position")

# Bot challenge pages contain one of these phrases near the start of the body.
BOT_CHALLENGE_PHRASES = ("just a moment", "enable javascript and cookies", "cf_chl")
BOT_CHALLENGE_MESSAGE = "Blocked by Cloudflare challenge"
PAGE_PREFIX_LENGTH = 3000
EXCERPT_LENGTH = 400

_FETCH_COLUMNS = (
    "response_id",
    "source",
    "endpoint",
    "appid",
    "status_code",
    "fetched_at",
)


def app_list(targets: DataFrame, app_names: Mapping[int, str]) -> DataFrame:
    """Return one row per target app, with its configured name and the start time of its latest run."""
    name_lookup = create_map(
        *(lit(item) for entry in app_names.items() for item in entry)
    ).cast("map<bigint, string>")
    latest_targets = targets.groupBy("appid").agg(
        F.max("started_at").alias("ingested_at")
    )
    return latest_targets.select(
        "appid", try_element_at(name_lookup, "appid").alias("name"), "ingested_at"
    )


def parse_details(responses: DataFrame) -> DataFrame:
    """Parse store responses, whose bodies are keyed by app id. ``details`` is also populated for failures."""
    parsed = evaluate_once(
        _filter_app_responses(responses, STORE_DETAILS),
        envelope=parse_json(usable_body()),
    )
    envelope, data = col("envelope"), col("data")
    entries = evaluate_once(
        parsed,
        entry=get_fields(
            get_field(envelope, col("appid").cast("string")), "success", "data"
        ),
    )
    success = is_true(as_boolean(col("entry.success")))
    payload = when(success, col("entry.data"))
    name = as_plain_text(data["name"])
    details = struct(
        as_plain_text(data["type"]).alias("type"),
        name.alias("name"),
        as_boolean(data["is_free"]).alias("is_free"),
        as_integer(data["required_age"]).alias("required_age"),
        *(as_json(data[field]).alias(field) for field in JSON_FIELDS),
        as_json(payload).alias("payload"),
    )
    payload_fields = get_fields(
        payload, "type", "name", "is_free", "required_age", *JSON_FIELDS
    )
    return evaluate_once(entries, ok=success, data=payload_fields).select(
        *_FETCH_COLUMNS,
        details.alias("details"),
        "ok",
        coalesce(
            http_failure_reason(), when(envelope.isNull(), "body is not JSON")
        ).alias("error_message"),
        _build_summary_json(name=name).alias("summary"),
    )


def build_detail_rows(details: DataFrame) -> DataFrame:
    """Flatten each parsed store response into a row to upsert into the details table."""
    flattened = details.select("*", "details.*").withColumnsRenamed(
        {"ok": "success", "fetched_at": "ingested_at"}
    )
    return flattened.select("response_id", *APP_DETAILS.columns)


def parse_charts(responses: DataFrame) -> DataFrame:
    """Parse chart responses, which are arrays of ``[epoch milliseconds, players]`` pairs, into ``points``.

    Elements that are not pairs are skipped. The first invalid pair marks the response as failed, but
    the points before it are kept.
    """
    # Most charts are purely numeric and parse in one pass; only the rest need per-value parsing.
    fast_path = try_parse(usable_body(), "array<array<double>>")
    fallback = transform(
        get_array_elements(parse_json(usable_body())),
        lambda pair: transform(get_array_elements(pair), _parse_chart_number),
    )
    pairs = F.filter(
        coalesce(fast_path, fallback), lambda element: array_size(element) == 2
    )
    parsed = evaluate_once(
        _filter_app_responses(responses, PLAYER_CHART),
        points=transform(pairs, _parse_chart_point),
    )

    points = col("points")
    first_invalid_pos = col("first_bad")
    invalid_flags = transform(
        points,
        lambda point: point.observed_at.isNull() | point.concurrent_players.isNull(),
    )
    parse_error = when(points.isNull(), "body is not a JSON array").when(
        first_invalid_pos > 0,
        concat(lit("cannot read pair "), first_invalid_pos.cast("string")),
    )
    return evaluate_once(
        parsed, first_bad=array_position(invalid_flags, True).cast("int")
    ).select(
        *_FETCH_COLUMNS,
        when(first_invalid_pos > 0, F.slice(points, 1, first_invalid_pos - 1))
        .otherwise(points)
        .alias("points"),
        parse_error.isNull().alias("ok"),
        coalesce(http_failure_reason(), parse_error).alias("error_message"),
        when(
            parse_error.isNull(), _build_summary_json(points=array_size(points))
        ).alias("summary"),
    )


def build_reading_rows(charts: DataFrame) -> DataFrame:
    """Explode parsed charts into one row per point, to upsert into the player time series."""
    return charts.select("*", posexplode("points").alias("position", "point")).select(
        "response_id",
        "position",
        lit(CHART_READINGS_SOURCE).alias("source"),
        "appid",
        "point.*",
        col("fetched_at").alias("ingested_at"),
    )


def parse_probes(responses: DataFrame) -> DataFrame:
    """Classify probed pages as reachable, failed or ``blocked``, and keep an ``excerpt`` of each.

    Only the start of the body is searched for bot challenge phrases, as later matches are ordinary content.
    """
    probes = responses.filter(col("source") == PAGE_PROBE)
    page_prefix = col("top")
    is_blocked = is_true(
        greatest(*(page_prefix.contains(phrase) for phrase in BOT_CHALLENGE_PHRASES))
    )
    excerpt = nullif(substring(page_prefix, 1, EXCERPT_LENGTH), lit(""))
    return evaluate_once(
        probes, top=lower(substring("body", 1, PAGE_PREFIX_LENGTH))
    ).select(
        *_FETCH_COLUMNS,
        is_blocked.alias("blocked"),
        excerpt.alias("excerpt"),
        (is_http_success() & ~is_blocked).alias("ok"),
        when(is_blocked, BOT_CHALLENGE_MESSAGE)
        .otherwise(col("error_message"))
        .alias("error_message"),
        _build_summary_json(excerpt=excerpt).alias("summary"),
    )


def build_log_rows(*parsed_dfs: DataFrame) -> DataFrame:
    """Union parsed details, charts and probes into audit log rows. Ids are assigned later."""
    fetches = union_all(
        df.select(*_FETCH_COLUMNS, "ok", "error_message", "summary")
        for df in parsed_dfs
    )
    return (
        fetches.filter(col("appid").isNotNull())
        .withColumn("endpoint", substring_index("endpoint", "?", 1))
        .withColumnRenamed("summary", "payload")
    )


def _filter_app_responses(responses: DataFrame, source: str) -> DataFrame:
    return responses.filter((col("source") == source) & col("appid").isNotNull())


def _parse_chart_point(pair: Column) -> Column:
    """Convert a pair to a timestamp and a player count, each null if invalid. Fractional counts are truncated."""
    players = pair[1].try_cast("int")
    return struct(
        from_epoch_millis(pair[0]).alias("observed_at"),
        players.alias("concurrent_players"),
    )


def _parse_chart_number(value: Column) -> Column:
    """Parse a number or a quoted integer as a double. Returns null for other values."""
    return coalesce(to_number(value), as_integer(value, "double"))


def _build_summary_json(**fields: Column) -> Column:
    summary = struct(*(value.alias(name) for name, value in fields.items()))
    return to_json(summary, {"ignoreNullFields": "false"})
