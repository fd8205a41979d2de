"""DuckDB SQL fragments shared by the ``sql`` modules.

Each package's ``sql`` module holds reference implementations of its queries, written for clarity rather
than scale. Tests compare the Spark jobs against them; no job depends on them.
"""


def utc_date(timestamp: str) -> str:
    """Return SQL for the UTC date of a timestamp."""
    return f"({timestamp} AT TIME ZONE 'UTC')::DATE"


def utc_month(timestamp: str) -> str:
    """Return SQL for the first day of a timestamp's UTC month."""
    return f"date_trunc('month', {timestamp} AT TIME ZONE 'UTC')::DATE"


def json(text: str) -> str:
    """Return SQL that casts text to JSON, or null if invalid."""
    return f"TRY_CAST({text} AS JSON)"


def entries(value: str) -> str:
    """Return SQL that converts a JSON array to a list, or null for non-arrays."""
    return f"(CASE WHEN json_type({value}) = 'ARRAY' THEN json_extract({value}, '$[*]') END)"


def integer(text: str, sql_type: str = "INTEGER") -> str:
    """Return SQL that parses text as an integer, or null if invalid or out of range."""
    return f"(CASE WHEN regexp_full_match({text}, '[+-]?[0-9]+') THEN TRY_CAST({text} AS {sql_type}) END)"


def number(text: str) -> str:
    """Return SQL that parses text as a double, or null if invalid."""
    return f"(CASE WHEN regexp_full_match({text}, '[-+0-9.eE]+') THEN TRY_CAST({text} AS DOUBLE) END)"


def stripped(text: str) -> str:
    """Return SQL that strips leading and trailing whitespace."""
    return rf"regexp_replace({text}, '^[\s\pZ]+|[\s\pZ]+$', '', 'g')"


def responses(source: str) -> str:
    """Return SQL for a source's deduplicated responses. ``doc`` is the body as JSON for non-error statuses."""
    return f"""(
        SELECT DISTINCT *, CASE WHEN status_code < 400 THEN {json("body")} END AS doc
        FROM api_responses WHERE source = '{source}')"""
