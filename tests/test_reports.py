"""Tests for run summaries, schema drift, backfills, resampling and the data dictionary. Malformed bodies are synthetic."""

from datetime import date

import pytest

from feedmill.creatures import analyses as creatures
from feedmill.creatures.tables import BASE_MODEL, STAT_PIVOT, TYPE_PIVOT
from feedmill.plans.outcomes import run_summary
from feedmill.quality import sql as quality_sql
from feedmill.quality.queries import model_dictionary
from feedmill.sources import payloads, tables
from feedmill.weather import analyses as weather
from feedmill.weather import sql as weather_sql
from feedmill.weather.queries import weather_backfill_runs
from feedmill.weather.tables import HOURLY_MODEL
from tests.support import (
    assert_matches_sql,
    parse_utc,
    column,
    run_duckdb,
    make_df,
    responses,
    rows,
)


def make_hourly_df(spark, *records):
    defaults = {"latitude": 0.0005, "longitude": -120.0}
    readings = (
        {**defaults, **record, "observed_date": record["observed_at"].date()}
        for record in records
    )
    return make_df(spark, HOURLY_MODEL.schema, readings)


def test_run_is_complete_only_if_responses_are_valid(spark):
    document = {"id": 1, "name": "A"}
    responses_df = responses(
        spark,
        tables.CREATURE_DETAIL,
        {
            "run_id": 1,
            "source": tables.FORECAST,
            "body": {"daily": {"precipitation_sum": [1]}},
        },
        {"run_id": 2, "body": "{"},
        {"run_id": 2, "body": document, "attempt": 2},
        {"run_id": 3, "body": document},
        {"run_id": 3, "body": "<html>", "endpoint": "other"},
        {"run_id": 4, "source": tables.PAGE_PROBE, "appid": 1, "body": "Just a moment"},
    )
    runs_df = make_df(spark, tables.RUNS.schema, zip(range(1, 6)))
    outcomes = dict(rows(run_summary(runs_df, responses_df), "run_id", "outcome"))
    assert outcomes == {
        1: "failed",
        2: "complete",
        3: "partial",
        4: "failed",
        5: "silent",
    }


def test_schema_drift_distinguishes_new_fields_from_new_types(spark, scratch):
    responses_df = responses(
        spark,
        tables.STORE_DETAILS,
        {"body": '{"1":{"a":"x","a":[1,true]}}'},
        {"body": {"2": {"a": [2.5]}}},
        {"body": {"3": {"a": ["1"], "B": None}}, "fetched_at": parse_utc("2025-01-06")},
        {"body": '{"4":NaN}', "fetched_at": parse_utc("2025-01-01")},
        {"body": [], "status_code": 500},
    )
    baseline_date = date(2025, 1, 5)
    drift_date = date(2025, 1, 6)
    assert rows(
        payloads.schema_drift(responses_df.union(responses_df), scratch).drop("source")
    ) == [
        (baseline_date, "$", "object", "baseline", None, 2, 1),
        (baseline_date, "$.*", "object", "baseline", None, 2, 1),
        (baseline_date, "$.*.a", "array", "baseline", None, 2, 1),
        (baseline_date, "$.*.a[]", "boolean", "baseline", None, 1, 1),
        (baseline_date, "$.*.a[]", "number", "baseline", None, 2, 1),
        (drift_date, "$.*.B", "null", "new_member", None, 1, 3),
        (drift_date, "$.*.a[]", "string", "new_type", "boolean,number", 1, 3),
    ]


def test_infer_json_shape_has_no_depth_limit():
    assert len(payloads.infer_json_shape("[" * 12_000 + "]" * 12_000)) == 12_000


def test_backfill_spans_match_sql_and_settings_round_trip(spark, data_root):
    runs_df = weather_backfill_runs(spark, str(data_root / "sf0.01"))
    assert_matches_sql(
        runs_df.select(runs_df.columns[:6]),
        data_root / "sf0.01",
        weather_sql.BACKFILL_SPANS,
    )
    assert all(
        float(setting) == latitude
        for setting, latitude in rows(runs_df, "latitude_setting", "latitude")
    )


def test_backfill_coordinates_avoid_scientific_notation(spark):
    hourly_df = make_hourly_df(
        spark,
        {"observed_at": parse_utc("2025-01-01T23:00")},
        {"observed_at": parse_utc("2025-01-02T05:00")},
    )
    [url] = column(weather.backfill_runs(hourly_df, run_date=date(2025, 1, 4)), "url")
    assert "?latitude=0.0005&longitude=-120&past_days=2&" in url


def test_resampling_interpolates_only_short_gaps(spark):
    readings = {
        "1969-12-31T21:30": 1.0,
        "1970-01-01T00:00": None,
        "1970-01-01T01:30": 9.0,
        "1970-01-01T06:00": 2.0,
    }
    hourly_df = make_hourly_df(
        spark,
        *(
            {"observed_at": parse_utc(time), "temperature_2m": value}
            for time, value in readings.items()
        ),
    )
    resampled = rows(
        weather.resampled_hours(hourly_df, 4),
        "observed_at",
        "temperature_2m",
        "stored",
        "filled_measures",
    )

    assert [row[1] for row in resampled] == [
        1,
        2,
        4,
        6,
        8,
        9,
        None,
        None,
        None,
        None,
        2,
    ]
    assert [row[2:] for row in resampled[:4]] == [
        (True, 0),
        (False, 1),
        (False, 1),
        (True, 1),
    ]


def test_utc_conversion_accepts_only_iana_time_zones(spark):
    hourly_df = make_hourly_df(
        spark,
        *(
            {"observed_at": parse_utc("2025-01-01T08:00"), "timezone": tz}
            for tz in ("ROC", "SystemV/AST4")
        ),
    )
    assert column(weather.with_true_instants(hourly_df), "utc_time") == [
        None,
        parse_utc("2025-01-01"),
    ]


def test_stat_total_above_int32_range_is_classified_as_legendary(spark):
    inputs = (
        (BASE_MODEL, (1,)),
        (TYPE_PIVOT, (1, "rock")),
        (STAT_PIVOT, (1, *[2**30] * 6, None)),
    )
    profile_df = creatures.type_combination_profile(
        *(make_df(spark, spec.schema, [row]) for spec, row in inputs)
    )
    assert rows(profile_df, "avg_total_stats", "legendary", "weak") == [
        (pytest.approx(6 * 2**30), 1, 0)
    ]


def test_data_dictionary_describes_every_column_and_matches_check_report(
    spark, data_root
):
    data_dir = data_root / "sf0.001"
    entries = {
        (model, name): metadata
        for model, name, *metadata in rows(model_dictionary(spark, str(data_dir)))
    }
    assert len(entries) == 144
    assert all(description for _, description, *_ in entries.values())
    assert entries["monthly_players", "avg_concurrent_players"][0] == "decimal(18,2)"

    for table, name, check, failures, _ in rows(
        run_duckdb(data_dir, quality_sql.CHECK_REPORT)
    ):
        if (table, name) in entries:
            *_, checks, row_count, non_null_count = entries[table, name]
            assert check in checks.split(",")
            assert check != "not_null" or row_count - non_null_count == failures
