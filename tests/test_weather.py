"""Tests for forecast validation and for weather ingestion, models and reports."""

import itertools
import math
import random
from datetime import date, timedelta

import pytest

from feedmill.plans import weather
from feedmill.sources.tables import FORECAST
from feedmill.weather import analyses, forecasts, models, tables
from feedmill.weather.regions import regions
from tests.brute_force import haversine_km, find_connected_components
from tests.support import parse_utc, make_df, sort_rows, responses, rows

TEST_LOCATION = {"latitude": 1.5, "longitude": 2.5}
HOURS = ["2025-01-03T23:00", "2025-01-04T00:00"]


def make_forecast(**hourly) -> dict:
    return {**TEST_LOCATION, "hourly": {"time": HOURS, **hourly}}


def build_hourly_model(spark, *records):
    return models.hourly(
        make_df(
            spark, tables.HOURLY.schema, [TEST_LOCATION | record for record in records]
        )
    )


def build_daily_model(spark, *records):
    return models.daily(
        make_df(
            spark, tables.DAILY.schema, [TEST_LOCATION | record for record in records]
        )
    )


# All response bodies, valid or malformed, are synthetic test data.
VALIDATION_CASES = [
    (
        "ok",
        {
            "body": make_forecast(
                temperature_2m=[1, None], precipitation=None, extra=[1]
            )
        },
    ),
    (
        "ok",
        {
            "body": make_forecast(temperature_2m=["1.5", -2], weather_code=["3", 61.0]),
            "status_code": 304,
        },
    ),
    (
        "ok",
        {
            "body": make_forecast()
            | {"latitude": None, "elevation": "34", "daily": None},
            "req_latitude": 9.0,
        },
    ),
    ("empty", {"body": TEST_LOCATION}),
    ("empty", {"body": make_forecast(time=[], temperature_2m=[])}),
    ("http_error", {"body": make_forecast(), "status_code": 400}),
    ("http_error", {"body": make_forecast(), "status_code": None}),
    ("bad_json", {"body": None}),
    ("bad_json", {"body": "null"}),
    ("bad_json", {"body": [make_forecast()]}),
    ("bad_json", {"body": '{"latitude": 1, "longitude": 2, "hourly": {"time": ['}),
    ("bad_json", {"body": '{"latitude": 1, "longitude": 2}<html>'}),
    ("length_mismatch", {"body": make_forecast(precipitation=[])}),
    ("length_mismatch", {"body": make_forecast(time=None, precipitation=[1.0])}),
    ("length_mismatch", {"body": make_forecast(precipitation=["n/a"])}),
    (
        "length_mismatch",
        {"body": make_forecast(temperature_2m={"a": [1]}, precipitation=[1, 2, 3])},
    ),
    (
        "length_mismatch",
        {
            "body": make_forecast()
            | {"daily": {"time": ["2025-01-03"], "precipitation_sum": [1, 2]}}
        },
    ),
    ("bad_value", {"body": make_forecast(time=[HOURS[0], None])}),
    ("bad_value", {"body": make_forecast(time=[HOURS[0], 2025])}),
    ("bad_value", {"body": make_forecast() | {"daily": {"time": ["2025-02-30"]}}}),
    ("bad_value", {"body": make_forecast(temperature_2m=[1, "n/a"])}),
    ("bad_value", {"body": make_forecast(temperature_2m=[1, "NaN"])}),
    ("bad_value", {"body": make_forecast(temperature_2m=[1, ""])}),
    ("bad_value", {"body": make_forecast(temperature_2m=[True, 1])}),
    ("bad_value", {"body": make_forecast(temperature_2m=[[1], 1])}),
    ("bad_value", {"body": make_forecast(temperature_2m=5)}),
    ("bad_value", {"body": make_forecast(weather_code=[1, 2**31])}),
    ("bad_value", {"body": make_forecast() | {"longitude": None}}),
    (
        "bad_value",
        {"body": make_forecast() | {"latitude": "north"}, "req_latitude": 9.0},
    ),
    ("bad_value", {"body": make_forecast() | {"timezone": 1}}),
    ("bad_value", {"body": TEST_LOCATION | {"hourly": [1]}}),
]


def test_each_response_gets_first_matching_validation_status(spark):
    responses_df = responses(
        spark, FORECAST, *(response for _, response in VALIDATION_CASES)
    )
    expected = [
        (n, status, 2 * (status == "ok"), 0)
        for n, (status, _) in enumerate(VALIDATION_CASES, start=1)
    ]
    assert (
        rows(
            forecasts.summarize_validation(
                forecasts.parse_forecasts(responses_df.union(responses_df))
            )
        )
        == expected
    )


def test_parsing_preserves_local_times_and_falls_back_to_requested_coordinates(spark):
    body = make_forecast(temperature_2m=["1.5", None], weather_code=[2.5, "61"])
    body |= {
        "latitude": None,
        "timezone": "Asia/Tokyo",
        "daily": {"time": ["2025-01-03"], "precipitation_sum": [4]},
    }
    parsed_df = forecasts.parse_forecasts(
        responses(spark, FORECAST, {"body": body, "req_latitude": 9.0})
    )

    assert rows(
        forecasts.hourly_rows(parsed_df),
        "time",
        "temperature_2m",
        "precipitation",
        "weather_code",
    ) == [
        (parse_utc(HOURS[0]), 1.5, None, 3),
        (parse_utc(HOURS[1]), None, None, 61),
    ]
    assert rows(
        forecasts.daily_rows(parsed_df),
        "date",
        "precipitation_sum",
        *tables.LOCATION_COLUMNS
    ) == [(date(2025, 1, 3), 4.0, 9.0, 2.5, None, "Asia/Tokyo", None)]


def test_ingest_prefers_existing_rows_then_earliest_fetch_and_quarantines_invalid_responses(
    spark, warehouse
):
    existing_row = TEST_LOCATION | {
        "time": parse_utc(HOURS[0]),
        "temperature_2m": 0.0,
        "inserted_at": parse_utc("2030-01-01"),
    }
    warehouse.table(tables.HOURLY).append(
        make_df(spark, tables.HOURLY.schema, [existing_row])
    )
    partially_valid_body = make_forecast(precipitation=[]) | {
        "daily": {"time": ["2025-01-03"]}
    }
    responses_df = responses(
        spark,
        FORECAST,
        {
            "body": make_forecast(temperature_2m=[1, 1]),
            "fetched_at": parse_utc("2025-01-02"),
        },
        {
            "body": make_forecast(time=[HOURS[1]] * 2, temperature_2m=[None, 2]),
            "fetched_at": parse_utc("2025-01-01"),
        },
        {
            "body": make_forecast(temperature_2m=[3, 3]),
            "fetched_at": parse_utc("2025-01-01"),
        },
        {"body": partially_valid_body, "fetched_at": parse_utc("2024-12-31")},
        {"body": TEST_LOCATION},
    )
    for _ in range(2):
        weather.ingest(warehouse, responses_df)

    assert rows(
        warehouse.read(tables.HOURLY), "time", "temperature_2m", "inserted_at"
    ) == [
        (parse_utc(HOURS[0]), 0.0, parse_utc("2030-01-01")),
        (parse_utc(HOURS[1]), None, parse_utc("2025-01-01")),
    ]
    assert warehouse.read(tables.DAILY).isEmpty()
    assert rows(
        warehouse.read(tables.REJECTED_FORECASTS), "response_id", "verdict"
    ) == [(4, "length_mismatch")]
    assert warehouse.load_state(tables.NAMESPACE) == "ready"


def test_daily_values_are_reconciled_with_hourly_aggregates(spark):
    hourly_df = build_hourly_model(
        spark,
        {
            "time": parse_utc("2024-05-01T00:00"),
            "temperature_2m": 3.0,
            "precipitation": 0.5,
        },
        {"time": parse_utc("2024-05-01T23:00"), "temperature_2m": 9.0},
        {"time": parse_utc("2024-05-02T00:00")},
        {
            "time": parse_utc("2024-05-03T00:00"),
            "temperature_2m": 1.0,
            "latitude": 1.5000001,
        },
    )
    daily_values = {
        "temperature_2m_max": 10.0,
        "temperature_2m_min": 3.0,
        "precipitation_sum": 0.25,
    }
    daily_df = build_daily_model(
        spark, *({"date": date(2024, 5, day), **daily_values} for day in (1, 2, 3))
    )
    quality_df = models.reconcile_daily(
        daily_df, models.aggregate_hourly_to_daily(hourly_df)
    )

    assert rows(quality_df, "observed_date", *models.DELTAS, "hourly_samples") == [
        (date(2024, 5, 1), 1.0, 0.0, -0.25, 2),
        (date(2024, 5, 2), None, None, 0.25, 1),
        (date(2024, 5, 3), None, None, None, None),
    ]
    assert rows(analyses.quality_scorecard(quality_df)) == [(1.5, 2.5, 3, 1, 2, 1, 1.0)]


def test_drift_uses_first_entry_per_hour_and_latest_non_null_temperature(
    spark, scratch
):
    responses_df = responses(
        spark,
        FORECAST,
        {
            "body": make_forecast(temperature_2m=[1, 5]),
            "fetched_at": parse_utc("2025-01-01T23:59"),
        },
        {
            "body": make_forecast(temperature_2m=[4, None]),
            "fetched_at": parse_utc("2025-01-04"),
        },
        {
            "body": make_forecast(temperature_2m=[3, None]),
            "fetched_at": parse_utc("2025-01-04"),
        },
        {
            "body": make_forecast(time=[HOURS[0]] * 2, temperature_2m=[None, 99]),
            "fetched_at": parse_utc("2025-01-05"),
        },
    )
    drift_df = analyses.forecast_drift(
        forecasts.parse_forecasts(responses_df.union(responses_df)), scratch
    )
    assert rows(drift_df) == [(-1, 1, 1.0, 1.0, 1.0), (2, 1, -2.0, 2.0, 2.0)]


def test_gaps_span_days_and_round_up_partial_hours(spark):
    times = [
        parse_utc(text)
        for text in (
            "2024-05-01T23:00",
            "2024-05-02",
            "2024-05-02T01:00:01",
            "2024-05-05T01:00:01",
        )
    ]
    gaps_df = analyses.hour_gaps(
        build_hourly_model(spark, *({"time": time} for time in times))
    )
    assert rows(gaps_df, "last_before", "first_after", "missing_hours") == [
        (*times[1:3], 1),
        (*times[2:], 71),
    ]


def test_spike_detection_requires_both_neighbours(spark):
    temperatures = [0.0, 10.5, 0.0, 10.25, 20.25, None, 40.0, 0.0]
    start = parse_utc("2024-05-01T22:00")
    records = [
        {"time": start + timedelta(hours=n), "temperature_2m": value}
        for n, value in enumerate(temperatures)
    ]
    spikes_df = analyses.temperature_spikes(build_hourly_model(spark, *records))
    assert rows(spikes_df, "observed_at", "direction") == [
        (records[1]["time"], "high"),
        (records[2]["time"], "low"),
    ]


def test_utc_conversion_handles_dst_transitions_and_unknown_timezones(spark):
    expected = [
        (parse_utc("2024-03-31T02:30"), "Europe/Berlin", parse_utc("2024-03-31T01:30")),
        (parse_utc("2024-10-27T02:30"), "Europe/Berlin", parse_utc("2024-10-27T00:30")),
        (parse_utc("2024-01-01"), "Asia/Kolkata", parse_utc("2023-12-31T18:30")),
        (parse_utc("2024-07-01"), "EST", parse_utc("2024-07-01T05:00")),
        *(
            (parse_utc("2024-01-01"), zone, None)
            for zone in ("Mars/Olympus", "+01:00", "PST", "", None)
        ),
    ]
    hourly_df = build_hourly_model(
        spark, *({"time": time, "timezone": zone} for time, zone, _ in expected)
    )
    assert rows(
        analyses.with_true_instants(hourly_df), "local_time", "timezone", "utc_time"
    ) == sort_rows(expected)


@pytest.mark.parametrize("seed", [0, 1])
def test_regions_match_brute_force_at_antimeridian_pole_and_distance_threshold(
    spark, scratch, seed
):
    rng = random.Random(seed)
    threshold_deg = math.degrees(25 / 6371)
    points = {
        (rng.uniform(-1.5, 1.5), (rng.uniform(358.5, 361.5) % 360) - 180)
        for _ in range(170)
    }
    points |= {(rng.uniform(89.2, 90), rng.uniform(-180, 180)) for _ in range(25)} | {
        (90.0, 0.0),
        (90.0, 77.0),
    }
    for longitude, gap_deg in (
        (10.0, threshold_deg - 1e-8),
        (20.0, threshold_deg + 1e-8),
    ):
        for boundary_lat, direction in ((40.0, -1), (40.0 + gap_deg, 1)):
            offsets = (
                (rng.uniform(1e-6, 0.02), rng.uniform(-0.02, 0.02)) for _ in range(80)
            )
            points |= {
                (boundary_lat, longitude),
                *(
                    (boundary_lat + direction * dlat, longitude + dlon)
                    for dlat, dlon in offsets
                ),
            }

    edges = [
        pair for pair in itertools.combinations(points, 2) if haversine_km(*pair) <= 25
    ]
    components = find_connected_components([*points, (math.inf, 0.0)], edges)
    expected = [
        (*point, *min(component), len(component))
        for component in components
        for point in component
    ]

    observations_df = make_df(
        spark, "latitude double, longitude double", [*points, *points, (math.inf, 0.0)]
    )
    assert rows(regions(observations_df, scratch)) == sort_rows(expected)
