"""Tests for requests, fetching, landing and archiving. All responses are synthetic; no test uses the network."""

import io
import json
from collections import Counter
from dataclasses import replace
from datetime import date
from email import message_from_string
from pathlib import Path
from urllib.error import HTTPError

import pytest

from feedmill.plans import intake
from feedmill.settings import FeedConfig, FetchPolicy
from feedmill.sources import http, requests, tables, targets
from feedmill.sources.landing import Landing
from feedmill.sources.responses import retry_outcomes
from feedmill.warehouse import Warehouse
from tests.support import parse_utc, column, make_df, responses, rows


def make_runs_df(spark, domain: str, *run_overrides: dict):
    defaults = {"domain": domain, "started_at": parse_utc("2025-01-01")}
    return make_df(
        spark,
        tables.RUNS.schema,
        [
            {"run_id": n, **defaults, **overrides}
            for n, overrides in enumerate(run_overrides, 1)
        ],
    )


def test_target_list_parsing_is_lenient_but_invalid_token_rejects_run(spark):
    target_lists = [
        " 010, ,\t+77\n,10,-3,",
        None,
        "",
        "10,x",
        "1 2",
        "1.0",
        str(2**63),
        "0" * 30 + str(2**63 - 1),
    ]
    runs_df = make_runs_df(
        spark,
        tables.GAMES,
        *({"target_app_ids": text} for text in target_lists),
        {"domain": tables.WEATHER},
    )
    feed_config = FeedConfig(target_app_ids=[5])

    accepted_df = targets.get_target_apps(runs_df, feed_config)
    assert rows(accepted_df, "run_id", "appid") == [
        (1, -3),
        (1, 10),
        (1, 77),
        (2, 5),
        (8, 2**63 - 1),
    ]
    rejected_df = targets.find_rejected_target_lists(runs_df, feed_config)
    assert rows(rejected_df, "run_id", "bad_token") == [
        (4, "x"),
        (5, "1 2"),
        (6, "1.0"),
        (7, str(2**63)),
    ]


def test_forecast_requests_preserve_coordinate_formatting(spark):
    feed_config = FeedConfig(
        forecast_url="https://w.example/f",
        hourly_measures=["a", "b"],
        daily_measures=["c"],
    )
    requests_df = requests.build_forecast_requests(
        make_runs_df(spark, tables.WEATHER, {"latitude": "0.00050", "past_days": 0}),
        feed_config,
    )
    assert column(requests_df, "url") == [
        "https://w.example/f?latitude=0.00050&longitude=13.41&past_days=0&hourly=a,b&daily=c&timezone=auto"
    ]


def test_listing_entries_without_url_are_skipped_without_renumbering(spark):
    listing = {
        "results": [
            {"name": "a", "url": "u"},
            {"name": "b"},
            7,
            {"url": "u"},
            {"name": "e", "url": "v"},
        ]
    }
    responses_df = responses(
        spark,
        tables.CREATURE_LISTING,
        *({"body": listing, "run_id": run_id} for run_id in (1, 2, 99)),
        {"body": listing, "status_code": 500},
        {"body": [listing]},
        {"body": {"results": None}},
    )
    runs_df = make_runs_df(
        spark, tables.CREATURES, {"listing_limit": 4}, {"listing_limit": -1}
    )

    requests_df = requests.build_detail_requests(
        responses_df.union(responses_df), runs_df
    )
    assert rows(requests_df, "response_id", "position") == [
        (1, 1),
        (1, 4),
        (3, 1),
        (3, 4),
        (3, 5),
    ]
    assert column(requests.find_failed_listings(responses_df), "response_id") == [4, 5]


def test_retry_outcome_uses_first_success_or_last_attempt(spark):
    attempts = [
        ("a", 3, 200, '{"id": 3}'),
        ("a", 2, 200, "{}"),
        ("a", 1, 200, "{"),
        ("b", 1, 200, '{"id": 1}'),
    ]
    attempts += [
        ("c", 3, 500, "{}"),
        ("c", 3, None, None),
        ("c", 1, 404, ""),
        ("c", 4, 200, '{"id": 1}'),
    ]
    records = [
        dict(zip(("endpoint", "attempt", "status_code", "body"), attempt))
        for attempt in attempts
    ]
    outcomes_df = retry_outcomes(responses(spark, tables.CREATURE_DETAIL, *records))
    assert rows(outcomes_df, "endpoint", "response_id", "outcome") == [
        ("a", 2, "empty"),
        ("b", 4, "fetched"),
        ("c", 6, "skipped"),
    ]


def make_flaky_transport():
    """Return a fake transport where one creature URL succeeds immediately, one on the third attempt and one never."""
    call_counts = Counter()

    def transport(url, headers, timeout):
        call_counts[url] += 1
        if "limit=" in url:
            return 200, json.dumps(
                {
                    "results": [
                        {"url": name} for name in ("prompt", "slow", "dead", "prompt")
                    ]
                }
            )
        if url == "dead" or "chart-data" in url:
            raise TimeoutError(f"timed out after {timeout:g} s")
        if url == "slow":
            return [(503, "{}"), (200, '{"id":'), (200, '{"id": 2}')][
                call_counts[url] - 1
            ]
        return 200, json.dumps(headers)

    return transport


def test_fetch_retries_only_creature_requests_and_records_each_attempt_once(
    spark, warehouse
):
    policy = FetchPolicy(max_in_flight=20, backoff_seconds=0.05, user_agent="tests")
    feed_config = FeedConfig(target_app_ids=[7])
    warehouse = Warehouse(
        spark, replace(warehouse.settings, fetch=policy, feeds=feed_config)
    )
    runs_df = intake.trigger_runs(warehouse, list(tables.DOMAIN_SOURCES))
    responses_df = intake.fetch_runs(warehouse, runs_df, make_flaky_transport())

    assert rows(
        responses_df, "source", "attempt", "status_code", "appid", "req_latitude"
    ) == [
        *(
            (tables.CREATURE_DETAIL, 1, status, None, None)
            for status in (None, 200, 503)
        ),
        *(
            (tables.CREATURE_DETAIL, attempt, status, None, None)
            for attempt in (2, 3)
            for status in (None, 200)
        ),
        (tables.CREATURE_LISTING, 1, 200, None, None),
        (tables.FORECAST, 1, 200, None, 52.52),
        (tables.STORE_DETAILS, 1, 200, 7, None),
        (tables.PLAYER_CHART, 1, None, 7, None),
        (tables.PAGE_PROBE, 1, 200, 7, None),
    ]
    assert set(column(responses_df, "error_message")) == {None, "timed out after 30 s"}
    assert column(responses_df.filter("endpoint = 'prompt'"), "body") == [
        '{"User-Agent": "tests"}'
    ]
    first_ts, second_ts, third_ts = column(
        responses_df.filter("endpoint = 'dead'"), "fetched_at"
    )
    assert (second_ts - first_ts).total_seconds() >= 0.05 and (
        third_ts - second_ts
    ).total_seconds() >= 0.1

    response_rows = rows(responses_df)
    assert len(set(column(responses_df, "response_id"))) == len(response_rows)
    assert (
        rows(intake.fetch_runs(warehouse, runs_df, make_flaky_transport()))
        == response_rows
    )
    assert column(intake.trigger_runs(warehouse, [tables.GAMES]), "run_id") == [4]


def test_http_get_returns_error_responses_and_rejects_non_http_urls(monkeypatch):
    def raise_forbidden(request, timeout):
        headers = message_from_string("Content-Type: text/html; charset=latin-1")
        raise HTTPError(
            request.full_url,
            403,
            "Forbidden",
            headers,
            io.BytesIO("zurück".encode("latin-1")),
        )

    monkeypatch.setattr(http, "urlopen", raise_forbidden)
    assert http.http_get("https://feed.example/", {}, 1) == (403, "zurück")
    with pytest.raises(ValueError, match="not an HTTP URL"):
        http.http_get("file:///etc/hostname", {}, 1)


def test_archiving_is_idempotent_and_lossless(spark, warehouse, tmp_path):
    responses_df = responses(
        spark,
        tables.FORECAST,
        {
            "body": "",
            "fetched_at": parse_utc("2025-01-01T23:59:59.999999"),
            "req_latitude": 0.1 + 0.2,
        },
        {"body": None, "status_code": None, "error_message": "reset", "appid": 2**62},
        {"body": 'two\nlines\r "🙂"\0', "source": "a/b=c"},
        {"body": "null", "source": ""},
    )
    landing_zone = Landing(spark, str(tmp_path), tables.RESPONSES)
    intake.archive_responses(warehouse, landing_zone.read())
    assert warehouse.read(tables.RESPONSES).isEmpty()
    for _ in range(2):
        landing_zone.deliver(responses_df)
        intake.archive_responses(warehouse, landing_zone.read())

    assert rows(warehouse.read(tables.RESPONSES)) == rows(responses_df)
    (file_path,) = (
        warehouse.read(tables.RESPONSES)
        .filter("response_id = 1")
        .selectExpr("input_file_name()")
        .first()
    )
    assert Path(file_path).parts[-3:-1] == ("feed=forecast", "fetch_date=2025-01-01")
    assert column(
        intake.read_archive(warehouse, [tables.FORECAST], since=date(2025, 1, 2)),
        "response_id",
    ) == [2]


def test_archiving_fails_on_corrupt_landing_file(spark, warehouse, tmp_path):
    (tmp_path / "arrival-1").mkdir()
    (tmp_path / "arrival-1" / "responses.json").write_text('{"response_id": 1, "sour')
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        intake.archive_responses(
            warehouse, Landing(spark, str(tmp_path), tables.RESPONSES).read()
        )
    assert warehouse.read(tables.RESPONSES).isEmpty()
