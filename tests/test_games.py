"""Tests for the games domain: response parsing, ingestion, models and reports."""

import json
from dataclasses import replace
from datetime import date, timedelta
from decimal import Decimal

from feedmill.games import audit, fetches, history, models, players, studios, tables
from feedmill.plans import build, games
from feedmill.sources.tables import PAGE_PROBE, PLAYER_CHART, RUNS, STORE_DETAILS
from feedmill.warehouse import Warehouse, merge
from tests.support import parse_utc, column, make_df, responses, rows

EPOCH = parse_utc("1970-01-01")


def make_snapshots_df(spark, *records):
    defaults = {"appid": 1, "success": True, "ingested_at": parse_utc("2024-01-01")}
    snapshots = [
        {**defaults, "snapshot_id": index, **record}
        for index, record in enumerate(records, start=1)
    ]
    return make_df(spark, tables.APP_SNAPSHOTS.schema, snapshots * 2)


def make_player_counts_df(spark, *records, source="steamcharts"):
    readings = [
        (source, appid, parse_utc(time), count, parse_utc("2025-01-01"))
        for appid, time, count in records
    ]
    return make_df(spark, tables.PLAYER_COUNTS.schema, readings)


def make_envelope(success=True, **data) -> dict:
    return {"appid": 10, "body": {"10": {"success": success, "data": data}}}


def test_parse_details_requires_matching_app_id_and_success_status(spark):
    # The malformed bodies are synthetic.
    responses_by_outcome = {
        (True, False): [
            make_envelope(name="A"),
            {"appid": -(2**40), "body": {str(-(2**40)): {"success": True}}},
        ],
        (False, False): [
            make_envelope(False, name="A"),
            make_envelope("true"),
            make_envelope() | {"appid": 1},
        ]
        + [{"appid": 10, "body": body} for body in ("{}", "null", "[1]", '{"10": 5}')],
        (False, True): [
            make_envelope() | {"status_code": status} for status in (500, None)
        ]
        + [
            {"appid": 10, "body": body}
            for body in ("<html>", '{"10": {"succ', "404 Not Found", "", None)
        ],
    }
    cases = [
        (outcome, response)
        for outcome, group in responses_by_outcome.items()
        for response in group
    ]
    responses_df = responses(
        spark,
        STORE_DETAILS,
        *(response for _, response in cases),
        make_envelope() | {"appid": None},
    )

    actual = rows(
        fetches.parse_details(responses_df), "response_id", "ok", "error_message"
    )
    assert [(ok, message is not None) for _, ok, message in actual] == [
        outcome for outcome, _ in cases
    ]


def test_detail_rows_store_json_fields_as_strings(spark):
    data = {
        "name": "null",
        "is_free": True,
        "required_age": "18",
        "developers": ["Å"],
        "release_date": "soon",
    }
    envelopes = (
        make_envelope(**data),
        make_envelope(required_age="17+"),
        make_envelope(False, **data),
    )
    details_df = fetches.build_detail_rows(
        fetches.parse_details(responses(spark, STORE_DETAILS, *envelopes))
    )

    assert rows(details_df, "response_id", *data, "genres") == [
        (1, "null", True, 18, '["Å"]', '"soon"', "null"),
        (2, None, None, None, "null", "null", "null"),
        (3, None, None, None, "null", "null", "null"),
    ]
    payloads = [
        json.loads(payload) for _, payload in rows(details_df, "response_id", "payload")
    ]
    assert payloads == [data, {"required_age": "17+"}, None]


def test_parse_charts_skips_non_pairs_and_stops_at_first_invalid_pair(spark):
    invalid_pairs = [
        [2, None],
        ["soon", 1],
        [2, True],
        [2, "6.5"],
        [2, 2**31],
        [2, [1]],
        [2, ""],
        [1e15, 1],
    ]
    cases = [
        (
            [[1, 5], 7, None, [2], {"t": 1}, [2, 3, 4], ["3", "-6"], [4.0, -6.9]],
            True,
            [(1, 5), (3, -6), (4, -6)],
        ),
        ([[1, 5], None, [], [1, 2**31 - 0.5]], True, [(1, 5), (1, 2**31 - 1)]),
        ([], True, []),
        ({"points": [[1, 5]]}, False, None),
        *(([[1, 5], pair, [3, 7]], False, [(1, 5)]) for pair in invalid_pairs),
    ]
    responses_df = responses(
        spark, PLAYER_CHART, *({"appid": 10, "body": body} for body, _, _ in cases)
    )
    actual = rows(
        fetches.parse_charts(responses_df),
        "response_id",
        "ok",
        "error_message",
        "summary",
        "points",
    )

    for (_, ok, expected), (_, actual_ok, message, summary, points) in zip(
        cases, actual, strict=True
    ):
        assert (actual_ok, message is None) == (ok, ok)
        assert summary == (f'{{"points":{len(expected)}}}' if ok else None)
        assert [tuple(point.values()) for point in points or []] == [
            (EPOCH + timedelta(milliseconds=millis), count)
            for millis, count in expected or []
        ]


def test_parse_probes_detects_bot_challenge_only_at_start_of_page(spark):
    # The pages are synthetic.
    responses_df = responses(
        spark,
        PAGE_PROBE,
        {"body": "Just A Moment"},
        {"body": "🙂" * 2994 + "CF_CHL"},
        {"body": "🙂" * 2995 + "cf_chl"},
        {"body": "just  a moment"},
        {"body": "", "status_code": 403},
        {"status_code": None, "error_message": "timed out"},
    )
    assert rows(
        fetches.parse_probes(responses_df),
        "response_id",
        "blocked",
        "ok",
        "error_message",
        "excerpt",
    ) == [
        (1, True, False, fetches.BOT_CHALLENGE_MESSAGE, "just a moment"),
        (2, True, False, fetches.BOT_CHALLENGE_MESSAGE, "🙂" * 400),
        (3, False, True, None, "🙂" * 400),
        (4, False, True, None, "just  a moment"),
        (5, False, False, None, None),
        (6, False, False, "timed out", None),
    ]


def test_refresh_upserts_readings_excludes_failed_apps_and_logs_idempotently(
    spark, warehouse
):
    warehouse = Warehouse(
        spark,
        replace(warehouse.settings, focus_app_ids=[10, 11], app_names={11: "Eleven"}),
    )
    existing_details_df = make_snapshots_df(
        spark, {"appid": 10, "success": False}, {"appid": 11}
    )
    warehouse.table(tables.APP_DETAILS).append(existing_details_df.distinct())
    warehouse.table(tables.PLAYER_COUNTS).append(
        make_player_counts_df(spark, (10, "1970-01-01", 900), (11, "1970-01-01", 1))
    )
    details_df = responses(
        spark,
        STORE_DETAILS,
        make_envelope(name="Ten"),
        {"appid": 11, "status_code": 503},
    )
    chart = {
        "response_id": 3,
        "appid": 10,
        "body": [[0, 8], [0, 1], [1, 2]],
        "endpoint": "https://c.example/a?b?c",
    }
    responses_df = details_df.union(responses(spark, PLAYER_CHART, chart, chart))
    runs_df = make_df(
        spark,
        RUNS.schema,
        [
            {
                "run_id": 1,
                "domain": "games",
                "started_at": EPOCH,
                "target_app_ids": "10,11",
            }
        ],
    )

    assert rows(games.ingest_and_count(warehouse, responses_df, runs_df)) == [
        ("app_details", 2, 0, 2, 2),
        ("app_list", 0, 2, 0, 2),
        ("fetch_log", 0, 3, 0, 3),
        ("player_counts", 2, 1, 1, 3),
    ]
    assert column(
        games.ingest_and_count(warehouse, responses_df, runs_df), "rows_inserted"
    ) == [0, 0, 0, 0]
    assert rows(warehouse.read(tables.APP_LIST), "appid", "name") == [
        (10, None),
        (11, "Eleven"),
    ]
    assert rows(warehouse.read(tables.FETCH_LOG), "endpoint", "ok", "payload") == [
        ("https://c.example/a", True, '{"points":3}'),
        ("https://feed.example/x", False, '{"name":null}'),
        ("https://feed.example/x", True, '{"name":"Ten"}'),
    ]
    assert (
        column(build.publish_and_check(warehouse, build.GAMES), "passed") == [True] * 8
    )
    assert rows(warehouse.read(tables.FOCUS_GAMES_MONTHLY)) == [
        (10, "Ten", None, False, None, None, date(1970, 1, 1), Decimal("1.50"), 2, 2)
    ]


def test_catalogue_selects_latest_snapshot_before_filtering_failures(spark):
    snapshots_df = make_snapshots_df(
        spark,
        {"appid": 1},
        {"appid": 1, "success": False},
        {
            "appid": 2,
            "price_overview": '{"currency": "EUR", "initial": "999", "final": 9.5}',
        },
        {"appid": 2, "success": False, "ingested_at": parse_utc("2023-01-01")},
        {"appid": 3, "is_free": True, "price_overview": '[{"final": 1}]'},
        {"appid": 4, "price_overview": '{"final": 1, "initial": '},
    )
    assert rows(
        models.build_catalogue(models.get_latest_snapshots(snapshots_df)),
        "app_id",
        "is_free",
        *models.PRICE_COLUMNS,
    ) == [
        (2, False, "EUR", 999, None, None),
        (3, True, None, None, None, None),
        (4, False, None, None, None, None),
    ]


def test_monthly_counts_include_null_readings_and_growth_requires_previous_month(spark):
    counts = {
        "01-01": 1,
        "01-02": 2,
        "01-31T23:59": None,
        "02-01": 0,
        "03-01": 5,
        "04-01": None,
        "05-01": 7,
    }
    readings_df = make_player_counts_df(
        spark, *((1, f"2024-{day}", count) for day, count in counts.items())
    )
    monthly_df = models.monthly_players(
        readings_df.union(
            make_player_counts_df(spark, (1, "2024-01-01", 99), source="SteamCharts")
        )
    )

    assert rows(monthly_df)[0] == (1, date(2024, 1, 1), Decimal("1.50"), 2, 1, 3)
    assert rows(monthly_df)[3] == (1, date(2024, 4, 1), None, None, None, 1)
    assert [
        row[1:]
        for row in rows(
            players.monthly_growth(monthly_df), "month", "gain", "gain_percent"
        )
    ] == [
        (None, None),
        (Decimal("-1.50"), -100.0),
        (Decimal("5.00"), None),
        (None, None),
    ]


def test_refresh_app_months_applies_late_and_updated_readings_idempotently(
    spark, warehouse
):
    counts_table = warehouse.table(tables.PLAYER_COUNTS)
    counts_table.append(
        make_player_counts_df(
            spark, (1, "2024-01-05", 100), (1, "2024-02-05", 4), (2, "2024-01-05", 6)
        )
    )
    warehouse.publish(
        tables.MONTHLY_PLAYERS, models.monthly_players(counts_table.read())
    )
    updates_df = make_player_counts_df(
        spark, (1, "2024-01-05", 10), (1, "2024-01-01", 20), (3, "2023-06-01", None)
    )
    merge.upsert(counts_table, updates_df)

    for batch_df in (updates_df, updates_df, updates_df.limit(0)):
        games.refresh_app_months(
            warehouse, counts_table.read(), models.get_affected_app_months(batch_df)
        )
        assert rows(warehouse.read(tables.MONTHLY_PLAYERS)) == rows(
            models.monthly_players(counts_table.read())
        )


def test_price_periods_ignore_failures_and_restart_when_price_recurs(spark):
    days = [parse_utc(f"2024-01-0{day}") for day in range(1, 6)]
    snapshots_df = make_snapshots_df(
        spark,
        {"ingested_at": days[0], "price_overview": '{"final": 1}'},
        {"ingested_at": days[0], "price_overview": '{"final": 5}'},
        {"ingested_at": days[1], "success": False},
        {"ingested_at": days[2], "price_overview": '{"final": "5"}'},
        {"ingested_at": days[3], "price_overview": "null"},
        {"ingested_at": days[4], "price_overview": '{"final": 5}'},
        {"ingested_at": days[4], "success": False},
        {"appid": 2, "success": False},
    )
    assert rows(
        history.price_periods(snapshots_df),
        "valid_from",
        "valid_to",
        "price_final_cents",
        "snapshots",
    ) == [
        (days[0], days[3], 5, 2),
        (days[3], days[4], None, 1),
        (days[4], None, 5, 1),
    ]
    assert rows(history.last_good_details(snapshots_df)) == [
        (1, 6, None, 5, days[4], 1, True)
    ]


def test_studio_groups_link_transitively_across_developers_and_publishers(
    spark, scratch
):
    studios_by_app = {
        5: ('["A"]', '["B"]'),
        3: ('["B", "B"]', '["C", ""]'),
        9: (None, '["C"]'),
        1: ('["a", "A "]', '[""]'),
        2: ('"A"', "[7]"),
        4: ("null", '[7, null, {"name": "A"}]'),
    }
    records = [
        (app_id, *studio_lists) for app_id, studio_lists in studios_by_app.items()
    ]
    catalogue_df = make_df(
        spark, "app_id bigint, developers string, publishers string", records
    )
    groups_df = studios.studio_groups(catalogue_df, scratch)
    assert rows(groups_df) == [
        (1, 1, 1),
        (2, 2, 1),
        (3, 3, 3),
        (4, 4, 1),
        (5, 3, 3),
        (9, 3, 3),
    ]


def test_outages_and_freshness_order_by_time_then_id(spark):
    attempts = [
        (9, 1, 0, False),
        (2, 1, 30, False),
        (3, 1, 60, False),
        (4, 1, 60, True),
        (5, 1, 60, False),
    ]
    attempts += [
        (10, 2, 59, True),
        (11, 2, 61, False),
        (12, 2, 62, False),
        (13, 2, 63, False),
        (14, None, 228, False),
    ]
    records = [
        {
            "id": log_id,
            "source": "s",
            "appid": appid,
            "ok": ok,
            "fetched_at": EPOCH + timedelta(hours=hour),
        }
        for log_id, appid, hour, ok in attempts
    ]
    log_df = make_df(spark, tables.FETCH_LOG.schema, records)

    assert rows(audit.outages(log_df), "first_id", "failures", "recovered_at") == [
        (9, 3, EPOCH + timedelta(hours=60)),
        (11, 3, None),
    ]
    assert rows(audit.freshness(log_df), "appid", "last_ok", "stale") == [
        (1, False, False),
        (2, False, True),
    ]
