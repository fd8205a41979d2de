"""Tests that unusual but valid JSON is loaded and malformed JSON is rejected. All response bodies are synthetic."""

import json

import pytest

from feedmill.creatures import documents
from feedmill.games import fetches
from feedmill.sources import requests, tables
from feedmill.sources.responses import retry_outcomes
from feedmill.weather import forecasts
from tests.support import column, make_df, responses, rows

DEEPLY_NESTED_JSON = '{"a":' * 900 + "1" + "}" * 900
DUPLICATE_KEY_JSON = '{"x":1,"x":2}'
INJECTED_TERMINATORS = ('],"x":[1', ',"end of document"', '],"end":[]}}')


def make_responses_df(spark, source, *bodies, **overrides):
    return responses(
        spark,
        source,
        *(
            {"body": body, "endpoint": str(n), **overrides}
            for n, body in enumerate(bodies)
        ),
    )


@pytest.fixture(
    params=[DEEPLY_NESTED_JSON, DUPLICATE_KEY_JSON], ids=["deep", "repeated"]
)
def extra(request):
    return request.param


def test_store_details_handle_json_edge_cases(spark, extra):
    valid_body = f'{{"10":{{"success":false}},"10":{{"success":true,"data":{{"name":"Z","name":"A","more":{extra}}}}}}}'
    responses_df = make_responses_df(
        spark,
        tables.STORE_DETAILS,
        valid_body,
        *(valid_body + suffix for suffix in INJECTED_TERMINATORS),
        appid=10,
    )
    valid_row, *invalid_rows = rows(
        fetches.parse_details(responses_df),
        "response_id",
        "ok",
        "error_message",
        "details",
    )

    assert valid_row[1:3] == (True, None)
    assert (valid_row[3]["name"], json.loads(valid_row[3]["payload"])) == (
        "A",
        {"name": "A", "more": json.loads(extra)},
    )
    assert {row[1:3] for row in invalid_rows} == {(False, "body is not JSON")}


def test_forecasts_handle_json_edge_cases(spark, extra):
    numeric_body, quoted_body = (
        f'{{"latitude":1,"longitude":2,"more":{extra},"daily":{{"time":["2025-01-01"],"precipitation_sum":[{rain}]}}}}'
        for rain in ("3", '"3"')
    )
    parsed_df = forecasts.parse_forecasts(
        make_responses_df(
            spark,
            tables.FORECAST,
            numeric_body,
            quoted_body,
            *(numeric_body + suffix for suffix in INJECTED_TERMINATORS),
        )
    )
    assert column(parsed_df, "verdict") == ["bad_json"] * 3 + ["ok"] * 2
    assert rows(
        forecasts.daily_rows(parsed_df), "response_id", "precipitation_sum"
    ) == [(1, 3.0), (2, 3.0)]


def test_creature_documents_handle_json_edge_cases(spark, extra):
    valid_body = f'{{"id":0,"id":1,"name":"A","more":{extra}}}'
    responses_df = make_responses_df(
        spark,
        tables.CREATURE_DETAIL,
        valid_body,
        *(valid_body + suffix for suffix in INJECTED_TERMINATORS),
    )
    assert rows(documents.validate_runs(documents.parse_documents(responses_df))) == [
        (1, 1, 0, True)
    ]
    assert (
        column(retry_outcomes(responses_df), "outcome") == ["fetched"] + ["skipped"] * 3
    )


def test_charts_skip_non_pair_elements(spark, extra):
    responses_df = make_responses_df(
        spark, tables.PLAYER_CHART, f"[[0,1],{extra},[1000,2]]", appid=10
    )
    assert column(
        fetches.build_reading_rows(fetches.parse_charts(responses_df)),
        "concurrent_players",
    ) == [1, 2]


def test_listings_handle_json_edge_cases(spark, extra):
    responses_df = make_responses_df(
        spark,
        tables.CREATURE_LISTING,
        f'{{"more":{extra},"results":[7,{{"name":"a","url":"u"}}]}}',
    )
    requests_df = requests.build_detail_requests(
        responses_df, make_df(spark, tables.RUNS.schema, [])
    )
    assert rows(requests_df, "position", "name", "url") == [(2, "a", "u")]
