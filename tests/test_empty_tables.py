"""Test that every query handles empty input tables."""

import inspect

import pyarrow.parquet as pq
import pytest

from feedmill.creatures import queries as creatures
from feedmill.customers import queries as customers
from feedmill.games import queries as games
from feedmill.quality import queries as quality
from feedmill.sources import queries as sources
from feedmill.streaming import queries as streaming
from feedmill.weather import queries as weather

QUERIES = {
    name: function
    for module in (sources, weather, games, creatures, customers, quality, streaming)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if not name.startswith("_") and function.__module__ == module.__name__
    if "data_dir" in inspect.signature(function).parameters
}
FIXED_REPORT_ROW_COUNTS = {
    "games_ingest": 4,
    "build_all_models": 14,
    "model_dictionary": 144,
    "check_suite": 46,
    "stream_model_checks": 45,
    "approx_table_profile": 27,
}


@pytest.fixture(scope="module")
def results(start_queries, data_root, tmp_path_factory):
    empty_dir = tmp_path_factory.mktemp("empty")
    for path in (data_root / "sf0.001").glob("*.parquet"):
        pq.write_table(pq.read_schema(path).empty_table(), empty_dir / path.name)
    return start_queries(empty_dir)


@pytest.mark.parametrize("query", QUERIES.values(), ids=QUERIES)
def test_query_on_empty_tables(results, query):
    assert len(results[query].result().collect()) == FIXED_REPORT_ROW_COUNTS.get(
        query.__name__, 0
    )
