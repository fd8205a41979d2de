"""Test the corpus queries on stored and empty tables."""

import hashlib
import zlib
from itertools import accumulate

import numpy as np
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from feedmill.llm import queries, sql
from tests.llm.corpora import collect_by_id
from tests.llm.test_repeats import brute_force_remove_repeats
from tests.support import assert_matches_sql, column, run_duckdb, rows

SQL_BY_QUERY = {
    queries.near_duplicates: sql.NEAR_DUPLICATE_GROUPS,
    queries.language_model_scores: sql.UNIGRAM_SCORES,
    queries.boilerplate_lines: sql.TEXTS_WITHOUT_BOILERPLATE,
    queries.quality_verdicts: sql.QUALITY_COUNTS,
    queries.license_labels: sql.LICENSE_PHRASES,
}
QUERIES_WITHOUT_SQL = [
    queries.repeated_passages,
    queries.toxicity_scores,
    queries.benchmark_contamination,
    queries.stored_token_ids,
    queries.packed_pieces,
    corpus_pipeline.run,
]


@pytest.fixture(scope="module")
def folder(data_root):
    return str(data_root / "sf0.001")


@pytest.fixture(scope="module")
def texts(folder):
    return dict(rows(run_duckdb(folder, "SELECT doc_id, text FROM documents")))


@pytest.mark.parametrize("stated", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_query_matches_reference_sql_on_shared_columns(spark, folder, stated):
    columns = run_duckdb(folder, f"FROM ({SQL_BY_QUERY[stated]}) LIMIT 0").column_names
    assert_matches_sql(
        stated(spark, folder).select(*columns), folder, SQL_BY_QUERY[stated]
    )


def test_repeated_passages_match_brute_force(spark, folder, texts):
    assert collect_by_id(
        queries.repeated_passages(spark, folder),
        "n_bytes",
        "n_removed",
        "n_spans",
        "kept_sha256",
    ) == {
        doc_id: (
            n_bytes,
            n_bytes - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, (n_bytes, spans, kept_bytes) in brute_force_remove_repeats(
            texts, 200
        ).items()
    }


def test_stored_token_ids_match_tokenizer(spark, folder, texts, plain_ids):
    token_ids = [np.array([*plain_ids(text), 0], "<u4") for text in texts.values()]
    expected = zip(
        texts,
        accumulate(map(len, token_ids), initial=0),
        map(len, token_ids),
        map(zlib.crc32, token_ids),
    )
    assert rows(queries.stored_token_ids(spark, folder)) == list(expected)


def test_toxicity_recall_and_false_positive_rate_on_held_out_labels(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    scored_df = queries.toxicity_scores(spark, data_dir).join(
        queries.read_table(spark, data_dir, "labels"), "doc_id"
    )
    predicted, toxic = np.array(
        rows(scored_df.filter("held_out"), "predicted", "toxic"), bool
    ).T
    assert predicted[toxic].mean() > 0.85
    assert predicted[~toxic].mean() < 0.01


def test_pipeline_packs_most_documents_without_duplicates_or_contamination(
    spark, folder, texts
):
    packed_ids = set(column(corpus_pipeline.run(spark, folder), "doc_id"))
    contaminated_ids = run_duckdb(
        folder,
        "SELECT doc_id FROM documents d, benchmark b WHERE contains(d.text, b.text)",
    )[0].to_pylist()
    flagged_ids = column(
        queries.benchmark_contamination(spark, folder).filter("contaminated"), "doc_id"
    )

    assert contaminated_ids and set(contaminated_ids) <= set(flagged_ids)
    assert packed_ids.isdisjoint(contaminated_ids)
    assert (
        len({texts[doc_id] for doc_id in packed_ids})
        == len(packed_ids)
        > 0.7 * len(texts)
    )


@pytest.fixture(scope="module")
def empty_results(start_queries, folder, tmp_path_factory):
    empty_dir = tmp_path_factory.mktemp("empty")
    for name in ("documents", "labels", "benchmark"):
        pq.write_table(
            pq.read_schema(f"{folder}/{name}.parquet").empty_table(),
            empty_dir / f"{name}.parquet",
        )
    return start_queries(empty_dir)


@pytest.mark.parametrize(
    "query", [*SQL_BY_QUERY, *QUERIES_WITHOUT_SQL], ids=lambda query: query.__name__
)
def test_query_returns_no_rows_for_empty_tables(empty_results, query):
    assert column(empty_results[query].result(), "doc_id") == []
