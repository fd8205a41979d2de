"""Tests for removing boilerplate lines based on the number of distinct sites they appear on."""

from feedmill.llm.boilerplate import remove_boilerplate
from tests.llm.corpora import make_edge_case_corpus, collect_by_id
from tests.support import make_df

SCHEMA = "doc_id bigint, text string, host string"


def test_removes_shared_lines_and_keeps_blank_lines(spark):
    docs, texts = make_edge_case_corpus(
        spark, ["menu\nfirst\n\nrare", "second\n\n menu\r\nrare\nmenu", "menu", "\n\n"]
    )
    cleaned = remove_boilerplate(docs, min_sites=3)

    assert collect_by_id(cleaned, "text") == texts | {
        0: "first\n\nrare",
        1: "second\n\nrare",
        2: "",
    }
    counts = collect_by_id(cleaned, "n_lines", "n_removed")
    assert [counts[doc_id] for doc_id in (0, 1, 2, 3, -1, -2)] == [
        (4, 1),
        (5, 2),
        (1, 1),
        (3, 0),
        (0, 0),
        (0, 0),
    ]


def test_counts_distinct_sites_and_optionally_keeps_line_in_first_document(spark):
    same_site_records = [(doc_id, "ours\nall", "big") for doc_id in range(50)]
    docs = make_df(
        spark, SCHEMA, [*same_site_records, (50, "all", ""), (51, "ours\nall", None)]
    )
    cleaned = collect_by_id(
        remove_boilerplate(docs, min_sites=2, site="host", keep_first=True), "text"
    )
    assert cleaned == dict.fromkeys(range(52), "ours") | {0: "ours\nall", 50: ""}


def test_site_threshold_is_exact_with_low_precision_sketch(spark):
    site_counts = [5, *range(290, 311), 900]
    records = [
        (site, "\n".join(str(n) for n in site_counts if site < n), f"site{site}")
        for site in range(900)
    ]
    cleaned = remove_boilerplate(
        make_df(spark, SCHEMA, records).repartition(4), 300, "host", sketch_bits=7
    )
    assert collect_by_id(cleaned, "text")[0].split() == [
        str(n) for n in site_counts if n < 300
    ]
