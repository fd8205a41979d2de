"""Tests for exact counting of licence names and fuzzy matching of licence notices."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from feedmill.llm.license_notices import TEMPLATES
from feedmill.llm.licenses import common_subsequence_length, scan_licenses
from tests.llm.corpora import make_edge_case_corpus, collect_by_id, generate_text

NOTICES = dict(reversed(TEMPLATES))


@settings(deadline=None, database=None)
@given(
    st.lists(st.integers(0, 3), max_size=80), st.lists(st.integers(0, 3), max_size=80)
)
def test_common_subsequence_length_matches_dynamic_programming(left, right):
    row = [0] * (len(right) + 1)
    for left_value in left:
        prev_row, row = row, [0]
        for index, right_value in enumerate(right):
            row.append(
                prev_row[index] + 1
                if left_value == right_value
                else max(prev_row[index + 1], row[-1])
            )
    assert common_subsequence_length(left, right) == row[-1]


def test_counts_license_phrases_per_document(spark):
    cases = {
        "The MIT-License; mit\nlicense_x, Apache License": (
            8,
            3,
            1,
            6,
            "apache,mit",
            1.0,
        ),
        "general public license": (3, 1, 0, 0, "gpl", 1.0),
        f"{generate_text(1, 30_000)} MIT license": (
            30_002,
            1,
            30_000,
            30_000,
            "mit",
            1.0,
        ),
        "permit license, mit licenses, émit license, ends in mit": (
            9,
            0,
            None,
            None,
            "",
            0.0,
        ),
        "license": (1, 0, None, None, "", 0.0),
    }
    docs, texts = make_edge_case_corpus(spark, cases)
    columns = ("n_words", "n_base", "first_word", "last_word", "base_labels", "score")
    actual = collect_by_id(scan_licenses(docs), *columns)

    assert actual.keys() == texts.keys()
    assert [actual[doc_id] for doc_id in range(len(cases))] == list(cases.values())
    assert actual[-1] == actual[-2] == actual[-3] == (0, 0, None, None, "", 0.0)


def test_matches_edited_notices_but_not_reordered_or_truncated_ones(spark):
    # These edits are synthetic, not a real variant of the notice.
    edited_notice = (
        NOTICES["bsd"]
        .replace("source and", "source or in any")
        .replace("modification,", "")
    )
    cases = {
        f"{generate_text(1, 100)} {edited_notice} {generate_text(2, 100)}": (
            "bsd",
            [("bsd", 100, 122)],
        ),
        NOTICES["lgpl"]: ("gpl,lgpl", [("lgpl", 0, 25)]),
        "All rights reserved. " * 2
        + "CC BY-NC 4.0": (
            "cc-by-nc,proprietary",
            [("proprietary", 0, 3), ("proprietary", 3, 6), ("cc-by-nc", 6, 9)],
        ),
        " ".join(NOTICES["bsd"].split()[10:] + NOTICES["bsd"].split()[:10]): ("", []),
        " ".join(NOTICES["mit"].split()[:15]): ("", []),
    }
    actual = collect_by_id(
        scan_licenses(make_edge_case_corpus(spark, cases)[0]),
        "labels",
        "spans",
        "score",
    )

    for doc_id, expected in enumerate(cases.values()):
        labels, spans, _ = actual[doc_id]
        assert (
            labels,
            [(span["label"], span["start"], span["end"]) for span in spans],
        ) == expected
    assert actual[0][2] == pytest.approx(19 / 22)


def test_rejects_template_too_short_to_match(spark):
    with pytest.raises(ValueError, match="need 3 words"):
        scan_licenses(
            make_edge_case_corpus(spark, [])[0], templates=[("short", "two words")]
        )
