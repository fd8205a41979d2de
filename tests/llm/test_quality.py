"""Test quality counts against a Python reference, and distance-based filtering of low-quality text."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql.functions import lit

from feedmill.llm.quality import (
    jensen_shannon_distance,
    evaluate_quality,
    build_language_references,
)
from tests.llm.corpora import make_edge_case_corpus, collect_by_id, generate_text
from tests.support import make_df

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def compute_expected_counts(text: str) -> tuple:
    word_pattern = re.compile(r"[^\x20\x09-\x0D]+")
    words = word_pattern.findall(text)
    lines = [line for line in text.split("\n") if word_pattern.search(line)]
    ngrams = list(zip(*(words[offset:] for offset in range(5))))
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(5)
        }
    )
    n_symbols = sum(map(text.count, "#*$%&|<>"))
    base_failed = len(words) < 10 or 100 * n_repeat_words > 20 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def test_counts_match_python_reference(spark):
    rng, fragments = random.Random(0), [
        "a ",
        "a ",
        "A ",
        "b\n",
        "\n",
        " \r\n",
        "#<",
        "🙂 ",
        "\v",
    ]
    random_texts = ["".join(rng.choices(fragments, k=length)) for length in range(120)]
    boundary_texts = [
        f"1 2 3 4 5 {generate_text(1, length)} 1 2 3 4 5" for length in (39, 40)
    ]
    docs, texts = make_edge_case_corpus(
        spark, [*random_texts, *boundary_texts, "go " * 30_000]
    )
    assert collect_by_id(evaluate_quality(docs), *COUNT_COLUMNS) == {
        doc_id: compute_expected_counts(text) for doc_id, text in texts.items()
    }


def test_drops_language_outliers_unless_too_short_to_score(spark, capsys):
    normal_text = generate_text(0, 200)
    outliers = [
        normal_text.upper(),
        normal_text.replace(" ", "$$$ "),
        " ".join(word for word in normal_text.split() if len(word) > 4),
    ]
    docs, _ = make_edge_case_corpus(
        spark,
        [
            *outliers,
            "A B C D E F G H I J K",
            *(generate_text(seed, 12 + seed) for seed in range(150)),
        ],
    )
    quality_df = evaluate_quality(docs)

    dropped_ids = {
        doc_id
        for doc_id, flags in collect_by_id(quality_df, "base_failed", "kept").items()
        if not any(flags)
    }
    assert dropped_ids == {0, 1, 2}
    distances = collect_by_id(quality_df, "character_distance", "word_distance")
    assert distances[3] == distances[-4] == (None, None)
    quality_df.explain()
    assert not re.search("Python|InArrow|InPandas", capsys.readouterr().out)

    outliers_df = make_df(
        spark,
        "doc_id bigint, text string, lang string",
        [(1, outliers[0], "en"), (2, outliers[0], "unheard")],
    )
    assert collect_by_id(
        evaluate_quality(outliers_df, references=build_language_references(docs)),
        "kept",
    ) == {1: False, 2: True}


@pytest.mark.parametrize(
    ("counts", "distance"), [([3, 3, 0], 0), ([0, 0, 9], 1), ([4, 0, 0], 0.557923)]
)
def test_jensen_shannon_distance_matches_known_values(spark, counts, distance):
    actual = (
        spark.range(1)
        .select(jensen_shannon_distance(lit(counts), lit([0.5, 0.5, 0.0])))
        .first()[0]
    )
    assert actual == pytest.approx(distance, abs=1e-6)
