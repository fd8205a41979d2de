"""Helpers for building small test corpora. All text is synthetic."""

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, length, lit

from tests.support import make_df

_SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo zu".split()
_STOP_WORDS = "the of and to in a is that".split()

# Column names that the operators use internally. They are added with an incompatible type to expose name collisions.
CLASHING_COLUMNS = "row _rank count size start line site words label score ids seed group removed spans".split()


def generate_text(seed: int, n_words: int) -> str:
    """Generate text that mimics natural language by mixing a few stop words with many rare words."""
    rng = random.Random(str(seed))
    rare_words = (
        "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4))) for _ in range(n_words)
    )
    return " ".join(
        rng.choice(_STOP_WORDS) if rng.random() < 0.35 else word for word in rare_words
    )


def replace_random_words(text: str, seed: int, n_edits: int) -> str:
    """Return the text with ``n_edits`` randomly chosen words replaced."""
    rng, tokens = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(tokens)), n_edits):
        tokens[index] = f"new{rng.randrange(10**9)}"
    return " ".join(tokens)


def words(text: str) -> list[str]:
    """Split the text on ASCII whitespace, lowercasing only A-Z."""
    return re.findall(r"[^\x20\x09-\x0D]+", text.encode().lower().decode())


def make_edge_case_corpus(
    spark: SparkSession, texts: Iterable[str | None]
) -> tuple[DataFrame, dict[int, str]]:
    """Return a DataFrame of the texts (IDs from 0) plus edge-case rows, and the expected text for each ID."""
    records = [
        (doc_id, text, "en", f"site{doc_id}") for doc_id, text in enumerate(texts)
    ]
    edge_cases = {
        -1: None,
        -2: "",
        -3: " \t\r\n\v\f",
        -4: generate_text(-4, 25_000),
        -5: "b twice",
        2**62: "Ünï cödé 語 🙂\0",
    }
    records += [(doc_id, text, None, None) for doc_id, text in edge_cases.items()]
    expected_texts = {doc_id: text or "" for doc_id, text, _, _ in records}
    records += [
        (-5, "b twice", None, None),
        (-5, "a lesser text", None, None),
        (None, "without an id", "en", "x"),
    ]
    docs = make_df(
        spark, "doc_id bigint, text string, lang string, source string", records
    )
    clashing_columns = dict.fromkeys(CLASHING_COLUMNS, create_map(lit(1), lit(2)))
    return (
        docs.withColumns(
            {"n_chars": length("text").cast("bigint"), **clashing_columns}
        ).repartition(3),
        expected_texts,
    )


def collect_by_id(df: DataFrame, *columns: str) -> dict:
    """Collect the given columns into a dict keyed by ``doc_id``, asserting one row per document."""
    table = df.toArrow()
    values = (
        zip(*(table[name].to_pylist() for name in columns))
        if len(columns) > 1
        else table[columns[0]].to_pylist()
    )
    values_by_id = dict(zip(table["doc_id"].to_pylist(), values))
    assert len(values_by_id) == len(table)
    return values_by_id
