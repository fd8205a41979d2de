"""Test the toxicity classifier on held-out documents."""

import pyarrow as pa
import pytest

from feedmill.llm.toxicity import CharNgramHasher, train_toxicity
from tests.llm.corpora import make_edge_case_corpus, collect_by_id, generate_text
from tests.support import make_df

LABEL_SCHEMA = "doc_id bigint, toxic int"

# Insults that are made up for the test.
INSULTS = ("grox", "snarfwit", "Blörk")


def test_ngrams_ignore_case_and_punctuation_and_do_not_span_documents():
    doc_indices, ngrams = CharNgramHasher(3, 4).present(
        pa.array(["Äb,c", "", "äb c", "aaaaaa"])
    )
    unnormalized, empty, normalized, repeated = (
        ngrams[doc_indices == index].tolist() for index in range(4)
    )
    assert unnormalized == normalized
    assert (len(unnormalized), len(empty), len(repeated)) == (7, 0, 6)


def test_classifies_held_out_documents(spark):
    def make_text(doc_id):
        return f"{generate_text(doc_id, 30)} {INSULTS[doc_id % 3] if doc_id % 5 == 0 else ''} {generate_text(-doc_id, 30)}"

    trailing_insult_text = f"{generate_text(1, 20_000)} SNARFWIT!"
    docs, texts = make_edge_case_corpus(
        spark, [*map(make_text, range(600)), trailing_insult_text]
    )
    edge_case_labels = [(None, 1), (0, 0), (1, None), (1, 0), (-1, 0), (9999, 1)]
    labels_df = make_df(
        spark,
        LABEL_SCHEMA,
        [*((doc_id, int(doc_id % 5 == 0)) for doc_id in range(400)), *edge_case_labels],
    )
    scored = collect_by_id(
        train_toxicity(docs, labels_df).score(docs), "score", "predicted"
    )

    assert scored.keys() == texts.keys()
    assert {doc_id for doc_id, (_, predicted) in scored.items() if predicted} == set(
        range(0, 601, 5)
    )
    assert all(
        0 <= score <= 1 and predicted == (score >= 0.5)
        for score, predicted in scored.values()
    )
    assert scored[-1] == scored[-2]


@pytest.mark.parametrize(
    ("labels", "predicted"), [([], 0), ([(0, 0), (1, 0)], 0), ([(0, 1), (1, 1)], 1)]
)
def test_score_is_constant_with_fewer_than_two_classes(spark, labels, predicted):
    docs, _ = make_edge_case_corpus(spark, ["one text", "another"])
    scored = collect_by_id(
        train_toxicity(docs, make_df(spark, LABEL_SCHEMA, labels)).score(docs),
        "score",
        "predicted",
    )
    assert [prediction for _, prediction in set(scored.values())] == [predicted]
