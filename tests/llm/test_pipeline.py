"""Test that each corpus pipeline stage removes only the expected documents."""

import corpus_pipeline
from tests.llm.corpora import (
    make_edge_case_corpus,
    collect_by_id,
    replace_random_words,
    generate_text,
)
from tests.support import column, make_df, rows


def test_each_stage_removes_expected_documents(spark, scratch, tmp_path, plain_ids):
    benchmark_item = generate_text(900, 30)
    banner = "Accept our cookies"
    clean = [f"{generate_text(seed, 80)}\n{banner}" for seed in range(100)]
    # The insult is made up for the test.
    toxic = [
        f"{generate_text(seed, 40)} snarfwit {generate_text(-seed, 40)}"
        for seed in range(100, 130)
    ]
    injected = [
        banner,
        generate_text(5, 80),
        replace_random_words(generate_text(6, 80), 0, 1),
        f"{generate_text(901, 60)} {benchmark_item}",
    ]
    docs, texts = make_edge_case_corpus(spark, [*clean, *toxic, *injected])
    labels = [(doc_id, int(doc_id >= 100)) for doc_id in range(20, 120)]
    make_df(spark, "doc_id bigint, toxic int", labels).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    make_df(spark, "item_id bigint, text string", [(1, benchmark_item)]).write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )

    *filter_stages, (_, packing_stage) = corpus_pipeline.STAGES
    remaining_ids = set(texts)
    expected_dtypes = docs.dtypes
    for (_, stage), removed_ids in zip(
        filter_stages, [range(100, 130), [130], [131, 132], [133]], strict=True
    ):
        docs = scratch.keep(stage(spark, docs, str(tmp_path)))
        remaining_ids = remaining_ids.difference(removed_ids)
        assert (column(docs, "doc_id"), docs.dtypes) == (
            sorted(remaining_ids),
            expected_dtypes,
        )

    retained = collect_by_id(docs, "text", "n_chars")
    assert [retained[0], retained[1], retained[-1]] == [
        (clean[0], len(clean[0])),
        (generate_text(1, 80), len(generate_text(1, 80))),
        (None, None),
    ]
    token_counts_df = (
        packing_stage(spark, docs, str(tmp_path)).groupBy("doc_id").sum("length")
    )
    assert dict(rows(token_counts_df)) == {
        doc_id: len(plain_ids(text or "")) + 1 for doc_id, (text, _) in retained.items()
    }
