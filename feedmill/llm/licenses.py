"""Detect license notices, including modified ones, by n-gram voting on alignment diagonals."""

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_max,
    array_min,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    floor,
    lag,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    when,
)

from feedmill.llm.arrays import (
    to_list_array,
    lengths_to_segment_ids,
    sum_segments,
    concat_ranges,
)
from feedmill.llm.corpus import documents, split_batches
from feedmill.llm.license_notices import PHRASES, TEMPLATES
from feedmill.llm.words import ASCII_NON_ALPHANUMERIC, Hashes, hash_words
from feedmill.operators.frames import create_literal_df
from feedmill.scratch import Scratch, materialize_result

# Templates are sent to every task, so their total length is limited.
MAX_TEMPLATE_WORDS = 1_000_000

_ARROW_SPAN_TYPE = pa.struct(
    {
        "label": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "similarity": pa.float64(),
    }
)
_SPANS_TYPE = (
    "array<struct<label: string, start: bigint, end: bigint, similarity: double>>"
)


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    phrases: Mapping[str, str] = PHRASES,
    ngram_size: int = 3,
    min_similarity: float = 0.8,
) -> DataFrame:
    """Detect the licenses that each document names or quotes.

    Matching ignores ASCII case and punctuation, and word positions are zero-based. ``n_base`` counts the
    matches of ``phrases``, ``first_word`` and ``last_word`` are the start positions of the first and last
    match, and ``base_labels`` lists the matched labels. ``spans`` holds the fuzzy matches of the labeled
    ``templates``. ``labels`` lists the labels from both. ``score`` is 1 if a phrase matches, otherwise the
    highest span similarity, or 0 if nothing matches.

    Each n-gram of ``ngram_size`` words is joined to its positions in the templates and votes for a diagonal
    (document position minus template position). Insertions and deletions shift the diagonal slightly, so
    nearby diagonals are merged. Spans with enough votes are verified by their longest common subsequence
    with the template. Overlapping spans are resolved by highest similarity, then greatest length, then
    label order.

    A null or empty text has no words, matches or labels. Rows with a null id are ignored, rows with the
    same id count as one document, and empty input returns no rows.
    """
    template_hashes = _words(pa.array([text for _, text in templates], pa.string()))
    if (
        len(template_hashes.values) > MAX_TEMPLATE_WORDS
        or (template_hashes.counts < ngram_size).any()
    ):
        raise ValueError(
            f"templates need {ngram_size} words each and may have {MAX_TEMPLATE_WORDS} in all"
        )
    docs = documents(docs)
    with Scratch(docs.sparkSession) as scratch:
        scanned_df = scratch.keep(
            _find_phrase_matches(docs, phrases, template_hashes, ngram_size)
        )
        candidates_df = _merge_diagonals(
            _count_diagonal_votes(docs, template_hashes, ngram_size),
            ngram_size,
            min_similarity,
        )
        candidate_docs = (
            scanned_df.filter(col("text").isNotNull())
            .select("doc_id", "text")
            .join(candidates_df, "doc_id")
        )
        verified_df = _verify_candidates(
            candidate_docs,
            [label for label, _ in templates],
            template_hashes,
            min_similarity,
        )
        matches_df = scanned_df.drop("text").join(verified_df, "doc_id", "left")
        matches_df = matches_df.withColumn(
            "spans", coalesce("spans", array().cast(_SPANS_TYPE))
        )
        score = when(size("places") > 0, 1.0).otherwise(
            coalesce(array_max("spans.similarity"), lit(0.0))
        )
        return materialize_result(
            matches_df.select(
                "doc_id",
                "n_words",
                size("places").cast("bigint").alias("n_base"),
                array_min("places.start").alias("first_word"),
                array_max("places.start").alias("last_word"),
                _join_distinct_labels(col("places.label")).alias("base_labels"),
                _join_distinct_labels(concat("places.label", "spans.label")).alias(
                    "labels"
                ),
                score.alias("score"),
                "spans",
            )
        )


def common_subsequence_length(first: Sequence[int], second: Sequence[int]) -> int:
    """Return the longest common subsequence (LCS) length, storing one row of the DP table as a bit vector."""
    position_masks: dict[int, int] = {}
    for position, value in enumerate(first):
        position_masks[value] = position_masks.get(value, 0) | 1 << position
    row = full_mask = (1 << len(first)) - 1
    for value in second:
        matched = row & position_masks.get(value, 0)
        row = (row + matched | row - matched) & full_mask
    return len(first) - row.bit_count()


def _words(texts: pa.Array) -> Hashes:
    return hash_words(texts, ASCII_NON_ALPHANUMERIC)


def _join_distinct_labels(labels: Column) -> Column:
    return array_join(sort_array(array_distinct(labels)), ",")


def _find_phrase_matches(
    docs: DataFrame,
    phrases: Mapping[str, str],
    template_hashes: Hashes,
    ngram_size: int,
) -> DataFrame:
    """Return ``n_words`` and phrase matches (``places``), retaining ``text`` only if a span may need verifying."""
    phrase_hashes = _words(pa.array(phrases, pa.string()))
    labels = pa.array(phrases.values(), pa.string())
    template_ngrams = pa.array(template_hashes.grams(ngram_size).values)

    def match_phrases(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            words = _words(batch["text"])
            hits = [_find_phrase_starts(words, phrase) for phrase in phrase_hashes]
            starts = np.concatenate([np.zeros(0, np.int64), *hits])
            order = starts.argsort()
            offsets = starts[order].searchsorted(words.offsets)
            phrase_ids = lengths_to_segment_ids(
                np.array([len(hit) for hit in hits], np.int64)
            )
            fields = [
                starts[order] - words.offsets[lengths_to_segment_ids(np.diff(offsets))],
                labels.take(phrase_ids[order]),
            ]
            ngrams = words.grams(ngram_size)
            in_template = pc.is_in(ngrams.values, template_ngrams).to_numpy(
                zero_copy_only=False
            )
            columns = {
                "doc_id": batch["doc_id"],
                "n_words": words.counts,
                "places": pa.ListArray.from_arrays(
                    offsets, pa.StructArray.from_arrays(fields, ["start", "label"])
                ),
                "text": batch["text"].take(
                    pa.array(
                        np.arange(len(batch)),
                        mask=~sum_segments(in_template, ngrams.offsets),
                    )
                ),
            }
            yield pa.record_batch(columns)

    matches_type = "array<struct<start: bigint, label: string>>"
    return docs.mapInArrow(
        match_phrases,
        f"doc_id bigint, n_words bigint, places {matches_type}, text string",
    )


def _find_phrase_starts(words: Hashes, phrase: np.ndarray) -> np.ndarray:
    """Return the phrase's start positions in a batch's flattened words, excluding matches that span documents."""
    starts = np.flatnonzero(np.isin(words.values, phrase[:1]))
    starts = starts[
        starts + len(phrase)
        <= words.offsets[words.offsets.searchsorted(starts, "right")]
    ]
    return starts[
        (words.values[starts[:, None] + np.arange(len(phrase))] == phrase).all(axis=1)
    ]


def _count_diagonal_votes(
    docs: DataFrame, template_hashes: Hashes, ngram_size: int
) -> DataFrame:
    """Count ``votes`` per document, template and diagonal, with the ``first`` and ``last`` matching position."""

    def hash_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            ngrams = _words(batch["text"]).grams(ngram_size)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "grams": to_list_array(ngrams.values, ngrams.offsets),
                }
            )

    template_ngrams = template_hashes.grams(ngram_size)
    template_ids = lengths_to_segment_ids(template_ngrams.counts)
    rows = np.stack(
        [
            template_ngrams.values.view(np.int64),
            template_ids,
            concat_ranges(0, template_ngrams.counts),
            template_hashes.counts[template_ids],
        ],
        axis=1,
    )
    schema = dict.fromkeys(["gram", "template", "template_place", "length"], "bigint")
    ngrams_df = docs.mapInArrow(hash_ngrams, "doc_id bigint, grams array<bigint>")
    return (
        ngrams_df.select("doc_id", posexplode("grams").alias("place", "gram"))
        .join(
            broadcast(create_literal_df(docs.sparkSession, rows.tolist(), schema)),
            "gram",
        )
        .groupBy(
            "doc_id",
            "template",
            "length",
            (col("place") - col("template_place")).alias("diagonal"),
        )
        .agg(
            count("*").alias("votes"),
            F.min("place").alias("first"),
            F.max("place").alias("last"),
        )
    )


def _merge_diagonals(
    votes_df: DataFrame, ngram_size: int, min_similarity: float
) -> DataFrame:
    """Merge nearby diagonals into bands and return each document's estimated template spans as ``candidates``."""
    max_edits = floor(col("length") * (1 / min_similarity - 1))
    diagonal_window = Window.partitionBy("doc_id", "template").orderBy("diagonal")
    is_new_band = col("diagonal") - lag("diagonal").over(diagonal_window) > max_edits
    bands_df = (
        votes_df.withColumn("is_apart", is_new_band)
        .withColumn("band", count_if("is_apart").over(diagonal_window))
        .groupBy("doc_id", "template", "length", "band")
        .agg(
            F.sum("votes").alias("votes"),
            F.min(struct("first", -col("votes"), "diagonal"))["diagonal"].alias(
                "start"
            ),
            (
                F.max(struct("last", "votes", "diagonal"))["diagonal"] + col("length")
            ).alias("end"),
        )
    )
    # Each edit invalidates at most ``ngram_size`` of a template's n-grams.
    candidates_df = bands_df.filter(
        col("votes") >= col("length") - ngram_size + 1 - ngram_size * max_edits
    )
    return candidates_df.groupBy("doc_id").agg(
        collect_list(struct("template", "start", "end")).alias("candidates")
    )


def _verify_candidates(
    candidate_docs: DataFrame,
    labels: list[str],
    template_hashes: Hashes,
    min_similarity: float,
) -> DataFrame:
    templates = [template.tolist() for template in template_hashes]

    def select_best_spans(words: np.ndarray, candidates: list[dict]) -> list[tuple]:
        scored_spans = []
        for candidate in candidates:
            template_id = candidate["template"]
            start = max(candidate["start"], 0)
            end = min(candidate["end"], len(words))
            lcs_length = common_subsequence_length(
                templates[template_id], words[start:end].tolist()
            )
            scored_spans.append(
                (
                    labels[template_id],
                    start,
                    end,
                    lcs_length / max(len(templates[template_id]), end - start),
                )
            )
        spans, is_covered = [], np.zeros(len(words), bool)
        for label, start, end, similarity in sorted(
            scored_spans, key=lambda span: (-span[3], span[1] - span[2], span)
        ):
            if similarity >= min_similarity and is_covered[start:end].mean() < 0.5:
                is_covered[start:end] = True
                spans.append((label, start, end, similarity))
        return sorted(spans, key=lambda span: span[1])

    def verify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            spans = list(
                map(
                    select_best_spans,
                    _words(batch["text"]),
                    batch["candidates"].to_pylist(),
                )
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "spans": pa.array(spans, pa.list_(_ARROW_SPAN_TYPE)),
                }
            )

    return candidate_docs.mapInArrow(
        verify_batches, f"doc_id bigint, spans {_SPANS_TYPE}"
    )
