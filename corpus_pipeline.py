"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output, and the directory containing the
``labels`` and ``benchmark`` tables. Every stage except the last preserves its input columns.

Every stage drops rows with a null ``doc_id`` and deduplicates on ``doc_id``, keeping the row with the
greatest text value. Null and empty texts pass all filters and are packed as an end-of-document token.
Long texts are evaluated without truncation, extra columns pass through regardless of their names, and
empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct, when

from feedmill.llm.boilerplate import remove_boilerplate
from feedmill.llm.corpus import deduplicate_by_id, exclude_ids
from feedmill.llm.decontamination import find_benchmark_matches
from feedmill.llm.near_duplicates import find_near_duplicate_groups
from feedmill.llm.packing import pack
from feedmill.llm.queries import build_chunk_report, read_table
from feedmill.llm.toxicity import train_toxicity
from feedmill.scratch import Scratch, materialize_result


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the labelled documents and drop documents predicted to be toxic."""
    model = train_toxicity(docs, read_table(spark, sf_dir, "labels"))
    return _exclude_docs(
        docs, model.score(docs.filter(col("text") != "")).filter("predicted = 1")
    )


def strip_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines shared by many sources and drop documents that contain only boilerplate.

    Each such line is kept in the first document that contains it, so one copy of a widely duplicated
    article is retained.
    """
    cleaned = remove_boilerplate(docs, keep_first=True).filter("n_removed > 0")
    originals = deduplicate_by_id(docs).select("doc_id", struct("*").alias("row"))
    joined = originals.join(cleaned.select("doc_id", "text"), "doc_id", "left")
    updated_row = col("row").withField("text", col("text"))
    if "n_chars" in docs.columns:
        updated_row = updated_row.withField(
            "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
        )
    is_unchanged = col("text").isNull()
    filtered = joined.filter(is_unchanged | col("text").rlike(r"\S"))
    return filtered.select(
        when(is_unchanged, col("row")).otherwise(updated_row).alias("row")
    ).select("row.*")


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near duplicates, keeping the document with the smallest id in each group."""
    return _exclude_docs(
        docs, find_near_duplicate_groups(docs).filter("doc_id != component_id")
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return _exclude_docs(
        docs, find_benchmark_matches(docs, read_table(spark, sf_dir, "benchmark"))
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 2048-token sequences and return the position of each chunk."""
    return build_chunk_report(pack(docs, end_id=1))


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", strip_boilerplate),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    with Scratch(spark) as scratch:
        for _, stage in STAGES[:-1]:
            docs = scratch.keep(stage(spark, docs, sf_dir))
        return materialize_result(STAGES[-1][1](spark, docs, sf_dir))


def _exclude_docs(docs: DataFrame, excluded_docs: DataFrame) -> DataFrame:
    """Deduplicate ``docs`` and drop those whose id is in ``excluded_docs``.

    Materializing the ids gives Spark size statistics, so it shuffles the texts only if the id set is large.
    """
    ids = materialize_result(excluded_docs.select("doc_id").distinct())
    return exclude_ids(deduplicate_by_id(docs), ids).select(
        *(f"`{name}`" for name in docs.columns)
    )
