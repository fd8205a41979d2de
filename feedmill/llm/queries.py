"""Query entry points that run each corpus operator with standard settings on a directory of ``<table>.parquet``."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, sha2, size

from feedmill.llm.boilerplate import remove_boilerplate
from feedmill.llm.decontamination import flag_contaminated
from feedmill.llm.language_model import encode_documents, train_language_model
from feedmill.llm.licenses import scan_licenses
from feedmill.llm.near_duplicates import find_near_duplicate_groups
from feedmill.llm.packing import Packing, pack
from feedmill.llm.quality import evaluate_quality
from feedmill.llm.repeats import remove_repeats
from feedmill.llm.token_store import write_token_store
from feedmill.llm.tokens import Encoder
from feedmill.llm.toxicity import train_toxicity
from feedmill.llm.unigram import compute_unigram_scores
from feedmill.scratch import Scratch, materialize_result


def read_table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from ``sf_dir``."""
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def is_held_out(n_folds: int) -> Column:
    """Return a predicate that holds out one of ``n_folds`` folds for testing, based on a hash of ``doc_id``."""
    return crc32(col("doc_id").cast("string")) % n_folds == 0


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each document to its near-duplicate group."""
    return find_near_duplicate_groups(read_table(spark, sf_dir, "documents"))


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each document's bytes covered by repeated 200-byte substrings and hash the remaining bytes."""
    return remove_repeats(read_table(spark, sf_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("spans").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every document with unigram and self-attention language models trained on 90% of the corpus."""
    docs = read_table(spark, sf_dir, "documents")
    held_out = is_held_out(10)
    encoder = Encoder(spark)
    with Scratch(spark) as scratch:
        encoded = scratch.keep(encode_documents(docs, encoder))
        scores = materialize_result(
            train_language_model(
                encoded.filter(~held_out), encoder.vocabulary_size
            ).score(encoded)
        )
    joined = (
        compute_unigram_scores(docs, ~held_out)
        .join(scores, "doc_id")
        .withColumn("held_out", held_out)
    )
    return joined.select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
        "n_subwords",
    )


def boilerplate_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove lines that appear in ten or more sources from every document."""
    return remove_boilerplate(read_table(spark, sf_dir, "documents"))


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every document for toxicity with a model trained on the labels of 80% of the documents."""
    docs = read_table(spark, sf_dir, "documents")
    held_out = is_held_out(5)
    model = train_toxicity(docs, read_table(spark, sf_dir, "labels").filter(~held_out))
    return model.score(docs).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's text statistics, distances from its language and quality filter result."""
    return evaluate_quality(read_table(spark, sf_dir, "documents"))


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item."""
    return flag_contaminated(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark")
    )


def stored_token_ids(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all documents to a token store, read each back through the index, and checksum its token ids."""
    docs = read_table(spark, sf_dir, "documents")
    store = write_token_store(docs, Scratch(spark).new_path(), end_id=0)
    return store.read(docs).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def packed_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack the documents into 2048-token sequences and return the placement of each chunk."""
    return build_chunk_report(pack(read_table(spark, sf_dir, "documents"), end_id=1))


def license_labels(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the licenses that each document names or quotes."""
    scanned = scan_licenses(read_table(spark, sf_dir, "documents"))
    return scanned.withColumn("n_spans", size("spans").cast("bigint")).drop("spans")


def build_chunk_report(packing: Packing) -> DataFrame:
    """Return one row per chunk with its placement and a checksum instead of its token ids."""
    chunks = packing.pieces.select(
        "doc_id", "start", "length", crc32("ids").alias("ids_crc32"), "doc_tokens"
    )
    return chunks.join(packing.placements, ["doc_id", "start"])
