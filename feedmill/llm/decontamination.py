"""Detect documents that contain benchmark items, even when their passages are reordered."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    bit_or,
    col,
    collect_list,
    count,
    explode,
    expr,
    flatten,
    posexplode,
    sequence,
    shiftright,
    size,
    struct,
    xxhash64,
)

from feedmill.llm.arrays import to_list_array, lengths_to_segment_ids, concat_ranges
from feedmill.llm.corpus import documents, split_batches
from feedmill.llm.tiling import Tile, find_greedy_tiles
from feedmill.llm.words import ASCII_NON_ALPHANUMERIC, hash_words
from feedmill.scratch import Scratch, materialize_result

_FILTER_BITS_PER_SEED = 4096
_MAX_FILTER_BITS = 1 << 28
_ARROW_TILES_TYPE = pa.list_(pa.struct(dict.fromkeys(Tile._fields, pa.int64())))


def flag_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    min_tile_words: int = 5,
    min_coverage: float = 0.5,
) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, ``n_items`` and the best-covered ``item_id`` with its ``coverage``.

    A document is contaminated if ``find_benchmark_matches`` finds an item in it. Coverage ties go to the
    lowest item id. Unmatched documents, including those with null or empty text, get a null item and coverage.
    Rows with a null id are dropped, the rest are deduplicated by id, and empty input returns no rows.
    """
    best_item_id = F.min(struct(-col("coverage"), "item_id"))["item_id"]
    match_summary = (
        find_benchmark_matches(docs, benchmark, min_tile_words, min_coverage)
        .groupBy("doc_id")
        .agg(
            count("*").alias("n_items"),
            best_item_id.alias("item_id"),
            F.max("coverage").alias("coverage"),
        )
    )
    ids = docs.select(col("doc_id").cast("bigint")).dropna().distinct()
    flagged = ids.join(match_summary, "doc_id", "left").fillna({"n_items": 0})
    return flagged.select(
        "doc_id",
        (col("n_items") > 0).alias("contaminated"),
        "n_items",
        "item_id",
        "coverage",
    )


def find_benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    min_tile_words: int = 5,
    min_coverage: float = 0.5,
) -> DataFrame:
    """Return ``doc_id``, ``item_id``, ``coverage`` and ``tiles`` where item coverage is at least ``min_coverage``.

    Matching ignores ASCII case and punctuation, and tile positions are zero-based word offsets. Documents and
    items are joined on seeds, which are n-grams of ``min_tile_words`` words. Greedy string tiling then runs on
    pairs whose shared seeds could cover enough of the item. The benchmark can be of any size.

    ``benchmark`` must have ``item_id`` and ``text`` columns, and its rows are deduplicated. Items with a null id
    are still searched for. Items with null text or fewer than ``min_tile_words`` words never match.
    """
    docs = documents(docs)
    with Scratch(docs.sparkSession) as scratch:
        items = scratch.keep(_tokenize_benchmark(benchmark, min_tile_words))
        seeds = items.select(
            "item",
            size("item_words").alias("length"),
            posexplode("seeds").alias("start", "seed"),
        )
        excerpts = scratch.keep(
            _extract_excerpts(docs, _build_seed_filter(seeds), min_tile_words)
        )

        seed_hits = excerpts.select(
            "doc_id", explode(array_distinct("seeds")).alias("seed")
        ).join(seeds, "seed")
        positions = flatten(
            collect_list(sequence("start", col("start") + min_tile_words - 1))
        )
        overlap = seed_hits.groupBy("doc_id", "item", "length").agg(
            size(array_distinct(positions)).alias("seeded")
        )
        candidates = overlap.filter(col("seeded") / col("length") >= min_coverage)
        pairs = candidates.join(items.drop("seeds"), "item").join(
            excerpts.drop("seeds").hint("merge"), "doc_id"
        )
        return materialize_result(
            _compute_tiles(pairs, min_tile_words).filter(
                col("coverage") >= min_coverage
            )
        )


def _tokenize_benchmark(benchmark: DataFrame, width: int) -> DataFrame:
    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            words = hash_words(batch["text"], ASCII_NON_ALPHANUMERIC)
            lists = [
                to_list_array(hashes.values, hashes.offsets)
                for hashes in (words, words.grams(width))
            ]
            yield pa.record_batch(
                [batch["item"], batch["item_id"], *lists],
                ["item", "item_id", "item_words", "seeds"],
            )

    items = (
        benchmark.select(col("item_id").cast("bigint"), "text")
        .filter(col("text").isNotNull())
        .distinct()
    )
    keyed = items.withColumn("item", xxhash64("item_id", "text"))
    return keyed.mapInArrow(
        tokenize_batches,
        "item bigint, item_id bigint, item_words array<bigint>, seeds array<bigint>",
    )


def _build_seed_filter(seeds: DataFrame) -> Broadcast:
    """Broadcast a size-capped, single-hash Bloom filter of the seeds. The later join removes false positives."""
    num_bits = min(
        1 << (_FILTER_BITS_PER_SEED * (seeds.count() + 1)).bit_length(),
        _MAX_FILTER_BITS,
    )
    bit_indices = seeds.select(
        col("seed").bitwiseAND(num_bits - 1).cast("int").alias("cell")
    )
    masks = (
        bit_indices.groupBy(shiftright("cell", 6))
        .agg(bit_or(expr("shiftleft(1L, cell & 63)")))
        .toArrow()
    )
    bitmap = np.zeros(num_bits // 64, "<i8")
    bitmap[masks[0].to_numpy()] = masks[1].to_numpy()
    return seeds.sparkSession.sparkContext.broadcast(bitmap.view(np.uint8))


def _extract_excerpts(docs: DataFrame, seed_filter: Broadcast, width: int) -> DataFrame:
    """Return each document's ``seeds`` that pass the filter, the ``words`` they cover and word offsets (``places``).

    Every possible tile lies within these words, so the full text is never shuffled. Each contiguous
    span is terminated by a sentinel word with hash 0.
    """

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bitmap = seed_filter.value
        for batch in split_batches(batches):
            words = hash_words(batch["text"], ASCII_NON_ALPHANUMERIC)
            seeds = words.grams(width)
            bit_indices = seeds.values.view(np.int64) & 8 * len(bitmap) - 1
            hits = np.flatnonzero(bitmap[bit_indices >> 3] >> (bit_indices & 7) & 1)
            starts = concat_ranges(words.offsets[:-1], seeds.counts)[hits]
            is_covered = np.zeros(len(words.values), bool)
            is_covered[starts[:, None] + np.arange(width)] = True
            indices = np.flatnonzero(is_covered | np.roll(is_covered, 1))
            offsets = indices.searchsorted(words.offsets)
            seed_offsets = hits.searchsorted(seeds.offsets)
            columns = {
                "doc_id": batch["doc_id"],
                "seeds": to_list_array(seeds.values[hits], seed_offsets),
                "words": to_list_array(
                    words.values[indices] * is_covered[indices], offsets
                ),
                "places": to_list_array(
                    indices - words.offsets[lengths_to_segment_ids(np.diff(offsets))],
                    offsets,
                ),
            }
            yield pa.record_batch(columns).filter(np.diff(seed_offsets) > 0)

    return docs.mapInArrow(
        extract,
        "doc_id bigint, seeds array<bigint>, words array<bigint>, places array<bigint>",
    )


def _compute_tiles(pairs: DataFrame, min_length: int) -> DataFrame:
    def tile_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            coverages, tilings = [], []
            for row in zip(batch["item_words"], batch["words"], batch["places"]):
                item_words, doc_words, positions = (
                    cell.values.to_numpy() for cell in row
                )
                tiles = find_greedy_tiles(
                    item_words.view(np.uint64), doc_words.view(np.uint64), min_length
                )
                coverages.append(sum(tile.length for tile in tiles) / len(item_words))
                tilings.append(
                    [(i, int(positions[j]), length) for i, j, length in sorted(tiles)]
                )
            columns = [
                batch["doc_id"],
                batch["item_id"],
                pa.array(coverages, pa.float64()),
                pa.array(tilings, _ARROW_TILES_TYPE),
            ]
            yield pa.record_batch(columns, ["doc_id", "item_id", "coverage", "tiles"])

    tiles_type = "array<struct<item_start: bigint, text_start: bigint, length: bigint>>"
    return pairs.mapInArrow(
        tile_batches,
        f"doc_id bigint, item_id bigint, coverage double, tiles {tiles_type}",
    )
