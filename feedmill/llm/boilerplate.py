"""Remove boilerplate lines that appear on many sites, such as menus, banners and footers."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_list,
    count_distinct,
    hll_sketch_agg,
    hll_sketch_estimate,
    lit,
    posexplode,
    sequence,
    size,
    split,
    transform,
    when,
    xxhash64,
)

from feedmill.llm.corpus import documents
from feedmill.llm.words import WHITESPACE
from feedmill.scratch import Scratch, materialize_result

# Estimates within this many standard errors of the threshold are verified with an exact count.
_MARGIN_STANDARD_ERRORS = 6


def remove_boilerplate(
    docs: DataFrame,
    min_sites: int = 10,
    site: str = "source",
    keep_first: bool = False,
    sketch_bits: int = 10,
) -> DataFrame:
    """Return ``doc_id``, the ``text`` without boilerplate, ``n_lines`` and ``n_removed`` for each document.

    A line is boilerplate if it occurs with at least ``min_sites`` distinct values of the ``site`` column,
    regardless of repeats within a site. Text is split on line feeds, and lines are compared after trimming
    whitespace. With ``keep_first``, each boilerplate line is kept in the lowest-id document containing it,
    so that a widely syndicated article is not removed entirely.

    Distinct sites per line are estimated with a HyperLogLog sketch of ``2 ** sketch_bits`` registers, merged
    map-side before the shuffle. Only lines whose estimate is near the threshold are counted exactly.

    Blank lines are always kept. Null sites are not counted, but their documents are still cleaned. Null
    or empty text yields empty text with zero lines. Rows with a null id are dropped, the rest are
    deduplicated by id, and empty input returns no rows.
    """
    docs = documents(docs.select("doc_id", "text", col(site).alias("site")), "site")
    lines = split("text", "\n")
    with Scratch(docs.sparkSession) as scratch:
        exploded = docs.select(
            "doc_id", "site", posexplode(lines).alias("number", "line")
        )
        trimmed_line = btrim("line", lit(WHITESPACE.decode()))
        occurrences = scratch.keep(
            exploded.filter(trimmed_line != "").withColumn(
                "line", xxhash64(trimmed_line)
            )
        )
        boilerplate = scratch.keep(
            _find_boilerplate_lines(occurrences, min_sites, sketch_bits, scratch)
        )
        to_remove = occurrences.select("doc_id", "number", "line").join(
            boilerplate, "line"
        )
        if keep_first:
            to_remove = to_remove.filter(col("doc_id") != col("first_doc_id"))
        removals = materialize_result(
            to_remove.groupBy("doc_id").agg(collect_list("number").alias("removed"))
        )

    joined = docs.join(removals, "doc_id", "left").withColumn("lines", lines)
    retained_indices = array_except(sequence(lit(0), size("lines") - 1), "removed")
    cleaned_text = array_join(
        transform(retained_indices, lambda index: col("lines")[index]), "\n"
    )
    return joined.select(
        "doc_id",
        when(col("removed").isNull(), col("text"))
        .otherwise(cleaned_text)
        .alias("text"),
        when(col("text") == "", 0)
        .otherwise(size("lines"))
        .cast("bigint")
        .alias("n_lines"),
        coalesce(array_size("removed"), lit(0)).cast("bigint").alias("n_removed"),
    )


def _find_boilerplate_lines(
    occurrences: DataFrame, min_sites: int, sketch_bits: int, scratch: Scratch
) -> DataFrame:
    """Return the ``line`` hashes found on at least ``min_sites`` sites, each with its ``first_doc_id``."""
    margin = math.ceil(
        min_sites * _MARGIN_STANDARD_ERRORS * 1.04 / math.sqrt(1 << sketch_bits)
    )
    sketch = hll_sketch_agg(
        when(col("site").isNotNull(), xxhash64("site")), sketch_bits
    )
    site_estimates = occurrences.groupBy("line").agg(
        hll_sketch_estimate(sketch).alias("sites"),
        F.min("doc_id").alias("first_doc_id"),
    )
    candidates = scratch.keep(site_estimates.filter(col("sites") >= min_sites - margin))
    is_above_margin = col("sites") > min_sites + margin
    exact_counts = (
        occurrences.join(candidates.filter(~is_above_margin), "line")
        .groupBy("line", "first_doc_id")
        .agg(count_distinct("site").alias("sites"))
    )
    return (
        candidates.filter(is_above_margin)
        .unionByName(exact_counts.filter(col("sites") >= min_sites))
        .drop("sites")
    )
