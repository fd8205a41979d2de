"""An exact, size-aware Jaccard similarity self-join.

The small/large split follows Deng, Tao and Li, "Overlap set similarity joins with theoretical guarantees"
(SIGMOD 2018). Small sets are joined on their two-element subsets, which are selective even if each
element is common. Large sets have too many subsets, so they scan the posting lists of single elements
instead. Both use prefix filtering: only the rarest elements are indexed, enough that any similar set matches.

A posting list may hold a whole group of near duplicates, so its pairs are never all materialized. Each
iteration compares a few anchors per list with the members not yet known to be connected to them, then removes
the anchors. A list is finished once all its members are connected, which takes one iteration for near duplicates.

Every materialized table grows with the corpus but compresses so well that Spark would underestimate its size
and broadcast it. The joins therefore use shuffle hints, unless one side is a list of ids with a known, small count.
"""

from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    ceil,
    coalesce,
    col,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    shiftright,
    struct,
    transform,
    xxhash64,
    zeroifnull,
)

from feedmill.llm.corpus import broadcast_if_small
from feedmill.llm.shingles import FREQUENCY_SHIFT
from feedmill.operators.frames import union_all
from feedmill.scratch import Scratch
from feedmill.session import get_shuffle_partitions

# Enumerating one subset costs about as much as scanning this many posting list entries.
_SUBSET_COST = 8
_LARGEST_BOUNDARY = 64

_ANCHOR_GROWTH = 32
_PAIRS_PER_LANE = 200_000
_ELEMENTS_PER_TILE = 4_000_000


def find_connecting_edges(
    sets: DataFrame, threshold_pct: int, scratch: Scratch, boundary: int | None = None
) -> DataFrame:
    """Return enough similar pairs (``left``, ``right``) to preserve the similarity graph's connected components.

    ``sets`` has ``id``, ``size`` and the shared ``elements``, rarest first, and must not contain duplicate sets.
    Sets up to size ``boundary`` count as small. It affects only performance and defaults to a cost-based estimate.
    """
    if boundary is None:
        boundary = choose_size_boundary(sets, threshold_pct)
    postings = _build_inverted_index(sets, threshold_pct, boundary)
    edge_dfs = [
        sets.select(col("id").alias("left"), col("id").alias("right")).filter(
            lit(False)
        )
    ]
    for iteration in count():
        active_lists = scratch.keep(_get_active_posting_lists(postings))
        if active_lists.isEmpty():
            return union_all(edge_dfs)
        postings = scratch.keep(_with_anchors(postings, active_lists, iteration))
        edges = scratch.keep(
            _verify_pairs(
                scratch.keep(_generate_candidate_pairs(postings)), sets, threshold_pct
            )
        )
        edge_dfs.append(edges.select("left", "right"))
        postings = scratch.keep(
            _merge_groups(postings.filter(~col("is_anchor")), edges, scratch)
        )


def choose_size_boundary(sets: DataFrame, threshold_pct: int) -> int:
    """Return the size cutoff between subset enumeration and posting list scans that minimizes estimated cost."""
    prefix_len = _prefix_length(threshold_pct)
    log_frequencies = transform(
        F.slice("elements", 1, prefix_len),
        lambda element: shiftright(element, FREQUENCY_SHIFT),
    )
    scan_cost = aggregate(
        log_frequencies,
        lit(0.0),
        lambda acc, log_frequency: acc + F.pow(2, log_frequency),
    )
    enumeration_cost = _SUBSET_COST * prefix_len * (prefix_len + 1) / 2
    savings_by_size = (
        sets.filter(col("size") <= _LARGEST_BOUNDARY)
        .groupBy("size")
        .agg(F.sum(scan_cost - enumeration_cost))
    )
    savings = np.zeros(_LARGEST_BOUNDARY + 1)
    for size, saving in savings_by_size.collect():
        savings[size] = saving
    return int(savings.cumsum().argmax())


def _prefix_length(threshold_pct: int) -> Column:
    """Return how many of the rarest shared elements are needed to guarantee an overlap with any similar set."""
    return (
        F.size("elements") - expr(f"(size * {threshold_pct} + 99) div 100") + 1
    ).cast("int")


def _build_inverted_index(
    sets: DataFrame, threshold_pct: int, boundary: int
) -> DataFrame:
    """Build each set's postings, keyed by an element or a two-element subset in the ``list`` column.

    ``room`` is the maximum size of a similar set, assuming this is the first posting list the two share.
    Sets share a ``group`` only if they are known to be connected. The set with the fewest unshared
    elements has the lowest group.
    """
    n_shared = F.size("elements")
    size = col("size")
    prefix_len = _prefix_length(threshold_pct)
    group = struct((size - n_shared).alias("unshared"), "id")
    annotated = sets.withColumns(
        {
            "group": group,
            "shared": n_shared,
            "rarest": F.slice("elements", 1, prefix_len + 1),
        }
    )
    prefix_elements = annotated.select(
        "*", posexplode(F.slice("elements", 1, prefix_len)).alias("place", "element")
    )

    def build_postings(df: DataFrame, key: Column, max_overlap: Column) -> DataFrame:
        max_match_size = (
            floor(max_overlap.cast("bigint") * (100 + threshold_pct) / threshold_pct)
            - size
        )
        return df.select(
            key.alias("list"), "id", "size", "group", max_match_size.alias("room")
        )

    single_elements = prefix_elements.filter(100 * size > threshold_pct * boundary)
    subsets = prefix_elements.filter(size <= boundary).select(
        "*", posexplode("rarest").alias("second_place", "second")
    )
    subsets = subsets.filter(col("second_place") > col("place"))
    return build_postings(
        single_elements, col("element"), col("shared") - col("place")
    ).unionByName(
        build_postings(
            subsets,
            xxhash64("element", "second"),
            col("shared") - col("second_place") + 1,
        )
    )


def _get_active_posting_lists(postings: DataFrame) -> DataFrame:
    """Return the lists that may still yield edges, each with its ``main`` group (the largest, or lowest on ties)."""
    group_stats = postings.groupBy("list", "group").agg(
        F.count("*").alias("members"),
        F.min("size").alias("smallest"),
        F.max("room").alias("roomiest"),
    )
    list_stats = group_stats.groupBy("list").agg(
        F.min(struct(-col("members"), "group"))["group"].alias("main"),
        F.sum("members").alias("members"),
        (F.sum("members") - F.max("members")).alias("outsiders"),
        F.min("smallest").alias("smallest"),
        F.max("roomiest").alias("roomiest"),
    )
    return list_stats.filter("outsiders > 0 AND smallest <= roomiest")


def _with_anchors(
    postings: DataFrame, active_lists: DataFrame, iteration: int
) -> DataFrame:
    """Filter to the postings that may still match and flag the anchors.

    The first iteration uses each list's set with the fewest unshared elements. Later iterations use a
    growing sample of the sets outside the main group.
    """
    n_anchors = least("outsiders", lit(float(_ANCHOR_GROWTH**iteration)))
    sample_value = pmod(xxhash64("id", lit(iteration)), lit(1 << 40)) / (1 << 40)
    in_main_group = col("group") == col("main")
    is_anchor = (
        ~in_main_group & (sample_value * col("outsiders") < n_anchors)
        if iteration
        else in_main_group
    )
    n_salts = ceil(n_anchors * col("members") / _PAIRS_PER_LANE)
    eligible = postings.join(active_lists.hint("merge"), "list").filter(
        "room >= smallest AND size <= roomiest"
    )
    return eligible.select(
        *postings.columns, is_anchor.alias("is_anchor"), n_salts.alias("lanes")
    )


def _generate_candidate_pairs(postings: DataFrame) -> DataFrame:
    """Pair anchors with members of other groups. Long lists are salted, with anchors replicated to every salt."""
    anchors = postings.filter("is_anchor").withColumn(
        "lane", explode(sequence(lit(0), col("lanes") - 1))
    )
    members = postings.withColumn("lane", pmod(xxhash64("id"), "lanes"))
    joined = anchors.alias("a").join(members.alias("b").hint("merge"), ["list", "lane"])
    return (
        joined.filter("a.group != b.group AND a.size <= b.room AND b.size <= a.room")
        .filter("NOT b.is_anchor OR a.id < b.id")
        .select(
            col("a.id").alias("left"),
            col("b.id").alias("right"),
            (col("a.size") + col("b.size")).alias("sizes"),
            least("a.group", "b.group").alias("lower"),
            greatest("a.group", "b.group").alias("upper"),
        )
        .distinct()
    )


def _verify_pairs(pairs: DataFrame, sets: DataFrame, threshold_pct: int) -> DataFrame:
    """Return the pairs that meet the Jaccard threshold.

    Pairs are bucketed into tiles, so a set is shuffled once per tile that needs it rather than once per pair.
    """

    def verify_tile(candidates: pa.Table, members: pa.Table) -> pa.Table:
        elements_by_id = {
            set_id.as_py(): elements.values.to_numpy()
            for set_id, elements in zip(members["id"], members["elements"])
        }
        id_pairs = zip(candidates["left"].to_pylist(), candidates["right"].to_pylist())
        overlaps = np.array(
            [
                len(
                    np.intersect1d(
                        elements_by_id[a], elements_by_id[b], assume_unique=True
                    )
                )
                for a, b in id_pairs
            ]
        )
        return candidates.filter(
            100 * overlaps
            >= threshold_pct * (candidates["sizes"].to_numpy() - overlaps)
        )

    n_elements, n_pairs = pairs.agg(zeroifnull(F.sum("sizes")), F.count("*")).first()
    n_tiles = max(
        get_shuffle_partitions(pairs.sparkSession), n_elements // _ELEMENTS_PER_TILE + 1
    )
    tiled = pairs.withColumn("tile", pmod(xxhash64("right"), lit(n_tiles)))
    required_ids = tiled.select(
        col("tile").alias("for_tile"), explode(array("left", "right")).alias("id")
    ).distinct()
    members = broadcast_if_small(required_ids, 2 * n_pairs).join(
        sets.select("id", "elements"), "id"
    )
    return (
        tiled.groupBy("tile")
        .cogroup(members.groupBy("for_tile"))
        .applyInArrow(verify_tile, tiled.schema)
        .drop("tile")
    )


def _merge_groups(postings: DataFrame, edges: DataFrame, scratch: Scratch) -> DataFrame:
    """Relabel each posting's group with the lowest group it is directly connected to by ``edges``."""
    group_mapping = scratch.keep(
        edges.groupBy(col("upper").alias("group")).agg(F.min("lower").alias("lower"))
    )
    joined = postings.join(group_mapping.hint("merge"), "group", "left")
    return joined.select(
        "list", "id", "size", coalesce("lower", "group").alias("group"), "room"
    )
