"""Group near-duplicate documents by the exact Jaccard similarity of their word shingles."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count

from feedmill.llm.corpus import documents, exclude_ids
from feedmill.llm.set_join import find_connecting_edges
from feedmill.llm.shingles import build_set_profiles, find_shared_shingles
from feedmill.operators.components import connected_components
from feedmill.scratch import Scratch, materialize_result


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold_percent: int = 75,
    boundary: int | None = None,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``copy_of`` for each document.

    Text is split on ASCII whitespace and A-Z is lowercased. Two documents share an edge if the Jaccard
    similarity of their shingle sets is at least ``threshold_percent``, inclusive. ``component_id`` is the
    minimum id in the connected component, and ``copy_of`` is the minimum id with an identical set.
    Candidates are never capped or sampled; shingles are compared by hash. ``boundary`` is passed to
    ``set_join.find_connecting_edges``.

    A text shorter than ``shingle_words`` forms a single shingle. A null text or one without words has an
    empty set and no edges. Rows with a null id are ignored, rows with the same id count as one document,
    and empty input returns no rows.
    """
    if not 50 < threshold_percent <= 100:
        raise ValueError("percent must be above 50 and at most 100")
    docs = documents(docs)
    with Scratch(docs.sparkSession) as scratch:
        profiles_df = scratch.keep(build_set_profiles(docs, shingle_words))
        duplicates_df = _find_exact_duplicates(profiles_df, scratch)
        deduplicated_docs = exclude_ids(docs, duplicates_df)
        sets_df = scratch.keep(
            find_shared_shingles(
                deduplicated_docs, profiles_df, shingle_words, threshold_percent
            )
        )
        components_df = _find_min_reachable_nodes(
            find_connecting_edges(sets_df, threshold_percent, scratch, boundary),
            scratch,
        )

        copy_of = coalesce("copy_of", "doc_id").alias("copy_of")
        members_df = profiles_df.join(duplicates_df.hint("merge"), "doc_id", "left")
        members_df = members_df.select(
            "doc_id", col("size").alias("n_shingles"), copy_of
        )
        labeled_df = members_df.join(
            components_df.hint("merge"), col("copy_of") == col("node"), "left"
        )
        component_id = coalesce("smallest", "copy_of").alias("component_id")
        return materialize_result(
            labeled_df.select("doc_id", "n_shingles", component_id, "copy_of")
        )


def _find_exact_duplicates(profiles_df: DataFrame, scratch: Scratch) -> DataFrame:
    """Return ``doc_id`` and ``copy_of`` for each document with the same shingle set as one with a lower id."""
    digests_df = (
        profiles_df.filter("size > 0")
        .groupBy("digest")
        .agg(F.min("doc_id").alias("copy_of"), count("*").alias("n"))
    )
    duplicate_digests_df = scratch.keep(digests_df.filter("n > 1").drop("n")).hint(
        "merge"
    )
    return scratch.keep(
        profiles_df.join(duplicate_digests_df, "digest")
        .filter("doc_id > copy_of")
        .select("doc_id", "copy_of")
    )


def _find_min_reachable_nodes(edges_df: DataFrame, scratch: Scratch) -> DataFrame:
    components_df = connected_components(edges_df, scratch)
    min_nodes_df = scratch.keep(
        components_df.groupBy("component").agg(F.min("node").alias("smallest"))
    )
    return components_df.join(min_nodes_df.hint("merge"), "component").select(
        "node", "smallest"
    )
