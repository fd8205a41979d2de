"""Group apps by shared developers or publishers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    explode,
    flatten,
    transform,
)

from feedmill.functions.documents import as_text, try_parse
from feedmill.operators.components import connected_components
from feedmill.operators.skew import salted_join
from feedmill.scratch import Scratch


def studio_groups(catalogue: DataFrame, scratch: Scratch) -> DataFrame:
    """Group apps into connected components by shared studio, using the minimum app ID as the group ID.

    Each app gets an edge to its studio's minimum app ID rather than to every other app, so the edge
    count stays linear: a publisher with a million apps adds a million edges.
    """
    studio_arrays = (
        try_parse(col(role), "array<string>") for role in ("developers", "publishers")
    )
    studios = transform(flatten(array_compact(array(*studio_arrays))), as_text)
    apps = scratch.keep(catalogue.select("app_id", studios.alias("studios")))

    app_studios = apps.select("app_id", explode("studios").alias("studio")).filter(
        col("studio") != ""
    )
    min_app_ids = app_studios.groupBy("studio").agg(F.min("app_id").alias("first_app"))
    edges = salted_join(
        app_studios, min_app_ids, ["studio"], spread_by=["app_id"]
    ).select("app_id", "first_app")
    components = connected_components(edges.toDF("left", "right"), scratch)

    members = apps.join(
        components.withColumnRenamed("node", "app_id"), "app_id", "left"
    ).select("app_id", coalesce("component", "app_id").alias("component"))
    groups = members.groupBy("component").agg(
        F.min("app_id").alias("group_id"), count("*").alias("group_apps")
    )
    return salted_join(members, groups, ["component"], spread_by=["app_id"]).drop(
        "component"
    )
