"""Cluster nearby locations into regions. Feeds snap coordinates to their own grids, so one area has many keys."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit, struct

from feedmill.operators.components import connected_components
from feedmill.operators.proximity import find_linked_cells, with_cells
from feedmill.operators.skew import salted_join
from feedmill.scratch import Scratch
from feedmill.weather.tables import LOCATION_KEY


def regions(
    observations: DataFrame, scratch: Scratch, link_km: float = 25.0
) -> DataFrame:
    """Assign each distinct location to a region: a connected component with edges of at most ``link_km``.

    A region is identified by the coordinates of its southernmost, then westernmost location.
    """
    locations = scratch.keep(observations.select(*LOCATION_KEY).distinct())
    has_finite_coords = (F.abs("latitude") < math.inf) & (F.abs("longitude") < math.inf)
    points = with_cells(locations.filter(has_finite_coords), link_km)
    components = connected_components(find_linked_cells(points, scratch), scratch)

    cells = (
        points.groupBy("cell")
        .agg(F.min(struct(*LOCATION_KEY)).alias("anchor"), count("*").alias("places"))
        .join(components.withColumnRenamed("node", "cell"), "cell", "left")
        .withColumn("component", coalesce("component", "cell"))
    )
    region_stats = cells.groupBy("component").agg(
        F.min("anchor").alias("anchor"), F.sum("places").alias("places")
    )
    cell_regions = salted_join(
        cells.select("cell", "component"),
        region_stats,
        ["component"],
        spread_by=["cell"],
    )
    clustered_df = salted_join(
        points, cell_regions, ["cell"], spread_by=LOCATION_KEY
    ).select(*LOCATION_KEY, "anchor.*", "places")
    non_finite_df = locations.filter(~has_finite_coords).select(
        *LOCATION_KEY, *LOCATION_KEY, lit(1)
    )
    return clustered_df.toDF(
        *LOCATION_KEY, "region_latitude", "region_longitude", "region_places"
    ).union(non_finite_df)
