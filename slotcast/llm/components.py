"""Connected components using the large-star/small-star algorithm (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotcast.llm.frames import look_up, store


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Map each ``node`` of a two-column edge list to its ``root``, the smallest node in its component.

    Roots have no row of their own. Each iteration is materialized, and the edge count never grows.
    """
    larger = F.greatest(*edges_df.columns)
    smaller = F.least(*edges_df.columns)
    forest_df = store(
        edges_df.filter(larger != smaller)
        .select(larger.alias("node"), smaller.alias("root"))
        .distinct()
    )
    while not _is_star_forest(forest_df):
        forest_df = store(_small_star(_large_star(forest_df)))
    return forest_df


def _min_neighbours(forest_df: DataFrame) -> DataFrame:
    """Return each node's smallest neighbour."""
    return store(forest_df.groupBy("node").agg(F.min("root").alias("lowest")))


def _large_star(forest_df: DataFrame) -> DataFrame:
    grandparents_df = _min_neighbours(forest_df).withColumnRenamed("node", "root")
    return look_up(forest_df, grandparents_df, "root", "node", "left").select(
        "node", F.coalesce("lowest", "root").alias("root")
    )


def _small_star(forest_df: DataFrame) -> DataFrame:
    min_neighbours_df = _min_neighbours(forest_df)
    other_neighbours_df = look_up(forest_df, min_neighbours_df, "node", "root").filter(
        F.col("root") != F.col("lowest")
    )
    return (
        min_neighbours_df.union(other_neighbours_df.select("root", "lowest"))
        .toDF("node", "root")
        .distinct()
    )


def _is_star_forest(forest_df: DataFrame) -> bool:
    """Check that no node has multiple parents, or both a parent and a child."""
    endpoints_df = forest_df.select("node", F.lit(1).alias("up")).union(
        forest_df.select("root", F.lit(0))
    )
    degrees_df = endpoints_df.groupBy("node").agg(
        F.sum("up").alias("parents"), F.count("*").alias("edges")
    )
    return degrees_df.filter((F.col("parents") > 0) & (F.col("edges") > 1)).count() == 0
