"""Connected components by alternating star contractions (Kiveris et al., SoCC 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from gatehold.llm.frames import stored


def connected_components(pairs_df: DataFrame) -> DataFrame:
    """Map each non-root ``doc_id`` to its ``component_id``, the minimum id in its component.

    ``pairs_df`` is an edge list with two id columns. Each iteration reconnects a vertex's
    neighbours to its minimum neighbour using an aggregation and a join, so no task has to collect
    the adjacency list of a high-degree vertex.
    """
    id_cols = pairs_df.columns
    oriented_df = pairs_df.select(
        greatest(*id_cols).alias("high"), least(*id_cols).alias("low")
    )
    edges = stored(oriented_df.filter("high > low").distinct())
    while not _is_star_forest(edges):
        edges = stored(_small_star(_large_star(edges)))
    return edges.toDF("doc_id", "component_id")


def with_component_id(df: DataFrame, components: DataFrame) -> DataFrame:
    """Add ``component_id`` by joining on ``doc_id``. Unmatched rows use their own ``doc_id``."""
    joined_df = df.join(components, "doc_id", "left")
    return joined_df.withColumn("component_id", coalesce("component_id", "doc_id"))


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    joined_df = edges.join(_min_neighbours(edges).toDF("low", "least"), "low", "left")
    return joined_df.select("high", coalesce("least", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    new_high = when(col("low") == col("least"), col("high")).otherwise(col("low"))
    joined_df = edges.join(_min_neighbours(edges), "high")
    return joined_df.select(
        new_high.alias("high"), col("least").alias("low")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every vertex with a lower-id neighbour has degree 1."""
    endpoints_df = edges.select(
        posexplode(array("low", "high")).alias("is_high", "vertex")
    )
    degrees_df = endpoints_df.groupBy("vertex").agg(
        F.max("is_high").alias("is_high"), count("*").alias("n")
    )
    return degrees_df.filter("is_high = 1 and n > 1").count() == 0
