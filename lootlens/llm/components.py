"""Connected components using the alternating large-star/small-star algorithm (Kiveris et al., 2014)."""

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

from lootlens.operators.frames import broadcast_if_small
from lootlens.runtime import checkpointed


def connected_components(links: DataFrame) -> DataFrame:
    """Map each ``id`` in ``links(id, other)`` to its ``component``, the smallest reachable id. Root ids are omitted.

    Converges in a logarithmic number of steps, each ending in a checkpoint. Minima are aggregated and joined back, so
    no single task has to collect all the edges of a high-degree node.
    """
    edges = links.select(
        greatest("id", "other").alias("high"), least("id", "other").alias("low")
    )
    edges = checkpointed(edges.filter(col("high") != col("low")).distinct())
    while not _is_star_forest(edges):
        edges = checkpointed(_small_stars(checkpointed(_large_stars(edges))))
    return edges.toDF("id", "component")


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that points to a smaller id has no other edge."""
    endpoints = edges.select(posexplode(array("low", "high")).alias("is_high", "id"))
    nodes = endpoints.groupBy("id").agg(
        ((F.max("is_high") == 1) & (count("*") > 1)).alias("unsettled")
    )
    return nodes.filter("unsettled").count() == 0


def _large_stars(edges: DataFrame) -> DataFrame:
    """Replace each edge's lower endpoint with that endpoint's minimum neighbour, if smaller."""
    min_neighbours = _min_neighbours(edges).toDF("low", "smallest")
    return edges.join(min_neighbours, "low", "left").select(
        "high", coalesce("smallest", "low").alias("low")
    )


def _small_stars(edges: DataFrame) -> DataFrame:
    """Connect each node and its other smaller neighbours to its minimum neighbour."""
    min_neighbours = _min_neighbours(edges)
    new_high = when(col("low") == col("smallest"), col("high")).otherwise(col("low"))
    return (
        edges.join(min_neighbours, "high")
        .select(new_high.alias("high"), col("smallest").alias("low"))
        .distinct()
    )


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return broadcast_if_small(edges.groupBy("high").agg(F.min("low").alias("smallest")))
