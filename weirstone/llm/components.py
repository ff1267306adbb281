"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    posexplode,
)

from weirstone.operators.joins import join_summary
from weirstone.workspace import materialize


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its component.

    ``input_edges`` must have two numeric columns. Neighbours are aggregated to their minimum, never collected, and
    the number of iterations is logarithmic in the component size. Each iteration is materialized.
    """
    edges = materialize(_normalise_edges(input_edges))
    while not _is_star_forest(edges):
        root_minima = _min_neighbours(edges).withColumnRenamed("node", "root")
        large_star = join_summary(edges, root_minima, ["root"]).select(
            "node", coalesce("lowest", "root").alias("root")
        )
        with_minima = join_summary(large_star, _min_neighbours(large_star), ["node"])
        edges = materialize(
            _normalise_edges(
                with_minima.select(explode(array("node", "root")), "lowest")
            )
        )
    return edges


def _normalise_edges(edges: DataFrame) -> DataFrame:
    oriented = edges.select(
        greatest(*edges.columns).alias("node"), least(*edges.columns).alias("root")
    )
    return oriented.filter(col("node") != col("root")).distinct()


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("lowest"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree one."""
    endpoints = edges.select(
        posexplode(array("root", "node")).alias("points_down", "end")
    )
    degrees = endpoints.groupBy("end").agg(
        F.max("points_down").alias("points_down"), count("*").alias("edges")
    )
    return degrees.filter((col("points_down") == 1) & (col("edges") > 1)).count() == 0
