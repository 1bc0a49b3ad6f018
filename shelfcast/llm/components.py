"""Connected components using alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.rows import stored
from shelfcast.operators.frames import lookup


def _is_star_forest(edges: DataFrame) -> bool:
    """Return True if no node has multiple parents, or both a parent and a child."""
    endpoints = edges.select(
        F.posexplode(F.array("root", "node")).alias("depth", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        F.max("depth").alias("depth"), F.count("*").alias("degree")
    )
    return degrees.filter((F.col("depth") > 0) & (F.col("degree") > 1)).count() == 0


def _contract_edges(edges: DataFrame) -> DataFrame:
    """Attach each node's children (large-star), then its other parents (small-star), to its minimum parent."""
    min_parents = edges.groupBy("node").agg(F.min("root")).toDF("root", "least")
    large_star = lookup(edges, min_parents, "root").select(
        "node", F.coalesce("least", "root").alias("root")
    )
    min_parents = large_star.groupBy("node").agg(F.min("root").alias("least"))
    reparented = (
        lookup(large_star, min_parents, "node")
        .filter(F.col("root") != F.col("least"))
        .select("root", "least")
    )
    return min_parents.union(reparented).toDF("node", "root").distinct()


def connected_components(pairs: DataFrame) -> DataFrame:
    """Return ``node, root`` for a two-column edge list. A root is its component's minimum node and has no row.

    The number of iterations is logarithmic in the longest path. Each iteration is materialised and uses
    only map-side min aggregations and joins that AQE can split, so a very large component does not cause skew.
    """
    edges = pairs.select(
        F.greatest(*pairs.columns).alias("node"), F.least(*pairs.columns).alias("root")
    )
    edges = stored(
        edges.filter(F.col("node") != F.col("root")).distinct(), "component-edges"
    )
    while not _is_star_forest(edges):
        edges = stored(_contract_edges(edges), "component-edges")
    return edges
