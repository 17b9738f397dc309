"""Connected components using the alternating large-star/small-star algorithm (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelwatch.operators.scratch import checkpoint
from keelwatch.operators.skew import join_dimension


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Given edges (`node`, `other`), map each non-root `node` to its `root`, the smallest node in its component.

    The number of iterations is logarithmic in the component's diameter. A node's neighbours are only aggregated or
    joined, never collected, so high-degree nodes are distributed across tasks.
    """
    edges = input_edges.select(
        F.greatest("node", "other").alias("node"),
        F.least("node", "other").alias("root"),
    )
    edges = checkpoint(edges.filter("node != root"))
    while not _is_star_forest(edges):
        # Connect each node's larger neighbours (large-star), then its smaller ones (small-star), to its smallest one.
        with_min_root = join_dimension(
            edges, _min_root_by_node(edges).toDF("root", "lowest"), "root"
        )
        edges = with_min_root.select("node", F.coalesce("lowest", "root").alias("root"))
        relinked_node = F.when(
            F.col("root") == F.col("lowest"), F.col("node")
        ).otherwise(F.col("root"))
        edges = (
            join_dimension(edges, _min_root_by_node(edges), "node")
            .select(relinked_node, "lowest")
            .toDF("node", "root")
        )
        edges = checkpoint(edges.distinct())
    return edges


def with_roots(df: DataFrame, components: DataFrame) -> DataFrame:
    """Add the `root` of each row's `node` from the output of `connected_components`, defaulting to the node itself."""
    return join_dimension(df, components, "node").withColumn(
        "root", F.coalesce("root", "node")
    )


def _min_root_by_node(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("lowest"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that points to a root has no other edge."""
    endpoints = edges.select(
        F.posexplode(F.array("root", "node")).alias("points", "end")
    )
    node_degrees = endpoints.groupBy("end").agg(
        F.max("points").alias("points"), F.count("*").alias("edges")
    )
    return node_degrees.filter("points = 1 and edges > 1").isEmpty()
