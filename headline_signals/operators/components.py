"""Connected components by alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). The edge count never
increases, and a chain of n nodes converges in O(log n) iterations.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, greatest, least, posexplode, when

from headline_signals.operators.large_groups import with_group_aggregate
from headline_signals.sources.scratch import IterationMaterializer


def _select_edges(df: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    return df.select(col(src_col).alias("node"), col(dst_col).alias("other"))


def _with_min_neighbour(edges: DataFrame) -> DataFrame:
    return with_group_aggregate(
        edges, "lowest", F.min, least("node", "other"), ["node"], spread="other"
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    neighbours = _with_min_neighbour(
        edges.unionByName(_select_edges(edges, "other", "node"))
    )
    return _select_edges(
        neighbours.filter(col("other") > col("node")), "other", "lowest"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    neighbours = _with_min_neighbour(edges)
    relinked_node = when(col("other") == col("lowest"), col("node")).otherwise(
        col("other")
    )
    return _select_edges(
        neighbours.withColumn("moved", relinked_node), "moved", "lowest"
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.select(posexplode(array("node", "other")).alias("side", "end"))
    degrees = endpoints.groupBy("end").agg(
        count("*").alias("degree"), F.min("side").alias("side")
    )
    return degrees.filter((col("side") == 0) & (col("degree") > 1)).isEmpty()


def find_connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column undirected edge list to the ``root`` of its component.

    The root is the component's minimum node and has no row of its own. Each iteration is materialized to shared
    storage to truncate the lineage, so losing an executor recomputes at most part of one iteration.
    """
    oriented_edges = edge_list.select(
        greatest(*edge_list.columns).alias("node"),
        least(*edge_list.columns).alias("other"),
    )
    materializer = IterationMaterializer()
    edges = materializer.store(oriented_edges.filter(col("node") != col("other")))
    while not _is_star_forest(edges):
        edges = materializer.store(
            _small_star(_large_star(edges).distinct()).distinct()
        )
    return edges.withColumnRenamed("other", "root")
