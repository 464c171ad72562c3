"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, least

from trendmill.llm.spread import salted_join
from trendmill.runtime import materialize


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Label each ``node`` of a two-column edge list with its ``component``, the minimum reachable id.

    The minimum id of each component is omitted from the output. The number of iterations grows
    logarithmically with the longest path, and each is materialized to shared storage.
    """
    id_cols = edge_list.columns
    edges = edge_list.select(
        greatest(*id_cols).alias("node"), least(*id_cols).alias("neighbour")
    )
    while True:
        edges = materialize(edges.filter(col("node") != col("neighbour")).distinct())
        symmetric_edges = edges.union(edges.select("neighbour", "node"))
        nodes = _aggregate_neighbours(symmetric_edges)
        if nodes.filter((col("lowest") < col("node")) & (col("degree") > 1)).isEmpty():
            return edges.withColumnRenamed("neighbour", "component")
        edges = _small_star(_large_star(symmetric_edges, nodes))


def _aggregate_neighbours(edges: DataFrame) -> DataFrame:
    min_id = least(F.min("neighbour"), col("node"))
    return materialize(
        edges.groupBy("node").agg(min_id.alias("lowest"), count("*").alias("degree"))
    )


def _large_star(symmetric_edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum id among the node and its neighbours."""
    edges_to_larger = symmetric_edges.filter(col("neighbour") > col("node"))
    joined_df = salted_join(edges_to_larger, nodes, ["node"], left_rows="degree")
    return materialize(
        joined_df.select("neighbour", "lowest").toDF("node", "neighbour")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum id among them."""
    nodes = _aggregate_neighbours(edges)
    joined_df = salted_join(edges, nodes, ["node"], left_rows="degree").select(
        "neighbour", "lowest"
    )
    return joined_df.union(nodes.select("node", "lowest")).toDF("node", "neighbour")
