"""Connected components using alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of
iterations grows with the logarithm of the component size rather than with its diameter, and the edge count
never increases. Edges of high-degree nodes, such as the root of a giant component, are salted across tasks.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelmill.operators.skew import HotKeys
from funnelmill.workspace import materialize


def find_component_roots(
    links_df: DataFrame, src_col: str, dst_col: str, max_group_rows: int | None = None
) -> DataFrame:
    """Return each linked non-root ``node`` with its ``root``, the smallest node in its connected component."""
    edges_df = links_df.select(
        F.greatest(src_col, dst_col).alias("node"),
        F.least(src_col, dst_col).alias("root"),
    )
    edges_df = materialize(edges_df.filter("node != root").distinct(), "edges")
    while not _is_star_forest(edges_df):
        hot_keys = HotKeys.of(edges_df, [["root"], ["node"]], max_group_rows)
        edges_df = materialize(
            _small_star(_large_star(edges_df, hot_keys), hot_keys), "edges"
        )
    return edges_df


def _min_neighbours(edges_df: DataFrame) -> DataFrame:
    return edges_df.groupBy("node").agg(F.min("root").alias("smallest"))


def _large_star(edges_df: DataFrame, hot_keys: HotKeys) -> DataFrame:
    """Replace the smaller endpoint of each edge with that endpoint's minimum neighbour, if it has a smaller one."""
    min_neighbours_df = _min_neighbours(edges_df).withColumnRenamed("node", "root")
    joined_df = hot_keys.look_up(edges_df, min_neighbours_df, ["root"])
    return joined_df.select("node", F.coalesce("smallest", "root").alias("root"))


def _small_star(edges_df: DataFrame, hot_keys: HotKeys) -> DataFrame:
    """Connect each node and all of its smaller neighbours to its minimum neighbour."""
    joined_df = hot_keys.look_up(edges_df, _min_neighbours(edges_df), ["node"])
    node = F.when(F.col("root") == F.col("smallest"), F.col("node")).otherwise(
        F.col("root")
    )
    return joined_df.select(
        node.alias("node"), F.col("smallest").alias("root")
    ).distinct()


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every node that points to a smaller node has degree 1."""
    endpoints_df = edges_df.select(
        F.posexplode(F.array("root", "node")).alias("points", "end")
    )
    degrees_df = endpoints_df.groupBy("end").agg(
        F.max("points").alias("points"), F.count("*").alias("edges")
    )
    return degrees_df.filter("points = 1 AND edges > 1").isEmpty()
