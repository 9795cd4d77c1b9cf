"""Connected components of a graph represented as an edge list."""

import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, greatest, least, when

from starmart.operators.joins import join_lookup
from starmart.runtime import materialize, stage
from starmart.sources.files import temporary_folder


def find_connected_components(
    edges: DataFrame, src_col: str, dst_col: str
) -> DataFrame:
    """Return ``(node, root)`` for each non-root node; the root is its component's smallest node.

    Uses the alternating large-star and small-star steps of Kiveris et al., "Connected Components
    in MapReduce and Beyond" (2014). The edge count never grows, and a chain of n nodes converges in
    about log n iterations. Each iteration is staged in the shared folder rather than checkpointed,
    because a checkpoint would inherit a size estimate that multiplies with every self-join.
    """
    directed_edges = edges.filter(col(src_col) != col(dst_col)).select(
        greatest(src_col, dst_col).alias("high"), least(src_col, dst_col).alias("low")
    )
    with temporary_folder(edges.sparkSession, "components") as staging_dir:
        directed_edges = stage(directed_edges, f"{staging_dir}/0")
        for iteration in itertools.count(1):
            directed_edges = stage(
                _small_star(_large_star(directed_edges)), f"{staging_dir}/{iteration}"
            )
            if directed_edges.filter("moved").isEmpty():
                break
        return materialize(directed_edges.select("high", "low").toDF("node", "root"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's low endpoint with that node's smallest neighbour, if it is smaller."""
    min_neighbours = edges.groupBy("high").agg(F.min("low")).toDF("low", "smallest")
    return join_lookup(edges, min_neighbours, "low").select(
        "high",
        coalesce("smallest", "low").alias("low"),
        col("smallest").isNotNull().alias("moved"),
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node and its smaller neighbours to the smallest of those neighbours."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("smallest"))
    needs_reconnect = col("low") != col("smallest")
    return (
        join_lookup(edges, min_neighbours, "high")
        .groupBy(
            when(needs_reconnect, col("low")).otherwise(col("high")).alias("high"),
            col("smallest").alias("low"),
        )
        .agg(bool_or(col("moved") | needs_reconnect).alias("moved"))
    )
