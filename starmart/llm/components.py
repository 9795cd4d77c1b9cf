"""Group verified near-duplicate pairs into connected components."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce

from starmart.operators.joins import join_lookup


def find_local_roots(num_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the smallest node index in each node's connected component, within a single task.

    Emitting only these roots preserves connectivity with one edge per node.
    """
    roots = np.arange(num_nodes)
    while (is_unmerged := roots[src] != roots[dst]).any():
        src = roots[src[is_unmerged]]
        dst = roots[dst[is_unmerged]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots != (ancestors := roots[roots])).any():
            roots = ancestors
    return roots


def merge_components(df: DataFrame, roots: DataFrame) -> DataFrame:
    """Replace each row's ``component`` with its root from the ``(node, root)`` mapping, if any."""
    joined = join_lookup(df, roots.withColumnRenamed("node", "component"), "component")
    return joined.withColumn("component", coalesce("root", "component")).drop("root")


def with_component_id(nodes: DataFrame) -> DataFrame:
    """Add ``component_id``, the smallest ``first_id`` among the rows of each ``component``."""
    component_ids = nodes.groupBy("component").agg(
        F.min("first_id").alias("component_id")
    )
    return join_lookup(nodes, component_ids, "component", "inner")
