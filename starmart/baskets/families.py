"""Product families, defined as connected components of the co-purchase graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, coalesce, col, struct

from starmart.baskets.index import BasketIndex, shared_bulk_mask
from starmart.functions.measures import zero_if_null
from starmart.operators.graph import find_connected_components
from starmart.operators.joins import join_lookup
from starmart.runtime import materialize


def find_product_families(
    basket_index: BasketIndex, min_orders: int = 2, max_inverse_jaccard: int = 20
) -> DataFrame:
    """Return each product with its family id (the family's smallest product id) and family size.

    Two products have an edge if they share at least ``min_orders`` orders and the Jaccard
    similarity of their order sets is at least ``1 / max_inverse_jaccard``.
    """
    shared_count = col("shared")
    edges = (
        basket_index.pairs(min_orders)
        .filter(
            shared_count * max_inverse_jaccard
            >= col("baskets_a") + col("baskets_b") - shared_count
        )
        .select("product_a", "product_b")
    )
    if basket_index.bulk:
        edges = edges.union(
            _build_bulk_edges(basket_index, min_orders, max_inverse_jaccard)
        )
    non_root_members = find_connected_components(edges, "product_a", "product_b").toDF(
        "product_id", "family_id"
    )
    members = basket_index.products.join(non_root_members, "product_id", "left").select(
        "product_id", coalesce("family_id", "product_id").alias("family_id")
    )
    return join_lookup(
        members, non_root_members.groupBy("family_id").count(), "family_id"
    ).select(
        "product_id", "family_id", (zero_if_null("count") + 1).alias("family_size")
    )


def _build_bulk_edges(
    basket_index: BasketIndex, min_orders: int, max_inverse_jaccard: int
) -> DataFrame:
    """Build at most one edge per product, preserving the connectivity from bulk orders alone.

    Each mask is represented by its least frequent product. If two products qualify for an edge
    through their shared bulk orders, so do their representatives, whose similarity is at least as
    high. Masks are therefore connected through their representatives. Any other product joins its
    mask's component if its basket count is low enough for an edge to one of the representatives.
    """
    shared_count = bit_count(shared_bulk_mask())
    max_baskets = shared_count * (max_inverse_jaccard + 1) - col("b.baskets")

    def find_mask_edges(masks: DataFrame) -> DataFrame:
        mask_pairs = basket_index.mask_meetings(masks)
        return mask_pairs.filter(
            (shared_count >= min_orders) & (col("a.baskets") <= max_baskets)
        )

    representative = F.min(struct("baskets", col("product_id").alias("family"))).alias(
        "rarest"
    )
    masks = materialize(
        basket_index.products.groupBy("mask")
        .agg(representative)
        .select("mask", "rarest.*")
    )
    # Each iteration merges every family with a neighbour, at least halving the number left to merge.
    while True:
        cross_family_edges = find_mask_edges(masks).filter(
            col("a.family") != col("b.family")
        )
        merge_edges = cross_family_edges.groupBy("a.family").agg(
            F.min("b.family").alias("other")
        )
        roots = find_connected_components(merge_edges, "family", "other").toDF(
            "family", "root"
        )
        if roots.isEmpty():
            break
        relabelled = join_lookup(masks, roots, "family").withColumn(
            "family", coalesce("root", "family")
        )
        masks = materialize(relabelled.select("mask", "baskets", "family"))

    basket_limits = (
        find_mask_edges(masks)
        .groupBy("a.mask", "a.family")
        .agg(F.max(max_baskets).alias("tolerated"))
    )
    candidates = join_lookup(basket_index.products, basket_limits, "mask", "inner")
    return candidates.filter(col("baskets") <= col("tolerated")).select(
        "product_id", "family"
    )
