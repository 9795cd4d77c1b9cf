"""PageRank on the product co-purchase graph, with edges weighted by shared order count."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    lit,
)

from starmart.baskets.index import BasketIndex
from starmart.functions.measures import zero_if_null
from starmart.operators.joins import join_lookup
from starmart.runtime import materialize

_CHECKPOINT_INTERVAL = 2


def compute_product_centrality(
    basket_index: BasketIndex, steps: int = 10, damping: float = 0.85
) -> DataFrame:
    """Return each product's neighbour count and PageRank score after ``steps`` iterations.

    Scores start out uniform and propagate through orders rather than product pairs, so each
    iteration is linear in order size. Isolated products (dangling nodes) distribute their score
    over all products. They all have the same score, which is tracked as a single scalar.
    """
    products = materialize(
        basket_index.items.groupBy("product_id").agg(
            F.sum(col("size") - 1).alias("weight"),
            count_if(col("size") > 1).alias("shared_orders"),
        )
    )
    product_count, isolated_count = products.agg(
        count("*"), count_if(col("weight") == 0)
    ).first()
    connected_products = products.filter(col("weight") > 0)
    channel_weights = materialize(
        _build_channel_weights(basket_index.items, connected_products)
    )

    uniform_score = 1 / max(product_count, 1)
    base_score = uniform_score
    scores = connected_products.select("product_id", lit(uniform_score).alias("score"))
    for iteration in range(1, steps + 1):
        base_score = (
            1 - damping + damping * isolated_count * base_score
        ) * uniform_score
        scores = _propagate_scores(channel_weights, scores).select(
            "product_id", (base_score + damping * col("received")).alias("score")
        )
        if iteration % _CHECKPOINT_INTERVAL == 0:
            scores = materialize(scores)

    return (
        products.join(scores, "product_id", "left")
        .join(_count_neighbours(basket_index), "product_id", "left")
        .select(
            "product_id",
            zero_if_null("neighbours").alias("neighbour_count"),
            coalesce("score", lit(base_score)).alias("score"),
        )
    )


def _build_channel_weights(
    items: DataFrame, connected_products: DataFrame
) -> DataFrame:
    """Build the weighted edges of the bipartite graph between products and channels.

    ``gives`` is the product-to-channel weight and ``takes`` is the channel-to-product weight. Each
    order is a channel whose products all receive the sum of its contributions. That sum includes
    the product's own contribution, which a per-product channel cancels with a negative weight.
    """
    outgoing_weight = (1 / col("weight")).alias("gives")
    order_edges = join_lookup(
        items.filter(col("size") > 1), connected_products, "product_id", "inner"
    ).select(
        "product_id",
        concat(lit("o"), "basket").alias("channel"),
        outgoing_weight,
        lit(1).alias("takes"),
    )
    self_loop_corrections = connected_products.select(
        "product_id",
        concat(lit("p"), "product_id").alias("channel"),
        outgoing_weight,
        (-col("shared_orders")).alias("takes"),
    )
    return order_edges.unionByName(self_loop_corrections)


def _propagate_scores(channel_weights: DataFrame, scores: DataFrame) -> DataFrame:
    channel_totals = (
        join_lookup(channel_weights, scores, "product_id", "inner")
        .groupBy("channel")
        .agg(F.sum(col("score") * col("gives")).alias("content"))
    )
    return (
        join_lookup(channel_weights, channel_totals, "channel", "inner")
        .groupBy("product_id")
        .agg(F.sum(col("content") * col("takes")).alias("received"))
    )


def _count_neighbours(basket_index: BasketIndex) -> DataFrame:
    """Count each product's neighbours, by bitmask for bulk orders and pairwise for the rest."""
    counts = (
        basket_index.pairs(min_shared=1)
        .filter(col("mask_a").bitwiseAND(col("mask_b")) == 0)
        .select(explode(array("product_a", "product_b")).alias("product_id"))
        .withColumn("neighbours", lit(1))
    )
    if basket_index.bulk:
        counts_by_mask = (
            basket_index.mask_meetings(basket_index.products.groupBy("mask").count())
            .groupBy("a.mask")
            .agg((F.sum("b.count") - 1).alias("neighbours"))
        )
        bulk_counts = join_lookup(
            basket_index.products, counts_by_mask, "mask", "inner"
        )
        counts = counts.unionByName(bulk_counts.select(counts.columns))
    return counts.groupBy("product_id").agg(F.sum("neighbours").alias("neighbours"))
