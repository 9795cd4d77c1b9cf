"""Recommend products to past buyers using association rules, with best sellers as a fallback."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bool_or,
    col,
    count,
    desc,
    explode,
    inline,
    lit,
    row_number,
    sequence,
    struct,
)

from starmart.baskets.index import BasketIndex, shared_bulk_mask
from starmart.functions.delivery import PURCHASE_COL
from starmart.operators.joins import join_lookup
from starmart.operators.ordered import with_running_values
from starmart.operators.summaries import grand_total

# Pseudocount added to the antecedent's buyer count, to reduce rule confidence for rare products.
PRIOR_BUYERS = 5


def recommend_products(
    purchases: DataFrame,
    lines: DataFrame,
    cutoff: date,
    k: int = 5,
    min_buyers: int = 2,
    min_confidence: float = 0.02,
) -> DataFrame:
    """Return the top ``k`` products that each customer had not purchased before ``cutoff``.

    The model is a set of association rules A -> B that meet minimum support and confidence. Every
    customer who bought both products counts towards support, regardless of history size. A
    product's ``score`` is the confidence of the customer's best rule for it or its share of all
    buyers, whichever is higher. Ties are broken by ascending product id.
    """
    train_purchases = purchases.filter(col(PURCHASE_COL).cast("date") < cutoff)
    index = BasketIndex(
        join_lookup(lines, train_purchases, "order_id", "inner"), "customer_unique_id"
    )
    history = index.items.select(col("basket").alias("person"), "product_id", "size")

    rules = _build_association_rules(index, min_buyers).filter(
        col("score") >= min_confidence
    )
    rule_candidates = history.join(rules, "product_id").select(
        "person", col("suggested").alias("product_id"), "score"
    )
    if index.bulk:
        rule_candidates = rule_candidates.unionByName(
            _get_bulk_rule_candidates(index, history, k, min_buyers, min_confidence)
        )
    # Union in purchased products with a null score so the same aggregation can exclude them.
    candidates = (
        rule_candidates.unionByName(
            _get_best_seller_candidates(history, index.products, k)
        )
        .unionByName(history.select("person", "product_id"), allowMissingColumns=True)
        .groupBy("person", "product_id")
        .agg(
            F.max("score").alias("score"), bool_or(col("score").isNull()).alias("owned")
        )
        .filter(~col("owned"))
    )
    rank_window = Window.partitionBy("person").orderBy(desc("score"), "product_id")
    return (
        candidates.withColumn("position", row_number().over(rank_window))
        .filter(col("position") <= k)
        .select(
            col("person").alias("customer_unique_id"), "position", "product_id", "score"
        )
    )


def _smoothed_confidence(support_col: str, buyers_col: str) -> Column:
    return col(support_col) / (col(buyers_col) + PRIOR_BUYERS)


def _build_association_rules(index: BasketIndex, min_buyers: int) -> DataFrame:
    """Return ``(product_id, suggested, score)`` rules for pairs that share a non-bulk buyer."""
    directed_rules = [
        struct(
            col(f"product_{antecedent}").alias("product_id"),
            col(f"product_{consequent}").alias("suggested"),
            _smoothed_confidence("shared", f"baskets_{antecedent}").alias("score"),
        )
        for antecedent, consequent in ("ab", "ba")
    ]
    return index.pairs(min_buyers).select(inline(array(*directed_rules)))


def _get_bulk_rule_candidates(
    index: BasketIndex,
    history: DataFrame,
    k: int,
    min_buyers: int,
    min_confidence: float,
) -> DataFrame:
    """Return a superset of each customer's top ``k`` from rules supported only by bulk buyers.

    These rules give the same score to all products with the same bitmask, so they are computed
    between masks, and only a mask's first ``k`` unpurchased products can qualify. A pair that also
    shares a non-bulk buyer is underestimated here and gets its full score from
    :func:`_build_association_rules`.
    """
    bulk_products = index.products.filter(bit_count("mask") >= min_buyers)
    ranked_products = with_running_values(
        bulk_products, ["mask"], ["product_id"]
    ).select("product_id", "baskets", "mask", col("position").alias("rank"))
    masks = bulk_products.groupBy("mask").agg(F.min("baskets").alias("baskets"))
    rules = (
        index.mask_meetings(masks)
        .withColumn("shared", bit_count(shared_bulk_mask()))
        .filter(col("shared") >= min_buyers)
        .filter(_smoothed_confidence("shared", "a.baskets") >= min_confidence)
        .select(col("a.mask").alias("given"), "b.mask", "shared")
    )
    purchased = join_lookup(history, ranked_products, "product_id", "inner")
    scores = (
        purchased.groupBy("person", col("mask").alias("given"))
        .agg(F.min("baskets").alias("baskets"))
        .join(rules, "given")
        .groupBy("person", "mask")
        .agg(F.max(_smoothed_confidence("shared", "baskets")).alias("score"))
        .filter(col("score") >= min_confidence)
    )
    purchased_ranks = purchased.select("person", "mask", "rank").join(
        scores, ["person", "mask"]
    )
    candidate_ranks = _explode_next_ranks(
        purchased_ranks.unionByName(scores.withColumn("rank", lit(0))), k
    )
    join_key = struct("mask", "rank").alias("place")
    candidates = candidate_ranks.select("person", "score", join_key)
    return join_lookup(
        candidates, ranked_products.select("product_id", join_key), "place", "inner"
    ).drop("place")


def _get_best_seller_candidates(
    history: DataFrame, products: DataFrame, k: int
) -> DataFrame:
    """Return a superset of each customer's ``k`` most popular unpurchased products.

    Each such product is in the overall top ``k`` or within ``k`` ranks after a purchased product,
    and its rank is at most ``k`` plus the number purchased. This also covers customers who have
    bought nearly every product.
    """
    customers = history.select("person").distinct()
    ranked_products = with_running_values(
        products, [], [-col("baskets"), "product_id"]
    ).select(
        "product_id",
        col("position").alias("rank"),
        (col("baskets") / grand_total(customers, count("*"))).alias("score"),
    )
    rank = col("rank")
    purchased = join_lookup(history, ranked_products, "product_id", "inner").filter(
        rank < col("size") + k
    )
    start_ranks = purchased.select("person", rank).unionByName(
        customers.withColumn("rank", lit(0))
    )
    return join_lookup(
        _explode_next_ranks(start_ranks, k), ranked_products, "rank", "inner"
    ).drop("rank")


def _explode_next_ranks(start_ranks: DataFrame, k: int) -> DataFrame:
    """Explode each row into ``k`` rows with ranks ``rank + 1`` through ``rank + k``."""
    rank = col("rank")
    return start_ranks.withColumn("rank", explode(sequence(rank + 1, rank + k)))
