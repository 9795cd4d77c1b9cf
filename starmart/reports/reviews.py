"""Review rating and sentiment reports.

Counts are at the grain of the review dimension, so a review counts once per product in its order.
For pre-aggregated input, ``weight`` is the number of dimension rows each input row represents.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from starmart.functions.measures import count_where, is_low_score, percent
from starmart.operators.summaries import count_labels, top_k, count_values
from starmart.sentiment.scoring import SENTIMENT_LABELS
from starmart.star.views import filter_categorised


def review_scores(dim_review: DataFrame, weight: Column | int = 1) -> DataFrame:
    """Count reviews per score, sorted by score."""
    return count_values(dim_review, "review_score", "review_count", weight).orderBy(
        "review_score"
    )


def low_rating_share(dim_review: DataFrame, weight: Column | int = 1) -> DataFrame:
    """Return the percentage of scored reviews with one or two stars."""
    score = col("review_score")
    n_low = count_where(score.isin(1, 2), weight)
    n_scored = count_where(score.isNotNull(), weight)
    return dim_review.agg(percent(n_low, n_scored).alias("pct_low"))


def sentiment_breakdown(dim_review: DataFrame, weight: Column | int = 1) -> DataFrame:
    """Return the review count and share for each observed sentiment label, most frequent first."""
    return (
        count_labels(
            dim_review, "sentiment_label", SENTIMENT_LABELS, "review_count", weight
        )
        .filter(col("review_count") > 0)
        .orderBy(desc("review_count"), "sentiment_label")
    )


def low_rated_categories(
    dim_review: DataFrame,
    dim_product: DataFrame,
    weight: Column | int = 1,
    min_reviews: int = 100,
    k: int = 10,
) -> DataFrame:
    """Return the top ``k`` categories by share of low scores.

    Categories with fewer than ``min_reviews`` scored reviews are excluded.
    """
    product_counts = dim_review.groupBy("product_id").agg(
        count_where(col("review_score").isNotNull(), weight).alias("scored"),
        count_where(is_low_score(), weight).alias("low"),
    )
    category_stats = (
        filter_categorised(product_counts, dim_product)
        .groupBy("category")
        .agg(F.sum("scored").alias("total_reviews"), F.sum("low").alias("low_reviews"))
        .filter(col("total_reviews") >= min_reviews)
        .withColumn("pct_low", percent(col("low_reviews"), col("total_reviews")))
    )
    return top_k(category_stats, "pct_low", "category", k)
