"""Factors associated with low review ratings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_distinct, avg, col, count, count_if, explode

from starmart.functions.measures import is_low_score, percent, percent_true, ratio
from starmart.functions.nulls import not_null
from starmart.functions.text import has_letter, tokenize_words
from starmart.operators.summaries import grand_total
from starmart.reports.delivery import order_lateness
from starmart.sentiment.scoring import MESSAGE_COLUMN, LexiconScorer


def compute_lateness_vs_rating(
    reviews: DataFrame, dim_order: DataFrame, scorer: LexiconScorer
) -> DataFrame:
    """Compute mean score, low-score rate and negative sentiment rate per lateness bucket.

    Reviews with a null score are excluded.
    """
    review_metrics = (
        scorer.score(reviews.filter(not_null("review_score")))
        .groupBy("order_id")
        .agg(
            count("*").alias("reviews"),
            F.sum("review_score").alias("stars"),
            count_if(is_low_score()).alias("low"),
            count_if(col("sentiment_label") == "Negative").alias("negative"),
        )
    )
    review_count = F.sum("reviews")
    return (
        review_metrics.join(order_lateness(dim_order), "order_id")
        .groupBy("delivery_status")
        .agg(
            review_count.alias("review_count"),
            ratio(F.sum("stars"), review_count).alias("avg_score"),
            percent(F.sum("low"), review_count).alias("pct_low"),
            percent(F.sum("negative"), review_count).alias("pct_negative"),
        )
    )


def sentiment_vs_rating(reviews: DataFrame, scorer: LexiconScorer) -> DataFrame:
    """Aggregate the sentiment of reviews with text by review score to validate the lexicon."""
    label = col("sentiment_label")
    return (
        scorer.score(_filter_scored_reviews_with_text(reviews))
        .groupBy("review_score")
        .agg(
            count("*").alias("review_count"),
            percent_true(col("hit_count") == 0).alias("pct_without_hit"),
            percent_true(label == "Positive").alias("pct_positive"),
            percent_true(label == "Negative").alias("pct_negative"),
            avg("sentiment_score").alias("avg_sentiment"),
        )
    )


def find_complaint_terms(
    reviews: DataFrame, lexicon: DataFrame, min_reviews: int = 10
) -> DataFrame:
    """Compute the low-score rate and lift of words in at least ``min_reviews`` scored reviews.

    Words with a high ``lift`` that are not ``in_lexicon`` are candidates for the lexicon.
    """
    reviews_with_text = _filter_scored_reviews_with_text(reviews)
    baseline_pct_low = grand_total(reviews_with_text, percent_true(is_low_score()))
    pct_low = percent(col("low_count"), col("review_count"))
    return (
        reviews_with_text.withColumn(
            "word", explode(array_distinct(tokenize_words(col(MESSAGE_COLUMN))))
        )
        .groupBy("word")
        .agg(
            count("*").alias("review_count"),
            count_if(is_low_score()).alias("low_count"),
        )
        .filter(col("review_count") >= min_reviews)
        .join(lexicon, "word", "left")
        .select(
            "word",
            "review_count",
            "low_count",
            pct_low.alias("pct_low"),
            ratio(pct_low, baseline_pct_low).alias("lift"),
            col("word_class").isNotNull().alias("in_lexicon"),
        )
    )


def _filter_scored_reviews_with_text(reviews: DataFrame) -> DataFrame:
    return reviews.filter(
        col("review_score").isNotNull() & has_letter(col(MESSAGE_COLUMN))
    )
