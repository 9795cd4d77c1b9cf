"""Sentiment queries over a directory of Parquet input tables."""

from pyspark.sql import DataFrame, SparkSession

from starmart.marketplace import Marketplace


def review_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score and label every review message using the input directory's lexicon."""
    market = Marketplace.from_parquet(spark, data_dir)
    return market.scorer.score(market.reviews).select(
        "review_id", "order_id", "hit_count", "sentiment_label", "sentiment_score"
    )
