"""Append-only streaming jobs."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    floor,
    lit,
    make_dt_interval,
    pmod,
    sequence,
    unix_date,
)
from pyspark.sql.streaming import StreamingQuery

from starmart.functions.calendar import elapsed_seconds
from starmart.functions.delivery import DELIVERED_STATUS
from starmart.functions.nulls import not_null
from starmart.sources.schemas import to_ddl
from starmart.star.facts import fact_payment
from starmart.star.schemas import STAR_TABLES
from starmart.streaming.runner import read_appended_table, start_append_stream

REVIEW_WINDOW_DAYS = 7
# Salts are part of the checkpointed state, so changing this requires a new checkpoint.
REVIEW_SALTS = 8


class PaymentFact:
    """Appends each incoming payment to the payment fact table exactly once."""

    def __init__(self, spark: SparkSession, root: str):
        self._spark = spark
        self._root = root

    def start(self, payments: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start or resume the query on a stream of payments."""
        return start_append_stream(fact_payment(payments), self._root, every)

    def read(self) -> DataFrame:
        """Read the stored payment fact table."""
        return read_appended_table(
            self._spark, self._root, to_ddl(STAR_TABLES["fact_payment"])
        )


class ReviewsAfterDelivery:
    """Joins each delivery event to the order's reviews submitted within the next seven days.

    Either side may arrive arbitrarily late, so both are retained in the join state indefinitely.
    ``state_partitions`` defaults to the session's shuffle partitions and is fixed on the first run.
    """

    def __init__(
        self, spark: SparkSession, root: str, state_partitions: int | None = None
    ):
        self._spark = spark
        self._root = root
        self._state_partitions = state_partitions

    def start(
        self, updates: DataFrame, reviews: DataFrame, every: str | None = None
    ) -> StreamingQuery:
        """Start or resume the query on the order update and review streams."""
        joined = reviews_after_delivery(updates, reviews)
        return start_append_stream(joined, self._root, every, self._state_partitions)

    def read(self) -> DataFrame:
        """Read the stored delivery-review pairs."""
        return read_appended_table(
            self._spark,
            self._root,
            "order_id string, update_id bigint, review_id string, review_score bigint, "
            "seconds_to_review bigint",
        )


def reviews_after_delivery(updates: DataFrame, reviews: DataFrame) -> DataFrame:
    """Join deduplicated delivery events to reviews. Supports batch and streaming inputs.

    The join key includes a week bucket to reduce skew from hot orders. Each delivery is exploded
    to its own week and the next, the only two in which its reviews can fall. Within a week,
    reviews are salted and each delivery is replicated across all salt values.
    """
    delivered_at = col("updated_at")
    answered_at = col("review_answer_timestamp")
    deliveries = (
        updates.filter(
            (col("order_status") == DELIVERED_STATUS) & col("order_id").isNotNull()
        )
        .select("order_id", "update_id", delivered_at)
        .distinct()
        .withColumn(
            "week",
            explode(array(_week_bucket(delivered_at), _week_bucket(delivered_at) + 1)),
        )
        .withColumn("salt", explode(sequence(lit(0), lit(REVIEW_SALTS - 1))))
    )
    salted_reviews = reviews.filter(
        not_null("order_id", "review_answer_timestamp")
    ).select(
        "order_id",
        "review_id",
        "review_score",
        answered_at,
        _week_bucket(answered_at).alias("week"),
        pmod(F.hash("review_id", answered_at), lit(REVIEW_SALTS)).alias("salt"),
    )
    window_end = delivered_at + make_dt_interval(days=lit(REVIEW_WINDOW_DAYS))
    return (
        deliveries.join(salted_reviews, ["order_id", "week", "salt"])
        .filter(answered_at.between(delivered_at, window_end))
        .select(
            "order_id",
            "update_id",
            "review_id",
            "review_score",
            elapsed_seconds(delivered_at, answered_at).alias("seconds_to_review"),
        )
    )


def _week_bucket(timestamp: Column) -> Column:
    return floor(unix_date(timestamp.cast("date")) / REVIEW_WINDOW_DAYS)
