"""Streaming jobs that incrementally maintain small aggregate tables.

Each micro-batch is aggregated as a batch query, with adaptive skew handling, and merged into the
stored totals. Late rows are added to the total for their event-time month, day or hour.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit
from pyspark.sql.streaming import StreamingQuery

from starmart.functions.calendar import hour_start
from starmart.functions.delivery import LATENESS_LABELS, days_late, lateness_label
from starmart.functions.measures import is_low_score, zero_if_null, ratio
from starmart.functions.nulls import not_null
from starmart.incremental.orders import UPDATE_ORDER, UPDATE_SCHEMA, winning_updates
from starmart.incremental.store import TableSpec, TableStore
from starmart.operators.summaries import count_labels
from starmart.runtime import materialize, new_scratch_path
from starmart.sentiment.scoring import LexiconScorer
from starmart.star.condensed import get_order_months
from starmart.streaming.runner import start_merge_stream


class MonthlyRevenue:
    """Maintains line count and revenue per purchase month, including the first and last months."""

    def __init__(self, spark: SparkSession, root: str):
        schema = "month date, line_count bigint, revenue decimal(28,2)"
        self._store = TableStore(
            spark, root, {"totals": TableSpec(schema, snapshot=True)}
        )

    def start(
        self, lines: DataFrame, orders: DataFrame, every: str | None = None
    ) -> StreamingQuery:
        """Start or resume the query on a stream of order lines, using a snapshot of ``orders``.

        As in ``fact_order_item``, a line counts once per matching source order row. The snapshot
        is bucketed by order id, so each micro-batch reads only the buckets its lines need.
        """
        spark = orders.sparkSession
        lookup_spec = TableSpec(
            "order_id string, month date, copies bigint", found_by="order_id"
        )
        lookup_store = TableStore(
            spark, new_scratch_path(spark, "order-months"), {"orders": lookup_spec}
        )
        lookup_store.apply(
            "all",
            lambda: {"orders": get_order_months(orders).filter(not_null("month"))},
        )

        def compute_changes(batch: DataFrame) -> dict[str, DataFrame]:
            order_months = lookup_store.read_buckets("orders", batch.select("order_id"))
            increments = (
                batch.groupBy("order_id")
                .agg(count("*").alias("lines"), F.sum("price").alias("value"))
                .join(order_months, "order_id")
                .withColumn("line_count", col("lines") * col("copies"))
                .withColumn("revenue", col("value") * col("copies"))
            )
            return {"totals": _added(self._store, increments, ["month"])}

        return start_merge_stream(
            lines.select("order_id", "price"), self._store, compute_changes, every
        )

    def read(self) -> DataFrame:
        """Return the current monthly totals."""
        return self._store.read("totals")


class DailyReviewSentiment:
    """Maintains review count, low-score count and mean score per answer date and sentiment."""

    def __init__(self, spark: SparkSession, root: str):
        schema = (
            "answer_date date, sentiment_label string, "
            "review_count bigint, low_count bigint, stars bigint, ratings bigint"
        )
        self._store = TableStore(
            spark, root, {"totals": TableSpec(schema, snapshot=True)}
        )

    def start(
        self, reviews: DataFrame, scorer: LexiconScorer, every: str | None = None
    ) -> StreamingQuery:
        """Start or resume the query on a stream of reviews, scoring each as it arrives."""

        def compute_changes(batch: DataFrame) -> dict[str, DataFrame]:
            increments = scorer.score(batch).withColumns(
                {
                    "answer_date": col("review_answer_timestamp").cast("date"),
                    "review_count": lit(1),
                    "low_count": is_low_score().cast("int"),
                    "stars": col("review_score"),
                    "ratings": col("review_score").isNotNull().cast("int"),
                }
            )
            return {
                "totals": _added(
                    self._store, increments, ["answer_date", "sentiment_label"]
                )
            }

        answered_reviews = reviews.filter(not_null("review_answer_timestamp")).select(
            "review_answer_timestamp", "review_score", "review_comment_message"
        )
        return start_merge_stream(answered_reviews, self._store, compute_changes, every)

    def read(self) -> DataFrame:
        """Return the current daily review metrics."""
        return (
            self._store.read("totals")
            .withColumn("avg_score", ratio(col("stars"), col("ratings")))
            .drop("stars", "ratings")
        )


class HourlyStatusCounts:
    """Counts order updates per hour and status. The deduplication state retains every update id.

    ``state_partitions`` defaults to the session's shuffle partitions and is fixed on the first run.
    """

    def __init__(
        self, spark: SparkSession, root: str, state_partitions: int | None = None
    ):
        self._state_partitions = state_partitions
        schema = "hour_start timestamp_ntz, order_status string, update_count bigint"
        self._store = TableStore(
            spark, root, {"totals": TableSpec(schema, snapshot=True)}
        )

    def start(self, updates: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start or resume the query on a stream of order updates, deduplicated by ``update_id``."""
        deduplicated = updates.select(
            "update_id",
            hour_start(col("updated_at")).alias("hour_start"),
            "order_status",
        ).dropDuplicates(["update_id"])

        def compute_changes(batch: DataFrame) -> dict[str, DataFrame]:
            increments = batch.withColumn("update_count", lit(1))
            return {
                "totals": _added(
                    self._store, increments, ["hour_start", "order_status"]
                )
            }

        return start_merge_stream(
            deduplicated, self._store, compute_changes, every, self._state_partitions
        )

    def read(self) -> DataFrame:
        """Return the current hourly counts."""
        return self._store.read("totals")


class DeliveryPerformance:
    """Counts orders per lateness bucket, based on each order's latest update.

    Each order's current bucket is stored. When an update changes it, the old bucket's count is
    decremented and the new one's incremented, in the same commit that upserts the order.
    """

    def __init__(self, spark: SparkSession, root: str):
        tables = {
            "orders": TableSpec(
                f"order_id string, {UPDATE_SCHEMA}, bucket string", key="order_id"
            ),
            "totals": TableSpec(
                "delivery_status string, order_count bigint", snapshot=True
            ),
        }
        self._store = TableStore(spark, root, tables)

    def start(self, updates: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start or resume the query on a stream of order updates."""
        bucket = lateness_label(days_late()).alias("bucket")
        classified_updates = updates.select("order_id", *UPDATE_ORDER, bucket)
        return start_merge_stream(classified_updates, self._store, self._changes, every)

    def read(self) -> DataFrame:
        """Return the current order count and share per lateness bucket (always three rows)."""
        totals = self._store.read("totals")
        return count_labels(
            totals,
            "delivery_status",
            LATENESS_LABELS,
            "order_count",
            weight=col("order_count"),
        )

    def _changes(self, batch: DataFrame) -> dict[str, DataFrame]:
        upserts = materialize(winning_updates(batch, self._store, "orders"))
        additions = upserts.select("bucket", lit(1)).toDF(
            "delivery_status", "order_count"
        )
        retractions = upserts.select("stored.bucket", lit(-1))
        increments = additions.union(retractions).filter(not_null("delivery_status"))
        return {
            "orders": upserts,
            "totals": _added(self._store, increments, ["delivery_status"]),
        }


def _added(store: TableStore, increments: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the stored ``totals`` merged with ``increments``, summing every non-key column."""
    totals = store.read("totals")
    sums = [
        zero_if_null(F.sum(name)).alias(name)
        for name in totals.columns
        if name not in keys
    ]
    return (
        totals.unionByName(increments.select(totals.columns)).groupBy(*keys).agg(*sums)
    )
