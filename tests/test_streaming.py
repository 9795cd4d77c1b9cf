"""Tests that streaming jobs match batch results across restarts and micro-batch replays."""

from collections import Counter
from datetime import datetime, timedelta

import pytest

from starmart import Marketplace
from starmart.sources.parquet import read_table
from starmart.streaming.appends import PaymentFact, ReviewsAfterDelivery
from starmart.streaming.runner import read_input_stream
from starmart.streaming.totals import (
    DailyReviewSentiment,
    DeliveryPerformance,
    HourlyStatusCounts,
    MonthlyRevenue,
)
from tests.support import (
    assert_rows_equal,
    run_sql_definition,
    split_into_random_batches,
    stored,
)

NOON = datetime(2024, 1, 10, 12)


class StreamingJobHarness:
    """Test harness that writes input files and runs a streaming job until it terminates."""

    def __init__(self, spark, folder):
        self.spark = spark
        self.folder = folder
        self.root = str(folder / "job")

    def run(self, start, **batches) -> None:
        for table, df in batches.items():
            df.coalesce(1).write.parquet(str(self.folder / table), mode="append")
        streams = [
            read_input_stream(self.spark, str(self.folder / name), name, 1)
            for name in batches
        ]
        start(*streams).awaitTermination()

    def run_in_waves(self, start, data_dir: str, *tables: str) -> None:
        """Run three batches, deleting the second's commit to simulate a crash after its write."""
        splits = [
            split_into_random_batches(read_table(self.spark, data_dir, name), 3)
            for name in tables
        ]
        for batch_id, batch_dfs in enumerate(zip(*splits, strict=True)):
            self.run(start, **dict(zip(tables, batch_dfs, strict=True)))
            if batch_id == 1:
                commits_dir = self.folder / "job" / "progress" / "commits"
                (commits_dir / "1").unlink()
                (commits_dir / ".1.crc").unlink(missing_ok=True)


@pytest.fixture
def feed(spark, tmp_path):
    return StreamingJobHarness(spark, tmp_path)


def update(update_id: int, hours: float, **overrides) -> dict:
    record = {"update_id": update_id, "updated_at": NOON + timedelta(hours=hours)}
    return record | {"order_id": "o", "order_status": "delivered"} | overrides


def test_payments_are_appended_exactly_once(spark, feed, odd_dir):
    job = PaymentFact(spark, feed.root)
    feed.run_in_waves(job.start, odd_dir, "raw_order_payments")
    assert_rows_equal(job.read(), run_sql_definition("fact_payment", odd_dir))


def test_monthly_revenue_matches_batch_report_excluding_boundary_months(
    spark, feed, odd_dir
):
    job = MonthlyRevenue(spark, feed.root)
    market = Marketplace.from_parquet(spark, odd_dir)
    feed.run_in_waves(
        lambda df: job.start(df, market.order_rows), odd_dir, "raw_order_items"
    )
    monthly_totals = sorted((row.month, row.revenue) for row in job.read().collect())
    assert monthly_totals[1:-1] == sorted(
        run_sql_definition("monthly_revenue", odd_dir)
    )


def test_daily_sentiment_counts_every_review(spark, feed, odd_dir):
    job = DailyReviewSentiment(spark, feed.root)
    market = Marketplace.from_parquet(spark, odd_dir)
    feed.run_in_waves(
        lambda df: job.start(df, market.scorer), odd_dir, "raw_order_reviews"
    )
    expected_df = spark.sql(
        """
        SELECT date(review_answer_timestamp), sentiment_label,
               count(*), count_if(review_score <= 2), avg(review_score)
        FROM {scored} WHERE review_answer_timestamp IS NOT NULL GROUP BY ALL
        """,
        scored=market.scorer.score(market.reviews),
    )
    assert_rows_equal(job.read(), expected_df.collect())


def test_hourly_status_counts_deduplicate_updates(spark, configure, feed, odd_dir):
    configure({"spark.sql.session.timeZone": "Asia/Kathmandu"})
    job = HourlyStatusCounts(spark, feed.root)
    feed.run_in_waves(job.start, odd_dir, "order_updates")
    unique_updates = set(read_table(spark, odd_dir, "order_updates").collect())
    counts = Counter(
        (row.updated_at.replace(minute=0), row.order_status) for row in unique_updates
    )
    assert_rows_equal(job.read(), [(*key, count) for key, count in counts.items()])
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_delivery_counts_retract_superseded_updates(spark, feed):
    job = DeliveryPerformance(spark, feed.root)

    def apply_and_count(*updates: dict) -> list[int]:
        feed.run(job.start, order_updates=stored(spark, "order_updates", *updates))
        return [row.order_count for row in job.read().collect()]

    def make_dates(due_date: str) -> dict:
        return {
            "order_delivered_customer_date": "2024-01-20",
            "order_estimated_delivery_date": due_date,
        }

    very_late = update(1, 0, **make_dates("2024-01-12"))
    assert apply_and_count(
        very_late, update(2, 0, order_id=None, **make_dates("2024-01-20"))
    ) == [0, 0, 1]
    assert apply_and_count(update(3, 0, **make_dates("2024-01-13")), very_late) == [
        0,
        1,
        0,
    ]
    assert apply_and_count(update(9, -5, **make_dates("2024-01-20"))) == [0, 1, 0]
    assert apply_and_count(
        update(4, 1, order_status="canceled", **make_dates("2024-01-13"))
    ) == [0, 0, 0]
    assert [row.pct for row in job.read().collect()] == [None] * 3


def test_review_window_bounds_are_inclusive(spark, feed):
    def make_review(seconds: int) -> dict:
        return {
            "order_id": "o",
            "review_answer_timestamp": str(NOON + timedelta(seconds=seconds)),
        }

    window_seconds = 168 * 3600
    reviews = map(make_review, [-1, 0, window_seconds, window_seconds + 1])
    job = ReviewsAfterDelivery(spark, feed.root)
    feed.run(
        job.start,
        order_updates=stored(spark, "order_updates", update(1, 0), update(1, 0)),
        raw_order_reviews=stored(spark, "raw_order_reviews", *reviews),
    )
    assert sorted(row.seconds_to_review for row in job.read().collect()) == [
        0,
        window_seconds,
    ]


def test_deliveries_and_reviews_join_across_batches(spark, feed, odd_dir):
    job = ReviewsAfterDelivery(spark, feed.root)
    feed.run_in_waves(job.start, odd_dir, "order_updates", "raw_order_reviews")
    market = Marketplace.from_parquet(spark, odd_dir)
    reviews = market.reviews.dropna(
        subset=["order_id", "review_answer_timestamp"]
    ).collect()
    expected = [
        (
            event.order_id,
            event.update_id,
            review.review_id,
            review.review_score,
            int(delay),
        )
        for event in set(market.typed("order_updates").collect())
        for review in reviews
        if event.order_status == "delivered" and event.order_id == review.order_id
        if 0
        <= (
            delay := (review.review_answer_timestamp - event.updated_at).total_seconds()
        )
        if delay <= 168 * 3600
    ]
    assert expected
    assert_rows_equal(job.read(), expected)


def test_processing_time_trigger_ingests_new_files_without_restart(spark, tmp_path):
    job = HourlyStatusCounts(spark, str(tmp_path / "job"), 2)
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    query = job.start(
        read_input_stream(spark, str(input_dir), "order_updates"),
        every="100 milliseconds",
    )
    try:
        for update_id in (1, 2):
            updates_df = stored(
                spark, "order_updates", update(1, 0), update(update_id, 0)
            )
            updates_df.write.parquet(str(input_dir), mode="append")
            # Call twice: the first call may rely on a file listing that started before the write.
            query.processAllAvailable()
            query.processAllAvailable()
            assert_rows_equal(job.read(), [(NOON, "delivered", update_id)])
        assert query.lastProgress.stateOperators[0].numShufflePartitions == 2
    finally:
        query.stop()
