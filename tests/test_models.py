"""Test model accuracy on held-out data and check for data leakage from after the cutoff."""

import random
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta
from decimal import Decimal
from itertools import islice, permutations

import numpy as np
import pandas as pd
import pytest

from starmart import Marketplace
from starmart.catalog import QUERIES
from starmart.models.forecast import forecast_state_orders
from starmart.models.polarity import learn_review_polarity
from starmart.models.segments import customer_segments
from starmart.models.topics import assign_review_topics
from starmart.sources.literal import create_literal_df
from tests import odd_tables
from tests.support import assert_rows_equal, run_sql_definition, sample_dir, typed

CUTOFF = datetime(2024, 5, 1)


def area_under_curve(labels: pd.Series, scores: pd.Series) -> float:
    positives = labels.sum()
    rank_sum = scores.rank()[labels].sum()
    return (rank_sum - positives * (positives + 1) / 2) / positives / (~labels).sum()


def run_sample_query(spark, name: str) -> pd.DataFrame:
    return QUERIES[name](spark, sample_dir("sf0.1")).toPandas()


def test_polarity_auc_exceeds_threshold(spark):
    result = run_sample_query(spark, "learn_review_polarity")
    assert result.low_probability.between(0, 1).all()
    assert area_under_curve(result.is_low, result.low_probability) > 0.9


def test_polarity_with_one_class_or_unseen_words(spark):
    def predict_probabilities(*training_scores: int) -> list[float]:
        rows = [
            ("2024-01-01", score, "fine" if score > 2 else "poor")
            for score in training_scores
        ]
        rows += [("2024-06-01", 1, "unheard of"), ("2024-05-01", 5, "Unheard, of!")]
        columns = ("review_creation_date", "review_score", "review_comment_message")
        reviews = typed(
            spark, "raw_order_reviews", *[dict(zip(columns, row)) for row in rows]
        )
        return [
            row[-1] for row in learn_review_polarity(reviews, CUTOFF.date()).collect()
        ]

    assert predict_probabilities() == [0.5, 0.5]
    assert predict_probabilities(5, 5) == [0.25, 0.25]
    first, second = predict_probabilities(1, 5, 5)
    assert 0 < first == second < 1


def test_late_delivery_auc_exceeds_threshold(spark):
    result = run_sample_query(spark, "predict_late_delivery")
    expected = {
        (order_id, days_late > 0)
        for order_id, month, days_late, _ in run_sql_definition(
            "order_lateness", sample_dir("sf0.1")
        )
        if order_id and month and month >= CUTOFF.date()
    }
    assert sorted(zip(result.order_id, result.is_late, strict=True)) == sorted(expected)
    assert result.late_probability.between(0, 1).all()
    assert area_under_curve(result.is_late, result.late_probability) > 0.75


def test_freight_model_outperforms_median_baseline(spark):
    result = run_sample_query(spark, "predict_freight")
    actual = result.freight_value.astype(float)
    assert (result.predicted_freight >= 0).all()
    error = actual - result.predicted_freight
    baseline_error = actual - actual.median()
    assert error.abs().mean() < 0.5 * baseline_error.abs().mean()


def test_segments_have_low_within_cluster_variance(spark):
    result = run_sample_query(spark, "customer_segments")
    log_features = np.log1p(
        result[["recency_days", "order_count", "spend"]].astype(float).clip(lower=0)
    )
    scaled_features = (log_features - log_features.mean()) / log_features.std(ddof=0)
    residuals = scaled_features - scaled_features.groupby(result.segment).transform(
        "mean"
    )
    assert set(result.segment) == {1, 2, 3, 4, 5}
    assert (residuals**2).sum().sum() < 0.36 * (scaled_features**2).sum().sum()
    assert scaled_features.spend.groupby(result.segment).mean().is_monotonic_increasing


def test_identical_customers_form_single_segment(spark):
    schema = "recency_days int, order_count bigint, spend decimal(28,2)"
    customers = create_literal_df(spark, [(0, 1, Decimal("-5.00"))] * 3, schema)
    assert [row.segment for row in customer_segments(customers).collect()] == [1, 1, 1]


def test_forecast_error_is_below_threshold(spark):
    result = run_sample_query(spark, "forecast_state_orders")
    assert (result.groupby("customer_state").size() == 12).all()
    start = datetime(2024, 7, 1)
    end = datetime(2024, 9, 23)
    rows = run_sql_definition("customer_orders", sample_dir("sf0.1"))
    orders = [(row[-1], row[3]) for row in rows if row[-1] and row[3]]
    known_states = {state for state, purchased_at in orders if purchased_at < start}
    actual = sum(
        start <= purchased_at < end
        for state, purchased_at in orders
        if state in known_states
    )
    assert set(result.customer_state) == known_states
    assert result.actual_orders.sum() == actual
    assert (result.forecast_orders - result.actual_orders).abs().sum() < 0.2 * actual


def run_forecast(spark, *counts: tuple[str, int, int]):
    """Forecast three weeks from (state, week offset from forecast start, order count) tuples."""
    start = datetime(2024, 7, 1)
    rows = [
        (state, start + timedelta(weeks=week))
        for state, week, n in counts
        for _ in range(n)
    ]
    orders = create_literal_df(
        spark, rows, "customer_state string, order_purchase_timestamp timestamp_ntz"
    )
    return forecast_state_orders(orders, start.date(), weeks=3)


def test_forecast_extrapolates_downward_trend_and_clips_at_zero(spark):
    result = run_forecast(
        spark, ("A", -3, 8), ("A", -2, 6), ("A", -1, 4), ("A", 0, 7), ("B", 1, 1)
    )
    week_starts = [date(2024, 7, day) for day in (1, 8, 15)]
    assert_rows_equal(
        result, zip("AAA", week_starts, (7, 0, 0), (2.0, 0.0, 0.0), strict=True)
    )


def test_forecast_weights_full_history_with_exponential_decay(spark):
    result = run_forecast(spark, ("recent", -1, 10), ("old", -105, 10))
    totals = dict(result.groupBy("customer_state").sum("forecast_orders").collect())
    assert totals["recent"] > 0
    assert totals["old"] == pytest.approx(totals["recent"] / 2**8)


def load_purchase_histories(spark, data_dir: str) -> tuple[dict, dict]:
    """Return the products each customer purchased before the cutoff, and on or after it."""
    purchases_by_order = {
        row[0]: (row[1], row[3]) for row in run_sql_definition("purchases", data_dir)
    }
    train = defaultdict(set)
    holdout = defaultdict(set)
    lines = Marketplace.from_parquet(spark, data_dir).lines.select(
        "order_id", "product_id"
    )
    for order_id, product_id in lines.dropna().collect():
        if order_id in purchases_by_order:
            customer, purchased_at = purchases_by_order[order_id]
            (train if purchased_at < CUTOFF else holdout)[customer].add(product_id)
    return dict(train), holdout


def run_and_validate_recommendations(
    spark, data_dir: str, purchases: dict
) -> dict[str, set]:
    recommendations = defaultdict(list)
    for row in sorted(QUERIES["recommend_products"](spark, data_dir).collect()):
        recommendations[row.customer_unique_id].append(row)
    known_products = set().union(*purchases.values())
    assert recommendations.keys() <= purchases.keys()
    for customer, purchased in purchases.items():
        rows, count = recommendations[customer], min(
            5, len(known_products) - len(purchased)
        )
        assert [row.position for row in rows] == list(range(1, count + 1))
        assert (
            len(
                {row.product_id for row in rows if row.product_id in known_products}
                - purchased
            )
            == count
        )
        assert all(a.score >= b.score for a, b in zip(rows, rows[1:]))
    return {
        customer: {row.product_id for row in rows}
        for customer, rows in recommendations.items()
    }


def test_recommendations_outperform_popularity_baseline(spark):
    train, holdout = load_purchase_histories(spark, sample_dir("sf0.1"))
    recommendations = run_and_validate_recommendations(
        spark, sample_dir("sf0.1"), train
    )
    buyer_counts = Counter(
        product for purchased in train.values() for product in purchased
    )
    ranking = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    hits = sum(
        bool(recommendations[customer] & holdout[customer]) for customer in train
    )
    baseline_hits = sum(
        bool(
            set(islice((p for p in ranking if p not in train[customer]), 5))
            & holdout[customer]
        )
        for customer in train
    )
    assert hits > 1.3 * baseline_hits


def write_purchases(output_dir, purchases: dict[str, list[str]]) -> str:
    tables = {
        "raw_customers": [
            {"customer_id": key, "customer_unique_id": key} for key in purchases
        ],
        "raw_orders": [
            {
                "order_id": key,
                "customer_id": key,
                "order_purchase_timestamp": "2024-01-01",
            }
            for key in purchases
        ],
        "raw_order_items": [
            {"order_id": key, "product_id": product}
            for key in purchases
            for product in purchases[key]
        ],
    }
    return odd_tables.write(tables, output_dir)


def recommend_from_purchases(
    spark, output_dir, purchases: dict[str, list[str]]
) -> dict[str, set]:
    data_dir = write_purchases(output_dir, purchases)
    return run_and_validate_recommendations(
        spark, data_dir, load_purchase_histories(spark, data_dir)[0]
    )


def test_recommendations_are_limited_to_unpurchased_products(spark, tmp_path):
    sizes = {"all": 30, "most": 27, "many": 20, "one": 1}
    purchases = {
        customer: [f"p{n}" for n in range(size)] for customer, size in sizes.items()
    }
    recommendations = recommend_from_purchases(spark, tmp_path, purchases)
    assert [len(recommendations[customer]) for customer in sizes] == [0, 3, 5, 5]


def test_association_rules_use_purchase_histories_of_any_size(spark, tmp_path):
    purchases, sizes = {f"fan {n}": [f"hit {n % 5}"] for n in range(30)}, (
        200,
        201,
        5_000,
    )
    for size in sizes:
        products = [f"{size}-{n}" for n in range(size)]
        purchases |= {
            f"first {size}": products,
            f"second {size}": products,
            f"third {size}": products[:1],
        }
    recommendations = recommend_from_purchases(spark, tmp_path, purchases)
    assert all(
        recommendations[f"third {size}"] < set(purchases[f"first {size}"])
        for size in sizes
    )


@pytest.mark.parametrize("between", [60, 300])
def test_association_rules_ignore_distance_in_purchase_history(
    spark, tmp_path, between
):
    purchases = {f"fan {n}": [f"hit {n % 5}"] for n in range(30)} | {"third": ["a"]}
    for customer in ("first", "second"):
        purchases[customer] = ["a", *(f"{customer} {n}" for n in range(between)), "z"]
    assert "z" in recommend_from_purchases(spark, tmp_path, purchases)["third"]


def test_recommendations_match_brute_force(spark, tmp_path):
    rng = random.Random(0)
    products = [f"p{n}" for n in range(400)]
    sizes = [397, 300, 250, 220, 201, 200, 70, *rng.choices(range(1, 5), k=400)]
    purchases = {
        f"buyer {n}": rng.sample(products, size) for n, size in enumerate(sizes)
    }
    purchases |= {f"fan {n}": products[:1] for n in range(150)}
    buyer_counts = Counter(
        product for purchased in purchases.values() for product in purchased
    )
    pair_counts = Counter(
        pair for purchased in purchases.values() for pair in permutations(purchased, 2)
    )
    rules = {
        pair: count / (buyer_counts[pair[0]] + 5)
        for pair, count in pair_counts.items()
        if count >= 2
    }
    rules = {pair: score for pair, score in rules.items() if score >= 0.02}
    expected = []
    for customer, purchased in purchases.items():
        scores = {
            candidate: max(
                buyer_counts[candidate] / len(purchases),
                *(rules.get((product, candidate), 0) for product in purchased),
            )
            for candidate in buyer_counts.keys() - purchased
        }
        top_products = sorted(scores, key=lambda product: (-scores[product], product))[
            :5
        ]
        expected += [
            (customer, rank, product, scores[product])
            for rank, product in enumerate(top_products, 1)
        ]
    assert_rows_equal(
        QUERIES["recommend_products"](spark, write_purchases(tmp_path, purchases)),
        expected,
    )


def test_all_complaints_are_assigned_topics_with_large_vocabulary(spark):
    # Synthetic complaints with a 6,000-word vocabulary; each word appears in three complaints.
    words = [
        "".join(letters) for letters in islice(permutations("bcdfghjklmnp", 4), 6_000)
    ]
    texts = [" ".join(words[i : i + 10]) for i in range(0, 6_000, 10)] * 3 + [
        "tv",
        "my tv",
    ]
    rows = [{"review_score": 1, "review_comment_message": text} for text in texts]
    topics = assign_review_topics(typed(spark, "raw_order_reviews", *rows)).collect()
    assert len(topics) == len(texts)
    assert all(row.topic for row in topics)


def test_topics_separate_distinct_complaints(spark):
    # Synthetic complaints: three themes, each with several variants.
    themes = {
        "delay": "parcel delayed weeks courier",
        "parts": "screws missing assembly bolts",
        "money": "quero estorno dinheiro volta",
    }
    rows = [
        (theme, 1, "the " + text.replace(dropped_word, ""))
        for theme, text in themes.items()
        for dropped_word in text.split()
    ]
    rows += [("rare", 2, "zzz"), ("happy", 5, "courier"), ("mute", 1, "!!!")]
    columns = ("review_id", "review_score", "review_comment_message")
    reviews = typed(
        spark, "raw_order_reviews", *[dict(zip(columns, row)) for row in rows]
    )
    assignments = {
        (r.review_id, r.topic, r.topic_terms)
        for r in assign_review_topics(reviews, 3).collect()
    }
    assert {topic for _, topic, _ in assignments} == {1, 2, 3, None}
    assert {
        review_id: set((terms or "").split()) for review_id, _, terms in assignments
    } == {
        "rare": set(),
        **{theme: set(text.split()) for theme, text in themes.items()},
    }


def test_labels_after_cutoff_do_not_leak_into_predictions(spark, odd_dir, tmp_path):
    tables = odd_tables.generate_tables(seed=1)
    purchase_times = {
        row[0]: row[3] for row in run_sql_definition("dim_order", odd_dir)
    }
    holdout_order_ids = {
        order_id for order_id, time in purchase_times.items() if time and time >= CUTOFF
    }
    for order in tables["raw_orders"]:
        if order["order_id"] in holdout_order_ids:
            for stage in (
                "approved_at",
                "delivered_carrier_date",
                "delivered_customer_date",
            ):
                order[f"order_{stage}"] = (order[f"order_{stage}"] or "").replace(
                    "2024-", "2025-"
                )
    for line in tables["raw_order_items"]:
        if line["order_id"] in holdout_order_ids and line["freight_value"] is not None:
            line["freight_value"] += 1_000
    for review in tables["raw_order_reviews"]:
        if (review["review_creation_date"] or "").strip() >= "2024-05" and review[
            "review_score"
        ]:
            review["review_score"] = 1
    altered_dir = odd_tables.write(tables, tmp_path)

    label_cols = {
        "predict_late_delivery": "is_late",
        "predict_freight": "freight_value",
        "learn_review_polarity": "is_low",
    }
    for name, label_col in label_cols.items():
        original_df, altered_df = (
            QUERIES[name](spark, data_dir) for data_dir in (odd_dir, altered_dir)
        )
        assert (
            not original_df.select(label_col)
            .exceptAll(altered_df.select(label_col))
            .isEmpty()
        )
        assert_rows_equal(altered_df.drop(label_col), original_df.drop(label_col))
