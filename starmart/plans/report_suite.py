"""Run all business reports from a single read of a saved star schema."""

from collections.abc import Callable, Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from starmart.operators.summaries import union_all
from starmart.reports import customers, delivery, reviews, sales
from starmart.runtime import run_concurrently
from starmart.sources.csv_files import create_csv_reader, write_csv
from starmart.sources.files import escape_glob_path
from starmart.sources.star_csv import load_reporting_tables


class Report(NamedTuple):
    """A report definition: its build function, input star tables and chart columns."""

    build: Callable[..., DataFrame]
    tables: tuple[str, ...]
    label: str | None
    value: str


_ORDER_TABLES = ("dim_order",)
_ORDER_AND_CUSTOMER_TABLES = ("dim_order", "dim_customer")
_REVIEW_TABLES = ("dim_review",)

REPORTS = {
    report.build.__name__: report
    for report in (
        Report(
            sales.monthly_revenue, ("fact_order_item", "dim_order"), "month", "revenue"
        ),
        Report(sales.monthly_orders, _ORDER_TABLES, "month", "order_count"),
        Report(customers.new_customers, _ORDER_TABLES, "month", "new_customers"),
        Report(
            sales.top_categories,
            ("fact_order_item", "dim_product"),
            "category",
            "revenue",
        ),
        Report(
            customers.orders_by_state,
            _ORDER_AND_CUSTOMER_TABLES,
            "customer_state",
            "order_count",
        ),
        Report(sales.payment_mix, ("fact_payment",), "payment_type", "payment_value"),
        Report(
            delivery.delivery_performance,
            _ORDER_TABLES,
            "delivery_status",
            "order_count",
        ),
        Report(
            delivery.monthly_delivery_delay, _ORDER_TABLES, "month", "avg_days_late"
        ),
        Report(reviews.review_scores, _REVIEW_TABLES, "review_score", "review_count"),
        Report(reviews.low_rating_share, _REVIEW_TABLES, None, "pct_low"),
        Report(
            customers.customer_retention,
            _ORDER_AND_CUSTOMER_TABLES,
            "segment",
            "customer_count",
        ),
        Report(
            reviews.sentiment_breakdown,
            _REVIEW_TABLES,
            "sentiment_label",
            "review_count",
        ),
        Report(
            reviews.low_rated_categories,
            ("dim_review", "dim_product"),
            "category",
            "pct_low",
        ),
    )
}

# Cache only these columns, which excludes free text and most IDs.
_CACHED_COLUMNS = {
    "fact_order_item": ["order_id", "product_id", "price"],
    "dim_order": [
        "order_id",
        "customer_id",
        "order_status",
        "order_purchase_timestamp",
        "order_delivered_customer_date",
        "order_estimated_delivery_date",
    ],
    "dim_review": ["product_id", "review_score", "sentiment_label"],
    "dim_customer": ["customer_id", "customer_unique_id", "customer_state"],
    "dim_product": ["product_id", "product_category_name_english"],
}


def run_reports(
    spark: SparkSession, star_dir: str, output_dir: str
) -> dict[str, DataFrame]:
    """Overwrite ``<output_dir>/<name>.csv`` for each report and return the saved results."""
    star_tables = load_reporting_tables(spark, star_dir)
    cached_tables = {
        name: star_tables[name].select(columns).persist()
        for name, columns in _CACHED_COLUMNS.items()
    }
    star_tables |= cached_tables

    def save_report(name: str) -> DataFrame:
        report = REPORTS[name]
        path = f"{output_dir}/{name}.csv"
        report_df = report.build(*[star_tables[table] for table in report.tables])
        write_csv(report_df, path)
        return (
            create_csv_reader(spark)
            .schema(report_df.schema)
            .csv(escape_glob_path(path))
        )

    try:
        return run_concurrently(spark, save_report, REPORTS)
    finally:
        for df in cached_tables.values():
            df.unpersist()


def build_chart_data(results: Mapping[str, DataFrame]) -> DataFrame:
    """Combine the chart points of all reports into one ``(report, label, value)`` DataFrame."""

    def select_points(name: str, report: Report) -> DataFrame:
        label = col(report.label).cast("string") if report.label else lit("all")
        value = col(report.value).cast("double")
        return (
            results[name]
            .select(lit(name), label, value)
            .toDF("report", "label", "value")
        )

    return union_all(select_points(name, REPORTS[name]) for name in results)
