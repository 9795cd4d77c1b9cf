"""Schemas of the ten star tables."""

STAR_TABLES = {
    "dim_customer": {
        "customer_id": "string",
        "customer_unique_id": "string",
        "customer_zip_code_prefix": "bigint",
        "customer_city": "string",
        "customer_state": "string",
    },
    "dim_seller": {
        "seller_id": "string",
        "seller_zip_code_prefix": "bigint",
        "seller_city": "string",
        "seller_state": "string",
    },
    "dim_product": {
        "product_id": "string",
        "product_category_name_english": "string",
        "product_weight_g": "bigint",
        "product_length_cm": "bigint",
        "product_height_cm": "bigint",
        "product_width_cm": "bigint",
    },
    "dim_date": {
        "date_key": "int",
        "full_date": "date",
        "year": "int",
        "quarter": "int",
        "month": "int",
        "month_name": "string",
        "day_of_week": "int",
        "day_name": "string",
        "is_weekend": "boolean",
    },
    "dim_time": {
        "time_key": "int",
        "full_time": "string",
        "hour": "int",
        "minute": "int",
        "second": "int",
        "time_of_day": "string",
    },
    "dim_geolocation": {
        "zip_code_prefix": "bigint",
        "geolocation_lat": "double",
        "geolocation_lng": "double",
        "geolocation_city": "string",
        "geolocation_state": "string",
    },
    "dim_order": {
        "order_id": "string",
        "customer_id": "string",
        "order_status": "string",
        "order_purchase_timestamp": "timestamp_ntz",
        "order_approved_at": "timestamp_ntz",
        "order_delivered_carrier_date": "timestamp_ntz",
        "order_delivered_customer_date": "timestamp_ntz",
        "order_estimated_delivery_date": "timestamp_ntz",
    },
    "dim_review": {
        "review_id": "string",
        "order_id": "string",
        "product_id": "string",
        "review_score": "bigint",
        "review_comment_title": "string",
        "review_comment_message": "string",
        "sentiment_label": "string",
        "sentiment_score": "double",
        "review_creation_date": "timestamp_ntz",
        "review_answer_timestamp": "timestamp_ntz",
    },
    "fact_order_item": {
        "order_item_id": "string",
        "order_id": "string",
        "customer_id": "string",
        "product_id": "string",
        "seller_id": "string",
        "date_key": "int",
        "order_time_key": "int",
        "price": "decimal(18,2)",
        "freight_value": "decimal(18,2)",
        "total_order_value": "decimal(28,2)",
        "shipping_limit_date": "timestamp_ntz",
    },
    "fact_payment": {
        "payment_id": "string",
        "order_id": "string",
        "payment_sequential": "bigint",
        "payment_type": "string",
        "payment_installments": "bigint",
        "payment_value": "decimal(18,2)",
    },
}

# The tables that the business reports read.
REPORTING_TABLES = (
    "fact_order_item",
    "fact_payment",
    "dim_order",
    "dim_review",
    "dim_customer",
    "dim_product",
)
