"""Declared schemas and type conversion for the input tables."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from starmart.functions.parsing import (
    MONEY_TYPE,
    finite_or_null,
    read_money,
    read_time,
    read_whole,
)

FILE_ROW = "file_row"

# These logical types are stored as strings and parsed into timestamps or numbers on conversion.
TEXT_PARSERS = {"time": read_time, "whole": read_whole, "money": read_money}
_CONVERTED_TYPES = {"time": "timestamp_ntz", "whole": "bigint", "money": MONEY_TYPE}


@dataclass(frozen=True)
class SourceTable:
    """The schema definition of an input table.

    ``columns`` maps each name to a Spark type or to a logical type in ``TEXT_PARSERS``. An
    ``ordered`` table also has ``file_row``, the row's position in its export, which determines
    which row is first. ``optional`` columns are not used by the star schema.
    """

    columns: Mapping[str, str]
    ordered: bool = False
    optional: tuple[str, ...] = ()

    @property
    def stored_schema(self) -> str:
        """The schema before conversion, as DDL."""
        return self._schema(dict.fromkeys(TEXT_PARSERS, "string"))

    @property
    def typed_schema(self) -> str:
        """The schema after conversion, as DDL."""
        return self._schema(_CONVERTED_TYPES)

    @property
    def required(self) -> list[str]:
        """The columns that an export must have."""
        return [name for name in self.columns if name not in self.optional]

    @property
    def text_columns(self) -> dict[str, str]:
        """The logical type of each column that stores timestamps or numbers as strings."""
        return {
            name: dtype for name, dtype in self.columns.items() if dtype in TEXT_PARSERS
        }

    def convert(self, df: DataFrame) -> DataFrame:
        """Convert a batch or stream to the typed schema. Unparseable values and NaN become null."""
        parsed_columns = {
            name: TEXT_PARSERS[dtype](name) for name, dtype in self.text_columns.items()
        }
        double_columns = [
            name for name, dtype in self.columns.items() if dtype == "double"
        ]
        return df.withColumns(
            parsed_columns
            | {name: finite_or_null(col(name)) for name in double_columns}
        )

    def _schema(self, type_mapping: Mapping[str, str]) -> str:
        types = {
            name: type_mapping.get(dtype, dtype) for name, dtype in self.columns.items()
        }
        return to_ddl({FILE_ROW: "bigint"} | types if self.ordered else types)


def to_ddl(columns: Mapping[str, str]) -> str:
    """Build a DDL schema string from column names and types."""
    return ", ".join(f"{name} {data_type}" for name, data_type in columns.items())


_ORDER_COLUMNS = {
    "order_id": "string",
    "customer_id": "string",
    "order_status": "string",
    "order_purchase_timestamp": "time",
    "order_approved_at": "time",
    "order_delivered_carrier_date": "time",
    "order_delivered_customer_date": "time",
    "order_estimated_delivery_date": "time",
}

# The nine exports from which the star schema is built.
EXPORTS = {
    "raw_customers": SourceTable(
        {
            "customer_id": "string",
            "customer_unique_id": "string",
            "customer_zip_code_prefix": "whole",
            "customer_city": "string",
            "customer_state": "string",
        },
        ordered=True,
    ),
    "raw_sellers": SourceTable(
        {
            "seller_id": "string",
            "seller_zip_code_prefix": "whole",
            "seller_city": "string",
            "seller_state": "string",
        },
        ordered=True,
    ),
    "raw_products": SourceTable(
        {
            "product_id": "string",
            "product_category_name": "string",
            "product_photo_count": "bigint",
            "product_weight_g": "whole",
            "product_length_cm": "whole",
            "product_height_cm": "whole",
            "product_width_cm": "whole",
        },
        ordered=True,
        optional=("product_photo_count",),
    ),
    "category_translation": SourceTable(
        {"product_category_name": "string", "product_category_name_english": "string"},
        ordered=True,
    ),
    "raw_geolocation": SourceTable(
        {
            "geolocation_zip_code_prefix": "whole",
            "geolocation_lat": "double",
            "geolocation_lng": "double",
            "geolocation_city": "string",
            "geolocation_state": "string",
        },
        ordered=True,
    ),
    "raw_orders": SourceTable(_ORDER_COLUMNS, ordered=True),
    "raw_order_items": SourceTable(
        {
            "order_id": "string",
            "order_item_id": "bigint",
            "product_id": "string",
            "seller_id": "string",
            "shipping_limit_date": "time",
            "price": MONEY_TYPE,
            "freight_value": MONEY_TYPE,
        }
    ),
    "raw_order_payments": SourceTable(
        {
            "order_id": "string",
            "payment_sequential": "bigint",
            "payment_type": "string",
            "payment_installments": "whole",
            "payment_value": "money",
        }
    ),
    "raw_order_reviews": SourceTable(
        {
            "review_id": "string",
            "order_id": "string",
            "review_score": "bigint",
            "review_comment_title": "string",
            "review_comment_message": "string",
            "review_creation_date": "time",
            "review_answer_timestamp": "time",
        }
    ),
}

SOURCES = {
    **EXPORTS,
    "order_updates": SourceTable(
        {"update_id": "bigint", "updated_at": "timestamp_ntz", **_ORDER_COLUMNS}
    ),
    "sentiment_lexicon": SourceTable(
        {"word": "string", "word_class": "string", "polarity": "decimal(3,2)"}
    ),
}
