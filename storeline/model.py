"""The warehouse's tables: columns, keys, length limits and references.

Casting, validation, write order and the key jobs all read these
descriptions, so a rule is stated once.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyspark.sql import types as T


@dataclass(frozen=True)
class ForeignKey:
    columns: tuple[str, ...]
    parent: str
    parent_columns: tuple[str, ...]
    cascades: bool  # deletes and re-keys of the parent follow into this table


@dataclass(frozen=True)
class TableSpec:
    name: str
    schema: T.StructType
    key: tuple[str, ...]
    limits: dict[str, int] = field(default_factory=dict)
    foreign_keys: tuple[ForeignKey, ...] = ()

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]


_TYPES = {
    "int": T.IntegerType(), "bigint": T.LongType(), "string": T.StringType(), "double": T.DoubleType(),
    "boolean": T.BooleanType(), "timestamp_ntz": T.TimestampNTZType(), "date": T.DateType(),
    "decimal(10,2)": T.DecimalType(10, 2), "decimal(5,2)": T.DecimalType(5, 2), "decimal(20,2)": T.DecimalType(20, 2),
    "array<bigint>": T.ArrayType(T.LongType()),
}


def schema(columns: str) -> T.StructType:
    """A flat schema from "name type, name type, ..." (the types of ``_TYPES``), with no session needed."""
    fields = []
    for part in re.split(r",\s*(?![^()]*\))", columns.strip()):
        name, typ = part.split(None, 1)
        fields.append(T.StructField(name, _TYPES[typ.strip()], True))
    return T.StructType(fields)





CUSTOMERS = TableSpec(
    "customers",
    schema("customer_id int, age int, gender string, location string, review_rating double, "
            "subscription_status string, frequency_of_purchases string"),
    key=("customer_id",),
    limits={"gender": 10, "location": 255, "subscription_status": 20, "frequency_of_purchases": 20},
)

PRODUCTS = TableSpec(
    "products",
    schema("product_id string, product_name string, brand_name string, category string, "
            "selling_price decimal(10,2), quantity int, model_number string, shipping_weight decimal(10,2), "
            "product_url string, stock int, dimensions string, color string, size string, "
            "product_description string"),
    key=("product_id",),
    limits={"product_name": 255, "brand_name": 255, "model_number": 500},
)

TRANSACTIONS = TableSpec(
    "transactions",
    schema("transaction_id bigint, customer_id int, product_id string, purchase_date timestamp_ntz, "
            "purchase_amount_usd decimal(10,2), payment_method string, shipping_type string, "
            "promo_code_used string, discount_applied decimal(5,2)"),
    key=("transaction_id", "customer_id", "product_id", "purchase_date"),
    limits={"payment_method": 50, "shipping_type": 50, "promo_code_used": 50},
    foreign_keys=(
        ForeignKey(("customer_id",), "customers", ("customer_id",), cascades=True),
        ForeignKey(("product_id",), "products", ("product_id",), cascades=True),
    ),
)

INTERACTIONS = TableSpec(
    "interactions",
    schema("interaction_id bigint, user_id int, product_id string, interaction_type string, "
            "timestamp timestamp_ntz"),
    key=("interaction_id",),
    limits={"interaction_type": 50},
    foreign_keys=(
        ForeignKey(("user_id",), "customers", ("customer_id",), cascades=False),
        ForeignKey(("product_id",), "products", ("product_id",), cascades=False),
    ),
)

DISCOUNTS = TableSpec(
    "discounts",
    schema("promo_code_used string, discount_applied decimal(5,2), transaction_id bigint, "
            "customer_id int, product_id string, purchase_date timestamp_ntz"),
    key=("transaction_id", "promo_code_used"),
    limits={"promo_code_used": 50},
    foreign_keys=(
        ForeignKey(("transaction_id", "customer_id", "product_id", "purchase_date"), "transactions",
                   ("transaction_id", "customer_id", "product_id", "purchase_date"), cascades=True),
    ),
)

PRODUCT_CATEGORIES = TableSpec(
    "product_categories",
    schema("category_id string, category_name string"),
    key=("category_id",),
)

PRODUCT_VARIANTS = TableSpec(
    "product_variants",
    schema("product_id string, size string, color string, stock_quantity int"),
    key=("product_id", "size", "color"),
    foreign_keys=(ForeignKey(("product_id",), "products", ("product_id",), cascades=False),),
)

TOP_SELLING_PRODUCTS = schema(
    "product_id string, product_name string, brand_name string, category string, "
    "total_sales bigint, total_revenue decimal(20,2)")

CUSTOMER_SALES_SUMMARY = schema(
    "customer_id int, age int, gender string, location string, total_transactions bigint, "
    "total_spent decimal(20,2), avg_review_rating double")

# Parents come before children: the order in which a load writes the tables.
TABLES: tuple[TableSpec, ...] = (
    CUSTOMERS, PRODUCTS, TRANSACTIONS, INTERACTIONS, DISCOUNTS, PRODUCT_CATEGORIES, PRODUCT_VARIANTS,
)
TABLE_BY_NAME = {t.name: t for t in TABLES}
VIEW_NAMES = ("top_selling_products", "customer_sales_summary")

# Transactions are stored in these half-open quarters of 2023; every other time,
# later ones included, goes to the catch-all period.
QUARTERS: tuple[tuple[str, str, str], ...] = (
    ("2023_q1", "2023-01-01 00:00:00", "2023-04-01 00:00:00"),
    ("2023_q2", "2023-04-01 00:00:00", "2023-07-01 00:00:00"),
    ("2023_q3", "2023-07-01 00:00:00", "2023-10-01 00:00:00"),
    ("2023_q4", "2023-10-01 00:00:00", "2024-01-01 00:00:00"),
)
DEFAULT_PERIOD = "old_data"
