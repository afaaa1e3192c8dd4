"""The load's named options, on small rows built here (values made up for the tests)."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F

from storeline.functions.clean import extract_price
from storeline.operators import entities as E

PID = "50f11e8f4c576354b67c57e10966d2c8"
CANON = "50f11e8f-4c57-6354-b67c-57e10966d2c8"


def _feeds(spark):
    customer = spark.createDataFrame(
        [(7, "30", "Male", "x", "y", "53.20", "Town", "4.1", "Active", "Express", "10", "No", "Cash", "Weekly",
          None)],
        "customer_id bigint, age string, gender string, item_purchased string, category string, "
        "purchase_amount_usd string, location string, review_rating string, subscription_status string, "
        "shipping_type string, discount_applied string, promo_code_used string, payment_method string, "
        "frequency_of_purchases string, delivered_at timestamp_ntz")
    product = spark.createDataFrame(
        [(PID, "Lamp", "Acme", "Home", "$1,299.00", "3", "M-1", "2.5", "10 x 2 x 1", "Red", "Small", "d", "4",
          "u", None)],
        "product_id string, product_name string, brand_name string, category string, selling_price string, "
        "quantity string, model_number string, shipping_weight string, dimensions string, color string, "
        "size_quantity_variant string, product_description string, stock string, product_url string, "
        "delivered_at timestamp_ntz")
    activity = spark.createDataFrame(
        [(7, PID, "View", "05/03/2023 8:00", "f", 1, None), (7, PID, " purchase", "05/03/2023 9:00", "f", 2, None)],
        "user_id bigint, product_id string, interaction_type string, time_stamp string, source_file string, "
        "line_no bigint, delivered_at timestamp_ntz")
    return customer, product, activity


def test_defaults_keep_the_rules(spark):
    wh = E.build_warehouse(*_feeds(spark), checkpoint_joined=False)
    assert [r["interaction_type"] for r in wh.interactions.collect()] == ["Cash", "Cash"]
    assert wh.transactions.count() == 2
    assert wh.discounts.count() == 2
    assert wh.products.first()["selling_price"] is None
    assert [tuple(r) for r in wh.product_categories.collect()] == [(CANON, "Home")]


def test_options_correct_the_rules(spark):
    options = E.LoadOptions(interaction_type_from_feed=True, event_types=("purchase",), categories_by_name=True,
                            price_commas=True, no_code_values=("No",))
    wh = E.build_warehouse(*_feeds(spark), checkpoint_joined=False, options=options)
    assert [r["interaction_type"] for r in wh.interactions.collect()] == [" purchase"]
    assert wh.transactions.count() == 1
    assert wh.discounts.count() == 0
    assert wh.products.first()["selling_price"] == Decimal("1299.00")
    import hashlib
    assert [tuple(r) for r in wh.product_categories.collect()] == [(hashlib.md5(b"Home").hexdigest(), "Home")]


def test_price_commas(spark):
    df = spark.createDataFrame([("$1,299.00",), ("$12.99",), ("$1,2,3",)], "p string")
    assert [r[0] for r in df.select(extract_price(F.col("p"), strip_commas=True)).collect()] == [
        Decimal("1299.00"), Decimal("12.99"), Decimal("123.00")]


def test_table_reset(spark):
    from storeline import model
    from storeline.session import fresh_dir
    from storeline.sources.storage import TableStore
    store = TableStore(spark, fresh_dir(spark, "test-reset"))
    store.reset("customers", model.CUSTOMERS.schema)
    df = store.read("customers")
    assert df.count() == 0 and df.schema == model.CUSTOMERS.schema
