"""Change lists, customers' own data and abandoned carts, on small rows made up for these tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F
from storeline.plans import activity as A
from storeline.sources.feeds import read_table


def test_carts_settled_on_either_side(spark):
    product = "0123456789abcdef0123456789abcdef"
    site = [(1, product, "Add to Cart", "01/03/2023 8:00", 1), (1, product, "add_to_cart", "02/03/2023 8:00", 2), (2, product, "Add to Cart", "01/03/2023 8:00", 3),
            (3, product, "Purchase", "05/03/2023 8:00", 4), (None, product, "Add to Cart", "01/03/2023 8:00", 5), (4, "junk", "Add to Cart", "01/03/2023 8:00", 6),
            (1, product, "Add to Cart", "not a date", 7), (1, product, "Add to Cart", "01/03/2023 8:00", 1)]
    activity = spark.createDataFrame(site, "user_id bigint, product_id string, interaction_type string, time_stamp string, line_no bigint").select(
        "*", F.lit("a.csv").alias("source_file"), F.lit("2023-04-01").cast("timestamp_ntz").alias("delivered_at"))
    march = dt.datetime(2023, 3, 1, 8)
    app = spark.createDataFrame([(1, 2, product.upper(), "purchase", march), (2, 3, product, "Add to Cart", march), (3, 5, product, "Add to Cart", march)],
                                "event_id bigint, user_id bigint, product_id string, interaction_type string, event_time timestamp_ntz")
    canonical = "01234567-89ab-cdef-0123-456789abcdef"
    products = spark.createDataFrame([(canonical, "Lamp", None)], "product_id string, product_name string, selling_price decimal(10,2)")
    found = {r["user_id"]: tuple(r)[2:] for r in A.abandoned_carts(activity, app, products).collect()}
    assert found == {1: (2, march, dt.datetime(2023, 3, 2, 8), "Lamp", None), 5: (1, march, march, "Lamp", None)}
