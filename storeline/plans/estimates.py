"""Approximate answers with stated error bounds, and frequent product pairs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeline.session import staged
from storeline.functions.clean import canonical_uuid
from storeline.plans.activity import first_arrivals

# HyperLogLog++ relative standard deviation for distinct users per product.
DISTINCT_RSD = 0.01
# percentile_approx accuracy: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_distinct_users(activity_feed: DataFrame) -> DataFrame:
    """Estimated distinct users per product (HyperLogLog++, about 1% relative error)."""
    lines = activity_feed.select("user_id", canonical_uuid("product_id").alias("product_id")).where(
        F.col("user_id").isNotNull() & F.col("product_id").isNotNull())
    return lines.groupBy("product_id").agg(
        F.approx_count_distinct("user_id", DISTINCT_RSD).cast("double").alias("users_estimate"))


def approx_amount_quantiles(transactions: DataFrame) -> DataFrame:
    """Median, 90th and 99th percentile purchase amount per payment method (rank error <= n/10,000)."""
    q = F.percentile_approx(F.col("purchase_amount_usd").cast("double"), [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (transactions.where(F.col("purchase_amount_usd").isNotNull()).groupBy("payment_method")
            .agg(q.alias("_q"))
            .select("payment_method", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                    F.col("_q")[2].alias("p99")))


def heavy_products(activity_feed: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Products drawing at least ``min_share`` of all (once-counted, valid) activity lines.

    Counts are combined map-side per product and compared with the total
    in one broadcast row, so the counts returned are exact.
    """
    lines = first_arrivals(activity_feed).select(canonical_uuid("product_id").alias("product_id")).where(
        F.col("product_id").isNotNull())
    per = lines.groupBy("product_id").agg(F.count(F.lit(1)).alias("_n"))
    total = per.agg(F.sum("_n").alias("_all"))
    return (per.join(F.broadcast(total), how="inner").where(F.col("_n") >= F.lit(min_share) * F.col("_all"))
            .select("product_id", F.col("_n").cast("double").alias("lines_estimate")))


def market_basket_pairs(transactions: DataFrame, min_support: float = 0.001) -> DataFrame:
    """Product pairs bought by one customer on one day, with support, confidence and lift.

    Baskets are the products of a customer and calendar day. A pair can only be frequent if both of its
    products are, so baskets first lose all others: no more than 1 / ``min_support`` times the mean basket size are left.
    """
    basket = ["customer_id", "day"]
    bought = staged(transactions.select("customer_id", F.to_date("purchase_date").alias("day"), "product_id").distinct())
    b = F.lit(bought.select(*basket).distinct().count())
    frequent = bought.groupBy("product_id").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") / b >= min_support)
    items = (bought.join(frequent, "product_id").groupBy(*basket)
             .agg(F.array_sort(F.collect_list(F.struct("product_id", "n"))).alias("items")))
    pairs = (items.select("items", F.posexplode("items").alias("at", "a"))
             .select("a", F.explode(F.slice("items", F.col("at") + 2, F.size("items"))).alias("b"))
             .groupBy("a", "b").agg(F.count(F.lit(1)).alias("together")))
    support = F.col("together") / b
    return (pairs.where(support >= min_support)
            .select(F.col("a.product_id").alias("product_a"), F.col("b.product_id").alias("product_b"), "together",
                    support.alias("support"), (F.col("together") / F.col("a.n")).alias("confidence_a_b"),
                    (F.col("together") / F.col("b.n")).alias("confidence_b_a"),
                    (support / ((F.col("a.n") / b) * (F.col("b.n") / b))).alias("lift")))
