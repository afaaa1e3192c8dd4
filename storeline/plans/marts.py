"""Sales views and the analyses built on the warehouse tables.

Aggregations over the transaction fact run *before* any join with a
dimension (the dimension keys are unique once loaded), so the fact is
shuffled once on its grouping key, map-side combined, and only one row per
key meets the dimension. SUM and AVG skip NULLs and stay NULL for a group
with nothing else; they are never turned into zero unless a query says so.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storeline.session import staged
from storeline import model
from storeline.functions.text import place_key
from storeline.operators.dedup import ntz_micros
from storeline.operators.ids import assign_ids
from storeline.sources.storage import period_column

REVENUE = "decimal(20,2)"


def _sales_by(transactions: DataFrame, key: str) -> DataFrame:
    return transactions.groupBy(key).agg(
        F.count(F.lit(1)).alias("total_sales"),
        F.sum("purchase_amount_usd").cast(REVENUE).alias("total_revenue"))


def top_selling_products(transactions: DataFrame, products: DataFrame, ordered: bool = True) -> DataFrame:
    """Per sold product: sales count and revenue (amounts only), most sold first, ties by id.

    Products without sales are absent (an inner join, as the stored view does).
    """
    sales = _sales_by(transactions, "product_id")
    out = (sales.join(products.select("product_id", "product_name", "brand_name", "category"), "product_id")
           .select(*model.TOP_SELLING_PRODUCTS.fieldNames()))
    return out.orderBy(F.desc("total_sales"), F.asc("product_id")) if ordered else out


def customer_sales_summary(customers: DataFrame, transactions: DataFrame) -> DataFrame:
    """Per customer who bought anything: transactions, spend, and their own review rating.

    The amount is a customer attribute repeated on each of their events, so
    total_spent is the count times that amount; the average rating over the
    joined rows is the customer's one rating.
    """
    sales = transactions.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("total_transactions"),
        F.sum("purchase_amount_usd").cast(REVENUE).alias("total_spent"))
    return (sales.join(customers, "customer_id")
            .select("customer_id", "age", "gender", "location", "total_transactions", "total_spent",
                    F.col("review_rating").alias("avg_review_rating")))


def top_k_products(top_selling: DataFrame, k: int = 10) -> DataFrame:
    """The first ``k`` rows of the top-selling view with their rank."""
    w = Window.orderBy(F.desc("total_sales"), F.asc("product_id"))
    return (top_selling.orderBy(F.desc("total_sales"), F.asc("product_id")).limit(k)
            .withColumn("rank", F.row_number().over(w))
            .select("rank", *model.TOP_SELLING_PRODUCTS.fieldNames()))


def preview_tables(customers: DataFrame, products: DataFrame, transactions: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` rows with the smallest key of customers, products and transactions."""
    parts = []
    for name, df, key in (("customers", customers, "customer_id"), ("products", products, "product_id"),
                          ("transactions", transactions, "transaction_id")):
        top = df.select(F.col(key)).orderBy(key).limit(n)
        w = Window.orderBy(key)
        parts.append(top.select(F.lit(name).alias("table_name"), F.row_number().over(w).alias("position"),
                                F.col(key).cast("string").alias("row_key")))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def daily_sales(transactions: DataFrame) -> DataFrame:
    """Per calendar day with sales: transactions, distinct buyers, revenue."""
    return (transactions.groupBy(F.to_date("purchase_date").alias("day"))
            .agg(F.count(F.lit(1)).alias("sales"), F.countDistinct("customer_id").alias("customers"),
                 F.sum("purchase_amount_usd").cast(REVENUE).alias("revenue")))


def running_revenue(daily: DataFrame) -> DataFrame:
    """Cumulative sales and revenue per day, and revenue of the seven calendar days ending there.

    The days form a small table (one row per calendar day), so its running
    window is cheap even though it has no partition key.
    """
    d = daily.select("day", F.coalesce("revenue", F.lit(0)).cast(REVENUE).alias("revenue"), "sales")
    d = d.withColumn("_n", F.unix_date("day"))
    upto = Window.orderBy("_n").rowsBetween(Window.unboundedPreceding, 0)
    week = Window.orderBy("_n").rangeBetween(-6, 0)
    return d.select(
        "day", "revenue",
        F.sum("sales").over(upto).cast("bigint").alias("cumulative_sales"),
        F.sum("revenue").over(upto).cast("decimal(38,2)").alias("cumulative_revenue"),
        F.sum("revenue").over(week).cast("decimal(38,2)").alias("revenue_7d"))


def product_rank_in_category(top_selling: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` best sellers of every category (as stored; NULL is one category)."""
    w = Window.partitionBy("category").orderBy(F.desc("total_sales"), F.desc_nulls_last("total_revenue"),
                                               F.asc("product_id"))
    return (top_selling.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("category", "rank", "product_id", "total_sales", "total_revenue"))


def promo_code_usage(transactions: DataFrame) -> DataFrame:
    """Per promo code as written: uses, buyers, mean discount, revenue of those transactions.

    A discount row is its own transaction's promo code and discount, so the
    discounts-to-transactions join reduces to the transactions that name a
    code: one aggregation, no join on transaction ids.
    """
    coded = transactions.where(F.col("promo_code_used").isNotNull())
    return coded.groupBy("promo_code_used").agg(
        F.count(F.lit(1)).alias("transactions"), F.countDistinct("customer_id").alias("customers"),
        F.avg(F.col("discount_applied").cast("double")).alias("avg_discount"),
        F.sum("purchase_amount_usd").cast(REVENUE).alias("revenue"))


def payment_shipping_mix(transactions: DataFrame) -> DataFrame:
    """Per (payment method, shipping type): transactions, revenue and share of all transactions."""
    g = transactions.groupBy("payment_method", "shipping_type").agg(
        F.count(F.lit(1)).alias("transactions"), F.sum("purchase_amount_usd").cast(REVENUE).alias("revenue"))
    total = transactions.agg(F.count(F.lit(1)).alias("_all"))
    return g.join(F.broadcast(total), how="inner").withColumn(
        "share", F.col("transactions") / F.col("_all")).drop("_all")


def location_sales(summary: DataFrame) -> DataFrame:
    """Per location, spelling variants of one place merged: customers, sales, revenue."""
    keyed = summary.withColumn("location_key", _location_key("location"))
    return keyed.groupBy("location_key").agg(
        F.count(F.lit(1)).alias("customers"), F.sum("total_transactions").cast("bigint").alias("sales"),
        F.sum("total_spent").cast(REVENUE).alias("revenue"))


def _location_key(c: str):
    """A place name compared without case or surrounding white space (Unicode NFC, lower case)."""
    return place_key(F.col(c))


def brand_sales(top_selling: DataFrame) -> DataFrame:
    """Per brand: products sold, sales, revenue and the best seller (ties to the smaller id)."""
    best = F.min_by("product_id", F.struct(-F.col("total_sales"), F.col("product_id")))
    return top_selling.groupBy("brand_name").agg(
        F.count(F.lit(1)).alias("products"), F.sum("total_sales").cast("bigint").alias("sales"),
        F.sum("total_revenue").cast(REVENUE).alias("revenue"), best.alias("top_product"))


def customer_first_last_purchase(transactions: DataFrame) -> DataFrame:
    """Per customer: first and last purchase, transactions, distinct products, active days."""
    return transactions.groupBy("customer_id").agg(
        F.min("purchase_date").alias("first_purchase"), F.max("purchase_date").alias("last_purchase"),
        F.count(F.lit(1)).alias("transactions"), F.countDistinct("product_id").alias("distinct_products"),
        F.countDistinct(F.to_date("purchase_date")).alias("active_days"))


def category_sales(transactions: DataFrame, products: DataFrame) -> DataFrame:
    """Per category as stored: distinct products sold, sales and revenue."""
    per_product = _sales_by(transactions, "product_id")
    j = per_product.join(products.select("product_id", "category"), "product_id")
    return j.groupBy("category").agg(
        F.count(F.lit(1)).alias("products_sold"), F.sum("total_sales").cast("bigint").alias("sales"),
        F.sum("total_revenue").cast(REVENUE).alias("revenue"))


def demographic_sales(summary: DataFrame) -> DataFrame:
    """Per (age, gender) as stored: buyers, sales and revenue."""
    return summary.groupBy("age", "gender").agg(
        F.count(F.lit(1)).alias("buyers"), F.sum("total_transactions").cast("bigint").alias("sales"),
        F.sum("total_spent").cast(REVENUE).alias("revenue"))


def interaction_breakdown(interactions: DataFrame) -> DataFrame:
    """Per stored interaction type: events, distinct users and distinct products."""
    return interactions.groupBy("interaction_type").agg(
        F.count(F.lit(1)).alias("events"), F.countDistinct("user_id").alias("users"),
        F.countDistinct("product_id").alias("products"))


def product_sales_over_time(transactions: DataFrame) -> DataFrame:
    """Per product and calendar month: sales and revenue."""
    month = F.date_trunc("month", "purchase_date").cast("timestamp_ntz")
    return transactions.groupBy("product_id", month.alias("month_start")).agg(
        F.count(F.lit(1)).alias("sales"), F.sum("purchase_amount_usd").cast(REVENUE).alias("revenue"))


def sales_cube(transactions: DataFrame) -> DataFrame:
    """Sales and revenue for all eight groupings of (period, payment method, shipping type)."""
    t = transactions.withColumn("period", period_column("purchase_date"))
    return (t.cube("period", "payment_method", "shipping_type")
            .agg(F.grouping_id("period", "payment_method", "shipping_type").cast("int").alias("grouping_mask"),
                 F.count(F.lit(1)).alias("sales"), F.sum("purchase_amount_usd").cast(REVENUE).alias("revenue"))
            .select("period", "payment_method", "shipping_type", "grouping_mask", "sales", "revenue"))


def customer_360(customers: DataFrame, transactions: DataFrame, interactions: DataFrame,
                 discounts: DataFrame) -> DataFrame:
    """One wide row per customer: attributes, purchases, interactions and discounts."""
    t = transactions.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("transactions"), F.sum("purchase_amount_usd").cast(REVENUE).alias("total_spent"),
        F.min("purchase_date").alias("first_purchase"), F.max("purchase_date").alias("last_purchase"),
        F.countDistinct("product_id").alias("distinct_products"))
    i = interactions.groupBy(F.col("user_id").alias("customer_id")).agg(F.count(F.lit(1)).alias("interactions"))
    d = discounts.groupBy("customer_id").agg(F.count(F.lit(1)).alias("discounts"))
    out = (customers.select("customer_id", "age", "gender", "location", "subscription_status")
           .join(t, "customer_id", "left").join(i, "customer_id", "left").join(d, "customer_id", "left"))
    return out.fillna(0, subset=["transactions", "distinct_products", "interactions", "discounts"]).select(
        "customer_id", "age", "gender", "location", "subscription_status", "transactions", "total_spent",
        "first_purchase", "last_purchase", "distinct_products", "interactions", "discounts")


def rfm_scores(transactions: DataFrame) -> DataFrame:
    """Recency, frequency and monetary value per customer, with quintile scores 1..5.

    A score's position p is a dense id in the score's order, computed by the
    distributed numbering (no single-task window over all customers).
    """
    per = staged(transactions.groupBy("customer_id").agg(
        F.max("purchase_date").alias("_last"), F.count(F.lit(1)).alias("frequency"),
        F.coalesce(F.sum("purchase_amount_usd"), F.lit(0)).cast(REVENUE).alias("monetary")))
    ref = per.agg((F.max("_last") + F.expr("INTERVAL 1 DAY")).alias("_ref"))
    per = per.join(F.broadcast(ref), how="inner")
    gap = ntz_micros(F.col("_ref")) - ntz_micros(F.col("_last"))
    per = per.select("customer_id", F.floor(gap / F.lit(86_400_000_000)).cast("int").alias("recency_days"),
                     "frequency", "monetary")
    n = per.agg(F.count(F.lit(1)).alias("_count"))
    scored = per
    for name, order in (("r_score", [F.col("recency_days").desc(), F.col("customer_id").asc()]),
                        ("f_score", [F.col("frequency").asc(), F.col("customer_id").asc()]),
                        ("m_score", [F.col("monetary").asc(), F.col("customer_id").asc()])):
        pos = assign_ids(scored, order, "_p")
        scored = pos.join(F.broadcast(n), how="inner").withColumn(
            name, (F.floor(F.lit(5) * (F.col("_p") - 1) / F.col("_count")) + 1).cast("int")).drop("_p", "_count")
    return scored.select("customer_id", "recency_days", "frequency", "monetary", "r_score", "f_score", "m_score")


def cohort_retention(transactions: DataFrame) -> DataFrame:
    """Customers active k months after the month of their first purchase, per cohort."""
    months = transactions.select("customer_id", F.trunc(F.to_date("purchase_date"), "month").alias("m")).distinct()
    first = months.groupBy("customer_id").agg(F.min("m").alias("cohort_month"))
    j = months.join(first, "customer_id").withColumn(
        "month_offset", F.months_between("m", "cohort_month").cast("int"))
    g = j.groupBy("cohort_month", "month_offset").agg(F.count(F.lit(1)).alias("active"))
    size = g.where(F.col("month_offset") == 0).select("cohort_month", F.col("active").alias("cohort_size"))
    return (g.join(size, "cohort_month")
            .select("cohort_month", "month_offset", "cohort_size", "active",
                    (F.col("active") / F.col("cohort_size")).alias("retention")))
