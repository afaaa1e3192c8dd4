"""Runnable jobs: each takes a SparkSession and a feed folder and returns a DataFrame.

The feed folder holds the shop's raw feeds as Parquet tables (see
``storeline.sources.feeds``). Jobs that need a stored warehouse load one
into a fresh folder below the session's shared checkpoint folder first.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeline.functions.clean import (
    canonical_uuid, clean_decimal, clean_integer, clean_rating, extract_price, is_valid_uuid,
    narrow_int, parse_event_time,
)
from storeline import model
from storeline.operators import entities as E
from storeline.operators import history as H
from storeline.operators import integrity as I
from storeline.operators import keys as K
from storeline.operators.ids import assign_ids
from storeline.plans import activity as A
from storeline.plans import deliveries as D
from storeline.plans import estimates as X
from storeline.plans import handover as HO
from storeline.plans import key_requests as KR
from storeline.plans import learning as L
from storeline.plans import marts as M
from storeline.plans import profile as P
from storeline.plans import warehouse as W
from storeline.session import fresh_dir, staged
from storeline.sources.feeds import load_feeds, read_table
from storeline.sources.storage import TableStore
from storeline.sources.storage import time_range_scan as time_range_read


# ------------------------------------------------------------ shared steps

def _customers_products(spark: SparkSession, root: str):
    f = load_feeds(spark, root)
    customers, _ = E.build_customers(f.customer)
    products, _ = E.build_products(f.product)
    return f, customers, products


def _transactions(spark: SparkSession, root: str, numbered: bool = True):
    """Feeds, customers, products and transactions of a feed folder (ids only when ``numbered``)."""
    f, customers, products = _customers_products(spark, root)
    joined = E.joined_activity(f.activity, f.customer, customers, products)
    transactions, _ = E.transactions_from(staged(joined) if numbered else joined, numbered=numbered)
    return f, customers, products, transactions


def _sales(spark: SparkSession, root: str) -> DataFrame:
    """Accepted transactions without ids, for analyses that never read the id."""
    return _transactions(spark, root, numbered=False)[3]


def _top_selling(spark: SparkSession, root: str, ordered: bool = False) -> DataFrame:
    _, _, products, transactions = _transactions(spark, root, numbered=False)
    return M.top_selling_products(transactions, products, ordered=ordered)


def _summary(spark: SparkSession, root: str) -> DataFrame:
    _, customers, _, transactions = _transactions(spark, root, numbered=False)
    return M.customer_sales_summary(customers, transactions)


def _stored(spark: SparkSession, name: str, rows: DataFrame, rejects: DataFrame) -> DataFrame:
    """The rows of one table from a fresh store, which also keeps the refused rows with their reasons."""
    return W.store_with_rejects(TableStore(spark, fresh_dir(spark, name)), name, rows, rejects)


# ------------------------------------------------------------ column cleaning

def _distinct_texts(pairs: list[tuple[DataFrame, str]]) -> DataFrame:
    parts = [df.select(F.lit(c).alias("source_column"), F.col(c).alias("raw_text")).distinct() for df, c in pairs]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def clean_integers(spark: SparkSession, root: str) -> DataFrame:
    """Integer text of age, quantity and stock, with the 32-bit integer each gives (or NULL)."""
    f = load_feeds(spark, root)
    texts = _distinct_texts([(f.customer, "age"), (f.product, "quantity"), (f.product, "stock")])
    return texts.withColumn("value", clean_integer("raw_text"))


def clean_ratings(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct review rating text and the stored rating it gives."""
    f = load_feeds(spark, root)
    return (f.customer.select(F.col("review_rating").alias("raw_text")).distinct()
            .withColumn("review_rating", clean_rating("raw_text")))


def clean_decimals(spark: SparkSession, root: str) -> DataFrame:
    """Amount, weight and discount text with the two-place decimal each gives (or NULL)."""
    f = load_feeds(spark, root)
    precision = {"purchase_amount_usd": 10, "shipping_weight": 10, "discount_applied": 5}
    texts = _distinct_texts([(f.customer, "purchase_amount_usd"), (f.product, "shipping_weight"),
                             (f.customer, "discount_applied")])
    value = None
    for col, p in precision.items():
        v = clean_decimal("raw_text", p).cast("decimal(10,2)")
        value = F.when(F.col("source_column") == col, v) if value is None else value.when(
            F.col("source_column") == col, v)
    return texts.withColumn("value", value)


def parse_event_times(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct event time text and the time it parses to (NULL unless an exact match)."""
    activity = read_table(spark, root, "activity_feed")
    return (activity.select(F.col("time_stamp").alias("raw_text")).distinct()
            .withColumn("purchase_date", parse_event_time("raw_text")))


def extract_prices(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct selling price text and the price read from it."""
    product = read_table(spark, root, "product_feed")
    return (product.select(F.col("selling_price").alias("raw_text")).distinct()
            .withColumn("selling_price", extract_price("raw_text")))


def normalize_uuids(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct written product id, its canonical form and whether it is valid."""
    ids = None
    for name in ("product_feed", "activity_feed", "lookup_pairs"):
        part = read_table(spark, root, name).select(F.col("product_id").alias("raw_text")).where(
            F.col("raw_text").isNotNull())
        ids = part if ids is None else ids.unionByName(part)
    return ids.distinct().select("raw_text", canonical_uuid("raw_text").alias("canonical"),
                                 is_valid_uuid("raw_text").alias("valid"))


# ------------------------------------------------------------ tables

def activity_events(spark: SparkSession, root: str) -> DataFrame:
    """Dated activity lines, typed."""
    return E.activity_events(read_table(spark, root, "activity_feed"))


def build_customers(spark: SparkSession, root: str) -> DataFrame:
    """Customers: typed, one row per customer id, rows breaking keys or length limits quarantined."""
    return _stored(spark, "customers", *E.build_customers(read_table(spark, root, "customer_feed")))


def build_products(spark: SparkSession, root: str) -> DataFrame:
    """Products: canonical ids, parsed prices and numbers, one row per product, bad rows quarantined."""
    return _stored(spark, "products", *E.build_products(read_table(spark, root, "product_feed")))


def build_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Transactions: dated events with their customer's purchase attributes, validated and numbered."""
    f, customers, products = _customers_products(spark, root)
    joined = staged(E.joined_activity(f.activity, f.customer, customers, products))
    accepted, refused = E.transactions_from(joined)
    return _stored(spark, "transactions", accepted, refused.unionByName(E.undated_rejects(f.activity)))


def build_interactions(spark: SparkSession, root: str) -> DataFrame:
    """Interactions: the joined events with looser key rules, the payment method as type."""
    f, customers, products = _customers_products(spark, root)
    joined = staged(E.joined_activity(f.activity, f.customer, customers, products))
    return _stored(spark, "interactions", *E.interactions_from(joined))


def build_discounts(spark: SparkSession, root: str) -> DataFrame:
    """Discounts: promo code and discount of every transaction that names a code."""
    return E.build_discounts(_transactions(spark, root)[3])


def build_product_categories(spark: SparkSession, root: str) -> DataFrame:
    """Product categories, one row per product keyed by its id."""
    return E.build_product_categories(build_products(spark, root))


def build_product_variants(spark: SparkSession, root: str) -> DataFrame:
    """Size, colour and stock per product, with defaults for missing values."""
    return E.build_product_variants(build_products(spark, root))


def assign_activity_ids(spark: SparkSession, root: str, start: int = 1) -> DataFrame:
    """Every dated activity row with a dense, repeatable id from ``start``."""
    events = E.activity_events(read_table(spark, root, "activity_feed"))
    return assign_ids(events, ["purchase_date", "customer_id", "product_id", "product_id_raw", "interaction_type"],
                      "row_id", start)


# ------------------------------------------------------------ views and marts

def top_selling_products(spark: SparkSession, root: str) -> DataFrame:
    """The top-selling products view: sales and revenue per product, most sold first."""
    return _top_selling(spark, root, ordered=True)


def entry_top_sellers(spark: SparkSession, root: str) -> DataFrame:
    """From the raw feeds straight to products ranked by number of sales."""
    return _top_selling(spark, root, ordered=True)


def customer_sales_summary(spark: SparkSession, root: str) -> DataFrame:
    """The customer sales summary view: transactions, spend and rating per buyer."""
    return _summary(spark, root)


def top_k_products(spark: SparkSession, root: str) -> DataFrame:
    """The ten best-selling products with their rank."""
    return M.top_k_products(_top_selling(spark, root), 10)


def preview_tables(spark: SparkSession, root: str) -> DataFrame:
    """Five rows each of customers, products and transactions, smallest keys first."""
    _, customers, products, transactions = _transactions(spark, root)
    return M.preview_tables(customers, products, transactions)


def daily_sales(spark: SparkSession, root: str) -> DataFrame:
    """Transactions, buyers and revenue per calendar day."""
    return M.daily_sales(_sales(spark, root))


def running_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Cumulative and trailing seven-day revenue and sales per day."""
    return M.running_revenue(M.daily_sales(_sales(spark, root)))


def product_rank_in_category(spark: SparkSession, root: str) -> DataFrame:
    """The three best-selling products of every category."""
    return M.product_rank_in_category(_top_selling(spark, root))


def promo_code_usage(spark: SparkSession, root: str) -> DataFrame:
    """Uses, buyers, mean discount and revenue per promo code as written."""
    return M.promo_code_usage(_sales(spark, root))


def payment_shipping_mix(spark: SparkSession, root: str) -> DataFrame:
    """Transactions, revenue and share per payment method and shipping type."""
    return M.payment_shipping_mix(_sales(spark, root))


def location_sales(spark: SparkSession, root: str) -> DataFrame:
    """Buyers, sales and revenue per place, spelling variants of one place merged."""
    return M.location_sales(_summary(spark, root))


def brand_sales(spark: SparkSession, root: str) -> DataFrame:
    """Products sold, sales, revenue and best seller per brand."""
    return M.brand_sales(_top_selling(spark, root))


def customer_first_last_purchase(spark: SparkSession, root: str) -> DataFrame:
    """First and last purchase, transactions, products and active days per customer."""
    return M.customer_first_last_purchase(_sales(spark, root))


def category_sales(spark: SparkSession, root: str) -> DataFrame:
    """Products sold, sales and revenue per category."""
    _, _, products, transactions = _transactions(spark, root, numbered=False)
    return M.category_sales(transactions, products)


def demographic_sales(spark: SparkSession, root: str) -> DataFrame:
    """Buyers, sales and revenue per age and gender."""
    return M.demographic_sales(_summary(spark, root))


def interaction_breakdown(spark: SparkSession, root: str) -> DataFrame:
    """Events, users and products per stored interaction type."""
    f, customers, products = _customers_products(spark, root)
    joined = E.joined_activity(f.activity, f.customer, customers, products)
    return M.interaction_breakdown(E.interactions_from(joined, numbered=False)[0])


def product_sales_over_time(spark: SparkSession, root: str) -> DataFrame:
    """Sales and revenue per product and calendar month."""
    return M.product_sales_over_time(_sales(spark, root))


def sales_cube(spark: SparkSession, root: str) -> DataFrame:
    """Sales and revenue for all groupings of period, payment method and shipping type."""
    return M.sales_cube(_sales(spark, root))


def customer_360(spark: SparkSession, root: str) -> DataFrame:
    """One wide row per customer: attributes, purchases, interactions and discounts."""
    f, customers, products = _customers_products(spark, root)
    joined = staged(E.joined_activity(f.activity, f.customer, customers, products))
    transactions, _ = E.transactions_from(joined, numbered=False)
    interactions, _ = E.interactions_from(joined, numbered=False)
    return M.customer_360(customers, transactions, interactions, E.build_discounts(transactions))


def rfm_scores(spark: SparkSession, root: str) -> DataFrame:
    """Recency, frequency and monetary value per customer with quintile scores."""
    return M.rfm_scores(_sales(spark, root))


def cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    """Monthly retention of customers by the month of their first purchase."""
    return M.cohort_retention(_sales(spark, root))


# ------------------------------------------------------------ activity feed analyses

def duplicate_activity_lines(spark: SparkSession, root: str) -> DataFrame:
    """Activity lines delivered more than once, and whether the copies agree."""
    return A.duplicate_activity_lines(read_table(spark, root, "activity_feed"))


def late_activity_report(spark: SparkSession, root: str) -> DataFrame:
    """How late activity lines arrive after their event, per event day."""
    return A.late_activity_report(read_table(spark, root, "activity_feed"))


def repeat_purchases(spark: SparkSession, root: str) -> DataFrame:
    """Customer and product pairs bought on two or more days, from the feed's purchases."""
    return A.repeat_purchases(read_table(spark, root, "activity_feed"))


def funnel_conversion(spark: SparkSession, root: str) -> DataFrame:
    """View, add-to-cart and purchase funnel per product."""
    return A.funnel_conversion(read_table(spark, root, "activity_feed"))


def user_sessions(spark: SparkSession, root: str) -> DataFrame:
    """User sessions split after thirty minutes of silence."""
    return A.user_sessions(read_table(spark, root, "activity_feed"))


def purchases_at_price(spark: SparkSession, root: str) -> DataFrame:
    """Each purchase with the selling price and the customer's attributes in force when it happened."""
    f = load_feeds(spark, root)
    return A.purchases_at_price(f.activity, H.product_price_history(f.product), H.customer_history(f.customer))


# ------------------------------------------------------------ integrity and profiles

def duplicate_keys(spark: SparkSession, root: str) -> DataFrame:
    """Key values that two or more candidate rows hold, before the duplicate rule."""
    f = load_feeds(spark, root)
    return I.duplicate_keys(f.customer, f.product)


def null_keys(spark: SparkSession, root: str) -> DataFrame:
    """Rows with a NULL key column per table, before quarantine."""
    f, customers, products = _customers_products(spark, root)
    joined = E.joined_activity(f.activity, f.customer, customers, products)
    return I.null_keys(f.customer, f.product, joined)


def orphan_rows(spark: SparkSession, root: str) -> DataFrame:
    """Child rows whose foreign key has no accepted parent, per foreign key."""
    f, customers, products = _customers_products(spark, root)
    joined = staged(E.joined_activity(f.activity, f.customer, customers, products))
    transactions, _ = E.transactions_from(joined)
    return I.orphan_rows(joined, customers, products, transactions, E.build_product_variants(products),
                         E.build_discounts(transactions))


def overlong_values(spark: SparkSession, root: str) -> DataFrame:
    """Feed values longer than the column they fill."""
    return I.overlong_values(load_feeds(spark, root).by_name())


def reject_report(spark: SparkSession, root: str) -> DataFrame:
    """Every refused feed row with its target table and the first rule it broke."""
    f = load_feeds(spark, root)
    return E.build_warehouse(f.customer, f.product, f.activity, numbered=False).rejects


def feed_quality_profile(spark: SparkSession, root: str) -> DataFrame:
    """Rows, NULLs, blanks, distinct values and text lengths per feed column."""
    return P.feed_quality_profile(load_feeds(spark, root).by_name())


def monthly_feed_profile(spark: SparkSession, root: str) -> DataFrame:
    """NULLs, blanks, lengths, and new distinct values of each feed column by month of delivery."""
    return P.monthly_feed_profile(load_feeds(spark, root).by_name())


def variant_profile(spark: SparkSession, root: str) -> DataFrame:
    """Count, minimum and maximum of variant size, colour and stock, as text."""
    return P.variant_profile(E.build_product_variants(build_products(spark, root)))


# ------------------------------------------------------------ history and merges

def customer_history(spark: SparkSession, root: str) -> DataFrame:
    """Every version of each customer's attributes with its validity interval."""
    return D.merge_history(TableStore(spark, fresh_dir(spark, "history")), read_table(spark, root, "customer_feed"))


def product_price_history(spark: SparkSession, root: str) -> DataFrame:
    """Each change of a product's selling price across deliveries."""
    return H.product_price_history(read_table(spark, root, "product_feed"))


def upsert_customers(spark: SparkSession, root: str) -> DataFrame:
    """Current customers: each customer's latest valid delivery."""
    return D.merge_customers(TableStore(spark, fresh_dir(spark, "customers")), read_table(spark, root, "customer_feed"))


def upsert_products(spark: SparkSession, root: str) -> DataFrame:
    """Current products: each product's latest valid delivery, whatever form its id took."""
    return D.merge_products(TableStore(spark, fresh_dir(spark, "products")), read_table(spark, root, "product_feed"))


# ------------------------------------------------------------ stored warehouse

def loaded_store(spark: SparkSession, root: str) -> TableStore:
    """A fresh store below the shared folder holding the load of the feeds at ``root``."""
    store = TableStore(spark, fresh_dir(spark, "warehouse"))
    W.load_warehouse(spark, load_feeds(spark, root), store.root)
    return store


def load_warehouse(spark: SparkSession, root: str) -> DataFrame:
    """Load the feeds into a fresh store; rows written and rejected per table."""
    return W.load_warehouse(spark, load_feeds(spark, root), fresh_dir(spark, "warehouse"))


def reset_warehouse(spark: SparkSession, root: str) -> DataFrame:
    """Empty a loaded warehouse, ready for a fresh load; rows before and after per table and view."""
    return W.reset_warehouse(loaded_store(spark, root))


def resume_load(spark: SparkSession, root: str) -> DataFrame:
    """A load stopped after three tables (the fourth written, not published), then run again."""
    out = fresh_dir(spark, "warehouse")
    feeds = load_feeds(spark, root)
    try:
        W.load_warehouse(spark, feeds, out, interrupt_after=3)
    except W.LoadInterrupted:
        pass
    return W.resume_load(spark, feeds, out)


def quarter_partition_write(spark: SparkSession, root: str) -> DataFrame:
    """Transactions stored under quarter periods, read back: rows and time span per period."""
    store = TableStore(spark, fresh_dir(spark, "quarters"))
    W.store_transactions(store, _transactions(spark, root)[3])
    return W.quarter_partition_report(store)


def time_range_scan(spark: SparkSession, root: str) -> DataFrame:
    """Stored transactions from 2023-05-15 up to 2023-08-01, reading only the periods that hold them."""
    store = TableStore(spark, fresh_dir(spark, "quarters"))
    W.store_transactions(store, _transactions(spark, root)[3])
    return time_range_read(store, dt.datetime(2023, 5, 15), dt.datetime(2023, 8, 1))


def refresh_sales_views(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild both stored sales views of a loaded warehouse: rows and total count per view."""
    return W.refresh_sales_views(loaded_store(spark, root))


def integrity_audit(spark: SparkSession, root: str) -> DataFrame:
    """Every key, NULL, orphan and length rule checked on the stored tables."""
    return I.audit(W.stored_tables(loaded_store(spark, root)))


def customer_product_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Transactions of the (customer, product) pairs in the lookup requests, each once."""
    transactions = _transactions(spark, root)[3]
    pairs = read_table(spark, root, "lookup_pairs").select(
        narrow_int("customer_id").alias("customer_id"), canonical_uuid("product_id").alias("product_id"))
    return (transactions.join(pairs.dropna().distinct(), ["customer_id", "product_id"], "left_semi")
            .select(*model.TRANSACTIONS.columns))


# ------------------------------------------------------------ key requests

def cascade_delete(spark: SparkSession, root: str) -> DataFrame:
    """Delete requests on a freshly loaded warehouse, as its references allow."""
    return KR.cascade_delete(loaded_store(spark, root), read_table(spark, root, "key_requests"))


def cascade_update(spark: SparkSession, root: str) -> DataFrame:
    """Re-key requests on a freshly loaded warehouse, where nothing blocks them."""
    return KR.cascade_update(loaded_store(spark, root), read_table(spark, root, "key_requests"))


def apply_key_requests(spark: SparkSession, root: str) -> DataFrame:
    """All key requests in order with every child following; rows per table afterwards."""
    return KR.apply_key_requests(loaded_store(spark, root), read_table(spark, root, "key_requests"))


def erase_customers(spark: SparkSession, root: str) -> DataFrame:
    """Feeds rewritten without the customers that requests delete; rows before, erased and left per feed."""
    feeds = {name: read_table(spark, root, name) for name in KR.CUSTOMER_COLUMNS}
    return KR.erase_customers(loaded_store(spark, root), read_table(spark, root, "key_requests"), feeds, fresh_dir(spark, "feeds"))


def export_customer_data(spark: SparkSession, root: str) -> DataFrame:
    """A copy of all rows about each customer who asked to be deleted; rows per customer and source."""
    store = loaded_store(spark, root)
    raw = {name: read_table(spark, root, name) for name in HO.RAW_SOURCES}
    return HO.export_customer_data(store, read_table(spark, root, "key_requests"), raw)


def blocking_references(spark: SparkSession, root: str) -> DataFrame:
    """Customers and products that interactions or variants refer to, with those counts."""
    return KR.blocking_references(loaded_store(spark, root))


def rekey_chain_resolution(spark: SparkSession, root: str) -> DataFrame:
    """Final key of every re-keyed key, following chains of requests; cycles flagged."""
    return K.rekey_chains(read_table(spark, root, "key_requests"))


# ------------------------------------------------------------ estimates and learned jobs

def approx_distinct_users(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct users per product."""
    return X.approx_distinct_users(read_table(spark, root, "activity_feed"))


def approx_amount_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Median, 90th and 99th percentile purchase amount per payment method."""
    return X.approx_amount_quantiles(_sales(spark, root))


def approx_heavy_products(spark: SparkSession, root: str) -> DataFrame:
    """Products drawing at least one percent of all activity."""
    return X.heavy_products(read_table(spark, root, "activity_feed"))


def market_basket_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Product pairs bought together by one customer on one day, with support, confidence, lift."""
    return X.market_basket_pairs(_sales(spark, root))


def customer_segments(spark: SparkSession, root: str) -> DataFrame:
    """Five customer segments by recency, frequency and spend (k-means)."""
    return L.customer_segments(M.rfm_scores(_sales(spark, root)))


def subscription_propensity(spark: SparkSession, root: str) -> DataFrame:
    """Probability of an active subscription per odd-id customer, learned on even ids."""
    f = load_feeds(spark, root)
    return L.subscription_propensity(E.build_customers(f.customer)[0], customer_360(spark, root), f.activity)


def product_recommendations(spark: SparkSession, root: str) -> DataFrame:
    """Ten recommended products per user from views, carts and purchases (ALS)."""
    return L.product_recommendations(read_table(spark, root, "activity_feed"), build_products(spark, root))


def demand_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Purchases expected of each product in the four weeks from 2024 on, next to its stock."""
    return L.demand_forecast(read_table(spark, root, "activity_feed"), build_products(spark, root))


def abandoned_carts(spark: SparkSession, root: str) -> DataFrame:
    """Products left in carts and never bought afterwards, with today's name and price."""
    return A.abandoned_carts(read_table(spark, root, "activity_feed"), read_table(spark, root, "app_activity"), upsert_products(spark, root))


def delivery_quality(spark: SparkSession, root: str) -> DataFrame:
    """Per delivered activity file: lines, copies and lines the load would refuse."""
    f = load_feeds(spark, root)
    return A.delivery_quality(f.activity, E.build_customers(f.customer)[0])
