"""Successive customer and product deliveries merged into stored tables.

Merging deliveries in any order, or one of them twice, leaves the same tables. Rows that break a rule replace
nothing; they are stored with their reason in a table of their own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeline import model
from storeline.operators import history as H
from storeline.sources.storage import TableStore

CUSTOMERS, PRODUCTS = "current_customers", "current_products"
HISTORY, OBSERVATIONS = "customer_history", "customer_observations"
SKIPPED = "_skipped"


def merge_customers(store: TableStore, customer_feed: DataFrame) -> DataFrame:
    """Merge a delivery into the stored current customers; each customer's latest valid row wins."""
    return _merge(store, CUSTOMERS, *H.valid_customer_rows(customer_feed), "customer_id", model.CUSTOMERS.columns)


def merge_products(store: TableStore, product_feed: DataFrame) -> DataFrame:
    """Merge a delivery into the stored current products; each product's latest valid row wins."""
    return _merge(store, PRODUCTS, *H.valid_product_rows(product_feed), "product_id", model.PRODUCTS.columns)


def merge_history(store: TableStore, customer_feed: DataFrame) -> DataFrame:
    """Merge a delivery into the stored versions of each customer's attributes."""
    if store.has(HISTORY):
        seen, versions = H.merge_customer_history(store.read(OBSERVATIONS), store.read(HISTORY), customer_feed)
    else:
        seen = H.customer_observations(customer_feed)
        versions = H.versions_of(seen)
    _publish(store, {OBSERVATIONS: seen, HISTORY: versions})
    return store.read(HISTORY)


def _merge(store: TableStore, name: str, rows: DataFrame, skipped: DataFrame, key: str, columns) -> DataFrame:
    stored = store.read(name) if store.has(name) else None
    # Copies of a skipped row are counted within its delivery, so the same delivery again adds none.
    skipped = skipped.groupBy(*skipped.columns).agg(F.count("*").alias("copies"))
    if store.has(name + SKIPPED):
        both = store.read(name + SKIPPED).unionByName(skipped)
        skipped = both.groupBy(*[c for c in both.columns if c != "copies"]).agg(F.max("copies").alias("copies"))
    _publish(store, {name: H.upsert_latest(stored, rows, [key], list(columns)), name + SKIPPED: skipped})
    return store.read(name)


def _publish(store: TableStore, tables: dict[str, DataFrame]) -> None:
    store.publish({name: TableStore.entry_of([store.stage(name, df)], df.schema.json()) for name, df in tables.items()})
