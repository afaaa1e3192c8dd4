"""Attribute history and latest-wins merges over successive deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storeline import model
from storeline.functions.clean import canonical_uuid, extract_price
from storeline.operators import entities as E
from storeline.operators.dedup import keep_first
from storeline.operators.sequence import with_previous

CUSTOMER_ATTRIBUTES = ("age", "gender", "location", "review_rating", "subscription_status",
                       "frequency_of_purchases")


def valid_customer_rows(customer_feed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Typed customer rows passing the NULL-key and length rules (values fitted), and the skipped rows."""
    typed = E.typed_customers(customer_feed).withColumn("_reason", E.customer_rule())
    skipped = typed.where(F.col("_reason").isNotNull()).select(
        F.col("_source_key").alias("source_key"), F.col("_reason").alias("reason"), *model.CUSTOMERS.columns, "delivered_at")
    ok = E._fit_all(typed.where(F.col("_reason").isNull()).select(*model.CUSTOMERS.columns, "delivered_at"),
                    model.CUSTOMERS.limits)
    return ok, skipped


def valid_product_rows(product_feed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Typed product rows with a valid id and no over-long value (values fitted), and the skipped rows."""
    typed = E.typed_products(product_feed).withColumn("_reason", E.product_rule())
    skipped = typed.where(F.col("_reason").isNotNull()).select(
        F.col("_source_key").alias("source_key"), F.col("_reason").alias("reason"), *model.PRODUCTS.columns, "delivered_at")
    ok = E._fit_all(typed.where(F.col("_reason").isNull()).select(*model.PRODUCTS.columns, "delivered_at"),
                    model.PRODUCTS.limits)
    return ok, skipped


def upsert_latest(stored: DataFrame | None, delivery: DataFrame, key: list[str], columns: list[str]) -> DataFrame:
    """Merge a delivery into a stored table: per key, the row with the latest ``delivered_at`` wins.

    Rows at the same ``delivered_at`` are resolved by ``columns`` ascending,
    NULLs last. An older delivery never replaces a newer row, so merging in
    any order, or merging the same delivery twice, gives the same table.
    """
    rows = delivery if stored is None else stored.unionByName(delivery)
    kept, _ = keep_first(rows, key, [("delivered_at", False)] + columns)
    return kept


def customer_observations(customer_feed: DataFrame) -> DataFrame:
    """Distinct (customer, delivery time, attributes) rows of valid customer deliveries."""
    rows, _ = valid_customer_rows(customer_feed)
    return rows.select("customer_id", *CUSTOMER_ATTRIBUTES, "delivered_at").distinct()


def versions_of(observations: DataFrame) -> DataFrame:
    """Every version of each customer's attributes with its validity interval, from observations."""
    prev = with_previous(observations, ["customer_id"], ["delivered_at", *CUSTOMER_ATTRIBUTES],
                         list(CUSTOMER_ATTRIBUTES))
    changed = ~F.col("_has_prev")
    for a in CUSTOMER_ATTRIBUTES:
        changed = changed | ~F.col(a).eqNullSafe(F.col("prev_" + a))
    versions = prev.where(changed).select("customer_id", *CUSTOMER_ATTRIBUTES,
                                          F.col("delivered_at").alias("valid_from"))
    # Versions are far fewer than delivered rows, so a per-customer window over them is small.
    w = Window.partitionBy("customer_id").orderBy("valid_from")
    return versions.select(
        "customer_id", F.row_number().over(w).cast("int").alias("version"), *CUSTOMER_ATTRIBUTES, "valid_from",
        F.lead("valid_from").over(w).alias("valid_to"),
        F.lead("valid_from").over(w).isNull().alias("is_current"))


def customer_history(customer_feed: DataFrame) -> DataFrame:
    """Every version of each customer's attributes with its validity interval."""
    return versions_of(customer_observations(customer_feed))


def merge_customer_history(observations: DataFrame, history: DataFrame, delivery: DataFrame
                           ) -> tuple[DataFrame, DataFrame]:
    """Merge one customer delivery into a stored history; returns (observations, history) after it.

    Only customers named in the delivery are recomputed: their stored
    observations plus the new rows give their versions (a late, older
    delivery may split a version, so observations are kept, not just
    versions); every other customer's versions are kept as they are.
    Merging the same delivery again changes nothing.
    """
    new_obs = customer_observations(delivery)
    touched = new_obs.select("customer_id").distinct()
    obs = observations.unionByName(new_obs).distinct()
    affected = obs.join(touched, "customer_id", "left_semi")
    kept = history.join(touched, "customer_id", "left_anti")
    return obs, kept.unionByName(versions_of(affected))


def product_price_history(product_feed: DataFrame) -> DataFrame:
    """Each change of a product's selling price across deliveries (the first price included)."""
    rows = product_feed.select(canonical_uuid("product_id").alias("product_id"), "delivered_at",
                               extract_price("selling_price").alias("selling_price")).where(
        F.col("product_id").isNotNull())
    prev = with_previous(rows, ["product_id"], ["delivered_at", "selling_price"], ["selling_price"])
    change = ~F.col("_has_prev") | ~F.col("selling_price").eqNullSafe(F.col("prev_selling_price"))
    return prev.where(change).select("product_id", F.col("delivered_at").alias("changed_at"),
                                     F.col("prev_selling_price").alias("old_price"),
                                     F.col("selling_price").alias("new_price"))
