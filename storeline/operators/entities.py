"""The seven warehouse tables, built from the raw feeds.

Each builder returns ``(rows, rejects)``. ``rejects`` holds one row per
refused input row with ``table_name``, ``reason``, ``source_feed`` and
``source_key``; every refused row is counted once, under the first rule it
breaks. Parents are validated first and children are checked against the
*accepted* parents, so a refused customer also refuses their events.

Deliberate rules of the load, which downstream reports rely on:

* a transaction's amount, discount, promo code, payment method and shipping
  type are attributes of the *customer* row, repeated on each of their
  events, and a customer delivered twice doubles their events;
* every dated event becomes a transaction, whatever its interaction type;
* ``interactions.interaction_type`` holds the payment method;
* product categories are keyed by product id (one row per product);
* variant stock comes from ``quantity``, not ``stock``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storeline.session import broadcast_if_small, staged, together
from storeline import model
from storeline.functions.clean import (
    canonical_uuid, clean_decimal, clean_integer, clean_rating, extract_price, fit_length,
    is_valid_uuid, narrow_int, packed_uuid, parse_event_time, strip_space, too_long, unpacked_uuid,
)
from storeline.operators.dedup import keep_smallest
from storeline.operators.ids import number_in_time, number_parts_in_time

REJECT_COLUMNS = ("table_name", "reason", "source_feed", "source_key")
#: Stored beside the declared columns of rows that come from activity: when their line was delivered.
LINEAGE = "delivered_at"
#: Accepted product ids that are sent whole to every executor, 16 bytes each.
MOST_SENT_IDS = 5_000_000


@dataclass(frozen=True)
class LoadOptions:
    """Corrections to the load's deliberate rules; the defaults keep the rules as they are."""

    # Interactions carry the feed's interaction type instead of the payment method.
    interaction_type_from_feed: bool = False
    # Keep only activity lines whose interaction type (trimmed, lower-cased) is listed; None keeps all.
    event_types: tuple[str, ...] | None = None
    # One product category row per category name, its id the md5 of the name, instead of one per product.
    categories_by_name: bool = False
    # Read thousands commas in prices ('$1,299.00' gives 1299.00) instead of refusing the price.
    price_commas: bool = False
    # Promo code texts that mean "no code" (for example 'No'); they give no discount row.
    no_code_values: tuple[str, ...] = ()


DEFAULT_OPTIONS = LoadOptions()


def _first_reason(rules: list[tuple[str, Column]]) -> Column:
    """The name of the first rule whose condition holds, else NULL."""
    out = None
    for name, cond in rules:
        out = F.when(cond, F.lit(name)) if out is None else out.when(cond, F.lit(name))
    return out


def _any_too_long(limits: dict[str, int]) -> Column:
    cond = F.lit(False)
    for c, n in limits.items():
        cond = cond | too_long(c, n)
    return cond


def _fit_all(df: DataFrame, limits: dict[str, int]) -> DataFrame:
    return df.select(*[fit_length(c, limits[c]).alias(c) if c in limits else F.col(c) for c in df.columns])


def _rejects(df: DataFrame, table: str, feed: str, reason: Column | str, key: Column | str,
             lineage: bool = False) -> DataFrame:
    reason = F.lit(reason) if isinstance(reason, str) else reason
    key = F.col(key) if isinstance(key, str) else key
    return df.select(F.lit(table).alias("table_name"), reason.alias("reason"),
                     F.lit(feed).alias("source_feed"), key.cast("string").alias("source_key"), *_lineage(lineage))


def _lineage(wanted: bool) -> list[str]:
    return [LINEAGE] if wanted else []


# ---------------------------------------------------------------- customers

def typed_customers(customer_feed: DataFrame) -> DataFrame:
    """Customer feed rows typed as the warehouse stores them, plus ``delivered_at``."""
    return customer_feed.select(
        narrow_int("customer_id").alias("customer_id"),
        clean_integer("age").alias("age"),
        "gender", "location",
        clean_rating("review_rating").alias("review_rating"),
        "subscription_status", "frequency_of_purchases",
        "delivered_at",
        F.col("customer_id").cast("string").alias("_source_key"),
    )


def customer_rule() -> Column:
    """First breached row rule of a typed customer row: NULL key, then over-long text."""
    return _first_reason([("null_key", F.col("customer_id").isNull()),
                          ("too_long", _any_too_long(model.CUSTOMERS.limits))])


def build_customers(customer_feed: DataFrame, stage: bool = False) -> tuple[DataFrame, DataFrame]:
    """Customers: typed, one row per customer id, breaches quarantined."""
    typed = typed_customers(customer_feed).withColumn("_reason", customer_rule())
    cols = model.CUSTOMERS.columns
    bad = _rejects(typed.where(F.col("_reason").isNotNull()), "customers", "customer_feed",
                   F.col("_reason"), "_source_key")
    candidates = _fit_all(typed.where(F.col("_reason").isNull()).select(*cols), model.CUSTOMERS.limits)
    kept, dropped = keep_smallest(candidates, "customer_id", "customer_id", stage)
    dup = _rejects(dropped, "customers", "customer_feed", "duplicate_key", "customer_id")
    return kept, bad.unionByName(dup)


# ---------------------------------------------------------------- products

def typed_products(product_feed: DataFrame, options: LoadOptions = DEFAULT_OPTIONS) -> DataFrame:
    """Product feed rows typed as the warehouse stores them, plus raw id and ``delivered_at``."""
    return product_feed.select(
        canonical_uuid("product_id").alias("product_id"),
        "product_name", "brand_name", "category",
        extract_price("selling_price", options.price_commas).alias("selling_price"),
        clean_integer("quantity").alias("quantity"),
        "model_number",
        clean_decimal("shipping_weight", 10).alias("shipping_weight"),
        "product_url",
        clean_integer("stock").alias("stock"),
        "dimensions", "color",
        F.col("size_quantity_variant").alias("size"),
        "product_description",
        "delivered_at",
        F.col("product_id").alias("_source_key"),
    )


def product_rule() -> Column:
    return _first_reason([("invalid_id", F.col("product_id").isNull()),
                          ("too_long", _any_too_long(model.PRODUCTS.limits))])


def build_products(product_feed: DataFrame, options: LoadOptions = DEFAULT_OPTIONS, stage: bool = False
                   ) -> tuple[DataFrame, DataFrame]:
    """Products: canonical ids, parsed numbers, one row per product, breaches quarantined."""
    typed = typed_products(product_feed, options).withColumn("_reason", product_rule())
    cols = model.PRODUCTS.columns
    bad = _rejects(typed.where(F.col("_reason").isNotNull()), "products", "product_feed",
                   F.col("_reason"), "_source_key")
    candidates = _fit_all(typed.where(F.col("_reason").isNull()).select(*cols, "_source_key"),
                          model.PRODUCTS.limits)
    kept, dropped = keep_smallest(candidates, "product_id", "_source_key", stage)
    dup = _rejects(dropped, "products", "product_feed", "duplicate_key", "_source_key")
    return kept.select(*cols), bad.unionByName(dup)


def build_product_categories(products: DataFrame, by_name: bool = False) -> DataFrame:
    """One row per product: its id as category id and its category text (NULL kept).

    With ``by_name``, one row per category name instead, keyed by the md5 of
    the name (products without a category give no row).
    """
    if by_name:
        names = products.select(F.col("category").alias("category_name")).where(
            F.col("category_name").isNotNull()).distinct()
        return names.select(F.md5("category_name").alias("category_id"), "category_name")
    return products.select(F.col("product_id").alias("category_id"),
                           F.col("category").alias("category_name")).distinct()


def build_product_variants(products: DataFrame) -> DataFrame:
    """Size, colour and stock per product; NULLs become 'Unknown', 'Unknown' and 0."""
    return (products.select("product_id", "size", "color", F.col("quantity").alias("stock_quantity"))
            .fillna({"size": "Unknown", "color": "Unknown", "stock_quantity": 0})
            .distinct())


# ---------------------------------------------------------------- activity

def typed_activity(activity_feed: DataFrame) -> DataFrame:
    """Every activity line typed, with its file position; ``purchase_date`` NULL when unparsable."""
    return activity_feed.select(
        narrow_int("user_id").alias("customer_id"),
        F.col("product_id").alias("product_id_raw"),
        canonical_uuid("product_id").alias("product_id"),
        parse_event_time("time_stamp").alias("purchase_date"),
        "interaction_type",
        F.concat_ws(":", "source_file", F.col("line_no").cast("string")).alias("_source_key"),
        LINEAGE,
    )


ACTIVITY_EVENT_COLUMNS = ("customer_id", "product_id_raw", "product_id", "purchase_date", "interaction_type")


def activity_events(activity_feed: DataFrame, keep_source: bool = False,
                    event_types: tuple[str, ...] | None = None) -> DataFrame:
    """Dated activity lines: customer, raw and canonical product id, event time, type.

    Repeated and re-sent lines are kept; lines without a valid time are left
    out. With ``event_types``, only lines whose interaction type (trimmed,
    lower-cased) is one of them are kept.
    """
    cols = list(ACTIVITY_EVENT_COLUMNS) + (["_source_key", LINEAGE] if keep_source else [])
    events = typed_activity(activity_feed).where(F.col("purchase_date").isNotNull())
    if event_types is not None:
        events = events.where(F.lower(strip_space("interaction_type")).isin(*[t.lower() for t in event_types]))
    return events.select(*cols)


def undated_rejects(activity_feed: DataFrame, lineage: bool = False) -> DataFrame:
    """Activity lines without a valid time, reported under transactions."""
    typed = typed_activity(activity_feed).where(F.col("purchase_date").isNull())
    return _rejects(typed, "transactions", "activity_feed", "no_valid_time", "_source_key", lineage)


def purchase_attributes(customer_feed: DataFrame) -> DataFrame:
    """Per customer feed row, the purchase attributes each of their events takes."""
    return customer_feed.select(
        F.col("customer_id").alias("_cid"),
        clean_decimal("purchase_amount_usd", 10).alias("purchase_amount_usd"),
        "payment_method", "shipping_type", "promo_code_used",
        clean_decimal("discount_applied", 5).alias("discount_applied"),
    )


@dataclass(frozen=True)
class Warehouse:
    """The tables of one load, with the rows each refused."""
    customers: DataFrame
    products: DataFrame
    transactions: DataFrame
    interactions: DataFrame
    discounts: DataFrame
    product_categories: DataFrame
    product_variants: DataFrame
    rejects: DataFrame

    def tables(self) -> dict[str, DataFrame]:
        return {t.name: getattr(self, t.name) for t in model.TABLES}


def joined_activity(activity_feed: DataFrame, customer_feed: DataFrame, customers: DataFrame,
                    products: DataFrame, options: LoadOptions = DEFAULT_OPTIONS) -> DataFrame:
    """Dated events left-joined to every customer feed row of their customer, with parent checks.

    Adds ``_c_ok`` / ``_p_ok``: whether the customer / product id is an
    accepted parent, and ``_bad_id``: whether the line names a product by an
    id that isn't valid. The customer side is one join: the (small) feed
    attributes carry the accepted flag. Accepted product ids go to the events
    while there are few enough of them, so the large event table is shuffled
    once, by customer, with its product ids as 16 bytes.
    """
    accepted_c = customers.select(F.col("customer_id").alias("_acid"), F.lit(True).alias("_c_ok"))
    attrs = purchase_attributes(customer_feed)
    attrs = attrs.join(accepted_c, attrs["_cid"] == accepted_c["_acid"], "left").drop("_acid")
    accepted_p = broadcast_if_small(staged(products.select(packed_uuid("product_id").alias("_apid"), F.lit(True).alias("_p_ok")), "ids"),
                                    MOST_SENT_IDS)
    events = activity_events(activity_feed, keep_source=True, event_types=options.event_types)
    events = events.withColumn("_bad_id", _invalid_raw_id()).withColumn("product_id", packed_uuid("product_id")).drop("product_id_raw")
    checked = events.join(accepted_p, events["product_id"] == accepted_p["_apid"], "left").drop("_apid")
    joined = checked.join(attrs, checked["customer_id"] == attrs["_cid"], "left").drop("_cid")
    return joined.withColumn("product_id", unpacked_uuid("product_id")).fillna(False, subset=["_c_ok", "_p_ok"])


def _invalid_raw_id() -> Column:
    return F.col("product_id_raw").isNotNull() & ~F.coalesce(is_valid_uuid("product_id_raw"), F.lit(False))


def transaction_rule() -> Column:
    return _first_reason([
        ("invalid_id", F.col("_bad_id")),
        ("null_key", F.col("customer_id").isNull() | F.col("product_id").isNull()),
        ("unknown_customer", ~F.col("_c_ok")),
        ("unknown_product", ~F.col("_p_ok")),
        ("too_long", _any_too_long(model.TRANSACTIONS.limits)),
    ])


def interaction_rule(type_column: str = "payment_method") -> Column:
    return _first_reason([
        ("invalid_id", F.col("_bad_id")),
        ("unknown_customer", F.col("customer_id").isNotNull() & ~F.col("_c_ok")),
        ("unknown_product", F.col("product_id").isNotNull() & ~F.col("_p_ok")),
        ("too_long", too_long(type_column, model.INTERACTIONS.limits["interaction_type"])),
    ])


TRANSACTION_ORDER = ("purchase_date", "customer_id", "product_id", "purchase_amount_usd", "payment_method",
                     "shipping_type", "promo_code_used", "discount_applied")
INTERACTION_ORDER = ("timestamp", "user_id", "product_id", "interaction_type")


def numbered_facts(rows: DataFrame, order: tuple[str, ...], id_col: str, start: int | Column = 1) -> DataFrame:
    """Transactions or interactions numbered densely by ``order``: time, customer, product and the rest.

    Product ids are sorted and shuffled as 16 bytes, which have the order of their text.
    """
    packed = rows.withColumn("product_id", packed_uuid("product_id"))
    return number_in_time(packed, order, id_col, start).withColumn("product_id", unpacked_uuid("product_id"))


def numbered_activity(joined: DataFrame, activity_feed: DataFrame, options: LoadOptions = DEFAULT_OPTIONS,
                      first_transaction: int = 1, first_interaction: int = 1) -> DataFrame:
    """Joined activity, staged with the ids of the transactions and interactions that it gives.

    Both are ordered by time and customer first, so one shuffle serves them. Only refused rows keep the place of their line.
    """
    type_column = "interaction_type" if options.interaction_type_from_feed else "payment_method"
    sale, contact = transaction_rule().isNull(), interaction_rule(type_column).isNull()

    def fitted(columns: tuple[str, ...], limits: dict[str, int]) -> list[str | Column]:
        return [fit_length(x, limits[x]).asc_nulls_last() if x in limits else x for x in columns]

    by = ("purchase_date", "customer_id")
    limit = model.INTERACTIONS.limits["interaction_type"]
    rows = joined.select(*TRANSACTION_ORDER, *(["interaction_type"] if options.interaction_type_from_feed else []), LINEAGE, "_bad_id", "_c_ok", "_p_ok",
                         F.when(~(sale & contact), F.col("_source_key")).alias("_source_key"))
    numbered = number_parts_in_time(rows.withColumn("product_id", packed_uuid("product_id")), activity_events(activity_feed), {
        "transaction_id": (sale, fitted(TRANSACTION_ORDER, model.TRANSACTIONS.limits), first_transaction),
        "interaction_id": (contact, fitted((*by, "product_id", type_column), {type_column: limit}), first_interaction)}, by)
    return numbered.withColumn("product_id", unpacked_uuid("product_id"))


def transactions_from(joined: DataFrame, start: int | Column = 1, numbered: bool = True, lineage: bool = False
                      ) -> tuple[DataFrame, DataFrame]:
    """Accepted transactions, numbered densely from ``start``, and the refused joined rows.

    With ``numbered=False`` the id column is NULL: analyses that never read
    it skip the numbering (a sort of the fact). Ids given by ``numbered_activity``
    stay. With ``lineage``, both keep the delivery time of their activity line.
    """
    known = [x for x in joined.columns if x == "transaction_id"]
    marked = joined.withColumn("_reason", transaction_rule())
    rejects = _rejects(marked.where(F.col("_reason").isNotNull()), "transactions", "activity_feed",
                       F.col("_reason"), "_source_key", lineage)
    ok = _fit_all(marked.where(F.col("_reason").isNull()).select(*known, *TRANSACTION_ORDER, *_lineage(lineage)),
                  model.TRANSACTIONS.limits)
    if known:
        pass
    elif numbered:
        ok = numbered_facts(ok, TRANSACTION_ORDER, "transaction_id", start)
    else:
        ok = ok.withColumn("transaction_id", F.lit(None).cast("bigint"))
    return ok.select(*model.TRANSACTIONS.columns, *_lineage(lineage)), rejects


def interactions_from(joined: DataFrame, start: int | Column = 1, type_from_feed: bool = False,
                      numbered: bool = True, lineage: bool = False) -> tuple[DataFrame, DataFrame]:
    """Accepted interactions, numbered densely (ids NULL with ``numbered=False``), and refused rows.

    The type is the joined payment method, or with ``type_from_feed`` the
    feed's own interaction type. Ids given by ``numbered_activity`` stay.
    """
    known = [x for x in joined.columns if x == "interaction_id"]
    type_column = "interaction_type" if type_from_feed else "payment_method"
    marked = joined.withColumn("_reason", interaction_rule(type_column))
    rejects = _rejects(marked.where(F.col("_reason").isNotNull()), "interactions", "activity_feed",
                       F.col("_reason"), "_source_key", lineage)
    ok = marked.where(F.col("_reason").isNull()).select(
        *known, F.col("purchase_date").alias("timestamp"), F.col("customer_id").alias("user_id"), "product_id",
        fit_length(type_column, model.INTERACTIONS.limits["interaction_type"]).alias("interaction_type"), *_lineage(lineage))
    if known:
        pass
    elif numbered:
        ok = numbered_facts(ok, INTERACTION_ORDER, "interaction_id", start)
    else:
        ok = ok.withColumn("interaction_id", F.lit(None).cast("bigint"))
    return ok.select(*model.INTERACTIONS.columns, *_lineage(lineage)), rejects


def build_discounts(transactions: DataFrame, no_code_values: tuple[str, ...] = ()) -> DataFrame:
    """The promo code and discount of every transaction that names a code ('No' included).

    Delivery times are kept where the transactions have them. Texts listed in ``no_code_values`` (compared exactly) count as no code.
    """
    coded = transactions.where(F.col("promo_code_used").isNotNull())
    if no_code_values:
        coded = coded.where(~F.col("promo_code_used").isin(*no_code_values))
    return coded.select(*model.DISCOUNTS.columns, *_lineage(LINEAGE in transactions.columns))


def build_warehouse(customer_feed: DataFrame, product_feed: DataFrame, activity_feed: DataFrame,
                    checkpoint_joined: bool = True, options: LoadOptions = DEFAULT_OPTIONS,
                    numbered: bool = True, lineage: bool = False) -> Warehouse:
    """All seven tables and the rejects of one load, as DataFrames (nothing written).

    The joined events feed both transactions and interactions; they are
    staged once so the join is not recomputed, and so a lost executor
    re-reads them instead of re-running the join.
    """
    # The join, the rejects, the stored tables and the views all read customers and products.
    (customers, c_rej), (products, p_rej) = together(
        lambda: build_customers(customer_feed, checkpoint_joined), lambda: build_products(product_feed, options, checkpoint_joined))
    joined = joined_activity(activity_feed, customer_feed, customers, products, options)
    if checkpoint_joined:
        joined = numbered_activity(joined, activity_feed, options) if numbered else staged(joined, "joined")
    (transactions, t_rej), (interactions, i_rej) = together(
        lambda: transactions_from(joined, numbered=numbered, lineage=lineage),
        lambda: interactions_from(joined, type_from_feed=options.interaction_type_from_feed, numbered=numbered, lineage=lineage))
    rejects = (undated_rejects(activity_feed, lineage).unionByName(t_rej).unionByName(i_rej)
               .unionByName(c_rej, allowMissingColumns=True).unionByName(p_rej, allowMissingColumns=True))
    return Warehouse(customers, products, transactions, interactions,
                     build_discounts(transactions, options.no_code_values),
                     build_product_categories(products, options.categories_by_name),
                     build_product_variants(products), rejects)
