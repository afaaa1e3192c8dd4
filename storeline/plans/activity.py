"""Analyses of the raw activity feed itself: deliveries, lateness, funnels, sessions.

Lines are identified by (source_file, line_no). A line can arrive more than
once (exact copies, and re-sends a day or more later); analyses that count
lines take each line once, at its first arrival. Picking that arrival is a
``min_by`` aggregation, so it is combined map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeline.functions.clean import canonical_uuid, parse_event_time, strip_space
from storeline.operators.dedup import ntz_micros
from storeline.operators.sequence import sessionize

LINE_KEY = ("source_file", "line_no")
FEED_COLUMNS = ("user_id", "product_id", "interaction_type", "time_stamp", "source_file", "line_no", "delivered_at")


def first_arrivals(activity_feed: DataFrame) -> DataFrame:
    """Each (source_file, line_no) once: the row with the smallest ``delivered_at``.

    Rows of one line at the same delivery are copies, so any of them will do.
    """
    row = F.struct(*[F.col(c) for c in FEED_COLUMNS if c not in LINE_KEY])
    picked = activity_feed.groupBy(*LINE_KEY).agg(F.min_by(row, "delivered_at").alias("_r"))
    return picked.select(*[F.col(f"_r.{c}").alias(c) if c not in LINE_KEY else F.col(c) for c in FEED_COLUMNS])


def typed_lines(activity_feed: DataFrame) -> DataFrame:
    """First arrivals with parsed event time and canonical product id."""
    return first_arrivals(activity_feed).select(
        "*", parse_event_time("time_stamp").alias("event_time"), canonical_uuid("product_id").alias("pid"))


def duplicate_activity_lines(activity_feed: DataFrame) -> DataFrame:
    """Lines delivered more than once: copies, distinct deliveries, whether the copies agree."""
    content = F.struct("user_id", "product_id", "interaction_type", "time_stamp")
    return (activity_feed.groupBy(*LINE_KEY)
            .agg(F.count(F.lit(1)).alias("copies"), F.countDistinct("delivered_at").alias("deliveries"),
                 (F.min(content) == F.max(content)).alias("same_content"))
            .where(F.col("copies") >= 2))


def late_activity_report(activity_feed: DataFrame) -> DataFrame:
    """Per event day: lines, lines later than 1 hour / 1 day / 7 days, greatest lateness in minutes."""
    lines = typed_lines(activity_feed).where(F.col("event_time").isNotNull())
    late = ntz_micros(F.col("delivered_at")) - ntz_micros(F.col("event_time"))
    lines = lines.select(F.to_date("event_time").alias("event_day"), late.alias("_late"))
    hour = 3_600_000_000
    return lines.groupBy("event_day").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(F.col("_late") > hour, 1)).alias("late_over_1h"),
        F.count(F.when(F.col("_late") > 24 * hour, 1)).alias("late_over_1d"),
        F.count(F.when(F.col("_late") > 7 * 24 * hour, 1)).alias("late_over_7d"),
        F.floor(F.max("_late") / F.lit(60_000_000)).cast("bigint").alias("max_lateness_minutes"))


def repeat_purchases(activity_feed: DataFrame) -> DataFrame:
    """(user, product) pairs with 'Purchase' lines on two or more calendar days."""
    lines = typed_lines(activity_feed).where(
        (F.col("interaction_type") == "Purchase") & F.col("event_time").isNotNull()
        & F.col("user_id").isNotNull() & F.col("pid").isNotNull())
    return (lines.groupBy("user_id", F.col("pid").alias("product_id"))
            .agg(F.count(F.lit(1)).alias("purchases"), F.countDistinct(F.to_date("event_time")).alias("days"),
                 F.min("event_time").alias("first_purchase"), F.max("event_time").alias("last_purchase"))
            .where(F.col("days") >= 2))


def interaction_step(c: str = "interaction_type"):
    """The interaction type trimmed, lower-cased, with '_' read as a space."""
    return F.regexp_replace(F.lower(strip_space(c)), "_", " ")


def funnel_conversion(activity_feed: DataFrame) -> DataFrame:
    """Per product: distinct viewers, carters and buyers, and the two conversion rates."""
    lines = typed_lines(activity_feed).where(
        F.col("event_time").isNotNull() & F.col("user_id").isNotNull() & F.col("pid").isNotNull())
    steps = (lines.select(F.col("pid").alias("product_id"), "user_id", interaction_step().alias("step"))
             .where(F.col("step").isin("view", "add to cart", "purchase")).distinct())

    def users(step):
        return F.count(F.when(F.col("step") == step, 1))

    g = steps.groupBy("product_id").agg(users("view").alias("viewers"), users("add to cart").alias("carters"),
                                        users("purchase").alias("buyers"))
    return g.select("product_id", "viewers", "carters", "buyers",
                    F.when(F.col("viewers") > 0, F.col("carters") / F.col("viewers")).alias("view_to_cart"),
                    F.when(F.col("carters") > 0, F.col("buyers") / F.col("carters")).alias("cart_to_purchase"))


def sessions_of(lines: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Sessions of lines that are each there once: span, lines and products per user session."""
    dated = lines.select("user_id", parse_event_time("time_stamp").alias("event_time"),
                         canonical_uuid("product_id").alias("pid")).dropna(subset=["user_id", "event_time"])
    numbered = sessionize(dated, "user_id", "event_time", gap_minutes * 60_000_000)
    return numbered.groupBy("user_id", "session_no").agg(
        F.min("event_time").alias("session_start"), F.max("event_time").alias("session_end"),
        F.count(F.lit(1)).alias("events"), F.countDistinct("pid").alias("distinct_products"))


def user_sessions(activity_feed: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Per user session (split after more than ``gap_minutes`` of silence): span, lines, products."""
    return sessions_of(first_arrivals(activity_feed), gap_minutes)


def purchases_at_price(activity_feed: DataFrame, prices: DataFrame, customers: DataFrame) -> DataFrame:
    """Each purchase with the selling price and the customer's attributes in force when it happened.

    ``prices`` and ``customers`` are the histories of ``product_price_history`` and ``customer_history``. A product's
    price changes and a customer's versions are few, so they travel as one array per key. Purchases are joined
    to it by key alone, and the entry in force is picked in place. Without one, the columns are NULL.
    """
    bought = typed_lines(activity_feed).where(
        (F.lower(strip_space("interaction_type")) == "purchase") & F.col("event_time").isNotNull()
        & F.col("user_id").isNotNull() & F.col("pid").isNotNull()).select(
        *LINE_KEY, "user_id", F.col("pid").alias("product_id"), F.col("event_time").alias("purchase_date"))
    # of several changes at one time, the last in order of price counts, NULL after all others
    change = F.struct("changed_at", F.col("new_price").isNull().alias("none"), F.col("new_price").alias("selling_price"))
    changes = prices.groupBy("product_id").agg(F.collect_list(change).alias("changes"))
    version = F.struct(F.col("version").alias("customer_version"), "age", "gender", "location", "valid_from", "valid_to")
    versions = customers.groupBy(F.col("customer_id").cast("bigint").alias("user_id")).agg(F.collect_list(version).alias("versions"))
    at = F.col("purchase_date")
    price = F.array_max(F.filter("changes", lambda x: x["changed_at"] <= at))
    customer = F.array_max(F.filter("versions", lambda x: (x["valid_from"] <= at) & (x["valid_to"].isNull() | (x["valid_to"] > at))))
    return (bought.join(changes, "product_id", "left").join(versions, "user_id", "left")
            .withColumn("price", price).withColumn("customer", customer)
            .select(*LINE_KEY, "user_id", "product_id", "purchase_date", "price.selling_price",
                    *[f"customer.{x}" for x in ("customer_version", "age", "gender", "location")]))


def delivery_quality(activity_feed: DataFrame, customers: DataFrame) -> DataFrame:
    """Per delivered activity file: lines, repeated lines, and lines the load would refuse.

    ``copies`` counts rows beyond the first of each line number in the
    delivery; ``undated`` lines have no valid event time; ``invalid_product``
    lines carry a product id that is not a valid id; ``unknown_customer``
    lines name a customer the customers table does not hold. The customer
    check is one join with the accepted ids, flagged, so every line is kept.
    """
    known = customers.select(F.col("customer_id").cast("bigint").alias("_cid"), F.lit(True).alias("_known"))
    lines = activity_feed.join(known, activity_feed["user_id"] == known["_cid"], "left")
    return lines.groupBy("source_file", "delivered_at").agg(
        F.count(F.lit(1)).alias("lines"),
        (F.count(F.lit(1)) - F.countDistinct("line_no")).alias("copies"),
        F.count(F.when(parse_event_time("time_stamp").isNull(), 1)).alias("undated"),
        F.count(F.when(F.col("product_id").isNotNull() & canonical_uuid("product_id").isNull(), 1))
        .alias("invalid_product"),
        F.count(F.when(F.col("user_id").isNotNull() & F.col("_known").isNull(), 1)).alias("unknown_customer"))


def abandoned_carts(activity_feed: DataFrame, app_activity: DataFrame, products: DataFrame) -> DataFrame:
    """Products that users put in their cart, on the site or in the app, and bought in neither at that time or later.

    ``products`` gives each product's current name and price; carts with other products are left out.
    """
    site = typed_lines(activity_feed).select("user_id", F.col("pid").alias("product_id"), interaction_step().alias("step"), "event_time")
    app = app_activity.select("user_id", canonical_uuid("product_id").alias("product_id"), interaction_step().alias("step"),
                              F.col("event_time").cast("timestamp_ntz").alias("event_time"))
    events = site.unionByName(app).where("step in ('add to cart', 'purchase')").dropna()
    pair = ["user_id", "product_id"]
    bought = events.where("step = 'purchase'").groupBy(*pair).agg(F.max("event_time").alias("bought"))
    open_ = (events.where("step = 'add to cart'").join(bought, pair, "left")
             .where(F.col("bought").isNull() | (F.col("event_time") > F.col("bought"))))
    return (open_.groupBy(*pair).agg(F.count("*").alias("times_carted"), F.min("event_time").alias("first_carted"), F.max("event_time").alias("last_carted"))
            .join(products.select("product_id", "product_name", "selling_price"), "product_id")
            .select(*pair, "times_carted", "first_carted", "last_carted", "product_name", "selling_price"))
