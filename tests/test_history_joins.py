"""Purchases with what was in force at their time, and feeds without erased customers."""

from __future__ import annotations

from collections import Counter, defaultdict

from storeline import jobs
from storeline.operators import history as H
from storeline.plans import activity as A
from storeline.plans import key_requests as KR
from storeline.plans import warehouse as W
from storeline.session import fresh_dir
from storeline.sources.feeds import Feeds, load_feeds, read_table


def test_purchases_carry_what_was_in_force(spark, small):
    f = load_feeds(spark, small)
    prices, versions = defaultdict(list), defaultdict(list)
    for r in H.product_price_history(f.product).collect():
        prices[r["product_id"]].append((r["changed_at"], r["new_price"] is None, r["new_price"] or 0, r["new_price"]))
    for r in H.customer_history(f.customer).collect():
        versions[r["customer_id"]].append(r)
    want = []
    for r in A.typed_lines(f.activity).where("lower(trim(interaction_type)) = 'purchase'").collect():
        if r["event_time"] is None or r["user_id"] is None or r["pid"] is None:
            continue
        at = r["event_time"]
        price = max((p for p in prices[r["pid"]] if p[0] <= at), default=(None,))[-1]
        held = [v for v in versions[r["user_id"]] if v["valid_from"] <= at and (v["valid_to"] is None or v["valid_to"] > at)]
        who = (held[0]["version"], held[0]["age"], held[0]["gender"], held[0]["location"]) if held else (None,) * 4
        want.append((r["source_file"], r["line_no"], r["user_id"], r["pid"], at, price, *who))
    got = [tuple(r) for r in jobs.purchases_at_price(spark, small).collect()]
    assert Counter(got) == Counter(want) and len(got) > 100


def test_prices_of_one_moment_and_gaps(spark):
    """Made-up purchases: before any price, at the moment of two changes, and after the price went away."""
    feed = spark.createDataFrame(
        [(1, "0" * 32, " PURCHASE ", f"0{day}/01/2023 8:00", "f", day) for day in (1, 2, 3)],
        "user_id bigint, product_id string, interaction_type string, time_stamp string, source_file string, line_no bigint")
    feed = feed.selectExpr("*", "timestamp_ntz'2023-02-01' as delivered_at")
    product = A.typed_lines(feed).first()["pid"]
    prices = spark.sql(f"""select '{product}' product_id, changed_at, cast(new_price as decimal(10,2)) new_price from values
        (timestamp_ntz'2023-01-02 08:00:00', 5), (timestamp_ntz'2023-01-02 08:00:00', 7), (timestamp_ntz'2023-01-03 00:00:00', null)
        as t(changed_at, new_price)""")
    nobody = spark.createDataFrame([], "customer_id int, version int, age int, gender string, location string, "
                                       "valid_from timestamp_ntz, valid_to timestamp_ntz")
    got = {r["line_no"]: r for r in A.purchases_at_price(feed, prices, nobody).collect()}
    assert [got[day]["selling_price"] for day in (1, 2, 3)] == [None, 7, None]
    assert all(r["customer_version"] is None for r in got.values())


def test_erased_customers_stay_away(spark, small):
    store = jobs.loaded_store(spark, small)
    customers = [r[0] for r in store.read("customers").select("customer_id").orderBy("customer_id").limit(4).collect()]
    deleted, moved, stays, taker = customers
    requests = spark.createDataFrame(  # made-up requests
        [(1, "customer", "delete", str(deleted), None), (2, "customer", "rekey", str(moved), "900001"),
         (3, "customer", "delete", "900001", None), (4, "customer", "rekey", str(stays), "900002"),
         (5, "customer", "rekey", str(taker), str(stays)), (6, "customer", "delete", str(stays), None)],
        "request_id bigint, entity string, action string, old_key string, new_key string").selectExpr(
        "*", "timestamp_ntz'2024-02-01' as requested_at")
    feeds = {name: read_table(spark, small, name) for name in KR.CUSTOMER_COLUMNS}
    out = fresh_dir(spark, "feeds")
    counts = {r["feed"]: r for r in KR.erase_customers(store, requests, feeds, out).collect()}
    for name, column in KR.CUSTOMER_COLUMNS.items():
        left, gone = read_table(spark, out, name), feeds[name][column].isin(deleted, moved, taker)
        kept = feeds[name].where(~gone | feeds[name][column].isNull())
        assert left.exceptAll(kept).isEmpty() and kept.exceptAll(left).isEmpty()
        assert counts[name]["rows_erased"] == feeds[name].where(gone).count()
    again = fresh_dir(spark, "warehouse")
    W.load_warehouse(spark, Feeds(read_table(spark, out, "customer_feed"), read_table(spark, small, "product_feed"),
                                  read_table(spark, out, "activity_feed")), again)
    stored = {r[0] for r in jobs.TableStore(spark, again).read("customers").select("customer_id").collect()}
    assert stored == {r[0] for r in store.read("customers").select("customer_id").collect()} - {deleted, moved, taker}
