"""Changes to a loaded warehouse end with the tables of a load of the changed feeds."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from threading import Thread

import pytest
from pyspark.sql import functions as F

from storeline import model
from storeline.functions.clean import canonical_uuid
from storeline.plans import key_requests as KR
from storeline.plans import warehouse as W
from storeline.session import fresh_dir
from storeline.sources.feeds import Feeds, load_feeds
from storeline.sources.storage import StoreChanged, TableStore

IDS = {"transaction_id", "interaction_id", "delivered_at", "period"}
DAY = dt.datetime(2023, 5, 15), dt.datetime(2023, 5, 16)


def bag(df, columns):
    return Counter(tuple(r) for r in df.select(*columns).collect())


def facts(store, name="transactions"):
    return bag(store.read(name), model.TABLE_BY_NAME[name].columns)


def assert_same_tables(store, other, ids=False):
    """All tables, both views and the refused rows, without ids unless asked."""
    for name in (*model.TABLE_BY_NAME, *model.VIEW_NAMES, W.REJECTS):
        columns = [c for c in other.read(name).columns if ids and c.endswith("_id") or c not in IDS]
        assert bag(store.read(name), columns) == bag(other.read(name), columns), name


def new_store(spark, feeds=None):
    store = TableStore(spark, fresh_dir(spark, "test-updates"))
    if feeds:
        W.load_warehouse(spark, feeds, store.root)
    return store


@pytest.fixture(scope="module")
def feeds(spark, small):
    return load_feeds(spark, small)


@pytest.fixture(scope="module")
def full(spark, feeds):
    return new_store(spark, feeds)


def test_a_load_notices_filtered_feeds(spark, feeds, full):
    early = F.col("delivered_at") < F.lit("2023-07-01").cast("timestamp_ntz")
    store = new_store(spark, Feeds(feeds.customer, feeds.product, feeds.activity.where(early)))
    assert store.count("transactions") < full.count("transactions")
    W.load_warehouse(spark, feeds, store.root)
    assert_same_tables(store, full, ids=True)
    sequence = store.sequence()
    W.load_warehouse(spark, feeds, store.root)
    assert store.sequence() == sequence


def test_two_appends_at_once_both_arrive(spark, feeds, full):
    late = feeds.activity.where(F.col("delivered_at") >= F.lit("2023-10-01").cast("timestamp_ntz"))
    store = new_store(spark, Feeds(feeds.customer, feeds.product, feeds.activity.join(late.select("source_file", "delivered_at").distinct(),
                                                                                      ["source_file", "delivered_at"], "left_anti")))
    half = F.crc32(F.concat("source_file", F.col("delivered_at").cast("string")).cast("binary")) % 2 == 0
    errors = []

    def append(rows):
        try:
            W.append_activity(store, feeds.customer, rows)
        except Exception as error:
            errors.append(error)

    threads = [Thread(target=append, args=(late.where(x),)) for x in (half, ~half)]
    for thread in threads:
        thread.start()
    for thread in threads:
        thread.join()
    assert not errors
    assert_same_tables(store, full)
    ids = sorted(x[0] for x in facts(store))
    assert ids == list(range(1, len(ids) + 1))
    with pytest.raises(StoreChanged):
        store.publish({}, after=store.sequence() - 1)


REQUEST = "request_id bigint, entity string, action string, old_key string, new_key string"


def test_blocked_requests_may_cascade_later_and_counts_are_kept(spark, feeds):
    store = new_store(spark, feeds)
    user = store.read("interactions").where("user_id is not null").first()["user_id"]
    requests = spark.createDataFrame([(1, "customer", "delete", str(user), None)], REQUEST)
    assert [r["outcome"] for r in KR.cascade_delete(store, requests).collect()] == ["blocked"]
    held = store.read("transactions").where(F.col("customer_id") == user).count()
    assert held
    KR.apply_key_requests(store, requests)
    assert store.read("transactions").where(F.col("customer_id") == user).isEmpty()
    for _ in range(2):
        assert [tuple(r)[3:5] for r in KR.cascade_delete(store, requests).collect()] == [("deleted", held)]
    assert "delivered_at" in store.read("transactions").columns


def test_requests_that_change_no_transaction_leave_its_files_as_they_are(spark, small):
    feeds = load_feeds(spark, small)
    idle, busy = (r[0] for r in feeds.activity.join(feeds.customer, F.col("user_id") == F.col("customer_id"), "left_semi")
                  .groupBy("user_id").count().orderBy("count", "user_id").limit(2).collect())
    store = TableStore(spark, fresh_dir(spark, "idle"))
    W.load_warehouse(spark, Feeds(feeds.customer, feeds.product, feeds.activity.where(F.col("user_id") != idle)), store.root)
    before, rows = {x: store.entry(x)["segments"] for x in model.TABLE_BY_NAME}, facts(store)

    def delete(number, key):
        return spark.createDataFrame([(number, "customer", "delete", str(key), None, dt.datetime(2024, 2, 1))],
                                     "request_id bigint, entity string, action string, old_key string, new_key string, requested_at timestamp_ntz")

    assert [r["outcome"] for r in KR.cascade_delete(store, delete(1, idle)).collect()] == ["deleted"]
    assert {x for x in before if store.entry(x)["segments"] != before[x]} == {"customers", "products"}
    assert store.read("customers").where(F.col("customer_id") == idle).isEmpty() and facts(store) == rows
    KR.apply_key_requests(store, delete(2, busy))
    assert store.entry("transactions")["segments"] != before["transactions"]
    assert store.read("transactions").where(F.col("customer_id") == busy).isEmpty()
    assert store.read("discounts").where(F.col("customer_id") == busy).isEmpty()
