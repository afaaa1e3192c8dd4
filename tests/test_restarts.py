"""Loads, appends and key requests that are repeated, or that follow each other in any order."""

from __future__ import annotations

from pyspark.sql import functions as F

from storeline import jobs, model
from storeline.operators.components import connected_components
from storeline.plans import key_requests as KR
from storeline.plans import warehouse as W
from storeline.session import fresh_dir
from storeline.sources.feeds import Feeds, load_feeds
from storeline.sources.storage import TableStore

REQUEST = "request_id bigint, entity string, action string, old_key string, new_key string"


def _report(df):
    return {r["table_name"]: tuple(r)[1:] for r in df.collect()}


def test_components_of_long_chains_and_loops(spark):
    edges = [(i, i + 1) for i in range(1, 150)] + [(200, 201), (300, 300), (5, 5), (None, 7)]
    found = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(edges, "a int, b int")).collect()}
    assert found == {i: 1 for i in range(1, 151)} | {200: 200, 201: 200, 300: 300}
    assert connected_components(spark.createDataFrame([], "a int, b int")).count() == 0


def test_load_append_load_gives_the_first_result_again(spark, small):
    feeds = load_feeds(spark, small)
    last = feeds.activity.agg(F.max("source_file")).first()[0]
    first = Feeds(feeds.customer, feeds.product, feeds.activity.where(F.col("source_file") != last))
    out = fresh_dir(spark, "test-reload")
    before = _report(W.load_warehouse(spark, first, out))
    store = TableStore(spark, out)
    W.append_activity(store, feeds.customer, feeds.activity.where(F.col("source_file") == last))
    assert store.count("transactions") > before["transactions"][0]
    assert _report(W.load_warehouse(spark, first, out)) == before
    assert W.run_key(spark, feeds) == W.run_key(spark, load_feeds(spark, small))


def test_requests_apply_once_and_views_follow(spark, small):
    store = jobs.loaded_store(spark, small)
    gone, moved = (r[0] for r in store.read("customer_sales_summary").orderBy("customer_id").select("customer_id").take(2))
    requests = spark.createDataFrame([(1, "customer", "delete", str(gone), None),
                                      (2, "customer", "rekey", str(moved), str(gone))], REQUEST)
    age = store.read("customers").where(F.col("customer_id") == moved).first()["age"]
    once = _report(KR.apply_key_requests(store, requests))
    assert _report(KR.apply_key_requests(store, requests)) == once
    view = {r["customer_id"]: r["age"] for r in store.read("customer_sales_summary").collect()}
    assert moved not in view and view[gone] == age
    assert store.read(KR.OUTCOMES).count() == 2


def test_reset_leaves_empty_tables(spark, small):
    store = jobs.loaded_store(spark, small)
    rows = {r["table_name"]: r for r in W.reset_warehouse(store).collect()}
    assert rows.keys() == {t.name for t in model.TABLES} | set(model.VIEW_NAMES)
    assert all(r["rows_after"] == 0 for r in rows.values()) and rows["transactions"]["rows_before"] > 0
