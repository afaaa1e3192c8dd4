"""Deliveries merged into stored tables, publications that never overwrite, and tables written to a database."""

from __future__ import annotations

import uuid

import pytest
from pyspark.sql import functions as F

from storeline.operators import history as H
from storeline.plans import deliveries as D
from storeline.session import fresh_dir
from storeline.sources.feeds import load_feeds
from storeline.sources.storage import TableStore


def _rows(df):
    return sorted(map(str, df.collect()))


def test_merges_do_not_depend_on_order_or_repeats(spark, odd):
    feed = load_feeds(spark, odd).customer
    middle = feed.agg(F.percentile_approx(F.col("delivered_at").cast("timestamp"), 0.5)).first()[0]
    early = feed.where(F.col("delivered_at").cast("timestamp") <= F.lit(middle))
    late = feed.exceptAll(early)
    results = []
    for parts in ([feed], [late, early, late]):
        store = TableStore(spark, fresh_dir(spark, "merge"))
        for part in parts:
            D.merge_customers(store, part)
            D.merge_history(store, part)
        results.append([_rows(store.read(x)) for x in (D.CUSTOMERS, D.CUSTOMERS + D.SKIPPED, D.HISTORY)])
    assert results[0] == results[1]
    assert results[0][2] == _rows(H.customer_history(feed))
    refused = store.read(D.CUSTOMERS + D.SKIPPED).agg(F.coalesce(F.sum("copies"), F.lit(0))).first()[0]
    assert refused == H.valid_customer_rows(feed)[1].count()


def test_a_publication_never_replaces_another(spark, monkeypatch):
    store = TableStore(spark, fresh_dir(spark, "publish"))
    store.reset("t", spark.range(0).schema)
    before = store.manifest()
    store.reset("t", spark.range(0).schema)
    monkeypatch.setattr(store, "manifest", lambda: before)  # as a writer that read the manifest too early
    with pytest.raises(Exception, match="exist"):
        store.publish({})
