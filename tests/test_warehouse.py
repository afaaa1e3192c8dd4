"""The stored warehouse: idempotent and resumable loads, pruned scans, audits and key requests."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from storeline import jobs, model
from storeline.operators import entities as E
from storeline.plans import estimates as X
from storeline.plans import key_requests as KR
from storeline.plans import warehouse as W
from storeline.session import fresh_dir
from storeline.sources.feeds import load_feeds, read_table
from storeline.sources.storage import TableStore, periods_overlapping, time_range_scan


@pytest.fixture(scope="module")
def loaded(spark, small):
    out = fresh_dir(spark, "test-warehouse")
    report = {r["table_name"]: (r["rows_written"], r["rows_rejected"])
              for r in W.load_warehouse(spark, load_feeds(spark, small), out).collect()}
    return TableStore(spark, out), report


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda row: tuple((v is None, str(v)) for v in row))


def test_report_matches_builders(spark, small, loaded):
    store, report = loaded
    f = load_feeds(spark, small)
    wh = E.build_warehouse(f.customer, f.product, f.activity)
    for name, df in wh.tables().items():
        assert report[name][0] == df.count(), name
    rejected = {r["table_name"]: r["count"] for r in wh.rejects.groupBy("table_name").count().collect()}
    for name in report:
        assert report[name][1] == rejected.get(name, 0), name


def test_rerun_is_idempotent(spark, small, loaded):
    store, report = loaded
    before = _rows(store.read("transactions").select(*model.TRANSACTIONS.columns))
    again = {r["table_name"]: (r["rows_written"], r["rows_rejected"])
             for r in W.load_warehouse(spark, load_feeds(spark, small), store.root).collect()}
    assert again == report
    assert _rows(store.read("transactions").select(*model.TRANSACTIONS.columns)) == before


def test_resume_equals_uninterrupted(spark, small, loaded):
    store, report = loaded
    out = fresh_dir(spark, "test-resume")
    feeds = load_feeds(spark, small)
    with pytest.raises(W.LoadInterrupted):
        W.load_warehouse(spark, feeds, out, interrupt_after=4)
    partial = TableStore(spark, out)
    assert not partial.has("interactions")
    resumed = {r["table_name"]: (r["rows_written"], r["rows_rejected"])
               for r in W.resume_load(spark, feeds, out).collect()}
    assert resumed == report
    for t in model.TABLES:
        assert _rows(partial.read(t.name).select(*t.columns)) == _rows(store.read(t.name).select(*t.columns))


def test_views_total_every_transaction(loaded):
    store, report = loaded
    totals = {r["view_name"]: r["total_count"] for r in W.view_report(store).collect()}
    assert totals == {"top_selling_products": report["transactions"][0],
                      "customer_sales_summary": report["transactions"][0]}


def test_time_range_scan_prunes_and_matches(loaded):
    store, _ = loaded
    start, end = dt.datetime(2023, 5, 15), dt.datetime(2023, 8, 1)
    assert periods_overlapping(start, end) == ["2023_q2", "2023_q3"]
    assert periods_overlapping(dt.datetime(2022, 12, 1), dt.datetime(2023, 2, 1)) == ["2023_q1", "old_data"]
    got = time_range_scan(store, start, end)
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "2023_q2" in plan
    every = store.read("transactions").select(*model.TRANSACTIONS.columns).where(
        (F.col("purchase_date") >= F.lit("2023-05-15").cast("timestamp_ntz"))
        & (F.col("purchase_date") < F.lit("2023-08-01").cast("timestamp_ntz")))
    assert _rows(got) == _rows(every)


def test_periods_are_half_open(spark):
    from storeline.sources.storage import period_column
    times = ["2023-01-01 00:00:00", "2023-03-31 23:59:00", "2023-04-01 00:00:00", "2024-01-01 00:00:00",
             "2022-12-31 23:59:00"]
    df = spark.createDataFrame([(t,) for t in times], "t string").select(
        F.col("t").cast("timestamp_ntz").alias("purchase_date"))
    assert [r[0] for r in df.select(period_column()).collect()] == [
        "2023_q1", "2023_q1", "2023_q2", "old_data", "old_data"]


def test_cascade_delete_accounts_for_every_removed_row(spark, small, loaded):
    store, _ = loaded
    copy = TableStore(spark, fresh_dir(spark, "test-delete"))
    W.load_warehouse(spark, load_feeds(spark, small), copy.root)
    before = copy.count("transactions")
    report = KR.cascade_delete(copy, read_table(spark, small, "key_requests")).collect()
    removed = sum(r["transactions_removed"] for r in report)
    assert copy.count("transactions") == before - removed
    assert all(r["transactions_removed"] == 0 for r in report if r["outcome"] != "deleted")


def test_estimates_within_bounds(spark, medium):
    activity = read_table(spark, medium, "activity_feed")
    est = {r["product_id"]: r["users_estimate"] for r in X.approx_distinct_users(activity).collect()}
    from storeline.functions.clean import canonical_uuid
    exact = {r["p"]: r["n"] for r in activity.select(canonical_uuid("product_id").alias("p"), "user_id")
             .where(F.col("p").isNotNull() & F.col("user_id").isNotNull())
             .groupBy("p").agg(F.countDistinct("user_id").alias("n")).collect()}
    assert est.keys() == exact.keys()
    rel = [abs(est[k] - exact[k]) / exact[k] for k in exact]
    assert max(rel) <= 0.10
    assert (sum(r * r for r in rel) / len(rel)) ** 0.5 <= 0.03


def test_quantiles_within_rank_error(spark, small):
    t = jobs.build_transactions(spark, small)
    got = {r["payment_method"]: r for r in X.approx_amount_quantiles(t).collect()}
    amounts = {}
    for r in t.where(F.col("purchase_amount_usd").isNotNull()).select("payment_method", "purchase_amount_usd").collect():
        amounts.setdefault(r[0], []).append(float(r[1]))
    import math
    for pm, values in amounts.items():
        values.sort()
        n = len(values)
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            target = math.ceil(q * n)
            v = got[pm][col]
            lo = values.index(v) + 1
            hi = n - values[::-1].index(v)
            assert lo - 0.01 * n <= target <= hi + 0.01 * n
