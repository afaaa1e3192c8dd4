"""Compacted tables and profiles that grow with each delivery, on small made-up tables and on the feeds."""

from __future__ import annotations

import datetime as dt
from collections import Counter

from pyspark.sql import functions as F

from storeline.plans import compaction as C
from storeline.plans import profile as P
from storeline.plans import warehouse as W
from storeline.plans.compaction import compact_warehouse
from storeline.session import fresh_dir
from storeline.sources.feeds import load_feeds
from storeline.sources.storage import TableStore, with_period, without

DAY = dt.datetime(2023, 5, 1), dt.datetime(2023, 5, 2)


def sales(spark, first, last):
    """Made-up transactions: a third belong to customer 1, and one in ten came on the first of May."""
    return with_period(spark.range(first, last).select(
        F.col("id").alias("transaction_id"), F.when(F.col("id") % 3 == 0, 1).otherwise(F.col("id") * 7919 % 1000).cast("int").alias("customer_id"),
        F.concat(F.lit("p"), F.col("id") % 50).alias("product_id"),
        F.expr("timestamp_ntz'2022-12-01 00:00:00' + make_dt_interval(int(id % 400))").alias("purchase_date"),
        F.expr("timestamp_ntz'2023-05-01 10:00:00' + make_dt_interval(int(id % 10))").alias("delivered_at")))


def test_compaction_keeps_visible_rows_and_lets_lookups_skip_files(spark):
    store, layout = TableStore(spark, fresh_dir(spark, "compaction")), W.layout_of("transactions")
    first, other = sales(spark, 1, 5001), spark.range(5)
    store.publish({"transactions": TableStore.entry_of([store.stage("transactions", first, **layout)], first.schema.json()),
                   "others": TableStore.entry_of([store.stage("others", other)], other.schema.json())})
    store.publish({"transactions": without(store.extended("transactions", sales(spark, 5001, 6001), **layout), "delivered_at", *DAY),
                   "others": store.extended("others", other)})
    columns = sorted(first.columns)
    before, next_id = Counter(store.read("transactions").select(*columns).collect()), W.next_id(store, "transactions", "transaction_id")

    report = {r["table_name"]: r for r in compact_warehouse(store, files=40).collect()}
    assert (report["transactions"]["rows_removed"], report["transactions"]["rows_kept"]) == (600, 5400)
    assert (report["others"]["files_after"], report["others"]["rows_kept"]) == (1, 10)
    assert Counter(store.read("transactions").select(*columns).collect()) == before
    assert store.count("transactions", withdrawn=True) == 5400
    assert W.next_id(store, "transactions", "transaction_id") == next_id

    ranges = store.read("transactions").groupBy("_metadata.file_path").agg(F.min("customer_id").alias("low"), F.max("customer_id").alias("high"))
    files, opened = ranges.agg(F.count("*"), F.count_if(F.lit(500).between(F.col("low"), F.col("high")))).first()
    assert files >= 40 and opened <= 10  # at most two in each of the five periods

    sequence = store.sequence()
    compact_warehouse(store, files=40)
    assert store.sequence() == sequence


def test_small_files_are_joined_without_a_shuffle(spark, monkeypatch):
    store, parts = TableStore(spark, fresh_dir(spark, "small-files")), [spark.range(i * 1000, i * 1000 + 1000, 1, 3) for i in range(4)]
    store.publish({"others": TableStore.entry_of([store.stage("others", x) for x in parts], parts[0].schema.json())})
    assert C.files_for(store.read("others")) == 1
    compact_warehouse(store)
    written = store.read("others")
    assert len(written.inputFiles()) == 1
    ids = [r[0] for r in written.collect()]
    assert sorted(ids) == list(range(4000))
    assert sum(b != a + 1 for a, b in zip(ids, ids[1:])) < 12  # the twelve old files follow each other whole; a shuffle would mix their rows
    monkeypatch.setattr(C, "FILE_BYTES", 1000)
    assert C.files_for(written) > 1


def test_profiles_of_deliveries_add_up(spark, odd):
    feeds = load_feeds(spark, odd).by_name()
    late = F.coalesce(F.col("delivered_at") >= F.lit("2023-06-01").cast("timestamp_ntz"), F.lit(True))
    store = TableStore(spark, fresh_dir(spark, "profiles"))
    P.profile_delivery(store, "early", {x: df.where(~late) for x, df in feeds.items()})
    for _ in range(2):  # the second time changes nothing
        found = P.profile_delivery(store, "late", {x: df.where(late) for x, df in feeds.items()})
    same_profile(found, P.feed_quality_profile(feeds))


def test_monthly_profiles_end_with_all_values(spark, odd):
    feeds = load_feeds(spark, odd).by_name()
    months = P.monthly_feed_profile(feeds)
    whole = months.groupBy("feed", "column_name").agg(
        *[F.sum(x).alias(x) for x in ("rows", "nulls", "blanks")], F.max("distinct_so_far").alias("distinct_values"),
        F.min("min_length").alias("min_length"), F.max("max_length").alias("max_length"))
    same_profile(whole, P.feed_quality_profile(feeds))


def same_profile(found, wanted):
    found, wanted = ({(r["feed"], r["column_name"]): r.asDict() for r in x.collect()} for x in (found, wanted))
    assert found.keys() == wanted.keys()
    for key, row in wanted.items():
        estimate, exact = found[key].pop("distinct_values"), row.pop("distinct_values")
        assert abs(estimate - exact) <= 1 + 0.05 * exact
        assert found[key] == row
