"""Custom operators against brute-force Python on small rows built here (values made up for the tests)."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from storeline.operators import entities as E
from storeline.operators.dedup import expand_counts, keep_first, keep_smallest
from storeline.operators.ids import assign_ids, number_in_time, number_parts_in_time
from storeline.sources.feeds import load_feeds


def _sort_key(row):
    return tuple((v is None, v if v is not None else 0) for v in row)


def test_assign_ids_dense_and_layout_free(spark):
    rnd = random.Random(3)
    # One hot key holds a third of the rows, with many identical copies, plus NULLs.
    rows = [(1, "a")] * 300 + [(rnd.choice([None, 2, 3, 4]), rnd.choice([None, "b", "c"])) for _ in range(600)]
    df = spark.createDataFrame(rows, "k int, v string")
    expected = sorted(rows, key=_sort_key)
    for parts in (1, 7):
        got = assign_ids(df.repartition(parts), ["k", "v"], "id", start=5).collect()
        assert sorted(r["id"] for r in got) == list(range(5, 5 + len(rows)))
        by_id = [(r["k"], r["v"]) for r in sorted(got, key=lambda r: r["id"])]
        assert by_id == expected


def test_keep_first_and_dropped(spark):
    rows = [(1, "b"), (1, "a"), (1, "a"), (1, None), (2, None), (2, None), (None, "x"), (None, "y")]
    df = spark.createDataFrame(rows, "k int, v string")
    kept, dropped = keep_first(df, ["k"], ["k", "v"])
    assert sorted(kept.collect(), key=_sort_key) == sorted([(1, "a"), (2, None), (None, "x")], key=_sort_key)
    assert sorted(dropped.collect(), key=_sort_key) == sorted(
        [(1, "b"), (1, "a"), (1, None), (2, None), (None, "y")], key=_sort_key)


def test_keep_first_descending_time(spark):
    t0 = dt.datetime(2023, 1, 1)
    rows = [(1, t0, "old"), (1, t0 + dt.timedelta(days=1), "new"), (2, t0, "z"), (2, t0, "a")]
    df = spark.createDataFrame(rows, "k int, at timestamp_ntz, v string")
    kept, _ = keep_first(df, ["k"], [("at", False), "v"])
    assert sorted((r["k"], r["v"]) for r in kept.collect()) == [(1, "new"), (2, "a")]


@pytest.mark.parametrize("stage", [False, True])
def test_keep_smallest_equals_keep_first(spark, stage):
    rows = [(1, None, "x"), (1, "b", "y"), (1, "b", "y"), (1, "a", "z"), (1, "a", "z"), (2, None, None), (2, None, None), (None, "c", "x"), (None, "d", None)]
    df = spark.createDataFrame(rows, "k int, v string, source string")
    kept, dropped = keep_smallest(df, "k", "source", stage)
    want_kept, want_dropped = keep_first(df, ["k"], df.columns)
    assert kept.columns == df.columns and Counter(kept.collect()) == Counter(want_kept.collect())
    assert Counter(dropped.collect()) == Counter(want_dropped.select("source").collect())


def test_products_are_shuffled_whole_only_once(spark, small):
    kept, _ = E.build_products(load_feeds(spark, small).product)
    assert kept._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1


def test_expand_counts(spark):
    df = spark.createDataFrame([("a", 3), ("b", 0), ("c", 250_001)], "v string, n long")
    got = expand_counts(df, "n").groupBy("v").count().collect()
    assert sorted((r["v"], r["count"]) for r in got) == [("a", 3), ("c", 250_001)]


def _brute_sessions(rows, gap):
    out = {}
    for user in {u for u, _ in rows}:
        times = sorted(t for u, t in rows if u == user)
        n, prev = 0, None
        for t in times:
            if prev is None or (t - prev) > gap:
                n += 1
            out.setdefault((user, t), n)
            prev = t
    return out


def _replay(requests, stored, blocked, cascade_all):
    state = {k: k for k in stored}
    out = {}
    for rid, action, old, new in sorted(requests):
        if old is None or (action == "rekey" and new is None):
            out[rid] = "invalid"
        elif old not in state:
            out[rid] = "unknown"
        elif action == "rekey" and new in state:
            out[rid] = "conflict"
        elif not cascade_all and old in blocked:
            out[rid] = "blocked"
        elif action == "delete":
            state.pop(old)
            out[rid] = "deleted"
        else:
            state[new] = state.pop(old)
            out[rid] = "rekeyed"
    return out


def test_history_merge_equals_rebuild(spark, small):
    from storeline.operators import history as H
    from storeline.sources.feeds import read_table
    feed = read_table(spark, small, "customer_feed")
    cut = F.col("delivered_at") < F.lit("2023-06-01").cast("timestamp_ntz")
    early, late = feed.where(cut), feed.where(~cut)
    obs = H.customer_observations(early)
    hist = H.versions_of(obs)
    # Deliver the later rows in two parts, the second part older than the first.
    mid = F.col("delivered_at") < F.lit("2023-10-01").cast("timestamp_ntz")
    for part in (late.where(~mid), late.where(mid), late.where(mid)):
        obs, hist = H.merge_customer_history(obs, hist, part)
    rebuilt = H.customer_history(feed)
    assert sorted(map(_sort_key, hist.collect())) == sorted(map(_sort_key, rebuilt.collect()))


def test_numbering_in_time_equals_general_numbering(spark):
    """A third of the rows at one time, NULL and extreme integers, copies, and NULLs in the other columns."""
    at = F.timestamp_seconds(F.lit(1_700_000_000) + F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 97 * 60)).cast("timestamp_ntz")
    n = F.when(F.col("id") % 11 == 0, None).when(F.col("id") % 13 == 0, 2**31 - 1).when(F.col("id") % 17 == 0, -2**31).otherwise(F.col("id") % 501).cast("int")
    rows = spark.range(6000).select(at.alias("at"), n.alias("n"), F.when(F.col("id") % 5 != 0, F.col("id") % 7).alias("v"))
    order = ["at", "n", "v"]
    for start, slots in ((1, 50), (8, 1)):
        got = number_in_time(rows, order, "row_id", start, slots)
        want = assign_ids(rows, order, "row_id", start)
        assert got.columns == want.columns
        assert sorted(map(tuple, got.collect()), key=lambda r: r[0]) == sorted(map(tuple, want.collect()), key=lambda r: r[0])
    assert number_in_time(rows.limit(0), order, "row_id").count() == 0


def test_parts_are_numbered_like_tables_of_their_own(spark):
    at = F.timestamp_seconds(1_600_000_000 + F.col("id") % 40 * 3600).cast("timestamp_ntz")
    n = F.when(F.col("id") % 11 != 0, F.col("id") % 90 - 45).cast("int")
    rows = spark.range(3000).select(at.alias("at"), n.alias("n"), (F.col("id") * 7919 % 3001).alias("v"), (F.col("id") % 4).alias("kind"))
    parts = {"a": (F.col("kind") > 0, ["at", "n", "v"], 1), "b": (F.col("kind") < 2, ["at", "n", F.col("v").desc()], 9)}
    got = number_parts_in_time(rows, rows.where("v % 3 = 0"), parts, ("at", "n"), 30)
    assert got.count() == 3000
    for name, (chosen, order, start) in parts.items():
        want = assign_ids(rows.where(chosen), order, name, start)
        assert sorted(map(tuple, got.where(f"{name} is not null").select(*want.columns).collect())) == sorted(map(tuple, want.collect()))
    assert number_parts_in_time(rows.limit(0), rows.limit(0), parts, ("at", "n")).count() == 0


def test_loaded_facts_are_not_shuffled_again_for_their_ids(spark, small):
    f = load_feeds(spark, small)
    built = E.build_warehouse(f.customer, f.product, f.activity, lineage=True)
    for facts in (built.transactions, built.interactions):
        assert "Exchange" not in facts._jdf.queryExecution().executedPlan().toString()


def test_events_are_not_shuffled_by_product(spark, small):
    f = load_feeds(spark, small)
    joined = E.joined_activity(f.activity, f.customer, E.build_customers(f.customer)[0], E.build_products(f.product)[0])
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = joined.select("*")._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "hashpartitioning(customer_id" in plan and "hashpartitioning(product_id" not in plan
