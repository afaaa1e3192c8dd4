"""Counts that must add up, and plans that must stay on the JVM."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from storeline import jobs
from storeline.operators import entities as E
from storeline.sources.feeds import load_feeds


def test_every_line_is_dated_or_reported(spark, small):
    f = load_feeds(spark, small)
    dated = E.activity_events(f.activity).count()
    undated = E.undated_rejects(f.activity).count()
    assert dated + undated == f.activity.count()


def test_every_joined_row_is_accepted_or_rejected(spark, small):
    f = load_feeds(spark, small)
    customers, _ = E.build_customers(f.customer)
    products, _ = E.build_products(f.product)
    joined = E.joined_activity(f.activity, f.customer, customers, products)
    transactions, t_rej = E.transactions_from(joined, numbered=False)
    interactions, i_rej = E.interactions_from(joined)
    n = joined.count()
    assert transactions.count() + t_rej.count() == n
    assert interactions.count() + i_rej.count() == n


def test_customer_rows_are_kept_or_rejected(spark, small):
    f = load_feeds(spark, small)
    customers, rejects = E.build_customers(f.customer)
    assert customers.count() + rejects.count() == f.customer.count()
    products, p_rejects = E.build_products(f.product)
    assert products.count() + p_rejects.count() == f.product.count()


@pytest.mark.parametrize("name", ["build_transactions", "top_selling_products", "customer_sales_summary",
                                  "daily_sales", "user_sessions", "reject_report", "funnel_conversion"])
def test_core_plans_run_no_python(spark, small, name):
    plan = getattr(jobs, name)(spark, small)._jdf.queryExecution().executedPlan().toString()
    assert "EvalPython" not in plan and "PythonUDF" not in plan and "FlatMapGroupsInPandas" not in plan


def test_views_agree_on_totals(spark, small):
    top = jobs.top_selling_products(spark, small).agg(F.sum("total_sales"), F.sum("total_revenue")).first()
    summ = jobs.customer_sales_summary(spark, small).agg(F.sum("total_transactions"), F.sum("total_spent")).first()
    assert tuple(top) == tuple(summ)
    assert top[0] == jobs.build_transactions(spark, small).count()
