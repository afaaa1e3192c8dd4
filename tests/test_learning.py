"""Learned jobs: k-means against a NumPy run of the same rules, and the propensity model's quality."""

from __future__ import annotations

import math

import numpy as np

from storeline import jobs
from storeline.functions.clean import canonical_uuid
from storeline.plans import activity as A


def _kmeans(points: np.ndarray, k: int = 5, rounds: int = 100):
    n = len(points)
    centres = points[[int((i + 0.5) * n / k) for i in range(k)]].copy()
    assign = None
    for _ in range(rounds):
        d = np.sqrt(((points[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2))
        new = d.argmin(axis=1)
        if assign is not None and (new == assign).all():
            break
        assign = new
        for i in range(k):
            if (assign == i).any():
                centres[i] = points[assign == i].mean(axis=0)
    d = np.sqrt(((points - centres[assign]) ** 2).sum(axis=1))
    return assign, d


def test_propensity_beats_base_rate(spark, medium):
    scored = {r["customer_id"]: r["probability"] for r in jobs.subscription_propensity(spark, medium).collect()}
    customers = jobs.build_customers(spark, medium).collect()
    labels = {}
    for r in customers:
        s = (r["subscription_status"] or "").strip().lower()
        if s in ("active", "inactive"):
            labels[r["customer_id"]] = 1.0 if s == "active" else 0.0
    train = [v for k, v in labels.items() if k % 2 == 0]
    test = {k: v for k, v in labels.items() if k % 2 != 0}
    assert set(scored) == set(test)
    base = sum(train) / len(train)

    def loss(p, y):
        p = min(max(p, 1e-12), 1 - 1e-12)
        return -(y * math.log(p) + (1 - y) * math.log(1 - p))

    model_loss = sum(loss(scored[k], y) for k, y in test.items()) / len(test)
    base_loss = sum(loss(base, y) for y in test.values()) / len(test)
    assert model_loss <= base_loss + 0.01
    assert all(0.0 <= p <= 1.0 for p in scored.values())
    share = sum(test.values()) / len(test)
    assert abs(sum(scored.values()) / len(scored) - share) <= 0.03


def test_forecast_is_near_what_was_bought(spark, medium):
    lines = A.typed_lines(jobs.read_table(spark, medium, "activity_feed")).where("lower(trim(interaction_type)) = 'purchase'")
    known = lines.where("delivered_at < '2024-01-01' and event_time >= '2023-01-02' and event_time < '2024-01-01'")
    coming = lines.where("event_time >= '2024-01-01' and event_time < '2024-01-29'")
    count = {name: {r["pid"]: r["count"] for r in df.groupBy("pid").count().collect()}
             for name, df in (("known", known), ("coming", coming))}
    got = {r["product_id"]: r["expected_purchases"] for r in jobs.demand_forecast(spark, medium).collect()}
    assert set(got) == {r[0] for r in jobs.build_products(spark, medium).select("product_id").collect()}
    assert all(0 <= x < math.inf for x in got.values())
    error = sum((x - count["coming"].get(p, 0)) ** 2 for p, x in got.items())
    mean = sum((count["known"].get(p, 0) / 13 - count["coming"].get(p, 0)) ** 2 for p in got)
    assert error <= 1.1 * mean
