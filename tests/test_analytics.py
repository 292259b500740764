"""Sketch-based reports against exact answers, and the late-delivery model on held-out data."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from dostavka.functions import month_start
from dostavka.plans import analytics, risk


def test_approx_distinct_customers_within_five_percent(spark, sf001):
    orders = spark.read.parquet(os.path.join(sf001, "pd_orders.parquet"))
    exact = {
        r.month: r.n
        for r in orders.groupBy(month_start("order_date").alias("month"))
        .agg(F.count_distinct("cust_id").alias("n"))
        .collect()
    }
    got = {r.month: r.approx_customers
           for r in analytics.approx_distinct_customers_by_month(spark, sf001).collect()}
    assert got.keys() == exact.keys()
    for month, n in exact.items():
        assert (got[month] == 0) if n == 0 else abs(got[month] - n) <= 0.05 * n


def test_approx_median_rank_within_one_percent(spark, sf001):
    got = {r.month: r.approx_median
           for r in analytics.approx_median_order_total_by_month(spark, sf001).collect()}
    t = {n: spark.read.parquet(os.path.join(sf001, f"{n}.parquet"))
         for n in ("pd_orders", "pd_order_details", "pd_products")}
    totals = (
        t["pd_order_details"].join(t["pd_products"], "product_id")
        .groupBy("order_id").agg(F.sum(F.col("price") * F.col("quantity")).alias("v"))
        .filter(F.col("v").isNotNull())
        .join(t["pd_orders"], "order_id")
        .select(month_start("order_date").alias("month"), "v")
    )
    per_month: dict = {}
    for r in totals.collect():
        per_month.setdefault(r.month, []).append(r.v)
    assert got.keys() == per_month.keys()
    for month, values in per_month.items():
        values.sort()
        n = len(values)
        ranks = [i + 1 for i, v in enumerate(values) if v == got[month]]
        assert ranks, month
        assert min(abs(r - n / 2) for r in ranks) <= 0.01 * n + 1


def test_late_delivery_model_beats_chance_on_later_orders(spark, sf001):
    scored = risk.train_and_score(spark, sf001)
    metrics = risk.holdout_metrics(scored)
    assert metrics["auc"] > 0.55
    assert metrics["accuracy"] >= metrics["base_accuracy"] - 0.01
    splits = {r.split: r["count"] for r in scored.groupBy("split").count().collect()}
    assert splits.keys() == {"holdout", "open"}
    bad = scored.filter((F.col("late_probability") < 0) | (F.col("late_probability") > 1)).count()
    assert bad == 0


def test_area_delivery_time_quantiles_ranks(spark, sf001):
    got = {(r.area, r.month): r for r in analytics.area_delivery_time_quantiles(spark, sf001).collect()}
    t = {n: spark.read.parquet(os.path.join(sf001, f"{n}.parquet"))
         for n in ("pd_orders", "pd_locations")}
    minutes = (
        t["pd_orders"].filter(F.col("exec_date").isNotNull())
        .join(t["pd_locations"].filter(F.col("area").isNotNull()), "location_id")
        .select("area", month_start("order_date").alias("month"), "order_date", "exec_date")
    )
    groups: dict = {}
    for r in minutes.collect():
        groups.setdefault((r.area, r.month), []).append(
            (r.exec_date - r.order_date).total_seconds() / 60.0)
    assert got.keys() == groups.keys()
    for key, values in groups.items():
        values.sort()
        n = len(values)
        assert got[key].delivered == n
        for q, value in ((0.5, got[key].median_minutes), (0.9, got[key].p90_minutes)):
            ranks = [i + 1 for i, v in enumerate(values) if abs(v - value) < 1e-9]
            assert ranks, key
            assert min(abs(r - q * n) for r in ranks) <= 0.01 * n + 1
