"""Approximate, sampled and resampled answers stay within their stated error."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import functions as F

from hostlens.operators import approx
from hostlens.operators.attribution import credit_orders
from hostlens.operators.orders import latest_order_versions
from hostlens.plans import insights, study
from hostlens.sources.tables import read_input


def test_distinct_buyers_error(spark, sf_mid):
    est = insights.approx_distinct_buyers_per_host(spark, sf_mid)
    orders = read_input(spark, sf_mid, "dw_orders").where(F.col("buyer_id").isNotNull())
    exact = (
        credit_orders(orders, read_input(spark, sf_mid, "dw_shows"), keep=["buyer_id"])
        .where(F.col("credited_host_id").isNotNull())
        .groupBy("credited_host_id")
        .agg(F.count_distinct("buyer_id").alias("exact"))
    )
    rows = est.join(exact, "credited_host_id", "full").collect()
    assert all(r.exact is not None and r.buyers_estimate is not None for r in rows)
    rel = [abs(r.buyers_estimate - r.exact) / r.exact for r in rows]
    assert sum(e <= 0.05 for e in rel) >= 0.95 * len(rows)
    assert max(rel) <= 0.15
    assert all(abs(r.buyers_estimate - r.exact) <= 2 for r in rows if r.exact <= 100)


def test_sketches_list_few_buyers(spark):
    # Made-up hosts with 1000 buyers each: their sketches still list the buyers, so they take
    # no room for registers and the estimates are nearly exact.
    orders = spark.range(20_000).selectExpr("id % 20 as seller_id", "cast(null as bigint) as show_id", "id as buyer_id")
    shows = spark.createDataFrame([], "show_id long, creator_id long")
    got = approx.approx_distinct_buyers_per_host(orders, shows).collect()
    assert len(got) == 20
    assert all(abs(r.buyers_estimate - 1000) <= 1 for r in got)


def test_value_quantiles_rank_error(spark, sf_mid):
    got = {r.sold_type: r for r in insights.approx_gmv_quantiles(spark, sf_mid).collect()}
    latest = latest_order_versions(read_input(spark, sf_mid, "dw_orders"))
    credited = credit_orders(latest, read_input(spark, sf_mid, "dw_shows"), keep=["order_gmv_usd"])
    values = {}
    for r in credited.where(F.col("order_gmv_usd").isNotNull()).select("sold_type", "order_gmv_usd").collect():
        values.setdefault(r.sold_type, []).append(r.order_gmv_usd / 100.0)
    assert set(values) == set(got)
    for label, vals in values.items():
        s = np.sort(np.array(vals))
        n = len(s)
        assert got[label].orders == n
        for q, v in ((0.5, got[label].p50), (0.9, got[label].p90), (0.99, got[label].p99)):
            lo, hi = np.searchsorted(s, v, "left"), np.searchsorted(s, v, "right")
            assert hi > lo, "returned value is an order value"
            target = q * n
            assert min(abs(target - lo), abs(target - hi), 0 if lo <= target <= hi else n) <= 0.01 * n + 1


def test_heavy_sellers_threshold(spark, sf_mid):
    got = {r.seller_id: r.orders_estimate for r in insights.approx_heavy_sellers(spark, sf_mid).collect()}
    orders = read_input(spark, sf_mid, "dw_orders").where(F.col("seller_id").isNotNull())
    n = orders.count()
    exact = {r.seller_id: r["count"] for r in orders.groupBy("seller_id").count().collect()}
    for seller, c in exact.items():
        if c >= 0.01 * n:
            assert seller in got
        if c < 0.009 * n:
            assert seller not in got
    assert all(abs(got[s] - exact[s]) <= 0.001 * n for s in got)


def test_sample_is_reproducible_and_within_bounds(spark, sf_mid):
    a = insights.stratified_cohort_sample(spark, sf_mid)
    b = insights.stratified_cohort_sample(spark, sf_mid)
    assert a.exceptAll(b).count() == 0
    cohort = study.top_host_cohort(spark, sf_mid)
    sizes = {r[0]: r[1] for r in cohort.groupBy("is_seller_activated_prior_to_host_activation").count().collect()}
    kept = {r[0]: r[1] for r in a.groupBy("is_seller_activated_prior_to_host_activation").count().collect()}
    for flag, m in sizes.items():
        sd = math.sqrt(m * 0.1 * 0.9)
        assert abs(kept.get(flag, 0) - 0.1 * m) <= 4 * sd
    assert a.join(cohort, "host_id", "left_anti").count() == 0
    assert insights.stratified_cohort_sample(spark, sf_mid, fraction=1.0).count() == cohort.count()
    assert insights.stratified_cohort_sample(spark, sf_mid, seed=7).exceptAll(a).count() > 0


def test_bootstrap_interval_brackets_mean(spark, sf_mid):
    row = insights.bootstrap_uplift_interval(spark, sf_mid).first()
    paired = insights.paired_uplift_test(spark, sf_mid).first()
    assert row.n == paired.n
    assert math.isclose(row.mean_uplift, paired.mean_uplift, rel_tol=1e-9)
    assert row.lower <= row.mean_uplift <= row.upper
    width = 1.96 * paired.sd_uplift / math.sqrt(paired.n)
    # The percentile interval of a skewed mean is asymmetric; it still has
    # about the normal width overall.
    assert 0.7 * 2 * width <= row.upper - row.lower <= 1.3 * 2 * width
