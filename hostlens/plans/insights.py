"""Runnable statistical, approximate and sampled queries over the tables under `base_dir`."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from hostlens.operators import approx, stats
from hostlens.operators.attribution import credit_orders
from hostlens.operators.orders import latest_order_versions
from hostlens.plans import reports
from hostlens.plans.study import build_cohort, build_pre_post
from hostlens.sources.tables import load_inputs, read_input


def _host_gmv(spark: SparkSession, base_dir: str, as_of: date | None) -> DataFrame:
    inp = load_inputs(spark, base_dir)
    return reports.host_gmv_pre_post(build_pre_post(inp, build_cohort(inp, as_of)))


def cohort_group_summary(spark: SparkSession, base_dir: str, as_of: date | None = None) -> DataFrame:
    return stats.cohort_group_summary(_host_gmv(spark, base_dir, as_of))


def uplift_by_ramp_bucket(spark: SparkSession, base_dir: str, as_of: date | None = None) -> DataFrame:
    return stats.uplift_by_ramp_bucket(_host_gmv(spark, base_dir, as_of))


def paired_uplift_test(spark: SparkSession, base_dir: str, as_of: date | None = None) -> DataFrame:
    return stats.paired_uplift_test(_host_gmv(spark, base_dir, as_of))


def bootstrap_uplift_interval(spark: SparkSession, base_dir: str, as_of: date | None = None) -> DataFrame:
    return stats.bootstrap_uplift_interval(_host_gmv(spark, base_dir, as_of))


def milestone_gap_medians(spark: SparkSession, base_dir: str, as_of: date | None = None) -> DataFrame:
    return stats.milestone_gap_medians(build_cohort(load_inputs(spark, base_dir), as_of))


def approx_distinct_buyers_per_host(spark: SparkSession, base_dir: str) -> DataFrame:
    return approx.approx_distinct_buyers_per_host(
        read_input(spark, base_dir, "dw_orders"), read_input(spark, base_dir, "dw_shows")
    )


def approx_gmv_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    latest = latest_order_versions(read_input(spark, base_dir, "dw_orders"))
    credited = credit_orders(latest, read_input(spark, base_dir, "dw_shows"), keep=["order_gmv_usd"])
    return approx.approx_gmv_quantiles(credited)


def approx_heavy_sellers(spark: SparkSession, base_dir: str) -> DataFrame:
    return approx.heavy_sellers(read_input(spark, base_dir, "dw_orders"))


def stratified_cohort_sample(
    spark: SparkSession, base_dir: str, as_of: date | None = None, fraction: float = 0.1, seed: int = 42
) -> DataFrame:
    return approx.stratified_sample(build_cohort(load_inputs(spark, base_dir), as_of), fraction, seed)
