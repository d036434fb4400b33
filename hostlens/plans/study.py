"""Runnable study queries: each reads the six tables under `base_dir`.

Every function here takes a SparkSession and the folder that holds the
warehouse tables as `<name>.parquet`, and returns a DataFrame. The cohort and
the before/after table are stored (replacing any earlier result) as well as
returned; the reports compose the same plans in memory.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from hostlens import config as C
from hostlens.operators import cohort as cohort_ops
from hostlens.operators.attribution import daily_order_facts
from hostlens.plans import reports
from hostlens.sources.store import store_root, store_table
from hostlens.sources.tables import Inputs, load_inputs


def _as_of(as_of: date | None) -> date:
    return C.DEFAULT_AS_OF if as_of is None else as_of


def build_cohort(inp: Inputs, as_of: date | None = None) -> DataFrame:
    return cohort_ops.top_host_cohort(
        inp.segments, inp.users, inp.users_cs, inp.users_info, inp.shows, _as_of(as_of)
    )


def build_pre_post(inp: Inputs, cohort: DataFrame) -> DataFrame:
    return reports.pre_post_metrics(cohort, daily_order_facts(inp.orders, inp.shows))


def top_host_cohort(
    spark: SparkSession, base_dir: str, as_of: date | None = None, store_dir: str | None = None
) -> DataFrame:
    """Store and return the lifecycle profile of every top host."""
    df = build_cohort(load_inputs(spark, base_dir), as_of)
    root = store_dir or store_root(spark, "study")
    return store_table(spark, df, root, "top_host_cohort")


def pre_post_metrics(
    spark: SparkSession, base_dir: str, as_of: date | None = None, store_dir: str | None = None
) -> DataFrame:
    """Store and return the before/after table of every top host."""
    inp = load_inputs(spark, base_dir)
    df = build_pre_post(inp, build_cohort(inp, as_of))
    root = store_dir or store_root(spark, "study")
    return store_table(spark, df, root, "pre_post_metrics")


def cohort_counts(spark: SparkSession, base_dir: str, as_of: date | None = None) -> DataFrame:
    return cohort_ops.cohort_counts(build_cohort(load_inputs(spark, base_dir), as_of))


def host_bucket_labels(
    spark: SparkSession, base_dir: str, as_of: date | None = None, launch_date: date = C.LAUNCH_DATE
) -> DataFrame:
    return reports.host_bucket_labels(build_cohort(load_inputs(spark, base_dir), as_of), launch_date)


def new_seller_sales(spark: SparkSession, base_dir: str, as_of: date | None = None) -> DataFrame:
    inp = load_inputs(spark, base_dir)
    return reports.new_seller_sales(build_cohort(inp, as_of), daily_order_facts(inp.orders, inp.shows))


def new_seller_hosting(
    spark: SparkSession, base_dir: str, as_of: date | None = None, launch_date: date = C.LAUNCH_DATE
) -> DataFrame:
    inp = load_inputs(spark, base_dir)
    return reports.new_seller_hosting(
        build_cohort(inp, as_of), daily_order_facts(inp.orders, inp.shows), launch_date
    )


def _pre_post(spark: SparkSession, base_dir: str, as_of: date | None) -> DataFrame:
    inp = load_inputs(spark, base_dir)
    return build_pre_post(inp, build_cohort(inp, as_of))


def host_gmv_pre_post(
    spark: SparkSession, base_dir: str, as_of: date | None = None, launch_date: date = C.LAUNCH_DATE
) -> DataFrame:
    return reports.host_gmv_pre_post(_pre_post(spark, base_dir, as_of), launch_date)


def new_seller_gmv_post(
    spark: SparkSession, base_dir: str, as_of: date | None = None, launch_date: date = C.LAUNCH_DATE
) -> DataFrame:
    return reports.new_seller_gmv_post(_pre_post(spark, base_dir, as_of), launch_date)


def time_to_top_distribution(
    spark: SparkSession, base_dir: str, as_of: date | None = None, launch_date: date = C.LAUNCH_DATE
) -> DataFrame:
    return reports.time_to_top_distribution(_pre_post(spark, base_dir, as_of), launch_date)
