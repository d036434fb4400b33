"""Runnable streaming queries: each streams a table of `base_dir` to its end.

The checkpoint and results live in the shared checkpoint folder, one place
per job and source; running a job again resumes where it stopped, so rows
already counted are not counted again.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hostlens import config as C
from hostlens.operators.channels import ORDER_STATUSES
from hostlens.sources.tables import read_input
from hostlens.streaming import orders as so
from hostlens.streaming.runner import run_to_end, stream_home


def _order_sums(spark: SparkSession, base_dir: str, home: str, summed: Callable, files_per_batch: int) -> DataFrame:
    changes = so.order_changes(read_input(spark, base_dir, "dw_shows"), home, summed)
    return run_to_end(so.table_stream(spark, base_dir, "dw_orders", files_per_batch), changes, home)


def streaming_host_gmv_totals(
    spark: SparkSession, base_dir: str, home: str | None = None, files_per_batch: int = so.FILES_PER_BATCH
) -> DataFrame:
    """Orders and GMV per credited host, current versions only, kept by a stream."""
    home = home or stream_home(spark, "host_gmv_totals", base_dir)
    return so.host_totals_view(so.host_totals(_order_sums(spark, base_dir, home, so.host_total_deltas, files_per_batch)))


def streaming_daily_channel_gmv(
    spark: SparkSession, base_dir: str, home: str | None = None, files_per_batch: int = so.FILES_PER_BATCH
) -> DataFrame:
    """Daily orders, items and GMV per sold_type, amended by late and updated rows."""
    home = home or stream_home(spark, "daily_channel_gmv", base_dir)
    sums = _order_sums(spark, base_dir, home, so.daily_channel_deltas, files_per_batch)
    return so.daily_channel_view(so.daily_channel_totals(sums))


def streaming_channel_status_rates(
    spark: SparkSession, base_dir: str, home: str | None = None, files_per_batch: int = so.FILES_PER_BATCH
) -> DataFrame:
    """Monthly order outcomes per sold_type, amended when an order's status changes."""
    home = home or stream_home(spark, "channel_status_rates", base_dir)
    sums = _order_sums(spark, base_dir, home, so.status_deltas, files_per_batch)
    return so.status_rates_view(so.status_totals(sums), ORDER_STATUSES)


def streaming_top_tier_alerts(
    spark: SparkSession, base_dir: str, home: str | None = None, files_per_batch: int = so.FILES_PER_BATCH
) -> DataFrame:
    """One alert per user first seen in a top tier as a host, corrected by earlier dates."""
    home = home or stream_home(spark, "top_tier_alerts", base_dir)
    segments = so.table_stream(spark, base_dir, "dw_user_segments", files_per_batch)
    alerts = run_to_end(segments, so.new_alerts(C.TOP_TIERS, C.HOST_ROLE, home), home)
    return alerts.groupBy("id").agg(F.min("first_reached_date").alias("first_reached_date"))
