"""Runnable order-log and channel queries over the tables under `base_dir`.

Unless a query says otherwise it reads the current version of every order
(one row per order_id, its latest `updated_at`).
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hostlens import config as C
from hostlens.operators import buyers, channels, orders as order_ops, titles
from hostlens.operators.attribution import credit_orders, daily_order_facts, order_host_credit as credit, seller_order_type as order_type
from hostlens.operators.cohort import first_tier_reached
from hostlens.plans import reports
from hostlens.plans.study import build_cohort, build_pre_post, pre_post_metrics
from hostlens.sources.store import load_table, new_run_id, store_root, store_table
from hostlens.sources.tables import load_inputs, read_input


def _latest(spark: SparkSession, base_dir: str) -> DataFrame:
    return order_ops.latest_order_versions(read_input(spark, base_dir, "dw_orders"))


def _latest_facts(spark: SparkSession, base_dir: str) -> DataFrame:
    return daily_order_facts(_latest(spark, base_dir), read_input(spark, base_dir, "dw_shows"))


def latest_order_versions(spark: SparkSession, base_dir: str) -> DataFrame:
    return _latest(spark, base_dir)


def order_version_history(spark: SparkSession, base_dir: str) -> DataFrame:
    return order_ops.order_version_history(read_input(spark, base_dir, "dw_orders"))


def order_lateness_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    return order_ops.order_lateness_profile(read_input(spark, base_dir, "dw_orders"))


def seller_order_type(spark: SparkSession, base_dir: str) -> DataFrame:
    return order_type(read_input(spark, base_dir, "dw_orders"), read_input(spark, base_dir, "dw_shows"))


def order_host_credit(spark: SparkSession, base_dir: str) -> DataFrame:
    return credit(read_input(spark, base_dir, "dw_orders"), read_input(spark, base_dir, "dw_shows"))


def host_channel_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    return channels.host_channel_metrics(_latest_facts(spark, base_dir))


def first_n_day_metrics(spark: SparkSession, base_dir: str, horizons: Sequence[int] = C.FIRST_N_HORIZONS) -> DataFrame:
    return channels.first_n_day_metrics(read_input(spark, base_dir, "dw_users_cs"), _latest_facts(spark, base_dir), horizons)


def pre_post_window_sweep(
    spark: SparkSession, base_dir: str, as_of: date | None = None, windows: Sequence[int] = (30, 90, 180, 365)
) -> DataFrame:
    inp = load_inputs(spark, base_dir)
    facts = daily_order_facts(order_ops.latest_order_versions(inp.orders), inp.shows)
    return channels.pre_post_window_sweep(build_cohort(inp, as_of), facts, windows)


def daily_channel_gmv(spark: SparkSession, base_dir: str) -> DataFrame:
    return channels.daily_channel_gmv(_latest_facts(spark, base_dir))


def host_monthly_gmv(spark: SparkSession, base_dir: str) -> DataFrame:
    return channels.host_monthly_gmv(_latest_facts(spark, base_dir))


def rolling_30d_host_gmv(spark: SparkSession, base_dir: str) -> DataFrame:
    return channels.rolling_30d_host_gmv(_latest_facts(spark, base_dir))


def lifetime_gmv_curve(spark: SparkSession, base_dir: str, as_of: date | None = None) -> DataFrame:
    inp = load_inputs(spark, base_dir)
    facts = daily_order_facts(order_ops.latest_order_versions(inp.orders), inp.shows)
    return channels.lifetime_gmv_curve(build_cohort(inp, as_of), facts)


def community_seller_reach(spark: SparkSession, base_dir: str) -> DataFrame:
    return channels.community_seller_reach(_latest_facts(spark, base_dir))


def host_community_sellers(spark: SparkSession, base_dir: str) -> DataFrame:
    return channels.host_community_sellers(_latest_facts(spark, base_dir))


def top_host_gmv_share(spark: SparkSession, base_dir: str) -> DataFrame:
    top = first_tier_reached(read_input(spark, base_dir, "dw_user_segments"))
    return channels.top_host_gmv_share(_latest_facts(spark, base_dir), top)


def activation_event_curve(spark: SparkSession, base_dir: str, as_of: date | None = None) -> DataFrame:
    inp = load_inputs(spark, base_dir)
    facts = daily_order_facts(order_ops.latest_order_versions(inp.orders), inp.shows)
    return channels.activation_event_curve(facts, build_cohort(inp, as_of))


def buyer_repeat_rate_per_host(spark: SparkSession, base_dir: str) -> DataFrame:
    return channels.buyer_repeat_rate_per_host(_latest(spark, base_dir), read_input(spark, base_dir, "dw_shows"))


def seller_gmv_share(spark: SparkSession, base_dir: str) -> DataFrame:
    return channels.seller_gmv_share(_latest(spark, base_dir))


def show_performance(spark: SparkSession, base_dir: str) -> DataFrame:
    return channels.show_performance(read_input(spark, base_dir, "dw_shows"), _latest(spark, base_dir))


def top_shows_per_month(spark: SparkSession, base_dir: str) -> DataFrame:
    shows = read_input(spark, base_dir, "dw_shows")
    return channels.top_shows_per_month(shows, channels.show_performance(shows, _latest(spark, base_dir)))


def top_hosts_post_gmv(spark: SparkSession, base_dir: str, as_of: date | None = None) -> DataFrame:
    inp = load_inputs(spark, base_dir)
    host_gmv = reports.host_gmv_pre_post(build_pre_post(inp, build_cohort(inp, as_of)))
    return channels.top_hosts_post_gmv(host_gmv)


def host_buyer_carryover(spark: SparkSession, base_dir: str, as_of: date | None = None) -> DataFrame:
    inp = load_inputs(spark, base_dir)
    latest = order_ops.latest_order_versions(inp.orders)
    return channels.host_buyer_carryover(latest, inp.shows, build_cohort(inp, as_of))


def channel_status_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    return channels.channel_status_rates(_latest(spark, base_dir), read_input(spark, base_dir, "dw_shows"))


def pre_post_order_labels(spark: SparkSession, base_dir: str, as_of: date | None = None) -> DataFrame:
    inp = load_inputs(spark, base_dir)
    return channels.pre_post_order_labels(build_cohort(inp, as_of), inp.orders, inp.shows)


def _credited_latest(spark: SparkSession, base_dir: str) -> DataFrame:
    kept = ["buyer_id", "booked_at", "order_gmv_usd"]
    return credit_orders(_latest(spark, base_dir), read_input(spark, base_dir, "dw_shows"), keep=kept)


def related_party_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    return buyers.related_party_sales(_credited_latest(spark, base_dir))


def host_audience_overlap(spark: SparkSession, base_dir: str) -> DataFrame:
    return buyers.host_audience_overlap(_credited_latest(spark, base_dir))


def buyer_cohort_value(spark: SparkSession, base_dir: str) -> DataFrame:
    return buyers.buyer_cohort_value(_credited_latest(spark, base_dir))


def month_close_history(spark: SparkSession, base_dir: str, as_of: date = C.DEFAULT_AS_OF) -> DataFrame:
    return order_ops.month_close_history(read_input(spark, base_dir, "dw_orders"), as_of)


def show_title_words(spark: SparkSession, base_dir: str) -> DataFrame:
    return titles.show_title_words(read_input(spark, base_dir, "dw_shows"), show_performance(spark, base_dir))


def gmv_reconciliation(
    spark: SparkSession, base_dir: str, as_of: date | None = None, store_dir: str | None = None
) -> DataFrame:
    """Hosts whose stored before/after totals disagree with their orders; fails the run if any.

    Checks the table that `study.pre_post_metrics` stored in `store_dir`; without
    one, the table is first stored in a new folder. The check is an action: it
    raises when a difference is found, and otherwise returns the (empty)
    difference table.
    """
    if store_dir is None:
        store_dir = f"{store_root(spark, 'gmv_reconciliation')}/{new_run_id()}"
        pre_post_metrics(spark, base_dir, as_of, store_dir)
    inp = load_inputs(spark, base_dir)
    labels = channels.pre_post_order_labels(build_cohort(inp, as_of), inp.orders, inp.shows)
    diff = channels.reconcile_pre_post(load_table(spark, store_dir, "pre_post_metrics"), labels)
    if not diff.isEmpty():
        raise AssertionError("the before/after table disagrees with its orders; see gmv_reconciliation rows")
    return diff


DEFAULT_CUTOFF = datetime(2025, 6, 1)


def merge_order_updates(
    spark: SparkSession, base_dir: str, cutoff: datetime = DEFAULT_CUTOFF, store_dir: str | None = None
) -> DataFrame:
    """Store the current orders as of `cutoff`, then upsert every later row into them.

    The initial table is written first; the merge reads it back, applies the
    batch by order_id (greatest updated_at wins) and stores the merged table
    as the new version. Applying the same batch again yields the same rows.
    """
    log = read_input(spark, base_dir, "dw_orders")
    root = store_dir or store_root(spark, "current_orders")
    before = log.where(F.col("updated_at") <= F.lit(cutoff))
    batch = log.where(F.col("updated_at") > F.lit(cutoff))
    store_table(spark, order_ops.latest_order_versions(before), root, "current_orders")
    merged = order_ops.merge_latest(load_table(spark, root, "current_orders"), batch)
    return store_table(spark, merged, root, "current_orders")
