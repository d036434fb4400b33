"""Physical plans of the reports: no Python in the hot path, no cartesian joins,
and filters and column pruning reach the Parquet scans."""

from __future__ import annotations

import pytest

from hostlens.plans import marketplace, study, upkeep


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "query",
    [
        study.host_gmv_pre_post,
        study.new_seller_hosting,
        study.new_seller_sales,
        study.top_host_cohort,
        marketplace.daily_channel_gmv,
        marketplace.host_monthly_gmv,
        marketplace.host_buyer_carryover,
        marketplace.channel_status_rates,
        upkeep.tier_gmv_agreement,
        upkeep.seller_to_host_conversion,
        upkeep.show_slot_performance,
        upkeep.host_first_show_lag,
        upkeep.cohort_snapshot_changes,
        marketplace.host_community_sellers,
        marketplace.top_host_gmv_share,
        marketplace.activation_event_curve,
    ],
)
def test_no_python_or_cartesian(spark, sf_small, query):
    plan = _plan(query(spark, sf_small))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan


def test_segment_filter_reaches_scan(spark, sf_small):
    plan = _plan(study.cohort_counts(spark, sf_small))
    assert "PushedFilters: [IsNotNull(user_type), IsNotNull(user_segment_daily), EqualTo(user_type,show_host)" in plan or (
        "EqualTo(user_type,show_host)" in plan and "In(user_segment_daily" in plan
    )


def test_order_scan_is_pruned(spark, sf_small):
    plan = _plan(study.host_gmv_pre_post(spark, sf_small))
    scans = [line for line in plan.splitlines() if "dw_orders" in line and "ReadSchema" in line]
    assert scans
    for line in scans:
        schema = line.split("ReadSchema:")[1]
        assert "order_status" not in schema and "buyer_id" not in schema


def _order_scans(plan: str) -> list[str]:
    return [line for line in plan.splitlines() if "dw_orders" in line and "ReadSchema" in line]


def test_trailing_gmv_reads_the_order_log_once(spark, sf_small):
    # Seller and host totals come from one pass over the current order versions.
    plan = _plan(upkeep.tier_gmv_agreement(spark, sf_small))
    assert len(_order_scans(plan)) == 1


def test_trailing_gmv_window_is_per_user(spark, sf_small):
    plan = _plan(upkeep.tier_gmv_agreement(spark, sf_small))
    # The running sum is partitioned by user and role, never over the whole table.
    windows = [line for line in plan.splitlines() if "Window [sum(" in line]
    assert windows
    for line in windows:
        partition = line.split("], [")[1]
        assert partition.startswith("id#") and "user_type#" in partition


def test_status_rates_scan_is_pruned(spark, sf_small):
    plan = _plan(marketplace.channel_status_rates(spark, sf_small))
    for line in _order_scans(plan):
        assert "buyer_id" not in line.split("ReadSchema:")[1]
