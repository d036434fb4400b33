"""A hand-worked example: four users, two shows and nine orders.

The rows below are made up for the test; expected values were worked out by
hand from the report definitions. Hosts 1 and 2 activate on 2023-03-01, so
the period edges are 2022-03-01, 2023-03-31 (+30) and 2024-02-29 (+365).
"""

from __future__ import annotations

from datetime import date, datetime as dt
from decimal import Decimal as D

import pytest

from hostlens.operators.attribution import daily_order_facts
from hostlens.operators.cohort import cohort_counts, top_host_cohort
from hostlens.plans import reports
from hostlens import schemas

AS_OF = date(2024, 6, 1)
S4, S5 = "Segment 4: $25k to $200k", "Segment 5: >=$200k"


@pytest.fixture(scope="module")
def tables(spark):
    users = spark.createDataFrame(
        [
            (1, dt(2021, 1, 1), dt(2022, 1, 1)),
            (2, dt(2023, 1, 1), dt(2023, 3, 1, 8)),
            (3, dt(2023, 1, 1), None),
            (4, dt(2021, 1, 1), dt(2021, 2, 1)),
        ],
        schemas.USERS,
    )
    users_cs = spark.createDataFrame(
        [(1, dt(2023, 3, 1, 15), dt(2023, 3, 11)), (2, dt(2023, 3, 1, 15), None), (2, dt(2023, 3, 1, 15), None)],
        schemas.USERS_CS,
    )
    info = spark.createDataFrame([(1, "u1"), (2, "u2"), (3, "u3"), (4, "u4")], schemas.USERS_INFO)
    segments = spark.createDataFrame(
        [
            (1, "show_host", S4, date(2023, 3, 11)),
            (1, "show_host", S5, date(2023, 6, 1)),
            (1, "show_host", S5, date(2023, 6, 1)),
            (2, "show_host", S4, date(2023, 4, 1)),
            (3, "show_host", S5, date(2023, 5, 1)),
            (4, "seller", S5, date(2022, 1, 1)),
            (4, "show_host", "segment 4: $25k to $200k", date(2022, 1, 1)),
        ],
        schemas.USER_SEGMENTS,
    )
    shows = spark.createDataFrame(
        [(10, 1, "a", dt(2024, 5, 2), None), (20, 2, "b", dt(2024, 2, 1), None)], schemas.SHOWS
    )
    t = dt(2024, 1, 1)
    orders = spark.createDataFrame(
        [
            (1, 1, None, None, dt(2022, 2, 28, 23, 59, 59), 1, 100, "completed", t),
            (2, 1, None, None, dt(2022, 3, 1), 1, 200, "completed", t),
            (3, 1, None, 10, dt(2023, 3, 1), 2, 400, "completed", t),
            (4, 2, None, 10, dt(2023, 3, 30, 23, 59, 59), 1, 800, "completed", t),
            (5, 1, None, None, dt(2024, 2, 29), 1, 1600, "completed", t),
            (6, 2, None, 20, dt(2023, 3, 31), 3, 3200, "completed", t),
            (7, 2, None, None, dt(2023, 2, 1), 1, None, "completed", t),
            (8, 2, None, 99, dt(2023, 4, 1), 1, 6400, "completed", t),
            (9, None, None, 20, dt(2023, 4, 1), 1, 12800, "completed", t),
        ],
        schemas.ORDERS,
    )
    cohort = top_host_cohort(segments, users, users_cs, info, shows, AS_OF)
    facts = daily_order_facts(orders, shows)
    return cohort, facts


def test_cohort_gaps(tables):
    cohort, _ = tables
    got = {
        r[0]: tuple(r[1:])
        for r in cohort.select(
            "host_id",
            "is_seller_activated_prior_to_host_activation",
            "seller_activated_days_since_joined",
            "host_activated_days_since_seller_activated",
            "host_activated_days_since_joined",
            "first_reached_seg_4or_5_since_host_activated",
            "live_show_host_activated_days_since_host_activation",
            "days_since_host_activated",
            "days_since_last_show_hosted",
        ).collect()
    }
    assert got == {
        1: ("Yes", 365, 424, 789, 10, 10, 458, 30),
        2: ("No", 59, 0, 59, 31, None, 458, 121),
        3: ("No", None, None, None, None, None, None, None),
    }


def _measures(rows, label):
    return {
        (r.host_id, r[label]): tuple(r[i] for i in range(17 if label == "order_type" else 20, len(r)))
        for r in rows
    }


def test_new_seller_sales(tables):
    cohort, facts = tables
    got = _measures(reports.new_seller_sales(cohort, facts).collect(), "order_type")
    assert got == {
        (2, "show_order"): (1, 1, 3, D("32.00"), 0, 0, None, None, 1, 1, 3, D("32.00")),
        (2, "sold_by_other_hosts_through_st_show"): (2, 2, 2, D("72.00"), 1, 1, 1, D("8.00"), 2, 2, 2, D("72.00")),
        (2, "platform_order"): (0, 1, 1, D("0.00"), 0, 1, 1, D("0.00"), 0, 1, 1, D("0.00")),
        (3, "platform_order"): (0, 0, None, D("0.00"), 0, 0, None, None, 0, 0, None, None),
    }


def test_new_seller_hosting(tables):
    cohort, facts = tables
    got = _measures(reports.new_seller_hosting(cohort, facts).collect(), "sold_type")
    assert got == {
        (2, "show_order_own_listing"): (1, 1, 3, D("32.00"), 0, 0, None, None, 1, 1, 3, D("32.00")),
        (2, None): (1, 1, 1, D("128.00"), 0, 0, None, None, 1, 1, 1, D("128.00")),
        (2, "platform_order"): (0, 1, 1, D("0.00"), 0, 1, 1, D("0.00"), 0, 1, 1, D("0.00")),
        (3, "platform_order"): (0, 0, None, D("0.00"), 0, 0, None, None, 0, 0, None, None),
    }


def test_pre_post_and_reports(tables):
    cohort, facts = tables
    pre_post = reports.pre_post_metrics(cohort, facts)
    got = {
        (r.host_id, r.post_pre_host_activation[:4], r.sold_type): (
            r.overall_shows_with_orders,
            r.over_all_orders,
            r.over_all_order_items,
            r.over_all_gmv,
        )
        for r in pre_post.collect()
    }
    assert got == {
        (1, "prio", "platform_order"): (0, 1, 1, D("2.00")),
        (1, "post", "show_order_own_listing"): (1, 1, 2, D("4.00")),
        (1, "post", "show_order_community_listing"): (1, 1, 1, D("8.00")),
        (2, "prio", "platform_order"): (0, 1, 1, D("0.00")),
        (2, "post", "show_order_own_listing"): (1, 1, 3, D("32.00")),
        (2, "post", None): (1, 1, 1, D("128.00")),
    }
    r5 = {tuple(r)[0]: tuple(r)[1:] for r in reports.host_gmv_pre_post(pre_post).collect()}
    assert r5 == {
        1: ("u1", "Yes", "yes", "within_10_days", "active_host", D("2.00"), D("4.00"), D("8.00"), None),
        2: (
            "u2",
            "No",
            "no",
            "within__30_to_90_days",
            "More than 6 to 12 months since last show hosted",
            D("0.00"),
            D("32.00"),
            None,
            None,
        ),
    }
    r6 = [tuple(r) for r in reports.new_seller_gmv_post(pre_post).collect()]
    assert r6 == [
        (
            2,
            "u2",
            "No",
            "no",
            "within__30_to_90_days",
            "More than 6 to 12 months since last show hosted",
            D("32.00"),
            None,
            None,
        )
    ]
    r8 = {tuple(r) for r in reports.time_to_top_distribution(pre_post).collect()}
    assert r8 == {("atleast_10_days", "yes", 1), ("between_30_to_90_days", "no", 1)}


def test_cohort_counts(tables):
    cohort, _ = tables
    assert tuple(cohort_counts(cohort).first()) == (3, 1, 2)
