"""Edge cases of the host lifecycle queries, worked out by hand.

The rows below are made up for the test. They include exact repeated rows,
NULL creators and starts, shows after the snapshot date, a show before host
activation, gaps that land exactly on a horizon, same-day label ties, order
versions and sales on the edges of a trailing window.
"""

from __future__ import annotations

from datetime import date, datetime as dt

from hostlens import schemas
from hostlens.operators.attribution import daily_order_facts
from hostlens.operators.channels import activation_event_curve, host_buyer_carryover
from hostlens.operators.orders import latest_order_versions
from hostlens.operators.quality import clean_segments
from hostlens.operators.segments import cohort_snapshot_changes, seller_to_host_conversion, tier_gmv_agreement
from hostlens.operators.shows import host_first_show_lag

AS_OF = date(2025, 7, 1)
S0, S1, S2, S3 = "Segment 0: $0", "Segment 1: <$500", "Segment 2: $500 to $5k", "Segment 3: $5k to $25k"
S4, S5 = "Segment 4: $25k to $200k", "Segment 5: >=$200k"


def _rows(df, order):
    return [tuple(r) for r in df.orderBy(*order).collect()]


def test_first_show_lag(spark):
    users_cs = spark.createDataFrame(
        [
            (1, dt(2023, 3, 1, 15), dt(2023, 3, 11)),
            (2, dt(2023, 3, 20), None),
            (2, dt(2023, 3, 20), None),
            (3, dt(2023, 4, 5), None),
            (4, None, None),
        ],
        schemas.USERS_CS,
    )
    shows = spark.createDataFrame(
        [
            (100, 1, "early", dt(2023, 2, 25, 9), None),
            (101, 1, "later", dt(2023, 5, 1), None),
            (102, 2, "day 30", dt(2023, 4, 19, 23), None),
            (103, 3, "scheduled", dt(2025, 8, 1), None),
            (104, None, "no creator", dt(2023, 3, 2), None),
            (105, 3, "no start", None, None),
        ],
        schemas.SHOWS,
    )
    got = _rows(host_first_show_lag(users_cs, shows, AS_OF), ["activation_month"])
    assert got == [
        (date(2023, 3, 1), 2, 2, 1, 13.0, 1, 10.0),
        (date(2023, 4, 1), 1, 0, 0, None, 0, None),
    ]


def test_seller_to_host_conversion(spark):
    users = spark.createDataFrame(
        [
            (10, dt(2022, 1, 1), dt(2023, 1, 10, 18)),
            (11, dt(2022, 1, 1), dt(2023, 1, 20)),
            (12, dt(2022, 1, 1), dt(2023, 1, 5)),
            (13, dt(2022, 1, 1), None),
            (14, dt(2022, 1, 1), dt(2023, 2, 1)),
        ],
        schemas.USERS,
    )
    users_cs = spark.createDataFrame(
        [
            (10, dt(2023, 4, 9, 23), None),
            (11, dt(2023, 4, 20), None),
            (12, dt(2022, 12, 1), None),
            (13, dt(2023, 1, 1), None),
        ],
        schemas.USERS_CS,
    )
    segments = spark.createDataFrame(
        [
            (10, "seller", S1, date(2023, 1, 10)),
            (10, "seller", S2, date(2023, 4, 10)),
            (11, "seller", S1, date(2023, 2, 1)),
            (11, "seller", S2, date(2023, 2, 1)),
            (11, "show_host", S4, date(2023, 2, 2)),
            (14, "seller", S0, date(2023, 2, 1)),
            (14, "seller", S0, date(2023, 2, 1)),
        ],
        schemas.USER_SEGMENTS,
    )
    df = seller_to_host_conversion(users, users_cs, clean_segments(segments))
    assert df.columns == [
        "seller_activation_month",
        "seller_tier_at_90_days",
        "sellers",
        "hosts_within_90_days",
        "conversion_rate",
    ]
    got = _rows(df, ["seller_activation_month", "seller_tier_at_90_days"])
    assert got == [
        (date(2023, 1, 1), S1, 1, 1, 1.0),
        (date(2023, 1, 1), S2, 1, 0, 0.0),
        (date(2023, 1, 1), "none", 1, 0, 0.0),
        (date(2023, 2, 1), S0, 1, 0, 0.0),
    ]


def test_cohort_snapshot_changes(spark):
    segments = spark.createDataFrame(
        [
            (20, "show_host", S3, date(2024, 1, 1)),
            (20, "show_host", S4, date(2025, 1, 1)),
            (21, "show_host", S5, date(2024, 1, 1)),
            (21, "show_host", S2, date(2025, 3, 1)),
            (22, "show_host", S4, date(2023, 1, 1)),
            (23, "show_host", S4, date(2025, 2, 1)),
            (23, "show_host", S4, date(2025, 2, 1)),
            (24, "show_host", S4, date(2025, 8, 1)),
            (25, "seller", S4, date(2024, 1, 1)),
            (26, "show_host", S2, date(2024, 1, 1)),
            (26, "show_host", S3, date(2025, 5, 1)),
            (26, "show_host", S4, date(2025, 5, 1)),
            (27, None, S4, date(2025, 1, 1)),
        ],
        schemas.USER_SEGMENTS,
    )
    df = cohort_snapshot_changes(clean_segments(segments), date(2024, 7, 1), AS_OF)
    assert _rows(df, ["host_id"]) == [
        (20, "entered", S3, S4, date(2025, 1, 1)),
        (21, "left", S5, S2, date(2025, 3, 1)),
        (23, "entered", None, S4, date(2025, 2, 1)),
        (26, "entered", S2, S4, date(2025, 5, 1)),
    ]


def test_tier_gmv_agreement(spark):
    orders = spark.createDataFrame(
        [
            (1, 30, 90, None, dt(2023, 1, 1), 1, 30_000, "completed", dt(2023, 1, 2)),
            (2, 30, 90, None, dt(2022, 12, 31, 23), 1, 999_999, "completed", dt(2023, 1, 2)),
            (3, 30, 90, None, dt(2024, 1, 1), 1, 888_888, "completed", dt(2024, 1, 2)),
            (4, 30, 90, None, dt(2023, 6, 1), 1, 10_000, "pending", dt(2023, 6, 1)),
            (4, 30, 90, None, dt(2023, 6, 1), 1, 15_000, "completed", dt(2023, 6, 5)),
            (5, 32, 90, 500, dt(2023, 7, 1), 1, 100_000, "completed", dt(2023, 7, 1)),
        ],
        schemas.ORDERS,
    )
    shows = spark.createDataFrame([(500, 31, "show", dt(2023, 7, 1), None)], schemas.SHOWS)
    segments = spark.createDataFrame(
        [
            (30, "seller", S1, date(2024, 1, 1)),
            (30, "seller", S2, date(2024, 6, 1)),
            (31, "show_host", S4, date(2024, 1, 1)),
            (33, "seller", S0, date(2024, 1, 1)),
            (33, "seller", "Segment 9: unknown", date(2024, 1, 1)),
        ],
        schemas.USER_SEGMENTS,
    )
    facts = daily_order_facts(latest_order_versions(orders), shows)
    df = tier_gmv_agreement(clean_segments(segments), facts)
    assert _rows(df, ["user_type", "user_segment_daily"]) == [
        ("seller", S0, 1, 0, 1, 0, 1.0),
        ("seller", S1, 1, 0, 1, 0, 1.0),
        ("seller", S2, 1, 0, 0, 1, 0.0),
        ("seller", "Segment 9: unknown", 1, 0, 0, 0, 0.0),
        ("show_host", S4, 1, 1, 0, 0, 0.0),
    ]


def test_host_buyer_carryover(spark):
    # Host 40 activates 2024-01-01: prior is [2023-01-01, 2024-01-01), post is [2024-01-01, 2024-12-31).
    orders = spark.createDataFrame(
        [
            (1, 40, 70, None, dt(2023, 1, 1), 1, 100, "completed", dt(2023, 1, 1)),
            (2, 40, 70, None, dt(2024, 3, 1), 1, 100, "completed", dt(2024, 3, 1)),
            (3, 40, 71, None, dt(2022, 12, 31, 23), 1, 100, "completed", dt(2023, 1, 1)),
            (4, 40, 71, None, dt(2024, 12, 31), 1, 100, "completed", dt(2024, 12, 31)),
            (5, 41, 72, 600, dt(2024, 1, 1), 1, 100, "completed", dt(2024, 1, 1)),
            (5, 41, 72, 600, dt(2024, 1, 1), 1, 100, "completed", dt(2024, 1, 1)),
            (6, 41, 73, 601, dt(2024, 2, 1), 1, 100, "completed", dt(2024, 2, 1)),
            (7, 40, None, None, dt(2024, 2, 1), 1, 100, "completed", dt(2024, 2, 1)),
            (8, 40, 74, None, dt(2023, 6, 1), 1, 100, "completed", dt(2023, 6, 1)),
            (9, 42, 75, None, dt(2024, 2, 1), 1, 100, "completed", dt(2024, 2, 1)),
        ],
        schemas.ORDERS,
    )
    shows = spark.createDataFrame([(600, 40, "show", dt(2024, 1, 1), None)], schemas.SHOWS)
    cohort = spark.createDataFrame(
        [(40, date(2024, 1, 1)), (42, None)], "host_id bigint, show_host_activated_date date"
    )
    df = host_buyer_carryover(orders, shows, cohort)
    assert _rows(df, ["host_id"]) == [(40, 2, 2, 1, 1, 0.5)]


def test_activation_event_curve_edges(spark):
    # Host 50 activates 2024-01-01. Day offsets: -360 (first day kept), -1, 0, 359 (last day kept), 360 (dropped).
    orders = spark.createDataFrame(
        [
            (1, 50, 80, None, dt(2023, 1, 6), 1, 1_000, "completed", dt(2023, 1, 6)),
            (2, 50, 80, None, dt(2023, 12, 31, 23), 1, 2_000, "completed", dt(2023, 12, 31, 23)),
            (3, 50, 80, None, dt(2024, 1, 1), 1, 3_000, "completed", dt(2024, 1, 1)),
            (4, 50, 80, None, dt(2024, 12, 25), 1, 4_000, "completed", dt(2024, 12, 25)),
            (5, 50, 80, None, dt(2024, 12, 26), 1, 5_000, "completed", dt(2024, 12, 26)),
            (6, 51, 80, None, dt(2024, 1, 15), 1, 6_000, "completed", dt(2024, 1, 15)),
        ],
        schemas.ORDERS,
    )
    shows = spark.createDataFrame([], schemas.SHOWS)
    cohort = spark.createDataFrame([(50, date(2024, 1, 1)), (51, date(2024, 1, 10))], "host_id bigint, show_host_activated_date date")
    facts = daily_order_facts(latest_order_versions(orders), shows)
    got = _rows(activation_event_curve(facts, cohort), ["period_offset"])
    assert [(r[0], r[1], r[2], str(r[3])) for r in got] == [
        (-12, 1, 1, "10.00"),
        (-1, 1, 1, "20.00"),
        (0, 2, 2, "90.00"),
        (11, 1, 1, "40.00"),
    ]
