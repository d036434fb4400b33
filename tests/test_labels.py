"""Bucket edges of the ramp, recency and era labels, and the day-gap sign."""

from __future__ import annotations

from datetime import date

from hostlens.functions.labels import launch_era_flag, prior_seller_flag, ramp_label, recency_label
from pyspark.sql import functions as F

RAMP_EDGES = [
    (-5, "within_10_days", "atleast_10_days"),
    (10, "within_10_days", "atleast_10_days"),
    (11, "within_10_to_30_days", "between_10_to_30_days"),
    (30, "within_10_to_30_days", "between_10_to_30_days"),
    (31, "within__30_to_90_days", "between_30_to_90_days"),
    (90, "within__30_to_90_days", "between_30_to_90_days"),
    (91, "within__90_to_120_days", "between_90_to_120_days"),
    (120, "within__90_to_120_days", "between_90_to_120_days"),
    (121, "within__120_to_365_days", "between_120_to_365_days"),
    (364, "within__120_to_365_days", "between_120_to_365_days"),
    (365, "within__365_to_500_days", "between_120_to_500_days"),
    (499, "within__365_to_500_days", "between_120_to_500_days"),
    (500, "more_than_500_days", "more_than_500_days"),
    (None, "more_than_500_days", "more_than_500_days"),
]

RECENCY_EDGES = [
    (-3, "active_host"),
    (30, "active_host"),
    (31, "More than 1 to 6 months since  last show hosted"),
    (120, "More than 1 to 6 months since  last show hosted"),
    (121, "More than 6 to 12 months since last show hosted"),
    (365, "More than 6 to 12 months since last show hosted"),
    (366, "More than 12 months since last show hosted"),
    (None, "active_host"),
]


def test_ramp_edges(spark):
    df = spark.createDataFrame([(d,) for d, _, _ in RAMP_EDGES], "d int")
    got = df.select("d", ramp_label(F.col("d")).alias("l"), ramp_label(F.col("d"), short=True).alias("s")).collect()
    assert sorted(((r.d if r.d is not None else 10**9), r.l, r.s) for r in got) == sorted(
        ((d if d is not None else 10**9), l, s) for d, l, s in RAMP_EDGES
    )


def test_recency_edges(spark):
    df = spark.createDataFrame([(d,) for d, _ in RECENCY_EDGES], "d int")
    got = {(r.d, r.l) for r in df.select("d", recency_label(F.col("d")).alias("l")).collect()}
    assert got == set(RECENCY_EDGES)


def test_flags(spark):
    rows = [
        (date(2022, 1, 1), date(2022, 1, 2), "Yes", "yes"),
        (date(2022, 1, 2), date(2022, 1, 2), "No", "yes"),
        (None, date(2022, 1, 2), "No", "no"),
        (date(2022, 9, 22), None, "No", "no"),
        (date(2022, 9, 21), date(2022, 9, 1), "No", "yes"),
    ]
    df = spark.createDataFrame([(a, b) for a, b, _, _ in rows], "a date, b date")
    got = df.select(
        "a", "b", prior_seller_flag(F.col("a"), F.col("b")).alias("f"), launch_era_flag(F.col("a")).alias("e")
    ).collect()
    assert {(r.a, r.b, r.f, r.e) for r in got} == set(rows)
