"""Who the top hosts are and how their lifecycle milestones line up.

All joins here are on the user key. Each user-grain input is reduced to one
row per user (or merged copies) before it is joined, so the joins stay
one-to-one and Spark can co-partition them on the key once.
"""

from __future__ import annotations

from datetime import date
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hostlens import config as C
from hostlens.functions.dates import as_of_col, day_gap
from hostlens.functions.labels import prior_seller_flag

COHORT_COLUMNS = [
    "host_id",
    "username",
    "joined_date",
    "seller_activated_date",
    "show_host_activated_date",
    "live_show_host_activated_date",
    "last_show_hosted_date",
    "first_time_they_reached_seg_4_or_5",
    "is_seller_activated_prior_to_host_activation",
    "seller_activated_days_since_joined",
    "host_activated_days_since_seller_activated",
    "host_activated_days_since_joined",
    "first_reached_seg_4or_5_since_host_activated",
    "live_show_host_activated_days_since_host_activation",
    "days_since_host_activated",
    "days_since_last_show_hosted",
]

FLAG = "is_seller_activated_prior_to_host_activation"


def first_tier_reached(
    segments: DataFrame, tiers: Sequence[str] = C.TOP_TIERS, role: str = C.HOST_ROLE
) -> DataFrame:
    """First date each user entered one of `tiers` in `role`.

    Matching is exact (case and spaces count). Users with a qualifying row but
    no dated one get a NULL date. Repeated rows change nothing.
    Output: id, first_reached_date.
    """
    return (
        segments.where((F.col("user_type") == role) & F.col("user_segment_daily").isin(list(tiers)))
        .groupBy("id")
        .agg(F.min("start_date").alias("first_reached_date"))
    )


def last_show_per_creator(shows: DataFrame) -> DataFrame:
    """Calendar date of each creator's latest show start (future shows count).

    Output: creator_id, last_show_hosted_date.
    """
    return (
        shows.where(F.col("creator_id").isNotNull())
        .groupBy("creator_id")
        .agg(F.max(F.to_date("start_at")).alias("last_show_hosted_date"))
    )


def hosting_dates(users_cs: DataFrame) -> DataFrame:
    """Hosting milestones per user; repeated rows of a user are copies and merge.

    Output: user_id, show_host_activated_date, live_show_host_activated_date.
    """
    return users_cs.dropDuplicates(["user_id"]).select(
        "user_id",
        F.to_date("show_host_activated_at").alias("show_host_activated_date"),
        F.to_date("live_show_host_activated_at").alias("live_show_host_activated_date"),
    )


def selling_dates(users: DataFrame) -> DataFrame:
    """Output: user_id, joined_date, seller_activated_date (user_id is unique)."""
    return users.select(
        "user_id",
        F.to_date("joined_at").alias("joined_date"),
        F.to_date("seller_activated_at").alias("seller_activated_date"),
    )


def with_milestone_gaps(profile: DataFrame, as_of: date | None) -> DataFrame:
    """Append the prior-seller flag and the signed day gaps between milestones."""
    today = as_of_col(as_of)
    j, s = F.col("joined_date"), F.col("seller_activated_date")
    h, live = F.col("show_host_activated_date"), F.col("live_show_host_activated_date")
    cols = {
        FLAG: prior_seller_flag(s, h),
        "seller_activated_days_since_joined": day_gap(s, j),
        "host_activated_days_since_seller_activated": day_gap(h, s),
        "host_activated_days_since_joined": day_gap(h, j),
    }
    if "first_time_they_reached_seg_4_or_5" in profile.columns:
        cols["first_reached_seg_4or_5_since_host_activated"] = day_gap(
            F.col("first_time_they_reached_seg_4_or_5"), h
        )
    cols["live_show_host_activated_days_since_host_activation"] = day_gap(live, h)
    cols["days_since_host_activated"] = day_gap(today, h)
    if "last_show_hosted_date" in profile.columns:
        cols["days_since_last_show_hosted"] = day_gap(today, F.col("last_show_hosted_date"))
    return profile.withColumns(cols)


def top_host_cohort(
    segments: DataFrame,
    users: DataFrame,
    users_cs: DataFrame,
    users_info: DataFrame,
    shows: DataFrame,
    as_of: date | None = None,
    tiers: Sequence[str] = C.TOP_TIERS,
    role: str = C.HOST_ROLE,
) -> DataFrame:
    """Lifecycle profile of every user who ever reached a top tier as a host.

    One row per top host with its username, four milestone dates, last show
    date, first top-tier date, the prior-seller flag and seven day gaps. The
    segment history is reduced to one row per host before any join; the user
    tables and shows are then semi-joined to those hosts, so only top hosts'
    rows are shuffled, and the remaining joins are one-to-one on the user key.
    """
    top = first_tier_reached(segments, tiers, role).select(
        F.col("id").alias("host_id"),
        F.col("first_reached_date").alias("first_time_they_reached_seg_4_or_5"),
    )

    ids = top.select("host_id")

    def of_top_hosts(df: DataFrame, key: str) -> DataFrame:
        # Keep only rows of top hosts before any shuffle of the large user-grain tables.
        return df.join(ids.withColumnRenamed("host_id", key), key, "left_semi")

    def keyed(df: DataFrame, key: str) -> DataFrame:
        return df.withColumnRenamed(key, "host_id")

    names = of_top_hosts(users_info, "user_id").select("user_id", "username")
    profile = (
        top.join(keyed(selling_dates(of_top_hosts(users, "user_id")), "user_id"), "host_id", "left")
        .join(keyed(hosting_dates(of_top_hosts(users_cs, "user_id")), "user_id"), "host_id", "left")
        .join(keyed(names, "user_id"), "host_id", "left")
        .join(keyed(last_show_per_creator(of_top_hosts(shows, "creator_id")), "creator_id"), "host_id", "left")
    )
    return with_milestone_gaps(profile, as_of).select(*COHORT_COLUMNS)


def user_milestone_gaps(users: DataFrame, users_cs: DataFrame, as_of: date | None = None) -> DataFrame:
    """Milestone dates, prior-seller flag and day gaps for every user.

    One row per user of the users table; hosting dates are NULL for users the
    hosting table does not hold.
    """
    profile = selling_dates(users).join(hosting_dates(users_cs), "user_id", "left")
    return with_milestone_gaps(profile, as_of).select(
        "user_id",
        "joined_date",
        "seller_activated_date",
        "show_host_activated_date",
        "live_show_host_activated_date",
        FLAG,
        "seller_activated_days_since_joined",
        "host_activated_days_since_seller_activated",
        "host_activated_days_since_joined",
        "live_show_host_activated_days_since_host_activation",
        "days_since_host_activated",
    )


def cohort_counts(cohort: DataFrame) -> DataFrame:
    """Top hosts in total, those who sold before hosting, and the rest."""
    host = F.col("host_id")
    return cohort.agg(
        F.count(host).alias("host_count"),
        F.count(F.when(F.col(FLAG) == C.YES, host)).alias("hosts_who_were_seller_activated"),
        F.count(F.when(F.col(FLAG) == C.NO, host)).alias("seller_activated_after_becoming_host"),
    )
