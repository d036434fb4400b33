"""How fast new hosts reach a top tier, with hosts who are still on their way."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hostlens.functions.labels import prior_seller_flag
from hostlens.operators.cohort import FLAG, first_tier_reached, hosting_dates, selling_dates


def time_to_top_survival(users_cs: DataFrame, users: DataFrame, segments: DataFrame, as_of: date) -> DataFrame:
    """Share of hosts who reach a top tier within a number of days (Kaplan-Meier estimate).

    A host who hasn't reached it by `as_of` counts as at risk for the days since
    activation and then leaves the count, so recent hosts don't lower the
    share. Hosts whose top tier has no date are left out. One row per
    prior-seller flag and day on which a host reached the top: how many did,
    how many were still at risk, and the share that has reached it by then.

    Hosts are first counted per flag and day; running counts and products go
    over these counts only, at most one row per flag and day.
    """
    today, hosted = F.lit(as_of), F.col("show_host_activated_date")
    hosts = hosting_dates(users_cs).where(hosted < today)
    sellers = selling_dates(users).select("user_id", "seller_activated_date")
    tops = first_tier_reached(segments).select(F.col("id").alias("user_id"), "first_reached_date", F.lit(True).alias("listed"))
    known = hosts.join(tops, "user_id", "left").where("listed is null or first_reached_date is not null")
    top = F.coalesce(F.col("first_reached_date") <= today, F.lit(False))
    days = F.greatest(F.datediff(F.when(top, F.col("first_reached_date")).otherwise(today), hosted), F.lit(0))
    per_day = (
        known.join(sellers, "user_id", "left")
        .groupBy(prior_seller_flag(F.col("seller_activated_date"), hosted).alias(FLAG), days.alias("day"))
        .agg(F.count("*").alias("hosts"), F.count(F.when(top, 1)).alias("reached"))
    )
    later = Window.partitionBy(FLAG).orderBy(F.desc("day"))
    so_far = Window.partitionBy(FLAG).orderBy("day")
    return (
        per_day.withColumn("at_risk", F.sum("hosts").over(later))
        .where("reached > 0")
        .withColumn("share_reached", 1 - F.product(1 - F.col("reached") / F.col("at_risk")).over(so_far))
        .select(FLAG, "day", "at_risk", "reached", "share_reached")
    )
