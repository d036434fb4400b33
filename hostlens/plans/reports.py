"""The top-host study: the cohort, the before/after table and six reports.

Functions take DataFrames and return DataFrames; they trigger no action. The
cohort (`top_host_cohort`) and the before/after table (`pre_post_metrics`)
are the two results other reports read; `plans.refresh` stores them once per
run so each report reads them instead of recomputing them.
"""

from __future__ import annotations

from datetime import date
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hostlens import config as C
from hostlens.functions.labels import launch_era_flag, order_type, period_label, ramp_label, recency_label
from hostlens.operators.cohort import COHORT_COLUMNS, FLAG
from hostlens.operators.metrics import OVERALL, attach_metrics, first_n_names, order_metrics

PERIOD = "post_pre_host_activation"
RAMP = "first_to_become_a_top_host_after_host_activation"
RECENCY = "months_since_host_have_done_their_last_show"
JOIN_ERA = "is_joined_before_shows_introduced"
SELLER_ERA = "is_seller_activated_before_shows_introduced"
POST_COLUMNS = (
    ("gmv_post_365_days_of_host_activation_show_own_listings", C.SOLD_OWN),
    ("gmv_post_365_days_of_host_activation_show_community_listings", C.SOLD_COMMUNITY),
    ("gmv_post_365_days_of_host_activation_non_show_platform_order", C.SOLD_PLATFORM),
)
PRIOR_COLUMN = "gmv_prior_365_days_of_host_activation"


def _anchors(cohort: DataFrame) -> DataFrame:
    """host_id and its activation date (the anchor of every period)."""
    return cohort.select("host_id", F.col("show_host_activated_date").alias("_anchor"))


def _first_n_columns(horizons: Sequence[int]) -> list[str]:
    return [c for n in horizons for c in first_n_names(n)]


def pre_post_metrics(cohort: DataFrame, facts: DataFrame, days: int = C.PERIOD_DAYS) -> DataFrame:
    """Per top host, period and sold_type: the four lifetime measures.

    Orders are credited to the show's creator (or the seller outside shows)
    and kept when booked within `days` before or after midnight of the host
    date. Hosts without such orders, or without a host date, are absent.
    The range is part of the join condition, so only in-period facts leave
    the join.
    """
    anchors = _anchors(cohort).where(F.col("_anchor").isNotNull())
    day, anchor = F.col("booked_date"), F.col("_anchor")
    in_period = (day >= F.date_sub(anchor, days)) & (day < F.date_add(anchor, days))
    credited = facts.where(F.col("credited_host_id").isNotNull())
    joined = credited.join(
        anchors, (credited.credited_host_id == anchors.host_id) & in_period, "inner"
    ).withColumn(PERIOD, period_label(day, anchor, days))
    metrics = order_metrics(joined, ["host_id", PERIOD, "sold_type"])
    return cohort.join(metrics, "host_id", "inner").select(
        *COHORT_COLUMNS, PERIOD, "sold_type", *OVERALL
    )


def new_seller_sales(
    cohort: DataFrame, facts: DataFrame, horizons: Sequence[int] = C.FIRST_N_HORIZONS
) -> DataFrame:
    """For top hosts who did not sell before hosting: their own sales by order_type.

    Orders count when the host is the seller, whatever show they were sold
    in; lifetime measures plus first-N-day measures with no lower bound. A
    host with no orders gets one 'platform_order' row.
    """
    new = cohort.where(F.col(FLAG) == C.NO)
    anchors = _anchors(new)
    sales = facts.join(anchors, facts.seller_id == anchors.host_id, "inner").withColumn(
        "order_type", order_type(F.col("show_id"), F.col("creator_id"), F.col("seller_id"))
    )
    metrics = order_metrics(sales, ["host_id", "order_type"], "_anchor", horizons)
    return attach_metrics(new, metrics, "order_type", C.ORDER_TYPE_PLATFORM, horizons).select(
        *COHORT_COLUMNS, "order_type", *OVERALL, *_first_n_columns(horizons)
    )


def host_bucket_labels(
    cohort: DataFrame, launch_date: date = C.LAUNCH_DATE
) -> DataFrame:
    """Ramp (both label sets), recency and launch-era labels per top host."""
    ramp = F.col("first_reached_seg_4or_5_since_host_activated")
    return cohort.select(
        "host_id",
        ramp_label(ramp).alias(RAMP),
        ramp_label(ramp, short=True).alias("ramp_label_short"),
        recency_label(F.col("days_since_last_show_hosted")).alias(RECENCY),
        launch_era_flag(F.col("joined_date"), launch_date).alias(JOIN_ERA),
        launch_era_flag(F.col("seller_activated_date"), launch_date).alias(SELLER_ERA),
    )


def new_seller_hosting(
    cohort: DataFrame,
    facts: DataFrame,
    launch_date: date = C.LAUNCH_DATE,
    horizons: Sequence[int] = C.FIRST_N_HORIZONS,
) -> DataFrame:
    """For top hosts who did not sell before hosting: orders credited to them.

    Grouped by sold_type (NULL is its own group), with join-era, ramp and
    recency labels, lifetime measures and first-N-day measures with no lower
    bound. A host with no credited order gets one 'platform_order' row.
    """
    new = cohort.where(F.col(FLAG) == C.NO)
    anchors = _anchors(new)
    credited = facts.where(F.col("credited_host_id").isNotNull())
    joined = credited.join(anchors, credited.credited_host_id == anchors.host_id, "inner")
    metrics = order_metrics(joined, ["host_id", "sold_type"], "_anchor", horizons)
    labelled = new.withColumns(
        {
            JOIN_ERA: launch_era_flag(F.col("joined_date"), launch_date),
            RAMP: ramp_label(F.col("first_reached_seg_4or_5_since_host_activated")),
            RECENCY: recency_label(F.col("days_since_last_show_hosted")),
        }
    )
    return attach_metrics(labelled, metrics, "sold_type", C.SOLD_PLATFORM, horizons).select(
        *COHORT_COLUMNS, JOIN_ERA, RAMP, RECENCY, "sold_type", *OVERALL, *_first_n_columns(horizons)
    )


def _post_sums() -> list:
    post = F.col(PERIOD) == C.POST_LABEL
    return [
        F.sum(F.when(post & (F.col("sold_type") == label), F.col("over_all_gmv"))).alias(name)
        for name, label in POST_COLUMNS
    ]


def host_gmv_pre_post(pre_post: DataFrame, launch_date: date = C.LAUNCH_DATE) -> DataFrame:
    """One row per host of the before/after table: prior GMV beside three post channels.

    Prior GMV sums every sold_type, the NULL one included; a channel with no
    row is NULL, not 0.
    """
    per_host = pre_post.groupBy(
        "host_id",
        "username",
        FLAG,
        "seller_activated_date",
        "first_reached_seg_4or_5_since_host_activated",
        "days_since_last_show_hosted",
    ).agg(
        F.sum(F.when(F.col(PERIOD) == C.PRIOR_LABEL, F.col("over_all_gmv"))).alias(PRIOR_COLUMN),
        *_post_sums(),
    )
    return per_host.select(
        "host_id",
        "username",
        FLAG,
        launch_era_flag(F.col("seller_activated_date"), launch_date).alias(SELLER_ERA),
        ramp_label(F.col("first_reached_seg_4or_5_since_host_activated")).alias(RAMP),
        recency_label(F.col("days_since_last_show_hosted")).alias(RECENCY),
        *[F.col(c).cast("decimal(38,2)").alias(c) for c in (PRIOR_COLUMN, *[n for n, _ in POST_COLUMNS])],
    )


def new_seller_gmv_post(pre_post: DataFrame, launch_date: date = C.LAUNCH_DATE) -> DataFrame:
    """Post-year GMV by channel for hosts of the before/after table who did not sell before."""
    per_host = (
        pre_post.where(F.col(FLAG) == C.NO)
        .groupBy(
            "host_id",
            "username",
            FLAG,
            "joined_date",
            "first_reached_seg_4or_5_since_host_activated",
            "days_since_last_show_hosted",
        )
        .agg(*_post_sums())
    )
    return per_host.select(
        "host_id",
        "username",
        FLAG,
        launch_era_flag(F.col("joined_date"), launch_date).alias(JOIN_ERA),
        ramp_label(F.col("first_reached_seg_4or_5_since_host_activated")).alias(RAMP),
        recency_label(F.col("days_since_last_show_hosted")).alias(RECENCY),
        *[F.col(n).cast("decimal(38,2)").alias(n) for n, _ in POST_COLUMNS],
    )


def time_to_top_distribution(pre_post: DataFrame, launch_date: date = C.LAUNCH_DATE) -> DataFrame:
    """Distinct hosts of the before/after table per short ramp label and seller era."""
    return (
        pre_post.select(
            "host_id",
            ramp_label(F.col("first_reached_seg_4or_5_since_host_activated"), short=True).alias(RAMP),
            launch_era_flag(F.col("seller_activated_date"), launch_date).alias(SELLER_ERA),
        )
        .groupBy(RAMP, SELLER_ERA)
        .agg(F.count_distinct("host_id").alias("host_count"))
    )

