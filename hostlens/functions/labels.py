"""Column expressions for the study's flags and bucket labels.

All of them are plain `Column` expressions, so they stay inside whole-stage
code generation; none of them calls Python per row.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from hostlens import config as C


def prior_seller_flag(seller_date: Column, host_date: Column) -> Column:
    """'Yes' when selling started on an earlier day than hosting, else 'No'.

    Same-day activation and a missing date on either side give 'No'.
    """
    return F.when(seller_date < host_date, F.lit(C.YES)).otherwise(F.lit(C.NO))


def launch_era_flag(day: Column, launch_date: date = C.LAUNCH_DATE) -> Column:
    """'yes' when `day` precedes the launch of shows; 'no' on launch day or NULL."""
    return F.when(day < F.lit(launch_date), F.lit(C.ERA_YES)).otherwise(F.lit(C.ERA_NO))


def ramp_label(days: Column, short: bool = False, buckets=C.RAMP_BUCKETS) -> Column:
    """Bucket of days from host activation to the first top tier.

    Buckets are closed on the right; anything above the last bound, and NULL,
    falls in the last bucket. Negative days belong to the first bucket.
    """
    expr = None
    for upper, long_label, short_label in buckets:
        label = F.lit(short_label if short else long_label)
        cond = days <= F.lit(upper)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    last = C.RAMP_LAST_SHORT if short else C.RAMP_LAST_LONG
    return expr.otherwise(F.lit(last))


def recency_label(days: Column, buckets=C.RECENCY_BUCKETS) -> Column:
    """Bucket of days since the last show; NULL and small values are active."""
    expr = None
    for lower, label in buckets:
        cond = days > F.lit(lower)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(C.RECENCY_ACTIVE))


def order_type(show_id: Column, creator_id: Column, seller_id: Column) -> Column:
    """Channel of an order from its seller's point of view."""
    return (
        F.when(show_id.isNull(), F.lit(C.ORDER_TYPE_PLATFORM))
        .when(creator_id == seller_id, F.lit(C.ORDER_TYPE_OWN_SHOW))
        .otherwise(F.lit(C.ORDER_TYPE_OTHER_SHOW))
    )


def credited_host(show_id: Column, creator_id: Column, seller_id: Column) -> Column:
    """Who an order is credited to: the show's creator, or the seller outside shows.

    An order whose show is missing or has no creator is credited to nobody.
    """
    return F.when(show_id.isNotNull(), creator_id).otherwise(seller_id)


def sold_type(show_id: Column, credited_host_id: Column, seller_id: Column) -> Column:
    """Channel of a credited order: own listing, community listing or platform.

    A show order whose seller or credited host is NULL gets NULL.
    """
    return (
        F.when(show_id.isNull(), F.lit(C.SOLD_PLATFORM))
        .when(credited_host_id == seller_id, F.lit(C.SOLD_OWN))
        .when(credited_host_id != seller_id, F.lit(C.SOLD_COMMUNITY))
    )


def period_label(day: Column, anchor: Column, days: int = C.PERIOD_DAYS) -> Column:
    """'post_...' for [anchor, anchor + days), 'prior_...' for [anchor - days, anchor), else NULL.

    `day` may be a date or a timestamp; `anchor` is a date taken at midnight.
    """
    start = anchor.cast("timestamp_ntz")
    return (
        F.when((day >= start) & (day < F.date_add(anchor, days).cast("timestamp_ntz")), F.lit(C.POST_LABEL))
        .when((day >= F.date_sub(anchor, days).cast("timestamp_ntz")) & (day < start), F.lit(C.PRIOR_LABEL))
    )
