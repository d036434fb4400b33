"""Hosting cadence: shows per creator, gaps between them, sessions, retention.

Per-creator windows hold one creator's shows; the busiest creators run
dozens to hundreds of shows, so a window partition stays small.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hostlens.functions.money import sum_cents, to_usd

MICROS_PER_DAY = 86_400_000_000


def _dated_shows(shows: DataFrame) -> DataFrame:
    return shows.where(F.col("creator_id").isNotNull() & F.col("start_at").isNotNull()).select(
        "creator_id", "show_id", "start_at"
    )


def host_show_cadence(shows: DataFrame) -> DataFrame:
    """Per creator: show count, first and last start, median days between starts."""
    in_time = Window.partitionBy("creator_id").orderBy("start_at", "show_id")
    gaps = _dated_shows(shows).withColumn(
        "_gap",
        F.timestamp_diff("MICROSECOND", F.lag("start_at").over(in_time), F.col("start_at")) / F.lit(MICROS_PER_DAY),
    )
    return gaps.groupBy("creator_id").agg(
        F.count(F.lit(1)).alias("show_count"),
        F.min("start_at").alias("first_show_at"),
        F.max("start_at").alias("last_show_at"),
        F.percentile(F.col("_gap"), 0.5).alias("median_gap_days"),
    )


def hosting_sessions(shows: DataFrame, gap_days: int = 30) -> DataFrame:
    """Per creator, runs of shows separated by breaks of more than `gap_days` days."""
    in_time = Window.partitionBy("creator_id").orderBy("start_at", "show_id")
    since_prev = F.timestamp_diff("MICROSECOND", F.lag("start_at").over(in_time), F.col("start_at"))
    marked = _dated_shows(shows).withColumn(
        "_new", F.when(since_prev <= F.lit(gap_days * MICROS_PER_DAY), 0).otherwise(1)
    )
    numbered = marked.withColumn(
        "session_no", F.sum("_new").over(in_time.rowsBetween(Window.unboundedPreceding, 0)).cast("int")
    )
    return numbered.groupBy("creator_id", "session_no").agg(
        F.min("start_at").alias("session_start"),
        F.max("start_at").alias("session_end"),
        F.count(F.lit(1)).alias("show_count"),
    )


def activation_month_retention(users_cs: DataFrame, shows: DataFrame, as_of: date) -> DataFrame:
    """Hosts of each activation month with a show k calendar months later.

    Shows are reduced to distinct (creator, month) pairs before they meet the
    hosts, so a creator's show volume does not reach the join.
    """
    hosts = (
        users_cs.where(F.col("show_host_activated_at").isNotNull())
        .dropDuplicates(["user_id"])
        .select(F.col("user_id").alias("creator_id"), F.trunc(F.to_date("show_host_activated_at"), "month").alias("activation_month"))
    )
    cohort_sizes = hosts.groupBy("activation_month").agg(F.count(F.lit(1)).alias("cohort_hosts"))
    show_months = (
        shows.where(F.col("creator_id").isNotNull() & (F.col("start_at") < F.lit(as_of).cast("timestamp_ntz")))
        .select("creator_id", F.trunc(F.to_date("start_at"), "month").alias("_m"))
        .distinct()
    )
    months = (F.year("_m") - F.year("activation_month")) * 12 + (F.month("_m") - F.month("activation_month"))
    active = (
        show_months.join(hosts, "creator_id")
        .select("creator_id", "activation_month", months.cast("int").alias("months_since"))
        .where(F.col("months_since") >= 0)
        .groupBy("activation_month", "months_since")
        .agg(F.count(F.lit(1)).alias("active_hosts"))
    )
    return active.join(cohort_sizes, "activation_month").select(
        "activation_month", "months_since", "active_hosts", "cohort_hosts"
    )


def host_first_show_lag(users_cs: DataFrame, shows: DataFrame, as_of: date, horizon: int = 30) -> DataFrame:
    """How fast each month's new hosts get going, by host activation month.

    Per month of host activation: hosts activated, hosts with a show started
    before `as_of`, hosts whose first show started fewer than `horizon` days
    after activation (no lower bound, so a show before activation counts),
    the exact median of days to the first show, hosts activated for live
    shows and the exact median of days from host to live activation. Day
    gaps are signed whole days.

    Shows are first reduced to one earliest date per creator (a partial
    aggregate before the shuffle), so a busy creator adds one row to the
    join. Medians run over whole-day values: Spark's exact `percentile`
    keeps one counter per distinct value, so a month's buffer stays a few
    thousand entries however many hosts it holds.
    """
    hosts = (
        users_cs.where(F.col("show_host_activated_at").isNotNull())
        .dropDuplicates(["user_id"])
        .select(
            F.col("user_id").alias("creator_id"),
            F.to_date("show_host_activated_at").alias("_host"),
            F.to_date("live_show_host_activated_at").alias("_live"),
        )
    )
    first_show = (
        shows.where(F.col("creator_id").isNotNull() & (F.col("start_at") < F.lit(as_of).cast("timestamp_ntz")))
        .groupBy("creator_id")
        .agg(F.min(F.to_date("start_at")).alias("_first"))
    )
    to_first = F.datediff("_first", "_host")
    to_live = F.datediff("_live", "_host")
    return (
        hosts.join(first_show, "creator_id", "left")
        .select(F.trunc("_host", "month").alias("activation_month"), "creator_id", to_first.alias("_d"), to_live.alias("_l"))
        .groupBy("activation_month")
        .agg(
            F.count("creator_id").alias("activated_hosts"),
            F.count("_d").alias("hosts_with_show"),
            F.count(F.when(F.col("_d") < horizon, F.col("_d"))).alias(f"first_show_within_{horizon}_days"),
            F.percentile(F.col("_d").cast("double"), 0.5).alias("median_days_to_first_show"),
            F.count("_l").alias("live_activated_hosts"),
            F.percentile(F.col("_l").cast("double"), 0.5).alias("median_days_to_live_activation"),
        )
    )


def show_slot_performance(shows: DataFrame, latest: DataFrame, as_of: date) -> DataFrame:
    """Which start slots sell: show results per weekday and hour of start.

    Shows with a creator that started before `as_of`, grouped by ISO weekday
    (1 = Monday) and hour of their scheduled start. Per slot: shows, shows
    with at least one order, orders placed in them (current versions), the
    exact GMV of those orders and orders per show.

    Orders are counted per show before they meet the shows, so the join sees
    one row per show however busy it was.
    """
    per_show = (
        latest.where(F.col("show_id").isNotNull())
        .groupBy("show_id")
        .agg(F.count(F.lit(1)).alias("_n"), sum_cents(F.col("order_gmv_usd")).alias("_g"))
    )
    started = shows.where(
        F.col("creator_id").isNotNull() & (F.col("start_at") < F.lit(as_of).cast("timestamp_ntz"))
    ).select("show_id", (F.weekday("start_at") + 1).alias("start_weekday"), F.hour("start_at").alias("start_hour"))
    return (
        started.join(per_show, "show_id", "left")
        .groupBy("start_weekday", "start_hour")
        .agg(
            F.count(F.lit(1)).alias("shows"),
            F.count("_n").alias("shows_with_orders"),
            F.coalesce(F.sum("_n"), F.lit(0)).alias("orders"),
            to_usd(F.coalesce(F.sum("_g"), F.lit(0))).alias("gmv"),
        )
        .withColumn("orders_per_show", F.col("orders") / F.col("shows"))
    )
