"""Segment history: spells, transitions, segment as of a date, top-tier tenure.

Histories are processed per user and role with windows partitioned by
(id, user_type); a partition holds one user's history in one role, which
grows with the number of tier changes, not with the data volume.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hostlens import config as C
from hostlens.functions.money import sum_cents, to_usd

USER_ROLE = ["id", "user_type"]


def segment_spells(clean: DataFrame) -> DataFrame:
    """Maximal runs of an unchanged label per user and role.

    Rows are ordered by start_date, and by label on one date. spell_end is the
    day before the next spell starts (NULL for the last spell).
    """
    in_order = Window.partitionBy(*USER_ROLE).orderBy("start_date", "user_segment_daily")
    label = F.col("user_segment_daily")
    marked = clean.select(*USER_ROLE, "user_segment_daily", "start_date").withColumn(
        "_new", F.when(F.lag(label).over(in_order).eqNullSafe(label), 0).otherwise(1)
    )
    numbered = marked.withColumn(
        "spell_no", F.sum("_new").over(in_order.rowsBetween(Window.unboundedPreceding, 0)).cast("int")
    )
    spells = numbered.groupBy(*USER_ROLE, "spell_no").agg(
        F.first("user_segment_daily").alias("user_segment_daily"),
        F.min("start_date").alias("spell_start"),
        F.count(F.lit(1)).alias("row_count"),
    )
    by_spell = Window.partitionBy(*USER_ROLE).orderBy("spell_no")
    return spells.select(
        *USER_ROLE,
        "spell_no",
        "user_segment_daily",
        "spell_start",
        F.date_sub(F.lead("spell_start").over(by_spell), 1).alias("spell_end"),
        "row_count",
    )


def segment_transitions(spells: DataFrame) -> DataFrame:
    """Moves from each label to the next spell's label, per role: count and users."""
    by_spell = Window.partitionBy(*USER_ROLE).orderBy("spell_no")
    moves = spells.select(
        "id",
        "user_type",
        F.col("user_segment_daily").alias("from_segment"),
        F.lead("user_segment_daily").over(by_spell).alias("to_segment"),
        F.lead("spell_no").over(by_spell).alias("_next"),
    ).where(F.col("_next").isNotNull())
    return moves.groupBy("user_type", "from_segment", "to_segment").agg(
        F.count(F.lit(1)).alias("transitions"), F.count_distinct("id").alias("users")
    )


def segment_as_of(clean: DataFrame, on_date: date) -> DataFrame:
    """Each user's label per role in force on `on_date` (latest start on or before it)."""
    newest = Window.partitionBy(*USER_ROLE).orderBy(F.col("start_date").desc(), F.col("user_segment_daily").desc())
    return (
        clean.where(F.col("start_date") <= F.lit(on_date))
        .withColumn("_r", F.row_number().over(newest))
        .where(F.col("_r") == 1)
        .select(*USER_ROLE, "user_segment_daily", F.col("start_date").alias("since_date"))
    )


def top_tier_tenure(spells: DataFrame, as_of: date, tiers: Sequence[str] = C.TOP_TIERS) -> DataFrame:
    """Per user with a top spell as a host: first top date, days in top, exits, current label."""
    host = spells.where(F.col("user_type") == C.HOST_ROLE)
    by_spell = Window.partitionBy("id").orderBy("spell_no")
    day = F.lit(as_of)
    top = F.col("user_segment_daily").isin(list(tiers))
    step = host.select(
        "id",
        "spell_no",
        "user_segment_daily",
        "spell_start",
        top.alias("_top"),
        F.lead("spell_start").over(by_spell).alias("_next_start"),
        F.lead(top).over(by_spell).alias("_next_top"),
    )
    until = F.least(F.coalesce(F.col("_next_start"), day), day)
    counted = F.col("_top") & (F.col("spell_start") < day)
    per_user = step.groupBy("id").agg(
        F.min(F.when(F.col("_top"), F.col("spell_start"))).alias("first_top_date"),
        F.coalesce(F.sum(F.when(counted, F.datediff(until, F.col("spell_start")))), F.lit(0))
        .cast("bigint")
        .alias("days_in_top"),
        F.count(F.when(F.col("_top") & (F.col("_next_top") == F.lit(False)), 1)).alias("exits"),
        F.max_by(
            F.when(F.col("spell_start") <= day, F.col("user_segment_daily")),
            F.when(F.col("spell_start") <= day, F.col("spell_no")),
        ).alias("current_segment"),
    )
    return per_user.where(F.col("first_top_date").isNotNull())


def seller_segment_intervals(clean: DataFrame) -> DataFrame:
    """Per seller: date ranges [valid_from, valid_to) over which one label is in force.

    On a day with several rows the greatest label wins; a range ends where the
    next dated row starts (open-ended for the last).
    """
    per_day = (
        clean.where(F.col("user_type") == C.SELLER_ROLE)
        .groupBy("id", "start_date")
        .agg(F.max("user_segment_daily").alias("user_segment_daily"))
    )
    nxt = Window.partitionBy("id").orderBy("start_date")
    return per_day.select(
        F.col("id").alias("seller_id"),
        "user_segment_daily",
        F.col("start_date").alias("valid_from"),
        F.lead("start_date").over(nxt).alias("valid_to"),
    )


def order_seller_segment(latest: DataFrame, clean: DataFrame) -> DataFrame:
    """Orders and GMV per seller segment in force on each order's booking date.

    Orders are first summed per seller and booking day, so the range join to
    the seller's segment ranges handles one row per seller and day; orders
    whose seller has no segment yet fall in the NULL segment.
    """
    daily = (
        latest.where(F.col("seller_id").isNotNull() & F.col("booked_at").isNotNull())
        .groupBy("seller_id", F.to_date("booked_at").alias("booked_date"))
        .agg(F.count("order_id").alias("_n"), sum_cents(F.coalesce("order_gmv_usd", F.lit(0))).alias("_g"))
    )
    ranges = seller_segment_intervals(clean)
    day = daily.booked_date
    joined = daily.join(
        ranges,
        (daily.seller_id == ranges.seller_id)
        & (day >= ranges.valid_from)
        & (ranges.valid_to.isNull() | (day < ranges.valid_to)),
        "left",
    )
    return joined.groupBy("user_segment_daily").agg(
        F.sum("_n").alias("orders"), to_usd(F.sum("_g")).alias("gmv")
    )


def seller_to_host_conversion(users: DataFrame, users_cs: DataFrame, clean: DataFrame, days: int = 90) -> DataFrame:
    """Share of new sellers who start hosting shows within `days` of selling.

    Groups sellers by the month they could first sell and by their seller
    tier `days` days in: the label of their latest 'seller' row starting
    before that day, or 'none'. A seller converts when host activation falls
    on or after the seller activation day and fewer than `days` days after
    it. Each user's dates are the earliest on record.

    The three inputs are each reduced to one row per user before they meet,
    and all joins are on the user key, so one shuffle partitioning serves
    them.
    """
    sellers = (
        users.where(F.col("seller_activated_at").isNotNull())
        .groupBy("user_id")
        .agg(F.min(F.to_date("seller_activated_at")).alias("_sd"))
    )
    hosts = (
        users_cs.where(F.col("show_host_activated_at").isNotNull())
        .groupBy("user_id")
        .agg(F.min(F.to_date("show_host_activated_at")).alias("_hd"))
    )
    tier = (
        clean.where(F.col("user_type") == C.SELLER_ROLE)
        .join(sellers.withColumnRenamed("user_id", "id"), "id")
        .where(F.col("start_date") < F.date_add("_sd", days))
        .groupBy("id")
        .agg(F.max(F.struct("start_date", "user_segment_daily"))["user_segment_daily"].alias("_tier"))
        .withColumnRenamed("id", "user_id")
    )
    gap = F.datediff("_hd", "_sd")
    converted = (gap >= 0) & (gap < days)
    return (
        sellers.join(hosts, "user_id", "left")
        .join(tier, "user_id", "left")
        .groupBy(
            F.trunc("_sd", "month").alias("seller_activation_month"),
            F.coalesce("_tier", F.lit("none")).alias(f"seller_tier_at_{days}_days"),
        )
        .agg(
            F.count(F.lit(1)).alias("sellers"),
            F.count(F.when(converted, F.lit(1))).alias(f"hosts_within_{days}_days"),
        )
        .withColumn("conversion_rate", F.col(f"hosts_within_{days}_days") / F.col("sellers"))
    )


def cohort_snapshot_changes(
    clean: DataFrame,
    from_date: date,
    to_date: date,
    tiers: Sequence[str] = C.TOP_TIERS,
    role: str = C.HOST_ROLE,
) -> DataFrame:
    """Hosts who entered or left the top tiers between two dates.

    A host's label on a date is the one of their latest `role` row starting
    on or before it (ties on a date go to the greater label), NULL when they
    had none yet. A host entered when the label on `to_date` is a top tier
    and the one on `from_date` is not; they left in the opposite case.
    Output: host_id, change ('entered' or 'left'), segment_before,
    segment_after and since_date, the start of the label on `to_date`.

    Both labels come from one aggregation per user: a conditional max over
    (start_date, label) pairs, so the history is shuffled once.
    """
    pair = F.struct("start_date", "user_segment_daily")
    labels = (
        clean.where((F.col("user_type") == role) & (F.col("start_date") <= F.lit(to_date)))
        .groupBy("id")
        .agg(
            F.max(F.when(F.col("start_date") <= F.lit(from_date), pair)).alias("_a"),
            F.max(pair).alias("_b"),
        )
    )
    top = list(tiers)
    before_top = F.coalesce(F.col("_a.user_segment_daily").isin(top), F.lit(False))
    after_top = F.col("_b.user_segment_daily").isin(top)
    change = F.when(after_top & ~before_top, "entered").when(before_top & ~after_top, "left")
    return labels.select(
        F.col("id").alias("host_id"),
        change.alias("change"),
        F.col("_a.user_segment_daily").alias("segment_before"),
        F.col("_b.user_segment_daily").alias("segment_after"),
        F.col("_b.start_date").alias("since_date"),
    ).where(F.col("change").isNotNull())


def _band_test(label: Column, amount: Column, bands: Sequence[tuple[str, int | None, int | None]]) -> Column:
    """'below', 'within' or 'above' the band of `label`; NULL for a label with no band."""
    out = None
    for name, lower, upper in bands:
        low_ok = F.lit(True) if lower is None else amount >= F.lit(lower)
        high_ok = F.lit(True) if upper is None else amount < F.lit(upper)
        test = F.when(~low_ok, "below").when(~high_ok, "above").otherwise("within")
        out = (F.when(label == name, test) if out is None else out.when(label == name, test))
    return out


def tier_gmv_agreement(
    clean: DataFrame,
    facts: DataFrame,
    days: int = C.TRAILING_DAYS,
    bands: Sequence[tuple[str, int | None, int | None]] = C.TIER_BANDS_CENTS,
) -> DataFrame:
    """Do tier entries agree with the sales of the days before them?

    For every segment row, the user's GMV in the `days` days before its
    start_date: as seller, the orders they sold; as show host, the orders
    credited to them. Per role and label: entries, and how many had that
    trailing GMV below, within or above the label's band (a label with no
    band counts in none), and the share within.

    `facts` is `daily_order_facts` of the orders to use. The trailing sum is
    an as-of lookup, not a range join: each entry adds two probe rows (the
    day before it and the day before its window) to the user's daily totals,
    a running sum per user and role reads the total at each probe, and the
    difference is the window's GMV. A window partition holds one user's
    sales days and entries, so a user with a third of all orders still adds
    at most one row per day, and the final aggregate reuses the window's
    partitioning.
    """
    # One pass over the facts: each row counts for its seller and for its credited host.
    roles = F.array(
        F.struct(F.col("seller_id").alias("id"), F.lit(C.SELLER_ROLE).alias("user_type")),
        F.struct(F.col("credited_host_id").alias("id"), F.lit(C.HOST_ROLE).alias("user_type")),
    )
    daily = (
        facts.where(F.col("booked_date").isNotNull())
        .select(F.explode(roles).alias("_r"), "booked_date", "gmv_cents")
        .where(F.col("_r.id").isNotNull())
        .groupBy(F.col("_r.id").alias("id"), F.col("_r.user_type").alias("user_type"), F.col("booked_date").alias("_t"))
        .agg(F.sum("gmv_cents").alias("_g"))
        .select(*USER_ROLE, "_t", F.lit(0).alias("_probe"), "_g", *[F.lit(None).cast(t).alias(c) for c, t in _ENTRY])
    )
    entries = clean.select(*USER_ROLE, "user_segment_daily", "start_date")
    probes = entries.select(
        *USER_ROLE,
        F.explode(F.array(F.lit(1), F.lit(-1))).alias("_sign"),
        "user_segment_daily",
        "start_date",
    ).select(
        *USER_ROLE,
        F.when(F.col("_sign") == 1, F.date_sub("start_date", 1)).otherwise(F.date_sub("start_date", days + 1)).alias("_t"),
        F.col("_sign").alias("_probe"),
        F.lit(None).cast(facts.schema["gmv_cents"].dataType).alias("_g"),
        "user_segment_daily",
        "start_date",
    )
    running = Window.partitionBy(*USER_ROLE).orderBy("_t", F.abs("_probe")).rowsBetween(Window.unboundedPreceding, 0)
    read = (
        daily.unionByName(probes)
        .withColumn("_cum", F.coalesce(F.sum("_g").over(running), F.lit(0)))
        .where(F.col("_probe") != 0)
        .groupBy(*USER_ROLE, "user_segment_daily", "start_date")
        .agg(F.sum(F.col("_cum") * F.col("_probe")).alias("_trailing"))
    )
    test = _band_test(F.col("user_segment_daily"), F.col("_trailing"), bands)
    return (
        read.withColumn("_test", test)
        .groupBy("user_type", "user_segment_daily")
        .agg(
            F.count(F.lit(1)).alias("tier_entries"),
            F.count(F.when(F.col("_test") == "below", 1)).alias("below_band"),
            F.count(F.when(F.col("_test") == "within", 1)).alias("within_band"),
            F.count(F.when(F.col("_test") == "above", 1)).alias("above_band"),
        )
        .withColumn("share_within", F.col("within_band") / F.col("tier_entries"))
    )


# Entry columns carried by the probe rows (NULL on the daily rows).
_ENTRY = (("user_segment_daily", "string"), ("start_date", "date"))
