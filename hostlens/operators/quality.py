"""Validation, quarantine and referential checks of the warehouse tables.

Checks are column expressions evaluated in one pass per table; a failing row
carries an array of reasons, so a row with several faults is counted under
each of them and is still quarantined once.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hostlens import config as C


def order_rules() -> tuple[tuple[str, Column], ...]:
    """Faults that quarantine an order row (NULL amounts and item counts are allowed)."""
    return (
        ("null_booked_at", F.col("booked_at").isNull()),
        ("null_seller_id", F.col("seller_id").isNull()),
        ("negative_gmv", F.col("order_gmv_usd") < 0),
        ("negative_items", F.col("order_number_items") < 0),
    )


def segment_rules() -> tuple[tuple[str, Column], ...]:
    """Faults that make a segment row incomplete."""
    return (
        ("null_user_type", F.col("user_type").isNull()),
        ("null_segment", F.col("user_segment_daily").isNull()),
        ("null_start_date", F.col("start_date").isNull()),
    )


def show_rules() -> tuple[tuple[str, Column], ...]:
    """Faults that quarantine a show."""
    return (
        ("missing_creator", F.col("creator_id").isNull()),
        ("missing_start", F.col("start_at").isNull()),
        ("end_before_start", F.col("end_at") < F.col("start_at")),
    )


def reasons(rules) -> Column:
    """Array of the names of the rules a row breaks (NULL comparisons break none)."""
    return F.filter(
        F.array(*[F.when(cond, F.lit(name)) for name, cond in rules]), lambda r: r.isNotNull()
    )


def split_by_rules(df: DataFrame, rules) -> tuple[DataFrame, DataFrame]:
    """(good rows unchanged, bad rows with a `reasons` array)."""
    flagged = df.withColumn("reasons", reasons(rules))
    good = flagged.where(F.size("reasons") == 0).drop("reasons")
    bad = flagged.where(F.size("reasons") > 0)
    return good, bad


def reason_counts(df: DataFrame, rules) -> DataFrame:
    """Rows breaking each rule (one row per rule broken at least once).

    One aggregate pass computes every count; only the rule names leave it.
    """
    counts = df.agg(*[F.count(F.when(cond, 1)).alias(name) for name, cond in rules])
    stacked = counts.select(
        F.explode(
            F.array(*[F.struct(F.lit(name).alias("reason"), F.col(name).alias("row_count")) for name, _ in rules])
        ).alias("r")
    ).select("r.reason", "r.row_count")
    return stacked.where(F.col("row_count") > 0)


SEGMENT_LEVEL = r"^Segment ([0-9]+):"


def segment_level(label: Column) -> Column:
    """Tier number written after 'Segment ' at the start of a label, up to the colon."""
    digits = F.regexp_extract(label, SEGMENT_LEVEL, 1)
    return F.when(digits != "", digits.try_cast("int"))


def clean_segments(segments: DataFrame) -> DataFrame:
    """Complete segment rows, each distinct row once, with the parsed tier number."""
    good, _ = split_by_rules(segments, segment_rules())
    return good.distinct().withColumn("segment_level", segment_level(F.col("user_segment_daily")))


def clean_shows(shows: DataFrame) -> DataFrame:
    """Shows with a creator and a start that do not end before they start, with duration."""
    good, _ = split_by_rules(shows, show_rules())
    return good.withColumn(
        "duration_minutes", F.timestamp_diff("MINUTE", F.col("start_at"), F.col("end_at")).cast("bigint")
    )


def show_schedule_anomalies(shows: DataFrame, as_of: date) -> DataFrame:
    """One row per show and anomaly: missing creator or start, ending early, or after as_of."""
    after = F.col("start_at") >= F.date_add(F.lit(as_of), 1).cast("timestamp_ntz")
    rules = (*show_rules(), ("starts_after_as_of", after))
    return shows.select("show_id", F.explode(reasons(rules)).alias("anomaly"))


def milestone_anomalies(users: DataFrame, users_cs: DataFrame, launch_date: date = C.LAUNCH_DATE) -> DataFrame:
    """Users whose lifecycle timestamps are out of their natural order.

    The hosting table's repeated rows of a user are copies and merge first;
    a comparison with a NULL side finds nothing.
    """
    u = users.select("user_id", "joined_at", "seller_activated_at")
    cs = users_cs.select("user_id", "show_host_activated_at", "live_show_host_activated_at").dropDuplicates(
        ["user_id"]
    )
    launch = F.lit(datetime(launch_date.year, launch_date.month, launch_date.day)).cast("timestamp_ntz")
    rules = (
        ("seller_before_join", F.col("seller_activated_at") < F.col("joined_at")),
        ("host_before_join", F.col("show_host_activated_at") < F.col("joined_at")),
        ("live_before_host", F.col("live_show_host_activated_at") < F.col("show_host_activated_at")),
        ("host_before_launch", F.col("show_host_activated_at") < launch),
    )
    merged = u.join(cs, "user_id", "full")
    return merged.select("user_id", F.explode(reasons(rules)).alias("anomaly"))


def _dangling(refs: DataFrame, key: str, targets: DataFrame, target_key: str) -> DataFrame:
    """Rows of `refs` whose non-NULL `key` is absent from `targets` (a count, one row).

    References are first counted per key, so the anti-join moves one row per
    distinct key rather than every referencing row.
    """
    per_key = refs.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    known = targets.select(F.col(target_key).alias(key)).where(F.col(key).isNotNull()).distinct()
    return per_key.join(known, key, "left_anti").agg(F.coalesce(F.sum("_n"), F.lit(0)).alias("row_count"))


def referential_gaps(
    users: DataFrame, users_info: DataFrame, segments: DataFrame, shows: DataFrame, orders: DataFrame
) -> DataFrame:
    """Counts of rows whose references point at nothing; every check appears."""
    checks = [
        ("order_show_missing", _dangling(orders, "show_id", shows, "show_id")),
        ("order_seller_unknown", _dangling(orders, "seller_id", users, "user_id")),
        ("order_buyer_unknown", _dangling(orders, "buyer_id", users, "user_id")),
        ("show_creator_unknown", _dangling(shows, "creator_id", users, "user_id")),
        ("segment_user_unknown", _dangling(segments, "id", users, "user_id")),
        ("user_without_info", _dangling(users, "user_id", users_info, "user_id")),
    ]
    out = None
    for name, df in checks:
        row = df.select(F.lit(name).alias("check_name"), F.col("row_count").cast("bigint"))
        out = row if out is None else out.unionByName(row)
    return out


def user_profile_merge(users: DataFrame, users_cs: DataFrame, users_info: DataFrame) -> DataFrame:
    """One row per user found in any user table, with which tables hold it.

    user_id is unique in the users and names tables; the hosting table's
    repeated rows of a user are copies and merge.
    """
    u = users.select("user_id", "joined_at", "seller_activated_at").withColumn("has_users_row", F.lit(True))
    cs = (
        users_cs.select("user_id", "show_host_activated_at", "live_show_host_activated_at")
        .dropDuplicates(["user_id"])
        .withColumn("has_cs_row", F.lit(True))
    )
    info = users_info.select("user_id", "username").withColumn("has_info_row", F.lit(True))
    merged = u.join(cs, "user_id", "full").join(info, "user_id", "full")
    return merged.select(
        "user_id",
        "username",
        "joined_at",
        "seller_activated_at",
        "show_host_activated_at",
        "live_show_host_activated_at",
        *[F.coalesce(F.col(c), F.lit(False)).alias(c) for c in ("has_users_row", "has_cs_row", "has_info_row")],
    )


def activation_funnel(users: DataFrame, users_cs: DataFrame, top_hosts: DataFrame) -> DataFrame:
    """Distinct users reaching each lifecycle stage, each stage counted on its own."""
    stages = [
        ("joined", users, "user_id", None),
        ("seller_activated", users, "user_id", F.col("seller_activated_at").isNotNull()),
        ("host_activated", users_cs, "user_id", F.col("show_host_activated_at").isNotNull()),
        ("live_host_activated", users_cs, "user_id", F.col("live_show_host_activated_at").isNotNull()),
        ("top_host", top_hosts, "id", None),
    ]
    out = None
    for name, df, key, cond in stages:
        rows = df if cond is None else df.where(cond)
        one = rows.agg(F.count_distinct(key).alias("users")).select(F.lit(name).alias("stage"), "users")
        out = one if out is None else out.unionByName(one)
    return out
