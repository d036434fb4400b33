"""Loading, validation, history and cadence queries over the tables under `base_dir`.

Loaders read under the declared schemas, write the clean table and a
quarantine table (each replacing any earlier version) and return the clean
rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from hostlens import config as C
from hostlens.operators import quality, segments, shows as show_ops, survival
from hostlens.operators.cohort import first_tier_reached, last_show_per_creator as last_show, user_milestone_gaps as gaps
from hostlens.operators.attribution import daily_order_facts
from hostlens.operators.orders import latest_order_versions
from hostlens.operators.users import username_lookalikes as lookalikes
from hostlens.sources.store import new_run_id, publish, store_root, write_run
from hostlens.sources.tables import load_inputs, read_input


def _as_of(as_of: date | None) -> date:
    return C.DEFAULT_AS_OF if as_of is None else as_of


def _store_pair(spark: SparkSession, root: str, name: str, good: DataFrame, bad: DataFrame) -> DataFrame:
    """Write the clean and quarantine tables of one run, then publish both together."""
    run_id = new_run_id()
    good_path = write_run(good, root, name, run_id)
    bad_path = write_run(bad, root, f"{name}_quarantine", run_id)
    stored_good = spark.read.parquet(good_path)
    stored_bad = spark.read.parquet(bad_path)
    publish(
        spark,
        root,
        run_id,
        [(name, good_path, stored_good.count()), (f"{name}_quarantine", bad_path, stored_bad.count())],
    )
    return stored_good


def load_orders_validated(spark: SparkSession, base_dir: str, store_dir: str | None = None) -> DataFrame:
    """Well-formed order rows (versions and repeats kept); the rest quarantined with reasons."""
    good, bad = quality.split_by_rules(read_input(spark, base_dir, "dw_orders", every_file=True), quality.order_rules())
    return _store_pair(spark, store_dir or store_root(spark, "validated"), "orders", good, bad)


def order_quarantine_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.reason_counts(read_input(spark, base_dir, "dw_orders", every_file=True), quality.order_rules())


def load_segments_validated(spark: SparkSession, base_dir: str, store_dir: str | None = None) -> DataFrame:
    """Complete segment rows once each with the tier number; incomplete rows quarantined."""
    raw = read_input(spark, base_dir, "dw_user_segments", every_file=True)
    _, bad = quality.split_by_rules(raw, quality.segment_rules())
    return _store_pair(
        spark, store_dir or store_root(spark, "validated"), "segments", quality.clean_segments(raw), bad
    )


def load_shows_validated(spark: SparkSession, base_dir: str, store_dir: str | None = None) -> DataFrame:
    """Shows with creator and start that do not end before starting, with duration."""
    raw = read_input(spark, base_dir, "dw_shows", every_file=True)
    _, bad = quality.split_by_rules(raw, quality.show_rules())
    return _store_pair(spark, store_dir or store_root(spark, "validated"), "shows", quality.clean_shows(raw), bad)


def referential_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    inp = load_inputs(spark, base_dir)
    return quality.referential_gaps(inp.users, inp.users_info, inp.segments, inp.shows, inp.orders)


def user_profile_merge(spark: SparkSession, base_dir: str, store_dir: str | None = None) -> DataFrame:
    """Store and return one profile row per user found in any user table."""
    inp = load_inputs(spark, base_dir)
    profile = quality.user_profile_merge(inp.users, inp.users_cs, inp.users_info)
    root = store_dir or store_root(spark, "profiles")
    run_id = new_run_id()
    path = write_run(profile, root, "user_profile", run_id)
    stored = spark.read.parquet(path)
    publish(spark, root, run_id, [("user_profile", path, stored.count())])
    return stored


def milestone_anomalies(spark: SparkSession, base_dir: str, launch_date: date = C.LAUNCH_DATE) -> DataFrame:
    inp = load_inputs(spark, base_dir)
    return quality.milestone_anomalies(inp.users, inp.users_cs, launch_date)


def show_schedule_anomalies(spark: SparkSession, base_dir: str, as_of: date | None = None) -> DataFrame:
    return quality.show_schedule_anomalies(read_input(spark, base_dir, "dw_shows"), _as_of(as_of))


def activation_funnel(spark: SparkSession, base_dir: str) -> DataFrame:
    inp = load_inputs(spark, base_dir)
    return quality.activation_funnel(inp.users, inp.users_cs, first_tier_reached(inp.segments))


def first_tier_reached_query(
    spark: SparkSession, base_dir: str, tiers: Sequence[str] = C.TOP_TIERS, role: str = C.HOST_ROLE
) -> DataFrame:
    return first_tier_reached(read_input(spark, base_dir, "dw_user_segments"), tiers, role)


def last_show_per_creator(spark: SparkSession, base_dir: str) -> DataFrame:
    return last_show(read_input(spark, base_dir, "dw_shows"))


def user_milestone_gaps(spark: SparkSession, base_dir: str, as_of: date | None = None) -> DataFrame:
    inp = load_inputs(spark, base_dir)
    return gaps(inp.users, inp.users_cs, _as_of(as_of))


def _clean_segments(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.clean_segments(read_input(spark, base_dir, "dw_user_segments"))


def segment_spells(spark: SparkSession, base_dir: str) -> DataFrame:
    return segments.segment_spells(_clean_segments(spark, base_dir))


def segment_transitions(spark: SparkSession, base_dir: str) -> DataFrame:
    return segments.segment_transitions(segments.segment_spells(_clean_segments(spark, base_dir)))


def segment_as_of(spark: SparkSession, base_dir: str, on_date: date | None = None) -> DataFrame:
    return segments.segment_as_of(_clean_segments(spark, base_dir), _as_of(on_date))


def top_tier_tenure(spark: SparkSession, base_dir: str, as_of: date | None = None) -> DataFrame:
    spells = segments.segment_spells(_clean_segments(spark, base_dir))
    return segments.top_tier_tenure(spells, _as_of(as_of))


def order_seller_segment(spark: SparkSession, base_dir: str) -> DataFrame:
    latest = latest_order_versions(read_input(spark, base_dir, "dw_orders"))
    return segments.order_seller_segment(latest, _clean_segments(spark, base_dir))


def host_show_cadence(spark: SparkSession, base_dir: str) -> DataFrame:
    return show_ops.host_show_cadence(read_input(spark, base_dir, "dw_shows"))


def hosting_sessions(spark: SparkSession, base_dir: str, gap_days: int = 30) -> DataFrame:
    return show_ops.hosting_sessions(read_input(spark, base_dir, "dw_shows"), gap_days)


def activation_month_retention(spark: SparkSession, base_dir: str, as_of: date | None = None) -> DataFrame:
    inp = load_inputs(spark, base_dir)
    return show_ops.activation_month_retention(inp.users_cs, inp.shows, _as_of(as_of))


def host_first_show_lag(spark: SparkSession, base_dir: str, as_of: date | None = None) -> DataFrame:
    inp = load_inputs(spark, base_dir)
    return show_ops.host_first_show_lag(inp.users_cs, inp.shows, _as_of(as_of))


def seller_to_host_conversion(spark: SparkSession, base_dir: str) -> DataFrame:
    inp = load_inputs(spark, base_dir)
    return segments.seller_to_host_conversion(inp.users, inp.users_cs, _clean_segments(spark, base_dir))


def cohort_snapshot_changes(
    spark: SparkSession, base_dir: str, from_date: date = date(2024, 7, 1), to_date: date | None = None
) -> DataFrame:
    return segments.cohort_snapshot_changes(_clean_segments(spark, base_dir), from_date, _as_of(to_date))


def tier_gmv_agreement(spark: SparkSession, base_dir: str) -> DataFrame:
    inp = load_inputs(spark, base_dir)
    facts = daily_order_facts(latest_order_versions(inp.orders), inp.shows)
    return segments.tier_gmv_agreement(_clean_segments(spark, base_dir), facts)


def show_slot_performance(spark: SparkSession, base_dir: str, as_of: date | None = None) -> DataFrame:
    inp = load_inputs(spark, base_dir)
    return show_ops.show_slot_performance(inp.shows, latest_order_versions(inp.orders), _as_of(as_of))


def username_lookalikes(spark: SparkSession, base_dir: str) -> DataFrame:
    return lookalikes(read_input(spark, base_dir, "dw_users_info"))



def time_to_top_survival(spark: SparkSession, base_dir: str, as_of: date = C.DEFAULT_AS_OF) -> DataFrame:
    users_cs, users, segments = (read_input(spark, base_dir, name) for name in ("dw_users_cs", "dw_users", "dw_user_segments"))
    return survival.time_to_top_survival(users_cs, users, segments, as_of)
