"""Laws the results must obey on the real tables, whatever their values."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import functions as F

from hostlens.operators.orders import latest_order_versions
from hostlens.plans import insights, marketplace, study, upkeep
from hostlens.sources.tables import read_input


def test_cohort_counts_add_up(spark, sf_mid):
    row = study.cohort_counts(spark, sf_mid).first()
    assert row.host_count == row.hosts_who_were_seller_activated + row.seller_activated_after_becoming_host


def test_first_n_counts_never_exceed_lifetime(spark, sf_mid):
    df = study.new_seller_hosting(spark, sf_mid)
    bad = df.where(
        (F.col("orders_in_first_30_days_of_host_activation") > F.col("orders_in_first_365_days_of_host_activation"))
        | (F.col("orders_in_first_365_days_of_host_activation") > F.col("over_all_orders"))
        | (F.col("shows_with_orders_in_first_30_days_of_host_activation")
           > F.col("shows_with_orders_in_first_365_days_of_host_activation"))
    )
    assert bad.count() == 0


def test_time_to_top_totals(spark, sf_mid):
    r8 = study.time_to_top_distribution(spark, sf_mid).agg(F.sum("host_count")).first()[0]
    r5 = study.host_gmv_pre_post(spark, sf_mid).count()
    r7 = study.cohort_counts(spark, sf_mid).first().host_count
    assert r8 == r5 <= r7


def test_new_seller_gmv_matches_flagship(spark, sf_mid):
    cols = [
        "host_id",
        "gmv_post_365_days_of_host_activation_show_own_listings",
        "gmv_post_365_days_of_host_activation_show_community_listings",
        "gmv_post_365_days_of_host_activation_non_show_platform_order",
    ]
    r6 = study.new_seller_gmv_post(spark, sf_mid).select(*cols)
    r5 = (
        study.host_gmv_pre_post(spark, sf_mid)
        .where(F.col("is_seller_activated_prior_to_host_activation") == "No")
        .select(*cols)
    )
    assert r6.exceptAll(r5).count() == 0 and r5.exceptAll(r6).count() == 0


def test_latest_versions_one_per_order(spark, odd_dir):
    orders = read_input(spark, odd_dir, "dw_orders")
    latest = latest_order_versions(orders)
    assert latest.count() == orders.select("order_id").distinct().count()
    # Input order and partitioning do not matter.
    shuffled = latest_order_versions(orders.repartition(7, "updated_at").orderBy(F.rand(3)))
    assert latest.exceptAll(shuffled).count() == 0


def test_merge_is_idempotent_and_cutoff_free(spark, odd_dir, tmp_path):
    full = marketplace.latest_order_versions(spark, odd_dir)
    for i, cutoff in enumerate([datetime(2020, 1, 1), datetime(2024, 6, 1), datetime(2030, 1, 1)]):
        merged = marketplace.merge_order_updates(spark, odd_dir, cutoff, str(tmp_path / f"m{i}"))
        assert merged.exceptAll(full).count() == 0 and full.exceptAll(merged).count() == 0
    from hostlens.operators.orders import merge_latest

    batch = read_input(spark, odd_dir, "dw_orders").where(F.col("updated_at") > datetime(2024, 6, 1))
    twice = merge_latest(merge_latest(full, batch), batch)
    assert twice.exceptAll(full).count() == 0


def test_horizons_and_windows_never_fall(spark, sf_mid):
    fn = marketplace.first_n_day_metrics(spark, sf_mid)
    a, b = fn.where("horizon_days = 30").alias("a"), fn.where("horizon_days = 365").alias("b")
    j = a.join(b, "host_id")
    assert j.where((F.col("a.orders") > F.col("b.orders")) | (F.col("a.shows_with_orders") > F.col("b.shows_with_orders"))).count() == 0
    sweep = marketplace.pre_post_window_sweep(spark, sf_mid)
    x, y = sweep.alias("x"), sweep.alias("y")
    jj = x.join(y, (F.col("x.host_id") == F.col("y.host_id")) & (F.col("x.window_days") < F.col("y.window_days")))
    assert jj.where((F.col("x.orders_post") > F.col("y.orders_post")) | (F.col("x.orders_prior") > F.col("y.orders_prior"))).count() == 0


def test_quarantine_partitions_the_input(spark, odd_dir, tmp_path):
    good = upkeep.load_orders_validated(spark, odd_dir, str(tmp_path))
    total = read_input(spark, odd_dir, "dw_orders").count()
    from hostlens.sources.store import latest_manifest

    manifest = {r.name: r.row_count for r in latest_manifest(spark, str(tmp_path)).collect()}
    assert manifest["orders"] == good.count()
    assert manifest["orders"] + manifest["orders_quarantine"] == total


def test_segment_transition_law(spark, odd_dir):
    spells = upkeep.segment_spells(spark, odd_dir)
    per_type = spells.groupBy("user_type").agg(
        (F.count(F.lit(1)) - F.count_distinct("id")).alias("expected")
    )
    trans = upkeep.segment_transitions(spark, odd_dir).groupBy("user_type").agg(F.sum("transitions").alias("got"))
    j = per_type.join(trans, "user_type", "left").fillna(0, ["got"])
    assert j.where(F.col("expected") != F.col("got")).count() == 0


def test_order_seller_segment_adds_up(spark, odd_dir):
    total = upkeep.order_seller_segment(spark, odd_dir).agg(F.sum("orders")).first()[0]
    latest = marketplace.latest_order_versions(spark, odd_dir)
    assert total == latest.where(F.col("seller_id").isNotNull() & F.col("booked_at").isNotNull()).count()


def test_group_summary_hosts_add_up(spark, sf_mid):
    hosts = insights.cohort_group_summary(spark, sf_mid).agg(F.sum("hosts")).first()[0]
    assert hosts == study.host_gmv_pre_post(spark, sf_mid).count()
