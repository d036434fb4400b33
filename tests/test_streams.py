"""Streaming jobs end equal to their batch counterparts, and survive restarts."""

from __future__ import annotations

import shutil

import pytest
from pyspark.sql import functions as F

from compare import assert_same
from hostlens.plans import streams
from hostlens.plans.sql_text import reference_sql
from hostlens.streaming.orders import new_alerts
from hostlens.streaming.runner import write_batch


def test_host_totals_stream(spark, odd_dir, tmp_path):
    home = str(tmp_path / "totals")
    first = streams.streaming_host_gmv_totals(spark, odd_dir, home)
    assert_same(first, reference_sql("streaming_host_gmv_totals"), odd_dir)
    # A restart over the same source finds nothing new and counts nothing twice.
    again = streams.streaming_host_gmv_totals(spark, odd_dir, home)
    assert_same(again, reference_sql("streaming_host_gmv_totals"), odd_dir)


def test_daily_channel_stream(spark, odd_dir, tmp_path):
    got = streams.streaming_daily_channel_gmv(spark, odd_dir, str(tmp_path / "daily"))
    assert_same(got, reference_sql("streaming_daily_channel_gmv"), odd_dir)


def test_status_rates_stream(spark, odd_dir, tmp_path):
    got = streams.streaming_channel_status_rates(spark, odd_dir, str(tmp_path / "status"))
    assert_same(got, reference_sql("streaming_channel_status_rates"), odd_dir)


def test_each_user_gives_one_alert_until_an_earlier_date_arrives(spark, tmp_path):
    home = str(tmp_path / "alerts")
    changes = new_alerts(["top"], "show_host", home)
    batches = [
        [(1, "2024-05-02"), (2, "2024-01-01"), (3, None)],
        [(1, "2024-05-02"), (2, "2024-02-01"), (3, None), (4, "2024-03-01")],
        [(1, "2024-04-01"), (3, "2024-06-01"), (4, "2024-03-01")],
    ]
    stored = []
    for number, rows in enumerate(batches):
        rows = spark.createDataFrame(rows, "id long, day string")
        rows = rows.selectExpr("id", "'show_host' as user_type", "'top' as user_segment_daily", "cast(day as date) as start_date")
        alerts = write_batch(changes(rows, number), f"{home}/changes", number)
        stored.append({(r.id, str(r.first_reached_date)) for r in alerts.collect()})
    assert stored == [
        {(1, "2024-05-02"), (2, "2024-01-01"), (3, "None")},
        {(4, "2024-03-01")},
        {(1, "2024-04-01"), (3, "2024-06-01")},
    ]


def test_alert_stream(spark, odd_dir, tmp_path):
    home = str(tmp_path / "alerts")
    got = streams.streaming_top_tier_alerts(spark, odd_dir, home)
    assert_same(got, reference_sql("streaming_top_tier_alerts"), odd_dir)
    again = streams.streaming_top_tier_alerts(spark, odd_dir, home)
    assert_same(again, reference_sql("streaming_top_tier_alerts"), odd_dir)


@pytest.mark.parametrize("name", ["host_gmv_totals", "daily_channel_gmv", "channel_status_rates"])
def test_later_files_replace_versions(spark, odd_dir, tmp_path, name):
    """A table of several files, read one at a time, with a stop after the second."""
    table = tmp_path / "dw_orders.parquet"
    shutil.copy(f"{odd_dir}/dw_shows.parquet", tmp_path / "dw_shows.parquet")
    orders = spark.read.parquet(f"{odd_dir}/dw_orders.parquet")
    newest = F.max("updated_at").alias("newest")
    last = orders.join(orders.groupBy("order_id").agg(newest), "order_id").where("updated_at = newest").drop("newest")
    # Made-up earlier versions of every order, with other values and gaps.
    early = last.withColumns(
        {
            "updated_at": F.col("updated_at") - F.expr("interval 1 day"),
            "order_number_items": F.when(F.col("order_id") % 2 == 0, 7),
            "order_gmv_usd": F.when(F.col("order_id") % 3 == 0, 12345),
            "order_status": F.lit("pending"),
        }
    )
    job = getattr(streams, f"streaming_{name}")

    def run():
        return job(spark, str(tmp_path), str(tmp_path / "home"), files_per_batch=1)

    early.select(orders.columns).coalesce(1).write.mode("append").parquet(str(table))
    orders.where("order_id % 2 = 0").coalesce(1).write.mode("append").parquet(str(table))
    run()
    orders.coalesce(1).write.mode("append").parquet(str(table))
    assert_same(run(), reference_sql(f"streaming_{name}"), odd_dir)
