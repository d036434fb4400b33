"""The study refresh publishes complete runs only; the incremental refresh
matches a full rebuild."""

from __future__ import annotations

import dataclasses
from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import types as T

from compare import assert_same
from hostlens.plans import refresh, study
from hostlens.plans.sql_text import reference_sql
from hostlens.sources.store import latest_manifest, new_run_id, write_run
from hostlens.sources.tables import load_inputs


def test_partial_run_stays_invisible(spark, sf_small, tmp_path):
    root = str(tmp_path / "study")
    refresh.host_report_refresh(spark, sf_small, store_dir=root)
    first = latest_manifest(spark, root).first().run_id
    # A run that stops after writing one result publishes nothing.
    write_run(study.cohort_counts(spark, sf_small), root, "cohort_counts", new_run_id())
    assert latest_manifest(spark, root).first().run_id == first
    refresh.host_report_refresh(spark, sf_small, store_dir=root)
    second = latest_manifest(spark, root).first().run_id
    assert second > first
    assert_same(refresh.load_report(spark, root, "cohort_counts"), reference_sql("cohort_counts"), sf_small)


@pytest.mark.parametrize("cutoff", [datetime(2023, 1, 1), datetime(2025, 6, 1), datetime(2031, 1, 1)])
def test_incremental_matches_full_rebuild(spark, odd_dir, tmp_path, cutoff):
    root = str(tmp_path / "inc")
    got = refresh.incremental_pre_post_refresh(spark, odd_dir, cutoff, store_dir=root)
    assert_same(got, reference_sql("incremental_pre_post_refresh"), odd_dir)
    # Nothing new: a second refresh changes nothing.
    again = refresh.refresh_pre_post(spark, odd_dir, root)
    assert_same(again, reference_sql("incremental_pre_post_refresh"), odd_dir)


def test_refresh_on_its_own_matches_full_rebuild(spark, odd_dir, tmp_path):
    root = str(tmp_path / "inc")
    refresh.start_pre_post(spark, odd_dir, root, datetime(2025, 1, 1))
    got = refresh.refresh_pre_post(spark, odd_dir, root)
    assert_same(got, reference_sql("incremental_pre_post_refresh"), odd_dir)


def test_new_rows_credited_to_nobody_move_the_cutoff(spark, sf_small, tmp_path, monkeypatch):
    # Made-up orders: the last one is of a show that is missing.
    seller = study.build_cohort(load_inputs(spark, sf_small)).first().host_id
    first, last = datetime(2024, 1, 1), datetime(2024, 3, 1)
    rows = [(1, seller, 5, None, first, 1, 100, "completed", first), (2, seller, 5, -7, last, 1, 100, "completed", last)]
    inputs = load_inputs(spark, sf_small)
    made_up = dataclasses.replace(inputs, orders=spark.createDataFrame(rows, inputs.orders.schema))
    monkeypatch.setattr(refresh, "load_inputs", lambda *_: made_up)
    root = str(tmp_path / "inc")
    before = refresh.start_pre_post(spark, sf_small, root, first).collect()
    assert refresh.refresh_pre_post(spark, sf_small, root).collect() == before
    progress = latest_manifest(spark, root).where("name = 'progress'").first().path
    assert spark.read.parquet(progress).first().processed_through == last


def test_orders_of_hosts_are_found_in_one_pass(spark, sf_small):
    inp = load_inputs(spark, sf_small)
    plan = refresh.orders_credited_to(inp.orders, inp.shows, inp.shows.selectExpr("creator_id as host_id"))
    scans = [line for line in plan._jdf.queryExecution().executedPlan().toString().splitlines() if "dw_orders" in line and "ReadSchema" in line]
    assert len(scans) == 1


def test_orders_of_hosts_with_missing_values(spark):
    # Made-up orders: show 10 is hosted by 1, show 1 by 2, and show 12 by nobody.
    shows = spark.createDataFrame([(10, 1), (1, 2), (12, None), (None, 1)], "show_id bigint, creator_id bigint")
    rows = [
        ("own", None, 1),
        ("own", None, 1),
        ("of another seller in the show", 10, 3),
        ("without seller in the show", 10, None),
        ("other show", 1, 1),
        ("missing show", 11, 1),
        ("show of nobody", 12, 1),
        ("other seller", None, 10),
        ("nobody", None, None),
    ]
    orders = spark.createDataFrame(rows, "what string, show_id bigint, seller_id bigint")
    got = refresh.orders_credited_to(orders, shows, spark.createDataFrame([(1,), (1,), (None,)], "host_id bigint"))
    assert got.columns == orders.columns
    assert sorted(r.what for r in got.collect()) == sorted(what for what, _, _ in rows[:4])


def test_restatement_reads_the_order_log_once_more_after_its_runs(spark, sf_small, tmp_path):
    got = refresh.study_restatement(spark, sf_small, store_dir=str(tmp_path / "kept"))
    plan = got._jdf.queryExecution().executedPlan().toString()
    # Only to tell which of the added rows are of known orders.
    assert len([line for line in plan.splitlines() if "dw_orders" in line and "ReadSchema" in line]) == 1


def test_restatement_of_a_log_that_changed_since(spark, sf_small, tmp_path, monkeypatch):
    inputs = load_inputs(spark, sf_small)
    host = study.build_cohort(inputs).where("show_host_activated_date is not null").first()
    booked = datetime.combine(host.show_host_activated_date, datetime.min.time())
    cutoff, later = datetime(2025, 1, 1), datetime(2025, 2, 1)

    def restated(rows):
        # Made-up orders of one host: (order_id, cents, updated_at).
        orders = [(k, host.host_id, 5, None, booked, 1, cents, "completed", at) for k, cents, at in rows]
        made_up = dataclasses.replace(inputs, orders=spark.createDataFrame(orders, nullable))
        monkeypatch.setattr(refresh, "load_inputs", lambda *_: made_up)
        return [tuple(r)[2:] for r in refresh.study_restatement(spark, sf_small, cutoff, store_dir=str(tmp_path / "kept")).collect()]

    nullable = T.StructType([T.StructField(f.name, f.dataType) for f in inputs.orders.schema])
    usd = lambda cents: Decimal(cents) / 100
    first = [(1, 100, cutoff), (1, 100, cutoff), (2, None, cutoff)]
    assert restated(first) == []
    # A later version, a new order that is repeated, and a row without a load time.
    more = [*first, (1, 150, later), (3, 1000, later), (3, 1000, later), (4, 7, None)]
    assert restated(more) == [(3, 7, usd(200), usd(2357), usd(2000), usd(150))]
    # The earlier run stays as it was stored when its rows of order 1 are gone from the log, which is then new.
    assert restated(more[2:]) == [(3, 5, usd(200), usd(2157), usd(2150), usd(0))]
    assert restated([(9, 1, later)]) == [(3, 1, usd(200), usd(1), usd(1), usd(0))]
