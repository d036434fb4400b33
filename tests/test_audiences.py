"""Hosts with busy buyers get the same overlaps as a join of all pairs gives."""

from __future__ import annotations

import pytest

from compare import assert_same
from hostlens.operators import buyers
from hostlens.plans import marketplace
from hostlens.plans.sql_text import reference_sql


@pytest.mark.parametrize("hosts", [0, 2, 5])
def test_overlaps_with_busy_buyers(spark, odd_dir, monkeypatch, hosts):
    monkeypatch.setattr(buyers, "BUSY_BUYER_HOSTS", hosts)
    assert assert_same(marketplace.host_audience_overlap(spark, odd_dir), reference_sql("host_audience_overlap"), odd_dir)


def test_pairs_are_dealt_by_their_number(spark, monkeypatch):
    # Made-up orders: 40 buyers who each buy from all of 30 hosts make 40 * 30 * 29 pairs.
    monkeypatch.setattr(buyers, "TASK_PAIRS", 1000)
    orders = spark.range(1200).selectExpr("id as show_id", "id % 40 as buyer_id", "id div 40 as credited_host_id")
    got = buyers.host_audience_overlap(orders)
    assert got.rdd.getNumPartitions() >= 34
    rows = got.collect()
    assert len(rows) == 300 and all(r.shared_buyers == 40 and r.similarity == 1 for r in rows)
