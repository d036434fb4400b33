"""The study on named tables: what is stored stays until it is rebuilt."""

from __future__ import annotations

from datetime import date

import pytest
from hostlens.plans import marketplace, study
from hostlens.schemas import INPUT_SCHEMAS
from hostlens.sources.store import store_table

REPORTS = ("new_seller_sales", "new_seller_hosting", "new_seller_gmv_post", "cohort_counts", "time_to_top_distribution")


def name_inputs(spark, schema, base_dir):
    spark.sql(f"CREATE SCHEMA {schema}")
    for name in INPUT_SCHEMAS:
        spark.sql(f"CREATE TABLE {schema}.{name} USING parquet LOCATION '{base_dir}/{name}.parquet'")


def test_a_damaged_stored_table_is_found(spark, sf_small, tmp_path):
    root = str(tmp_path)
    stored = study.pre_post_metrics(spark, sf_small, store_dir=root)
    assert marketplace.gmv_reconciliation(spark, sf_small, store_dir=root).count() == 0
    # One row is lost on purpose.
    lost = stored.orderBy("host_id", "sold_type").first()
    left = stored.where((stored.host_id != lost.host_id) | ~stored.sold_type.eqNullSafe(lost.sold_type))
    store_table(spark, left, root, "pre_post_metrics")
    with pytest.raises(AssertionError):
        marketplace.gmv_reconciliation(spark, sf_small, store_dir=root)
