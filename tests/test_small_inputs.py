"""Few or no rows, and tables whose files disagree."""

from __future__ import annotations

import pytest

from hostlens.operators import graph, stats
from hostlens.plans import marketplace, upkeep
from hostlens.plans.reports import POST_COLUMNS, PRIOR_COLUMN
from hostlens.schemas import INPUT_SCHEMAS
from hostlens.sources.tables import SchemaMismatch, read_input


def test_rank_of_an_empty_network(spark):
    assert graph.pagerank(spark.createDataFrame([], "src long, dst long, weight long")).collect() == []


@pytest.mark.parametrize("hosts", [1, 2, 5])
def test_interval_of_a_few_hosts(spark, hosts):
    columns = ["host_id long", *(f"`{name}` decimal(38,2)" for name, _ in POST_COLUMNS), f"`{PRIOR_COLUMN}` decimal(38,2)"]
    rows = spark.range(1, hosts + 1).selectExpr("id as host_id", *[f"cast(id * 10 as decimal(38,2)) as `{c.split('`')[1]}`" for c in columns[1:]])
    row = stats.bootstrap_uplift_interval(rows).first()
    assert row.n == hosts
    assert row.lower <= row.mean_uplift <= row.upper


def test_one_file_of_another_type_fails_the_load(spark, tmp_path):
    path = str(tmp_path / "dw_shows.parquet")
    shows = spark.createDataFrame([], INPUT_SCHEMAS["dw_shows"])
    shows.coalesce(1).write.parquet(path)
    shows.withColumn("creator_id", shows.creator_id.cast("int")).coalesce(1).write.mode("append").parquet(path)
    with pytest.raises(SchemaMismatch):
        read_input(spark, str(tmp_path), "dw_shows", every_file=True)


def test_parameters_other_than_the_defaults(spark, odd_dir):
    by_horizon = marketplace.first_n_day_metrics(spark, odd_dir, horizons=(7,))
    assert {r[0] for r in by_horizon.select([c for c in by_horizon.columns if "horizon" in c]).distinct().collect()} == {7}
    one_break = upkeep.hosting_sessions(spark, odd_dir, gap_days=0).count()
    assert one_break > upkeep.hosting_sessions(spark, odd_dir, gap_days=10_000).count()
    sellers = upkeep.first_tier_reached_query(spark, odd_dir, role="seller")
    assert sellers.exceptAll(upkeep.first_tier_reached_query(spark, odd_dir)).count() > 0
