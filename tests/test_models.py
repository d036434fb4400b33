"""Model quality on held-out hosts, and the deterministic model outputs."""

from __future__ import annotations

import os
from datetime import date

import pandas as pd
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from hostlens.operators import models
from hostlens.plans import modeling


def auc(rows) -> float:
    return BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="label").evaluate(rows)


def test_propensity_auc(spark):
    scores, held_out = modeling.propensity_run(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1"))
    assert held_out.count() > 50
    assert auc(held_out) >= 0.65
    assert scores.where((F.col("score") < 0) | (F.col("score") > 1)).count() == 0


def test_churn_auc(spark, sf_mid):
    scores, evaluation = modeling.churn_run(spark, sf_mid)
    assert auc(evaluation) >= 0.6
    assert scores.count() == scores.select("host_id").distinct().count()


def test_forecast_extends_a_line(spark):
    # Made-up host whose monthly GMV grows by $10 a month.
    as_of = date(2025, 7, 1)
    rows = [(1, date(2024, 7 + i, 15) if i < 6 else date(2025, i - 5, 15), 1000 * (i + 1)) for i in range(12)]
    facts = spark.createDataFrame(rows, "credited_host_id long, booked_date date, gmv_cents long")
    cohort = spark.createDataFrame([(1,)], "host_id long")
    got = models.host_gmv_forecast(cohort, facts, as_of).orderBy("month").collect()
    assert [r.month for r in got] == [date(2025, m, 1) for m in range(7, 13)]
    assert [round(r.forecast_gmv, 6) for r in got] == [130.0, 140.0, 150.0, 160.0, 170.0, 180.0]


def test_clusters_cover_every_host(spark, sf_mid):
    got = modeling.host_behavior_clusters(spark, sf_mid)
    assert got.count() == got.select("host_id").distinct().count()
    assert got.where((F.col("cluster") < 0) | (F.col("cluster") > 4)).count() == 0


def counted(df):
    """`df`, and a counter of how many of its rows were worked out."""
    seen = df.sparkSession.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            seen.add(batch.num_rows)
            yield batch

    return df.mapInArrow(count, df.schema), seen


def test_propensity_features_are_worked_out_once(spark):
    # Made-up hosts, one a day, of which every third reaches the top.
    features = [f"cast(id % {k + 2} as double) as {name}" for k, name in enumerate(models.PROPENSITY_FEATURES)]
    hosts = spark.range(900).selectExpr("id as host_id", "date_add(date'2023-01-01', cast(id as int)) as h", "double(id % 3 = 0) as label", *features)
    frame, seen = counted(hosts)
    assert models.top_tier_propensity(frame, date(2025, 7, 1))[0].count() > 800
    assert seen.value == 900


def test_behavior_features_are_worked_out_once(spark):
    # Made-up hosts.
    features = [f"cast(id % {k + 2} as double) as {name}" for k, name in enumerate(models.CLUSTER_FEATURES)]
    frame, seen = counted(spark.range(300).selectExpr("id as host_id", *features))
    assert models.host_behavior_clusters(frame).count() == 300
    assert seen.value == 300


def test_matched_cells_brute_force(spark, odd_dir):
    from hostlens.operators.attribution import daily_order_facts
    from hostlens.operators.cohort import first_tier_reached
    from hostlens.operators.orders import latest_order_versions
    from hostlens.sources.tables import load_inputs

    inp = load_inputs(spark, odd_dir)
    facts = daily_order_facts(latest_order_versions(inp.orders), inp.shows)
    got = models.matched_control_uplift(inp.users_cs, first_tier_reached(inp.segments), facts).toPandas()
    hosts = inp.users_cs.where("show_host_activated_at is not null").dropDuplicates(["user_id"]).toPandas()
    tops = set(r.id for r in first_tier_reached(inp.segments).collect())
    f = facts.where("credited_host_id is not null").toPandas()
    rows = []
    for h in hosts.itertuples():
        a = pd.Timestamp(h.show_host_activated_at).normalize()
        mine = f[f.credited_host_id == h.user_id]
        d = pd.to_datetime(mine.booked_date)
        prior = mine[(d >= a - pd.Timedelta(days=365)) & (d < a)].gmv_cents.astype(float).sum() / 100
        post = mine[(d >= a) & (d < a + pd.Timedelta(days=365))].gmv_cents.astype(float).sum() / 100
        import math

        band = math.floor(math.log10(max(prior, 0) + 1))
        rows.append((a.replace(day=1).date(), band, h.user_id in tops, post - prior))
    df = pd.DataFrame(rows, columns=["m", "b", "top", "u"])
    expected = {}
    for (m, b), g in df.groupby(["m", "b"]):
        t, c = g[g.top], g[~g.top]
        if len(t) and len(c):
            expected[(m, b)] = (len(t), len(c), t.u.mean() - c.u.mean())
    actual = {
        (r.activation_month, int(r.prior_gmv_band)): (r.top_hosts, r.control_hosts, r.uplift_difference)
        for r in got.itertuples()
    }
    assert set(actual) == {(m, int(b)) for m, b in expected}
    for (m, b), (t, c, diff) in expected.items():
        got_t, got_c, got_diff = actual[(m, int(b))]
        assert (got_t, got_c) == (t, c) and abs(got_diff - diff) < 1e-6
