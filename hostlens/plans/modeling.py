"""Runnable model-based queries over the tables under `base_dir`.

Models read the current version of every order (one row per order), summed
per seller, show and day before crediting.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from hostlens import config as C
from hostlens.operators import models
from hostlens.operators.attribution import daily_order_facts
from hostlens.operators.cohort import first_tier_reached
from hostlens.operators.orders import latest_order_versions
from hostlens.plans.study import build_cohort
from hostlens.sources.tables import Inputs, load_inputs


def _as_of(as_of: date | None) -> date:
    return C.DEFAULT_AS_OF if as_of is None else as_of


def _facts(inp: Inputs) -> DataFrame:
    return daily_order_facts(latest_order_versions(inp.orders), inp.shows)


def propensity_run(spark: SparkSession, base_dir: str, as_of: date | None = None) -> tuple[DataFrame, DataFrame]:
    """(scores, held-out evaluation rows) of the top-tier propensity model."""
    inp = load_inputs(spark, base_dir)
    frame = models.propensity_frame(inp.users, inp.users_cs, inp.shows, _facts(inp), first_tier_reached(inp.segments))
    return models.top_tier_propensity(frame, _as_of(as_of))


def top_tier_propensity(spark: SparkSession, base_dir: str, as_of: date | None = None) -> DataFrame:
    """Chance of each host reaching a top tier within a year, from its first 30 days."""
    return propensity_run(spark, base_dir, as_of)[0]


def churn_run(spark: SparkSession, base_dir: str, as_of: date | None = None) -> tuple[DataFrame, DataFrame]:
    """(scores, evaluation rows at the cutoff) of the churn-risk model."""
    inp = load_inputs(spark, base_dir)
    return models.host_churn_risk(inp.shows, _facts(inp), _as_of(as_of))


def host_churn_risk(spark: SparkSession, base_dir: str, as_of: date | None = None) -> DataFrame:
    """Risk of each host hosting no show in the next 90 days."""
    return churn_run(spark, base_dir, as_of)[0]


def host_gmv_forecast(spark: SparkSession, base_dir: str, as_of: date | None = None) -> DataFrame:
    """Next six months of credited GMV per top host, from a trend line over the last year."""
    inp = load_inputs(spark, base_dir)
    return models.host_gmv_forecast(build_cohort(inp, as_of), _facts(inp), _as_of(as_of))


def host_behavior_clusters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hosts grouped by show cadence, channel mix and GMV."""
    inp = load_inputs(spark, base_dir)
    return models.host_behavior_clusters(models.host_behavior_frame(inp.shows, _facts(inp)))


def matched_control_uplift(spark: SparkSession, base_dir: str) -> DataFrame:
    """Top hosts' GMV change against never-top hosts of the same month and prior GMV band."""
    inp = load_inputs(spark, base_dir)
    return models.matched_control_uplift(inp.users_cs, first_tier_reached(inp.segments), _facts(inp))
