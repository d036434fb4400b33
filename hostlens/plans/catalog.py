"""The study on named catalog tables.

The cohort and the before/after table are tables that people and other jobs
read by name. The six reports are answered from them, also long after they were
built and whatever has happened to the inputs since.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from hostlens import config as C
from hostlens.operators.attribution import daily_order_facts
from hostlens.operators.cohort import cohort_counts
from hostlens.plans import reports
from hostlens.plans.study import build_cohort, build_pre_post
from hostlens.sources.catalog import named_inputs, replace_tables, table_property


def build_study_tables(spark: SparkSession, input_schema: str, result_schema: str, as_of: date = C.DEFAULT_AS_OF) -> None:
    """Replace the tables top_host_cohort and pre_post_metrics of `result_schema`."""
    inputs, kept = named_inputs(spark, input_schema), {"as_of": as_of.isoformat()}
    cohort = build_cohort(inputs, as_of)
    replace_tables(spark, result_schema, {"top_host_cohort": cohort, "pre_post_metrics": build_pre_post(inputs, cohort)}, kept)


def catalog_reports(
    spark: SparkSession, input_schema: str, result_schema: str, launch_date: date = C.LAUNCH_DATE
) -> dict[str, DataFrame]:
    """The six reports by name, with hosts and periods taken from the stored tables.

    Only the two reports on hosts who are new sellers also read orders and shows.
    """
    inputs = named_inputs(spark, input_schema)
    cohort, pre_post = (spark.table(f"{result_schema}.{name}") for name in ("top_host_cohort", "pre_post_metrics"))
    facts = daily_order_facts(inputs.orders, inputs.shows)
    return {
        "new_seller_sales": reports.new_seller_sales(cohort, facts),
        "new_seller_hosting": reports.new_seller_hosting(cohort, facts, launch_date),
        "host_gmv_pre_post": reports.host_gmv_pre_post(pre_post, launch_date),
        "new_seller_gmv_post": reports.new_seller_gmv_post(pre_post, launch_date),
        "cohort_counts": cohort_counts(cohort),
        "time_to_top_distribution": reports.time_to_top_distribution(pre_post, launch_date),
    }


def catalog_study_run(
    spark: SparkSession,
    input_schema: str = "analytics",
    result_schema: str = "analytics_scratch",
    as_of: date = C.DEFAULT_AS_OF,
    launch_date: date = C.LAUNCH_DATE,
    rebuild: bool = True,
) -> DataFrame:
    """Run the study from named tables to named tables; returns the before/after GMV per host.

    Without `rebuild` the two study tables stay as they are, with the as_of that
    they were built with, and only the reports are answered again. All six
    reports become tables of `result_schema`, which name that as_of too.
    """
    if rebuild:
        build_study_tables(spark, input_schema, result_schema, as_of)
    built = table_property(spark, f"{result_schema}.pre_post_metrics", "as_of")
    replace_tables(spark, result_schema, catalog_reports(spark, input_schema, result_schema, launch_date), {"as_of": built})
    return spark.table(f"{result_schema}.host_gmv_pre_post")
