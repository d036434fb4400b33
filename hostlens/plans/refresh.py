"""The whole study as one restartable job, and an incremental before/after refresh.

`host_report_refresh` writes every result of a run under its own run id: the
cohort first, then the before/after table (read back from storage, which cuts
the lineage), then the six reports. Only when all of them are committed is the
run's manifest published, so readers see either the previous complete run or
the new one, never a mix. A stopped run publishes nothing; running again
starts a new run.
"""

from __future__ import annotations

import hashlib
from datetime import date, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hostlens import config as C
from hostlens.operators.attribution import credit_orders, daily_order_facts
from hostlens.operators.cohort import cohort_counts
from hostlens.operators.metrics import OVERALL
from hostlens.plans import reports
from hostlens.plans.study import build_cohort
from hostlens.sources.store import latest_manifest, load_table, new_run_id, publish, store_root, store_table, write_run
from hostlens.sources.tables import load_inputs

REPORT_ORDER = (
    "top_host_cohort",
    "pre_post_metrics",
    "new_seller_sales",
    "new_seller_hosting",
    "host_gmv_pre_post",
    "new_seller_gmv_post",
    "cohort_counts",
    "time_to_top_distribution",
)


def run_study(
    spark: SparkSession,
    base_dir: str,
    root: str,
    as_of: date | None = None,
    launch_date: date = C.LAUNCH_DATE,
) -> DataFrame:
    """Write all eight results of one run under `root` and publish them together.

    Returns the run's manifest as (result, row_count).
    """
    run_id = new_run_id()
    inp = load_inputs(spark, base_dir)
    written: dict[str, str] = {}

    def save(name: str, df: DataFrame) -> DataFrame:
        written[name] = write_run(df, root, name, run_id)
        return spark.read.parquet(written[name])

    cohort = save("top_host_cohort", build_cohort(inp, as_of))
    # Per-day order facts feed three results; writing them once avoids
    # recomputing the order scan and shuffle for each.
    facts_path = write_run(daily_order_facts(inp.orders, inp.shows), f"{root}/_work", "order_facts", run_id)
    facts = spark.read.parquet(facts_path)
    pre_post = save("pre_post_metrics", reports.pre_post_metrics(cohort, facts))
    save("new_seller_sales", reports.new_seller_sales(cohort, facts))
    save("new_seller_hosting", reports.new_seller_hosting(cohort, facts, launch_date))
    save("host_gmv_pre_post", reports.host_gmv_pre_post(pre_post, launch_date))
    save("new_seller_gmv_post", reports.new_seller_gmv_post(pre_post, launch_date))
    save("cohort_counts", cohort_counts(cohort))
    save("time_to_top_distribution", reports.time_to_top_distribution(pre_post, launch_date))
    entries = [(name, written[name], spark.read.parquet(written[name]).count()) for name in REPORT_ORDER]
    manifest = publish(spark, root, run_id, entries)
    return manifest.select(F.col("name").alias("result"), "row_count")


def load_report(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A result of the newest complete run under `root`."""
    manifest = latest_manifest(spark, root)
    if manifest is None:
        raise FileNotFoundError(f"no complete run under {root}")
    return spark.read.parquet(manifest.where(F.col("name") == name).first()["path"])


def host_report_refresh(
    spark: SparkSession,
    base_dir: str,
    as_of: date | None = None,
    launch_date: date = C.LAUNCH_DATE,
    store_dir: str | None = None,
) -> DataFrame:
    """Run the whole study for `base_dir`; returns (result, row_count) per written result."""
    tag = hashlib.sha1(base_dir.encode()).hexdigest()[:12]
    root = store_dir or f"{store_root(spark, 'host_report')}/{tag}"
    return run_study(spark, base_dir, root, as_of, launch_date)


# ---------------------------------------------------------------- incremental

PRE_POST_KEYS = ["host_id", reports.PERIOD, "sold_type"]
PROGRESS = T.StructType([T.StructField("processed_through", T.TimestampNTZType())])


def _written_once(df: DataFrame, root: str, name: str) -> DataFrame:
    """`df` written to the work folder of `root` and read back, for steps that go over it several times."""
    return df.sparkSession.read.parquet(write_run(df, f"{root}/_work", name, new_run_id()))


def _pre_post_rows(cohort: DataFrame, orders: DataFrame, shows: DataFrame) -> DataFrame:
    table = reports.pre_post_metrics(cohort, daily_order_facts(orders, shows))
    return table.select(*PRE_POST_KEYS, *OVERALL)


def orders_credited_to(orders: DataFrame, shows: DataFrame, hosts: DataFrame) -> DataFrame:
    """Order rows credited to one of `hosts` (host_id): their show orders and own platform sales.

    A row is found by its show or, outside shows, by its seller, so one pass over the orders finds both.
    """
    host_shows = shows.join(hosts.withColumnRenamed("host_id", "creator_id"), "creator_id", "left_semi")
    wanted = host_shows.select(F.col("show_id").alias("_found_by"), F.lit(False).alias("_no_show")).unionByName(
        hosts.select(F.col("host_id").alias("_found_by"), F.lit(True).alias("_no_show"))
    )
    keyed = orders.withColumns({"_found_by": F.coalesce("show_id", "seller_id"), "_no_show": F.col("show_id").isNull()})
    return keyed.join(wanted, ["_found_by", "_no_show"], "left_semi").select(*orders.columns)


def start_pre_post(
    spark: SparkSession,
    base_dir: str,
    root: str,
    cutoff: datetime,
    as_of: date | None = None,
    cohort: DataFrame | None = None,
) -> DataFrame:
    """Store the before/after table over order rows loaded up to `cutoff`.

    `cohort` is the stored top-host cohort of the same tables, if there is one already.
    """
    inp = load_inputs(spark, base_dir)
    if cohort is None:
        cohort = _written_once(build_cohort(inp, as_of), root, "cohort")
    rows = _pre_post_rows(cohort, inp.orders.where(F.col("updated_at") <= F.lit(cutoff)), inp.shows)
    return _publish_state(spark, root, rows, cutoff)


def _publish_state(spark: SparkSession, root: str, rows: DataFrame, through: datetime) -> DataFrame:
    run_id = new_run_id()
    table = write_run(rows, root, "pre_post", run_id)
    progress = write_run(spark.createDataFrame([(through,)], PROGRESS), root, "progress", run_id)
    stored = spark.read.parquet(table)
    publish(spark, root, run_id, [("pre_post", table, stored.count()), ("progress", progress, 1)])
    return stored


def refresh_pre_post(
    spark: SparkSession, base_dir: str, root: str, as_of: date | None = None, cohort: DataFrame | None = None
) -> DataFrame:
    """Bring the stored before/after table up to date with rows loaded since its cutoff.

    Only hosts credited with a new row are recomputed (from all of their
    rows); every other host's rows are kept as stored. The new table and the
    new processed cutoff are published together, so a stop part way leaves
    the previous state, and a run with no new rows changes nothing.
    `cohort` is as in `start_pre_post`.
    """
    manifest = {r["name"]: r["path"] for r in latest_manifest(spark, root).collect()}
    stored = spark.read.parquet(manifest["pre_post"])
    through = spark.read.parquet(manifest["progress"]).first()["processed_through"]
    inp = load_inputs(spark, base_dir)
    new_rows = inp.orders.where(F.col("updated_at") > F.lit(through))
    # Rows credited to nobody (a NULL host) count for the new cutoff too.
    by_host = credit_orders(new_rows, inp.shows).groupBy(F.col("credited_host_id").alias("host_id"))
    newest_per_host = _written_once(by_host.agg(F.max("updated_at").alias("newest")), root, "newest_per_host")
    newest = newest_per_host.agg(F.max("newest")).first()[0]
    if newest is None:
        return stored
    if cohort is None:
        cohort = _written_once(build_cohort(inp, as_of), root, "cohort")
    touched = newest_per_host.where(F.col("host_id").isNotNull()).select("host_id")
    touched_cohort = cohort.join(touched, "host_id", "left_semi")
    known = orders_credited_to(inp.orders.where(F.col("updated_at") <= F.lit(newest)), inp.shows, touched_cohort.select("host_id"))
    recomputed = _pre_post_rows(touched_cohort, known, inp.shows)
    kept = stored.join(touched, "host_id", "left_anti")
    return _publish_state(spark, root, kept.unionByName(recomputed), newest)


DEFAULT_CUTOFF = datetime(2025, 6, 1)


def incremental_pre_post_refresh(
    spark: SparkSession,
    base_dir: str,
    cutoff: datetime = DEFAULT_CUTOFF,
    as_of: date | None = None,
    store_dir: str | None = None,
) -> DataFrame:
    """Build the before/after table as of `cutoff`, then refresh it with later rows."""
    root = store_dir or f"{store_root(spark, 'incremental_pre_post')}/{new_run_id()}"
    cohort = _written_once(build_cohort(load_inputs(spark, base_dir), as_of), root, "cohort")
    start_pre_post(spark, base_dir, root, cutoff, as_of, cohort)
    return refresh_pre_post(spark, base_dir, root, as_of, cohort)


# ---------------------------------------------------------------- restatement


def _per_period(pre_post: DataFrame, orders: str, gmv: str) -> DataFrame:
    return pre_post.groupBy("host_id", reports.PERIOD).agg(F.sum("over_all_orders").alias(orders), F.sum("over_all_gmv").alias(gmv))


def study_restatement(
    spark: SparkSession,
    base_dir: str,
    cutoff: datetime = datetime(2025, 1, 1),
    as_of: date = C.DEFAULT_AS_OF,
    store_dir: str | None = None,
) -> DataFrame:
    """Why the before/after figures of a stored run differ from those of a new one.

    The earlier run, over order rows loaded up to `cutoff`, is stored once in
    `store_dir` and only read afterwards; a later call with the same folder
    compares with the figures as they were published then. For each host and
    period whose order count changed, the difference is split into rows of
    orders that were unknown at the cutoff and later versions of known ones.

    The study counts every order row once. So the orders and GMV of the new run
    are those over rows up to the cutoff plus those over the other rows, and
    what later versions don't explain of the added rows is from new orders.
    """
    root = store_dir or f"{store_root(spark, 'restatement')}/{new_run_id()}"
    inp = load_inputs(spark, base_dir)
    cohort = _written_once(build_cohort(inp, as_of), root, "cohort")
    late, undated = F.col("updated_at") > F.lit(cutoff), F.col("updated_at").isNull()
    before = inp.orders.where(~late)
    rest = _written_once(inp.orders.where(late | undated), root, "rest_of_orders")
    added = rest.where(late)  # rows without a load time count in the new run only

    def run_over(orders: DataFrame) -> DataFrame:
        return reports.pre_post_metrics(cohort, daily_order_facts(orders, inp.shows))

    run_before = run_over(before)
    if latest_manifest(spark, f"{root}/pre_post_metrics") is None:
        run_before = store_table(spark, run_before, root, "pre_post_metrics")
    run_added = _written_once(run_over(added), root, "run_over_added_orders")
    new_run = run_before.unionByName(run_added).unionByName(run_over(rest.where(undated)))

    known = before.select("order_id").join(added.select("order_id").distinct(), "order_id", "left_semi").distinct()
    tables = [
        _per_period(load_table(spark, root, "pre_post_metrics"), "stored_orders", "stored_gmv"),
        _per_period(new_run, "new_orders", "new_gmv"),
        _per_period(run_added, "added_rows", "added_gmv"),
        _per_period(run_over(added.join(known, "order_id", "left_semi")), "rows_from_known_orders", "gmv_from_known_orders"),
    ]
    keys = ["host_id", reports.PERIOD]
    every = reduce(lambda left, right: left.join(right, keys, "full"), tables)
    every = every.withColumn("gmv_from_new_orders", F.col("added_gmv") - F.coalesce("gmv_from_known_orders", F.lit(0)))
    figures = ["stored_orders", "new_orders", "stored_gmv", "new_gmv", "gmv_from_new_orders", "gmv_from_known_orders"]
    filled = [F.coalesce(c, F.lit(0)).cast("decimal(38,2)" if "gmv" in c else "bigint").alias(c) for c in figures]
    return every.select(*keys, *filled).where("stored_orders <> new_orders")
