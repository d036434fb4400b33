"""Host-level models: features from DataFrame aggregates, fitting with Spark MLlib.

Every feature is a grouped aggregate over rows dated before the moment the
prediction is made, so no model sees its own label window. Fitting and
scoring run in MLlib (distributed gradient descent / Lloyd iterations); no
host's rows are collected anywhere. Fitting goes over its rows several times,
so the features are stored first and the order log is summed up only once.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hostlens import config as C
from hostlens.sources.store import kept


def _log_usd(cents: Column) -> Column:
    """log(1 + dollars), negatives counted as 0, as a scale-free money feature."""
    return F.log1p(F.greatest(cents.cast("double") / 100.0, F.lit(0.0)))


def _fit_logistic(train: DataFrame, features: Sequence[str]):
    assembler = VectorAssembler(inputCols=list(features), outputCol="_raw", handleInvalid="keep")
    scaler = StandardScaler(inputCol="_raw", outputCol="features", withMean=True, withStd=True)
    model = LogisticRegression(featuresCol="features", labelCol="label", maxIter=100, regParam=0.01)
    return Pipeline(stages=[assembler, scaler, model]).fit(train)


def _scores(model, frame: DataFrame, key: str) -> DataFrame:
    scored = model.transform(frame)
    return scored.select(F.col(key).alias("host_id"), vector_to_array("probability")[1].alias("score"))


# ------------------------------------------------------------- top-tier propensity

PROPENSITY_FEATURES = (
    "orders_first30",
    "gmv_first30",
    "own_orders_first30",
    "community_orders_first30",
    "orders_prior365",
    "gmv_prior365",
    "shows_first30",
    "sold_before_hosting",
    "days_selling_before",
    "days_joined_before",
    "live_within30",
)


def propensity_frame(
    users: DataFrame, users_cs: DataFrame, shows: DataFrame, facts: DataFrame, first_top: DataFrame
) -> DataFrame:
    """One row per host with a host date H: label and features dated before H + 30."""
    hosts = (
        users_cs.where(F.col("show_host_activated_at").isNotNull())
        .dropDuplicates(["user_id"])
        .select(
            F.col("user_id").alias("host_id"),
            F.to_date("show_host_activated_at").alias("h"),
            F.to_date("live_show_host_activated_at").alias("live"),
        )
    )
    h, day = F.col("h"), F.col("booked_date")
    first30 = (day >= h) & (day < F.date_add(h, 30))
    prior = (day >= F.date_sub(h, 365)) & (day < h)
    credited = facts.where(F.col("credited_host_id").isNotNull())
    order_feats = (
        credited.join(hosts.select("host_id", "h"), credited.credited_host_id == hosts.host_id)
        .where((day >= F.date_sub(h, 365)) & (day < F.date_add(h, 30)))
        .groupBy("host_id")
        .agg(
            F.sum(F.when(first30, F.col("orders")).otherwise(0)).alias("orders_first30"),
            _log_usd(F.sum(F.when(first30, F.col("gmv_cents")).otherwise(0))).alias("gmv_first30"),
            F.sum(F.when(first30 & (F.col("sold_type") == C.SOLD_OWN), F.col("orders")).otherwise(0)).alias(
                "own_orders_first30"
            ),
            F.sum(F.when(first30 & (F.col("sold_type") == C.SOLD_COMMUNITY), F.col("orders")).otherwise(0)).alias(
                "community_orders_first30"
            ),
            F.sum(F.when(prior, F.col("orders")).otherwise(0)).alias("orders_prior365"),
            _log_usd(F.sum(F.when(prior, F.col("gmv_cents")).otherwise(0))).alias("gmv_prior365"),
        )
    )
    start = F.to_date("start_at")
    show_feats = (
        shows.where(F.col("creator_id").isNotNull())
        .join(hosts.select(F.col("host_id").alias("creator_id"), "h"), "creator_id")
        .where((start >= h) & (start < F.date_add(h, 30)))
        .groupBy(F.col("creator_id").alias("host_id"))
        .agg(F.count(F.lit(1)).alias("shows_first30"))
    )
    dates = users.select(
        F.col("user_id").alias("host_id"),
        F.to_date("joined_at").alias("joined"),
        F.to_date("seller_activated_at").alias("seller"),
    )
    label = F.when(F.col("first_reached_date") < F.date_add(h, 365), 1.0).otherwise(0.0)
    frame = (
        hosts.join(dates, "host_id", "left")
        .join(order_feats, "host_id", "left")
        .join(show_feats, "host_id", "left")
        .join(first_top.select(F.col("id").alias("host_id"), "first_reached_date"), "host_id", "left")
    )
    return frame.select(
        "host_id",
        "h",
        label.alias("label"),
        *[F.coalesce(F.col(c), F.lit(0)).cast("double").alias(c) for c in (
            "orders_first30", "gmv_first30", "own_orders_first30", "community_orders_first30",
            "orders_prior365", "gmv_prior365", "shows_first30",
        )],
        F.when(F.col("seller") < h, 1.0).otherwise(0.0).alias("sold_before_hosting"),
        F.log1p(F.greatest(F.coalesce(F.datediff(h, F.col("seller")), F.lit(0)), F.lit(0)).cast("double")).alias(
            "days_selling_before"
        ),
        F.log1p(F.greatest(F.coalesce(F.datediff(h, F.col("joined")), F.lit(0)), F.lit(0)).cast("double")).alias(
            "days_joined_before"
        ),
        F.when(F.col("live") < F.date_add(h, 30), 1.0).otherwise(0.0).alias("live_within30"),
    )


def top_tier_propensity(frame: DataFrame, as_of: date, holdout_days: int = 90) -> tuple[DataFrame, DataFrame]:
    """(scores of hosts activated before as_of - 30 days, held-out evaluation rows).

    Labels need a full year after activation, so training uses hosts activated
    before as_of - 365 days, minus the latest `holdout_days` of them, which are
    kept aside to measure quality.
    """
    frame = kept(frame, "models", "propensity_features")
    labelled_until = F.date_sub(F.lit(as_of), 365)
    holdout_from = F.date_sub(F.lit(as_of), 365 + holdout_days)
    train = frame.where(F.col("h") < holdout_from)
    held_out = frame.where((F.col("h") >= holdout_from) & (F.col("h") < labelled_until))
    model = _fit_logistic(train, PROPENSITY_FEATURES)
    scored = _scores(model, frame.where(F.col("h") < F.date_sub(F.lit(as_of), 30)), "host_id")
    evaluation = _scores(model, held_out, "host_id").join(held_out.select("host_id", "label"), "host_id")
    return scored, evaluation


# ------------------------------------------------------------------- churn risk

CHURN_FEATURES = (
    "has_shows",
    "days_since_last_show",
    "shows_30",
    "shows_90",
    "shows_365",
    "tenure_days",
    "orders_90",
    "gmv_90",
)


def churn_features(shows: DataFrame, facts: DataFrame, hosts: DataFrame, at: date) -> DataFrame:
    """Hosting and sales features of `hosts` (host_id) from rows dated before `at`."""
    t = F.lit(at)
    start = F.to_date("start_at")
    before = shows.where(F.col("creator_id").isNotNull() & (start < t))
    show_feats = before.groupBy(F.col("creator_id").alias("host_id")).agg(
        F.max(start).alias("_last"),
        F.min(start).alias("_first"),
        F.count(F.when(start >= F.date_sub(t, 30), 1)).alias("shows_30"),
        F.count(F.when(start >= F.date_sub(t, 90), 1)).alias("shows_90"),
        F.count(F.when(start >= F.date_sub(t, 365), 1)).alias("shows_365"),
    )
    day = F.col("booked_date")
    recent = facts.where(F.col("credited_host_id").isNotNull() & (day >= F.date_sub(t, 90)) & (day < t))
    order_feats = recent.groupBy(F.col("credited_host_id").alias("host_id")).agg(
        F.sum("orders").alias("orders_90"), _log_usd(F.sum("gmv_cents")).alias("gmv_90")
    )
    frame = hosts.join(show_feats, "host_id", "left").join(order_feats, "host_id", "left")
    return frame.select(
        "host_id",
        F.when(F.col("_last").isNotNull(), 1.0).otherwise(0.0).alias("has_shows"),
        F.log1p(F.coalesce(F.datediff(t, F.col("_last")), F.lit(0)).cast("double")).alias("days_since_last_show"),
        *[F.coalesce(F.col(c), F.lit(0)).cast("double").alias(c) for c in ("shows_30", "shows_90", "shows_365")],
        F.log1p(F.coalesce(F.datediff(t, F.col("_first")), F.lit(0)).cast("double")).alias("tenure_days"),
        F.coalesce(F.col("orders_90"), F.lit(0)).cast("double").alias("orders_90"),
        F.coalesce(F.col("gmv_90"), F.lit(0.0)).alias("gmv_90"),
    )


def _quiet_label(shows: DataFrame, hosts: DataFrame, start: date, end: date) -> DataFrame:
    """1.0 for hosts with no show starting in [start, end), else 0.0."""
    start_day = F.to_date("start_at")
    active = (
        shows.where(F.col("creator_id").isNotNull() & (start_day >= F.lit(start)) & (start_day < F.lit(end)))
        .select(F.col("creator_id").alias("host_id"))
        .distinct()
        .withColumn("_active", F.lit(1))
    )
    return hosts.join(active, "host_id", "left").select(
        "host_id", F.when(F.col("_active").isNull(), 1.0).otherwise(0.0).alias("label")
    )


def host_churn_risk(shows: DataFrame, facts: DataFrame, as_of: date, window: int = 90) -> tuple[DataFrame, DataFrame]:
    """(risk scores of hosts with a show before as_of, evaluation rows at the cutoff).

    cutoff = as_of - window. The model learns from features before
    cutoff - window and the quiet label over [cutoff - window, cutoff); it
    scores features before cutoff, evaluated against [cutoff, as_of).
    """
    from datetime import timedelta

    cutoff = as_of - timedelta(days=window)
    train_at = cutoff - timedelta(days=window)

    def creators_before(day: date) -> DataFrame:
        return (
            shows.where(F.col("creator_id").isNotNull() & (F.col("start_at") < F.lit(day).cast("timestamp_ntz")))
            .select(F.col("creator_id").alias("host_id"))
            .distinct()
        )

    train_hosts = creators_before(train_at)
    train = churn_features(shows, facts, train_hosts, train_at).join(
        _quiet_label(shows, train_hosts, train_at, cutoff), "host_id"
    )
    train = kept(train, "models", "churn_features")
    model = _fit_logistic(train, CHURN_FEATURES)
    scored = _scores(model, churn_features(shows, facts, creators_before(as_of), cutoff), "host_id")
    seen = creators_before(cutoff)
    evaluation = scored.join(_quiet_label(shows, seen, cutoff, as_of), "host_id")
    return scored, evaluation


# ------------------------------------------------------------------- forecasting

def host_gmv_forecast(cohort: DataFrame, facts: DataFrame, as_of: date, history: int = 12, ahead: int = 6) -> DataFrame:
    """Monthly GMV forecast per top host: a least-squares line over its last `history` months.

    Months without orders count as 0. The line is fitted from five grouped
    sums per host (n, sum t, sum y, sum ty, sum t^2), extended over `ahead`
    months from the month of as_of on, and floored at 0.
    """
    this_month = F.trunc(F.lit(as_of), "month")
    month = F.trunc("booked_date", "month")
    t = F.months_between(month, this_month).cast("int")
    credited = facts.where(F.col("credited_host_id").isNotNull())
    hosts = cohort.select("host_id")
    monthly = (
        credited.join(hosts, credited.credited_host_id == hosts.host_id, "left_semi")
        .where((t < 0) & (t >= -history))
        .groupBy(F.col("credited_host_id").alias("host_id"), t.alias("t"))
        .agg((F.sum("gmv_cents").cast("double") / 100.0).alias("y"))
    )
    n = float(history)
    ts = [-history + i for i in range(history)]
    st, stt = float(sum(ts)), float(sum(x * x for x in ts))
    sums = hosts.join(
        monthly.groupBy("host_id").agg(F.sum("y").alias("sy"), F.sum(F.col("t") * F.col("y")).alias("sty")),
        "host_id",
        "left",
    ).fillna(0.0, ["sy", "sty"])
    slope = (F.lit(n) * F.col("sty") - F.lit(st) * F.col("sy")) / F.lit(n * stt - st * st)
    intercept = (F.col("sy") - slope * F.lit(st)) / F.lit(n)
    steps = F.explode(F.sequence(F.lit(0), F.lit(ahead - 1))).alias("k")
    fitted = sums.select("host_id", intercept.alias("a"), slope.alias("b"), steps)
    return fitted.select(
        "host_id",
        F.add_months(this_month, F.col("k")).alias("month"),
        F.greatest(F.col("a") + F.col("b") * F.col("k"), F.lit(0.0)).alias("forecast_gmv"),
    )


# -------------------------------------------------------------------- clustering

CLUSTER_FEATURES = ("shows_per_month", "own_share", "community_share", "platform_share", "log_gmv")


def host_behavior_frame(shows: DataFrame, facts: DataFrame) -> DataFrame:
    """Cadence, channel mix and GMV per host with at least one show."""
    dated = shows.where(F.col("creator_id").isNotNull() & F.col("start_at").isNotNull())
    cadence = dated.groupBy(F.col("creator_id").alias("host_id")).agg(
        F.count(F.lit(1)).alias("_shows"),
        (F.months_between(F.max("start_at"), F.min("start_at")) + F.lit(1.0)).alias("_months"),
    )
    credited = facts.where(F.col("credited_host_id").isNotNull())
    mix = credited.groupBy(F.col("credited_host_id").alias("host_id")).agg(
        F.sum(F.when(F.col("sold_type") == C.SOLD_OWN, F.col("gmv_cents")).otherwise(0)).alias("_own"),
        F.sum(F.when(F.col("sold_type") == C.SOLD_COMMUNITY, F.col("gmv_cents")).otherwise(0)).alias("_com"),
        F.sum(F.when(F.col("sold_type") == C.SOLD_PLATFORM, F.col("gmv_cents")).otherwise(0)).alias("_plat"),
        F.sum("gmv_cents").alias("_all"),
    )
    frame = cadence.join(mix, "host_id", "left")
    total = F.greatest(F.coalesce(F.col("_own") + F.col("_com") + F.col("_plat"), F.lit(0)), F.lit(1)).cast("double")
    return frame.select(
        "host_id",
        (F.col("_shows") / F.col("_months")).alias("shows_per_month"),
        (F.greatest(F.coalesce(F.col("_own"), F.lit(0)), F.lit(0)) / total).alias("own_share"),
        (F.greatest(F.coalesce(F.col("_com"), F.lit(0)), F.lit(0)) / total).alias("community_share"),
        (F.greatest(F.coalesce(F.col("_plat"), F.lit(0)), F.lit(0)) / total).alias("platform_share"),
        _log_usd(F.coalesce(F.col("_all"), F.lit(0))).alias("log_gmv"),
    )


def host_behavior_clusters(frame: DataFrame, k: int = 5, seed: int = 7) -> DataFrame:
    """K-means groups of hosts on standardized behaviour features."""
    frame = kept(frame, "models", "behavior_features")
    assembler = VectorAssembler(inputCols=list(CLUSTER_FEATURES), outputCol="_raw")
    scaler = StandardScaler(inputCol="_raw", outputCol="features", withMean=True, withStd=True)
    kmeans = KMeans(featuresCol="features", predictionCol="cluster", k=k, seed=seed, maxIter=50)
    model = Pipeline(stages=[assembler, scaler, kmeans]).fit(frame)
    return model.transform(frame).select("host_id", "cluster", *CLUSTER_FEATURES)


# ------------------------------------------------------------ matched comparison

def host_period_gmv(hosts: DataFrame, facts: DataFrame, days: int = C.PERIOD_DAYS) -> DataFrame:
    """Credited GMV (dollars) in the `days` before and after each host's date `h`."""
    day, h = F.col("booked_date"), F.col("h")
    credited = facts.where(F.col("credited_host_id").isNotNull())
    joined = credited.join(
        hosts, (credited.credited_host_id == hosts.host_id) & (day >= F.date_sub(h, days)) & (day < F.date_add(h, days))
    )
    sums = joined.groupBy("host_id").agg(
        F.sum(F.when(day < h, F.col("gmv_cents")).otherwise(0)).alias("_prior"),
        F.sum(F.when(day >= h, F.col("gmv_cents")).otherwise(0)).alias("_post"),
    )
    return hosts.join(sums, "host_id", "left").select(
        "host_id",
        "h",
        (F.coalesce(F.col("_prior"), F.lit(0)).cast("double") / 100.0).alias("prior_gmv"),
        (F.coalesce(F.col("_post"), F.lit(0)).cast("double") / 100.0).alias("post_gmv"),
    )


def matched_control_uplift(users_cs: DataFrame, first_top: DataFrame, facts: DataFrame) -> DataFrame:
    """Top hosts' GMV change beside hosts who never reached the top, matched exactly.

    Hosts are matched on activation month and prior-year GMV band (powers of
    ten of dollars). Per matched cell: counts and mean uplift of each group
    and their difference; only cells holding both groups are kept. Weighting
    the differences by top_hosts gives the average effect on top hosts.
    """
    hosts = (
        users_cs.where(F.col("show_host_activated_at").isNotNull())
        .dropDuplicates(["user_id"])
        .select(F.col("user_id").alias("host_id"), F.to_date("show_host_activated_at").alias("h"))
    )
    tops = first_top.select(F.col("id").alias("host_id"), F.lit(True).alias("is_top"))
    per_host = host_period_gmv(hosts, facts).join(tops, "host_id", "left").select(
        F.trunc("h", "month").alias("activation_month"),
        F.floor(F.log10(F.greatest(F.col("prior_gmv"), F.lit(0.0)) + F.lit(1.0))).cast("int").alias("prior_gmv_band"),
        F.coalesce(F.col("is_top"), F.lit(False)).alias("is_top"),
        (F.col("post_gmv") - F.col("prior_gmv")).alias("uplift"),
    )
    cells = per_host.groupBy("activation_month", "prior_gmv_band").agg(
        F.count(F.when(F.col("is_top"), 1)).alias("top_hosts"),
        F.count(F.when(~F.col("is_top"), 1)).alias("control_hosts"),
        F.avg(F.when(F.col("is_top"), F.col("uplift"))).alias("top_mean_uplift"),
        F.avg(F.when(~F.col("is_top"), F.col("uplift"))).alias("control_mean_uplift"),
    )
    return cells.where((F.col("top_hosts") > 0) & (F.col("control_hosts") > 0)).withColumn(
        "uplift_difference", F.col("top_mean_uplift") - F.col("control_mean_uplift")
    )
