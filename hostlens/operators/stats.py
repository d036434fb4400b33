"""Summaries and tests of top hosts' GMV change from the year before to the year after.

All of them start from the per-host flagship report; a host's uplift is its
post-year GMV (three channels, NULL as 0) minus its prior-year GMV (NULL as 0).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hostlens.operators.cohort import FLAG
from hostlens.plans.reports import POST_COLUMNS, PRIOR_COLUMN, RAMP, SELLER_ERA

GAP_COLUMNS = (
    "seller_activated_days_since_joined",
    "host_activated_days_since_seller_activated",
    "host_activated_days_since_joined",
    "first_reached_seg_4or_5_since_host_activated",
    "live_show_host_activated_days_since_host_activation",
)


def with_uplift(host_gmv: DataFrame) -> DataFrame:
    """Adds prior, post (channel sum) and uplift, NULL cells counting as 0."""
    zero = F.lit(0).cast("decimal(38,2)")
    post = sum(F.coalesce(F.col(name), zero) for name, _ in POST_COLUMNS)
    prior = F.coalesce(F.col(PRIOR_COLUMN), zero)
    return host_gmv.withColumns(
        {"prior": prior.cast("decimal(38,2)"), "post": post.cast("decimal(38,2)")}
    ).withColumn("uplift", (F.col("post") - F.col("prior")).cast("decimal(38,2)"))


def cohort_group_summary(host_gmv: DataFrame) -> DataFrame:
    """Prior and post totals per prior-seller flag and seller launch era."""
    df = host_gmv
    zero = F.lit(0).cast("decimal(38,2)")
    own, community, platform = (name for name, _ in POST_COLUMNS)
    return df.groupBy(FLAG, SELLER_ERA).agg(
        F.count("host_id").alias("hosts"),
        F.sum(F.coalesce(PRIOR_COLUMN, zero)).cast("decimal(38,2)").alias("total_prior"),
        F.sum(F.coalesce(own, zero)).cast("decimal(38,2)").alias("total_post_own"),
        F.sum(F.coalesce(community, zero)).cast("decimal(38,2)").alias("total_post_community"),
        F.sum(F.coalesce(platform, zero)).cast("decimal(38,2)").alias("total_post_platform"),
    )


def uplift_by_ramp_bucket(host_gmv: DataFrame) -> DataFrame:
    """Hosts, prior and post totals and mean uplift per ramp label."""
    return with_uplift(host_gmv).groupBy(RAMP).agg(
        F.count("host_id").alias("hosts"),
        F.sum("prior").cast("decimal(38,2)").alias("total_prior"),
        F.sum("post").cast("decimal(38,2)").alias("total_post"),
        F.avg(F.col("uplift").cast("double")).alias("mean_uplift"),
    )


def paired_uplift_test(host_gmv: DataFrame) -> DataFrame:
    """Paired t statistic of uplift over all hosts (sample standard deviation)."""
    u = F.col("uplift").cast("double")
    stats = with_uplift(host_gmv).agg(
        F.count("host_id").alias("n"), F.avg(u).alias("mean_uplift"), F.stddev_samp(u).alias("sd_uplift")
    )
    sd = F.col("sd_uplift")
    return stats.select(
        "n",
        "mean_uplift",
        F.when(F.col("n") >= 2, sd).alias("sd_uplift"),
        F.when((F.col("n") >= 2) & (sd != 0), F.col("mean_uplift") / (sd / F.sqrt(F.col("n")))).alias("t_stat"),
    )


# Cumulative Poisson(1) probabilities for k = 0..20, the resampling weight
# distribution of the Poisson bootstrap.
_POISSON1_CDF = np.cumsum([np.exp(-1.0) / np.prod(np.arange(1, k + 1, dtype=float)) for k in range(21)])


def _weights(host_ids: np.ndarray, replicates: int, seed: int) -> np.ndarray:
    """Poisson(1) weight of every host in every replicate, from a counter hash.

    A host's weights depend only on its id, the replicate and the seed, so the
    result does not depend on how hosts are spread over partitions.
    """
    b = np.arange(replicates, dtype=np.uint64)
    x = host_ids.astype(np.uint64)[:, None] * np.uint64(0x9E3779B97F4A7C15) + b[None, :] + np.uint64(seed)
    # splitmix64 finalizer
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    u = (x >> np.uint64(11)).astype(np.float64) / float(1 << 53)
    return np.searchsorted(_POISSON1_CDF, u, side="right").astype(np.float64)


# Hosts weighted at once inside a task (bounds the weight matrix in memory).
_CHUNK = 512


def bootstrap_uplift_interval(
    host_gmv: DataFrame, replicates: int = 2000, seed: int = 7, level: float = 0.95
) -> DataFrame:
    """Percentile interval for mean uplift from a Poisson bootstrap over hosts.

    Each partition adds up, per replicate, its hosts' weights and weighted
    uplifts with numpy; only `replicates` partial sums per partition are
    shuffled, then summed per replicate. The interval is taken over the
    replicate means (a `replicates`-row table); replicates in which every host
    has weight 0, as happens with a few hosts, have no mean and are left out.
    """
    hosts = with_uplift(host_gmv).select("host_id", F.col("uplift").cast("double").alias("uplift"))
    schema = T.StructType(
        [T.StructField("b", T.IntegerType()), T.StructField("w", T.DoubleType()), T.StructField("wu", T.DoubleType())]
    )

    def partial_sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        w_sum = np.zeros(replicates)
        wu_sum = np.zeros(replicates)
        for pdf in batches:
            ids, ups = pdf["host_id"].to_numpy(), pdf["uplift"].to_numpy()
            for start in range(0, len(pdf), _CHUNK):
                w = _weights(ids[start : start + _CHUNK], replicates, seed)
                w_sum += w.sum(axis=0)
                wu_sum += (w * ups[start : start + _CHUNK, None]).sum(axis=0)
        yield pd.DataFrame({"b": np.arange(replicates, dtype=np.int32), "w": w_sum, "wu": wu_sum})

    per_replicate = (
        hosts.mapInPandas(partial_sums, schema)
        .groupBy("b")
        .agg((F.sum("wu") / F.nullif(F.sum("w"), F.lit(0.0))).alias("m"))
    )
    tail = (1.0 - level) / 2.0
    interval = per_replicate.agg(
        F.percentile(F.col("m"), tail).alias("lower"), F.percentile(F.col("m"), 1.0 - tail).alias("upper")
    )
    point = hosts.agg(F.count("host_id").alias("n"), F.avg("uplift").alias("mean_uplift"))
    return point.select(
        "n",
        "mean_uplift",
        interval.select("lower").scalar().alias("lower"),
        interval.select("upper").scalar().alias("upper"),
    )


def milestone_gap_medians(cohort: DataFrame) -> DataFrame:
    """Exact quartiles of each lifecycle gap per prior-seller flag.

    Quantiles interpolate linearly between closest ranks, as Spark's exact
    `percentile` does. Gaps are whole days, so each group's buffer holds at
    most one entry per distinct day count.
    """
    long = cohort.select(
        FLAG,
        F.explode(
            F.array(*[F.struct(F.lit(g).alias("gap"), F.col(g).alias("v")) for g in GAP_COLUMNS])
        ).alias("_g"),
    ).select(FLAG, "_g.gap", F.col("_g.v").cast("double").alias("v"))
    quartiles = F.percentile(F.col("v"), [0.25, 0.5, 0.75])
    return (
        long.where(F.col("v").isNotNull())
        .groupBy(FLAG, "gap")
        .agg(F.count("v").alias("hosts"), quartiles.alias("_q"))
        .select(FLAG, "gap", "hosts", F.col("_q")[0].alias("p25"), F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p75"))
    )
