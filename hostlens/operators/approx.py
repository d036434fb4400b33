"""Approximate and sampled answers that keep memory bounded per group.

Distinct buyers use HyperLogLog sketches and value quantiles use Spark's
quantile summaries; both merge partial sketches map-side, so a host or
channel holding a large share of orders costs one sketch, not its rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hostlens.operators.attribution import with_show_creator

# A full distinct-buyer sketch has 2^14 registers (a relative standard deviation below 1%).
BUYERS_LOG2_REGISTERS = 14
# Accuracy of the value quantile summaries (rank error about 1/accuracy).
QUANTILE_ACCURACY = 10_000


def approx_distinct_buyers_per_host(orders: DataFrame, shows: DataFrame) -> DataFrame:
    """Approximate distinct buyers of every credited host.

    Orders are first reduced to distinct (seller, show, buyer) triples, then
    credited; the sketch is built per host from those. A sketch lists its
    buyers as long as they are few and only then becomes registers, so the many
    hosts with few buyers take little memory.
    """
    triples = (
        orders.where(F.col("buyer_id").isNotNull()).select("seller_id", "show_id", "buyer_id").distinct()
    )
    credited = with_show_creator(triples, shows, ["seller_id", "buyer_id"]).withColumn(
        "credited_host_id",
        F.when(F.col("show_id").isNotNull(), F.col("creator_id")).otherwise(F.col("seller_id")),
    )
    return (
        credited.where(F.col("credited_host_id").isNotNull())
        .groupBy("credited_host_id")
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg("buyer_id", BUYERS_LOG2_REGISTERS)).alias("buyers_estimate"))
    )


def approx_gmv_quantiles(facts_orders: DataFrame) -> DataFrame:
    """Approximate median, 90th and 99th percentile order value (dollars) per sold_type.

    `facts_orders` holds one row per current order with `sold_type` and
    `order_gmv_usd`.
    """
    valued = facts_orders.where(F.col("order_gmv_usd").isNotNull()).withColumn(
        "_usd", F.col("order_gmv_usd").cast("double") / 100.0
    )
    q = F.percentile_approx("_usd", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return valued.groupBy("sold_type").agg(F.count(F.lit(1)).alias("orders"), q.alias("_q")).select(
        "sold_type", "orders", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99")
    )


def heavy_sellers(orders: DataFrame, share: float = 0.01) -> DataFrame:
    """Sellers holding at least `share` of all order rows with a seller, with their counts.

    Counting per seller is a map-side combined aggregate, so the counts are
    exact at the cost of one row per seller and partition in the shuffle.
    """
    with_seller = orders.where(F.col("seller_id").isNotNull())
    total = with_seller.select(F.count(F.lit(1))).scalar()
    counts = with_seller.groupBy("seller_id").agg(F.count(F.lit(1)).alias("orders_estimate"))
    return counts.where(F.col("orders_estimate") >= total * F.lit(share))


def stratified_sample(cohort: DataFrame, fraction: float = 0.1, seed: int = 42) -> DataFrame:
    """Each cohort row kept independently with probability `fraction`, per flag group.

    The draw is a hash of (seed, host_id), so the same seed and input give the
    same rows whatever the partitioning.
    """
    draw = F.pmod(F.xxhash64(F.lit(seed), F.col("host_id")), F.lit(1 << 30)) / F.lit(float(1 << 30))
    return cohort.where(draw < F.lit(fraction)).select("host_id", "is_seller_activated_prior_to_host_activation")
