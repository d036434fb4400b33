"""Who buys from whom: related parties and the later value of new buyers.

Orders are current versions credited to hosts (`credit_orders`). Everything
starts by summing per buyer and host or per buyer and month, so a host or buyer
with a large share of all orders shrinks before anything is joined or ranked.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hostlens.functions.money import cents, to_usd
from hostlens.sources.store import kept


def related_party_sales(credited: DataFrame) -> DataFrame:
    """Hosts with orders from themselves, from the order's own seller, or from hosts they buy from.

    An own purchase is one whose buyer is its seller or credited host. Any other
    order is mutual if its host has ever bought from its buyer. A missing buyer
    makes an order neither.

    Each pair of users is summed once, with the sales of either to the other side
    by side, so both directions are known without a join of the orders with themselves.
    """
    buyer, host = F.col("buyer_id"), F.col("credited_host_id")
    own = F.coalesce(buyer == F.col("seller_id"), F.lit(False)) | F.coalesce(buyer == host, F.lit(False))
    amount = cents(F.col("order_gmv_usd"))
    # Orders without a buyer count in the pair of the host with itself, which has one direction only.
    by_high = F.coalesce(host > buyer, F.lit(False))
    figures = ["orders", "gmv", "own_orders", "own_gmv"]

    def sold_by(side: str, sold: Column) -> list[Column]:
        sums = [F.count(F.when(sold, 1)), F.sum(F.when(sold, amount)), F.count(F.when(sold & own, 1)), F.sum(F.when(sold & own, amount))]
        return [F.coalesce(total, F.lit(0)).alias(f"{side}_{name}") for total, name in zip(sums, figures, strict=True)]

    pairs = (
        credited.where(host.isNotNull())
        .groupBy(F.least(host, buyer).alias("low"), F.greatest(host, buyer).alias("high"))
        .agg(*sold_by("low", ~by_high), *sold_by("high", by_high))
        .withColumn("mutual", (F.col("low_orders") > 0) & (F.col("high_orders") > 0))
    )
    sides = [c for side in ("low", "high") for c in (side, *[f"{side}_{name}" for name in figures])]
    rest = {name: F.when(F.col("mutual"), F.col(name) - F.col(f"own_{name}")).otherwise(0) for name in ("orders", "gmv")}
    totals = (
        pairs.select("mutual", F.stack(F.lit(2), *[F.col(c) for c in sides]).alias("credited_host_id", *figures))
        .where("orders > 0")
        .withColumns({"mutual_orders": rest["orders"], "mutual_gmv": rest["gmv"]})
        .groupBy("credited_host_id")
        .agg(*[F.sum(f"{kind}{name}").alias(f"{kind}{name}") for kind in ("", "own_", "mutual_") for name in ("orders", "gmv")])
    )
    columns = [to_usd(F.col(c)).alias(c) if c.endswith("gmv") else F.col(c) for c in totals.columns]
    return totals.where("own_orders + mutual_orders > 0").select(*columns)


#: A buyer of more hosts than this is one of the busy buyers.
BUSY_BUYER_HOSTS = 200
#: So many pairs of hosts, one for each common buyer, are counted in a task (about 100 MB).
TASK_PAIRS = 1_000_000


def host_audience_overlap(credited: DataFrame, top: int = 10) -> DataFrame:
    """For each host, the `top` other hosts with the most similar sets of show buyers.

    Similarity is the number of common buyers over that of all buyers of both.
    Only hosts with a common buyer are listed; equal ones by smaller id.

    Hosts who share an ordinary buyer are paired through that buyer. Busy buyers,
    who buy from very many hosts, would pair nearly everyone. So hosts with the
    same busy buyers form a class, and only classes are paired. For a host, the
    members of a class differ in similarity only by their number of buyers,
    apart from ordinary buyers in common, which only raise it: the smallest
    `top` + 1 members of each class are all that can be listed without having
    been paired already.

    The number of pairs is known from how many hosts each buyer has, and decides
    into how many tasks they are dealt, since they far outnumber the orders.
    """
    shown = credited.where("show_id is not null and buyer_id is not null and credited_host_id is not null")
    audience = shown.select(F.col("credited_host_id").alias("host_id"), "buyer_id").distinct()
    hosts_of = audience.groupBy("buyer_id").agg((F.count("*") > BUSY_BUYER_HOSTS).alias("busy"))
    audience = kept(audience.join(hosts_of, "buyer_id"), "audiences", "audiences")
    busy_buyers = F.sort_array(F.collect_list(F.when(F.col("busy"), F.col("buyer_id")))).alias("busy_buyers")
    hosts = audience.groupBy("host_id").agg(F.count("*").alias("buyers"), busy_buyers)
    rank = F.row_number().over(Window.partitionBy("busy_buyers").orderBy("buyers", "host_id"))
    classes = hosts.groupBy("busy_buyers").agg(F.min("host_id").alias("class"))
    known = kept(hosts.join(classes, "busy_buyers").select("host_id", "buyers", "class"), "audiences", "hosts")
    other = known.toDF("other_host_id", "other_buyers", "other_class")
    smallest = hosts.where(F.size("busy_buyers") > 0).withColumn("rank", rank).where(F.col("rank") <= top + 1)
    smallest = smallest.select(F.col("host_id").alias("other_host_id")).join(other, "other_host_id")

    by_buyer = classes.select("class", F.explode("busy_buyers").alias("buyer_id"))
    others = by_buyer.withColumnRenamed("class", "other_class")
    between = by_buyer.join(others, "buyer_id").groupBy("class", "other_class").agg(F.count("*").alias("busy_shared"))

    ordinary = audience.where("not busy").select("host_id", "buyer_id")
    per_buyer = ordinary.groupBy("buyer_id").agg(F.count("*").alias("hosts"))
    parts = 1 + (per_buyer.select(F.sum(F.expr("hosts * (hosts - 1)"))).first()[0] or 0) // TASK_PAIRS
    others = ordinary.withColumnRenamed("host_id", "other_host_id").join(other, "other_host_id")
    paired = ordinary.repartition(parts, "buyer_id").join(others.repartition(parts, "buyer_id"), "buyer_id")
    listed = known.select("host_id", "class").join(between, "class").join(smallest, "other_class")
    columns = ["host_id", "other_host_id", "other_buyers", "other_class"]
    pairs = paired.select(*columns, F.lit(1).alias("shared")).unionByName(listed.select(*columns, F.lit(0).alias("shared")))
    # From here on, all pairs of a host stay in one task.
    pairs = pairs.where("host_id <> other_host_id").repartition(parts, "host_id")
    pairs = pairs.groupBy("host_id", "other_host_id").agg(*[F.max(c).alias(c) for c in columns[2:]], F.sum("shared").alias("shared"))
    full = pairs.join(known, "host_id").join(between, ["class", "other_class"], "left")
    shared = F.col("shared") + F.coalesce("busy_shared", F.lit(0))
    full = full.withColumn("shared_buyers", shared)
    full = full.withColumn("similarity", F.col("shared_buyers") / (F.col("buyers") + F.col("other_buyers") - F.col("shared_buyers")))
    best = Window.partitionBy("host_id").orderBy(F.desc("similarity"), "other_host_id")
    return (
        full.withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= top)
        .select("host_id", "rank", "other_host_id", "shared_buyers", "similarity")
    )


def buyer_cohort_value(credited: DataFrame) -> DataFrame:
    """Activity of buyers by the month and channel of their first order, and months since then.

    `cohort_buyers` counts the buyers who began in that month and channel,
    `active_buyers` those of them who ordered so many months later, whatever the
    channel of the later orders. Orders without buyer or booking time are left out.
    """
    month = F.trunc(F.to_date("booked_at"), "month").alias("month")
    first = F.min(F.struct("booked_at", "order_id", "sold_type")).alias("first")
    monthly = credited.where("buyer_id is not null and booked_at is not null").groupBy("buyer_id", month).agg(
        F.count("*").alias("orders"), F.sum(cents(F.col("order_gmv_usd"))).alias("gmv"), first
    )
    earliest = F.min("first").over(Window.partitionBy("buyer_id"))
    placed = monthly.withColumn("first", earliest).withColumn("first_month", F.trunc(F.to_date("first.booked_at"), "month"))
    since = F.months_between("month", "first_month").cast("int").alias("months_since")
    cohorts = placed.groupBy("first_month", F.col("first.sold_type").alias("first_sold_type"), since).agg(
        F.count("*").alias("active_buyers"), F.sum("orders").alias("orders"), to_usd(F.sum("gmv")).alias("gmv")
    )
    # All buyers of a cohort are active in its first month.
    everyone = F.max("active_buyers").over(Window.partitionBy("first_month", "first_sold_type"))
    return cohorts.withColumn("cohort_buyers", everyone).select(
        "first_month", "first_sold_type", "months_since", "cohort_buyers", "active_buyers", "orders", "gmv"
    )
