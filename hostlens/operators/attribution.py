"""Crediting orders to hosts and labelling their sales channel.

Most orders (those sold outside shows) have no show, so a plain join on
`show_id` would send all of them to the single partition that holds the NULL
key. The show lookup here gives those rows a spread-out key that can never
match a show, so the join stays balanced whether Spark broadcasts the shows
or shuffles both sides.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hostlens.functions.labels import credited_host, order_type, sold_type
from hostlens.functions.money import cents

def with_show_creator(df: DataFrame, shows: DataFrame, spread_by: Sequence[str]) -> DataFrame:
    """Left-join each row's show creator as `creator_id`.

    Rows without a show get a NULL creator; so do rows whose show is missing.
    `spread_by` names columns that vary among show-less rows; their hash
    spreads those rows over many partitions.
    """
    no_show = F.col("show_id").isNull()
    spread = F.xxhash64(*[F.col(c) for c in spread_by])
    left = df.withColumns(
        {"_no_show": no_show, "_show_key": F.coalesce(F.col("show_id"), spread)}
    )
    creators = shows.where(F.col("show_id").isNotNull()).select(
        F.col("show_id").alias("_show_key"),
        F.lit(False).alias("_no_show"),
        F.col("creator_id"),
    )
    return left.join(creators, ["_show_key", "_no_show"], "left").drop("_show_key", "_no_show")


def seller_order_type(orders: DataFrame, shows: DataFrame) -> DataFrame:
    """Every order row labelled by channel from its seller's point of view.

    'platform_order' outside shows, 'show_order' in the seller's own show, and
    'sold_by_other_hosts_through_st_show' otherwise (missing shows included).
    """
    o = orders.select("order_id", "seller_id", "show_id", "updated_at")
    return with_show_creator(o, shows, ["order_id", "updated_at"]).select(
        "order_id",
        "seller_id",
        "show_id",
        order_type(F.col("show_id"), F.col("creator_id"), F.col("seller_id")).alias("order_type"),
    )


def credit_orders(orders: DataFrame, shows: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Order rows with `credited_host_id` and `sold_type`, plus columns in `keep`."""
    cols = list(dict.fromkeys(["order_id", "seller_id", "show_id", "updated_at", *keep]))
    joined = with_show_creator(orders.select(*cols), shows, ["order_id", "updated_at"])
    host = credited_host(F.col("show_id"), F.col("creator_id"), F.col("seller_id"))
    return joined.withColumn("credited_host_id", host).withColumn(
        "sold_type", sold_type(F.col("show_id"), F.col("credited_host_id"), F.col("seller_id"))
    )


def order_host_credit(orders: DataFrame, shows: DataFrame) -> DataFrame:
    """Every order row credited to its show's host, or to its seller outside shows."""
    return credit_orders(orders, shows).select(
        "order_id", "seller_id", "show_id", "credited_host_id", "sold_type"
    )


def daily_order_facts(orders: DataFrame, shows: DataFrame) -> DataFrame:
    """Orders summed per seller, show and booking day, with the show's creator.

    Every period and horizon in the study starts at a midnight, so this
    per-day grain answers all of them exactly. Summing before any join cuts
    the rows that reach the joins to at most one per seller, show and day, and
    the partial (map-side) aggregation absorbs a seller holding a large share
    of all orders.

    Output: seller_id, show_id, booked_date, orders, order_items (NULL when no
    order of the group has an item count), gmv_cents (exact, NULL amounts as
    0), creator_id, credited_host_id, sold_type.
    """
    daily = orders.groupBy(
        "seller_id", "show_id", F.to_date("booked_at").alias("booked_date")
    ).agg(
        F.count("order_id").alias("orders"),
        F.sum("order_number_items").alias("order_items"),
        F.sum(cents(F.col("order_gmv_usd"))).alias("gmv_cents"),
    )
    joined = with_show_creator(daily, shows, ["seller_id", "booked_date"])
    host = credited_host(F.col("show_id"), F.col("creator_id"), F.col("seller_id"))
    return joined.withColumn("credited_host_id", host).withColumn(
        "sold_type", sold_type(F.col("show_id"), F.col("credited_host_id"), F.col("seller_id"))
    )
