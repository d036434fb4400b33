"""The order log: current versions, version history and load lateness.

The log holds several versions of an order (later `updated_at`) and exact
replays. Every operator here shuffles the log once, on `order_id`, which has
at most a handful of rows per key.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hostlens.functions.money import cents, to_usd

ORDER_COLUMNS = [
    "order_id",
    "seller_id",
    "buyer_id",
    "show_id",
    "booked_at",
    "order_number_items",
    "order_gmv_usd",
    "order_status",
    "updated_at",
]


def latest_order_versions(orders: DataFrame) -> DataFrame:
    """One row per order_id: its row with the greatest updated_at.

    Rows equal in order_id and updated_at are identical copies, so which of
    them survives does not matter.
    """
    newest_first = Window.partitionBy("order_id").orderBy(F.col("updated_at").desc())
    return (
        orders.withColumn("_version_rank", F.row_number().over(newest_first))
        .where(F.col("_version_rank") == 1)
        .select(*ORDER_COLUMNS)
    )


def order_version_history(orders: DataFrame) -> DataFrame:
    """Orders with two or more distinct rows: version count, first and last status.

    The log is partitioned by order_id once; the de-duplication of replays and
    the per-order aggregate both reuse that partitioning.
    """
    versions = (
        orders.select("order_id", "updated_at", "order_status")
        .repartition("order_id")
        .dropDuplicates(["order_id", "updated_at"])
    )
    return (
        versions.groupBy("order_id")
        .agg(
            F.count("updated_at").alias("versions"),
            F.min_by("order_status", "updated_at").alias("first_status"),
            F.max_by("order_status", "updated_at").alias("last_status"),
            F.min("updated_at").alias("first_updated_at"),
            F.max("updated_at").alias("last_updated_at"),
        )
        .where(F.col("versions") >= 2)
    )


# Lateness bands: (exclusive upper bound in hours, label); anything later is over_30d.
LATENESS_BANDS = ((1, "under_1h"), (24, "1h_to_1d"), (24 * 7, "1d_to_7d"), (24 * 30, "7d_to_30d"))
LATENESS_LAST = "over_30d"
NO_BOOKING_TIME = "no_booking_time"


def order_lateness_profile(orders: DataFrame) -> DataFrame:
    """Orders per band of delay between booking and the first load of the order."""
    first_rows = orders.select("order_id", "updated_at", "booked_at").withColumn(
        "_first", F.row_number().over(Window.partitionBy("order_id").orderBy("updated_at"))
    ).where(F.col("_first") == 1)
    lateness = F.timestamp_diff("MICROSECOND", F.col("booked_at"), F.col("updated_at"))
    band = F.when(F.col("booked_at").isNull(), F.lit(NO_BOOKING_TIME))
    for hours, label in LATENESS_BANDS:
        band = band.when(lateness < F.lit(hours * 3_600_000_000), F.lit(label))
    band = band.otherwise(F.lit(LATENESS_LAST))
    return first_rows.groupBy(band.alias("band")).agg(F.count("order_id").alias("orders"))


def month_close_history(orders: DataFrame, as_of: date) -> DataFrame:
    """Orders and GMV of each booking month as they stood at each later month end, up to `as_of`.

    At a close (the midnight that begins a month) an order counts by its newest
    row loaded before it. A row is thus in force from the first close after its
    own load to the first close after the next row's load; it adds its figures
    at the one and takes them away at the other. Summed per booking month and
    close, these changes add up to every standing, so no order is joined with
    the closes it has seen.
    """
    month = F.trunc(F.to_date("booked_at"), "month")
    next_load = F.lead("updated_at").over(Window.partitionBy("order_id").orderBy("updated_at"))
    # A repeated row is replaced by its copy at the same close, so repeats cancel out.
    versions = orders.withColumn("next_load", next_load).where(F.col("booked_at").isNotNull())
    amount = cents(F.col("order_gmv_usd"))

    def change(load: str, sign: int) -> Column:
        close = F.greatest(F.add_months(F.trunc(F.to_date(load), "month"), 1), F.add_months(month, 1))
        close = F.when(F.col(load).isNotNull(), close)  # the newest row is never replaced
        done = F.when(F.col("order_status") == "completed", amount).otherwise(F.lit(0))
        return F.struct(
            close.alias("close"), F.lit(sign).alias("orders"), (sign * amount).alias("gmv"), (sign * done).alias("completed_gmv")
        )

    figures = ("orders", "gmv", "completed_gmv")
    changes = versions.select(month.alias("month"), F.inline(F.array(change("updated_at", 1), change("next_load", -1))))
    per_close = changes.groupBy("month", "close").agg(*[F.sum(f).alias(f) for f in figures])
    closes = F.sequence(F.add_months("month", 1), F.lit(as_of), F.expr("interval 1 month"))
    grid = per_close.select("month").distinct().where(F.add_months("month", 1) <= F.lit(as_of)).select("month", F.explode(closes).alias("close"))
    so_far = Window.partitionBy("month").orderBy("close")
    standing = grid.join(per_close, ["month", "close"], "left").select(
        "month",
        (F.months_between("close", "month") - 1).cast("int").alias("months_after"),
        *[F.coalesce(F.sum(f).over(so_far), F.lit(0)).alias(f) for f in figures],
    )
    return standing.select(
        "month", "months_after", F.col("orders").cast("bigint").alias("orders"), to_usd(F.col("gmv")).alias("gmv"), to_usd(F.col("completed_gmv")).alias("completed_gmv")
    )


def merge_latest(current: DataFrame, batch: DataFrame) -> DataFrame:
    """Upsert `batch` into `current` by order_id: the greatest updated_at wins.

    Unknown orders are inserted; applying the same batch twice changes
    nothing, since equal (order_id, updated_at) rows are copies.
    """
    return latest_order_versions(current.select(*ORDER_COLUMNS).unionByName(batch.select(*ORDER_COLUMNS)))


def order_gmv_cents(df: DataFrame) -> DataFrame:
    """Adds `gmv_cents`: the order value as exact cents, NULL counting as 0."""
    return df.withColumn("gmv_cents", cents(F.col("order_gmv_usd")))
