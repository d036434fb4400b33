"""Order-stream aggregates kept current as order rows arrive, versions included.

A later version of an order replaces the earlier one. Each micro-batch is cut
to the newest row of each of its orders, which is stored under the batch id and
compared with the newest one that earlier batches stored. An order that changed
gives two signed rows: the old version with sign -1 and the new one with sign
+1; a repeated or older row gives none. Only the sums of these signed rows are
stored, and a result is the sum over all batches.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hostlens.functions.money import to_usd
from hostlens.operators.attribution import credit_orders
from hostlens.schemas import INPUT_SCHEMAS
from hostlens.streaming.runner import read_batches, write_batch

#: Files that a micro-batch reads at most.
FILES_PER_BATCH = 1000


def table_stream(spark: SparkSession, base_dir: str, name: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Stream the table `name`, one Parquet file or a folder of them, in arrival order."""
    # The last letter stands in brackets because a stream takes a single file only by a pattern.
    return (
        spark.readStream.schema(INPUT_SCHEMAS[name])
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(f"{base_dir.rstrip('/')}/{name}.parque[t]")
    )


def newest_versions(orders: DataFrame, shows: DataFrame) -> DataFrame:
    """The newest row of each order, credited to its host: order_id and version."""
    credited = credit_orders(orders, shows, ["booked_at", "order_number_items", "order_gmv_usd", "order_status"])
    version = F.struct(
        "updated_at",
        "credited_host_id",
        F.to_date("booked_at").alias("booked_date"),
        "sold_type",
        F.col("order_number_items").alias("items"),
        F.coalesce("order_gmv_usd", F.lit(0)).alias("gmv_cents"),
        "order_status",
    )
    return credited.groupBy("order_id").agg(F.max(version).alias("version"))


def signed_versions(newest: DataFrame, earlier: DataFrame | None) -> DataFrame:
    """What the `newest` versions change, as rows with a sign, given those stored earlier."""
    if earlier is None:
        return newest.select("order_id", F.lit(1).alias("sign"), "version.*")
    known = earlier.join(newest.select("order_id"), "order_id", "left_semi")
    known = known.groupBy("order_id").agg(F.max("version").alias("before"))
    changed = newest.join(known, "order_id", "left").where("before is null or version.updated_at > before.updated_at")
    both = F.array(
        F.struct(F.lit(1).alias("sign"), "version"), F.struct(F.lit(-1).alias("sign"), F.col("before").alias("version"))
    )
    signed = changed.select("order_id", F.explode(both).alias("row")).where("row.version is not null")
    return signed.select("order_id", "row.sign", "row.version.*")


def order_changes(shows: DataFrame, home: str, summed: Callable[[DataFrame], DataFrame]) -> Callable:
    """For each micro-batch of order rows, the sums of what it changes."""

    def changes(batch: DataFrame, batch_id: int) -> DataFrame:
        newest = write_batch(newest_versions(batch, shows), f"{home}/versions", batch_id)
        return summed(signed_versions(newest, read_batches(batch.sparkSession, f"{home}/versions", batch_id)))

    return changes


def host_total_deltas(signed: DataFrame) -> DataFrame:
    """Signed rows summed per credited host: change in orders and cents."""
    return (
        signed.where(F.col("credited_host_id").isNotNull())
        .groupBy("credited_host_id")
        .agg(F.sum("sign").alias("orders"), F.sum(F.col("sign") * F.col("gmv_cents")).alias("gmv_cents"))
    )


def host_totals(deltas: DataFrame) -> DataFrame:
    """Totals per host over the changes of all batches."""
    return (
        deltas.groupBy("credited_host_id")
        .agg(F.sum("orders").alias("orders"), F.sum("gmv_cents").alias("gmv_cents"))
        .where(F.col("orders") != 0)
    )


def daily_channel_deltas(signed: DataFrame) -> DataFrame:
    """Signed rows summed per booking date and sold_type."""
    s = F.col("sign")
    return (
        signed.where(F.col("booked_date").isNotNull())
        .groupBy("booked_date", "sold_type")
        .agg(
            F.sum(s).alias("orders"),
            F.sum(s * F.col("items")).alias("items"),
            F.sum(F.when(F.col("items").isNotNull(), s).otherwise(0)).alias("items_known"),
            F.sum(s * F.col("gmv_cents")).alias("gmv_cents"),
        )
    )


def daily_channel_totals(deltas: DataFrame) -> DataFrame:
    """Totals per day and channel over the changes of all batches."""
    return (
        deltas.groupBy("booked_date", "sold_type")
        .agg(
            F.sum("orders").alias("orders"),
            F.coalesce(F.sum("items"), F.lit(0)).alias("items"),
            F.sum("items_known").alias("items_known"),
            F.sum("gmv_cents").alias("gmv_cents"),
        )
        .where(F.col("orders") != 0)
    )


def status_deltas(signed: DataFrame) -> DataFrame:
    """Signed rows summed per booking month, sold_type and order status."""
    s = F.col("sign")
    return (
        signed.where(F.col("booked_date").isNotNull())
        .groupBy(F.trunc("booked_date", "month").alias("booking_month"), "sold_type", "order_status")
        .agg(F.sum(s).alias("orders"), F.sum(s * F.col("gmv_cents")).alias("gmv_cents"))
    )


def status_totals(deltas: DataFrame) -> DataFrame:
    """Totals per month, channel and status over the changes of all batches."""
    return (
        deltas.groupBy("booking_month", "sold_type", "order_status")
        .agg(F.sum("orders").alias("orders"), F.sum("gmv_cents").alias("gmv_cents"))
        .where(F.col("orders") != 0)
    )


def status_rates_view(totals: DataFrame, statuses: tuple[str, ...]) -> DataFrame:
    """Per month and sold_type: orders, orders per status, completed GMV, cancel and return shares."""
    status = F.col("order_status")
    counts = [F.sum(F.when(status == st, F.col("orders")).otherwise(0)).cast("bigint").alias(f"{st}_orders") for st in statuses]
    completed = F.coalesce(F.sum(F.when(status == "completed", F.col("gmv_cents"))), F.lit(0))
    return (
        totals.groupBy("booking_month", "sold_type")
        .agg(F.sum("orders").cast("bigint").alias("orders"), *counts, to_usd(completed).alias("completed_gmv"))
        .withColumns(
            {
                "cancel_rate": F.col("cancelled_orders") / F.col("orders"),
                "return_rate": F.col("returned_orders") / F.col("orders"),
            }
        )
    )


def host_totals_view(totals: DataFrame) -> DataFrame:
    return totals.select("credited_host_id", F.col("orders").cast("bigint"), to_usd(F.col("gmv_cents")).alias("gmv"))


def daily_channel_view(totals: DataFrame) -> DataFrame:
    return totals.select(
        "booked_date",
        "sold_type",
        F.col("orders").cast("bigint"),
        F.when(F.col("items_known") > 0, F.col("items")).cast("bigint").alias("order_items"),
        to_usd(F.col("gmv_cents")).alias("gmv"),
    )


def first_alerts(segments: DataFrame, tiers, role: str) -> DataFrame:
    """Earliest qualifying date per user."""
    qualifying = (F.col("user_type") == role) & F.col("user_segment_daily").isin(list(tiers))
    return segments.where(qualifying).groupBy("id").agg(F.min("start_date").alias("first_reached_date"))


def new_alerts(tiers, role: str, home: str) -> Callable:
    """For each micro-batch of segment rows, the users not alerted before, and earlier dates of those who were."""

    def changes(batch: DataFrame, batch_id: int) -> DataFrame:
        found = first_alerts(batch, tiers, role)
        stored = read_batches(batch.sparkSession, f"{home}/changes", batch_id)
        if stored is None:
            return found
        known = stored.groupBy("id").agg(F.min("first_reached_date").alias("known_date"), F.lit(True).alias("known"))
        earlier = F.col("first_reached_date") < F.coalesce("known_date", F.lit("9999-12-31").cast("date"))
        return found.join(known, "id", "left").where(F.col("known").isNull() | earlier).select(found.columns)

    return changes
