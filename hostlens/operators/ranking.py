"""Ranks over a whole table without moving it into one partition.

A window with no PARTITION BY runs in a single task. Instead, the table is
sorted with range partitioning (every partition holds one contiguous slice of
the order), rows are numbered inside each partition, and each partition's
offset is the count of rows in the partitions before it. Only one row per
partition (its size) is combined across partitions. The numbered rows are
checkpointed to the shared checkpoint folder, so the numbering is computed
once and survives the loss of an executor.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hostlens.sources.store import shared_dir


def global_row_number(df: DataFrame, order: Sequence[Column], name: str = "rank") -> DataFrame:
    """`df` with `name` = 1, 2, ... in the total order `order` (which must have no ties)."""
    ordered = df.orderBy(*order).withColumns(
        {"_part": F.spark_partition_id(), "_pos": F.monotonically_increasing_id()}
    )
    # Position inside the partition: the generated id counts up from part << 33.
    ordered = ordered.withColumn("_pos", F.col("_pos") - F.shiftleft(F.col("_part").cast("long"), 33))
    shared_dir(df.sparkSession)
    ordered = ordered.checkpoint(eager=True)
    sizes = ordered.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.withColumn(
        "_offset",
        F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
    ).select("_part", F.coalesce(F.col("_offset"), F.lit(0)).alias("_offset"))
    # One row per partition of the sorted table: small by construction.
    return (
        ordered.join(F.broadcast(offsets), "_part")
        .withColumn(name, (F.col("_offset") + F.col("_pos") + 1).cast("bigint"))
        .drop("_part", "_pos", "_offset")
    )
