"""Shows with orders, orders, items and GMV per group, lifetime and per horizon.

Distinct show counts are computed in two aggregation levels instead of with
several `count(DISTINCT ...)` in one aggregate: the first level groups by the
report keys plus `show_id`, the second counts the shows whose horizon sums are
non-zero. That avoids Spark's Expand of every input row once per distinct
aggregate and keeps both levels as partial + final hash aggregates.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hostlens.functions.money import to_usd

# Output names of the four lifetime measures, in report order.
OVERALL = ("overall_shows_with_orders", "over_all_orders", "over_all_order_items", "over_all_gmv")


def first_n_names(n: int) -> tuple[str, str, str, str]:
    suffix = f"_in_first_{n}_days_of_host_activation"
    return (f"shows_with_orders{suffix}", f"orders{suffix}", f"order_items{suffix}", f"gmv{suffix}")


def order_metrics(
    facts: DataFrame,
    keys: Sequence[str],
    anchor: str | None = None,
    horizons: Sequence[int] = (),
    names: Sequence[str] = OVERALL,
) -> DataFrame:
    """Measures of order facts per `keys`, lifetime and before each horizon.

    `facts` holds show_id, booked_date, orders, order_items and gmv_cents
    (see `daily_order_facts`). A horizon N keeps facts booked before the day
    `anchor` + N, with no lower bound; when none qualifies its counts are 0
    and its sums NULL. Output: keys, the four `names`, then the four
    `first_n_names(N)` per horizon.
    """
    keys = list(keys)
    level1 = [
        F.sum("orders").alias("_o"),
        F.sum("order_items").alias("_i"),
        F.sum("gmv_cents").alias("_g"),
    ]
    for n in horizons:
        within = F.col("booked_date") < F.date_add(F.col(anchor), n)
        level1 += [
            F.sum(F.when(within, F.col("orders"))).alias(f"_o{n}"),
            F.sum(F.when(within, F.col("order_items"))).alias(f"_i{n}"),
            F.sum(F.when(within, F.col("gmv_cents"))).alias(f"_g{n}"),
        ]
    per_show = facts.groupBy(*keys, "show_id").agg(*level1)

    def shows(cond: Column | None = None) -> Column:
        return F.count(F.col("show_id") if cond is None else F.when(cond, F.col("show_id")))

    level2 = [
        shows().alias(names[0]),
        F.sum("_o").alias(names[1]),
        F.sum("_i").alias(names[2]),
        to_usd(F.sum("_g")).alias(names[3]),
    ]
    for n in horizons:
        s, o, i, g = first_n_names(n)
        level2 += [
            shows(F.col(f"_o{n}") > 0).alias(s),
            F.coalesce(F.sum(f"_o{n}"), F.lit(0)).cast("bigint").alias(o),
            F.sum(f"_i{n}").alias(i),
            to_usd(F.sum(f"_g{n}")).alias(g),
        ]
    return per_show.groupBy(*keys).agg(*level2)


def no_order_row(label_col: str, label: str, horizons: Sequence[int] = (), names: Sequence[str] = OVERALL) -> dict[str, Column]:
    """Measures of a host with no orders at all: one row labelled `label`.

    Counts are 0, item sums NULL, lifetime GMV 0.00 and horizon GMV NULL.
    """
    row = {
        label_col: F.lit(label),
        names[0]: F.lit(0).cast("bigint"),
        names[1]: F.lit(0).cast("bigint"),
        names[2]: F.lit(None).cast("bigint"),
        names[3]: to_usd(F.lit(0)),
    }
    for n in horizons:
        s, o, i, g = first_n_names(n)
        row.update(
            {
                s: F.lit(0).cast("bigint"),
                o: F.lit(0).cast("bigint"),
                i: F.lit(None).cast("bigint"),
                g: F.lit(None).cast("decimal(38,2)"),
            }
        )
    return row


def attach_metrics(
    cohort: DataFrame,
    metrics: DataFrame,
    label_col: str,
    default_label: str,
    horizons: Sequence[int] = (),
) -> DataFrame:
    """Cohort rows joined to their metrics rows; a host with none gets one default row.

    The metrics are aggregated before this join, so both sides are at most a
    few rows per host and the left join is cheap however the orders are skewed.
    """
    marked = metrics.withColumn("_has_orders", F.lit(True))
    joined = cohort.join(marked, "host_id", "left")
    defaults = no_order_row(label_col, default_label, horizons)
    missing = F.col("_has_orders").isNull()
    return joined.withColumns(
        {c: F.when(missing, v).otherwise(F.col(c)) for c, v in defaults.items()}
    ).drop("_has_orders")
