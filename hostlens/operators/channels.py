"""Marketplace-wide order analytics by credited host, channel and time.

Unless noted, these read the current order versions (one row per order) and
start from `daily_order_facts`, which sums orders per seller, show and day
before the show lookup; everything after that point handles at most one row
per seller, show and day.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hostlens import config as C
from hostlens.functions.labels import credited_host, sold_type
from hostlens.functions.money import sum_cents, to_usd, usd
from hostlens.operators.attribution import credit_orders, with_show_creator
from hostlens.operators.metrics import order_metrics
from hostlens.operators.ranking import global_row_number

CHANNEL_NAMES = ("shows_with_orders", "orders", "order_items", "gmv")


def _credited(facts: DataFrame) -> DataFrame:
    return facts.where(F.col("credited_host_id").isNotNull())


def host_channel_metrics(facts: DataFrame) -> DataFrame:
    """Lifetime shows with orders, orders, items and GMV per credited host and sold_type."""
    return order_metrics(_credited(facts), ["credited_host_id", "sold_type"], names=CHANNEL_NAMES)


def _stack(wide: DataFrame, keys: Sequence[str], label: str, groups: dict[int, dict[str, str]]) -> DataFrame:
    """Turn one wide row per key into one row per group (e.g. per horizon)."""
    out_cols = list(next(iter(groups.values())).keys())
    items = [
        F.struct(F.lit(n).alias(label), *[F.col(src).alias(dst) for dst, src in cols.items()])
        for n, cols in groups.items()
    ]
    return wide.select(*keys, F.explode(F.array(*items)).alias("_g")).select(
        *keys, *[F.col(f"_g.{c}").alias(c) for c in [label, *out_cols]]
    )


def first_n_day_metrics(
    users_cs: DataFrame, facts: DataFrame, horizons: Sequence[int] = C.FIRST_N_HORIZONS
) -> DataFrame:
    """Per activated host and horizon N: measures of orders credited before A + N days.

    There is no lower bound; a host with no qualifying order gets counts 0 and
    NULL sums. Every host with a host date has one row per horizon.
    """
    hosts = (
        users_cs.where(F.col("show_host_activated_at").isNotNull())
        .select(F.col("user_id").alias("host_id"), F.to_date("show_host_activated_at").alias("_anchor"))
        .dropDuplicates(["host_id"])
    )
    credited = _credited(facts)
    joined = credited.join(hosts, credited.credited_host_id == hosts.host_id, "inner")
    wide = order_metrics(joined, ["host_id"], "_anchor", horizons)
    full = hosts.select("host_id").join(wide, "host_id", "left")
    groups = {}
    for n in horizons:
        suffix = f"_in_first_{n}_days_of_host_activation"
        groups[n] = {
            "shows_with_orders": f"shows_with_orders{suffix}",
            "orders": f"orders{suffix}",
            "order_items": f"order_items{suffix}",
            "gmv": f"gmv{suffix}",
        }
    long = _stack(full, ["host_id"], "horizon_days", groups)
    return long.select(
        "host_id",
        F.col("horizon_days").cast("int"),
        F.coalesce("shows_with_orders", F.lit(0)).cast("bigint").alias("shows_with_orders"),
        F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders"),
        "order_items",
        "gmv",
    )


def pre_post_window_sweep(
    cohort: DataFrame, facts: DataFrame, windows: Sequence[int] = (30, 90, 180, 365)
) -> DataFrame:
    """Per top host with a host date and window N: orders and GMV in [A-N, A) and [A, A+N).

    Empty windows give 0. The join keeps only facts within the widest window.
    """
    anchors = cohort.where(F.col("show_host_activated_date").isNotNull()).select(
        "host_id", F.col("show_host_activated_date").alias("_anchor")
    )
    widest = max(windows)
    day, anchor = F.col("booked_date"), F.col("_anchor")
    credited = _credited(facts)
    joined = credited.join(
        anchors,
        (credited.credited_host_id == anchors.host_id)
        & (day >= F.date_sub(anchor, widest))
        & (day < F.date_add(anchor, widest)),
        "inner",
    )
    aggs = []
    for n in windows:
        prior = (day >= F.date_sub(anchor, n)) & (day < anchor)
        post = (day >= anchor) & (day < F.date_add(anchor, n))
        aggs += [
            F.sum(F.when(prior, F.col("orders")).otherwise(0)).alias(f"op{n}"),
            F.sum(F.when(prior, F.col("gmv_cents")).otherwise(0)).alias(f"gp{n}"),
            F.sum(F.when(post, F.col("orders")).otherwise(0)).alias(f"oq{n}"),
            F.sum(F.when(post, F.col("gmv_cents")).otherwise(0)).alias(f"gq{n}"),
        ]
    wide = anchors.select("host_id").join(joined.groupBy("host_id").agg(*aggs), "host_id", "left")
    groups = {
        n: {"orders_prior": f"op{n}", "gmv_prior": f"gp{n}", "orders_post": f"oq{n}", "gmv_post": f"gq{n}"}
        for n in windows
    }
    long = _stack(wide, ["host_id"], "window_days", groups)
    return long.select(
        "host_id",
        F.col("window_days").cast("int"),
        F.coalesce("orders_prior", F.lit(0)).cast("bigint").alias("orders_prior"),
        to_usd(F.coalesce("gmv_prior", F.lit(0))).alias("gmv_prior"),
        F.coalesce("orders_post", F.lit(0)).cast("bigint").alias("orders_post"),
        to_usd(F.coalesce("gmv_post", F.lit(0))).alias("gmv_post"),
    )


def daily_channel_gmv(facts: DataFrame) -> DataFrame:
    """Orders, items and GMV per booking date and sold_type (NULL is a group)."""
    return (
        facts.where(F.col("booked_date").isNotNull())
        .groupBy("booked_date", "sold_type")
        .agg(
            F.sum("orders").alias("orders"),
            F.sum("order_items").alias("order_items"),
            to_usd(F.sum("gmv_cents")).alias("gmv"),
        )
    )


def host_monthly_gmv(facts: DataFrame) -> DataFrame:
    """Orders, shows with orders and GMV per credited host, month and sold_type."""
    monthly = _credited(facts).where(F.col("booked_date").isNotNull()).withColumn(
        "month", F.trunc("booked_date", "month")
    )
    m = order_metrics(monthly, ["credited_host_id", "month", "sold_type"], names=CHANNEL_NAMES)
    return m.select("credited_host_id", "month", "sold_type", "orders", "shows_with_orders", "gmv")


def rolling_30d_host_gmv(facts: DataFrame, days: int = 30) -> DataFrame:
    """Per credited host and day with an order: orders and GMV over the trailing `days` days.

    The window runs per host over its days with orders, so its size is bounded
    by the number of calendar days, however many orders a host has.
    """
    daily = (
        _credited(facts)
        .where(F.col("booked_date").isNotNull())
        .groupBy("credited_host_id", "booked_date")
        .agg(F.sum("orders").alias("_o"), F.sum("gmv_cents").alias("_g"))
        .withColumn("_d", F.unix_date("booked_date"))
    )
    trailing = Window.partitionBy("credited_host_id").orderBy("_d").rangeBetween(-(days - 1), 0)
    return daily.select(
        "credited_host_id",
        F.col("booked_date").alias("day"),
        F.sum("_o").over(trailing).alias("orders_30d"),
        to_usd(F.sum("_g").over(trailing)).alias("gmv_30d"),
    )


def lifetime_gmv_curve(cohort: DataFrame, facts: DataFrame, days: int = C.PERIOD_DAYS) -> DataFrame:
    """Cumulative GMV of all top hosts by day since activation, over their first `days` days."""
    spark = facts.sparkSession
    anchors = cohort.where(F.col("show_host_activated_date").isNotNull()).select(
        "host_id", F.col("show_host_activated_date").alias("_anchor")
    )
    credited = _credited(facts)
    offset = F.datediff(F.col("booked_date"), F.col("_anchor"))
    per_day = (
        credited.join(anchors, credited.credited_host_id == anchors.host_id, "inner")
        .where((offset >= 0) & (offset < days))
        .groupBy(offset.cast("int").alias("day_offset"))
        .agg(F.sum("gmv_cents").alias("_g"))
    )
    host_count = anchors.select(F.count("host_id")).scalar()
    offsets = spark.range(days).select(F.col("id").cast("int").alias("day_offset"))
    upto = Window.orderBy("day_offset").rowsBetween(Window.unboundedPreceding, 0)
    # `days` rows in total, so this single ordered window is small by construction.
    return offsets.join(per_day, "day_offset", "left").select(
        "day_offset",
        host_count.alias("hosts"),
        to_usd(F.sum(F.coalesce("_g", F.lit(0))).over(upto)).alias("cumulative_gmv"),
    )


def community_seller_reach(facts: DataFrame) -> DataFrame:
    """Per seller: other hosts who sold its goods in shows, and those orders and GMV."""
    community = facts.where(F.col("sold_type") == C.SOLD_COMMUNITY)
    per_pair = community.groupBy("seller_id", "credited_host_id").agg(
        F.sum("orders").alias("_o"), F.sum("gmv_cents").alias("_g")
    )
    return per_pair.groupBy("seller_id").agg(
        F.count("credited_host_id").alias("hosts"),
        F.sum("_o").alias("orders"),
        to_usd(F.sum("_g")).alias("gmv"),
    )


def host_community_sellers(facts: DataFrame) -> DataFrame:
    """Per host: the other sellers whose goods they sold in their shows.

    Community-listing orders only. Per credited host: distinct sellers,
    orders, exact GMV, and the largest single seller's share of that GMV
    (NULL when the total is not positive), a measure of how much a host
    leans on one consignor. Facts are summed per (host, seller) first, so a
    busy host is combined from partial sums.
    """
    community = facts.where(F.col("sold_type") == C.SOLD_COMMUNITY)
    per_pair = community.groupBy("credited_host_id", "seller_id").agg(
        F.sum("orders").alias("_o"), F.sum("gmv_cents").alias("_g")
    )
    total = F.sum("_g")
    return per_pair.groupBy("credited_host_id").agg(
        F.count("seller_id").alias("community_sellers"),
        F.sum("_o").alias("community_orders"),
        to_usd(total).alias("community_gmv"),
        F.when(total > 0, (F.max("_g") / total).cast("double")).alias("top_seller_share"),
    )


def buyer_repeat_rate_per_host(latest: DataFrame, shows: DataFrame) -> DataFrame:
    """Per credited host: distinct buyers, buyers with two or more orders, and their share.

    Orders are counted per seller, show and buyer before the show lookup.
    """
    per_buyer = (
        latest.where(F.col("buyer_id").isNotNull())
        .groupBy("seller_id", "show_id", "buyer_id")
        .agg(F.count("order_id").alias("_n"))
    )
    credited = with_show_creator(per_buyer, shows, ["seller_id", "buyer_id"]).withColumn(
        "credited_host_id", F.when(F.col("show_id").isNotNull(), F.col("creator_id")).otherwise(F.col("seller_id"))
    )
    per_host_buyer = (
        credited.where(F.col("credited_host_id").isNotNull())
        .groupBy("credited_host_id", "buyer_id")
        .agg(F.sum("_n").alias("_n"))
    )
    return (
        per_host_buyer.groupBy("credited_host_id")
        .agg(F.count("buyer_id").alias("buyers"), F.count(F.when(F.col("_n") >= 2, 1)).alias("repeat_buyers"))
        .withColumn("repeat_rate", F.col("repeat_buyers") / F.col("buyers"))
    )


def seller_gmv_share(latest: DataFrame) -> DataFrame:
    """Each seller's GMV, orders, share of all GMV and rank (GMV descending, then id)."""
    per_seller = (
        latest.where(F.col("seller_id").isNotNull())
        .groupBy("seller_id")
        .agg(F.count("order_id").alias("orders"), sum_cents(F.coalesce("order_gmv_usd", F.lit(0))).alias("_g"))
    )
    total = per_seller.select(F.sum("_g")).scalar()
    shared = per_seller.select(
        "seller_id",
        "orders",
        to_usd(F.col("_g")).alias("gmv"),
        F.when(total == 0, F.lit(None)).otherwise(F.col("_g").cast("double") / total.cast("double")).alias("share"),
        F.col("_g"),
    )
    ranked = global_row_number(shared, [F.col("_g").desc(), F.col("seller_id").asc()])
    return ranked.select("seller_id", "orders", "gmv", "share", "rank")


def pre_post_order_labels(cohort: DataFrame, orders: DataFrame, shows: DataFrame, days: int = C.PERIOD_DAYS) -> DataFrame:
    """Each top host's credited order rows within `days` of activation, labelled.

    Rows: host_id, order_id, period, sold_type, booked_at and the order's GMV
    in dollars (NULL stays NULL). Repeated order rows stay repeated.
    """
    credited = credit_orders(orders, shows, keep=["booked_at", "order_gmv_usd"]).where(
        F.col("credited_host_id").isNotNull()
    )
    anchors = cohort.where(F.col("show_host_activated_date").isNotNull()).select(
        "host_id", F.col("show_host_activated_date").cast("timestamp_ntz").alias("_a"),
        F.date_add("show_host_activated_date", days).cast("timestamp_ntz").alias("_hi"),
        F.date_sub("show_host_activated_date", days).cast("timestamp_ntz").alias("_lo"),
    )
    ts = F.col("booked_at")
    joined = credited.join(
        anchors,
        (credited.credited_host_id == anchors.host_id) & (ts >= F.col("_lo")) & (ts < F.col("_hi")),
        "inner",
    )
    return joined.select(
        "host_id",
        "order_id",
        F.when(ts >= F.col("_a"), F.lit(C.POST_LABEL)).otherwise(F.lit(C.PRIOR_LABEL)).alias("post_pre_host_activation"),
        "sold_type",
        "booked_at",
        usd(F.col("order_gmv_usd")).alias("gmv"),
    )


def reconcile_pre_post(pre_post: DataFrame, order_labels: DataFrame) -> DataFrame:
    """Hosts whose stored before/after totals differ from their labelled orders."""
    table = pre_post.groupBy("host_id").agg(
        F.sum("over_all_gmv").cast("decimal(38,2)").alias("table_gmv"),
        F.sum("over_all_orders").alias("table_orders"),
    )
    recomputed = order_labels.groupBy("host_id").agg(
        F.sum(F.coalesce("gmv", F.lit(0))).cast("decimal(38,2)").alias("order_gmv"),
        F.count("order_id").alias("order_orders"),
    )
    both = table.join(recomputed, "host_id", "full")
    differs = ~F.col("table_gmv").eqNullSafe(F.col("order_gmv")) | ~F.col("table_orders").eqNullSafe(
        F.col("order_orders")
    )
    return both.where(differs).select("host_id", "table_gmv", "order_gmv", "table_orders", "order_orders")


def show_performance(shows: DataFrame, latest: DataFrame) -> DataFrame:
    """Per show (all of them): orders, GMV, distinct sellers, own and community orders."""
    per_seller = (
        latest.where(F.col("show_id").isNotNull())
        .groupBy("show_id", "seller_id")
        .agg(F.count("order_id").alias("_n"), F.sum(F.coalesce("order_gmv_usd", F.lit(0)).cast("decimal(30,0)")).alias("_g"))
    )
    joined = shows.select("show_id", "creator_id").join(per_seller, "show_id", "left")
    seller, creator = F.col("seller_id"), F.col("creator_id")
    return joined.groupBy("show_id", "creator_id").agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("orders"),
        to_usd(F.coalesce(F.sum("_g"), F.lit(0))).alias("gmv"),
        F.count(seller).alias("sellers"),
        F.coalesce(F.sum(F.when(seller == creator, F.col("_n"))), F.lit(0)).cast("bigint").alias("own_listing_orders"),
        F.coalesce(F.sum(F.when(seller.isNotNull() & (seller != creator), F.col("_n"))), F.lit(0))
        .cast("bigint")
        .alias("community_orders"),
    )


def top_shows_per_month(shows: DataFrame, performance: DataFrame, k: int = 10) -> DataFrame:
    """The `k` highest-GMV shows with orders per month of their start (ties: smaller id)."""
    dated = performance.where(F.col("orders") > 0).join(
        shows.where(F.col("start_at").isNotNull()).select("show_id", F.trunc(F.to_date("start_at"), "month").alias("month")),
        "show_id",
    )
    best_first = Window.partitionBy("month").orderBy(F.col("gmv").desc(), F.col("show_id").asc())
    return (
        dated.withColumn("rank", F.row_number().over(best_first))
        .where(F.col("rank") <= k)
        .select("month", "rank", "show_id", "creator_id", "gmv")
    )


def top_hosts_post_gmv(host_gmv: DataFrame, k: int = 100) -> DataFrame:
    """The `k` top hosts with the highest post-activation GMV (ties: smaller host_id)."""
    post = sum(F.coalesce(F.col(c), F.lit(0)) for c in (
        "gmv_post_365_days_of_host_activation_show_own_listings",
        "gmv_post_365_days_of_host_activation_show_community_listings",
        "gmv_post_365_days_of_host_activation_non_show_platform_order",
    ))
    scored = host_gmv.select(
        "host_id",
        "username",
        F.coalesce("gmv_prior_365_days_of_host_activation", F.lit(0)).cast("decimal(38,2)").alias("prior_gmv"),
        post.cast("decimal(38,2)").alias("post_gmv"),
    )
    order = [F.col("post_gmv").desc(), F.col("host_id").asc()]
    top = scored.orderBy(*order).limit(k)
    # At most k rows remain, so numbering them in one ordered window is cheap.
    return top.select(
        F.row_number().over(Window.orderBy(*order)).alias("rank"), "host_id", "username", "prior_gmv", "post_gmv"
    )


def host_buyer_carryover(latest: DataFrame, shows: DataFrame, cohort: DataFrame, days: int = C.PERIOD_DAYS) -> DataFrame:
    """Do a top host's buyers from before hosting keep buying from them after?

    Per top host with a host date: distinct buyers of orders credited to the
    host in the `days` days before midnight of the host date (prior_buyers)
    and in the `days` days from it (post_buyers), buyers in both
    (retained_buyers), buyers only after (new_buyers), and retained over
    prior buyers (NULL with no prior buyer). Hosts with no buyer in either
    period are absent.

    Orders are cut to distinct (seller, show, buyer, day) before the show
    lookup, the period bounds sit in the host join condition, and buyers are
    deduplicated per (host, buyer), a key spread by buyer, before the final
    per-host count, so a host with a third of all orders is summed by
    partial aggregates rather than in one task.
    """
    days_bought = (
        latest.where(F.col("buyer_id").isNotNull() & F.col("booked_at").isNotNull())
        .select("seller_id", "show_id", "buyer_id", F.to_date("booked_at").alias("_day"))
        .distinct()
    )
    credited = with_show_creator(days_bought, shows, ["seller_id", "buyer_id", "_day"]).withColumn(
        "_host", F.when(F.col("show_id").isNotNull(), F.col("creator_id")).otherwise(F.col("seller_id"))
    )
    anchors = cohort.where(F.col("show_host_activated_date").isNotNull()).select(
        "host_id", F.col("show_host_activated_date").alias("_anchor")
    )
    day, anchor = F.col("_day"), F.col("_anchor")
    in_range = (day >= F.date_sub(anchor, days)) & (day < F.date_add(anchor, days))
    per_buyer = (
        credited.where(F.col("_host").isNotNull())
        .join(anchors, (F.col("_host") == F.col("host_id")) & in_range)
        .groupBy("host_id", "buyer_id")
        .agg(
            F.max(F.when(day < anchor, 1).otherwise(0)).alias("_prior"),
            F.max(F.when(day >= anchor, 1).otherwise(0)).alias("_post"),
        )
    )
    return (
        per_buyer.groupBy("host_id")
        .agg(
            F.sum("_prior").alias("prior_buyers"),
            F.sum("_post").alias("post_buyers"),
            F.sum(F.col("_prior") * F.col("_post")).alias("retained_buyers"),
            F.sum((1 - F.col("_prior")) * F.col("_post")).alias("new_buyers"),
        )
        .withColumn(
            "retention_rate",
            F.when(F.col("prior_buyers") > 0, F.col("retained_buyers") / F.col("prior_buyers")),
        )
    )


# Order statuses counted by `channel_status_rates`, in output order.
ORDER_STATUSES = ("completed", "cancelled", "returned", "pending")


def channel_status_rates(latest: DataFrame, shows: DataFrame) -> DataFrame:
    """Order outcomes per booking month and sales channel.

    Current order versions, credited as in the study (sold_type NULL for a
    show order whose host or seller is unknown). Per month of booked_at and
    sold_type: orders, orders per status, cancelled and returned shares of
    all orders, and the exact GMV of completed orders. Orders with no
    booking time are left out.

    Orders are first counted per seller, show, month and status, so the
    show lookup sees one row per such group however busy a seller is.
    """
    status = F.col("order_status")
    grouped = (
        latest.where(F.col("booked_at").isNotNull())
        .groupBy("seller_id", "show_id", F.trunc(F.to_date("booked_at"), "month").alias("booking_month"), "order_status")
        .agg(F.count(F.lit(1)).alias("_n"), sum_cents(F.col("order_gmv_usd")).alias("_g"))
    )
    credited = with_show_creator(grouped, shows, ["seller_id", "booking_month", "order_status"])
    host = credited_host(F.col("show_id"), F.col("creator_id"), F.col("seller_id"))
    channel = sold_type(F.col("show_id"), host, F.col("seller_id"))
    counts = [F.sum(F.when(status == s, F.col("_n")).otherwise(0)).alias(f"{s}_orders") for s in ORDER_STATUSES]
    return (
        credited.groupBy("booking_month", channel.alias("sold_type"))
        .agg(
            F.sum("_n").alias("orders"),
            *counts,
            to_usd(F.coalesce(F.sum(F.when(status == "completed", F.col("_g"))), F.lit(0))).alias("completed_gmv"),
        )
        .withColumns(
            {
                "cancel_rate": F.col("cancelled_orders") / F.col("orders"),
                "return_rate": F.col("returned_orders") / F.col("orders"),
            }
        )
    )


def top_host_gmv_share(facts: DataFrame, top_hosts: DataFrame) -> DataFrame:
    """How much of each month's credited GMV goes to lifetime top hosts.

    Per booking month: hosts with credited orders, how many of them are top
    hosts (`top_hosts.id`, users who ever reached a top tier as host), all
    credited GMV, the top hosts' part and its share (NULL when the total is
    not positive).

    Facts are summed per host and month before the top-host lookup, so the
    join sees one row per host and month; the lookup side is one row per
    top host.
    """
    per_host_month = (
        _credited(facts)
        .where(F.col("booked_date").isNotNull())
        .groupBy("credited_host_id", F.trunc("booked_date", "month").alias("booking_month"))
        .agg(F.sum("gmv_cents").alias("_g"))
    )
    top = top_hosts.select(F.col("id").alias("credited_host_id")).distinct().withColumn("_top", F.lit(True))
    marked = per_host_month.join(top, "credited_host_id", "left")
    is_top = F.col("_top").isNotNull()
    total = F.sum("_g")
    top_total = F.coalesce(F.sum(F.when(is_top, F.col("_g"))), F.lit(0))
    return marked.groupBy("booking_month").agg(
        F.count(F.lit(1)).alias("active_hosts"),
        F.count(F.when(is_top, 1)).alias("active_top_hosts"),
        to_usd(total).alias("credited_gmv"),
        to_usd(top_total).alias("top_host_gmv"),
        F.when(total > 0, top_total.cast("double") / total.cast("double")).alias("top_host_share"),
    )


def activation_event_curve(facts: DataFrame, cohort: DataFrame, periods: int = 12, width: int = 30) -> DataFrame:
    """Top hosts' sales around host activation, in `width`-day periods.

    Period k holds days [A + k*width, A + (k+1)*width) for A the host date,
    k from -`periods` to `periods` - 1, so the curve shows the ramp before and
    after hosting on one axis. Per period: top hosts with credited orders,
    orders, exact GMV and GMV per active host.

    The range sits in the host join condition, and facts are summed per
    host and period before the per-period totals.
    """
    anchors = cohort.where(F.col("show_host_activated_date").isNotNull()).select(
        "host_id", F.col("show_host_activated_date").alias("_anchor")
    )
    credited = _credited(facts).where(F.col("booked_date").isNotNull())
    offset = F.datediff(F.col("booked_date"), F.col("_anchor"))
    span = periods * width
    per_host = (
        credited.join(
            anchors,
            (credited.credited_host_id == anchors.host_id) & (offset >= -span) & (offset < span),
        )
        .groupBy("host_id", F.floor(offset / width).cast("int").alias("period_offset"))
        .agg(F.sum("orders").alias("_o"), F.sum("gmv_cents").alias("_g"))
    )
    return per_host.groupBy("period_offset").agg(
        F.count(F.lit(1)).alias("hosts_with_orders"),
        F.sum("_o").alias("orders"),
        to_usd(F.sum("_g")).alias("gmv"),
        (F.sum("_g").cast("double") * 0.01 / F.count(F.lit(1))).alias("gmv_per_active_host"),
    )
