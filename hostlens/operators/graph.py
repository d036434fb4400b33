"""Seller-host network: connected components and influence (PageRank).

Both are iterative DataFrame jobs: each round is a join of the edge list with
the current node values followed by a grouped aggregate, and the node values
are checkpointed to the shared checkpoint folder every round so the lineage
stays one round long. The Python loop only decides when to stop, from one
number per round.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hostlens import config as C
from hostlens.functions.labels import credited_host, sold_type
from hostlens.operators.attribution import with_show_creator
from hostlens.sources.store import shared_dir


def community_edges(orders: DataFrame, shows: DataFrame) -> DataFrame:
    """Directed seller -> host edges of community-listing sales, weighted by order rows.

    Order rows are counted per seller and show before the show's host is looked up.
    """
    counted = orders.where(F.col("show_id").isNotNull()).groupBy("seller_id", "show_id").agg(F.count(F.lit(1)).alias("orders"))
    host = credited_host(F.col("show_id"), F.col("creator_id"), F.col("seller_id"))
    credited = with_show_creator(counted, shows, ["seller_id"]).withColumn("dst", host)
    return (
        credited.where(sold_type(F.col("show_id"), F.col("dst"), F.col("seller_id")) == C.SOLD_COMMUNITY)
        .groupBy(F.col("seller_id").alias("src"), "dst")
        .agg(F.sum("orders").alias("weight"))
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Each node's component: the smallest node id reachable, and the component size.

    Min-label propagation with pointer jumping: every round a node takes the
    smallest label among itself and its neighbours, then the label of its
    label. Labels only fall, and stop when no label changes.
    """
    shared_dir(edges.sparkSession)
    pairs = edges.select("src", "dst").where(F.col("src") != F.col("dst"))
    links = pairs.unionByName(pairs.select(F.col("dst").alias("src"), F.col("src").alias("dst"))).distinct()
    links = links.checkpoint()
    nodes = links.select(F.col("src").alias("node")).distinct()
    labels = nodes.select("node", F.col("node").alias("label")).checkpoint()
    while True:
        offered = links.join(labels.withColumnRenamed("node", "src"), "src").select(
            F.col("dst").alias("node"), "label"
        )
        step = labels.unionByName(offered).groupBy("node").agg(F.min("label").alias("label"))
        label_of_label = step.select(F.col("node").alias("label"), F.col("label").alias("_jump"))
        jumped = (
            step.join(label_of_label, "label")
            .select("node", F.least(F.col("label"), F.col("_jump")).alias("label"))
            .checkpoint()
        )
        changed = (
            jumped.join(labels.withColumnRenamed("label", "_before"), "node")
            .where(F.col("label") != F.col("_before"))
            .limit(1)
            .count()
        )
        labels = jumped
        if changed == 0:
            sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("component_size"))
            return labels.join(sizes, "label").select(
                F.col("node").alias("user_id"), F.col("label").alias("component_id"), "component_size"
            )


def pagerank(edges: DataFrame, damping: float = 0.85, tol: float = 1e-10) -> DataFrame:
    """Stationary PageRank of the weighted directed graph `edges` (src, dst, weight).

    A node passes `damping` of its score along its out-edges in proportion to
    weight; nodes without out-edges spread theirs evenly over all nodes; every
    node also gets (1 - damping) / N. Iterates until the total change is below
    `tol`. No edges give no rows.

    What is spread evenly gives every node the same amount, so scores are first
    found for an amount of 1 and then scaled to a sum of 1. Nodes without
    in-edges have just that amount, and nodes without out-edges change no other
    score. Only the scores of nodes with both are worked out in rounds, over the
    edges between them.
    """
    shared_dir(edges.sparkSession)
    share = F.col("weight") / F.sum("weight").over(Window.partitionBy("src"))
    shares = edges.select("src", "dst", (F.lit(damping) * share).alias("p")).checkpoint()
    senders = shares.select(F.col("src").alias("node")).distinct()
    receivers = shares.select(F.col("dst").alias("node")).distinct()
    inner = senders.join(receivers, "node", "left_semi").checkpoint()
    inner_src, inner_dst = inner.withColumnRenamed("node", "src"), inner.withColumnRenamed("node", "dst")

    from_inner = shares.join(inner_src, "src", "left_semi")
    parts = int(edges.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    between = from_inner.join(inner_dst, "dst", "left_semi").checkpoint()
    # Kept by source, so that only scores move in each round.
    between = between.repartition(parts, "src").persist()
    nodes = senders.unionByName(receivers).distinct().select("node", F.lit(1.0).alias("score"))
    fixed = shares.join(inner_src, "src", "left_anti").select(F.col("dst").alias("node"), F.col("p").alias("score"))
    fixed = nodes.unionByName(fixed).groupBy("node").agg(F.sum("score").alias("score")).checkpoint()
    start = fixed.join(inner, "node", "left_semi").checkpoint()
    ranks = _settled(between, start, tol)
    between.unpersist()

    scores = _passed(from_inner, ranks).unionByName(fixed).groupBy("node").agg(F.sum("score").alias("score")).checkpoint()
    total = scores.select(F.sum("score")).first()[0]
    return scores.select(F.col("node").alias("user_id"), (F.col("score") / F.lit(total)).alias("score"))


def _settled(shares: DataFrame, start: DataFrame, tol: float) -> DataFrame:
    """The scores that stay the same when each is its `start` and what `shares` pass on to it.

    After a few rounds all changes shrink at nearly one rate. Every sixth round
    therefore adds what the changes would still sum up to at that rate, as long
    as this makes the next change smaller.
    """
    ranks, last, guessed, guessing = start, None, False, True
    for turn in count(1):
        new = _passed(shares, ranks).unionByName(start).withColumn("old", F.lit(0.0))
        old = ranks.select("node", F.lit(0.0).alias("score"), F.col("score").alias("old"))
        both = new.unionByName(old).groupBy("node").agg(F.sum("score").alias("score"), F.sum("old").alias("old")).checkpoint()
        moved = F.col("score") - F.col("old")
        total, change = both.select(F.sum("score"), F.sum(F.abs(moved))).first()
        ranks = both.select("node", "score")
        if total is None or change <= tol * total:
            return ranks
        guessing = guessing and not (guessed and change >= last)
        guessed = guessing and turn % 6 == 0 and change < last
        if guessed:
            rate = change / last
            ranks = both.select("node", (F.col("score") + moved * F.lit(rate / (1 - rate))).alias("score"))
        last = change


def _passed(shares: DataFrame, ranks: DataFrame) -> DataFrame:
    """What each edge passes on of its source's score."""
    sent = shares.join(ranks.withColumnRenamed("node", "src"), "src")
    return sent.select(F.col("dst").alias("node"), (F.col("score") * F.col("p")).alias("score"))
