"""Connected groups of a graph given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hostlens.llm.tables import staged


def connected(links: DataFrame) -> DataFrame:
    """Each linked id with the smallest id that it reaches.

    `links` has columns a and b. Every round replaces links by links to the
    smallest neighbour, first from larger ids, then from all, which halves
    long chains; it ends when a round changes nothing. All grouping keeps one
    minimum for each id, so an id with many links does not fill a task.
    Returns columns id and component_id; no links give no rows.
    """
    links = staged(
        links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links"
    )
    before = None
    while True:
        links = staged(_to_smallest(_to_smallest(links, both_ways=True), both_ways=False), "links")
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    roots = links.select(F.col("b").alias("id")).distinct().withColumn("component_id", F.col("id"))
    return links.select(F.col("a").alias("id"), F.col("b").alias("component_id")).unionByName(roots)


def _to_smallest(links: DataFrame, both_ways: bool) -> DataFrame:
    """Link the neighbours of each id (larger ones, or smaller ones) to its smallest neighbour."""
    near = links.select(F.col("a").alias("v"), F.col("b").alias("u"))
    if both_ways:
        near = near.unionByName(links.select(F.col("b").alias("v"), F.col("a").alias("u")))
    least = near.groupBy("v").agg(F.min("u").alias("m")).select("v", F.least("v", "m").alias("m"))
    moved = near.join(least, "v")
    moved = moved.where("u > v") if both_ways else moved
    return (
        moved.select(F.col("u").alias("a"), F.col("m").alias("b"))
        .unionByName(least.select(F.col("v").alias("a"), F.col("m").alias("b")))
        .where("a > b")
        .distinct()
    )
