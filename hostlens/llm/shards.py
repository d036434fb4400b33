"""Shuffling rows uniformly into shards whose sizes differ by at most one.

How many rows each partition sends to each shard is drawn first, so that the
shards come out at their exact sizes. Each partition is put in a random order
and dealt out by those numbers; the rows are exchanged once and put in a random
order again. Every arrangement of the rows is then equally likely, although no
task ever sees more than its own part.
"""

from __future__ import annotations

from itertools import accumulate
from math import lgamma, log
from random import Random

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hostlens.llm.tables import staged

#: About so many rows of a shard are put in order by one task.
ROWS_PER_TASK = 200_000
#: Up to so many numbers (64 MB), the drawn table is sent to all executors; beyond it, it is joined by a shuffle.
BROADCAST_NUMBERS = 8_000_000
_PARTITION_BITS = 33


def marked_drawn(draw: Random, marked: int, others: int, drawn: int) -> int:
    """How many marked balls are among `drawn` of `marked` + `others`, taken without putting back.

    Draws with putting back are accepted in proportion to how much likelier
    they are without it; that ratio has one peak, at `likeliest`.
    """
    total = marked + others
    if 2 * drawn > total:
        return marked - marked_drawn(draw, marked, others, total - drawn)
    if not (marked and others and drawn):
        return drawn if not others else 0
    share = marked / total

    def ratio(k: int) -> float:
        return -lgamma(marked - k + 1) - lgamma(others - drawn + k + 1) - k * log(share) - (drawn - k) * log(1 - share)

    lowest, highest = max(0, drawn - others), min(marked, drawn)
    likeliest = min(max(-(-(drawn - 1) * marked // total), lowest), highest)
    peak = ratio(likeliest)
    while True:
        k = draw.binomialvariate(drawn, share)
        if lowest <= k <= highest and log(1 - draw.random()) <= ratio(k) - peak:
            return k


def exchange_table(draw: Random, partitions: list[int], shards: list[int]) -> list[list[int]]:
    """Rows that each partition sends to each shard, as a uniform shuffle of all rows would.

    `partitions` and `shards` are sizes with the same sum.
    """
    room, table = list(shards), []
    for size in partitions:
        free, sent = sum(room), []
        for k, wanted in enumerate(room):
            free -= wanted
            sent.append(marked_drawn(draw, wanted, free, size))
            size -= sent[-1]
            room[k] -= sent[-1]
        table.append(sent)
    return table


def uniform_shards(rows: DataFrame, shards: int = 16, seed: int = 42) -> DataFrame:
    """The rows with the columns shard (0 to `shards` - 1) and slot (0, 1, ... within the shard).

    Shard sizes differ by at most one, the first ones being the larger; with
    fewer rows than shards some stay empty. Nothing in a row, nulls and repeats
    included, has any influence on where it goes. Columns that are already
    called shard or slot are replaced. The rows are stored once in their first
    random order, so a lost executor changes nothing.
    """
    whole = rows.drop("shard", "slot").select(F.struct("*").alias("row"), F.rand(seed).alias("draw"))
    placed = whole.sortWithinPartitions("draw").select("row", F.monotonically_increasing_id().alias("place"))
    placed = staged(placed, "permuted").withColumn("part", F.shiftright("place", _PARTITION_BITS))

    sizes = sorted(placed.groupBy("part").count().collect())
    total = sum(n for _, n in sizes)
    wanted = [total // shards + (k < total % shards) for k in range(shards)]
    sent = exchange_table(Random(seed), [n for _, n in sizes], wanted)
    ends = [(part, list(accumulate(row))) for (part, _), row in zip(sizes, sent, strict=True)]
    table = rows.sparkSession.createDataFrame(ends, "part long, ends array<long>")
    table = F.broadcast(table) if len(ends) * shards <= BROADCAST_NUMBERS else table

    inside = F.col("place").bitwiseAND((1 << _PARTITION_BITS) - 1)
    order = F.xxhash64("place", F.lit(seed))
    dealt = placed.join(table, "part").select(
        "row",
        "place",
        F.size(F.filter("ends", lambda end: end <= inside)).alias("shard"),
        order.alias("order"),
        F.pmod(order, F.lit(1 + total // shards // ROWS_PER_TASK)).alias("bucket"),
    )
    buckets = dealt.groupBy("shard", "bucket").agg(F.count("*").alias("n"))
    before = F.sum("n").over(Window.partitionBy("shard").orderBy("bucket")) - F.col("n")
    starts = buckets.select("shard", "bucket", before.alias("start"))
    nth = F.row_number().over(Window.partitionBy("shard", "bucket").orderBy("order", "place"))
    return (
        dealt.withColumn("nth", nth)
        .join(starts, ["shard", "bucket"])
        .select("row.*", "shard", (F.col("start") + F.col("nth") - 1).alias("slot"))
    )
