"""Finding documents that contain passages of a benchmark, also in another order.

A document and a benchmark item meet when they share a run of words (a seed).
Their common passages are then laid out as tiles: the longest common run is
marked first, then the longest of what is left, and no word is used twice. The
tiles may stand in any order, so an item whose sentences were shuffled is
covered as well as a plain copy.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hostlens.llm.words import shingles, word_blocks

#: Benchmark text sent to the executors at once, in characters; a larger benchmark takes more passes.
BLOCK_CHARS = 20_000_000
_TABLE_BITS = 22


class Seeds:
    """All runs of `size` words of some benchmark items, for looking up many hashes at once."""

    def __init__(self, items: pa.Table, size: int):
        self.size = size
        self.ids, self.lengths, hashes, owners, places = [], [], [], [], []
        for batch in items.to_batches():
            for block in word_blocks(batch.column(1)):
                for row, words in block.rows():
                    if len(words) >= size:
                        found = shingles(words, size)
                        hashes.append(found)
                        owners.append(np.full(len(found), len(self.ids)))
                        places.append(np.arange(len(found)))
                        self.ids.append(batch.column(0)[row].as_py())
                        self.lengths.append(len(words))
        every = np.concatenate([np.zeros(0, np.uint64), *hashes])
        order = np.argsort(every, kind="stable")
        self.hashes = every[order]
        self.owners = np.concatenate([np.zeros(0, np.int64), *owners])[order]
        self.places = np.concatenate([np.zeros(0, np.int64), *places])[order]
        self.table = np.zeros(1 << _TABLE_BITS, bool)
        self.table[self.hashes >> np.uint64(64 - _TABLE_BITS)] = True

    def meet(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Every pair (index into `hashes`, index into the seeds) of equal hashes."""
        maybe = np.flatnonzero(self.table[hashes >> np.uint64(64 - _TABLE_BITS)])
        low = np.searchsorted(self.hashes, hashes[maybe], "left")
        count = np.searchsorted(self.hashes, hashes[maybe], "right") - low
        skipped = np.repeat(np.cumsum(count) - count, count)
        return np.repeat(maybe, count), np.arange(count.sum()) - skipped + np.repeat(low, count)


def greedy_tiles(at: np.ndarray, to: np.ndarray, size: int) -> list[tuple[int, int, int]]:
    """Longest tiles first, as (place in text, place in item, length in words).

    `at` and `to` are the places where runs of `size` words agree. Of equally
    long matches the one that begins first in the text, then in the item, wins.
    """
    order = np.lexsort((at, at - to))
    at, to = at[order], to[order]
    new = np.ones(len(at), bool)
    new[1:] = (np.diff(at - to) != 0) | (np.diff(at) != 1)
    first = np.flatnonzero(new)
    longest = np.diff(np.append(first, len(at))) + size - 1
    heap = [(-int(n), int(i), int(j)) for n, i, j in zip(longest, at[first], to[first], strict=True)]
    heapq.heapify(heap)
    used_text, used_item = set(), np.zeros(int(to.max()) + size, bool)
    tiles = []
    while heap and not used_item.all():
        n, i, j = heapq.heappop(heap)
        free = [not used_item[j + k] and i + k not in used_text for k in range(-n)]
        if all(free):
            tiles.append((i, j, -n))
            used_text.update(range(i, i - n))
            used_item[j : j - n] = True
            continue
        begin = None
        for k, ok in enumerate([*free, False]):
            if ok and begin is None:
                begin = k
            elif not ok and begin is not None:
                if k - begin >= size:
                    heapq.heappush(heap, (begin - k, i + begin, j + begin))
                begin = None
    return tiles


def _tile_documents(seeds, percent: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = seeds.value
        for batch in batches:
            found = []
            for block in word_blocks(batch.column(1)):
                if len(block.hashes) < index.size:
                    continue
                at, seed = index.meet(shingles(block.hashes, index.size))
                row = np.searchsorted(block.bounds, at, "right") - 1
                inside = at + index.size <= block.bounds[row + 1]
                at, seed, row = at[inside], seed[inside], row[inside]
                pair = row * len(index.ids) + index.owners[seed]
                order = np.argsort(pair, kind="stable")
                for own in np.split(order, np.flatnonzero(np.diff(pair[order])) + 1):
                    if len(own):
                        r, item = int(row[own[0]]), int(index.owners[seed[own[0]]])
                        tiles = greedy_tiles(at[own] - block.bounds[r], index.places[seed[own]], index.size)
                        covered = sum(n for _, _, n in tiles)
                        if 100 * covered >= percent * index.lengths[item]:
                            id_ = batch.column(0)[block.first_row + r].as_py()
                            found.append((id_, index.ids[item], index.lengths[item], covered, len(tiles)))
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*found, strict=True)], names=_NAMES)

    return run


_NAMES = ["id", "item_id", "item_words", "covered_words", "tiles"]


def benchmark_leaks(docs: DataFrame, items: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """Pairs of a document (id, text) and a benchmark item (item_id, text) that it gives away.

    A pair is returned when tiles of `size` or more words cover `percent` of
    the item's words: id, item_id, item_words, covered_words and tiles. Case of
    A-Z and white space do not count. Null and blank texts match nothing, and
    so do items with fewer than `size` words. Repeated rows give repeated pairs.

    The documents are read once for every 20 million characters of the
    benchmark and are not shuffled, whatever passage many of them share.
    """
    spark = docs.sparkSession
    items = items.select(F.col("item_id").cast("long"), "text").where("text is not null")
    total = items.agg(F.sum(F.length("text"))).first()[0] or 0
    parts = 1 + total // BLOCK_CHARS
    schema = ", ".join(f"{name} long" for name in _NAMES)
    found = None
    for part in range(parts):
        block = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part)
        seeds = spark.sparkContext.broadcast(Seeds(block.toArrow(), size))
        pairs = docs.select(F.col("id").cast("long"), "text").mapInArrow(_tile_documents(seeds, percent), schema)
        found = pairs if found is None else found.unionByName(pairs)
    return found
