"""Searching vectors with an inverted multi-index.

Vectors are cut into two halves, and each half is quantised on its own, so two
short lists of centroids name the cells of a fine grid. A query adds up its
inner products with the centroids of both halves and visits the cells from the
largest sum on, taken from a heap, until they hold a given share of all
vectors. What lies in the visited cells is scored exactly.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hostlens.llm.tables import staged

#: Centroids of each half.
CENTROIDS = 32
#: The centroids are fitted on about so many vectors, drawn by a hash of their id.
FIT_VECTORS = 20_000
#: A query visits cells until they hold this share of all vectors.
VISITED_SHARE = 0.6
#: Queries sent to the executors at once; more of them take more passes over the vectors.
BLOCK_QUERIES = 50_000
#: Vectors scored at once.
_SLICE = 2_000


@dataclass
class Grid:
    """Centroids of both halves, and how many vectors each pair of them holds."""

    first: np.ndarray
    second: np.ndarray
    sizes: np.ndarray | None = None

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        half = self.first.shape[1]
        return _nearest(vectors[:, :half], self.first) * len(self.second) + _nearest(vectors[:, half:], self.second)

    def visited(self, query: np.ndarray, least: float) -> np.ndarray:
        """Marks for the cells that the query visits until they hold `least` vectors."""
        half = self.first.shape[1]
        a, b = self.first @ query[:half], self.second @ query[half:]
        by_a, by_b = np.argsort(-a), np.argsort(-b)
        found, marks = 0, np.zeros(len(a) * len(b), bool)
        heap = [(-(a[by_a[0]] + b[by_b[0]]), 0, 0)]
        while heap and found < least:
            _, i, j = heapq.heappop(heap)
            cell = by_a[i] * len(b) + by_b[j]
            marks[cell] = True
            found += self.sizes[cell]
            if j + 1 < len(b):
                heapq.heappush(heap, (-(a[by_a[i]] + b[by_b[j + 1]]), i, j + 1))
            if j == 0 and i + 1 < len(a):
                heapq.heappush(heap, (-(a[by_a[i + 1]] + b[by_b[0]]), i + 1, 0))
        return marks


def _nearest(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return np.argmin((centroids**2).sum(axis=1) - 2 * points @ centroids.T, axis=1)


def fit_centroids(points: np.ndarray, number: int, rounds: int = 12) -> np.ndarray:
    """Lloyd's k-means from evenly spread rows; fewer distinct points give fewer centroids."""
    distinct = np.unique(points, axis=0)
    centroids = distinct[np.linspace(0, len(distinct) - 1, min(number, len(distinct))).astype(int)]
    for _ in range(rounds):
        own = _nearest(points, centroids)
        sums = np.zeros_like(centroids)
        np.add.at(sums, own, points)
        count = np.bincount(own, minlength=len(centroids))[:, None]
        centroids = np.where(count > 0, sums / np.maximum(count, 1), centroids)
    return centroids


def usable(vector: str) -> Column:
    """False for vectors that are null, empty or all zero, or that hold a null, a NaN or an infinity."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _matrix(column: pa.Array) -> np.ndarray:
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return flat.reshape(len(column), -1)


def _with_cells(grid) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                cells = grid.value.cells(_matrix(batch.column("vector")))
                yield pa.RecordBatch.from_pydict({"id": batch.column("id"), "vector": batch.column("vector"), "cell": cells})

    return run


def _with_visits(grid, least: float) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                marks = [np.packbits(grid.value.visited(q, least)).tobytes() for q in _matrix(batch.column("vector"))]
                yield pa.RecordBatch.from_pydict(
                    {"id": batch.column("id"), "vector": batch.column("vector"), "visits": pa.array(marks, pa.binary())}
                )

    return run


class _Best:
    """The best vectors so far of every query of a block."""

    def __init__(self, queries: int, most: int):
        self.scores = np.full((queries, most), -np.inf)
        self.ids = np.full((queries, most), np.iinfo(np.int64).max)

    def add(self, rows: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        most = self.scores.shape[1]
        rows_in = (scores >= self.scores[rows, -1:]).any(axis=1)
        rows, scores = rows[rows_in], scores[rows_in]
        every = np.concatenate([self.scores[rows], scores], axis=1)
        names = np.concatenate([self.ids[rows], np.broadcast_to(ids, scores.shape)], axis=1)
        order = np.lexsort((names, -every), axis=-1)[:, :most]
        self.scores[rows] = np.take_along_axis(every, order, axis=1)
        self.ids[rows] = np.take_along_axis(names, order, axis=1)


def _search(block, most: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        query_ids, queries, visits = block.value
        best = _Best(len(query_ids), most)
        for batch in batches:
            ids, vectors = batch.column("id").to_numpy(), _matrix(batch.column("vector"))
            cells = batch.column("cell").to_numpy()
            order = np.argsort(cells, kind="stable")
            for own in np.split(order, np.flatnonzero(np.diff(cells[order])) + 1):
                if not len(own):
                    continue
                cell = int(cells[own[0]])
                rows = np.flatnonzero(visits[:, cell >> 3] & (128 >> (cell & 7)))
                for part in np.array_split(rows, 1 + len(rows) * len(own) // (500 * _SLICE)):
                    # einsum adds up each pair alike, so that equal vectors have equal scores.
                    scores = np.einsum("qd,vd->qv", queries[part], vectors[own])
                    scores[query_ids[part][:, None] == ids[own]] = -np.inf
                    best.add(part, scores, ids[own])
        row, place = np.nonzero(np.isfinite(best.scores))
        found = {"query_id": query_ids[row], "vec_id": best.ids[row, place], "score": best.scores[row, place]}
        yield pa.RecordBatch.from_pydict(found)

    return run


def nearest_vectors(
    vectors: DataFrame, queries: DataFrame, most: int = 20, share: float = VISITED_SHARE, centroids: int = CENTROIDS
) -> DataFrame:
    """For each query its `most` vectors of the largest inner product, without itself.

    Both inputs have columns id (an integer) and vector (an array of numbers,
    of one length). Returns query_id, rank, vec_id and score, in double
    precision; equal scores go by the smaller id. Vectors that are null, empty
    or zero, or hold a null or an infinite number, take no part. With fewer
    vectors than asked for, all are returned; an empty table gives no rows.

    The centroids are fitted on a bounded sample; every vector is indexed. A
    share of 1 visits all cells and gives the exact answer. Queries go to the
    executors in blocks of a fixed number; vectors are dealt out evenly, so a
    crowded cell is searched by as many tasks as its vectors need.
    """
    spark = vectors.sparkSession
    vectors = vectors.select("id", F.col("vector").cast("array<double>")).where(usable("vector") & F.col("id").isNotNull())
    total = vectors.count()
    queries = queries.select("id", F.col("vector").cast("array<double>")).where(usable("vector") & F.col("id").isNotNull())
    queries = queries if total else queries.where("false")
    parts = 1 + total // FIT_VECTORS
    drawn = vectors.where(F.pmod(F.xxhash64("id"), F.lit(parts)) == 0).select("vector").toArrow()
    sample = _matrix(drawn.column(0).combine_chunks()) if len(drawn) else np.zeros((1, 2))
    half = sample.shape[1] // 2
    grid = Grid(fit_centroids(sample[:, :half], centroids), fit_centroids(sample[:, half:], centroids))
    schema = "id long, vector array<double>, cell long"
    indexed = staged(vectors.mapInArrow(_with_cells(spark.sparkContext.broadcast(grid)), schema), "vector_cells")
    grid.sizes = np.zeros(len(grid.first) * len(grid.second), np.int64)
    for cell, size in indexed.groupBy("cell").count().collect():
        grid.sizes[cell] = size

    visiting = queries.mapInArrow(
        _with_visits(spark.sparkContext.broadcast(grid), max(share * total, most + 1)), "id long, vector array<double>, visits binary"
    )
    visiting = staged(visiting, "vector_queries")
    blocks = 1 + visiting.count() // BLOCK_QUERIES
    found = None
    for part in range(blocks):
        block = visiting.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == part).toArrow().combine_chunks()
        if not len(block):
            continue
        ids, own, visits = (block.column(n).combine_chunks() for n in ("id", "vector", "visits"))
        marks = np.frombuffer(b"".join(visits.to_pylist()), np.uint8).reshape(len(block), -1)
        sent = spark.sparkContext.broadcast((ids.to_numpy(), _matrix(own), marks))
        near = indexed.mapInArrow(_search(sent, most), "query_id long, vec_id long, score double")
        found = near if found is None else found.unionByName(near)
    if found is None:
        found = spark.createDataFrame([], "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most).select("query_id", "rank", "vec_id", "score")
