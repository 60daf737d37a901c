"""Approximate nearest neighbours by inner product, with balanced posting lists.

Vectors get one more coordinate that gives them all the same norm, which turns
the largest inner product into the smallest distance.  A bounded, hash-chosen
sample is halved again and again into equally full cells, whose means are the
centroids of the posting lists.  A vector is stored in its nearest list and in
others that are nearly as near, so that boundaries are covered from both sides;
these are found through a neighbour graph held in memory.  A query reads all
lists whose distance is within a ratio of the nearest one's, however many there
are, and is compared with every centroid for that.  Neighbouring lists stand on
one shelf, so that a query that reads many of them is sent there once.  Long
shelves are split into blocks; each block is one matrix product.

Equal vectors are indexed once, with as many of their ids as a result can
hold, so a vector that makes up much of the table costs no more than others.
Vectors that are null, zero, of another length than most, or that hold null or
non-finite components take no part.  Ties go to the smaller id.  A query with
fewer candidates than neighbours asked for gets them all; an empty table gives
an empty result.  Columns other than the id and the vector are left alone.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.llm.common import prepare_workers, read_table
from marketlens.session import shared_dir

SAMPLE_VECTORS, SAMPLE_PER_LIST, VECTORS_PER_LIST = 20_000, 8, 200
SHELF_LISTS, BLOCK_VECTORS = 32, 16_384
GRAPH_NEIGHBOURS, SPARE_BEAM = 16, 16
STORE_RATIO, STORE_LISTS = 1.05, 4
SEARCH_RATIO = 1.2
NEIGHBOURS, QUERY_EVERY = 20, 20


@dataclass(frozen=True)
class ListIndex:
    """Centroids with their neighbour graph, and the norm that all vectors are lifted to."""

    centroids: np.ndarray
    graph: np.ndarray
    norm: float

    def lift(self, vectors: np.ndarray, stored: bool) -> np.ndarray:
        """Add the coordinate that makes inner products and distances agree."""
        missing = np.sqrt(np.maximum(0, self.norm ** 2 - (vectors ** 2).sum(axis=1))) if stored else np.zeros(len(vectors))
        return np.column_stack([vectors, missing]).astype(np.float32)

    def nearest(self, points: np.ndarray, lists: int, ratio: float) -> tuple[np.ndarray, np.ndarray]:
        """Row numbers and lists: for each point its nearest lists within ``ratio`` of the nearest distance."""
        rows, found = [], []
        for first in range(0, len(points), 128):
            part = points[first:first + 128]
            width = min(lists + SPARE_BEAM, len(self.centroids))
            beam = np.tile(np.linspace(0, len(self.centroids) - 1, width).astype(np.int64), (len(part), 1))
            while True:
                reached = np.sort(np.concatenate([beam, self.graph[beam].reshape(len(part), -1)], axis=1), axis=1)
                away = ((self.centroids[reached] - part[:, None]) ** 2).sum(axis=2)
                away[:, 1:][reached[:, 1:] == reached[:, :-1]] = np.inf
                best = np.argsort(away, axis=1, kind="stable")[:, :width]
                moved = np.take_along_axis(reached, best, axis=1)
                if (np.sort(moved, axis=1) == np.sort(beam, axis=1)).all():
                    break
                beam = moved
            away = np.sqrt(np.take_along_axis(away, best, axis=1))[:, :lists]
            row, at = np.nonzero((away <= ratio * away[:, :1] + 1e-6) & np.isfinite(away))
            rows.append(row + first)
            found.append(moved[row, at])
        return np.concatenate(rows or [np.empty(0, np.int64)]), np.concatenate(found or [np.empty(0, np.int64)])

    def within(self, points: np.ndarray, ratio: float) -> tuple[np.ndarray, np.ndarray]:
        """Row numbers and lists: for each point all lists within ``ratio`` of the nearest distance."""
        squares = (self.centroids ** 2).sum(axis=1)
        rows, found = [], []
        for first in range(0, len(points), 512):
            part = points[first:first + 512]
            away = np.sqrt(np.maximum(0, (part ** 2).sum(axis=1)[:, None] + squares - 2 * part @ self.centroids.T))
            row, at = np.nonzero(away <= ratio * away.min(axis=1)[:, None] + 1e-6)
            rows.append(row + first)
            found.append(at)
        return np.concatenate(rows or [np.empty(0, np.int64)]), np.concatenate(found or [np.empty(0, np.int64)])


def build_lists(sample: np.ndarray, norm: float, lists: int) -> ListIndex:
    """Halve the sample into about ``lists`` equally full cells and link each mean to its nearest others."""
    start = ListIndex(np.empty((0, 0)), np.empty((0, 0)), norm)
    points = start.lift(sample, stored=True)
    cells, target = [np.arange(len(points))], max(1, len(points) / max(1, lists))
    centroids = []
    while cells:
        cell = cells.pop()
        own = points[cell]
        if len(cell) <= 1.5 * target or (own == own[0]).all():
            centroids.append(own.mean(axis=0))
            continue
        left, right = own[0], own[((own - own[0]) ** 2).sum(axis=1).argmax()]
        for _ in range(5):
            lean = own @ (right - left)
            half = np.argsort(lean, kind="stable")
            left, right = own[half[:len(half) // 2]].mean(axis=0), own[half[len(half) // 2:]].mean(axis=0)
        cells += [cell[half[:len(half) // 2]], cell[half[len(half) // 2:]]]
    means = np.array(centroids, dtype=np.float32)
    away = (means ** 2).sum(axis=1)[None] - 2 * means @ means.T
    return ListIndex(means, np.argsort(away, axis=1)[:, :GRAPH_NEIGHBOURS], norm)


def matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Equally long lists as a matrix."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return np.asarray(column.flatten(), dtype=np.float64).reshape(len(column), -1) if len(column) else np.empty((0, 0))


def shelves_of(vector: Column, index: ListIndex, stored: bool) -> Column:
    """The shelves with the posting lists that store a vector, or that a query for it reads."""

    @F.arrow_udf("array<int>")
    def choose(vectors: pa.Array) -> pa.Array:
        points = index.lift(matrix(vectors), stored)
        rows, lists = index.nearest(points, STORE_LISTS, STORE_RATIO) if stored else index.within(points, SEARCH_RATIO)
        shelves = len(index.centroids) // SHELF_LISTS + 1
        rows, own = np.divmod(np.unique(rows * shelves + lists // SHELF_LISTS), shelves)
        ends = np.r_[0, np.cumsum(np.bincount(rows, minlength=len(vectors)))]
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(own, pa.int32()))

    return choose(vector)


def usable(vectors: DataFrame) -> DataFrame:
    """Ids and vectors that take part."""
    clean = vectors.select("vec_id", "embedding").where(
        F.exists("embedding", lambda x: x != 0)
        & F.forall("embedding", lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) != float("inf")), F.lit(False))))
    length = clean.agg(F.mode(F.size("embedding"), True)).first()[0]
    return clean.where(F.size("embedding") == (length or 0))


def best_in_block(key: tuple, queries: pa.Table, stored: pa.Table, keep: int) -> pa.Table:
    """The best stored vectors of one block for each of its queries."""
    ids, vectors = stored["near"].to_numpy(), matrix(stored["vector"])
    order = np.argsort(ids)
    ids, vectors = ids[order], vectors[order]
    asked, wanted = queries["vec_id"].to_numpy(), matrix(queries["embedding"])
    found = []
    for first in range(0, len(asked) if len(ids) else 0, 512):
        part = wanted[first:first + 512]
        scores = part @ vectors.T
        best = np.argsort(-scores, axis=1, kind="stable")[:, :keep]
        exact = np.einsum("qd,qkd->qk", part, vectors[best])
        found.append((np.repeat(asked[first:first + 512], best.shape[1]), ids[best].ravel(), exact.ravel()))
    columns = [np.concatenate(c) for c in zip(*found)] or [np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)]
    return pa.table({"query": pa.array(columns[0], pa.int64()), "near": pa.array(columns[1], pa.int64()), "score": pa.array(columns[2], pa.float64())})


def nearest_vectors(vectors: DataFrame, queries: DataFrame, neighbours: int = NEIGHBOURS) -> DataFrame:
    """The ``neighbours`` largest inner products of each query row with the other rows of ``vectors``.

    ``queries`` are rows of ``vectors``.  The index is fitted on about
    ``SAMPLE_VECTORS`` of them and holds all.
    """
    everything, keep = usable(vectors), neighbours + 1
    by_id = Window.partitionBy("embedding").orderBy("vec_id")
    distinct = (everything.withColumn("nth", F.row_number().over(by_id)).where(F.col("nth") <= keep).groupBy("embedding")
                .agg(F.min("vec_id").alias("vec_id"), F.array_sort(F.collect_list("vec_id")).alias("ids"))).checkpoint()
    squares = F.aggregate("embedding", F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double"))
    count, norm = distinct.agg(F.count("*"), F.sqrt(F.max(squares))).first()
    share = min(1.0, SAMPLE_VECTORS / max(1, count))
    sample = distinct.where(F.pmod(F.xxhash64("vec_id"), F.lit(1_000_000)) < int(share * 1_000_000)).select("vec_id", "embedding").toArrow().sort_by("vec_id")
    lists = min(count // VECTORS_PER_LIST, len(sample) // SAMPLE_PER_LIST) + 1
    index = build_lists(matrix(sample["embedding"]), norm or 0.0, lists) if len(sample) else ListIndex(np.zeros((1, 1)), np.zeros((1, 1), int), 0.0)

    stored = distinct.select("vec_id", "embedding", F.explode(shelves_of(F.col("embedding"), index, stored=True)).alias("shelf"))
    blocks = stored.groupBy("shelf").count().select("shelf", F.ceil(F.col("count") / BLOCK_VECTORS).cast("int").alias("blocks"))
    stored = stored.join(blocks, "shelf").withColumn("block", F.pmod(F.xxhash64("vec_id"), "blocks").cast("int"))
    asked = everything.join(queries.select("vec_id").distinct(), "vec_id").join(
        distinct.select("embedding", F.col("vec_id").alias("same_as")), "embedding").select("vec_id", "same_as")
    probes = (distinct.join(asked.select(F.col("same_as").alias("vec_id")).distinct(), "vec_id")
              .select("vec_id", "embedding", F.explode(shelves_of(F.col("embedding"), index, stored=False)).alias("shelf"))
              .join(blocks, "shelf").select("*", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block")))
    found = (probes.select("shelf", "block", "vec_id", "embedding").groupBy("shelf", "block")
             .cogroup(stored.select("shelf", "block", F.col("vec_id").alias("near"), F.col("embedding").alias("vector")).groupBy("shelf", "block"))
             .applyInArrow(lambda key, left, right: best_in_block(key, left, right, keep), "query long, near long, score double"))
    best = Window.partitionBy("query").orderBy(F.desc("score"), "near")
    near = (found.groupBy("query", "near").agg(F.max("score").alias("score")).withColumn("nth", F.row_number().over(best))
            .where(F.col("nth") <= keep).join(distinct.select(F.col("vec_id").alias("near"), "ids"), "near"))
    pairs = (asked.join(near.withColumnRenamed("query", "same_as"), "same_as")
             .select(F.col("vec_id").alias("query_id"), "score", F.explode("ids").alias("vec_id")).where("query_id <> vec_id"))
    ranked = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return pairs.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= neighbours).select("query_id", "rank", "vec_id", "score")


def search_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every vector whose id is divisible by 20."""
    prepare_workers(spark)
    shared_dir(spark)
    vectors = read_table(spark, folder, "embeddings")
    return nearest_vectors(vectors, vectors.where(F.col("vec_id") % QUERY_EVERY == 0))
