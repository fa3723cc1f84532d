"""Approximate nearest neighbours by inner product, with an inverted multi-index.

Vectors are cut into two halves, each quantised with a codebook of its own; a
pair of centroids makes a cell. A query takes cells in order of the summed
distance of its halves to the pair, handed out by a heap, until they hold
enough entries, which are then ranked by their exact inner product. How many
are enough depends on how well the vectors cluster; an exact search within the
sample that the codebooks are fitted on tells.

Vectors get one more component that gives all the same length, so that the
nearest vector is the one with the largest inner product.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gainsledger.llm.samples import hash_sample

NEIGHBOURS = 20
#: Vectors that the codebooks are fitted on, at most.
SAMPLE = 20_000
#: Share of the true neighbours that the cells taken should hold.
RECALL = 0.95
#: Entries of a cell that are kept together; larger cells are cut.
BLOCK_ROWS = 20_000
LARGEST_CODEBOOK = 256


class MultiIndex(NamedTuple):
    """Codebooks of both halves, the length all vectors are given, the entries in each cell, and how many a query ranks."""

    books: tuple[np.ndarray, np.ndarray]
    length: float
    entries: np.ndarray
    ranked: int

    def shard(self, cells: np.ndarray, part: np.ndarray) -> np.ndarray:
        """The unit of work that ranks a part of a cell."""
        return (cells * 31 + part * 7) % max(8, int(self.entries.sum()) // BLOCK_ROWS)

    def parts(self) -> np.ndarray:
        """Parts that each cell is cut into, so that no unit holds a whole large cell."""
        return np.maximum(1, -(-self.entries // BLOCK_ROWS))


def usable(vectors: DataFrame, vector: str = "embedding") -> DataFrame:
    """Vectors that are not null or zero, have finite components only, and the most frequent number of them."""
    sound = F.col(vector).isNotNull() & ~F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))) & F.exists(vector, lambda x: x != 0)
    kept = vectors.where(sound)
    most = kept.groupBy(F.size(vector).alias("n")).count().orderBy(F.desc("count"), "n").first()
    return kept.where(F.size(vector) == (most.n if most else 0))


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def _halves(vectors: np.ndarray, length: float | None) -> tuple[np.ndarray, np.ndarray]:
    """Both halves, with the component that completes the length; that of a query (no length) is 0."""
    last = np.zeros(len(vectors)) if length is None else np.sqrt(np.maximum(0, length**2 - (vectors**2).sum(1)))
    whole = np.column_stack([vectors, last])
    middle = whole.shape[1] // 2
    return whole[:, :middle], whole[:, middle:]


def _distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return (points**2).sum(1)[:, None] - 2 * points @ centroids.T + (centroids**2).sum(1)


def _codebook(points: np.ndarray, size: int, rounds: int = 12) -> np.ndarray:
    """k-means from evenly spaced points; a centroid that loses all its points stays where it is."""
    centroids = points[np.linspace(0, len(points) - 1, min(size, len(points))).astype(int)].copy()
    for _ in range(rounds):
        nearest = _distances(points, centroids).argmin(1)
        counts = np.bincount(nearest, minlength=len(centroids))
        sums = np.zeros_like(centroids)
        np.add.at(sums, nearest, points)
        centroids[counts > 0] = sums[counts > 0] / counts[counts > 0, None]
    return centroids


def cells_of(vectors: np.ndarray, index: MultiIndex) -> np.ndarray:
    first, second = (_distances(half, book).argmin(1) for half, book in zip(_halves(vectors, index.length), index.books))
    return first * len(index.books[1]) + second


def cells_for(query: np.ndarray, index: MultiIndex) -> list[int]:
    """Cells by summed distance until they hold enough entries, or all that exist; empty cells are passed over."""
    near = [_distances(half, book)[0] for half, book in zip(_halves(query[None], None), index.books)]
    orders = [np.argsort(distances, kind="stable") for distances in near]
    first, second = (distances[order].tolist() for distances, order in zip(near, orders))
    heap, cells, held = [(first[0] + second[0], 0, 0)], [], 0
    while heap and held < index.ranked:
        _, i, j = heapq.heappop(heap)
        cell = int(orders[0][i]) * len(second) + int(orders[1][j])
        if index.entries[cell]:
            cells.append(cell)
            held += index.entries[cell]
        if j + 1 < len(second):
            heapq.heappush(heap, (first[i] + second[j + 1], i, j + 1))
        if j == 0 and i + 1 < len(first):
            heapq.heappush(heap, (first[i + 1] + second[0], i + 1, 0))
    return cells


def share_to_rank(sample: np.ndarray, index: MultiIndex, queries: int = 200) -> float:
    """Share of the sample's entries that its queries must rank to find the target share of their true neighbours."""
    cells = cells_of(sample, index)
    within = index._replace(entries=np.bincount(cells, minlength=len(index.entries)), ranked=len(sample))
    needed = []
    for i in range(0, len(sample), max(1, len(sample) // queries)):
        order = np.array(cells_for(sample[i], within))
        held = np.zeros(len(index.entries))
        held[order] = np.cumsum(within.entries[order])
        scores = sample @ sample[i]
        scores[i] = -np.inf
        needed.append(held[cells[np.argsort(-scores)[: min(NEIGHBOURS, len(sample) - 1)]]])
    needed = np.concatenate(needed)
    return float(np.quantile(needed, RECALL)) / len(sample) if len(needed) else 1.0


def build_index(entries: DataFrame, sample: int = SAMPLE) -> tuple[MultiIndex, DataFrame]:
    """The index of the usable vectors (vec_id, embedding), and the vectors with their cells.

    The codebooks grow with the square root of the number of vectors, so that
    cells keep their size, and with them the work for each query.
    """
    squares = F.aggregate("embedding", F.lit(0.0), lambda s, x: s + x.cast("double") * x.cast("double"))
    size = entries.agg(F.count("*").alias("n"), F.sqrt(F.max(squares)).alias("length")).first()
    picked = _matrix(hash_sample(entries.select("vec_id", "embedding"), "vec_id", sample).toArrow()["embedding"])
    codes = min(LARGEST_CODEBOOK, max(2, round(math.sqrt(size.n) / 8)))
    books = tuple(_codebook(half, codes) for half in _halves(picked, size.length))
    index = MultiIndex(books, size.length, np.zeros(len(books[0]) * len(books[1]), np.int64), 0)

    def assign(vectors: pa.Array) -> pa.Array:
        return pa.array(cells_of(_matrix(vectors), index).astype(np.int32))

    placed = entries.withColumn("cell", F.arrow_udf(assign, "int")(F.col("embedding")))
    for row in placed.groupBy("cell").count().collect():  # at most LARGEST_CODEBOOK squared
        index.entries[row.cell] = row["count"]
    return index._replace(ranked=math.ceil(share_to_rank(picked, index) * size.n)), placed


def _best(query: np.ndarray, entry: np.ndarray, score: np.ndarray, keep: int) -> np.ndarray:
    """Places of each query's best entries, ties to the smaller id."""
    order = np.lexsort((entry, -score, query))
    starts = np.flatnonzero(np.concatenate([[True], np.diff(query[order]) != 0])) if len(order) else np.zeros(0, int)
    rank = np.arange(len(order)) - np.repeat(starts, np.diff(np.append(starts, len(order))))
    return order[rank < keep]


def _merged(found: list[tuple[np.ndarray, ...]], keep: int) -> tuple[np.ndarray, ...]:
    joined = [np.concatenate(x) for x in zip(*found)]
    best = _best(*joined, keep)
    return tuple(x[best] for x in joined)


def nearest(vectors: DataFrame, is_query: Column, neighbours: int = NEIGHBOURS) -> DataFrame:
    """For each query among the vectors its nearest others: query_id, rank, vec_id, score.

    Of equal vectors only those with the lowest ids can be among the nearest,
    so the index keeps one more of them than neighbours are asked for, and
    equal queries are answered once. Unusable vectors (see `usable`) are
    neither searched nor found; no usable vectors, no rows.
    """
    sound = usable(vectors.select("vec_id", "embedding", is_query.alias("_query")))
    if sound.isEmpty():
        return sound.selectExpr("vec_id query_id", "0 rank", "vec_id", "0D score").limit(0)
    keep = neighbours + 1
    equal = Window.partitionBy("embedding").orderBy("vec_id")
    lowest = sound.withColumn("_n", F.row_number().over(equal)).where(F.col("_n") <= keep)
    index, placed = build_index(lowest.select("vec_id", "embedding"))
    asked = sound.where("_query").groupBy("embedding").agg(F.min("vec_id").alias("query"))
    parts = index.parts()

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, shards, cells = [], [], []
            for i, vector in enumerate(_matrix(batch.column("embedding")) if len(batch) else ()):
                taken = np.array(cells_for(vector, index))
                cell = np.repeat(taken, parts[taken])
                shard = index.shard(cell, np.arange(len(cell)) - np.repeat(np.cumsum(parts[taken]) - parts[taken], parts[taken]))
                for one in np.unique(shard):
                    rows.append(i)
                    shards.append(one)
                    cells.append(np.unique(cell[shard == one]).astype(np.int32))
            some = batch.select(["query", "embedding"]).take(pa.array(rows, pa.int64()))
            yield pa.RecordBatch.from_arrays([*some.columns, pa.array(shards, pa.int32()), pa.array(cells, pa.list_(pa.int32()))], ["query", "embedding", "shard", "cells"])

    def place(cells: pa.Array, ids: pa.Array) -> pa.Array:
        cell = cells.to_numpy().astype(np.int64)
        return pa.array(index.shard(cell, ids.to_numpy() % parts[cell]).astype(np.int32))

    visits = asked.select("query", "embedding").mapInArrow(visit, "query long, embedding array<float>, shard int, cells array<int>")
    entries = placed.select("vec_id", "embedding", "cell", F.arrow_udf(place, "int")(F.col("cell"), F.col("vec_id")).alias("shard"))

    def rank(asking: pa.Table, held: pa.Table) -> pa.Table:
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        if len(asking) and len(held):
            queries, entries = _matrix(asking["embedding"]), _matrix(held["embedding"])
            query, entry, of_entry = asking["query"].to_numpy(), held["vec_id"].to_numpy(), held["cell"].to_numpy()
            cells = asking["cells"].combine_chunks()
            asks = np.repeat(np.arange(len(query)), cells.value_lengths().to_numpy())
            order = np.argsort(cells.flatten().to_numpy(), kind="stable")
            asks, of_query = asks[order], cells.flatten().to_numpy()[order]
            for cell in np.unique(of_entry):
                at = np.flatnonzero(of_entry == cell)
                all_asking = asks[np.searchsorted(of_query, cell) : np.searchsorted(of_query, cell, "right")]
                for some in np.array_split(all_asking, len(all_asking) * len(at) // 1_000_000 + 1):
                    pairs = np.repeat(query[some], len(at)), np.tile(entry[at], len(some)), (queries[some] @ entries[at].T).ravel()
                    best = _best(*pairs, keep) if len(at) > keep else slice(None)
                    found.append(tuple(x[best] for x in pairs))
                if sum(len(x[0]) for x in found) > 2_000_000:
                    found = [_merged(found, keep)]
        return pa.table(dict(zip(("query", "vec_id", "score"), _merged(found, keep))))

    found = visits.groupBy("shard").cogroup(entries.groupBy("shard"))
    found = found.applyInArrow(rank, "query long, vec_id long, score double")
    by_score = lambda key: Window.partitionBy(key).orderBy(F.desc("score"), "vec_id")
    best = found.withColumn("_n", F.row_number().over(by_score("query"))).where(F.col("_n") <= keep).drop("_n")
    same = sound.where("_query").select(F.col("vec_id").alias("query_id"), "embedding").join(asked, "embedding").select("query_id", "query")
    answers = same.join(best, "query").where("vec_id <> query_id")
    return answers.select("query_id", F.row_number().over(by_score("query_id")).alias("rank"), "vec_id", "score").where(F.col("rank") <= neighbours)


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest others of every twentieth embedding, to judge the index against an exact search."""
    return nearest(spark.read.parquet(f"{folder}/embeddings.parquet"), F.col("vec_id") % 20 == 0)
