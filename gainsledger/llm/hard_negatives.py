"""Hard negatives for contrastive training, searched in packed R-trees.

A negative is hard for an anchor and one of its positives if it carries another
label and its inner product with the anchor lies in a window below the
positive's. Entries are packed into R-trees: they are sorted and tiled one
coordinate after the other, the label first, so that a leaf holds vectors close
to each other, and every node knows the smallest box around its vectors. The
box gives an interval for each coordinate's share in the inner product, and so
bounds for all its vectors. A search takes nodes from a queue by their upper
bound and passes over boxes outside the window or strictly below the last of the
best found so far.

All vectors are whole numbers, so scores and bounds are exact.
"""

from __future__ import annotations

import heapq
import math
from decimal import Decimal
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gainsledger.sources.store import ensure_checkpoint_dir

POSITIVES = 5
NEGATIVES = 10
#: A negative's score lies between these percentages of the positive's.
WINDOW = (30, 90)

#: Entries of one tree and anchors that search it in one task.
TREE_ROWS = 20_000
ANCHOR_ROWS = 2_000
LEAF, FANOUT = 64, 8
_HIGHEST = (1 << 63) - 1


class Tree(NamedTuple):
    """Entries in packed order, a label before each vector, and per level, leaves first, the nodes' boxes and lowest ids."""

    rows: np.ndarray
    ids: np.ndarray
    levels: list[tuple[np.ndarray, np.ndarray, np.ndarray]]


def pack(labels: np.ndarray, vectors: np.ndarray, ids: np.ndarray) -> Tree:
    """Sort-tile-recursive packing over the label and the coordinates that vary most; equal vectors are ordered by id."""
    rows = np.column_stack([labels, vectors])
    leaves = math.ceil(len(ids) / LEAF)
    depth = min(vectors.shape[1], math.ceil(math.log2(leaves) / 2)) if leaves > 1 else 0
    slices = math.ceil(leaves ** (1 / (depth + 1)))
    order, tile = np.argsort(ids, kind="stable"), np.zeros(len(ids), np.int64)
    for coordinate in [0, *(1 + np.argsort(-np.ptp(vectors, axis=0), kind="stable")[:depth])]:
        within = np.lexsort((rows[order, coordinate], tile))
        order, tile = order[within], tile[within]
        first = np.flatnonzero(np.append(True, tile[1:] != tile[:-1]))
        sizes = np.diff(np.append(first, len(tile)))
        rank = np.arange(len(tile)) - np.repeat(first, sizes)
        tile = tile * slices + rank * slices // np.repeat(sizes, sizes)
    rows, ids = rows[order], ids[order]
    low, high, lowest, step, levels = rows, rows, ids, LEAF, []
    while not levels or len(lowest) > 1:
        starts = np.arange(0, len(lowest), step)
        low, high, lowest = np.minimum.reduceat(low, starts), np.maximum.reduceat(high, starts), np.minimum.reduceat(lowest, starts)
        levels.append((low, high, lowest))
        step = FANOUT
    return Tree(rows, ids, levels)


def search(tree: Tree, anchor: int, label: int, vector: np.ndarray, windows: list[tuple[int, int]], k: int, same: bool) -> list[list[tuple[int, int]]]:
    """For each window (lowest, highest score) the best k entries, as (-score, id), with the anchor's label or with other labels."""
    query = np.append(0, vector)  # a label adds nothing to a score
    up, down = np.maximum(query, 0), np.minimum(query, 0)
    best: list[list[tuple[int, int]]] = [[] for _ in windows]
    last = [(-lowest, _HIGHEST) for lowest, _ in windows]  # what an entry must equal or come before
    queue: list[tuple[int, int, int, int, int]] = []

    def push(level: int, first: int, end: int) -> None:
        lows, highs, lowest = (x[first:end] for x in tree.levels[level])
        has_label = (lows[:, 0] <= label) & (highs[:, 0] >= label)
        open_to = has_label if same else ~has_label | (lows[:, 0] != highs[:, 0])
        upper, lower = highs @ up + lows @ down, lows @ up + highs @ down
        for i in np.flatnonzero(open_to).tolist():
            heapq.heappush(queue, (-int(upper[i]), int(lowest[i]), int(lower[i]), level, first + i))

    push(len(tree.levels) - 1, 0, 1)
    while queue:
        bound, lowest, lower, level, node = heapq.heappop(queue)
        if all(bound > worst for worst, _ in last):
            break  # no box left has a higher bound
        wanted = [i for i, worst in enumerate(last) if (bound, lowest) <= worst and lower <= windows[i][1]]
        if not wanted:
            continue
        if level:
            push(level - 1, node * FANOUT, node * FANOUT + FANOUT)
            continue
        rows, ids = (x[node * LEAF : node * LEAF + LEAF] for x in (tree.rows, tree.ids))
        scores = rows @ query
        allowed = ((rows[:, 0] == label) == same) & (ids != anchor)
        for i in wanted:
            fits = allowed & (scores >= -last[i][0]) & (scores <= windows[i][1])
            if fits.any():
                best[i] = sorted(best[i] + list(zip((-scores[fits]).tolist(), ids[fits].tolist())))[:k]
                if len(best[i]) == k:
                    last[i] = best[i][-1]
    return best


def whole_vectors(vectors: DataFrame) -> DataFrame:
    """vec_id, label and the vector in whole 256ths, of the rows that take part.

    Left out: rows without vec_id, label or vector, those with a component that
    is null or not finite, and those without the most frequent number of
    components. Of rows with the same vec_id one stays, that with the lowest
    label, then the lowest vector.
    """
    sound = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull()
                          & ~F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))))
    most = sound.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256).cast("long"))
    one = sound.where(F.size("embedding") == (most.n if most else -1)).groupBy("vec_id").agg(
        F.min(F.struct(F.col("label").cast("long").alias("label"), whole.alias("vector"))).alias("v"))
    return one.select("vec_id", "v.label", "v.vector")


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    values = column.combine_chunks()
    return values.flatten().to_numpy().reshape(len(values), -1)


def trees_of(rows: DataFrame, total: int) -> DataFrame:
    """Adds `tree`: rows in ranges of their first component, each holding about TREE_ROWS.

    A fraction from the row's id follows the whole component, so that a common
    vector is spread over several trees.
    """
    trees = math.ceil(total / TREE_ROWS)
    place = F.element_at("vector", 1) + F.pmod(F.xxhash64("vec_id"), F.lit(1 << 20)) / (1 << 20)
    shares = [i / trees for i in range(1, trees)]
    bounds = rows.agg(F.percentile_approx(place, shares, 100 * trees)).first()[0] if shares else []

    def find(places: pa.Array) -> pa.Array:
        return pa.array(np.searchsorted(bounds, places.to_numpy(), "right"))

    return rows.withColumn("tree", F.arrow_udf(find, "long")(place))


def _searched(asking: DataFrame, entries: DataFrame, trees: int, blocks: int, k: int, same: bool) -> DataFrame:
    """The best k entries in each window of the anchors: anchor, item, item_score, found, score, rank.

    `asking` holds anchors with their labels, vectors and windows. Each task
    searches one tree for one block of anchors; both are bounded.
    """
    def find(asking: pa.Table, held: pa.Table) -> pa.Table:
        rows = []
        if len(asking) and len(held):
            tree = pack(held["label"].to_numpy(), _matrix(held["vector"]), held["vec_id"].to_numpy())
            for anchor, label, vector, items in zip(asking["anchor"].to_pylist(), asking["label"].to_pylist(), _matrix(asking["vector"]), asking["items"].to_pylist()):
                found = search(tree, anchor, label, vector, [(w["low"], w["high"]) for w in items], k, same)
                rows += [(anchor, w["item"], w["score"], one, -score) for w, best in zip(items, found) for score, one in best]
        return pa.table(dict(zip(("anchor", "item", "item_score", "found", "score"), np.array(rows, np.int64).reshape(-1, 5).T)))

    # toDF() makes the anchors' columns new ones, told apart from the entries' of the same origin.
    numbers = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)).cast("array<long>"))
    asked = asking.toDF(*asking.columns).withColumn("block", F.pmod(F.xxhash64("anchor"), F.lit(blocks))).withColumn("tree", numbers(trees))
    held = entries.withColumn("block", numbers(blocks))
    found = asked.groupBy("tree", "block").cogroup(held.groupBy("tree", "block")).applyInArrow(
        find, "anchor long, item long, item_score long, found long, score long")
    order = Window.partitionBy("anchor", "item").orderBy(F.desc("score"), "found")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = POSITIVES, negatives: int = NEGATIVES) -> DataFrame:
    """For each anchor and each of its positives, the best-scoring hard negatives:
    anchor_id, positive_id, rank, negative_id, positive_score, negative_score.

    An anchor's positives are the rows of its own label with the largest inner
    products with it. Equal scores are ordered by vec_id. See `whole_vectors`
    for the rows that take part; inner products must fit 64 bits. An anchor
    without positives, or a positive without negatives in its window, gives no rows.
    """
    ensure_checkpoint_dir(vectors.sparkSession)
    rows = whole_vectors(vectors).checkpoint()
    total = rows.count()
    entries, trees = trees_of(rows, total), max(1, math.ceil(total / TREE_ROWS))
    anchors = rows.where(is_anchor).select(F.col("vec_id").alias("anchor"), "label", "vector")
    blocks = anchors.count() // ANCHOR_ROWS + 1

    def item(found: Column, score: Column, low: Column, high: Column) -> Column:
        return F.struct(*[c.cast("long").alias(n) for n, c in (("item", found), ("score", score), ("low", low), ("high", high))])

    anything = F.array(item(F.lit(0), F.lit(0), F.lit(-_HIGHEST), F.lit(_HIGHEST)))
    near = _searched(anchors.withColumn("items", anything), entries, trees, blocks, positives, True)
    low, high = (F.col("score").cast("decimal(20,0)") * F.lit(Decimal(percent) / 100) for percent in WINDOW)
    windows = near.groupBy("anchor").agg(F.collect_list(item(F.col("found"), F.col("score"), F.ceil(low), F.floor(high))).alias("items"))
    found = _searched(anchors.join(windows, "anchor"), entries, trees, blocks, negatives, False)
    return found.select(F.col("anchor").alias("anchor_id"), F.col("item").alias("positive_id"), "rank", F.col("found").alias("negative_id"),
                        F.col("item_score").alias("positive_score"), F.col("score").alias("negative_score"))


def embedding_negatives(spark: SparkSession, folder: str) -> DataFrame:
    """Hard negatives of every hundredth embedding. Every seventh row takes the next of ten labels, so that labels differ within clusters."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet")
    shifted = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives(vectors.withColumn("label", shifted), F.col("vec_id") % 100 == 0)
