"""Near-duplicate documents: a Jaccard join on word shingles by chosen paths.

A document is the set of its five-word shingles. A run of the join sends each
set down a random tree: at every level it follows the shingles whose hash,
given the path so far, falls below a bound that lets about one in 0.8 of a
set's size through. Sets as similar as the threshold are likely to share a
path, others rarely. Sets at the end of one path are compared by brute force.
The depth grows with the logarithm of the corpus, and runs are repeated until
pairs at the threshold are found with the target recall.

Sketches of 512 bytes settle the pairs that are clearly above or below the
threshold. All others are settled by their whole sets, as are the numbers of
similar documents.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructType

from gainsledger.llm import arrow_text as at
from gainsledger.llm.components import components
from gainsledger.sources.store import ensure_checkpoint_dir

SHINGLE_WORDS = 5
SIMILARITY = 0.8
RECALL = 0.99
#: Sets compared in one block; larger groups are compared block by block.
BLOCK_ROWS = 2048
#: Rows that a task compares at a time.
SHARD_ROWS = 8192
#: Rows with whole sets that a task compares at a time.
WHOLE_ROWS = 1024
SKETCH_BITS = 9
#: Standard errors by which a sketch must clear the threshold to settle a pair.
CLEAR = 5
#: Up to so many wanted texts are looked up without moving all texts.
BROADCAST_ROWS = 1 << 19

_CODES = at.byte_codes(at.WHITE_SPACE)


def plan_runs(documents: int, recall: float = RECALL) -> tuple[int, int]:
    """Depth of the paths, and the runs after which a pair at the threshold has met with the given probability."""
    depth = max(2, round(math.log(max(documents, 2), 50)))
    meet = 1.0
    for _ in range(depth):
        meet = 1 - math.exp(-meet)  # a shared path goes on with one shared shingle on average
    return depth, math.ceil(math.log(1 - recall) / math.log(1 - meet))


def shingle_sets(data: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    """Sorted hashes of each text's different shingles; a text of one to four words is one shingle."""
    found = at.words(data, offsets, _CODES)
    hashes, first = at.ngrams(found, SHINGLE_WORDS)
    ends = np.searchsorted(found.texts[first], np.arange(len(offsets)))
    words = np.searchsorted(found.texts, np.arange(len(offsets)))
    sets = []
    for i, (start, end) in enumerate(zip(ends[:-1], ends[1:])):
        if start == end and words[i] < words[i + 1]:
            sets.append(at.mix(np.array([hash(tuple(found.hashes[words[i] : words[i + 1]].tolist())) & (1 << 64) - 1], np.uint64)))
        else:
            sets.append(np.unique(hashes[start:end]))
    return sets


def sketch(shingles: np.ndarray) -> np.ndarray:
    """For each of 512 ranges of the hash a byte of the smallest one in it, 0 if there is none."""
    ranges, first = np.unique(shingles >> np.uint64(64 - SKETCH_BITS), return_index=True)
    marks = np.zeros(1 << SKETCH_BITS, np.uint8)
    marks[ranges.astype(np.int64)] = at.mix(shingles[first]) % np.uint64(255) + np.uint64(1)
    return marks


def settle(left: np.ndarray, right: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
    """Whether sketches, row by row, are clearly at least as similar as stated, and whether only the whole sets can tell."""
    same = ((left == right) & (left > 0)).sum(1)
    either = ((left | right) > 0).sum(1)
    chance = (either - same) / 255  # bytes that agree although the shingles differ
    above = same - chance - least * either
    margin = CLEAR * np.sqrt(least * (1 - least) * either + 1)
    return above > margin, np.abs(above) <= margin


def overlaps(sets: list[np.ndarray], left: slice, right: slice) -> np.ndarray:
    """Number of shingles that each set on the left shares with each one on the right."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, column, held = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    several = held[column] > 1
    owner, column = owner[several], (np.cumsum(held > 1) - 1)[column[several]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    width = max(1, (1 << 22) // len(sets))
    shared = np.zeros((len(sets[left]), len(sets[right])), np.float32)
    for first in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        start, end = np.searchsorted(column, [first, first + width])
        holds = np.zeros((len(sets), min(width, int(column[-1]) + 1 - first)), np.float32)
        holds[owner[start:end], column[start:end] - first] = 1
        shared += holds[left] @ holds[right].T
    return shared


def unite(root: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Joins the trees of rows linked in pairs; `root` holds for each row the first row of its tree."""
    root = root.copy()
    while len(apart := np.flatnonzero(root[left] != root[right])):
        left, right = left[apart], right[apart]
        np.minimum.at(root, np.maximum(root[left], root[right]), np.minimum(root[left], root[right]))
        while (root[root] != root).any():
            root = root[root]
    return root


def chosen_paths(sets: list[np.ndarray], depth: int, runs: int, least: float) -> tuple[np.ndarray, np.ndarray]:
    """The ends of the paths that each set follows in all runs, and the set each belongs to."""
    sizes = np.array([len(s) for s in sets], np.int64)
    flat, starts = np.concatenate([*sets, np.zeros(0, np.uint64)]), np.cumsum(sizes) - sizes
    bounds = (np.minimum(1 - 2.0**-53, 1 / (least * np.maximum(1, sizes))) * 2.0**64).astype(np.uint64)
    owner = np.repeat(np.flatnonzero(sizes), runs)
    path = np.tile(at.mix(np.arange(1, runs + 1, dtype=np.uint64)), np.count_nonzero(sizes))
    for _ in range(depth):
        counts = sizes[owner]
        at_path = np.repeat(np.arange(len(owner)), counts)
        within = np.arange(len(at_path)) - np.repeat(np.cumsum(counts) - counts, counts)
        onward = at.mix(flat[starts[owner][at_path] + within] ^ path[at_path])
        follow = np.flatnonzero(onward < bounds[owner][at_path])
        owner, path = owner[at_path[follow]], at.mix(onward[follow] + np.uint64(1))
    return path, owner


def _describe(documents: DataFrame, depth: int, runs: int, least: float) -> DataFrame:
    """Per document the hashes of its text and of its whole set, its sketch and its paths; documents without words are left out."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for data, offsets in at.blocks(batch.column("text"), 1 << 19):
                sets = shingle_sets(data, offsets)
                path, owner = chosen_paths(sets, depth, runs, least)
                order = np.argsort(owner, kind="stable")
                ends = np.searchsorted(owner[order], np.arange(len(sets) + 1)).astype(np.int32)
                full = pa.array([len(s) > 0 for s in sets])
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").slice(done, len(sets)),
                        batch.column("digest").slice(done, len(sets)),
                        pa.array([int(at.mix(s).sum(dtype=np.uint64)) - (1 << 63) for s in sets], pa.int64()),
                        pa.array([sketch(s).tobytes() for s in sets], pa.binary()),
                        pa.ListArray.from_arrays(pa.array(ends), pa.array(path[order].view(np.int64))),
                    ],
                    ["doc_id", "digest", "node", "sketch", "paths"],
                ).filter(full)
                done += len(sets)

    schema = StructType([documents.schema["doc_id"]]).add("digest", "long").add("node", "long").add("sketch", "binary").add("paths", ArrayType(LongType()))
    return documents.select("doc_id", F.xxhash64("text").alias("digest"), "text").mapInArrow(describe, schema)


def _whole_sets(documents: DataFrame, wanted: DataFrame) -> DataFrame:
    """The shingles of each wanted node, from the text with its digest."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for data, offsets in at.blocks(batch.column("text"), 1 << 19):
                sets = shingle_sets(data, offsets)
                yield pa.RecordBatch.from_arrays([batch.column("node").slice(done, len(sets)), pa.array([s.tobytes() for s in sets], pa.binary())], ["node", "shingles"])
                done += len(sets)

    few = wanted.count() <= BROADCAST_ROWS
    texts = documents.select(F.xxhash64("text").alias("digest"), "text").join(F.broadcast(wanted) if few else wanted, "digest")
    return texts.select("node", "text").dropDuplicates(["node"]).mapInArrow(read, "node long, shingles binary")


def _units(members: DataFrame, shard_rows: int) -> DataFrame:
    """The members (key, node) of each key that has several, by units to compare.

    Groups are cut into blocks of bounded size and each pair of blocks is a
    unit of its own, so that no task holds a whole group. A unit is either one
    block (`inner`) or two, told apart by `own`; `shard` spreads units over tasks.
    """
    sizes = members.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    total = F.ceil(F.col("n") / BLOCK_ROWS).cast("int")
    cut = members.join(sizes, "key").withColumn("blocks", total).withColumn("own", F.pmod(F.xxhash64("node"), "blocks").cast("int"))
    paired = cut.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    unit = F.xxhash64("key", F.least("own", "other"), F.greatest("own", "other"))
    parts = max(1, math.ceil(sizes.agg(F.sum(F.col("n") * total)).first()[0] or 0) // shard_rows)
    return paired.select(unit.alias("unit"), "own", (F.col("own") == F.col("other")).alias("inner"), "node", F.pmod(unit, F.lit(parts)).alias("shard"))


def _compare_sketches(members: DataFrame, sketches: DataFrame, least: float) -> DataFrame:
    """Links between the members (key, node) of each key, as far as sketches can tell.

    Gives per node and unit the smallest node it is linked to there, directly
    or through others. Where whole sets must tell whether nodes are linked,
    each of them has a row with `open` and the key of their group in `found`;
    the same nodes have the same key in every unit. These are rows for each
    member, not for each pair. Sketches join only where a key has members to
    compare.
    """

    def compare(table: pa.Table) -> pa.Table:
        order = np.lexsort((table["node"].to_numpy(), table["unit"].to_numpy()))
        unit, node, own, inner = (table[c].to_numpy()[order] for c in ("unit", "node", "own", "inner"))
        marks = np.stack([np.frombuffer(table["sketch"][i].as_py(), np.uint8) for i in order.tolist()])
        root = loose = np.arange(len(node))
        unsure = np.zeros(len(node), bool)
        apart = 1
        while len(left := np.flatnonzero(unit[apart:] == unit[:-apart])):
            left = left[inner[left] | (own[left] != own[left + apart])]
            for some in np.array_split(left, len(left) // 4096 + 1):
                some = some[root[some] != root[some + apart]]
                linked, maybe = settle(marks[some], marks[some + apart], least)
                root = unite(root, some[linked], some[linked] + apart)
                loose = unite(loose, some[linked | maybe], some[linked | maybe] + apart)
                unsure[some[maybe]] = unsure[some[maybe] + apart] = True
            apart += 1
        unsure = np.flatnonzero(unsure)
        trees = np.unique(np.stack([loose[unsure], root[unsure]]), axis=1)[0]
        unsure = unsure[np.bincount(trees, minlength=len(node))[loose[unsure]] > 1]
        group = np.zeros(len(node), np.uint64)
        np.add.at(group, loose[unsure], at.mix(node[unsure].view(np.uint64)))
        linked = np.flatnonzero(root < np.arange(len(node)))
        found = np.concatenate([node[root[linked]], group[loose[unsure]].view(np.int64)])
        return pa.table({"node": np.concatenate([node[linked], node[unsure]]), "found": found, "open": np.arange(len(found)) >= len(linked)})

    units = _units(members, SHARD_ROWS).join(sketches, "node")
    return units.groupBy("shard").applyInArrow(compare, "node long, found long, open boolean")


def _compare_sets(members: DataFrame, sets: DataFrame, least: float, count: bool) -> DataFrame:
    """Per member (key, node) and unit the smallest node it is linked to there, or the number of similar nodes, by whole sets."""

    def compare(table: pa.Table) -> pa.Table:
        order = np.lexsort(tuple(table[c].to_numpy() for c in ("node", "own", "unit")))
        unit, node, own, inner = (table[c].to_numpy()[order] for c in ("unit", "node", "own", "inner"))
        found = np.zeros(len(node), np.int64) if count else node.copy()
        bounds = np.flatnonzero(np.concatenate([[True], unit[1:] != unit[:-1], [True]])).tolist()
        for start, end in zip(bounds[:-1], bounds[1:]):
            sets = [np.frombuffer(table["shingles"][i].as_py(), np.uint64) for i in order[start:end].tolist()]
            sizes = np.array([len(s) for s in sets])
            cut = 0 if inner[start] else int(np.searchsorted(own[start:end], own[start], "right"))
            left, right = slice(0, cut or len(sets)), slice(cut, len(sets))
            shared = overlaps(sets, left, right)
            similar = shared >= least * (sizes[left, None] + sizes[None, right] - shared) - 1e-9
            if inner[start]:
                similar = np.triu(similar, 1)
            if count:
                found[start:end][left] += similar.sum(1)
                found[start:end][right] += similar.sum(0)
            else:
                one, other = np.nonzero(similar)
                root = unite(np.arange(len(sets)), one, other + cut)
                found[start:end] = node[start:end][root]
        kept = found > 0 if count else found != node
        return pa.table({"node": node[kept], "found": found[kept]})

    units = _units(members, WHOLE_ROWS).join(sets, "node")
    return units.groupBy("shard").applyInArrow(compare, "node long, found long")


def near_duplicate_classes(documents: DataFrame, least: float = SIMILARITY, recall: float = RECALL) -> DataFrame:
    """Per document its class, the smallest doc_id it is linked to through similar documents, and its links.

    `n_links` counts the different shingle sets similar to the document's own,
    `n_copies` the other documents with the same set. Documents without words
    (null and empty texts too) are classes of their own. Rows that share a
    doc_id, or have none, are compared each by its own text. Returns doc_id,
    class_id, n_links, n_copies, with one row for each row of `documents`.
    """
    spark = documents.sparkSession
    ensure_checkpoint_dir(spark)
    depth, runs = plan_runs(documents.count(), recall)
    described = _describe(documents, depth, runs, least).checkpoint()
    # A node is a different shingle set; the documents that have it share its sketch and paths.
    nodes = described.groupBy("node").agg(F.min("doc_id").alias("first"), F.min("digest").alias("digest"), F.count("*").alias("members"))
    sets = described.select("node", "sketch", "paths").dropDuplicates(["node"])
    met = _compare_sketches(sets.select("node", F.explode(F.array_distinct("paths")).alias("key")), sets.select("node", "sketch"), least).checkpoint()
    clear, unclear = met.where("not open").select("node", "found"), met.where("open").select(F.col("found").alias("key"), "node").distinct()
    wanted = met.select("node").union(clear.select("found")).distinct().join(nodes.select("node", "digest"), "node")
    whole = _whole_sets(documents, wanted.checkpoint()).checkpoint()
    links = clear.union(_compare_sets(unclear, whole, least, count=False))
    classes = components(links.toDF("a", "b")).checkpoint()
    counts = _compare_sets(classes.select(F.col("component").alias("key"), "node"), whole, least, count=True).groupBy("node").agg(F.sum("found").alias("n_links"))
    known = nodes.join(classes, "node", "left").withColumn("component", F.coalesce("component", "node"))
    known = known.join(known.groupBy("component").agg(F.min("first").alias("class_id")), "component").join(counts, "node", "left")
    of_set = known.select("node", "class_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), (F.col("members") - 1).alias("n_copies"))
    worded = described.select("doc_id", "node").join(of_set, "node").drop("node")
    wordless = documents.where(~F.coalesce(F.col("text"), F.lit("")).rlike(r"[^\x20\x09-\x0D]"))
    return worded.unionByName(wordless.select("doc_id", F.col("doc_id").alias("class_id"), F.lit(0).cast("long").alias("n_links"), F.lit(0).cast("long").alias("n_copies")))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate class of every document and how many others it is linked to."""
    return near_duplicate_classes(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"))
