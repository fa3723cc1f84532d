"""Documents with equal texts, found with cuckoo-filter indexes of their digests.

Texts stay where they are; only 32-byte digests travel. Each task passes its
digests through an index that holds one entry for each different one, so a text
repeated a million times leaves the task once. A second index brings together
what the tasks found. Both know a digest by a 16-bit mark in one of two buckets;
a match is settled by the whole digest stored with the bucket.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gainsledger.llm.arrow_text import mix
from gainsledger.sources.store import ensure_checkpoint_dir

SLOTS = 4
#: Digests that a task's first index holds before it lets the older half go.
LIVE_DIGESTS = 200_000
#: Documents for each task that brings digests together.
TASK_ROWS = 1_000_000
#: Groups larger than the ten-thousandth part of all documents (1,000 at least) are joined by broadcast: fewer than 10,000 groups.
HOT_SHARE = 10_000

_GROUP = "digest binary, keep_id long, keep_row long, copies long"


class DigestIndex:
    """Live digests with the first document (id, row) and the number of copies of each.

    A digest's mark lies in one of two buckets of four slots, each computed from
    the other and the mark. Digests are stored beside the filter, in order of
    arrival: they settle matches, and the filter is built anew from them, twice
    as large, when a mark finds no room.
    """

    def __init__(self, buckets: int = 1024):
        self.digests = np.zeros((0, 4), np.uint64)
        self.ids, self.rows, self.copies = (np.zeros(0, np.int64) for _ in range(3))
        self._clear(buckets)

    def __len__(self) -> int:
        return len(self.digests)

    def _clear(self, buckets: int) -> None:
        self.buckets = buckets
        self.marks = np.zeros(buckets * SLOTS, np.uint16)
        self.entries = np.zeros(buckets * SLOTS, np.int64)

    def _places(self, digests: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Marks, and the slots of both buckets of each digest."""
        marks = (digests[:, 1] & np.uint64(0xFFFF)).astype(np.uint16) | np.uint16(1)
        first = digests[:, 0] & np.uint64(self.buckets - 1)
        second = first ^ mix(marks.astype(np.uint64)) & np.uint64(self.buckets - 1)
        return marks, (np.stack([first, second], 1).astype(np.int64)[:, :, None] * SLOTS + np.arange(SLOTS)).reshape(len(digests), -1)

    def find(self, digests: np.ndarray) -> np.ndarray:
        """The slot of each digest, or -1."""
        marks, slots = self._places(digests)
        row, column = np.nonzero(self.marks[slots] == marks[:, None])
        same = np.all(self.digests[self.entries[slots[row, column]]] == digests[row], axis=1)
        found = np.full(len(digests), -1)
        found[row[same]] = slots[row[same], column[same]]
        return found

    def add(self, digests: np.ndarray, ids: np.ndarray, rows: np.ndarray, copies: np.ndarray) -> None:
        """Inserts digests; the copies of one that is live, or repeated here, add up and its lowest (id, row) stays."""
        order = np.lexsort((rows, ids, *digests.T))
        digests, ids, rows, copies = digests[order], ids[order], rows[order], copies[order]
        first = np.flatnonzero(np.append(True, np.any(digests[1:] != digests[:-1], axis=1)))[: len(digests)]
        digests, ids, rows, copies = digests[first], ids[first], rows[first], np.add.reduceat(copies, first) if len(first) else copies
        slot = self.find(digests)
        known = slot >= 0
        entry = self.entries[slot[known]]
        self.copies[entry] += copies[known]
        lower = (ids[known] < self.ids[entry]) | (ids[known] == self.ids[entry]) & (rows[known] < self.rows[entry])
        self.ids[entry[lower]], self.rows[entry[lower]] = ids[known][lower], rows[known][lower]
        before = len(self)
        self.digests = np.concatenate([self.digests, digests[~known]])
        self.ids, self.rows, self.copies = (np.concatenate([old, new[~known]]) for old, new in ((self.ids, ids), (self.rows, rows), (self.copies, copies)))
        self._insert(np.arange(before, len(self)))

    def _insert(self, entries: np.ndarray) -> None:
        """Gives each entry a slot. One that finds both buckets full takes the place of another, which moves on."""
        crowded = len(self) > 0.9 * SLOTS * self.buckets
        for attempt in range(200):
            if crowded or not len(entries):
                break
            marks, slots = self._places(self.digests[entries])
            free = self.marks[slots] == 0
            has_room = free.any(1)
            choice = np.where(has_room, free.argmax(1), (entries + attempt) * 7 % (2 * SLOTS))
            slot = slots[np.arange(len(entries)), choice]
            _, taken = np.unique(slot, return_index=True)  # of several that want one slot, one gets it
            moved = self.entries[slot[taken]][~has_room[taken]]
            self.marks[slot[taken]], self.entries[slot[taken]] = marks[taken], entries[taken]
            entries = np.concatenate([np.delete(entries, taken), moved])
        if len(entries):
            self._clear(self.buckets * 2)
            self._insert(np.arange(len(self)))

    def remove(self, digests: np.ndarray) -> None:
        """Deletes digests, where they are live. The slots of all others stay as they are."""
        slot = self.find(digests)
        slot = slot[slot >= 0]
        gone = np.zeros(len(self), bool)
        gone[self.entries[slot]] = True
        self.marks[slot] = 0
        self.entries = np.where(self.marks > 0, (np.cumsum(~gone) - 1)[self.entries] if len(gone) else 0, 0)
        self.digests, self.ids, self.rows, self.copies = (x[~gone] for x in (self.digests, self.ids, self.rows, self.copies))


def normalised(text: Column | str) -> Column:
    """A text with each run of white space as one space; a null text is empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def _batch(index: DigestIndex, first: int | None = None) -> pa.RecordBatch:
    """The index's entries, or the first ones only. The highest id stands for documents without one."""
    ids = index.ids[:first]
    digests = pa.Array.from_buffers(pa.binary(32), len(ids), [None, pa.py_buffer(np.ascontiguousarray(index.digests[:first]))]).cast(pa.binary())
    return pa.RecordBatch.from_arrays(
        [digests, pa.array(ids, mask=ids == np.iinfo(np.int64).max), pa.array(index.rows[:first]), pa.array(index.copies[:first])],
        ["digest", "keep_id", "keep_row", "copies"])


def _gather(most: int | None):
    """Passes digests through an index; beyond `most` live ones, the older half is given out and deleted."""

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = DigestIndex()
        for batch in batches:
            digests = np.frombuffer(batch.column("digest").cast(pa.binary(32)).buffers()[1], np.uint64)
            digests = digests.reshape(-1, 4)[batch.column("digest").offset:][: len(batch)]
            index.add(digests, batch.column("keep_id").fill_null(np.iinfo(np.int64).max).to_numpy(),
                      batch.column("keep_row").to_numpy(), batch.column("copies").to_numpy())
            if most and len(index) > most:
                yield _batch(index, len(index) // 2)
                index.remove(index.digests[: len(index) // 2])
        yield _batch(index)

    return gather


def exact_duplicates(documents: DataFrame) -> DataFrame:
    """Each row's doc_id with the one that stays of all rows with an equal text.

    Texts are equal when `normalised` makes them so; a null text is an empty
    one. Of equal texts the row with the smallest doc_id stays (`kept`), rows
    without an id coming last; of rows with the same id and text, one stays.
    `keep_id` is its id, `group_size` the number of rows with the text, and
    `text_sha256` the digest of the normalised text. Other columns are left out.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    rows = documents.select(
        F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"), F.unhex(F.sha2(normalised("text"), 256)).alias("digest")).checkpoint()
    total = rows.count()
    each = rows.select("digest", F.col("doc_id").alias("keep_id"), F.col("row").alias("keep_row"), F.lit(1).cast("long").alias("copies"))
    local = each.mapInArrow(_gather(LIVE_DIGESTS), _GROUP)
    groups = local.repartition(math.ceil(total / TASK_ROWS) + 7, "digest").mapInArrow(_gather(None), _GROUP).where("copies > 1").checkpoint()
    # Large groups are few, whatever their sizes: their rows stay in place. No other group can fill a task.
    is_hot = F.col("copies") > max(1000, total // HOT_SHARE)
    hot = F.broadcast(groups.where(is_hot))
    found = rows.join(hot, "digest").unionByName(
        rows.join(hot.select("digest"), "digest", "left_anti").join(groups.where(~is_hot), "digest", "left"), allowMissingColumns=True)
    alone = F.col("copies").isNull()
    return found.select(
        "doc_id", F.when(alone, F.col("doc_id")).otherwise(F.col("keep_id")).alias("keep_id"), F.coalesce("copies", F.lit(1)).alias("group_size"),
        (alone | (F.col("row") == F.col("keep_row"))).alias("kept"), F.lower(F.hex("digest")).alias("text_sha256"))


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents repeat the text of another, and which one stays."""
    return exact_duplicates(spark.read.parquet(f"{folder}/documents.parquet"))


# DuckDB statement of the same, over the table as a view under its own name.

DOCUMENT_COPIES_SQL = r"""
WITH t AS (SELECT doc_id, sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g')) AS text_sha256 FROM documents)
SELECT doc_id, min(doc_id) OVER w AS keep_id, count(*) OVER w AS group_size, doc_id = min(doc_id) OVER w AS kept, text_sha256
FROM t WINDOW w AS (PARTITION BY text_sha256)
"""
