"""Phrases whose words occur together more often than apart.

Phrases grow by relational steps. An occurrence relation holds, for one length,
where each phrase starts, sorted by piece and position. A step counts the groups
of equal phrases, keeps the occurrences of frequent ones, and joins each with the
one that starts a word later in the same piece, which gives the relation of the
next length.

Only the relation of single words is stored, a block of documents to a row. Both
sides of each join lie in the same row, so tasks derive the longer relations from
it as they read, which takes less time and disk than storing the words again.
A row lists its block's words in order, with one bit for each that begins a
piece, and stays smaller than its text, since tasks get many rows at a time.

Groups are first counted by the phrases' hashes over the whole corpus. A table of
bits with a bounded size for each length tells tasks which may be frequent; only
those are written out and counted exactly, so one that is let through wrongly
costs work and is then dropped.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gainsledger.llm import arrow_text as at
from gainsledger.llm.intermediate import stored
from gainsledger.sources.store import scratch_folder

LONGEST = 3
MIN_COUNT = 10
#: A phrase goes if a longer one around it has at least this percentage of its occurrences.
COVERED_PERCENT = 50
TOP = 2000

#: Bytes of text in one row of the stored relations, and rows in a row group.
BLOCK_BYTES = 1 << 19
BLOCKS_AT_ONCE = 4
#: Bits of the table of frequent phrases: 16 for each phrase, 16 MB at most.
MOST_BITS = 1 << 27
#: First counts go by 40 bits of a phrase's hash, which take less room in a shuffle; the table of bits uses fewer still.
_SHORT = np.uint64((1 << 40) - 1)
#: They take a third of all hashes at a time, since most phrases are rare and fill the executors' disks until they are counted.
PASSES = 3

_SPACES, _BREAKS = b" \t", b".,;:!?\n\x0b\x0c\r"
_CODES = at.byte_codes(_SPACES + _BREAKS)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_IS_BREAK = np.isin(np.arange(256), list(_BREAKS))

#: `words` holds the block's different words, with spaces between; `word` the number of each word in order.
_RELATION = "lang string, size int, words binary, word binary, piece binary"


def _number_type(words: int) -> type:
    """The smallest type that numbers so many different words."""
    return np.uint16 if words <= 1 << 16 else np.uint32


class Occurrences:
    """A block's part of an occurrence relation: where its phrases start, and one hash of each."""

    def __init__(self, row: pa.RecordBatch):
        self.lang, size = row.column("lang")[0].as_py(), row.column("size")[0].as_py()
        self._text = np.frombuffer(row.column("words")[0].as_buffer(), np.uint8)
        self._words = at.words(self._text, np.array([0, len(self._text)]), _CODES)
        self._word = np.frombuffer(row.column("word")[0].as_buffer(), _number_type(len(self._words.hashes)))
        self._piece = np.unpackbits(np.frombuffer(row.column("piece")[0].as_buffer(), np.uint8), count=size).view(bool)
        self.length, self.start = 1, np.arange(size)
        self.keys = at.mix(self._words.hashes)[self._word]

    def maybe_frequent(self, bits: np.ndarray) -> np.ndarray:
        slot = (self.keys & np.uint64(len(bits) * 64 - 1)).astype(np.int64)
        return bits[slot >> 6] >> (slot & 63) & 1 > 0

    def extend(self, bits: np.ndarray) -> None:
        """Joins phrases that may be frequent with those that start a word later, which makes them one word longer."""
        start = np.zeros(len(self._word) + 1, bool)
        start[self.start[self.maybe_frequent(bits)]] = True
        longer = start[:-1] & start[1:]
        longer[:-1] &= ~self._piece[1:]
        kept = longer[self.start]
        self.start = self.start[kept]
        self.keys = at.mix(self.keys[kept] + self._words.hashes[self._word[self.start + self.length]])
        self.length += 1

    def phrases(self, at_starts: np.ndarray) -> pa.Array:
        """The phrases that begin at these places, words joined by spaces."""
        ends = np.concatenate([[0], np.cumsum(self._words.ends - self._words.starts)]).astype(np.int32)
        words = pa.Array.from_buffers(pa.string(), len(ends) - 1, [None, pa.py_buffer(ends), pa.py_buffer(self._text[self._text != 32])])
        return pc.binary_join_element_wise(*(words.take(pa.array(self._word[at_starts + k])) for k in range(self.length)), " ")


def _blocks(batches: Iterator[pa.RecordBatch], shorter: list[Broadcast]) -> Iterator[Occurrences]:
    """Each row's occurrences of phrases one word longer than those that `shorter` has tables for, from single words up."""
    for batch in batches:
        for i in range(len(batch)):
            block = Occurrences(batch.slice(i, 1))
            for bits in shorter:
                block.extend(bits.value)
            yield block


def word_occurrences(documents: DataFrame) -> DataFrame:
    """The occurrence relation of single words; a null language is `und`."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            languages = batch.column("lang").fill_null("und")
            for lang in pc.unique(languages).to_pylist():
                for data, offsets in at.blocks(batch.column("text").filter(pc.equal(languages, lang)), BLOCK_BYTES):
                    data = _LOWER[data]
                    found = at.words(data, offsets, _CODES)
                    if not len(found.hashes):
                        continue
                    piece = np.cumsum(_IS_BREAK[data], dtype=np.int32)[found.starts] + found.texts
                    _, first, word = np.unique(found.hashes, return_index=True, return_inverse=True)
                    whole = data.tobytes()
                    words = b" ".join([whole[a:b] for a, b in zip(found.starts[first].tolist(), found.ends[first].tolist())])
                    word = word.astype(_number_type(len(first))).tobytes()
                    starts_piece = np.packbits(np.diff(piece, prepend=-1) != 0).tobytes()
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([lang]), pa.array([len(piece)], pa.int32()), pa.array([words]), pa.array([word]), pa.array([starts_piece])],
                        ["lang", "size", "words", "word", "piece"])

    return documents.select("lang", "text").mapInArrow(read, _RELATION)


def hashed_counts(relation: DataFrame, shorter: list[Broadcast], turn: int) -> DataFrame:
    """Occurrences of the phrases with each short hash whose turn it is: key, f."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _blocks(batches, shorter):
            keys = block.keys & _SHORT
            keys, counts = np.unique(keys[keys % np.uint64(PASSES) == turn], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(counts)], ["key", "f"])

    return relation.mapInArrow(count, "key long, f long").groupBy("key").agg(F.sum("f").alias("f"))


def frequent_bits(keys: DataFrame) -> np.ndarray:
    """A table of bits in which every key has its bit set. Its size is bounded, whatever their number."""
    bits = 1 << 16
    while bits < min(16 * keys.count(), MOST_BITS):
        bits *= 2
    slot = F.col("key").bitwiseAND(bits - 1)
    words = keys.select(slot.alias("slot")).groupBy(F.shiftright("slot", 6).alias("at")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(slot & 63 as int))")).alias("bits")).toArrow()
    table = np.zeros(bits // 64, np.int64)
    table[words["at"].to_numpy()] = words["bits"].to_numpy()
    return table


def group_counts(relation: DataFrame, shorter: list[Broadcast], bits: Broadcast) -> DataFrame:
    """Occurrences `f` of every phrase that may be frequent: lang, phrase, f."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _blocks(batches, shorter):
            kept = np.flatnonzero(block.maybe_frequent(bits.value))
            _, first, counts = np.unique(block.keys[kept], return_index=True, return_counts=True)
            lang = pa.array([block.lang] * len(first), pa.string())
            yield pa.RecordBatch.from_arrays([lang, block.phrases(block.start[kept[first]]), pa.array(counts)], ["lang", "phrase", "f"])

    return relation.mapInArrow(count, "lang string, phrase string, f long").groupBy("lang", "phrase").agg(F.sum("f").alias("f"))


def frequent_phrases(documents: DataFrame, longest: int = LONGEST, min_count: int = MIN_COUNT) -> tuple[DataFrame, DataFrame]:
    """All phrases of up to `longest` words with at least `min_count` occurrences
    (lang, phrase, f, length), and the number of words of each language (lang, n)."""
    spark = documents.sparkSession
    folder = scratch_folder(spark, "phrases")

    small = {"compression": "zstd", "parquet.block.row.count.limit": BLOCKS_AT_ONCE}
    relation = stored(word_occurrences(documents), f"{folder}/occurrences", **small)
    totals = relation.groupBy("lang").agg(F.sum("size").alias("n"))
    found, shorter = None, []
    for length in range(1, longest + 1):
        for turn in range(PASSES):
            stored(hashed_counts(relation, shorter, turn).where(F.col("f") >= min_count), f"{folder}/keys-{length}/turn={turn}")
        keys = spark.read.parquet(f"{folder}/keys-{length}")
        bits = spark.sparkContext.broadcast(frequent_bits(keys))
        groups = stored(group_counts(relation, shorter, bits).where(F.col("f") >= min_count).withColumn("length", F.lit(length)), f"{folder}/groups-{length}")
        found = groups if found is None else found.unionByName(groups)
        shorter = [*shorter, bits]
    return found, totals


def collocations(documents: DataFrame, longest: int = LONGEST, min_count: int = MIN_COUNT, top: int = TOP) -> DataFrame:
    """The best-scoring phrases of each language: lang, rank, phrase, a, l, r, n, score.

    Texts are lower-cased (A to Z) and cut into pieces at punctuation and line
    ends, and pieces into words at spaces and tabs. A phrase that occurs a times,
    cut into parts that occur l and r times, scores 1000000 * a * a / (l * r),
    rounded down; its worst cut counts. Phrases that mostly occur inside a
    longer one are dropped. Null and empty texts have no words; documents
    without words give no rows. A null language is `und`.
    """
    found, totals = frequent_phrases(documents, longest, min_count)
    candidates = found.where("length > 1").withColumnRenamed("f", "a")
    known = found.select("lang", "phrase", "f")
    words = F.split("phrase", " ")

    def part(start: str, size: str) -> str:
        return f"array_join(slice(words, {start}, {size}), ' ')"

    cuts = candidates.withColumn("words", words).withColumn("k", F.expr("explode(sequence(1, length - 1))")).select(
        "lang", "phrase", "a", "k", F.expr(part("1", "k")).alias("first"), F.expr(part("k + 1", "length - k")).alias("rest"))
    cuts = cuts.join(known.select("lang", F.col("phrase").alias("first"), F.col("f").alias("l")), ["lang", "first"])
    cuts = cuts.join(known.select("lang", F.col("phrase").alias("rest"), F.col("f").alias("r")), ["lang", "rest"])
    exact = lambda c: F.col(c).cast("decimal(16,0)")
    score = F.call_function("div", exact("a") * exact("a") * F.lit(1_000_000), exact("l") * exact("r"))
    worst = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))

    inner = candidates.where("length > 2").withColumn("words", words).withColumn("size", F.expr("explode(sequence(2, length - 1))")).select(
        "lang", F.expr(f"explode(transform(sequence(1, length - size + 1), i -> {part('i', 'size')}))").alias("phrase"), F.col("a").alias("around"))
    around = inner.groupBy("lang", "phrase").agg(F.max("around").alias("around"))
    kept = worst.join(around, ["lang", "phrase"], "left").where(
        F.col("around").isNull() | (100 * F.col("around") < COVERED_PERCENT * F.col("a")))
    scored = kept.select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
    return ranked.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", F.col("score").cast("long").alias("score"))


def document_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 strongest collocations of each language, for tokenizers and glossaries."""
    return collocations(spark.read.parquet(f"{folder}/documents.parquet"))
