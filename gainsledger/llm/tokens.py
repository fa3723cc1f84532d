"""Byte-level BPE: texts to token ids and back.

A text is split by a pattern into pre-tokens. Looking one up has two tiers: a
minimal perfect hash resolves a pre-token that is itself in the vocabulary; any
other starts as single bytes in a linked list, and a heap hands out the
adjacent pair with the lowest rank until no pair can be merged.
"""

from __future__ import annotations

import base64
from array import array
from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import regex
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: How the rank files' texts are split before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Pre-tokens whose ids a task remembers; beyond this many it starts anew.
REMEMBERED = 400_000

_WORD, _STEP, _SPREAD = 1 << 64, 0x9E3779B97F4B, 0xD6E8FEB86659FD93


class PerfectHash:
    """Maps each of n distinct keys to its own number below n, and no other key to any.

    Hash and displace: keys fall into buckets; each bucket, largest first,
    takes the first displacement that sends its keys to free slots. A bucket
    of one key names its slot outright.
    """

    def __init__(self, keys: list[bytes]):
        n = len(keys)
        hashes = np.array([xxhash.xxh3_64_intdigest(k) for k in keys], np.uint64)
        buckets = max(1, n // 4)
        bucket = (hashes % np.uint64(buckets)).astype(np.int64)
        free, slots, shifts = np.ones(n, bool), np.zeros(n, np.int64), np.zeros(buckets, np.int64)
        order = np.argsort(bucket, kind="stable")
        sizes = np.bincount(bucket, minlength=len(shifts))
        firsts = np.concatenate([[0], np.cumsum(sizes)])
        singles = []
        for b in np.argsort(-sizes, kind="stable"):
            members = order[firsts[b] : firsts[b + 1]]
            if len(members) == 1:
                singles.append((b, members[0]))
            elif len(members):
                begin = 0
                while True:
                    to = self._slots(hashes[members], np.arange(begin, begin + 256, dtype=np.uint64)[:, None], n)
                    to.sort(axis=1)
                    fits = np.flatnonzero(free[to].all(axis=1) & (to[:, 1:] != to[:, :-1]).all(axis=1))
                    if len(fits):
                        break
                    begin += 256
                    if begin > 1 << 22:
                        raise ValueError("no perfect hash found: are the keys distinct?")
                shifts[b] = begin + fits[0]
                slots[members] = self._slots(hashes[members], np.uint64(shifts[b]), n)
                free[slots[members]] = False
        for (b, member), slot in zip(singles, np.flatnonzero(free), strict=True):
            shifts[b], slots[member] = -slot - 1, slot
        self.shifts = shifts.tolist()
        self.numbers = np.argsort(slots).tolist()
        self.keys = keys

    @staticmethod
    def _slots(hashes: np.ndarray, shifts: np.ndarray, n: int) -> np.ndarray:
        return (((hashes ^ shifts * np.uint64(_STEP)) * np.uint64(_SPREAD) >> np.uint64(33)) % np.uint64(n)).astype(np.int64)

    def find(self, key: bytes) -> int:
        """The key's place in the list given, or -1."""
        if not self.keys:
            return -1
        h = xxhash.xxh3_64_intdigest(key)
        shift = self.shifts[h % len(self.shifts)]
        slot = -shift - 1 if shift < 0 else ((h ^ shift * _STEP) * _SPREAD % _WORD >> 33) % len(self.keys)
        number = self.numbers[slot]
        return number if self.keys[number] == key else -1


class Tokenizer:
    """A vocabulary of byte strings in rank order; a token's id is its rank."""

    def __init__(self, vocabulary: list[bytes]):
        self.vocabulary = vocabulary
        self.whole = PerfectHash(vocabulary)
        ids = {token: i for i, token in enumerate(vocabulary)}
        self.single = [ids[bytes([b])] for b in range(256)]
        self.merges = {
            ids[token[:cut]] << 32 | ids[token[cut:]]: i
            for i, token in enumerate(vocabulary)
            for cut in range(1, len(token))
            if token[:cut] in ids and token[cut:] in ids
        }

    def encode(self, piece: bytes) -> list[int]:
        """Token ids of one pre-token."""
        found = self.whole.find(piece)
        return [found] if found >= 0 else self.merge(piece)

    def merge(self, piece: bytes) -> list[int]:
        """Merges the adjacent pair of lowest rank, leftmost first, until none is left."""
        ids = [*map(self.single.__getitem__, piece)]
        end = len(ids)
        after, before = list(range(1, end + 1)), list(range(-1, end - 1))
        rank = self.merges.get
        ranks = [rank(left << 32 | right, 0) for left, right in zip(ids, ids[1:])] + [0]  # of each node with the next
        heap = [r << 32 | at for at, r in enumerate(ranks) if r]  # a rank, and in the low 32 bits its node
        heapify(heap)
        while heap:
            entry = heappop(heap)
            at, merged = entry & 0xFFFFFFFF, entry >> 32
            if ranks[at] != merged:
                continue  # one of the two has been merged meanwhile
            gone = after[at]
            ids[at], ranks[gone], ranks[at] = merged, 0, 0
            after[at] = beyond = after[gone]
            if beyond != end:
                before[beyond] = at
                if r := rank(merged << 32 | ids[beyond]):
                    ranks[at] = r
                    heappush(heap, r << 32 | at)
            if (previous := before[at]) >= 0:
                ranks[previous] = r = rank(ids[previous] << 32 | merged, 0)
                if r:
                    heappush(heap, r << 32 | previous)
        merged_ids, at = [], 0
        while at < end:
            merged_ids.append(ids[at])
            at = after[at]
        return merged_ids


class _Remembered(dict):
    """Packed ids of the pre-tokens met so far."""

    def __init__(self, tokenizer: Tokenizer):
        self.tokenizer = tokenizer

    def __missing__(self, piece: str) -> bytes:
        packed = array("i", self.tokenizer.encode(piece.encode())).tobytes()
        if len(piece) < 64:
            self[piece] = packed
        return packed


def read_vocabulary(spark: SparkSession, path: str) -> list[bytes]:
    """The byte strings of a rank file (base64 and rank on each line), in rank order."""
    lines = [line.value.split() for line in spark.read.text(path).collect() if line.value.strip()]
    ranked = sorted((int(rank), base64.b64decode(token)) for token, rank in lines)
    if [rank for rank, _ in ranked] != list(range(len(ranked))):
        raise ValueError(f"{path}: ranks must run from 0 without gaps")
    return [token for _, token in ranked]


class BytePairCodec:
    """Turns text columns into token ids and token ids into bytes.

    The vocabulary, whose size does not depend on the data, is broadcast once.
    A null or empty text gives no ids; no ids give empty bytes.
    """

    def __init__(self, spark: SparkSession, vocabulary: list[bytes], pattern: str = SPLIT_PATTERN):
        shared = spark.sparkContext.broadcast(Tokenizer(vocabulary))

        @F.arrow_udf("array<int>")
        def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            split = regex.compile(pattern).findall
            remembered = _Remembered(shared.value)
            for texts in batches:
                packed = []
                for text in texts:
                    packed.append(b"".join(map(remembered.__getitem__, split(text.as_py() or ""))))
                    if len(remembered) > REMEMBERED:
                        remembered.clear()
                offsets = np.cumsum([0, *map(len, packed)]) // 4
                values = pa.array(np.frombuffer(b"".join(packed), np.int32))
                yield pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)

        @F.arrow_udf("binary")
        def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            vocabulary = shared.value.vocabulary
            for ids in batches:
                yield pa.array([b"".join(map(vocabulary.__getitem__, x.values.to_numpy())) if x.is_valid else b"" for x in ids], pa.binary())

        self._encode, self._decode = encode, decode

    def encode(self, text: Column | str) -> Column:
        return self._encode(text)

    def decode(self, ids: Column | str) -> Column:
        return self._decode(ids)


def encode_documents(documents: DataFrame, codec: BytePairCodec, text: str = "text", ids: str = "token_ids") -> DataFrame:
    """Adds each text's token ids; a column already named `ids` is replaced."""
    return documents.withColumn(ids, codec.encode(text))


def token_digests(spark: SparkSession, folder: str, ranks: str | None = None) -> DataFrame:
    """Per document, how many tokens it has, and digests of its ids and of the bytes they decode to.

    Equal digests show that two runs, machines or vocabularies agree, and that
    decoding gives the text back, without storing the tokens. A null text has
    no tokens. `ranks` defaults to the 50k byte-level vocabulary in the folder
    that TOKENIZER_DIR names.
    """
    codec = BytePairCodec(spark, read_vocabulary(spark, ranks or default_ranks()))
    encoded = encode_documents(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"), codec)
    return encoded.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("token_ids", " "), 256).alias("ids_sha256"),
        F.sha2(codec.decode("token_ids"), 256).alias("decoded_sha256"),
    )


def default_ranks() -> str:
    import os

    return "file://" + os.path.join(os.path.abspath(os.environ["TOKENIZER_DIR"]), "byte_bpe_50k.tiktoken")
