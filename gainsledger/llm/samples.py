"""Bounded samples of labelled documents, for fitting models."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def hash_sample(labelled: DataFrame, key: str, limit: int) -> DataFrame:
    """At most `limit` rows, those whose key hashes lowest: the same rows on every run."""
    return labelled.orderBy(F.xxhash64(key), key).limit(limit)


def texts_of(documents: DataFrame, sample: DataFrame, key: str = "doc_id") -> DataFrame:
    """The documents of a sample that holds a bounded number of keys, so that it can be broadcast."""
    return documents.select(key, "text").join(F.broadcast(sample), key)


def remainder(key: Column | str, divisor: int) -> Column:
    """crc32 of the key's decimal text, modulo `divisor`: a fixed split into folds."""
    return F.crc32((F.col(key) if isinstance(key, str) else key).cast("string").cast("binary")) % divisor
