"""Quality rules: plain text statistics, then likeness to trusted documents.

A document's likeness is its mean log-likelihood ratio per hashed word n-gram
(n = 1, 2) between two multinomials: one counted over trusted documents, one
over the whole corpus. Dividing by the number of n-grams keeps long and short
documents comparable. A document passes if its ratio reaches a fixed cut, set
so that all but a stated share of the trusted documents pass.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gainsledger.llm import arrow_text as at
from gainsledger.llm.intermediate import stored
from gainsledger.sources.store import scratch_folder

#: Hash buckets of the n-gram counts.
BUCKET_BITS = 18
#: Share of the trusted documents that may fall below the cut.
TRUSTED_LOSS = 0.002
#: The cut is a multiple of 1 / CUT_STEPS, a power of two.
CUT_STEPS = 1024

_CODES = at.byte_codes(at.WHITE_SPACE)
_SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
_FIRST_OF_CHARACTER = np.arange(256) & 0xC0 != 0x80


class TargetModel(NamedTuple):
    """Log-likelihood ratio of each bucket, and the mean ratio that a document must reach."""

    ratios: np.ndarray
    cut: float


def _buckets(found: at.Words) -> tuple[np.ndarray, np.ndarray]:
    """Bucket of each 1- and 2-gram, and the text it is in."""
    pairs, first = at.ngrams(found, 2)
    hashes = np.concatenate([found.hashes, pairs])
    return (hashes >> np.uint64(64 - BUCKET_BITS)).astype(np.int64), np.concatenate([found.texts, found.texts[first]])


def bucket_counts(documents: DataFrame, text: str = "text") -> np.ndarray:
    """n-grams of all documents by bucket: counted within each task, then summed by bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << BUCKET_BITS, np.int64)
        for batch in batches:
            for data, offsets in at.blocks(batch.column(0)):
                counts += np.bincount(_buckets(at.words(data, offsets, _CODES))[0], minlength=len(counts))
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used.astype(np.int32)), pa.array(counts[used])], ["bucket", "n"])

    summed = documents.select(text).mapInArrow(count, "bucket int, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    summed = stored(summed, f"{scratch_folder(documents.sparkSession, 'quality')}/counts").toArrow()
    counts = np.zeros(1 << BUCKET_BITS, np.int64)
    counts[summed["bucket"].to_numpy()] = summed["n"].to_numpy()
    return counts


def repeated_words(found: at.Words, texts: int) -> np.ndarray:
    """Words of each text in a 3-word window that occurs in the text twice or more."""
    windows, first = at.ngrams(found, 3)
    keys = at.mix(windows + at.mix(found.texts[first].astype(np.uint64)))
    order = np.argsort(keys)
    equal = np.flatnonzero(keys[order[1:]] == keys[order[:-1]])
    starts = first[order[np.concatenate([equal, equal + 1])]]
    covered = np.zeros(len(found.hashes), bool)
    for k in range(3):
        covered[starts + k] = True
    return np.bincount(found.texts[covered], minlength=texts)


def repeated_lines(data: np.ndarray, offsets: np.ndarray) -> list[int]:
    """Lines of each text that hold a word and equal an earlier line."""
    whole, counts = data.tobytes(), []
    for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        lines = [line for line in whole[start:end].split(b"\n") if line.strip(at.WHITE_SPACE)]
        counts.append(len(lines) - len(set(lines)))
    return counts


_STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def text_statistics(texts: Column | str, ratios: np.ndarray | None = None) -> Column:
    """Struct of the statistics of each text, and its mean ratio (0 without a model or n-grams)."""

    @F.arrow_udf(", ".join(f"{name} long" for name in _STATISTICS) + ", ratio double")
    def measure(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            parts = [[np.zeros(0, np.int64)] * 5 + [np.zeros(0)]]
            for data, offsets in at.blocks(batch):
                found, n = at.words(data, offsets, _CODES), len(offsets) - 1
                ratio = np.zeros(n)
                if ratios is not None:
                    buckets, owner = _buckets(found)
                    ratio = np.bincount(owner, ratios[buckets], n) / np.maximum(1, np.bincount(owner, minlength=n))
                parts.append([
                    np.bincount(found.texts, minlength=n),
                    at.sums_by_text(_FIRST_OF_CHARACTER[data] & (_CODES[data] != 0), offsets),
                    at.sums_by_text(_SYMBOLS[data], offsets),
                    np.array(repeated_lines(data, offsets), np.int64),
                    repeated_words(found, n),
                    ratio,
                ])
            yield pa.StructArray.from_arrays([pa.array(np.concatenate(x)) for x in zip(*parts)], [*_STATISTICS, "ratio"])

    return measure(texts)


def ratio_among_others(texts: Column | str, target: np.ndarray, background: np.ndarray) -> Column:
    """The mean ratio of each counted text if it had not been counted; null without words."""

    @F.arrow_udf("double")
    def measure(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        weight, total = len(target), target.sum()
        for batch in batches:
            ratios = [np.zeros(0)]
            for data, offsets in at.blocks(batch):
                buckets, owner = _buckets(at.words(data, offsets, _CODES))
                size = np.bincount(owner, minlength=len(offsets) - 1)
                own, n = np.unique(owner << BUCKET_BITS | buckets, return_counts=True)
                owner, buckets = own >> BUCKET_BITS, own & weight - 1
                # A text that was not counted may have more of an n-gram than all counted ones.
                others, others_total = np.maximum(0, target[buckets] - n), np.maximum(0, total - size)
                ratio = _ratios(others, others_total[owner], background[buckets], weight)
                ratios.append(np.bincount(owner, n * ratio, len(size)) / np.where(size, size, np.nan))
            yield pa.array(np.concatenate(ratios), from_pandas=True)

    return measure(texts)


def _ratios(target: np.ndarray, total: np.ndarray | int, background: np.ndarray, weight: int) -> np.ndarray:
    """Log-likelihood ratios. The corpus's own shares smooth the target's, so that n-grams it lacks count little."""
    return np.log((target + weight * background) / (total + weight) / background)


def highest_cut(ratios: DataFrame, loss: float) -> float:
    """The highest cut that leaves at most a share `loss` of the `ratio` values, one or more, below it."""
    steps = ratios.groupBy(F.floor(F.col("ratio") * CUT_STEPS).alias("step")).agg(F.count("*").alias("n")).toArrow().sort_by("step")
    n = steps["n"].to_numpy()
    below = np.cumsum(n) - n
    return float(steps["step"].to_numpy()[below <= loss * n.sum()][-1] / CUT_STEPS)


def fit_target(documents: DataFrame, labels: DataFrame, trusted_loss: float = TRUSTED_LOSS) -> TargetModel:
    """The model of the documents that `labels` marks with quality 1, against all documents.

    Counted documents score higher than others like them. So the cut is set by
    what each of them would score if only the others had been counted.
    Without such documents every ratio is 0 and every document passes.
    """
    trusted = labels.where("quality = 1").select("doc_id").distinct()
    # A hash join, since texts are costly to sort.
    counted = documents.join(trusted.hint("shuffle_hash"), "doc_id", "left_semi")
    target, raw = bucket_counts(counted), bucket_counts(documents)
    if not target.any():
        return TargetModel(np.zeros(len(raw)), 0.0)
    background = (raw + 1) / (raw + 1).sum()
    # Scored before the join, so that ratios and not texts are shuffled.
    scores = documents.select("doc_id", ratio_among_others("text", target, background).alias("ratio")).join(trusted, "doc_id")
    return TargetModel(_ratios(target, target.sum(), background, len(raw)), highest_cut(scores.where("ratio is not null"), trusted_loss))


def apply_rules(documents: DataFrame, model: TargetModel, text: str = "text") -> DataFrame:
    """Adds the statistics, `ratio`, `base_failed` and `kept`; columns of these names are replaced.

    A null or empty text has no words and fails the base rules.
    """
    measured = documents.withColumn("_measured", text_statistics(text, model.ratios))
    failed = (F.col("_measured.n_words") < 50) | (100 * F.col("_measured.n_repeat_words") > 50 * F.col("_measured.n_words"))
    return measured.withColumns(
        {name: F.col(f"_measured.{name}") for name in (*_STATISTICS, "ratio")}
        | {"base_failed": failed, "kept": ~failed & (F.col("_measured.ratio") >= model.cut)}
    ).drop("_measured")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Statistics and verdict of every document, to choose what to train on."""
    documents = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    model = fit_target(documents, spark.read.parquet(f"{folder}/labels.parquet"))
    return apply_rules(documents, model).drop("text")
