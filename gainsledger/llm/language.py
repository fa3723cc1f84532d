"""Language identification from averaged subword embeddings.

Each three-byte piece of a word, its ends included, hashes to an embedding. A
document is the mean of its pieces' embeddings, which a linear softmax maps to
languages. Both are trained by stochastic gradient descent on a bounded sample.
A part of the sample sets the softmax's temperature, so that scores read as
probabilities, and the score below which a prediction counts as rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gainsledger.llm import arrow_text as at
from gainsledger.llm.samples import remainder, texts_of

BUCKET_BITS = 16
DIMENSIONS = 16
#: Documents of each language that the model is trained on, at most.
DOCUMENTS_PER_LANGUAGE = 600
#: Share of right predictions that the rejection may lose.
REJECTED_RIGHT = 0.005
UNDETERMINED = "und"

_LETTERS = np.array([chr(b).isalpha() or b > 127 for b in range(256)])
_CODES = at.byte_codes(bytes(np.flatnonzero(~_LETTERS).tolist()), fold_case=True)


class LanguageModel(NamedTuple):
    """Per bucket the mean's share in each language's logit; the logits' offsets; the lowest accepted score."""

    languages: list[str]
    table: np.ndarray
    offsets: np.ndarray
    accepted: float


def subwords(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bucket of each three-byte piece around a letter, and the text it is in."""
    coded = np.concatenate([[np.uint64(0)], _CODES[data], [np.uint64(0)]])
    middle = np.flatnonzero(coded[1:-1])
    left, right = coded[middle], coded[middle + 2]
    ends = np.zeros(len(data) + 1, bool)
    ends[offsets] = True
    left, right = np.where(ends[middle], np.uint64(0), left), np.where(ends[middle + 1], np.uint64(0), right)
    hashes = at.mix(left * np.uint64(3) + coded[middle + 1] * np.uint64(5) + right * np.uint64(7))
    return (hashes >> np.uint64(64 - BUCKET_BITS)).astype(np.int64), np.searchsorted(offsets, middle, "right") - 1


def subword_shares(texts: pa.Array) -> pa.Array:
    """The buckets that a text's pieces fall in, with each one's share of the pieces."""
    rows = []
    for text in texts:
        data, offsets = at.utf8(pa.array([text.as_py()], pa.string()))
        used, counts = np.unique(subwords(data, offsets)[0], return_counts=True)
        rows.append({"buckets": used.astype(np.int32), "shares": (counts / max(1, counts.sum())).astype(np.float32)})
    return pa.array(rows, pa.struct([("buckets", pa.list_(pa.int32())), ("shares", pa.list_(pa.float32()))]))


def train(samples: list[tuple[np.ndarray, np.ndarray, int]], languages: list[str], epochs: int = 6, rate: float = 0.3, seed: int = 7) -> LanguageModel:
    """Descends on four fifths of the samples, calibrates on the rest."""
    random = np.random.default_rng(seed)
    vectors = random.normal(0, 1 / DIMENSIONS, (1 << BUCKET_BITS, DIMENSIONS))
    weights, bias = np.zeros((DIMENSIONS, len(languages))), np.zeros(len(languages))
    order = random.permutation(len(samples))
    held, fitted = order[: len(order) // 5], order[len(order) // 5 :]
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        for i in random.permutation(fitted):
            buckets, shares, language = samples[i]
            mean = shares @ vectors[buckets]
            error = _softmax(mean @ weights + bias)
            error[language] -= 1
            # Scaled so that the mean moves by a full step however many pieces share it.
            vectors[buckets] -= np.outer(shares / (shares @ shares), step * (weights @ error))
            weights -= step * np.outer(mean, error)
            bias -= 0.01 * step * error
    table = vectors @ weights
    logits = np.array([samples[i][1] @ table[samples[i][0]] + bias for i in held]).reshape(-1, len(languages))
    truth = np.array([samples[i][2] for i in held], int)
    heat, accepted = 1.0, 0.0
    if len(held):
        loss = lambda t: -np.log(_softmax(logits / t)[np.arange(len(truth)), truth] + 1e-12).mean()
        heat = min(np.geomspace(0.1, 10, 41), key=loss)
        scores = _softmax(logits / heat)
        right = scores.argmax(1) == truth
        accepted = float(np.quantile(scores.max(1)[right], REJECTED_RIGHT)) if right.any() else 0.0
    return LanguageModel(languages, (table / heat).astype(np.float32), bias / heat, accepted)


def _softmax(logits: np.ndarray) -> np.ndarray:
    powers = np.exp(logits - logits.max(-1, keepdims=True))
    return powers / powers.sum(-1, keepdims=True)


def fit(documents: DataFrame, per_language: int = DOCUMENTS_PER_LANGUAGE) -> LanguageModel:
    """Trains on up to `per_language` documents of each non-null lang, those whose doc_id hashes lowest."""
    lowest = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    known = documents.where("lang is not null and text is not null").select("doc_id", "lang")
    ids = known.withColumn("_rank", F.row_number().over(lowest)).where(F.col("_rank") <= per_language).drop("_rank")
    shares = F.arrow_udf(subword_shares, "buckets array<int>, shares array<float>")
    rows = texts_of(documents, ids).select("lang", shares("text").alias("s")).orderBy("lang", F.xxhash64("doc_id")).select("lang", "s.*").toArrow()
    languages = sorted(set(rows["lang"].to_pylist()))
    place = {language: i for i, language in enumerate(languages)}
    samples = [
        (buckets.values.to_numpy(), shares.values.to_numpy(), place[language.as_py()])
        for language, buckets, shares in zip(rows["lang"], rows["buckets"], rows["shares"])
        if len(buckets.values)
    ]
    if not samples:
        return LanguageModel([], np.zeros((1 << BUCKET_BITS, 0), np.float32), np.zeros(0), 1.0)
    return train(samples, languages)


def identify(text: Column | str, model: LanguageModel) -> Column:
    """Struct of the likeliest language, its calibrated score, and whether to reject the prediction.

    A text that is null or has no letter is undetermined, with score 0, as is
    every text if the model has learned no language.
    """

    @F.arrow_udf("lang string, score double, rejected boolean")
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        letter = regex.compile(r"\p{L}")
        names = np.array([*model.languages, UNDETERMINED], object)
        for texts in batches:
            best, score = [np.zeros(0, int)], [np.zeros(0)]
            for data, offsets in at.blocks(texts) if model.languages else ():
                buckets, owner = subwords(data, offsets)
                n = len(offsets) - 1
                pieces = np.maximum(1, np.bincount(owner, minlength=n))
                logits = np.stack([np.bincount(owner, column[buckets], n) / pieces for column in model.table.T], 1) + model.offsets
                chances = _softmax(logits)
                best.append(chances.argmax(1))
                score.append(chances.max(1))
                plain = at.sums_by_text(_LETTERS[data] & (data < 128), offsets)
                for i in np.flatnonzero(plain == 0):
                    if not letter.search(data[offsets[i] : offsets[i + 1]].tobytes().decode()):
                        best[-1][i], score[-1][i] = len(model.languages), 0.0
            if not model.languages:
                best, score = [np.zeros(len(texts), int)], [np.zeros(len(texts))]
            chosen, chance = np.concatenate(best), np.concatenate(score)
            rejected = (chosen == len(model.languages)) | (chance < model.accepted)
            yield pa.StructArray.from_arrays([pa.array(names[chosen], pa.string()), pa.array(chance), pa.array(rejected)], ["lang", "score", "rejected"])

    return predict(text)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from those outside a held-out third."""
    documents = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text", "lang")
    held_out = remainder("doc_id", 3) == 1
    model = fit(documents.where(~held_out))
    return documents.select("doc_id", held_out.alias("held_out"), identify("text", model).alias("p")).select(
        "doc_id", "held_out", F.col("p.lang").alias("lang_pred"), "p.score", "p.rejected"
    )
