"""Toxicity scores by weak supervision.

Many weak voters look at a bounded sample of documents: one for each word of an
insult lexicon, and some for patterns. A generative model of the votes, fitted
by expectation-maximisation, estimates how accurate each voter is and how far
voters repeat one another, and turns votes into posterior labels. Known labels
are one more voter, whose errors are estimated too; documents without a label
take part with their other votes. A linear classifier over words is then trained
on the posteriors and scores every document.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gainsledger.llm import arrow_text as at
from gainsledger.llm.samples import hash_sample, remainder, texts_of
from gainsledger.sources.store import ensure_checkpoint_dir

#: Insults in plain words, lower case; each is a voter.
LEXICON = """
idiot moron imbecile stupid dumb loser scum trash garbage filth worthless pathetic disgusting clown vermin
bastard asshole bitch cunt whore slut jerk creep freak coward liar retard degenerate parasite subhuman
dummkopf vollidiot arschloch abschaum schlampe hurensohn missgeburt versager drecksau wichser
connard connasse salaud salope ordure imbécile abruti débile enfoiré crétin
imbécil estúpido gilipollas cabrón puta basura escoria idiota pendejo asqueroso
""".split()
SECOND_PERSON = "you your yours du dein dich ihr tu toi vous votre tú usted tus vosotros".split()
PATTERNS = ("insult after a second-person word", "two or more different insults", "one word in a hundred is an insult")

#: Labelled documents that the label model and the classifier are fitted on, at most.
LABELLED_DOCUMENTS = 20_000
#: Documents without a label that take part, at most.
OTHER_DOCUMENTS = 10_000
BUCKET_BITS = 20
#: Lengths in bytes of the word beginnings that count as features beside whole words.
BEGINNINGS = (4, 6)
#: How often labels are expected to call a clean and a toxic document toxic, and the number of documents that this expectation counts for.
LABEL_RATES, LABEL_PRIOR = np.array([0.002, 0.95]), 50
#: Standard errors by which a word's share of toxic documents must exceed the mean for the word to be a feature.
SIGNIFICANT = 6.0

_LETTERS = np.array([chr(b).isalpha() or b > 127 for b in range(256)])
_CODES = at.byte_codes(bytes(np.flatnonzero(~_LETTERS).tolist()), fold_case=True)


class ToxicityModel(NamedTuple):
    """The feature buckets in ascending order, their weights, and the weight of no feature at all."""

    buckets: np.ndarray
    weights: np.ndarray
    bias: float


def _word_hashes(listed: list[str]) -> np.ndarray:
    return at.words(*at.utf8(pa.array([" ".join(listed)])), _CODES).hashes


def _place(sorted_keys: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Index of each wanted value among the keys, or -1."""
    if not len(sorted_keys):
        return np.full(len(wanted), -1)
    at_most = np.minimum(np.searchsorted(sorted_keys, wanted), len(sorted_keys) - 1)
    return np.where(sorted_keys[at_most] == wanted, at_most, -1)


def _features(found: at.Words) -> tuple[np.ndarray, np.ndarray]:
    """Bucket of each word and of its beginnings, which inflected forms share, and the text it is in."""
    hashes, owners = zip((found.hashes, found.texts), *(at.beginnings(found, n) for n in BEGINNINGS))
    return (np.concatenate(hashes) >> np.uint64(64 - BUCKET_BITS)).astype(np.int32), np.concatenate(owners)


def votes_and_words(texts: pa.Array) -> pa.Array:
    """Per text, the voters that call it toxic, and the buckets of its different features."""
    insults, persons = np.sort(_word_hashes(LEXICON)), np.sort(_word_hashes(SECOND_PERSON))
    rows = []
    for text in texts:
        found = at.words(*at.utf8(pa.array([text.as_py()], pa.string())), _CODES)
        hit = _place(insults, found.hashes)
        used = np.unique(hit[hit >= 0])
        near = np.flatnonzero(_place(persons, found.hashes) >= 0)[:, None] + np.arange(1, 5)
        patterns = [(hit[np.minimum(near, len(hit) - 1)] >= 0).any() if near.size else False, len(used) >= 2, len(used) and 100 * (hit >= 0).sum() >= len(hit)]
        rows.append({"votes": [*used.tolist(), *(len(insults) + np.flatnonzero(patterns)).tolist()], "words": np.unique(_features(found)[0])})
    return pa.array(rows, pa.struct([("votes", pa.list_(pa.int32())), ("words", pa.list_(pa.int32()))]))


def posterior_labels(votes: np.ndarray, labels: np.ndarray, rounds: int = 25) -> np.ndarray:
    """Probability that each row is toxic, from its 0/1 votes and its label, which is NaN where unknown.

    A voter that does not call a text toxic abstains: most insults are absent
    from most toxic texts, so that their absence tells nothing.
    Voters are independent given the class but for a discount: a voter's
    evidence is divided by one plus its correlations with the others within a
    class, so that ten voters saying the same thing count about once.
    """
    known = ~np.isnan(labels)
    label = np.where(known, labels, 0)
    seen = votes.astype(float)
    # Texts without any vote tell nothing of the classes' sizes, labels do.
    share = (np.array([(label[known] == 0).sum(), (label[known] > 0).sum()]) + 1) / (known.sum() + 2)
    chance = np.where(known, np.clip(label, 0.02, 0.98), np.where(votes.any(1), 0.5, 0.02))
    for _ in range(rounds):
        weight = np.stack([1 - chance, chance])
        rates = (weight @ seen + [[0.005], [0.5]]) / (weight.sum(1, keepdims=True) + 2)
        label_rates = (weight[:, known] @ label[known] + LABEL_PRIOR * LABEL_RATES) / (weight[:, known].sum(1) + LABEL_PRIOR)
        repeats = np.zeros((seen.shape[1],) * 2)
        for of_class, rate in zip(weight, rates):
            rest = (seen - rate) * np.sqrt(of_class)[:, None]
            size = np.sqrt((rest**2).sum(0)) + 1e-9
            repeats += share.min() * np.clip(rest.T @ rest / np.outer(size, size), 0, 1)
        discount = 1 / (1 + repeats.sum(0) - repeats.diagonal())
        odds = np.log(share[1] / share[0]) + seen @ (discount * np.log(rates[1] / rates[0]))
        by_label = np.log(label_rates[1] / label_rates[0]), np.log((1 - label_rates[1]) / (1 - label_rates[0]))
        odds += np.where(known, np.where(label > 0, *by_label), 0)
        chance = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
    return chance


def train(words: list[np.ndarray], chance: np.ndarray, buckets: np.ndarray, steps: int = 300) -> ToxicityModel:
    """Logistic regression on the given features, of which `words` lists those of each document.

    No weight is negative: no number of harmless words makes up for an insult.
    """
    owner = np.repeat(np.arange(len(words)), [len(w) for w in words])
    place = _place(buckets, np.concatenate([*words, np.zeros(0, np.int32)]).astype(np.int64))
    holding = np.bincount(place, minlength=len(buckets))
    mean = float(np.clip(chance.mean(), 1e-6, 1 - 1e-6)) if len(chance) else 1e-6
    weights, bias = np.zeros(len(buckets)), float(np.log(mean / (1 - mean)))
    speed, bias_speed = np.zeros(len(buckets)), 0.0
    for _ in range(steps if len(buckets) else 0):
        guess = 1 / (1 + np.exp(-(np.bincount(owner, weights[place], len(words)) + bias)))
        wrong = guess - chance
        slope = np.bincount(place, wrong[owner], len(buckets)) / holding + 0.001 * weights
        speed, bias_speed = 0.9 * speed - 0.3 * slope, 0.9 * bias_speed - 0.3 * wrong.mean()
        weights, bias = np.maximum(0, weights + speed), bias + bias_speed
    return ToxicityModel(buckets, weights, bias)


def telling_words(sample: DataFrame, chance: DataFrame, mean: float) -> np.ndarray:
    """Features, in ascending order, whose documents are significantly more toxic than the mean. Spark counts them."""
    words = sample.join(F.broadcast(chance), "doc_id").select(F.explode("words").alias("word"), F.round(F.col("chance") * 1e6).cast("long").alias("chance"))
    holding, toxic = F.count("*"), F.sum("chance") / 1e6  # whole millionths add up alike in any order
    errors = (toxic - holding * mean) / F.sqrt(holding * mean * (1 - mean))
    found = words.groupBy("word").agg(holding.alias("n"), errors.alias("errors")).where((F.col("n") >= 5) & (F.col("errors") >= SIGNIFICANT))
    return np.sort(found.select("word").toArrow()["word"].to_numpy()).astype(np.int64)


def fit(documents: DataFrame, labels: DataFrame, labelled_documents: int = LABELLED_DOCUMENTS, other_documents: int = OTHER_DOCUMENTS) -> ToxicityModel:
    """Fits on up to `labelled_documents` documents with a toxic mark in `labels`, and up to `other_documents` without.

    Without any mark, all texts score near 0. Of several marks for a document
    the highest counts; of several rows with one doc_id, that with the lowest text.
    """
    marks = labels.where("toxic is not null and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").cast("double").alias("toxic"))
    marked = hash_sample(marks, "doc_id", labelled_documents)
    rest = documents.where("doc_id is not null").select("doc_id").join(F.broadcast(marked), "doc_id", "left_anti")
    ids = marked.unionByName(hash_sample(rest, "doc_id", other_documents).distinct().withColumn("toxic", F.lit(None).cast("double")))
    look = F.arrow_udf(votes_and_words, "votes array<int>, words array<int>")
    ensure_checkpoint_dir(documents.sparkSession)
    one = texts_of(documents, ids).groupBy("doc_id", "toxic").agg(F.min("text").alias("text"))
    sample = one.select("doc_id", "toxic", look("text").alias("s")).select("doc_id", "toxic", "s.*").checkpoint()
    sample = sample.where("toxic is not null or size(votes) > 0")  # others tell nothing
    rows = sample.select("doc_id", "toxic", "votes").toArrow().sort_by("doc_id")
    if rows["toxic"].null_count == len(rows):
        return train([], np.zeros(0), np.zeros(0, np.int64))
    votes = np.zeros((len(rows), len(LEXICON) + len(PATTERNS)), bool)
    for row, cast in zip(votes, rows["votes"]):
        row[cast.values.to_numpy()] = True
    chance = posterior_labels(votes, rows["toxic"].to_numpy())
    chances = documents.sparkSession.createDataFrame(pa.table({"doc_id": rows["doc_id"], "chance": chance}))
    buckets = telling_words(sample, chances, float(np.clip(chance.mean(), 1e-6, 1 - 1e-6)))

    def keep(words: pa.Array) -> pa.Array:
        return pa.array([w[np.isin(w, buckets)] for w in (x.values.to_numpy() for x in words)], pa.list_(pa.int32()))

    held = sample.select("doc_id", F.arrow_udf(keep, "array<int>")("words").alias("words")).toArrow().sort_by("doc_id")
    return train([w.values.to_numpy() for w in held["words"]], chance, buckets)


def toxicity_score(text: Column | str, model: ToxicityModel) -> Column:
    """Probability that a text is toxic; a null or empty text has the score of one without any telling word."""

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        features = np.full(1 << BUCKET_BITS, -1, np.int32)
        features[model.buckets] = np.arange(len(model.buckets))
        for texts in batches:
            scores = [np.zeros(0)]
            for data, offsets in at.blocks(texts):
                found = at.words(data, offsets, _CODES)
                buckets, owner = _features(found)
                feature = features[buckets]
                telling = np.flatnonzero(feature >= 0)
                pairs = np.unique(owner[telling] * len(features) + feature[telling])
                sums = np.bincount(pairs // len(features), model.weights[pairs % len(features)], len(offsets) - 1)
                scores.append(1 / (1 + np.exp(-np.clip(sums + model.bias, -500, 500))))
            yield pa.array(np.concatenate(scores))

    return score(text)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from the labelled rows outside a held-out fifth."""
    documents = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    held_out = remainder("doc_id", 5) == 0
    model = fit(documents.where(~held_out), spark.read.parquet(f"{folder}/labels.parquet").where(~held_out))
    scored = documents.select("doc_id", held_out.alias("held_out"), toxicity_score("text", model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
