"""Mixing sources to target weights by Poisson replication.

Each source has a repetition rate: its target share of the mixture over its
share of the documents. A document appears as often as a Poisson variable with
that mean says, drawn by inverting the distribution at a hash of the seed and
the document, so that every run and every machine draws the same. The
copies are then shuffled across the whole mixture.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Sources up to which their rates are broadcast (about 1 KB each).
BROADCAST_SOURCES = 20_000
#: A larger mean is drawn as the sum of several Poisson variables with at most this mean.
LARGEST_MEAN = 16
#: Exponent that turns a source's size into its default weight: 1 keeps the sizes, 0 makes all sources equal.
TEMPERATURE = 0.5


def _uniform(*key: Column) -> Column:
    """A number between 0 and 1, both excluded, from a hash of the key."""
    return (F.shiftrightunsigned(F.xxhash64(*key), 11) + 0.5) / F.lit(2.0**53)


def _cumulative(mean: Column) -> Column:
    """Probabilities of at most 0, 1, 2, ... events, until the rest is below what a double can tell."""
    start = F.struct(F.exp(-mean).alias("p"), F.exp(-mean).alias("sum"), F.array(F.exp(-mean)).alias("sums"))

    def add(state: Column, k: Column) -> Column:
        p = state["p"] * mean / k
        return F.struct(p.alias("p"), (state["sum"] + p).alias("sum"), F.concat(state["sums"], F.array(state["sum"] + p)).alias("sums"))

    return F.aggregate(F.sequence(F.lit(1), F.lit(5 * LARGEST_MEAN)), start, add)["sums"]


def source_rates(documents: DataFrame, weights: Mapping[str, float] | None = None, size: int | None = None) -> tuple[DataFrame, int]:
    """Per source its documents, rate, and the parts its draws are made of; and the number of sources.

    `size` is the expected number of rows in the mixture, by default that of
    the documents. Sources that `weights` does not name get none. A null source
    counts as a source of its own, which weights cannot name.
    """
    counts = documents.groupBy("source").agg(F.count("*").alias("documents"))
    if weights is None:
        weight = F.pow("documents", F.lit(TEMPERATURE))
    elif weights:
        given = F.create_map(*(F.lit(x) for pair in weights.items() for x in pair))
        weight = F.coalesce(F.when(F.col("source").isNotNull(), given[F.col("source")]), F.lit(0.0))
    else:
        weight = F.lit(0.0)
    counts = counts.withColumn("weight", weight.cast("double"))
    total = counts.agg(F.count("*").alias("sources"), F.sum("documents").alias("documents"), F.sum("weight").alias("weight")).first()
    share = F.col("weight") / F.lit(float(total.weight or 1))
    rates = counts.withColumn("rate", share * F.lit(float(size if size is not None else total.documents or 0)) / F.col("documents"))
    rates = rates.withColumn("draws", F.greatest(F.lit(1), F.ceil(F.col("rate") / LARGEST_MEAN)).cast("int"))
    return rates.withColumn("cumulative", _cumulative(F.col("rate") / F.col("draws"))), total.sources


def replicate(documents: DataFrame, weights: Mapping[str, float] | None = None, size: int | None = None, seed: int = 1) -> DataFrame:
    """The mixture: all columns of the documents, and `copy`, numbered from 1; in random order.

    Each row is drawn on its own, by a hash of its doc_id, source and text, if any;
    only rows equal in all of them appear equally often. Empty tables give an empty
    mixture. A column named `copy` is replaced.
    """
    rates, sources = source_rates(documents, weights, size)
    rates = rates.select("source", "draws", "cumulative")
    rates = F.broadcast(rates) if sources <= BROADCAST_SOURCES else rates
    # The documents' own columns travel as one, apart from those added here.
    row = F.struct(*(F.col(f"`{name}`") for name in documents.columns if name != "copy"))
    key = F.xxhash64("doc_id", F.col("doc_id").isNull(), "source", *(name for name in documents.columns if name == "text"))
    keyed = documents.select(row.alias("row"), key.alias("key"), F.col("source").alias("from"))

    def draw(copies: Column, part: Column) -> Column:
        u = _uniform(F.lit(seed), F.col("key"), part)
        return copies + F.size(F.filter("cumulative", lambda at_most: at_most < u))

    drawn = keyed.join(rates, F.col("from").eqNullSafe(F.col("source")))
    drawn = drawn.withColumn("copies", F.aggregate(F.sequence(F.lit(1), "draws"), F.lit(0), draw)).where("copies > 0")
    copies = drawn.select("row", "key", F.explode(F.sequence(F.lit(1), "copies")).alias("copy"))
    order = F.xxhash64(F.lit(seed), F.lit("order"), "key", "copy")
    return copies.withColumn("order", order).repartition("order").sortWithinPartitions("order").select("row.*", "copy")


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents, mixed so that large sources crowd out small ones less."""
    return replicate(spark.read.parquet(f"{folder}/documents.parquet"))
