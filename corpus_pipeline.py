"""From raw documents to training tokens, in five stages.

Each stage takes (spark, docs, folder) and returns the next one's documents;
the last returns their tokens. `run` writes each stage's result to the shared
checkpoint folder before the next one reads it, so that a lost executor costs
part of one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gainsledger.llm import mixing, near_duplicates, personal_data, tokens, toxicity
from gainsledger.llm.samples import remainder
from gainsledger.sources.store import scratch_folder


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the toxicity classifier does not reject."""
    labels = spark.read.parquet(f"{folder}/labels.parquet").where(remainder("doc_id", 5) != 0)
    model = toxicity.fit(docs, labels)
    return docs.where(toxicity.toxicity_score("text", model) < 0.5)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each class of near-duplicates, the one with the smallest id; rows repeated whole are kept once.

    Rows without an id, and rows with different texts that share one, are
    documents of their own.
    """
    keyed = docs.withColumn("row_key", F.xxhash64(*docs.columns, *(F.col(c).isNull() for c in docs.columns)))
    row = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row_key")
    classes = near_duplicates.near_duplicate_classes(keyed.select(row.alias("doc_id"), "text"))
    first = classes.where("doc_id.row_key = class_id.row_key").select("doc_id.row_key").distinct()
    return keyed.join(first, "row_key", "left_semi").dropDuplicates(["row_key"]).drop("row_key")


def mask_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with the kind of personal data in place of the data."""
    masked = docs.withColumn("text", personal_data.redact("text", personal_data.fit(docs)))
    return masked.withColumn("n_chars", F.length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents repeated or left out so that sources reach their target weights, in random order."""
    return mixing.replicate(docs).select(docs.columns)


def encode_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of each document in place of its text."""
    codec = tokens.BytePairCodec(spark, tokens.read_vocabulary(spark, tokens.default_ranks()))
    return tokens.encode_documents(docs, codec).drop("text")


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", mask_personal_data),
    ("source_mixing", mix_sources),
    ("tokens", encode_texts),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Applies all stages to the folder's documents."""
    docs, target = spark.read.parquet(f"{folder}/documents.parquet"), scratch_folder(spark, "pipeline")
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{target}/{name}")
        docs = spark.read.parquet(f"{target}/{name}")
    return docs
