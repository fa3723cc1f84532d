"""The corpus pipeline over a small folder of made-up documents."""

from __future__ import annotations

from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.test_operators import prose


def test_stages_in_order(spark, scratch):
    texts = [prose(i) for i in range(80)]
    texts[0] += " you stupid idiot, pathetic loser"
    texts += [texts[1], texts[2] + " end", None, "mail me: a@b.example"]
    docs = spark.createDataFrame([(i, t, "en", "s", len(t or "")) for i, t in enumerate(texts)], "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{scratch}/documents.parquet")
    docs.select("doc_id", F.lit(1).alias("quality"), F.lit(0).alias("toxic")).write.parquet(f"{scratch}/labels.parquet")
    stages = dict(corpus_pipeline.STAGES)
    assert list(stages) == ["toxicity", "near_duplicates", "personal_data", "source_mixing", "tokens"]
    kept = {r.doc_id for r in stages["near_duplicates"](spark, docs, scratch).collect()}
    assert kept == set(range(84)) - {80, 81}
    masked = stages["personal_data"](spark, docs, scratch)
    assert masked.columns == docs.columns and masked.where("doc_id = 83").first().text == "mail me: [EMAIL]"
    result = corpus_pipeline.run(spark, scratch)
    assert "token_ids" in result.columns and 40 < result.count() < 130


def test_documents_with_missing_or_shared_ids_are_kept(spark, scratch):
    # Made-up documents: (id, seed of the text, end of the text).
    rows = [(None, 1, ""), (None, 2, ""), (None, 2, " end"), (7, 3, ""), (7, 4, ""), (8, 4, " end"), (9, 1, " end"), (9, 5, ""), (9, 5, "")]
    docs = spark.createDataFrame([(i, prose(seed) + end, "s") for i, seed, end in rows], "doc_id long, text string, source string")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, scratch).collect()
    assert sorted(r.text.removesuffix(" end") for r in kept) == sorted(prose(seed) for seed in range(1, 6))
    assert sorted(r.doc_id for r in kept if r.doc_id) == [7, 7, 9, 9] and all(r.source == "s" for r in kept)
