"""The text operators against brute force, exact round trips and known answers.

All texts, labels, addresses, numbers and keys here are made up for the tests.
"""

from __future__ import annotations

import base64
import hashlib
import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F

from gainsledger.llm import components, language, mixing, near_duplicates, neighbours, personal_data, quality, secret_scan, tokens, toxicity

WORDS = "river stone green window paper quiet market engine garden letter silver bridge morning travel simple corner".split()


def prose(seed: int, n: int = 120) -> str:
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS) + str(pick.randrange(40)) for _ in range(n))


def documents(spark, texts: list, **more):
    rows = [(i, text, "x") for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, spans string")


ODD = [None, "", " \n\t", "é𝄞ß", "a", "one two", "line\nline\n\nline", "word " * 30_000, "x" * 60_000, "\x00\x1f "]


@pytest.fixture(scope="module")
def vocabulary(spark):
    return tokens.read_vocabulary(spark, tokens.default_ranks())


def test_tokens_equal_the_reference_tokenizer_and_decode_to_the_text(spark, vocabulary):
    theirs = tiktoken.Encoding("own", pat_str=tokens.SPLIT_PATTERN, mergeable_ranks={t: i for i, t in enumerate(vocabulary)}, special_tokens={})
    texts = [*ODD, prose(1), "It's  we'll <|endoftext|> 12345 \r\n  naïve", "a" * 3000]
    codec = tokens.BytePairCodec(spark, vocabulary)
    found = tokens.encode_documents(documents(spark, texts), codec, ids="spans").withColumn("back", codec.decode("spans")).orderBy("doc_id").collect()
    assert [r.spans for r in found] == [theirs.encode_ordinary(t or "") for t in texts]
    assert [bytes(r.back).decode() for r in found] == [t or "" for t in texts]


def test_perfect_hash_numbers_each_key_and_no_other():
    keys = [str(i).encode() for i in range(5000)]
    found = tokens.PerfectHash(keys)
    assert [found.find(k) for k in keys] == list(range(5000)) and found.find(b"x") == -1
    assert tokens.PerfectHash([]).find(b"x") == -1


def test_text_statistics_equal_a_plain_count(spark):
    texts = [*ODD, "a b c a b c d", "a b c\na b c\n\n x\n x", "é% <b> |"]
    for row, text in zip(documents(spark, texts).select("doc_id", quality.text_statistics("text").alias("s")).orderBy("doc_id").collect(), texts):
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        counts = {w: windows.count(w) for w in set(windows)}
        repeated = {i + k for i, w in enumerate(windows) if counts[w] > 1 for k in range(3)}
        lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        assert tuple(row.s)[:5] == (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)), text[:20]


def test_quality_keeps_texts_like_the_trusted_ones(spark):
    junk = [" ".join(w + "%%%" for w in prose(i).split()) for i in range(100, 140)]
    docs = documents(spark, [prose(i) for i in range(100)] + junk)
    model = quality.fit_target(docs, docs.where("doc_id < 80").select("doc_id", F.lit(1).alias("quality")))
    kept = {r.doc_id for r in quality.apply_rules(docs, model).where("kept").collect()}
    assert len(kept & set(range(100))) >= 97 and not kept & set(range(100, 140))
    unlabelled = quality.fit_target(docs, docs.limit(0).select("doc_id", F.lit(1).alias("quality")))
    assert quality.apply_rules(docs, unlabelled).where("kept").count() == 140


def test_quality_counts_every_trusted_document(spark):
    docs = spark.range(21_000).select(F.col("id").alias("doc_id"), F.concat(F.lit("word"), "id").alias("text"))
    model = quality.fit_target(docs, docs.select("doc_id", F.lit(1).alias("quality")))
    assert quality.apply_rules(docs, model).where("ratio <= 0").count() == 0


def test_every_trusted_document_helps_to_set_the_cut(spark):
    docs = documents(spark, [*(prose(i) for i in range(8)), None, "", prose(3) + " again"]).cache()
    labels = docs.where("doc_id not in (1, 5)").select("doc_id", F.lit(1).alias("quality")).cache()
    alone = []
    for i in (0, 2, 3, 4, 6, 7, 10):
        others = quality.fit_target(docs, labels.where(F.col("doc_id") != i))
        alone.append(quality.apply_rules(docs.where(F.col("doc_id") == i), others).first().ratio)
    for loss, rank in ((0.0, 0), (0.3, 2)):
        cut = quality.fit_target(docs, labels.unionByName(labels), trusted_loss=loss).cut
        assert cut == pytest.approx(np.floor(sorted(alone)[rank] * 1024) / 1024)


def test_neighbours_of_clustered_vectors(spark):
    random_ = np.random.default_rng(5)
    vectors = (random_.normal(size=(20, 16))[random_.integers(0, 20, 3000)] * 2 + random_.normal(size=(3000, 16))).astype(np.float32)
    vectors[100:160] = vectors[100]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(5000, None), (5020, [0.0] * 16), (5040, [float("nan")] * 16), (5060, [None] * 16), (5080, [1.0])]
    found = neighbours.nearest(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), F.col("vec_id") % 20 == 0).collect()
    answers: dict = {}
    for r in sorted(found, key=lambda r: (r.query_id, r["rank"])):
        answers.setdefault(r.query_id, []).append(r.vec_id)
    hits = 0
    for query in range(0, 3000, 20):
        scores = vectors.astype(float) @ vectors[query].astype(float)
        scores[query] = -np.inf
        hits += len(set(np.lexsort((np.arange(3000), -scores.round(9)))[:20].tolist()) & set(answers[query]))
    assert sorted(answers) == list(range(0, 3000, 20)) and hits / 3000 >= 0.9
    assert neighbours.nearest(spark.createDataFrame([], "vec_id long, embedding array<float>"), F.lit(True)).count() == 0


def test_languages_are_told_apart(spark):
    speech = {"xx": ["lorem", "ipsum", "dolor", "amet"], "yy": ["zwölf", "boxer", "jagen", "viktor"]}
    pick = random.Random(1)
    rows = [(i, " ".join(pick.choices(speech[lang], k=20)), lang) for i in range(200) for lang in [("xx", "yy")[i % 2]]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.fit(docs.where("doc_id < 120"))
    found = docs.where("doc_id >= 120").select("lang", language.identify("text", model).alias("p")).collect()
    assert all(r.lang == r.p.lang and 0 <= r.p.score <= 1 for r in found)
    odd = documents(spark, [None, "", "123 €!", "я"]).select("doc_id", language.identify("text", model).alias("p")).orderBy("doc_id").collect()
    assert [r.p.lang == "und" for r in odd] == [True, True, True, False]
    assert documents(spark, ["a"]).select(language.identify("text", language.fit(docs.limit(0))).alias("p")).first().p.lang == "und"


def test_secret_spans_equal_a_plain_scan(spark):
    parts = ["password", "Token", "api_key", ":", "=", '"', " ", "0a1b2c3d4e5f", "AKIA", "ABCDEF123456", "é𝄞", "zz", "\n"]
    pick = random.Random(2)
    texts = [*ODD, *("".join(pick.choices(parts, k=pick.randrange(20))) for _ in range(1500))]
    for row, text in zip(secret_scan.find_secrets(documents(spark, texts), {}).orderBy("doc_id").collect(), texts):
        found = [(m.start(), 0, m.end()) for m in re.finditer(r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", text or "") if len(m[1]) >= 12]
        found += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text or "") if len(m[0]) >= 18]
        found += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text or "") if len(m[0]) >= 16]
        assert [tuple(s) for s in row.base] == sorted(found) == [tuple(s) for s in row.spans]


def test_random_strings_are_secrets_and_names_are_not(spark):
    keys = [base64.b64encode(hashlib.sha256(str(i).encode()).digest()).decode() for i in range(300)]
    docs = documents(spark, [f"see {k} there" for k in keys] + [f"report-final-version-{i}-of-the-annual-summary" for i in range(300)])
    found = secret_scan.find_secrets(docs, secret_scan.random_levels(docs)).where("size(spans) > 0").select("doc_id").collect()
    assert sum(r.doc_id < 300 for r in found) >= 250 and sum(r.doc_id >= 300 for r in found) <= 15


def test_keys_with_a_late_digit_are_found_like_others(spark):
    pick = random.Random(7)
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"
    late = ["".join(pick.choices(letters, k=33)) + "7" + "".join(pick.choices(letters + "0123456789+/", k=30)) for _ in range(200)]
    usual = ["".join(pick.choices(letters + "0123456789+/", k=64)) for _ in range(400)]
    docs = documents(spark, late + usual)
    found = {r.doc_id for r in secret_scan.find_secrets(docs, secret_scan.random_levels(docs)).where("size(spans) > 0").select("doc_id").collect()}
    assert sum(i < 200 for i in found) >= 160 and sum(i >= 200 for i in found) >= 340


def test_text_with_very_many_matches(spark):
    hashes = [hashlib.md5(str(i).encode()).hexdigest() for i in range(30_000)]
    row = secret_scan.find_secrets(documents(spark, [" ".join(hashes)]), {}).first()
    assert [tuple(s) for s in row.base] == [(33 * i, 2, 33 * i + 32) for i in range(30_000)]


def test_near_duplicates_share_a_class(spark):
    texts = [prose(i) for i in range(60)]
    texts += [texts[0] + " tail", "head " + texts[0], texts[1], None, "", "one two", "one two", None]
    docs = documents(spark, texts)
    found = {r.doc_id: (r.class_id, r.n_links, r.n_copies) for r in near_duplicates.near_duplicate_classes(docs).collect()}
    assert [found[i] for i in (0, 60, 61)] == [(0, 2, 0)] * 3 and [found[i] for i in (1, 62)] == [(1, 0, 1)] * 2
    assert [found[i] for i in (63, 64, 67)] == [(i, 0, 0) for i in (63, 64, 67)] and found[66] == (65, 0, 1)
    assert all(found[i] == (i, 0, 0) for i in range(2, 60))
    assert near_duplicates.near_duplicate_classes(docs.limit(0)).count() == 0


def test_copies_that_resemble_only_a_later_original_share_its_class(spark):
    words = prose(1, 400).split()
    copies = [" ".join(words[:at] + [f"other{at + i}" for i in range(30)] + words[at + 30 :]) for at in range(0, 400, 50)]
    docs = documents(spark, [*copies, " ".join(words)])
    found = {r.doc_id: (r.class_id, r.n_links) for r in near_duplicates.near_duplicate_classes(docs).collect()}
    assert found == {i: (0, 1) for i in range(8)} | {8: (0, 8)}


def test_pairs_at_the_threshold_are_linked_and_those_just_below_are_not(spark):
    texts = []
    for seed in range(0, 60, 6):
        words = [prose(seed + i, 49).split() for i in range(6)]
        pairs = [(words[0][:8], words[0][:9]), (words[1][:20], words[1][:24]), (words[2], [*words[2][:24], "other", *words[2][25:]])]
        pairs += [(words[3][:7], words[3][:8]), (words[4][:19], words[4][:23]), (words[5][1:], [*words[5][1:24], "other", *words[5][25:]])]
        texts += [" ".join(text) for pair in pairs for text in pair]
    found = near_duplicates.near_duplicate_classes(documents(spark, texts), recall=0.999999).collect()
    assert {r.doc_id: (r.class_id, r.n_links) for r in found} == {i: (i - i % 2, 1) if i % 12 < 6 else (i, 0) for i in range(120)}


def test_components_follow_long_chains(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(50)] + [(101, 100)], "a long, b long")
    found = {r.node: r.component for r in components.components(links).collect()}
    assert found == {i: 0 for i in range(51)} | {100: 100, 101: 100}


def test_mixture_reaches_its_weights(spark):
    docs = spark.range(20_000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 10 > 0, "big").when(F.col("id") % 20 == 0, "small").alias("source"))
    mixed = mixing.replicate(docs, {"big": 1, "small": 3})
    counts = {r.source: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert set(counts) == {"big", "small"} and abs(counts["big"] - 5000) < 300 and abs(counts["small"] - 15_000) < 600
    assert sorted(map(tuple, mixed.collect())) == sorted(map(tuple, mixing.replicate(docs.repartition(7), {"big": 1, "small": 3}).collect()))
    assert mixing.replicate(docs.limit(0)).count() == 0 and mixing.replicate(docs).where("source is null").count() > 0


def test_rows_without_an_id_are_drawn_on_their_own(spark):
    docs = spark.range(3000).select(F.lit(None).cast("long").alias("doc_id"), F.concat(F.lit("text "), "id").alias("text"), F.lit("web").alias("source"),
                                    *(F.col("id").alias(name) for name in ("_order", "copies", "key", "draws", "row")))
    for seed in range(3):
        mixed = mixing.replicate(docs, seed=seed)
        copies = {r.text: r["count"] for r in mixed.groupBy("text").count().collect()}
        assert abs(sum(copies.values()) - 3000) < 250 and 1700 < len(copies) < 2100
        assert mixed.columns == [*docs.columns, "copy"] and mixed.where("_order <> row or concat('text ', row) <> text").count() == 0


def test_voters_change_what_is_learned():
    votes = np.zeros((1000, 3), bool)
    votes[:100, 0] = votes[:90, 1] = True
    labels = np.where(np.arange(1000) < 100, 1.0, 0.0)
    labels[50:100] = np.nan  # unlabelled, but insulting
    labels[:5] = 0  # mislabelled
    chance = toxicity.posterior_labels(votes, labels)
    assert chance[50:90].min() > 0.8 and chance[5:50].min() > 0.9 and chance[100:].max() < 0.1
    assert toxicity.posterior_labels(votes & False, labels)[50:90].max() < 0.5


def test_toxic_texts_score_high(spark):
    texts = [prose(i) + (" you stupid idiot, what a pathetic loser" if i % 4 == 0 else "") for i in range(400)]
    docs = documents(spark, texts)
    labels = docs.where("doc_id < 300").select("doc_id", (F.col("doc_id") % 4 == 0).cast("int").alias("toxic"))
    model = toxicity.fit(docs, labels)
    scores = {r.doc_id: r.s for r in docs.select("doc_id", toxicity.toxicity_score("text", model).alias("s")).collect()}
    assert all((scores[i] >= 0.5) == (i % 4 == 0) for i in range(400))
    odd = documents(spark, ODD).select(toxicity.toxicity_score("text", model).alias("s")).collect()
    assert all(0 <= r.s < 0.5 for r in odd)
    assert docs.select(toxicity.toxicity_score("text", toxicity.fit(docs, labels.limit(0))).alias("s")).first().s < 0.5


def test_personal_data_equals_a_plain_scan():
    pick = random.Random(3)
    parts = ["a", "@", ".", "1", "25", "6", "00", " ", "-", "+", "(", "é", "_", "300", "12345678", "x.y"]
    for _ in range(30_000):
        text = "".join(pick.choices(parts, k=pick.randrange(25)))
        found = [("email", *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
        found += [("ip", *m.span()) for m in re.finditer(r"[0-9]+(\.[0-9]+){3}", text) if all(int(p) <= 255 for p in m[0].split("."))]
        for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
            digits = re.sub("[^0-9]", "", m[0])
            if 14 <= len(digits) <= 19 and sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0:
                found.append(("card", *m.span()))
        found += [("phone", *m.span()) for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text) if 10 <= len(re.sub("[^0-9]", "", m[0])) <= 15]
        assert personal_data.base_spans(text) == sorted(found, key=lambda s: (s[1], personal_data.KINDS.index(s[0])))


def test_labelers_add_names_and_numbers(spark):
    texts = [f"Dear Mr John Smith, call phone (212) 555-01{i:02d} or a{i}@b.example" for i in range(40)] + [f"order 1234 567 {i:04d} of page 12" for i in range(40)] + ODD
    docs = documents(spark, texts)
    model = personal_data.fit(docs)
    masked = [r.m for r in docs.select("doc_id", personal_data.redact("text", model).alias("m")).orderBy("doc_id").collect()]
    assert masked[0] == "Dear Mr [NAME], call phone [NUMBER] or [EMAIL]" and masked[40:] == texts[40:]
