"""Exact duplicates, phrases and hard negatives against brute force.

All texts, vectors and labels here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from gainsledger.llm import exact_duplicates, hard_negatives, phrases


def test_index_keeps_what_a_dictionary_keeps():
    rng, index, known = np.random.default_rng(5), exact_duplicates.DigestIndex(4), {}
    keys = rng.integers(0, 2**64, (3000, 4), dtype=np.uint64)
    keys[:50, 1] = keys[0, 1]  # one mark
    keys[:9, :2] = keys[0, :2]  # and one pair of buckets, more than both hold
    keys = keys[8:]
    for _ in range(60):
        chosen = rng.integers(0, len(keys), 200)
        if rng.random() < 0.7:
            ids, copies = rng.integers(0, 10**6, 200), rng.integers(1, 4, 200)
            index.add(keys[chosen], ids, ids * 2, copies)
            for k, i, c in zip(chosen.tolist(), ids.tolist(), copies.tolist()):
                old = known.get(k, (i, 0))
                known[k] = min(old[0], i), old[1] + c
        else:
            index.remove(keys[chosen])
            for k in chosen.tolist():
                known.pop(k, None)
        assert len(index) == len(known)
    slots = index.find(keys)
    assert {k for k, s in enumerate(slots) if s >= 0} == set(known)
    entries = index.entries[slots[list(known)]]
    assert list(zip(index.ids[entries], index.copies[entries])) == list(known.values())


ODD = [None, "", "a b", "a \t\n b", " a b", "é", "word " * 30_000, "word\n" * 30_000, "x" * 60_000]


@pytest.mark.parametrize("live, hot", [(200_000, 10_000), (40, 10_000), (40, 1)])
def test_copies_of_every_text(spark, monkeypatch, live, hot):
    monkeypatch.setattr(exact_duplicates, "LIVE_DIGESTS", live)
    monkeypatch.setattr(exact_duplicates, "HOT_SHARE", hot)
    rng = random.Random(1)
    texts = ODD + [f"text {rng.randrange(400)}" for _ in range(1500)] + ["common"] * 1100
    ids = list(range(len(texts)))
    rng.shuffle(ids)
    ids[:2] = None, None
    rows = list(zip(ids, texts, ["clash"] * len(ids))) + [(ids[50], texts[50], "repeated row"), (None, "no id", ""), (None, "no id", "")]
    found = exact_duplicates.exact_duplicates(spark.createDataFrame(rows, "doc_id long, text string, digest string").repartition(5)).collect()
    groups = defaultdict(list)
    for i, text, _ in rows:
        groups[hashlib.sha256(re.sub(r"[\x20\x09-\x0D]+", " ", text or "").encode()).hexdigest()].append(i)
    expected = Counter((i, min((x for x in g if x is not None), default=None), len(g), key) for key, g in groups.items() for i in g)
    assert Counter((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in found) == expected
    kept = [r for r in found if r.kept]
    assert sorted(r.text_sha256 for r in kept) == sorted(groups) and all(r.doc_id == r.keep_id for r in kept)


def test_no_documents(spark):
    none = spark.createDataFrame([], "doc_id long, text string, lang string")
    assert exact_duplicates.exact_duplicates(none).count() == 0
    assert phrases.collocations(none).count() == 0


def strongest(rows: list[tuple], min_count: int, top: int) -> list[tuple]:
    seen, n = defaultdict(Counter), Counter()
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    for lang, text in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(lower)):
            words = [w for w in re.split(r"[ \t]+", piece) if w]
            n[lang or "und"] += len(words)
            seen[lang or "und"].update(tuple(words[i : i + k]) for k in (1, 2, 3) for i in range(len(words) - k + 1))
    out = []
    for lang, f in seen.items():
        often = {p: a for p, a in f.items() if len(p) > 1 and a >= min_count}
        covered = {q for p, a in often.items() if len(p) == 3 for q in (p[:2], p[1:]) if 2 * a >= f[q]}
        scored = []
        for p, a in often.items():
            score, k = min((10**6 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            if p not in covered:
                scored.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, rank, p.decode(), -a, l, r, n[lang], -s) for rank, (s, a, p, l, r) in enumerate(sorted(scored)[:top], 1)]
    return sorted(out)


@pytest.mark.parametrize("block, bits", [(2 << 20, 1 << 27), (500, 1 << 16)])
def test_phrases_equal_a_plain_count(spark, monkeypatch, block, bits):
    monkeypatch.setattr(phrases, "BLOCK_BYTES", block)
    monkeypatch.setattr(phrases, "MOST_BITS", bits)
    rng = random.Random(2)
    words = ["New", "york", "city", "é", "x-y", "ÀB", "a\x00", "the", "of", "\xa0"]
    texts = ["".join(rng.choice(words) + rng.choice([" ", " ", "  ", "\t", ", ", "\n"]) for _ in range(rng.randrange(90))) for _ in range(150)]
    texts += [None, "", " .. ", "new york city " * 3000, "y" * 50_000]
    rows = [(rng.choice(["en", "fr", None]), t) for t in texts]
    found = phrases.collocations(spark.createDataFrame(rows, "lang string, text string"), min_count=12, top=60)
    assert sorted(map(tuple, found.collect())) == strongest(rows, 12, 60)


def test_phrases_store_the_words_once(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(phrases, "scratch_folder", lambda spark, purpose: f"{tmp_path}/{purpose}")
    rng = random.Random(5)
    rows = [("en", " ".join(f"new york city {rng.getrandbits(64):x}" for _ in range(500))) for _ in range(40)]
    assert phrases.collocations(spark.createDataFrame(rows, "lang string, text string")).first().phrase == "new york city"
    sizes = [sum(f.stat().st_size for f in folder.rglob("*.parquet")) for folder in (tmp_path / "phrases").iterdir()]
    assert sum(sizes) < 1.5 * max(sizes)


def hardest(rows: list[tuple]) -> list[tuple]:
    ids, labels = np.array([r[0] for r in rows]), np.array([r[2] for r in rows])
    whole = np.floor(np.array([r[1] for r in rows]) * 256).astype(np.int64)
    out = []
    for i in np.flatnonzero(ids % 10 == 0):
        scores = whole @ whole[i]
        order = np.lexsort((ids, -scores))
        for p in [j for j in order if labels[j] == labels[i] and j != i][:5]:
            fit = [j for j in order if labels[j] != labels[i] and 30 * scores[p] <= 100 * scores[j] <= 90 * scores[p]][:10]
            out += [tuple(map(int, (ids[i], ids[p], rank, ids[j], scores[p], scores[j]))) for rank, j in enumerate(fit, 1)]
    return sorted(out)


@pytest.mark.parametrize("tree, block", [(20_000, 2000), (150, 7)])
def test_hard_negatives_equal_a_full_comparison(spark, monkeypatch, tree, block):
    monkeypatch.setattr(hard_negatives, "TREE_ROWS", tree)
    monkeypatch.setattr(hard_negatives, "ANCHOR_ROWS", block)
    rng = np.random.default_rng(3)
    vectors = rng.normal(0.1, 0.4, (900, 6))
    vectors[300:600] = vectors[0]  # a common vector, so many ties
    vectors[600:620] = 0
    rows = [(i, v.tolist(), int(i * 7 % 5)) for i, v in enumerate(vectors)]
    odd = [(None, rows[0][1], 1), (1000, None, 1), (1010, [1.0, None] * 3, 1), (1020, [1.0, float("nan")] * 3, 1),
           (1030, [float("inf")] * 6, 1), (1040, [9.0], 1), (1050, [9.0] * 6, None), rows[10]]
    found = hard_negatives.hard_negatives(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int"), F.col("vec_id") % 10 == 0)
    assert sorted(map(tuple, found.collect())) == hardest(rows)


def test_no_vectors(spark):
    none = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    assert hard_negatives.hard_negatives(none, F.col("vec_id") % 10 == 0).count() == 0
