"""Secrets in texts: known forms, and strings that pass for random.

Assignments to password-like names, access keys and hexadecimal runs have fixed
patterns. Any other long string of mixed letters and digits is put to a battery
of randomness tests over the alphabet that its encoding implies: chi-squared
uniformity, runs above and below the alphabet's middle, and serial correlation.
Short strings can pass by chance, so the level at which a string counts as
random is set for each encoding and length such that a stated share at most of
the strings reported there is expected to be ordinary text.

All of it is built from Spark's own functions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

KINDS = ("assign", "access", "hex", "random")

_NAMES = "(?i:password|passwd|secret|token|api_?key)"
_ASSIGN = _NAMES + r"""["']?\x20*[:=]\x20*["']?[A-Za-z0-9+/_.=-]+"""
_ASSIGNED = "^" + _NAMES + r"""["']?\x20*[:=]\x20*["']?"""
_ACCESS = "AKIA[A-Z0-9]{14,}"
_HEX = "[0-9a-f]{16,}"
#: Long strings; those without a letter or a digit are then left out.
_LONG = r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}={0,2}"
#: Matches that are placed together, so that a text with very many takes little more than linear time.
_TOGETHER = 128

#: Encodings, narrowest first, with the strings that fit them and their alphabets in order.
ENCODINGS = (
    ("[0-9a-f]+", "0123456789abcdef"),
    ("[0-9A-F]+", "0123456789ABCDEF"),
    ("[A-Z2-7]+", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"),
    ("[A-Z0-9]+", "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ"),
    ("[a-z0-9]+", "0123456789abcdefghijklmnopqrstuvwxyz"),
    (".+", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_-"),
)
#: Share of the reported random strings that may be ordinary text.
FALSE_SHARE = 0.05
#: Levels at which a string can count as random.
LEVELS = 20


def _matches(text: Column, pattern: str) -> Column:
    """Leftmost matches that do not overlap: words, start and end in characters, end exclusive.

    The pieces between the matches tell where each one lies.
    """
    words, gaps = F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.split(text, pattern, -1)
    match_type = "array<struct<words: string, start: int, end: int>>"

    def begin(at: Column, element: str) -> Column:
        return F.struct(at.alias("at"), F.array().cast(element).alias("found"))

    def add(state: Column, pair: Column) -> Column:
        start = state["at"] + F.length(pair["gap"])
        end = start + F.length(pair["words"])
        match = F.struct(pair["words"].alias("words"), start.alias("start"), end.alias("end"))
        return F.struct(end.alias("at"), F.concat(state["found"], F.array(match)).alias("found"))

    def add_all(state: Column, some: Column) -> Column:
        placed = F.array(F.aggregate(some, begin(state["at"], match_type), add))  # bound to a name by transform, so that it is found once
        return F.transform(placed, lambda p: F.struct(p["at"].alias("at"), F.concat(state["found"], F.array(p["found"])).alias("found")))[0]

    pairs = F.zip_with(words, F.slice(gaps, 1, F.size(words)), lambda w, g: F.struct(w.alias("words"), g.alias("gap")))
    parts = F.transform(F.array(pairs), lambda all_pairs: F.transform(
        F.sequence(F.lit(0), F.floor((F.size(all_pairs) - 1) / _TOGETHER).cast("int")), lambda i: F.slice(all_pairs, i * _TOGETHER + 1, _TOGETHER)))[0]
    found = F.flatten(F.aggregate(parts, begin(F.lit(0), f"array<{match_type}>"), add_all)["found"])
    return F.when(text.rlike(pattern), found).otherwise(F.array().cast(match_type))


def _spans(kind: str, matches: Column) -> Column:
    return F.transform(matches, lambda m: F.struct(m["start"].alias("start"), F.lit(KINDS.index(kind)).alias("kind"), m["end"].alias("end")))


def base_spans(text: Column) -> Column:
    """Spans of the fixed patterns, by start, then kind."""
    assigned = F.filter(_matches(text, _ASSIGN), lambda m: F.length(F.regexp_replace(m["words"], _ASSIGNED, "")) >= 12)
    return F.array_sort(F.concat(_spans("assign", assigned), _spans("access", _matches(text, _ACCESS)), _spans("hex", _matches(text, _HEX))))


def _tail(z: Column) -> Column:
    """Probability that a standard normal variable exceeds z (logistic approximation, within 0.0002)."""
    return 1 / (1 + F.exp(1.5976 * z + 0.07056 * z * z * z))


def _by_encoding(encoding: Column, values: list) -> Column:
    return F.element_at(F.array(*map(F.lit, values)), encoding + 1)


def random_candidates(text: Column) -> Column:
    """Long mixed strings with their group (encoding and length) and the level to which they pass for random.

    The level is that of the least likely of the three tests, times three, in
    steps of 1 / LEVELS.
    """
    sizes = [len(alphabet) for _, alphabet in ENCODINGS]

    def encode(m: Column) -> Column:
        plain = F.regexp_replace(m["words"], "=+$", "")
        encoding = reduce(lambda rest, i: F.when(plain.rlike(f"^{ENCODINGS[i][0]}$"), i).otherwise(rest), reversed(range(len(ENCODINGS) - 1)), F.lit(len(ENCODINGS) - 1))
        return F.struct(m["start"].alias("start"), m["end"].alias("end"), plain.alias("plain"), encoding.alias("encoding"))

    def number(m: Column) -> Column:
        alphabet = _by_encoding(m["encoding"], [a for _, a in ENCODINGS])
        values = F.transform(F.split(m["plain"], ""), lambda c: F.instr(alphabet, c).cast("double"))
        return F.struct(m["start"].alias("start"), m["end"].alias("end"), m["encoding"].alias("encoding"), F.filter(values, lambda v: v > 0).alias("values"))

    def measure(m: Column) -> Column:
        values, size = m["values"], _by_encoding(m["encoding"], sizes).cast("double")
        n = F.size(values).cast("double")
        squares = F.aggregate(F.array_distinct(values), F.lit(0.0), lambda s, v: s + F.pow(F.size(F.filter(values, lambda x: x == v)), F.lit(2)))
        pairs = F.zip_with(F.slice(values, 1, F.size(values) - 1), F.slice(values, 2, F.size(values) - 1), lambda a, b: F.struct(a.alias("a"), b.alias("b")))
        middle = (size + 1) / 2
        high = F.size(F.filter(values, lambda v: v > middle)).cast("double")
        turns = F.size(F.filter(pairs, lambda p: (p["a"] > middle) != (p["b"] > middle))).cast("double")
        together = F.aggregate(pairs, F.lit(0.0), lambda s, p: s + (p["a"] - middle) * (p["b"] - middle))
        return F.struct(
            m["start"].alias("start"), m["end"].alias("end"), m["encoding"].alias("encoding"), n.alias("n"), size.alias("size"),
            (squares * size / n - n).alias("uneven"), high.alias("high"), turns.alias("turns"), together.alias("together"),
        )

    def judge(m: Column) -> Column:
        n, free = m["n"], m["size"] - 1
        uneven = (F.cbrt(m["uneven"] / free) - (1 - 2 / (9 * free))) / F.sqrt(2 / (9 * free))
        both = 2 * m["high"] * (n - m["high"]) / n
        spread = F.sqrt(F.greatest(F.lit(0.01), both * (both - 1) / (n - 1)))
        runs = F.when(both > 0, F.abs(m["turns"] - both) / spread).otherwise(F.sqrt(n))
        serial = F.abs(m["together"]) / ((m["size"] * m["size"] - 1) / 12 * F.sqrt(n - 1))
        level = F.least(F.lit(1.0), 3 * F.least(_tail(uneven), 2 * _tail(runs), 2 * _tail(serial)))
        band = F.least(F.lit(7), F.floor(F.log2(n / 20) * 2)).cast("int")
        return F.struct(m["start"].alias("start"), m["end"].alias("end"), (m["encoding"] * 8 + F.greatest(F.lit(0), band)).alias("group"), F.floor(level * (LEVELS - 1)).cast("int").alias("level"))

    found = F.filter(_matches(text, _LONG), lambda m: m["words"].rlike("[0-9]") & m["words"].rlike("[A-Za-z]"))
    for step in (encode, number, measure, judge):
        found = F.transform(found, step)
    return found


def random_levels(documents: DataFrame, text: str = "text", false_share: float = FALSE_SHARE) -> dict[int, int]:
    """Per group the lowest level that counts as random, from the levels of all strings in the corpus.

    Random strings spread evenly over the levels, others crowd at the lowest.
    The upper half therefore tells how many random strings a group has, and
    what a cut lets through beyond their share is ordinary text.
    """
    counted = documents.select(F.explode(random_candidates(F.col(text))).alias("c")).groupBy("c.group", "c.level").count().collect()
    levels = {}
    for group in {row.group for row in counted}:
        counts = [sum(row["count"] for row in counted if (row.group, row.level) == (group, level)) for level in range(LEVELS)]
        each = sum(counts[LEVELS // 2 :]) / (LEVELS - LEVELS // 2)
        for level in range(1, LEVELS):  # the lowest level fails a test outright
            passed = sum(counts[level:])
            if passed and passed - each * (LEVELS - level) <= false_share * passed:
                levels[group] = level
                break
    return levels


def find_secrets(documents: DataFrame, levels: dict[int, int], text: str = "text") -> DataFrame:
    """Adds `base` and `spans`, arrays of start, kind (its place in KINDS) and end; columns of these names are replaced.

    Random strings that overlap a span of a fixed pattern are left out. A null
    or empty text has no spans.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    found = documents.withColumns({"base": base_spans(whole), "spans": random_candidates(whole)})
    lowest = F.create_map(*(F.lit(x) for pair in levels.items() for x in pair)) if levels else None
    accepted = F.filter("spans", lambda c: c["level"] >= F.coalesce(lowest[c["group"]], F.lit(LEVELS))) if levels else F.slice("spans", 1, 0)
    new = F.filter(accepted, lambda c: ~F.exists("base", lambda b: (b["start"] < c["end"]) & (c["start"] < b["end"])))
    return found.withColumn("spans", F.array_sort(F.concat("base", _spans("random", new))))


def _listed(spans: str) -> Column:
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.element_at(names, s["kind"] + 1), s["start"].cast("string"), s["end"].cast("string"))), ",")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets found in every document: counts by kind, a digest to compare runs, and where each span lies."""
    documents = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    found = find_secrets(documents, random_levels(documents))
    counts = [F.size(F.filter("base", lambda s: s["kind"] == F.lit(KINDS.index(kind)))).cast("long").alias(f"n_{kind}") for kind in KINDS[:3]]
    return found.select("doc_id", *counts, F.sha2(_listed("base"), 256).alias("base_sha256"), _listed("spans").alias("spans"))
