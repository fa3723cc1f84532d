"""Personal data in texts: fixed patterns, and spans that weak labelers agree on.

E-mail addresses, IP addresses, card numbers and international phone numbers
have patterns and checks of their own. Other candidates (names after a title or
a "name" label, national phone and identity numbers, bank accounts) are put to
regex, gazetteer and context labelers. The pattern of votes is counted over all
documents; expectation-maximisation estimates from these counts how reliable
each labeler is, and a logistic classifier trained on the outcome decides.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_DOTTED = re.compile(r"[0-9]+(?:\.[0-9]+)+")
_DIGITS = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

#: Given names common in the languages handled, as a gazetteer.
GIVEN_NAMES = frozenset("""
James Mary John Patricia Robert Jennifer Michael Linda David Elizabeth William Susan Thomas Sarah Anna Emma
Peter Hans Klaus Jürgen Wolfgang Sabine Monika Petra Andreas Stefan Jean Pierre Marie Michel Philippe Nathalie
Isabelle Sophie Juan José María Carmen Antonio Manuel Francisco Ana Luis Carlos
""".split())
_NAME = re.compile(
    r"\b(?:(?:Mr|Mrs|Ms|Dr|Prof|Herr|Frau|Monsieur|Madame|Señor|Señora)\.? |[Nn]ame: ?|[Nn]ombre: ?|[Nn]om: ?)"
    r"([A-ZÀ-Þ][\w'-]+(?: [A-ZÀ-Þ][\w'-]+){0,2})"
)
_NAME_SIGNS = ("Mr", "Ms", "Dr", "Prof", "Herr", "Frau", "Monsieur", "Madame", "Señor", "ame:", "ombre:", "om:")
_NUMBER = re.compile(r"(?<![\w+.-])\(?[0-9][0-9() .-]{6,30}[0-9](?![\w-])")
_ACCOUNT = re.compile(r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?\b")
_PERSONAL_CONTEXT = re.compile(r"(?i)\b(?:phone|tel|telefon|téléphone|teléfono|mobile|call|fax|ssn|social security|passport|iban|account|konto|compte|cuenta|born|contact|dear)\W{0,4}(?:\w{1,6}\W{1,3})?$")
_OTHER_CONTEXT = re.compile(r"(?i)(?:\b(?:isbn|issn|page|pages|vol|fig|figure|chapter|version|invoice|order|no|nr)\W{0,4}|[$€£] ?)$")
_NATIONAL = re.compile(r"[0-9]{3}-[0-9]{2}-[0-9]{4}|\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}|0[0-9](?:[ .-]?[0-9]{2}){4}")

Span = tuple[str, int, int]
OTHER_KINDS = ("name", "number", "account")
LABELERS = ("pattern", "gazetteer", "personal context", "no other context", "two or more parts")


def base_spans(text: str) -> list[Span]:
    """Spans of the fixed patterns, by start; per kind, leftmost matches that do not overlap."""
    found: list[Span] = []
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            done = domain.end()
            found.append(("email", start, done))
        at = text.find("@", max(at + 1, done))
    for chain in _DOTTED.finditer(text):
        start, parts = chain.start(), chain[0].split(".")
        for i in range(0, len(parts) - 3, 4):
            end = start + len(".".join(parts[i : i + 4]))
            if all(len(part.lstrip("0")) <= 3 and int(part[-3:]) <= 255 for part in parts[i : i + 4]):
                found.append(("ip", start, end))
            start = end + 1
    for run in _DIGITS.finditer(text):
        digits = run[0].replace(" ", "").replace("-", "")
        if 14 <= len(digits) <= 19 and _luhn(digits):
            found.append(("card", *run.span()))
    if "+" in text:
        found += [("phone", *m.span()) for m in _PHONE.finditer(text) if 10 <= sum(map(str.isdigit, m[0])) <= 15]
    return sorted(found, key=lambda span: (span[1], KINDS.index(span[0])))


def _luhn(digits: str) -> bool:
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def candidates(text: str, taken: list[Span]) -> list[tuple[str, int, int, int]]:
    """Other possible spans, none overlapping another or a taken one, each with a bit for every labeler that votes for it."""
    matches = [("name", m, m.span(1)) for m in _NAME.finditer(text)] if any(sign in text for sign in _NAME_SIGNS) else []
    matches += [("account", m, m.span()) for m in _ACCOUNT.finditer(text)]
    matches += [("number", m, m.span()) for m in _NUMBER.finditer(text)]
    found = []
    busy = iter([*sorted((start, end) for _, start, end in taken), (len(text) + 1, len(text) + 1)])
    blocked, last = next(busy), 0
    for kind, match, (start, end) in sorted(matches, key=lambda x: (x[2], x[0])):
        while blocked[1] <= start:
            blocked = next(busy)
        if end > blocked[0] or start < last:
            continue
        before, words = text[max(0, match.start() - 30) : match.start()], text[start:end]
        votes = (
            bool(_NATIONAL.fullmatch(words)) if kind == "number" else kind == "account" and _valid_account(words),
            kind == "name" and words.split()[0] in GIVEN_NAMES,
            kind == "name" or bool(_PERSONAL_CONTEXT.search(before)),
            not _OTHER_CONTEXT.search(before),
            len(re.split(r"[ ().-]+", words)) >= 2,
        )
        found.append((kind, start, end, sum(vote << i for i, vote in enumerate(votes))))
        last = end
    return found


def _valid_account(words: str) -> bool:
    """Whether the check digits of an international bank account number are right."""
    plain = words.replace(" ", "")
    return int("".join(str(int(c, 36)) for c in plain[4:] + plain[:4])) % 97 == 1


class SpanModel(NamedTuple):
    """The probability that a candidate is personal data, by kind and votes."""

    chances: dict[tuple[str, int], float]


def fit_votes(patterns: list[tuple[str, int, int]], rounds: int = 50) -> SpanModel:
    """From the number of candidates of each kind and vote pattern.

    Labelers start out as mostly right; expectation-maximisation revises that.
    The counts of a few pseudo-candidates keep every rate away from 0 and 1.
    """
    if not patterns:
        return SpanModel({})
    votes = np.array([[v >> i & 1 for i in range(len(LABELERS))] for _, v, _ in patterns], float)
    counts = np.array([n for *_, n in patterns], float)
    prior, rates = 0.2, np.array([[0.05, 0.05, 0.1, 0.5, 0.4], [0.6, 0.5, 0.7, 0.95, 0.8]])
    first = rates.copy()
    for _ in range(rounds):
        like = np.exp(votes @ np.log(rates).T + (1 - votes) @ np.log(1 - rates).T) * [1 - prior, prior]
        chance = like[:, 1] / like.sum(1)
        weight = np.stack([(1 - chance) * counts, chance * counts])
        rates = (weight @ votes + 20 * first) / (weight.sum(1, keepdims=True) + 20)
        prior = (weight[1].sum() + 2) / (counts.sum() + 10)
    features = np.column_stack([votes, [[kind == k for k in OTHER_KINDS] for kind, *_ in patterns], np.ones(len(votes))]).astype(float)
    weights, share = np.zeros(features.shape[1]), counts / counts.sum()
    for _ in range(3000):
        weights -= 2 * ((1 / (1 + np.exp(-features @ weights)) - chance) * share @ features + 1e-4 * weights)
    scores = 1 / (1 + np.exp(-features @ weights))
    return SpanModel({(kind, v): float(score) for (kind, v, _), score in zip(patterns, scores)})


def fit(documents: DataFrame, text: str = "text") -> SpanModel:
    """Counts vote patterns over all documents and fits the model to them; there are a few dozen patterns."""

    @F.arrow_udf("array<struct<kind string, votes int>>")
    def look(texts: pa.Array) -> pa.Array:
        rows = []
        for value in texts:
            words = value.as_py() or ""
            rows.append([{"kind": kind, "votes": votes} for kind, _, _, votes in candidates(words, base_spans(words))])
        return pa.array(rows, pa.list_(pa.struct([("kind", pa.string()), ("votes", pa.int32())])))

    counted = documents.select(F.explode(look(text)).alias("c")).groupBy("c.kind", "c.votes").count().orderBy("kind", "votes")
    return fit_votes([tuple(row) for row in counted.collect()])


def all_spans(text: str, model: SpanModel) -> tuple[list[Span], list[Span]]:
    """The spans of the fixed patterns, and these with the accepted candidates."""
    base = base_spans(text)
    more = [(kind, start, end) for kind, start, end, votes in candidates(text, base) if model.chances.get((kind, votes), 0) >= 0.5]
    order = (*KINDS, *OTHER_KINDS)
    return base, sorted(base + more, key=lambda span: (span[1], order.index(span[0])))


def find_spans(text: Column | str, model: SpanModel) -> Column:
    """Struct of `base` and `spans`: arrays of kind, start and end in characters, end exclusive; none in a null text."""
    span = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))

    @F.arrow_udf("base array<struct<kind string, start int, end int>>, spans array<struct<kind string, start int, end int>>")
    def find(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            rows = [all_spans(value.as_py() or "", model) for value in texts]
            columns = [[[dict(zip(("kind", "start", "end"), s)) for s in row[i]] for row in rows] for i in (0, 1)]
            yield pa.StructArray.from_arrays([pa.array(column, span) for column in columns], ["base", "spans"])

    return find(text)


def redact(text: Column | str, model: SpanModel) -> Column:
    """The text with each span replaced by its kind, as in [EMAIL]; overlapping spans become one, named after the first."""

    @F.arrow_udf("string")
    def mask(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array([None if (words := value.as_py()) is None else _masked(words, all_spans(words, model)[1]) for value in texts], pa.string())

    return mask(text)


def _masked(text: str, spans: list[Span]) -> str:
    parts, done = [], 0
    for kind, start, end in spans:
        if start >= done:
            parts += [text[done:start], f"[{kind.upper()}]"]
        done = max(done, end)
    return "".join(parts) + text[done:]


def _listed(spans: str) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data found in every document: counts by kind, a digest to compare runs, and where each span lies."""
    documents = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    found = documents.select("doc_id", find_spans("text", fit(documents)).alias("f")).select("doc_id", "f.*")
    counts = [F.size(F.array_remove(F.transform("base.kind", lambda k: k == kind), False)).cast("long").alias(f"n_{kind}") for kind in KINDS]
    return found.select("doc_id", *counts, F.sha2(_listed("base"), 256).alias("base_sha256"), _listed("spans").alias("spans"))
