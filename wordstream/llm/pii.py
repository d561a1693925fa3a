"""Personal data in text: patterns propose spans, checksums confirm them,
words nearby adjust how sure a finding is."""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordstream.llm.common import read

KINDS = ("email", "ip", "card", "phone", "iban", "ssn")
BASE = KINDS[:4]
#: How sure a confirmed pattern is by itself, and what is needed to report it.
SURE = {"email": 0.9, "ip": 0.7, "card": 0.8, "phone": 0.7, "iban": 0.9, "ssn": 0.4}
REPORTED = 0.5
#: Words within NEAR characters before a span that speak for or against its kind.
NEAR = 40
FOR = {"email": ("mail", "contact"), "ip": ("ip", "host", "address"), "card": ("card", "visa", "credit"),
       "phone": ("phone", "call", "tel", "mobile"), "iban": ("iban", "account", "bank"),
       "ssn": ("ssn", "social security", "tax id")}
AGAINST = ("version", "order no", "isbn", "serial", "example")

LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
# A first digit must begin its run of digits: a later start fails where the first did.
DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
DOTTED = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
DIGITS = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
IBAN = re.compile(r"\b[A-Z]{2}[0-9]{2}")
#: Length of an account code and the countries that use it.
IBAN_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "AO CV GW LY MZ PT ST", 26: "DZ IR IS TR", 27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD",
    28: "AL AZ BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG", 29: "BR EG PS QA UA", 30: "JO KW MU YE",
    31: "MT SC", 32: "LC", 33: "RU"}
#: What follows the first four characters, by country; others may have any length.
IBAN_REST = {country: re.compile(rf"(?: ?[A-Z0-9]){{{length - 4}}}\b")
             for length, countries in IBAN_LENGTHS.items() for country in countries.split()}
ANY_REST = re.compile(r"(?: ?[A-Z0-9]){11,30}\b")
SSN = re.compile(r"\b[0-9]{3}-[0-9]{2}-[0-9]{4}\b")


def luhn(digits: str) -> bool:
    """Whether the last digit is the check digit of a card number."""
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def mod97(code: str) -> bool:
    """Whether an account code, its first four characters moved last, leaves 1."""
    code = code.replace(" ", "")
    return int("".join(str(int(c, 36)) for c in code[4:] + code[:4])) % 97 == 1


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses from left to right; each '@' is looked at once, so a long run
    of letters without one costs nothing."""
    done, at = 0, text.find("@")
    while at >= 0:
        head = text[done:at]
        start = done + len(head.rstrip(LOCAL))
        found = DOMAIN.match(text, at) if start < at else None
        if found:
            yield start, found.end()
        done = found.end() if found else at + 1
        at = text.find("@", done)


def _ibans(text: str) -> Iterator[tuple[int, int]]:
    """Account codes, each as long as its country has them: capitals or digits
    that follow belong to the next word."""
    done = 0
    for m in IBAN.finditer(text):
        rest = IBAN_REST.get(m[0][:2], ANY_REST).match(text, m.end()) if m.start() >= done else None
        if rest and mod97(text[m.start():rest.end()]):
            done = rest.end()
            yield m.start(), done


def _small(part: str) -> bool:
    part = part.lstrip("0")
    return len(part) < 4 and int(part or 0) <= 255


def candidates(text: str) -> Iterator[tuple[str, int, int]]:
    """Confirmed spans ``(kind, start, end)``, kind by kind, in code points."""
    for start, end in _emails(text):
        yield "email", start, end
    for m in DOTTED.finditer(text):
        if all(map(_small, m[0].split("."))):
            yield "ip", *m.span()
    for m in DIGITS.finditer(text):
        if m.end() - m.start() >= 13:
            digits = m[0].replace(" ", "").replace("-", "")
            if 13 <= len(digits) <= 19 and luhn(digits):
                yield "card", *m.span()
    for m in PHONE.finditer(text):
        if 9 <= sum(map(str.isdigit, m[0])) <= 15:
            yield "phone", *m.span()
    for start, end in _ibans(text):
        yield "iban", start, end
    for m in SSN.finditer(text):
        yield "ssn", *m.span()


def find_personal_data(text: str | None) -> list[tuple[str, int, int, float]]:
    """Spans ``(kind, start, end, score)`` of a text; null and empty have none.

    Confirmed spans of the base kinds are always reported, with their score;
    the others only where the score reaches ``REPORTED``.
    """
    found = []
    for kind, start, end in candidates(text or ""):
        near = text[max(0, start - NEAR):start].lower()
        score = SURE[kind] + 0.2 * any(w in near for w in FOR[kind]) - 0.2 * any(w in near for w in AGAINST)
        if kind in BASE or score >= REPORTED:
            found.append((kind, start, end, round(min(max(score, 0.0), 1.0), 2)))
    return found


def personal_data(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: ``id`` and ``spans``, an array of kind, start, end
    (code points, end exclusive) and score."""
    id_type = docs.schema[doc_id].dataType.simpleString()

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            spans = [[dict(zip(("kind", "start", "end", "score"), s)) for s in find_personal_data(t)]
                     for t in batch["text"]]
            yield pd.DataFrame({"id": batch["id"], "spans": spans})

    rows = docs.select(F.col(doc_id).alias("id"), F.coalesce(text, F.lit("")).alias("text"))
    return rows.mapInPandas(
        scan, f"id {id_type}, spans array<struct<kind:string,start:int,end:int,score:double>>")


def personal_data_report(spark: SparkSession, folder: str) -> DataFrame:
    """All documents with counts and positions of the personal data in them."""
    found = personal_data(read(spark, folder, "documents"))
    of = lambda kind: F.filter("spans", lambda s: s["kind"] == kind)
    line = lambda kinds: F.array_join(F.transform(
        F.filter("spans", lambda s: s["kind"].isin(*kinds)),
        lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
    return found.select(F.col("id").alias("doc_id"),
                        *[F.size(of(k)).cast("long").alias(f"n_{k}") for k in BASE],
                        F.sha2(line(BASE), 256).alias("base_sha256"), line(KINDS).alias("spans"),
                        F.aggregate("spans", F.lit(0.0), lambda a, s: F.greatest(a, s["score"])).alias("top_score"))
