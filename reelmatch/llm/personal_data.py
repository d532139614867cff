"""Personal data in texts: patterns propose spans, validators confirm them.

Mail addresses, IPv4 addresses, card numbers (12 to 19 digits passing the
Luhn check) and phone numbers are reported wherever they are valid.  Two
kinds whose shape alone says little are scored as well: account numbers
(IBAN, mod-97) and national ids (three, two and four digits).  Words near a
span raise or lower its score, and a span of those two kinds is reported from
``LEAST_SCORE`` on.

Matches are leftmost and do not overlap within a kind; a match that fails its
validator is dropped and its characters are not tried again, except for account
numbers, which end where their country's length says.  Positions count
code points, ends exclusive.  A null or empty text has no spans.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from reelmatch.llm.tables import read_corpus_table, ship_package

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "iban", "national_id")

LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
# A run of digits is tried from its first digit only: later ones fail alike.
IP = re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
# Countries by the length of their account numbers.
IBAN_COUNTRIES = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK",
    21: "CH HR LI LV", 22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "AO CV GW LY MZ PT ST", 26: "DZ IR IS TR",
    27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD",
    28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG", 29: "BR EG PS QA UA",
    30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU",
}
IBAN = re.compile(
    r"\b(?=[A-Z]{2}[0-9]{2})(?=((?:%s)\b))"
    % "|".join(
        rf"(?:{countries.replace(' ', '|')})[0-9]{{2}}(?:\x20?[A-Z0-9]{{4}}){{{length // 4 - 1}}}"
        + rf"\x20?[A-Z0-9]{{{length % 4}}}" * (length % 4 > 0)
        for length, countries in IBAN_COUNTRIES.items()
    )
)
NATIONAL_ID = re.compile(r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])")
DIGIT = re.compile(r"[0-9]")
NOT_DIGIT = re.compile(r"[^0-9]")

# Score of a valid span with no telling words near it.
START_SCORES = {"email": 0.9, "ip": 0.6, "card": 0.7, "phone": 0.6, "iban": 0.8, "national_id": 0.3}
CONTEXT = {
    "email": re.compile(r"\b(e-?mail|contact|correo|courriel)\b", re.I),
    "ip": re.compile(r"\b(ip|host|server|address|adresse)\b", re.I),
    "card": re.compile(r"\b(card|visa|credit|tarjeta|carte|karte)\b", re.I),
    "phone": re.compile(r"\b(phone|call|tel|mobile|telefon|teléfono|téléphone)\b", re.I),
    "iban": re.compile(r"\b(iban|account|bank|konto|cuenta|compte)\b", re.I),
    "national_id": re.compile(r"\b(ssn|social security|national id|identity)\b", re.I),
}
AGAINST = re.compile(r"\b(example|sample|version|isbn|order|invoice|part)\b", re.I)
CONTEXT_CHARS = 40
CONTEXT_WEIGHT = 0.3
LEAST_SCORE = 0.5


def passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def passes_mod97(account: str) -> bool:
    account = account.replace(" ", "")
    return int("".join(str(int(c, 36)) for c in account[4:] + account[:4])) % 97 == 1


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Spans of ``[A-Za-z0-9._%+-]+@`` and a domain with a dot, found from each @ outwards."""
    free, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in LOCAL_PART:
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            free = domain.end()
            yield start, free
        else:
            free = at + 1
        at = text.find("@", max(free, at + 1))


def accounts(text: str) -> Iterator[tuple[int, int]]:
    """Spans of valid account numbers; one that fails does not hide another that begins in it."""
    free = 0
    for match in IBAN.finditer(text):
        if match.start() >= free and passes_mod97(match[1]):
            free = match.end(1)
            yield match.span(1)


def _valid(kind: str, found: str) -> bool:
    if kind == "ip":
        return all(len(part.lstrip("0")) <= 3 and int(part[-4:]) <= 255 for part in found.split("."))
    digits = NOT_DIGIT.sub("", found)
    if kind == "card":
        return 12 <= len(digits) <= 19 and passes_luhn(digits)
    if kind == "phone":
        return 9 <= len(digits) <= 15
    return digits[:3] not in ("000", "666") and digits[0] != "9"


def score(text: str, kind: str, start: int, end: int) -> float:
    """How sure a valid span is, given the words around it."""
    near = f"{text[max(0, start - CONTEXT_CHARS) : start]} {text[end : end + CONTEXT_CHARS]}"
    points = START_SCORES[kind]
    points += CONTEXT_WEIGHT * bool(CONTEXT[kind].search(near))
    points -= CONTEXT_WEIGHT * bool(AGAINST.search(near))
    return round(min(1.0, max(0.0, points)), 2)


def personal_spans(text: str | None) -> list[tuple[int, int, str, float]]:
    """(start, end, kind, score) of all spans, by start and then in the order of KINDS."""
    text = text or ""
    found = [(start, end, "email") for start, end in emails(text)] if "@" in text else []
    if DIGIT.search(text):
        for kind, pattern in (("ip", IP), ("card", CARD), ("phone", PHONE), ("national_id", NATIONAL_ID)):
            found += [(*m.span(), kind) for m in pattern.finditer(text) if _valid(kind, m[0])]
        found += [(start, end, "iban") for start, end in accounts(text)]
    found.sort(key=lambda span: (span[0], KINDS.index(span[2])))
    scored = [(start, end, kind, score(text, kind, start, end)) for start, end, kind in found]
    return [span for span in scored if span[2] in BASE_KINDS or span[3] >= LEAST_SCORE]


def _written(spans: list[tuple]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for start, end, kind, _ in spans)


def find_personal_data(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs``: doc_id, counts per base kind, spans and their scores.

    ``base_sha256`` digests the spans of the four base kinds, written like
    ``spans``: kind:start:end, comma-joined.
    """
    ship_package(docs.sparkSession)

    def scan(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            spans = [personal_spans(text) for text in frame["text"]]
            base = [[span for span in each if span[2] in BASE_KINDS] for each in spans]
            yield pd.DataFrame(
                {"doc_id": frame["doc_id"]}
                | {f"n_{kind}": [sum(span[2] == kind for span in each) for each in spans] for kind in BASE_KINDS}
                | {
                    "base_sha256": [hashlib.sha256(_written(each).encode()).hexdigest() for each in base],
                    "spans": [_written(each) for each in spans],
                    "scores": [[span[3] for span in each] for each in spans],
                }
            )

    counts = ", ".join(f"n_{kind} long" for kind in BASE_KINDS)
    schema = f"doc_id long, {counts}, base_sha256 string, spans string, scores array<double>"
    return docs.select("doc_id", "text").mapInPandas(scan, schema)


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document."""
    return find_personal_data(read_corpus_table(spark, folder, "documents"))
