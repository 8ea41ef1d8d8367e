"""Personal data in texts: e-mail and IP addresses, card, phone and account numbers.

Regular expressions propose spans and checksums (Luhn for cards, mod 97 for bank
accounts) confirm them. A span's score starts from its pattern and its checksum,
and words near it raise or lower it: "call" before a number speaks for a phone,
"order" against one.

Plain spans follow wide patterns and always count. A wide pattern takes in whatever
digits follow a number, and then fits nothing ("+1 (509) 555-6973 190.137.2.5").
Found spans come from narrow patterns beside them and count from `LEAST_SCORE` on.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone", "iban")
SPANS = "array<struct<kind: string, start: int, end: int, score: double, plain: boolean>>"

#: What the patterns alone are worth, what a checksum adds and what words nearby add or take.
PATTERN_SCORE = {"email": 0.9, "ip": 0.7, "card": 0.3, "phone": 0.6, "iban": 0.3}
CHECKSUM_SCORE, CONTEXT_SCORE, LEAST_SCORE = 0.5, 0.3, 0.6
#: A phone number without a country code needs a word that speaks for it.
LOCAL_PHONE_SCORE = 0.4
#: Characters before and after a span in which words count.
BEFORE, AFTER = 40, 15
#: Words that speak for a kind and against it, in English, German, French and Spanish.
CONTEXT = {
    "email": ("mail email e-mail contact kontakt correo courriel", "example"),
    "ip": ("ip host server address adresse dirección login", "version release chapter section"),
    "card": ("card visa mastercard amex credit debit karte carte tarjeta payment", "isbn order token serial tracking"),
    "phone": ("phone tel call mobile fax telefon anruf téléphone appel teléfono llamar", "isbn order invoice serial id"),
    "iban": ("iban account bank konto compte cuenta transfer", "serial token"),
}
CONTEXT = {kind: tuple(frozenset(words.split()) for words in sides) for kind, sides in CONTEXT.items()}
#: Characters of a bank account number by country.
IBAN_LENGTH = {
    "AT": 20, "BE": 16, "BG": 22, "CH": 21, "CY": 28, "CZ": 24, "DE": 22, "DK": 18, "EE": 20, "ES": 24, "FI": 18,
    "FR": 27, "GB": 22, "GR": 27, "HR": 21, "HU": 28, "IE": 22, "IS": 26, "IT": 27, "LI": 21, "LT": 20, "LU": 20,
    "LV": 21, "MC": 27, "MT": 31, "NL": 18, "NO": 15, "PL": 28, "PT": 25, "RO": 24, "SE": 24, "SI": 19, "SK": 24,
}

LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
IP = re.compile(r"(?<![0-9])([0-9]++)\.([0-9]++)\.([0-9]++)\.([0-9]++)")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

NARROW_CARD = re.compile(
    r"(?<![0-9])(?:[0-9]{14,19}|[0-9]{4}([ -])[0-9]{4}\1[0-9]{4}\1[0-9]{4}|[0-9]{4}([ -])[0-9]{6}\2[0-9]{4,5})(?![0-9])"
)
NARROW_PHONE = re.compile(r"\+[0-9]{1,3}[ .-]?(?:\([0-9]{2,4}\)|[0-9]{2,4})(?:[ .-]?[0-9]{3,4}){2}(?![0-9])")
LOCAL_PHONE = re.compile(r"(?<![\w+.-])(?<!\+[0-9] )(?:\([0-9]{3,4}\) ?|[0-9]{3,4}[ .-])[0-9]{3,4}[ .-][0-9]{4}(?![\w-])")
IBAN = re.compile(r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?=[ ]?[A-Z0-9])")
IBAN_REST = {n: re.compile(rf"(?:[ ]?[A-Z0-9]){{{n - 4}}}(?![A-Za-z0-9])") for n in set(IBAN_LENGTH.values())}


class Span(NamedTuple):
    kind: str
    start: int
    end: int
    score: float
    plain: bool


def passes_luhn(number: str) -> bool:
    """Whether the digits in `number` pass the checksum of payment cards."""
    digits = [int(x) for x in number if x.isdigit()][::-1]
    return (sum(digits[::2]) + sum(2 * x - 9 * (x > 4) for x in digits[1::2])) % 10 == 0


def passes_mod97(account: str) -> bool:
    """Whether a bank account number leaves 1 when its letters count as 10 to 35."""
    compact = account.replace(" ", "")
    return int("".join(str(int(x, 36)) for x in compact[4:] + compact[:4])) % 97 == 1


def _digits(text: str) -> int:
    return sum(x.isdigit() for x in text)


def _plain(text: str) -> Iterator[tuple[str, int, int]]:
    """Spans of the wide patterns, from left to right for each kind."""
    # An address is looked for around its @, so that long stretches without one cost nothing.
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in LOCAL_PART:
            start -= 1
        if start < at and (domain := DOMAIN.match(text, at + 1)):
            end = domain.end()
            yield "email", start, end
        at = text.find("@", at + 1)
    for found in IP.finditer(text):
        if all(len(part) <= 3 and int(part) <= 255 for part in (x.lstrip("0") or "0" for x in found.groups())):
            yield "ip", *found.span()
    for found in CARD.finditer(text):
        if found.end() - found.start() >= 14 and 14 <= _digits(found[0]) <= 19 and passes_luhn(found[0]):
            yield "card", *found.span()
    for found in PHONE.finditer(text) if "+" in text else ():
        if 10 <= _digits(found[0]) <= 15:
            yield "phone", *found.span()


def _narrow(text: str) -> Iterator[tuple[str, int, int, float]]:
    """Spans of the narrow patterns that their checksums confirm, with scores."""
    for found in NARROW_CARD.finditer(text):
        if passes_luhn(found[0]):
            yield "card", *found.span(), PATTERN_SCORE["card"] + CHECKSUM_SCORE
    for found in NARROW_PHONE.finditer(text) if "+" in text else ():
        if 10 <= _digits(found[0]) <= 15:
            yield "phone", *found.span(), PATTERN_SCORE["phone"]
    for found in LOCAL_PHONE.finditer(text):
        yield "phone", *found.span(), LOCAL_PHONE_SCORE
    for found in IBAN.finditer(text):
        rest = IBAN_REST.get(IBAN_LENGTH.get(found[0][:2], 0))
        if rest and (rest := rest.match(text, found.end())) and passes_mod97(found[0] + rest[0]):
            yield "iban", found.start(), rest.end(), PATTERN_SCORE["iban"] + CHECKSUM_SCORE


def _context(kind: str, text: str, start: int, end: int) -> float:
    """What the words around a span add to its score."""
    near = f"{text[max(0, start - BEFORE):start]} {text[end:end + AFTER]}".lower()
    words = set(re.findall(r"[^\W\d_]+(?:-[^\W\d_]+)*", near))
    speaks_for, against = CONTEXT[kind]
    return CONTEXT_SCORE * (bool(words & speaks_for) - bool(words & against))


def find_spans(text: str | None) -> list[Span]:
    """Personal data in a text by start, kind and end, in code points; `end` is exclusive.

    Plain spans are all there. Found ones reach `LEAST_SCORE` and overlap neither a
    plain span nor a better found one. None has none.
    """
    if not text:
        return []
    spans = []
    for kind, start, end in _plain(text):
        score = PATTERN_SCORE[kind] + CHECKSUM_SCORE * (kind == "card") + _context(kind, text, start, end)
        spans.append(Span(kind, start, end, min(1.0, round(score, 2)), True))
    plain = sorted(spans, key=lambda x: x.start)
    starts, reach = [x.start for x in plain], list(accumulate((x.end for x in plain), max, initial=0))
    found: list[Span] = []
    for kind, start, end, score in sorted(_narrow(text), key=lambda x: (x[1], -x[3], x[2])):
        score = min(1.0, round(score + _context(kind, text, start, end), 2))
        if score < LEAST_SCORE or reach[bisect_left(starts, end)] > start:
            continue
        if found and found[-1].end > start:
            if found[-1].score >= score:
                continue
            found.pop()
        found.append(Span(kind, start, end, score, False))
    spans += found
    return sorted(spans, key=lambda x: (x.start, KINDS.index(x.kind), x.end))


def masked(text: str | None, spans: list[Span]) -> str | None:
    """The text with each stretch of personal data replaced by its kind, as in `[email]`."""
    if not spans:
        return text
    parts, end = [], 0
    for span in spans:
        if span.start >= end:
            parts += [text[end:span.start], f"[{span.kind}]"]
        end = max(end, span.end)
    return "".join(parts) + text[end:]


def with_personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """`docs` with `spans`, the personal data in `text`, and `masked_text`, the text
    without it. Columns of these names are replaced. A NULL text has no spans and stays
    NULL; every row is judged alone, so repeated rows give repeated results.
    """

    @F.pandas_udf(f"spans {SPANS}, masked_text string")
    def scan(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in texts:
            found = [find_spans(x) for x in batch]
            yield pd.DataFrame({
                "spans": [[x._asdict() for x in spans] for spans in found],
                "masked_text": [masked(x, spans) for x, spans in zip(batch, found)],
            })

    scanned = docs.drop("spans", "masked_text").withColumn("_personal", scan(F.col(text)))
    return scanned.withColumns({"spans": F.col("_personal.spans"), "masked_text": F.col("_personal.masked_text")}).drop("_personal")
