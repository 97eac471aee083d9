"""Find personal data in texts.

Regular expressions propose spans, validators confirm them (Luhn for payment
cards, mod 97 for bank accounts, number ranges for addresses, variety for secrets), and words nearby
raise the score.  Kinds whose form alone proves little, such as a phone number
without a country code, count only with such a word.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone", "iban", "private_key", "secret", "national_id", "local_phone")
#: Kinds that are dropped where they overlap a span of another kind.
WEAK_KINDS = ("national_id", "local_phone")
LOCAL_PART = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
#: A run of digits either starts a match at its first digit or not at all.
IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
IBAN = re.compile(r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30}(?![A-Za-z0-9])")
NATIONAL_ID = re.compile(r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])")
LOCAL_PHONE = re.compile(r"(?<![0-9+().-])(?:\([0-9]{2,4}\) ?|0?[0-9]{2,4}[ .-])[0-9]{3,4}[ .-][0-9]{3,4}(?![0-9-])")
PRIVATE_KEY = re.compile(r"-----BEGIN [A-Z ]{0,30}PRIVATE KEY-----(?:[A-Za-z0-9+/=\s]*-----END [A-Z ]{0,30}PRIVATE KEY-----)?")
#: Passwords of machines: long strings without a space.
SECRET = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{16,}")
#: Score of a span by its form and validator alone.
SCORE = {"email": 0.9, "ip": 0.7, "card": 0.8, "phone": 0.8, "iban": 0.9, "private_key": 0.9, "secret": 0.3, "national_id": 0.4, "local_phone": 0.3}
CONTEXT = {
    "email": ("mail", "contact"), "ip": ("ip", "address", "host", "server"), "card": ("card", "visa", "mastercard", "credit", "payment"),
    "phone": ("phone", "tel", "call", "mobile", "fax"), "iban": ("iban", "account", "bank", "konto"),
    "private_key": ("key",), "secret": ("token", "secret", "password", "passwd", "api[ _-]?key", "access[ _-]?key", "credentials?"),
    "national_id": ("ssn", "social security", "national id"), "local_phone": ("phone", "tel", "call", "mobile", "fax"),
}
CONTEXT_WORDS = {kind: re.compile(r"\b(?:" + "|".join(found) + r")\b", re.IGNORECASE) for kind, found in CONTEXT.items()}
#: Letters before a span in which context words count, what they add, and the least score that is reported.
CONTEXT_LETTERS, CONTEXT_SCORE, LEAST_SCORE = 40, 0.3, 0.6


class Span(NamedTuple):
    kind: str
    start: int
    end: int
    score: float


def luhn(digits: str) -> bool:
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def mod97(account: str) -> bool:
    """Whether an international bank account number has the right check digits."""
    compact = account.replace(" ", "")
    return len(compact) >= 15 and int("".join(str(int(c, 36)) for c in compact[4:] + compact[:4])) % 97 == 1


def looks_drawn(text: str) -> bool:
    """Whether a string has letters, several digits and many different characters, as random ones do."""
    return len(set(text)) >= 10 and sum(c in "0123456789" for c in text) >= 3 and any(map(str.isalpha, text))


def _digits(text: str) -> str:
    return "".join(c for c in text if c in "0123456789")


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses from left to right, found from their ``@``, so that long runs of letters cost nothing."""
    free, at = 0, text.find("@")
    while at >= 0:
        local = text[free:at]
        start = free + len(local.rstrip(LOCAL_PART))
        domain = DOMAIN.match(text, at + 1) if start < at else None
        free = at + 1
        if domain:
            free = domain.end()
            yield start, free
        at = text.find("@", free)


def accounts(text: str) -> Iterator[tuple[int, int]]:
    """Bank accounts from left to right; what follows a confirmed account, or a wrong start, is searched too."""
    m = IBAN.search(text)
    while m:
        account = m[0]
        while account and not mod97(account):  # capital letters that follow may be another word
            account = account.rpartition(" ")[0]
        if account:
            yield m.start(), m.start() + len(account)
        m = IBAN.search(text, m.start() + (len(account) or 1))


def _proposed(text: str) -> Iterator[tuple[str, int, int]]:
    """Spans whose form and validator agree, by kind."""
    yield from (("email", *span) for span in emails(text))
    for m in IP.finditer(text):
        if all(int(part.lstrip("0")[:4] or "0") <= 255 for part in m[0].split(".")):
            yield "ip", *m.span()
    for m in CARD.finditer(text):
        if m.end() - m.start() >= 14 and 14 <= len(digits := _digits(m[0])) <= 19 and luhn(digits):
            yield "card", *m.span()
    for m in PHONE.finditer(text):
        if 10 <= len(_digits(m[0])) <= 15:
            yield "phone", *m.span()
    yield from (("iban", *span) for span in accounts(text))
    yield from (("private_key", *m.span()) for m in PRIVATE_KEY.finditer(text))
    yield from (("secret", *m.span()) for m in SECRET.finditer(text) if looks_drawn(m[0]))
    yield from (("national_id", *m.span()) for m in NATIONAL_ID.finditer(text))
    yield from (("local_phone", *m.span()) for m in LOCAL_PHONE.finditer(text))


def personal_spans(text: str) -> list[Span]:
    """Spans of personal data by start and kind; positions count letters, ends are exclusive."""
    spans = []
    for kind, start, end in _proposed(text):
        score = SCORE[kind]
        if CONTEXT_WORDS[kind].search(text, max(0, start - CONTEXT_LETTERS), start):
            score = min(1.0, score + CONTEXT_SCORE)
        if score >= LEAST_SCORE:
            spans.append(Span(kind, start, end, score))
    spans.sort(key=lambda s: (s.start, KINDS.index(s.kind)))
    kept, covered = [], 0  # covered: where the last strong span ends
    for i, span in enumerate(spans):
        if span.kind not in WEAK_KINDS:
            covered = max(covered, span.end)
        elif span.start < covered or any(s.start < span.end and s.kind not in WEAK_KINDS for s in spans[i + 1:i + 2]):
            continue
        kept.append(span)
    return kept


def find_personal_data(docs: DataFrame) -> DataFrame:
    """One row per document row: doc_id and ``spans``, an array of (kind, start, end, score).

    A null or empty text has no spans.  Repeated rows stay repeated, no documents
    give an empty result, and other columns are ignored.
    """
    span = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("score", pa.float64())])

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = [[s._asdict() for s in personal_spans(text or "")] for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(spans, pa.list_(span))], ["doc_id", "spans"])

    rows = docs.select("doc_id", "text")
    return rows.mapInArrow(find, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, "
                                 "spans array<struct<kind: string, start: long, end: long, score: double>>")
