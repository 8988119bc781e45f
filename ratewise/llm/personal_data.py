"""Personal data in documents: proposed by patterns, confirmed by checksums, weighed by context.

Four kinds are always reported where pattern and check agree: e-mail
addresses, IPv4 addresses, payment cards (Luhn) and international phone
numbers.  Three more are proposed by looser patterns and have to earn their
place: bank accounts by their mod-97 checksum, national phone numbers and
social security numbers by the words near them.  Positions count code points,
ends are exclusive.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratewise.llm.text import slices

# In the order in which spans with the same start are listed.
CERTAIN_KINDS = ("email", "ip", "card", "phone")
KINDS = (*CERTAIN_KINDS, "iban", "national_phone", "social_security")

# How sure a confirmed candidate is before its context is read.
CONFIDENCE = {"email": 0.9, "ip": 0.6, "card": 0.8, "phone": 0.7, "iban": 0.8, "national_phone": 0.3, "social_security": 0.3}
# Least score of a span of the three looser kinds.
MIN_SCORE = 0.5
CONTEXT_BONUS = 0.3
# Characters before and after a span whose words count as its context.
CONTEXT_CHARS = 48

# Words that speak for a kind, in English, German, Spanish and French.
SUPPORTING_WORDS = {
    "email": "email mail contact write kontakt correo contacto courriel",
    "ip": "ip address host server client login adresse dirección servidor serveur",
    "card": "card credit debit visa mastercard amex karte kreditkarte tarjeta crédito carte crédit",
    "phone": "phone tel telephone call mobile cell fax telefon handy anrufen teléfono móvil llamar téléphone appeler",
    "iban": "iban account bank transfer konto überweisung cuenta transferencia compte virement",
    "national_phone": "phone tel telephone call mobile cell fax telefon handy anrufen teléfono móvil llamar téléphone appeler",
    "social_security": "ssn social security taxpayer",
}
# Words that speak for a number of another sort.
OPPOSING_WORDS = "order invoice isbn issn part serial tracking version sku item rechnung bestellung pedido factura commande facture"

_SUPPORTING = {kind: frozenset(words.split()) for kind, words in SUPPORTING_WORDS.items()}
_OPPOSING = frozenset(OPPOSING_WORDS.split())

# Possessive repeats and the look-behinds keep every search linear in the text.
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_IBAN = re.compile(r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [A-Z0-9]{1,3})?)(?![A-Za-z0-9])")
_NATIONAL_PHONE = re.compile(r"(?<![0-9.+-])(?:\([0-9]{2,5}\) ?|0[0-9]{1,4}[ /-]|[0-9]{3}[ .-])[0-9]{3,4}[ .-]?[0-9]{3,4}(?![0-9])")
_SOCIAL_SECURITY = re.compile(r"(?<![0-9-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![0-9-])")
_WORD = re.compile(r"[^\W\d_]+")

Span = tuple[int, int]

SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("score", pa.float64())]))
SPAN_SCHEMA = "doc_id long, spans array<struct<kind:string,start:long,end:long,score:double>>"


def passes_luhn(digits: str) -> bool:
    """The check of payment card numbers."""
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def passes_mod97(account: str) -> bool:
    """The check of international bank account numbers."""
    return int("".join(str(int(c, 36)) for c in account[4:] + account[:4])) % 97 == 1


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def emails(text: str) -> Iterator[Span]:
    """Addresses, each found from its domain: the name before the @ is read backwards."""
    last = 0
    for match in _DOMAIN.finditer(text):
        start = match.start()
        while start > last and text[start - 1] in _LOCAL_PART:
            start -= 1
        if start < match.start():
            yield start, match.end()
            last = match.end()


def ip_addresses(text: str) -> Iterator[Span]:
    for match in _IP.finditer(text):
        parts = [part.lstrip("0") for part in match.group().split(".")]
        if all(len(part) <= 3 and int(part or 0) <= 255 for part in parts):
            yield match.span()


def cards(text: str) -> Iterator[Span]:
    for match in _CARD.finditer(text):
        if match.end() - match.start() >= 12:
            digits = _digits(match.group())
            if 12 <= len(digits) <= 19 and passes_luhn(digits):
                yield match.span()


def phones(text: str) -> Iterator[Span]:
    for match in _PHONE.finditer(text):
        if 9 <= len(_digits(match.group())) <= 15:
            yield match.span()


def bank_accounts(text: str) -> Iterator[Span]:
    """Accounts in one piece or in groups of four; words in capitals that follow the groups are left out."""
    for match in _IBAN.finditer(text):
        found = match.group()
        while len(found) >= 15:
            if passes_mod97(found.replace(" ", "")):
                yield match.start(), match.start() + len(found)
                break
            found = found.rpartition(" ")[0]


def _matches(pattern: re.Pattern[str]):
    return lambda text: (match.span() for match in pattern.finditer(text))


FINDERS = {
    "email": emails,
    "ip": ip_addresses,
    "card": cards,
    "phone": phones,
    "iban": bank_accounts,
    "national_phone": _matches(_NATIONAL_PHONE),
    "social_security": _matches(_SOCIAL_SECURITY),
}


def context_score(text: str, kind: str, start: int, end: int) -> float:
    """The kind's confidence, raised or lowered by the words around the span."""
    around = text[max(0, start - CONTEXT_CHARS) : start] + " " + text[end : end + CONTEXT_CHARS]
    words = set(_WORD.findall(around.lower()))
    score = CONFIDENCE[kind]
    if words & _SUPPORTING[kind]:
        score += CONTEXT_BONUS
    if words & _OPPOSING:
        score -= CONTEXT_BONUS
    return round(min(1.0, max(0.0, score)), 3)


def personal_spans(text: str) -> list[tuple[str, int, int, float]]:
    """(kind, start, end, score) of all personal data in ``text``, by start, then in the order of ``KINDS``.

    Spans of the looser kinds never overlap other spans.
    """
    found = [(kind, start, end, context_score(text, kind, start, end)) for kind in CERTAIN_KINDS for start, end in FINDERS[kind](text)]
    taken = sorted((start, end) for _, start, end, _ in found)
    loose = [(kind, start, end, context_score(text, kind, start, end)) for kind in KINDS[len(CERTAIN_KINDS) :] for start, end in FINDERS[kind](text)]
    loose = sorted((span for span in loose if span[3] >= MIN_SCORE), key=lambda span: (span[1], KINDS.index(span[0])))
    place, free_from = 0, 0
    for span in loose:
        while place < len(taken) and taken[place][0] < span[2]:
            free_from = max(free_from, taken[place][1])
            place += 1
        if span[1] >= free_from:
            found.append(span)
            free_from = span[2]
    return sorted(found, key=lambda span: (span[1], KINDS.index(span[0])))


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        spans = [
            [dict(zip(("kind", "start", "end", "score"), span)) for span in personal_spans(text or "")]
            for text in batch.column("text").to_pylist()
        ]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(spans, SPANS)], ["doc_id", "spans"])


def find_personal_data(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id and ``spans``, each with kind, start, end and score.

    Null and empty texts have no spans.  Repeated rows and rows without an id
    each give their own row.  Other columns of ``docs`` aren't read.
    """
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(_scan, SPAN_SCHEMA)


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _of_kinds(*kinds: str) -> Column:
    return F.filter("spans", lambda s: s["kind"].isin(*kinds))


def personal_data_report(docs: DataFrame) -> DataFrame:
    """Per document the number of spans of each certain kind, a digest of those, and all spans as text.

    ``spans`` lists kind:start:end, comma-joined; ``base_sha256`` hashes the
    same list of the certain kinds alone.
    """
    counts = [F.size(_of_kinds(kind)).cast("long").alias(f"n_{kind}") for kind in CERTAIN_KINDS]
    digest = F.sha2(_listed(_of_kinds(*CERTAIN_KINDS)), 256).alias("base_sha256")
    return find_personal_data(docs).select("doc_id", *counts, digest, _listed(F.col("spans")).alias("spans"))
