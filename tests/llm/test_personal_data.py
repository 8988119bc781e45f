"""Personal data in made-up texts; all names, numbers and addresses are invented for the test."""

import random
import re

import pytest

from ratewise.llm import personal_data
from ratewise.plans.common import job_session

# The definition of the certain kinds, written as plain patterns and checks.
PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    total = 0
    for place, digit in enumerate(reversed(digits)):
        value = int(digit) * (1 + place % 2)
        total += value - 9 if value > 9 else value
    return total % 10 == 0


def valid(kind, found):
    digits = re.sub("[^0-9]", "", found)
    if kind == "ip":
        return all(int(part) <= 255 for part in found.split("."))
    if kind == "card":
        return 12 <= len(digits) <= 19 and luhn(digits)
    return kind == "email" or 9 <= len(digits) <= 15


def certain(text):
    return [(kind, *m.span()) for kind, p in PATTERNS.items() for m in re.finditer(p, text) if valid(kind, m.group())]


def kinds(text):
    return [(kind, text[start:end]) for kind, start, end, _ in personal_data.personal_spans(text)]


def test_certain_kinds_match_their_definition():
    rng = random.Random(7)
    pieces = ["@", ".", "-", "+", " ", "(", ")", "1", "12", "255", "300", "4111111111111111", "a", "b.c", "é", "+1 ", "\n", "٣"]
    for _ in range(4000):
        text = "".join(rng.choices(pieces, k=rng.randint(1, 40)))
        found = [(kind, start, end) for kind, start, end, _ in personal_data.personal_spans(text) if kind in PATTERNS]
        assert sorted(found) == sorted(certain(text)), text


@pytest.mark.parametrize(
    "text, expected",
    [
        ("Konto DE89 3704 0044 0532 0130 00 BIC", [("iban", "DE89 3704 0044 0532 0130 00")]),
        ("IBAN GB82WEST12345698765432.", [("iban", "GB82WEST12345698765432")]),
        ("IBAN GB82WEST12345698765433.", []),
        ("Please call (555) 010-4477 today", [("national_phone", "(555) 010-4477")]),
        ("Invoice 555-010-4477 was paid", []),
        ("her SSN is 078-05-1120", [("social_security", "078-05-1120")]),
        ("part 078-05-1120", []),
        ("call +1 (555) 010-4477", [("phone", "+1 (555) 010-4477")]),
    ],
)
def test_looser_kinds_need_checksum_or_context(text, expected):
    assert kinds(text) == expected


def test_context_moves_the_score():
    score = lambda text: personal_data.personal_spans(text)[0][3]
    card = "4111 1111 1111 1111"
    assert score(f"order {card}") < score(card) < score(f"visa {card}")


@pytest.mark.parametrize("unit", ["a", "1", "1.", "@", "a@", "+1", "A1 ", "1-", "(", "0 ", "12 345 "])
def test_long_texts_take_linear_time(unit):
    personal_data.personal_spans(unit * 300_000)


def test_report_of_odd_rows(spark):
    job_session(spark)
    rows = [(1, "é x.y@example.org 10.0.0.1", "s"), (1, None, "s"), (None, "", None), (2, "x" * 5_000_000 + " 10.0.0.1", "s")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, spans string")
    found = sorted(map(tuple, personal_data.personal_data_report(docs).drop("base_sha256").collect()), key=str)
    assert found == sorted(
        [
            (1, 1, 1, 0, 0, "email:2:17,ip:18:26"),
            (1, 0, 0, 0, 0, ""),
            (None, 0, 0, 0, 0, ""),
            (2, 0, 1, 0, 0, "ip:5000001:5000009"),
        ],
        key=str,
    )
    assert personal_data.personal_data_report(docs.limit(0)).isEmpty()
