"""Tests for PII detection against plain regexes. All addresses, numbers and keys are synthetic."""

from __future__ import annotations

import random
import re

from nearwake.llm import pii
from tests.llm.corpus import collect_column, make_docs_df, table, with_extra_columns

PII_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def is_valid(pii_type: str, value: str) -> bool:
    digits = re.sub("[^0-9]", "", value)
    luhn_digits = "".join(
        str(int(d) * (1 + i % 2)) for i, d in enumerate(reversed(digits))
    )
    if pii_type == "ip":
        return all(int(octet) <= 255 for octet in value.split("."))
    if pii_type == "card":
        return 14 <= len(digits) <= 19 and sum(map(int, luhn_digits)) % 10 == 0
    return pii_type == "email" or 10 <= len(digits) <= 15


def brute_force(text: str) -> list[tuple[str, int, int]]:
    spans = [
        (pii_type, *match.span())
        for pii_type, pattern in PII_PATTERNS.items()
        for match in re.finditer(pattern, text)
        if is_valid(pii_type, match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def collect_pii_spans(spark, texts) -> list[list[tuple]]:
    spans_per_doc = collect_column(
        pii.find_personal_data(make_docs_df(spark, texts)), "spans"
    )
    return [[tuple(span.values()) for span in spans] for spans in spans_per_doc]


def test_anchor_based_detection_matches_regex_search(spark):
    fragments = [
        *"@@...--  ++()a_Z%é🙂İ٣\n",
        "0",
        "1",
        "25",
        "256",
        "0007",
        "1.2",
        "b.cd",
        "555 0100",
    ]
    fragments += ["4111 1111 1111 1111", "10.0.0.1", "+1 (202) 555-0100"]
    rng = random.Random(1)
    texts = ["".join(rng.choices(fragments, k=rng.randint(1, 40))) for _ in range(8000)]
    expected = list(map(brute_force, texts))
    assert {pii_type for spans in expected for pii_type, *_ in spans} == set(
        PII_PATTERNS
    )
    assert collect_pii_spans(spark, texts) == expected


def test_context_keywords_and_url_schemes_detect_only_valid_pii(spark):
    cases = {
        "to jo.doe [at] example [dot] org": (
            "spelled_email",
            "jo.doe [at] example [dot] org",
        ),
        "see ftp://anna:hunter2@intranet/x": ("login", "anna:hunter2"),
        "at http://[2001:db8::7]:80/": ("ipv6", "2001:db8::7"),
        "Tel: (030) 555-0100.": ("local_phone", "(030) 555-0100"),
        "IBAN: GB82 WEST 1234 5698 7654 32, thanks": (
            "iban",
            "GB82 WEST 1234 5698 7654 32",
        ),
        "routing number 123456780": ("routing", "123456780"),
        "Account no.: 0012-345678": ("account", "0012-345678"),
        "SSN 123-45-6789": ("ssn", "123-45-6789"),
        'AUTH_TOKEN = "0a1b2c3d4e5f"': ("secret", "0a1b2c3d4e5f"),
        "lives at 12 Old Example Road, they say": ("address", "12 Old Example Road"),
    }
    negatives = [
        "IBAN GB83 WEST 1234 5698 7654 32",
        "hotel 5550100",
        "SSN 000-45-6789",
        "a token = of",
    ]
    negatives += [
        "https://example.org:8080/a",
        "the account of 1999",
        "3 men cross the road",
        "(at)",
    ]
    texts = [*cases, *negatives]
    actual = [
        [(pii_type, text[start:end]) for pii_type, start, end in spans]
        for text, spans in zip(texts, collect_pii_spans(spark, texts))
    ]
    assert actual == [[expected] for expected in cases.values()] + [[]] * len(negatives)


def test_scans_long_texts_without_truncation(spark):
    fillers = [
        "a" * 300_000,
        "7" * 300_000,
        "1." * 100_001,
        "@" * 300_000,
        "+1" + " " * 300_000,
    ]
    actual = collect_pii_spans(
        spark, [f"{filler}, a@example.org" for filler in fillers]
    )
    assert [spans[-1] for spans in actual] == [
        ("email", len(f) + 2, len(f) + 15) for f in fillers
    ]


def test_detection_and_redaction_handle_edge_cases_and_column_collisions(spark):
    text = "é 1.2.3.4@example.org or +1 202 555 0100"
    docs = with_extra_columns(
        table(spark, [(1, None), (2, ""), (3, text), (3, text)]), "spans", "kind"
    )
    assert list(map(len, collect_column(pii.find_personal_data(docs), "spans"))) == [
        0,
        0,
        3,
        3,
    ]
    assert collect_column(pii.redact_personal_data(docs), "text") == [
        "",
        "",
        *["é [EMAIL] or [PHONE]"] * 2,
    ]
    assert pii.find_personal_data(table(spark, [])).collect() == []


def test_redacts_to_exact_span_boundaries(spark):
    cases = {
        "token: eyJhbGc1.eyJzdWIi.c2ln-_9, then": "token: [SECRET], then",
        "password=Tr0ub4dor&3 ok": "password=[SECRET] ok",
        '{"password": "two words 4&x."}': '{"password": "[SECRET]"}',
        "My password is hunter22!.": "My password is [SECRET].",
        "IBAN: BE68 5390 0754 7034 BIC GKCCBEBB": "IBAN: [IBAN] BIC GKCCBEBB",
        "My IBAN is GB82WEST12345698765432 EUR 50": "My IBAN is [IBAN] EUR 50",
        "my SSN is 123-45-6789.": "my SSN is [SSN].",
        "the secret is patience": "the secret is patience",
    }
    assert collect_column(
        pii.redact_personal_data(make_docs_df(spark, cases)), "text"
    ) == list(cases.values())
