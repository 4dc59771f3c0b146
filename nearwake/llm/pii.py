"""Detect personally identifiable information (PII) by anchor expansion.

One Aho-Corasick pass finds the *anchors*: at-signs, plus signs, digits, URL schemes, and keywords
such as "IBAN". A small parser then expands each anchor to the full match and validates it. The
text between anchors is not searched again, so the running time is linear in the text length.
"""

from __future__ import annotations

import ipaddress
import re
import string
from collections.abc import Callable
from dataclasses import dataclass

import ahocorasick
from pyspark.sql import DataFrame

from nearwake.llm.batches import map_texts

# PII kinds detected by pattern alone. All others require a URL scheme or a keyword.
PATTERN_ONLY_KINDS = ("email", "ip", "card", "phone")

# The (start, end, is_valid) that a parser returns, given the text and an anchor's offsets.
ParseResult = tuple[int, int, bool]
Parser = Callable[[str, int, int, int], ParseResult | None]

_LOCAL_PART_CHARS = frozenset(string.ascii_letters + string.digits + "._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_OBFUSCATED_DOMAIN = re.compile(
    r"(?ai) ?[a-z0-9-]++(?:(?:\.| ?[\[(]dot[\])] ?)[a-z0-9-]++)++"
)
_ADDRESS_PREFIX = re.compile(r"\b[0-9]{1,5}[A-Za-z]?(?: [A-Z0-9][\w.'-]{0,19}){1,3} \Z")
_MAX_ADDRESS_PREFIX_LENGTH = 70
# Text allowed between a keyword and its number, as in "account no.: " or "my IBAN is ".
_LABEL_SUFFIX = r"(?: (?:number|no\.?))?(?: is)?[ :#=]{1,4}"
# A secret ends at its closing quote, or otherwise at whitespace, excluding trailing punctuation.
_SECRET = (
    r"""(?<=")[^"\n]{8,}+(?=")|(?<=')[^'\n]{8,}+(?=')|[^\s"']{7,}[^\s"'.,;:)\]}]"""
)

# Country codes by IBAN length.
_IBAN_COUNTRIES = {
    15: "NO",
    16: "BE",
    18: "DK FI FO GL NL",
    19: "MK SI",
    20: "AT BA EE KZ LT LU XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ",
    24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "PT",
    26: "IS TR",
    27: "FR GR IT MC MR SM",
    28: "AL AZ BY CY DO GT HU LB PL SV",
    29: "BR EG PS QA UA",
    30: "JO KW MU",
    31: "MT SC",
}
_IBAN = "|".join(
    [
        *(
            rf"(?:{'|'.join(countries.split())})[0-9]{{2}}(?: ?[A-Z0-9]){{{length - 4}}}\b"
            for length, countries in _IBAN_COUNTRIES.items()
        ),
        # IBANs from any other country are assumed to end in a digit.
        r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){10,29} ?[0-9]\b",
    ]
)


@dataclass(frozen=True)
class Rule:
    """A detection rule: the PII kind, its lowercase anchor strings, and its parser."""

    kind: str
    anchors: tuple[str, ...]
    parse: Parser


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Add ``spans``: the ``kind``, ``start`` and exclusive ``end`` of each match, in code points.

    Spans are sorted by start, then by ``RULES`` order. Spans of the same kind never overlap: the
    scan runs left to right and does not revisit matches that failed validation. Null and empty
    texts have no spans, and empty input gives empty output. Each row is scanned independently and
    in full, without a shuffle.
    """
    automaton = _build_automaton()
    spans_schema = "array<struct<kind: string, start: bigint, end: bigint>>"
    return docs.withColumn(
        "spans", map_texts(lambda raw: _find_spans(raw, automaton), spans_schema)
    )


def redact_personal_data(docs: DataFrame) -> DataFrame:
    """Replace each PII match in ``text`` with a placeholder for its kind, such as ``[EMAIL]``.

    Overlapping matches are merged and take the kind of the first. Null text becomes empty.
    """
    automaton = _build_automaton()

    def redact(raw: bytes) -> str:
        text = raw.decode(errors="replace")
        parts = []
        cursor = 0
        for kind, start, end in _find_spans(raw, automaton):
            if start >= cursor:
                parts += [text[cursor:start], f"[{kind.upper()}]"]
            cursor = max(cursor, end)
        return "".join([*parts, text[cursor:]])

    return docs.withColumn("text", map_texts(redact, "string"))


def _build_automaton() -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for anchor in {anchor for rule in RULES for anchor in rule.anchors}:
        rule_indices = [i for i, rule in enumerate(RULES) if anchor in rule.anchors]
        automaton.add_word(anchor, (len(anchor), rule_indices))
    automaton.make_automaton()
    return automaton


def _find_spans(
    raw: bytes, automaton: ahocorasick.Automaton
) -> list[tuple[str, int, int]]:
    text = raw.decode(errors="replace")
    cursors = [0] * len(RULES)
    spans = []
    # Lowercasing bytes only affects A to Z, so offsets are preserved.
    for last, (length, rule_indices) in automaton.iter(
        raw.lower().decode(errors="replace")
    ):
        first = last + 1 - length
        for i in rule_indices:
            if first >= cursors[i] and (
                result := RULES[i].parse(text, first, last + 1, cursors[i])
            ):
                start, cursors[i], is_valid = result
                if is_valid:
                    spans.append((start, i, cursors[i]))
    return [(RULES[i].kind, start, end) for start, i, end in sorted(spans)]


def _make_email_parser(domain_pattern: re.Pattern, spaced: bool) -> Parser:
    def parse(text: str, first: int, after: int, floor: int) -> ParseResult | None:
        start = end = first - 1 if spaced and text[first - 1 : first] == " " else first
        while start > floor and text[start - 1] in _LOCAL_PART_CHARS:
            start -= 1
        domain_match = domain_pattern.match(text, after)
        return (
            (start, domain_match.end(), True) if domain_match and start < end else None
        )

    return parse


def _make_anchored_parser(value_regex: str, is_valid: Callable[[str], bool]) -> Parser:
    """Build a parser for a value that starts with its anchor."""
    pattern = re.compile(value_regex)

    def parse(text: str, first: int, _after: int, _floor: int) -> ParseResult | None:
        if first and text[first - 1] in string.digits and text[first] in string.digits:
            return None
        match = pattern.match(text, first)
        return match and (*match.span(), is_valid(match[0]))

    return parse


def _make_keyword_parser(
    prefix_regex: str, value_regex: str, is_valid: Callable[[str], bool] = bool
) -> Parser:
    """Build a parser for a value that follows its anchor. The anchor must not be a word suffix."""
    pattern = re.compile(f"(?i:{prefix_regex})({value_regex})")

    def parse(text: str, first: int, after: int, _floor: int) -> ParseResult | None:
        if first and text[first - 1].isalpha() and text[first].isalpha():
            return None
        match = pattern.match(text, after)
        return match and (*match.span(1), is_valid(match[1]))

    return parse


def _parse_street_address(
    text: str, first: int, after: int, floor: int
) -> ParseResult | None:
    if not text[first].isupper() or text[after : after + 1].isalpha():
        return None
    prefix_match = _ADDRESS_PREFIX.search(
        text, max(floor, first - _MAX_ADDRESS_PREFIX_LENGTH), first
    )
    return prefix_match and (prefix_match.start(), after, True)


def _extract_digits(item: str) -> list[int]:
    return [int(char) for char in item if char in string.digits]


def _digit_count_between(min_digits: int, max_digits: int) -> Callable[[str], bool]:
    return lambda item: min_digits <= len(_extract_digits(item)) <= max_digits


def _is_ipv4(item: str) -> bool:
    octets = [octet.lstrip("0") or "0" for octet in item.split(".")]
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def _is_ipv6(item: str) -> bool:
    try:
        return not ipaddress.IPv6Address(item).is_loopback
    except ValueError:
        return False


def _is_card(item: str) -> bool:
    digits = _extract_digits(item)[::-1]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 14 <= len(digits) <= 19 and luhn_sum % 10 == 0


def _is_iban(item: str) -> bool:
    iban = item.replace(" ", "")
    return int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97 == 1


def _is_routing_number(item: str) -> bool:
    return (
        sum(
            digit * weight
            for digit, weight in zip(_extract_digits(item), (3, 7, 1) * 3)
        )
        % 10
        == 0
    )


def _is_social_security_number(item: str) -> bool:
    area, group, serial = map(int, re.split("[ -]", item))
    return 0 < area < 900 and area != 666 and group > 0 and serial > 0


def _has_letters_and_digits(item: str) -> bool:
    return any(map(str.isdigit, item)) and any(map(str.isalpha, item))


RULES = (
    Rule("email", ("@",), _make_email_parser(_DOMAIN, spaced=False)),
    Rule(
        "ip",
        tuple(string.digits),
        _make_anchored_parser(r"[0-9]++(?:\.[0-9]++){3}", _is_ipv4),
    ),
    Rule(
        "card",
        tuple(string.digits),
        _make_anchored_parser(r"[0-9](?:[ -]?[0-9])++", _is_card),
    ),
    Rule(
        "phone",
        ("+",),
        _make_anchored_parser(r"\+[0-9][ ().0-9-]+[0-9]", _digit_count_between(10, 15)),
    ),
    Rule(
        "spelled_email",
        ("[at]", "(at)"),
        _make_email_parser(_OBFUSCATED_DOMAIN, spaced=True),
    ),
    Rule("login", ("://",), _make_keyword_parser("", r"[^\s/:@]++:[^\s/@]++(?=@)")),
    Rule(
        "ipv6",
        ("://[", "ipv6"),
        _make_keyword_parser("(?: address)?(?::? )?", "[0-9A-Fa-f:]+", _is_ipv6),
    ),
    Rule(
        "local_phone",
        ("tel", "telephone", "phone", "mobile", "fax"),
        _make_keyword_parser(
            _LABEL_SUFFIX, r"\(?[0-9][ ().0-9-]*[0-9]", _digit_count_between(7, 15)
        ),
    ),
    Rule("iban", ("iban",), _make_keyword_parser(_LABEL_SUFFIX, _IBAN, _is_iban)),
    Rule(
        "routing",
        ("routing",),
        _make_keyword_parser(_LABEL_SUFFIX, r"[0-9]{9}\b", _is_routing_number),
    ),
    Rule(
        "account",
        ("account", "acct"),
        _make_keyword_parser(
            _LABEL_SUFFIX, r"[0-9](?:-?[0-9])++", _digit_count_between(6, 17)
        ),
    ),
    Rule(
        "ssn",
        ("ssn", "social security"),
        _make_keyword_parser(
            _LABEL_SUFFIX,
            r"[0-9]{3}[ -][0-9]{2}[ -][0-9]{4}\b",
            _is_social_security_number,
        ),
    ),
    Rule(
        "secret",
        (
            "token",
            "password",
            "passwd",
            "secret",
            "api_key",
            "api-key",
            "apikey",
            "access_key",
        ),
        _make_keyword_parser(
            r"""["']?(?: ?[:=] ?| is:? )["']?""", _SECRET, _has_letters_and_digits
        ),
    ),
    Rule(
        "address",
        ("street", "avenue", "road", "boulevard", "lane"),
        _parse_street_address,
    ),
)
