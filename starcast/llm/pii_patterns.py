"""Regex-based PII matching: deterministic rule matches, and candidate spans that need classification.

Every search runs in linear time, even if the text is one long run of letters or digits.
"""

import re
import string
from collections.abc import Iterator
from typing import NamedTuple

RULE_KINDS = ("email", "ip", "card", "phone")

_LOCAL_PART_CHARS = string.ascii_letters + string.digits + "._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_NUMBER_PATTERNS = {
    "ip": re.compile(r"[0-9](?<![0-9].)[0-9]*+(?:\.[0-9]++){3}"),
    "card": re.compile(r"[0-9](?:[ -]?[0-9])++"),
    "phone": re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
}
_DIGIT = re.compile(r"[0-9]")

# Patterns match their first character before checking the word boundary with a lookbehind, which is much faster.
_WORD_START = r"(?<!\w.)"
_NAME = rf"[A-ZÀ-Þ]{_WORD_START}[a-zß-ÿ]++"
_AFTER_TITLE = "|".join(
    rf"(?<=\b{title}\.)" for title in ("Mr", "Mrs", "Ms", "Dr", "Prof", "Sr", "Sra")
)
_FIGURE = r"[0-9](?<![\w./-].)"
_ENDS = r"(?![\w-]|[./][0-9])"
_NAME_SEQUENCE = re.compile(rf"{_NAME}(?:(?:-| |\.(?:{_AFTER_TITLE}) ){_NAME})++")
_SPELLED_EMAIL = re.compile(
    r"(?<![\w.+-])[\w.+-]++ ?[\[(]at[\])] ?[\w-]++(?:(?:\.| ?[\[(]dot[\])] ?)[\w-]++)++"
)
_NUMERIC_CANDIDATE_PATTERNS = {
    "local_phone": re.compile(
        rf"(?:\([0-9]{{2,5}}\) ?|{_FIGURE}[0-9]{{1,4}}[ ./-])[0-9]{{3,4}}[ .-]?[0-9]{{3,4}}{_ENDS}"
        rf"|0{_WORD_START}[1-9](?:[ .][0-9][0-9]){{4}}{_ENDS}"
    ),
    "national_id": re.compile(
        rf"{_FIGURE}(?:[0-9][0-9][ -][0-9][0-9][ -][0-9]{{4}}|[0-9]{{7}}-?[A-Z]){_ENDS}"
    ),
    "bank_account": re.compile(
        rf"[A-Z]{_WORD_START}[A-Z][0-9][0-9](?: ?[A-Z0-9]{{4}}){{2,7}}(?: ?[0-9]{{1,3}})?\b"
    ),
    "birth_date": re.compile(
        rf"{_FIGURE}(?:[0-9]{{3}}-[0-9][0-9]-[0-9][0-9]|[0-9]?[./][0-9][0-9]?[./][0-9]{{4}}){_ENDS}"
    ),
    "street_address": re.compile(
        rf"{_FIGURE}[0-9]{{0,4}},? (?:(?:rue|avenue|boulevard) (?:d[eu]s? |la )*)?{_NAME}(?: {_NAME}){{0,3}}"
        rf"|{_NAME}(?:(?<=straße)|(?<=strasse)|(?<=weg)|(?<=platz)|(?:(?<=Calle)|(?<=Avenida)) {_NAME},?)"
        rf" [0-9]{{1,4}}{_ENDS}"
    ),
    "secret": re.compile(
        r"(?<![\w-])(?=[\w-]{20})(?=[A-Za-z_-]*+[0-9])(?=[0-9_-]*+[A-Za-z])[A-Za-z0-9_-]++"
    ),
}
KINDS = (*RULE_KINDS, "spelled_email", *_NUMERIC_CANDIDATE_PATTERNS, "person")

# Capitalised titles, greetings and sentence openers that are not part of the name that follows.
_NAME_PREFIXES = re.compile(
    r"(?:(?:Mr|Mrs|Ms|Miss|Dr|Prof|Herr|Frau|Monsieur|Madame|Señora?|Sra?|Dear|Hello|Hi|Thanks|Contact|Ask|Call"
    r"|The|And|But|When|Then|With|From|For|By|To|In|On|At)\.? )*+"
)


class Span(NamedTuple):
    """A text span given by code point offsets, with an exclusive end."""

    kind: str
    start: int
    end: int


def find_rule_spans(text: str) -> list[Span]:
    """Find email and IP addresses, card numbers and international phone numbers, ordered by kind and then start.

    Within a kind, matches are leftmost and non-overlapping. If a match fails validation, no shorter match is tried.
    """
    spans = list(_find_emails(text))
    if _DIGIT.search(text):
        for kind, pattern in _NUMBER_PATTERNS.items():
            spans += [
                Span(kind, *match.span())
                for match in pattern.finditer(text)
                if _is_valid_number(kind, match.group())
            ]
    return spans


def find_candidate_spans(text: str) -> Iterator[Span]:
    """Yield candidate spans for the PII kinds not covered by rules. Most are false positives."""
    if "at]" in text or "at)" in text:
        yield from (
            Span("spelled_email", *match.span())
            for match in _SPELLED_EMAIL.finditer(text)
        )
    if _DIGIT.search(text):
        for kind, pattern in _NUMERIC_CANDIDATE_PATTERNS.items():
            yield from (Span(kind, *match.span()) for match in pattern.finditer(text))
    for match in _NAME_SEQUENCE.finditer(text):
        yield Span(
            "person", _NAME_PREFIXES.match(text, *match.span()).end(), match.end()
        )


def _find_emails(text: str) -> Iterator[Span]:
    """Find emails by matching the domain first, since a left-to-right search would be quadratic on long words."""
    pos = 0
    for domain in _DOMAIN.finditer(text):
        start = pos + len(text[pos : domain.start()].rstrip(_LOCAL_PART_CHARS))
        pos = domain.start()
        if start < domain.start():
            pos = domain.end()
            yield Span("email", start, pos)


def _is_valid_number(kind: str, number: str) -> bool:
    if kind == "ip":
        return all(
            len(octet.lstrip("0")) <= 3 and int(octet[-3:]) <= 255
            for octet in number.split(".")
        )
    digits = list(map(int, _DIGIT.findall(number)))
    if kind == "phone":
        return 9 <= len(digits) <= 15
    luhn_sum = sum(digits[-1::-2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[-2::-2]
    )
    return 13 <= len(digits) <= 19 and luhn_sum % 10 == 0
