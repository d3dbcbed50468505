"""Regex-based detection of personal data (PII) identifiable by format alone. Each search runs in linear time."""

import re
import string
from collections.abc import Iterator

# (kind, start, end), with offsets in code points and end exclusive.
Span = tuple[str, int, int]

PATTERN_KINDS = ("email", "ip", "card", "phone")

_EMAIL_LOCAL_PART_CHARS = string.ascii_letters + string.digits + "._%+-"
_EMAIL_DOMAIN_PATTERN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP_PATTERN = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD_PATTERN = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE_PATTERN = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NON_DIGIT_PATTERN = re.compile(r"[^0-9]+")


def extract_digits(text: str) -> str:
    return _NON_DIGIT_PATTERN.sub("", text)


def is_card_number(digits: str) -> bool:
    """Return whether the digits have a valid payment card length and pass the Luhn check."""
    if not 14 <= len(digits) <= 19:
        return False
    return (
        sum(
            sum(divmod(int(digit) << position % 2, 10))
            for position, digit in enumerate(reversed(digits))
        )
        % 10
        == 0
    )


def is_ip(text: str) -> bool:
    return bool(_IP_PATTERN.fullmatch(text)) and all(
        int(octet.lstrip("0")[:4] or 0) <= 255 for octet in text.split(".")
    )


def _find_emails(text: str) -> Iterator[Span]:
    """Find emails by scanning backwards from each ``@``, since matching from every letter is quadratic on long words."""
    cursor = 0
    for domain in _EMAIL_DOMAIN_PATTERN.finditer(text):
        start = cursor + len(
            text[cursor : domain.start()].rstrip(_EMAIL_LOCAL_PART_CHARS)
        )
        if start < domain.start():
            yield "email", start, domain.end()
        cursor = domain.end() if start < domain.start() else domain.start()


def find_pattern_spans(text: str) -> list[Span]:
    """Return each kind's leftmost non-overlapping matches that pass validation. Different kinds may overlap."""
    spans = [
        *_find_emails(text),
        *(
            ("ip", *match.span())
            for match in _IP_PATTERN.finditer(text)
            if is_ip(match[0])
        ),
        *(
            ("card", *match.span())
            for match in _CARD_PATTERN.finditer(text)
            if is_card_number(extract_digits(match[0]))
        ),
        *(
            ("phone", *match.span())
            for match in _PHONE_PATTERN.finditer(text)
            if 10 <= len(extract_digits(match[0])) <= 15
        ),
    ]
    return sorted(spans, key=lambda span: span[1])
