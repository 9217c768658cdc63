"""Regex-based PII detection. Every search runs in time linear in the text length."""

import re
import string
from collections.abc import Iterator
from typing import NamedTuple

PATTERN_KINDS = ("email", "ip", "card", "phone")
KINDS = (*PATTERN_KINDS, "name", "secret")

_EMAIL_LOCAL_CHARS = string.ascii_letters + string.digits + "._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NOT_DIGITS = re.compile(r"[^0-9]+")


class Span(NamedTuple):
    """A PII span: its kind and its code point offsets. ``end`` is exclusive."""

    kind: str
    start: int
    end: int


def find_pattern_spans(text: str) -> list[Span]:
    """Return the leftmost non-overlapping matches of each kind that pass validation, sorted by kind and start.

    IP octets must be at most 255, card numbers must have 13 to 19 digits and pass the Luhn check, and phone numbers
    must have a plus sign and 9 to 15 digits. An invalid match is not searched again for a shorter one.
    """
    spans = list(_find_emails(text))
    for kind, pattern, is_valid in (
        ("ip", _IP, _is_ip),
        ("card", _CARD, _is_card),
        ("phone", _PHONE, _is_phone),
    ):
        spans += [
            Span(kind, *match.span())
            for match in pattern.finditer(text)
            if is_valid(match[0])
        ]
    return spans


def extract_digits(text: str) -> str:
    """Return only the ASCII digits in the text."""
    return _NOT_DIGITS.sub("", text)


def luhn_remainder(digits: str) -> int:
    """Return the Luhn sum modulo 10, which is 0 for a valid card number."""
    return (
        sum(
            sum(divmod(int(digit) << i % 2, 10))
            for i, digit in enumerate(reversed(digits))
        )
        % 10
    )


def _find_emails(text: str) -> Iterator[Span]:
    """Find emails by scanning backwards from the domain, since a left-to-right search is quadratic on long words."""
    search_start = 0
    for domain in _DOMAIN.finditer(text):
        start = search_start + len(
            text[search_start : domain.start()].rstrip(_EMAIL_LOCAL_CHARS)
        )
        if start < domain.start():
            yield Span("email", start, domain.end())
            search_start = domain.end()
        else:
            search_start = domain.start() + 1


def _is_ip(match: str) -> bool:
    return all(int(octet.lstrip("0")[:4] or 0) <= 255 for octet in match.split("."))


def _is_card(match: str) -> bool:
    digits = extract_digits(match)
    return 13 <= len(digits) <= 19 and luhn_remainder(digits) == 0


def _is_phone(match: str) -> bool:
    return 9 <= len(extract_digits(match)) <= 15
