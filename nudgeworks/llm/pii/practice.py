"""Generate synthetic training examples for a corpus without PII labels.

A sample of the corpus is labelled by rules, and synthetic mentions are inserted into it: PII identified by a cue or
pattern, repeat mentions without a cue, and non-PII look-alikes (hard negatives). Only skip edges can distinguish the
last two, which trains the CRF to propagate a label across a document.
"""

import random
import re
import string
from collections.abc import Callable

from nudgeworks.llm.pii.patterns import Span, luhn_remainder, find_pattern_spans

# Context words that precede each kind of PII, in English, German, French and Spanish.
_CUES = {
    "name": (
        "Mr",
        "Mr.",
        "Mrs",
        "Mrs.",
        "Ms",
        "Ms.",
        "Dr",
        "Dr.",
        "Prof.",
        "Dear",
        "Name:",
        "my name is",
        "Herr",
        "Frau",
        "Monsieur",
        "Madame",
        "Señor",
        "Señora",
    ),
    "phone": (
        "call",
        "call me on",
        "phone",
        "Phone:",
        "phone number",
        "Tel.",
        "tel:",
        "mobile",
        "fax",
        "Telefon",
        "téléphone",
        "teléfono",
    ),
    "secret": (
        "password:",
        "password is",
        "token =",
        "token:",
        "api_key =",
        "secret =",
        "Bearer",
        "Passwort:",
    ),
}
# Context words that precede non-PII numbers and codes.
_NON_PII_CUES = (
    "",
    "",
    "",
    "order",
    "invoice",
    "item",
    "version",
    "commit",
    "checksum",
    "page",
)
_ASSIGNED_SECRET = re.compile(
    r"(?i)(?:token|password|secret|api_?key)\s?[=:]\s?[\"']?([\w/+-]{8,})"
)
_WHITESPACE = re.compile(r"\s")
_ENTITIES_PER_TEXT = 5
_PII_FRACTION = 0.6


def practice_example(carrier: str, seed: int) -> tuple[str, list[Span]]:
    """Insert synthetic mentions between the words of ``carrier`` and return the new text with all its PII spans."""
    rng = random.Random(seed)
    existing_spans = find_pattern_spans(carrier) + [
        Span("secret", *match.span(1)) for match in _ASSIGNED_SECRET.finditer(carrier)
    ]
    pii_offsets = {
        offset for span in existing_spans for offset in range(span.start, span.end)
    }
    insert_offsets = [
        0,
        *(
            match.end()
            for match in _WHITESPACE.finditer(carrier)
            if match.end() not in pii_offsets
        ),
    ]
    mention_groups = [
        [("", "", _fake_heading(rng))],
        *(_generate_mentions(rng) for _ in range(_ENTITIES_PER_TEXT)),
    ]
    mentions = sorted(
        (rng.choice(insert_offsets), *mention)
        for group in mention_groups
        for mention in group
    )

    text, spans = carrier, existing_spans
    for offset, kind, cue, value in reversed(mentions):
        prefix = f"{cue} " if cue else ""
        inserted = f"{prefix}{value}{rng.choice(('', '', ',', '.'))} "
        spans = [
            (
                span
                if span.start < offset
                else Span(
                    span.kind, span.start + len(inserted), span.end + len(inserted)
                )
            )
            for span in spans
        ]
        spans += (
            [Span(kind, offset + len(prefix), offset + len(prefix) + len(value))]
            if kind
            else []
        )
        text = text[:offset] + inserted + text[offset:]
    return text, spans


def _generate_mentions(rng: random.Random) -> list[tuple[str, str, str]]:
    """Generate (kind, cue, text) for each mention of one synthetic entity. The kind is "" for non-PII."""
    kind, generate = rng.choice(_PII_GENERATORS)
    first, *variants = generate(rng)
    repeat_mentions = rng.choices(variants, k=rng.choice((0, 1, 1, 2, 3)))
    if rng.random() < _PII_FRACTION:
        cue = "" if find_pattern_spans(first) else rng.choice(_CUES[kind])
    else:
        kind, cue, first = (
            "",
            "" if kind == "name" else rng.choice(_NON_PII_CUES),
            _corrupt_value(first, rng),
        )
    return [(kind, cue, first), *((kind, "", value) for value in repeat_mentions)]


def _corrupt_value(value: str, rng: random.Random) -> str:
    """Perturb the value until it no longer matches any PII pattern."""
    while find_pattern_spans(value):
        value = re.sub(
            "[0-9]",
            lambda _: _random_digits(rng, 1),
            re.sub("[.@]", "-", value.removeprefix("+")),
        )
    return value


def _random_digits(rng: random.Random, n: int) -> str:
    return "".join(rng.choices(string.digits, k=n))


def _fake_word(rng: random.Random) -> str:
    return "".join(
        rng.choice("bcdfghklmnprstvwz") + rng.choice("aeiou") for _ in range(5)
    )[: rng.randint(3, 10)]


def _fake_heading(rng: random.Random) -> str:
    """Generate uppercase or title-case words as a negative example for capitalisation."""
    words = " ".join(
        _fake_word(rng)[: rng.randint(1, 12)] for _ in range(rng.randint(1, 5))
    )
    return rng.choice((words.upper(), words.upper(), words.title()))


def _fake_name(rng: random.Random) -> list[str]:
    given_name = _fake_word(rng).title()
    family_name = _fake_word(rng).title()
    first = rng.choice((f"{given_name} {family_name}", family_name))
    return [first, first, family_name, family_name, family_name.upper()]


def _fake_national_phone(rng: random.Random) -> list[str]:
    area = _random_digits(rng, 3)
    exchange = _random_digits(rng, 3)
    line = _random_digits(rng, 4)
    variants = [
        f"({area}) {exchange}-{line}",
        *(sep.join((area, exchange, line)) for sep in ("-", ".", "", " ")),
    ]
    first = rng.choice(variants)
    return [
        first,
        first,
        *([] if first == variants[-1] else [*variants[1:-1], f"{exchange}-{line}"]),
    ]


def _fake_international_phone(rng: random.Random) -> list[str]:
    first, *variants = _fake_national_phone(rng)
    return [f"+{rng.randint(1, 99)} {first}", *variants]


def _fake_card(rng: random.Random) -> list[str]:
    body = _random_digits(rng, 15)
    number = body + str(-luhn_remainder(body + "0") % 10)
    groups = [number[i : i + 4] for i in range(0, 16, 4)]
    return [rng.choice(("", "-")).join(groups), ".".join(groups), "/".join(groups)]


def _fake_ip(rng: random.Random) -> list[str]:
    octets = [str(rng.randint(10, 255)) for _ in range(4)]
    return [".".join(octets), "-".join(octets)]


def _fake_email(rng: random.Random) -> list[str]:
    address = f"{_fake_word(rng)}{rng.choice(('', '.', '_'))}{_random_digits(rng, rng.randint(0, 2))}@{_fake_word(rng)}.example"
    return [address, address.replace(".example", "_example")]


def _fake_secret(rng: random.Random) -> list[str]:
    alphabet = rng.choice(("0123456789abcdef", string.ascii_letters + string.digits))
    return [
        "".join(rng.choices(alphabet, k=rng.randint(8, 40))) + _random_digits(rng, 1)
    ] * 2


# Each generator returns the first mention, followed by the variants available for repeat mentions.
_PII_GENERATORS: tuple[tuple[str, Callable[[random.Random], list[str]]], ...] = (
    ("name", _fake_name),
    ("name", _fake_name),
    ("name", _fake_name),
    ("phone", _fake_national_phone),
    ("phone", _fake_national_phone),
    ("phone", _fake_international_phone),
    ("card", _fake_card),
    ("ip", _fake_ip),
    ("email", _fake_email),
    ("secret", _fake_secret),
    ("secret", _fake_secret),
)
