"""Detect PII spans and candidate spans, and extract features for classifying the candidates.

All patterns run in linear time: none restarts matching inside a run of characters it has already scanned.
"""

from collections.abc import Iterator
from ipaddress import AddressValueError, IPv6Address
from typing import NamedTuple

import regex

KINDS = ("email", "ip", "card", "phone", "iban", "ssn")

# Context keywords that indicate each PII kind, or a non-PII number, in English, German, French and Spanish.
CUES = {
    "email": ("email", "mail", "mailto", "contact", "write", "courriel", "correo"),
    "ip": ("ip", "ipv", "host", "server", "client", "login", "serveur", "servidor"),
    "card": (
        "card",
        "visa",
        "mastercard",
        "amex",
        "credit",
        "karte",
        "kreditkarte",
        "carte",
        "tarjeta",
    ),
    "phone": (
        "phone",
        "tel",
        "telephone",
        "call",
        "mobile",
        "cell",
        "fax",
        "telefon",
        "téléphone",
        "teléfono",
    ),
    "iban": ("iban", "account", "bank", "konto", "compte", "cuenta"),
    "ssn": ("ssn", "social", "security"),
}
OTHER_NUMBER_CUES = (
    *(
        "order",
        "invoice",
        "isbn",
        "version",
        "release",
        "serial",
        "tracking",
        "ref",
        "id",
        "total",
        "price",
        "date",
    ),
    *(
        "section",
        "timestamp",
        "bestellung",
        "rechnung",
        "commande",
        "facture",
        "pedido",
        "factura",
    ),
)

_STRICT_PATTERNS = {
    "email": regex.compile(
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
    ),
    "ip": regex.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}"),
    "card": regex.compile(r"[0-9](?:[ -]?[0-9])++"),
    "phone": regex.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
}
_AT = r"(?: ?@ ?| ?[\[({]at[\])}] ?)"
_DOT = r"(?:\.| ?[\[({]dot[\])}] ?| dot )"
_EMAIL_SIGN = regex.compile(r"@|[\[({](?i:at)[\])}]")
_LOOSE_PATTERNS = {
    "email": regex.compile(
        rf"(?i)(?<![\w.%+-])[\w.%+-]++{_AT}[\w-]++(?:{_DOT}[\w-]++)++"
    ),
    "ip": regex.compile(
        r"(?<![\w:])[0-9A-Fa-f]{0,4}+(?::[0-9A-Fa-f]{0,4}+){2,7}(?<!\w:)"
    ),
    "iban": regex.compile(
        r"[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [A-Z0-9]{1,3})?)\b"
    ),
}
_NUMBER_RUN = regex.compile(r"[+(]{0,2}[0-9]++(?:[ ()./-]{1,3}[0-9]++)*+")
_DIGIT_GROUP = regex.compile(r"[+(]{0,2}([0-9]+)")
_DIGITS = regex.compile(r"[0-9]+")
_LETTERS = regex.compile(r"\p{L}+")
_DOTTED_QUAD = regex.compile(r"[0-9]+(?:\.[0-9]+){3}")
_SSN = regex.compile(r"(?!000|666|9)[0-9]{3}([ -]?)(?!00)[0-9]{2}\1(?!0000)[0-9]{4}")
_DATE = regex.compile(
    r"\b(?:(?:19|20)\d\d([./-])[01]\d\1[0-3]\d|[0-3]?\d([./-])[0-3]?\d\2(?:19|20)\d\d)\b"
)
_MOST_GROUPS = 7
_CONTEXT_CHARACTERS = 60
_CONTEXT_WORDS = 5


class Span(NamedTuple):
    """A text span with code point offsets; ``end`` is exclusive."""

    kind: str
    start: int
    end: int


class Features(NamedTuple):
    """Format and context features of a candidate, as small integers. Cue distances count words before the span."""

    kind: int
    valid: bool
    length: int
    digits: int
    groups: int
    shortest_group: int
    longest_group: int
    first_group: int
    last_group: int
    spaces: int
    dots: int
    dashes: int
    slashes: int
    colons: int
    brackets: int
    unpaired_bracket: bool
    leading_plus: bool
    leading_zero: bool
    holds_date: bool
    before: int
    two_before: int
    after: int
    two_after: int
    own_cue: int
    other_cue: int


def certain_spans(text: str) -> list[Span]:
    """Return the leftmost, non-overlapping matches of each kind's strict pattern that pass validation."""
    return [
        Span(kind, *match.span())
        for kind, pattern in _STRICT_PATTERNS.items()
        if kind != "email" or "@" in text
        for match in pattern.finditer(text)
        if is_valid(kind, match[0])
    ]


def find_candidate_spans(text: str) -> Iterator[Span]:
    """Yield candidate PII spans, favouring recall. Spans may overlap."""
    if _EMAIL_SIGN.search(text):
        yield from (
            Span("email", *match.span())
            for match in _LOOSE_PATTERNS["email"].finditer(text)
        )
    if text.count(":") > 1:
        yield from (
            Span("ip", *match.span()) for match in _LOOSE_PATTERNS["ip"].finditer(text)
        )
    for match in _LOOSE_PATTERNS["iban"].finditer(text):
        ends = (
            end for end in range(match.start() + 15, match.end()) if text[end] == " "
        )
        yield from (Span("iban", match.start(), end) for end in (*ends, match.end()))
    for run in _NUMBER_RUN.finditer(text):
        groups = [
            (*group.span(), len(group[1]))
            for group in _DIGIT_GROUP.finditer(text, *run.span())
        ]
        for index, (start, _, _) in enumerate(groups):
            digit_count = 0
            for group_count, (_, end, group_length) in enumerate(
                groups[index : index + _MOST_GROUPS], 1
            ):
                digit_count += group_length
                matches_format = {
                    "ip": group_count == 4 and _DOTTED_QUAD.fullmatch(text, start, end),
                    "card": 13 <= digit_count <= 19 and group_count <= 5,
                    "phone": 7 <= digit_count <= 15,
                    "ssn": digit_count == 9 and group_count in (1, 3),
                }
                yield from (
                    Span(kind, start, end)
                    for kind in matches_format
                    if matches_format[kind]
                )


def features(text: str, span: Span) -> Features:
    """Extract the format and context features of a candidate span."""
    value = text[span.start : span.end]
    prefix = text[max(0, span.start - _CONTEXT_CHARACTERS) : span.start]
    group_sizes = [len(group) for group in _DIGITS.findall(value)] or [0]
    preceding_words = _LETTERS.findall(prefix.lower())[: -_CONTEXT_WORDS - 1 : -1]
    adjacent_chars = (
        prefix[-1:],
        prefix[-2:-1],
        text[span.end : span.end + 1],
        text[span.end + 1 : span.end + 2],
    )
    return Features(
        KINDS.index(span.kind),
        is_valid(span.kind, value),
        len(value),
        *(
            sum(group_sizes),
            len(group_sizes),
            min(group_sizes),
            max(group_sizes),
            group_sizes[0],
            group_sizes[-1],
        ),
        *map(value.count, " .-/:"),
        sum(map(value.count, "([{")),
        value.count("(") != value.count(")"),
        "+" in value[:2],
        value.lstrip("(").startswith("0"),
        bool(_DATE.search(value)),
        *map(_character_class, adjacent_chars),
        *(
            _nearest_cue_distance(preceding_words, cues)
            for cues in (CUES[span.kind], OTHER_NUMBER_CUES)
        ),
    )


def is_valid(kind: str, value: str) -> bool:
    """Validate a value by syntax, numeric range, length or checksum, depending on its PII kind."""
    digits = "".join(_DIGITS.findall(value))
    match kind:
        case "email":
            return bool(_STRICT_PATTERNS["email"].fullmatch(value))
        case "ip" if ":" in value:
            return _is_ipv6(value)
        case "ip":
            return all(
                int(octet.lstrip("0")[:4] or 0) <= 255 for octet in value.split(".")
            )
        case "card":
            return 13 <= len(digits) <= 19 and luhn_remainder(digits) == 0
        case "phone":
            return value.startswith("+") and 9 <= len(digits) <= 15
        case "iban":
            return iban_remainder(value.replace(" ", "")) == 1
    return bool(_SSN.fullmatch(value))


def luhn_remainder(digits: str) -> int:
    """Return the Luhn sum modulo 10, which is 0 for a valid card number."""
    return (
        sum(
            sum(divmod(int(digit) * (1 + index % 2), 10))
            for index, digit in enumerate(reversed(digits))
        )
        % 10
    )


def iban_remainder(iban: str) -> int:
    """Return the ISO 7064 remainder, which is 1 for a valid IBAN. The input must not contain spaces."""
    return (
        int("".join(str(int(character, 36)) for character in iban[4:] + iban[:4])) % 97
    )


def _is_ipv6(value: str) -> bool:
    try:
        IPv6Address(value)
    except AddressValueError:
        return False
    return True


def _character_class(character: str) -> int:
    """Rank an adjacent character by how strongly it suggests that the span is part of a longer token."""
    if character.isalnum():
        return 6 if character.isdigit() else 5
    return next(
        (
            rank
            for rank, chars in enumerate((" \t\r\n", ",:", ".", "-/"), 1)
            if character in chars
        ),
        0,
    )


def _nearest_cue_distance(words: list[str], cues: tuple[str, ...]) -> int:
    return next(
        (distance for distance, word in enumerate(words) if word in cues),
        _CONTEXT_WORDS,
    )
