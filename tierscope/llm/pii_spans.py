"""Find PII spans in text: strict pattern matches, and candidates for a model to classify.

Every pattern runs in linear time on any input, and none matches across a newline.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import regex

PII_KINDS = ("email", "ip", "card", "phone", "ssn", "iban", "secret")

# Lines that do not match this pattern contain no strict or candidate spans.
PREFILTER_PATTERN = r"[0-9@]|[\[(][aA][tT][\])]| (?:dot|DOT) "


class Span(NamedTuple):
    """A code point range ``[start, end)`` of kind ``PII_KINDS[kind]``. Spans sort by start, then kind."""

    start: int
    kind: int
    end: int


_EMAIL, _IP, _CARD, _PHONE, _SSN, _IBAN, _SECRET = range(len(PII_KINDS))

_PREFILTER_REGEX = re.compile(PREFILTER_PATTERN)

# The lookbehinds only skip start positions where the match is already known to fail.
_STRICT_PATTERNS = {
    _EMAIL: regex.compile(
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
    ),
    _IP: re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"),
    _CARD: re.compile(r"[0-9](?:[ -]?[0-9])++"),
    _PHONE: re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
}

_AT = r"(?: ?@ ?| ?[\[(]at[\])] ?| at )"
_DOT = r"(?:\.| ?[\[(]dot[\])] ?| dot )"
_LOOSE_PATTERNS = (
    (_EMAIL, re.compile(r"(?<![\w.%+-])[\w.%+-]++@[\w-]++(?:\.[\w-]++)*+")),
    (
        _EMAIL,
        re.compile(
            rf"(?<![\w.%+-])[\w.%+-]++{_AT}[\w-]++(?:{_DOT}[\w-]++)++(?!@)",
            re.IGNORECASE,
        ),
    ),
    (_IP, re.compile(r"(?<![\w:])(?:[0-9A-Fa-f]{0,4}:){2,7}[0-9A-Fa-f]{1,4}(?!\w)")),
    (_IBAN, re.compile(r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[0-9]{1,3})?\b")),
    (
        _SECRET,
        re.compile(
            r"(?<![A-Za-z0-9_+-])(?=[A-Za-z_+-]*+[0-9])[A-Za-z0-9_+-]{20,}+={0,2}"
        ),
    ),
)

# Numbers are written in digit groups. Any short run of groups is a candidate for each kind with that digit count.
_NUMBER_GROUP = re.compile(r"\+?\(?[0-9]++(?:[()./-]{1,2}[0-9]++)*+(?:\)(?= [0-9]))?")
_MAX_NUMBER_GROUPS = 6
_DIGIT_COUNTS_BY_KIND = {_CARD: range(12, 20), _PHONE: range(7, 16), _SSN: range(9, 10)}

_CONTEXT_CHARS = 32
_WORD = re.compile(r"[^\W\d_]+")
_NON_DIGITS = re.compile(r"[^0-9]+")
_NEIGHBOURING_DIGITS = re.compile(r"[ .-]?[()]?([0-9]*)")
_DATE = re.compile(
    r"(?<!\d)(?:(?:19|20)\d\d[./-]\d\d?[./-]\d\d?|\d\d?[./-]\d\d?[./-](?:19|20)\d\d)(?!\d)"
)
_YEARS = re.compile(r"(?:(?:1[89]|20)\d\d\b\W*)+")
_OBFUSCATED_SEPARATOR = re.compile(r"[\[(](?:at|dot)[\])]| dot ", re.IGNORECASE)
_COMMON_TLD = re.compile(
    r"\W(?:com|org|net|edu|gov|info|io|de|fr|es|uk)$", re.IGNORECASE
)

# Words that typically precede each PII kind. The "harmless" words precede non-PII numbers and codes.
CUE_WORDS = {
    "email": ("contact", "correo", "courriel", "email", "mail", "write"),
    "ip": ("address", "client", "host", "ip", "login"),
    "card": (
        "amex",
        "card",
        "carte",
        "credit",
        "karte",
        "mastercard",
        "tarjeta",
        "visa",
    ),
    "phone": (
        "call",
        "cell",
        "fax",
        "mobile",
        "phone",
        "tel",
        "telefon",
        "teléfono",
        "téléphone",
    ),
    "ssn": ("security", "social", "ssn", "taxpayer"),
    "iban": ("account", "bank", "compte", "cuenta", "iban", "konto"),
    "secret": ("apikey", "bearer", "key", "password", "secret", "token"),
    "harmless": (
        *(
            "article",
            "build",
            "checksum",
            "commit",
            "ean",
            "invoice",
            "isbn",
            "order",
            "part",
            "population",
        ),
        *(
            "price",
            "reference",
            "revision",
            "serial",
            "sha",
            "ticket",
            "timestamp",
            "total",
            "tracking",
            "version",
        ),
    ),
}


def prefilter_lines(text: str) -> Iterator[tuple[int, str]]:
    """Yield ``(offset, line)`` for each line of the text that matches the prefilter."""
    offset = 0
    for line in text.split("\n"):
        if _PREFILTER_REGEX.search(line):
            yield offset, line
        offset += len(line) + 1


def find_strict_spans(line: str) -> list[Span]:
    """Return the leftmost matches of each strict pattern that pass validation. Invalid matches are not retried."""
    return [
        Span(match.start(), kind, match.end())
        for kind, pattern in _STRICT_PATTERNS.items()
        for match in pattern.finditer(line)
        if _passes_validation(kind, match[0])
    ]


def find_candidate_spans(line: str) -> list[Span]:
    """Return all spans that could be PII. Candidates may overlap, and most are false positives."""
    candidates = {
        Span(match.start(), kind, match.end())
        for kind, pattern in _LOOSE_PATTERNS
        for match in pattern.finditer(line)
    }
    run = []
    for group in _NUMBER_GROUP.finditer(line):
        continues_run = run and line[run[-1].end() : group.start()] == " "
        run = [*run[1 - _MAX_NUMBER_GROUPS :], group] if continues_run else [group]
        n_digits = 0
        for first_group in reversed(run):
            n_digits += len(extract_digits(first_group[0]))
            candidates.update(
                Span(first_group.start(), kind, group.end())
                for kind, counts in _DIGIT_COUNTS_BY_KIND.items()
                if n_digits in counts
            )
    return sorted(candidates)


def extract_span_features(line: str, span: Span) -> list[float]:
    """Return a candidate's feature vector: its one-hot encoded kind, format features and context features."""
    value = line[span.start : span.end]
    before = line[max(span.start - _CONTEXT_CHARS, 0) : span.start]
    after = line[span.end : span.end + _CONTEXT_CHARS]
    kind_one_hot = [span.kind == kind for kind in range(len(PII_KINDS))]
    return [
        *kind_one_hot,
        *_format_features(value, span.kind),
        *_context_features(before, after, span.kind),
    ]


def extract_digits(value: str) -> str:
    """Return only the ASCII digits of a value."""
    return _NON_DIGITS.sub("", value)


def passes_luhn(digits: str) -> bool:
    """Return whether the digits pass the Luhn checksum used for payment card numbers."""
    return (
        sum(
            sum(divmod(int(digit) << index % 2, 10))
            for index, digit in enumerate(reversed(digits))
        )
        % 10
        == 0
    )


def iban_remainder(value: str) -> int:
    """Return the mod-97 checksum of an IBAN, which is 1 if the IBAN is valid."""
    compact = value.replace(" ", "")
    return int("".join(str(int(char, 36)) for char in compact[4:] + compact[:4])) % 97


def _passes_validation(kind: int, value: str) -> bool:
    if kind == _IP:
        octets = [octet.lstrip("0") or "0" for octet in value.split(".")]
        return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)
    digits = extract_digits(value)
    if kind == _CARD:
        return 12 <= len(digits) <= 19 and passes_luhn(digits)
    return kind != _PHONE or 9 <= len(digits) <= 15


def _format_features(value: str, kind: int) -> list[float]:
    digits = extract_digits(value)
    group_sizes = [len(group) for group in _NON_DIGITS.split(value) if group] or [0]
    return [
        len(value),
        min(len(digits), 24),
        len(digits) / len(value),
        len(set(value)),
        *(
            min(size, 20)
            for size in (
                len(group_sizes),
                group_sizes[0],
                group_sizes[-1],
                min(group_sizes),
                max(group_sizes),
            )
        ),
        *(value.count(separator) for separator in " -./:@"),
        value.count("(") + 2 * value.count(")"),
        value.startswith("+"),
        len(digits) - len(digits.lstrip("0")),
        kind == _CARD
        and passes_luhn(digits)
        or kind == _IBAN
        and iban_remainder(value) == 1,
        bool(_DATE.search(value)),
        bool(_YEARS.fullmatch(value)),
        bool(_OBFUSCATED_SEPARATOR.search(value)),
        bool(_COMMON_TLD.search(value)),
    ]


def _context_features(before: str, after: str, kind: int) -> list[float]:
    words_before = set(_WORD.findall(before.lower())[-3:])
    cue_kinds = {
        name for name, cues in CUE_WORDS.items() if not words_before.isdisjoint(cues)
    }
    return [
        PII_KINDS[kind] in cue_kinds,
        "harmless" in cue_kinds,
        bool(cue_kinds - {PII_KINDS[kind], "harmless"}),
        before[-1:].isalnum(),
        after[:1].isalnum(),
        len(_NEIGHBOURING_DIGITS.match(before[::-1])[1]),
        len(_NEIGHBOURING_DIGITS.match(after)[1]),
        before.rstrip(" \"'").endswith("="),
        before.endswith(("$", "€", "£")),
    ]
