"""Detect fixed-format PII with regular expressions and validate the matches."""

from __future__ import annotations

import re
from typing import NamedTuple


class Span(NamedTuple):
    """A text span with zero-based code point offsets and an exclusive end."""

    kind: str
    start: int
    end: int


# Group 1 captures the PII value. If it fails at the start of a character run it also fails anywhere within it,
# so the second alternative consumes the whole run to keep the search linear.
_PATTERNS = {
    "email": re.compile(
        r"([A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)|[A-Za-z0-9._%+-]+"
    ),
    "ip": re.compile(r"([0-9]+\.[0-9]+\.[0-9]+\.[0-9]+)|[0-9]+"),
    "card": re.compile(r"([0-9](?:[ -]?[0-9])+)"),
    "phone": re.compile(r"(\+[0-9][ ().0-9-]+[0-9])"),
}
PATTERN_KINDS = tuple(_PATTERNS)

_DIGIT = re.compile("[0-9]")
_PII_PREFILTER = re.compile("[0-9@]")


def find_pattern_spans(text: str) -> list[Span]:
    """Return each kind's leftmost non-overlapping matches that pass validation.

    Substrings of an invalid match are not retried.
    """
    spans, start = [], 0
    # No pattern crosses a newline and each needs a digit or an @, so only lines containing one are scanned.
    while hit := _PII_PREFILTER.search(text, start):
        start, end = text.rfind("\n", 0, hit.start()) + 1, text.find("\n", hit.start())
        end = len(text) if end < 0 else end
        for kind, pattern in _PATTERNS.items():
            matches = (
                match for match in pattern.finditer(text, start, end) if match[1]
            )
            spans += [
                Span(kind, *match.span())
                for match in matches
                if _is_valid(kind, match[1])
            ]
        start = end
    return spans


def is_plausible(kind: str, value: str) -> bool:
    """Return whether a value passes the basic format checks for its PII kind.

    An e-mail address needs an @ and a dot, which may be spelt out. An IPv4 address needs four octets up to 255.
    A card number needs 13 to 19 digits, and a phone number 9 to 15.
    """
    if kind == "email":
        return all(
            re.search(pattern, value[1:-1])
            for pattern in (r"(?i)@|\bat\b", r"(?i)\.|\bdot\b")
        )
    if kind == "ip" and ":" not in value:
        octets = [octet.lstrip("0").rjust(3, "0") for octet in value.split(".")]
        return len(octets) == 4 and all(
            len(octet) == 3 and octet.isdigit() and octet <= "255" for octet in octets
        )
    digits = _DIGIT.findall(value)
    if kind == "card":
        return 13 <= len(digits) <= 19
    return kind != "phone" or 9 <= len(digits) <= 15


def _is_valid(kind: str, value: str) -> bool:
    return is_plausible(kind, value) and (
        kind != "card" or _luhn_sum(_DIGIT.findall(value)) % 10 == 0
    )


def _luhn_sum(digits: list[str]) -> int:
    """Compute the Luhn sum: double every second digit from the right, then add up all resulting digits."""
    return sum(
        sum(divmod(int(digit) << position % 2, 10))
        for position, digit in enumerate(reversed(digits))
    )
