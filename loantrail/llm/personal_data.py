"""PII detection for email addresses, IP addresses, card numbers and phone numbers in a text."""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

PII_KINDS = ("email", "ip", "card", "phone")

_EMAIL_LOCAL_CHARS = "[A-Za-z0-9._%+-]"
_EMAIL_PATTERN = re.compile(
    rf"{_EMAIL_LOCAL_CHARS}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)++"
)
# The lookbehinds do not affect the matches; they avoid retrying at every character of a long run.
_EMAIL_AT_BOUNDARY_PATTERN = re.compile(
    f"(?<!{_EMAIL_LOCAL_CHARS}){_EMAIL_PATTERN.pattern}"
)
_IP_PATTERN = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD_PATTERN = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE_PATTERN = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NON_DIGIT_PATTERN = re.compile("[^0-9]")


class PiiMention(NamedTuple):
    """An entity mention spanning code points ``start`` to ``end``, with its normalised ``value``."""

    start: int
    end: int
    kind: str
    value: str


def find_pii_mentions(text: str) -> list[PiiMention]:
    """Return the PII mentions in ``text``, sorted by start offset and then by kind.

    For each kind, these are the leftmost non-overlapping matches that pass validation.
    """
    return sorted(_iter_pii_mentions(text), key=lambda mention: mention.start)


def _iter_pii_mentions(text: str) -> Iterator[PiiMention]:
    if "@" in text:
        end = 0
        while match := _EMAIL_PATTERN.match(
            text, end
        ) or _EMAIL_AT_BOUNDARY_PATTERN.search(text, end):
            end = match.end()
            yield PiiMention(*match.span(), "email", match[0].lower())
    if not any(digit in text for digit in "0123456789"):
        return
    for match in _IP_PATTERN.finditer(text):
        octets = [octet.lstrip("0") or "0" for octet in match[0].split(".")]
        if all(len(octet) <= 3 and int(octet) <= 255 for octet in octets):
            yield PiiMention(*match.span(), "ip", ".".join(octets))
    for match in _CARD_PATTERN.finditer(text):
        digits = _NON_DIGIT_PATTERN.sub("", match[0])
        if 14 <= len(digits) <= 19 and _passes_luhn(digits):
            yield PiiMention(*match.span(), "card", digits)
    for match in _PHONE_PATTERN.finditer(text):
        digits = _NON_DIGIT_PATTERN.sub("", match[0])
        if 10 <= len(digits) <= 15:
            yield PiiMention(*match.span(), "phone", digits)


def _passes_luhn(digits: str) -> bool:
    undoubled = digits[-1::-2]
    doubled = digits[-2::-2]
    return (
        sum(map(int, undoubled)) + sum(sum(divmod(2 * int(d), 10)) for d in doubled)
    ) % 10 == 0
