"""Regex detection and validation of fixed-format PII."""

from collections.abc import Callable
from typing import NamedTuple

import regex

KINDS = ("email", "ip", "card", "phone")


class Span(NamedTuple):
    """A text span with offsets in code points. ``end`` is exclusive."""

    kind: str
    start: int
    end: int
    by_pattern: bool


def _extract_digits(text: str) -> list[int]:
    return [int(character) for character in text if character.isdigit()]


def _is_ip_address(text: str) -> bool:
    octets = [octet.lstrip("0") or "0" for octet in text.split(".")]
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def _is_card_number(text: str) -> bool:
    digits = _extract_digits(text)
    luhn_sum = sum(digits[-1::-2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[-2::-2]
    )
    return 12 <= len(digits) <= 19 and luhn_sum % 10 == 0


def _is_phone_number(text: str) -> bool:
    return 9 <= len(_extract_digits(text)) <= 15


# An email or IP match that fails at the start of a character run also fails inside it. The
# lookbehinds skip those attempts, which would take quadratic time on a long run.
_LOCAL_PART_CHAR = r"[A-Za-z0-9._%+-]"
_EMAIL = rf"(?:\G|(?<!{_LOCAL_PART_CHAR})){_LOCAL_PART_CHAR}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+"
_RULES: dict[str, tuple[regex.Pattern, Callable[[str], bool]]] = {
    "email": (regex.compile(_EMAIL), bool),
    "ip": (regex.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"), _is_ip_address),
    "card": (regex.compile(r"[0-9](?:[\x20-]?[0-9])+"), _is_card_number),
    "phone": (regex.compile(r"\+[0-9][\x20().0-9-]+[0-9]"), _is_phone_number),
}


def find_patterns(text: str) -> list[Span]:
    """Return each PII kind's leftmost non-overlapping matches, dropping any that are invalid."""
    has_digit = any(digit in text for digit in "0123456789")
    return [
        Span(kind, *match.span(), True)
        for kind, (pattern, is_valid) in _RULES.items()
        if ("@" in text if kind == "email" else has_digit)
        for match in pattern.finditer(text)
        if is_valid(match[0])
    ]
