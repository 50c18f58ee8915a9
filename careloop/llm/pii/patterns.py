"""Rule-based PII detection using fixed patterns and checksums. Every search is linear in the text length."""

import re
from collections.abc import Iterator
from string import ascii_letters, digits
from typing import NamedTuple

PATTERN_KINDS = ("email", "ip", "card", "phone")

_EMAIL_LOCAL_PART_CHARS = ascii_letters + digits + "._%+-"
_EMAIL_DOMAIN_PATTERN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP_PATTERN = re.compile(r"[0-9](?<![0-9]{2})[0-9]*(?:\.[0-9]+){3}")
_CARD_PATTERN = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE_PATTERN = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NON_DIGIT_PATTERN = re.compile(r"[^0-9]+")


class Span(NamedTuple):
    """A PII span with code point offsets. ``end`` is exclusive."""

    kind: str
    start: int
    end: int


def find_pattern_spans(text: str) -> list[Span]:
    """Return the leftmost non-overlapping matches that pass validation, by kind. Different kinds may overlap."""
    return [
        *_find_emails(text),
        *(
            Span("ip", *match.span())
            for match in _IP_PATTERN.finditer(text)
            if all(map(_is_valid_octet, match[0].split(".")))
        ),
        *(
            Span("card", *match.span())
            for match in _CARD_PATTERN.finditer(text)
            if _is_card_number(extract_digits(match[0]))
        ),
        *(
            Span("phone", *match.span())
            for match in _PHONE_PATTERN.finditer(text)
            if 8 <= len(extract_digits(match[0])) <= 15
        ),
    ]


def extract_digits(text: str) -> str:
    """Remove all characters except ASCII digits."""
    return _NON_DIGIT_PATTERN.sub("", text)


def passes_luhn(number: str) -> bool:
    """Return whether a digit string passes the Luhn checksum used by payment cards."""
    return (
        sum(
            sum(divmod(int(digit) * (1 + i % 2), 10))
            for i, digit in enumerate(reversed(number))
        )
        % 10
        == 0
    )


def iban_remainder(account: str) -> int:
    """Return the mod-97 remainder of a short ASCII alphanumeric string, which is 1 for a valid IBAN."""
    return int("".join(str(int(char, 36)) for char in account[4:] + account[:4])) % 97


def _find_emails(text: str) -> Iterator[Span]:
    """Find emails by scanning backward from each ``@``; a forward search would be quadratic on long words."""
    search_start = 0
    for domain in _EMAIL_DOMAIN_PATTERN.finditer(text):
        start = search_start + len(
            text[search_start : domain.start()].rstrip(_EMAIL_LOCAL_PART_CHARS)
        )
        if start < domain.start():
            yield Span("email", start, domain.end())
        search_start = domain.end() if start < domain.start() else domain.start()


def _is_valid_octet(number: str) -> bool:
    significant_digits = number.lstrip("0")
    return len(significant_digits) <= 3 and int(significant_digits or "0") <= 255


def _is_card_number(number: str) -> bool:
    return 16 <= len(number) <= 19 and passes_luhn(number)
