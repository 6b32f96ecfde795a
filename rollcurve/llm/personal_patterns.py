"""Regex and checksum-based PII detection for email addresses, IP addresses, card numbers and phone numbers."""

import re
import string
from collections.abc import Iterator

PATTERN_KINDS = ("email", "ip", "card", "phone")

_EMAIL_LOCAL_CHARS = string.ascii_letters + string.digits + "._%+-"
_EMAIL_DOMAIN_RE = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
# Matches can only start at the first digit of a run, which keeps the search linear.
_IP_RE = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD_RE = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE_RE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NON_DIGIT_RE = re.compile("[^0-9]")


def extract_digits(text: str) -> str:
    return _NON_DIGIT_RE.sub("", text)


def passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def is_card_number(text: str) -> bool:
    digits = extract_digits(text)
    return 14 <= len(digits) <= 19 and passes_luhn(digits)


def is_ip_address(text: str) -> bool:
    octets = (octet.lstrip("0") for octet in text.split("."))
    return bool(_IP_RE.fullmatch(text)) and all(
        (len(octet), octet) <= (3, "255") for octet in octets
    )


def find_pattern_spans(text: str) -> Iterator[tuple[str, int, int]]:
    """Yield (kind, start, end) for each kind's leftmost non-overlapping matches that pass validation."""
    search_start = 0
    for domain in _EMAIL_DOMAIN_RE.finditer(text):
        start = search_start + len(
            text[search_start : domain.start()].rstrip(_EMAIL_LOCAL_CHARS)
        )
        if start < domain.start():
            yield "email", start, domain.end()
        search_start = domain.end() if start < domain.start() else domain.start() + 1
    yield from (
        ("ip", *match.span())
        for match in _IP_RE.finditer(text)
        if is_ip_address(match[0])
    )
    yield from (
        ("card", *match.span())
        for match in _CARD_RE.finditer(text)
        if is_card_number(match[0])
    )
    yield from (
        ("phone", *match.span())
        for match in _PHONE_RE.finditer(text)
        if 10 <= len(extract_digits(match[0])) <= 15
    )
