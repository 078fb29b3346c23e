"""Detect direct identifiers (PII) in text: email and IPv4 addresses, card and phone numbers.

Each kind is matched leftmost without overlaps, and a match that fails validation is discarded
entirely. The patterns never backtrack over a long run, so matching is linear in the text length.
"""

import re
import string
from collections.abc import Iterator

KINDS = ("email", "ip", "card", "phone")

# Every identifier contains a match for this pattern, so a DFA can cheaply filter out most texts.
PREFILTER_PATTERN = r"@|\+[0-9]|[0-9]\.[0-9]+\.[0-9]|(?:[0-9][ -]?){16}"

_LOCAL_PART = string.ascii_letters + string.digits + "._%+-"
_AT_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


def find_identifiers(text: str) -> list[tuple[str, int, int]]:
    """Return (kind, start, end) for every identifier, ordered by ``KINDS`` and then by position."""
    identifiers = [("email", *span) for span in _find_emails(text)]
    for kind, pattern, is_valid in (
        ("ip", _IP, _is_ip),
        ("card", _CARD, _is_card),
        ("phone", _PHONE, _is_phone),
    ):
        identifiers += [
            (kind, *match.span())
            for match in pattern.finditer(text)
            if is_valid(match[0])
        ]
    return identifiers


def canonicalise(kind: str, value: str) -> str:
    """Return the canonical form of an address or number, prefixed with its kind."""
    return f"{kind}:{_extract_digits(value) if kind in ('card', 'phone') else value.lower()}"


def _find_emails(text: str) -> Iterator[tuple[int, int]]:
    """Yield email spans by matching each domain first, then scanning back for the local part."""
    min_start = 0
    for domain_match in _AT_DOMAIN.finditer(text):
        at_index = domain_match.start()
        start = min_start + len(text[min_start:at_index].rstrip(_LOCAL_PART))
        if start < at_index:
            yield start, domain_match.end()
        min_start = domain_match.end() if start < at_index else at_index


def _extract_digits(value: str) -> str:
    return re.sub("[^0-9]", "", value)


def _is_ip(value: str) -> bool:
    octets = (octet.lstrip("0").zfill(3) for octet in value.split("."))
    return all(len(octet) == 3 and octet <= "255" for octet in octets)


def _is_card(value: str) -> bool:
    """Return whether the value has 16 to 19 digits and passes the Luhn check."""
    digits = _extract_digits(value)
    if not 16 <= len(digits) <= 19:
        return False
    weighted_digits = (
        int(digit) * (1 + i % 2) for i, digit in enumerate(reversed(digits))
    )
    return sum(sum(divmod(product, 10)) for product in weighted_digits) % 10 == 0


def _is_phone(value: str) -> bool:
    return 8 <= len(_extract_digits(value)) <= 15
