"""Detection of direct identifiers (PII) in text: email addresses, IP addresses, card numbers and phone numbers."""

import re
from typing import NamedTuple


class Identifier(NamedTuple):
    """A detected span in code points, end exclusive, with its value normalised for case and spacing."""

    kind: str
    start: int
    end: int
    value: str


def _extract_digits(found: re.Match) -> str:
    return re.sub(r"[^0-9]", "", found[0])


def _parse_email(found: re.Match) -> str | None:
    return found[0].lower() if found["rest"] else None


def _parse_ip(found: re.Match) -> str | None:
    octets = [octet.lstrip("0") or "0" for octet in found[0].split(".")]
    return (
        ".".join(octets)
        if found["rest"]
        and all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)
        else None
    )


def _parse_card_number(found: re.Match) -> str | None:
    digits = _extract_digits(found)
    if not 14 <= len(digits) <= 19:
        return None
    luhn_sum = sum(
        sum(divmod(int(digit) << position % 2, 10))
        for position, digit in enumerate(reversed(digits))
    )
    return digits if luhn_sum % 10 == 0 else None


def _parse_phone(found: re.Match) -> str | None:
    digits = _extract_digits(found)
    return digits if 10 <= len(digits) <= 15 else None


# Maps each kind to its regex and a parser that returns the normalised value, or None if invalid. `rest` is optional so
# that a long run of letters or digits is consumed once; a failed match would be retried from each of its characters.
_DETECTORS = {
    "email": (
        re.compile(r"[A-Za-z0-9._%+-]++(?P<rest>@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)+)?"),
        _parse_email,
    ),
    "ip": (re.compile(r"[0-9]++(?P<rest>(?:\.[0-9]++){3})?"), _parse_ip),
    "card": (re.compile(r"[0-9](?:[ -]?[0-9])+"), _parse_card_number),
    "phone": (re.compile(r"\+[0-9][ ().0-9-]+[0-9]"), _parse_phone),
}

IDENTIFIER_TYPES = tuple(_DETECTORS)

# Every identifier contains a match of this pattern, so texts without a match can be skipped.
PII_PREFILTER_PATTERN = r"@|[0-9][ ().-]*[0-9][ ().-]*[0-9]"


def find_identifiers(text: str) -> list[Identifier]:
    """Return the leftmost non-overlapping matches of each kind that pass validation. Different kinds may overlap."""
    return [
        Identifier(kind, *match.span(), value)
        for kind, (pattern, parse) in _DETECTORS.items()
        for match in pattern.finditer(text)
        if (value := parse(match))
    ]
