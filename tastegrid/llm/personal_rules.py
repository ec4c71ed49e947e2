"""Rule-based PII detection using regexes and validators: email addresses, IPv4 addresses, card and phone numbers."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import regex

from tastegrid.llm.personal_examples import Span


def _digits(text: str) -> list[int]:
    return [int(char) for char in text if char.isdigit()]


def _is_ip(text: str) -> bool:
    return all(
        len(octet) < 3 or (len(octet) == 3 and octet <= "255")
        for octet in (p.lstrip("0") for p in text.split("."))
    )


def _is_card(text: str) -> bool:
    """Return whether the text has 12 to 19 digits with a valid Luhn checksum."""
    digits = _digits(text)[::-1]
    return (
        12 <= len(digits) <= 19
        and (sum(digits[::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2])) % 10
        == 0
    )


# (*SKIP) does not affect the matches. It stops the search from restarting inside a long run that has already failed.
RULES: dict[str, tuple[str, Callable[[str], bool]]] = {
    "email": (
        r"[A-Za-z0-9._%+-]+(*SKIP)@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+",
        lambda text: True,
    ),
    "ip": (r"[0-9]+(*SKIP)(?:\.[0-9]+){3}", _is_ip),
    "card": (r"[0-9]+(?:[\x20-][0-9]+)*", _is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda text: 9 <= len(_digits(text)) <= 15,
    ),
}


def find_rule_spans(text: str) -> Iterator[Span]:
    """Yield each rule's leftmost non-overlapping matches that pass validation. Rejected matches are not rescanned."""
    for kind, (pattern, is_valid) in RULES.items():
        yield from (
            Span(kind, *match.span())
            for match in regex.finditer(pattern, text)
            if is_valid(match[0])
        )
