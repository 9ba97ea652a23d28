"""Detect and redact email addresses, IPv4 addresses, card numbers and phone numbers, including obfuscated ones.

The same detectors run on both the original and the deobfuscated text. Matches in the latter are mapped back to source
offsets, so a span always covers the original characters, including any obfuscation.
"""

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import coalesce

from lakeworks.llm.arrow import apply_in_slices
from lakeworks.llm.deobfuscation import OBFUSCATION_PREFILTER, DeobfuscatedText
from lakeworks.llm.spans import find_in_texts, prefilter_texts

PII_KINDS = ("email", "ip", "card", "phone")

# The lookbehinds and possessive quantifiers do not affect the matches; they keep the search linear on very long runs.
_LOCAL_PART_CHAR = "[A-Za-z0-9._%+-]"
_EMAIL = re.compile(rf"{_LOCAL_PART_CHAR}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_EMAIL_AT_BOUNDARY = re.compile(f"(?<!{_LOCAL_PART_CHAR}){_EMAIL.pattern}")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile("[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_PII_PREFILTER = f"[0-9@]|{OBFUSCATION_PREFILTER}"


def find_pii_spans(text: Column | str) -> Column:
    """Return the PII spans (kind, start, end, disguised) in the full text, sorted by start, then ``PII_KINDS`` order.

    Unobfuscated spans of the same kind are leftmost, non-overlapping matches. A span is ``disguised`` if it is found
    only after deobfuscation or extends past the unobfuscated match at that position. A null or empty text has no spans.
    """
    return find_in_texts(
        find_pii,
        _PII_PREFILTER,
        text,
        "kind: string, start: int, end: int, disguised: boolean",
    )


def redact_pii(text: Column | str) -> Column:
    """Replace each PII span with its kind, such as ``<EMAIL>``. Overlapping spans are merged; nulls are preserved."""

    def redact_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                candidate and _redact_text(candidate)
                for candidate in prefilter_texts(texts, _PII_PREFILTER)
            ],
            pa.string(),
        )

    return coalesce(apply_in_slices(redact_batch, text, "string"), text)


def find_pii(text: str) -> list[tuple[str, int, int, bool]]:
    """Return the PII spans in a single string, as described in ``find_pii_spans``."""
    spans = [(kind, *match.span(), False) for kind, match in _find_identifiers(text)]
    deobfuscated = DeobfuscatedText(text)
    if deobfuscated.text != text:
        spans += [
            (kind, *deobfuscated.source_range(*match.span()), True)
            for kind, match in _find_identifiers(deobfuscated.text)
        ]
    spans.sort(key=lambda span: (span[1], PII_KINDS.index(span[0]), span[3]))
    max_end_by_kind = dict.fromkeys(PII_KINDS, 0)
    deduplicated = []
    for kind, start, end, is_obfuscated in spans:
        if not is_obfuscated or end > max_end_by_kind[kind]:
            deduplicated.append((kind, start, end, is_obfuscated))
            max_end_by_kind[kind] = max(max_end_by_kind[kind], end)
    return deduplicated


def _redact_text(text: str) -> str:
    segments, cursor = [], 0
    for kind, start, end, _ in find_pii(text):
        if start >= cursor:
            segments += [text[cursor:start], f"<{kind.upper()}>"]
        cursor = max(cursor, end)
    return "".join([*segments, text[cursor:]])


def _find_identifiers(text: str) -> Iterator[tuple[str, re.Match]]:
    end = 0
    while match := _EMAIL.match(text, end) or _EMAIL_AT_BOUNDARY.search(text, end):
        yield "email", match
        end = match.end()
    for kind, pattern, is_valid in (
        ("ip", _IP, _is_ip),
        ("card", _CARD, _is_card),
        ("phone", _PHONE, _is_phone),
    ):
        yield from (
            (kind, match) for match in pattern.finditer(text) if is_valid(match[0])
        )


def _extract_digits(found: str) -> list[int]:
    return [int(character) for character in found if character.isdigit()]


def _is_ip(found: str) -> bool:
    octets = [octet.lstrip("0") for octet in found.split(".")]
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card(found: str) -> bool:
    digits = _extract_digits(found)[::-1]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 14 <= len(digits) <= 19 and luhn_sum % 10 == 0


def _is_phone(found: str) -> bool:
    return 10 <= len(_extract_digits(found)) <= 15
