"""Transducers that deobfuscate PII and track the source offsets of each output character."""

import html
import re
import unicodedata
from bisect import bisect_right
from collections.abc import Callable
from dataclasses import dataclass
from functools import cache
from typing import NamedTuple

# Cyrillic and Greek homoglyphs of Latin letters, plus full stop variants.
_HOMOGLYPHS = {
    **dict(zip("аԁеһіјӏорԛѕсԝху", "adehijlopqscwxy", strict=True)),
    **dict(zip("АВСЕНІЈКМОРЅТХУ", "ABCEHIJKMOPSTXY", strict=True)),
    **dict(zip("αικορυν", "aikopuv", strict=True)),
    **dict(zip("ΑΒΕΗΙΚΜΝΟΡΤΧΥΖ", "ABEHIKMNOPTXYZ", strict=True)),
    **dict.fromkeys("。｡", "."),
}
# Digit names in numeric order, and repeat words such as the "double" in "double seven".
_DIGIT_NAMES = (
    "zero",
    "one",
    "two",
    "three",
    "four",
    "five",
    "six",
    "seven",
    "eight",
    "nine",
)
_DIGITS = {**{name: str(digit) for digit, name in enumerate(_DIGIT_NAMES)}, "oh": "0"}
_REPEAT_COUNTS = {"double": 2, "triple": 3}
# Common generic and reserved top-level domains, then common country codes that are not English words.
_GENERIC_TLDS = "com|org|net|edu|gov|mil|int|info|biz|dev|xyz|example|invalid|test"
_COUNTRY_TLDS = "ai|ar|au|br|ca|ch|cn|co|cz|de|dk|es|eu|fi|fr|gr|hu|ie|il|io|jp|kr|mx|nl|nz|pl|pt|ru|se|tr|ua|uk|za"

_SPELLED_DIGIT = rf"\b(?:(?:{'|'.join(_REPEAT_COUNTS)})[ -])?(?:{'|'.join(_DIGITS)})\b"
_CHARACTER_REFERENCE = "&(?:#[0-9]{1,7}|#[xX][0-9a-fA-F]{1,6}|commat|period|plus|nbsp);"
# Accented Latin letters are normal spelling, not obfuscation.
_UNUSUAL_CHARACTER = "[^\x00-\x7fÀ-ɏ]"
_SPACED_CHARACTERS = r"\b[A-Za-z0-9](?: [A-Za-z0-9@._-](?![A-Za-z0-9])){5,}+"

_DELIMITED_AT = r"(?: {0,3}[\[({<] ?(?:at|@) ?[\])}>] {0,3}|_at_|-at-|%40)"
_DELIMITED_DOT = r"(?: {0,3}[\[({<] ?(?:dot|\.) ?[\])}>] {0,3}|_dot_|-dot-)"
_OBFUSCATED_DOT = rf"(?:{_DELIMITED_DOT}| (?:dot|\.) )"
# Any other two letters may be a word, as in "the dot in the middle", so they match as a TLD only if no word follows.
_TLD = rf"(?:(?:{_GENERIC_TLDS}|{_COUNTRY_TLDS})\b|[a-z]{{2}}(?! ?[a-z0-9]))"
_HOST = "[a-z0-9.-]{1,253}"
_DOMAIN = rf"{_HOST}{_DELIMITED_DOT}|(?>{_OBFUSCATED_DOT}|[a-z0-9.-]){{1,253}}?(?:{_OBFUSCATED_DOT}|\.){_TLD}"
_UPPERCASE_AT = "(?-i:(?<![A-Z]) AT (?=[a-z]))"
# A standalone "@" is common in prose, so it matches only before a likely domain. The word "at" also requires an
# obfuscated dot, uppercase "AT" within lowercase text, or a contact phrase such as "email me at".
_OBFUSCATED_AT = rf"(?:{_DELIMITED_AT}|(?: @ |{_UPPERCASE_AT}| at (?={_HOST}{_OBFUSCATED_DOT}[a-z]))(?={_DOMAIN}))"
_CONTACT_PREFIX = r"\b(?:e-?mail(?: address)?:|(?:e-?mail|mail|contact|reach|write to) (?:me|us)(?::| at))"
_AT_AFTER_CONTACT_PREFIX = rf"{_CONTACT_PREFIX} [a-z0-9._+-]{{1,64}}( at )(?={_DOMAIN})"
_COMPLETE_NUMBER = (
    r"(?<![0-9.])(?:[0-9]{14,19}|[0-9]{1,3}(?:\.[0-9]{1,3}){3})(?!\.?[0-9])"
)
# RE2 prefilter that matches every text in which the transducers could produce a digit or an at sign.
OBFUSCATION_PREFILTER = (
    rf"(?i:{_SPELLED_DIGIT}|{_DELIMITED_AT}|{_OBFUSCATED_DOT}| at [a-z0-9.-]+\.[a-z])"
    f"|{_CHARACTER_REFERENCE}|{_UNUSUAL_CHARACTER}"
)


class _Edit(NamedTuple):
    """Mapping from an output span to the input span it replaced."""

    start: int
    end: int
    source_start: int
    source_end: int


@dataclass(frozen=True)
class Transducer:
    """Replaces every match of ``pattern`` with the result of calling ``rewrite`` on it.

    If the pattern ends in a capture group, only that group is replaced and the preceding text is kept as context.
    """

    pattern: re.Pattern
    rewrite: Callable[[str], str]

    def apply(self, text: str) -> tuple[str, list[_Edit]]:
        """Return the rewritten text and the edits that shifted its character offsets."""
        edits = [_Edit(0, 0, 0, 0)]

        def replace(match: re.Match) -> str:
            source_start, source_end = match.span(self.pattern.groups)
            replacement = self.rewrite(text[source_start:source_end])
            if len(replacement) != source_end - source_start:
                start = source_start + edits[-1].end - edits[-1].source_end
                edits.append(
                    _Edit(start, start + len(replacement), source_start, source_end)
                )
            return text[match.start() : source_start] + replacement

        return self.pattern.sub(replace, text), edits


@cache
def _fold_to_ascii(character: str) -> str:
    """Return a character's ASCII equivalent, or itself if it has none. Drop invisible and combining characters."""
    if (digit := unicodedata.decimal(character, None)) is not None:
        return str(digit)
    normalized = unicodedata.normalize("NFKC", character)
    folded = (
        normalized if normalized.isascii() else _HOMOGLYPHS.get(character, character)
    )
    return {"Cf": "", "Me": "", "Mn": "", "Pd": "-", "Zs": " "}.get(
        unicodedata.category(character), folded
    )


def _parse_spelled_digit(words: str) -> str:
    tokens = re.findall("[a-z]+", words.lower())
    return _DIGITS[tokens[-1]] * _REPEAT_COUNTS.get(tokens[0], 1)


def _collapse_spaced_email(spaced: str) -> str:
    return spaced.replace(" ", "") if "@" in spaced else spaced


def _compile_infix_pattern(pattern: str) -> re.Pattern:
    return re.compile(rf"(?<=[a-z0-9]){pattern}(?=[a-z0-9])", re.IGNORECASE | re.ASCII)


TRANSDUCERS = (
    Transducer(re.compile(_CHARACTER_REFERENCE), html.unescape),
    Transducer(re.compile(_UNUSUAL_CHARACTER), _fold_to_ascii),
    Transducer(re.compile(_SPACED_CHARACTERS), _collapse_spaced_email),
    Transducer(
        re.compile(rf"\b(?ai:{_SPELLED_DIGIT})\b(?ai:(?:,? |-)(?={_SPELLED_DIGIT}))?"),
        _parse_spelled_digit,
    ),
    Transducer(re.compile(r"\b(?ai:plus) ?(?=[0-9])"), lambda _: "+"),
    Transducer(_compile_infix_pattern(_OBFUSCATED_AT), lambda _: "@"),
    Transducer(
        re.compile(_AT_AFTER_CONTACT_PREFIX, re.IGNORECASE | re.ASCII), lambda _: "@"
    ),
    Transducer(_compile_infix_pattern(_OBFUSCATED_DOT), lambda _: "."),
    # Delimit a complete number with newlines so that it is not merged with adjacent digits into one that is too long.
    Transducer(
        re.compile(f" ?{_COMPLETE_NUMBER} ?"), lambda number: number.replace(" ", "\n")
    ),
)


class DeobfuscatedText:
    """Text with all transducers applied, whose spans can be mapped back to the original."""

    def __init__(self, original: str):
        self.text, self._edits = original, []
        for transducer in TRANSDUCERS:
            self.text, edits = transducer.apply(self.text)
            self._edits.append(edits)

    def source_range(self, start: int, end: int) -> tuple[int, int]:
        """Map the span ``text[start:end]``, which must be non-empty, to its span in the original text."""
        for edits in reversed(self._edits):
            start = _get_source_span(edits, start)[0]
            end = _get_source_span(edits, end - 1)[1]
        return start, end


def _get_source_span(edits: list[_Edit], offset: int) -> tuple[int, int]:
    edit = edits[bisect_right(edits, offset, key=lambda edit: edit.start) - 1]
    if offset < edit.end:
        return edit.source_start, edit.source_end
    source_offset = edit.source_end + offset - edit.end
    return source_offset, source_offset + 1
