"""Personal data against plain patterns, and behind disguises. Every address and number here is made up."""

import random
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from lakeworks.llm.deobfuscation import DeobfuscatedText
from lakeworks.llm.pii import find_pii, find_pii_spans, redact_pii
from tests.llm.support import EDGE_CASE_TEXTS, evaluate_column

TEXT_FRAGMENTS = [
    *"@..+ -()_é",
    "a",
    "b.c",
    "25",
    "256",
    "007.",
    "1.",
    "4111 1111 ",
    "1111",
]
TEXT_FRAGMENTS += [
    " at ",
    " dot ",
    "[AT]",
    "one",
    "４",
    "\u200b",
    "&commat;",
    "oh",
    "org",
]
EMAIL_CONTEXT_PREFIXES = [
    "E-mail: ",
    "My email address: ",
    "Reach me at ",
    "Write to us: ",
]


def passes_luhn(digits: str) -> bool:
    return (
        sum(
            sum(map(int, str(int(digit) * (1 + place % 2))))
            for place, digit in enumerate(digits[::-1])
        )
        % 10
        == 0
    )


def plain_spans(text: str) -> list[tuple]:
    rules = {
        "email": (
            r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            lambda found, digits: True,
        ),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda found, digits: max(map(int, found.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda found, digits: 14 <= len(digits) <= 19 and passes_luhn(digits),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda found, digits: 10 <= len(digits) <= 15,
        ),
    }
    spans = [
        (kind, *match.span(), False)
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0], re.sub("[^0-9]", "", match[0]))
    ]
    return sorted(spans, key=lambda span: span[1])


def test_plain_spans_equal_those_of_the_plain_patterns_and_no_text_is_wrongly_skipped(
    documents,
):
    generator = random.Random(4)
    texts = [
        "".join(generator.choices(TEXT_FRAGMENTS, k=generator.choice([5, 60])))
        for _ in range(6000)
    ] + ["a@b.c_d@e.f"]
    found = [
        list(map(tuple, spans))
        for spans in evaluate_column(documents(*texts), find_pii_spans("text"))
    ]
    assert found == list(map(find_pii, texts))
    assert [[span for span in spans if not span[3]] for spans in found] == list(
        map(plain_spans, texts)
    )
    assert {span[0] for spans in found for span in spans if not span[3]} == {
        "email",
        "ip",
        "card",
        "phone",
    }


@pytest.mark.parametrize(
    ("kind", "disguise"),
    [
        ("email", "ada [at] mail [dot] example"),
        ("email", "ada dot lee at mail dot example"),
        ("email", "ada(AT)mail.example"),
        ("email", "ada AT mail.example"),
        ("email", "аdа＠mаil．exаmple"),
        ("email", "ada@\u200bmail.\u00adexample"),
        ("email", "ada  [ at ]  mail  [ dot ]  example"),
        ("email", "ada at mail [dot] museum"),
        ("email", "ada [at] mail dot museum"),
        ("email", "ada at mail dot made-up.org"),
        ("email", "ada at made-up dot it"),
        ("email", "ada @ mail . example"),
        ("email", "a d a @ m a i l . e x a m p l e"),
        ("email", "&#97;da&#x40;mail&period;exampl&#101;"),
        ("email", "ada&commat;mail.example"),
        ("email", "ada%40mail.example"),
        ("email", "a\u0336da@m\u0336ail.example"),
        ("ip", "192[.]0[.]2[.]one"),
        ("ip", "192 dot oh dot two dot two double five"),
        ("ip", "１９２ dot ０ dot ٢ dot 17"),
        ("ip", "one nine two dot zero dot two dot one seven"),
        ("card", "four one one one 1111\u20111111\u2011111 One"),
        ("phone", "plus one five five five zero one zero zero one nine nine"),
        ("phone", "plus one, triple five, oh one oh, oh one double-nine"),
        ("phone", "+1\ufe0f\u20e35\ufe0f\u20e355 010 0199"),
    ],
)
def test_a_disguised_span_covers_exactly_its_source_characters(kind, disguise):
    before = "\u200b🚗 ﬁve or two: "
    assert find_pii(f"{before}{disguise}\u200b, thanks") == [
        (kind, len(before), len(before) + len(disguise), True)
    ]


def test_a_bare_at_before_a_plain_domain_counts_only_where_an_address_is_announced(
    documents,
):
    announced = [
        f"{phrase}ada.lee at mail.example today" for phrase in EMAIL_CONTEXT_PREFIXES
    ]
    everyday = [
        "Contact us at mail.example",
        "Our email is hosted at mail.example",
        "SHOP AT mail.example",
    ]
    redacted = evaluate_column(
        documents(*announced, "ada AT mail.example", *everyday), redact_pii("text")
    )
    assert redacted == [
        *(f"{phrase}<EMAIL> today" for phrase in EMAIL_CONTEXT_PREFIXES),
        "<EMAIL>",
        *everyday,
    ]


def test_numbers_that_run_together_are_told_apart():
    text = "+1 (555) 010-0199 192.0.2.1 4111111111111111 7"
    found = [(kind, text[start:end]) for kind, start, end, _ in find_pii(text)]
    assert found == [
        ("phone", "+1 (555) 010-0199"),
        ("ip", "192.0.2.1"),
        ("card", "4111111111111111"),
    ]


def test_everyday_text_is_left_alone():
    text = "We met at noon. Look at example.com, the dot com of one or two plus three; привет at ten dot. Version 1.2.3"
    assert find_pii(text) == []


@pytest.mark.parametrize(
    "text",
    [
        "look at the dot product",
        "look at the dot in the middle",
        "they are good at polka dot art",
        "we met at noon . then we left",
        "we met at noon . it rained",
        "stare at a dot compulsively",
        "buy 5 @ 3.50 each",
        "one, two, three, oh dear, a b c d e f g",
        "fish &#38; chips &#0; &#9999999; at 100%40",
    ],
)
def test_everyday_words_do_not_make_an_address(text):
    assert find_pii(text) == []


@pytest.mark.parametrize(
    "piece", ["a at ", "a dot ", "a-dot-", "a ", "double ", " ", "&#"]
)
def test_long_runs_of_half_disguises_hide_nothing_after_them(piece):
    before = f"a at {piece * 50_000}; "
    assert find_pii(f"{before}192[.]0[.]2[.]1")[-1] == (
        "ip",
        len(before),
        len(before) + 15,
        True,
    )


@given(
    st.lists(
        st.sampled_from([*TEXT_FRAGMENTS, "ﬁ", "plus ", "Ж", "double ", "a b c "])
    ).map("".join)
)
def test_every_output_character_traces_back_in_order(original):
    plain = DeobfuscatedText(original)
    sources = [plain.source_range(place, place + 1) for place in range(len(plain.text))]
    assert sources == sorted(sources) and all(
        0 <= start < end <= len(original) for start, end in sources
    )
    assert all(
        original[start:end] == kept
        for kept, (start, end) in zip(plain.text, sources)
        if kept in "éЖ"
    )


def test_redaction_merges_overlaps_and_leaves_odd_texts_as_they_are(documents):
    long_runs = ["9" * 200_000 + " @", "a" * 200_000 + " 1@", f"{'0' * 5000}256.1.1.1"]
    texts = [
        "Mail +15550100199@mail.example or ada at mail dot example.",
        *EDGE_CASE_TEXTS,
        *long_runs,
        "🚗 192.0.2.1",
    ]
    expected = ["Mail <EMAIL> or <EMAIL>.", *EDGE_CASE_TEXTS, *long_runs, "🚗 <IP>"]
    assert evaluate_column(documents(*texts), redact_pii("text")) == expected
    assert evaluate_column(documents(*EDGE_CASE_TEXTS), find_pii_spans("text")) == [
        []
    ] * len(EDGE_CASE_TEXTS)
    assert evaluate_column(documents(), find_pii_spans("text")) == []
