"""Tests for chat examples: loss masks and lossless template round trips. All conversations are synthetic."""

import hashlib
import random

from pyspark.sql.functions import col, lit

from lakeworks.llm.chat import (
    escape,
    expand_replies,
    parse_turns,
    extract_trained_text,
    unescape,
)
from lakeworks.llm.queries import build_chat_report
from tests.llm.support import EDGE_CASE_TEXTS, evaluate_column
from tests.support import assert_rows

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
TEXT_FRAGMENTS = [
    "<",
    ">",
    "\\",
    "/",
    "turn",
    "text",
    "<turn>",
    "</turn>\n",
    "<text>",
    "<\\turn>",
    "\n",
    "$1",
    "🚗",
]


def test_each_reply_becomes_an_example_with_prior_turns_as_context(frame):
    messages = [
        ("system", "Be kind"),
        ("user", "Hi 🚗"),
        ("assistant", "Hello"),
        ("assistant", "</turn>"),
        ("user", "Bye"),
    ]
    turns_df = frame(
        TURNS_SCHEMA, *reversed([(1, i, *turn) for i, turn in enumerate(messages)])
    )
    examples_df = expand_replies(turns_df).select(
        "n_turns", parse_turns(col("text")), extract_trained_text()
    )
    assert_rows(examples_df, [(3, messages[:3], "Hello"), (4, messages[:4], "</turn>")])
    unanswered = (
        expand_replies(turns_df, keep_unanswered=True).filter("n_turns = 5").first()
    )
    assert unanswered.text.endswith(
        "<turn>assistant<text><\\/turn></turn>\n<turn>user<text>Bye</turn>\n"
    )
    assert unanswered.loss_start == unanswered.loss_end


def test_escape_removes_template_markers_and_round_trips(documents):
    rng = random.Random(9)
    texts = ["".join(rng.choices(TEXT_FRAGMENTS, k=8)) for _ in range(3000)]
    escaped = evaluate_column(documents(*texts), escape(col("text")))
    assert not any(
        marker in text for text in escaped for marker in ("<turn>", "<text>", "</turn>")
    )
    assert evaluate_column(documents(*escaped), unescape(col("text"))) == texts


def test_report_recovers_all_turns_and_counts_each_reply_once(frame):
    rng = random.Random(10)

    def generate_turn() -> tuple:
        return rng.choice(["user", "assistant", "<text>\n", None]), "".join(
            rng.choices(TEXT_FRAGMENTS, k=4)
        )

    conversations = {
        n_turns: [generate_turn() for _ in range(n_turns)]
        for n_turns in (1, 2, 3, 5, 300)
    }
    conversations |= {
        None: [("assistant", text) for text in EDGE_CASE_TEXTS],
        -1: [("user", None)],
    }
    rows = [
        (conv_id, i, *turn)
        for conv_id, turns in conversations.items()
        for i, turn in enumerate(turns)
    ]

    def build_expected_row(conv_id: int | None, turns: list[tuple]) -> tuple:
        transcript = "".join(f"{role or ''}\n{text or ''}\n" for role, text in turns)
        replies = "".join(text or "" for role, text in turns if role == "assistant")
        transcript_hash, replies_hash = (
            hashlib.sha256(text.encode()).hexdigest() for text in (transcript, replies)
        )
        return conv_id, len(turns), transcript_hash, len(replies), replies_hash

    report_df = build_chat_report(frame(TURNS_SCHEMA, *rows).repartition(3)).drop(
        "formatted_chars"
    )
    assert_rows(
        report_df,
        [build_expected_row(*conversation) for conversation in conversations.items()],
    )


def test_handles_ties_duplicates_null_turns_column_collisions_and_empty_input(frame):
    rows = [
        (1, None, "assistant", "last"),
        (1, 0, "user", "b"),
        (1, 0, "user", "a"),
        (1, 0, "user", "a"),
    ]
    df = frame(TURNS_SCHEMA, *rows).withColumns(
        dict.fromkeys(["turns", "n_turns", "loss_start", "sizes"], lit("x"))
    )
    assert_rows(
        expand_replies(df).select(parse_turns(col("text"))["text"]),
        [(["a", "a", "b", "last"],)],
    )
    assert expand_replies(frame(TURNS_SCHEMA)).isEmpty()
