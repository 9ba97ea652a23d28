r"""Convert conversations to training examples, one per assistant reply, using a reversible chat template.

Each turn is formatted as ``<turn>role<text>content</turn>`` followed by a newline. If a role or text contains one of
these three markers, it is escaped with a backslash after the ``<``, as in ``<\turn>``. Markers that already look
escaped get another backslash, so removing one restores the original and content can never inject a turn boundary.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_join,
    array_remove,
    coalesce,
    col,
    collect_list,
    concat,
    element_at,
    explode,
    greatest,
    isnull,
    length,
    lit,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    when,
)

TURN_START = "<turn>"
TEXT_START = "<text>"
TURN_END = "</turn>\n"
_MARKER_SUFFIX = r"(\\*+(?:/?turn|text)>)"
# Output size is quadratic in conversation length, so long conversations are split across tasks.
_EXAMPLES_PER_CHUNK = 32


def escape(text: Column) -> Column:
    """Escape all template markers in the text."""
    return regexp_replace(text, f"<{_MARKER_SUFFIX}", r"<\\$1")


def unescape(text: Column) -> Column:
    """Reverse ``escape`` to restore the original text."""
    return regexp_replace(text, rf"<\\{_MARKER_SUFFIX}", "<$1")


def expand_replies(
    turns_df: DataFrame, target_role: str = "assistant", keep_unanswered: bool = False
) -> DataFrame:
    """Build one training example per reply from rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    Each example has ``conv_id``, ``n_turns`` and the formatted ``text`` of the reply and all preceding turns. The loss
    mask, ``[loss_start, loss_end)`` in code points, covers only the content of that reply.
    With ``keep_unanswered``, a conversation that does not end in a reply gets an extra example containing all its
    turns and an empty mask, so that no turn is dropped.

    A null role or text is treated as empty. Every row is a turn, including duplicates; ties are broken by role and
    text, a null ``turn`` sorts last, and rows with a null ``conv_id`` form one conversation. Other columns are ignored,
    and empty input returns no rows. A conversation must fit in a single row, as its last example does.
    """
    role, text = (coalesce(name, lit("")).alias(name) for name in ("role", "text"))
    sorted_turns = sort_array(
        collect_list(struct(isnull("turn").alias("is_last"), "turn", role, text))
    )

    def get_example_size(turn: Column, index: Column) -> Column:
        keep_final_turn = lit(keep_unanswered) & (index + 1 == size("turns"))
        return when((turn["role"] == target_role) | keep_final_turn, index + 1)

    chunk_start = explode(
        sequence(lit(1), greatest(size("sizes"), lit(1)), lit(_EXAMPLES_PER_CHUNK))
    )
    chunks_df = (
        turns_df.groupBy("conv_id")
        .agg(sorted_turns.alias("turns"))
        .withColumn("sizes", array_compact(transform("turns", get_example_size)))
        .select(
            "conv_id",
            transform("turns", lambda turn: _format_turn(turn, target_role)).alias(
                "turns"
            ),
            "sizes",
        )
        .withColumn("first", chunk_start)
        .withColumn("sizes", F.slice("sizes", col("first"), _EXAMPLES_PER_CHUNK))
        .repartition("conv_id", "first")
    )
    examples_df = chunks_df.withColumn("n_turns", explode("sizes")).select(
        "conv_id",
        "n_turns",
        array_join(F.slice("turns.formatted", 1, col("n_turns")), "").alias("text"),
        element_at("turns", col("n_turns"))["trained_chars"].alias("trained_chars"),
    )
    end = length("text") - len(TURN_END)
    return examples_df.withColumns(
        {"loss_start": end - col("trained_chars"), "loss_end": end}
    ).drop("trained_chars")


def parse_turns(formatted: Column) -> Column:
    """Parse a formatted example into an array of structs with the ``role`` and ``text`` of each turn."""

    def parse_turn(turn: Column) -> Column:
        parts = split(substr(turn, lit(len(TURN_START) + 1)), TEXT_START)
        return struct(
            unescape(parts[0]).alias("role"), unescape(parts[1]).alias("text")
        )

    return transform(array_remove(split(formatted, TURN_END), ""), parse_turn)


def extract_trained_text() -> Column:
    """Return the unescaped text covered by an example's loss mask."""
    return unescape(
        substr("text", col("loss_start") + 1, col("loss_end") - col("loss_start"))
    )


def _format_turn(turn: Column, target_role: str) -> Column:
    escaped_text = escape(turn["text"])
    formatted = concat(
        lit(TURN_START),
        escape(turn["role"]),
        lit(TEXT_START),
        escaped_text,
        lit(TURN_END),
    )
    trained_chars = when(turn["role"] == target_role, length(escaped_text)).otherwise(0)
    return struct(formatted.alias("formatted"), trained_chars.alias("trained_chars"))
