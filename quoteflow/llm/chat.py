"""Chat formatting: one training example for every assistant reply."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The template of one turn is TURN role BODY text END.  Inside roles and texts every backslash is
# doubled and a backslash is put into "<|", so no text can contain a mark.
TURN, BODY, END = "<|turn|>", "<|body|>", "<|end|>"


def escape(text: Column) -> Column:
    """Text in which no mark of the template can occur; :func:`unescape` restores it."""
    return F.replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), F.lit("<|"), F.lit("<\\|"))


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"\\(.)", "$1")


def chat_examples(turns: DataFrame, reply_role: str = "assistant") -> DataFrame:
    """Format conversations ``(conv_id, turn, role, text)`` as training examples.

    Every turn of ``reply_role`` becomes an example of its own: all turns before it are
    context and only its text is trainable.  Returns ``conv_id``, ``example`` (from 0),
    ``n_turns`` (turns in the example), ``formatted``, and ``loss_start`` and ``loss_chars``,
    the trainable span in code points.  When a conversation does not end in a reply, one
    more example holds all of its turns with an empty span, so that every turn can be read
    back.

    Turns are ordered by ``turn``; rows with the same ``turn`` are ordered by role and text
    and all kept.  A NULL ``turn`` comes first, a NULL role or text counts as empty, and
    rows with a NULL ``conv_id`` are one conversation.  Texts are never cut.  Other columns
    are ignored; an empty table gives no examples.
    """
    filled = lambda name: F.coalesce(F.col(name), F.lit(""))
    talks = (
        turns.select("conv_id", F.struct("turn", filled("role").alias("role"), filled("text").alias("text")).alias("row"))
        .groupBy("conv_id")
        .agg(F.sort_array(F.collect_list("row")).alias("rows"))
    )
    # Each turn is escaped once; an example then only joins a prefix of the formatted turns.
    formatted = talks.select(
        "conv_id",
        F.transform(
            "rows",
            lambda r: F.concat(F.lit(TURN), escape(r["role"]), F.lit(BODY), escape(r["text"]), F.lit(END)),
        ).alias("parts"),
        F.transform("rows", lambda r: F.char_length(escape(r["text"]))).alias("lengths"),
        F.filter(
            F.sequence(F.lit(1), F.size("rows")),
            lambda i: (F.element_at("rows", i)["role"] == reply_role) | (i == F.size("rows")),
        ).alias("ends"),
        F.transform("rows", lambda r: r["role"] == reply_role).alias("replies"),
    )
    examples = formatted.select("conv_id", "parts", "lengths", "replies", F.posexplode("ends").alias("example", "n_turns"))
    text = F.array_join(F.slice("parts", F.lit(1), F.col("n_turns")), "")
    trained = F.when(F.element_at("replies", F.col("n_turns")), F.element_at("lengths", F.col("n_turns"))).otherwise(0)
    return examples.select(
        "conv_id", "example", "n_turns", text.alias("formatted"), trained.alias("loss_chars")
    ).select(
        "conv_id",
        "example",
        "n_turns",
        "formatted",
        (F.char_length("formatted") - len(END) - F.col("loss_chars")).alias("loss_start"),
        "loss_chars",
    )


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted example, as an array of (role, text)."""
    parts = F.split(formatted, r"<\|turn\|>")
    return F.transform(
        F.slice(parts, F.lit(2), F.size(parts) - 1),
        lambda part: F.struct(
            unescape(F.split_part(part, F.lit(BODY), F.lit(1))).alias("role"),
            unescape(F.replace(F.split_part(part, F.lit(BODY), F.lit(2)), F.lit(END), F.lit(""))).alias("text"),
        ),
    )


def trained_text(formatted: Column, start: Column, chars: Column) -> Column:
    """The text under the loss mask of an example, as it was before formatting."""
    return unescape(F.substring(formatted, start + 1, chars))


def chat_digest(examples: DataFrame) -> DataFrame:
    """What the examples of each conversation hold, read back from the formatted text.

    Returns ``conv_id``, ``n_turns``, ``turns_sha256`` (role, line feed, text and line feed of
    every turn), ``loss_chars`` and ``loss_sha256`` (all trainable text in order) and
    ``formatted_chars``.
    """
    per_talk = examples.groupBy("conv_id").agg(
        F.max_by("formatted", "n_turns").alias("longest"),
        F.array_sort(
            F.collect_list(F.struct("example", trained_text(F.col("formatted"), F.col("loss_start"), F.col("loss_chars")).alias("text")))
        ).alias("trained"),
        F.sum(F.char_length("formatted")).cast("long").alias("formatted_chars"),
    )
    lines = F.transform(F.col("turns"), lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return per_talk.select(
        "conv_id",
        read_turns(F.col("longest")).alias("turns"),
        F.array_join(F.transform("trained", lambda t: t["text"]), "").alias("trained"),
        "formatted_chars",
    ).select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.char_length("trained").cast("long").alias("loss_chars"),
        F.sha2("trained", 256).alias("loss_sha256"),
        "formatted_chars",
    )
