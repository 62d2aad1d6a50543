"""Formatting conversations as training text, with Spark expressions only.

A conversation becomes one string.  Control marks start with ``<|``; where a text
holds that sequence itself, a backslash is put between the two characters, and one
more where backslashes stand there already, so marks can't be forged and every text
can be read back.  Adjacent turns of one role share a header.

The string is also returned in parts, each with a flag that tells whether a model
should learn to produce it: assistant texts are learned, marks and other roles not.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROLE, TEXT, NEXT, END = "<|role|>", "<|text|>", "<|next|>", "<|end|>"


def escape(text: Column) -> Column:
    """Make control marks inside a text harmless."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    """Undo :func:`escape`."""
    return F.regexp_replace(text, r"<(\\*)\\\|", r"<$1|")


def _split(text: Column, mark: str) -> Column:
    return F.split(text, mark.replace("|", r"\|"), -1)


def format_conversations(
    turns: DataFrame,
    *,
    id_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
    learned_role: str = "assistant",
) -> DataFrame:
    """One row per conversation: ``conv_id``, ``formatted`` and ``parts``.

    ``parts`` are structs of ``piece`` and ``learn``; joined, the pieces give
    ``formatted``.  Turns are sorted by number, then role and text, so ties and
    repeated rows have a fixed order; nulls count as the lowest number and as empty
    texts.  Rows without an id form one conversation.
    """
    turn = F.struct(
        F.col(turn_col).alias("turn"),
        F.coalesce(F.col(role_col), F.lit("")).alias("role"),
        F.coalesce(F.col(text_col), F.lit("")).alias("text"),
    )
    sorted_turns = (
        turns.select(F.col(id_col).alias("conv_id"), turn.alias("t"))
        .groupBy("conv_id")
        .agg(F.sort_array(F.collect_list("t")).alias("turns"))
    )

    def pieces(t: Column, i: Column) -> Column:
        same_before = (i > 0) & (F.get("turns", i - 1)["role"] == t["role"])
        same_after = F.coalesce(F.get("turns", i + 1)["role"] == t["role"], F.lit(False))
        header = F.when(same_before, F.lit(NEXT)).otherwise(F.concat(F.lit(ROLE), escape(t["role"]), F.lit(TEXT)))
        return F.array(
            F.struct(header.alias("piece"), F.lit(False).alias("learn")),
            F.struct(escape(t["text"]).alias("piece"), (t["role"] == learned_role).alias("learn")),
            F.struct(F.when(same_after, F.lit("")).otherwise(F.lit(END)).alias("piece"), F.lit(False).alias("learn")),
        )

    parts = sorted_turns.select("conv_id", F.flatten(F.transform("turns", pieces)).alias("parts"))
    return parts.select("conv_id", F.array_join("parts.piece", "").alias("formatted"), "parts")


def read_turns(formatted: Column | str) -> Column:
    """The turns of a formatted conversation, as an array of structs of role and text."""
    text = F.col(formatted) if isinstance(formatted, str) else formatted
    blocks = F.slice(_split(text, ROLE), F.lit(2), F.greatest(F.size(_split(text, ROLE)) - 1, F.lit(0)))

    def turns(block: Column) -> Column:
        # A block is "role<|text|>text<|next|>text<|end|>".
        role = F.substring_index(block, TEXT, 1)
        texts = F.substring(block, F.length(role) + len(TEXT) + 1, F.length(block) - F.length(role) - len(TEXT + END))
        return F.transform(
            _split(texts, NEXT), lambda t: F.struct(unescape(role).alias("role"), unescape(t).alias("text"))
        )

    return F.flatten(F.transform(blocks, turns))


def learned_text(parts: Column | str) -> Column:
    """All text that a model should learn, without escapes and with nothing between the texts."""
    column = F.col(parts) if isinstance(parts, str) else parts
    return F.array_join(F.transform(F.filter(column, lambda p: p["learn"]), lambda p: unescape(p["piece"])), "")


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Counts and SHA-256 digests of what can be read back from formatted conversations."""
    read = formatted.select(
        "conv_id",
        read_turns("formatted").alias("turns"),
        learned_text("parts").alias("learned"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2(F.col("learned").cast("binary"), 256).alias("loss_sha256"),
        "formatted_chars",
    )
