"""Format conversations as training text with a loss mask.

    <|turn|>user<|text|>...<|next|>...<|end|>
    <|turn|>assistant<|text|>...<|end|>

Adjacent turns of one role share a block, with <|next|> between their texts.
Control strings inside texts and roles, of this template and of other common
ones, get a backslash behind their first character, which reading takes away
again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, TEXT, NEXT, END = "<|turn|>", "<|text|>", "<|next|>", "<|end|>\n"
_CONTROL = r"(?=\||/?s>|/?INST\]|</?SYS>>)"  # what follows the first character of a control string


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])(\\*)" + _CONTROL, r"$1\\$2")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + _CONTROL, "$1$2")


def format_conversations(turns: DataFrame, learn_role: str = "assistant") -> DataFrame:
    """One row per conversation: conv_id, formatted, and segments.

    `segments` cuts `formatted` into stretches with a flag `loss`: true for
    the texts of `learn_role`, false for marks and all other texts. `turns`
    has conv_id, turn, role and text; turns come in the order of turn, then
    role and text, null first. Null roles and texts read as empty; repeated rows are
    turns of their own.
    """
    rows = turns.select("conv_id", F.struct(
        "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")).alias("turn"))
    talks = rows.groupBy("conv_id").agg(F.array_sort(F.collect_list("turn")).alias("turns"))

    def stretches(turn: Column, i: Column) -> Column:
        begins = (i == 0) | (F.get("turns", i - 1)["role"] != turn["role"])
        opening = F.concat(F.when(i > 0, F.lit(END)).otherwise(F.lit("")), F.lit(TURN), escape(turn["role"]), F.lit(TEXT))
        return F.array(
            F.struct(F.when(begins, opening).otherwise(F.lit(NEXT)).alias("text"), F.lit(False).alias("loss")),
            F.struct(escape(turn["text"]).alias("text"), (turn["role"] == learn_role).alias("loss")))

    closing = F.array(F.struct(F.lit(END).alias("text"), F.lit(False).alias("loss")))
    cut = talks.select("conv_id", F.concat(F.flatten(F.transform("turns", stretches)), closing).alias("segments"))
    return cut.select("conv_id", F.array_join(F.col("segments.text"), "").alias("formatted"), "segments")


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation: array of (role, text)."""
    blocks = F.slice(F.split(formatted, r"<\|turn\|>"), 2, 1 << 30)
    return F.flatten(F.transform(blocks, _read_block))


def _read_block(part: Column) -> Column:
    halves = F.split(part, r"<\|text\|>")
    role = unescape(F.get(halves, F.lit(0)))
    texts = F.split(F.regexp_replace(F.get(halves, F.lit(1)), r"<\|end\|>\n\z", ""), r"<\|next\|>")
    return F.transform(texts, lambda text: F.struct(role.alias("role"), unescape(text).alias("text")))


def learned_text(segments: Column) -> Column:
    """All text under the loss mask, unescaped, end to end."""
    learned = F.filter(segments, lambda s: s["loss"])
    return F.array_join(F.transform(learned, lambda s: unescape(s["text"])), "")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Check values of the formatted conversations, read back from the output.

    Columns: conv_id, n_turns, turns_sha256 (of role, line feed, text, line
    feed per turn), loss_chars, loss_sha256 (of the text to learn) and
    formatted_chars.
    """
    read = format_conversations(turns).select(
        "conv_id", read_turns(F.col("formatted")).alias("turns"),
        learned_text(F.col("segments")).alias("learned"), F.length("formatted").cast("bigint").alias("formatted_chars"))
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read.select(
        "conv_id", F.size("turns").cast("bigint").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("learned").cast("bigint").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
        "formatted_chars")
