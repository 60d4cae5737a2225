"""Formatting conversations for training, and reading formatted ones back."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TRAINED_ROLE = "assistant"


def escaped(text: str) -> str:
    """SQL for ``text`` without control strings: every ``<|`` gets one more backslash between its characters."""
    return rf"regexp_replace(coalesce({text}, ''), '<(\\\\*)\\|', '<$1\\\\|')"


def unescaped(text: str) -> str:
    """SQL for the text that ``escaped`` was given."""
    return rf"regexp_replace({text}, '<(\\\\*)\\\\\\|', '<$1|')"


def format_chats(rows: DataFrame) -> DataFrame:
    r"""(conv_id, formatted): one training text for each conversation of (conv_id, turn, role, text) rows.

    Turns stand in the order of ``turn`` (null first), then role and text.
    Adjacent turns of one role share a block::

        <|start|>role<|text|>first text<|text|>second text<|end|>\n

    Null roles and texts count as empty, repeated rows are turns of their own,
    and null conversation ids form one conversation. Control strings inside
    roles and texts are escaped reversibly. An empty table gives no rows.
    """
    turns = rows.groupBy("conv_id").agg(F.expr(
        "array_sort(collect_list(struct(turn, coalesce(role, '') AS role, coalesce(text, '') AS text)))").alias("turns"))
    parts = "transform(turns, (t, i) -> concat(" \
            "CASE WHEN i > 0 AND turns[i - 1].role = t.role THEN '' " \
            rf"ELSE concat(CASE WHEN i > 0 THEN '<|end|>\n' ELSE '' END, '<|start|>', {escaped('t.role')}) END, " \
            f"'<|text|>', {escaped('t.text')}))"
    return turns.selectExpr("conv_id", rf"concat(array_join({parts}, ''), '<|end|>\n') AS formatted")


def read_chats(formatted: DataFrame, trained_role: str = TRAINED_ROLE) -> DataFrame:
    """(conv_id, formatted, turns, trained) read from the formatted text alone.

    ``turns`` are the original (role, text) pairs; ``trained`` holds the texts
    under the loss mask, those of ``trained_role``, without marks.
    """
    blocks = formatted.withColumn("blocks", F.expr(
        r"transform(split(substring(formatted, 10, length(formatted) - 17), '<\\|end\\|>\n<\\|start\\|>'), "
        r"b -> split(b, '<\\|text\\|>'))"))
    turns = blocks.withColumn("turns", F.expr(
        "flatten(transform(blocks, b -> transform(slice(b, 2, size(b) - 1), "
        f"x -> struct({unescaped('b[0]')} AS role, {unescaped('x')} AS text))))")).drop("blocks")
    return turns.withColumn("trained", F.expr(f"transform(filter(turns, t -> t.role = '{trained_role}'), t -> t.text)"))


def chat_digest(rows: DataFrame) -> DataFrame:
    """(conv_id, n_turns, turns_sha256, loss_chars, loss_sha256, formatted_chars) of each formatted conversation."""
    return read_chats(format_chats(rows)).selectExpr(
        "conv_id", "CAST(size(turns) AS LONG) AS n_turns",
        r"sha2(array_join(transform(turns, t -> concat(t.role, '\n', t.text, '\n')), ''), 256) AS turns_sha256",
        "CAST(length(array_join(trained, '')) AS LONG) AS loss_chars",
        "sha2(array_join(trained, ''), 256) AS loss_sha256",
        "CAST(length(formatted) AS LONG) AS formatted_chars")
