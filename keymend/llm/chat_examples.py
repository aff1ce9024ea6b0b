"""Training examples from conversations: each reply with everything said before it.

A turn is written as ``<|im_start|>role<|im_sep|>text<|im_end|>``.  Where a role or text holds ``<|`` itself,
a backslash goes between the two characters (one more, if there are some), so that no text can pose as a
marker, and reading back takes one away again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, SEPARATOR, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"


def escaped(text: Column) -> Column:
    """``text`` without any ``<|``."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescaped(text: Column) -> Column:
    """The text that :func:`escaped` was given."""
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def reply_examples(
    conversations: DataFrame,
    id_column: str = "conv_id",
    order_column: str = "turn",
    role_column: str = "role",
    text_column: str = "text",
    reply_role: str = "assistant",
) -> DataFrame:
    """One example for each reply: all turns up to it, of which only the reply's text is to be learned.

    Columns: the id, ``n_turns`` (turns in the example), ``text``, and ``loss_start`` and ``loss_chars``, the
    place of the reply in ``text`` in characters.  Turns after the last reply make one more example in which
    nothing is to be learned, so that no turn is lost.

    Null roles and texts count as empty, and null ids as one conversation.  Turns of equal number, repeated
    rows among them, all stay, ordered by role and text.  Other columns are ignored.  No rows give no examples.
    A conversation has to fit into one row, and its examples take the square of its turns, as each repeats
    what came before.
    """
    text = escaped(F.coalesce(text_column, F.lit("")))
    role = F.coalesce(role_column, F.lit(""))
    written = F.concat(F.lit(START), escaped(role), F.lit(SEPARATOR), text, F.lit(END))
    turn = F.struct(F.col(order_column).alias("turn"), role.alias("role"), written.alias("written"), F.length(text).alias("chars"))
    whole = conversations.groupBy(id_column).agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    is_reply = lambda at: F.get("turns", at - 1)["role"] == reply_role
    ends = F.filter(F.sequence(F.lit(1), F.size("turns")), lambda at: is_reply(at) | (at == F.size("turns")))
    examples = whole.select(id_column, "turns", F.explode(ends).alias("n_turns")).select(
        id_column,
        "n_turns",
        F.array_join(F.slice("turns", F.lit(1), F.col("n_turns"))["written"], "").alias("text"),
        F.when(is_reply(F.col("n_turns")), F.get("turns", F.col("n_turns") - 1)["chars"]).otherwise(0).alias("loss_chars"),
    )
    return examples.withColumn("loss_start", F.length("text") - len(END) - F.col("loss_chars"))


def read_back(examples: DataFrame, id_column: str = "conv_id") -> DataFrame:
    """Conversations from the examples alone: the id, ``turns`` (role, text), ``replies`` (all texts to be
    learned, in order) and ``formatted_chars`` (characters in all examples).
    """
    reply = F.substring("text", F.col("loss_start") + 1, F.col("loss_chars"))
    whole = examples.groupBy(id_column).agg(
        F.max_by("text", "n_turns").alias("text"),
        F.sort_array(F.collect_list(F.struct("n_turns", reply.alias("reply")))).alias("replies"),
        F.sum(F.length("text")).alias("formatted_chars"),
    )
    written = F.split("text", r"<\|im_end\|>")
    parts = F.transform(F.slice(written, F.lit(1), F.size(written) - 1), lambda t: F.split(t, r"<\|im_sep\|>"))
    turn = lambda p: F.struct(unescaped(F.substr(p[0], F.lit(len(START) + 1))).alias("role"), unescaped(p[1]).alias("text"))
    return whole.select(
        id_column, F.transform(parts, turn).alias("turns"), F.transform("replies", lambda r: unescaped(r["reply"])).alias("replies"), "formatted_chars"
    )


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """What the examples of each conversation hold, read back from them.

    Columns ``conv_id``, ``n_turns``, ``turns_sha256`` (of role, line end, text, line end for each turn),
    ``loss_chars`` and ``loss_sha256`` (of all texts to be learned) and ``formatted_chars``.
    """
    turns = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    replies = F.array_join("replies", "")
    return read_back(reply_examples(conversations)).select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(turns, 256).alias("turns_sha256"),
        F.length(replies).cast("long").alias("loss_chars"),
        F.sha2(replies, 256).alias("loss_sha256"),
        "formatted_chars",
    )
