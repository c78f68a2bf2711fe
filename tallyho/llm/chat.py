"""Chat training examples by prefix-target expansion.

Every assistant turn becomes an example of its own: all turns before it are context, and
only the reply is trained on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END, NEWLINE = "<|im_start|>", "<|im_end|>", "<|newline|>"


def escape(text: Column) -> Column:
    """``text`` without control strings: ``<|`` gets an exclamation mark between its two
    characters, and what already has some gets one more."""
    return F.regexp_replace(text, r"<(!*)\|", r"<!$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<!(!*)\|", r"<$1|")


def _turn(role: Column, text: Column) -> Column:
    role = F.replace(escape(role), F.lit("\n"), F.lit(NEWLINE))
    return F.concat(F.lit(START), role, F.lit("\n"), escape(text), F.lit(f"{END}\n"))


def reply_examples(
    turns: DataFrame,
    conv_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
    reply_role: str = "assistant",
) -> DataFrame:
    """Examples of each conversation: its id, ``example`` (from 0), ``text``, ``loss_start``
    and ``loss_chars`` (the part of ``text`` to train on, in code points) and ``last``.

    Turns are ordered by turn, those without one first, then by role and text. A null text
    or role is empty, and repeated rows are turns of their own. Turns after the last reply, or
    a conversation without one, form a last example with nothing to train on, so the last
    example always holds the whole conversation. Other columns are not read.

    One shuffle brings a conversation together; its examples are made from there on.
    """
    given = turns.select(
        F.col(conv_col).alias("conv"), F.col(turn_col).alias("turn"),
        F.coalesce(F.col(role_col), F.lit("")).alias("role"), F.coalesce(F.col(text_col), F.lit("")).alias("said"),
    )
    whole = given.groupBy("conv").agg(F.sort_array(F.collect_list(F.struct("turn", "role", "said"))).alias("turns"))
    at = F.col("at")
    reply = F.get("turns", at - 1)
    trained = reply["role"] == reply_role
    ends = F.filter(F.sequence(F.lit(1), F.size("turns")),
                    lambda i: (F.get("turns", i - 1)["role"] == reply_role) | (i == F.size("turns")))
    loss = F.when(trained, F.length(escape(reply["said"]))).otherwise(0)
    return (
        whole.withColumn("formatted", F.transform("turns", lambda t: _turn(t["role"], t["said"])))
        .select("conv", "turns", "formatted", F.posexplode(ends).alias("example", "at"))
        .select("conv", "example", F.array_join(F.slice("formatted", F.lit(1), at), "").alias("text"),
                loss.cast("long").alias("loss_chars"), (at == F.size("turns")).alias("last"))
        .select(F.col("conv").alias(conv_col), "example", "text",
                (F.length("text") - len(f"{END}\n") - F.col("loss_chars")).alias("loss_start"),
                "loss_chars", "last")
    )


def read_turns(text: Column) -> Column:
    """The turns of a formatted conversation: an array of structs of ``role`` and ``text``."""
    parts = F.filter(F.split(text, r"<\|im_start\|>"), lambda part: part != "")

    def turn(part: Column) -> Column:
        role = F.substring_index(part, "\n", 1)
        said = F.substring(part, F.length(role) + 2, F.length(part) - F.length(role) - 1 - len(f"{END}\n"))
        return F.struct(unescape(F.replace(role, F.lit(NEWLINE), F.lit("\n"))).alias("role"),
                        unescape(said).alias("text"))

    return F.transform(parts, turn)


def read_back(examples: DataFrame, conv_col: str = "conv_id") -> DataFrame:
    """One row per conversation, read from the text of its examples: ``n_turns``,
    ``turns_sha256`` (of each role and text, both followed by a line break), ``loss_chars`` and
    ``loss_sha256`` (of the unescaped parts to train on, in order) and ``formatted_chars`` (of
    all examples).

    A check that formatting lost nothing. The examples are already laid out by
    conversation, so it needs no further shuffle.
    """
    lines = F.transform(F.col("turns"), lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    trained = F.array_join(F.transform(F.sort_array("trained"), lambda x: x["loss"]), "")
    loss = unescape(F.substring("text", F.col("loss_start") + 1, F.col("loss_chars")))
    return (
        examples.select(conv_col, "example", F.length("text").alias("chars"), loss.alias("loss"),
                        F.when(F.col("last"), read_turns(F.col("text"))).alias("turns"))
        .groupBy(conv_col).agg(
            F.first("turns", ignorenulls=True).alias("turns"),
            F.collect_list(F.struct("example", "loss")).alias("trained"),
            F.sum("chars").alias("formatted_chars"),
        )
        .select(conv_col, F.size("turns").cast("long").alias("n_turns"),
                F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
                F.length(trained).cast("long").alias("loss_chars"),
                F.sha2(trained, 256).alias("loss_sha256"), "formatted_chars")
    )
