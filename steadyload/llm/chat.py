"""Chat examples by prefix-target expansion.

Every assistant turn becomes an example of its own: all turns before it are
context, and only that reply is trained on. Turns after the last reply form a
closing example without a trainable part, so the output holds every turn.

A turn is written as ``<|im_start|>role``, a line feed, the text and
``<|im_end|>`` with a line feed. Inside texts and roles, the first character
of a control string is followed by a backslash, and so is every backslash;
no control string survives in them, and :func:`unescaped` gives back the
original.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN_START, TURN_END = "<|im_start|>", "<|im_end|>\n"

#: Openers of control strings of common chat templates: <|...|>, <s>, </s>, [INST] and [/INST].
ESCAPED = r"\\|[<\[](?=\||/?s>|/?INST\])"


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, ESCAPED, r"$0\\")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"([\\<\[])\\", "$1")


def reply_examples(turns: DataFrame) -> DataFrame:
    """``conv_id``, ``example`` (from 0), ``context``, ``reply``, ``close``: what to train on is ``reply``.

    The formatted example is the three texts in a row. ``reply`` is null in a
    closing example. Input columns are ``conv_id``, ``turn``, ``role`` and
    ``text``; others are ignored. Null texts and roles count as empty, rows
    with a null ``conv_id`` form one conversation, a null ``turn`` comes
    first, and rows of the same turn are ordered by role and text. A
    conversation is one row in the process, as its examples quote it whole.
    """
    head = F.concat(F.lit(TURN_START), escaped(F.coalesce("role", F.lit(""))), F.lit("\n"))
    conversations = (
        turns.select(
            "conv_id",
            F.struct(
                "turn",
                F.coalesce("role", F.lit("")).alias("role"),
                head.alias("head"),
                escaped(F.coalesce("text", F.lit(""))).alias("body"),
            ).alias("turn"),
        )
        .groupBy("conv_id")
        .agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    )
    replies = F.filter(F.sequence(F.lit(1), F.size("turns")), lambda i: F.element_at("turns", i)["role"] == "assistant")
    targets = F.when(F.element_at("turns", -1)["role"] == "assistant", replies).otherwise(
        F.concat(replies, F.array(F.size("turns") + 1))
    )
    whole = lambda turn: F.concat(turn["head"], turn["body"], F.lit(TURN_END))
    target = F.get("turns", F.col("at") - 1)
    context = F.array_join(F.transform(F.slice("turns", F.lit(1), F.col("at") - 1), whole), "")
    return conversations.select("conv_id", "turns", F.posexplode(targets).alias("example", "at")).select(
        "conv_id",
        "example",
        F.concat(context, F.coalesce(target["head"], F.lit(""))).alias("context"),
        target["body"].alias("reply"),
        F.when(target.isNotNull(), TURN_END).otherwise("").alias("close"),
    )


def formatted(context: str = "context", reply: str = "reply", close: str = "close") -> Column:
    return F.concat(F.col(context), F.coalesce(reply, F.lit("")), F.col(close))


def read_back(examples: DataFrame) -> DataFrame:
    """Per conversation, what its examples say: turns, trained text and size.

    ``turns_sha256`` covers role and text of every turn, each ended by a line
    feed, parsed from the last example. ``loss_sha256`` covers the replies
    under the loss mask in order.
    """
    pieces = F.filter(F.split("text", r"<\|im_end\|>\n"), lambda piece: piece != "")
    plain = F.transform(pieces, lambda piece: unescaped(F.substring(piece, len(TURN_START) + 1, 1 << 30)))
    parts = F.sort_array(F.collect_list(F.struct("example", unescaped(F.coalesce("reply", F.lit(""))).alias("reply"))))
    return (
        examples.withColumn("text", formatted())
        .groupBy("conv_id")
        .agg(
            F.max_by("text", "example").alias("text"),
            F.array_join(F.transform(parts, lambda part: part["reply"]), "").alias("trained"),
            F.sum(F.length("text")).alias("formatted_chars"),
        )
        .select(
            "conv_id",
            F.size(pieces).cast("bigint").alias("n_turns"),
            F.sha2(F.concat(F.array_join(plain, "\n"), F.lit("\n")), 256).alias("turns_sha256"),
            F.length("trained").cast("bigint").alias("loss_chars"),
            F.sha2("trained", 256).alias("loss_sha256"),
            "formatted_chars",
        )
    )
