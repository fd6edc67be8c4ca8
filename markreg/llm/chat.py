"""Conversations as training text, with expressions of Spark only.

Each block reads `<|im_start|>role`, a line feed, the text, `<|im_end|>` and
a line feed.  Adjacent turns of one role share a block, their texts kept
apart by `<|im_part|>`.  A text may hold such control strings itself: one
backslash is put into every `<|`, after the `<`, and taken out again on
reading, so formatting can be undone exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END, PART = "<|im_start|>", "<|im_end|>", "<|im_part|>"
# Stands for a line feed inside a role, which would otherwise end it.
ROLE_BREAK = "<|im_break|>"


def escape(text: Column) -> Column:
    """`text` without any `<|`; one more backslash where some already follow the `<`."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def format_chats(turns: DataFrame) -> DataFrame:
    """One row per conversation: `conv_id`, `formatted` and `segments`.

    `turns` has `conv_id`, `turn`, `role` and `text`.  Turns are ordered by
    `turn`, ties by role and text, NULL first; repeated turns are kept, and
    a NULL role, text or conversation id is a role or text of no characters,
    or a conversation of its own.  `segments` is `formatted` cut into
    pieces `text` with `loss`, true for the assistant's texts only.  A
    conversation becomes one value, so it must fit in one.
    """
    whole = turns.select(
        "conv_id",
        F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")).alias("t"),
    )
    ordered = whole.groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("turns"))

    # Where the role changes a block starts; it takes all turns up to the next one.
    firsts = F.filter(
        F.sequence(F.lit(0), F.size("turns") - 1),
        lambda at: (at == 0) | (F.get("turns", at)["role"] != F.get("turns", at - 1)["role"]),
    )
    marked = ordered.withColumn("firsts", firsts)

    def block(first: Column, number: Column) -> Column:
        end = F.coalesce(F.get("firsts", number + 1), F.size("turns"))
        texts = F.slice("turns", first + 1, end - first)["text"]
        return F.struct(F.get("turns", first)["role"].alias("role"), texts.alias("texts"))

    blocks = F.transform("firsts", block)

    def segment(text: Column, loss: Column) -> Column:
        return F.struct(text.alias("text"), loss.alias("loss"))

    def segments(block: Column) -> Column:
        role = F.replace(escape(block["role"]), F.lit("\n"), F.lit(ROLE_BREAK))
        never = F.lit(False)
        texts = F.transform(
            block["texts"],
            lambda text, at: F.array(
                segment(F.when(at == 0, F.concat(F.lit(START), role, F.lit("\n"))).otherwise(F.lit(PART)), never),
                segment(escape(text), block["role"] == "assistant"),
            ),
        )
        return F.concat(F.flatten(texts), F.array(segment(F.lit(END + "\n"), never)))

    cut = marked.select("conv_id", F.flatten(F.transform(blocks, segments)).alias("segments"))
    return cut.select("conv_id", F.array_join("segments.text", "").alias("formatted"), "segments")


def read_chats(formatted: Column) -> Column:
    """The turns of a formatted conversation, in order: an array of `role` and `text`."""
    blocks = F.filter(F.split(formatted, r"<\|im_end\|>\n"), lambda block: block != "")

    def turns(block: Column) -> Column:
        head = F.substring_index(block, "\n", 1)
        role = unescape(F.replace(F.substr(head, F.lit(len(START) + 1)), F.lit(ROLE_BREAK), F.lit("\n")))
        texts = F.split(F.substr(block, F.length(head) + 2), r"<\|im_part\|>")
        return F.transform(texts, lambda text: F.struct(role.alias("role"), unescape(text).alias("text")))

    return F.flatten(F.transform(blocks, turns))


def chat_digests(chats: DataFrame) -> DataFrame:
    """Per conversation: turns, characters and digests as read back from the formatted text.

    `turns_sha256` covers role, line feed, text and line feed of every turn;
    `loss_sha256` covers all text under the loss mask, unescaped.
    """
    loss = F.array_join(F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescape(s["text"])), "")
    read = chats.select("conv_id", "formatted", read_chats(F.col("formatted")).alias("turns"), loss.alias("loss"))
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
