"""Conversations as training text, with typed content and a mask of what the model learns.

A turn is written as TURN, its role, TEXT, its content and END. Content may hold text, images, audio
and documents: each part other than text leaves an ordered placeholder, and what it refers to is listed
beside the text together with the tokens that the placeholder stands for. Control strings begin with
`<`, which texts and roles never do once escaped, so nothing that a user writes can end a turn.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>\n"
#: Tokens that a part stands for when it does not say so itself.
PART_TOKENS = {"image": 576, "audio": 750, "document": 1024}
LEARNED_ROLE = "assistant"
PARTS = "array<struct<type: string, text: string, ref: string, tokens: long>>"


def escaped(text: Column) -> Column:
    """`text` without `<`; `unescaped` restores it."""
    return F.replace(F.replace(text, F.lit("\\"), F.lit("\\b")), F.lit("<"), F.lit("\\l"))


def unescaped(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("\\l"), F.lit("<")), F.lit("\\b"), F.lit("\\"))


def text_part(text: Column) -> Column:
    """Content of a turn that is nothing but text."""
    return F.array(F.struct(F.lit("text").alias("type"), text.alias("text"), F.lit(None).alias("ref"), F.lit(None).alias("tokens"))).cast(PARTS)


def format_conversations(turns: DataFrame) -> DataFrame:
    """One row for each conversation from `turns` (conv_id, turn, role, parts).

    `segments` are the stretches of `formatted` with `learned`, true for the content of LEARNED_ROLE.
    `attachments` lists the parts other than text in order, with the tokens each stands for. Turns with
    the same number follow their role and content; null roles, parts and texts are empty.
    """

    def written(part: Column) -> Column:
        is_text = F.coalesce(part["type"], F.lit("text")) == "text"
        return F.when(is_text, escaped(F.coalesce(part["text"], F.lit("")))).otherwise(F.concat(F.lit("<|"), escaped(part["type"]), F.lit("|>")))

    parts = F.coalesce("parts", F.array().cast(PARTS))
    role = F.coalesce("role", F.lit(""))
    listed = F.transform(
        F.filter(parts, lambda p: p["type"] != "text"),
        lambda p: F.struct(p["type"].alias("type"), p["ref"].alias("ref"), F.coalesce(p["tokens"], *[F.when(p["type"] == k, n) for k, n in PART_TOKENS.items()], F.lit(1)).cast("long").alias("tokens")),
    )
    row = F.struct("turn", role.alias("role"), F.array_join(F.transform(parts, written), "").alias("text"), listed.alias("listed"))
    ordered = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(row)).alias("rows"))

    def segment(text: Column, learned: Column) -> Column:
        return F.struct(text.alias("text"), learned.alias("learned"))

    def segments(r: Column) -> Column:
        head = F.concat(F.lit(TURN), escaped(r["role"]), F.lit(TEXT))
        return F.array(segment(head, F.lit(False)), segment(r["text"], r["role"] == LEARNED_ROLE), segment(F.lit(END), F.lit(False)))

    done = ordered.select("conv_id", F.flatten(F.transform("rows", segments)).alias("segments"), F.flatten(F.transform("rows", lambda r: r["listed"])).alias("attachments"))
    return done.withColumn("formatted", F.array_join(F.transform("segments", lambda s: s["text"]), ""))


def read_turns(formatted: Column) -> Column:
    """The (role, text) of each turn of a formatted conversation, as they were before."""
    whole = F.split(formatted, r"<\|end\|>\n")
    turns = F.transform(F.slice(whole, F.lit(1), F.size(whole) - 1), lambda t: F.split(F.substr(t, F.lit(len(TURN) + 1)), r"<\|text\|>", 2))
    return F.transform(turns, lambda t: F.struct(unescaped(t[0]).alias("role"), unescaped(t[1]).alias("text")))


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """What each formatted conversation says when read back: its turns and the text that is learned."""
    said = F.array_join(F.transform(read_turns(F.col("formatted")), lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    learned = unescaped(F.array_join(F.transform(F.filter("segments", lambda s: s["learned"]), lambda s: s["text"]), ""))
    read = formatted.withColumn("learned", learned)
    return read.select(
        "conv_id",
        F.size(read_turns(F.col("formatted"))).cast("long").alias("n_turns"),
        F.sha2(said, 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
