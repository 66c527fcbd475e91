"""Formatting conversations of typed content parts for training.

A turn's content is a list of parts: text, images, audio clips and documents. Text is written
with its control strings escaped, so that only the template marks turns; every other part
becomes a placeholder, and what it refers to is listed beside the text with the number of
tokens that the placeholder stands for.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TURN, SAYS, END = "<|turn|>", "<|says|>", "<|end|>"
LEARNED_ROLE = "assistant"
PART = "struct<kind: string, text: string, uri: string, units: bigint>"

# Tokens of one unit: an image patch, a second of audio, a page of a document.
TOKENS_PER_UNIT = {"image": 1, "audio": 25, "document": 600}

# A backslash, and the first character of any control string: those of this template, which all
# begin with <|, and those that other chat templates use.
_ESCAPED = r"\\|<(?=\||/?s>)|\[(?=/?INST\])"


def escape(text: Column) -> Column:
    """Put a backslash after each character that begins a control string, and after each one."""
    return F.regexp_replace(text, f"({_ESCAPED})", r"$1\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"([\\<\[])\\", "$1")


def _placeholder(kind: str) -> Callable[[Column], Column]:
    return lambda part: F.lit(f"<|{kind}|>")


# What each kind of part is written as. Other kinds are written as text.
VISITORS: dict[str, Callable[[Column], Column]] = {
    kind: _placeholder(kind) for kind in TOKENS_PER_UNIT}


def write_parts(parts: Column) -> Column:
    """The content of a turn in one text.

    Neighbouring text parts are joined before they are escaped, as a control string may begin in
    one and end in the next."""
    def visit(state: Column, part: Column) -> Column:
        written = F.lit(None).cast("string")
        for kind, visitor in VISITORS.items():
            written = F.when(part["kind"] == kind, visitor(part)).otherwise(written)
        text = F.concat(state["text"], F.coalesce(part["text"], F.lit("")))
        return F.when(written.isNull(), F.struct(state["done"].alias("done"), text.alias("text"))) \
            .otherwise(F.struct(F.concat(state["done"], escape(state["text"]), written).alias("done"),
                                F.lit("").alias("text")))

    start = F.struct(F.lit("").alias("done"), F.lit("").alias("text"))
    return F.aggregate(parts, start, visit, lambda state: F.concat(state["done"], escape(state["text"])))


def _tokens(part: Column) -> Column:
    out = F.lit(0)
    for kind, tokens in TOKENS_PER_UNIT.items():
        out = F.when(part["kind"] == kind, tokens).otherwise(out)
    return (F.coalesce(part["units"], F.lit(1)) * out).cast("bigint")


def text_parts(text: Column) -> Column:
    """The content of a turn that is only text."""
    return F.array(F.struct(F.lit("text").alias("kind"), text.alias("text"),
                            F.lit(None).cast("string").alias("uri"),
                            F.lit(None).cast("bigint").alias("units")))


def format_conversations(turns: DataFrame) -> DataFrame:
    """Format rows of (conv_id, turn, role, parts) into one text per conversation.

    Returns conv_id, formatted, loss_spans (start and end, in characters, of what the assistant
    says), attachments (turn number from 0, kind, uri, tokens; in order) and attachment_tokens.
    Turns are in order of ``turn``, nulls first; equal ones in order of role and content, and
    repeated rows are repeated turns. Null roles, parts and texts count as empty; rows with a null
    conv_id form one conversation. Other columns are not read.
    """
    parts = F.coalesce("parts", F.array().cast(f"array<{PART}>"))
    written = turns.select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"),
        write_parts(parts).alias("content"),
        F.transform(F.filter(parts, lambda p: p["kind"].isin(*TOKENS_PER_UNIT)),
                    lambda p: F.struct(p["kind"].alias("kind"), p["uri"].alias("uri"),
                                       _tokens(p).alias("tokens"))).alias("attached"))
    head = F.concat(F.lit(TURN), escape(F.col("role")), F.lit(SAYS))
    written = written.withColumn("head", F.length(head)).withColumn(
        "piece", F.concat(head, "content", F.lit(END)))
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "content")
    placed = written.withColumn("place", F.row_number().over(order) - 1).withColumn(
        "stop", F.sum(F.length("piece").cast("bigint")).over(
            order.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    end = F.col("stop") - len(END)
    span = F.when(F.col("role") == LEARNED_ROLE,
                  F.struct((end - F.length("content")).alias("start"), end.alias("end")))
    gathered = placed.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(F.struct("place", "piece"))).alias("pieces"),
        F.sort_array(F.collect_list(span)).alias("loss_spans"),
        F.sort_array(F.collect_list(F.when(F.size("attached") > 0, F.struct("place", "attached"))))
        .alias("attached"))
    attachments = F.flatten(F.transform("attached", lambda t: F.transform(
        t["attached"], lambda p: F.struct(t["place"].alias("turn"), p["kind"].alias("kind"),
                                          p["uri"].alias("uri"), p["tokens"].alias("tokens")))))
    return gathered.select(
        "conv_id", F.array_join("pieces.piece", "").alias("formatted"), "loss_spans",
        attachments.alias("attachments")).withColumn(
        "attachment_tokens", F.aggregate("attachments.tokens", F.lit(0).cast("bigint"),
                                         lambda a, b: a + b))


def read_turns(formatted: Column) -> Column:
    """The turns (role, text) that a formatted text was made of; placeholders stay as they are."""
    pieces = F.filter(F.split(formatted, r"<\|turn\|>"), lambda p, i: i > 0)
    return F.transform(pieces, lambda p: F.struct(
        unescape(F.substring_index(p, SAYS, 1)).alias("role"),
        unescape(F.regexp_replace(F.substring_index(p, SAYS, -1), r"<\|end\|>\z", ""))
        .alias("text")))


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Check sums of what can be read back from formatted conversations.

    Returns conv_id, n_turns, turns_sha256 (of role, line feed, text, line feed for each turn),
    loss_chars and loss_sha256 (of all text under the loss spans, joined) and formatted_chars.
    """
    learned = F.array_join(F.transform("loss_spans", lambda s: unescape(F.substring(
        F.col("formatted"), (s["start"] + 1).cast("int"), (s["end"] - s["start"]).cast("int")))), "")
    said = F.array_join(F.transform("turns", lambda t: F.concat(
        t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return (formatted.select("conv_id", "formatted", read_turns(F.col("formatted")).alias("turns"),
                             learned.alias("learned"))
            .select("conv_id", F.size("turns").cast("bigint").alias("n_turns"),
                    F.sha2(said, 256).alias("turns_sha256"),
                    F.length("learned").cast("bigint").alias("loss_chars"),
                    F.sha2("learned", 256).alias("loss_sha256"),
                    F.length("formatted").cast("bigint").alias("formatted_chars")))
