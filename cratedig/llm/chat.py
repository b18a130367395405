"""Chat transcripts rebuilt from an event log and rendered for training.

A log holds what a chat service recorded: whole messages, streamed pieces
(deltas), edits and regenerated answers. Events are folded into the final text
of each message, messages into one formatted conversation. Turns stand between
control strings; where a text holds the beginning of a control string itself, a
backslash is put inside, which reading takes out again.
"""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, END, LINE = "<|im_start|>", "<|im_end|>", "<|line|>"


def _escape(text: Column) -> Column:
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"<(\\*)\|", r"<$1\\|")


def _unescape(text: str) -> str:
    return re.sub(r"<(\\*)\\\|", r"<\1|", text)


def fold_events(events: DataFrame) -> DataFrame:
    """Final messages (conv_id, message, first_seq, role, text) of a log with
    conv_id, seq, message, kind, role and text.

    An event of kind `delta` adds its text to the message; any other kind
    (`message`, `edit`, `regenerate`) replaces what the message held. The role
    is the latest one given. Null texts add nothing; events with equal seq are
    taken in the order of kind, role and text; repeated events count each."""
    log = F.sort_array(F.collect_list(F.struct("seq", "kind", "role", "text")))
    folded = events.groupBy("conv_id", "message").agg(log.alias("log"))
    resets = F.filter(F.sequence(F.lit(1), F.size("log")), lambda i: ~F.element_at("log", i)["kind"].eqNullSafe("delta"))
    start = F.coalesce(F.array_max(resets), F.lit(1))
    roles = F.filter("log.role", lambda r: r.isNotNull())
    return folded.select(
        "conv_id", "message", F.col("log")[0]["seq"].alias("first_seq"), F.try_element_at(roles, F.lit(-1)).alias("role"),
        F.array_join(F.slice(F.col("log.text"), start, F.size("log")), "").alias("text"))


def format_conversations(messages: DataFrame) -> DataFrame:
    """(conv_id, formatted, loss) of folded messages: the rendered text and the
    character spans of the assistant's texts, which training learns from.

    Messages stand in the order of first_seq; null roles and texts are empty."""
    role = F.replace(_escape(F.col("role")), F.lit("\n"), F.lit(LINE))
    head = F.concat(F.lit(START), role, F.lit("\n"))
    text = _escape(F.col("text"))
    turns = messages.select("conv_id", "first_seq", "message", F.col("role").eqNullSafe("assistant").alias("learn"), F.length(head).alias("head"),
                            F.length(text).alias("chars"), F.concat(head, text, F.lit(END + "\n")).alias("turn"))
    before = Window.partitionBy("conv_id").orderBy("first_seq", "message").rowsBetween(Window.unboundedPreceding, -1)
    start = F.coalesce(F.sum(F.length("turn")).over(before), F.lit(0)) + F.col("head")
    placed = turns.withColumn("start", start)
    rows = F.sort_array(F.collect_list(F.struct("start", "turn", "learn", "chars")))
    return placed.groupBy("conv_id").agg(rows.alias("t")).select(
        "conv_id", F.array_join("t.turn", "").alias("formatted"),
        F.transform(F.filter("t", lambda t: t["learn"]),
                    lambda t: F.struct(t["start"].alias("start"), (t["start"] + t["chars"]).alias("end"))).alias("loss"))


def _read(formatted: pa.Array, loss: pa.Array) -> pa.Array:
    out = []
    for text, spans in zip(formatted.to_pylist(), loss.to_pylist()):
        turns = [turn.partition("\n") for turn in text.split(START)[1:]]
        out.append({
            "turns": [{"role": _unescape(role.replace(LINE, "\n")), "text": _unescape(body.removesuffix(END + "\n"))} for role, _, body in turns],
            "learned": "".join(_unescape(text[s["start"]:s["end"]]) for s in spans)})
    return pa.array(out, pa.struct([("turns", pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))), ("learned", pa.string())]))


def read_conversations(formatted: DataFrame) -> DataFrame:
    """`formatted` with what its rendered text says: `turns` (role, text) and
    `learned`, the text under the loss spans."""
    read = F.arrow_udf(_read, "struct<turns: array<struct<role: string, text: string>>, learned: string>").asNondeterministic()
    return formatted.withColumn("read", read("formatted", "loss")).select("*", "read.turns", "read.learned").drop("read")


def conversation_digest(events: DataFrame) -> DataFrame:
    """Format every conversation of an event log and report, from the formatted
    text alone, its turns and what is learned from it."""
    read = read_conversations(format_conversations(fold_events(events)))
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read.select(
        "conv_id", F.size("turns").cast("bigint").alias("n_turns"), F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("learned").cast("bigint").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("bigint").alias("formatted_chars"))
