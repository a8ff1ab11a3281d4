"""Rebuild conversations from an event log and render them for training.

The log holds one row per event: ``conv_id``, ``seq`` (its place in the log), ``message`` (which
message of the conversation it belongs to), ``kind``, ``role`` and ``text``. A ``delta`` adds its
text to the message; every other kind (``message``, ``edit``, ``regenerate``) replaces what the
message said so far. Only DataFrame functions are used.

Defined cases: null text, role or kind counts as empty; an event delivered twice counts once;
events with the same ``seq`` apply replacements before deltas, then in text order; rows with a null
``conv_id`` form one conversation; other columns are ignored. A conversation becomes one value, so
it has to fit one row; its events are first folded per message, which spreads a busy conversation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, SAY, END = "<turn>", "<say>", "</turn>\n"
_MARKS = "(/?(?:turn|say)>)"


def escape(text: Column) -> Column:
    """``text`` with a backslash inside every mark of the template, and its own backslashes doubled."""
    return F.regexp_replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), "<" + _MARKS, r"<\\$1")


def unescape(text: Column) -> Column:
    return F.replace(F.regexp_replace(text, r"<\\" + _MARKS, "<$1"), F.lit("\\\\"), F.lit("\\"))


def fold_messages(events: DataFrame) -> DataFrame:
    """(conv_id, message, seq, role, text): the final text of each message and its first ``seq``."""
    event = F.struct(
        "seq", (F.coalesce("kind", F.lit("")) == "delta").alias("adds"),
        F.coalesce("text", F.lit("")).alias("text"), F.coalesce("role", F.lit("")).alias("role"))
    log = events.groupBy("conv_id", "message").agg(F.array_distinct(F.sort_array(F.collect_list(event))).alias("log"))
    log = log.withColumn("restart", F.array_max(F.filter("log", lambda e: ~e["adds"])))
    lasting = F.filter("log", lambda e: F.col("restart").isNull() | (e >= F.col("restart")))
    roles = F.filter("log", lambda e: e["role"] != "")
    return log.select(
        "conv_id", "message", F.col("log")[0]["seq"].alias("seq"),
        F.coalesce(F.try_element_at(roles, F.lit(1))["role"], F.lit("")).alias("role"),
        F.array_join(F.transform(lasting, lambda e: e["text"]), "").alias("text"))


def render(messages: DataFrame, learn_from: str = "assistant") -> DataFrame:
    """(conv_id, formatted, loss_runs): each conversation as one text, and where its loss applies.

    ``loss_runs`` has for each turn how many characters from its start carry no loss (``skip``) and
    how many then do (``take``): the texts of ``learn_from``, without any marks.
    """
    turn = F.struct("seq", "message", escape(F.col("role")).alias("role"), escape(F.col("text")).alias("text"),
                    (F.col("role") == learn_from).alias("learn"))
    chats = messages.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    written = F.transform("turns", lambda t: F.concat(F.lit(TURN), t["role"], F.lit(SAY), t["text"], F.lit(END)))
    runs = F.transform("turns", lambda t: F.struct(
        (F.lit(len(TURN + SAY)) + F.length(t["role"])).alias("skip"),
        F.when(t["learn"], F.length(t["text"])).otherwise(0).alias("take")))
    return chats.select("conv_id", F.array_join(written, "").alias("formatted"), runs.alias("loss_runs"))


def format_conversations(events: DataFrame) -> DataFrame:
    return render(fold_messages(events))


def read_back(chats: DataFrame) -> DataFrame:
    """``chats`` with ``turns`` (role and text of each) and ``loss_text``, both read from ``formatted``."""
    pieces = F.slice(F.split("formatted", END), F.lit(1), F.size("loss_runs"))
    turns = F.transform("pieces", lambda p: F.struct(
        unescape(F.substring_index(F.substring(p, len(TURN) + 1, 2**31 - 1), SAY, 1)).alias("role"),
        unescape(F.substring(p, F.instr(p, SAY) + len(SAY), F.length(p))).alias("text")))
    under_loss = F.zip_with("pieces", "loss_runs", lambda p, r: F.substring(p, r["skip"] + 1, r["take"]))
    return chats.withColumn("pieces", pieces).select(
        *chats.columns, turns.alias("turns"), F.array_join(F.transform(under_loss, unescape), "").alias("loss_text"))


def conversation_digests(events: DataFrame) -> DataFrame:
    """One row per conversation: sizes and digests of its turns and of the text under the loss mask."""
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read_back(format_conversations(events)).select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
        F.length("loss_text").cast("long").alias("loss_chars"), F.sha2("loss_text", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))
