"""Conversations for fine-tuning, made from trees of replies.

A thread is a tree: several people may answer one message. Each path from
the first message to a last reply is one possible conversation. Paths are
found by self-joins that double their length each time, so a thread of depth
d takes log2(d) joins. Branches are ranked by score, and the chosen ones are
written in a chat template with a mask over what the assistant says.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesmart.llm.common import let, stored

#: The template of one turn: START role MIDDLE text END.
START, MIDDLE, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
#: Control strings of this and other common templates, behind their first character.
#: A backslash put there breaks them up; one that is there already gets company, so that it can be undone.
CONTROL = r"(\|(?:im_start|im_sep|im_end|endoftext|system|user|assistant)\|>|/?s>|/?INST\]|/?SYS>>)"


def escape(text: Column) -> Column:
    """``text`` without any control string; :func:`unescape` gives it back exactly."""
    return F.regexp_replace(text, r"([<\[])(\\*)" + CONTROL, r"$1$2\\$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])(\\*)\\" + CONTROL, "$1$2$3")


def reply_paths(messages: DataFrame, best: int | None = None) -> DataFrame:
    """The root-to-leaf paths of all threads: thread, leaf, path (message ids from the root), score, rank.

    ``messages`` has thread, message, parent and score. A path's score is the
    mean score of its messages, null counting as 0; ranks start at 1, and
    ``best`` keeps so many of each thread. A parent that is not on file makes
    its reply a root. Messages that reply to each other in a circle have no
    root and are on no path.
    """
    ids = messages.select("thread", "message", "parent", F.coalesce("score", F.lit(0.0)).cast("double").alias("score")) \
        .dropDuplicates(["thread", "message"])
    known = ids.select("thread", F.col("message").alias("parent"), F.lit(True).alias("known"))
    answered = ids.select("thread", F.col("parent").alias("message"), F.lit(False).alias("leaf")).distinct()
    links = stored(ids.join(known, ["thread", "parent"], "left").join(answered, ["thread", "message"], "left").select(
        "thread", "message", F.when(F.col("known"), F.col("parent")).alias("up"), F.array("message").alias("path"),
        "score", F.coalesce("leaf", F.lit(True)).alias("leaf")), "reply-links")
    largest = ids.groupBy("thread").count().agg(F.max("count")).first()[0] or 0
    for _ in range(int(largest).bit_length()):
        if links.filter("up is not null").isEmpty():
            break
        above = links.select("thread", F.col("message").alias("up"), F.col("up").alias("next"),
                             F.col("path").alias("start"), F.col("score").alias("more"))
        links = stored(links.join(above, ["thread", "up"], "left").select(
            "thread", "message", F.col("next").alias("up"),
            F.when(F.col("start").isNull(), F.col("path")).otherwise(F.concat("start", "path")).alias("path"),
            (F.col("score") + F.coalesce("more", F.lit(0.0))).alias("score"), "leaf"), "reply-links")
    score = F.col("score") / F.size("path")
    order = Window.partitionBy("thread").orderBy(F.desc("score"), "leaf")
    paths = links.filter("leaf and up is null").select("thread", F.col("message").alias("leaf"), "path", score.alias("score")) \
        .withColumn("rank", F.row_number().over(order))
    return paths.filter(F.col("rank") <= best) if best else paths


def format_threads(messages: DataFrame, best: int | None = 1) -> DataFrame:
    """One row per chosen path: thread, leaf, rank, score, formatted, loss_spans.

    ``messages`` has thread, message, parent, role, text and score.
    ``loss_spans`` holds the start and end, in characters, of each text by the
    role ``assistant``. Null roles and texts count as empty. An empty table
    gives no conversations.
    """
    paths = stored(reply_paths(messages, best), "reply-paths")
    texts = messages.select("thread", "message", "role", "text").dropDuplicates(["thread", "message"])
    turns = paths.select("thread", "leaf", "rank", "score", F.posexplode("path").alias("at", "message")).join(
        texts, ["thread", "message"])
    head = F.concat(F.lit(START), escape(F.coalesce("role", F.lit(""))), F.lit(MIDDLE))
    turns = turns.select("thread", "leaf", "rank", "score", "at", (F.col("role") == "assistant").alias("learned"),
                         head.alias("head"), escape(F.coalesce("text", F.lit(""))).alias("body"))
    size = F.length("head") + F.length("body") + len(END)
    upto = F.sum(size).over(Window.partitionBy("thread", "leaf").orderBy("at"))
    turns = turns.withColumn("end", upto - len(END))
    span = F.struct((F.col("end") - F.length("body")).alias("start"), F.col("end").alias("end"))
    grouped = turns.groupBy("thread", "leaf", "rank", "score").agg(F.sort_array(F.collect_list(F.struct(
        "at", F.concat("head", "body", F.lit(END)).alias("piece"), F.when(F.col("learned"), span).alias("span")))).alias("turns"))
    return grouped.select("thread", "leaf", "rank", "score",
                          F.concat_ws("", F.transform("turns", lambda t: t["piece"])).alias("formatted"),
                          F.filter(F.transform("turns", lambda t: t["span"]), lambda s: s.isNotNull()).alias("loss_spans"))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation, as an array of (role, text)."""
    pieces = F.filter(F.split(formatted, r"<\|im_end\|>"), lambda p: p != "")
    return F.transform(pieces, lambda p: let(F.split(F.substr(p, F.lit(len(START) + 1)), r"<\|im_sep\|>"), lambda halves: F.struct(
        unescape(halves[0]).alias("role"), unescape(halves[1]).alias("text"))))


def read_learned(formatted: Column, spans: Column) -> Column:
    """All text under the loss mask, unescaped and joined."""
    return let(formatted, lambda whole: F.concat_ws("", F.transform(
        spans, lambda s: unescape(F.substr(whole, (s["start"] + 1).cast("int"), (s["end"] - s["start"]).cast("int"))))))


def linear_threads(conversations: DataFrame) -> DataFrame:
    """Conversations kept as numbered turns, as threads in which each turn answers the one before.

    Turns with the same number follow each other by role and text, and those
    without a number come first.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    return conversations.select(F.col("conv_id").alias("thread"), F.row_number().over(order).alias("message"), "role", "text") \
        .select("*", F.when(F.col("message") > 1, F.col("message") - 1).alias("parent"), F.lit(1.0).alias("score"))


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format every conversation and describe what can be read back from the result."""
    made = format_threads(linear_threads(conversations))
    read = made.select("thread", "formatted", read_turns(F.col("formatted")).alias("turns"),
                       read_learned(F.col("formatted"), F.col("loss_spans")).alias("learned"))
    said = F.concat_ws("", F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))))
    return read.select(F.col("thread").alias("conv_id"), F.size("turns").cast("long").alias("n_turns"),
                       F.sha2(said, 256).alias("turns_sha256"), F.length("learned").cast("long").alias("loss_chars"),
                       F.sha2("learned", 256).alias("loss_sha256"), F.length("formatted").cast("long").alias("formatted_chars"))
