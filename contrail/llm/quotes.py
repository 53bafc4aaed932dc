"""Conversations from messages that quote each other.

A quoted line begins with one > for each level. A message answers the one that it
quotes: what it quotes, one level up, is what that message says together with its own
quotes. Passages are normalised and hashed, and each is traced to the last message
before that has it. Everything here is a Spark expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from contrail.session import checkpoint_dir

_MARKS = r"^(?:\x20?>)*+\x20?"


def quote_level(line: Column) -> Column:
    """How many > the line begins with; single spaces before them do not matter."""
    marks = F.regexp_extract(line, _MARKS, 0)
    return F.length(marks) - F.length(F.replace(marks, F.lit(">"), F.lit("")))


def normalised(line: Column) -> Column:
    """The line without its quote marks, in lower case, with single spaces."""
    return F.lower(F.trim(F.regexp_replace(F.regexp_replace(line, _MARKS, ""), r"\s++", " ")))


def _hash(before: Column, *parts: Column) -> Column:
    """128 bits, of what `before` stands for and the parts: a key that two passages never share by chance."""
    return F.struct(F.xxhash64(before.a, *parts).alias("a"), F.xxhash64(before.b, *parts).alias("b"))


_NOTHING = "struct(0L AS a, 1L AS b)"


def passages(lines: Column) -> Column:
    """What to know a text by, from its lines as (level, at, line): an array of (rank, passage).

    One passage for each level, which holds all lines down to it and ranks above those
    of fewer levels, so that quotes may leave out deeper levels. Each line of level 0 is
    a passage of rank 0.
    """
    start = F.struct(
        F.lit(-1).alias("level"),
        F.expr(_NOTHING).alias("hash"),
        F.array().cast("array<struct<rank: int, passage: struct<a: long, b: long>>>").alias("done"),
    )

    def closed(state: Column) -> Column:
        whole = F.struct((state.level + 1).alias("rank"), state.hash.alias("passage"))
        return F.when(state.level < 0, state.done).otherwise(F.concat(state.done, F.array(whole)))

    def add(state: Column, line: Column) -> Column:
        done = F.when(state.level == line.level, state.done).otherwise(closed(state))
        digest = _hash(state.hash, line.level, line.line)
        return F.struct(line.level.alias("level"), digest.alias("hash"), done.alias("done"))

    single = F.transform(
        F.filter(lines, lambda line: line.level == 0),
        lambda line: F.struct(F.lit(0).alias("rank"), _hash(F.expr(_NOTHING), line.line).alias("passage")),
    )
    return F.array_distinct(F.concat(F.aggregate(F.array_sort(lines), start, add, closed), single))


def last_writers(events: DataFrame) -> DataFrame:
    """(message_id, rank, writer) of each quoted passage: the last message before that has it.

    `events` has message_id, part, rank, passage and quoted; parts are ranges of
    message_id in ascending order. Each part's last writer is carried on to the
    later parts, so a very common passage makes no pairs and fills no task.
    """
    key = ["rank", "passage"]
    wrote = F.when(~F.col("quoted"), F.col("message_id"))
    within = Window.partitionBy(*key, "part").orderBy("message_id").rangeBetween(Window.unboundedPreceding, -1)
    asked = events.withColumn("near", F.max(wrote).over(within)).where("quoted")
    across = Window.partitionBy(*key).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = events.groupBy(*key, "part").agg(F.max(wrote).alias("last")).withColumn("far", F.max("last").over(across))
    found = asked.join(parts, [*key, "part"]).select("message_id", "rank", F.coalesce("near", "far").alias("writer"))
    return found.where("writer IS NOT NULL")


def reply_order(messages: DataFrame) -> DataFrame:
    """(message_id, conversation_id, depth, reply_to, text): the messages as conversations.

    `messages` has message_id, an integer that grows with time, and text. reply_to is the
    last message before that has all that the message quotes, down to as many levels as
    possible. If none has all of its first level, each line there is traced to the last
    message before that wrote it, and the earliest of these counts: who wrote all the
    lines is no later. conversation_id is the message that the chain of replies leads
    back to, and depth the number of replies on the way: ordered by (conversation_id,
    depth, message_id), every message follows what it answers. text has no quotes. A
    message without quotes, or whose quotes nobody wrote before, begins a conversation.
    Of rows that repeat a message_id the smallest text counts; a null text is empty.
    """
    checkpoint_dir(messages.sparkSession)
    text = F.coalesce(F.min("text"), F.lit(""))
    messages = messages.groupBy("message_id").agg(text.alias("text")).withColumn("lines", F.split("text", "\n"))
    messages = messages.withColumn("own", F.filter("lines", lambda line: quote_level(line) == 0))
    each = F.transform(
        "lines", lambda line, at: F.struct(quote_level(line).alias("level"), at.alias("at"), normalised(line).alias("line"))
    )
    said = messages.select("message_id", F.filter(each, lambda line: line.line != "").alias("said"))
    # In order of time, so that each partition holds a range of messages.
    said = said.orderBy("message_id").withColumn("part", F.spark_partition_id()).checkpoint()
    up = F.transform(
        F.filter("said", lambda line: line.level > 0),
        lambda line: F.struct((line.level - 1).alias("level"), line["at"].alias("at"), line.line.alias("line")),
    )

    def events(lines: Column, quoted: bool) -> DataFrame:
        return said.select("message_id", "part", F.lit(quoted).alias("quoted"), F.inline(passages(lines)))

    answers = last_writers(events(F.col("said"), False).union(events(up, True)))
    answers = answers.groupBy("message_id").agg(F.max_by("writer", F.struct("rank", -F.col("writer"))).alias("reply_to"))
    replies = answers.select("message_id", "reply_to", F.col("reply_to").alias("up"), F.lit(1).cast("long").alias("depth"))
    # Each round doubles the way that `up` leads back. Chains that end there are done.
    going, done = replies.checkpoint(), replies.limit(0)
    while not going.isEmpty():
        above = done.union(going).select(F.col("message_id").alias("_id"), F.col("up").alias("_up"), F.col("depth").alias("_depth"))
        further = going.join(above, F.col("up") == F.col("_id"), "left").checkpoint()
        done = done.union(further.where("_id IS NULL").select(replies.columns))
        going = further.where("_id IS NOT NULL").selectExpr("message_id", "reply_to", "_up AS up", "depth + _depth AS depth")
    links = messages.select("message_id").join(done, "message_id", "left")
    links = links.withColumn("up", F.coalesce("up", "message_id")).withColumn("depth", F.coalesce("depth", F.lit(0)))
    own = messages.select("message_id", F.trim(F.array_join("own", "\n")).alias("text"))
    return links.join(own, "message_id").select("message_id", F.col("up").alias("conversation_id"), "depth", "reply_to", "text")
