"""Conversations rebuilt from messages that quote each other.

A reply repeats earlier messages behind ``>`` marks, one more for each level.  The quoted words
lead to the quoted message, and following them gives each message's place in its conversation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epiframe.llm.storage import stored

QUOTE_MARKS = r"^(\s*>)+"
INTRODUCTION = r"(?i)^(on|am|le|el)\b.{0,200}\b(wrote|schrieb|écrit|escribió)\s*:$"


def passage(lines: Column, level: int) -> Column:
    """The lines quoted ``level`` times (0: the message's own), without marks and introductions."""
    def at_level(line: Column) -> Column:
        return F.length(F.regexp_replace(F.regexp_extract(line, QUOTE_MARKS, 0), r"\s", "")) == level

    plain = F.transform(F.filter(lines, at_level), lambda line: F.rtrim(F.regexp_replace(line, QUOTE_MARKS + " ?", "")))
    return F.array_join(F.filter(plain, lambda line: ~line.rlike(INTRODUCTION)), "\n")


def words_hash(text: Column) -> Column:
    """Hash of a passage that ignores case, punctuation and line breaks; null for one without words."""
    plain = F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " "))
    return F.when(plain != "", F.sha2(plain, 256))


def link_replies(messages: DataFrame, id_col: str, text_col: str, role_col: str, thread_col: str) -> DataFrame:
    """Each message with its own words (``text``) and the message it replies to (``parent``).

    The message quoted at the first level is looked up by its words together with what it quotes
    itself, then by its words alone, among earlier messages (smaller ids) of the same thread.  Of several
    equal ones the first is taken.
    """
    lines = F.split(F.coalesce(F.col(text_col).cast("string"), F.lit("")), r"\r?\n")
    parsed = stored(
        messages.select(F.col(id_col).cast("long").alias("id"), F.col(role_col).cast("string").alias("role"),
                        F.coalesce(F.col(thread_col).cast("string"), F.lit("")).alias("thread"), lines.alias("lines"))
        .select("id", "role", "thread", F.regexp_replace(passage(F.col("lines"), 0), r"^\s+|\s+$", "").alias("text"),
                *(words_hash(passage(F.col("lines"), n)).alias(f"words_{n}") for n in range(3))), "parsed-messages")
    own = parsed.filter("words_0 is not null").groupBy(
        "thread", F.col("words_0").alias("words_1"), F.coalesce("words_1", F.lit("")).alias("context")).agg(F.min("id").alias("exact"))
    by_words = own.groupBy("thread", "words_1").agg(F.min("exact").alias("alike"))
    replies = parsed.withColumn("context", F.coalesce("words_2", F.lit("")))
    linked = replies.join(own, ["thread", "words_1", "context"], "left").join(by_words, ["thread", "words_1"], "left")
    earlier = [F.when(F.col(c) < F.col("id"), F.col(c)) for c in ("exact", "alike")]
    return linked.select("id", "role", "thread", "text", F.coalesce(*earlier).alias("parent"))


def conversations(messages: DataFrame, id_col: str = "message_id", text_col: str = "text", role_col: str = "role",
                  thread_col: str = "thread") -> DataFrame:
    """Messages without their quotes, in reply order.

    ``conversation_id`` is the first message that the replies lead back to, and ``depth`` counts the
    steps to it; sorted by both and ``message_id``, the rows read as conversations.  ``turn`` is the
    message in chat markup (an unknown role is written as ``user``).

    Every row with an id gives one row.  A message that quotes nothing known starts a conversation;
    messages with a null id are left out, since nothing can order them, and repeated ids count once.
    An empty table gives an empty result.
    """
    linked = stored(link_replies(messages.filter(F.col(id_col).isNotNull()).dropDuplicates([id_col]),
                                 id_col, text_col, role_col, thread_col), "linked-messages")
    # Each round doubles how far a message looks back, so a chain of n replies takes log2(n) rounds.
    steps = linked.select("id", F.coalesce("parent", "id").alias("up"), F.col("parent").isNotNull().cast("long").alias("depth"))
    while True:
        steps = stored(steps, "reply-steps")
        above = steps.filter("depth > 0").select(F.col("id").alias("up"), F.col("up").alias("next"), F.col("depth").alias("more"))
        joined = steps.join(above, "up", "left")
        if joined.filter("next is not null").isEmpty():
            break
        steps = joined.select("id", F.coalesce("next", "up").alias("up"), (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth"))
    turn = F.concat(F.lit("<|im_start|>"), F.coalesce("role", F.lit("user")), F.lit("\n"), F.col("text"), F.lit("<|im_end|>\n"))
    return linked.join(steps, "id").select(
        F.col("up").alias("conversation_id"), "depth", F.col("id").alias("message_id"), F.col("parent").alias("reply_to"),
        "role", "text", turn.alias("turn"))
