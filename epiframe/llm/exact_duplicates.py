"""Exact duplicates by progressive refinement: text length, then a hash of the beginning, then a hash of the whole."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epiframe.llm.storage import identified_text, stored
from epiframe.session import BROADCAST_MAX_ROWS, bounded_rows

PREFIX_CHARACTERS = 256


def single_spaced(text: Column) -> Column:
    """``text`` with every run of ASCII white space replaced by one space; null becomes empty."""
    # Single spaces already are what they should be, so only other runs are matched.
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", digests: bool = False) -> DataFrame:
    """Group documents whose texts are equal apart from the kind and number of white-space characters.

    The first pass keeps a length and a hash of the first characters of each text.  Only texts that
    share both with another one are hashed whole, and equal whole hashes make a group.  Groups are
    counted before they are joined back, so a group of any size is never gathered in one place.

    Null and empty texts are equal.  Rows that repeat an id and its text count each, and so does a
    row with a null id, which stays only if its whole group has no id.  If different texts of one id have
    the same length and beginning, all of them follow the group of the smallest ``keep_id``.  An empty table
    gives an empty result.

    Returns one row per row of ``docs``: ``doc_id``, ``keep_id`` (smallest id of the group),
    ``group_size``, ``kept``, and with ``digests`` also ``text_sha256``, for which the first pass hashes all texts whole.
    """
    texts = identified_text(docs, id_col, text_col).withColumn("text", single_spaced(F.col("text")))
    begins = [F.length("text").alias("length"), F.xxhash64(F.substring("text", 1, PREFIX_CHARACTERS)).alias("prefix")]
    digest = [F.sha2("text", 256).alias("text_sha256")] if digests else []
    outline = stored(texts.select("doc_id", *begins, *digest), "text-outlines")
    alike = outline.groupBy("length", "prefix").agg(F.count("*").alias("n")).filter("n > 1").drop("n")
    suspects = stored(outline.join(alike, ["length", "prefix"]).select(F.coalesce("doc_id", F.lit(-1)).alias("suspect"))
                      .distinct(), "suspects")

    whole = F.sha2("text", 256).alias("whole")
    suspected = F.coalesce("doc_id", F.lit(-1)) == F.col("suspect")
    if bounded_rows(suspects, BROADCAST_MAX_ROWS) is not None:
        hashed = texts.join(F.broadcast(suspects), suspected).select("doc_id", *begins, whole)
    else:
        # Hashing comes before the join here, so that no text is shuffled.
        hashed = texts.select("doc_id", *begins, whole).join(suspects, suspected).drop("suspect")
    hashed = stored(hashed, "text-hashes")
    groups = hashed.groupBy("whole").agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    members = (hashed.distinct().join(groups.filter("group_size > 1"), "whole")
               .groupBy(F.col("doc_id").alias("member"), F.col("length").alias("member_length"), F.col("prefix").alias("member_prefix"))
               .agg(F.min(F.struct("keep_id", "group_size")).alias("of")).select("member", "member_length", "member_prefix", "of.*"))
    same = (F.col("doc_id").eqNullSafe(F.col("member")) & (F.col("length") == F.col("member_length"))
            & (F.col("prefix") == F.col("member_prefix")))
    keep = F.coalesce("keep_id", "doc_id")
    return outline.join(members, same, "left").select(
        "doc_id", keep.alias("keep_id"), F.coalesce("group_size", F.lit(1).cast("long")).alias("group_size"),
        keep.eqNullSafe(F.col("doc_id")).alias("kept"), *(["text_sha256"] if digests else []))
