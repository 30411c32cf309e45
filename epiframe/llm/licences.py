"""Known licences in documents, found by a digest of their canonical form."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from epiframe.llm.licence_texts import NOTICES, whole_texts
from epiframe.session import lookup_side

# Spellings that mean the same in a licence, in lower case and without punctuation.
SPELLINGS = {
    "licence": "license", "licencing": "licensing", "sub license": "sublicense", "organisation": "organization",
    "authorised": "authorized", "merchantibility": "merchantability", "copyright owner": "copyright holder",
    "non infringement": "noninfringement", "non commercial": "noncommercial", "http ": "https ",
}
# A line about who holds the copyright.  Lines of the licence itself can begin with the word too, when it is followed by
# one of those listed.
COPYRIGHT_LINE = (r"^(portions )?c (\d{4}|yyyy|by |the )|^all rights reserved$|^(portions )?copyright (?!(notice|holder|owner|law|license|statement|"
                  r"protection|interest|treat(y|ies)|act|claim|disclaimer|right|infringement|on|in|and|or|of|to|as|is|for|from|with|that|this|under|will|may)s?\b)")
# Titles that many copies leave out, at the start of a text.
TITLES = (r"^((the )?(mit|expat|isc|((new|modified|revised|simplified) )?bsd)( [23] clause)?( (new or revised|simplified))? license"
          r"( (mit|expat|isc))? |apache license version 2 0 january 2004 (https www apache org licenses )?|creative commons legal code )")
# The holder whose name a BSD licence protects.
PROTECTED_NAME = r"neither the names? .{1,200}? nor the names of (its|their|any|the) "


def canonical_lines(text: Column) -> Column:
    """The lines of ``text`` in lower case, single-spaced, without punctuation, copyright lines and empty lines."""
    plain = F.regexp_replace(F.lower(F.coalesce(text.cast("string"), F.lit(""))), r"[^\p{L}\p{N}\n]+", " ")
    for spelling, usual in SPELLINGS.items():
        plain = F.replace(plain, F.lit(spelling), F.lit(usual))
    lines = F.transform(F.split(plain, "\n"), lambda line: F.trim(line))
    return F.filter(lines, lambda line: (line != "") & ~line.rlike(COPYRIGHT_LINE))


def digest(lines: Column) -> Column:
    """Digest of canonical lines as one text, however it is broken into lines, without title and protected name."""
    text = F.regexp_replace(F.array_join(lines, " "), TITLES, "")
    return F.sha2(F.regexp_replace(text, PROTECTED_NAME, "neither the name nor the names of its "), 256)


def known_licences(spark: SparkSession) -> DataFrame:
    """``licence`` and ``text`` of the licences and notices that come with the library."""
    return spark.createDataFrame([*whole_texts(), *((name, notice) for notice, name in NOTICES.items())],
                                 "licence string, text string")


def find_licences(docs: DataFrame, known: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Which ``known`` licences (``licence``, ``text``) a document is or names.

    Case, punctuation, spacing, line breaks, titles, copyright lines and equivalent spellings don't matter.
    ``whole_text`` lists the licences that the document equals, ``lines`` those that a line of it equals.

    Every row of ``docs`` gives one row: ``doc_id``, ``whole_text``, ``lines``, sorted by name.  Rows
    with one id share their result, null and empty texts match nothing, and known texts without
    words are left out.
    """
    texts = known.select("licence", canonical_lines(F.col("text")).alias("of")).filter("size(of) > 0")
    texts = lookup_side(texts.select("licence", digest(F.col("of")).alias("digest")).distinct())
    lines = docs.select(F.col(id_col).cast("long").alias("doc_id"), canonical_lines(F.col(text_col)).alias("of"))
    parts = F.concat(
        F.array(F.struct(F.lit(True).alias("whole"), digest(F.col("of")).alias("digest"))),
        F.transform("of", lambda line: F.struct(F.lit(False).alias("whole"), F.sha2(line, 256).alias("digest"))))
    found = lines.filter("size(of) > 0").select("doc_id", F.inline(parts)).join(texts, "digest").groupBy("doc_id").agg(
        F.array_sort(F.collect_set(F.when(F.col("whole"), F.col("licence")))).alias("whole_text"),
        F.array_sort(F.collect_set(F.when(~F.col("whole"), F.col("licence")))).alias("lines"))
    nothing = F.array().cast("array<string>")
    found = found.withColumnRenamed("doc_id", "found_id")
    return lines.select("doc_id").join(found, F.col("doc_id").eqNullSafe(F.col("found_id")), "left").select(
        "doc_id", F.coalesce("whole_text", nothing).alias("whole_text"), F.coalesce("lines", nothing).alias("lines"))
