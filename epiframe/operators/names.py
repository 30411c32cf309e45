"""Proposals for the country name behind a damaged or long-form spelling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from epiframe.functions.text import fold

PIECE = 3
# Rarest pieces of a known name at which a first candidate is looked for.
FIRST_PIECES = 3
# Steps of similarity by which names that can't be the best are left out.
STEPS = 8


def pieces(name: Column) -> Column:
    """The distinct runs of three characters in ``name`` with two spaces before and one behind it."""
    padded = F.concat(F.lit("  "), name, F.lit(" "))
    return F.array_distinct(F.transform(F.sequence(F.lit(1), F.length(padded) - PIECE + 1), lambda i: F.substring(padded, i, F.lit(PIECE))))


def piece_index(known: DataFrame) -> DataFrame:
    """One row per known name and piece of it.

    ``rank`` counts the pieces of a name from the rarest, starting at 0.  ``step`` is the greatest similarity, in
    ``STEPS``, to a name that shares this piece but none of the rarer ones.
    """
    single = known.select(F.col("name").alias("candidate"), F.explode(pieces(F.col("name"))).alias("piece"))
    ranked = single.join(single.groupBy("piece").agg(F.count("*").alias("names")), "piece").groupBy("candidate").agg(
        F.sort_array(F.collect_list(F.struct("names", "piece"))).alias("ranked"))
    size = F.size("known_pieces")
    return ranked.select("candidate", F.col("ranked.piece").alias("known_pieces"), F.posexplode("ranked.piece").alias("rank", "piece")).withColumn(
        "step", F.floor((size - F.col("rank")) / size * STEPS))


def _compared(met: DataFrame) -> DataFrame:
    """Names that met, with the share of the known name's pieces that the damaged one also has."""
    return met.withColumn("similarity", F.size(F.array_intersect("known_pieces", "pieces")) / F.size("known_pieces")).drop("pieces", "known_pieces")


def names_to_compare(damaged: DataFrame, index: DataFrame) -> DataFrame:
    """Pairs of each damaged name and the known names that may be the most similar to it, some of them several times.

    The known names that share a rare piece give each damaged name a first similarity, ``least``.  A known name that
    reaches it lacks few pieces, so one of its rarer ones is shared.  Hence common pieces are only looked up for damaged
    names that resemble nothing so far, and the pairs don't grow with the square of the names.
    """
    single = damaged.withColumn("piece", F.explode("pieces"))
    first = _compared(single.join(index.where(F.col("rank") < FIRST_PIECES), "piece")).groupBy("raw_name").agg(F.max("similarity").alias("least"))
    # A known name whose rarest shared piece has a lower step is less similar than the first one found.
    sought = single.join(first, "raw_name", "left").withColumn("least", F.coalesce("least", F.lit(0.0))).withColumn(
        "step", F.explode(F.sequence(F.floor(F.col("least") * STEPS), F.lit(STEPS).cast("long"))))
    return sought.join(index, ["piece", "step"]).select("raw_name", "pieces", "least", "candidate", "known_pieces")


def name_fix_candidates(raw: DataFrame, name_fixes: DataFrame) -> DataFrame:
    """For each country name with unusual characters, the known names that share most of their pieces with it.

    Known are the names that fixes lead to and those made of plain letters, spaces and hyphens.  Similarity is the
    share of a known name's pieces that the damaged one also has; ties are all kept.  Names are compared
    through an index of their pieces, so those without a common piece never meet.
    """
    reported = raw.select(fold(F.col("COUNTRY_NAME")).alias("name")).dropna().distinct()
    fixed = name_fixes.select(fold(F.col("raw_name")).alias("raw_name"), fold(F.col("fixed_name")).alias("candidate")).distinct()
    known = reported.where(F.col("name").rlike("^[A-Z -]*$")).union(fixed.select("candidate").dropna()).distinct()
    damaged = reported.join(known, "name", "left_anti").select(F.col("name").alias("raw_name"), pieces(F.col("name")).alias("pieces")).checkpoint()
    alike = _compared(names_to_compare(damaged, piece_index(known).checkpoint())).where(F.col("similarity") >= F.col("least"))
    best = alike.withColumn("place", F.rank().over(Window.partitionBy("raw_name").orderBy(F.desc("similarity")))).where(
        F.col("place") == 1).select("raw_name", "candidate", "similarity").distinct()
    listed = fixed.withColumn("listed", F.lit(True))
    return (damaged.select("raw_name").join(best, "raw_name", "left").join(listed, ["raw_name", "candidate"], "left")
            .select("raw_name", "candidate", F.coalesce("similarity", F.lit(0.0)).alias("similarity"), F.coalesce("listed", F.lit(False)).alias("listed")))
