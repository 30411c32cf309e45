"""Profiles of the raw rows, run before cleaning to size the repairs.

Comparisons here are exact (case and trailing spaces matter), so case variants
and padded spellings show up as separate values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epiframe.functions.text import fold
from epiframe.schema import TOTAL

# Anything but an ASCII letter, a space or a hyphen.
BAD_NAME_CHARACTER = r"[^A-Za-z -]"
ANY_LETTER = r"[A-Za-z]"

# Fields whose absence the row profile counts.
CORE_FIELDS = ["WHO_REGION", "COUNTRY_NAME", "COUNTRY_CODE", "SEX", "AGEGROUP", "DAILY_CASES", "DETAILED_CASES"]


def sorted_rows(raw: DataFrame) -> DataFrame:
    """Every raw row, ordered by country name (code point order, NULL first).

    A hash of the whole row breaks ties so that the range partitioner can split
    a country that holds a large share of the rows over several tasks.
    """
    return raw.orderBy(F.col("COUNTRY_NAME").asc_nulls_first(), F.xxhash64(*raw.columns))


def distinct_names(raw: DataFrame) -> DataFrame:
    return raw.select("COUNTRY_NAME").distinct().orderBy(F.col("COUNTRY_NAME").asc_nulls_first())


def bad_characters(names: DataFrame, column: str = "COUNTRY_NAME") -> DataFrame:
    """Distinct names holding a character other than an ASCII letter, space or hyphen."""
    return names.where(F.col(column).rlike(BAD_NAME_CHARACTER)).select(column).distinct()


def null_count(raw: DataFrame) -> DataFrame:
    """Each row plus ``NullCount``, the number of missing core fields (0-7)."""
    missing = sum((F.col(c).isNull().cast("int") for c in CORE_FIELDS), F.lit(0))
    return raw.withColumn("NullCount", missing.cast("int"))


def value_frequency(raw: DataFrame, column: str = "AGEGROUP") -> DataFrame:
    """Rows per distinct value; the NULL group counts 0 because NULLs are not counted."""
    return (
        raw.groupBy(column)
        .agg(F.count(column).alias("FREQUENCY"))
        .orderBy(F.col(column).asc_nulls_first())
    )


def corrupt_labels(raw: DataFrame, column: str = "AGEGROUP") -> DataFrame:
    """Distinct labels holding a letter, other than any spelling of the total sentinel."""
    c = F.col(column)
    return raw.where(c.rlike(ANY_LETTER) & (fold(c) != TOTAL.upper())).select(column).distinct()


def label_code_frequency(raw: DataFrame) -> DataFrame:
    """Rows per (age label, age code) pair, counting only rows whose label is present."""
    return (
        raw.groupBy("AGEGROUP", "AGEGROUP_NUM")
        .agg(F.count("AGEGROUP").alias("FREQUENCY"))
        .orderBy(F.col("AGEGROUP").asc_nulls_first(), F.col("AGEGROUP_NUM").asc_nulls_first())
    )


def cleaning_verification(clean: DataFrame) -> DataFrame:
    """What the repairs left unresolved: three counts over the cleaned rows."""
    name = F.col("COUNTRY_NAME")
    label = F.col("AGEGROUP")
    bad = (
        clean.where(name.rlike(BAD_NAME_CHARACTER))
        .agg(F.count_distinct(name).alias("remaining"))
        .select(F.lit("bad_characters").alias("check"), "remaining")
    )
    corrupt = (
        clean.where(label.rlike(ANY_LETTER) & (label != TOTAL))
        .agg(F.count_distinct(label).alias("remaining"))
        .select(F.lit("corrupt_labels").alias("check"), "remaining")
    )
    several = (
        clean.where(F.col("COUNTRY_CODE").isNotNull() & name.isNotNull())
        .groupBy("COUNTRY_CODE")
        .agg(F.count_distinct(name).alias("names"))
        .agg(F.count_if(F.col("names") > 1).alias("remaining"))
        .select(F.lit("codes_with_several_names").alias("check"), "remaining")
    )
    return bad.unionByName(corrupt).unionByName(several)
