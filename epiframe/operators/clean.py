"""Cleaning: whole-value recodes and text normalisation, all in one projection.

Recodes match on a folded key (case ignored, trailing white space removed) and
are applied with a left join against the mapping, broadcast when its size is
proven small, so the rows are never shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epiframe.functions.text import first_letter_upper, fold, rtrim_ws
from epiframe.schema import TOTAL
from epiframe.session import lookup_side


def recode(df: DataFrame, column: str, mapping: DataFrame, source: str, target: str) -> DataFrame:
    """Replace ``column`` by ``mapping[target]`` where it equals ``mapping[source]``.

    Matching ignores case and trailing white space on both sides; non-matching
    values, NULL included, pass through unchanged.  Should two source values
    fold to the same key, the smallest target wins, so no row is ever doubled.
    """
    key = "_recode_key"
    new = "_recode_value"
    lookup = (
        mapping.where(F.col(source).isNotNull())
        .groupBy(fold(F.col(source)).alias(key))
        .agg(F.min(target).alias(new))
    )
    joined = df.withColumn(key, fold(F.col(column))).join(lookup_side(lookup), key, "left")
    return joined.withColumn(column, F.coalesce(F.col(new), F.col(column))).select(*df.columns)


def country_aliases(raw: DataFrame, name_fixes: DataFrame) -> DataFrame:
    """Whole-name repairs of damaged or long-form country names."""
    return recode(raw, "COUNTRY_NAME", name_fixes, "raw_name", "fixed_name")


def uppercase_names(df: DataFrame) -> DataFrame:
    return df.withColumn("COUNTRY_NAME", F.upper("COUNTRY_NAME"))


def age_labels(raw: DataFrame, age_fixes: DataFrame, variant: str = "as_written") -> DataFrame:
    """Repair the date-mangled age labels.

    ``variant="as_written"`` uses the replacements as the established cleaning
    applies them (``14-May`` becomes ``10-14``); ``"corrected"`` reads every label as
    month-day (``14-May`` becomes ``5-14``).
    """
    return recode(raw, "AGEGROUP", age_fixes, "raw_label", variant)


def clean(raw: DataFrame, name_fixes: DataFrame, age_fixes: DataFrame, age_variant: str = "as_written") -> DataFrame:
    """The cleaned rows: every raw row once, with names, codes, regions, sexes and labels repaired.

    Idempotent: cleaning the output again changes nothing.
    """
    trimmed = raw.withColumns(
        {
            "COUNTRY_NAME": rtrim_ws(F.col("COUNTRY_NAME")),
            "WHO_REGION": F.upper(rtrim_ws(F.col("WHO_REGION"))),
            "COUNTRY_CODE": F.upper(rtrim_ws(F.col("COUNTRY_CODE"))),
            "AGEGROUP": F.when(fold(F.col("AGEGROUP")) == TOTAL.upper(), F.lit(TOTAL)).otherwise(
                rtrim_ws(F.col("AGEGROUP"))
            ),
            "SEX": first_letter_upper(rtrim_ws(F.col("SEX"))),
        }
    )
    named = uppercase_names(country_aliases(trimmed, name_fixes))
    return age_labels(named, age_fixes, age_variant)
