"""Column vocabulary of a weekly surveillance extract and its star schema.

One raw row is meant to be one country x ISO week x age group x sex.  Totals
sit beside their breakdowns: the value ``All`` in ``SEX`` or ``AGEGROUP`` marks
a total the source reported itself, so every aggregate must pick its slice.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Attribute columns of the extract, in the order the raw table keeps them.
ATTRIBUTES = [
    "WHO_REGION",
    "COUNTRY_NAME",
    "COUNTRY_CODE",
    "ISO_START_DATE",
    "ISO_YEAR",
    "ISO_WEEK",
    "AGEGROUP",
    "AGEGROUP_NUM",
    "SEX",
]

# The fourteen integer measures, in load order.
MEASURES = [
    "DAILY_CASES",
    "DAILY_CASES_DEATHS",
    "DETAILED_CASES",
    "DETAILED_CASES_DEATHS",
    "DETAILED_CASES_CONFIRMED",
    "DETAILED_CASES_DEATHS_CONFIRMED",
    "DETAILED_CASES_PROBABLE",
    "DETAILED_CASES_DEATHS_PROBABLE",
    "DETAILED_CASES_HOSPITALISED",
    "DETAILED_CASES_HW",
    "DETAILED_CASES_DEATHS_HW",
    "DETAILED_CASES_DISCHARGED",
    "PERSONS_TESTED",
    "PERSONS_TESTED_PCR",
]

RAW_COLUMNS = ATTRIBUTES + MEASURES

# Natural keys the fact load looks its four dimensions up by.
NATURAL_KEYS = ["COUNTRY_CODE", "ISO_START_DATE", "AGEGROUP", "SEX"]

# The sentinel that marks a reported total in SEX and AGEGROUP.
TOTAL = "All"

# Columns of the flattened star (the "wide" rows), in output order.
WIDE_COLUMNS = [
    "WHO_REGION",
    "COUNTRY_NAME",
    "COUNTRY_CODE",
    "ISO_START_DATE",
    "ISO_YEAR",
    "ISO_WEEK",
    "AGEGROUP",
    "AGEGROUP_NUM",
    "SEX",
] + MEASURES

FACT_COLUMNS = ["case_key", "country_key", "date_key", "age_key", "sex_key"] + MEASURES

# Optional measures whose presence scores a row's completeness.
COMPLETENESS_MEASURES = [
    "DETAILED_CASES_HOSPITALISED",
    "DETAILED_CASES_HW",
    "PERSONS_TESTED_PCR",
    "DETAILED_CASES_DISCHARGED",
    "DETAILED_CASES_DEATHS_HW",
]


def topline() -> Column:
    """Rows that are a country's own reported total for the week."""
    return (F.col("SEX") == TOTAL) & (F.col("AGEGROUP") == TOTAL)


def by_age() -> Column:
    """Age breakdown rows (all sexes together)."""
    return (F.col("SEX") == TOTAL) & (F.col("AGEGROUP") != TOTAL)


def by_sex() -> Column:
    """Sex breakdown rows (all ages together)."""
    return (F.col("SEX") != TOTAL) & (F.col("AGEGROUP") == TOTAL)


def any_breakdown() -> Column:
    """Rows that carry an age or a sex breakdown."""
    return (F.col("AGEGROUP") != TOTAL) | (F.col("SEX") != TOTAL)
