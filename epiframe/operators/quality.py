"""Data-quality rules, coverage and reconciliation of totals against breakdowns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from epiframe.functions.arithmetic import pct, rate, rounded_ratio
from epiframe.functions.conversion import lenient_int, strict_int
from epiframe.schema import (
    COMPLETENESS_MEASURES, MEASURES, NATURAL_KEYS, RAW_COLUMNS, any_breakdown, by_age, by_sex, topline,
)
from epiframe.session import key_side

AUDIT_COLUMNS = [
    "COUNTRY_NAME", "ISO_YEAR", "ISO_WEEK", "SEX", "AGEGROUP", "DAILY_CASES", "DAILY_CASES_DEATHS",
    "DETAILED_CASES_CONFIRMED", "DETAILED_CASES_PROBABLE", "DETAILED_CASES",
]
FLAGS = ["flag_deaths_exceed_cases", "flag_confirmed_probable_mismatch", "flag_missing_core_fields"]


def _flag(cond: Column) -> Column:
    """1 when ``cond`` is true, 0 when it is false or unknown."""
    return F.when(cond, 1).otherwise(0)


def _present_optional() -> Column:
    """How many of the five optional measures a row reports (a zero counts as reported)."""
    return sum((F.col(c).isNotNull().cast("int") for c in COMPLETENESS_MEASURES), F.lit(0))


def audit_columns() -> dict[str, Column]:
    parts = F.coalesce(F.col("DETAILED_CASES_CONFIRMED").cast("long"), F.lit(0)) + F.coalesce(
        F.col("DETAILED_CASES_PROBABLE").cast("long"), F.lit(0)
    )
    missing = F.lit(False)
    for c in NATURAL_KEYS:
        missing = missing | F.col(c).isNull()
    return {
        "flag_deaths_exceed_cases": _flag(F.col("DAILY_CASES_DEATHS") > F.col("DAILY_CASES")),
        "flag_confirmed_probable_mismatch": _flag(
            F.col("DETAILED_CASES").isNotNull() & (F.col("DETAILED_CASES").cast("long") != parts)
        ),
        "flag_missing_core_fields": _flag(missing),
        # present x 100 / 5 is exactly present x 20, so no rounding is needed per row.
        "row_completeness_score_pct": (_present_optional() * (100 // len(COMPLETENESS_MEASURES))).cast("double"),
    }


def quality_audit(rows: DataFrame) -> DataFrame:
    """Three rule flags and a completeness score per row (typed rows with the wide columns)."""
    checks = audit_columns()
    return rows.select(*AUDIT_COLUMNS, *[checks[c].alias(c) for c in [*FLAGS, "row_completeness_score_pct"]])


def typed_rows(clean: DataFrame) -> DataFrame:
    """Cleaned rows typed for auditing before the load: none dropped, keys left as text."""
    return clean.withColumns(
        {
            "ISO_YEAR": strict_int(F.col("ISO_YEAR"), "ISO_YEAR"),
            "ISO_WEEK": strict_int(F.col("ISO_WEEK"), "ISO_WEEK"),
            **{m: lenient_int(F.col(m)) for m in MEASURES},
        }
    )


def preload_quality_audit(clean: DataFrame) -> DataFrame:
    """The row audit on cleaned rows, so rows with a missing key are flagged rather than dropped."""
    return quality_audit(typed_rows(clean))


def quality_flag_counts(audit: DataFrame) -> DataFrame:
    return audit.groupBy("COUNTRY_NAME").agg(
        F.count("*").alias("audited_rows"),
        F.sum(F.col("flag_deaths_exceed_cases").cast("long")).alias("deaths_exceed_cases"),
        F.sum(F.col("flag_confirmed_probable_mismatch").cast("long")).alias("confirmed_probable_mismatch"),
        F.sum(F.col("flag_missing_core_fields").cast("long")).alias("missing_core_fields"),
        F.count_if(F.col("row_completeness_score_pct") == 100.0).alias("complete_rows"),
    )


def reporting_completeness(wide: DataFrame) -> DataFrame:
    """Share of each country's rows that carry an age or sex breakdown, highest first."""
    return (
        wide.groupBy("COUNTRY_NAME", "WHO_REGION")
        .agg(F.count("*").alias("total_rows"), F.count_if(any_breakdown()).alias("rows_with_some_breakdown"))
        .withColumn("pct_with_some_breakdown", pct("rows_with_some_breakdown", "total_rows"))
        .orderBy(F.col("pct_with_some_breakdown").desc_nulls_last())
    )


def reporting_gap(wide: DataFrame, breakdown: str = "age") -> DataFrame:
    """Reported total minus the sum of its breakdown rows, per country-week.

    ``breakdown="age"`` adds the age-band rows (all sexes together);
    ``breakdown="sex"`` adds the sex rows (all ages together).  The breakdown
    side is grouped without the region and matched on name and week;
    overlapping bands all add, so a gap can be negative.  A week without any
    breakdown rows reads as a 100% gap.
    """
    part_rows = {"age": by_age(), "sex": by_sex()}[breakdown]
    week = ["COUNTRY_NAME", "ISO_YEAR", "ISO_WEEK", "ISO_START_DATE"]
    tops = (
        wide.where(topline())
        .groupBy("COUNTRY_NAME", "WHO_REGION", "ISO_YEAR", "ISO_WEEK", "ISO_START_DATE")
        .agg(F.sum("DAILY_CASES").alias("topline_cases"), F.sum("DAILY_CASES_DEATHS").alias("topline_deaths"))
    )
    parts = (
        wide.where(part_rows)
        .groupBy(*week)
        .agg(F.sum("DAILY_CASES").alias("_age_cases"), F.sum("DAILY_CASES_DEATHS").alias("_age_deaths"))
    )
    joined = tops.join(parts, week, "left").withColumns(
        {
            "disaggregated_cases": F.coalesce(F.col("_age_cases"), F.lit(0).cast("long")),
            "disaggregated_deaths": F.coalesce(F.col("_age_deaths"), F.lit(0).cast("long")),
        }
    )
    return joined.select(
        "COUNTRY_NAME", "WHO_REGION", "ISO_YEAR", "ISO_WEEK", "ISO_START_DATE",
        "topline_cases", "disaggregated_cases",
        (F.col("topline_cases") - F.col("disaggregated_cases")).alias("case_reporting_gap"),
        "topline_deaths", "disaggregated_deaths",
        (F.col("topline_deaths") - F.col("disaggregated_deaths")).alias("death_reporting_gap"),
        pct(F.col("topline_cases") - F.col("disaggregated_cases"), F.col("topline_cases")).alias("case_gap_pct"),
    )


# The oldest single year of age counted; open bands ("80+") end here.
AGE_TOP = 100


def age_band_bounds(label: Column) -> tuple[Column, Column]:
    """First and last year from 0 to ``AGE_TOP`` that an age label covers; NULLs for a label that covers none.

    A label is a range (``15-19``), an open band (``80+``) or a single year
    (``87``), each number of one to three digits.  A reversed range and any other
    text (``Unknown``, an unrepaired date label) covers no year.
    """
    span = label.rlike(r"^[0-9]{1,3}-[0-9]{1,3}$")
    open_top = label.rlike(r"^[0-9]{1,3}\+$")
    single = label.rlike(r"^[0-9]{1,3}$")
    first = F.when(span | open_top | single, F.regexp_extract(label, r"^([0-9]+)", 1).try_cast("int"))
    last = (
        F.when(span, F.regexp_extract(label, r"-([0-9]+)$", 1).try_cast("int"))
        .when(open_top, F.greatest(first, F.lit(AGE_TOP)))
        .when(single, first)
    )
    valid = (first <= last) & (first <= AGE_TOP)
    return F.when(valid, first), F.when(valid, F.least(last, F.lit(AGE_TOP)))


def age_band_coverage(wide: DataFrame) -> DataFrame:
    """Per country-week, how completely and how cleanly its age rows cover the years of age 0 to ``AGE_TOP``.

    ``years_covered`` counts the single years that some age label covers and
    ``overlapping_years`` those covered by two or more different labels, whose
    cases the age breakdown then adds twice; ``complete`` is true when every year
    is covered.  ``unparsed_rows`` are age rows whose label covers none of these years.  So a
    reporting gap can be read against a complete, partial or overlapping breakdown.

    One scan, one partial aggregation and one window: the rows are reduced to
    one row per week and label (so a large country never gathers in one task),
    and each label becomes two edge events, +1 at its first year and -1 after
    its last.  Sorted by year within the week, the running sum of the edges is
    the number of labels covering each stretch of years up to the next edge, so
    the work grows with the labels, not with the width of their bands.  The
    final aggregation reuses the window's partitioning by week.
    """
    week = ["COUNTRY_NAME", "WHO_REGION", "ISO_YEAR", "ISO_WEEK", "ISO_START_DATE"]
    first, last = age_band_bounds(F.col("AGEGROUP"))
    labels = (
        wide.where(by_age())
        .groupBy(*week, "AGEGROUP")
        .agg(F.count("*").alias("_rows"))
        .select(*week, "_rows", first.alias("_first"), last.alias("_last"))
    )

    def edge(pos: Column, delta: int, rows: Column) -> Column:
        return F.struct(pos.alias("pos"), F.lit(delta).alias("delta"), rows.alias("rows"))

    # A label covering no year gives one edge with no year and no effect on coverage; it carries its rows.
    no_rows = F.lit(None).cast("long")
    edges = labels.select(
        *week,
        F.col("_first").isNull().alias("_unparsed"),
        F.explode(
            F.when(F.col("_first").isNull(), F.array(edge(F.lit(None).cast("int"), 0, F.col("_rows"))))
            .otherwise(F.array(edge(F.col("_first"), 1, F.col("_rows")), edge(F.col("_last") + 1, -1, no_rows)))
        ).alias("e"),
    ).select(*week, "_unparsed", "e.pos", "e.delta", "e.rows")
    order = Window.partitionBy(*week).orderBy(F.col("pos").asc_nulls_first())
    depth = F.sum("delta").over(order.rangeBetween(Window.unboundedPreceding, Window.currentRow))
    stretch = F.coalesce(F.lead("pos").over(order) - F.col("pos"), F.lit(0))
    swept = edges.select(*week, "_unparsed", "delta", "rows", depth.alias("_depth"), stretch.alias("_years"))
    return (
        swept.groupBy(*week)
        .agg(
            F.sum("rows").alias("age_rows"),
            F.count("rows").alias("age_labels"),
            F.coalesce(F.sum(F.when(F.col("_unparsed"), F.col("rows"))), F.lit(0).cast("long")).alias("unparsed_rows"),
            F.sum(F.when(F.col("_depth") >= 1, F.col("_years")).otherwise(0).cast("long")).alias("years_covered"),
            F.sum(F.when(F.col("_depth") >= 2, F.col("_years")).otherwise(0).cast("long")).alias("overlapping_years"),
        )
        .withColumn("complete", F.col("years_covered") == AGE_TOP + 1)
    )


def country_scorecard(wide: DataFrame) -> DataFrame:
    """Headline totals, rates, coverage and audit results per country, in one pass over the wide rows."""
    checks = audit_columns()
    is_top = topline()
    flagged = (checks["flag_deaths_exceed_cases"] + checks["flag_confirmed_probable_mismatch"]
               + checks["flag_missing_core_fields"]) > 0
    per = wide.groupBy("COUNTRY_NAME", "WHO_REGION").agg(
        F.sum(F.when(is_top, F.col("DAILY_CASES"))).alias("total_cases"),
        F.sum(F.when(is_top, F.col("DAILY_CASES_DEATHS"))).alias("total_deaths"),
        F.sum(F.when(is_top, F.col("DETAILED_CASES_CONFIRMED"))).alias("_confirmed"),
        F.sum(F.when(is_top, F.col("DETAILED_CASES_HW"))).alias("_hw"),
        F.count("*").alias("_rows"),
        F.count_if(any_breakdown()).alias("_breakdown_rows"),
        F.count_if(flagged).alias("flagged_rows"),
        F.sum(_present_optional().cast("long")).alias("_present"),
    )
    # Each row's score is 100 x present / 5 = 20 x present exactly, so the mean is exact too.
    return per.select(
        "COUNTRY_NAME", "WHO_REGION", "total_cases", "total_deaths",
        rate("total_deaths", "total_cases").alias("case_fatality_rate_pct"),
        rate("_hw", "_confirmed").alias("hw_share_of_cases_pct"),
        pct("_breakdown_rows", "_rows").alias("pct_with_some_breakdown"),
        "flagged_rows",
        rounded_ratio(F.col("_present") * 20, F.col("_rows"), scale=1, digits=1).alias("mean_completeness_pct"),
    )


def natural_key_duplicates(clean: DataFrame) -> DataFrame:
    """Natural keys carried by two or more cleaned rows, with their number of distinct versions.

    A first aggregation counts the keys, reading no other column.  Only rows of repeated keys are then
    compared as a whole: equal rows are counted before versions are, so no group ever gathers its rows.
    """
    keyed = clean.dropna(subset=NATURAL_KEYS)
    repeated = keyed.groupBy(*NATURAL_KEYS).agg(F.count("*").alias("row_count")).where(F.col("row_count") > 1)
    versions = keyed.join(key_side(repeated.select(*NATURAL_KEYS)), NATURAL_KEYS, "left_semi").groupBy(*RAW_COLUMNS).agg(
        F.count("*").alias("_copies"))
    return versions.groupBy(*NATURAL_KEYS).agg(F.sum("_copies").alias("row_count"), F.count("*").alias("distinct_versions"))


def measure_cast_failures(clean: DataFrame) -> DataFrame:
    """Every non-blank measure value that is not a valid 32-bit integer and so loads as NULL."""
    long = clean.unpivot(NATURAL_KEYS, MEASURES, "measure", "raw_value")
    return long.where(F.col("raw_value").isNotNull() & lenient_int(F.col("raw_value")).isNull()).select(
        *NATURAL_KEYS, "measure", "raw_value"
    )
