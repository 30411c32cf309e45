"""Dated deliveries of weekly rows: the version that stands, and how far figures were revised."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from epiframe.functions.arithmetic import growth
from epiframe.functions.conversion import blank_to_null, lenient_int, strict_date
from epiframe.operators import clean as cleaning
from epiframe.schema import NATURAL_KEYS, RAW_COLUMNS, topline
from epiframe.session import key_side, lookup_side

ARRIVAL = ["received_at", "submission_id"]


def cleaned_deliveries(log: DataFrame, name_fixes: DataFrame, age_fixes: DataFrame) -> DataFrame:
    """Rows of a delivery log, batch or stream, with the extract's columns cleaned like the extract."""
    raw = log.select("submission_id", "received_at", *[blank_to_null(F.col(c)).alias(c) for c in RAW_COLUMNS])
    return cleaning.clean(raw, name_fixes, age_fixes)


def latest_versions(cleaned: DataFrame) -> DataFrame:
    """Per natural key, the whole row delivered last; rows with a NULL in the key are left out.

    ``cleaned`` holds the cleaned extract columns with ``submission_id`` and ``received_at``.  The
    latest row is kept by a partial aggregation, so no key's versions are gathered in one place.
    """
    columns = ["submission_id", "received_at", *RAW_COLUMNS]
    return (
        cleaned.dropna(subset=NATURAL_KEYS)
        .groupBy(*[F.col(c).alias(f"_{c}") for c in NATURAL_KEYS])
        .agg(F.max_by(F.struct(*columns), F.struct(*ARRIVAL)).alias("_latest"))
        .select("_latest.*")
    )


def with_latest_versions(cleaned: DataFrame, latest: DataFrame) -> DataFrame:
    """``cleaned`` with all rows of each delivered natural key replaced by the key's latest version.

    Rows with a NULL in their key, and keys without a delivery, stay as they are, repeats included.
    """
    delivered = key_side(latest.select(*NATURAL_KEYS))
    return cleaned.join(delivered, NATURAL_KEYS, "left_anti").select(*RAW_COLUMNS).union(latest.select(*RAW_COLUMNS))


def carried_forward(df: DataFrame, keys: list[str], month: str, last: Column) -> DataFrame:
    """Each row repeated for every month from ``month`` until the next row of the same ``keys``, or up to ``last``.

    So a table of changes becomes a table of what held in each month, without a join.
    """
    following = F.lead(month).over(Window.partitionBy(*keys).orderBy(month))
    until = F.coalesce(F.add_months(following, -1), last)
    return df.withColumn("_until", until).withColumn(
        month, F.explode(F.sequence(month, "_until", F.expr("INTERVAL 1 MONTH")))).drop("_until")


def figures_as_of(cleaned: DataFrame) -> DataFrame:
    """What was known of each country-week's total at the start of each month.

    Months run from the one after the first delivery to the one after the last.  A delivery counts from the
    first day of the month that begins after it; of several in a month the latest stands.
    """
    last = cleaned.agg(F.max("received_at")).first()[0]
    next_month = F.add_months(F.trunc("received_at", "month"), 1)
    known = cleaned.where(topline()).dropna(subset=["COUNTRY_CODE", "ISO_START_DATE"]).groupBy(
        next_month.alias("report_day"), "COUNTRY_CODE", strict_date(F.col("ISO_START_DATE"), "ISO_START_DATE").alias("ISO_START_DATE"),
    ).agg(F.max_by(F.struct("received_at", lenient_int(F.col("DAILY_CASES")).alias("cases"),
                            lenient_int(F.col("DAILY_CASES_DEATHS")).alias("deaths")), F.struct(*ARRIVAL)).alias("v"))
    final = F.add_months(F.trunc(F.lit(last).cast("date"), "month"), 1)
    return carried_forward(known, ["COUNTRY_CODE", "ISO_START_DATE"], "report_day", final).select(
        "report_day", "COUNTRY_CODE", "ISO_START_DATE", "v.received_at", "v.cases", "v.deaths")


def _months(day: Column) -> Column:
    return F.year(day) * 12 + F.month(day)


def expected_late_cases(figures: DataFrame) -> DataFrame:
    """The cases that each week will probably show once late reports are in, from rows of :func:`figures_as_of`.

    Age counts the months from the end of a week to the report day.  How much figures grow from one age to
    the next is taken from all weeks that have reached it by the report day, and a figure is multiplied by all the growth
    ahead of it.  A growth that nothing is known of is 1.
    """
    week = Window.partitionBy("COUNTRY_CODE", "ISO_START_DATE").orderBy("report_day")
    aged = figures.select(
        "report_day", "COUNTRY_CODE", "ISO_START_DATE", "cases",
        (_months(F.col("report_day")) - _months(F.date_add("ISO_START_DATE", 7))).alias("age"),
        F.lead("report_day").over(week).alias("next_day"), F.lead("cases").over(week).alias("next_cases"))
    last = figures.agg(F.max("report_day")).first()[0]
    # Sums per age and month: the work from here on doesn't grow with the number of countries.
    steps = aged.dropna(subset=["next_day", "cases", "next_cases"]).groupBy("age", F.col("next_day").alias("report_day")).agg(
        F.sum("cases").alias("cases"), F.sum("next_cases").alias("next_cases"))
    so_far = Window.partitionBy("age").orderBy("report_day").rowsBetween(Window.unboundedPreceding, 0)
    growth_so_far = steps.select("age", "report_day", F.try_divide(F.sum("next_cases").over(so_far), F.sum("cases").over(so_far)).alias("growth"))
    known = carried_forward(growth_so_far, ["age"], "report_day", F.lit(last).cast("date")).groupBy("report_day").agg(
        F.array_sort(F.collect_list(F.struct("age", F.coalesce("growth", F.lit(1.0)).alias("growth")))).alias("ahead"))
    ahead = F.filter(F.coalesce("ahead", F.array().cast("array<struct<age:int,growth:double>>")), lambda s: s["age"] >= F.col("age"))
    expected = F.aggregate(ahead, F.col("cases").cast("double"), lambda cases, s: cases * s["growth"])
    return aged.join(lookup_side(known), "report_day", "left").select(
        "report_day", "COUNTRY_CODE", "ISO_START_DATE", "cases", expected.alias("expected_cases"))


def reporting_revisions(cleaned: DataFrame) -> DataFrame:
    """Per country-week, how late its total was first reported and how far later deliveries revised it.

    The delay counts whole days from the end of the week to the first delivery.  A first or latest
    figure that is missing stays NULL; no other version stands in for it.
    """
    arrival = F.struct(*ARRIVAL)
    versions = cleaned.where(topline()).dropna(subset=["COUNTRY_CODE", "ISO_START_DATE"]).select(
        "COUNTRY_CODE", strict_date(F.col("ISO_START_DATE"), "ISO_START_DATE").alias("ISO_START_DATE"), *ARRIVAL,
        lenient_int(F.col("DAILY_CASES")).alias("_cases"))
    weeks = versions.groupBy("COUNTRY_CODE", "ISO_START_DATE").agg(
        F.count_distinct("received_at").alias("deliveries"), F.min("received_at").alias("_first"),
        F.min_by("_cases", arrival).alias("first_cases"), F.max_by("_cases", arrival).alias("latest_cases"))
    return weeks.select(
        "COUNTRY_CODE", "ISO_START_DATE", "deliveries",
        F.datediff(F.to_date("_first"), F.date_add("ISO_START_DATE", 7)).alias("reporting_delay_days"),
        "first_cases", "latest_cases",
        growth(F.col("latest_cases").cast("long"), F.col("first_cases").cast("long")).alias("revision_pct"))
