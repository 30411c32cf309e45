"""The extract read as a stream: cleaned row by row and appended exactly once.

Every arriving row is converted and cleaned (the repair tables are static lookups, broadcast to the
stream) and appended to a table.  No watermark is set and nothing is dropped for arriving late: a
row reported weeks after later weeks lands in its own week.

The weekly figures are served from what has arrived: the query adds up the
reported totals of the streamed cleaned rows per country code and week and
attaches names, regions and ISO weeks from the same rows.  So the result always
reflects every committed row, and a late row changes its week and every
running total after it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epiframe.functions.conversion import lenient_int, strict_date, strict_int
from epiframe.operators import clean as cleaning
from epiframe.operators import series
from epiframe.operators.star import typed_week
from epiframe.schema import RAW_COLUMNS, TOTAL
from epiframe.session import lookup_side, work_dir
from epiframe.sources.extract import read_lookup, to_raw
from epiframe.streaming.arrivals import ArrivalTable, table_files


def topline_rows(cleaned: DataFrame) -> DataFrame:
    """Reported-total rows that the fact load keeps, typed: code, week start, cases, deaths."""
    keep = (
        (F.col("SEX") == TOTAL) & (F.col("AGEGROUP") == TOTAL)
        & F.col("COUNTRY_CODE").isNotNull() & F.col("ISO_START_DATE").isNotNull()
    )
    return cleaned.where(keep).select(
        "COUNTRY_CODE",
        strict_date(F.col("ISO_START_DATE"), "ISO_START_DATE").alias("ISO_START_DATE"),
        lenient_int(F.col("DAILY_CASES")).alias("DAILY_CASES"),
        lenient_int(F.col("DAILY_CASES_DEATHS")).alias("DAILY_CASES_DEATHS"),
    )


def cleaned_arrivals(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """The cleaned rows of all extract files that have arrived in ``data_dir``.

    The files are ``weekly_reports*.parquet``; where ``weekly_reports.parquet`` is a folder, its part files.
    """
    data_dir = data_dir.rstrip("/")
    fixes = read_lookup(spark, f"{data_dir}/name_fixes.parquet")
    ages = read_lookup(spark, f"{data_dir}/age_label_fixes.parquet")
    table = ArrivalTable(spark, root or work_dir(spark, data_dir, "stream"), *table_files(spark, data_dir, "weekly_reports"),
                         prepare=lambda rows: cleaning.clean(to_raw(rows), fixes, ages))
    return table.update()[0].select(*RAW_COLUMNS)


def weekly_from_arrivals(cleaned: DataFrame) -> DataFrame:
    """Weekly cases and deaths per country from the arrived rows, as the batch weekly trend defines them.

    The arrived rows are summed per (code, week start, case value) first; the
    result is then spread over every dimension row its code and week start
    match (one code can carry several names or regions, one week start several
    ISO labels) and repeated once per dimension row of the total sentinel, as
    the fact load would.
    """
    partial = topline_rows(cleaned).groupBy("COUNTRY_CODE", "ISO_START_DATE", "DAILY_CASES").agg(
        F.sum("DAILY_CASES").alias("_cases"), F.sum("DAILY_CASES_DEATHS").alias("_deaths")
    )
    countries = cleaned.where(F.col("COUNTRY_CODE").isNotNull()).select(
        "COUNTRY_CODE", "COUNTRY_NAME", "WHO_REGION").distinct()
    weeks = typed_week(
        cleaned.where(F.col("ISO_START_DATE").isNotNull()).select("ISO_START_DATE", "ISO_YEAR", "ISO_WEEK")
    ).distinct()
    # Dimension rows of the total sentinel: distinct age codes under 'All' (a NULL code is a
    # value of its own) times whether the sex 'All' occurs.  One small aggregate, one row.
    # Every code is converted, so that a malformed one stops this job as it stops the load.
    code = strict_int(F.col("AGEGROUP_NUM"), "AGEGROUP_NUM")
    sentinel = cleaned.agg(
        F.max(code).alias("highest_code"),
        F.count_distinct(F.when(F.col("AGEGROUP") == TOTAL, code)).alias("codes"),
        F.max(F.when(F.col("AGEGROUP") == TOTAL, F.col("AGEGROUP_NUM").isNull().cast("int"))).alias("null_code"),
        F.max((F.col("SEX") == TOTAL).cast("int")).alias("sex_total"),
    ).first()
    copies = ((sentinel["codes"] or 0) + (sentinel["null_code"] or 0)) * (sentinel["sex_total"] or 0)
    # The country and week tuples are broadcast only when their size is proven small.
    joined = partial.join(lookup_side(countries), "COUNTRY_CODE").join(lookup_side(weeks), "ISO_START_DATE")
    weekly = joined.groupBy("COUNTRY_NAME", "WHO_REGION", "ISO_YEAR", "ISO_WEEK", "ISO_START_DATE", "DAILY_CASES").agg(
        (F.sum("_cases") * F.lit(copies)).alias("weekly_cases"),
        (F.sum("_deaths") * F.lit(copies)).alias("weekly_deaths"),
    )
    if copies == 0:
        weekly = weekly.limit(0)
    return weekly.select("COUNTRY_NAME", "WHO_REGION", "ISO_YEAR", "ISO_WEEK", "ISO_START_DATE", "weekly_cases",
                         "weekly_deaths")


def extract_stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the extract into the cleaned table; return the table once the stream is consumed."""
    return cleaned_arrivals(spark, data_dir)


def weekly_trend_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly cases and deaths per country, kept up to date from the streamed extract."""
    return weekly_from_arrivals(cleaned_arrivals(spark, data_dir))


def cumulative_totals_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running totals per country over the streamed weekly figures, late rows included."""
    return series.cumulative_totals(weekly_trend_stream(spark, data_dir))
