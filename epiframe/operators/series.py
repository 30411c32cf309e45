"""Per-country time series over the weekly totals.

A series is the rows sharing a country name, ordered by week start and then
by the remaining columns so that ties have a fixed order.  Frames and lags
count rows, not calendar weeks: after a gap, the "previous week" is the last
one reported.  The windows run on rows already aggregated to weeks or years,
so one partition holds one country's few hundred rows however large the extract.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from epiframe.functions.arithmetic import growth, rounded_ratio
from epiframe.functions.conversion import lenient_int, strict_date
from epiframe.schema import topline


def series_window(partition: str = "COUNTRY_NAME") -> Window:
    # The last two keys only order rows that tie on everything before them.
    order = ["ISO_START_DATE", "WHO_REGION", "weekly_cases", "weekly_deaths", "ISO_YEAR", "ISO_WEEK"]
    return Window.partitionBy(partition).orderBy(*[F.col(c).asc_nulls_first() for c in order])


def _truncating_div(num: Column, den: Column) -> Column:
    """Integer quotient rounded toward zero, exact for any 64-bit operands."""
    n, d = num.cast("decimal(38,0)"), den.cast("decimal(38,0)")
    return F.when(den == 0, F.lit(None)).otherwise(((n - n % d) / d).cast("long"))


def rolling_average(weekly: DataFrame, fractional: bool = False) -> DataFrame:
    """Mean of weekly cases over this row and up to three before it, NULLs skipped.

    Truncated toward zero by default; ``fractional=True`` rounds the exact mean
    half away from zero to one decimal.
    """
    frame = series_window().rowsBetween(-3, Window.currentRow)
    total = F.sum("weekly_cases").over(frame)
    n = F.count("weekly_cases").over(frame)
    mean = rounded_ratio(total, n, scale=1, digits=1) if fractional else _truncating_div(total, n)
    return weekly.select(
        "COUNTRY_NAME", "WHO_REGION", "ISO_YEAR", "ISO_WEEK", "weekly_cases", mean.alias("rolling_4wk_avg_cases")
    )


def wow_growth(weekly: DataFrame) -> DataFrame:
    """Change in weekly cases from the previous reported week, in percent."""
    prior = weekly.withColumn("prior_week_cases", F.lag("weekly_cases").over(series_window()))
    return prior.select(
        "COUNTRY_NAME", "ISO_YEAR", "ISO_WEEK", "ISO_START_DATE", "weekly_cases", "prior_week_cases",
        growth(F.col("weekly_cases"), F.col("prior_week_cases")).alias("wow_growth_pct"),
    )


def peak_week(weekly: DataFrame) -> DataFrame:
    """The week(s) with most cases per country, ties kept; all rows if every count is NULL."""
    w = Window.partitionBy("COUNTRY_NAME").orderBy(F.col("weekly_cases").desc_nulls_last())
    return (
        weekly.withColumn("case_rank", F.rank().over(w))
        .where(F.col("case_rank") == 1)
        .select("COUNTRY_NAME", "ISO_YEAR", "ISO_WEEK", "ISO_START_DATE", "weekly_cases", "weekly_deaths",
                F.col("case_rank").cast("int").alias("case_rank"))
    )


def cumulative_totals(weekly: DataFrame) -> DataFrame:
    """Running totals of weekly cases and deaths; no reset at year end."""
    frame = series_window().rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return weekly.select(
        "COUNTRY_NAME", "ISO_YEAR", "ISO_WEEK", "ISO_START_DATE", "weekly_cases", "weekly_deaths",
        F.sum("weekly_cases").over(frame).alias("cumulative_cases"),
        F.sum("weekly_deaths").over(frame).alias("cumulative_deaths"),
    )


def yoy_comparison(wide: DataFrame) -> DataFrame:
    """Yearly totals per country with change from the previous reported ISO year."""
    yearly = (
        wide.where(topline())
        .groupBy("COUNTRY_NAME", "WHO_REGION", "ISO_YEAR")
        .agg(F.sum("DAILY_CASES").alias("total_cases"), F.sum("DAILY_CASES_DEATHS").alias("total_deaths"))
    )
    w = Window.partitionBy("COUNTRY_NAME").orderBy(
        F.col("ISO_YEAR").asc_nulls_first(), F.col("WHO_REGION").asc_nulls_first()
    )
    prior = yearly.withColumn("prior_year_cases", F.lag("total_cases").over(w))
    return prior.withColumn("yoy_growth_pct", growth(F.col("total_cases"), F.col("prior_year_cases")))


def missing_report_weeks(weekly: DataFrame) -> DataFrame:
    """Weeks inside each country's reporting period with no reported total.

    The period runs from a country's first to its last reported week start in
    steps of seven days; each missing week gets the whole weeks since the
    latest reported week before it.
    """
    reported = weekly.where(F.col("COUNTRY_NAME").isNotNull()).select("COUNTRY_NAME", "ISO_START_DATE").distinct()
    bounds = reported.groupBy("COUNTRY_NAME").agg(
        F.min("ISO_START_DATE").alias("_first"), F.max("ISO_START_DATE").alias("_last")
    )
    grid = bounds.select(
        "COUNTRY_NAME",
        F.explode(F.sequence("_first", "_last", F.expr("INTERVAL 7 DAYS"))).alias("ISO_START_DATE"),
    )
    missing = grid.join(reported, ["COUNTRY_NAME", "ISO_START_DATE"], "left_anti").withColumn("_seen", F.lit(None).cast("date"))
    marks = reported.withColumn("_seen", F.col("ISO_START_DATE"))
    w = Window.partitionBy("COUNTRY_NAME").orderBy("ISO_START_DATE", F.col("_seen").asc_nulls_last()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    timeline = missing.unionByName(marks).withColumn("_last_seen", F.last("_seen", ignorenulls=True).over(w))
    return timeline.where(F.col("_seen").isNull()).select(
        "COUNTRY_NAME",
        "ISO_START_DATE",
        F.floor(F.datediff("ISO_START_DATE", "_last_seen") / 7).cast("int").alias("weeks_since_last_report"),
    )


def cumulative_total_reconciliation(weekly: DataFrame, wide: DataFrame) -> DataFrame:
    """Per country, the last running total of weekly cases beside the total over its reported-total rows.

    The running total is taken over the same series order as
    :func:`cumulative_totals`, and its last row is picked by position, so a
    fault in the series ordering or the weekly grouping shows up as ``matches = false``.
    """
    w = series_window()
    ranked = weekly.select(
        "COUNTRY_NAME",
        F.sum("weekly_cases").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("_running"),
        F.row_number().over(w).alias("_pos"),
        F.count("*").over(Window.partitionBy("COUNTRY_NAME")).alias("_rows"),
    )
    last = ranked.where(F.col("_pos") == F.col("_rows")).select(
        "COUNTRY_NAME", F.col("_running").alias("final_cumulative_cases")
    )
    totals = wide.where(topline()).groupBy("COUNTRY_NAME").agg(F.sum("DAILY_CASES").alias("topline_total_cases"))
    joined = last.join(totals, last["COUNTRY_NAME"].eqNullSafe(totals["COUNTRY_NAME"]), "left")
    return joined.select(
        last["COUNTRY_NAME"],
        "final_cumulative_cases",
        "topline_total_cases",
        F.col("final_cumulative_cases").eqNullSafe(F.col("topline_total_cases")).alias("matches"),
    )


def outbreak_alerts(cleaned: DataFrame) -> DataFrame:
    """Country-weeks whose cases exceed the country's recent mean by three standard deviations.

    The recent level is taken from the weeks 21 to 63 days earlier, so that a rising outbreak doesn't
    raise its own threshold; fewer than four reported weeks give none.  Of repeated totals for one
    week the greatest counts.
    """
    weekly = (
        cleaned.where(topline()).dropna(subset=["COUNTRY_CODE", "ISO_START_DATE"])
        .groupBy("COUNTRY_CODE", strict_date(F.col("ISO_START_DATE"), "ISO_START_DATE").alias("ISO_START_DATE"))
        .agg(F.max(lenient_int(F.col("DAILY_CASES"))).alias("weekly_cases"))
    )
    recent = Window.partitionBy("COUNTRY_CODE").orderBy(F.unix_date("ISO_START_DATE")).rangeBetween(-63, -21)
    weeks = F.count("weekly_cases").over(recent)
    mean = F.avg("weekly_cases").over(recent)
    threshold = mean + 3 * F.stddev_samp("weekly_cases").over(recent)
    return weekly.select(
        "COUNTRY_CODE", "ISO_START_DATE", "weekly_cases", weeks.alias("baseline_weeks"),
        F.when(weeks >= 4, mean).alias("baseline_mean"), F.when(weeks >= 4, threshold).alias("alert_threshold"),
    ).withColumn("alert", F.col("weekly_cases") > F.col("alert_threshold"))


def outbreak_episodes(alerts: DataFrame, most_days: int = 14) -> DataFrame:
    """Outbreaks per country: alert weeks at most ``most_days`` apart, with the weeks between them.

    ``alerts`` holds rows of :func:`outbreak_alerts`.  A week belongs to an episode if it lies between two alert
    weeks that are near enough, so a single quiet week doesn't end one.
    """
    weeks = Window.partitionBy("COUNTRY_CODE").orderBy("ISO_START_DATE")
    alert_day = F.when(F.col("alert"), F.col("ISO_START_DATE"))
    placed = alerts.withColumns({
        "_before": F.last(alert_day, ignorenulls=True).over(weeks.rowsBetween(Window.unboundedPreceding, -1)),
        "_after": F.first(alert_day, ignorenulls=True).over(weeks.rowsBetween(1, Window.unboundedFollowing)),
        "alert": F.coalesce("alert", F.lit(False)),
    })
    starts = F.col("alert") & F.coalesce(F.datediff("ISO_START_DATE", "_before") > most_days, F.lit(True))
    inside = F.col("alert") | (F.datediff("_after", "_before") <= most_days)
    numbered = placed.withColumn("_episode", F.count_if(starts).over(weeks.rowsBetween(Window.unboundedPreceding, 0))).where(inside)
    peak = F.max_by("ISO_START_DATE", F.struct("weekly_cases", (-F.unix_date("ISO_START_DATE")).alias("earliest")))
    return numbered.groupBy("COUNTRY_CODE", "_episode").agg(
        F.min("ISO_START_DATE").alias("first_week"), F.max("ISO_START_DATE").alias("last_week"),
        F.count_if("alert").alias("alert_weeks"), F.sum("weekly_cases").alias("episode_cases"), peak.alias("peak_week"),
        F.max("weekly_cases").alias("peak_cases")).drop("_episode")
