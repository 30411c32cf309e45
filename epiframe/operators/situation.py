"""The regular situation report, regional roll-ups, and the usual range of weekly case counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epiframe.functions.arithmetic import growth, rate
from epiframe.functions.conversion import lenient_int, strict_date
from epiframe.schema import topline
from epiframe.session import lookup_side

PERIOD_DAYS = 28
# Size of a quantile sketch.  Its rank error stays near 0.3 per cent; smaller groups are exact.
SKETCH_SIZE = 1000


def situation_report(cleaned: DataFrame) -> DataFrame:
    """Cases and deaths of the last 28 days against the 28 days before, for every week, worldwide, per region and per country.

    Each country and week counts once, with its greatest figures.  A country belongs to the region
    that most of its rows name.  Countries are added up per report week first, and regions and the world
    from these.
    """
    totals = cleaned.where(topline()).dropna(subset=["COUNTRY_CODE", "ISO_START_DATE"]).select(
        "COUNTRY_CODE", "WHO_REGION", strict_date(F.col("ISO_START_DATE"), "ISO_START_DATE").alias("day"),
        lenient_int(F.col("DAILY_CASES")).alias("cases"), lenient_int(F.col("DAILY_CASES_DEATHS")).alias("deaths"))
    named = totals.where(F.col("WHO_REGION").isNotNull()).groupBy("COUNTRY_CODE", "WHO_REGION").agg(F.count("*").alias("n"))
    # Most rows first, then the first name.
    regions = named.groupBy("COUNTRY_CODE").agg(F.min(F.struct((-F.col("n")).alias("minus_n"), "WHO_REGION")).alias("most")).select(
        "COUNTRY_CODE", F.col("most.WHO_REGION").alias("region"))
    weeks = totals.groupBy("COUNTRY_CODE", "day").agg(F.max("cases").alias("cases"), F.max("deaths").alias("deaths"))
    days = weeks.select(F.col("day").alias("report_week")).distinct()
    # A week counts for the report weeks of the next 56 days, the second half of them as the period before.
    reach = F.sequence("day", F.date_add("day", 2 * PERIOD_DAYS - 1))
    counted = weeks.withColumn("report_week", F.explode(reach)).join(lookup_side(days), "report_week")
    current = F.datediff("report_week", "day") < PERIOD_DAYS
    countries = counted.groupBy("report_week", "COUNTRY_CODE").agg(
        F.max(current).alias("reporting"),
        F.sum(F.when(current, F.col("cases"))).alias("new_cases"), F.sum(F.when(current, F.col("deaths"))).alias("new_deaths"),
        F.sum(F.when(~current, F.col("cases"))).alias("previous_cases"), F.sum(F.when(~current, F.col("deaths"))).alias("previous_deaths"),
    ).join(lookup_side(regions), "COUNTRY_CODE", "left")
    sums = ["new_cases", "new_deaths", "previous_cases", "previous_deaths"]
    level = F.struct(F.lit("global").alias("level"), F.lit("All").alias("area"))
    region = F.struct(F.lit("region").alias("level"), F.col("region").alias("area"))
    country = F.struct(F.lit("country").alias("level"), F.col("COUNTRY_CODE").alias("area"))
    areas = countries.withColumn("at", F.explode(F.array(level, region, country))).groupBy("report_week", "at.level", "at.area").agg(
        F.count_if("reporting").alias("countries_reporting"), *(F.sum(c).alias(c) for c in sums))
    return areas.where(F.col("countries_reporting") > 0).withColumn("case_change_pct", growth("new_cases", "previous_cases"))


def regional_rollup(wide: DataFrame) -> DataFrame:
    """Reported totals per country and year, country, region and year, region, and overall, from one pass over the rows.

    ``level`` tells which of these a row is.  A column that its level adds over is NULL.
    """
    levels = {"country_year": ["WHO_REGION", "COUNTRY_NAME", "ISO_YEAR"], "country": ["WHO_REGION", "COUNTRY_NAME"],
              "region_year": ["WHO_REGION", "ISO_YEAR"], "region": ["WHO_REGION"], "all": []}
    keys = levels["country_year"]
    # Each column that a level leaves out sets a bit, the last column the lowest one.
    number = {sum(1 << i for i, c in enumerate(reversed(keys)) if c not in cols): name for name, cols in levels.items()}
    name = F.element_at(F.create_map(*(F.lit(x) for pair in number.items() for x in pair)), F.grouping_id().cast("int"))
    rows = wide.where(topline()).select(*keys, "DAILY_CASES", "DAILY_CASES_DEATHS")
    return rows.groupingSets([[F.col(c) for c in cols] for cols in levels.values()], *[F.col(c) for c in keys]).agg(
        name.alias("level"), F.sum("DAILY_CASES").alias("total_cases"), F.sum("DAILY_CASES_DEATHS").alias("total_deaths"),
    ).select("level", *keys, "total_cases", "total_deaths", rate("total_deaths", "total_cases").alias("cfr_pct"))


def weekly_case_summaries(wide: DataFrame) -> DataFrame:
    """One sketch of the reported weekly case counts per region and week.

    Sketches of any weeks and regions can be merged, so quantiles over them never need the rows again.
    """
    return wide.where(topline() & F.col("DAILY_CASES").isNotNull()).groupBy("WHO_REGION", "ISO_YEAR", "ISO_WEEK", "ISO_START_DATE").agg(
        F.count("*").alias("country_weeks"), F.kll_sketch_agg_bigint(F.col("DAILY_CASES").cast("long"), F.lit(SKETCH_SIZE)).alias("sketch"))


def case_quantiles(summaries: DataFrame, *groups: str) -> DataFrame:
    """Low, typical and high weekly case counts per group, from stored :func:`weekly_case_summaries`."""
    merged = summaries.groupBy(*groups).agg(
        F.sum("country_weeks").alias("country_weeks"), F.kll_merge_agg_bigint("sketch", F.lit(SKETCH_SIZE)).alias("sketch"))
    return merged.select(*groups, "country_weeks", *(
        F.kll_sketch_get_quantile_bigint("sketch", F.lit(q / 100)).cast("int").alias(f"p{q}") for q in (25, 50, 75, 95)))
