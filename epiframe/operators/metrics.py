"""Grouped totals and rates over the wide rows.

Each analysis picks a slice (reported totals, age breakdown or sex
breakdown), sums integer measures per group and divides sums.  Sums skip NULLs,
are NULL when every value is NULL, and are 64-bit, so they do not overflow.
All aggregation is partial on the map side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epiframe.functions.arithmetic import rate
from epiframe.schema import by_age, by_sex, topline

WEEK = ["ISO_YEAR", "ISO_WEEK", "ISO_START_DATE"]


def _sums(**out: str) -> list:
    return [F.sum(c).alias(name) for name, c in out.items()]


def country_summary(wide: DataFrame) -> DataFrame:
    """Cases, deaths and fatality rate per country over all rows, totals and breakdowns together."""
    return (
        wide.groupBy("WHO_REGION", "COUNTRY_NAME", "COUNTRY_CODE")
        .agg(*_sums(total_cases="DAILY_CASES", total_deaths="DAILY_CASES_DEATHS"))
        .withColumn("case_fatality_rate_pct", rate("total_deaths", "total_cases"))
    )


def country_summary_topline(wide: DataFrame) -> DataFrame:
    """Cases, deaths and fatality rate per country from reported totals, highest rate first."""
    return country_summary(wide.where(topline())).orderBy(F.col("case_fatality_rate_pct").desc_nulls_last())


def weekly_trend(wide: DataFrame, strict: bool = False) -> DataFrame:
    """Weekly cases and deaths per country from the reported totals.

    By default the groups also split on the row's own ``DAILY_CASES`` value (the
    established definition of this report), so two totals for one week stay
    apart unless their counts agree.  ``strict=True`` gives one row per country, region and week.
    """
    keys = ["COUNTRY_NAME", "WHO_REGION", *WEEK] + ([] if strict else ["DAILY_CASES"])
    return (
        wide.where(topline())
        .groupBy(*keys)
        .agg(*_sums(weekly_cases="DAILY_CASES", weekly_deaths="DAILY_CASES_DEATHS"))
        .select("COUNTRY_NAME", "WHO_REGION", *WEEK, "weekly_cases", "weekly_deaths")
    )


def cfr_by_age(wide: DataFrame) -> DataFrame:
    return (
        wide.where(by_age())
        .groupBy("AGEGROUP", "AGEGROUP_NUM")
        .agg(*_sums(total_confirmed_cases="DETAILED_CASES_CONFIRMED",
                    total_confirmed_deaths="DETAILED_CASES_DEATHS_CONFIRMED"))
        .withColumn("cfr_pct", rate("total_confirmed_deaths", "total_confirmed_cases"))
    )


def health_worker_impact(wide: DataFrame) -> DataFrame:
    return (
        wide.where(topline())
        .groupBy("COUNTRY_NAME", "WHO_REGION")
        .agg(*_sums(total_cases="DETAILED_CASES_CONFIRMED", hw_cases="DETAILED_CASES_HW",
                    total_deaths="DETAILED_CASES_DEATHS_CONFIRMED", hw_deaths="DETAILED_CASES_DEATHS_HW"))
        .withColumns(
            {
                "hw_share_of_cases_pct": rate("hw_cases", "total_cases"),
                "hw_share_of_deaths_pct": rate("hw_deaths", "total_deaths"),
            }
        )
    )


def hospitalization_by_age(wide: DataFrame) -> DataFrame:
    return (
        wide.where(by_age())
        .groupBy("AGEGROUP", "AGEGROUP_NUM")
        .agg(*_sums(total_confirmed_cases="DETAILED_CASES_CONFIRMED", total_hospitalised="DETAILED_CASES_HOSPITALISED"))
        .withColumn("hospitalization_rate_pct", rate("total_hospitalised", "total_confirmed_cases"))
    )


def positivity_rate(wide: DataFrame) -> DataFrame:
    return (
        wide.where(topline())
        .groupBy("COUNTRY_NAME", "WHO_REGION", *WEEK)
        .agg(*_sums(confirmed_cases="DETAILED_CASES_CONFIRMED", pcr_tests="PERSONS_TESTED_PCR"))
        .withColumn("positivity_rate_pct", rate("confirmed_cases", "pcr_tests"))
    )


def regional_summary(wide: DataFrame, approximate: bool = False, lg_config_k: int = 14) -> DataFrame:
    """Countries reporting, cases, deaths and fatality rate per region.

    ``approximate=True`` counts countries with a mergeable HyperLogLog sketch
    (``lg_config_k=14``: about 0.8% standard error; exact in practice for a
    few hundred names, where the sketch still lists its hashes), which avoids
    shuffling every (region, name) pair on very large inputs.
    """
    if approximate:
        countries = F.hll_sketch_estimate(F.hll_sketch_agg("COUNTRY_NAME", lg_config_k))
    else:
        countries = F.count_distinct("COUNTRY_NAME")
    return (
        wide.where(topline())
        .groupBy("WHO_REGION")
        .agg(
            countries.cast("long").alias("countries_reporting"),
            *_sums(total_cases="DAILY_CASES", total_deaths="DAILY_CASES_DEATHS"),
        )
        .withColumn("cfr_pct", rate("total_deaths", "total_cases"))
    )


def regional_weekly_trend(wide: DataFrame) -> DataFrame:
    """Per region and week, the countries reporting a total, their cases and deaths, and the fatality rate.

    The weekly counterpart of :func:`regional_summary`, for following a region
    over time.  Names are counted distinct (partial aggregation per region, week
    and name), so a country reporting a week twice counts once.
    """
    return (
        wide.where(topline())
        .groupBy("WHO_REGION", *WEEK)
        .agg(
            F.count_distinct("COUNTRY_NAME").cast("long").alias("countries_reporting"),
            *_sums(weekly_cases="DAILY_CASES", weekly_deaths="DAILY_CASES_DEATHS"),
        )
        .withColumn("cfr_pct", rate("weekly_deaths", "weekly_cases"))
    )


def sex_comparison(wide: DataFrame) -> DataFrame:
    return (
        wide.where(by_sex())
        .groupBy("SEX")
        .agg(*_sums(total_cases="DETAILED_CASES_CONFIRMED", total_deaths="DETAILED_CASES_DEATHS_CONFIRMED"))
        .withColumn("cfr_pct", rate("total_deaths", "total_cases"))
    )


def top_deaths(wide: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` countries with most deaths; ties broken by name then region, NULLs first."""
    return (
        wide.where(topline())
        .groupBy("COUNTRY_NAME", "WHO_REGION")
        .agg(F.sum("DAILY_CASES_DEATHS").alias("total_deaths"))
        .orderBy(
            F.col("total_deaths").desc_nulls_last(),
            F.col("COUNTRY_NAME").asc_nulls_first(),
            F.col("WHO_REGION").asc_nulls_first(),
        )
        .limit(n)
    )


def hospitalised_rows(wide: DataFrame) -> DataFrame:
    """Rows reporting a non-zero hospitalised count (negative counts kept)."""
    return wide.where(F.col("DETAILED_CASES_HOSPITALISED") != 0).select(
        "COUNTRY_NAME",
        "DETAILED_CASES_CONFIRMED",
        "DETAILED_CASES_DEATHS",
        "DETAILED_CASES_HOSPITALISED",
        "DETAILED_CASES_DISCHARGED",
    )
