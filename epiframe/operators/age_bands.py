"""Weekly figures in common age bands, and fatality rates compared as if all countries had the same ages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from epiframe.functions.arithmetic import rate
from epiframe.functions.conversion import lenient_int, strict_date
from epiframe.schema import by_age

# Stands for the last age of an open label such as 80+.
NO_LIMIT = 1_000_000_000
COMMON_BANDS = {"0-4": (0, 4), "5-19": (5, 19), "20-69": (20, 69), "70-79": (70, 79), "80+": (80, NO_LIMIT)}


def label_ages(label: Column) -> tuple[Column, Column]:
    """First and last age of ``15-19``, ``80+`` or ``37``; NULLs for any other text and for reversed ranges."""
    number = r"([0-9]{1,9})"
    first = F.regexp_extract(label, rf"^{number}(?:-{number}|\+)?$", 1).try_cast("int")
    last = (F.when(label.endswith("+"), F.lit(NO_LIMIT))
            .when(label.contains("-"), F.regexp_extract(label, rf"^{number}-{number}$", 2).try_cast("int")).otherwise(first))
    return F.when(first <= last, first), F.when(first <= last, last)


def _added(a: Column, b: Column) -> Column:
    """Sum of two figures, of which a NULL one is skipped."""
    return F.coalesce(a + b, a, b)


def best_cover(labels: Column, first: Column, last: Column) -> Column:
    """The fewest ``labels`` that together hold each age from ``first`` to ``last`` once, with their figures added up.

    ``labels`` is an array of (``first``, ``last``, ``cases``, ``deaths``) within these ages.  Labels that cover the ages
    without gap or overlap are a path from border to border.  Going from the oldest label to the youngest, the
    state keeps the best path from each border reached so far up to the end.  Labels with the same first age come
    widest first, and only a shorter path replaces another, so of equally short paths the one whose youngest
    differing label is widest stays.  NULL if there is no such path.
    """
    def path(border: Column, n: Column, cases: Column, deaths: Column) -> Column:
        return F.struct(border.cast("int").alias("border"), n.cast("int").alias("labels_used"), cases.cast("long").alias("cases"),
                        deaths.cast("long").alias("deaths"))

    def starting(paths: Column, border: Column) -> Column:
        return F.get(F.filter(paths, lambda p: p["border"] == border), F.lit(0))

    def extend(paths: Column, label: Column) -> Column:
        rest, known = starting(paths, label["last"] + 1), starting(paths, label["first"])
        longer = path(label["first"], rest["labels_used"] + 1, _added(label["cases"], rest["cases"]), _added(label["deaths"], rest["deaths"]))
        better = rest.isNotNull() & (known.isNull() | (longer["labels_used"] < known["labels_used"]))
        return F.when(better, F.concat(F.filter(paths, lambda p: p["border"] != label["first"]), F.array(longer))).otherwise(paths)

    oldest_first = F.array_sort(F.transform(labels, lambda x: F.struct(
        (-x["first"]).alias("minus_first"), (-x["last"]).alias("minus_last"), x["label"].alias("label"), x["first"].alias("first"),
        x["last"].alias("last"), x["cases"].alias("cases"), x["deaths"].alias("deaths"))))
    nothing = F.lit(None)
    return starting(F.aggregate(oldest_first, F.array(path(last + 1, F.lit(0), nothing, nothing)), extend), first)


def harmonised_age_bands(cleaned: DataFrame) -> DataFrame:
    """Cases and deaths per country and week in the common age bands that the reported labels can cover.

    ``cleaned`` has its damaged age labels corrected.  Rows are added up per label first, so a week is
    gathered as its labels, not as its rows.  Of labels for the same ages the first by name is used.
    """
    first, last = label_ages(F.col("AGEGROUP"))
    labels = (
        cleaned.where(by_age()).dropna(subset=["COUNTRY_CODE", "ISO_START_DATE"])
        .groupBy("COUNTRY_CODE", strict_date(F.col("ISO_START_DATE"), "ISO_START_DATE").alias("ISO_START_DATE"),
                 F.col("AGEGROUP").alias("label"))
        .agg(F.sum(lenient_int(F.col("DAILY_CASES"))).alias("cases"), F.sum(lenient_int(F.col("DAILY_CASES_DEATHS"))).alias("deaths"))
        .withColumns({"AGEGROUP": F.col("label")}).withColumns({"first": first, "last": last})
    )
    band = F.coalesce(*(F.when(F.col("first").between(a, b) & F.col("last").between(a, b),
                               F.struct(F.lit(name).alias("age_band"), F.lit(a).alias("from"), F.lit(b).alias("to")))
                        for name, (a, b) in COMMON_BANDS.items()))
    weeks = (labels.withColumn("band", band).where(F.col("band").isNotNull()).groupBy("COUNTRY_CODE", "ISO_START_DATE", "band")
             .agg(F.collect_list(F.struct("first", "last", "label", "cases", "deaths")).alias("labels")))
    covered = weeks.withColumn("cover", best_cover(F.col("labels"), F.col("band.from"), F.col("band.to")))
    return covered.where(F.col("cover").isNotNull()).select(
        "COUNTRY_CODE", "ISO_START_DATE", "band.age_band", "cover.labels_used", "cover.cases", "cover.deaths")


def age_standardised_fatality(bands: DataFrame) -> DataFrame:
    """Plain fatality rate per country, and the rate it would have if its cases had the age mix of all countries together.

    ``bands`` holds rows of :func:`harmonised_age_bands`; those without cases or deaths are left out.  The
    standardised rate needs cases in every common band.
    """
    totals = bands.dropna(subset=["cases", "deaths"]).groupBy("COUNTRY_CODE", "age_band").agg(
        F.sum("cases").alias("cases"), F.sum("deaths").alias("deaths"))
    # One row per band, at most five.
    share = totals.groupBy("age_band").agg(F.sum("cases").alias("band_cases")).withColumn(
        "weight", F.try_divide("band_cases", F.sum("band_cases").over(Window.partitionBy(F.lit(0)))))
    weighted = totals.join(F.broadcast(share.select("age_band", "weight")), "age_band").groupBy("COUNTRY_CODE").agg(
        F.sum("cases").alias("total_cases"), F.sum("deaths").alias("total_deaths"),
        F.count_if(F.col("cases") > 0).alias("_bands"),
        F.sum(F.col("weight") * F.try_divide("deaths", "cases") * 100).alias("_standardised"))
    return weighted.select(
        "COUNTRY_CODE", "total_cases", "total_deaths", rate("total_deaths", "total_cases").alias("cfr_pct"),
        F.when(F.col("_bands") == len(COMMON_BANDS), F.col("_standardised")).alias("standardised_cfr_pct"))
