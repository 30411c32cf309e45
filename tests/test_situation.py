"""Case quantiles from stored sketches, and the promised order of sorted jobs."""

from __future__ import annotations

import pytest

from epiframe.operators.situation import case_quantiles, weekly_case_summaries
from epiframe.plans import queries
from epiframe.schema import WIDE_COLUMNS
from tests.conftest import data_dir


def wide_rows(spark, counts):
    """Reported totals of one region and year, made up for the test, spread over 50 weeks."""
    rows = spark.createDataFrame([(n, i % 50) for i, n in enumerate(counts)], "DAILY_CASES int, ISO_WEEK int")
    fixed = {"SEX": "'All'", "AGEGROUP": "'All'", "WHO_REGION": "'NWR'", "ISO_YEAR": "2021", "ISO_START_DATE": "date'2021-01-04'"}
    return rows.selectExpr(*(f"{fixed[c]} AS {c}" if c in fixed else c if c in rows.columns else f"null AS {c}" for c in WIDE_COLUMNS))


def test_quantiles_of_merged_weeks_keep_the_rank_error(spark):
    counts = sorted((i * 7919 % 100_003) ** 2 % 1_000_003 for i in range(60_000))
    summaries = weekly_case_summaries(wide_rows(spark, counts))
    assert summaries.count() == 50
    found = case_quantiles(summaries, "WHO_REGION", "ISO_YEAR").first()
    assert found["country_weeks"] == len(counts)
    for q in (25, 50, 75, 95):
        value = found[f"p{q}"]
        smaller, upto = sum(c < value for c in counts), sum(c <= value for c in counts)
        assert value in counts and smaller <= (q / 100 + 0.01) * len(counts) and upto >= (q / 100 - 0.01) * len(counts)


def test_quantiles_of_the_given_tables(spark):
    weeks = {}
    for r in queries.analysis_base(spark, data_dir("odd")).where("SEX = 'All' AND AGEGROUP = 'All' AND DAILY_CASES IS NOT NULL").collect():
        weeks.setdefault((r["WHO_REGION"], r["ISO_YEAR"]), []).append(r["DAILY_CASES"])
    rows = queries.weekly_case_quantiles(spark, data_dir("odd")).collect()
    assert {(r["WHO_REGION"], r["ISO_YEAR"]): r["country_weeks"] for r in rows} == {k: len(v) for k, v in weeks.items()}
    for r in rows:
        counts = weeks[r["WHO_REGION"], r["ISO_YEAR"]]
        for q in (25, 50, 75, 95):
            value = r[f"p{q}"]
            assert value in counts and sum(c < value for c in counts) <= (q / 100 + 0.01) * len(counts)
            assert sum(c <= value for c in counts) >= (q / 100 - 0.01) * len(counts)


# Sort key of each job whose rows come in a promised order: column, and whether the greatest comes first.
SORTED = {
    "profile_sorted_rows": ("COUNTRY_NAME", False), "profile_distinct_names": ("COUNTRY_NAME", False),
    "profile_value_frequency": ("AGEGROUP", False), "profile_label_code_frequency": ("AGEGROUP", False),
    "country_summary_topline": ("case_fatality_rate_pct", True), "top_deaths": ("total_deaths", True),
    "reporting_completeness": ("pct_with_some_breakdown", True),
}


@pytest.mark.parametrize("name", sorted(SORTED))
def test_rows_come_in_the_promised_order(spark, name):
    column, descending = SORTED[name]
    values = [r[column] for r in getattr(queries, name)(spark, data_dir("odd")).collect()]
    present = [v for v in values if v is not None]
    assert len(set(values)) > 3 and present == sorted(present, reverse=descending)
    # NULLs stand together at one end.
    assert values in ([None] * (len(values) - len(present)) + present, present + [None] * (len(values) - len(present)))
