"""Alerts and dated deliveries, on small series made up for the tests."""

from __future__ import annotations

from datetime import date, datetime, timedelta
from statistics import mean, stdev

import pytest

from epiframe.operators.series import outbreak_alerts
from epiframe.operators.submissions import expected_late_cases, latest_versions, reporting_revisions
from epiframe.plans import queries
from epiframe.schema import RAW_COLUMNS
from tests.conftest import data_dir


def delivered(spark, rows):
    """Rows of (submission_id, received_at, code, week start, cases) as cleaned reported totals."""
    schema = "submission_id long, received_at timestamp_ntz, " + ", ".join(f"{c} string" for c in RAW_COLUMNS)
    fixed = {"AGEGROUP": "All", "SEX": "All"}
    return spark.createDataFrame(
        [(i, at, *({**fixed, "COUNTRY_CODE": code, "ISO_START_DATE": week, "DAILY_CASES": cases}.get(c) for c in RAW_COLUMNS))
         for i, at, code, week, cases in rows], schema)


def test_latest_version_and_revisions(spark):
    first, later = datetime(2024, 1, 9, 23), datetime(2024, 1, 20)
    log = delivered(spark, [
        (4, later, "QA", "2024-01-01", "15"), (1, first, "QA", "2024-01-01", "10"), (3, later, "QA", "2024-01-01", "99"),
        (2, first, "QB", "2024-01-01", "7"), (5, later, "QB", "2024-01-01", "n/a"), (6, later, None, "2024-01-01", "1")])
    latest = {r["COUNTRY_CODE"]: (r["submission_id"], r["DAILY_CASES"]) for r in latest_versions(log).collect()}
    assert latest == {"QA": (4, "15"), "QB": (5, "n/a")}
    week = date(2024, 1, 1)
    assert sorted(map(tuple, reporting_revisions(log).collect())) == [
        ("QA", week, 2, 1, 10, 15, 50.0), ("QB", week, 2, 1, 7, None, None)]
    assert latest_versions(log.limit(0)).count() == reporting_revisions(log.limit(0)).count() == 0


def test_alerts_match_a_plain_calculation(spark):
    counts = [5, 7, None, 6, 9, 8, 7, 10, 9, 60, 8, 7, 90, 11]
    weeks = [date(2024, 1, 1) + timedelta(7 * i) for i in range(len(counts))]
    rows = [(i, None, "QA", str(w), None if n is None else str(n)) for i, (w, n) in enumerate(zip(weeks, counts))]
    found = {r["ISO_START_DATE"]: r for r in outbreak_alerts(delivered(spark, rows + rows[:3])).collect()}
    assert len(found) == len(weeks)
    for i, (week, n) in enumerate(zip(weeks, counts)):
        before = [x for x in counts[max(0, i - 9):max(0, i - 2)] if x is not None]
        row = found[week]
        assert (row["weekly_cases"], row["baseline_weeks"]) == (n, len(before))
        if len(before) < 4:
            assert row["baseline_mean"] is row["alert_threshold"] is row["alert"] is None
        else:
            assert row["alert_threshold"] == pytest.approx(mean(before) + 3 * stdev(before))
            assert row["alert"] == (n > row["alert_threshold"])


def months(day):
    return 12 * day.year + day.month


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_expected_cases_follow_from_earlier_growth(spark, folder):
    figures = queries.figures_as_of(spark, data_dir(folder))
    known = {(r["report_day"], r["COUNTRY_CODE"], r["ISO_START_DATE"]): r["cases"] for r in figures.collect()}
    steps = {}
    for (day, code, week), cases in known.items():
        following = date(day.year + day.month // 12, day.month % 12 + 1, 1)
        later = known.get((following, code, week))
        if cases is not None and later is not None:
            steps.setdefault((following, months(day) - months(week + timedelta(7))), []).append((cases, later))
    growth = {}
    for day in {d for d, *_ in known}:
        for age in {a for _, a in steps}:
            pairs = [p for (d, a), found in steps.items() if a == age and d <= day for p in found]
            before = sum(a for a, _ in pairs)
            growth.setdefault(day, {})[age] = sum(b for _, b in pairs) / before if before else 1.0
    rows = expected_late_cases(figures).collect()
    assert len(rows) == len(known)
    for r in rows:
        age, expected = months(r["report_day"]) - months(r["ISO_START_DATE"] + timedelta(7)), r["cases"]
        if expected is None:
            assert r["expected_cases"] is None
            continue
        for later, factor in growth[r["report_day"]].items():
            expected *= factor if later >= age else 1
        assert r["expected_cases"] == pytest.approx(expected, rel=1e-9)


def test_expected_cases_without_deliveries(spark):
    figures = spark.createDataFrame([], "report_day date, COUNTRY_CODE string, ISO_START_DATE date, cases int")
    assert expected_late_cases(figures).count() == 0
