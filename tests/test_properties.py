"""Differential property tests: random small extracts through the operators and through the reference SQL."""

from __future__ import annotations

import duckdb
import pyarrow as pa
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from epiframe.operators import clean as cleaning
from epiframe.operators import metrics, quality, series, star
from epiframe.plans import reference_sql as sql
from epiframe.schema import RAW_COLUMNS
from tests.conftest import assert_same_rows, duck_rows, rows_of
from tests.fixtures import RAW_SCHEMA, row

# Made-up spellings, codes and labels, dirty on purpose.
NAMES = st.sampled_from(["Alpha", "ALPHA ", "alpha", "B??ta", "Beta", None])
CODES = st.sampled_from(["QAAAB", "qaaab", "QAAAC", None])
WEEKS = st.sampled_from([("2021-01-04", "2021", "1"), ("2021-01-11", "2021", "2"), ("2021-01-25", "2021", "4"),
                         ("2021-01-04", "2020", "53"), (None, None, None)])
AGES = st.sampled_from([("All", "0"), ("ALL", "0"), ("All ", "0"), ("14-Oct", "3"), ("14-May", "4"), ("20-29", "5"),
                        (None, None)])
SEXES = st.sampled_from(["All", "all ", "Male", "FEMALE", None])
COUNTS = st.sampled_from(["10", "0", "-3", " 7 ", "n/a", "1,234", "3000000000", None, "25", "4"])
REGIONS = st.sampled_from(["NWR", "nwr ", "SER"])

ROWS = st.lists(
    st.builds(lambda n, c, w, a, s, cases, deaths, conf, r: row(
        region=r, name=n, code=c, date=w[0], year=w[1], week=w[2], age=a[0], age_num=a[1], sex=s, cases=cases,
        deaths=deaths, DETAILED_CASES=cases, DETAILED_CASES_CONFIRMED=conf, DETAILED_CASES_PROBABLE=deaths,
        DETAILED_CASES_HW=conf),
        NAMES, CODES, WEEKS, AGES, SEXES, COUNTS, COUNTS, COUNTS, REGIONS),
    min_size=1, max_size=40,
)


def frames(spark, rows):
    raw = spark.createDataFrame(rows, RAW_SCHEMA).repartition(3)
    names = spark.createDataFrame([("B??ta", "Beta")], "raw_name string, fixed_name string")
    ages = spark.createDataFrame([("14-Oct", "10-14", "10-14"), ("14-May", "10-14", "5-14")],
                                 "raw_label string, as_written string, corrected string")
    return raw, names, ages


def duck(rows):
    con = duckdb.connect()
    con.register("weekly_reports", pa.table({c: pa.array([r[i] for r in rows], pa.string())
                                             for i, c in enumerate(RAW_COLUMNS)}))
    con.register("name_fixes", pa.table({"raw_name": ["B??ta"], "fixed_name": ["Beta"]}))
    con.register("age_label_fixes", pa.table({"raw_label": ["14-Oct", "14-May"], "as_written": ["10-14", "10-14"],
                                              "corrected": ["10-14", "5-14"]}))
    return con


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(ROWS)
def test_operators_match_reference_sql_on_random_extracts(spark, rows):
    raw, names, ages = frames(spark, rows)
    cleaned = cleaning.clean(raw, names, ages)
    dims = star.build_dimensions(cleaned)
    wide = star.analysis_base(star.fact_load(cleaned, dims), dims)
    weekly = metrics.weekly_trend(wide)
    con = duck(rows)
    checks = {
        "clean": (cleaned, sql.CLEAN_SNAPSHOT),
        "wide": (wide, sql.ANALYSIS_BASE),
        "weekly": (weekly, sql.WEEKLY_TREND),
        "rolling": (series.rolling_average(weekly), sql.ROLLING_AVERAGE),
        "growth": (series.wow_growth(weekly), sql.WOW_GROWTH),
        "cumulative": (series.cumulative_totals(weekly), sql.CUMULATIVE_TOTALS),
        "missing": (series.missing_report_weeks(weekly), sql.MISSING_REPORT_WEEKS),
        "gap": (quality.reporting_gap(wide), sql.REPORTING_GAP),
        "scorecard": (quality.country_scorecard(wide), sql.COUNTRY_SCORECARD),
        "duplicates": (quality.natural_key_duplicates(cleaned), sql.NATURAL_KEY_DUPLICATES),
        "ambiguity": (star.natural_key_ambiguity(cleaned, dims), sql.NATURAL_KEY_AMBIGUITY),
        "preload": (quality.preload_quality_audit(cleaned), sql.PRELOAD_QUALITY_AUDIT),
    }
    for label, (df, text) in checks.items():
        cols, expected = duck_rows(con, text)
        assert df.columns == cols, label
        assert_same_rows(rows_of(df), expected)
    # The last running total of each country equals its total over reported-total rows.
    recon = series.cumulative_total_reconciliation(weekly, wide)
    assert all(r["matches"] for r in recon.collect())
    # Cleaning twice changes nothing.
    assert sorted(rows_of(cleaning.clean(cleaned, names, ages)), key=repr) == sorted(rows_of(cleaned), key=repr)
