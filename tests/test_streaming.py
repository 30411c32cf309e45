"""Streams over small made-up extracts: late rows counted in their own week, restarts add nothing."""

from __future__ import annotations

import tempfile

import pyarrow as pa
import pyarrow.parquet as pq

from epiframe.operators import series
from epiframe.schema import RAW_COLUMNS
from epiframe.streaming.jobs import cleaned_arrivals, weekly_from_arrivals
from tests.conftest import rows_of
from tests.fixtures import row


def write_file(path, rows):
    table = pa.table({c: pa.array([r[i] for r in rows], pa.string()) for i, c in enumerate(RAW_COLUMNS)})
    pq.write_table(table, path)


def make_folder():
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    pq.write_table(pa.table({"raw_name": ["Alpha (Old Form)"], "fixed_name": ["Alpha"]}), f"{folder}/name_fixes.parquet")
    pq.write_table(pa.table({"raw_label": ["9-May"], "as_written": ["5-9"], "corrected": ["5-9"]}),
                   f"{folder}/age_label_fixes.parquet")
    return folder


def weeks(df):
    return sorted((r["ISO_WEEK"], r["weekly_cases"]) for r in df.collect())


def test_late_row_updates_its_week_and_restart_is_exactly_once(spark):
    folder = make_folder()
    root = f"{folder}/out"
    write_file(f"{folder}/weekly_reports_1.parquet", [
        row(date="2021-01-04", week="1", cases="10"),
        row(date="2021-01-11", week="2", cases="20"),
        row(name="Alpha (Old Form)", date="2021-01-18", week="3", cases="5"),
    ])
    assert weeks(weekly_from_arrivals(cleaned_arrivals(spark, folder, root))) == [(1, 10), (2, 20), (3, 5)]

    # A resubmitted total for week 1 arrives after week 3.
    write_file(f"{folder}/weekly_reports_2.parquet", [row(date="2021-01-04", week="1", cases="7")])
    cleaned = cleaned_arrivals(spark, folder, root)
    weekly = weekly_from_arrivals(cleaned)
    assert weeks(weekly) == [(1, 7), (1, 10), (2, 20), (3, 5)]
    running = series.cumulative_totals(weekly).orderBy("ISO_START_DATE", "weekly_cases")
    assert [r["cumulative_cases"] for r in running.collect()] == [7, 17, 37, 42]

    # A restart with nothing new adds nothing.
    again = cleaned_arrivals(spark, folder, root)
    assert sorted(rows_of(again), key=repr) == sorted(rows_of(cleaned), key=repr)
    assert cleaned.count() == 4
    assert {r["COUNTRY_NAME"] for r in cleaned.collect()} == {"ALPHA"}


def test_a_replaced_file_replaces_its_rows(spark):
    folder = make_folder()
    for n in (1, 3, 2):
        write_file(f"{folder}/weekly_reports.parquet", [row(week=str(i + 1), date=f"2021-01-{4 + 7 * i:02d}", cases=str(n)) for i in range(n)])
        write_file(f"{folder}/weekly_reports_more.parquet", [row(date="2021-03-01", week="9", cases="4")])
        assert weeks(weekly_from_arrivals(cleaned_arrivals(spark, folder, f"{folder}/out"))) == [*((i + 1, n) for i in range(n)), (9, 4)]
