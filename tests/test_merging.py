"""Deliveries merged into the cleaned table, in made-up folders and over the given tables."""

from __future__ import annotations

from collections import Counter
from datetime import datetime

import pyarrow as pa
import pyarrow.parquet as pq

from epiframe.plans import queries
from epiframe.plans.pipeline import Pipeline
from epiframe.plans.updates import analysis_update, changed_rows
from epiframe.schema import NATURAL_KEYS, RAW_COLUMNS
from epiframe.streaming.merging import SubmissionMerge, submission_merge
from tests.conftest import assert_same_rows, data_dir, rows_of
from tests.fixtures import row
from tests.test_changing_inputs import write_extract
from tests.test_streaming import make_folder


def deliver(folder, file, rows):
    """Write (submission id, day, extract row) as one file of deliveries."""
    columns = {"submission_id": pa.array([i for i, _, _ in rows], pa.int64()),
               "received_at": pa.array([datetime(2021, 3, day) for _, day, _ in rows], pa.timestamp("us"))}
    for k, c in enumerate(RAW_COLUMNS):
        columns[c] = pa.array([r[k] for *_, r in rows], pa.string())
    pq.write_table(pa.table(columns), f"{folder}/weekly_submissions{file}.parquet")


def cases(df):
    return sorted((r["COUNTRY_CODE"] or "", r["DAILY_CASES"]) for r in df.collect())


def test_deliveries_in_any_order_and_again(spark):
    folder = make_folder()
    write_extract(spark, folder, [row(cases="10"), row(cases="10"), row(code="QB", cases="1"), row(code="QB", cases="1"), row(code=None, cases="2")])
    deliver(folder, "_0", [])

    def merged():
        return cases(SubmissionMerge(Pipeline(spark, folder, root=f"{folder}/star"), f"{folder}/merge").update()[0])

    unchanged = [("", "2"), ("QB", "1"), ("QB", "1")]
    assert merged() == sorted([*unchanged, ("QAAAB", "10"), ("QAAAB", "10")])
    deliver(folder, "_1", [(5, 9, row(cases="15")), (6, 9, row(code=None, cases="99")), (3, 2, row(code="QC", cases="7"))])
    assert merged() == sorted([*unchanged, ("QAAAB", "15"), ("QC", "7")])
    # An older version, one sent again, and a later one that comes with a blank figure.
    deliver(folder, "_2", [(4, 8, row(cases="12")), (5, 9, row(cases="15")), (7, 9, row(code="qc ", cases=" "))])
    assert merged() == merged() == sorted([*unchanged, ("QAAAB", "15"), ("QC", None)], key=lambda x: (x[0], x[1] or ""))
    # A replaced file takes its rows back.
    deliver(folder, "_1", [(3, 2, row(code="QC", cases="7"))])
    assert dict(merged())["QAAAB"] == "15"
    deliver(folder, "_2", [(4, 8, row(cases="12"))])
    assert merged() == sorted([*unchanged, ("QAAAB", "12"), ("QC", "7")])


def test_merge_of_the_given_tables(spark):
    folder = data_dir("odd")
    latest = [r.asDict() for r in queries.resubmission_latest(spark, folder).select(*RAW_COLUMNS).collect()]
    delivered = {tuple(r[k] for k in NATURAL_KEYS) for r in latest}
    kept = [r for r in rows_of(queries.clean_snapshot(spark, folder))
            if tuple(r[RAW_COLUMNS.index(k)] for k in NATURAL_KEYS) not in delivered]
    assert_same_rows(rows_of(submission_merge(spark, folder)), kept + [tuple(r.values()) for r in latest])


def test_update_counts_changed_rows(spark):
    folder = data_dir("sf0.001")
    names = list(queries.pipeline_for(spark, folder).analyses())
    before = {name: Counter(rows_of(getattr(queries, name)(spark, folder))) for name in names}
    counts = {r["analysis"]: tuple(r)[1:] for r in analysis_update(spark, folder).collect()}
    assert list(counts) == names
    for name in names:
        after = Counter(rows_of(spark.table(name)))
        assert counts[name] == (before[name].total(), after.total(), (before[name] - after).total(), (after - before[name]).total())
    assert counts["weekly_trend"][2] and counts["weekly_trend"][3]


def test_changed_rows_moves_digests_and_tells_nulls_apart(spark):
    before = spark.createDataFrame([(1, None), (None, 1), (2, 2), (2, 2)], "a int, b int")
    after = spark.createDataFrame([(None, 1), (None, 1), (2, 2)], "a int, b int")
    changed = changed_rows(before, after)
    assert tuple(changed.first()) == (4, 3, 2, 1)
    assert "hashpartitioning(_digest" in changed._jdf.queryExecution().executedPlan().toString()
