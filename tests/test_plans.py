"""Plan shape: built-in expressions only, no cartesian products, broadcast lookups, pruned scans."""

from __future__ import annotations

import io
from contextlib import redirect_stdout

import pytest

from epiframe.plans import queries as q
from tests.conftest import data_dir


def plan_text(df) -> str:
    buf = io.StringIO()
    with redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


@pytest.mark.parametrize("name", ["country_summary_topline", "weekly_trend", "reporting_gap", "rolling_average",
                                  "country_scorecard", "natural_key_duplicates", "measure_cast_failures",
                                  "regional_summary_approx", "missing_report_weeks"])
def test_no_python_and_no_cartesian(spark, name):
    text = plan_text(getattr(q, name)(spark, data_dir("sf0.001")))
    for bad in ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"]:
        assert bad not in text


def test_fact_load_broadcasts_dimensions_and_never_shuffles_rows(spark):
    from epiframe.operators import star
    p = q.pipeline_for(spark, data_dir("sf0.001"))
    text = plan_text(star.fact_load(p.clean_snapshot(), p.star().dims))
    assert text.count("BroadcastHashJoin Inner BuildRight") == 4
    assert "Exchange hashpartitioning" not in text


def test_topline_analyses_prune_wide_partitions(spark):
    text = plan_text(q.country_summary_topline(spark, data_dir("sf0.001")))
    assert "PartitionFilters: [isnotnull(SEX" in text and "(SEX#" in text
    assert "ReadSchema: struct<WHO_REGION:string,COUNTRY_NAME:string,COUNTRY_CODE:string,AGEGROUP:string," in text
