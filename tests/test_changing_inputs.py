"""Jobs over small made-up extracts that change, are empty, or come in other forms."""

from __future__ import annotations

import pytest

from epiframe.operators.star import AmbiguousNaturalKeyError
from epiframe.plans import queries
from epiframe.plans.pipeline import Pipeline
from epiframe.schema import RAW_COLUMNS
from epiframe.streaming.jobs import cleaned_arrivals, weekly_from_arrivals
from tests.conftest import rows_of
from tests.fixtures import row
from tests.test_streaming import make_folder


def write_extract(spark, folder, rows, files=1):
    schema = ", ".join(f"{c} string" for c in RAW_COLUMNS)
    spark.createDataFrame(rows, schema).repartition(files).write.mode("overwrite").parquet(f"{folder}/weekly_reports.parquet")


def test_replaced_extract_is_noticed(spark):
    folder = make_folder()
    write_extract(spark, folder, [row(cases="10")])
    assert queries.extract_ingest(spark, folder).count() == 1
    assert [r["total_cases"] for r in queries.country_summary(spark, folder).collect()] == [10]
    write_extract(spark, folder, [row(cases="10"), row(cases="5", week="2", date="2021-01-11")])
    assert queries.extract_ingest(spark, folder).count() == 2
    assert [r["total_cases"] for r in queries.country_summary(spark, folder).collect()] == [15]


def test_second_session_gets_its_own_views(spark):
    folder = make_folder()
    write_extract(spark, folder, [row(cases="10")])
    queries.analysis_refresh(spark, folder).collect()
    other = spark.newSession()
    queries.analysis_refresh(other, folder).collect()
    assert other.table("country_summary").count() == 1


def test_empty_extract_and_numeric_sexes(spark):
    folder = make_folder()
    write_extract(spark, folder, [])
    assert [tuple(r) for r in queries.check_row_counts(spark, folder).collect()] == [(0, 0)]
    assert queries.country_summary(spark, folder).count() == 0
    write_extract(spark, folder, [[("1" if c == "SEX" else v) for c, v in zip(RAW_COLUMNS, row())]])
    assert dict(queries.analysis_base(spark, folder).dtypes)["SEX"] == "string"
    assert queries.country_summary_topline(spark, folder).count() == 0


def test_strict_load_writes_nothing_on_ambiguity(spark, tmp_path):
    folder = make_folder()
    write_extract(spark, folder, [row(cases="10")])
    assert sorted(rows_of(queries.fact_load_strict(spark, folder)), key=repr) == sorted(
        rows_of(queries.fact_load(spark, folder)), key=repr)
    write_extract(spark, folder, [row(name="Alpha"), row(name="Beta")])
    with pytest.raises(AmbiguousNaturalKeyError):
        queries.fact_load_strict(spark, folder)
    store = queries.pipeline_for(spark, folder).store
    assert not store.is_complete("fact") and not store.is_complete("fact_strict")


def test_root_with_scheme_and_space(spark, tmp_path):
    folder = make_folder()
    write_extract(spark, folder, [row()])
    for root in (f"file:{tmp_path}/a", f"{tmp_path}/with space"):
        pipeline = Pipeline(spark, folder, root=root)
        pipeline.ingest()
        assert pipeline.store.load("raw").count() == 1


def test_csv_extract_gives_the_same_star(spark, tmp_path):
    folder = make_folder()
    write_extract(spark, folder, [row(cases="10"), row(cases="1,234", week="2", date="2021-01-11")])
    spark.read.parquet(f"{folder}/weekly_reports.parquet").write.option("header", "true").csv(f"{tmp_path}/csv")
    from_csv = Pipeline(spark, folder, root=f"{tmp_path}/out", extract=f"{tmp_path}/csv", extract_format="csv")
    assert sorted(rows_of(from_csv.wide()), key=repr) == sorted(rows_of(queries.analysis_base(spark, folder)), key=repr)


def test_stream_reads_a_folder_of_part_files_in_one_batch(spark):
    folder = make_folder()
    write_extract(spark, folder, [row(cases=str(i), week=str(i), date=f"2021-01-{4 + 7 * (i - 1):02d}") for i in range(1, 4)], files=3)
    assert weekly_from_arrivals(cleaned_arrivals(spark, folder, f"{folder}/out")).count() == 3
    commits = spark.read.text(f"{folder}/out/run-*/progress/commits").inputFiles()
    assert len(commits) == 1


def test_stream_stops_at_a_malformed_age_code(spark):
    folder = make_folder()
    write_extract(spark, folder, [[("x" if c == "AGEGROUP_NUM" else v) for c, v in zip(RAW_COLUMNS, row())]])
    with pytest.raises(Exception, match="not an integer"):
        weekly_from_arrivals(cleaned_arrivals(spark, folder, f"{folder}/out")).collect()
