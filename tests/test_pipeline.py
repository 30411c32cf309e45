"""The stored pipeline: required columns, re-runs, published views and report exports."""

from __future__ import annotations

import csv
import os
import tempfile

import pytest

from epiframe.plans import queries
from epiframe.plans.pipeline import REPORT_PAGES, Pipeline, pipeline_for
from epiframe.schema import RAW_COLUMNS
from epiframe.sources.extract import MissingColumnsError, read_extract
from epiframe.sources.tables import StageStore, write_table
from tests.conftest import assert_same_rows, data_dir, rows_of
from tests.fixtures import row
from tests.test_changing_inputs import write_extract
from tests.test_streaming import make_folder


def test_missing_column_fails_before_anything_is_written(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    spark.read.parquet(f"{data_dir('sf0.001')}/weekly_reports.parquet").drop("SEX").write.parquet(f"{folder}/x")
    with pytest.raises(MissingColumnsError, match="SEX"):
        Pipeline(spark, data_dir("sf0.001"), root=f"{folder}/out", extract=f"{folder}/x").refresh()
    assert not os.path.exists(f"{folder}/out")


def test_csv_values_keep_their_bytes(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    values = ['A "quoted" name', '"', '""', "back\\slash", 'back\\"slash', "line\nbreak", "carriage\r\nreturn", " outer spaces ", "\ttab", "1,234", "007",
              "2021-01-04", "née Ü 🙂", "#x", "'", "NULL", "null", "NaN", "  ", "", None]
    header = ["extra", *reversed(RAW_COLUMNS)]
    for part in range(2):
        with open(f"{folder}/part-{part}.csv", "w", newline="", encoding="utf-8") as out:
            writer = csv.writer(out, lineterminator="\n")
            writer.writerow(header)
            writer.writerows([[part, *([v] * len(RAW_COLUMNS))] for v in values])
    raw = read_extract(spark, folder, fmt="csv")
    assert raw.columns == RAW_COLUMNS and {t for _, t in raw.dtypes} == {"string"}
    expected = [(v if v and v.strip() else None,) * len(RAW_COLUMNS) for v in values]
    assert_same_rows(rows_of(raw), expected * 2)


def test_large_csv_file_is_read_in_parts(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    values = ['A "quoted" name', '"', "back\\slash", " outer spaces ", "1,234", "née Ü 🙂"]
    with open(f"{folder}/x.csv", "w", newline="", encoding="utf-8") as out:
        writer = csv.writer(out, lineterminator="\n")
        writer.writerow(RAW_COLUMNS)
        writer.writerows([[v] * len(RAW_COLUMNS) for v in values] * 2000)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "200000")
    try:
        raw = read_extract(spark, folder, fmt="csv")
        assert raw.rdd.getNumPartitions() > 5
        assert_same_rows(rows_of(raw), [(v,) * len(RAW_COLUMNS) for v in values] * 2000)
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_csv_files_with_different_headers_are_refused(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for part, header in enumerate([RAW_COLUMNS, RAW_COLUMNS[::-1]]):
        with open(f"{folder}/part-{part}.csv", "w", encoding="utf-8") as out:
            out.write(",".join(header) + "\n" + ",".join(["1"] * len(header)) + "\n")
    with pytest.raises(Exception, match="(?i)header"):
        read_extract(spark, folder, fmt="csv").collect()


def test_other_encodings_and_separators(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    with open(f"{folder}/x.csv", "w", encoding="latin-1") as out:
        out.write(";".join(RAW_COLUMNS) + "\n" + ";".join(["Curaçao"] * len(RAW_COLUMNS)) + "\n")
    pipeline = Pipeline(spark, data_dir("sf0.001"), root=f"{folder}/out", extract=f"{folder}/x.csv", extract_format="csv",
                        extract_options={"encoding": "ISO-8859-1", "sep": ";"})
    assert pipeline.ingest().first()["COUNTRY_NAME"] == "Curaçao"


def test_refresh_twice_gives_one_runs_output(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    exports = f"{root}/exports"
    first = Pipeline(spark, data_dir("sf0.001"), root=root).refresh(exports)
    second = Pipeline(spark, data_dir("sf0.001"), root=root).refresh(exports)
    rows1 = sorted(tuple(r) for r in first.collect())
    assert rows1 == sorted(tuple(r) for r in second.collect())
    assert len(rows1) == sum(len(v) for v in REPORT_PAGES.values())
    p = Pipeline(spark, data_dir("sf0.001"), root=root)
    assert p.store.load("raw").count() == spark.read.parquet(f"{data_dir('sf0.001')}/weekly_reports.parquet").count()
    for page, dataset, n in rows1:
        assert spark.table(dataset).count() == n
        assert spark.read.parquet(f"{exports}/{page}/{dataset}").count() == n


def test_stored_tables_are_reused_or_replaced_and_never_read_half_written(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    store = StageStore(spark, root, "first inputs")
    # A run that stopped before its marker: its rows must never be read.
    spark.range(2).write.parquet(f"{root}/tables/t/a")
    assert not store.is_complete("t")
    assert store.store("t", spark.range(5)).count() == 5
    assert StageStore(spark, root, "first inputs").store("t", spark.range(100)).count() == 5
    for n in range(3):
        before = store.load("t")
        store = StageStore(spark, root, f"other inputs {n}")
        with pytest.raises(FileNotFoundError):
            store.load("t")
        assert store.store("t", spark.range(n)).count() == n and store.latest("t")[0].count() == n
        assert before.count() == (n - 1 if n else 5)
    assert len(os.listdir(f"{root}/tables/t")) == 2


def test_star_rows_are_stored_without_sorting_them(spark):
    folder = make_folder()
    write_extract(spark, folder, [row(), row(sex="Male"), row(sex="Female")])
    star = Pipeline(spark, folder, root=f"{folder}/out").star()
    assert star.fact.count() == star.wide.count() == 3
    assert int(spark.conf.get("spark.sql.maxConcurrentOutputFileWriters")) > 3
    assert not any("=" in os.path.basename(os.path.dirname(file)) for file in star.fact.inputFiles())


def test_a_dimension_needs_no_fact_rows(spark):
    folder = make_folder()
    write_extract(spark, folder, [row(), row(sex="Male")])
    assert {r["SEX"] for r in queries.dim_sex(spark, folder).collect()} == {"All", "Male"}
    assert not pipeline_for(spark, folder).store.is_complete("fact")


def test_three_extracts_leave_at_most_two_copies_of_each_table(spark):
    folder = make_folder()
    for version in range(3):
        write_extract(spark, folder, [row(cases=str(i)) for i in range(version + 1)])
        Pipeline(spark, folder, root=f"{folder}/out").refresh()
        assert Pipeline(spark, folder, root=f"{folder}/out").star_counts().collect()[-1]["row_count"] == version + 1
    copies = [os.listdir(parent) for parent, names, _ in os.walk(f"{folder}/out/tables") if {"a", "b"} & set(names)]
    assert len(copies) > 20 and all(set(c) <= {"a", "b"} for c in copies)


def test_tables_are_stored_with_zstd(spark):
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/t"
    write_table(spark.range(3), path)
    assert all(file.endswith(".zstd.parquet") for file in spark.read.parquet(path).inputFiles())
