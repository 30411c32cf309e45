"""Surrogate numbering, the strict load, and the load checks on small made-up data."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from epiframe.operators import clean as cleaning
from epiframe.operators import star
from tests.fixtures import RAW_SCHEMA, row


def test_number_rows_is_dense_and_ordered_across_partitions(spark):
    df = spark.range(0, 500, 1, 7).select((F.col("id") * 7 % 500).cast("string").alias("v")).repartition(5)
    keyed = star.number_rows(df, "k", ["v"]).collect()
    assert sorted(r["k"] for r in keyed) == list(range(1, 501))
    ordered = [r["v"] for r in sorted(keyed, key=lambda r: r["k"])]
    assert ordered == sorted(ordered)


def cleaned_with_ambiguity(spark):
    # One code under two names, and one repaired label under two codes (made-up rows).
    raw = spark.createDataFrame(
        [
            row(name="Alpha"),
            row(name="Alpha Republic", date="2021-01-11", week="2"),
            row(age="14-Oct", age_num="3", sex="All"),
            row(age="14-May", age_num="4", sex="All"),
        ],
        RAW_SCHEMA,
    )
    names = spark.createDataFrame([], "raw_name string, fixed_name string")
    ages = spark.createDataFrame([("14-Oct", "10-14", "10-14"), ("14-May", "10-14", "5-14")],
                                 "raw_label string, as_written string, corrected string")
    return cleaning.clean(raw, names, ages)


def test_lenient_load_duplicates_and_strict_load_refuses(spark):
    cleaned = cleaned_with_ambiguity(spark)
    dims = star.build_dimensions(cleaned)
    amb = {(r["dimension"], r["natural_key"]): (r["dim_rows"], r["cleaned_rows"])
           for r in star.natural_key_ambiguity(cleaned, dims).collect()}
    assert amb == {("country", "QAAAB"): (2, 4), ("age", "10-14"): (2, 2)}
    # Every row matches two country rows; the two 10-14 rows also match two age rows.
    assert star.fact_load(cleaned, dims).count() == 2 * 2 + 2 * 2 * 2
    with pytest.raises(star.AmbiguousNaturalKeyError, match="age key '10-14'|country key 'QAAAB'"):
        star.fact_load(cleaned, dims, strict=True)


def test_orphan_and_row_count_checks(spark):
    raw = spark.createDataFrame([row(), row(code=None)], RAW_SCHEMA)
    names = spark.createDataFrame([], "raw_name string, fixed_name string")
    ages = spark.createDataFrame([], "raw_label string, as_written string, corrected string")
    cleaned = cleaning.clean(raw, names, ages)
    dims = star.build_dimensions(cleaned)
    fact = star.fact_load(cleaned, dims)
    assert star.check_row_counts(fact, raw).collect()[0].asDict() == {"fact_rows": 1, "raw_rows": 2}
    stray = fact.unionByName(fact.withColumn("country_key", F.lit(None).cast("int")))
    orphans = {r["dimension"]: r["orphan_rows"] for r in star.check_orphan_keys(stray, dims).collect()}
    assert orphans == {"country": 1, "date": 0, "age": 0, "sex": 0}
