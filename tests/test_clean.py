"""Cleaning on hand-built odd rows: whole-name repairs, sentinel spellings, idempotence."""

from __future__ import annotations

from epiframe.operators import clean as cleaning
from tests.conftest import rows_of
from tests.fixtures import RAW_SCHEMA, row


def lookups(spark):
    # Made-up damaged spellings and their repairs.
    names = spark.createDataFrame(
        [("B??ta", "Beta"), ("Gamma (Federal Territory of)", "Gamma")], "raw_name string, fixed_name string")
    ages = spark.createDataFrame(
        [("9-May", "5-9", "5-9"), ("14-May", "10-14", "5-14")], "raw_label string, as_written string, corrected string")
    return names, ages


def raw_rows(spark):
    return spark.createDataFrame(
        [
            row(name="b??ta  ", code="qaaac ", region="swr ", sex="ALL", age="all "),
            row(name="GAMMA (FEDERAL TERRITORY OF)", sex="male", age="14-may"),
            row(name="Gamma (Federal Territory of) extra", sex="FEMALE", age="9-May"),
            row(name=None, code=None, sex=None, age=None),
            row(name="Delta", age="Unknown"),
            row(name="Delta", age="Unknown"),
        ],
        RAW_SCHEMA,
    )


def test_clean_repairs(spark):
    names, ages = lookups(spark)
    out = cleaning.clean(raw_rows(spark), names, ages).select(
        "WHO_REGION", "COUNTRY_NAME", "COUNTRY_CODE", "AGEGROUP", "SEX")
    assert rows_of(out) == [
        ("SWR", "BETA", "QAAAC", "All", "All"),
        ("NWR", "GAMMA", "QAAAB", "10-14", "Male"),
        ("NWR", "GAMMA (FEDERAL TERRITORY OF) EXTRA", "QAAAB", "5-9", "Female"),
        ("NWR", None, None, None, None),
        ("NWR", "DELTA", "QAAAB", "Unknown", "All"),
        ("NWR", "DELTA", "QAAAB", "Unknown", "All"),
    ]


def test_clean_is_idempotent(spark):
    names, ages = lookups(spark)
    once = cleaning.clean(raw_rows(spark), names, ages)
    twice = cleaning.clean(once, names, ages)
    assert sorted(rows_of(once), key=repr) == sorted(rows_of(twice), key=repr)


def test_aliases_keep_other_names_byte_for_byte(spark):
    names, _ = lookups(spark)
    out = cleaning.country_aliases(raw_rows(spark), names).select("COUNTRY_NAME")
    assert [r[0] for r in out.collect()] == ["Beta", "Gamma", "Gamma (Federal Territory of) extra", None, "Delta",
                                             "Delta"]


def test_corrected_labels_differ_only_on_14_may(spark):
    _, ages = lookups(spark)
    written = [r[0] for r in cleaning.age_labels(raw_rows(spark), ages, "as_written").select("AGEGROUP").collect()]
    fixed = [r[0] for r in cleaning.age_labels(raw_rows(spark), ages, "corrected").select("AGEGROUP").collect()]
    assert [(a, b) for a, b in zip(written, fixed) if a != b] == [("10-14", "5-14")]
