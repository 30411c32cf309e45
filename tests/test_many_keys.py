"""More keys than a broadcast takes: whole rows are looked up without being sorted."""

from __future__ import annotations

import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epiframe.operators.quality import natural_key_duplicates
from epiframe.operators.star import Dimensions
from epiframe.operators.submissions import with_latest_versions
from epiframe.schema import RAW_COLUMNS
from epiframe.session import BROADCAST_MAX_ROWS

MANY = BROADCAST_MAX_ROWS + 1


@pytest.fixture(autouse=True)
def no_automatic_broadcast(spark):
    """Rows this narrow would be broadcast unasked."""
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def many_rows(spark: SparkSession) -> DataFrame:
    """One made-up total per country, for more countries than there really are."""
    values = {"COUNTRY_CODE": F.col("id").cast("string"), "ISO_START_DATE": F.lit("2021-01-04"), "AGEGROUP": F.lit("All"), "SEX": F.lit("All")}
    return spark.range(MANY).select(*[values.get(c, F.lit(None).cast("string")).alias(c) for c in RAW_COLUMNS])


def sorts_rows(df: DataFrame) -> bool:
    return "SortMergeJoin" in df._jdf.queryExecution().executedPlan().toString()


def test_repeated_keys(spark):
    one = many_rows(spark)
    found = natural_key_duplicates(one.union(one.withColumn("DAILY_CASES", F.when(F.col("COUNTRY_CODE") == "7", "1"))))
    assert not sorts_rows(found)
    counts = {tuple(r) for r in found.groupBy("row_count", "distinct_versions").count().collect()}
    assert counts == {(2, 1, MANY - 1), (2, 2, 1)}


def test_delivered_keys(spark):
    cleaned = many_rows(spark)
    latest = cleaned.withColumn("DAILY_CASES", F.lit("3"))
    merged = with_latest_versions(cleaned.union(cleaned.withColumn("SEX", F.lit("Male"))), latest)
    assert not sorts_rows(merged)
    assert {tuple(r) for r in merged.groupBy("SEX", "DAILY_CASES").count().collect()} == {("All", "3", MANY), ("Male", None, MANY)}


def test_large_dimension(spark):
    fact = spark.range(10 * MANY).select((F.col("id") % MANY).cast("int").alias("country_key"))
    table = spark.range(MANY).select(F.col("id").cast("int").alias("country_key"), *[F.col("id").cast("string").alias(c) for c in RAW_COLUMNS[:3]])
    for sizes in (None, {"country": MANY}):
        joined = fact.join(Dimensions(table, table, table, table, sizes).lookup("country", table), "country_key")
        assert not sorts_rows(joined) and joined.count() == 10 * MANY
